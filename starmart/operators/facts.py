"""Building the order-line fact and its related dimension transforms."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_from_key, date_key_of
from starmart.schemas import FACT_COLUMNS, FACT_REQUIRED

# Reasons a staged row cannot become a fact line, in report order.
REJECT_REASONS = ["missing_order_id", "missing_order_date", "unknown_customer", "unknown_product"]


def _cents(c: Column) -> Column:
    """Rounds half away from zero to cents; NULL when the value does not fit money."""
    return F.round(c, 2).try_cast("decimal(18,2)")


def resolve_orders(staged: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Staged rows with the customer's region and the list of reasons to reject them."""
    known_customers = customers.select(
        "customer_key", F.col("region_key").alias("customer_region_key"), F.lit(True).alias("_customer_found")
    )
    known_products = products.select("product_key", F.lit(True).alias("_product_found"))
    joined = staged.join(known_customers, "customer_key", "left").join(known_products, "product_key", "left")
    reasons = F.array_compact(
        F.array(
            F.when(F.col("order_id").isNull(), F.lit(REJECT_REASONS[0])),
            F.when(F.col("order_date").isNull(), F.lit(REJECT_REASONS[1])),
            F.when(F.col("_customer_found").isNull(), F.lit(REJECT_REASONS[2])),
            F.when(F.col("_product_found").isNull(), F.lit(REJECT_REASONS[3])),
        )
    )
    return joined.withColumn("reasons", reasons).drop("_customer_found", "_product_found")


def split_resolved(resolved: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): rejected rows keep their reasons; none is in both."""
    accepted = resolved.where(F.size("reasons") == 0)
    rejected = resolved.where(F.size("reasons") > 0).select(*columns, "reasons")
    return accepted, rejected


def fact_lines(accepted: DataFrame, cost_ratio: str = "0.45", extra: list[str] = ()) -> DataFrame:
    """Fact rows from accepted staged rows: date key, the customer's region, and gross,
    discount and cost amounts each rounded to cents (NULL when an operand is NULL)."""
    gross = F.col("quantity") * F.col("unit_price")
    return accepted.select(
        *extra,
        F.col("order_id"),
        date_key_of("order_date").alias("date_key"),
        "customer_key",
        "product_key",
        "sales_rep_key",
        F.col("customer_region_key").alias("region_key"),
        "quantity",
        "unit_price",
        _cents(gross).alias("gross_amount"),
        _cents(gross - F.col("net_amount")).alias("discount_amount"),
        "net_amount",
        _cents(F.col("net_amount") * F.lit(Decimal(cost_ratio))).alias("cost_amount"),
    )


def build_fact_sales(staged: DataFrame, customers: DataFrame, products: DataFrame, cost_ratio: str = "0.45") -> DataFrame:
    """The order-line fact: staged rows with an id, a date, a known customer and a known
    product; unknown or NULL reps still load and negative amounts load as they are."""
    accepted, _ = split_resolved(resolve_orders(staged, customers, products), [])
    return fact_lines(accepted, cost_ratio)


def require_keys(df: DataFrame, cols: list[str] = FACT_REQUIRED) -> tuple[DataFrame, DataFrame]:
    """(loaded, rejected) by whether every required column is non-NULL."""
    ok = F.lit(True)
    for c in cols:
        ok = ok & F.col(c).isNotNull()
    return df.where(ok), df.where(~ok)


def drop_duplicate_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per distinct row over `cols` (all columns by default), NULL equal to NULL."""
    return df.select(*(cols or df.columns)).distinct()


def price_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Forward pricing from list price: gross, discount, net and cost, each rounded to
    cents at its step. `lines` carries `discount_rate` and `cost_rate` columns."""
    priced = lines.join(products.select("product_key", F.col("unit_list_price").alias("list_price")), "product_key")
    gross = _cents(F.col("quantity") * F.col("list_price"))
    discount = _cents(F.col("gross_amount") * F.col("discount_rate"))
    return (
        priced.withColumn("gross_amount", gross)
        .withColumn("discount_amount", discount)
        .withColumn("net_amount", (F.col("gross_amount") - F.col("discount_amount")).try_cast("decimal(18,2)"))
        .withColumn("cost_amount", _cents(F.col("net_amount") * F.col("cost_rate")))
        .select(
            "order_id",
            "product_key",
            "quantity",
            "list_price",
            "gross_amount",
            "discount_amount",
            "net_amount",
            "cost_amount",
        )
    )


def build_product_dim(catalog: DataFrame) -> DataFrame:
    """The product dimension with a 'category - subcategory' label, texts as stored."""
    return catalog.select(
        "product_key",
        "product_name",
        "category",
        "subcategory",
        "unit_list_price",
        F.concat_ws(" - ", "category", "subcategory").alias("product_label"),
    )


def check_lines(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct fact lines with the integrity rules each breaks, in `reasons`. An order id that different
    lines share holds back all of them."""
    distinct = lines.select(*FACT_COLUMNS).distinct()
    reused = distinct.where("order_id IS NOT NULL").groupBy("order_id").agg(F.count("*").alias("_lines")).where("_lines > 1")
    joined = (
        distinct.join(customers.select("customer_key", F.lit(True).alias("_customer")).distinct(), "customer_key", "left")
        .join(products.select("product_key", F.lit(True).alias("_product")).distinct(), "product_key", "left")
        .join(reused, "order_id", "left")
    )
    missing = F.lit(False)
    for c in FACT_REQUIRED:
        missing = missing | F.col(c).isNull()
    broken = {
        "missing_required": missing,
        "unknown_customer": F.col("_customer").isNull(),
        "unknown_product": F.col("_product").isNull(),
        "reused_order_id": F.col("_lines").isNotNull(),
    }
    reasons = F.array_compact(F.array(*(F.when(rule, F.lit(name)) for name, rule in broken.items())))
    return joined.select(*FACT_COLUMNS, reasons.alias("reasons"))


def fill_missing(df: DataFrame, defaults: dict) -> DataFrame:
    """Replaces NULLs with per-column defaults (texts, numbers or money)."""
    return df.select(
        *[F.coalesce(F.col(c), F.lit(defaults[c]).cast(df.schema[c].dataType)).alias(c) if c in defaults else F.col(c) for c in df.columns]
    )


def flatten_orders(fact: DataFrame) -> DataFrame:
    """Fact lines as a source-style export row with an ISO order date."""
    return fact.select(
        "order_id",
        F.date_format(date_from_key("date_key"), "yyyy-MM-dd").alias("order_date"),
        "customer_key",
        "product_key",
        "sales_rep_key",
        "quantity",
        "unit_price",
        "net_amount",
    )


