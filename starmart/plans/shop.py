"""The web shop's order lines in the warehouse fact, so that reports cover both sales channels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_from_key
from starmart.operators import facts, quality
from starmart.plans.load import LOAD_FACT_EXTRACT_SQL, month_key, read_fact
from starmart.schemas import SHOP_SALES
from starmart.sources.warehouse import Warehouse

#: The rep of a line that nobody sold; the fact requires a value.
NO_REP = 0


def all_customers(customers: DataFrame, shoppers: DataFrame) -> DataFrame:
    """The customers of both channels. A key in both tables goes by `customers`."""
    return customers.unionByName(shoppers.join(customers.select("customer_key"), "customer_key", "left_anti"))


def load_shop_sales(wh: Warehouse, shop: DataFrame, customers: DataFrame, shoppers: DataFrame, products: DataFrame) -> DataFrame:
    """Adds shop lines to the fact table of `wh` and returns the whole fact.

    Equal rows of `shop` are one line, which is added once, however often it is delivered.
    Lines without a real day, a known customer or a known product go to quarantine, and may
    load later, when their customer or product is known. Lines, customers and quarantine are
    published together, after the new lines have passed the integrity gate. Only months with
    new lines get files; those of the fact so far stay as they are.
    """
    wh.replace(all_customers(customers, shoppers), "dim_customer")
    known = wh.read("dim_customer")
    sales = shop.select(*SHOP_SALES.fieldNames())
    new = sales.subtract(wh.read("shop_lines")) if "shop_lines" in wh.tables else sales.distinct()
    prices = products.select("product_key", F.col("unit_list_price").alias("unit_price"))
    staged = new.withColumns({"order_date": date_from_key("date_key"), "sales_rep_key": F.lit(NO_REP).cast("bigint")}).join(prices, "product_key", "left")
    wh.replace(facts.resolve_orders(staged, known, products), "shop_lines_resolved")
    accepted, rejected = facts.split_resolved(wh.read("shop_lines_resolved"), SHOP_SALES.fieldNames())
    wh.replace(rejected, "shop_sales_quarantine")
    wh.replace(facts.fact_lines(accepted), "shop_lines_candidate")
    candidate = wh.read("shop_lines_candidate")
    quality.enforce_gate(quality.load_gate(candidate, known, products))
    wh.append(candidate.withColumn("month_key", month_key()).repartitionByRange("month_key", "customer_key", "product_key"), "fact_sales")
    wh.append(accepted.select(*SHOP_SALES.fieldNames()), "shop_lines")
    wh.commit("shop sales")
    return read_fact(wh)


LOAD_SHOP_SALES_SQL = f"""
WITH c AS (
  SELECT customer_key, region_key FROM customer_extract
  UNION ALL SELECT customer_key, region_key FROM shop_customers WHERE customer_key NOT IN (SELECT customer_key FROM customer_extract)
)
{LOAD_FACT_EXTRACT_SQL}
UNION ALL
SELECT order_id, date_key, s.customer_key, s.product_key, 0, c.region_key, quantity, unit_list_price,
       CAST(quantity * unit_list_price AS DECIMAL(18,2)), CAST(quantity * unit_list_price - net_amount AS DECIMAL(18,2)),
       net_amount, CAST(ROUND(net_amount * 0.45, 2) AS DECIMAL(18,2))
FROM (SELECT DISTINCT * FROM shop_sales) s JOIN c ON c.customer_key = s.customer_key JOIN product_catalog p ON p.product_key = s.product_key
WHERE strftime(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(date_key AS VARCHAR)
"""
