"""Data quality checks: orphans, required columns, grain and reconciliation.

Checks count rows, not keys, so the fact is first aggregated to one row per key value
(a combining aggregate), and only those counts meet the dimension in an anti join.
A NULL key matches nothing and therefore counts as an orphan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_from_key
from starmart.schemas import FACT_REQUIRED


class QualityGateError(RuntimeError):
    """Raised when a load must not be published."""


def orphan_count(df: DataFrame, key: str, dim: DataFrame, dim_key: str | None = None) -> DataFrame:
    """One row, `row_count`: rows of `df` whose `key` is NULL or absent from `dim`."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    keys = dim.select(F.col(dim_key or key).alias(key)).distinct()
    missing = per_key.join(keys, key, "left_anti")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"))


def orphan_report(checks: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Stacks (issue, rows, key, dimension, dimension key) checks; zero counts listed."""
    parts = [
        orphan_count(df, key, dim, dim_key).select(F.lit(issue).alias("issue"), "row_count")
        for issue, df, key, dim, dim_key in checks
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_orphan_report(fact: DataFrame, customers: DataFrame, products: DataFrame, reps: DataFrame) -> DataFrame:
    """Fact rows with an orphaned customer, product or sales rep key."""
    return orphan_report(
        [
            ("orphaned_customer_key", fact, "customer_key", customers, "customer_key"),
            ("orphaned_product_key", fact, "product_key", products, "product_key"),
            ("orphaned_sales_rep_key", fact, "sales_rep_key", reps, "sales_rep_key"),
        ]
    )


def load_gate(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row: orphan_rows (customer orphans plus product orphans) and passed."""
    report = orphan_report(
        [
            ("orphaned_customer_key", fact, "customer_key", customers, "customer_key"),
            ("orphaned_product_key", fact, "product_key", products, "product_key"),
        ]
    )
    return gate_of_report(report)


def gate_of_report(report: DataFrame) -> DataFrame:
    """The load gate of a fact whose orphan report is known. Unknown sales reps do not hold a load back."""
    counted = F.when(F.col("issue") != "orphaned_sales_rep_key", F.col("row_count"))
    total = report.agg(F.sum(counted).cast("bigint").alias("orphan_rows"))
    return total.select((F.col("orphan_rows") == 0).alias("passed"), "orphan_rows")


def enforce_gate(gate: DataFrame) -> dict:
    """Reads the one-row gate decision and raises when the load must not be published."""
    row = gate.first()
    if not row["passed"]:
        raise QualityGateError(f"fact load failed its integrity gate: {row['orphan_rows']} orphaned rows")
    return row.asDict()


def not_null_violations(df: DataFrame, cols: list[str] = FACT_REQUIRED) -> DataFrame:
    """One row per required column with the number of NULLs in it, zeros included."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in cols])
    return counts.unpivot([], cols, "column_name", "null_count")


def grain_violations(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Keys held by more than one row, with row and distinct-row counts.

    Keys are counted first, on the key column alone; whole rows are compared only for the
    few keys that repeat.
    """
    repeated = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    rows = df.join(repeated.select(key), key, "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return rows.groupBy(key).agg(
        F.sum("_copies").cast("bigint").alias("row_count"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows")
    )


def batch_key_conflicts(batches: DataFrame, keys: list[str] = ("batch_date", "customer_key")) -> DataFrame:
    """Keys appearing more than once within one batch; conflicting when rows differ."""
    keys = list(keys)
    rows = batches.groupBy(*batches.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = rows.groupBy(*keys).agg(
        F.sum("_copies").cast("bigint").alias("row_count"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows")
    )
    return per_key.where(F.col("row_count") > 1).withColumn("conflicting", F.col("distinct_rows") > 1)


def dimension_orphan_report(
    fact: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    reps: DataFrame,
    regions: DataFrame,
    span,
) -> DataFrame:
    """Every foreign key among the fact and dimensions checked against its dimension,
    and fact dates checked to be real days inside the calendar span."""
    lo = span[0].year * 10000 + span[0].month * 100 + span[0].day
    hi = span[1].year * 10000 + span[1].month * 100 + span[1].day
    per_date = fact.groupBy("date_key").agg(F.count(F.lit(1)).alias("n"))
    good_date = F.col("date_key").between(lo, hi) & date_from_key("date_key").isNotNull()
    bad_dates = per_date.where(~F.coalesce(good_date, F.lit(False))).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count")
    )
    keyed = orphan_report(
        [
            ("fact.customer_key", fact, "customer_key", customers, "customer_key"),
            ("fact.product_key", fact, "product_key", products, "product_key"),
            ("fact.sales_rep_key", fact, "sales_rep_key", reps, "sales_rep_key"),
            ("fact.region_key", fact, "region_key", regions, "region_key"),
        ]
    )
    dims = orphan_report(
        [
            ("customer.region_key", customers, "region_key", regions, "region_key"),
            ("rep.region_key", reps, "region_key", regions, "region_key"),
        ]
    )
    return keyed.unionByName(bad_dates.select(F.lit("fact.date_key").alias("issue"), "row_count")).unionByName(dims)


def reconcile(a: DataFrame, b: DataFrame, keys: list[str], pairs: list[tuple[str, str]]) -> DataFrame:
    """Full outer join of two results on `keys` (NULL equal to NULL); `matches` is true
    when every (a column, b column) pair is equal and both sides exist."""
    left = a.withColumn("_in_a", F.lit(True))
    right = b.select(*[F.col(c).alias(f"_b_{c}") for c in keys], *[c for c in b.columns if c not in keys]).withColumn(
        "_in_b", F.lit(True)
    )
    cond = [left[c].eqNullSafe(right[f"_b_{c}"]) for c in keys]
    joined = left.join(right, cond, "full_outer")
    same = F.col("_in_a").isNotNull() & F.col("_in_b").isNotNull()
    for x, y in pairs:
        same = same & F.coalesce(F.col(x).eqNullSafe(F.col(y)), F.lit(False))
    key_cols = []
    for c in keys:
        # A key that is NULL on the side that has the row stays NULL.
        key_cols.append(F.when(F.col("_in_a").isNotNull(), F.col(c)).otherwise(F.col(f"_b_{c}")).alias(c))
    value_cols = [c for p in pairs for c in p]
    return joined.select(*key_cols, *value_cols, same.alias("matches"))
