"""Merging export files into the warehouse fact, and the monthly summary that follows it.

The fact is the extract it started from, without the lines whose order id a loaded export line
has, plus those export lines. A later file can take a line back, and then the starting line
returns, so the fact is made up of two tables: starting lines and export lines. A merge keeps the
preferred row of each order id in its files, and writes new versions only of the months in which
lines come, go or return, in the table where they do. The summary is refreshed for these months.
Everything, the list of merged files included, is published by one commit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.rules import money
from starmart.operators import facts, staging
from starmart.plans.load import INCREMENTAL_FACT_MERGE_SQL, month_key, read_fact
from starmart.schemas import FACT_COLUMNS
from starmart.sources.warehouse import Warehouse

SUMS = {"gross_revenue": "gross_amount", "total_discount": "discount_amount", "net_revenue": "net_amount", "total_cost": "cost_amount"}


def monthly_summary(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Line count and sums per month, region, product category and customer segment; lines of unknown
    products or customers have no category or segment. `fact` has its month_key."""
    # Few lines share month, customer and product, so summing before the join would move as many rows, and wider ones.
    named = fact.join(products.select("product_key", "category"), "product_key", "left").join(customers.select("customer_key", "segment"), "customer_key", "left")
    total = named.groupBy("month_key", "region_key", "category", "segment").agg(
        F.count("*").alias("line_count"), F.sum("quantity").alias("quantity"), *(F.sum(c).alias(name) for name, c in SUMS.items())
    )
    return total.select(
        F.floor(F.col("month_key") / 100).cast("bigint").alias("year"), (F.col("month_key") % 100).alias("month_num"), "region_key", "category", "segment",
        "line_count", "quantity", *(money(c).alias(c) for c in SUMS), "month_key",
    )


def _refresh_summary(wh: Warehouse, lines: str, months: list, customers: DataFrame, products: DataFrame) -> None:
    """Sums up these months of one of the two tables that make up the fact."""
    wh.replace_parts(monthly_summary(wh.read(lines).where(F.col("month_key").isin(months)), customers, products), f"{lines}_summary", "month_key", months)


def start_fact(wh: Warehouse, extract: DataFrame, customers: DataFrame, products: DataFrame) -> None:
    """Loads the extract that export files are merged into, once; rows without a required column stay out."""
    if "fact_start" in wh.tables:
        return
    loaded, rejected = facts.require_keys(extract.select(*FACT_COLUMNS))
    wh.replace(rejected, "fact_sales_quarantine")
    wh.replace(loaded.withColumn("month_key", month_key()), "fact_start", "month_key")
    wh.combine(["fact_start"], "start_lines")
    wh.combine(["fact_start"], "fact_sales")
    wh.replace(monthly_summary(wh.read("start_lines"), customers, products), "start_lines_summary", "month_key")
    wh.combine(["start_lines_summary"], "sales_mart")
    wh.commit("start")


def _merge(wh: Warehouse, raw: DataFrame, customers: DataFrame, products: DataFrame) -> None:
    typed = staging.typed_orders(raw)
    rows = typed.select("stage_key", staging.preference(typed).alias("w"), F.lit(True).alias("arrived"))
    known = ["order_rows"] if "order_rows" in wh.tables else []
    for table in known:
        rows = rows.unionByName(wh.read(table).withColumn("arrived", F.lit(False)))
    best = rows.groupBy("stage_key").agg(F.min("w").alias("w"), F.max("arrived").alias("arrived"))
    wh.replace(best.where("arrived").drop("arrived"), "merge_batch")
    wh.combine([*known, "merge_batch"], "order_rows")
    batch = wh.read("merge_batch")
    accepted, _ = facts.split_resolved(facts.resolve_orders(batch.select("stage_key", *staging.staged_fields()), customers, products), [])
    wh.replace(facts.fact_lines(accepted, extra=["stage_key"]).withColumn("month_key", month_key()), "merge_lines")

    new = wh.read("merge_lines")
    lines = wh.read("order_lines") if "order_lines" in wh.tables else new.limit(0)
    places = ["stage_key", "order_id", "month_key"]
    wh.replace(lines.select(*places).join(batch.select("stage_key"), "stage_key", "left_semi"), "merge_gone")
    gone = wh.read("merge_gone")
    changed = gone.unionByName(new.select(*places))
    months = lambda df: sorted(r[0] for r in df.select("month_key").distinct().collect())
    own = months(changed)
    kept = lines.where(F.col("month_key").isin(own)).join(gone.select("stage_key"), "stage_key", "left_anti")
    wh.replace_parts(kept.unionByName(new), "order_lines", "month_key", own)
    _refresh_summary(wh, "order_lines", own, customers, products)

    # Starting lines are written again only in months where some give way or return.
    start = wh.read("fact_start")
    moved = months(start.select("order_id", "month_key").join(changed.select("order_id"), "order_id", "left_semi"))
    if moved:
        rest = start.where(F.col("month_key").isin(moved)).join(wh.read("order_lines").select("order_id"), "order_id", "left_anti")
        wh.replace_parts(rest, "start_lines", "month_key", moved)
        _refresh_summary(wh, "start_lines", moved, customers, products)
    wh.combine(["start_lines", "order_lines"], "fact_sales")

    touched = sorted({*own, *moved})
    wh.combine(["start_lines_summary", "order_lines_summary"], "merge_summaries")
    both = wh.read("merge_summaries")
    sums = ["line_count", "quantity", *SUMS]
    total = both.where(F.col("month_key").isin(touched)).groupBy(*(c for c in both.columns if c not in sums)).agg(*(F.sum(c).alias(c) for c in sums))
    wh.replace_parts(total.select(*both.columns), "sales_mart", "month_key", touched)


def merge_files(wh: Warehouse, extract: DataFrame, raw: DataFrame, customers: DataFrame, products: DataFrame, run_of: Column) -> DataFrame:
    """Merges every export file that the warehouse has not merged yet, oldest run first, and returns the
    fact. `run_of` names the run of a file from its `exported_at`; however files are grouped, the result is
    the same. After a stop the next call goes on with the first run that is not published."""
    start_fact(wh, extract, customers, products)
    files = raw.groupBy("source_file").agg(F.max("exported_at").alias("exported_at"), F.min("exported_at").alias("since")).withColumn("run", run_of)
    if "merged_files" in wh.tables:
        files = files.join(wh.read("merged_files").select("source_file"), "source_file", "left_anti")
    runs = files.groupBy("run").agg(F.min("exported_at").alias("first"), F.min("since").alias("since"), F.max("exported_at").alias("until"))
    for run, since, until in runs.orderBy("first").select("run", "since", "until").collect():
        some = files.where(F.col("run") == run).drop("since")
        # No row outside these times is in a file of the run, so the join need not move it.
        near = raw.where(F.col("exported_at").isNull() | F.col("exported_at").between(since, until))
        _merge(wh, near.join(some.select("source_file"), "source_file", "left_semi"), customers, products)
        wh.append(some, "merged_files")
        wh.commit(f"merge {run}")
    return read_fact(wh)


SALES_MART_SQL = f"""
SELECT CAST(date_key // 10000 AS BIGINT) AS year, CAST(date_key // 100 % 100 AS BIGINT) AS month_num, f.region_key, category, segment,
       CAST(COUNT(*) AS BIGINT) AS line_count, CAST(SUM(quantity) AS BIGINT) AS quantity,
       CAST(SUM(gross_amount) AS DECIMAL(38,2)) AS gross_revenue, CAST(SUM(discount_amount) AS DECIMAL(38,2)) AS total_discount,
       CAST(SUM(net_amount) AS DECIMAL(38,2)) AS net_revenue, CAST(SUM(cost_amount) AS DECIMAL(38,2)) AS total_cost
FROM ({INCREMENTAL_FACT_MERGE_SQL}) f
LEFT JOIN product_catalog p ON p.product_key = f.product_key LEFT JOIN customer_extract c ON c.customer_key = f.customer_key
GROUP BY ALL
"""
