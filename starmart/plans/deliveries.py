"""One warehouse kept current by deliveries, run by run.

A run takes what was delivered in its period and leaves the warehouse as a full load of
everything delivered so far would. Staging keeps the preferred row of each order id, and the
better of two rows stays the better one, so only the rows preferred so far are read again.
All tables of a run are published together, with the run's name: after a stop the next call
goes on with the first run that is not published, and a run that is does nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.rules import money
from starmart.operators import dimensions, staging
from starmart.plans.history import EXTRACT_AS_OF
from starmart.plans.load import load_checked_fact
from starmart.plans.sqlparts import STAGED
from starmart.schemas import DIM_CUSTOMER_SCD2, STG_ORDERS_CLEAN
from starmart.sources.warehouse import Warehouse

QUARTERS = [(dt.date(y, q, 1), dt.date(y + q // 10, (q + 2) % 12 + 1, 1)) for y in (2023, 2024, 2025) for q in (1, 4, 7, 10)]


def merge_staged(wh: Warehouse, delivered: DataFrame) -> DataFrame:
    """Merges delivered raw order rows into the staging table and its quality report."""
    typed = staging.typed_orders(delivered)
    best = typed.groupBy("stage_key").agg(F.min(staging.preference(typed)).alias("w"))
    if "preferred_orders" in wh.tables:
        best = wh.read("preferred_orders").unionByName(best).groupBy("stage_key").agg(F.min("w").alias("w"))
    wh.replace(best, "preferred_orders")
    wh.replace(wh.read("preferred_orders").select(*staging.staged_fields()), "stg_orders_clean")
    staged = wh.read("stg_orders_clean", STG_ORDERS_CLEAN)
    wh.replace(staging.staging_quality(staged), "staging_quality_report")
    return staged


def apply_batches(wh: Warehouse, batches: DataFrame) -> DataFrame:
    """Applies customer batches (as_of, then the attributes) to the history table, by date; every
    batch must be newer than those applied before. Returns the history."""
    for (day,) in batches.select("as_of").distinct().orderBy("as_of").collect():
        known = wh.read("dim_customer_scd2", DIM_CUSTOMER_SCD2) if "dim_customer_scd2" in wh.tables else dimensions.empty_history(wh.spark)
        batch = batches.where(F.col("as_of") == F.lit(day))
        wh.append(dimensions.prepare_batches(batch)[1].withColumnRenamed("as_of", "batch_date"), "customer_batch_conflicts")
        wh.replace(dimensions.scd2_apply(known, batch, day), "dim_customer_scd2")
    return wh.read("dim_customer_scd2", DIM_CUSTOMER_SCD2)


def load_periods(
    wh: Warehouse, raw: DataFrame, extract: DataFrame, batches: DataFrame, products: DataFrame, reps: DataFrame, periods: list[tuple[dt.date, dt.date]] = QUARTERS
) -> DataFrame:
    """Runs the load once for each period (first day, day after the last, in UTC) that the warehouse has
    not seen, oldest first. Returns the log: one row per run with the state it left."""
    rows = batches.select(F.col("batch_date").alias("as_of"), "customer_key", *dimensions.ATTRIBUTES)
    first = extract.select(F.lit(EXTRACT_AS_OF).alias("as_of"), "customer_key", *dimensions.ATTRIBUTES)
    instant = lambda day: F.timestamp_seconds(F.lit(int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())))
    for start, end in periods:
        run = f"{start} to {end}"
        if run in wh.runs:
            continue
        delivered = raw.where((F.col("exported_at") >= instant(start)) & (F.col("exported_at") < instant(end)))
        staged = merge_staged(wh, delivered)
        if "dim_customer_scd2" not in wh.tables:
            apply_batches(wh, first)
        history = apply_batches(wh, rows.where((F.col("as_of") >= F.lit(start)) & (F.col("as_of") < F.lit(end))))
        fact = load_checked_fact(wh, staged, extract, products, reps)
        count = lambda df: df.agg(F.count("*")).scalar()
        state = wh.spark.range(1).select(
            F.lit(end - dt.timedelta(days=1)).alias("run_date"), count(delivered).alias("delivered_rows"), count(staged).alias("staged_rows"),
            count(wh.read("stg_orders_rejected")).alias("rejected_rows"), count(fact).alias("fact_rows"),
            fact.agg(money(F.sum("net_amount"))).scalar().alias("net_revenue"), count(history).alias("customer_versions"),
        )
        wh.append(state, "run_log")
        wh.commit(run)
    return wh.read("run_log")


def _quarter_sql(end: str) -> str:
    staged = STAGED.replace("FROM order_export_raw", f"FROM (SELECT * FROM order_export_raw WHERE exported_at < DATE '{end}' AND exported_at >= DATE '2023-01-01')")
    return f"""(WITH {staged}
SELECT DATE '{end}' - 1 AS run_date,
       (SELECT COUNT(*) FROM order_export_raw WHERE exported_at >= DATE '{end}' - INTERVAL 3 MONTH AND exported_at < DATE '{end}') AS delivered_rows,
       (SELECT COUNT(*) FROM staged) AS staged_rows, (SELECT COUNT(*) FROM resolved WHERE len(reasons) > 0) AS rejected_rows,
       (SELECT COUNT(*) FROM built) AS fact_rows, (SELECT CAST(SUM(net_amount) AS DECIMAL(38,2)) FROM built) AS net_revenue)"""


QUARTERLY_LOADS_SQL = " UNION ALL ".join(_quarter_sql(str(end)) for _, end in QUARTERS)
