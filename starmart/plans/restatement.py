"""How late deliveries restate the revenue of closed months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.rules import blank_minus, money
from starmart.operators.calendar import ORDER_SPAN
from starmart.operators.facts import resolve_orders, split_resolved
from starmart.operators.staging import preference, staged_fields, typed_orders
from starmart.plans.sqlparts import PARSED, STAGING_ORDER


def revenue_restatement_by_month(raw: DataFrame, customers: DataFrame, products: DataFrame, span=ORDER_SPAN) -> DataFrame:
    """Net revenue per order month as known at each later month's end, beside the final one.

    What is known at a month's end is the fact built from the rows exported until then. The
    fact is not rebuilt for every month: each order id's preferred row is followed through
    the months in which it changes, adds its amount when it arrives and takes it back when
    another row replaces it. Rows are reduced to one per id and export month first.
    """
    export_day = F.date_from_unix_date(F.floor(F.unix_seconds("exported_at") / 86400).cast("int"))
    typed = typed_orders(raw).withColumn("since", F.trunc(export_day, "month"))
    monthly = typed.groupBy("stage_key", "since").agg(F.min(preference(typed)).alias("row"))
    in_time = Window.partitionBy("stage_key").orderBy("since")
    known = monthly.withColumn("row", F.min("row").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    changed = known.withColumn("old", F.lag("row").over(in_time)).where("old is null or old <> row")
    versions = changed.select(
        "since", F.lead("since").over(in_time).alias("until"), *staged_fields("row")
    )
    accepted, _ = split_resolved(resolve_orders(versions, customers, products), [])
    steps = F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign")))
    changes = (
        accepted.where(F.col("order_date").between(*span))
        .select(F.trunc("order_date", "month").alias("order_month"), "net_amount", F.inline(steps))
        .where("at is not null and net_amount is not null")
        .groupBy("order_month", "at")
        .agg(F.sum(F.col("net_amount") * F.col("sign")).alias("amount"), F.sum("sign").alias("lines"))
    )
    first, last = (dt.date(d.year, d.month, 1) for d in span)
    month = F.expr("interval 1 month")
    cells = (
        raw.sparkSession.range(1)
        .select(F.explode(F.sequence(F.lit(first), F.lit(last), month)).alias("order_month"))
        .select("order_month", F.explode(F.sequence(F.col("order_month"), F.lit(last), month)).alias("known_month"))
    )
    so_far = F.col("at") <= F.col("known_month")
    revenue = lambda when: money(F.when(F.sum(F.when(when, F.col("lines"))) > 0, F.sum(F.when(when, F.col("amount")))))
    return (
        cells.join(changes, "order_month", "left")
        .groupBy("order_month", "known_month")
        .agg(revenue(so_far).alias("known_revenue"), revenue(F.lit(True)).alias("final_revenue"))
        .select(
            F.year("order_month").cast("bigint").alias("year"),
            F.month("order_month").cast("bigint").alias("month_num"),
            F.last_day("known_month").alias("known_at"),
            "known_revenue",
            "final_revenue",
            money(blank_minus("final_revenue", "known_revenue")).alias("restatement"),
        )
    )


REVENUE_RESTATEMENT_BY_MONTH_SQL = f"""
WITH {PARSED},
months AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS m),
ends AS (SELECT last_day(m) AS known_at FROM months UNION ALL SELECT DATE '9999-12-31'),
known AS (
  SELECT e.known_at, p.*, ROW_NUMBER() OVER (PARTITION BY e.known_at, k ORDER BY {STAGING_ORDER}) AS rn
  FROM ends e JOIN parsed p ON CAST(p.exported_at AS DATE) <= e.known_at
), revenue AS (
  SELECT s.known_at, CAST(date_trunc('month', s.order_date) AS DATE) AS m, SUM(s.net_amount) AS n
  FROM known s JOIN customer_extract c ON c.customer_key = s.customer_key JOIN product_catalog p ON p.product_key = s.product_key
  WHERE s.rn = 1 AND s.order_id IS NOT NULL GROUP BY 1, 2
)
SELECT CAST(year(o.m) AS BIGINT) AS year, CAST(month(o.m) AS BIGINT) AS month_num, last_day(k.m) AS known_at,
       CAST(a.n AS DECIMAL(38,2)) AS known_revenue, CAST(f.n AS DECIMAL(38,2)) AS final_revenue,
       CAST(CASE WHEN a.n IS NOT NULL OR f.n IS NOT NULL THEN coalesce(f.n, 0) - coalesce(a.n, 0) END AS DECIMAL(38,2)) AS restatement
FROM months o JOIN months k ON k.m >= o.m
LEFT JOIN revenue a ON a.m = o.m AND a.known_at = last_day(k.m)
LEFT JOIN revenue f ON f.m = o.m AND f.known_at = DATE '9999-12-31'
"""
