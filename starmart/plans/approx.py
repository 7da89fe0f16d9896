"""Approximate and statistical reports: sketches and a seasonal forecast.

Sketch aggregates (HyperLogLog++ distinct counts, Greenwald-Khanna quantiles) merge
partial results from every task, so they stay one pass and bounded in memory however
large a group is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.parsing import safe_iso_date, trim_ws
from starmart.functions.rules import money
from starmart.operators.calendar import ORDER_SPAN, facts_in_span, month_index
from starmart.plans.time_measures import monthly_net


def approx_distinct_customers_by_month(fact: DataFrame, rsd: float = 0.01, span=ORDER_SPAN) -> DataFrame:
    """Estimated distinct buying customers per month (relative standard deviation `rsd`)."""
    lines = facts_in_span(fact, *span)
    return (
        lines.groupBy(
            F.year("order_day").cast("bigint").alias("year"), F.month("order_day").cast("bigint").alias("month_num")
        )
        .agg(F.approx_count_distinct("customer_key", rsd).cast("double").alias("approx_customers"))
        .orderBy("year", "month_num")
    )


def approx_line_value_quantiles(fact: DataFrame, products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line net amount per category;
    rank error is at most 1/accuracy of the category's lines."""
    lines = fact.where(F.col("net_amount").isNotNull()).join(products.select("product_key", "category"), "product_key")
    q = F.percentile_approx("net_amount", [0.5, 0.9, 0.99], accuracy)
    return lines.groupBy("category").agg(q.alias("q")).select(
        "category",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def monthly_revenue_forecast(
    fact: DataFrame, regions: DataFrame, horizon: int = 12, span=ORDER_SPAN
) -> DataFrame:
    """Forecast of monthly net revenue per continent for the `horizon` months after the
    span: a least-squares linear trend over the dense month series (a month without
    sales counts as 0) times a seasonal factor per calendar month, the mean ratio of
    actual to trend for that month. Fit and forecast are aggregates and joins over the
    per-continent month series, which has one row per continent and month."""
    first = dt.date(span[0].year, span[0].month, 1)
    last = dt.date(span[1].year, span[1].month, 1)
    sales = monthly_net(fact.join(regions.select("region_key", "continent"), "region_key"), span, ["continent"])
    spine = regions.select("continent").distinct().select(
        "continent", F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("month_start")
    )
    t0 = first.year * 12 + first.month - 1
    series = spine.join(sales, ["continent", "month_start"], "left").select(
        "continent",
        (month_index(F.col("month_start")) - F.lit(t0)).cast("double").alias("t"),
        F.month("month_start").alias("moy"),
        F.coalesce(F.col("net_revenue"), F.lit(0)).cast("double").alias("y"),
    )
    fit = series.groupBy("continent").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum("t").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fit = fit.select("continent", slope.alias("slope"), "n", "st", "sy").select(
        "continent", "slope", ((F.col("sy") - F.col("slope") * F.col("st")) / F.col("n")).alias("intercept")
    )
    trend = F.col("intercept") + F.col("slope") * F.col("t")
    seasonal = (
        series.join(fit, "continent")
        .where(trend > 0)
        .groupBy("continent", "moy")
        .agg(F.avg(F.col("y") / trend).alias("seasonal_factor"))
    )
    steps = fit.select(
        "continent", "slope", "intercept", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    )
    last_t = (last.year * 12 + last.month - 1) - t0
    future = steps.select(
        "continent",
        "slope",
        "intercept",
        (F.lit(float(last_t)) + F.col("step")).alias("t"),
        F.add_months(F.lit(last), F.col("step")).alias("month_start"),
    ).withColumn("moy", F.month("month_start"))
    forecast = future.join(seasonal, ["continent", "moy"], "left").select(
        "continent",
        F.year("month_start").cast("bigint").alias("year"),
        F.month("month_start").cast("bigint").alias("month_num"),
        (F.col("intercept") + F.col("slope") * F.col("t")).alias("trend_revenue"),
        F.coalesce(F.col("seasonal_factor"), F.lit(1.0)).alias("seasonal_factor"),
    )
    return forecast.select(
        "continent",
        "year",
        "month_num",
        money(F.round((F.col("trend_revenue") * F.col("seasonal_factor")).cast("decimal(38,6)"), 2)).alias(
            "forecast_net_revenue"
        ),
        "trend_revenue",
        "seasonal_factor",
    ).orderBy("continent", "year", "month_num")


def export_file_audit(raw: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per delivered export file: rows, distinct trimmed ids, verbatim repeats and rows
    whose order date is more than `late_after_days` before the file's UTC export day.

    Rows are first collapsed to (distinct row, copies) with a combining aggregate.
    """
    rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    export_day = F.date_from_unix_date(F.floor(F.col("exported_at").cast("long") / 86400).cast("int"))
    late = F.datediff(export_day, safe_iso_date("order_date")) > late_after_days
    return rows.groupBy("source_file").agg(
        F.max("exported_at").alias("exported_at"),
        F.sum("_copies").cast("bigint").alias("row_count"),
        F.count_distinct(trim_ws("order_id")).cast("bigint").alias("distinct_ids"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.coalesce(F.sum(F.when(late, F.col("_copies"))), F.lit(0)).cast("bigint").alias("late_rows"),
    )


EXPORT_FILE_AUDIT_SQL = r"""
WITH t AS (
  SELECT *, trim(order_date, ' ' || chr(9) || chr(13) || chr(10)) AS td,
         trim(order_id, ' ' || chr(9) || chr(13) || chr(10)) AS tid
  FROM order_export_raw
), p AS (
  SELECT *, CASE WHEN regexp_full_match(td, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(td AS DATE) END AS d FROM t
)
SELECT source_file, max(exported_at) AS exported_at, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(DISTINCT tid) AS BIGINT) AS distinct_ids,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_export_raw) x
                        WHERE x.source_file = p.source_file) AS BIGINT) AS repeated_rows,
       CAST(COUNT(*) FILTER (WHERE date_diff('day', d, CAST(timezone('UTC', exported_at) AS DATE)) > 30) AS BIGINT)
         AS late_rows
FROM p GROUP BY source_file
"""


# Lateness bands by days between the order date and the UTC export day: (label, most days).
LATENESS_BANDS = [("same day", 0), ("1-30 days", 30), ("31-90 days", 90)]


def export_lateness_profile(raw: DataFrame) -> DataFrame:
    """Delivered rows per export month by how late they arrived after their order date;
    rows without a valid order date form their own band."""
    export_day = F.date_from_unix_date(F.floor(F.col("exported_at").cast("long") / 86400).cast("int"))
    lag = F.datediff(export_day, safe_iso_date("order_date"))
    band = F.when(lag.isNull(), F.lit("no valid date"))
    for label, most in LATENESS_BANDS:
        band = band.when(lag <= most, F.lit(label))
    band = band.otherwise(F.lit("over 90 days"))
    return (
        raw.groupBy(
            F.year(export_day).cast("bigint").alias("export_year"),
            F.month(export_day).cast("bigint").alias("export_month"),
            band.alias("lateness"),
        )
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .orderBy("export_year", "export_month", "lateness")
    )


EXPORT_LATENESS_PROFILE_SQL = r"""
WITH t AS (
  SELECT CAST(timezone('UTC', exported_at) AS DATE) AS export_day,
         trim(order_date, ' ' || chr(9) || chr(13) || chr(10)) AS td
  FROM order_export_raw
), p AS (
  SELECT export_day,
         date_diff('day', CASE WHEN regexp_full_match(td, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(td AS DATE) END,
                   export_day) AS lag
  FROM t
)
SELECT CAST(year(export_day) AS BIGINT) AS export_year, CAST(month(export_day) AS BIGINT) AS export_month,
       CASE WHEN lag IS NULL THEN 'no valid date' WHEN lag <= 0 THEN 'same day' WHEN lag <= 30 THEN '1-30 days'
            WHEN lag <= 90 THEN '31-90 days' ELSE 'over 90 days' END AS lateness,
       CAST(COUNT(*) AS BIGINT) AS row_count
FROM p GROUP BY 1, 2, 3
"""
