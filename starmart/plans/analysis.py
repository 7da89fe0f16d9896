"""The five business queries of the sales warehouse.

Each takes DataFrames and returns a DataFrame ordered as the report shows it. Where the
measures are additive, growing dimensions (customers, reps) are joined after the fact is
aggregated to their key, so the join shuffles one row per key instead of every line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_name
from starmart.functions.rules import exact_round_ratio, round_money
from starmart.operators.calendar import ORDER_SPAN, facts_in_span
from starmart.plans.sqlparts import FACT_DAYS


def fiscal_year_bounds(fiscal_year: int, start_month: int = 4) -> tuple[dt.date, dt.date]:
    """First and last day of the fiscal year that starts in `fiscal_year`."""
    first = dt.date(fiscal_year, start_month, 1)
    next_first = dt.date(fiscal_year + 1, start_month, 1)
    return first, next_first - dt.timedelta(days=1)


def revenue_margin_by_region(fact: DataFrame, regions: DataFrame, fiscal_year: int = 2025) -> DataFrame:
    """Net revenue, gross margin and margin percent by continent and country.

    The margin sums net − cost only over lines where both are known; the percentage is
    the unrounded margin over the unrounded revenue, to one decimal, NULL at zero revenue.
    """
    first, last = fiscal_year_bounds(fiscal_year)
    lines = facts_in_span(fact, first, last)
    by_region = lines.groupBy("region_key").agg(
        F.sum("net_amount").alias("net"),
        F.sum(F.col("net_amount") - F.col("cost_amount")).alias("margin"),
    )
    grouped = by_region.join(regions, "region_key").groupBy("continent", "country").agg(
        F.sum("net").alias("net"), F.sum("margin").alias("margin")
    )
    return grouped.select(
        "continent",
        "country",
        round_money("net").alias("net_revenue"),
        round_money("margin").alias("gross_margin"),
        exact_round_ratio(F.col("margin") * 100, F.col("net"), 1).cast("double").alias("margin_pct"),
    ).orderBy(F.desc("net_revenue"))


REVENUE_MARGIN_BY_REGION_SQL = f"""
WITH {FACT_DAYS}
SELECT g.continent, g.country,
       CAST(ROUND(SUM(f.net_amount), 2) AS DECIMAL(38,2)) AS net_revenue,
       CAST(ROUND(SUM(f.net_amount - f.cost_amount), 2) AS DECIMAL(38,2)) AS gross_margin,
       CAST(ROUND(SUM(f.net_amount - f.cost_amount) * 100 / NULLIF(SUM(f.net_amount), 0), 1) AS DOUBLE)
         AS margin_pct
FROM fd f JOIN geo_regions g ON f.region_key = g.region_key
WHERE f.d BETWEEN DATE '2025-04-01' AND DATE '2026-03-31'
GROUP BY g.continent, g.country
ORDER BY net_revenue DESC
"""


def top_sales_reps(fact: DataFrame, reps: DataFrame, k: int = 10) -> DataFrame:
    """The k rep (name, title) groups with the highest net revenue, with their rank.

    The rank of a top-k row only depends on groups with a larger sum, all of which are
    themselves in the top k, so ranking after the limit is exact and the window runs on
    k rows instead of every group.
    """
    per_rep = fact.groupBy("sales_rep_key").agg(F.sum("net_amount").alias("net"))
    groups = (
        per_rep.join(reps.select("sales_rep_key", "rep_name", "title"), "sales_rep_key")
        .groupBy("rep_name", "title")
        .agg(F.sum("net").alias("net"))
    )
    top = groups.orderBy(F.desc_nulls_last("net"), "rep_name", "title").limit(k)
    ranked = top.withColumn("revenue_rank", F.rank().over(Window.orderBy(F.desc_nulls_last("net"))))
    return ranked.select(
        "rep_name",
        "title",
        round_money("net").alias("net_revenue"),
        F.col("revenue_rank").cast("int"),
    ).orderBy("revenue_rank", "rep_name", "title")


TOP_SALES_REPS_SQL = """
WITH g AS (
  SELECT r.rep_name, r.title, SUM(f.net_amount) AS s
  FROM fact_sales f JOIN sales_reps r ON f.sales_rep_key = r.sales_rep_key
  GROUP BY r.rep_name, r.title
)
SELECT rep_name, title, CAST(ROUND(s, 2) AS DECIMAL(38,2)) AS net_revenue,
       CAST(RANK() OVER (ORDER BY s DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM g
ORDER BY s DESC NULLS LAST, rep_name, title
LIMIT 10
"""


def monthly_running_total(fact: DataFrame) -> DataFrame:
    """Monthly net revenue with a running total that never resets.

    Only months with sales appear. The running window is unpartitioned, which is safe
    because it runs on the month aggregate, at most one row per month of the span.
    """
    lines = facts_in_span(fact, *ORDER_SPAN)
    months = lines.groupBy(
        F.year("order_day").cast("bigint").alias("year"),
        F.month("order_day").cast("bigint").alias("month_num"),
    ).agg(F.sum("net_amount").alias("net"))
    running = F.sum("net").over(
        Window.orderBy("year", "month_num").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return months.select(
        "year",
        "month_num",
        month_name(F.make_date("year", "month_num", F.lit(1))).alias("month_name"),
        round_money("net").alias("monthly_revenue"),
        round_money(running).alias("running_total"),
    ).orderBy("year", "month_num")


MONTHLY_RUNNING_TOTAL_SQL = f"""
WITH {FACT_DAYS},
m AS (
  SELECT year(d) AS y, month(d) AS mo, SUM(net_amount) AS s
  FROM fd WHERE d BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
  GROUP BY 1, 2
)
SELECT CAST(y AS BIGINT) AS year, CAST(mo AS BIGINT) AS month_num,
       monthname(make_date(y, mo, 1)) AS month_name,
       CAST(ROUND(s, 2) AS DECIMAL(38,2)) AS monthly_revenue,
       CAST(ROUND(SUM(s) OVER (ORDER BY y, mo ROWS UNBOUNDED PRECEDING), 2) AS DECIMAL(38,2)) AS running_total
FROM m ORDER BY y, mo
"""


def segment_category_performance(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, revenue and average line value per customer segment and product category.

    The average is per line, not per order. The distinct order count needs every order
    id to meet its segment, and an order id can be reused across customers, so the lines
    cannot be pre-aggregated per customer; only the four columns used travel through the
    joins (a hot customer's partition is split by adaptive skew-join handling).
    """
    lines = fact.select("customer_key", "product_key", "order_id", "net_amount")
    joined = lines.join(customers.select("customer_key", "segment"), "customer_key").join(
        products.select("product_key", "category"), "product_key"
    )
    grouped = joined.groupBy("segment", "category").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("net_amount").alias("net"),
        F.count("net_amount").alias("n_net"),
    )
    return grouped.select(
        "segment",
        "category",
        F.col("order_count").cast("bigint"),
        round_money("net").alias("net_revenue"),
        exact_round_ratio(F.col("net"), F.col("n_net"), 2).cast("decimal(38,2)").alias("avg_order_value"),
    ).orderBy(F.asc_nulls_first("segment"), F.desc("net_revenue"))


SEGMENT_CATEGORY_PERFORMANCE_SQL = """
WITH j AS (
  SELECT c.segment, p.category, f.order_id, f.net_amount
  FROM fact_sales f
  JOIN customer_extract c ON f.customer_key = c.customer_key
  JOIN product_catalog p ON f.product_key = p.product_key
), g AS (
  SELECT segment, category, COUNT(DISTINCT order_id) AS order_count, SUM(net_amount) AS s,
         CAST(SUM(net_amount * 100) AS HUGEINT) AS cents, COUNT(net_amount) AS n
  FROM j GROUP BY segment, category
)
SELECT segment, category, CAST(order_count AS BIGINT) AS order_count,
       CAST(ROUND(s, 2) AS DECIMAL(38,2)) AS net_revenue,
       CAST(CASE WHEN n > 0 THEN sign(cents) * ((2 * abs(cents) + n) // (2 * n)) / 100.0 END
            AS DECIMAL(38,2)) AS avg_order_value
FROM g
ORDER BY segment NULLS FIRST, net_revenue DESC
"""


def discount_leakage(fact: DataFrame, reps: DataFrame) -> DataFrame:
    """Per rep name, lines discounted above the mean discount ratio, and that discount.

    The threshold is the plain (unweighted) mean of discount ÷ gross over lines with
    positive gross. Ratios are decimals of 16 places, and `ratio × lines > sum of ratios`
    is tested instead of a quotient, so lines right at the mean never pass. Sum and count
    are scalar subqueries, evaluated once and inlined into the filter.
    """
    ratio = F.when(F.col("gross_amount") != 0, F.col("discount_amount") / F.col("gross_amount")).cast("decimal(22,16)")
    counted = fact.where(F.col("gross_amount") > 0)
    total = counted.select(F.sum(ratio)).scalar()
    lines = counted.select(F.count(ratio).cast("decimal(13,0)")).scalar()
    passing = fact.where(ratio * lines > total)
    per_rep = passing.groupBy("sales_rep_key").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("discount_amount").alias("discount")
    )
    grouped = (
        per_rep.join(reps.select("sales_rep_key", "rep_name"), "sales_rep_key")
        .groupBy("rep_name")
        .agg(F.sum("lines").alias("lines"), F.sum("discount").alias("discount"))
    )
    return grouped.select(
        "rep_name",
        F.col("lines").cast("bigint").alias("above_avg_discount_orders"),
        round_money("discount").alias("total_discount_given"),
    ).orderBy(F.desc("total_discount_given"))


DISCOUNT_LEAKAGE_SQL = """
WITH lines AS (
  SELECT sales_rep_key, discount_amount, gross_amount,
         CAST(discount_amount * 100 AS HUGEINT) * CAST(10000000000000000 AS HUGEINT) // CAST(gross_amount * 100 AS HUGEINT) AS ratio
  FROM fact_sales WHERE gross_amount <> 0
), t AS (
  SELECT SUM(ratio) AS total, COUNT(ratio) AS n FROM lines WHERE gross_amount > 0
), p AS (
  SELECT f.sales_rep_key, f.discount_amount FROM lines f, t WHERE f.ratio * t.n > t.total
)
SELECT r.rep_name, CAST(COUNT(*) AS BIGINT) AS above_avg_discount_orders,
       CAST(ROUND(SUM(p.discount_amount), 2) AS DECIMAL(38,2)) AS total_discount_given
FROM p JOIN sales_reps r ON p.sales_rep_key = r.sales_rep_key
GROUP BY r.rep_name
ORDER BY total_discount_given DESC
"""

