"""Reports on the sales reps: quota attainment and league tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import fiscal_year_label, quarter_label
from starmart.functions.rules import divide_or, money
from starmart.operators.calendar import ORDER_SPAN, facts_in_span
from starmart.operators.ordering import rank_desc
from starmart.plans.model import StarModel
from starmart.plans.sqlparts import FACT_DAYS
from starmart.sources.warehouse import ensure_checkpointing


def rep_quota_attainment(model: StarModel, quotas: DataFrame, span=ORDER_SPAN) -> DataFrame:
    """Net revenue per rep and calendar quarter against the rep's quota.

    A quota row delivered twice counts once; different rows of a rep and quarter add up.
    Quarters with only sales or only a quota are listed too. Both sides are stacked and
    summed together, which takes one shuffle where an outer join takes three.
    """
    keys = ["sales_rep_key", "year", "quarter"]
    sales = facts_in_span(model.fact, *span).select(
        "sales_rep_key",
        F.year("order_day").cast("bigint").alias("year"),
        quarter_label("order_day").alias("quarter"),
        "net_amount",
        F.lit(None).cast("decimal(18,2)").alias("quota"),
    )
    targets = quotas.select(*keys, "quota").distinct().withColumn("net_amount", F.lit(None).cast("decimal(18,2)"))
    cells = sales.unionByName(targets).groupBy(*keys).agg(
        money(F.sum("net_amount")).alias("net_revenue"), money(F.sum("quota")).alias("quota")
    )
    attained = divide_or(F.coalesce("net_revenue", F.lit(0)), "quota", None) * 100
    return cells.join(model.reps.select("sales_rep_key", "rep_name"), "sales_rep_key").select(
        *keys, "rep_name", "net_revenue", "quota", attained.alias("attainment_pct")
    )


REP_QUOTA_ATTAINMENT_SQL = f"""
WITH {FACT_DAYS},
s AS (
  SELECT sales_rep_key, CAST(year(d) AS BIGINT) AS year, 'Q' || CAST(quarter(d) AS VARCHAR) AS quarter, SUM(net_amount) AS n
  FROM fd WHERE d BETWEEN DATE '2023-01-01' AND DATE '2025-12-31' GROUP BY 1, 2, 3
), q AS (
  SELECT sales_rep_key, year, quarter, SUM(quota) AS q FROM (SELECT DISTINCT * FROM rep_quotas) GROUP BY 1, 2, 3
), c AS (SELECT * FROM s FULL JOIN q USING (sales_rep_key, year, quarter))
SELECT c.sales_rep_key, c.year, c.quarter, r.rep_name, CAST(c.n AS DECIMAL(38,2)) AS net_revenue,
       CAST(c.q AS DECIMAL(38,2)) AS quota,
       CASE WHEN c.q <> 0 THEN CAST(coalesce(c.n, 0) AS DOUBLE) / CAST(c.q AS DOUBLE) * 100 END AS attainment_pct
FROM c JOIN sales_reps r ON r.sales_rep_key = c.sales_rep_key
"""


def rep_league_table(model: StarModel, span=ORDER_SPAN) -> DataFrame:
    """Revenue, rank and share of every rep within each fiscal year and continent of sale,
    beside the rep's rank in the same continent a fiscal year earlier.

    The fact is read once: revenue per rep is checkpointed before ranks and totals use it.
    """
    ensure_checkpointing(model.fact.sparkSession)
    league = ["fiscal_year", "continent"]
    lines = facts_in_span(model.fact, *span).withColumn("fiscal_year", fiscal_year_label("order_day"))
    per_rep = (
        lines.join(model.regions.select("region_key", "continent"), "region_key")
        .groupBy(*league, "sales_rep_key")
        .agg(money(F.sum("net_amount")).alias("net_revenue"))
        .join(model.reps.select("sales_rep_key", "rep_name"), "sales_rep_key")
        .checkpoint()
    )
    totals = per_rep.groupBy(*league).agg(F.sum("net_revenue").alias("total"))
    ranked = rank_desc(per_rep, "net_revenue", league, "revenue_rank").join(totals, league)
    started = F.substring("fiscal_year", 3, 4).cast("int")
    of_rep = Window.partitionBy("continent", "sales_rep_key").orderBy("fiscal_year")
    before = F.when(F.lag(started).over(of_rep) == started - 1, F.lag("revenue_rank").over(of_rep))
    return ranked.select(
        *league,
        "sales_rep_key",
        "rep_name",
        "net_revenue",
        "revenue_rank",
        divide_or("net_revenue", "total").alias("revenue_share"),
        before.alias("previous_rank"),
    )


REP_LEAGUE_TABLE_SQL = f"""
WITH {FACT_DAYS},
g AS (
  SELECT year(f.d - INTERVAL 3 MONTH) AS fy, r.continent, f.sales_rep_key, s.rep_name, SUM(f.net_amount) AS n
  FROM fd f JOIN geo_regions r ON r.region_key = f.region_key JOIN sales_reps s ON s.sales_rep_key = f.sales_rep_key
  WHERE f.d BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
  GROUP BY 1, 2, 3, 4
), k AS (
  SELECT *, RANK() OVER (PARTITION BY fy, continent ORDER BY n DESC) AS rk, SUM(n) OVER (PARTITION BY fy, continent) AS t FROM g
)
SELECT 'FY' || CAST(k.fy AS VARCHAR) AS fiscal_year, k.continent, k.sales_rep_key, k.rep_name,
       CAST(k.n AS DECIMAL(38,2)) AS net_revenue, CAST(k.rk AS INTEGER) AS revenue_rank,
       CASE WHEN k.t = 0 THEN 0.0 ELSE CAST(k.n AS DOUBLE) / CAST(k.t AS DOUBLE) END AS revenue_share,
       CAST(p.rk AS INTEGER) AS previous_rank
FROM k LEFT JOIN k p ON p.fy = k.fy - 1 AND p.continent = k.continent AND p.sales_rep_key = k.sales_rep_key
"""
