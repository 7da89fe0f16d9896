"""What each login may see: rows and revenue per principal.

Visibility is decided per principal before anything is summed, but the sums are formed
from small aggregates rather than by copying fact rows per viewer: a principal's visible
rows are its regions' totals plus its reps' totals minus the rows reached both ways
(inclusion-exclusion). Many managers of one region therefore cost one row each, not one
copy of the region's facts or reps each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.rules import money
from starmart.operators.access import (
    EXECUTIVE,
    FINANCE,
    MANAGER,
    normalized_entitlements,
    principal_regions,
    principal_reps,
)


def _totals(fact: DataFrame, keys: list[str]) -> DataFrame:
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("net_amount").alias("net"),
        F.count("net_amount").alias("net_rows"),
    )


def _sum_measures(df: DataFrame, prefix: str) -> list:
    return [
        F.sum("rows").alias(f"{prefix}_rows"),
        F.sum("net").alias(f"{prefix}_net"),
        F.sum("net_rows").alias(f"{prefix}_net_rows"),
    ]


def regional_visibility(fact: DataFrame, entitlements: DataFrame) -> DataFrame:
    """Per manager login: distinct regions, visible fact rows and their net revenue."""
    ent = normalized_entitlements(entitlements)
    managers = ent.where(F.col("role") == MANAGER).select("principal").distinct()
    regions = principal_regions(entitlements)
    per_region = _totals(fact, ["region_key"])
    visible = regions.join(per_region, "region_key", "left").groupBy("principal").agg(
        F.count_distinct("region_key").alias("region_count"), *_sum_measures(per_region, "v")
    )
    return managers.join(visible, "principal", "left").select(
        "principal",
        F.coalesce("region_count", F.lit(0)).cast("bigint").alias("region_count"),
        F.coalesce("v_rows", F.lit(0)).cast("bigint").alias("visible_rows"),
        money("v_net").alias("visible_net_revenue"),
    )


RESTRICT_TO_REGION_SQL = """
WITH e AS (SELECT lower(trim(principal, ' ' || chr(9) || chr(13) || chr(10))) AS principal, role, sales_rep_key, region_key
           FROM entitlements),
m AS (SELECT DISTINCT principal FROM e WHERE role = 'Regional Sales Manager'),
r AS (SELECT DISTINCT principal, region_key FROM e WHERE role = 'Regional Sales Manager' AND region_key IS NOT NULL),
v AS (
  SELECT r.principal, COUNT(f.region_key) AS rows_, SUM(f.net_amount) AS n
  FROM r LEFT JOIN fact_sales f ON f.region_key = r.region_key GROUP BY 1
)
SELECT m.principal, CAST((SELECT COUNT(*) FROM r WHERE r.principal = m.principal) AS BIGINT) AS region_count,
       CAST(coalesce(v.rows_, 0) AS BIGINT) AS visible_rows, CAST(v.n AS DECIMAL(38,2)) AS visible_net_revenue
FROM m LEFT JOIN v ON v.principal = m.principal
"""


def rep_visibility(fact: DataFrame, entitlements: DataFrame) -> DataFrame:
    """Per rep login: visible fact rows (their own sales) and their net revenue."""
    reps = principal_reps(entitlements)
    per_rep = _totals(fact, ["sales_rep_key"])
    visible = reps.join(per_rep, "sales_rep_key", "left").groupBy("principal").agg(*_sum_measures(per_rep, "v"))
    return visible.select(
        "principal",
        F.coalesce("v_rows", F.lit(0)).cast("bigint").alias("visible_rows"),
        money("v_net").alias("visible_net_revenue"),
    )


RESTRICT_TO_REP_SQL = """
WITH e AS (SELECT lower(trim(principal, ' ' || chr(9) || chr(13) || chr(10))) AS principal, role, sales_rep_key, region_key
           FROM entitlements),
r AS (SELECT DISTINCT principal, sales_rep_key FROM e WHERE role = 'Sales Rep' AND sales_rep_key IS NOT NULL)
SELECT r.principal, CAST(COUNT(f.sales_rep_key) AS BIGINT) AS visible_rows,
       CAST(SUM(f.net_amount) AS DECIMAL(38,2)) AS visible_net_revenue
FROM r LEFT JOIN fact_sales f ON f.sales_rep_key = r.sales_rep_key
GROUP BY 1
"""


def principal_visibility(fact: DataFrame, entitlements: DataFrame) -> DataFrame:
    """Per login: rows visible through any of its roles (each row once) and their net
    revenue, shown only to logins holding a finance role."""
    ent = normalized_entitlements(entitlements)
    flags = ent.groupBy("principal").agg(
        F.max(F.col("role").isin(EXECUTIVE, FINANCE)).alias("sees_all"),
        F.max(F.col("role") == FINANCE).alias("finance"),
    )
    regions = principal_regions(entitlements)
    reps = principal_reps(entitlements)
    per_region, per_rep = _totals(fact, ["region_key"]), _totals(fact, ["sales_rep_key"])
    by_region = regions.join(per_region, "region_key").groupBy("principal").agg(*_sum_measures(per_region, "r"))
    by_rep = reps.join(per_rep, "sales_rep_key").groupBy("principal").agg(*_sum_measures(per_rep, "s"))
    # Rows reached both ways: only logins that hold a region and a rep key have any.
    cells = _totals(fact, ["region_key", "sales_rep_key"])
    both = (
        reps.join(regions, "principal", "left_semi")
        .join(cells, "sales_rep_key")
        .join(regions, ["principal", "region_key"], "left_semi")
        .groupBy("principal")
        .agg(*_sum_measures(cells, "b"))
    )
    # One scalar subquery (one scan of the fact) for the totals executives and finance see.
    everything = fact.select(
        F.struct(
            F.count(F.lit(1)).alias("a_rows"), F.sum("net_amount").alias("a_net"), F.count("net_amount").alias("a_net_rows")
        )
    ).scalar()
    joined = flags.join(by_region, "principal", "left").join(by_rep, "principal", "left").join(both, "principal", "left")

    def part(name):
        return F.coalesce(F.col(name), F.lit(0))

    rows = part("r_rows") + part("s_rows") - part("b_rows")
    net = part("r_net") + part("s_net") - part("b_net")
    net_rows = part("r_net_rows") + part("s_net_rows") - part("b_net_rows")
    all_rows, all_net, all_net_rows = [everything.getField(c) for c in ("a_rows", "a_net", "a_net_rows")]
    visible_rows = F.when(F.col("sees_all"), all_rows).otherwise(rows)
    visible_net = F.when(F.col("sees_all"), F.when(all_net_rows > 0, all_net)).otherwise(F.when(net_rows > 0, net))
    return joined.select(
        "principal",
        visible_rows.cast("bigint").alias("visible_rows"),
        F.when(F.col("finance"), money(visible_net)).alias("visible_net_revenue"),
    )


VIEW_FOR_PRINCIPAL_SQL = """
WITH e AS (SELECT lower(trim(principal, ' ' || chr(9) || chr(13) || chr(10))) AS principal, role, sales_rep_key, region_key
           FROM entitlements),
p AS (SELECT principal, bool_or(role IN ('Executive', 'Finance')) AS sees_all, bool_or(role = 'Finance') AS finance
      FROM e GROUP BY 1),
f AS (SELECT row_number() OVER () AS rid, * FROM fact_sales),
vis AS (
  SELECT DISTINCT p.principal, f.rid, f.net_amount
  FROM p JOIN f ON p.sees_all
  UNION
  SELECT DISTINCT e.principal, f.rid, f.net_amount FROM e JOIN f ON e.role = 'Regional Sales Manager' AND f.region_key = e.region_key
  UNION
  SELECT DISTINCT e.principal, f.rid, f.net_amount FROM e JOIN f ON e.role = 'Sales Rep' AND f.sales_rep_key = e.sales_rep_key
), agg AS (SELECT principal, COUNT(*) AS n, SUM(net_amount) AS s FROM vis GROUP BY 1)
SELECT p.principal, CAST(coalesce(agg.n, 0) AS BIGINT) AS visible_rows,
       CAST(CASE WHEN p.finance THEN agg.s END AS DECIMAL(38,2)) AS visible_net_revenue
FROM p LEFT JOIN agg ON agg.principal = p.principal
"""

MASK_CONFIDENTIAL_SQL = """
SELECT order_id, date_key, customer_key, product_key, sales_rep_key, region_key, quantity, unit_price, gross_amount,
       CAST(NULL AS DECIMAL(18,2)) AS discount_amount, CAST(NULL AS DECIMAL(18,2)) AS net_amount,
       CAST(NULL AS DECIMAL(18,2)) AS cost_amount
FROM fact_sales
"""
