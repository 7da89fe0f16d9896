"""Datasets behind the report pages: KPI cards, charts, hierarchies and matrices.

Hierarchy drill-downs use `rollup` (through `plans.model.drill_down`), so every level,
the grand total included, is recomputed from order lines: distinct order counts and
ratios are never added up from the level below. Lines are first reduced to one row per
(grouping key, order), which keeps the rollup's row expansion small.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.rules import blank_minus, divide_or, exact_round_ratio, money
from starmart.operators.calendar import ORDER_SPAN, facts_in_span
from starmart.operators.ordering import rank_desc
from starmart.plans.model import StarModel, drill_down, slice_measures
from starmart.plans.sqlparts import FACT_DAYS
from starmart.sources.warehouse import ensure_checkpointing


def executive_kpis(model: StarModel) -> DataFrame:
    """One row: revenue, margin, margin %, orders, order value, product and rep counts."""
    kpis = slice_measures(
        model, ["net_revenue", "gross_margin", "gross_margin_pct", "order_count", "average_order_value"]
    )
    return kpis.select(
        "*",
        F.lit(model.products.select(F.count(F.lit(1))).scalar()).cast("bigint").alias("total_products"),
        F.lit(model.reps.select(F.count(F.lit(1))).scalar()).cast("bigint").alias("total_sales_reps"),
    )


EXECUTIVE_KPIS_SQL = """
WITH m AS (
  SELECT SUM(net_amount) AS n, SUM(cost_amount) AS c, COUNT(DISTINCT order_id) AS oc FROM fact_sales
)
SELECT CAST(n AS DECIMAL(38,2)) AS net_revenue,
       CAST(CASE WHEN n IS NULL AND c IS NULL THEN NULL ELSE coalesce(n, 0) - coalesce(c, 0) END AS DECIMAL(38,2))
         AS gross_margin,
       CASE WHEN n IS NULL OR n = 0 THEN 0.0 ELSE CAST(coalesce(n, 0) - coalesce(c, 0) AS DOUBLE) / CAST(n AS DOUBLE) END
         AS gross_margin_pct,
       CAST(oc AS BIGINT) AS order_count,
       CASE WHEN oc = 0 THEN 0.0 ELSE CAST(n AS DOUBLE) / oc END AS average_order_value,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM product_catalog) AS total_products,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM sales_reps) AS total_sales_reps
FROM m
"""


def entity_counts(products: DataFrame, reps: DataFrame) -> DataFrame:
    """One row: distinct products and distinct sales reps on the dimensions."""
    return products.select(F.count_distinct("product_key").cast("bigint").alias("total_products")).select(
        "total_products",
        F.lit(reps.select(F.count_distinct("sales_rep_key")).scalar()).cast("bigint").alias("total_sales_reps"),
    )


ENTITY_COUNTS_SQL = """
SELECT (SELECT CAST(COUNT(DISTINCT product_key) AS BIGINT) FROM product_catalog) AS total_products,
       (SELECT CAST(COUNT(DISTINCT sales_rep_key) AS BIGINT) FROM sales_reps) AS total_sales_reps
"""


def revenue_by_category(model: StarModel) -> DataFrame:
    """Net revenue per product category."""
    return slice_measures(model, ["net_revenue"], ["category"])


REVENUE_BY_CATEGORY_SQL = """
SELECT p.category, CAST(SUM(f.net_amount) AS DECIMAL(38,2)) AS net_revenue
FROM fact_sales f JOIN product_catalog p ON f.product_key = p.product_key
GROUP BY 1
"""


def revenue_by_geography(model: StarModel) -> DataFrame:
    """Revenue and orders at every level of continent > country > state, with subtotals
    and a grand total; a NULL state is a real value, told apart by its level."""
    levels = ["continent", "country", "state_or_province"]
    return drill_down(model, levels, ["net_revenue", "order_count"]).orderBy("level", *levels)


REVENUE_BY_GEOGRAPHY_SQL = """
WITH j AS (
  SELECT r.continent, r.country, r.state_or_province, f.order_id, f.net_amount
  FROM fact_sales f JOIN geo_regions r ON f.region_key = r.region_key
)
SELECT CAST(3 - grouping(continent) - grouping(country) - grouping(state_or_province) AS INTEGER) AS level,
       continent, country, state_or_province,
       CAST(SUM(net_amount) AS DECIMAL(38,2)) AS net_revenue, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count
FROM j GROUP BY ROLLUP (continent, country, state_or_province)
"""


def revenue_vs_margin(model: StarModel) -> DataFrame:
    """Net revenue beside gross margin and margin % per product subcategory."""
    return slice_measures(model, ["net_revenue", "gross_margin", "gross_margin_pct"], ["category", "subcategory"])


REVENUE_VS_MARGIN_SQL = """
WITH g AS (
  SELECT p.category, p.subcategory, SUM(f.net_amount) AS n, SUM(f.cost_amount) AS c
  FROM fact_sales f JOIN product_catalog p ON f.product_key = p.product_key
  GROUP BY 1, 2
)
SELECT category, subcategory, CAST(n AS DECIMAL(38,2)) AS net_revenue,
       CAST(CASE WHEN n IS NULL AND c IS NULL THEN NULL ELSE coalesce(n, 0) - coalesce(c, 0) END AS DECIMAL(38,2))
         AS gross_margin,
       CASE WHEN n IS NULL OR n = 0 THEN 0.0 ELSE CAST(coalesce(n, 0) - coalesce(c, 0) AS DOUBLE) / CAST(n AS DOUBLE) END
         AS gross_margin_pct
FROM g
"""


def top_products(model: StarModel, k: int = 10) -> DataFrame:
    """The k products with the highest revenue, their margin %, and the plain mean of
    margin % over the k; ranking and the mean run on the k rows only."""
    per_product = slice_measures(model, ["net_revenue", "gross_margin_pct"], ["product_key", "product_name"])
    top = per_product.orderBy(F.desc_nulls_last("net_revenue"), "product_key").limit(k)
    order = Window.orderBy(F.desc_nulls_last("net_revenue"), "product_key")
    return top.select(
        F.row_number().over(order).cast("int").alias("product_rank"),
        "product_key",
        "product_name",
        "net_revenue",
        "gross_margin_pct",
        F.avg("gross_margin_pct").over(Window.partitionBy()).alias("avg_margin_pct_top"),
    ).orderBy("product_rank")


TOP_PRODUCTS_SQL = """
WITH g AS (
  SELECT p.product_key, p.product_name, SUM(f.net_amount) AS n, SUM(f.cost_amount) AS c
  FROM fact_sales f JOIN product_catalog p ON f.product_key = p.product_key
  GROUP BY 1, 2
), m AS (
  SELECT product_key, product_name, n,
         CASE WHEN n IS NULL OR n = 0 THEN 0.0 ELSE CAST(coalesce(n, 0) - coalesce(c, 0) AS DOUBLE) / CAST(n AS DOUBLE) END AS pct
  FROM g ORDER BY n DESC NULLS LAST, product_key LIMIT 10
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n DESC NULLS LAST, product_key) AS INTEGER) AS product_rank,
       product_key, product_name, CAST(n AS DECIMAL(38,2)) AS net_revenue, pct AS gross_margin_pct,
       AVG(pct) OVER () AS avg_margin_pct_top
FROM m ORDER BY 1
"""


def product_revenue_share(model: StarModel) -> DataFrame:
    """Each product's share of total net revenue, unknown products in the total."""
    per_product = slice_measures(model, ["net_revenue"], ["product_key"], require=("product",))
    total = model.fact.select(F.sum("net_amount")).scalar()
    return per_product.select("product_key", "net_revenue", divide_or(F.col("net_revenue"), total).alias("share"))


PRODUCT_REVENUE_SHARE_SQL = """
WITH p AS (
  SELECT f.product_key, SUM(f.net_amount) AS n
  FROM fact_sales f JOIN product_catalog c ON f.product_key = c.product_key GROUP BY 1
), t AS (SELECT SUM(net_amount) AS tn FROM fact_sales)
SELECT p.product_key, CAST(p.n AS DECIMAL(38,2)) AS net_revenue,
       CASE WHEN t.tn IS NULL OR t.tn = 0 THEN 0.0 ELSE CAST(p.n AS DOUBLE) / CAST(t.tn AS DOUBLE) END AS share
FROM p, t
"""


def rep_overview(model: StarModel) -> DataFrame:
    """Revenue, orders, margin and revenue rank per individual rep (by key)."""
    per_rep = slice_measures(
        model, ["net_revenue", "order_count", "gross_margin"], ["sales_rep_key", "rep_name", "title"]
    )
    # Ranking reads its input twice; the lines are read once.
    ensure_checkpointing(per_rep.sparkSession)
    return rank_desc(per_rep.checkpoint(), "net_revenue", name="revenue_rank")


REP_OVERVIEW_SQL = """
WITH g AS (
  SELECT r.sales_rep_key, r.rep_name, r.title, SUM(f.net_amount) AS n, SUM(f.cost_amount) AS c,
         COUNT(DISTINCT f.order_id) AS oc
  FROM fact_sales f JOIN sales_reps r ON f.sales_rep_key = r.sales_rep_key
  GROUP BY 1, 2, 3
)
SELECT sales_rep_key, rep_name, title, CAST(n AS DECIMAL(38,2)) AS net_revenue, CAST(oc AS BIGINT) AS order_count,
       CAST(CASE WHEN n IS NULL AND c IS NULL THEN NULL ELSE coalesce(n, 0) - coalesce(c, 0) END AS DECIMAL(38,2))
         AS gross_margin,
       CAST(RANK() OVER (ORDER BY coalesce(n, 0) DESC) AS INTEGER) AS revenue_rank
FROM g
"""

# The customer segments shown as matrix columns, in display order, with column names.
MATRIX_SEGMENTS = [("Enterprise", "enterprise"), ("Mid-Market", "mid_market"), ("SMB", "smb")]


def product_matrix(model: StarModel) -> DataFrame:
    """Cross-tab of net revenue: categories as rows, the three segments as columns."""
    values = [v for v, _ in MATRIX_SEGMENTS]
    cells = slice_measures(model, ["net_revenue"], ["category", "segment"], filters={"segment": values})
    pivoted = cells.groupBy("category").pivot("segment", values).agg(F.first("net_revenue"))
    return pivoted.select("category", *[money(F.col(v)).alias(name) for v, name in MATRIX_SEGMENTS])


PRODUCT_MATRIX_SQL = """
WITH j AS (
  SELECT p.category, cu.segment, f.net_amount
  FROM fact_sales f
  JOIN product_catalog p ON f.product_key = p.product_key
  JOIN customer_extract cu ON f.customer_key = cu.customer_key
  WHERE cu.segment IN ('Enterprise', 'Mid-Market', 'SMB')
)
SELECT category,
       CAST(SUM(net_amount) FILTER (WHERE segment = 'Enterprise') AS DECIMAL(38,2)) AS enterprise,
       CAST(SUM(net_amount) FILTER (WHERE segment = 'Mid-Market') AS DECIMAL(38,2)) AS mid_market,
       CAST(SUM(net_amount) FILTER (WHERE segment = 'SMB') AS DECIMAL(38,2)) AS smb
FROM j GROUP BY 1
"""


def drill_down_product_hierarchy(model: StarModel) -> DataFrame:
    """Revenue, margin % and orders at every level of category > subcategory > product."""
    levels = ["category", "subcategory", "product_key"]
    return drill_down(model, levels, ["net_revenue", "gross_margin_pct", "order_count"]).orderBy("level", *levels)


DRILL_DOWN_PRODUCT_HIERARCHY_SQL = """
WITH j AS (
  SELECT p.category, p.subcategory, f.product_key, f.order_id, f.net_amount, f.cost_amount
  FROM fact_sales f JOIN product_catalog p ON f.product_key = p.product_key
), g AS (
  SELECT CAST(3 - grouping(category) - grouping(subcategory) - grouping(product_key) AS INTEGER) AS level,
         category, subcategory, product_key, SUM(net_amount) AS n, SUM(cost_amount) AS c,
         CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count
  FROM j GROUP BY ROLLUP (category, subcategory, product_key)
)
SELECT level, category, subcategory, product_key, CAST(n AS DECIMAL(38,2)) AS net_revenue,
       CASE WHEN n IS NULL OR n = 0 THEN 0.0 ELSE CAST(coalesce(n, 0) - coalesce(c, 0) AS DOUBLE) / CAST(n AS DOUBLE) END
         AS gross_margin_pct,
       order_count
FROM g
"""


def fiscal_year_revenue_by_continent(model: StarModel) -> DataFrame:
    """Net revenue and margin % (one decimal) per April-start fiscal year and continent."""
    cells = slice_measures(model, ["net_revenue", "total_cost"], ["fiscal_year", "continent"], span=ORDER_SPAN)
    margin = blank_minus("net_revenue", "total_cost")
    return cells.select(
        "fiscal_year",
        "continent",
        "net_revenue",
        exact_round_ratio(margin * 100, F.col("net_revenue"), 1).cast("double").alias("margin_pct"),
    )


FISCAL_YEAR_REVENUE_BY_CONTINENT_SQL = f"""
WITH {FACT_DAYS},
g AS (
  SELECT 'FY' || CAST(year(f.d - INTERVAL 3 MONTH) AS VARCHAR) AS fiscal_year, r.continent,
         SUM(f.net_amount) AS n, SUM(f.cost_amount) AS c
  FROM fd f JOIN geo_regions r ON f.region_key = r.region_key
  WHERE f.d BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
  GROUP BY 1, 2
)
SELECT fiscal_year, continent, CAST(n AS DECIMAL(38,2)) AS net_revenue,
       CAST(ROUND((coalesce(n, 0) - coalesce(c, 0)) * 100 / NULLIF(n, 0), 1) AS DOUBLE) AS margin_pct
FROM g
"""


def revenue_by_signup_cohort(model: StarModel) -> DataFrame:
    """Net revenue and active customers per signup year and order year."""
    lines = facts_in_span(model.fact, *ORDER_SPAN)
    per_customer = lines.groupBy("customer_key", F.year("order_day").cast("bigint").alias("order_year")).agg(
        F.sum("net_amount").alias("net")
    )
    joined = per_customer.join(model.customers.select("customer_key", "signup_year"), "customer_key")
    return joined.groupBy("signup_year", "order_year").agg(
        money(F.sum("net")).alias("net_revenue"),
        F.count_distinct("customer_key").cast("bigint").alias("active_customers"),
    )


REVENUE_BY_SIGNUP_COHORT_SQL = f"""
WITH {FACT_DAYS}
SELECT cu.signup_year, CAST(year(f.d) AS BIGINT) AS order_year, CAST(SUM(f.net_amount) AS DECIMAL(38,2)) AS net_revenue,
       CAST(COUNT(DISTINCT f.customer_key) AS BIGINT) AS active_customers
FROM fd f JOIN customer_extract cu ON f.customer_key = cu.customer_key
WHERE f.d BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
GROUP BY 1, 2
"""


def revenue_by_rep_vs_customer_region(model: StarModel) -> DataFrame:
    """Per region: revenue by the customer's region beside revenue by the selling rep's
    home region. Both attributions are aggregated before the joins."""
    by_customer = model.fact.groupBy("region_key").agg(F.sum("net_amount").alias("by_customer_region"))
    per_rep = model.fact.groupBy("sales_rep_key").agg(F.sum("net_amount").alias("net"))
    by_rep = (
        per_rep.join(model.reps.select("sales_rep_key", "region_key"), "sales_rep_key")
        .groupBy("region_key")
        .agg(F.sum("net").alias("by_rep_region"))
    )
    return (
        model.regions.join(by_customer, "region_key", "left")
        .join(by_rep, "region_key", "left")
        .select(
            "region_key",
            "continent",
            "country",
            "state_or_province",
            money("by_customer_region").alias("by_customer_region"),
            money("by_rep_region").alias("by_rep_region"),
        )
        .orderBy("region_key")
    )


REVENUE_BY_REP_VS_CUSTOMER_REGION_SQL = """
WITH c AS (SELECT region_key, SUM(net_amount) AS n FROM fact_sales GROUP BY 1),
r AS (
  SELECT s.region_key, SUM(f.net_amount) AS n
  FROM fact_sales f JOIN sales_reps s ON f.sales_rep_key = s.sales_rep_key GROUP BY 1
)
SELECT g.region_key, g.continent, g.country, g.state_or_province,
       CAST(c.n AS DECIMAL(38,2)) AS by_customer_region, CAST(r.n AS DECIMAL(38,2)) AS by_rep_region
FROM geo_regions g LEFT JOIN c ON c.region_key = g.region_key LEFT JOIN r ON r.region_key = g.region_key
"""


def weekend_revenue_share(model: StarModel) -> DataFrame:
    """Share of net revenue booked on Saturdays and Sundays, per calendar year."""
    lines = facts_in_span(model.fact, *ORDER_SPAN)
    weekend = F.dayofweek("order_day").isin(1, 7)
    per_year = lines.groupBy(F.year("order_day").cast("bigint").alias("year")).agg(
        F.coalesce(F.sum(F.when(weekend, F.col("net_amount"))), F.lit(0)).alias("weekend_revenue"),
        F.sum("net_amount").alias("total_revenue"),
    )
    return per_year.select(
        "year",
        money("weekend_revenue").alias("weekend_revenue"),
        money("total_revenue").alias("total_revenue"),
        divide_or("weekend_revenue", "total_revenue").alias("weekend_share"),
    ).orderBy("year")


WEEKEND_REVENUE_SHARE_SQL = f"""
WITH {FACT_DAYS},
g AS (
  SELECT CAST(year(d) AS BIGINT) AS year,
         coalesce(SUM(net_amount) FILTER (WHERE isodow(d) IN (6, 7)), 0) AS w, SUM(net_amount) AS t
  FROM fd WHERE d BETWEEN DATE '2023-01-01' AND DATE '2025-12-31' GROUP BY 1
)
SELECT year, CAST(w AS DECIMAL(38,2)) AS weekend_revenue, CAST(t AS DECIMAL(38,2)) AS total_revenue,
       CASE WHEN t IS NULL OR t = 0 THEN 0.0 ELSE CAST(w AS DOUBLE) / CAST(t AS DOUBLE) END AS weekend_share
FROM g ORDER BY 1
"""


def drill_down_calendar(model: StarModel) -> DataFrame:
    """Revenue and orders at every level of year > quarter > month, with a grand total."""
    levels = ["year", "quarter", "month_num"]
    return drill_down(model, levels, ["net_revenue", "order_count"], span=ORDER_SPAN).orderBy("level", *levels)


DRILL_DOWN_CALENDAR_SQL = f"""
WITH {FACT_DAYS},
j AS (
  SELECT CAST(year(d) AS BIGINT) AS year, 'Q' || CAST(quarter(d) AS VARCHAR) AS quarter,
         CAST(month(d) AS BIGINT) AS month_num, order_id, net_amount
  FROM fd WHERE d BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
)
SELECT CAST(3 - grouping(year) - grouping(quarter) - grouping(month_num) AS INTEGER) AS level,
       year, quarter, month_num, CAST(SUM(net_amount) AS DECIMAL(38,2)) AS net_revenue,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count
FROM j GROUP BY ROLLUP (year, quarter, month_num)
"""


# Discount bands by ratio of discount to gross, lower bound included: (label, low, high).
DISCOUNT_BANDS = [("0-5%", "0", "0.05"), ("5-10%", "0.05", "0.10"), ("10-15%", "0.10", "0.15"), ("15-20%", "0.15", "0.20")]


def _ratio_at_least(discount: Column, gross: Column, bound: str) -> Column:
    """Exact discount ÷ gross ≥ bound on decimals, for either sign of gross."""
    t = F.lit(Decimal(bound))
    return F.when(gross > 0, discount >= gross * t).when(gross < 0, discount <= gross * t).otherwise(F.lit(False))


def discount_band_revenue(model: StarModel) -> DataFrame:
    """Lines, net revenue and margin per product category and discount band; the last
    band includes exactly 20 %, and anything else (no gross, negative or above 20 %)
    is 'other'."""
    d, g = F.col("discount_amount"), F.col("gross_amount")
    band = F.lit("other")
    for label, low, high in reversed(DISCOUNT_BANDS):
        upper_ok = ~_ratio_at_least(d, g, high)
        if label == "15-20%":
            upper_ok = upper_ok | (d * 5 == g)
        band = F.when(_ratio_at_least(d, g, low) & upper_ok, F.lit(label)).otherwise(band)
    lines = model.fact.withColumn("discount_band", band)
    banded = lines.join(model.products.select("product_key", "category"), "product_key")
    grouped = banded.groupBy("category", "discount_band").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("net_amount").alias("n"),
        F.sum("cost_amount").alias("c"),
    )
    return grouped.select(
        "category",
        "discount_band",
        "lines",
        money("n").alias("net_revenue"),
        money(blank_minus("n", "c")).alias("gross_margin"),
    ).orderBy("category", "discount_band")


DISCOUNT_BAND_REVENUE_SQL = """
WITH b AS (
  SELECT p.category, f.net_amount, f.cost_amount,
    CASE
      WHEN f.gross_amount > 0 AND f.discount_amount >= 0 AND f.discount_amount < f.gross_amount * 0.05 THEN '0-5%'
      WHEN f.gross_amount < 0 AND f.discount_amount <= 0 AND f.discount_amount > f.gross_amount * 0.05 THEN '0-5%'
      WHEN f.gross_amount > 0 AND f.discount_amount >= f.gross_amount * 0.05 AND f.discount_amount < f.gross_amount * 0.10 THEN '5-10%'
      WHEN f.gross_amount < 0 AND f.discount_amount <= f.gross_amount * 0.05 AND f.discount_amount > f.gross_amount * 0.10 THEN '5-10%'
      WHEN f.gross_amount > 0 AND f.discount_amount >= f.gross_amount * 0.10 AND f.discount_amount < f.gross_amount * 0.15 THEN '10-15%'
      WHEN f.gross_amount < 0 AND f.discount_amount <= f.gross_amount * 0.10 AND f.discount_amount > f.gross_amount * 0.15 THEN '10-15%'
      WHEN f.gross_amount > 0 AND f.discount_amount >= f.gross_amount * 0.15 AND f.discount_amount <= f.gross_amount * 0.20 THEN '15-20%'
      WHEN f.gross_amount < 0 AND f.discount_amount <= f.gross_amount * 0.15 AND f.discount_amount >= f.gross_amount * 0.20 THEN '15-20%'
      ELSE 'other' END AS discount_band
  FROM fact_sales f JOIN product_catalog p ON f.product_key = p.product_key
)
SELECT category, discount_band, CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(net_amount) AS DECIMAL(38,2)) AS net_revenue,
       CAST(CASE WHEN SUM(net_amount) IS NULL AND SUM(cost_amount) IS NULL THEN NULL
                 ELSE coalesce(SUM(net_amount), 0) - coalesce(SUM(cost_amount), 0) END AS DECIMAL(38,2)) AS gross_margin
FROM b GROUP BY 1, 2
"""


def revenue_by_region_role(model: StarModel, role: str = "customer") -> DataFrame:
    """Net revenue per region reached either through the fact's own (customer) region
    or through the selling rep's home region, with the region's names. The fact is
    aggregated to the rep key before the rep dimension joins."""
    if role == "customer":
        per_region = model.fact.groupBy("region_key").agg(F.sum("net_amount").alias("net"))
    elif role == "rep":
        per_rep = model.fact.groupBy("sales_rep_key").agg(F.sum("net_amount").alias("net"))
        per_region = (
            per_rep.join(model.reps.select("sales_rep_key", "region_key"), "sales_rep_key")
            .groupBy("region_key")
            .agg(F.sum("net").alias("net"))
        )
    else:
        raise ValueError(f"role must be 'customer' or 'rep', not {role!r}")
    return per_region.join(model.regions, "region_key").select(
        "region_key", "continent", "country", "state_or_province", money("net").alias("net_revenue")
    )


def customer_rfm_scores(model: StarModel, span=ORDER_SPAN, bands: int = 5) -> DataFrame:
    """Recency, frequency and monetary value per known customer with sales in the span,
    each scored 1 (weakest) to `bands` (strongest) by rank among all such customers:
    score = bands − floor(bands × (rank − 1) ÷ customers), rank 1 being the most recent
    last order, the most distinct orders or the highest net revenue. Ties share a rank.

    Ranks come from the distributed sort-and-offset ranker, never a one-task window. The
    fact is read once: the figures per customer are checkpointed before they are ranked.
    """
    ensure_checkpointing(model.fact.sparkSession)
    lines = facts_in_span(model.fact, *span)
    per_customer = lines.groupBy("customer_key").agg(
        F.max("order_day").alias("last_order_date"),
        F.count_distinct("order_id").cast("bigint").alias("frequency"),
        money(F.sum("net_amount")).alias("monetary"),
    )
    known = per_customer.join(model.customers.select("customer_key"), "customer_key", "left_semi").checkpoint()
    rows = known.withColumn("recency_days", F.datediff(F.lit(span[1]), "last_order_date").cast("bigint"))
    rows = rows.withColumn("_recency_score", -F.col("recency_days"))
    rows = rank_desc(rows, "_recency_score", name="_r_rank", null_as=None)
    rows = rank_desc(rows, "frequency", name="_f_rank", null_as=None)
    rows = rank_desc(rows, "monetary", name="_m_rank", null_as=0)
    n = known.select(F.count(F.lit(1))).scalar()

    def score(rank: str):
        return (F.lit(bands) - F.floor(F.lit(bands) * (F.col(rank) - 1) / n)).cast("int")

    return rows.select(
        "customer_key",
        "last_order_date",
        "recency_days",
        "frequency",
        "monetary",
        score("_r_rank").alias("recency_score"),
        score("_f_rank").alias("frequency_score"),
        score("_m_rank").alias("monetary_score"),
    )


CUSTOMER_RFM_SCORES_SQL = f"""
WITH {FACT_DAYS},
c AS (
  SELECT f.customer_key, MAX(f.d) AS last_order_date, CAST(COUNT(DISTINCT f.order_id) AS BIGINT) AS frequency,
         CAST(SUM(f.net_amount) AS DECIMAL(38,2)) AS monetary
  FROM fd f
  WHERE f.d BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
    AND f.customer_key IN (SELECT customer_key FROM customer_extract)
  GROUP BY 1
), r AS (
  SELECT *, CAST(date_diff('day', last_order_date, DATE '2025-12-31') AS BIGINT) AS recency_days,
         RANK() OVER (ORDER BY last_order_date DESC) AS rr,
         RANK() OVER (ORDER BY frequency DESC) AS fr,
         RANK() OVER (ORDER BY coalesce(monetary, 0) DESC) AS mr,
         COUNT(*) OVER () AS n
  FROM c
)
SELECT customer_key, last_order_date, recency_days, frequency, monetary,
       CAST(5 - floor(5 * (rr - 1) / n) AS INTEGER) AS recency_score,
       CAST(5 - floor(5 * (fr - 1) / n) AS INTEGER) AS frequency_score,
       CAST(5 - floor(5 * (mr - 1) / n) AS INTEGER) AS monetary_score
FROM r
"""
