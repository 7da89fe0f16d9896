"""The measure library: core measures, filter handling, ranks and shares.

Every measure is computed for all cells of a grouping at once. Measures that change
their own filters (ignore a grouping, keep only some filters, replace one) compute a
second aggregate at the coarser grain and join it back null-safely on the remaining
grouping columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_from_key
from starmart.functions.rules import divide_or, money
from starmart.operators.calendar import ORDER_SPAN
from starmart.operators.ordering import rank_desc
from starmart.operators.quality import reconcile
from starmart.plans.analysis import fiscal_year_bounds, revenue_margin_by_region
from starmart.plans.model import CORE_MEASURES, DIMENSIONS, StarModel, slice_measures
from starmart.plans.sqlparts import FACT_DAYS
from starmart.plans.time_measures import GRAINS, trunc_date


def join_back(main: DataFrame, coarse: DataFrame, on: list[str], how: str = "left") -> DataFrame:
    """Attaches `coarse` columns to `main` rows, matching `on` with NULL equal to NULL."""
    if not on:
        extra = [c for c in coarse.columns]
        out = main
        for c in extra:
            out = out.withColumn(c, coarse.select(c).scalar())
        return out
    renamed = coarse.select(*[F.col(c).alias(f"_k_{c}") for c in on], *[c for c in coarse.columns if c not in on])
    cond = [main[c].eqNullSafe(renamed[f"_k_{c}"]) for c in on]
    return main.join(renamed, cond, how).drop(*[f"_k_{c}" for c in on])


def table_columns(table: str) -> set[str]:
    fact_key, _, cols = DIMENSIONS[table]
    return set(cols) | {fact_key}


def ignoring(
    model: StarModel,
    measure: str,
    by: list[str],
    filters: dict | None = None,
    drop: list[str] | str = (),
    name: str | None = None,
    span: tuple[dt.date, dt.date] | None = None,
) -> DataFrame:
    """`measure` per `by`, beside the same measure with the `drop` columns (or a whole
    dimension, given its name) removed from both the grouping and the filters."""
    dropped = table_columns(drop) if isinstance(drop, str) else set(drop)
    filters = dict(filters or {})
    main = slice_measures(model, [measure], by, filters, span)
    coarse_by = [c for c in by if c not in dropped]
    coarse_filters = {c: v for c, v in filters.items() if c not in dropped}
    coarse = slice_measures(model.lifted(dropped), [measure], coarse_by, coarse_filters, span).withColumnRenamed(
        measure, name or f"{measure}_all"
    )
    return join_back(main, coarse, coarse_by)


def keeping_only(
    model: StarModel,
    measure: str,
    by: list[str],
    filters: dict | None = None,
    table: str = "customer",
    keep: list[str] = (),
    name: str | None = None,
    span: tuple[dt.date, dt.date] | None = None,
) -> DataFrame:
    """`measure` beside its value with every filter and grouping of `table` dropped
    except the `keep` columns; lines must still match `table`."""
    dropped = table_columns(table) - set(keep)
    filters = dict(filters or {})
    main = slice_measures(model, [measure], by, filters, span, require=(table,))
    coarse_by = [c for c in by if c not in dropped]
    coarse_filters = {c: v for c, v in filters.items() if c not in dropped}
    coarse = slice_measures(model.lifted(dropped), [measure], coarse_by, coarse_filters, span, require=(table,))
    return join_back(main, coarse.withColumnRenamed(measure, name or f"{measure}_kept"), coarse_by)


def overriding(
    model: StarModel,
    measure: str,
    by: list[str],
    filters: dict | None,
    column: str,
    value,
    name: str | None = None,
    span: tuple[dt.date, dt.date] | None = None,
) -> DataFrame:
    """`measure` beside its value with the filter on `column` replaced by `value`."""
    filters = dict(filters or {})
    main = slice_measures(model, [measure], by, filters, span)
    coarse_by = [c for c in by if c != column]
    coarse_filters = {c: v for c, v in filters.items() if c != column}
    coarse_filters[column] = [value]
    coarse = slice_measures(model.lifted({column}), [measure], coarse_by, coarse_filters, span)
    return join_back(main, coarse.withColumnRenamed(measure, name or f"{measure}_override"), coarse_by)


# Named measures: each takes (model, by, filters) and returns `by` plus the measure.


def _measure(name: str):
    def compute(model: StarModel, by: list[str] = (), filters: dict | None = None, span=None) -> DataFrame:
        return slice_measures(model, [name], by, filters, span)

    compute.__name__ = name
    compute.__doc__ = f"The {name.replace('_', ' ')} measure per `by` cell."
    return compute


net_revenue = _measure("net_revenue")
gross_revenue = _measure("gross_revenue")
total_discount = _measure("total_discount")
total_cost = _measure("total_cost")
gross_margin = _measure("gross_margin")
gross_margin_pct = _measure("gross_margin_pct")
discount_pct_of_gross = _measure("discount_pct_of_gross")
order_count = _measure("order_count")
average_order_value = _measure("average_order_value")


# Report queries built on the library ----------------------------------------------------


def core_measures_by_category_year(model: StarModel) -> DataFrame:
    """The nine core measures per product category and calendar year of the order span."""
    return slice_measures(model, CORE_MEASURES, ["category", "year"], span=ORDER_SPAN)


CORE_MEASURES_BY_CATEGORY_YEAR_SQL = f"""
WITH {FACT_DAYS},
g AS (
  SELECT p.category, CAST(year(f.d) AS BIGINT) AS year,
         SUM(f.net_amount) AS n, SUM(f.gross_amount) AS g, SUM(f.discount_amount) AS dsc,
         SUM(f.cost_amount) AS c, COUNT(DISTINCT f.order_id) AS oc
  FROM fd f JOIN product_catalog p ON f.product_key = p.product_key
  WHERE f.d BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
  GROUP BY 1, 2
), m AS (
  SELECT *, CASE WHEN n IS NULL AND c IS NULL THEN NULL ELSE coalesce(n, 0) - coalesce(c, 0) END AS gm FROM g
)
SELECT category, year,
       CAST(n AS DECIMAL(38,2)) AS net_revenue, CAST(g AS DECIMAL(38,2)) AS gross_revenue,
       CAST(dsc AS DECIMAL(38,2)) AS total_discount, CAST(c AS DECIMAL(38,2)) AS total_cost,
       CAST(gm AS DECIMAL(38,2)) AS gross_margin,
       CASE WHEN n IS NULL OR n = 0 THEN 0.0 ELSE CAST(gm AS DOUBLE) / CAST(n AS DOUBLE) END AS gross_margin_pct,
       CASE WHEN g IS NULL OR g = 0 THEN 0.0 ELSE CAST(dsc AS DOUBLE) / CAST(g AS DOUBLE) END AS discount_pct_of_gross,
       CAST(oc AS BIGINT) AS order_count,
       CASE WHEN oc = 0 THEN 0.0 ELSE CAST(n AS DOUBLE) / oc END AS average_order_value
FROM m
"""


def segment_slice(model: StarModel, segments=("Enterprise", "Mid-Market"), fiscal_year: int = 2024) -> DataFrame:
    """Revenue, margin % and orders by continent and category for chosen segments in one
    fiscal year; lines must match a known customer, product and region."""
    return slice_measures(
        model,
        ["net_revenue", "gross_margin_pct", "order_count"],
        ["continent", "category"],
        filters={"segment": list(segments)},
        span=fiscal_year_bounds(fiscal_year),
        require=("customer", "product", "region"),
    )


SLICE_MEASURES_SQL = f"""
WITH {FACT_DAYS},
g AS (
  SELECT r.continent, p.category, SUM(f.net_amount) AS n, SUM(f.cost_amount) AS c,
         COUNT(DISTINCT f.order_id) AS oc
  FROM fd f
  JOIN customer_extract cu ON f.customer_key = cu.customer_key
  JOIN product_catalog p ON f.product_key = p.product_key
  JOIN geo_regions r ON f.region_key = r.region_key
  WHERE cu.segment IN ('Enterprise', 'Mid-Market')
    AND f.d BETWEEN DATE '2024-04-01' AND DATE '2025-03-31'
  GROUP BY 1, 2
)
SELECT continent, category, CAST(n AS DECIMAL(38,2)) AS net_revenue,
       CASE WHEN n IS NULL OR n = 0 THEN 0.0
            ELSE CAST(CASE WHEN c IS NULL THEN n ELSE n - c END AS DOUBLE) / CAST(n AS DOUBLE) END
         AS gross_margin_pct,
       CAST(oc AS BIGINT) AS order_count
FROM g
"""


def category_share_ignoring_segment(model: StarModel) -> DataFrame:
    """Revenue per (segment, category) beside the category's revenue over every
    customer, unknown customers included, and the resulting share."""
    out = ignoring(model, "net_revenue", ["segment", "category"], drop="customer", name="category_revenue")
    return out.select(
        "segment",
        "category",
        "net_revenue",
        "category_revenue",
        divide_or("net_revenue", "category_revenue").alias("share"),
    )


MEASURE_IGNORING_FILTER_SQL = """
WITH pair AS (
  SELECT cu.segment, p.category, SUM(f.net_amount) AS n
  FROM fact_sales f
  JOIN customer_extract cu ON f.customer_key = cu.customer_key
  JOIN product_catalog p ON f.product_key = p.product_key
  GROUP BY 1, 2
), cat AS (
  SELECT p.category, SUM(f.net_amount) AS cn
  FROM fact_sales f JOIN product_catalog p ON f.product_key = p.product_key
  GROUP BY 1
)
SELECT pair.segment, pair.category, CAST(pair.n AS DECIMAL(38,2)) AS net_revenue,
       CAST(cat.cn AS DECIMAL(38,2)) AS category_revenue,
       CASE WHEN cat.cn IS NULL OR cat.cn = 0 THEN 0.0 ELSE CAST(pair.n AS DOUBLE) / CAST(cat.cn AS DOUBLE) END AS share
FROM pair LEFT JOIN cat ON pair.category IS NOT DISTINCT FROM cat.category
"""


def customer_share_of_region(model: StarModel) -> DataFrame:
    """Each customer's revenue beside the revenue of all customers of its region (the
    customer's own region), every other customer filter dropped."""
    out = keeping_only(
        model,
        "net_revenue",
        ["customer_key", "customer_region_key"],
        table="customer",
        keep=["customer_region_key"],
        name="region_revenue",
    )
    return out.select(
        "customer_key",
        F.col("customer_region_key").alias("region_key"),
        "net_revenue",
        "region_revenue",
        divide_or("net_revenue", "region_revenue").alias("share"),
    )


MEASURE_KEEPING_ONLY_SQL = """
WITH c AS (
  SELECT cu.customer_key, cu.region_key, SUM(f.net_amount) AS n
  FROM fact_sales f JOIN customer_extract cu ON f.customer_key = cu.customer_key
  GROUP BY 1, 2
), r AS (
  SELECT region_key, SUM(n) AS rn FROM c GROUP BY 1
)
SELECT c.customer_key, c.region_key, CAST(c.n AS DECIMAL(38,2)) AS net_revenue,
       CAST(r.rn AS DECIMAL(38,2)) AS region_revenue,
       CASE WHEN r.rn IS NULL OR r.rn = 0 THEN 0.0 ELSE CAST(c.n AS DOUBLE) / CAST(r.rn AS DOUBLE) END AS share
FROM c LEFT JOIN r ON c.region_key IS NOT DISTINCT FROM r.region_key
"""


def category_beside_security(model: StarModel, category: str = "Security") -> DataFrame:
    """Revenue per (category, year) beside one category's revenue in that year."""
    out = overriding(
        model, "net_revenue", ["category", "year"], {}, "category", category, name="security_revenue", span=ORDER_SPAN
    )
    return out.select("category", "year", "net_revenue", "security_revenue")


MEASURE_OVERRIDING_FILTER_SQL = f"""
WITH {FACT_DAYS},
g AS (
  SELECT p.category, CAST(year(f.d) AS BIGINT) AS year, SUM(f.net_amount) AS n
  FROM fd f JOIN product_catalog p ON f.product_key = p.product_key
  WHERE f.d BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
  GROUP BY 1, 2
)
SELECT g.category, g.year, CAST(g.n AS DECIMAL(38,2)) AS net_revenue,
       CAST(s.n AS DECIMAL(38,2)) AS security_revenue
FROM g LEFT JOIN g s ON s.year = g.year AND s.category = 'Security'
"""


def enterprise_segment_revenue(model: StarModel, segment: str = "Enterprise") -> DataFrame:
    """Revenue per (continent, segment) beside the continent's revenue of one segment:
    the segment filter is replaced, not combined."""
    out = overriding(model, "net_revenue", ["continent", "segment"], {}, "segment", segment, name="enterprise_revenue")
    return out.select("continent", "segment", "net_revenue", "enterprise_revenue")


ENTERPRISE_SEGMENT_REVENUE_SQL = """
WITH g AS (
  SELECT r.continent, cu.segment, SUM(f.net_amount) AS n
  FROM fact_sales f
  JOIN geo_regions r ON f.region_key = r.region_key
  JOIN customer_extract cu ON f.customer_key = cu.customer_key
  GROUP BY 1, 2
)
SELECT g.continent, g.segment, CAST(g.n AS DECIMAL(38,2)) AS net_revenue,
       CAST(e.n AS DECIMAL(38,2)) AS enterprise_revenue
FROM g LEFT JOIN g e ON e.continent = g.continent AND e.segment = 'Enterprise'
"""


def _ranked_names(reps: DataFrame, per_rep: DataFrame) -> DataFrame:
    """Every rep name with the sum of `net` over the reps who share it, and its rank."""
    per_name = reps.select("sales_rep_key", "rep_name").join(per_rep, "sales_rep_key", "left").groupBy("rep_name").agg(money(F.sum("net")).alias("net_revenue"))
    return rank_desc(per_name, "net_revenue", name="rep_revenue_rank")


def rep_revenue_rank(model: StarModel) -> DataFrame:
    """Every rep name ranked by net revenue; reps sharing a name are merged, reps
    without sales rank with zero revenue. A slicer on the name limits what is listed, not
    what is ranked."""
    everyone = model.lifted({"rep_name"})
    ranked = _ranked_names(everyone.reps, everyone.fact.groupBy("sales_rep_key").agg(F.sum("net_amount").alias("net")))
    return ranked if everyone is model else ranked.join(model.reps.select("rep_name").distinct(), "rep_name", "left_semi")


REP_REVENUE_RANK_SQL = """
WITH n AS (
  SELECT r.rep_name, SUM(f.net_amount) AS s
  FROM sales_reps r LEFT JOIN fact_sales f ON f.sales_rep_key = r.sales_rep_key
  GROUP BY 1
)
SELECT rep_name, CAST(s AS DECIMAL(38,2)) AS net_revenue,
       CAST(RANK() OVER (ORDER BY coalesce(s, 0) DESC) AS INTEGER) AS rep_revenue_rank
FROM n
"""


def revenue_rank_within_region(model: StarModel) -> DataFrame:
    """Each customer with sales ranked by net revenue among its region's customers. Slicers on
    customers, but for their region, limit what is listed, not what is ranked."""
    everyone = model.lifted(table_columns("customer") - {"customer_region_key"})
    per_customer = everyone.fact.groupBy("customer_key").agg(F.sum("net_amount").alias("net"))
    customers = everyone.customers.select("customer_key", "region_key")
    rows = per_customer.join(customers, "customer_key").select(
        "customer_key", "region_key", money("net").alias("net_revenue")
    )
    ranked = rank_desc(rows, "net_revenue", ["region_key"], name="region_rank")
    return ranked if everyone is model else ranked.join(model.fact.select("customer_key").distinct(), "customer_key", "left_semi")


REVENUE_RANK_WITHIN_REGION_SQL = """
WITH c AS (
  SELECT cu.customer_key, cu.region_key, SUM(f.net_amount) AS s
  FROM fact_sales f JOIN customer_extract cu ON f.customer_key = cu.customer_key
  GROUP BY 1, 2
)
SELECT customer_key, region_key, CAST(s AS DECIMAL(38,2)) AS net_revenue,
       CAST(RANK() OVER (PARTITION BY region_key ORDER BY coalesce(s, 0) DESC) AS INTEGER) AS region_rank
FROM c
"""


def revenue_rank(model: StarModel, by: list[str], within: list[str] = ()) -> DataFrame:
    """Groups of any model columns `by`, ranked by net revenue among the groups that share
    the `within` columns. Only groups with sales are listed."""
    cells = slice_measures(model, ["net_revenue"], [*within, *by])
    return rank_desc(cells, "net_revenue", within, name="revenue_rank")


def pct_of_total_revenue(model: StarModel, by: list[str] = ("segment",)) -> DataFrame:
    """Each group's share of all net revenue, by customer segment unless `by` names other
    columns. Lines that match no dimension row count in the total, and no slicer on customers
    limits it."""
    cells = slice_measures(model, ["net_revenue"], by)
    total = model.lifted(table_columns("customer")).fact.select(F.sum("net_amount")).scalar()
    return cells.select(*by, "net_revenue", divide_or(F.col("net_revenue"), total).alias("pct_of_total"))


PCT_OF_TOTAL_REVENUE_SQL = """
WITH s AS (
  SELECT cu.segment, SUM(f.net_amount) AS n
  FROM fact_sales f JOIN customer_extract cu ON f.customer_key = cu.customer_key
  GROUP BY 1
), t AS (SELECT SUM(net_amount) AS tn FROM fact_sales)
SELECT s.segment, CAST(s.n AS DECIMAL(38,2)) AS net_revenue,
       CASE WHEN t.tn IS NULL OR t.tn = 0 THEN 0.0 ELSE CAST(s.n AS DOUBLE) / CAST(t.tn AS DOUBLE) END AS pct_of_total
FROM s, t
"""


def new_customers_this_year(customers: DataFrame, years=(2023, 2024, 2025)) -> DataFrame:
    """Customers whose signup year is each calendar year, counted on the dimension
    whether or not they bought; NULL for a year without any."""
    spark = customers.sparkSession
    spine = spark.createDataFrame([(int(y),) for y in years], "year bigint")
    counts = (
        customers.where(F.col("signup_year").isin(list(years)))
        .groupBy(F.col("signup_year").alias("year"))
        .agg(F.count_distinct("customer_key").alias("new_customers"))
    )
    return (
        spine.join(F.broadcast(counts), "year", "left")
        .select("year", F.col("new_customers").cast("bigint"))
        .orderBy("year")
    )


NEW_CUSTOMERS_THIS_YEAR_SQL = """
WITH y AS (SELECT CAST(unnest([2023, 2024, 2025]) AS BIGINT) AS year),
c AS (SELECT signup_year, COUNT(DISTINCT customer_key) AS n FROM customer_extract GROUP BY 1)
SELECT y.year, CAST(c.n AS BIGINT) AS new_customers
FROM y LEFT JOIN c ON c.signup_year = y.year
ORDER BY y.year
"""



def reconcile_region_revenue(model: StarModel, fiscal_year: int = 2025) -> DataFrame:
    """The region query checked against the measure library on the same rows: revenue
    and margin per (continent, country), and whether both pairs agree."""
    query = revenue_margin_by_region(model.fact, model.regions, fiscal_year).select(
        "continent", "country", F.col("net_revenue").alias("query_revenue"), F.col("gross_margin").alias("query_margin")
    )
    lib = slice_measures(
        model, ["net_revenue", "gross_margin"], ["continent", "country"], span=fiscal_year_bounds(fiscal_year)
    ).select(
        "continent",
        "country",
        F.round("net_revenue", 2).cast("decimal(38,2)").alias("measure_revenue"),
        F.round("gross_margin", 2).cast("decimal(38,2)").alias("measure_margin"),
    )
    out = reconcile(query, lib, ["continent", "country"], [("query_revenue", "measure_revenue"), ("query_margin", "measure_margin")])
    return out.select("continent", "country", "query_revenue", "measure_revenue", "query_margin", "measure_margin", "matches")


RECONCILE_REGION_REVENUE_SQL = f"""
WITH {FACT_DAYS},
j AS (
  SELECT g.continent, g.country, f.net_amount, f.cost_amount
  FROM fd f JOIN geo_regions g ON f.region_key = g.region_key
  WHERE f.d BETWEEN DATE '2025-04-01' AND DATE '2026-03-31'
), q AS (
  SELECT continent, country, CAST(ROUND(SUM(net_amount), 2) AS DECIMAL(38,2)) AS qr,
         CAST(ROUND(SUM(net_amount - cost_amount), 2) AS DECIMAL(38,2)) AS qm
  FROM j GROUP BY 1, 2
), m AS (
  SELECT continent, country, SUM(net_amount) AS n, SUM(cost_amount) AS c FROM j GROUP BY 1, 2
), mm AS (
  SELECT continent, country, CAST(n AS DECIMAL(38,2)) AS mr,
         CAST(CASE WHEN n IS NULL AND c IS NULL THEN NULL ELSE coalesce(n, 0) - coalesce(c, 0) END AS DECIMAL(38,2)) AS mmg
  FROM m
)
SELECT coalesce(q.continent, mm.continent) AS continent, coalesce(q.country, mm.country) AS country,
       q.qr AS query_revenue, mm.mr AS measure_revenue, q.qm AS query_margin, mm.mmg AS measure_margin,
       coalesce(q.qr = mm.mr AND q.qm = mm.mmg, false) AS matches
FROM q FULL OUTER JOIN mm
  ON q.continent IS NOT DISTINCT FROM mm.continent AND q.country IS NOT DISTINCT FROM mm.country
"""


def new_customers(model: StarModel, grain: str = "year", filters: dict | None = None, span=ORDER_SPAN) -> DataFrame:
    """Customers acquired in the year of each period's last day, at any grain, counted
    on the customer dimension whether or not they bought (NULL when none).

    Filters on customer attributes (including the customer's region) apply; a filter on
    `signup_year` is replaced by the period's year. Filters on products, reps or dates
    do not reach the customer dimension, since filters flow one way, towards the fact.
    """
    unit, step, _ = GRAINS[grain]
    customer_cols = set(DIMENSIONS["customer"][2]) | {"customer_key"}
    kept = {c: v for c, v in (filters or {}).items() if c in customer_cols and c != "signup_year"}
    cols = DIMENSIONS["customer"][2]
    customers = model.customers.select("customer_key", *[F.col(src).alias(name) for name, src in cols.items()])
    for c, values in kept.items():
        present = [v for v in values if v is not None]
        cond = F.col(c).isin(present) if present else F.lit(False)
        if len(present) < len(values):
            cond = cond | F.col(c).isNull()
        customers = customers.where(cond)
    per_year = customers.where(F.col("signup_year").isNotNull()).groupBy("signup_year").agg(
        F.count_distinct("customer_key").cast("bigint").alias("new_customers")
    )
    first = span[0] if grain == "day" else trunc_date(span[0], unit)
    last = span[1] if grain == "day" else trunc_date(span[1], unit)
    periods = model.fact.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr(step))).alias("period_start")
    )
    period_end = F.col("period_start") if grain == "day" else F.date_sub(F.add_months(F.col("period_start"), {"month": 1, "quarter": 3, "year": 12}[grain]), 1)
    periods = periods.withColumn("signup_year", F.year(period_end).cast("bigint"))
    return (
        periods.join(F.broadcast(per_year), "signup_year", "left")
        .select("period_start", "new_customers")
        .orderBy("period_start")
    )


def slicer_selection_measures(model: StarModel, fiscal_year: int = 2024, segment: str = "Enterprise") -> DataFrame:
    """What rank, share and segment revenue show when one rep name, customer or segment is selected.

    Every selection is computed at once: the page's lines are summed up by rep and customer, and
    each measure reads the sums at the grain that its own filters leave.
    """
    lo, hi = (d.year * 10000 + d.month * 100 + d.day for d in fiscal_year_bounds(fiscal_year))
    page = model.fact.where(F.col("date_key").between(lo, hi) & date_from_key("date_key").isNotNull())
    customers = model.customers.select("customer_key", "segment", "region_key")
    sums = page.groupBy("sales_rep_key", "customer_key").agg(F.sum("net_amount").alias("net"))
    known = sums.join(customers.select("customer_key", "segment"), "customer_key", "left")
    chosen = F.col("segment") == segment
    total, of_segment = (known.agg(money(F.sum(c))).scalar() for c in (F.col("net"), F.when(chosen, F.col("net"))))
    columns = lambda slicer, selected, rank, share, special: [
        F.lit(slicer).alias("slicer"), selected.cast("string").alias("selected"), "net_revenue",
        rank.cast("int").alias("revenue_rank"), share.alias("pct_of_total"), special.alias("enterprise_revenue"),
    ]
    share = lambda whole: divide_or(F.col("net_revenue"), whole)

    per_rep = known.groupBy("sales_rep_key").agg(F.sum("net").alias("net"), F.sum(F.when(chosen, F.col("net"))).alias("special"))
    special = model.reps.select("sales_rep_key", "rep_name").join(per_rep, "sales_rep_key").groupBy("rep_name").agg(money(F.sum("special")).alias("special"))
    reps = _ranked_names(model.reps, per_rep).join(special, "rep_name")

    per_customer = customers.join(known.groupBy("customer_key").agg(money(F.sum("net")).alias("net_revenue")), "customer_key", "left")
    ranked = rank_desc(per_customer, "net_revenue", ["region_key"]).where("net_revenue IS NOT NULL")
    segments = known.where("segment IS NOT NULL").groupBy("segment").agg(money(F.sum("net")).alias("net_revenue"))
    return (
        reps.select(*columns("rep_name", F.col("rep_name"), F.col("rep_revenue_rank"), share(F.col("net_revenue")), F.col("special")))
        .unionByName(ranked.select(*columns("customer_key", F.col("customer_key"), F.col("rank"), share(total), F.when(chosen, F.col("net_revenue")))))
        .unionByName(segments.select(*columns("segment", F.col("segment"), F.lit(None), share(total), of_segment)))
    )


SLICER_SELECTION_MEASURES_SQL = f"""
WITH {FACT_DAYS},
p AS (SELECT f.*, c.segment, c.customer_key IS NOT NULL AS known, c.region_key AS home
      FROM fd f LEFT JOIN customer_extract c ON c.customer_key = f.customer_key
      WHERE f.d BETWEEN DATE '2024-04-01' AND DATE '2025-03-31'),
t AS (SELECT SUM(net_amount) AS total, SUM(net_amount) FILTER (WHERE segment = 'Enterprise') AS special FROM p),
r AS (SELECT rep_name, SUM(net_amount) AS n, SUM(net_amount) FILTER (WHERE segment = 'Enterprise') AS special, COUNT(order_id) AS lines
      FROM sales_reps s LEFT JOIN p ON p.sales_rep_key = s.sales_rep_key GROUP BY 1),
c AS (SELECT x.customer_key, x.region_key, x.segment, SUM(net_amount) AS n, COUNT(order_id) AS lines
      FROM customer_extract x LEFT JOIN p ON p.customer_key = x.customer_key GROUP BY 1, 2, 3),
u AS (
  SELECT 'rep_name' AS slicer, rep_name AS selected, n, RANK() OVER (ORDER BY coalesce(n, 0) DESC) AS k, n AS whole, special, lines FROM r
  UNION ALL
  SELECT 'customer_key', CAST(customer_key AS VARCHAR), n, RANK() OVER (PARTITION BY region_key ORDER BY coalesce(n, 0) DESC), total,
         CASE WHEN segment = 'Enterprise' THEN n END, lines FROM c, t
  UNION ALL
  SELECT 'segment', segment, SUM(net_amount), NULL, any_value(total), any_value(special), COUNT(*) FROM p, t WHERE segment IS NOT NULL GROUP BY 2
)
SELECT slicer, selected, CAST(n AS DECIMAL(38,2)) AS net_revenue, CAST(k AS INTEGER) AS revenue_rank,
       CASE WHEN coalesce(whole, 0) = 0 THEN 0.0 ELSE CAST(n AS DOUBLE) / CAST(whole AS DOUBLE) END AS pct_of_total,
       CAST(special AS DECIMAL(38,2)) AS enterprise_revenue
FROM u WHERE lines > 0
"""
