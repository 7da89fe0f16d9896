"""What customers buy together, and what the dashboard shows for every slicer setting.

Both count over sets of bounded size: the products of a customer, the report cells of an
order. Most sets are alike, so equal ones are merged before they are expanded, and the
expansion grows with the variety of sets, not with the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_from_key, fiscal_year_label
from starmart.functions.rules import blank_minus, divide_or, money
from starmart.operators.calendar import ORDER_SPAN


def product_cross_sell(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Product pairs that the same customers bought: how many bought both, how many each, and the lift.

    A customer has bought a product if any line says so. A set holds at most the catalog.
    """
    bought = fact.select("customer_key", "product_key").where("customer_key IS NOT NULL").distinct().join(products.select("product_key").distinct(), "product_key")
    sets = bought.groupBy("customer_key").agg(F.array_sort(F.collect_set("product_key")).alias("bought"))
    sets = sets.groupBy("bought").agg(F.count("*").alias("customers"))
    pairs = sets.select("customers", F.posexplode("bought").alias("at", "product_key"), "bought").select(
        "customers", "product_key", F.explode(F.expr("slice(bought, at + 2, size(bought))")).alias("other_product_key")
    )
    both = pairs.groupBy("product_key", "other_product_key").agg(F.sum("customers").alias("customers_both"))
    single = sets.select("customers", F.explode("bought").alias("product_key")).groupBy("product_key").agg(F.sum("customers").alias("customers_first"))
    other = single.toDF("other_product_key", "customers_second")
    everyone = sets.agg(F.sum("customers")).scalar()
    return both.join(single, "product_key").join(other, "other_product_key").select(
        "product_key", "other_product_key", "customers_both", "customers_first", "customers_second",
        (F.col("customers_both") * everyone / (F.col("customers_first") * F.col("customers_second"))).alias("lift"),
    )


PRODUCT_CROSS_SELL_SQL = """
WITH b AS (SELECT DISTINCT customer_key, product_key FROM fact_sales
           WHERE customer_key IS NOT NULL AND product_key IN (SELECT product_key FROM product_catalog)),
s AS (SELECT product_key, COUNT(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_key, y.product_key AS other_product_key, COUNT(*) AS n
      FROM b x JOIN b y ON x.customer_key = y.customer_key AND x.product_key < y.product_key GROUP BY 1, 2)
SELECT p.product_key, p.other_product_key, CAST(p.n AS BIGINT) AS customers_both, CAST(f.n AS BIGINT) AS customers_first,
       CAST(o.n AS BIGINT) AS customers_second,
       CAST(p.n * (SELECT COUNT(DISTINCT customer_key) FROM b) AS DOUBLE) / (f.n * o.n) AS lift
FROM p JOIN s f ON f.product_key = p.product_key JOIN s o ON o.product_key = p.other_product_key
"""

SLICERS = ["fiscal_year", "continent", "segment", "category"]
ALL = "All"


def _settings(cells: DataFrame) -> DataFrame:
    """Each row once for every slicer setting that keeps it: `All`, or its value if it has one."""
    for slicer in SLICERS:
        cells = cells.withColumn(slicer, F.explode(F.array_compact(F.array(F.lit(ALL), slicer))))
    return cells


def dashboard_slicer_cube(fact: DataFrame, customers: DataFrame, products: DataFrame, regions: DataFrame, span=ORDER_SPAN) -> DataFrame:
    """Executive figures for every setting of the slicers, each `All` or one value.

    `All` keeps lines without a value, too. Amounts add up from the cells of the four
    attributes. Orders do not, since one may have lines in several cells: each order's set of
    cells is looked at, and a setting counts it once.
    """
    day = date_from_key("date_key")
    lines = (
        fact.withColumn("fiscal_year", F.when(day.between(F.lit(span[0]), F.lit(span[1])), fiscal_year_label(day)))
        .join(customers.select("customer_key", "segment"), "customer_key", "left")
        .join(products.select("product_key", "category"), "product_key", "left")
        .join(regions.select("region_key", "continent"), "region_key", "left")
    )
    amounts = lines.groupBy(*SLICERS).agg(F.sum("net_amount").alias("net"), F.sum("cost_amount").alias("cost"))
    amounts = _settings(amounts).groupBy(*SLICERS).agg(money(F.sum("net")).alias("net_revenue"), F.sum("cost").alias("cost"))

    cells = lines.where("order_id IS NOT NULL").groupBy("order_id").agg(F.array_sort(F.collect_set(F.struct(*SLICERS))).alias("cells"))
    cells = cells.groupBy("cells").agg(F.count("*").alias("orders"), F.min("order_id").alias("set"))
    counted = cells.select("orders", "set", F.explode("cells").alias("cell")).select("orders", "set", "cell.*")
    counted = _settings(counted).distinct().groupBy(*SLICERS).agg(F.sum("orders").alias("order_count"))
    return amounts.join(counted, SLICERS, "left").withColumn("order_count", F.coalesce("order_count", F.lit(0))).select(
        *SLICERS, "net_revenue", money(blank_minus("net_revenue", "cost")).alias("gross_margin"),
        divide_or(blank_minus("net_revenue", "cost"), "net_revenue").alias("gross_margin_pct"), "order_count",
        divide_or("net_revenue", "order_count").alias("average_order_value"),
    )


DASHBOARD_SLICER_CUBE_SQL = """
WITH l AS (
  SELECT f.order_id, f.net_amount, f.cost_amount, g.continent, c.segment, p.category,
         CASE WHEN d BETWEEN DATE '2023-01-01' AND DATE '2025-12-31' THEN 'FY' || CAST(year(d - INTERVAL 3 MONTH) AS VARCHAR) END AS fiscal_year
  FROM (SELECT *, CASE WHEN strftime(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(date_key AS VARCHAR)
                       THEN CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) END AS d FROM fact_sales) f
  LEFT JOIN customer_extract c ON c.customer_key = f.customer_key
  LEFT JOIN product_catalog p ON p.product_key = f.product_key LEFT JOIN geo_regions g ON g.region_key = f.region_key
), g AS (
  SELECT fiscal_year, continent, segment, category,
         GROUPING(fiscal_year) AS a, GROUPING(continent) AS b, GROUPING(segment) AS c, GROUPING(category) AS d,
         SUM(net_amount) AS n, SUM(cost_amount) AS k, COUNT(DISTINCT order_id) AS o
  FROM l GROUP BY CUBE (fiscal_year, continent, segment, category)
)
SELECT CASE a WHEN 1 THEN 'All' ELSE fiscal_year END AS fiscal_year, CASE b WHEN 1 THEN 'All' ELSE continent END AS continent,
       CASE c WHEN 1 THEN 'All' ELSE segment END AS segment, CASE d WHEN 1 THEN 'All' ELSE category END AS category,
       CAST(n AS DECIMAL(38,2)) AS net_revenue, CAST(n - coalesce(k, 0) AS DECIMAL(38,2)) AS gross_margin,
       CASE WHEN n = 0 THEN 0.0 ELSE CAST(n - coalesce(k, 0) AS DOUBLE) / CAST(n AS DOUBLE) END AS gross_margin_pct,
       CAST(o AS BIGINT) AS order_count, CASE WHEN o = 0 THEN 0.0 ELSE CAST(n AS DOUBLE) / o END AS average_order_value
FROM g WHERE (a = 1 OR fiscal_year IS NOT NULL) AND (b = 1 OR continent IS NOT NULL)
  AND (c = 1 OR segment IS NOT NULL) AND (d = 1 OR category IS NOT NULL) AND o IS NOT NULL AND n IS NOT NULL
"""
