"""The lines behind every figure, and what moved revenue from one year to the next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_from_key, fiscal_year_label
from starmart.functions.rules import exact_round_ratio, money
from starmart.operators.calendar import facts_in_span
from starmart.plans.sqlparts import FACT_DAYS
from starmart.sources.warehouse import Warehouse

LINE_COLUMNS = [
    "order_id", "sale_date", "fiscal_year", "customer_name", "industry", "segment", "product_name", "subcategory", "category", "rep_name",
    "continent", "country", "state_or_province", "quantity", "gross_amount", "discount_amount", "net_amount", "cost_amount",
]


def named_lines(fact: DataFrame, customers: DataFrame, products: DataFrame, reps: DataFrame, regions: DataFrame) -> DataFrame:
    """Every fact line with names in place of keys; unknown keys give NULL names. Dimension keys are unique."""
    day = date_from_key("date_key")
    return (
        fact.withColumns({"sale_date": day, "fiscal_year": fiscal_year_label(day)})
        .join(products.select("product_key", "product_name", "subcategory", "category"), "product_key", "left")
        .join(regions.select("region_key", "continent", "country", "state_or_province"), "region_key", "left")
        .join(reps.select("sales_rep_key", "rep_name"), "sales_rep_key", "left")
        .join(customers.select("customer_key", "customer_name", "industry", "segment"), "customer_key", "left")
        .select(*LINE_COLUMNS)
    )


def load_drill_through(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Replaces the table that drill-through pages read. A page asks for a month or a fiscal year and a
    category, so lines are partitioned by month and sorted by category and customer within it."""
    keys = ["sale_month", "category", "customer_name"]
    month = F.date_format("sale_date", "yyyyMM").cast("int")
    wh.replace(lines.withColumn("sale_month", month).repartitionByRange(*keys).sortWithinPartitions(*keys), "drill_through_lines", "sale_month")
    wh.commit("drill-through lines")
    return wh.read("drill_through_lines").select(*LINE_COLUMNS)


DRILL_THROUGH_LINES_SQL = f"""
WITH {FACT_DAYS}
SELECT order_id, d AS sale_date, 'FY' || CAST(year(d - INTERVAL 3 MONTH) AS VARCHAR) AS fiscal_year, customer_name, industry, segment,
       product_name, subcategory, category, rep_name, continent, country, state_or_province,
       quantity, gross_amount, discount_amount, net_amount, cost_amount
FROM fd f LEFT JOIN customer_extract c ON c.customer_key = f.customer_key LEFT JOIN product_catalog p ON p.product_key = f.product_key
LEFT JOIN sales_reps r ON r.sales_rep_key = f.sales_rep_key LEFT JOIN geo_regions g ON g.region_key = f.region_key
"""


def revenue_bridge(fact: DataFrame, products: DataFrame, years: tuple[int, ...] = (2024, 2025)) -> DataFrame:
    """Each category's revenue change from the year before, split into volume, price and range effects.

    A product sold in both years (units above 0) has a volume effect, its earlier revenue
    scaled to the new units, and a price effect, the rest of its change. The whole change of
    any other product is a range effect. Lines shrink to one row per product before the join.
    """
    compared_years = sorted({*years, *(y - 1 for y in years)})
    lines = facts_in_span(fact, dt.date(compared_years[0], 1, 1), dt.date(compared_years[-1], 12, 31))
    of_year = lambda c, y: F.coalesce(F.sum(F.when(F.year("order_day") == y, F.col(c))), F.lit(0))
    revenue = [money(of_year("net_amount", y)).alias(f"revenue_{y}") for y in compared_years]
    units = [of_year("quantity", y).alias(f"units_{y}") for y in compared_years]
    sold = lines.groupBy("product_key").agg(*revenue, *units)
    filled = products.select("product_key", "category").join(sold, "product_key", "left").na.fill(0)
    compared = F.array(*(
        F.struct(
            F.lit(y).cast("bigint").alias("year"), F.col(f"revenue_{y}").alias("revenue"), F.col(f"revenue_{y - 1}").alias("before"),
            F.col(f"units_{y}").alias("units"), F.col(f"units_{y - 1}").alias("units_before"),
        ) for y in years
    ))
    change, both = F.col("revenue") - F.col("before"), (F.col("units") > 0) & (F.col("units_before") > 0)
    scaled = exact_round_ratio(F.col("before") * F.col("units"), "units_before", 2)
    volume = F.when(both, scaled - F.col("before")).otherwise(0)
    effects = filled.select("category", F.inline(compared)).withColumn("volume", volume)
    total = lambda c: money(F.sum(c))
    return effects.groupBy("category", "year").agg(
        total("revenue").alias("net_revenue"), total("before").alias("previous_revenue"), total("volume").alias("volume_effect"),
        total(F.when(both, change - F.col("volume")).otherwise(0)).alias("price_effect"), total(F.when(both, 0).otherwise(change)).alias("range_effect"),
    )


REVENUE_BRIDGE_SQL = f"""
WITH {FACT_DAYS},
y AS (SELECT unnest([2023, 2024, 2025]) AS year),
s AS (
  SELECT p.category, p.product_key, y.year, CAST(coalesce(SUM(net_amount), 0) * 100 AS HUGEINT) AS r, CAST(coalesce(SUM(quantity), 0) AS HUGEINT) AS u
  FROM product_catalog p CROSS JOIN y LEFT JOIN fd ON fd.product_key = p.product_key AND year(fd.d) = y.year GROUP BY ALL
), e AS (
  SELECT n.category, n.year, n.r, o.r AS b, n.u > 0 AND o.u > 0 AS sold,
         CASE WHEN n.u > 0 AND o.u > 0 THEN sign(o.r) * ((2 * abs(o.r) * n.u + o.u) // (2 * o.u)) - o.r ELSE 0 END AS v
  FROM s n JOIN s o ON o.product_key = n.product_key AND o.year = n.year - 1
)
SELECT category, CAST(year AS BIGINT) AS year, CAST(CAST(SUM(r) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(38,2)) AS net_revenue,
       CAST(CAST(SUM(b) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(38,2)) AS previous_revenue,
       CAST(CAST(SUM(v) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(38,2)) AS volume_effect,
       CAST(CAST(SUM(CASE WHEN sold THEN r - b - v ELSE 0 END) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(38,2)) AS price_effect,
       CAST(CAST(SUM(CASE WHEN sold THEN 0 ELSE r - b END) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(38,2)) AS range_effect
FROM e GROUP BY ALL
"""
