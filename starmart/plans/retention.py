"""Customers who stay and customers who leave."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.calendar import facts_in_span
from starmart.plans.sqlparts import FACT_DAYS


def customer_churn_by_segment(
    sales: list[DataFrame], customers: list[DataFrame], years: tuple[int, ...] = (2023, 2024)
) -> DataFrame:
    """Per segment and year, the active customers with and without sales a year later.

    Any sale makes a customer active. `sales` and `customers` come from several channels; a
    customer key in more than one customer table goes by the first. Every sale shrinks to a
    few flags per customer before the shuffle, so a customer with a third of all sales
    costs no more than others.
    """
    span = (dt.date(min(years), 1, 1), dt.date(max(years) + 1, 12, 31))
    lines = [facts_in_span(s.select("customer_key", "date_key"), *span) for s in sales]
    days = lines[0]
    for more in lines[1:]:
        days = days.unionByName(more)
    flags = {y: f"active_{y}" for y in sorted({*years, *[y + 1 for y in years]})}
    active = days.groupBy("customer_key").agg(*[F.bool_or(F.year("order_day") == y).alias(c) for y, c in flags.items()])
    known = customers[0].select("customer_key", "segment")
    for more in customers[1:]:
        known = known.unionByName(more.select("customer_key", "segment").join(known, "customer_key", "left_anti"))
    cells = F.array(
        *[
            F.struct(F.lit(y).cast("bigint").alias("year"), F.col(flags[y]).alias("active"), F.col(flags[y + 1]).alias("again"))
            for y in years
        ]
    )
    years_of = active.join(known, "customer_key").select("segment", F.inline(cells)).where("active")
    return years_of.groupBy("segment", "year").agg(
        F.count_if(~F.col("again")).alias("churned_customers"), F.count_if("again").alias("retained_customers")
    )


CUSTOMER_CHURN_BY_SEGMENT_SQL = f"""
WITH {FACT_DAYS},
shop AS (
  SELECT customer_key, CASE WHEN strftime(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(date_key AS VARCHAR)
                            THEN CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) END AS d
  FROM shop_sales
), a AS (
  SELECT DISTINCT customer_key, CAST(year(d) AS BIGINT) AS year
  FROM (SELECT customer_key, d FROM fd UNION ALL SELECT customer_key, d FROM shop) WHERE d IS NOT NULL
), c AS (
  SELECT customer_key, segment FROM customer_extract
  UNION ALL
  SELECT customer_key, segment FROM shop_customers WHERE customer_key NOT IN (SELECT customer_key FROM customer_extract)
)
SELECT c.segment, a.year, COUNT(*) FILTER (WHERE n.customer_key IS NULL) AS churned_customers,
       COUNT(n.customer_key) AS retained_customers
FROM a JOIN c ON c.customer_key = a.customer_key
LEFT JOIN a n ON n.customer_key = a.customer_key AND n.year = a.year + 1
WHERE a.year IN (2023, 2024)
GROUP BY 1, 2
"""
