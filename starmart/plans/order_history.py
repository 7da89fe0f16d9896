"""Every version of an order, so that closed reports can be rebuilt and audited.

Later export files correct orders that earlier ones sent. What was known on a day is what
staging keeps of the rows exported until then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.staging import STAGED_COLUMNS, preference, staged_fields, typed_orders
from starmart.plans.sqlparts import PARSED, STAGING_ORDER
from starmart.sources.warehouse import Warehouse

OPEN_END = dt.date(9999, 12, 31)


def order_versions(raw: DataFrame) -> DataFrame:
    """One row per trimmed order id and unbroken run of days (in UTC) with the same staged row.

    `valid_to` is the first day on which another row holds. Exported rows shrink to one per
    id and day first, so an id that many rows share, such as the empty one, brings no more
    rows to the window than there are days with exports.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("exported_at") / 86400).cast("int"))
    typed = typed_orders(raw).withColumn("valid_from", day)
    daily = typed.groupBy("stage_key", "valid_from").agg(F.min(preference(typed)).alias("row"))
    in_time = Window.partitionBy("stage_key").orderBy("valid_from")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = F.struct(*staged_fields("row"))
    known = daily.withColumn("row", F.min("row").over(so_far)).select("stage_key", "valid_from", staged.alias("row"))
    changed = known.withColumn("old", F.lag("row").over(in_time)).where("NOT old <=> row")
    until = F.lead("valid_from").over(in_time)
    return changed.select(
        F.col("stage_key").alias("raw_order_id"), "valid_from", F.coalesce(until, F.lit(OPEN_END)).alias("valid_to"), until.isNull().alias("is_current"), "row.*"
    )


def known_on(versions: DataFrame, day: dt.date) -> DataFrame:
    """The staged orders as they were known at the end of `day`."""
    return versions.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to") > F.lit(day))).select(*STAGED_COLUMNS)


def load_order_history(wh: Warehouse, raw: DataFrame) -> DataFrame:
    """Replaces the table of order versions, current and closed ones in partitions of their own."""
    versions = order_versions(raw)
    wh.replace(versions.withColumn("current_part", F.col("is_current").cast("int")), "order_line_history", "current_part")
    wh.commit("order line history")
    return wh.read("order_line_history").select(*versions.columns)


ORDER_LINE_HISTORY_SQL = f"""
WITH {PARSED},
days AS (SELECT DISTINCT k AS id, CAST(exported_at AS DATE) AS day FROM parsed),
known AS (
  SELECT * FROM (
    SELECT days.id, days.day, p.*, ROW_NUMBER() OVER (PARTITION BY days.id, days.day ORDER BY {STAGING_ORDER}) AS rn
    FROM days JOIN parsed p ON p.k = days.id AND CAST(p.exported_at AS DATE) <= days.day) WHERE rn = 1
), valued AS (
  SELECT *, [CAST(order_id AS VARCHAR), CAST(order_date AS VARCHAR), CAST(customer_key AS VARCHAR), CAST(product_key AS VARCHAR),
             CAST(sales_rep_key AS VARCHAR), CAST(quantity AS VARCHAR), CAST(unit_price AS VARCHAR), CAST(net_amount AS VARCHAR)] AS v
  FROM known
), changed AS (
  SELECT * FROM (SELECT *, LAG(v) OVER (PARTITION BY id ORDER BY day) AS old FROM valued) WHERE old IS DISTINCT FROM v
)
SELECT id AS raw_order_id, day AS valid_from, coalesce(LEAD(day) OVER (PARTITION BY id ORDER BY day), DATE '9999-12-31') AS valid_to,
       LEAD(day) OVER (PARTITION BY id ORDER BY day) IS NULL AS is_current,
       order_id, order_date, customer_key, product_key, sales_rep_key, quantity, unit_price, net_amount
FROM changed
"""
