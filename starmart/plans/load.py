"""Loading the warehouse: staging, checked fact loads and table creation.

The fact is written partitioned by month of its date key. Rows are range-partitioned on
(month, customer, product) before the write, so a busy month is split across many tasks
instead of landing in one, and each file is sorted by customer and product, which gives
Parquet tight min/max statistics for skipping.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import facts, quality, staging
from starmart.operators.calendar import ORDER_SPAN, facts_in_span
from starmart.schemas import FACT_COLUMNS, FACT_REQUIRED, FACT_SALES, STG_ORDERS_CLEAN, WAREHOUSE_TABLES
from starmart.plans.history import load_customer_history
from starmart.sources.files import export_csv
from starmart.sources.warehouse import Warehouse, publish
from starmart.plans.sqlparts import FACT_DAYS, STAGED


def month_key(date_key: str = "date_key"):
    return F.floor(F.col(date_key) / 100).cast("bigint")


def write_fact(wh: Warehouse, fact: DataFrame, table: str = "fact_sales") -> DataFrame:
    """Replaces `table` with `fact`, partitioned by month and clustered by customer and
    product; returns the table as read back, in fact column order."""
    laid_out = (
        fact.withColumn("month_key", month_key())
        .repartitionByRange("month_key", "customer_key", "product_key")
        .sortWithinPartitions("month_key", "customer_key", "product_key")
    )
    wh.replace(laid_out, table, partition_by="month_key")
    return read_fact(wh, table)


def read_fact(wh: Warehouse, table: str = "fact_sales") -> DataFrame:
    return wh.read(table, FACT_SALES)


def stage(wh: Warehouse, raw: DataFrame) -> DataFrame:
    """Replaces the staging table with the staged export and publishes its quality row."""
    wh.replace(staging.stage_orders(raw), "stg_orders_clean")
    staged = wh.read("stg_orders_clean", STG_ORDERS_CLEAN)
    wh.replace(staging.staging_quality(staged), "staging_quality_report")
    return staged


def quarantine(wh: Warehouse, staged: DataFrame, customers: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Writes accepted and rejected staged rows to separate tables and checks that they
    add up to the staged rows."""
    resolved = facts.resolve_orders(staged, customers, products)
    accepted, rejected = facts.split_resolved(resolved, staging.STAGED_COLUMNS)
    wh.replace(accepted, "stg_orders_accepted")
    wh.replace(rejected, "stg_orders_rejected")
    accepted = wh.read("stg_orders_accepted")
    rejected = wh.read("stg_orders_rejected")
    counts = [accepted.count(), rejected.count(), staged.count()]
    if counts[0] + counts[1] != counts[2]:
        raise quality.QualityGateError(f"accepted {counts[0]} + rejected {counts[1]} != staged {counts[2]}")
    return accepted, rejected


def load_fact(wh: Warehouse, accepted: DataFrame, customers: DataFrame, products: DataFrame, reps: DataFrame) -> DataFrame:
    """Builds the fact from accepted rows, writes it, and publishes the orphan report."""
    fact = write_fact(wh, facts.fact_lines(accepted))
    wh.replace(quality.fact_orphan_report(fact, customers, products, reps), "fact_orphan_report")
    return fact


def load_fact_extract(wh: Warehouse, extract: DataFrame) -> DataFrame:
    """Loads a typed fact extract: rows missing a required column go to quarantine."""
    loaded, rejected = facts.require_keys(extract.select(*FACT_COLUMNS), FACT_REQUIRED)
    wh.replace(rejected, "fact_sales_quarantine")
    return write_fact(wh, loaded)


def publish_checked_fact(wh: Warehouse, extract: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Publishes the lines of a fact extract that pass every integrity rule, and returns the others, which
    go to quarantine with their reasons. Nothing is published if the new fact fails a check."""
    wh.replace(facts.check_lines(extract, customers, products), "fact_sales_checked")
    checked = wh.read("fact_sales_checked")
    wh.replace(checked.where(F.size("reasons") > 0), "fact_sales_quarantine")
    candidate = write_fact(wh, checked.where(F.size("reasons") == 0).drop("reasons"), "fact_sales_candidate")
    quality.enforce_gate(quality.load_gate(candidate, customers, products))
    if not quality.not_null_violations(candidate).where("null_count > 0").isEmpty() or not quality.grain_violations(candidate).isEmpty():
        raise quality.QualityGateError("the checked fact has missing keys or repeated order ids")
    publish(wh, "fact_sales_candidate", "fact_sales")
    wh.commit("checked fact")
    return wh.read("fact_sales_quarantine")


PUBLISH_CHECKED_FACT_SQL = """
WITH l AS (SELECT DISTINCT * FROM fact_sales),
r AS (SELECT order_id FROM l WHERE order_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
SELECT * FROM (
  SELECT l.*, list_filter([
    CASE WHEN order_id IS NULL OR date_key IS NULL OR customer_key IS NULL OR product_key IS NULL
              OR sales_rep_key IS NULL OR region_key IS NULL THEN 'missing_required' END,
    CASE WHEN customer_key IS NULL OR customer_key NOT IN (SELECT customer_key FROM customer_extract) THEN 'unknown_customer' END,
    CASE WHEN product_key IS NULL OR product_key NOT IN (SELECT product_key FROM product_catalog) THEN 'unknown_product' END,
    CASE WHEN order_id IN (SELECT order_id FROM r) THEN 'reused_order_id' END], lambda x: x IS NOT NULL) AS reasons
  FROM l) WHERE len(reasons) > 0
"""

# Extract name -> (warehouse table, required columns).
STAR_EXTRACTS = {
    "fact_sales": ("fact_sales", FACT_REQUIRED),
    "customer_extract": ("dim_customer", ["customer_key"]),
    "sales_reps": ("dim_sales_rep", ["sales_rep_key"]),
    "product_catalog": ("dim_product", ["product_key"]),
    "geo_regions": ("dim_region", ["region_key"]),
}


def load_star_tables(wh: Warehouse, extracts: dict[str, DataFrame]) -> DataFrame:
    """Loads each extract into its warehouse table, quarantining rows with a NULL
    required column; one report row per extract with loaded and rejected counts."""
    spark = wh.spark
    reports = []
    for name, df in extracts.items():
        table, required = STAR_EXTRACTS[name]
        loaded, rejected = facts.require_keys(df, required)
        if table == "fact_sales":
            write_fact(wh, loaded)
        else:
            wh.replace(loaded, table)
        wh.replace(rejected, f"{table}_quarantine")
        ok = F.lit(True)
        for c in required:
            ok = ok & F.col(c).isNotNull()
        reports.append(
            df.agg(
                F.count_if(ok).cast("bigint").alias("rows_loaded"),
                F.count_if(~ok).cast("bigint").alias("rows_rejected"),
            ).select(F.lit(name).alias("table_name"), "rows_loaded", "rows_rejected")
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    wh.replace(out, "load_report")
    return wh.read("load_report")


def export_orders(fact: DataFrame, limit: int = 3000, span=ORDER_SPAN) -> DataFrame:
    """The first `limit` fact lines of the span by order id (then the other columns,
    NULL first), flattened to a source-style export row with an ISO date."""
    lines = facts_in_span(fact, *span)
    order = [F.col(c).asc_nulls_first() for c in FACT_COLUMNS]
    return facts.flatten_orders(lines.orderBy(*order).limit(limit))


def write_export_csv(df: DataFrame, path: str, headers: list[str] = staging.EXPORT_HEADERS) -> bool:
    """Writes the flat export as UTF-8 CSV with the ERP's own header names; nothing when
    empty. The export is a fixed-size sample, so it is written as one file."""
    return export_csv(df.coalesce(1), path, headers)


def write_partitioned(df: DataFrame, path: str, partition: list[str], cluster: list[str]) -> None:
    """Writes `df` partitioned by `partition` and sorted by `cluster` within each file.

    Rows are range-partitioned on partition + cluster columns first, so one busy
    partition value is spread over many tasks, and each file holds a narrow key range.
    """
    keys = [*partition, *cluster]
    df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.partitionBy(*partition).parquet(path)


def create_tables(spark: SparkSession, database: str, location: str, replace: bool = False) -> DataFrame:
    """Creates the namespace and its nine typed, empty Parquet tables, keeping existing
    ones unless `replace`; returns one row per table with its layout. A replaced table gets a
    new folder, since dropping it leaves the files of the old one."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    rows = []
    for table, (schema, required) in WAREHOUSE_TABLES.items():
        full, folder = f"{database}.{table}", f"{location}/{table}"
        exists = spark.catalog.tableExists(full)
        if exists and replace:
            spark.sql(f"DROP TABLE {full}")
            folder = f"{folder}-{uuid.uuid4().hex[:12]}"
        if replace or not exists:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            parts = " PARTITIONED BY (month_key)" if table == "fact_sales" else ""
            if parts:
                cols += ", month_key bigint"
            spark.sql(f"CREATE TABLE {full} ({cols}) USING parquet{parts} LOCATION '{folder}'")
        rows.append((table, len(schema.fields), ",".join(required), not (exists and not replace)))
    return spark.createDataFrame(rows, "table_name string, column_count int, required_columns string, created boolean")


STAGE_RAW_ORDERS_SQL = f"""
WITH {STAGED}
SELECT order_id, order_date, customer_key, product_key, sales_rep_key, quantity, unit_price, net_amount FROM staged
"""

STAGING_QUALITY_REPORT_SQL = f"""
WITH {STAGED}
SELECT CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS missing_order_id,
       CAST(COUNT(*) FILTER (WHERE customer_key IS NULL) AS BIGINT) AS missing_customer_key,
       CAST(COUNT(*) FILTER (WHERE net_amount IS NULL OR net_amount < 0) AS BIGINT) AS invalid_net_amount
FROM staged
"""

QUARANTINE_RAW_ORDERS_SQL = f"""
WITH {STAGED}
SELECT order_id, order_date, customer_key, product_key, sales_rep_key, quantity, unit_price, net_amount, reasons
FROM resolved WHERE len(reasons) > 0
"""

BUILD_FACT_SALES_SQL = f"""
WITH {STAGED}
SELECT * FROM built
"""

FACT_ORPHAN_REPORT_SQL = """
SELECT 'orphaned_customer_key' AS issue, CAST(COUNT(*) AS BIGINT) AS row_count FROM fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM customer_extract c WHERE c.customer_key = f.customer_key)
UNION ALL
SELECT 'orphaned_product_key', CAST(COUNT(*) AS BIGINT) FROM fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_key = f.product_key)
UNION ALL
SELECT 'orphaned_sales_rep_key', CAST(COUNT(*) AS BIGINT) FROM fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM sales_reps r WHERE r.sales_rep_key = f.sales_rep_key)
"""

FACT_LOAD_GATE_SQL = """
WITH o AS (
  SELECT (SELECT COUNT(*) FROM fact_sales f
          WHERE NOT EXISTS (SELECT 1 FROM customer_extract c WHERE c.customer_key = f.customer_key))
       + (SELECT COUNT(*) FROM fact_sales f
          WHERE NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_key = f.product_key)) AS n
)
SELECT n = 0 AS passed, CAST(n AS BIGINT) AS orphan_rows FROM o
"""

NOT_NULL_VIOLATIONS_SQL = """
SELECT * FROM (
  SELECT 'order_id' AS column_name, CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_count FROM fact_sales
  UNION ALL SELECT 'date_key', CAST(COUNT(*) FILTER (WHERE date_key IS NULL) AS BIGINT) FROM fact_sales
  UNION ALL SELECT 'customer_key', CAST(COUNT(*) FILTER (WHERE customer_key IS NULL) AS BIGINT) FROM fact_sales
  UNION ALL SELECT 'product_key', CAST(COUNT(*) FILTER (WHERE product_key IS NULL) AS BIGINT) FROM fact_sales
  UNION ALL SELECT 'sales_rep_key', CAST(COUNT(*) FILTER (WHERE sales_rep_key IS NULL) AS BIGINT) FROM fact_sales
  UNION ALL SELECT 'region_key', CAST(COUNT(*) FILTER (WHERE region_key IS NULL) AS BIGINT) FROM fact_sales
)
"""

GRAIN_VIOLATIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM fact_sales WHERE order_id IS NOT NULL),
n AS (SELECT order_id, COUNT(*) AS row_count FROM fact_sales WHERE order_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
SELECT n.order_id, CAST(n.row_count AS BIGINT) AS row_count,
       CAST((SELECT COUNT(*) FROM d WHERE d.order_id = n.order_id) AS BIGINT) AS distinct_rows
FROM n
"""

BATCH_KEY_CONFLICTS_SQL = """
WITH n AS (SELECT batch_date, customer_key, COUNT(*) AS c FROM customer_batches GROUP BY 1, 2 HAVING COUNT(*) > 1),
d AS (SELECT batch_date, customer_key, COUNT(*) AS dc FROM (SELECT DISTINCT * FROM customer_batches) GROUP BY 1, 2)
SELECT n.batch_date, n.customer_key, CAST(n.c AS BIGINT) AS row_count, CAST(d.dc AS BIGINT) AS distinct_rows,
       d.dc > 1 AS conflicting
FROM n JOIN d ON d.batch_date = n.batch_date AND d.customer_key IS NOT DISTINCT FROM n.customer_key
"""

DIMENSION_ORPHAN_REPORT_SQL = f"""
WITH {FACT_DAYS}
SELECT 'fact.customer_key' AS issue, CAST(COUNT(*) AS BIGINT) AS row_count FROM fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM customer_extract c WHERE c.customer_key = f.customer_key)
UNION ALL SELECT 'fact.product_key', CAST(COUNT(*) AS BIGINT) FROM fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_key = f.product_key)
UNION ALL SELECT 'fact.sales_rep_key', CAST(COUNT(*) AS BIGINT) FROM fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM sales_reps r WHERE r.sales_rep_key = f.sales_rep_key)
UNION ALL SELECT 'fact.region_key', CAST(COUNT(*) AS BIGINT) FROM fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM geo_regions g WHERE g.region_key = f.region_key)
UNION ALL SELECT 'fact.date_key', CAST(COUNT(*) AS BIGINT) FROM fd
WHERE d IS NULL OR d NOT BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
UNION ALL SELECT 'customer.region_key', CAST(COUNT(*) AS BIGINT) FROM customer_extract c
WHERE NOT EXISTS (SELECT 1 FROM geo_regions g WHERE g.region_key = c.region_key)
UNION ALL SELECT 'rep.region_key', CAST(COUNT(*) AS BIGINT) FROM sales_reps r
WHERE NOT EXISTS (SELECT 1 FROM geo_regions g WHERE g.region_key = r.region_key)
"""

LOAD_STAR_TABLES_SQL = """
SELECT 'fact_sales' AS table_name,
       CAST(COUNT(*) FILTER (WHERE order_id IS NOT NULL AND date_key IS NOT NULL AND customer_key IS NOT NULL
            AND product_key IS NOT NULL AND sales_rep_key IS NOT NULL AND region_key IS NOT NULL) AS BIGINT) AS rows_loaded,
       CAST(COUNT(*) FILTER (WHERE order_id IS NULL OR date_key IS NULL OR customer_key IS NULL
            OR product_key IS NULL OR sales_rep_key IS NULL OR region_key IS NULL) AS BIGINT) AS rows_rejected
FROM fact_sales
UNION ALL SELECT 'customer_extract', CAST(COUNT(customer_key) AS BIGINT), CAST(COUNT(*) - COUNT(customer_key) AS BIGINT)
FROM customer_extract
UNION ALL SELECT 'sales_reps', CAST(COUNT(sales_rep_key) AS BIGINT), CAST(COUNT(*) - COUNT(sales_rep_key) AS BIGINT)
FROM sales_reps
UNION ALL SELECT 'product_catalog', CAST(COUNT(product_key) AS BIGINT), CAST(COUNT(*) - COUNT(product_key) AS BIGINT)
FROM product_catalog
UNION ALL SELECT 'geo_regions', CAST(COUNT(region_key) AS BIGINT), CAST(COUNT(*) - COUNT(region_key) AS BIGINT)
FROM geo_regions
"""

LOAD_FACT_EXTRACT_SQL = """
SELECT * FROM fact_sales
WHERE order_id IS NOT NULL AND date_key IS NOT NULL AND customer_key IS NOT NULL
  AND product_key IS NOT NULL AND sales_rep_key IS NOT NULL AND region_key IS NOT NULL
"""

EXPORT_ORDERS_FLAT_SQL = f"""
WITH {FACT_DAYS},
k AS (
  SELECT * FROM fd WHERE d BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
  ORDER BY order_id NULLS FIRST, date_key NULLS FIRST, customer_key NULLS FIRST, product_key NULLS FIRST,
           sales_rep_key NULLS FIRST, region_key NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST,
           gross_amount NULLS FIRST, discount_amount NULLS FIRST, net_amount NULLS FIRST, cost_amount NULLS FIRST
  LIMIT 3000
)
SELECT order_id, strftime(d, '%Y-%m-%d') AS order_date, customer_key, product_key, sales_rep_key, quantity,
       unit_price, net_amount
FROM k
"""

DROP_DUPLICATE_FACT_ROWS_SQL = "SELECT DISTINCT * FROM fact_sales"

BUILD_PRODUCT_DIM_SQL = """
SELECT product_key, product_name, category, subcategory, unit_list_price,
       category || ' - ' || subcategory AS product_label
FROM product_catalog
"""


def load_checked_fact(wh: Warehouse, staged: DataFrame, extract: DataFrame, products: DataFrame, reps: DataFrame) -> DataFrame:
    """Quarantines staged rows, builds the fact from the rest as a candidate, and makes it the fact table
    if it passes the integrity gate. Customer regions on the fact come from the extract."""
    accepted, _ = quarantine(wh, staged, extract, products)
    candidate = write_fact(wh, facts.fact_lines(accepted), "fact_sales_candidate")
    wh.replace(quality.fact_orphan_report(candidate, extract, products, reps), "fact_orphan_report")
    wh.replace(quality.gate_of_report(wh.read("fact_orphan_report")), "fact_load_gate")
    quality.enforce_gate(wh.read("fact_load_gate"))
    publish(wh, "fact_sales_candidate", "fact_sales")
    return read_fact(wh, "fact_sales")


def nightly_load(
    wh: Warehouse,
    raw: DataFrame,
    extract: DataFrame,
    batches: DataFrame,
    products: DataFrame,
    reps: DataFrame,
) -> DataFrame:
    """The whole load in one call: stage and publish staging quality, version the
    customers, quarantine, build the fact as a candidate, check it, and publish all tables
    together only when the integrity gate passes. Every step is deterministic, so a rerun on
    the same input gives the same tables."""
    staged = stage(wh, raw)
    load_customer_history(wh, extract, batches)
    fact = load_checked_fact(wh, staged, extract, products, reps)
    wh.commit("nightly load")
    return fact


INCREMENTAL_FACT_MERGE_SQL = f"""
WITH {STAGED}
SELECT * FROM fact_sales s
WHERE s.order_id IS NOT NULL AND s.date_key IS NOT NULL AND s.customer_key IS NOT NULL
  AND s.product_key IS NOT NULL AND s.sales_rep_key IS NOT NULL AND s.region_key IS NOT NULL
  AND s.order_id NOT IN (SELECT order_id FROM built)
UNION ALL
SELECT * FROM built
"""

NIGHTLY_WAREHOUSE_LOAD_SQL = BUILD_FACT_SALES_SQL
