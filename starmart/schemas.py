"""Declared schemas. Every table is read with one of these; nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Source extracts, as the load jobs receive them.
FACT_SALES = _schema(
    ("order_id", LongType()),
    ("date_key", LongType()),
    ("customer_key", LongType()),
    ("product_key", LongType()),
    ("sales_rep_key", LongType()),
    ("region_key", LongType()),
    ("quantity", LongType()),
    ("unit_price", MONEY),
    ("gross_amount", MONEY),
    ("discount_amount", MONEY),
    ("net_amount", MONEY),
    ("cost_amount", MONEY),
)
FACT_COLUMNS = [f.name for f in FACT_SALES.fields]
FACT_REQUIRED = ["order_id", "date_key", "customer_key", "product_key", "sales_rep_key", "region_key"]

RAW_ORDER_FIELDS = [
    "order_id",
    "order_date",
    "customer_key",
    "product_key",
    "sales_rep_key",
    "quantity",
    "unit_price",
    "net_amount",
]
ORDER_EXPORT_RAW = _schema(
    *[(name, StringType()) for name in RAW_ORDER_FIELDS],
    ("source_file", StringType()),
    ("exported_at", TimestampType()),
)
CUSTOMER_EXTRACT = _schema(
    ("customer_key", LongType()),
    ("customer_name", StringType()),
    ("industry", StringType()),
    ("segment", StringType()),
    ("region_key", LongType()),
    ("signup_year", LongType()),
)
CUSTOMER_BATCHES = _schema(
    ("batch_date", DateType()),
    ("customer_key", LongType()),
    ("customer_name", StringType()),
    ("industry", StringType()),
    ("segment", StringType()),
    ("region_key", LongType()),
)
SALES_REPS = _schema(
    ("sales_rep_key", LongType()),
    ("rep_name", StringType()),
    ("title", StringType()),
    ("region_key", LongType()),
    ("hire_year", LongType()),
)
ENTITLEMENTS = _schema(
    ("principal", StringType()),
    ("role", StringType()),
    ("sales_rep_key", LongType()),
    ("region_key", LongType()),
)
REP_QUOTAS = _schema(
    ("sales_rep_key", LongType()),
    ("year", LongType()),
    ("quarter", StringType()),
    ("quota", MONEY),
)
SHOP_SALES = _schema(
    ("order_id", LongType()),
    ("date_key", LongType()),
    ("customer_key", LongType()),
    ("product_key", LongType()),
    ("quantity", LongType()),
    ("net_amount", MONEY),
)
PRODUCT_CATALOG = _schema(
    ("product_key", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("subcategory", StringType()),
    ("unit_list_price", MONEY),
)
GEO_REGIONS = _schema(
    ("region_key", LongType()),
    ("continent", StringType()),
    ("country", StringType()),
    ("state_or_province", StringType()),
)

SOURCE_SCHEMAS: dict[str, StructType] = {
    "fact_sales": FACT_SALES,
    "order_export_raw": ORDER_EXPORT_RAW,
    "customer_extract": CUSTOMER_EXTRACT,
    "customer_batches": CUSTOMER_BATCHES,
    "sales_reps": SALES_REPS,
    "entitlements": ENTITLEMENTS,
    "rep_quotas": REP_QUOTAS,
    "shop_customers": CUSTOMER_EXTRACT,
    "shop_sales": SHOP_SALES,
    "product_catalog": PRODUCT_CATALOG,
    "geo_regions": GEO_REGIONS,
}

# Warehouse tables of the star schema.
STG_ORDERS_RAW = _schema(*[(name, StringType()) for name in RAW_ORDER_FIELDS])
STG_ORDERS_CLEAN = _schema(
    ("order_id", LongType()),
    ("order_date", DateType()),
    ("customer_key", LongType()),
    ("product_key", LongType()),
    ("sales_rep_key", LongType()),
    ("quantity", LongType()),
    ("unit_price", MONEY),
    ("net_amount", MONEY),
)
DIM_DATE = _schema(
    ("date_key", LongType()),
    ("full_date", DateType()),
    ("day_of_week", StringType()),
    ("day_num_in_week", LongType()),
    ("day_num_in_month", LongType()),
    ("week_of_year", LongType()),
    ("month_num", LongType()),
    ("month_name", StringType()),
    ("quarter", StringType()),
    ("year", LongType()),
    ("fiscal_year", StringType()),
    ("is_weekend", BooleanType()),
)
DIM_REGION = GEO_REGIONS
DIM_SALES_REP = SALES_REPS
DIM_CUSTOMER = CUSTOMER_EXTRACT
DIM_PRODUCT = PRODUCT_CATALOG
DIM_CUSTOMER_SCD2 = _schema(
    ("customer_sk", LongType()),
    ("customer_key", LongType()),
    ("customer_name", StringType()),
    ("industry", StringType()),
    ("segment", StringType()),
    ("region_key", LongType()),
    ("valid_from", DateType()),
    ("valid_to", DateType()),
    ("is_current", BooleanType()),
)

# The nine warehouse tables, with the columns each declares required (NOT NULL).
WAREHOUSE_TABLES: dict[str, tuple[StructType, list[str]]] = {
    "stg_orders_raw": (STG_ORDERS_RAW, []),
    "stg_orders_clean": (STG_ORDERS_CLEAN, []),
    "dim_date": (DIM_DATE, ["date_key", "full_date"]),
    "dim_region": (DIM_REGION, ["region_key"]),
    "dim_sales_rep": (DIM_SALES_REP, ["sales_rep_key"]),
    "dim_customer": (DIM_CUSTOMER, ["customer_key"]),
    "dim_product": (DIM_PRODUCT, ["product_key"]),
    "dim_customer_scd2": (DIM_CUSTOMER_SCD2, []),
    "fact_sales": (FACT_SALES, FACT_REQUIRED),
}
