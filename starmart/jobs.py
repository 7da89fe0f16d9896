"""Runnable jobs: one function per query, taking (spark, source_dir).

`source_dir` holds the Parquet extracts (fact_sales.parquet, order_export_raw.parquet,
customer_extract.parquet, ...). Each job reads what it needs with the declared schemas,
calls the operators, and returns the result DataFrame without collecting it. Jobs that
load the warehouse write into a fresh run folder under `spark.checkpoint.dir`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import access, dimensions, facts, quality, staging
from starmart.operators.calendar import ORDER_SPAN
from starmart.plans import access as access_plans
from starmart.plans import analysis, approx, baskets, deliveries, history, line_reports, load, measures, merging, order_history, profile, reports
from starmart.plans import restatement, retention, sales_force, shop, time_measures
from starmart.plans.model import StarModel
from starmart.schemas import SOURCE_SCHEMAS
from starmart.sources.tables import read_source
from starmart.streaming import incremental
from starmart.sources.warehouse import Warehouse


def _read(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_source(spark, source_dir, name) for name in names]


# Business queries ---------------------------------------------------------------------


def revenue_margin_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue, gross margin and margin % by continent and country for FY2025."""
    fact, regions = _read(spark, source_dir, "fact_sales", "geo_regions")
    return analysis.revenue_margin_by_region(fact, regions, fiscal_year=2025)


def top_sales_reps(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest-revenue rep (name, title) groups with their revenue rank."""
    fact, reps = _read(spark, source_dir, "fact_sales", "sales_reps")
    return analysis.top_sales_reps(fact, reps, k=10)


def monthly_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly net revenue and a never-resetting running total, months with sales."""
    (fact,) = _read(spark, source_dir, "fact_sales")
    return analysis.monthly_running_total(fact)


def segment_category_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue and average line value per segment and category."""
    fact, customers, products = _read(spark, source_dir, "fact_sales", "customer_extract", "product_catalog")
    return analysis.segment_category_performance(fact, customers, products)


def discount_leakage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per rep name, lines discounted above the mean ratio and the discount given."""
    fact, reps = _read(spark, source_dir, "fact_sales", "sales_reps")
    return analysis.discount_leakage(fact, reps)


def _model(spark: SparkSession, source_dir: str, *dims: str) -> StarModel:
    tables = {
        "customer": "customer_extract",
        "product": "product_catalog",
        "region": "geo_regions",
        "rep": "sales_reps",
    }
    loaded = {d: read_source(spark, source_dir, tables[d]) for d in dims}
    return StarModel(
        read_source(spark, source_dir, "fact_sales"),
        customers=loaded.get("customer"),
        products=loaded.get("product"),
        regions=loaded.get("region"),
        reps=loaded.get("rep"),
    )


# Measure library ----------------------------------------------------------------------


def core_measures_by_category_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine core measures per product category and calendar year."""
    return measures.core_measures_by_category_year(_model(spark, source_dir, "product"))


def slice_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, margin % and orders by continent and category for Enterprise and
    Mid-Market customers in FY2024."""
    return measures.segment_slice(_model(spark, source_dir, "customer", "product", "region"))


def measure_ignoring_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment-category revenue beside the category's revenue over all customers."""
    return measures.category_share_ignoring_segment(_model(spark, source_dir, "customer", "product"))


def measure_keeping_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's revenue beside its region's revenue over all customers."""
    return measures.customer_share_of_region(_model(spark, source_dir, "customer"))


def measure_overriding_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category-year revenue beside the Security category's revenue that year."""
    return measures.category_beside_security(_model(spark, source_dir, "product"))


def enterprise_segment_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Continent-segment revenue beside the continent's Enterprise revenue."""
    return measures.enterprise_segment_revenue(_model(spark, source_dir, "customer", "region"))


def rep_revenue_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rep name ranked by net revenue, reps without sales included."""
    return measures.rep_revenue_rank(_model(spark, source_dir, "rep"))


def revenue_rank_within_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer ranked by revenue within its own region."""
    return measures.revenue_rank_within_region(_model(spark, source_dir, "customer"))


def pct_of_total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each segment's share of total net revenue."""
    return measures.pct_of_total_revenue(_model(spark, source_dir, "customer"))


def new_customers_this_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers signed up in each year of the order calendar."""
    (customers,) = _read(spark, source_dir, "customer_extract")
    return measures.new_customers_this_year(customers)


# Report datasets ----------------------------------------------------------------------


def executive_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row executive summary with product and rep counts."""
    return reports.executive_kpis(_model(spark, source_dir, "product", "rep"))


def entity_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct products and sales reps on the dimensions."""
    products, reps = _read(spark, source_dir, "product_catalog", "sales_reps")
    return reports.entity_counts(products, reps)


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue per product category."""
    return reports.revenue_by_category(_model(spark, source_dir, "product"))


def revenue_by_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and orders at every level of the region hierarchy."""
    return reports.revenue_by_geography(_model(spark, source_dir, "region"))


def revenue_vs_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, margin and margin % per product subcategory."""
    return reports.revenue_vs_margin(_model(spark, source_dir, "product"))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten top-revenue products with margin % and the mean margin % of the ten."""
    return reports.top_products(_model(spark, source_dir, "product"))


def product_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's share of total net revenue."""
    return reports.product_revenue_share(_model(spark, source_dir, "product"))


def rep_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, orders, margin and rank per individual rep."""
    return reports.rep_overview(_model(spark, source_dir, "rep"))


def product_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category by segment revenue cross-tab."""
    return reports.product_matrix(_model(spark, source_dir, "product", "customer"))


def drill_down_product_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, margin % and orders at every level of the product hierarchy."""
    return reports.drill_down_product_hierarchy(_model(spark, source_dir, "product"))


def fiscal_year_revenue_by_continent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and margin % per fiscal year and continent."""
    return reports.fiscal_year_revenue_by_continent(_model(spark, source_dir, "region"))


def revenue_by_signup_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and active customers per signup cohort and order year."""
    return reports.revenue_by_signup_cohort(_model(spark, source_dir, "customer"))


def revenue_by_rep_vs_customer_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region, revenue by customer region beside revenue by rep home region."""
    return reports.revenue_by_rep_vs_customer_region(_model(spark, source_dir, "rep", "region"))


def weekend_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekend share of net revenue per year."""
    return reports.weekend_revenue_share(_model(spark, source_dir))


def drill_down_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and orders at every level of the calendar hierarchy."""
    return reports.drill_down_calendar(_model(spark, source_dir))


# Time intelligence --------------------------------------------------------------------


def net_revenue_prior_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue beside the same month a year earlier."""
    (fact,) = _read(spark, source_dir, "fact_sales")
    return time_measures.net_revenue_prior_year(fact)


def net_revenue_yoy_pct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year revenue growth per month."""
    (fact,) = _read(spark, source_dir, "fact_sales")
    return time_measures.net_revenue_yoy_pct(fact)


def revenue_kpi_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """KPI status of each month's year-over-year growth."""
    (fact,) = _read(spark, source_dir, "fact_sales")
    return time_measures.revenue_kpi_status(fact)


def net_revenue_mtd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-to-date revenue for every day of the order span."""
    (fact,) = _read(spark, source_dir, "fact_sales")
    return time_measures.net_revenue_mtd(fact)


def net_revenue_qtd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarter-to-date revenue per month."""
    (fact,) = _read(spark, source_dir, "fact_sales")
    return time_measures.net_revenue_qtd(fact)


def net_revenue_ytd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-to-date revenue per month."""
    (fact,) = _read(spark, source_dir, "fact_sales")
    return time_measures.net_revenue_ytd(fact)


def rolling_3_month_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three-month rolling revenue per month."""
    (fact,) = _read(spark, source_dir, "fact_sales")
    return time_measures.rolling_3_month_revenue(fact)


def revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue with the change from the previous month."""
    (fact,) = _read(spark, source_dir, "fact_sales")
    return time_measures.revenue_trend(fact)


def kpi_status_by_continent_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, prior year, growth and status per continent and month."""
    fact, regions = _read(spark, source_dir, "fact_sales", "geo_regions")
    return time_measures.kpi_status_by_continent_month(fact, regions)


def segment_yoy_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly revenue per segment with prior year and growth."""
    fact, customers = _read(spark, source_dir, "fact_sales", "customer_extract")
    return time_measures.segment_yoy_by_year(fact, customers)


# Staging, fact load and checks ----------------------------------------------------------


def stage_raw_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stages the raw export (safe types, one row per trimmed order id), replaces the
    staging table and publishes its quality report."""
    (raw,) = _read(spark, source_dir, "order_export_raw")
    wh = Warehouse.for_run(spark, "stage_raw_orders")
    return load.stage(wh, raw)


def staging_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of staged rows and of missing ids, customers and valid net amounts."""
    (raw,) = _read(spark, source_dir, "order_export_raw")
    return staging.staging_quality(staging.stage_orders(raw))


def quarantine_raw_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rows the fact load would drop, with their reasons; accepted and rejected
    rows are written to separate tables and checked to add up."""
    raw, customers, products = _read(spark, source_dir, "order_export_raw", "customer_extract", "product_catalog")
    wh = Warehouse.for_run(spark, "quarantine_raw_orders")
    staged = load.stage(wh, raw)
    _, rejected = load.quarantine(wh, staged, customers, products)
    return rejected


def build_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds the order-line fact from the staged export, writes it partitioned by month
    and publishes the orphan report."""
    raw, customers, products, reps = _read(
        spark, source_dir, "order_export_raw", "customer_extract", "product_catalog", "sales_reps"
    )
    wh = Warehouse.for_run(spark, "build_fact_sales")
    staged = load.stage(wh, raw)
    accepted, _ = facts.split_resolved(facts.resolve_orders(staged, customers, products), [])
    return load.load_fact(wh, accepted, customers, products, reps)


def fact_orphan_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose customer, product or rep key has no dimension row."""
    fact, customers, products, reps = _read(spark, source_dir, "fact_sales", "customer_extract", "product_catalog", "sales_reps")
    return quality.fact_orphan_report(fact, customers, products, reps)


def fact_load_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The publish decision: passed when no fact row has an orphaned customer or product."""
    fact, customers, products = _read(spark, source_dir, "fact_sales", "customer_extract", "product_catalog")
    return quality.load_gate(fact, customers, products)


def not_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts in each required fact column."""
    (fact,) = _read(spark, source_dir, "fact_sales")
    return quality.not_null_violations(fact)


def grain_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids on more than one fact row, verbatim repeats told from reused ids."""
    (fact,) = _read(spark, source_dir, "fact_sales")
    return quality.grain_violations(fact)


def batch_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer keys repeated within one incoming batch, and whether the rows differ."""
    (batches,) = _read(spark, source_dir, "customer_batches")
    return quality.batch_key_conflicts(batches)


def dimension_orphan_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every foreign key among the fact and dimensions checked against its dimension."""
    fact, customers, products, reps, regions = _read(
        spark, source_dir, "fact_sales", "customer_extract", "product_catalog", "sales_reps", "geo_regions"
    )
    return quality.dimension_orphan_report(fact, customers, products, reps, regions, ORDER_SPAN)


def load_star_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads the fact and dimension extracts, quarantining rows missing a required
    column, and reports loaded and rejected rows per table."""
    names = ["fact_sales", "customer_extract", "sales_reps", "product_catalog", "geo_regions"]
    extracts = dict(zip(names, _read(spark, source_dir, *names)))
    return load.load_star_tables(Warehouse.for_run(spark, "load_star_tables"), extracts)


def load_fact_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads the typed fact extract into the month-partitioned fact table."""
    (fact,) = _read(spark, source_dir, "fact_sales")
    return load.load_fact_extract(Warehouse.for_run(spark, "load_fact_extract"), fact)


def export_orders_flat(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 3,000 fact lines by order id as a source-style export; also written as
    CSV with the export's header names."""
    (fact,) = _read(spark, source_dir, "fact_sales")
    wh = Warehouse.for_run(spark, "export_orders_flat")
    exported = load.export_orders(fact)
    wh.replace(exported, "orders_export")
    out = wh.read("orders_export")
    load.write_export_csv(out, wh.path("orders_export_csv"))
    return out


def drop_duplicate_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct fact rows over all twelve columns."""
    (fact,) = _read(spark, source_dir, "fact_sales")
    return facts.drop_duplicate_rows(fact)


def build_product_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension with its 'category - subcategory' label."""
    (catalog,) = _read(spark, source_dir, "product_catalog")
    return facts.build_product_dim(catalog)


def create_warehouse_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Creates the warehouse namespace and its nine typed tables, loads the dimension
    extracts into them, and lists each table with its row count."""
    wh = Warehouse.for_run(spark, "create_warehouse_tables")
    database = "starmart_" + wh.root.rsplit("-", 1)[-1]
    created = load.create_tables(spark, database, wh.root)
    sources = {
        "dim_region": "geo_regions",
        "dim_sales_rep": "sales_reps",
        "dim_customer": "customer_extract",
        "dim_product": "product_catalog",
    }
    for table, name in sources.items():
        (df,) = _read(spark, source_dir, name)
        target = spark.table(f"{database}.{table}")
        df.select(*target.columns).write.insertInto(f"{database}.{table}")
    counts = [
        spark.table(f"{database}.{t}").agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in created.select("table_name").toPandas()["table_name"]
    ]
    listing = counts[0]
    for c in counts[1:]:
        listing = listing.unionByName(c)
    return created.join(listing, "table_name").orderBy("table_name")


# Dimension defaults used when preparing tables for reports.
MISSING_DEFAULTS = {
    "customer_extract": {"customer_name": "Unknown", "industry": "Unknown", "segment": "Unknown"},
    "sales_reps": {"rep_name": "Unknown", "title": "Unknown"},
    "product_catalog": {"product_name": "Unknown", "category": "Unknown", "subcategory": "Unknown"},
    "fact_sales": {"sales_rep_key": -1},
}


def fill_missing_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replaces missing dimension texts with 'Unknown' and a missing fact rep key with
    the unknown member -1, writes the prepared tables, and reports how many values
    each column had filled."""
    wh = Warehouse.for_run(spark, "fill_missing_attributes")
    reports_ = []
    for name, defaults in MISSING_DEFAULTS.items():
        (df,) = _read(spark, source_dir, name)
        wh.replace(facts.fill_missing(df, defaults), name)
        counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in defaults])
        reports_.append(
            counts.unpivot([], list(defaults), "column_name", "filled_count").select(
                F.lit(name).alias("table_name"), "column_name", "filled_count"
            )
        )
    out = reports_[0]
    for r in reports_[1:]:
        out = out.unionByName(r)
    return out


# Customer history ---------------------------------------------------------------------


def scd2_customer_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Type 2 customer history: the extract as of 2023-01-01, then every batch."""
    extract, batches = _read(spark, source_dir, "customer_extract", "customer_batches")
    return history.load_customer_history(Warehouse.for_run(spark, "scd2_customer_load"), extract, batches)


def customer_version_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension as it stood on 2024-06-30."""
    extract, batches = _read(spark, source_dir, "customer_extract", "customer_batches")
    return dimensions.version_as_of(history.customer_history(extract, batches), dt.date(2024, 6, 30))


def point_in_time_segment_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly revenue by the segment customers had on the day of each sale."""
    fact, extract, batches = _read(spark, source_dir, "fact_sales", "customer_extract", "customer_batches")
    return history.point_in_time_segment_revenue(fact, history.customer_history(extract, batches))


def customer_segment_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers moving between segments at each batch."""
    extract, batches = _read(spark, source_dir, "customer_extract", "customer_batches")
    return dimensions.segment_migration(history.customer_history(extract, batches))


# Access -------------------------------------------------------------------------------


def restrict_to_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every regional manager login, the rows and revenue of their regions."""
    fact, ent = _read(spark, source_dir, "fact_sales", "entitlements")
    return access_plans.regional_visibility(fact, ent)


def restrict_to_rep(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every rep login, the rows and revenue of their own sales."""
    fact, ent = _read(spark, source_dir, "fact_sales", "entitlements")
    return access_plans.rep_visibility(fact, ent)


def mask_confidential(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact as a sales rep sees it: net, discount and cost amounts hidden."""
    (fact,) = _read(spark, source_dir, "fact_sales")
    return access.mask_confidential(fact, access.REP)


def view_for_principal(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every login, the rows its roles reach and (for finance) their revenue."""
    fact, ent = _read(spark, source_dir, "fact_sales", "entitlements")
    return access_plans.principal_visibility(fact, ent)


# Reconciliation, audit, sketches and forecast ---------------------------------------


def reconcile_region_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The FY2025 region query compared with the measure library per country."""
    return measures.reconcile_region_revenue(_model(spark, source_dir, "region"))


def export_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per export file: rows, distinct ids, verbatim repeats and late rows."""
    raw = read_source(spark, source_dir, "order_export_raw")
    return approx.export_file_audit(raw)


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buying customers per month."""
    (fact,) = _read(spark, source_dir, "fact_sales")
    return approx.approx_distinct_customers_by_month(fact)


def approx_line_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate line net amount percentiles per category."""
    fact, products = _read(spark, source_dir, "fact_sales", "product_catalog")
    return approx.approx_line_value_quantiles(fact, products)


def monthly_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twelve-month revenue forecast per continent after the order span."""
    fact, regions = _read(spark, source_dir, "fact_sales", "geo_regions")
    return approx.monthly_revenue_forecast(fact, regions)


# Whole loads and incremental merges ---------------------------------------------------


def nightly_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw export and customer batches to a checked, month-partitioned fact in one call."""
    raw, extract, batches, products, reps = _read(
        spark, source_dir, "order_export_raw", "customer_extract", "customer_batches", "product_catalog", "sales_reps"
    )
    wh = Warehouse.for_run(spark, "nightly_warehouse_load")
    return load.nightly_load(wh, raw, extract, batches, products, reps)


def publish_checked_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact extract published without faulty lines, which are returned with their reasons."""
    fact, customers, products = _read(spark, source_dir, "fact_sales", "customer_extract", "product_catalog")
    return load.publish_checked_fact(Warehouse.for_run(spark, "publish_checked_fact"), fact, customers, products)


def product_cross_sell(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs bought by the same customers, and how much more often than chance."""
    return baskets.product_cross_sell(*_read(spark, source_dir, "fact_sales", "product_catalog"))


def dashboard_slicer_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Executive figures for every setting of year, continent, segment and category."""
    return baskets.dashboard_slicer_cube(*_read(spark, source_dir, "fact_sales", "customer_extract", "product_catalog", "geo_regions"))


def slicer_selection_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank, share and Enterprise revenue for every single selection of rep, customer or segment."""
    return measures.slicer_selection_measures(_model(spark, source_dir, "customer", "rep"))


def quarterly_warehouse_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twelve quarterly deliveries loaded into one warehouse, and the state each run leaves."""
    raw, extract, batches, products, reps = _read(
        spark, source_dir, "order_export_raw", "customer_extract", "customer_batches", "product_catalog", "sales_reps"
    )
    return deliveries.load_periods(Warehouse.for_run(spark, "quarterly_warehouse_loads"), raw, extract, batches, products, reps)


def _merged(spark: SparkSession, source_dir: str, job: str) -> tuple[Warehouse, DataFrame]:
    fact, raw, customers, products = _read(spark, source_dir, "fact_sales", "order_export_raw", "customer_extract", "product_catalog")
    wh = Warehouse.for_run(spark, job)
    return wh, merging.merge_files(wh, fact, raw, customers, products, incremental.export_year())


def incremental_fact_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The loaded fact extract with every export file merged in, run by run, upserting
    by staged order id."""
    return _merged(spark, source_dir, "incremental_fact_merge")[1]


def sales_mart_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly summary of the fact, refreshed for the months that each merge touches."""
    return _merged(spark, source_dir, "sales_mart_refresh")[0].read("sales_mart").drop("month_key")


def load_shop_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact extract with the web shop's order lines added."""
    fact, sales, customers, shoppers, products = _read(spark, source_dir, "fact_sales", "shop_sales", "customer_extract", "shop_customers", "product_catalog")
    wh = Warehouse.for_run(spark, "load_shop_sales")
    load.load_fact_extract(wh, fact)
    return shop.load_shop_sales(wh, sales, customers, shoppers, products)


def order_line_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each exported order, with the days on which it was the known one."""
    (raw,) = _read(spark, source_dir, "order_export_raw")
    return order_history.load_order_history(Warehouse.for_run(spark, "order_line_history"), raw)


def drill_through_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with names in place of keys, for the pages behind each figure."""
    tables = _read(spark, source_dir, "fact_sales", "customer_extract", "product_catalog", "sales_reps", "geo_regions")
    return line_reports.load_drill_through(Warehouse.for_run(spark, "drill_through_lines"), line_reports.named_lines(*tables))


def revenue_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume, price and range effects behind each category's yearly revenue change."""
    return line_reports.revenue_bridge(*_read(spark, source_dir, "fact_sales", "product_catalog"))


def export_lateness_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered export rows per month by how late they arrived."""
    (raw,) = _read(spark, source_dir, "order_export_raw")
    return approx.export_lateness_profile(raw)


def discount_band_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, revenue and margin per category and discount band."""
    return reports.discount_band_revenue(_model(spark, source_dir, "product"))


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores per customer for account targeting."""
    return reports.customer_rfm_scores(_model(spark, source_dir, "customer"))


# Sales force, retention and restatements ----------------------------------------------


def rep_quota_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per sales rep and quarter against the rep's quota."""
    (quotas,) = _read(spark, source_dir, "rep_quotas")
    return sales_force.rep_quota_attainment(_model(spark, source_dir, "rep"), quotas)


def rep_league_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, rank and share of every rep per fiscal year and continent."""
    return sales_force.rep_league_table(_model(spark, source_dir, "rep", "region"))


def customer_churn_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of all channels lost and retained per segment and year."""
    fact, shop, known, shoppers = _read(spark, source_dir, "fact_sales", "shop_sales", "customer_extract", "shop_customers")
    return retention.customer_churn_by_segment([fact, shop], [known, shoppers])


def revenue_restatement_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per order month as known at each month's end, beside the final figure."""
    raw, customers, products = _read(spark, source_dir, "order_export_raw", "customer_extract", "product_catalog")
    return restatement.revenue_restatement_by_month(raw, customers, products)


def sliced_time_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time measures per category for Enterprise customers in Europe, shown for FY2024."""
    model = _model(spark, source_dir, "customer", "product", "region")
    shown = (dt.date(2024, 4, 1), dt.date(2025, 3, 31))
    return time_measures.sliced_time_measures(model, {"continent": ["Europe"], "segment": ["Enterprise"]}, shown)


def profile_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, blank and distinct values and the range of every source column."""
    return profile.profile_tables({name: read_source(spark, source_dir, name) for name in SOURCE_SCHEMAS})
