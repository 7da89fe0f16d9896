import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import load, merging
from starmart.sources.tables import read_source
from starmart.sources.warehouse import Warehouse
from starmart.streaming import incremental
from starmart.streaming.order_store import OrderStore

from tests.sql_check import assert_matches


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_incremental_merge_matches_expected_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_matches(jobs.incremental_fact_merge(spark, source), source, load.INCREMENTAL_FACT_MERGE_SQL)


def test_nightly_load_matches_fact_build(spark, odd_dir):
    assert_matches(jobs.nightly_warehouse_load(spark, odd_dir), odd_dir, load.NIGHTLY_WAREHOUSE_LOAD_SQL)


class StoppingStore(OrderStore):
    """Fails when a third run of files arrives."""

    merges = 0

    def merge(self, raw):
        self.merges += 1
        if self.merges == 3:
            raise InterruptedError
        return super().merge(raw)


def test_resume_after_stop_and_redelivery(spark, odd_dir):
    raw = read_source(spark, odd_dir, "order_export_raw")
    customers = read_source(spark, odd_dir, "customer_extract")
    products = read_source(spark, odd_dir, "product_catalog")
    wh = Warehouse.for_run(spark, "resume-test")
    store = StoppingStore(wh, customers, products, buckets=8)
    with pytest.raises(InterruptedError):
        incremental.merge_export_files(store, raw)
    # A new process picks up the same folder and continues at the first unrecorded file.
    resumed = OrderStore(wh, customers, products, buckets=8)
    incremental.merge_export_files(resumed, raw)
    # One file delivered again changes nothing.
    first_file = raw.select("source_file").orderBy("source_file").first()[0]
    resumed.merge(raw.where(raw.source_file == first_file))
    assert resumed.merged_files().groupBy("source_file").count().where("count > 1").isEmpty()
    assert_matches(resumed.lines(), odd_dir, load.BUILD_FACT_SALES_SQL)
    assert_matches(resumed.quality(), odd_dir, load.STAGING_QUALITY_REPORT_SQL)


def test_merge_leaves_starting_lines_of_other_months_where_they_are(spark, odd_dir):
    """Made-up orders: the first file takes over a starting line, the second corrects that order to an unusable row."""
    fact, products, customers = (read_source(spark, odd_dir, t) for t in ("fact_sales", "product_catalog", "customer_extract"))
    customer, product = customers.select("customer_key").first()[0], products.select("product_key").first()[0]
    start = spark.createDataFrame([(i, 20240100 + 100 * i + 5, customer, product, 1, 1, 1, 1, 1, 0, i, 1) for i in (1, 2, 3)], fact.columns)
    start = start.select(*(F.col(f.name).cast(f.dataType) for f in fact.schema))
    schema = read_source(spark, odd_dir, "order_export_raw").schema
    row = lambda day, net, year: ("2", day, str(customer), str(product), "5", "1", "9.00", net, f"{year}.csv", dt.datetime(year, 5, 1))
    wh = Warehouse.for_run(spark, "taken-back")
    merge = lambda *rows: {r.order_id: (r.date_key, int(r.net_amount)) for r in merging.merge_files(wh, start, spark.createDataFrame(rows, schema), customers, products, incremental.export_year()).collect()}
    first = row("2024-06-01", "7.00", 2024)
    assert merge(first) == {1: (20240205, 1), 2: (20240601, 7), 3: (20240405, 3)}
    untouched = [parts for version, parts in wh.tables["fact_sales"]["live"].items() if version in wh.tables["fact_start"]["live"]]
    assert untouched == [["month_key=202402", "month_key=202404"]]
    assert merge(first, row("", "8.00", 2025)) == {1: (20240205, 1), 2: (20240305, 2), 3: (20240405, 3)}
    mart = {(r.year, r.month_num): (r.line_count, int(r.net_revenue)) for r in wh.read("sales_mart").collect()}
    assert mart == {(2024, 2): (1, 1), (2024, 3): (1, 2), (2024, 4): (1, 3)}
    other = wh.tables["start_lines"]["live"]
    merge(first, row("", "8.00", 2025), ("77",) + row("2024-02-09", "5.00", 2026)[1:])
    assert wh.tables["start_lines"]["live"] == other, "a new order in a month leaves its starting lines as they are"


def test_summary_does_not_group_lines_by_customer(spark, odd_dir):
    fact, customers, products = (read_source(spark, odd_dir, t) for t in ("fact_sales", "customer_extract", "product_catalog"))
    summary = merging.monthly_summary(fact.withColumn("month_key", load.month_key()), customers, products)
    keys = [line.split("functions=")[0] for line in summary._jdf.queryExecution().sparkPlan().toString().splitlines() if "Aggregate(keys=" in line]
    assert keys and not [k for k in keys if "customer_key" in k]
