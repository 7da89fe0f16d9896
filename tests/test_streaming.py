import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from starmart.plans import history
from starmart.sources.tables import read_source
from starmart.sources.warehouse import Warehouse
from starmart.streaming import order_store
from starmart.streaming.customers import CustomerHistoryStream, run_customer_stream
from starmart.streaming.order_store import OrderStore


def _sorted(df):
    return sorted(map(repr, df.collect()))


def test_customer_stream_applies_each_batch_once(spark, sf001):
    extract = read_source(spark, sf001, "customer_extract")
    batches = read_source(spark, sf001, "customer_batches")
    root = tempfile.mkdtemp(prefix="starmart-cstream-", dir="/tmp")
    landing = os.path.join(root, "landing")
    dates = [r[0] for r in batches.select("batch_date").distinct().orderBy("batch_date").collect()]
    wh = Warehouse(spark, os.path.join(root, "wh"))
    stream = CustomerHistoryStream(wh)
    stream.apply(extract, history.EXTRACT_AS_OF)
    stream.apply(extract, history.EXTRACT_AS_OF)
    half = dates[: len(dates) // 2]
    batches.where(F.col("batch_date").isin(half)).coalesce(1).write.parquet(landing)
    checkpoint = os.path.join(root, "checkpoint")
    run_customer_stream(spark, landing, stream, checkpoint)
    # The rest arrives later, together with a repeat of an already applied batch.
    rest = batches.where(~F.col("batch_date").isin(half))
    rest.unionByName(batches.where(F.col("batch_date") == half[0])).coalesce(1).write.mode("append").parquet(landing)
    result = run_customer_stream(spark, landing, CustomerHistoryStream(wh), checkpoint)
    folded = history.customer_history(extract, batches)
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, folded.collect()))
    applied = [r[0] for r in wh.read("applied_batches").orderBy("batch_date").collect()]
    assert applied == [dt.date(2023, 1, 1), *dates]


def test_batch_split_over_two_runs_loses_no_row(spark, sf001):
    extract = read_source(spark, sf001, "customer_extract")
    batches = read_source(spark, sf001, "customer_batches")
    root = tempfile.mkdtemp(prefix="starmart-csplit-", dir="/tmp")
    landing, checkpoint = os.path.join(root, "landing"), os.path.join(root, "checkpoint")
    wh = Warehouse(spark, os.path.join(root, "wh"))
    CustomerHistoryStream(wh).apply(extract, history.EXTRACT_AS_OF)
    last = batches.select(F.max("batch_date")).first()[0]
    late = (F.col("batch_date") == F.lit(last)) & (F.col("customer_key") % 2 == 0)
    batches.where(~late).coalesce(1).write.parquet(landing)
    run_customer_stream(spark, landing, CustomerHistoryStream(wh), checkpoint)
    batches.where(late).coalesce(1).write.mode("append").parquet(landing)
    result = run_customer_stream(spark, landing, CustomerHistoryStream(wh), checkpoint)
    folded = history.customer_history(extract, batches)
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, folded.collect()))


@pytest.mark.parametrize("most_versions, rows_kept", [(16, [3, 5, 5]), (1, [3, 4, 4])])
def test_merge_writes_only_rows_that_became_preferred(spark, odd_dir, monkeypatch, most_versions, rows_kept):
    """Made-up orders: the second delivery corrects order 2 and adds order 4, then comes again."""
    monkeypatch.setattr(order_store, "MOST_VERSIONS", most_versions)
    customers, products = (read_source(spark, odd_dir, name) for name in ("customer_extract", "product_catalog"))
    customer, product = customers.select("customer_key").first()[0], products.select("product_key").first()[0]
    schema = read_source(spark, odd_dir, "order_export_raw").schema
    row = lambda order, day, net, file: (order, day, str(customer), str(product), "5", "1", "9.00", net, file, dt.datetime(2024, 6, 1))
    first = [row("1", "2024-03-01", "1.00", "a.csv"), row("2", "2024-04-01", "2.00", "a.csv"), row("3", "2024-05-01", "bad", "a.csv")]
    second = [row("2", "2024-02-01", "-7.00", "b.csv"), row("3", "2024-05-02", "3.00", "b.csv"), row("4", "2024-03-01", "4.00", "b.csv")]
    wh = Warehouse.for_run(spark, "few-rows")
    kept = []
    for delivery in (first, second, second):
        store = order_store.OrderStore(wh, customers, products, buckets=2)
        store.merge(spark.createDataFrame(delivery, schema))
        kept.append(Warehouse(spark, wh.root).read("order_rows").count())
    assert kept == rows_kept
    assert sorted((r.order_id, r.date_key, r.net_amount) for r in store.lines().collect()) == [(1, 20240301, 1), (2, 20240201, -7), (3, 20240501, None), (4, 20240301, 4)]
    assert tuple(store.quality().first()) == (4, 0, 0, 2)
    days = {r.order_date.isoformat(): (r.lines, r.net_revenue) for r in store.daily_revenue().collect()}
    assert days == {"2024-03-01": (2, 5), "2024-02-01": (1, -7), "2024-05-01": (1, None)}
