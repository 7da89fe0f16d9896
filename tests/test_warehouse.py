"""The lasting warehouse: runs that repeat, stop and go on."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.plans import deliveries, history, load
from starmart.sources.tables import read_source
from starmart.sources.warehouse import Warehouse

from tests.sql_check import assert_matches

LOADED = ["stg_orders_clean", "stg_orders_rejected", "fact_sales", "dim_customer_scd2", "staging_quality_report", "fact_orphan_report"]


def _rows(df):
    return sorted(map(repr, df.select(*sorted(df.columns)).collect()))


def _sources(spark, folder):
    return [read_source(spark, folder, n) for n in ("order_export_raw", "customer_extract", "customer_batches", "product_catalog", "sales_reps")]


def test_a_table_keeps_its_committed_state(spark, tmp_path):
    first = Warehouse(spark, str(tmp_path))
    sales = spark.createDataFrame([(1, 202301), (2, 202302), (3, None)], "id long, month long")
    first.replace(sales, "sales", partition_by="month")
    first.append(spark.createDataFrame([("a",)], "name string"), "log")
    first.commit("one")
    second = Warehouse(spark, str(tmp_path))
    assert second.runs == ["one"] and _rows(second.read("sales")) == _rows(sales)
    second.replace_parts(second.read("sales").where("month IS NULL OR month = 202302").withColumn("id", F.col("id") * 10), "sales", "month", [202302, None])
    second.append(spark.createDataFrame([("b",)], "name string"), "log")
    assert sorted(r.id for r in second.read("sales").collect()) == [1, 20, 30]
    # Without a commit the next run sees nothing of it; partitions that no run touched are never written again.
    assert sorted(r.id for r in Warehouse(spark, str(tmp_path)).read("sales").collect()) == [1, 2, 3]
    second.commit("two")
    third = Warehouse(spark, str(tmp_path))
    assert sorted(r.id for r in third.read("sales").collect()) == [1, 20, 30] and third.read("log").count() == 2
    assert sorted(len(parts) for parts in third.tables["sales"]["live"].values()) == [1, 2]
    with pytest.raises(FileExistsError):
        third._children = lambda name: []
        third.commit("late")


def test_nightly_load_twice_gives_the_same_tables(spark, tmp_path, odd_dir):
    sources = _sources(spark, odd_dir)
    load.nightly_load(Warehouse(spark, str(tmp_path)), *sources)
    before = {t: _rows(Warehouse(spark, str(tmp_path)).read(t)) for t in LOADED}
    load.nightly_load(Warehouse(spark, str(tmp_path)), *sources)
    again = Warehouse(spark, str(tmp_path))
    assert len(again.runs) == 2 and {t: _rows(again.read(t)) for t in LOADED} == before


def test_quarterly_loads_survive_a_stop(spark, tmp_path, odd_dir, monkeypatch):
    sources, whole = _sources(spark, odd_dir), deliveries.load_checked_fact
    calls = []

    def stopping(*args):
        calls.append(1)
        if len(calls) == 3:
            raise InterruptedError
        return whole(*args)

    monkeypatch.setattr(deliveries, "load_checked_fact", stopping)
    with pytest.raises(InterruptedError):
        deliveries.load_periods(Warehouse(spark, str(tmp_path)), *sources)
    assert len(Warehouse(spark, str(tmp_path)).runs) == 2
    deliveries.load_periods(Warehouse(spark, str(tmp_path)), *sources)
    assert len(calls) == 13
    log = deliveries.load_periods(Warehouse(spark, str(tmp_path)), *sources)
    assert len(calls) == 13
    assert_matches(log.drop("customer_versions"), odd_dir, deliveries.QUARTERLY_LOADS_SQL)
    raw, extract, batches, products, reps = sources
    for row in log.where(F.month("run_date") == 12).collect():
        versions = history.customer_history(extract, batches.where(F.col("batch_date") <= F.lit(row.run_date)))
        assert row.customer_versions == versions.count()
    # What the last run leaves is what one load of everything leaves.
    until = F.timestamp_seconds(F.lit(int(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc).timestamp())))
    at_once = Warehouse(spark, str(tmp_path / "once"))
    load.nightly_load(at_once, raw.where(F.col("exported_at") < until), extract, batches, products, reps)
    lasting = Warehouse(spark, str(tmp_path))
    assert {t: _rows(lasting.read(t)) for t in LOADED} == {t: _rows(at_once.read(t)) for t in LOADED}
