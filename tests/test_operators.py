import datetime as dt
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from starmart.operators import dimensions, quality
from starmart.plans import load, reports
from starmart.plans.model import StarModel, drill_down
from starmart.sources.tables import read_source
from starmart.sources.warehouse import snapshot_batch

from tests.sql_check import assert_matches


def _folder():
    return tempfile.mkdtemp(prefix="starmart-io-", dir="/tmp")


def test_drill_down_matches_geography_sql(spark, sf001):
    model = StarModel(read_source(spark, sf001, "fact_sales"), regions=read_source(spark, sf001, "geo_regions"))
    out = drill_down(model, ["continent", "country", "state_or_province"], ["net_revenue", "order_count"])
    assert_matches(out, sf001, reports.REVENUE_BY_GEOGRAPHY_SQL)


def test_split_type2_steps_equal_apply(spark, sf001):
    extract = read_source(spark, sf001, "customer_extract")
    batches = read_source(spark, sf001, "customer_batches")
    first = dimensions.scd2_apply(dimensions.empty_history(spark), extract, dt.date(2023, 1, 1)).checkpoint()
    clean, _ = dimensions.prepare_batches(
        batches.where(F.col("batch_date") == dt.date(2023, 4, 1)).withColumnRenamed("batch_date", "as_of")
    )
    clean = clean.drop("as_of")
    closed = dimensions.scd2_close_changed(first, clean, dt.date(2023, 4, 1)).checkpoint()
    stepped = closed.unionByName(dimensions.scd2_new_versions(closed, clean, dt.date(2023, 4, 1)))
    applied = dimensions.scd2_apply(first, clean, dt.date(2023, 4, 1))
    assert sorted(map(tuple, stepped.collect())) == sorted(map(tuple, applied.collect()))


def test_partitioned_write_and_snapshot(spark, odd_dir):
    fact = read_source(spark, odd_dir, "fact_sales").withColumn("month_key", F.floor(F.col("date_key") / 100))
    path = os.path.join(_folder(), "fact")
    load.write_partitioned(fact, path, ["month_key"], ["customer_key", "product_key"])
    back = spark.read.parquet(path)
    assert back.count() == fact.count()
    assert any(name.startswith("month_key=") for name in os.listdir(path))
    frozen = snapshot_batch(fact, ["order_id", "date_key"])
    assert frozen.count() == fact.count()


def test_command_line_lists_every_job(capsys):
    from starmart.__main__ import available_jobs, main

    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert all(name in listed for name in available_jobs())
    assert "revenue_margin_by_region" in available_jobs()


def test_every_job_explains_itself():
    from starmart.__main__ import available_jobs

    missing = [name for name, fn in available_jobs().items() if not (fn.__doc__ or "").strip()]
    assert missing == []


def test_unknown_reps_alone_do_not_hold_a_load_back(spark):
    report = lambda customers, reps: spark.createDataFrame([("orphaned_customer_key", customers), ("orphaned_product_key", 0), ("orphaned_sales_rep_key", reps)], "issue string, row_count long")
    assert tuple(quality.gate_of_report(report(0, 5)).first()) == (True, 0)
    assert tuple(quality.gate_of_report(report(2, 5)).first()) == (False, 2)
