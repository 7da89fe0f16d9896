import inspect
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import load, model
from starmart.sources.tables import read_source

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]
PAIRING_NODES = ["BroadcastNestedLoopJoin", "CartesianProduct"]

# Jobs that only read and compute (the others write tables as they run).
READ_ONLY = [
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__
    and not name.startswith("_")
    and "Warehouse" not in inspect.getsource(fn)
    and "OrderStore" not in inspect.getsource(fn)
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_or_pairwise_joins(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not [n for n in PYTHON_NODES + PAIRING_NODES if n in plan], name


def test_fiscal_year_filter_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(jobs.revenue_margin_by_region(spark, sf001))
    assert "GreaterThanOrEqual(date_key,20250401)" in plan and "LessThanOrEqual(date_key,20260331)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "fact_sales" in line][0]
    assert "gross_amount" not in scan and "quantity" not in scan


def test_month_partitions_are_pruned(spark, odd_dir):
    fact = read_source(spark, odd_dir, "fact_sales")
    path = os.path.join(tempfile.mkdtemp(prefix="starmart-plan-", dir="/tmp"), "fact")
    load.write_partitioned(fact.withColumn("month_key", F.floor(F.col("date_key") / 100)), path, ["month_key"], ["customer_key"])
    one_month = spark.read.parquet(path).where(F.col("month_key") == 202402)
    plan = _plan(one_month)
    assert "PartitionFilters: [isnotnull(month_key" in plan and "(month_key" in plan
    assert one_month.count() == fact.where(F.floor(F.col("date_key") / 100) == 202402).count()


@pytest.mark.parametrize("job", [
    jobs.drill_down_calendar,
    jobs.drill_down_product_hierarchy,
    jobs.rep_overview,
    jobs.revenue_by_geography,
    jobs.core_measures_by_category_year,
])
def test_order_counts_keep_no_hash_table_of_order_ids(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "HashAggregate" in plan
    assert not [line for line in plan.splitlines() if "HashAggregate(keys=" in line and "order_id" in line.split("functions=")[0]]


@pytest.mark.parametrize("count", [
    lambda star: model.slice_measures(star, ["order_count"], ["sales_rep_key", "rep_name"]),
    lambda star: model.drill_down(star, ["rep_name", "sales_rep_key"], ["order_count"]),
])
def test_lines_sorted_by_a_task_do_not_grow_with_the_fact(spark, sf001, monkeypatch, count):
    monkeypatch.setattr(model, "LINES_PER_TASK", 1000)
    fact, reps = (read_source(spark, sf001, name) for name in ("fact_sales", "sales_reps"))
    tasks = []
    for lines in (fact, fact.unionByName(fact)):
        plan = _plan(count(model.StarModel(lines, reps=reps)))
        assert "HashAggregate(keys=[order_id" not in plan
        tasks += map(int, re.findall(r"hashpartitioning\(order_id#\d+L, (\d+)\)", plan))
    assert tasks == [-(-fact.count() * k // 1000) for k in (1, 2)]


def test_lines_are_not_dealt_to_more_tasks_than_can_take_them_unsorted(spark, sf001, monkeypatch):
    monkeypatch.setattr(model, "LINES_PER_TASK", 10)
    fact = read_source(spark, sf001, "fact_sales")
    plan = _plan(model.slice_measures(model.StarModel(fact), ["order_count"]))
    assert re.findall(r"hashpartitioning\(order_id#\d+L, (\d+)\)", plan) == ["200"]
