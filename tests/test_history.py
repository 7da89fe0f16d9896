import datetime as dt

import pytest

from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators import dimensions
from starmart.plans import load, history as history_plans
from starmart.sources.tables import read_source

from tests.history_brute_force import ATTRS, brute_force_history


def _batches_from_tables(spark, source):
    extract = read_source(spark, source, "customer_extract").toPandas()
    batches = read_source(spark, source, "customer_batches").toPandas()

    def rows(pdf):
        out = []
        for r in pdf.to_dict("records"):
            out.append({"customer_key": int(r["customer_key"]), **{a: _clean(r[a]) for a in ATTRS}})
        return out

    seq = [(dt.date(2023, 1, 1), rows(extract))]
    for d in sorted(batches["batch_date"].unique()):
        seq.append((d, rows(batches[batches["batch_date"] == d])))
    return seq


def _clean(v):
    if v is None:
        return None
    try:
        import pandas as pd

        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return int(v) if isinstance(v, float) or type(v).__name__.startswith("int") else v


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_fold_matches_batch_by_batch_brute_force(spark, request, folder):
    source = request.getfixturevalue(folder)
    expected = brute_force_history(_batches_from_tables(spark, source))
    got = sorted(tuple(r) for r in jobs.scd2_customer_load(spark, source).collect())
    assert got == expected


def test_incremental_apply_matches_fold(spark, sf001):
    extract = read_source(spark, sf001, "customer_extract")
    batches = read_source(spark, sf001, "customer_batches")
    hist = dimensions.empty_history(spark)
    hist = dimensions.scd2_apply(hist, extract, dt.date(2023, 1, 1)).checkpoint()
    for (d,) in batches.select("batch_date").distinct().orderBy("batch_date").collect():
        hist = dimensions.scd2_apply(hist, batches.where(batches.batch_date == d), d).checkpoint()
    folded = history_plans.customer_history(extract, batches)
    assert sorted(map(tuple, hist.collect())) == sorted(map(tuple, folded.collect()))


def _small_batches(spark):
    cols = "customer_key bigint, customer_name string, industry string, segment string, region_key bigint"
    first = spark.createDataFrame(
        [(1, "A", "x", "SMB", 1), (2, "B", "x", "SMB", 1), (3, "C", "x", None, 2), (4, "D", "x", "Enterprise", 3)], cols
    )
    second = spark.createDataFrame(
        [(1, "A", "x", "Mid-Market", 1), (2, "B2", "x", "SMB", 1), (3, "C", "x", "SMB", 2), (5, "E", "x", "SMB", 2)],
        cols,
    )
    return first, second


def test_history_edge_cases(spark):
    first, second = _small_batches(spark)
    h = dimensions.scd2_apply(dimensions.empty_history(spark), first, dt.date(2024, 1, 1))
    h = dimensions.scd2_apply(h, second, dt.date(2024, 6, 1)).checkpoint()
    rows = {(r.customer_key, r.valid_from): r for r in h.collect()}
    assert len(rows) == 6
    assert sum(r.is_current for r in rows.values()) == 5
    assert rows[(1, dt.date(2024, 1, 1))].valid_to == dt.date(2024, 6, 1)
    assert rows[(1, dt.date(2024, 6, 1))].customer_sk == 5
    assert rows[(5, dt.date(2024, 6, 1))].customer_sk == 6
    assert rows[(2, dt.date(2024, 1, 1))].customer_name == "B"
    assert rows[(3, dt.date(2024, 1, 1))].segment is None
    replay = dimensions.scd2_apply(h, second, dt.date(2024, 6, 1))
    assert sorted(map(tuple, replay.collect())) == sorted(map(tuple, h.collect()))


def test_null_safe_option_opens_on_change_from_null(spark):
    first, second = _small_batches(spark)
    h = dimensions.scd2_apply(dimensions.empty_history(spark), first, dt.date(2024, 1, 1))
    h = dimensions.scd2_apply(h, second, dt.date(2024, 6, 1), null_safe=True)
    assert h.where("customer_key = 3").count() == 2


def test_conflicting_batch_key_is_skipped(spark):
    cols = "customer_key bigint, customer_name string, industry string, segment string, region_key bigint"
    # Made-up customers: key 7 arrives twice in one batch with different segments.
    batch = spark.createDataFrame([(7, "G", "x", "SMB", 1), (7, "G", "x", "Enterprise", 1), (8, "H", "x", "SMB", 1)], cols)
    h = dimensions.scd2_apply(dimensions.empty_history(spark), batch, dt.date(2024, 1, 1))
    assert [r.customer_key for r in h.collect()] == [8]


def test_point_in_time_join_boundaries(spark):
    first, second = _small_batches(spark)
    h = dimensions.scd2_apply(dimensions.empty_history(spark), first, dt.date(2024, 1, 1))
    h = dimensions.scd2_apply(h, second, dt.date(2024, 6, 1))
    facts = spark.createDataFrame(
        [(1, dt.date(2023, 12, 31)), (1, dt.date(2024, 5, 31)), (1, dt.date(2024, 6, 1))], "customer_key bigint, d date"
    )
    got = {r.d: (r.segment, r.matched) for r in dimensions.point_in_time_join(facts, h, "d", ["segment"]).collect()}
    assert got[dt.date(2023, 12, 31)] == (None, False)
    assert got[dt.date(2024, 5, 31)] == ("SMB", True)
    assert got[dt.date(2024, 6, 1)] == ("Mid-Market", True)


def test_history_queries_agree_with_brute_force(spark, sf001):
    seq = _batches_from_tables(spark, sf001)
    hist = brute_force_history(seq)
    day = dt.date(2024, 6, 30)
    expected = sorted((r[1], r[0], *r[2:6]) for r in hist if r[6] <= day < r[7])
    got = sorted(tuple(r) for r in jobs.customer_version_as_of(spark, sf001).collect())
    assert got == expected
    moves = {}
    by_key = {}
    for r in hist:
        by_key.setdefault(r[1], []).append(r)
    for versions in by_key.values():
        versions.sort(key=lambda r: r[6])
        for a, b in zip(versions, versions[1:]):
            if a[7] == b[6] and a[4] != b[4]:
                moves[(b[6], a[4], b[4])] = moves.get((b[6], a[4], b[4]), 0) + 1
    got_moves = {(r.batch_date, r.from_segment, r.to_segment): r.customers for r in jobs.customer_segment_migration(spark, sf001).collect()}
    assert got_moves == moves


def test_point_in_time_revenue_agrees_with_brute_force(spark, odd_dir):
    from tests.sql_check import duckdb_rows
    from starmart.plans.sqlparts import FACT_DAYS

    hist = brute_force_history(_batches_from_tables(spark, odd_dir))
    versions = {}
    for r in hist:
        versions.setdefault(r[1], []).append(r)
    _, rows = duckdb_rows(
        odd_dir,
        f"WITH {FACT_DAYS} SELECT customer_key, d, net_amount FROM fd WHERE d BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'",
    )
    expected = {}
    for customer, day, net in rows:
        match = [v for v in versions.get(customer, []) if v[6] <= day < v[7]]
        key = (day.year, match[0][4] if match else None, bool(match))
        if net is not None:
            expected[key] = expected.get(key, 0) + net
        else:
            expected.setdefault(key, None)
    got = {(r.year, r.segment, r.matched): r.net_revenue for r in jobs.point_in_time_segment_revenue(spark, odd_dir).collect()}
    assert got == expected


def test_create_tables_and_fill_defaults(spark, sf001):
    listing = {r.table_name: r for r in jobs.create_warehouse_tables(spark, sf001).collect()}
    assert len(listing) == 9
    assert listing["dim_region"].row_count == 48 and listing["fact_sales"].row_count == 0
    filled = {(r.table_name, r.column_name): r.filled_count for r in jobs.fill_missing_attributes(spark, sf001).collect()}
    extract = read_source(spark, sf001, "customer_extract")
    assert filled[("customer_extract", "segment")] == extract.where("segment IS NULL").count()


def test_replaced_table_is_empty(spark, tmp_path):
    load.create_tables(spark, "replace_test", str(tmp_path))
    spark.table("replace_test.dim_region").limit(0).unionAll(
        spark.range(1).select(*[F.lit(None).cast(f.dataType) for f in spark.table("replace_test.dim_region").schema])
    ).write.insertInto("replace_test.dim_region")
    assert spark.table("replace_test.dim_region").count() == 1
    load.create_tables(spark, "replace_test", str(tmp_path), replace=True)
    assert spark.table("replace_test.dim_region").count() == 0
