import pytest

from starmart import jobs
from starmart.plans import load

from tests.sql_check import assert_matches

CASES = [
    (jobs.stage_raw_orders, load.STAGE_RAW_ORDERS_SQL),
    (jobs.staging_quality_report, load.STAGING_QUALITY_REPORT_SQL),
    (jobs.quarantine_raw_orders, load.QUARANTINE_RAW_ORDERS_SQL),
    (jobs.build_fact_sales, load.BUILD_FACT_SALES_SQL),
    (jobs.fact_orphan_report, load.FACT_ORPHAN_REPORT_SQL),
    (jobs.fact_load_gate, load.FACT_LOAD_GATE_SQL),
    (jobs.not_null_violations, load.NOT_NULL_VIOLATIONS_SQL),
    (jobs.grain_violations, load.GRAIN_VIOLATIONS_SQL),
    (jobs.batch_key_conflicts, load.BATCH_KEY_CONFLICTS_SQL),
    (jobs.dimension_orphan_report, load.DIMENSION_ORPHAN_REPORT_SQL),
    (jobs.load_star_tables, load.LOAD_STAR_TABLES_SQL),
    (jobs.load_fact_extract, load.LOAD_FACT_EXTRACT_SQL),
    (jobs.export_orders_flat, load.EXPORT_ORDERS_FLAT_SQL),
    (jobs.drop_duplicate_fact_rows, load.DROP_DUPLICATE_FACT_ROWS_SQL),
    (jobs.build_product_dim, load.BUILD_PRODUCT_DIM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_matches(job(spark, source), source, sql)
