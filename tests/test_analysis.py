import pytest

from starmart import jobs
from starmart.plans import analysis

from tests.sql_check import assert_matches

CASES = [
    (jobs.revenue_margin_by_region, analysis.REVENUE_MARGIN_BY_REGION_SQL),
    (jobs.top_sales_reps, analysis.TOP_SALES_REPS_SQL),
    (jobs.monthly_running_total, analysis.MONTHLY_RUNNING_TOTAL_SQL),
    (jobs.segment_category_performance, analysis.SEGMENT_CATEGORY_PERFORMANCE_SQL),
    (jobs.discount_leakage, analysis.DISCOUNT_LEAKAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_matches(job(spark, source), source, sql)
