import pytest

from starmart import jobs
from starmart.plans import measures

from tests.sql_check import assert_matches

CASES = [
    (jobs.core_measures_by_category_year, measures.CORE_MEASURES_BY_CATEGORY_YEAR_SQL),
    (jobs.slice_measures, measures.SLICE_MEASURES_SQL),
    (jobs.measure_ignoring_filter, measures.MEASURE_IGNORING_FILTER_SQL),
    (jobs.measure_keeping_only, measures.MEASURE_KEEPING_ONLY_SQL),
    (jobs.measure_overriding_filter, measures.MEASURE_OVERRIDING_FILTER_SQL),
    (jobs.enterprise_segment_revenue, measures.ENTERPRISE_SEGMENT_REVENUE_SQL),
    (jobs.rep_revenue_rank, measures.REP_REVENUE_RANK_SQL),
    (jobs.revenue_rank_within_region, measures.REVENUE_RANK_WITHIN_REGION_SQL),
    (jobs.pct_of_total_revenue, measures.PCT_OF_TOTAL_REVENUE_SQL),
    (jobs.new_customers_this_year, measures.NEW_CUSTOMERS_THIS_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_matches(job(spark, source), source, sql)
