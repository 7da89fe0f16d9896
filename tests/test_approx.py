import math

import numpy as np
import pytest

from starmart import jobs
from starmart.plans import approx, measures

from tests.sql_check import assert_matches, duckdb_rows
from starmart.plans.sqlparts import FACT_DAYS


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_reconcile_and_audit_match_expected_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_matches(jobs.reconcile_region_revenue(spark, source), source, measures.RECONCILE_REGION_REVENUE_SQL)
    assert_matches(jobs.export_file_audit(spark, source), source, approx.EXPORT_FILE_AUDIT_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_approx_distinct_within_five_percent(spark, request, folder):
    source = request.getfixturevalue(folder)
    _, exact = duckdb_rows(
        source,
        f"WITH {FACT_DAYS} SELECT year(d), month(d), COUNT(DISTINCT customer_key) FROM fd "
        "WHERE d BETWEEN DATE '2023-01-01' AND DATE '2025-12-31' GROUP BY 1, 2",
    )
    truth = {(y, m): n for y, m, n in exact}
    got = {(r.year, r.month_num): r.approx_customers for r in jobs.approx_distinct_customers_by_month(spark, source).collect()}
    assert set(got) == set(truth)
    for k, n in truth.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_quantiles_within_one_percent_of_rank(spark, request, folder):
    source = request.getfixturevalue(folder)
    _, rows = duckdb_rows(
        source,
        "SELECT p.category, CAST(f.net_amount AS DOUBLE) FROM fact_sales f "
        "JOIN product_catalog p ON f.product_key = p.product_key WHERE f.net_amount IS NOT NULL",
    )
    values = {}
    for cat, v in rows:
        values.setdefault(cat, []).append(v)
    got = {r.category: r for r in jobs.approx_line_value_quantiles(spark, source).collect()}
    assert set(got) == set(values)
    for cat, vs in values.items():
        vs = sorted(vs)
        n = len(vs)
        slack = max(1, math.floor(0.01 * n))
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            allowed = set(vs[max(0, target - 1 - slack): min(n, target + slack)])
            assert got[cat][name] in allowed, (cat, name)


def test_forecast_matches_numpy_fit(spark, sf001):
    _, rows = duckdb_rows(
        sf001,
        f"WITH {FACT_DAYS} SELECT g.continent, year(d), month(d), SUM(f.net_amount) FROM fd f "
        "JOIN geo_regions g ON f.region_key = g.region_key "
        "WHERE d BETWEEN DATE '2023-01-01' AND DATE '2025-12-31' GROUP BY 1, 2, 3",
    )
    _, continents = duckdb_rows(sf001, "SELECT DISTINCT continent FROM geo_regions")
    sales = {(c, y, m): float(v) for c, y, m, v in rows}
    got = {(r.continent, r.year, r.month_num): r for r in jobs.monthly_revenue_forecast(spark, sf001).collect()}
    assert len(got) == 12 * len(continents)
    for (c,) in continents:
        t = np.arange(36, dtype=float)
        y = np.array([sales.get((c, 2023 + i // 12, i % 12 + 1), 0.0) for i in range(36)])
        slope, intercept = np.polyfit(t, y, 1)
        fitted = intercept + slope * t
        for m in range(1, 13):
            idx = [i for i in range(36) if i % 12 == m - 1 and fitted[i] > 0]
            factor = float(np.mean(y[idx] / fitted[idx])) if idx else 1.0
            expected = (intercept + slope * (35 + m)) * factor
            row = got[(c, 2026, m)]
            assert math.isclose(float(row.forecast_net_revenue), expected, rel_tol=1e-6, abs_tol=0.02)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_added_reports_match_expected_sql(spark, request, folder):
    from starmart.plans import reports

    source = request.getfixturevalue(folder)
    assert_matches(jobs.export_lateness_profile(spark, source), source, approx.EXPORT_LATENESS_PROFILE_SQL)
    assert_matches(jobs.discount_band_revenue(spark, source), source, reports.DISCOUNT_BAND_REVENUE_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_rfm_scores_match_expected_sql(spark, request, folder):
    from starmart.plans import reports

    source = request.getfixturevalue(folder)
    assert_matches(jobs.customer_rfm_scores(spark, source), source, reports.CUSTOMER_RFM_SCORES_SQL)
