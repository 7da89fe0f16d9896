import pytest

from starmart import jobs
from starmart.operators import quality
from starmart.plans import baskets, load, measures, merging
from starmart.plans.model import StarModel
from starmart.sources.tables import read_source
from starmart.sources.warehouse import Warehouse

from tests.sql_check import assert_matches

CASES = [
    (jobs.publish_checked_fact, load.PUBLISH_CHECKED_FACT_SQL),
    (jobs.product_cross_sell, baskets.PRODUCT_CROSS_SELL_SQL),
    (jobs.dashboard_slicer_cube, baskets.DASHBOARD_SLICER_CUBE_SQL),
    (jobs.sales_mart_refresh, merging.SALES_MART_SQL),
    (jobs.slicer_selection_measures, measures.SLICER_SELECTION_MEASURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_matches(job(spark, source), source, sql)


def test_published_fact_passes_all_checks(spark, tmp_path, odd_dir):
    fact, customers, products = (read_source(spark, odd_dir, n) for n in ("fact_sales", "customer_extract", "product_catalog"))
    held_back = load.publish_checked_fact(Warehouse(spark, str(tmp_path)), fact, customers, products)
    published = load.read_fact(Warehouse(spark, str(tmp_path)))
    assert published.count() + held_back.count() == fact.distinct().count()
    assert quality.load_gate(published, customers, products).first()["passed"]
    assert quality.grain_violations(published).isEmpty()


def test_all_settings_equal_the_executive_figures(spark, odd_dir):
    whole = jobs.dashboard_slicer_cube(spark, odd_dir).where(" AND ".join(f"{s} = 'All'" for s in baskets.SLICERS)).first()
    kpis = jobs.executive_kpis(spark, odd_dir).first()
    for name in ("net_revenue", "gross_margin", "gross_margin_pct", "order_count", "average_order_value"):
        assert whole[name] == kpis[name]


def test_measures_look_past_slicers(spark):
    sales = [(1, 1, 1, 50), (2, 2, 2, 30), (3, 3, 3, 20), (4, 1, 4, 5)]
    amounts = ["unit_price", "gross_amount", "discount_amount", "net_amount", "cost_amount"]
    names = ["order_id", "date_key", "customer_key", "product_key", "sales_rep_key", "region_key", "quantity", *amounts]
    fact = spark.createDataFrame([(o, 20240101, c, 1, r, 1, 1, 1, 1, 0, n, 0) for o, c, r, n in sales], names)
    fact = fact.withColumns({c: fact[c].cast("decimal(18,2)") for c in amounts})
    people = [(1, "A", "x", "Enterprise", 7, 2020), (2, "B", "x", "SMB", 7, 2020), (3, "C", "x", "SMB", 7, 2020)]
    customers = spark.createDataFrame(people, "customer_key long, customer_name string, industry string, segment string, region_key long, signup_year long")
    reps = spark.createDataFrame([(i, n, "Rep", 1, 2020) for i, n in enumerate(["Ann", "Bo", "Cy", "Di"], 1)], "sales_rep_key long, rep_name string, title string, region_key long, hire_year long")
    regions = spark.createDataFrame([(1, "Europe", "France", None)], "region_key long, continent string, country string, state_or_province string")
    model = StarModel(fact, customers=customers, regions=regions, reps=reps)
    smb = model.where({"segment": ["SMB"]})
    assert [(r.segment, float(r.net_revenue), round(r.pct_of_total, 4)) for r in measures.pct_of_total_revenue(smb).collect()] == [("SMB", 50.0, round(50 / 105, 4))]
    assert [(r.segment, float(r.enterprise_revenue)) for r in measures.enterprise_segment_revenue(smb).collect()] == [("SMB", 55.0)]
    assert [(r.rep_name, r.rep_revenue_rank) for r in measures.rep_revenue_rank(model.where({"rep_name": ["Di"]})).collect()] == [("Di", 4)]
    assert [(r.customer_key, r.region_rank) for r in measures.revenue_rank_within_region(model.where({"customer_name": ["C"]})).collect()] == [(3, 3)]
    # Slicers on other tables stay in force, also one after the other.
    both = model.where({"rep_name": ["Bo", "Cy"]}).where({"segment": ["SMB"], "rep_name": ["Cy", "Di"]})
    assert [round(r.pct_of_total, 2) for r in measures.pct_of_total_revenue(both).collect()] == [1.0]
