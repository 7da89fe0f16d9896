import datetime as dt
from decimal import Decimal

import pytest

from starmart.operators import facts, quality
from starmart.operators.access import restrict_to_region
from starmart.operators.ordering import rank_desc
from starmart.plans import analysis, measures, reports
from starmart.plans.model import StarModel, slice_measures

RAW = (
    "order_id string, order_date string, customer_key string, product_key string, sales_rep_key string, "
    "quantity string, unit_price string, net_amount string, source_file string, exported_at timestamp"
)
FACT = (
    "order_id bigint, date_key bigint, customer_key bigint, product_key bigint, sales_rep_key bigint, "
    "region_key bigint, quantity bigint, unit_price decimal(18,2), gross_amount decimal(18,2), "
    "discount_amount decimal(18,2), net_amount decimal(18,2), cost_amount decimal(18,2)"
)
CUSTOMER = "customer_key bigint, customer_name string, industry string, segment string, region_key bigint, signup_year bigint"
T0 = dt.datetime(2024, 4, 1, 3, 0, 0)


def _raw(order_id, day, customer, rep, qty, price, net):
    return (order_id, day, customer, "1", rep, qty, price, net, "exports/a.csv", T0)


@pytest.fixture
def dirty(spark):
    # Made-up export rows with the dirty values the staging rules must handle.
    rows = [
        _raw(" 1 ", "2024-01-15", "1", "1", "2", "100.00", "180.00"),
        _raw("1", "2024-01-20", "1", "1", "3", "100.00", "300.00"),
        _raw("2", "2024-02-30", "1", "1", "1", "100.00", "100.00"),
        _raw("abc", "2024-03-01", "1", "1", "1", "100.00", "100.00"),
        _raw("3", "2024-03-02", "x", "1", "1", "100.00", "100.00"),
        _raw("4", "2024-03-03", "999", "1", "1", "100.00", "100.00"),
        _raw("5", "2024-03-04", "1", "1", "1", "100.00", "-5.00"),
        _raw("6", "2024-03-05", "1", "1", "1.5", "100.00", "1,200"),
        _raw("7", "2024-03-06", "1", "99", "1", "0.10", "0.10"),
        _raw("007", "2024-03-07", "1", "1", "1", "100.00", "100.00"),
    ]
    raw = spark.createDataFrame(rows, RAW)
    customers = spark.createDataFrame([(1, "c", "i", "SMB", 1, 2020)], CUSTOMER)
    products = spark.createDataFrame([(1, "p", "c", "s", Decimal("100.00"))], "product_key bigint, product_name string, category string, subcategory string, unit_list_price decimal(18,2)")
    reps = spark.createDataFrame([(1, "r", "t", 1, 2020)], "sales_rep_key bigint, rep_name string, title string, region_key bigint, hire_year bigint")
    return raw, customers, products, reps


def test_gate_fails_on_orphans(spark, dirty):
    _, customers, products, _ = dirty
    fact = spark.createDataFrame([(1, 20240101, 2, 1, 1, 1, 1, Decimal("1"), Decimal("1"), Decimal("0"), Decimal("1"), Decimal("0"))], FACT)
    gate = quality.load_gate(fact, customers, products)
    assert tuple(gate.first()) == (False, 1)
    with pytest.raises(quality.QualityGateError):
        quality.enforce_gate(gate)


def _sale(day, net, customer=1, rep=1, region=1, order=1):
    net = Decimal(net)
    key = day.year * 10000 + day.month * 100 + day.day
    return (order, key, customer, 1, rep, region, 1, net, net, Decimal("0.00"), net, Decimal("0.00"))


@pytest.fixture
def sliced(spark):
    fact = spark.createDataFrame(
        [
            _sale(dt.date(2024, 5, 1), "100", customer=1, rep=1, region=1, order=1),
            _sale(dt.date(2024, 5, 2), "60", customer=2, rep=2, region=1, order=2),
            _sale(dt.date(2024, 5, 3), "40", customer=3, rep=3, region=2, order=3),
        ],
        FACT,
    )
    customers = spark.createDataFrame(
        [(1, "c1", "i", "Enterprise", 1, 2023), (2, "c2", "i", "SMB", 1, 2024), (3, "c3", "i", "SMB", 2, 2024),
         (4, "c4", "i", "SMB", 2, 2024)],
        CUSTOMER,
    )
    reps = spark.createDataFrame(
        [(1, "A", "t", 1, 2020), (2, "B", "t", 1, 2020), (3, "B", "t", 2, 2020)],
        "sales_rep_key bigint, rep_name string, title string, region_key bigint, hire_year bigint",
    )
    return StarModel(fact, customers=customers, reps=reps)


def test_rank_and_share_measures(sliced):
    by_name = {r.rep_name: r.rep_revenue_rank for r in measures.rep_revenue_rank(sliced).collect()}
    assert by_name == {"A": 1, "B": 1}
    by_key = {r.sales_rep_key: r.revenue_rank for r in reports.rep_overview(sliced).collect()}
    assert by_key == {1: 1, 2: 2, 3: 3}
    within = {r.customer_key: r.region_rank for r in measures.revenue_rank_within_region(sliced).collect()}
    assert within == {1: 1, 2: 2, 3: 1}
    shares = {r.segment: r.pct_of_total for r in measures.pct_of_total_revenue(sliced).collect()}
    assert shares == {"Enterprise": 0.5, "SMB": 0.5}
    replaced = measures.overriding(sliced, "net_revenue", ["segment"], {}, "segment", "Enterprise", name="ent")
    assert {r.segment: r.ent for r in replaced.collect()} == {"Enterprise": Decimal("100.00"), "SMB": Decimal("100.00")}
    new = {r.year: r.new_customers for r in measures.new_customers_this_year(sliced.customers).collect()}
    assert new[2024] == 3 and new[2025] is None


def test_manager_share_stays_inside_region(spark, sliced):
    # Made-up manager login for the test.
    ent = spark.createDataFrame([("mgr@corp.example", "Regional Sales Manager", None, 1)],
                                "principal string, role string, sales_rep_key bigint, region_key bigint")
    seen = restrict_to_region(sliced, ent, "MGR@corp.example ")
    assert slice_measures(seen, ["net_revenue"]).first()[0] == Decimal("160.00")
    shares = {r.segment: r.pct_of_total for r in measures.pct_of_total_revenue(seen).collect()}
    assert shares["Enterprise"] == pytest.approx(0.625)


def test_product_dim_and_pricing(spark):
    catalog = spark.createDataFrame([(1, "p", "Data", "Storage", Decimal("10.00"))],
                                    "product_key bigint, product_name string, category string, subcategory string, unit_list_price decimal(18,2)")
    assert facts.build_product_dim(catalog).first().product_label == "Data - Storage"
    lines = spark.createDataFrame([(1, 1, 3, Decimal("0.0500"), Decimal("0.4500")), (2, 1, None, Decimal("0"), Decimal("0.35"))],
                                  "order_id bigint, product_key bigint, quantity bigint, discount_rate decimal(6,4), cost_rate decimal(6,4)")
    priced = {r.order_id: r for r in facts.price_lines(lines, catalog).collect()}
    assert (priced[1].gross_amount, priced[1].discount_amount, priced[1].net_amount, priced[1].cost_amount) == (
        Decimal("30.00"), Decimal("1.50"), Decimal("28.50"), Decimal("12.83"))
    assert priced[2].gross_amount is None and priced[2].cost_amount is None


def test_session_settings_apply():
    from pyspark.sql import SparkSession

    from starmart.session import CLUSTER_SETTINGS, configure

    builder = configure(SparkSession.Builder(), {"spark.sql.shuffle.partitions": "8"})
    options = builder._options
    assert options["spark.sql.shuffle.partitions"] == "8"
    assert options["spark.sql.session.timeZone"] == CLUSTER_SETTINGS["spark.sql.session.timeZone"]


def test_calendar_attributes(spark):
    from starmart.operators.calendar import build_calendar

    cal = {r.full_date: r for r in build_calendar(spark, dt.date(2023, 1, 1), dt.date(2025, 12, 31)).collect()}
    assert len(cal) == 1096
    first = cal[dt.date(2023, 1, 1)]
    assert (first.date_key, first.day_of_week, first.day_num_in_week, first.week_of_year) == (20230101, "Sunday", 7, 52)
    assert (first.month_name, first.quarter, first.fiscal_year, first.is_weekend) == ("January", "Q1", "FY2022", True)
    april = cal[dt.date(2024, 4, 1)]
    assert (april.fiscal_year, april.day_num_in_week, april.is_weekend, april.quarter) == ("FY2024", 1, False, "Q2")
    assert cal[dt.date(2024, 2, 29)].day_num_in_month == 29


def test_calendar_from_fact_and_region_roles(spark, sf001):
    from starmart.operators.calendar import calendar_for
    from starmart.sources.tables import read_source

    fact = read_source(spark, sf001, "fact_sales")
    assert calendar_for(fact).count() == 1096
    model = StarModel(fact, reps=read_source(spark, sf001, "sales_reps"), regions=read_source(spark, sf001, "geo_regions"))
    by_customer = {r.region_key: r.net_revenue for r in reports.revenue_by_region_role(model, "customer").collect()}
    both = {r.region_key: r for r in reports.revenue_by_rep_vs_customer_region(model).collect()}
    assert all(both[k].by_customer_region == v for k, v in by_customer.items())
    by_rep = {r.region_key: r.net_revenue for r in reports.revenue_by_region_role(model, "rep").collect()}
    assert all(both[k].by_rep_region == v for k, v in by_rep.items())


def test_exact_ratio_rounding(spark):
    from starmart.functions.rules import exact_round_ratio

    rows = [
        (Decimal("0.05"), Decimal("2"), "0.03"),
        (Decimal("-0.05"), Decimal("2"), "-0.03"),
        (Decimal("0.04"), Decimal("3"), "0.01"),
        (Decimal("1.00"), Decimal("-3"), "-0.33"),
        (Decimal("2.00"), Decimal("3"), "0.67"),
        (Decimal("0.00"), Decimal("-7"), "0.00"),
        (Decimal("1.00"), Decimal("0"), None),
        (None, Decimal("3"), None),
        # 1234567.005 / 1 sits exactly on a tie at two places: it rounds away from zero.
        (Decimal("2469134.01"), Decimal("2"), "1234567.01"),
    ]
    df = spark.createDataFrame([(a, b) for a, b, _ in rows], "a decimal(28,2), b decimal(20,0)")
    got = [r[0] for r in df.select(exact_round_ratio("a", "b", 2)).collect()]
    assert got == [None if e is None else Decimal(e) for _, _, e in rows]


def test_new_customers_at_any_grain_with_filters(spark, sliced):
    from starmart.plans.measures import new_customers

    yearly = {r.period_start.year: r.new_customers for r in new_customers(sliced, "year").collect()}
    assert yearly == {2023: 1, 2024: 3, 2025: None}
    monthly = {r.period_start: r.new_customers for r in new_customers(sliced, "month").collect()}
    assert monthly[dt.date(2024, 7, 1)] == 3 and len(monthly) == 36
    region_one = {r.period_start.year: r.new_customers for r in new_customers(
        sliced, "year", filters={"customer_region_key": [1], "signup_year": [2023], "category": ["x"]}).collect()}
    assert region_one == {2023: 1, 2024: 1, 2025: None}


def test_uniform_discounts_are_not_above_their_mean(spark):
    """Hand-worked: all lines at 10 %, then one at 20 % more."""
    reps = spark.createDataFrame([(1, "Ada")], "sales_rep_key long, rep_name string")
    columns = "sales_rep_key long, gross_amount decimal(18,2), discount_amount decimal(18,2)"
    same = [(1, Decimal(10 * k), Decimal(k)) for k in range(1, 11)]
    assert analysis.discount_leakage(spark.createDataFrame(same, columns), reps).collect() == []
    more = spark.createDataFrame([*same, (1, Decimal(100), Decimal(20))], columns)
    assert [tuple(r) for r in analysis.discount_leakage(more, reps).collect()] == [("Ada", 1, Decimal("20.00"))]


def test_null_partition_is_ranked_like_any_other(spark):
    rows = spark.createDataFrame([(None, 5), (None, 9), ("a", 1)], "region string, v int")
    assert {(r.region, r.v): r["rank"] for r in rank_desc(rows, "v", ["region"]).collect()} == {(None, 9): 1, (None, 5): 2, ("a", 1): 1}
