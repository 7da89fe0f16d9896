"""Quotas, leagues, churn, restatements, profiles and reports under slicers."""

import datetime as dt
from decimal import Decimal

import pytest
from starmart.plans import measures, reports, restatement, retention
from starmart.plans.model import StarModel
from starmart.plans.profile import profile_tables
from starmart.schemas import CUSTOMER_EXTRACT, FACT_SALES, ORDER_EXPORT_RAW, PRODUCT_CATALOG, SALES_REPS


def line(order_id, date_key, customer, product, rep, net):
    net = Decimal(net)
    return (order_id, date_key, customer, product, rep, 1, 1, net, net, Decimal(0), net, Decimal(0))


@pytest.fixture(scope="module")
def small(spark):
    """Two customers, products and reps; all names are made up for the test."""
    fact = [line(1, 20240105, 1, 1, 1, "10"), line(2, 20240210, 2, 2, 1, "30"), line(3, 20250105, 1, 2, 2, "5"), line(4, None, 9, 1, 2, "7")]
    customers = [(1, "Ann", None, "SMB", 1, 2020), (2, "Bo", None, None, 1, 2021)]
    products = [(1, "a", "Cloud", "x", Decimal(1)), (2, "b", "Tools", "y", Decimal(1))]
    return StarModel(
        spark.createDataFrame(fact, FACT_SALES),
        customers=spark.createDataFrame(customers, CUSTOMER_EXTRACT),
        products=spark.createDataFrame(products, PRODUCT_CATALOG),
        regions=spark.createDataFrame([(1, "Europe", "Malta", None)], "region_key long, continent string, country string, state_or_province string"),
        reps=spark.createDataFrame([(1, "Cy", "Rep", 1, 2020), (2, "Di", "Rep", 1, 2020)], SALES_REPS),
    )


def test_slicers_restrict_every_report(small):
    smb = small.where({"segment": ["SMB"]})
    assert reports.executive_kpis(smb).first()["net_revenue"] == 15
    assert {r["category"]: r["net_revenue"] for r in reports.revenue_by_category(smb).collect()} == {"Cloud": 10, "Tools": 5}
    assert [r["net_revenue"] for r in reports.revenue_by_geography(smb).where("level = 0").collect()] == [15]
    assert {r["product_key"] for r in reports.top_products(small.where({"category": ["Tools"]})).collect()} == {2}
    assert {r["sales_rep_key"]: r["revenue_rank"] for r in reports.rep_overview(smb).collect()} == {1: 1, 2: 2}
    assert reports.entity_counts(small.where({"category": ["Tools"]}).products, small.reps).first()["total_products"] == 1
    assert {r["segment"] for r in measures.pct_of_total_revenue(smb).collect()} == {"SMB"}


def test_ranks_and_shares_of_any_grouping(small):
    ranks = measures.revenue_rank(small, ["category"], within=["rep_name"]).collect()
    assert {tuple(r) for r in ranks} == {("Cy", "Tools", 30, 1), ("Cy", "Cloud", 10, 2), ("Di", "Cloud", 7, 1), ("Di", "Tools", 5, 2)}
    shares = measures.pct_of_total_revenue(small, ["category"]).collect()
    assert {r["category"]: round(r["pct_of_total"] * 52) for r in shares} == {"Cloud": 17, "Tools": 35}


def test_slicers_take_nulls_and_dates(small):
    assert [r["order_id"] for r in small.where({"segment": [None]}).fact.collect()] == [2]
    assert {r["order_id"] for r in small.where({"year": [2024], "category": ["Cloud"]}).fact.collect()} == {1}
    assert small.where({}).fact.count() == 4


def test_churn_counts_customers_of_all_channels(spark):
    sales = "customer_key long, date_key long"
    fact = spark.createDataFrame([(1, 20230105), (1, 20230105), (2, 20230301), (2, 20240301), (3, 20239999), (9, 20230101)], sales)
    shop = spark.createDataFrame([(1, 20250101), (4, 20241231), (4, 20250101)], sales)
    people = "customer_key long, segment string"
    known = spark.createDataFrame([(1, "SMB"), (2, None), (3, "SMB")], people)
    shoppers = spark.createDataFrame([(1, "Enterprise"), (4, "SMB")], people)
    got = retention.customer_churn_by_segment([fact, shop], [known, shoppers]).collect()
    assert {tuple(r) for r in got} == {("SMB", 2023, 1, 0), (None, 2023, 0, 1), (None, 2024, 1, 0), ("SMB", 2024, 0, 1)}


def test_restatement_follows_an_order_that_is_sent_again(spark, small):
    def sent(order_id, day, net, exported):
        return (order_id, day, "1", "1", "1", "1", "1.00", net, "f", dt.datetime(*exported, tzinfo=dt.timezone.utc))

    rows = [
        sent("1", "2023-02-10", "100.00", (2023, 2, 11)),
        sent("1", "2023-01-20", "80.00", (2023, 3, 31, 23, 59)),
        sent("2", "2023-01-05", "7.00", (2023, 1, 31, 23, 59)),
        sent("3", "2023-01-05", "oops", (2023, 1, 6)),
    ]
    raw = spark.createDataFrame(rows, ORDER_EXPORT_RAW)
    out = restatement.revenue_restatement_by_month(raw, small.customers, small.products)
    got = {(r["month_num"], r["known_at"].month): tuple(r)[3:] for r in out.where("year = 2023 and year(known_at) = 2023").collect()}
    assert out.count() == 666
    assert got[1, 1] == got[1, 2] == (7, 87, 80)
    assert got[1, 3] == got[1, 12] == (87, 87, 0)
    assert got[2, 2] == (100, None, -100)
    assert got[2, 3] == (None, None, None)


def test_profile_of_columns(spark):
    df = spark.createDataFrame([(1, "a"), (1, " \t"), (None, ""), (3, None), (3, "A")], "`n.o` long, t string")
    empty = df.limit(0)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in profile_tables({"some": df, "none": empty}).collect()}
    assert got["some", "n.o"] == (5, 1, 0, 2.0, "1", "3")
    assert got["some", "t"] == (5, 1, 2, 4.0, "", "a")
    assert got["none", "t"] == (0, 0, 0, 0.0, None, None)
