from decimal import Decimal

import pytest

from starmart import jobs
from starmart.operators import access
from starmart.plans import access as access_plans
from starmart.plans.measures import keeping_only
from starmart.plans.model import StarModel, slice_measures

from tests.sql_check import assert_matches

CASES = [
    (jobs.restrict_to_region, access_plans.RESTRICT_TO_REGION_SQL),
    (jobs.restrict_to_rep, access_plans.RESTRICT_TO_REP_SQL),
    (jobs.view_for_principal, access_plans.VIEW_FOR_PRINCIPAL_SQL),
    (jobs.mask_confidential, access_plans.MASK_CONFIDENTIAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_matches(job(spark, source), source, sql)


FACT = (
    "order_id bigint, date_key bigint, customer_key bigint, product_key bigint, sales_rep_key bigint, "
    "region_key bigint, quantity bigint, unit_price decimal(18,2), gross_amount decimal(18,2), "
    "discount_amount decimal(18,2), net_amount decimal(18,2), cost_amount decimal(18,2)"
)


def _line(order, customer, rep, region, net):
    net = Decimal(net)
    return (order, 20240115, customer, 1, rep, region, 1, net, net, Decimal("0.00"), net, Decimal("0.00"))


@pytest.fixture
def small_model(spark):
    fact = spark.createDataFrame(
        [_line(1, 1, 1, 1, "100"), _line(2, 2, 2, 1, "60"), _line(3, 3, 3, 2, "40")], FACT
    )
    customers = spark.createDataFrame(
        [(1, "c1", "i", "Enterprise", 1, 2023), (2, "c2", "i", "SMB", 1, 2024), (3, "c3", "i", "SMB", 2, 2024),
         (4, "c4", "i", "SMB", 2, 2024)],
        "customer_key bigint, customer_name string, industry string, segment string, region_key bigint, signup_year bigint",
    )
    # Made-up logins for the test.
    ent = spark.createDataFrame(
        [(" MGR1@corp.example", "Regional Sales Manager", None, 1), ("rep2@corp.example", "Sales Rep", 2, None)],
        "principal string, role string, sales_rep_key bigint, region_key bigint",
    )
    return StarModel(fact, customers=customers), ent


def test_manager_sees_only_region_and_measures_cannot_widen(small_model):
    model, ent = small_model
    seen = access.restrict_to_region(model, ent, "mgr1@corp.example")
    total = slice_measures(seen, ["net_revenue"]).first()["net_revenue"]
    assert total == Decimal("160.00")
    share = keeping_only(seen, "net_revenue", ["customer_key", "customer_region_key"], table="customer",
                         keep=["customer_region_key"], name="region_revenue")
    row = share.where("customer_key = 1").first()
    assert row["region_revenue"] == Decimal("160.00")


def test_unknown_principal_sees_nothing(small_model):
    model, ent = small_model
    seen = access.view_for(model, ent, "nobody@corp.example")
    assert seen.fact.count() == 0


def test_rep_view_is_masked(small_model):
    model, ent = small_model
    seen = access.view_for(model, ent, "rep2@corp.example")
    rows = seen.fact.collect()
    assert len(rows) == 1 and rows[0]["net_amount"] is None and rows[0]["gross_amount"] == Decimal("60.00")


def test_rep_view_shows_only_their_own_rep_row(small_model):
    model, ent = small_model
    reps = model.fact.sparkSession.createDataFrame([(1,), (2,)], "sales_rep_key bigint")
    full = StarModel(model.fact, model.customers, model.products, model.regions, reps)
    assert [r.sales_rep_key for r in access.view_for(full, ent, "rep2@corp.example").reps.collect()] == [2]
