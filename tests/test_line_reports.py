"""Shop lines in the fact, order versions, drill-through lines and the revenue bridge."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import line_reports, load, order_history, shop
from starmart.schemas import FACT_SALES, PRODUCT_CATALOG
from starmart.sources.tables import read_source
from starmart.sources.warehouse import Warehouse

from tests.sql_check import assert_matches

CASES = [
    (jobs.load_shop_sales, shop.LOAD_SHOP_SALES_SQL),
    (jobs.order_line_history, order_history.ORDER_LINE_HISTORY_SQL),
    (jobs.drill_through_lines, line_reports.DRILL_THROUGH_LINES_SQL),
    (jobs.revenue_bridge, line_reports.REVENUE_BRIDGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_matches(job(spark, source), source, sql)


def test_shop_lines_load_once(spark, tmp_path, odd_dir):
    tables = [read_source(spark, odd_dir, n) for n in ("shop_sales", "customer_extract", "shop_customers", "product_catalog")]
    wh = Warehouse(spark, str(tmp_path))
    start = load.load_fact_extract(wh, read_source(spark, odd_dir, "fact_sales")).count()
    # The first half of the lines, then all of them, then all again in another session of the warehouse.
    some = shop.load_shop_sales(wh, tables[0].where("order_id % 2 = 0"), *tables[1:]).count()
    whole = shop.load_shop_sales(wh, *tables)
    count = whole.count()
    assert start < some < count
    held_back = wh.read("shop_sales_quarantine").count()
    assert count - start + held_back == tables[0].distinct().count()
    again = shop.load_shop_sales(Warehouse(spark, str(tmp_path)), *tables)
    assert again.exceptAll(whole).isEmpty() and again.count() == count


def test_lines_add_up_to_the_executive_figures(spark, odd_dir):
    lines = jobs.drill_through_lines(spark, odd_dir)
    assert lines.count() == read_source(spark, odd_dir, "fact_sales").count()
    assert lines.agg(F.sum("net_amount")).first()[0] == jobs.executive_kpis(spark, odd_dir).first()["net_revenue"]


def test_bridge_of_hand_worked_products(spark):
    def line(date_key, product, quantity, net):
        return (1, date_key, 1, product, 1, 1, quantity, None, None, None, Decimal(net), None)

    # Product 1 sells 3 then 2 units at a higher price, product 2 is new in 2024, product 3 is only returned.
    fact = [line(20230105, 1, 3, "10.00"), line(20240105, 1, 2, "9.00"), line(20240106, 2, 1, "4.00"), line(20241301, 2, 1, "99.00"), line(20240107, 3, -1, "-2.50")]
    products = [(1, "a", "Cloud", "x", Decimal(1)), (2, "b", "Cloud", "x", Decimal(1)), (3, "c", "Cloud", "x", Decimal(1)), (4, "d", "Tools", "y", Decimal(1))]
    bridge = line_reports.revenue_bridge(spark.createDataFrame(fact, FACT_SALES), spark.createDataFrame(products, PRODUCT_CATALOG))
    found = {(r[0], r[1]): [str(x) for x in r[2:]] for r in bridge.collect()}
    assert found == {
        ("Cloud", 2024): ["10.50", "10.00", "-3.33", "2.33", "1.50"],
        ("Cloud", 2025): ["0.00", "10.50", "0.00", "0.00", "-10.50"],
        ("Tools", 2024): ["0.00"] * 5,
        ("Tools", 2025): ["0.00"] * 5,
    }
