import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmart.operators import dimensions
from starmart.plans.model import StarModel

RAW = (
    "order_id string, order_date string, customer_key string, product_key string, sales_rep_key string, "
    "quantity string, unit_price string, net_amount string, source_file string, exported_at timestamp"
)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

# Made-up export values, clean and dirty, for generated rows.
ids = st.sampled_from(["1", " 1", "007", "7", "", "abc", "2\t", None])
days = st.sampled_from(["2024-01-05", "2024-02-30", "2024/01/05", " 2023-12-31 ", None])
keys = st.sampled_from(["1", "2", "x", None])
qtys = st.sampled_from(["1", "3", "1.5", "-2", None])
money = st.sampled_from(["10.00", "0.10", "-5.00", "1,200", "7", None])
files = st.sampled_from(["a.csv", "b.csv"])
times = st.sampled_from([dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)])
raw_rows = st.lists(st.tuples(ids, days, keys, keys, keys, qtys, money, money, files, times), min_size=1, max_size=25)


def _dims(spark):
    customers = spark.createDataFrame(
        [(1, "a", "i", "SMB", 1, 2020), (2, "b", "i", "Enterprise", 2, 2021)],
        "customer_key bigint, customer_name string, industry string, segment string, region_key bigint, signup_year bigint",
    )
    products = spark.createDataFrame(
        [(1, "p", "c", "s", Decimal("1.00")), (2, "q", "c", "s", Decimal("2.00"))],
        "product_key bigint, product_name string, category string, subcategory string, unit_list_price decimal(18,2)",
    )
    return customers, products


FACT = (
    "order_id bigint, date_key bigint, customer_key bigint, product_key bigint, sales_rep_key bigint, "
    "region_key bigint, quantity bigint, unit_price decimal(18,2), gross_amount decimal(18,2), "
    "discount_amount decimal(18,2), net_amount decimal(18,2), cost_amount decimal(18,2)"
)
sales = st.lists(
    st.tuples(
        st.dates(dt.date(2023, 1, 1), dt.date(2024, 12, 31)),
        st.sampled_from([1, 2]),
        st.decimals(Decimal("-50"), Decimal("500"), places=2),
    ),
    min_size=1,
    max_size=30,
)


def _fact(spark, rows):
    data = []
    for i, (d, c, n) in enumerate(rows):
        key = d.year * 10000 + d.month * 100 + d.day
        data.append((i, key, c, 1, 1, 1, 1, n, n, Decimal("0.00"), n, Decimal("0.00")))
    return spark.createDataFrame(data, FACT)


batch_rows = st.lists(
    st.tuples(st.integers(1, 4), st.sampled_from(["SMB", "Enterprise", None]), st.sampled_from([1, 2])),
    min_size=1,
    max_size=8,
)


@SETTINGS
@given(first=batch_rows, second=batch_rows)
def test_history_has_one_current_version_and_replay_is_a_no_op(spark, first, second):
    cols = "customer_key bigint, customer_name string, industry string, segment string, region_key bigint"

    def frame(rows):
        return spark.createDataFrame([(k, f"c{k}", "i", s, r) for k, s, r in rows], cols)

    h = dimensions.scd2_apply(dimensions.empty_history(spark), frame(first), dt.date(2024, 1, 1))
    h = dimensions.scd2_apply(h, frame(second), dt.date(2024, 6, 1)).checkpoint()
    assert dimensions.current_violations(h).isEmpty()
    replay = dimensions.scd2_apply(h, frame(second), dt.date(2024, 6, 1))
    assert sorted(map(tuple, replay.collect())) == sorted(map(tuple, h.collect()))
