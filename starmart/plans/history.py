"""Customer history: the Type 2 load and the queries that read it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.rules import money
from starmart.operators import dimensions
from starmart.operators.calendar import ORDER_SPAN, facts_in_span
from starmart.schemas import DIM_CUSTOMER_SCD2
from starmart.sources.warehouse import Warehouse

# The customer extract is the first batch, as of the start of the order calendar.
EXTRACT_AS_OF = dt.date(2023, 1, 1)


def batch_events(extract: DataFrame, batches: DataFrame, extract_as_of: dt.date = EXTRACT_AS_OF) -> DataFrame:
    """All batch rows as (as_of, customer_key, attributes): the extract first, then the
    incoming batches at their batch dates."""
    first = extract.select(F.lit(extract_as_of).alias("as_of"), "customer_key", *dimensions.ATTRIBUTES)
    later = batches.select(F.col("batch_date").alias("as_of"), "customer_key", *dimensions.ATTRIBUTES)
    return first.unionByName(later)


def customer_history(extract: DataFrame, batches: DataFrame, null_safe: bool = False) -> DataFrame:
    """The Type 2 customer history over every batch, computed in one pass."""
    return dimensions.fold_history(batch_events(extract, batches), null_safe=null_safe)


def load_customer_history(wh: Warehouse, extract: DataFrame, batches: DataFrame) -> DataFrame:
    """Writes the history and the set-aside conflicting batch keys; checks that no key
    has two current versions before returning the table."""
    _, conflicts = dimensions.prepare_batches(batch_events(extract, batches))
    wh.replace(conflicts.withColumnRenamed("as_of", "batch_date"), "customer_batch_conflicts")
    wh.replace(customer_history(extract, batches), "dim_customer_scd2")
    history = wh.read("dim_customer_scd2", DIM_CUSTOMER_SCD2)
    if not dimensions.current_violations(history).isEmpty():
        raise ValueError("customer history has a key with more than one current version")
    return history


def point_in_time_segment_revenue(fact: DataFrame, history: DataFrame, span=ORDER_SPAN) -> DataFrame:
    """Net revenue per year by the segment each customer had on the day of the sale.

    Lines are summed per (customer, day) before the range join to the history, so the
    join sees one row per customer-day instead of every line.
    """
    lines = facts_in_span(fact, *span)
    daily = lines.groupBy("customer_key", "order_day").agg(F.sum("net_amount").alias("net"))
    joined = dimensions.point_in_time_join(daily, history, "order_day", ["segment"])
    return joined.groupBy(F.year("order_day").cast("bigint").alias("year"), "segment", "matched").agg(
        money(F.sum("net")).alias("net_revenue")
    )
