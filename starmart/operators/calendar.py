"""Calendar dimension and dense date spines.

Spines are generated from `sequence`, so their size is set by the date range alone and
never by the data; that bound is what makes them safe to broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import (
    date_from_key,
    date_key_of,
    fiscal_year_label,
    month_name,
    quarter_label,
)

# The order calendar of the sales data: three calendar years.
ORDER_SPAN = (dt.date(2023, 1, 1), dt.date(2025, 12, 31))


def day_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "full_date") -> DataFrame:
    """One row per day from `start` to `end`, both included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias(name)
    )


def month_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per calendar month from `start`'s month to `end`'s month.

    Columns: month_start (date), year, month_num (bigint) and month_index, a dense
    0-based position used by window frames.
    """
    first = dt.date(start.year, start.month, 1)
    last = dt.date(end.year, end.month, 1)
    months = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("month_start")
    )
    return months.select(
        "month_start",
        F.year("month_start").cast("bigint").alias("year"),
        F.month("month_start").cast("bigint").alias("month_num"),
        month_index(F.col("month_start")).alias("month_index"),
    )


def month_index(d: Column) -> Column:
    """Months since year 0: consecutive months differ by one, across year ends."""
    return (F.year(d) * 12 + F.month(d) - 1).cast("bigint")


def build_calendar(spark: SparkSession, start: dt.date, end: dt.date, fiscal_start: int = 4) -> DataFrame:
    """The calendar dimension: one row per day with its twelve attributes.

    Weeks are ISO weeks (Monday = 1); the fiscal year starts in `fiscal_start` and is
    named for the calendar year in which it starts.
    """
    d = F.col("full_date")
    iso_weekday = (F.weekday(d) + 1).cast("bigint")
    return day_spine(spark, start, end).select(
        date_key_of(d).alias("date_key"),
        d,
        F.date_format(d, "EEEE").alias("day_of_week"),
        iso_weekday.alias("day_num_in_week"),
        F.dayofmonth(d).cast("bigint").alias("day_num_in_month"),
        F.weekofyear(d).cast("bigint").alias("week_of_year"),
        F.month(d).cast("bigint").alias("month_num"),
        month_name(d).alias("month_name"),
        quarter_label(d).alias("quarter"),
        F.year(d).cast("bigint").alias("year"),
        fiscal_year_label(d, fiscal_start).alias("fiscal_year"),
        (iso_weekday >= 6).alias("is_weekend"),
    )


def facts_in_span(fact: DataFrame, start: dt.date, end: dt.date, date_col: str = "order_day") -> DataFrame:
    """Fact rows whose date_key names a real day from `start` to `end`, with that day.

    The key-range filter reaches the Parquet scan (and month partitions when the fact
    is stored partitioned); the exact day check runs as a cheap residual.
    """
    lo = start.year * 10000 + start.month * 100 + start.day
    hi = end.year * 10000 + end.month * 100 + end.day
    day = date_from_key(F.col("date_key"))
    return (
        fact.where(F.col("date_key").between(lo, hi))
        .withColumn(date_col, day)
        .where(F.col(date_col).isNotNull())
    )


def calendar_for(fact: DataFrame, fiscal_start: int = 4) -> DataFrame:
    """The calendar dimension covering whole years from the first to the last real day
    of the fact's date keys (two values reach the driver: the range ends)."""
    days = fact.select(date_from_key(F.col("date_key")).alias("d")).agg(F.min("d"), F.max("d")).first()
    if days[0] is None:
        return build_calendar(fact.sparkSession, ORDER_SPAN[0], ORDER_SPAN[0], fiscal_start).limit(0)
    start = dt.date(days[0].year, 1, 1)
    end = dt.date(days[1].year, 12, 31)
    return build_calendar(fact.sparkSession, start, end, fiscal_start)
