"""Calendar arithmetic on integer date keys.

Facts carry `date_key` as a yyyymmdd integer. Decoding it with integer arithmetic keeps
the work inside whole-stage code generation and needs no join to a calendar table; keys
that do not name a real day decode to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_from_key(key: Column | str) -> Column:
    """The day a yyyymmdd key names, or NULL when it names no real day."""
    k = _col(key)
    in_range = k.between(10000101, 99991231)
    year = F.floor(k / 10000).cast("int")
    month = (F.floor(k / 100) % 100).cast("int")
    day = (k % 100).cast("int")
    # make_date only ever sees a valid month, so it cannot raise for bad keys.
    safe_year = F.when(in_range, year).otherwise(F.lit(2000))
    safe_month = F.least(F.greatest(month, F.lit(1)), F.lit(12))
    first = F.make_date(safe_year, safe_month, F.lit(1))
    valid = (
        in_range
        & month.between(1, 12)
        & (day >= 1)
        & (day <= F.dayofmonth(F.last_day(first)))
    )
    return F.when(valid, F.date_add(first, day - 1))


def date_key_of(d: Column | str) -> Column:
    """The yyyymmdd bigint key of a date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def month_name(d: Column | str) -> Column:
    """Full English month name, e.g. 'January'."""
    return F.date_format(_col(d), "MMMM")


def quarter_label(d: Column | str) -> Column:
    """Calendar quarter as 'Q1' to 'Q4'."""
    return F.concat(F.lit("Q"), F.quarter(_col(d)).cast("string"))


def fiscal_year_label(d: Column | str, start_month: int = 4) -> Column:
    """'FY' plus the calendar year in which the fiscal year containing `d` starts."""
    shifted = F.add_months(_col(d), -(start_month - 1))
    return F.concat(F.lit("FY"), F.year(shifted).cast("string"))
