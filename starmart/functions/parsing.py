"""Safe typing of untrusted export text.

The ERP export is all strings and dirty. Each helper trims surrounding white space and
returns NULL instead of failing when a value does not have the expected shape. A regular
expression guards every cast: Spark's own casts accept forms the staging rules reject,
such as full-width digits or a fractional quantity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of every raw field: space, tab, CR and LF.
WHITESPACE = " \t\r\n"

# Accepted shapes: optional minus and ASCII digits; ISO day with hyphens;
# optional minus, ASCII digits and at most two decimals.
INTEGER_PATTERN = r"^-?[0-9]+$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strips spaces, tabs, carriage returns and line feeds from both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def safe_bigint(c: Column | str) -> Column:
    """A trimmed integer text as bigint; NULL for any other shape or outside 64 bits."""
    t = trim_ws(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def safe_money(c: Column | str) -> Column:
    """A trimmed amount with at most two decimals as decimal(18,2); else NULL."""
    t = trim_ws(c)
    return F.when(t.rlike(MONEY_PATTERN), t.try_cast("decimal(18,2)"))


def safe_iso_date(c: Column | str) -> Column:
    """A trimmed yyyy-MM-dd text naming a real day as a date; else NULL."""
    t = trim_ws(c)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
