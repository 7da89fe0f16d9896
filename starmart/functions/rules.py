"""Arithmetic rules of the measure library.

Money stays decimal end to end; ratios are doubles computed from exact sums. A blank
(NULL) measure acts as zero in a difference unless both sides are blank, and a division
returns a fallback when its denominator is zero or blank.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """A summed amount in the reporting type decimal(38,2)."""
    return _col(c).cast(TOTAL_TYPE)


def round_money(c: Column | str, places: int = 2) -> Column:
    """Rounds half away from zero (Spark's `round` on decimals), as decimal(38,2)."""
    return F.round(_col(c), places).cast(TOTAL_TYPE)


def blank_minus(a: Column | str, b: Column | str) -> Column:
    """a − b where a blank side counts as zero, unless both sides are blank."""
    a, b = _col(a), _col(b)
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) - F.coalesce(b, F.lit(0))
    )


def divide_or(a: Column | str, b: Column | str, fallback: float | None = 0.0) -> Column:
    """a ÷ b as a double; `fallback` when b is zero or blank. A blank a stays blank."""
    a, b = _col(a), _col(b)
    fb = F.lit(fallback).cast("double")
    return F.when(b.isNull() | (b == 0), fb).otherwise(a.cast("double") / b.cast("double"))


def growth_at_least(current: Column, prior: Column, threshold: str) -> Column:
    """Exact test of (current − prior) ÷ prior ≥ threshold on decimals.

    A NULL current counts as zero. Cross-multiplying avoids rounding the quotient, so a
    growth of exactly the threshold passes. Callers handle a zero or NULL prior.
    """
    t = F.lit(Decimal(threshold))
    diff = F.coalesce(current, F.lit(0)) - prior
    bound = prior * t
    return F.when(prior > 0, diff >= bound).otherwise(diff <= bound)


def kpi_status(current: Column, prior: Column) -> Column:
    """'On Track' at growth ≥ 10 %, 'Watch' at ≥ 0, else 'At Risk'.

    Growth is 0 when the prior value is zero or blank, so such periods show 'Watch'.
    """
    no_prior = prior.isNull() | (prior == 0)
    return (
        F.when(no_prior, F.lit("Watch"))
        .when(growth_at_least(current, prior, "0.10"), F.lit("On Track"))
        .when(growth_at_least(current, prior, "0"), F.lit("Watch"))
        .otherwise(F.lit("At Risk"))
    )


def yoy_growth(current: Column, prior: Column) -> Column:
    """(current − prior) ÷ prior as a double; 0 when prior is zero or blank."""
    no_prior = prior.isNull() | (prior == 0)
    diff = F.coalesce(current, F.lit(0)) - prior
    return F.when(no_prior, F.lit(0.0)).otherwise(diff.cast("double") / prior.cast("double"))


def exact_round_ratio(a: Column | str, b: Column | str, places: int, scale: int = 2) -> Column:
    """a ÷ b rounded half away from zero to `places`, computed exactly.

    Both sides are scaled to integers (`scale` decimals at most), and the rounded
    quotient is found with integer arithmetic on decimals (remainder and exact
    division), so no intermediate quotient is rounded first. NULL when b is 0 or NULL.
    """
    a, b = _col(a), _col(b)
    unit = F.lit(Decimal(10) ** scale)
    big_a = F.abs(a * unit).cast("decimal(38,0)")
    big_b = F.abs(b * unit).cast("decimal(38,0)")
    numerator = (big_a * F.lit(2 * 10**places) + big_b).cast("decimal(38,0)")
    denominator = (big_b * F.lit(2)).cast("decimal(38,0)")
    whole = ((numerator - numerator % denominator) / denominator).cast("decimal(38,0)")
    negative = (a < 0) != (b < 0)
    signed = F.when(negative & (whole != 0), -whole).otherwise(whole)
    value = (signed / F.lit(Decimal(10) ** places)).cast(f"decimal(38,{places})")
    return F.when(b.isNotNull() & (b != 0) & a.isNotNull(), value)
