"""Column-level building blocks: safe parsing, calendar arithmetic and measure rules."""

from starmart.functions.parsing import (
    WHITESPACE,
    safe_bigint,
    safe_iso_date,
    safe_money,
    trim_ws,
)
from starmart.functions.dates import (
    date_from_key,
    date_key_of,
    fiscal_year_label,
    month_name,
    quarter_label,
)
from starmart.functions.rules import (
    blank_minus,
    divide_or,
    growth_at_least,
    kpi_status,
    money,
    round_money,
)

__all__ = [
    "WHITESPACE",
    "safe_bigint",
    "safe_iso_date",
    "safe_money",
    "trim_ws",
    "date_from_key",
    "date_key_of",
    "fiscal_year_label",
    "month_name",
    "quarter_label",
    "blank_minus",
    "divide_or",
    "growth_at_least",
    "kpi_status",
    "money",
    "round_money",
]
