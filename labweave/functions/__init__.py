"""Column expressions used across the lab plans; all are built-in Spark functions."""

from labweave.functions.numbers import (
    money_sum,
    parse_id,
    parse_number,
    pct,
    round_half_even,
)
from labweave.functions.text import (
    display_name,
    full_name,
    norm_lower,
    norm_upper,
    null_sentinels,
    strip_ws,
    title_case,
)
from labweave.functions.timefn import (
    age_years,
    days_between,
    hours_between,
    minutes_between,
    month_text,
    parse_iso_date,
    parse_iso_timestamp,
)

__all__ = [
    "age_years",
    "days_between",
    "display_name",
    "full_name",
    "hours_between",
    "minutes_between",
    "money_sum",
    "month_text",
    "norm_lower",
    "norm_upper",
    "null_sentinels",
    "parse_iso_date",
    "parse_id",
    "parse_iso_timestamp",
    "parse_number",
    "pct",
    "round_half_even",
    "strip_ws",
    "title_case",
]
