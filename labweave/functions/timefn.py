"""Time expressions on zone-less timestamps.

Durations are exact microsecond differences, which need no time zone, then
scaled to the unit once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from labweave.functions.text import strip_ws
from labweave.operators.util import col_of

_MICROS_PER_MINUTE = 60_000_000.0
_MICROS_PER_HOUR = 3_600_000_000.0
_MICROS_PER_DAY = 86_400_000_000.0

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Date, or date and time with 'T' or a space, optional fraction, optional trailing Z.
_ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?Z?$"


def _micros(start, end) -> Column:
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))


def minutes_between(start, end) -> Column:
    """Signed minutes from start to end; NULL if either is NULL."""
    return _micros(start, end) / F.lit(_MICROS_PER_MINUTE)


def hours_between(start, end) -> Column:
    """Signed hours from start to end; NULL if either is NULL."""
    return _micros(start, end) / F.lit(_MICROS_PER_HOUR)


def days_between(start, end) -> Column:
    """Signed fractional days from start to end; NULL if either is NULL."""
    return _micros(start, end) / F.lit(_MICROS_PER_DAY)


def month_text(c) -> Column:
    """The timestamp's calendar month as 'yyyy-MM'; NULL stays NULL."""
    return F.date_format(col_of(c), "yyyy-MM")


def parse_iso_date(c) -> Column:
    """Text 'YYYY-MM-DD' (surrounding whitespace allowed) as a date; anything else NULL."""
    text = strip_ws(col_of(c))
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_iso_timestamp(c) -> Column:
    """Zone-less ISO date or date-time text as timestamp_ntz; anything else NULL.

    Accepts 'T' or a space between date and time, an optional fraction and a
    trailing 'Z', which is ignored.
    """
    text = strip_ws(col_of(c))
    bare = F.regexp_replace(F.regexp_replace(text, "Z$", ""), "T", " ")
    return F.when(text.rlike(_ISO_TIMESTAMP), bare.try_cast("timestamp_ntz"))


def age_years(dob, as_of: dt.date | str) -> Column:
    """Whole years from date of birth to ``as_of``: days / 365.25, truncated toward zero."""
    day = as_of if isinstance(as_of, str) else as_of.isoformat()
    days = F.datediff(F.lit(day).cast("date"), col_of(dob))
    return (days / F.lit(365.25)).cast("int")
