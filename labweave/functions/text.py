"""Text cleaning expressions.

Spark's ``trim`` removes spaces only, while lab feeds pad with tabs and
newlines too, so whitespace is stripped with ``btrim`` over all of them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from labweave.operators.util import col_of

# Whitespace stripped from both ends: space, tab, newline, return, form feed, vertical tab.
EDGE_WHITESPACE = " \t\n\r\f\x0b"
_LETTER = r"\p{L}"

# Key texts that feeds use for "no value"; compared case-sensitively.
MISSING_KEY_TEXTS = ("", "nan", "None", "null")


def strip_ws(c) -> Column:
    """Remove leading and trailing whitespace (spaces, tabs, newlines); NULL stays NULL."""
    return F.btrim(col_of(c), F.lit(EDGE_WHITESPACE))


def norm_lower(c) -> Column:
    """Stripped and lower-cased text; NULL stays NULL."""
    return F.lower(strip_ws(c))


def norm_upper(c) -> Column:
    """Stripped and upper-cased text; NULL stays NULL."""
    return F.upper(strip_ws(c))


def null_sentinels(c, values=MISSING_KEY_TEXTS) -> Column:
    """NULL where the text equals one of ``values`` exactly."""
    c = col_of(c)
    return F.when(~c.isin(*values), c)


def title_case(c) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    Every other character, '_' and whitespace included, is kept and ends a run,
    so 'in_progress' gives 'In_Progress' and ' UNPAID' gives ' Unpaid'.
    """
    chars = F.split(col_of(c), "", -1)

    def fix(ch, i):
        starts_run = (i == 0) | ~F.element_at(chars, i).rlike(_LETTER)
        return F.when(starts_run, F.upper(ch)).otherwise(F.lower(ch))

    return F.when(col_of(c) == "", F.lit("")).otherwise(F.array_join(F.transform(chars, fix), ""))


def full_name(first, last) -> Column:
    """First and last name, each stripped, joined by one space; '' when both are blank."""
    joined = F.concat_ws(" ", strip_ws(F.coalesce(col_of(first), F.lit(""))), strip_ws(F.coalesce(col_of(last), F.lit(""))))
    return strip_ws(joined)


def display_name(first, last, username) -> Column:
    """The full name, or the username when the full name is blank."""
    name = full_name(first, last)
    return F.when(name == "", col_of(username)).otherwise(name)
