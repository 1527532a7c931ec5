"""Numeric parsing and rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from labweave.functions.text import strip_ws
from labweave.operators.util import col_of

# A plain decimal number: optional sign, digits with an optional fraction or a
# fraction alone, optional exponent. Words such as 'nan', 'inf' or '1d' fail.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The same, with surrounding whitespace allowed (the cast itself trims it).
PADDED_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parse_number(c) -> Column:
    """The text as a double when, stripped, it is a plain decimal number, else NULL.

    One regular-expression test guards one cast, so the expression stays
    small wherever it is repeated. A number too large for a double is NULL.
    """
    c = col_of(c)
    value = c.try_cast("double")
    return F.when(c.rlike(PADDED_NUMBER) & (F.abs(value) < float("inf")), value)


def parse_decimal(c, precision: int = 38, scale: int = 9) -> Column:
    """The stripped text as a decimal when it is a plain decimal number, else NULL."""
    text = strip_ws(col_of(c))
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast(f"decimal({precision},{scale})"))


def round_half_even(c, digits: int = 2) -> Column:
    """Round a double half-to-even at ``digits`` decimals of the scaled value.

    ``rint(x * 10^d) / 10^d`` rounds the binary value as scaled, so 0.125 gives
    0.12, where ``round`` would give 0.13.
    """
    scale = float(10**digits)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def pct(numerator, denominator) -> Column:
    """100 * numerator / denominator rounded half-to-even to 2 decimals; NULL for 0 rows."""
    return round_half_even(F.try_divide(col_of(numerator).cast("double") * 100.0, col_of(denominator).cast("double")))


def money_sum(c) -> Column:
    """Exact sum of a money column, rounded half-to-even to cents as decimal(18,2).

    Each value is taken at its shortest decimal text before summing, so the
    result does not depend on the order rows are added in. NULLs are skipped;
    a group of only NULLs gives NULL (callers coalesce where 0 is wanted).
    """
    exact = F.sum(col_of(c).try_cast("decimal(38,10)"))
    return F.bround(exact, 2).cast("decimal(18,2)")


def parse_id(c) -> Column:
    """Text or number as a nullable integer id: '12', ' 12 ' and 12.0 give 12;
    fractions, words and blanks give NULL (never truncated)."""
    as_dec = col_of(c).cast("string").try_cast("decimal(38,6)")
    return F.when(as_dec == F.floor(as_dec), as_dec.try_cast("long"))


def number_identity(c) -> Column:
    """A text that is equal exactly for equal numbers: '12', ' 12.0 ' and '1.2e1' give '12.'; NULL unless a plain decimal number."""
    text = strip_ws(col_of(c))
    plain = F.when(text.rlike("[eE]"), text.try_cast("decimal(38,9)").cast("string")).otherwise(text)
    whole = F.ltrim(F.regexp_extract(plain, r"^[+-]?([0-9]*)", 1), F.lit("0"))
    part = F.rtrim(F.regexp_extract(plain, r"\.([0-9]*)$", 1), F.lit("0"))
    sign = F.when(plain.startswith("-") & (F.concat(whole, part) != ""), "-").otherwise("")
    return F.when(text.rlike(PLAIN_NUMBER), F.concat(sign, whole, F.lit("."), part))


def whole_number(c) -> Column:
    """The text as a long if it is a whole number ('12' and '12.0' alike), else NULL."""
    identity = number_identity(c)
    digits = F.regexp_extract(identity, r"^(-?[0-9]*)\.$", 1)
    return F.when(identity == ".", F.lit(0).cast("long")).when(digits != "", digits.try_cast("long"))
