"""Per-analyte flag and standardisation rules, compiled to one CASE expression.

The rules are demo thresholds, not clinical guidance. A result takes the
first rule whose words all occur in its lower-cased test name (any of the
alternatives for rules with several); a NULL name takes the last rule.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from labweave.operators.util import col_of


@dataclass(frozen=True)
class AnalyteRule:
    no: int
    any_of: tuple[str, ...]          # name contains one of these ...
    all_of: tuple[str, ...] = ()     # ... and all of these
    normal: tuple = ()               # ("between", lo, hi) | ("lt", x) | ("ge", x) | ("text", "Negative") | ("always",)
    critical: tuple = ()             # ("gt", x) | ("ge", x) | ("lt", x) | () for never
    clamp: tuple[float, float] | None = None
    decimals: int | None = None


# The analyte rules in matching order: name words, normal range, critical
# test, plausible range and printed decimals.
ANALYTE_RULES: tuple[AnalyteRule, ...] = (
    AnalyteRule(1, ("glucose",), (), ("between", 70, 99), ("gt", 180), (50, 240), 0),
    AnalyteRule(2, ("hba1c", "a1c"), (), ("lt", 5.7), ("ge", 10), (4, 14), 1),
    AnalyteRule(3, ("ldl",), (), ("lt", 100), ("ge", 190), (30, 300), 0),
    AnalyteRule(4, ("hdl",), (), ("ge", 40), ("lt", 25), (15, 120), 0),
    AnalyteRule(5, ("trig",), (), ("lt", 150), ("ge", 500), (30, 800), 0),
    AnalyteRule(6, ("cholesterol",), ("total",), ("lt", 200), ("ge", 300), (80, 400), 0),
    AnalyteRule(7, ("creatinine",), (), ("between", 0.6, 1.3), ("ge", 3), (0.3, 6), 2),
    AnalyteRule(8, ("bun",), (), ("between", 7, 20), ("ge", 60), (3, 120), 0),
    AnalyteRule(9, ("wbc",), (), ("between", 4, 11), ("ge", 25), (0.5, 40), 1),
    AnalyteRule(10, ("hemoglobin", "hgb"), (), ("between", 12, 17.5), ("ge", 20), (4, 22), 1),
    AnalyteRule(11, ("protein",), ("urine",), ("lt", 15), ("ge", 200), (0, 400), 0),
    AnalyteRule(12, ("covid", "flu", "rapid"), (), ("text", "Negative"), (), None, None),
    AnalyteRule(13, (), (), ("always",), (), (0, 999), 1),
)

RULES_BY_NO = {r.no: r for r in ANALYTE_RULES}
TEXT_RULE = 12
DEFAULT_RULE = 13


def _matches(name: Column, rule: AnalyteRule) -> Column:
    any_hit = reduce(lambda a, b: a | b, [name.contains(w) for w in rule.any_of])
    for w in rule.all_of:
        any_hit = any_hit & name.contains(w)
    return any_hit


def rule_number(name_lower) -> Column:
    """Position of the first rule matching the already lower-cased test name (1 to 13)."""
    name = col_of(name_lower)
    out = F.lit(DEFAULT_RULE)
    for rule in reversed(ANALYTE_RULES[:-1]):
        out = F.when(F.coalesce(_matches(name, rule), F.lit(False)), F.lit(rule.no)).otherwise(out)
    return out


def _test(v: Column, spec: tuple) -> Column:
    kind = spec[0]
    if kind == "between":
        return (v >= spec[1]) & (v <= spec[2])
    if kind == "lt":
        return v < spec[1]
    if kind == "le":
        return v <= spec[1]
    if kind == "gt":
        return v > spec[1]
    if kind == "ge":
        return v >= spec[1]
    raise ValueError(spec)


def computed_flag(rule_no: Column, v: Column, text: Column) -> Column:
    """'normal', 'critical' or 'abnormal' under the rule; NULL without a value
    (except for the default rule, which is always 'normal')."""
    out = F.lit("normal")  # the default rule
    for rule in reversed(ANALYTE_RULES[:-1]):
        if rule.normal[0] == "text":
            flag = F.when(text.isNull(), F.lit(None)).when(text == rule.normal[1], "normal").otherwise("abnormal")
        else:
            crit = _test(v, rule.critical) if rule.critical else F.lit(False)
            flag = (F.when(v.isNull(), F.lit(None))
                    .when(_test(v, rule.normal), "normal")
                    .when(crit, "critical")
                    .otherwise("abnormal"))
        out = F.when(rule_no == rule.no, flag).otherwise(out)
    return out


def standard_value(rule_no: Column, v: Column, text: Column) -> Column:
    """The value clamped to the rule's range, rounded half-to-even to its
    decimals and printed with exactly that many (no exponent); the text rule
    keeps the stored text."""
    out = text  # the text rule
    for rule in reversed(ANALYTE_RULES):
        if rule.clamp is None:
            continue
        lo, hi = rule.clamp
        clamped = F.least(F.greatest(v, F.lit(float(lo))), F.lit(float(hi)))
        scale = float(10 ** rule.decimals)
        rounded = F.rint(clamped * scale) / scale
        printed = rounded.cast(f"decimal(38,{rule.decimals})").cast("string")
        out = F.when(rule_no == rule.no, F.when(v.isNotNull(), printed)).otherwise(out)
    return out
