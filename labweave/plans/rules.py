"""Result rules: recompute flags and standardise values per analyte."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labweave.functions import norm_lower, parse_number
from labweave.operators.rules import computed_flag, rule_number, standard_value
from labweave.sources import read_table


def _with_rule(results: DataFrame, *keep: str) -> DataFrame:
    """The rule number and parsed value as columns of their own, so the rule
    CASE chains refer to them instead of repeating their expressions."""
    staged = results.select(*keep, F.lower("test_name").alias("_name"), parse_number("value").alias("_v"))
    return staged.withColumn("rule_no", rule_number(F.col("_name")))


def reflag_results(results: DataFrame) -> DataFrame:
    """Each result's flag recomputed from its stored value, beside the stored flag."""
    staged = _with_rule(results, "result_id", "test_name", "value", "flag")
    return staged.select(
        "result_id", "test_name", "value", "rule_no",
        computed_flag(F.col("rule_no"), F.col("_v"), F.col("value")).alias("computed_flag"),
        norm_lower("flag").alias("stored_flag"),
    )


def standardize_values(results: DataFrame) -> DataFrame:
    """Each numeric result clamped and printed at its analyte's precision, in a
    new column; the stored value is kept."""
    staged = _with_rule(results, "result_id", "test_name", "value")
    return staged.select(
        "result_id", "value", "rule_no",
        standard_value(F.col("rule_no"), F.col("_v"), F.col("value")).alias("standard_value"),
    )


def run_reflag_results(spark, base_dir):
    return reflag_results(read_table(spark, base_dir, "lab_results"))


def run_standardize_values(spark, base_dir):
    return standardize_values(read_table(spark, base_dir, "lab_results"))


# Reference SQL (DuckDB): the rule table written out as CASE expressions.
_RULED = r"""
WITH r AS (
  SELECT result_id, test_name, value, flag, lower(test_name) AS n,
         CASE WHEN regexp_full_match(value, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v
  FROM lab_results),
k AS (
  SELECT *, CASE
      WHEN contains(n, 'glucose') THEN 1
      WHEN contains(n, 'hba1c') OR contains(n, 'a1c') THEN 2
      WHEN contains(n, 'ldl') THEN 3
      WHEN contains(n, 'hdl') THEN 4
      WHEN contains(n, 'trig') THEN 5
      WHEN contains(n, 'cholesterol') AND contains(n, 'total') THEN 6
      WHEN contains(n, 'creatinine') THEN 7
      WHEN contains(n, 'bun') THEN 8
      WHEN contains(n, 'wbc') THEN 9
      WHEN contains(n, 'hemoglobin') OR contains(n, 'hgb') THEN 10
      WHEN contains(n, 'protein') AND contains(n, 'urine') THEN 11
      WHEN contains(n, 'covid') OR contains(n, 'flu') OR contains(n, 'rapid') THEN 12
      ELSE 13 END AS rule_no
  FROM r)
"""

REFLAG_RESULTS_SQL = _RULED + r"""
SELECT result_id, test_name, value, rule_no,
  CASE
    WHEN rule_no = 13 THEN 'normal'
    WHEN rule_no = 12 THEN CASE WHEN value IS NULL THEN NULL WHEN value = 'Negative' THEN 'normal' ELSE 'abnormal' END
    WHEN v IS NULL THEN NULL
    WHEN rule_no = 1 THEN CASE WHEN v >= 70 AND v <= 99 THEN 'normal' WHEN v > 180 THEN 'critical' ELSE 'abnormal' END
    WHEN rule_no = 2 THEN CASE WHEN v < 5.7 THEN 'normal' WHEN v >= 10 THEN 'critical' ELSE 'abnormal' END
    WHEN rule_no = 3 THEN CASE WHEN v < 100 THEN 'normal' WHEN v >= 190 THEN 'critical' ELSE 'abnormal' END
    WHEN rule_no = 4 THEN CASE WHEN v >= 40 THEN 'normal' WHEN v < 25 THEN 'critical' ELSE 'abnormal' END
    WHEN rule_no = 5 THEN CASE WHEN v < 150 THEN 'normal' WHEN v >= 500 THEN 'critical' ELSE 'abnormal' END
    WHEN rule_no = 6 THEN CASE WHEN v < 200 THEN 'normal' WHEN v >= 300 THEN 'critical' ELSE 'abnormal' END
    WHEN rule_no = 7 THEN CASE WHEN v >= 0.6 AND v <= 1.3 THEN 'normal' WHEN v >= 3 THEN 'critical' ELSE 'abnormal' END
    WHEN rule_no = 8 THEN CASE WHEN v >= 7 AND v <= 20 THEN 'normal' WHEN v >= 60 THEN 'critical' ELSE 'abnormal' END
    WHEN rule_no = 9 THEN CASE WHEN v >= 4 AND v <= 11 THEN 'normal' WHEN v >= 25 THEN 'critical' ELSE 'abnormal' END
    WHEN rule_no = 10 THEN CASE WHEN v >= 12 AND v <= 17.5 THEN 'normal' WHEN v >= 20 THEN 'critical' ELSE 'abnormal' END
    WHEN rule_no = 11 THEN CASE WHEN v < 15 THEN 'normal' WHEN v >= 200 THEN 'critical' ELSE 'abnormal' END
  END AS computed_flag,
  lower(regexp_replace(flag, '^\s+|\s+$', '', 'g')) AS stored_flag
FROM k
"""

STANDARDIZE_VALUES_SQL = _RULED + r"""
SELECT result_id, value, rule_no,
  CASE
    WHEN rule_no = 12 THEN value
    WHEN v IS NULL THEN NULL
    WHEN rule_no = 1 THEN CAST(CAST(round_even(least(greatest(v, 50), 240), 0) AS DECIMAL(38,0)) AS VARCHAR)
    WHEN rule_no = 2 THEN CAST(CAST(round_even(least(greatest(v, 4), 14) * 10, 0) / 10 AS DECIMAL(38,1)) AS VARCHAR)
    WHEN rule_no = 3 THEN CAST(CAST(round_even(least(greatest(v, 30), 300), 0) AS DECIMAL(38,0)) AS VARCHAR)
    WHEN rule_no = 4 THEN CAST(CAST(round_even(least(greatest(v, 15), 120), 0) AS DECIMAL(38,0)) AS VARCHAR)
    WHEN rule_no = 5 THEN CAST(CAST(round_even(least(greatest(v, 30), 800), 0) AS DECIMAL(38,0)) AS VARCHAR)
    WHEN rule_no = 6 THEN CAST(CAST(round_even(least(greatest(v, 80), 400), 0) AS DECIMAL(38,0)) AS VARCHAR)
    WHEN rule_no = 7 THEN CAST(CAST(round_even(least(greatest(v, 0.3), 6) * 100, 0) / 100 AS DECIMAL(38,2)) AS VARCHAR)
    WHEN rule_no = 8 THEN CAST(CAST(round_even(least(greatest(v, 3), 120), 0) AS DECIMAL(38,0)) AS VARCHAR)
    WHEN rule_no = 9 THEN CAST(CAST(round_even(least(greatest(v, 0.5), 40) * 10, 0) / 10 AS DECIMAL(38,1)) AS VARCHAR)
    WHEN rule_no = 10 THEN CAST(CAST(round_even(least(greatest(v, 4), 22) * 10, 0) / 10 AS DECIMAL(38,1)) AS VARCHAR)
    WHEN rule_no = 11 THEN CAST(CAST(round_even(least(greatest(v, 0), 400), 0) AS DECIMAL(38,0)) AS VARCHAR)
    ELSE CAST(CAST(round_even(least(greatest(v, 0), 999) * 10, 0) / 10 AS DECIMAL(38,1)) AS VARCHAR)
  END AS standard_value
FROM k
"""
