"""Delta checks: results compared with the patient's previous one, and value ranges per test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labweave.functions.numbers import parse_number
from labweave.operators.keyed import pick_per_key
from labweave.operators.sequence import with_neighbours
from labweave.plans.clean import NUMERIC_VALUE_SQL
from labweave.sources import read_table

#: Ranks of a quantile sketch with k = 800 are off by less than half a percentage point.
SKETCH_SIZE = 800


def measured_results(results: DataFrame) -> DataFrame:
    """One row per result that has a patient, a test and a numeric value: its latest
    published copy (ties: the greater value, patient, test and time)."""
    columns = ["patient_user_id", "test_type_id", "performed_at", "numeric_value"]
    rows = results.select("result_id", "patient_user_id", "test_type_id", "performed_at", parse_number("value").alias("numeric_value"), "published_at")
    complete = rows.dropna(subset=["result_id", "patient_user_id", "test_type_id", "numeric_value"])
    newest = [F.col(c) for c in ("published_at", "numeric_value", "patient_user_id", "test_type_id", "performed_at")]
    return pick_per_key(complete, ["result_id"], newest, last=True).select("result_id", *columns)


def result_deltas(results: DataFrame) -> DataFrame:
    """Each measured result with the previous one of the same patient and test, and the change in percent.

    A patient's first result of a test has no previous value; a change from 0 has no percentage.
    """
    rows = with_neighbours(measured_results(results), ["patient_user_id", "test_type_id"], ["performed_at", "result_id"])
    before = F.col("previous.numeric_value")
    return rows.select(
        "result_id", "patient_user_id", "test_type_id", "performed_at", "numeric_value",
        before.alias("previous_value"),
        F.col("previous.performed_at").alias("previous_at"),
        F.try_divide(100 * (F.col("numeric_value") - before), F.abs(before)).alias("change_pct"),
    )


def observed_ranges(results: DataFrame, test_types: DataFrame) -> DataFrame:
    """Per test the central 95 percent of its measured values, beside the catalogue's normal range.

    Quantiles come from sketches that are merged across tasks, so no test's values meet in one of them; counts and the
    share outside the normal range are exact.
    """
    bounds = test_types.select("test_type_id", "normal_min", "normal_max")
    rows = measured_results(results).join(bounds, "test_type_id", "left")
    value = F.col("numeric_value")
    outside = F.coalesce(value < F.col("normal_min"), F.lit(False)) | F.coalesce(value > F.col("normal_max"), F.lit(False))
    grouped = rows.groupBy("test_type_id").agg(
        F.count(F.lit(1)).alias("value_count"),
        F.kll_sketch_agg_double("numeric_value", F.lit(SKETCH_SIZE)).alias("sketch"),
        F.max("normal_min").alias("normal_min"),
        F.max("normal_max").alias("normal_max"),
        F.count_if(outside).alias("outside"),
    )
    return grouped.select(
        "test_type_id", "value_count",
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.025)).alias("low"),
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.975)).alias("high"),
        "normal_min", "normal_max",
        (100 * F.col("outside") / F.col("value_count")).alias("outside_pct"),
    )


def run_result_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    return result_deltas(read_table(spark, base_dir, "lab_results"))


def run_observed_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    return observed_ranges(read_table(spark, base_dir, "lab_results"), read_table(spark, base_dir, "test_types"))


RESULT_DELTAS_SQL = f"""
WITH measured AS (
  SELECT * FROM (SELECT *, {NUMERIC_VALUE_SQL} AS numeric_value FROM lab_results)
  WHERE result_id IS NOT NULL AND patient_user_id IS NOT NULL AND test_type_id IS NOT NULL AND numeric_value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY published_at DESC NULLS LAST, numeric_value DESC,
                             patient_user_id DESC, test_type_id DESC, performed_at DESC) = 1),
deltas AS (
  SELECT *, lag(numeric_value) OVER w AS previous_value, lag(performed_at) OVER w AS previous_at
  FROM measured WINDOW w AS (PARTITION BY patient_user_id, test_type_id ORDER BY performed_at, result_id))
SELECT result_id, patient_user_id, test_type_id, performed_at, numeric_value, previous_value, previous_at,
       CASE WHEN previous_value <> 0 THEN 100 * (numeric_value - previous_value) / abs(previous_value) END AS change_pct
FROM deltas
"""
