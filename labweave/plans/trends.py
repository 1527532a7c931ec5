"""Trend reports: test volume per month and publication turnaround per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labweave.functions import minutes_between, month_text, norm_lower, pct, round_half_even
from labweave.operators.aggregate import count_if
from labweave.operators.joins import left_lookup
from labweave.plans.clean import is_published
from labweave.sources import read_table

# Relative error bound of the approximate median (percentile sketch accuracy).
MEDIAN_ACCURACY = 10_000


def monthly_test_volume(results: DataFrame, test_types: DataFrame) -> DataFrame:
    """Per month of performance and catalogue test name: result rows, critical
    rows (stored flag) and the published rate. Unknown tests share a NULL name."""
    names = test_types.where(F.col("test_type_id").isNotNull()).select(
        F.col("test_type_id").alias("_tt"), F.col("name").alias("test_name"))
    r = results.select(
        month_text("performed_at").alias("month"), "test_type_id",
        (norm_lower("flag") == "critical").alias("_critical"), is_published().alias("_published"))
    r = left_lookup(r, names, "test_type_id", "_tt", broadcast_max_rows=100_000)
    return r.groupBy("month", "test_name").agg(
        F.count(F.lit(1)).alias("results"),
        count_if(F.col("_critical")).alias("critical_results"),
        pct(count_if(F.col("_published")), F.count(F.lit(1))).alias("published_rate_pct"),
    )


def daily_turnaround(results: DataFrame) -> DataFrame:
    """Per publication day: published result rows with order and publication
    times, their mean and approximate median minutes from order to publication,
    and the share published within a day.

    The median comes from a bounded-memory percentile sketch, so a day holding
    a large share of all rows never needs its values in one place.
    """
    minutes = minutes_between("ordered_at", "published_at")
    pub = results.where(is_published() & F.col("ordered_at").isNotNull() & F.col("published_at").isNotNull())
    return pub.select(F.to_date("published_at").alias("publish_day"), minutes.alias("m")).groupBy("publish_day").agg(
        F.count(F.lit(1)).alias("published_results"),
        round_half_even(F.avg("m")).alias("mean_minutes"),
        F.percentile_approx("m", 0.5, MEDIAN_ACCURACY).alias("median_minutes"),
        pct(count_if(F.col("m") <= 1440), F.count(F.lit(1))).alias("within_day_pct"),
    )


def run_monthly_test_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_test_volume(read_table(spark, base_dir, "lab_results"), read_table(spark, base_dir, "test_types"))


def run_daily_turnaround(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_turnaround(read_table(spark, base_dir, "lab_results"))


MONTHLY_TEST_VOLUME_SQL = r"""
SELECT strftime(r.performed_at, '%Y-%m') AS month, t.name AS test_name, count(*) AS results,
       count(*) FILTER (WHERE lower(regexp_replace(r.flag, '^\s+|\s+$', '', 'g')) = 'critical') AS critical_results,
       round_even(100.0 * count(*) FILTER (WHERE coalesce(lower(r.publish_status) = 'published', false)
                                            OR r.published_at IS NOT NULL) / count(*) * 100, 0) / 100
         AS published_rate_pct
FROM lab_results r LEFT JOIN test_types t ON r.test_type_id = t.test_type_id
GROUP BY 1, 2
"""
