"""Unreviewed results dealt out to the doctors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labweave.operators.keyed import assign_ids
from labweave.operators.sequence import with_neighbours
from labweave.plans.boards import critical_rows
from labweave.plans.clean import staff_accounts
from labweave.plans.errors import ValidationError
from labweave.session import new_run_dir
from labweave.sources import read_table
from labweave.sources.published import publish


def unreviewed(results: DataFrame) -> DataFrame:
    """One row per result that no doctor has reviewed in any of its rows."""
    rows = critical_rows(results.where("result_id IS NOT NULL")).groupBy("result_id").agg(
        F.min("order_id").alias("order_id"),
        F.bool_or("is_critical").alias("is_critical"),
        F.min("performed_at").alias("performed_at"),
        F.count("doctor_reviewed_by").alias("reviews"),
    )
    return rows.where("reviews = 0").drop("reviews")


def deal_worklists(results: DataFrame, users: DataFrame) -> DataFrame:
    """Give each unreviewed result to a doctor, and number each doctor's results, critical ones first, then the oldest.

    Orders go round the doctors in turn, those with a critical result before the others, so both kinds are shared evenly and
    an order stays with one doctor. A result without an order is dealt like an order of its own.
    """
    doctors = staff_accounts(users).where("role_group = 'doctor' AND user_id IS NOT NULL").select("user_id").distinct()
    count = doctors.count()
    if not count:
        raise ValidationError("no account has the role doctor")
    rows = unreviewed(results).withColumn("alone", F.when(F.col("order_id").isNull(), F.col("result_id")))
    orders = rows.groupBy("order_id", "alone").agg((~F.bool_or("is_critical")).alias("later"))
    turns = assign_ids(orders, ["later", "order_id", "alone"], start=0, id_name="turn").withColumn("turn", F.col("turn") % count)
    seats = assign_ids(doctors, "user_id", start=0, id_name="turn").withColumnRenamed("user_id", "doctor_id")
    order_key = F.coalesce(F.concat(F.lit("order "), "order_id"), F.concat(F.lit("result "), "alone"))
    dealt = turns.join(seats, "turn").select(order_key.alias("dealt"), "doctor_id")
    given = rows.withColumn("dealt", order_key).join(dealt, "dealt").withColumn("later", ~F.col("is_critical"))
    placed = with_neighbours(given.drop("dealt", "alone"), ["doctor_id"], ["later", "performed_at", "result_id"])
    return placed.select("result_id", "order_id", "doctor_id", "is_critical", "performed_at", F.col("place").alias("position"))


def review_worklist_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the doctors' worklists as a table and return it. Fails when there is no doctor."""
    lists = deal_worklists(read_table(spark, base_dir, "lab_results"), read_table(spark, base_dir, "lab_users"))
    return publish(lists, f"{out_dir or new_run_dir(spark, 'worklists')}/worklists")
