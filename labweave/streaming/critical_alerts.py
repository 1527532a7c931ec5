"""Alerts for critical results, raised and closed while the results feed is read as a stream.

The state of a result is a handful of minima over all its rows: when and for which order it was first critical, and when a
doctor first reviewed it. Minima don't depend on the order or repetition of rows, so late, repeated and replayed rows are
harmless. Each batch adds the alerts that it changed to the alert log; the newest entry of a result is its alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labweave.operators.keyed import pick_per_key
from labweave.plans.boards import CRITICAL_ROWS_SQL, critical_rows
from labweave.session import new_run_dir
from labweave.streaming.curated_stream import table_stream

ALERTS = "result_id long, order_id long, performed_at timestamp_ntz, reviewed_at timestamp_ntz"


def alert_states(results: DataFrame) -> DataFrame:
    """One alert per result with a critical row. Works on a table and on a stream alike."""
    critical = F.col("is_critical")
    states = critical_rows(results).where("result_id IS NOT NULL").groupBy("result_id").agg(
        F.min(F.when(critical, F.col("order_id"))).alias("order_id"),
        F.min(F.when(critical, F.col("performed_at"))).alias("performed_at"),
        F.min("doctor_reviewed_at").alias("reviewed_at"),
        F.max(critical).alias("raised"),
    )
    return states.where("raised").drop("raised")


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alert table as of the last finished batch, one row per result; ``reviewed_at`` is NULL while an alert is open."""
    log = spark.read.schema(f"{ALERTS}, batch long").parquet(f"{folder}/alert_log")
    return pick_per_key(log, ["result_id"], [F.col("batch")], last=True).select("result_id", "order_id", "performed_at", "reviewed_at")


def run_alert_stream(spark: SparkSession, base_dir: str, folder: str, *, once: bool = True, max_files_per_trigger: int | None = None):
    """Read the results feed into the alert log under ``folder``; with ``once`` what has landed, then stop.

    Progress and state are kept in a checkpoint there. A batch that is replayed after a stop writes the same entries again,
    which changes no alert.
    """
    spark.createDataFrame([], f"{ALERTS}, batch long").write.mode("ignore").parquet(f"{folder}/alert_log")

    def log_changes(changed: DataFrame, batch: int) -> None:
        changed.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(f"{folder}/alert_log")

    stream = alert_states(table_stream(spark, base_dir, "lab_results", max_files_per_trigger))
    writer = stream.writeStream.outputMode("update").foreachBatch(log_changes).option("checkpointLocation", f"{folder}/_alert_checkpoint")
    query = (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")).start()
    if once:
        query.awaitTermination()
    return query


def stream_critical_alerts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read all landed results as a stream and return the alert table."""
    folder = out_dir or new_run_dir(spark, "alerts")
    run_alert_stream(spark, base_dir, folder)
    return read_alerts(spark, folder)


CRITICAL_ALERTS_SQL = CRITICAL_ROWS_SQL + """
SELECT result_id, min(order_id) FILTER (is_critical) AS order_id, min(performed_at) FILTER (is_critical) AS performed_at,
       min(doctor_reviewed_at) AS reviewed_at
FROM c WHERE result_id IS NOT NULL GROUP BY result_id HAVING bool_or(is_critical)
"""
