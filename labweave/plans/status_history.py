"""The status history of landed orders, invoices and results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labweave.functions import norm_lower
from labweave.operators.keyed import pick_per_key
from labweave.operators.sequence import with_neighbours
from labweave.plans.payload_etl import keyed_records, load_elements, load_records, validate_payloads
from labweave.session import new_run_dir, shared_dir
from labweave.sources import read_table
from labweave.sources.published import publish

#: Results name their status differently.
STATUS_FIELDS = {"results": "result_status"}
KEY = ["dataset_name", "id"]


def landed_statuses(payloads: DataFrame) -> DataFrame:
    """The status that each loadable response gives each of its keys (its first record of a key counts)."""
    shared_dir(payloads.sparkSession)
    elements = load_elements(payloads).checkpoint()
    records = load_records(elements=elements)
    field = F.lit("status")
    for dataset, name in STATUS_FIELDS.items():
        field = F.when(F.col("dataset") == dataset, name).otherwise(field)
    status = norm_lower(F.get("values", F.array_position("names", field).cast("int") - 1))
    keyed = keyed_records(records, validate_payloads(records=records, elements=elements)).select(
        F.col("dataset").alias("dataset_name"), "id", "fetched_at", "payload_id", "record_pos", status.alias("status"))
    return pick_per_key(keyed, [*KEY, "fetched_at", "payload_id"], [F.col("record_pos")]).drop("record_pos")


def status_history(statuses: DataFrame) -> DataFrame:
    """One row per key and unbroken run of equal statuses, with the time from which it held and until when.

    ``statuses`` are taken in order of ``fetched_at``, then ``payload_id``. NULL is a status of its own. The last run is open.
    """
    rows = with_neighbours(statuses, KEY, ["fetched_at", "payload_id"])
    starts = rows.where(F.col("previous").isNull() | ~F.col("status").eqNullSafe(F.col("previous.status")))
    runs = with_neighbours(starts.select(statuses.columns), KEY, ["fetched_at", "payload_id"])
    return runs.select(*KEY, F.col("place").cast("int").alias("version_no"), "status", F.col("fetched_at").alias("valid_from"),
                       F.col("following.fetched_at").alias("valid_to"))


def status_history_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the history of all landed responses as a new version of the table and return it."""
    history = status_history(landed_statuses(read_table(spark, base_dir, "api_payloads")))
    return publish(history, f"{out_dir or new_run_dir(spark, 'status_history')}/status_history")
