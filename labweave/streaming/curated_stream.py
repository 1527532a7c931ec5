"""The keyed curated load fed by landed responses read as a stream.

Each micro-batch runs the same load as the batch job (``apply_responses``):
responses already audited are skipped, so a batch replayed after a failure
changes nothing, and a key only takes the row of its newest response, so a
response that arrives late never overwrites newer data. Stream progress is
kept in a checkpoint under the store folder; a restart resumes after the
last committed batch.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labweave.plans.payload_etl import DATASETS, CuratedStore, apply_responses
from labweave.schemas import TABLES
from labweave.session import new_run_dir
from labweave.sources.tables import table_path


def table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table as a stream with its declared schema.

    A landing folder is streamed as it is; a table stored as one Parquet file
    is streamed through its parent folder, filtered to that file's name.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path.removeprefix("file:")
    if "://" not in path and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(local))
    return reader.parquet(path)


def run_stream_load(spark: SparkSession, base_dir: str, store: CuratedStore, *, once: bool = True,
                    max_files_per_trigger: int | None = None):
    """Start the streaming load into ``store``; with ``once`` it drains what has
    landed and stops (``availableNow``), otherwise it keeps running."""
    store.create_if_absent()

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        apply_responses(batch.sparkSession, store, batch)

    writer = (table_stream(spark, base_dir, "api_payloads", max_files_per_trigger).writeStream
              .foreachBatch(load_batch)
              .option("checkpointLocation", f"{store.root}/_stream_checkpoint"))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def curated_keys(store: CuratedStore) -> DataFrame:
    """One row per dataset and curated key with the response that wrote it."""
    frames = [store.curated[d].read().select(F.lit(d).alias("dataset_name"), "id", "payload_id", "load_ts")
              for d in DATASETS]
    return reduce(DataFrame.unionByName, frames)


def stream_curated_load(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Drain the landed responses through the streaming load; return the curated keys."""
    store = CuratedStore(spark, store_dir or new_run_dir(spark, "stream_load"))
    run_stream_load(spark, base_dir, store)
    return curated_keys(store)
