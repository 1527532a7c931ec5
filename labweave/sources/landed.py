"""Landed API responses as files: one response body per file.

A landing folder (or glob) becomes rows in the landed-response schema, so the
payload ETL runs on it unchanged. Each file is read whole as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labweave.schemas import API_PAYLOADS


def read_landed_files(spark: SparkSession, path: str, dataset: str, http_status: int = 200) -> DataFrame:
    """Rows of the landed-response schema from a folder of response files.

    ``payload_id`` is a hash of the file path, ``endpoint`` the file path,
    ``fetched_at`` the file's modification time.
    """
    files = spark.read.option("wholetext", True).text(path).select(
        F.col("value").alias("body"),
        F.col("_metadata.file_path").alias("endpoint"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
    )
    out = files.select(
        F.xxhash64("endpoint").alias("payload_id"), F.lit(dataset).alias("dataset"), "endpoint",
        F.col("_mtime").cast("timestamp_ntz").alias("fetched_at"), F.lit(http_status).alias("http_status"), "body",
    )
    return out.select([F.col(f.name).cast(f.dataType) for f in API_PAYLOADS.fields])


def flatten_struct_columns(df: DataFrame, sep: str = ".") -> DataFrame:
    """Nested struct columns become columns named by their path joined with
    ``sep``; arrays and maps stay whole. One projection, derived from the schema."""
    cols = []

    def walk(prefix: list[str], dtype: T.DataType) -> None:
        if isinstance(dtype, T.StructType) and dtype.fields:
            for f in dtype.fields:
                walk(prefix + [f.name], f.dataType)
        else:
            ref = F.col(prefix[0])
            for name in prefix[1:]:
                ref = ref.getField(name)
            cols.append(ref.alias(sep.join(prefix)))

    for field in df.schema.fields:
        walk([field.name], field.dataType)
    return df.select(cols)
