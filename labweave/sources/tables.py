"""Read the lab tables from a folder of Parquet datasets with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labweave.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet dataset per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema.

    Columns the files lack come back as NULL; filters and projections applied
    later reach the Parquet scan, so only the needed columns are read.
    """
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))
