"""Sinks: report tables as Parquet or CSV folders.

Writers never coalesce to one file: report tables that grow with the data
(per patient, per day) are written by all tasks in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    df.write.mode(mode).parquet(path)
    return path


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """A CSV folder with a header row in every part file."""
    df.write.mode(mode).option("header", True).csv(path)
    return path


def write_tables(tables: dict[str, DataFrame], out_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """Write each named table to ``out_dir/<name>``; returns the locations."""
    writer = write_csv if fmt == "csv" else write_parquet
    return {name: writer(df, f"{out_dir.rstrip('/')}/{name}") for name, df in tables.items()}


def read_written(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read back a table written by ``write_parquet`` with the schema it was written with."""
    return spark.read.schema(like.schema).parquet(path)
