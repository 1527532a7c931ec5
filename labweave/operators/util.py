"""Small helpers shared by operators and plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col_of(c) -> Column:
    """A Column from a Column or a column name."""
    return c if isinstance(c, Column) else F.col(c)


def typed_null(dtype: T.DataType | str) -> Column:
    """A NULL literal of the given type."""
    return F.lit(None).cast(dtype)


def ensure_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Add the schema's columns that ``df`` lacks as typed NULLs; extra columns stay."""
    present = set(df.columns)
    missing = {f.name: typed_null(f.dataType) for f in schema.fields if f.name not in present}
    return df.withColumns(missing) if missing else df


def select_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto the schema: its columns, in order, cast to their types."""
    df = ensure_columns(df, schema)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` over all cores when it has fewer partitions.

    For CPU-heavy row work (parsing JSON bodies) on inputs stored in few large
    row groups, one shuffle of the raw rows lets every core take part. Inputs
    that are already split finely are left alone, as are streams.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        if df.isStreaming or df.rdd.getNumPartitions() >= cores:
            return df
    except Exception:
        return df
    return df.repartition(cores, *keys)
