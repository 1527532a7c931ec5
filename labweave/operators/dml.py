"""Row and column changes as DataFrame-to-DataFrame functions.

UPDATE becomes one projection in which every new value is computed from the
old row, DELETE a filter that keeps rows whose predicate is not true, and
ALTER TABLE a projection adding typed NULLs or dropping columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labweave.operators.util import typed_null


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns on rows where ``cond`` is true; a NULL condition changes nothing.

    All new values see the row as it was before this statement.
    """
    hit = F.coalesce(cond, F.lit(False))
    return df.select([
        F.when(hit, assignments[c]).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c)
        if c in assignments else F.col(c)
        for c in df.columns
    ])


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def add_columns(df: DataFrame, fields: list[T.StructField]) -> DataFrame:
    """Add nullable columns that are absent; present ones are left unchanged."""
    missing = {f.name: typed_null(f.dataType) for f in fields if f.name not in df.columns}
    return df.withColumns(missing) if missing else df


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop the named columns that are present."""
    return df.drop(*[n for n in names if n in df.columns])
