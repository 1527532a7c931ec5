"""Aggregation operators: frequency tables, grouped measures and histograms.

All of them are hash aggregations with map-side partial aggregation, so a
group holding a large share of the rows is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labweave.operators.util import col_of


def value_counts(df: DataFrame, key, *, name: str | None = None, drop_null: bool = False,
                 count_name: str = "count") -> DataFrame:
    """Rows per value of ``key``; the NULL value is one group unless ``drop_null``."""
    k = col_of(key)
    alias = name or (key if isinstance(key, str) else None)
    if alias is None:
        raise ValueError("name is required when key is an expression")
    keyed = df.select(k.alias(alias))
    if drop_null:
        keyed = keyed.where(F.col(alias).isNotNull())
    return keyed.groupBy(alias).agg(F.count(F.lit(1)).alias(count_name))


def cross_counts(df: DataFrame, keys: dict[str, Column], count_name: str = "count") -> DataFrame:
    """Rows per combination of several keys, in long form; NULL is a value of its own."""
    return (
        df.select([c.alias(n) for n, c in keys.items()])
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def count_distinct_by(df: DataFrame, keys: Sequence[str], cols: dict[str, str]) -> DataFrame:
    """Exact distinct non-null counts of several columns per group."""
    return df.groupBy(*keys).agg(*[F.count_distinct(F.col(c)).alias(n) for n, c in cols.items()])


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true; NULL counts as false."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def equal_width_histogram(df: DataFrame, value, bins: int) -> DataFrame:
    """Counts in ``bins`` equal-width bins between the minimum and the maximum.

    A value x falls in bin floor((x - lo) / width) + 1, the maximum in the last
    bin, so an inner edge belongs to the upper bin; when all values are equal
    every value is in bin 1. Only non-empty bins appear; no values, no rows.
    The bounds come from a scalar subquery, so the plan needs no join and no
    collect: one pass finds lo and hi, one pass assigns and counts.
    """
    vals = df.select(col_of(value).cast("double").alias("x")).where(F.col("x").isNotNull())
    bounds = vals.agg(F.struct(F.min("x").alias("lo"), F.max("x").alias("hi")).alias("b")).scalar()
    # The subquery is referenced once; its fields travel as columns from here on.
    staged = vals.select("x", bounds.alias("_b")).select("x", F.col("_b.lo").alias("lo"), F.col("_b.hi").alias("hi"))
    lo, hi = F.col("lo"), F.col("hi")
    width = (hi - lo) / F.lit(float(bins))
    raw_bin = F.floor((F.col("x") - lo) / width).cast("int") + 1
    binned = staged.select(
        F.when(hi == lo, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).alias("bin"), "lo", "hi",
    )
    counted = binned.groupBy("bin", "lo", "hi").agg(F.count(F.lit(1)).alias("count"))
    return counted.select(
        F.col("bin").cast("int").alias("bin"),
        F.when(hi == lo, lo).otherwise(lo + (F.col("bin") - 1) * width).alias("bin_start"),
        F.when(hi == lo, lo).otherwise(lo + F.col("bin") * width).alias("bin_end"),
        F.col("count"),
    )
