"""Rows beside each other in a key's order, for keys of any size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labweave.session import shared_dir


def _same(keys: Sequence[str], one: Column | None, other: Column) -> Column:
    pairs = [(F.col(k) if one is None else one[k]) == other[k] for k in keys]
    return F.coalesce(reduce(Column.__and__, pairs), F.lit(False))


def with_neighbours(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``previous`` and ``following``, the rows before and after each row among
    those of the same ``keys`` (structs, NULL where there is none), and ``place``,
    the row's number within its key from 1.

    Rows are sorted over all tasks by ranges of keys and order, so a key with a
    third of all rows is spread over many of them. Neighbours are read inside each
    range; what reaches across its borders comes from a table of one row per range.
    ``keys`` must not be NULL; a NULL in ``order`` sorts first. Rows equal in both
    are ordered arbitrarily.
    """
    shared_dir(df.sparkSession)
    columns = [*keys, *order]
    ranged = df.repartitionByRange(*columns).sortWithinPartitions(*columns)
    # Range borders are fixed by the checkpoint, whatever tasks are run again later.
    tagged = ranged.withColumn("_line", F.monotonically_increasing_id()).checkpoint()
    tagged = tagged.withColumn("_range", F.shiftright("_line", 33)).withColumn("_row", F.struct(*df.columns))

    edges = tagged.groupBy("_range").agg(F.min_by("_row", "_line").alias("_first"), F.max_by("_row", "_line").alias("_last"))
    last_keys = edges.select("_range", *[F.col("_last")[k].alias(f"_last_{k}") for k in keys])
    in_tail = reduce(Column.__and__, [F.col(k) == F.col(f"_last_{k}") for k in keys])
    tails = tagged.join(F.broadcast(last_keys), "_range").where(in_tail).groupBy("_range").agg(F.count(F.lit(1)).alias("_tail"))
    ranges = Window.orderBy("_range")
    of_key = Window.partitionBy(*[F.col("_last")[k] for k in keys]).orderBy("_range")
    borders = edges.join(tails, "_range").withColumn("_held", F.sum("_tail").over(of_key))
    borders = borders.select("_range", F.lag("_last").over(ranges).alias("_before"), F.lead("_first").over(ranges).alias("_after"),
                             F.lag("_held").over(ranges).alias("_earlier"))

    inside = Window.partitionBy("_range").orderBy("_line")
    near = tagged.withColumns({"_lag": F.lag("_row").over(inside), "_lead": F.lead("_row").over(inside)})
    near = near.withColumn("_number", F.row_number().over(Window.partitionBy("_range", *keys).orderBy("_line")))
    joined = near.join(F.broadcast(borders), "_range")
    before, after = F.coalesce("_lag", "_before"), F.coalesce("_lead", "_after")
    carried = F.when(_same(keys, None, F.col("_before")), F.col("_earlier")).otherwise(0)
    return joined.select(
        *df.columns,
        F.when(_same(keys, None, before), before).alias("previous"),
        F.when(_same(keys, None, after), after).alias("following"),
        (F.col("_number") + carried).cast("long").alias("place"),
    )
