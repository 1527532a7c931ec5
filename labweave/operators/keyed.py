"""Operators on keys: one row per key, upserts and surrogate ids.

One row per key is taken with ``min_by``/``max_by`` aggregations rather than
a ``row_number`` window: aggregation combines rows map-side, so a key that
holds a third of all rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], *, last: bool = False) -> DataFrame:
    """One whole input row per key: the one with the smallest ``order`` (largest if ``last``).

    ``order`` is compared as a struct, left to right; NULL keys form one group.
    All columns of an output row come from one input row.
    """
    others = [c for c in df.columns if c not in keys]
    rec = F.struct(*[F.col(c) for c in others])
    ordering = F.struct(*order)
    chosen = F.max_by(rec, ordering) if last else F.min_by(rec, ordering)
    out = df.groupBy(*keys).agg(chosen.alias("_row"))
    return out.select(*keys, *[F.col("_row").getField(c).alias(c) for c in others])


def nulls_last(c: Column) -> list[Column]:
    """Ordering terms that put NULL after every value when taking the largest."""
    return [c.isNotNull(), c]


def dedup_by_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Drop rows with a NULL key, then keep the first row per key by ``order``."""
    return pick_per_key(df.where(F.col(key).isNotNull()), [key], order)


def upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Insert the batch's new keys and replace every column of existing keys.

    Rows of the target whose key the batch lacks stay as they are. The batch
    must hold one row per key.
    """
    kept = target.join(batch.select(key), on=key, how="left_anti")
    return kept.unionByName(batch)


def newest_wins(rows: DataFrame, key: Sequence[str], version: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``version`` columns.

    Applied to the union of a table and a batch this is an upsert that ignores
    late data: a row never replaces one of a newer version.
    """
    return pick_per_key(rows, list(key), [F.col(c) for c in version], last=True)


def assign_ids(df: DataFrame, order_by: str | Sequence[str], start: int = 1, id_name: str = "new_id") -> DataFrame:
    """Consecutive ids from ``start`` in ascending order of ``order_by`` (one or
    more columns; ties are numbered in an arbitrary order).

    Rows are range-partitioned and sorted on the ordering column; each row's
    position inside its partition plus the row count of all earlier partitions
    gives its id, so no task ever holds all rows. The tagged rows are
    checkpointed so that partition numbers stay fixed if a task is re-run.
    """
    cols = [order_by] if isinstance(order_by, str) else list(order_by)
    ranged = df.repartitionByRange(*[F.col(c) for c in cols]).sortWithinPartitions(*cols)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_mid"), 33)
    tagged = tagged.withColumn("_part", part).withColumn("_pos", F.col("_mid") - F.shiftleft(part, 33))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    # One row per partition: its size is bounded by the partition count.
    offsets = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    numbered = tagged.join(F.broadcast(offsets), on="_part", how="inner")
    new_id = (F.col("_before") + F.col("_pos") + F.lit(start)).cast("long")
    return numbered.withColumn(id_name, new_id).drop("_mid", "_part", "_pos", "_before")


def prior_max(df: DataFrame, keys: Sequence[str], order: str, value: str, *, block: int = 4096,
              name: str = "prior_max") -> DataFrame:
    """Add ``name``: the largest ``value`` among rows of the same ``keys`` whose
    integral ``order`` is strictly smaller (NULL if there is none); ``order``
    must not be NULL.

    A window over each key would put a key's whole history in one task, so the
    order axis is cut into blocks of ``block`` consecutive order values: the
    maximum per key and block is an aggregation (combined map-side), a key's
    earlier blocks are a window over at most one row per block, and only the
    rows of one key and one block are ever ordered together.
    """
    keys = list(keys)
    blk = F.floor(F.col(order) / F.lit(block)).cast("long")
    tagged = df.withColumn("_blk", blk)
    per_block = tagged.groupBy(*keys, "_blk").agg(F.max(value).alias("_bmax"))
    earlier_blocks = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    block_prefix = per_block.select(*keys, "_blk", F.max("_bmax").over(earlier_blocks).alias("_before_blk"))
    earlier_rows = Window.partitionBy(*keys, "_blk").orderBy(F.col(order)).rangeBetween(Window.unboundedPreceding, -1)
    inside = tagged.withColumn("_in_blk", F.max(value).over(earlier_rows))
    # Both sides carry the same keys; NULL keys match NULL keys as one group.
    cond = [inside[k].eqNullSafe(block_prefix[k]) for k in keys] + [inside["_blk"].eqNullSafe(block_prefix["_blk"])]
    joined = inside.join(block_prefix, cond, "left").select(inside["*"], block_prefix["_before_blk"])
    return joined.withColumn(name, F.greatest("_before_blk", "_in_blk")).drop("_blk", "_in_blk", "_before_blk")
