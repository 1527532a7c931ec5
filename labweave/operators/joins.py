"""Join helpers: lookups with a checked broadcast, and left joins safe for NULL keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Lookups at or below this many rows are broadcast; above it they are shuffled.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``lookup`` marked for broadcast when it has at most ``max_rows`` rows.

    The size is checked with a bounded count (at most ``max_rows + 1`` rows are
    counted), so a lookup that grows with the data falls back to a shuffle join.
    """
    n = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if n <= max_rows else lookup


def left_lookup(df: DataFrame, lookup: DataFrame, left_key: str, right_key: str, *,
                broadcast_max_rows: int | None = None) -> DataFrame:
    """Left join of ``df`` to a lookup keyed by ``right_key`` (plain equality).

    The lookup's key column is dropped from the output. With a broadcast bound,
    a lookup of checked size is broadcast. Otherwise the join shuffles on the
    key's text, and a row whose key is NULL, which can match nothing, has a hash
    of itself there: by the bare key all such rows would land in one task.
    """
    if broadcast_max_rows is not None:
        side = bounded_broadcast(lookup, broadcast_max_rows)
        joined = df.join(side, df[left_key] == side[right_key], "left")
        return joined.drop(side[right_key])
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns]).cast("string")
    spread = df.withColumn("_key", F.coalesce(F.col(left_key).cast("string"), F.concat(F.lit("null-"), row_hash)))
    side = lookup.withColumn("_lookup_key", F.col(right_key).cast("string"))
    return spread.join(side, spread["_key"] == side["_lookup_key"], "left").drop(side[right_key], "_key", "_lookup_key")
