"""Link near-duplicate embeddings with a forest of random-projection trees.

Each tree splits the vectors again and again at the median of a random projection. Vectors near a split go to both sides, so
close ones rarely part, and a pair that one tree parts meets in another. All pairs within a leaf are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labweave.llm.blocks import pair_blocks
from labweave.llm.components import connected_components
from labweave.llm.jaccard_join import first_reached
from labweave.llm.scratch import Scratch

TREES = 6
#: The trees are fitted on so many different vectors at most, those with the least hashes; all vectors are indexed.
SAMPLE_VECTORS = 20_000
#: A leaf is split while it is likely to hold more vectors than this, and holds enough of the sample for a median.
LEAF_VECTORS, LEAF_SAMPLE = 400, 16
#: Vectors this near to a split, in standard deviations of the projection, go to both sides; in a dense part, more do.
SPILL = 0.15
#: Directions tried for each split; the one that leaves the fewest pairs to compare is taken.
DIRECTIONS = 8
#: Members of a leaf that are compared in one task at most; larger leaves are compared part by part.
BLOCK_VECTORS = 4_000


@dataclass(frozen=True)
class Split:
    direction: np.ndarray
    middle: float
    margin: float
    low: Split | int
    high: Split | int


def grow_forest(sample: np.ndarray, total: int, similarity: float = 0.95, seed: int = 11) -> list[Split | int]:
    """Trees over unit vectors, of which ``sample`` stands for ``total``. Leaves are numbered across all trees.

    The overlap of the two sides is never narrower than the usual projected distance of two vectors that just link, so a
    split parts few of them even within a large group of near copies. Where that leaves no fewer pairs to compare than
    before the split, as in such a group, the branch ends and the group stays whole.
    """
    random, leaves = np.random.default_rng(seed), iter(range(1 << 31))
    # the distance of two such unit vectors is the standard deviation of their distance along a random direction
    reach = float(np.sqrt(max(0.0, 2 - 2 * similarity)))

    def grow(part: np.ndarray) -> Split | int:
        if len(part) * total <= LEAF_VECTORS * len(sample) or len(part) < 2 * LEAF_SAMPLE:
            return next(leaves)
        fewest, best = float(len(part)) ** 2, None
        for direction in random.standard_normal((DIRECTIONS, part.shape[1])):
            places = part @ direction
            middle, margin = float(np.median(places)), max(SPILL * float(places.std()), reach / 2)
            low, high = places < middle + margin, places >= middle - margin
            pairs = float(low.sum()) ** 2 + float(high.sum()) ** 2
            if pairs < fewest:
                fewest, best = pairs, (direction, middle, margin, low, high)
        if best is None:
            return next(leaves)
        direction, middle, margin, low, high = best
        return Split(direction, middle, margin, grow(part[low]), grow(part[high]))

    return [grow(sample) for _ in range(TREES)]


def find_leaves(tree: Split | int, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The leaves of a tree that ``vectors`` reach, with the rows there."""
    waiting = [(tree, np.arange(len(vectors)))]
    while waiting:
        node, rows = waiting.pop()
        if isinstance(node, int):
            yield node, rows
        elif len(rows):
            places = vectors[rows] @ node.direction
            waiting.append((node.low, rows[places < node.middle + node.margin]))
            waiting.append((node.high, rows[places >= node.middle - node.margin]))


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A 128-bit key of each vector that can link, null for others."""
    for batch in batches:
        one, two = [], []
        for vector in batch.column(1).to_pylist():
            values = np.array([np.nan if value is None else value for value in vector or []], dtype=np.float64) + 0.0
            with np.errstate(over="ignore"):
                usable = len(values) and np.isfinite(values).all() and values.any()
            key = xxhash.xxh3_128_intdigest(values.tobytes()) if usable else None
            one.append(None if key is None else (key >> 64) - (1 << 63))
            two.append(None if key is None else (key & ((1 << 64) - 1)) - (1 << 63))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1).cast(pa.list_(pa.float64())), pa.array(one, pa.int64()), pa.array(two, pa.int64())], names=["vec_id", "vector", "key", "key_rest"])


def _links(table: pa.Table, similarity: float) -> pa.Table:
    """For each member of a block: how many vectors it links to that no earlier leaf or block counts, and the first member that links reach."""
    table = table.combine_chunks().sort_by("vec_id")
    count, block = table.num_rows, table.column("block")[0].as_py()
    ids, copies, part = (table.column(name).to_numpy() for name in ("vec_id", "copies", "part"))
    vectors = unit(_matrix(table.column("vector").chunk(0)))
    lists, here = table.column("leaves").to_pylist(), table.column("leaf")[0].as_py()
    # which leaves before this one hold each member: pairs that meet there are counted there
    places = {leaf: k for k, leaf in enumerate(sorted({leaf for own in lists for leaf in own if leaf < here}))}
    before = np.zeros((count, len(places)), dtype=np.float32)
    for row, own in enumerate(lists):
        before[row, [places[leaf] for leaf in own if leaf < here]] = 1
    # two members of one part meet in each block of that part; one of them counts the pair
    counts_within = (block[0] == 0) & ((part == block[1]) | (part == 0) & (block[1] <= 1))
    found, links = np.zeros(count, dtype=np.int64), np.zeros((count, count), dtype=bool)
    for start in range(0, count, 512):
        rows = slice(start, start + 512)
        linked = vectors[rows] @ vectors.T >= similarity
        linked[np.arange(len(linked)), np.arange(start, start + len(linked))] = False
        links[rows] = linked
        fresh = (part[rows, None] != part) | counts_within[rows, None]
        found[rows] = (linked & fresh & (before[rows] @ before.T == 0)) @ copies
    root, some = np.arange(count), np.flatnonzero(links.any(axis=1) | links.any(axis=0))
    if len(some):
        links = links[np.ix_(some, some)]
        # rounding can differ between the two places of a pair
        root[some] = some[first_reached(links | links.T)]
    keep = (root != np.arange(count)) | (found > 0)
    return pa.table({"a": ids[keep], "b": ids[root[keep]], "n": found[keep]})


def link_vectors(embeddings: DataFrame, similarity: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is at least ``similarity``, whatever their labels.

    ``embeddings`` has ``vec_id`` (long) and ``embedding`` (array of numbers); other columns are ignored. Returns ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (the smallest ``vec_id`` that links reach) and ``kept``.
    Vectors that are null, empty or zero, hold a null or a number that isn't finite, or have another length than most link with
    nothing, and neither do rows with a null ``vec_id``.
    """
    spark = embeddings.sparkSession
    scratch = Scratch(spark, "vector-dedup")
    plain = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    vectors = scratch.keep(plain.mapInArrow(_keys, "vec_id long, vector array<double>, key long, key_rest long"), "vectors")
    usable = vectors.where("vec_id is not null and key is not null")
    size = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return plain.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    # one vector stands for all equal ones
    classes = usable.where(F.size("vector") == size["size"]).groupBy("key", "key_rest")
    classes = scratch.keep(classes.agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "classes")
    sample = classes.orderBy("key", "key_rest").limit(SAMPLE_VECTORS).select("vector").toArrow().column("vector").combine_chunks()
    sample = sample.chunk(0) if isinstance(sample, pa.ChunkedArray) else sample
    forest = spark.sparkContext.broadcast(grow_forest(unit(_matrix(sample)), classes.count(), similarity))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix, leaves = unit(_matrix(batch.column(2))), [[] for _ in range(batch.num_rows)]
                for tree in forest.value:
                    for leaf, rows in find_leaves(tree, matrix):
                        for row in rows.tolist():
                            leaves[row].append(leaf)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int32()))], names=["vec_id", "copies", "vector", "leaves"])

    def compare(table: pa.Table) -> pa.Table:
        return _links(table, similarity)

    indexed = classes.select("vec_id", "copies", "vector").mapInArrow(index, "vec_id long, copies long, vector array<double>, leaves array<int>")
    members = indexed.withColumns({"leaf": F.explode("leaves"), "one": F.lit(1)})
    blocks = pair_blocks(members, "leaf", "vec_id", "one", BLOCK_VECTORS)
    found = scratch.keep(blocks.groupBy("leaf", "block").applyInArrow(compare, "a long, b long, n long"), "found")
    counted = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("others"))
    tied = connected_components(found.select("a", "b"), scratch, "links").withColumnRenamed("node", "vec_id")
    ends = classes.select("key", "key_rest", "vec_id", "copies").join(counted, "vec_id", "left").join(tied, "vec_id", "left")
    links = F.coalesce("others", F.lit(0)) + F.col("copies") - 1
    ends = scratch.keep(ends.where(links > 0).select("key", "key_rest", links.alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")), "ends")
    own = vectors.select("vec_id", F.when(F.col("vec_id").isNotNull(), F.col("key")).alias("key"), "key_rest").join(ends, ["key", "key_rest"], "left")
    component = F.coalesce("component_id", "vec_id")
    return own.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def run_link_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings."""
    return link_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
