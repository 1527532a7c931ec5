"""Join documents whose sets of word shingles are alike, by their rarest shingles.

Shingles are put in one order, the rarest first. Two sets that are alike share a shingle among the first few of each, by
which no more shingles are left than the overlap needs. Most of these occur in one document alone and tie it to nothing, so
a phrase that very many documents hold brings two of them together only if they hold little else. Short sketches then rule
out most of the pairs without losing any that is alike: pair by pair where few documents share a shingle, else block by
block in the groups that common shingles tie together. What the sketches leave is compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labweave.llm.blocks import pair_blocks
from labweave.llm.components import connected_components
from labweave.llm.marks import mark, marked
from labweave.llm.memory import returns_memory
from labweave.llm.scratch import Scratch
from labweave.llm.words import WordHashes, hash_words, mix, slices, texts_of, window_hashes

#: Shingles of texts of so many bytes are made at once.
TEXT_BYTES = 1_000_000
#: A block of compared documents holds so many shingles at most (one document at least).
BLOCK_SHINGLES = 1_000_000
#: A smaller document counts as so many shingles there, since the comparison has a cell for each two documents.
LEAST_WEIGHT = 500
#: Shingles of so many documents or fewer are counted pair by pair, others by a matrix product.
FEW = 32
#: Bits of a sketch: each is the parity of the shingles that hash to it, so sketches differ in no more bits than their sets in shingles.
SKETCH_BITS = 2048
#: So many sketches are compared at once.
BLOCK_SKETCHES = 4000
#: Documents that share a shingle are compared pair by pair if they are so many or fewer.
FEW_HOLDERS = 8
#: About so many shingles are counted in a task.
COUNTED_SHINGLES = 1_000_000
#: The shingles of so many documents are held at once.
LISTED_ROWS = 250
#: So many shingles at most, the most frequent ones, are put in order by their counts; the others come before them.
ORDERED = 1 << 20
_U = np.uint64


def shingle_sets(texts: list[bytes], width: int, cache: WordHashes) -> list[np.ndarray]:
    """Sorted distinct hashes of the runs of ``width`` words; a shorter text is one run, one without words is empty."""
    hashes, starts = hash_words([text.lower() for text in texts], cache)
    runs = window_hashes(hashes, width)
    sets = []
    for start, stop in zip(starts[:-1], starts[1:], strict=True):
        if stop - start >= width:
            sets.append(np.unique(runs[start : stop - width + 1]))
        else:
            sets.append(window_hashes(hashes[start:stop], int(stop - start)) if stop > start else hashes[:0])
    return sets


def counted_as(shingles: np.ndarray, shares: int) -> np.ndarray:
    """What shingles are counted by: one of ``shares`` shares and 32 bits below it. The few that agree in both count as one."""
    return ((shingles >> _U(32)) % _U(shares)) << _U(32) | (shingles & _U(0xFFFFFFFF))


def count_shingles(listed: DataFrame, unroll: Callable, shares: int) -> DataFrame:
    """The shingles that occur more than once, as they are counted (``shingle``, ``count``)."""

    @returns_memory
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, values, _ in unroll(batches):
            found = np.sort(counted_as(values, shares))
            held, starts = np.unique(found >> _U(32), return_index=True)
            ends = pa.array(np.append(starts, len(found)) * 4, pa.int32())
            packed = pa.Array.from_buffers(pa.binary(), len(held), [None, ends.buffers()[1], pa.py_buffer(found.astype(np.uint32))])
            yield pa.RecordBatch.from_arrays([pa.array(held.view(np.int64)), packed], names=["share", "packed"])

    def count(dealt: pa.Table) -> pa.Table:
        own = np.frombuffer(b"".join(dealt.column("packed").to_pylist()), dtype=np.uint32)
        found, counts = np.unique(own, return_counts=True)
        shingles = found[counts > 1].astype(np.int64) + (dealt.column("share")[0].as_py() << 32)
        return pa.table({"shingle": shingles, "count": counts[counts > 1]})

    return listed.mapInArrow(deal, "share long, packed binary").groupBy("share").applyInArrow(count, "shingle long, count long")


class Rarity:
    """Puts shingles in order, the rarest first; ``repeated`` is as from ``count_shingles``."""

    def __init__(self, repeated: DataFrame, shares: int) -> None:
        size = F.floor(4 * F.log2("count"))
        held, least = 0, None
        for row in repeated.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():  # a hundred rows or so
            held += row["count"]
            if held > ORDERED:
                break
            least = row["size"]
        frequent = repeated.where(size >= least if least is not None else F.lit(False)).select("shingle", size.cast("int").alias("size")).toArrow()
        shingles = frequent.column("shingle").to_numpy().view(_U)
        order = np.argsort(shingles)
        self.shingles, self.sizes = shingles[order], frequent.column("size").to_numpy()[order].astype(np.uint8)
        self.marks, self.shares = mark(repeated.select("shingle")), shares

    def ranks(self, shingles: np.ndarray) -> np.ndarray:
        """0 for shingles that occur once, 1 for repeated ones, more for frequent ones."""
        counted = counted_as(shingles, self.shares)
        ranks = marked(self.marks, counted).astype(np.int64)
        if len(self.shingles):
            places = np.flatnonzero(ranks)
            at = np.minimum(np.searchsorted(self.shingles, counted[places]), len(self.shingles) - 1)
            ranks[places] += np.where(self.shingles[at] == counted[places], self.sizes[at], 0)
        return ranks

    def first(self, shingles: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
        """Where the repeated ones are among the first shingles of each set, one of which any set alike to it shares.

        ``shingles`` has the sets one after another, ``sizes`` their sizes.
        """
        ranks = self.ranks(shingles)
        rows = np.repeat(np.arange(len(sizes)), sizes)
        places = np.flatnonzero(ranks)
        # an alike set lacks at most the rest of percent / 100 of them, so it has one of any more; those that occur once come first
        wanted = np.bincount(rows[places], minlength=len(sizes)) - (sizes * percent + 99) // 100 + 1
        places = places[wanted[rows[places]] > 0]
        places = places[np.lexsort([shingles[places], ranks[places], rows[places]])]
        held = rows[places]
        return places[np.arange(len(places)) - np.searchsorted(held, held) < wanted[held]]


@returns_memory
def _describe(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    cache = WordHashes()
    for batch in slices(batches, "text", TEXT_BYTES):
        sets = shingle_sets(texts_of(batch, "text"), width, cache)
        keys = [int(mix(one.sum(dtype=_U, keepdims=True) + _U(len(one))).view(np.int64)[0]) if len(one) else None for one in sets]
        ends = np.cumsum([0, *map(len, sets)])
        sketches = [np.packbits(np.bincount((one >> _U(53)).astype(np.int64), minlength=SKETCH_BITS) & 1).tobytes() for one in sets]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(batch.schema.get_field_index("doc_id")),
                pa.array([len(one) for one in sets], pa.int64()),
                pa.array(keys, pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets).view(np.int64))),
                pa.array(sketches, pa.binary()),
            ],
            names=["doc_id", "n_shingles", "set_key", "shingles", "sketch"],
        )


def alike_roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one it is tied to by links of at least ``percent`` / 100 Jaccard similarity."""
    count, sizes = len(sets), np.array([len(one) for one in sets], dtype=np.int64)
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(count), sizes)

    def entries(wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chosen = wanted[column]
        places = (np.cumsum(wanted) - 1)[column[chosen]]
        order = np.argsort(places, kind="stable")
        return row[chosen][order], places[order]

    common = np.zeros((count, count), dtype=np.float32)
    rows, places = entries((seen > 1) & (seen <= FEW))
    for step in range(1, FEW):
        same = places[step:] == places[:-step]
        if not same.any():
            break
        common += np.bincount(rows[:-step][same] * count + rows[step:][same], minlength=count * count).reshape(count, count)
    common = common + common.T
    rows, places = entries(seen > FEW)
    for start in range(0, int(places[-1]) + 1 if len(places) else 0, 4096):
        low, high = np.searchsorted(places, [start, start + 4096])
        held = np.zeros((count, 4096), dtype=np.float32)
        held[rows[low:high], places[low:high] - start] = 1
        common += held @ held.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    return first_reached(linked)


def first_reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links the first one that links reach from it."""
    count = len(linked)
    np.fill_diagonal(linked, True)
    roots = np.arange(count, dtype=np.int32)
    while True:
        least = np.where(linked, roots[None, :], np.int32(count)).min(axis=1)
        least = least[least]
        if (least == roots).all():
            return roots
        roots = least


def _compare_sketches(table: pa.Table, percent: int) -> pa.Table:
    """Tie the sets that can be alike by their sizes and sketches."""
    table = table.combine_chunks().sort_by("node")
    ids, sizes = table.column("node").to_numpy(), table.column("n_shingles").to_numpy()
    packed = np.frombuffer(b"".join(table.column("sketch").to_pylist()), dtype=np.uint8).reshape(len(ids), -1)
    bits = np.unpackbits(packed, axis=1).astype(np.float32)
    ones = bits.sum(axis=1)
    linked = np.empty((len(ids), len(ids)), dtype=bool)
    for start in range(0, len(ids), 512):
        some = slice(start, start + 512)
        differ = ones[some, None] + ones[None, :] - 2 * (bits[some] @ bits.T)
        linked[some] = differ * (100 + percent) <= (sizes[some, None] + sizes[None, :]) * (100 - percent)
    roots = first_reached(linked)
    tied = roots != np.arange(len(roots))
    return pa.table({"a": ids[tied], "b": ids[roots[tied]]})


def _alike_pairs(shared: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs that share a shingle and can be alike by their sizes and sketches.

    ``shared`` holds shingles of at most ``FEW_HOLDERS`` documents each.
    """
    holders = shared.groupBy("shingle").agg(F.array_sort(F.collect_set("doc_id")).alias("docs"))
    first = holders.select(F.posexplode("docs").alias("at", "a"), "docs")
    pairs = first.select("a", F.explode(F.slice("docs", F.col("at") + 2, FEW_HOLDERS)).alias("b")).distinct()
    sizes = sketches.select("node", "n_shingles")
    pairs = pairs.join(sizes.toDF("a", "size_a"), "a").join(sizes.toDF("b", "size_b"), "b")
    pairs = pairs.where(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
    pairs = pairs.withColumn("most", F.floor((F.col("size_a") + F.col("size_b")) * (100 - percent) / (100 + percent))).select("a", "b", "most")
    drawn = sketches.select("node", "sketch")
    both = pairs.join(drawn.toDF("a", "sketch_a"), "a").join(drawn.toDF("b", "sketch_b"), "b")

    @returns_memory
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [np.frombuffer(b"".join(batch.column(name).to_pylist()), dtype=_U).reshape(batch.num_rows, -1) for name in ("sketch_a", "sketch_b")]
            differ = np.bitwise_count(bits[0] ^ bits[1]).sum(axis=1, dtype=np.int64)
            yield batch.select(["a", "b"]).filter(pa.array(differ <= batch.column("most").to_numpy()))

    return both.select("a", "b", "most", "sketch_a", "sketch_b").mapInArrow(keep, "a long, b long")


def _compare(table: pa.Table, width: int, percent: int) -> pa.Table:
    table = table.combine_chunks().sort_by("doc_id")
    ids = table.column("doc_id").to_numpy()
    texts = [text.encode() for text in table.column("text").to_pylist()]
    roots = alike_roots(shingle_sets(texts, width, WordHashes()), percent)
    tied = roots != np.arange(len(roots))
    return pa.table({"a": ids[tied], "b": ids[roots[tied]]})


def _by_size(components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``sets`` (``node``, ``n_shingles``) in a component, with ``group``: all that can be alike meet in one.

    Sets are grouped with those between the same two powers of two, and with the next smaller ones if they can be alike.
    """
    heads = components.select("component").distinct().select(F.col("component").alias("node"), "component")
    power = F.length(F.bin("n_shingles"))
    reaches = F.col("n_shingles") * percent <= 100 * (F.pow(F.lit(2), power - 1).cast("long") - 1)
    powers = F.when(reaches, F.array(power, power - 1)).otherwise(F.array(power))
    members = components.unionByName(heads).join(sets, "node").withColumn("power", F.explode(powers))
    return members.withColumn("group", F.struct("component", "power")).drop("component", "power")


def jaccard_components(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Tie documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    ``documents`` has ``doc_id`` (long) and ``text``; other columns are ignored. Words are split at ASCII white space
    and A-Z lower-cased; a text with fewer than ``width`` words is one shingle. Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` that links reach. Null and wordless texts have no shingles and link with
    nothing; a row whose ``doc_id`` is null links with nothing and has a null component. Repeated rows come back as
    often as they came. ``percent`` is from 67 to 100.
    """
    if not 67 <= percent <= 100:
        raise ValueError("percent must be from 67 to 100")
    scratch = Scratch(documents.sparkSession, "jaccard")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = scratch.keep(
        documents.mapInArrow(partial(_describe, width=width), "doc_id long, n_shingles long, set_key long, shingles array<long>, sketch binary"),
        "described",
    )
    # one document stands for all with the same set
    known = described.where("doc_id is not null and set_key is not null")
    classes = scratch.keep(
        known.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")), "classes"
    )
    # its shingles are picked out where they lie, since they take the most room
    context = documents.sparkSession.sparkContext
    standing = context.broadcast(mark(classes.select("doc_id")))

    def unroll(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Ids, and the shingles of those that stand for their sets with the sizes of the sets."""
        for batch in (batch.slice(start, LISTED_ROWS) for batch in batches for start in range(0, batch.num_rows, LISTED_ROWS)):
            batch = batch.filter(pa.array(marked(standing.value, batch.column(0).to_numpy().view(_U))))
            held = batch.column(1)
            yield batch.column(0), held.flatten().to_numpy().view(_U), pc.list_value_length(held).to_numpy(zero_copy_only=False).astype(np.int64)

    listed = known.select("doc_id", "shingles")
    shares = 1 + (classes.agg(F.sum("n_shingles")).first()[0] or 0) // COUNTED_SHINGLES
    rarity = context.broadcast(Rarity(scratch.keep(count_shingles(listed, unroll, shares), "repeated"), shares))

    @returns_memory
    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values, sizes in unroll(batches):
            chosen = rarity.value.first(values, sizes, percent)
            rows = np.searchsorted(np.cumsum(sizes), chosen, side="right")
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), pa.array(values[chosen].view(np.int64))], names=["doc_id", "shingle"])

    shared = scratch.keep(listed.mapInArrow(share, "doc_id long, shingle long"), "shared")
    sketches = known.join(classes, ["set_key", "n_shingles", "doc_id"], "left_semi").select(F.col("doc_id").alias("node"), "n_shingles", "sketch")
    sketches = scratch.keep(sketches, "sketches")
    sets = scratch.keep(described.drop("shingles", "sketch"), "sets")
    scratch.drop("described", "repeated")
    holders = shared.groupBy("shingle").agg(F.count("*").alias("held"), F.min("doc_id").alias("b")).where("held > 1")
    joined = shared.join(scratch.keep(holders, "holders"), "shingle")
    common = joined.where(F.col("held") > FEW_HOLDERS).where("doc_id <> b").select(F.col("doc_id").alias("a"), "b")
    candidates = connected_components(common.unionByName(_alike_pairs(joined.where(F.col("held") <= FEW_HOLDERS), sketches, percent)), scratch, "candidates")
    scratch.drop("shared", "holders")
    grouped = _by_size(candidates, sketches, percent).withColumn("weight", F.lit(1))
    near = pair_blocks(grouped, "group", "node", "weight", BLOCK_SKETCHES).groupBy("group", "block")
    near = near.applyInArrow(lambda table: _compare_sketches(table, percent), "a long, b long")
    near = connected_components(near, scratch, "near")
    grouped = _by_size(near, sketches.drop("sketch"), percent).withColumn("weight", F.greatest("n_shingles", F.lit(LEAST_WEIGHT)))
    blocks = pair_blocks(grouped, "group", "node", "weight", BLOCK_SHINGLES).select(F.col("node").alias("doc_id"), "group", "block")
    texts = documents.where("doc_id is not null and text is not null").join(blocks, "doc_id")

    def compare(table: pa.Table) -> pa.Table:
        return _compare(table, width, percent)

    links = texts.groupBy("group", "block").applyInArrow(compare, "a long, b long")
    tied = connected_components(links, scratch, "links")
    ends = classes.join(tied.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    found = scratch.keep(ends.where("copies > 1 or component is not null").select("set_key", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")), "found")
    return sets.join(found, ["set_key", "n_shingles"], "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def run_jaccard_components(spark, sf_dir: str) -> DataFrame:
    """Components of all documents that share nine tenths of their three-word shingles."""
    return jaccard_components(spark.read.parquet(f"{sf_dir}/documents.parquet"), width=3, percent=90)
