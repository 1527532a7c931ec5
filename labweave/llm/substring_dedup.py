"""Remove passages that an earlier document holds too, by relative Lempel-Ziv factors.

The corpus is its own reference. Each text is cut at content-defined anchors into reference blocks, runs of windows of
``span`` words that hold the same anchor, and every block of every document is indexed by its first document. A text is
factored against this index: blocks that an earlier document holds whole chain up to long factors. Where a block shares
only its anchor with others, a factor ends inside it, and its windows are looked up one by one. All lookups are
aggregations and joins on hashes of at least 128 bits, so a passage found in very many documents meets in no single task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labweave.llm.scratch import Scratch
from labweave.llm.words import WordHashes, hash_words, mix, slices, texts_of, window_hashes

#: Words in an anchor. Any window of ``span`` words holds ``span - ANCHOR + 1`` of them and is filed under the least.
ANCHOR = 10
#: A task cuts texts of so many bytes at once, since each word takes many times its size in between.
TEXT_BYTES = 1_000_000
_U = np.uint64
_WORD_AND_GAP = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def anchored(hashes: np.ndarray, starts: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    """The reference blocks of some texts: text, anchor hash, block hash, first window (from the text's start), windows.

    ``hashes`` and ``starts`` are as from ``hash_words``. A window is filed under its least anchor hash, the first of
    equal ones; the choice depends on the window's words alone, so equal windows are filed alike everywhere.
    """
    windows = window_hashes(hashes, span)
    if not len(windows):
        nothing = np.empty(0, dtype=np.int64)
        return nothing, nothing, nothing, nothing, nothing
    least = window_hashes(hashes, ANCHOR)
    place, width, reach = np.arange(len(least)), 1, span - ANCHOR + 1

    def lesser(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(least[b] < least[a], b, a)

    while width * 2 <= reach:
        place = lesser(place[:-width], place[width:])
        width *= 2
    place = lesser(place[: len(windows)], place[reach - width :][: len(windows)])
    text = np.searchsorted(starts, np.arange(len(windows)), side="right") - 1
    inside = np.arange(len(windows)) + span <= starts[text + 1]
    new = np.ones(len(windows), dtype=bool)
    new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new & inside)
    group = np.cumsum(new & inside)[inside] - 1
    count = np.bincount(group, minlength=len(first))
    block = mix(windows[first] * _U(3) + mix(windows[first + count - 1] + count.astype(_U)))
    return text[first], least[place[first]].view(np.int64), block.view(np.int64), first - starts[text[first]], count


def _blocks(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[pa.RecordBatch]:
    cache = WordHashes()
    for batch in slices(batches, "text", TEXT_BYTES):
        hashes, starts = hash_words(texts_of(batch, "text"), cache)
        text, anchor, block, first, count = anchored(hashes, starts, span)
        rows = pa.array(text)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(anchor), pa.array(block), pa.array(first, pa.int32()), pa.array(count, pa.int32())],
            names=["doc_id", "text_key", "anchor", "block", "first", "windows"],
        )


def _windows(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[pa.RecordBatch]:
    cache = WordHashes()
    for batch in slices(batches, "text", TEXT_BYTES):
        hashes, starts = hash_words(texts_of(batch, "text"), cache)
        windows = window_hashes(hashes, span).view(np.int64)
        parts = batch.column(batch.schema.get_field_index("parts"))
        part = parts.flatten()
        owner = np.repeat(np.arange(len(parts)), np.diff(parts.offsets.to_numpy()))
        first, count = part.field("first").to_numpy(), part.field("windows").to_numpy()
        row = np.repeat(np.arange(len(first)), count)
        place = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        rows = pa.array(owner[row])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(rows), batch.column(1).take(rows), part.field("anchor").take(pa.array(row)), pa.array(windows[starts[owner[row]] + place]), pa.array(place, pa.int32())],
            names=["doc_id", "text_key", "anchor", "block", "first"],
        )


def _cut(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", TEXT_BYTES):
        out: dict[str, list] = {"text": [], "n_words": [], "n_removed": [], "kept_sha256": []}
        texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
        spans = batch.column(batch.schema.get_field_index("spans")).to_pylist()
        for value, found in zip(texts, spans, strict=True):
            text = (value or "").encode()
            words, left = text.split(), value
            out["n_words"].append(len(words))
            if found:
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(edges, [one["first"] for one in found], 1)
                np.add.at(edges, [one["first"] + one["windows"] + span - 1 for one in found], -1)
                kept = (np.cumsum(edges[:-1]) == 0).tolist()
                words = [word for word, keep in zip(words, kept, strict=True) if keep]
                left = b"".join(word for word, keep in zip(_WORD_AND_GAP.findall(text), kept, strict=True) if keep).decode()
            out["text"].append(left)
            out["n_removed"].append(out["n_words"][-1] - len(words))
            out["kept_sha256"].append(hashlib.sha256(b" ".join(words)).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(out["text"], pa.string()), pa.array(out["n_words"], pa.int64()), pa.array(out["n_removed"], pa.int64()), pa.array(out["kept_sha256"], pa.string())],
            names=["doc_id", "text", "n_words", "n_removed", "kept_sha256"],
        )


def _repeated(found: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """The rows of ``found`` whose anchor and block also occur in a document with a smaller id."""
    firsts = found.groupBy("anchor", "block").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("last"))
    firsts = scratch.keep(firsts.where("holder < last").drop("last"), name)
    return found.join(firsts, ["anchor", "block"]).where("holder < doc_id")


def remove_repeats(documents: DataFrame, span: int = 50) -> DataFrame:
    """Remove each word that a window of ``span`` words covers which also starts in a document with a smaller id.

    ``documents`` has ``doc_id`` (long) and ``text``; other columns are ignored. Words are split at ASCII white space and
    compared as they are. Returns ``doc_id``, ``text`` without the removed words (with the white space after each),
    ``n_words``, ``n_removed`` and ``kept_sha256``, the hash of the kept words joined by one space. All windows are
    judged on the input. A null text stays null and has no words. Rows with a null ``doc_id`` are returned whole and
    nothing is removed for their sake; repeated rows share their id, so none removes words of another.
    """
    if span < 2 * ANCHOR:
        raise ValueError(f"span must be at least {2 * ANCHOR}")
    scratch = Scratch(documents.sparkSession, "substring-dedup")
    keyed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    block_type = "doc_id long, text_key long, anchor long, block long, first int, windows int"
    blocks = scratch.keep(keyed.where("doc_id is not null").mapInArrow(lambda batches: _blocks(batches, span), block_type), "blocks")
    anchors = blocks.groupBy("anchor").agg(
        F.min("doc_id").alias("holder"), F.max("doc_id").alias("last"), (F.min("block") < F.max("block")).alias("contested")
    )
    anchors = scratch.keep(anchors.where("holder < last").select("anchor", "contested"), "anchors")
    shared = scratch.keep(blocks.join(anchors, "anchor"), "shared")
    whole = _repeated(shared.drop("contested"), scratch, "whole").select("doc_id", "text_key", "first", "windows")
    # where a factor may end inside a block: the first holder of each such block looks its windows up, at all places of the block
    ends = shared.where("contested").drop("contested")
    holders = ends.groupBy("anchor", "block").agg(F.min("doc_id").alias("doc_id"))
    ends = ends.join(holders, ["doc_id", "anchor", "block"], "left_semi").select("doc_id", "text_key", F.struct("anchor", "first", "windows").alias("part"))
    ends = ends.groupBy("doc_id", "text_key").agg(F.collect_list("part").alias("parts"))
    window_type = "doc_id long, text_key long, anchor long, block long, first int"
    windows = keyed.join(ends, ["doc_id", "text_key"]).mapInArrow(lambda batches: _windows(batches, span), window_type)
    single = _repeated(scratch.keep(windows, "windows"), scratch, "single")
    spans = whole.unionByName(single.select("doc_id", "text_key", "first", F.lit(1).alias("windows")))
    spans = spans.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("first", "windows")).alias("spans"))
    joined = keyed.join(spans, ["doc_id", "text_key"], "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(lambda batches: _cut(batches, span), "doc_id long, text string, n_words long, n_removed long, kept_sha256 string")


def run_remove_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the 50-word passages that earlier documents hold."""
    return remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("text")
