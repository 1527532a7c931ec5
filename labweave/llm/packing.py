"""Pack tokenized documents into as few sequences of a fixed capacity as best-fit planning finds.

The plan is made over the histogram of lengths, which has at most ``capacity`` entries however many documents there are.
Documents then take the planned slots by their rank among those of equal length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from labweave.llm.memory import returns_memory
from labweave.llm.scratch import Scratch
from labweave.llm.words import slices

#: A task's word cache starts anew at this size.
CACHED_WORDS = 1_000_000
#: So many new words are Python objects at once.
LEARNED_WORDS = 100_000
#: So many are encoded at once, since an encoding takes much more room than its ids.
ENCODED_WORDS = 5000
#: About so many bytes of text are encoded at once, or one text.
ENCODED_BYTES = 4_000_000
#: Not the apostrophe, which begins tokens such as 's.
END_MARKS = punctuation.replace("'", "")
#: The letters before it are whole characters, none of which combines with the next.
LATIN_END = "\u0250"


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, longest first, over counts of lengths from 1 to ``capacity``.

    Returns runs of slots: length, first rank, end rank, first sequence, pieces in each sequence, offset of the first of
    them. Equal sequences are handled as a run, so the number of steps follows the number of lengths, not of documents.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: runs of sequences (first, count)
    levels: list[int] = []
    slots, opened = [], 0

    def leave(free: int, first: int, count: int) -> None:
        if free and count:
            if not room[free]:
                insort(levels, free)
            room[free].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, end = 0, counts[length]
        while rank < end:
            at = bisect_left(levels, length)
            if at < len(levels):
                free = levels[at]
                first, count = room[free].pop()
                if not room[free]:
                    levels.pop(at)
            else:
                free, first, count = capacity, opened, -((rank - end) // (capacity // length))
                opened += count
            each = free // length
            taken = min(end - rank, each * count)
            slots.append((length, rank, rank + taken, first, each, capacity - free))
            full, rest = divmod(taken, each)
            leave(free - each * length, first, full)
            leave(free - rest * length, first + full, int(rest > 0))
            leave(free, first + full + (rest > 0), count - full - (rest > 0))
            rank += taken
    return slots


class KnownWords:
    """Different words and their token ids, in arrays, since millions of Python objects would take ten times the memory.

    ``encode`` gives the ids of a list of words one after another, and how many each word has.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> None:
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.ids, self.ends = np.empty(0, dtype="<u4"), np.zeros(1, dtype=np.int64)

    def ids_of(self, coded: pa.DictionaryArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after another, and how many each word has."""
        place = self._places(coded.dictionary)[coded.indices.to_numpy()]
        starts, sizes = self.ends[place], self.ends[place + 1] - self.ends[place]
        starts[1:] -= np.cumsum(sizes[:-1])
        at = np.repeat(starts, sizes)
        at += np.arange(len(at))
        return self.ids[at], sizes

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where the different ``words`` are, once those not seen before are encoded."""
        found = pc.index_in(words, value_set=self.words)
        new = words.filter(found.is_null())
        if len(self.words) + len(new) > CACHED_WORDS:
            self.forget()
            found, new = pa.nulls(len(words), pa.int32()), words
        places = found.fill_null(0).to_numpy().astype(np.int64)
        places[found.is_null().to_numpy(zero_copy_only=False)] = np.arange(len(self.words), len(self.words) + len(new))
        if len(new):
            learned = [self.encode(new.slice(start, LEARNED_WORDS).to_pylist()) for start in range(0, len(new), LEARNED_WORDS)]
            self.words = pa.concat_arrays([self.words, new])
            self.ids = np.concatenate([self.ids, *(ids for ids, _ in learned)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate([sizes for _, sizes in learned]))])
        return places


class WordTokens:
    """Token ids of words. No token spans white space, so each different word is encoded once."""

    def __init__(self, specification: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(specification)
        self.parts, self.words = KnownWords(self._encode_parts), KnownWords(self._encode_words)

    def forget(self) -> None:
        """Free the known words."""
        self.parts.forget()
        self.words.forget()

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        some = (parts[start : start + ENCODED_WORDS] for start in range(0, len(parts), ENCODED_WORDS))
        ids = [encoded.ids for each in some for encoded in self.tokenizer.encode_batch_fast(each, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(ids), dtype="<u4"), np.fromiter(map(len, ids), np.int64, len(ids))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words that differ only in case or in the marks at their end share the encoding of their letters."""
        split = pa.array(chain.from_iterable(map(_letters_and_marks, words)), pa.large_string())
        ids, sizes = self.parts.ids_of(split.dictionary_encode())
        return ids, sizes[::2] + sizes[1::2]

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text as little-endian 32-bit numbers; a null text has none."""
        lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        ids, sizes = self.words.ids_of(lists.flatten().dictionary_encode())
        borders = np.concatenate([[0], np.cumsum(sizes)])[lists.offsets.to_numpy()]
        for start, end in pairwise(borders.tolist()):
            yield ids[start:end].tobytes()


def _letters_and_marks(word: str) -> tuple[str, str]:
    """Split off the ASCII marks at the end of a word of Latin letters, which never share a token with them.

    The vocabulary ignores case. Any other word stays whole: it may hold a special token, or letters that combine.
    """
    letters = word.rstrip(END_MARKS)
    lowered = letters.lower()
    if letters.isalpha() and (letters.isascii() or (max(letters) < LATIN_END and lowered.isalpha())):
        return lowered, word[len(letters) :]
    return word, ""


@lru_cache(maxsize=1)
def _tokens(specification: str) -> WordTokens:
    return WordTokens(specification)


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 4096, end_token: int = 1) -> DataFrame:
    """Plan which piece of which document goes where.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` is a tokenizer file that ignores case and
    whose tokens span neither white space nor letters and marks; only Spark's driver needs to reach it. A document is its token ids and ``end_token``; a null
    text has no ids before it. Only documents longer than ``capacity`` are cut. Returns for each piece ``doc_id``,
    ``piece``, ``start``, ``length``, ``ids_crc32`` (over its ids), ``sequence_id`` and ``offset``, its gapless place there.
    Repeated rows are packed as often as they come.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "packing")
    shared = spark.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    end = end_token.to_bytes(4, "little")

    @returns_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen, tokens = TaskContext.get().partitionId(), Counter(), _tokens(shared.value)
        for batch in slices(batches, "text", ENCODED_BYTES):
            rows, starts, lengths, sums, ranks = [], [], [], [], []
            for row, ids in enumerate(tokens.encode(batch.column(1))):
                ids += end
                for start in range(0, len(ids), 4 * capacity):
                    piece = ids[start : start + 4 * capacity]
                    rows.append(row)
                    starts.append(start // 4)
                    lengths.append(len(piece) // 4)
                    sums.append(zlib.crc32(piece))
                    ranks.append(seen[len(piece)])
                    seen[len(piece)] += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64()), pa.array(ranks, pa.int64()), pa.array([task] * len(rows), pa.int32())],
                names=["doc_id", "start", "length", "ids_crc32", "rank", "task"],
            )
            pa.default_memory_pool().release_unused()
        tokens.forget()

    kind = dict(documents.dtypes)["doc_id"]
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, rank long, task int"
    pieces = scratch.keep(documents.select("doc_id", "text").mapInArrow(cut, schema), "pieces")
    by_task = pieces.groupBy("length", "task").count()
    # at most `capacity` rows
    counts = {row["length"]: row["n"] for row in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = spark.createDataFrame(plan_slots(counts, capacity), "length long, low long, high long, first long, each long, at long")
    earlier = F.sum("count").over(Window.partitionBy("length").orderBy("task")) - F.col("count")
    ranked = pieces.join(by_task.select("length", "task", earlier.alias("earlier")), ["length", "task"]).withColumn("rank", F.col("rank") + F.col("earlier"))
    inside = (ranked["length"] == plan["length"]) & (ranked["rank"] >= plan["low"]) & (ranked["rank"] < plan["high"])
    placed = ranked.join(F.broadcast(plan), inside).withColumn("turn", F.col("rank") - F.col("low"))
    return placed.select(
        "doc_id",
        (F.col("start") / capacity).cast("int").alias("piece"),
        "start",
        ranked["length"],
        "ids_crc32",
        (F.col("first") + F.floor(F.col("turn") / F.col("each"))).alias("sequence_id"),
        (F.col("at") + F.col("turn") % F.col("each") * ranked["length"]).alias("offset"),
    )


def run_pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens of the word vocabulary in the folder ``TOKENIZER_DIR``."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
