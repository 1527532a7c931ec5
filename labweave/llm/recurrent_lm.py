"""Score texts by a gated recurrent language model, and by word frequencies as the plain alternative.

Words are counted over all lessons. The most frequent ones are the vocabulary of the network; every other word is predicted
as a rare word by the network and told from the other rare words by its count. The network is trained on all
lessons in several places at once: each task adjusts its own copy, and the copies are averaged before the next turn.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labweave.llm.gated_network import END, RARE, VOCABULARY, Model, Trainer, from_vector, score_texts, start_model, to_vector
from labweave.llm.scratch import Scratch
from labweave.llm.spans import byte_set, joined, span_hashes, word_spans
from labweave.llm.words import SLICE_BYTES, slices, texts_of

BLANKS = byte_set(b" \t\n\x0b\x0c\r")
#: Stands for the end of a text among the word hashes.
END_HASH = np.uint64(0)
#: Counts of at most so many words, the most frequent ones, are sent to all tasks; the others are joined.
SENT_COUNTS = 1 << 17
#: The copies of the network are averaged so often.
TURNS = 3
#: One copy of the network learns from about so many bytes.
COPY_BYTES = 8_000_000
#: The network's numbers are averaged in so many parts.
PARTS = 16
#: Words are counted and texts scored in slices of so many bytes.
SCORED_BYTES = 3 * SLICE_BYTES
#: Known words are found by so many leading bits of their hashes.
SLOT_BITS = 20


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as hashes, each text followed by ``END_HASH``, and where each text starts (and the last ends)."""
    data = joined(texts)
    starts, ends = word_spans(data, BLANKS)
    bounds = np.cumsum([0] + [len(text) + 1 for text in texts])
    held = np.searchsorted(starts, bounds[1:])
    return np.insert(span_hashes(data, starts, ends), held, END_HASH), np.concatenate([[0], held + np.arange(1, len(texts) + 1)])


def count_words(lessons: DataFrame) -> DataFrame:
    """How often each word occurs (``word``, a hash, and ``n``); ends of texts are a word as well."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SCORED_BYTES):
            found, counts = np.unique(word_hashes(texts_of(batch, "text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], names=["word", "n"])

    return lessons.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def slots_of(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - SLOT_BITS)).view(np.int64)


def count_by_row(rows: np.ndarray, words: np.ndarray, size: int) -> pa.ListArray:
    """How often each word occurs in each of ``size`` rows. ``rows``, those of the words, do not fall."""
    order = np.lexsort([words, rows])
    words = words[order]
    firsts = np.flatnonzero((np.diff(rows, prepend=-1) != 0) | (words != np.roll(words, 1)))
    counted = pa.StructArray.from_arrays([pa.array(words[firsts].view(np.int64)), pa.array(np.diff(firsts, append=len(words)))], names=["word", "times"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows[firsts], np.arange(size + 1)), pa.int32()), counted)


class Lexicon:
    """The most frequent words: their counts, and their numbers in the network's vocabulary."""

    def __init__(self, counts: DataFrame) -> None:
        size = F.floor(8 * F.log2("n"))
        sizes = counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect()  # a few hundred rows at most
        held, least = 0, None
        for row in sizes:
            held += row["count"]
            if held > SENT_COUNTS:
                break
            least = row["size"]
        table = counts.where(size >= least if least is not None else F.lit(False)).toArrow()
        words, held_counts = table.column("word").to_numpy().view(np.uint64), table.column("n").to_numpy()
        order = np.lexsort([words, -held_counts, words != END_HASH])
        self.vocabulary_counts = held_counts[order][:VOCABULARY]
        numbers = np.full(len(words), RARE)
        numbers[order[:VOCABULARY]] = np.arange(min(VOCABULARY, len(words)))
        by_hash = np.argsort(words)
        self.words, self.counts, self.numbers = words[by_hash], held_counts[by_hash], numbers[by_hash]
        slots = slots_of(self.words)
        self.slots = np.zeros(1 << SLOT_BITS, dtype=np.int32)
        self.slots[slots] = np.arange(len(slots))
        self.shared = np.bincount(slots, minlength=len(self.slots)) > 1

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of each word (0 if it isn't here) and its number."""
        if not len(self.words):
            return np.zeros(len(words), dtype=np.int64), np.where(words == END_HASH, END, RARE)
        slots = slots_of(words)
        at = self.slots.take(slots)
        here = self.words.take(at) == words
        unsure = np.flatnonzero(self.shared.take(slots) & ~here)
        at[unsure] = np.minimum(np.searchsorted(self.words, words[unsure]), len(self.words) - 1)
        here[unsure] = self.words[at[unsure]] == words[unsure]
        return np.where(here, self.counts.take(at), 0), np.where(here, self.numbers.take(at), RARE)


def train(lessons: DataFrame, lexicon: Lexicon, model: Model) -> Model:
    """Adjust the model to all lessons, in as many copies as they need."""
    spark = lessons.sparkSession
    draw = F.xxhash64("doc_id", "text")
    drawn = lessons.select("text", draw.alias("draw"))
    size = drawn.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    known = spark.sparkContext.broadcast(lexicon)
    turn_of = F.pmod(F.shiftright("draw", 8), F.lit(TURNS))
    for turn in range(TURNS):
        shared = spark.sparkContext.broadcast(to_vector(model))

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trainer, read = Trainer(from_vector(shared.value.copy())), 0
            for batch in slices(batches, "text"):
                words = known.value.look_up(word_hashes(texts_of(batch, "text"))[0])[1]
                trainer.learn(words)
                read += len(words)
            if read:
                parts = [part.tobytes() for part in np.array_split(trainer.values, PARTS)]
                yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array([read] * PARTS, pa.int64()), pa.array(parts, pa.binary())], names=["part", "read", "numbers"])

        def average(copies: pa.Table) -> pa.Table:
            weights = copies.column("read").to_numpy().astype(np.float64)
            mean = sum(weight * np.frombuffer(numbers.as_py(), dtype=np.float32) for weight, numbers in zip(weights, copies.column("numbers"), strict=True)) / weights.sum()
            return pa.table({"part": copies.column("part")[:1], "numbers": pa.array([mean.astype(np.float32).tobytes()], pa.binary())})

        turn_lessons = drawn.where(turn_of == turn).repartition(max(1, round(size / COPY_BYTES)), "draw").select("text")
        copies = turn_lessons.mapInArrow(learn, "part int, read long, numbers binary")
        averaged = copies.groupBy("part").applyInArrow(average, "part int, numbers binary").orderBy("part").collect()
        if averaged:
            model = from_vector(np.frombuffer(b"".join(row["numbers"] for row in averaged), dtype=np.float32))
    return model


def log10_sum(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(np.log10(values), starts[:-1]) if len(starts) > 1 else np.empty(0)


def score_documents(documents: DataFrame, lessons: DataFrame) -> DataFrame:
    """The log10 probability of every whole text.

    Both tables have ``doc_id`` and ``text``; other columns are ignored. A to Z is read as lower case; a text is its words and
    an end, which counts as a word. Returns ``doc_id``, ``n_tokens``, ``n_known`` (those that occur in ``lessons``),
    ``train_tokens`` (all of ``lessons``), ``base_score`` (from word frequencies with one added to each) and ``score`` (from the
    network). A null or empty text is its end alone. Repeated rows are scored as often as they come. Without lessons every
    word is as likely as any.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "scoring")
    counts = scratch.keep(count_words(lessons), "counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    lexicon = Lexicon(counts)
    in_vocabulary = int(lexicon.vocabulary_counts.sum())
    rare_total = total - in_vocabulary + distinct - len(lexicon.vocabulary_counts) + 1
    model = train(lessons, lexicon, start_model(lexicon.vocabulary_counts, total - in_vocabulary))
    shared = spark.sparkContext.broadcast((lexicon, to_vector(model)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, values = shared.value
        network = from_vector(values)
        for batch in slices(batches, "text", SCORED_BYTES):
            words, starts = word_hashes(texts_of(batch, "text"))
            held, numbers = known.look_up(words)
            rare = numbers == RARE
            others = np.flatnonzero((held == 0) & (words != END_HASH))
            rows = np.searchsorted(starts, others, side="right") - 1
            sums = {
                "n_tokens": np.diff(starts),
                "looked_up": np.add.reduceat((held > 0).astype(np.int64), starts[:-1]),
                "n_rare": np.add.reduceat(rare.astype(np.int64), starts[:-1]),
                "counts_log": log10_sum(held + 1, starts),
                "rare_log": log10_sum(np.where(rare, held + 1, 1), starts),
                "network_log": score_texts(network, numbers, starts) / math.log(10),
            }
            columns = [batch.column(0), batch.column(1), *map(pa.array, sums.values()), count_by_row(rows, words[others], batch.num_rows)]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", *sums, "others"])

    kind = dict(documents.dtypes)["doc_id"]
    schema = f"row long, doc_id {kind}, n_tokens long, looked_up long, n_rare long, counts_log double, rare_log double, network_log double, others array<struct<word: long, times: long>>"
    scored = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(score, schema)
    scored = scratch.keep(scored, "scored")
    others = scored.select("row", F.inline("others")).join(counts, "word")
    others = others.groupBy("row").agg(F.sum("times").alias("found"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("log"))
    found, log = F.coalesce("found", F.lit(0)), F.coalesce("log", F.lit(0.0))

    def all_of(size: int, held: str) -> Column:
        return F.lit(math.log10(size)) * F.col(held)

    return scored.join(others, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("looked_up") + found).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("counts_log") + log - all_of(total + distinct + 1, "n_tokens")).alias("base_score"),
        (F.col("network_log") + F.col("rare_log") + log - all_of(rare_total, "n_rare")).alias("score"),
    )


def run_score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents, learned from those whose crc32 of the id leaves another rest than 2 when divided by 7."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = score_documents(documents, documents.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
