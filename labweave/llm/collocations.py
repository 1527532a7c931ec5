"""Mine phrases whose words occur together more often than their parts would suggest, per language.

Texts are mined in shards. A shard reports every phrase that reaches a tenth of its share of the support; the reports of all
shards tell which phrases may reach the support at all, and only those are counted, exactly and over all texts.

Why none is missed: a phrase that a shard with share ``p`` does not report occurs there at most ``support * p / 10`` times,
so at most a tenth of the support goes unreported. What the shards report beyond such hidden occurrences therefore adds up to
at least nine tenths of the support for every frequent phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labweave.llm.marks import mark, marked
from labweave.llm.scratch import Scratch
from labweave.llm.spans import byte_set, joined, span_hashes, word_spans
from labweave.llm.words import BASE, SLICE_BYTES, mix, slices, texts_of

BREAKS = byte_set(b".,;:!?\n\x0b\x0c\r")
BLANKS = BREAKS | byte_set(b" \t")
LOWER = bytes(range(256)).lower()
#: Shards report phrases by so many bits of their hashes. Phrases that share them are taken for one, which only adds candidates.
REPORTED_BITS = np.uint64((1 << 36) - 1)
#: A shard may hide so many tenths of its share of the support.
HIDDEN_TENTHS = 1
#: The best phrases of a language are first chosen within so many parts of it.
RANKED_PARTS = 64


class Shard:
    """The words of some texts of one language as hashes, and which of them follow each other within a piece."""

    def __init__(self, lang: str, texts: list[bytes]) -> None:
        self.data = joined(texts)
        self.starts, self.ends = word_spans(self.data, BLANKS)
        self.words = span_hashes(self.data, self.starts, self.ends) ^ np.uint64(xxhash.xxh3_64_intdigest(lang))
        pieces = np.cumsum(BREAKS[self.data], dtype=np.int32)[self.starts]
        self.follows = pieces[1:] == pieces[:-1]

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length its phrases: their hashes and first words."""
        at, hashes = np.arange(len(self.words)), self.words
        for length in range(1, longest + 1):
            if length > 1:
                more = at + length - 2 < len(self.follows)
                at, hashes = at[more], hashes[more]
                more = self.follows[at + length - 2]
                at = at[more]
                hashes = mix(hashes[more] * np.uint64(BASE) + self.words[at + length - 1])
            yield length, hashes, at

    def keep_pairs(self, marks: np.ndarray) -> None:
        """Let only words follow each other that are marked as a phrase."""
        for length, hashes, at in self.phrases(2):
            if length == 2:
                known = np.zeros(len(self.follows), dtype=bool)
                known[at[marked(marks, hashes)]] = True
        self.follows &= known

    def text(self, first: int, length: int) -> bytes:
        words = self.data[self.starts[first] : self.ends[first + length - 1]].tobytes().translate(LOWER)
        return words if words.count(b" ") == length - 1 and b"\t" not in words else b" ".join(words.split())


def shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[Shard, str, float]]:
    """Shards of about ``size`` bytes, cut by language, each with its share of the language's bytes."""
    for batch in slices(batches, "text", size):
        texts = texts_of(batch, "text")
        langs, totals = (batch.column(name).to_pylist() for name in ("lang", "total"))
        rows: dict[str, list[int]] = {}
        for row, lang in enumerate(langs):
            rows.setdefault(lang, []).append(row)
        for lang, members in rows.items():
            held = [texts[row] for row in members]
            yield Shard(lang, held), lang, sum(map(len, held)) / max(1, totals[members[0]])


def mine(texts: DataFrame, lengths: range, support: int, size: int, marks: Broadcast | None) -> DataFrame:
    """Hashes of all phrases of some lengths that may reach the support: the union of what the shards report."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, _, share in shards(batches, size):
            if marks:
                shard.keep_pairs(marks.value)
            hidden = max(0, int(HIDDEN_TENTHS * support * share / 10) - 1)
            for length, hashes, _ in shard.phrases(lengths.stop - 1):
                if length in lengths:
                    found, counts = np.unique(hashes & REPORTED_BITS, return_counts=True)
                    reported = counts > hidden
                    yield pa.RecordBatch.from_arrays([pa.array(found[reported].view(np.int64)), pa.array(counts[reported] - hidden)], names=["phrase", "surplus"])

    reports = texts.mapInArrow(report, "phrase long, surplus long")
    return reports.groupBy("phrase").agg(F.sum("surplus").alias("surplus")).where(10 * F.col("surplus") >= (10 - HIDDEN_TENTHS) * support).select("phrase")


def count_phrases(texts: DataFrame, longest: int, support: int, size: int, marks: Broadcast) -> DataFrame:
    """Exact counts of all phrases that reach the support, and of all words of a language as those of the empty phrase."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, lang, _ in shards(batches, size):
            phrases, counts = [b""], [np.array([len(shard.words)])]
            for length, hashes, at in shard.phrases(longest):
                chosen = marked(marks.value, hashes)
                _, first, held = np.unique(hashes[chosen], return_index=True, return_counts=True)
                phrases.extend(shard.text(start, length) for start in at[chosen][first].tolist())
                counts.append(held)
            columns = [pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(np.concatenate(counts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "n"])

    counted = texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= support) | (F.col("phrase") == ""))


def wide(number: Column | int) -> Column:
    return (F.lit(number) if isinstance(number, int) else number).cast("decimal(19,0)")


def score_cuts(counts: DataFrame) -> DataFrame:
    """Each phrase of several words with the counts and the score of its lowest-scoring cut."""
    phrases = counts.where("phrase LIKE '% %'").withColumn("words", F.split("phrase", " "))
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select(
        "lang",
        "phrase",
        F.col("n").alias("a"),
        "cut",
        F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("first_part"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("rest"),
    )
    firsts = counts.select("lang", F.col("phrase").alias("first_part"), F.col("n").alias("l"))
    rests = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    joined_cuts = cuts.join(firsts, ["lang", "first_part"]).join(rests, ["lang", "rest"])
    product, parts = (wide(2_000_000) * wide(F.col("a"))).alias("product"), (wide(F.col("l")) + wide(F.col("r"))).alias("parts")
    scored = joined_cuts.select("*", product, parts).withColumn("score", F.expr("product DIV parts"))
    lowest = scored.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
    return lowest.select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")


def absorbing(counts: DataFrame) -> DataFrame:
    """For each phrase inside longer ones, the count of the most frequent of those."""
    longer = counts.where("phrase LIKE '% % %'").withColumn("words", F.split("phrase", " "))
    ends = longer.withColumn("at", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    spans = ends.withColumn("length", F.explode(F.sequence(F.lit(2), F.least(F.size("words") - 1, F.size("words") - F.col("at") + 1))))
    inner = spans.select("lang", F.array_join(F.slice("words", F.col("at"), F.col("length")), " ").alias("phrase"), "n")
    return inner.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))


def mine_collocations(documents: DataFrame, longest: int = 4, support: int = 30, absorbed: int = 80, most: int = 2000, shard_bytes: int = SLICE_BYTES) -> DataFrame:
    """The ``most`` best phrases of each language.

    ``documents`` has ``text`` and ``lang``; other columns are ignored. A to Z is read as lower case. Texts are cut into pieces
    at ``.,;:!?`` and line ends, and pieces into words at spaces and tabs. A phrase is 2 to ``longest`` words in a row that
    occur ``support`` times or more. Its score is ``2000000 * a / (l + r)``, rounded down, where ``a`` counts the phrase and
    ``l`` and ``r`` the two parts of the cut that gives the lowest score (of equal ones the earliest). A phrase is left out
    if one that contains it occurs at least ``absorbed`` percent as often.

    Returns ``lang``, ``rank`` (by score, then ``a``, both falling, then phrase), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words
    of the language) and ``score``. Texts without a language count as ``und``; null and empty texts have no words; repeated
    rows count as often as they come. Without phrases the result is empty.
    """
    if longest < 3:
        raise ValueError("phrases of at least three words must be allowed")
    spark = documents.sparkSession
    scratch = Scratch(spark, "collocations")
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    totals = scratch.keep(texts.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("total")), "totals")
    texts = texts.join(totals.select("lang", F.coalesce("total", F.lit(0)).alias("total")), "lang")
    marks = mark(mine(texts, range(1, 3), support, shard_bytes, None))
    pairs = spark.sparkContext.broadcast(marks)
    marks = marks | mark(mine(texts, range(3, longest + 1), support, shard_bytes, pairs))
    counts = scratch.keep(count_phrases(texts, longest, support, shard_bytes, spark.sparkContext.broadcast(marks)), "counts")

    scored = score_cuts(counts).join(absorbing(counts), ["lang", "phrase"], "left")
    apart = scored.where(F.col("longer").isNull() | (100 * wide(F.col("longer")) < absorbed * wide(F.col("a"))))
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    ranked = apart.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best)))
    ranked = ranked.where(F.col("rank") <= most).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    words = counts.where("phrase = ''").select("lang", "n")
    return ranked.where(F.col("rank") <= most).join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_mine_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best 2000 phrases of each language of the documents."""
    return mine_collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
