"""Judge documents by their words and by how much of them is boilerplate of their host.

Normalised lines are hashed and their documents counted per host. Lines in too many different documents of a host are removed, but
for the first document that holds them, and a document that loses most of its text is rejected. Everything is column
expressions and SQL operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labweave.llm.scratch import Scratch

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: A text needs so many words, and at most this percentage of them in repeated windows of three words.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: A line is boilerplate if more than this many different texts of a host hold it, however large the host is.
LINE_DOCUMENTS = 10
#: A document is depleted if less than this share of the characters of its different lines is left.
LEAST_LEFT = 0.3


def without(text: Column | str, signs: str) -> Column:
    return F.translate(text, signs, "")


def line_hash(line: Column) -> Column:
    """Hash of a line without the white space around it, in lower case."""
    return F.xxhash64(F.lower(F.btrim(line, F.lit(SPACE))))


def measure_texts(documents: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and ``lines`` (hash, characters).

    Each step is a projection of its own, so that a list is made once and then read by position.
    """
    text = F.coalesce("text", F.lit(""))
    spaced = F.translate(text, SPACE, " " * len(SPACE))
    listed = documents.withColumns(
        {
            "_words": F.array_remove(F.split(spaced, " "), ""),
            "_lines": F.filter(F.split(text, "\n"), lambda line: without(line, SPACE) != ""),
            "word_chars": F.length(without(text, SPACE)).cast("long"),
            "n_symbols": (F.length(text) - F.length(without(text, SYMBOLS))).cast("long"),
        }
    )
    windows = F.transform(
        F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))),
        lambda word, at: F.struct(F.xxhash64(word, F.get("_words", at + 1), F.get("_words", at + 2)).alias("hash"), at.alias("at")),
    )
    hashed = listed.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "lines": F.array_distinct(F.transform("_lines", lambda line: F.struct(line_hash(line).alias("hash"), F.length(without(line, SPACE)).alias("chars")))),
            "_windows": F.sort_array(windows),
        }
    ).drop("_words", "_lines")

    def twin(window: Column, at: Column) -> Column:
        next_hash, last_hash = (F.get("_windows", at + step)["hash"] for step in (1, -1))
        return F.coalesce(window["hash"] == next_hash, F.lit(False)) | F.coalesce(window["hash"] == last_hash, F.lit(False))

    repeated = hashed.withColumn("_at", F.sort_array(F.transform(F.filter("_windows", twin), lambda window: window["at"]))).drop("_windows")
    # a repeated window adds the words up to the next one, three at most
    new_words = F.transform("_at", lambda start, at: F.least(F.lit(3), F.coalesce(F.get("_at", at + 1) - start, F.lit(3))))
    total = F.aggregate(new_words, F.lit(0).cast("long"), lambda total, words: total + words)
    return repeated.withColumn("n_repeat_words", total).drop("_at")


def judge_documents(documents: DataFrame) -> DataFrame:
    """Measure and judge every document.

    ``documents`` has ``doc_id``, ``text`` and ``source``, the host; other columns are ignored. Returns ``doc_id``,
    ``text_key`` (a hash of the text), the measures of ``measure_texts``, ``base_failed``, ``removed_lines`` (hashes of
    boilerplate lines) and ``kept``. A null text has no words and fails. Documents without a source form one host. Repeated
    rows come back as often as they came.
    """
    host = F.coalesce("source", F.lit("")).alias("host")
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", host, "text", F.xxhash64("text").alias("text_key"))
    measured = Scratch(documents.sparkSession, "quality").keep(measure_texts(rows).drop("text"), "measured")
    lines = measured.select("row", "doc_id", "text_key", "host", F.explode("lines").alias("line")).select("row", "doc_id", "text_key", "host", "line.*")
    counted = lines.groupBy("host", "hash").agg(F.count_distinct("text_key").alias("held"), F.min("doc_id").alias("first_holder"))
    common = counted.where(F.col("held") > LINE_DOCUMENTS).drop("held")
    removed = lines.join(common, ["host", "hash"]).where(~F.col("doc_id").eqNullSafe(F.col("first_holder")))
    removed = removed.groupBy("row").agg(F.sum("chars").alias("gone"), F.collect_list("hash").alias("removed_lines"))
    all_chars = F.aggregate("lines", F.lit(0).cast("long"), lambda total, line: total + line["chars"])
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    depleted = F.coalesce(all_chars - F.col("gone") < LEAST_LEFT * all_chars, F.lit(False))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return measured.join(removed, "row", "left").select(
        "doc_id", "text_key", *measures, failed.alias("base_failed"), (~failed & ~depleted).alias("kept"), "removed_lines"
    )


def apply_rules(documents: DataFrame) -> DataFrame:
    """The kept documents with all their columns, their boilerplate lines removed from ``text`` and ``n_chars`` updated."""
    verdicts = judge_documents(documents).where("kept").select("doc_id", "text_key", "removed_lines").dropDuplicates(["doc_id", "text_key"])
    joined = documents.withColumn("text_key", F.xxhash64("text")).join(verdicts, ["doc_id", "text_key"])
    kept = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("removed_lines", line_hash(line)))
    text = F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    cleaned = joined.withColumn("text", text)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(documents.columns)


def run_judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdicts of all documents."""
    return judge_documents(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("text_key", "removed_lines")
