"""From crawled documents to packed training sequences: the stages, each on all that its predecessor kept."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labweave.llm.jaccard_join import jaccard_components
from labweave.llm.language_id import held_out, identify_languages
from labweave.llm.marks import mark, where_marked
from labweave.llm.packing import pack_documents
from labweave.llm.quality_rules import apply_rules
from labweave.llm.scratch import Scratch
from labweave.llm.substring_dedup import remove_repeats

#: A text whose words fit its language less than this on average is rejected.
LEAST_LANGUAGE_SCORE = 0.5


def only(documents: DataFrame, judged: DataFrame, kept: Column) -> DataFrame:
    """The documents whose ``doc_id`` has a row in ``judged`` that is ``kept``; each of them has a row there.

    Rejected ids are marked, and only documents whose id is marked are joined. The other texts stay where they are.
    """
    spark = documents.sparkSession
    judged = Scratch(spark, "kept-ids").keep(judged.select("doc_id", F.coalesce(kept, F.lit(False)).alias("kept")), "judged")
    marks = spark.sparkContext.broadcast(mark(judged.where("not kept and doc_id is not null").select(F.xxhash64("doc_id"))))
    known = documents.where("doc_id is not null")
    doubtful = where_marked(known, marks, F.xxhash64("doc_id"))
    ids = judged.where("kept").select("doc_id").distinct()
    return where_marked(known, marks, F.xxhash64("doc_id"), False).unionByName(doubtful.join(ids, "doc_id", "left_semi"))


def known_language(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose language is recognised."""
    found = identify_languages(documents, documents.where(~held_out()))
    return only(documents, found, (F.col("lang_pred") != "und") & (F.col("score") >= LEAST_LANGUAGE_SCORE))


def good_quality(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules, without the boilerplate lines of their host."""
    return apply_rules(documents)


def one_of_each_group(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return only(documents, jaccard_components(documents, width=5, percent=80), F.col("doc_id") == F.col("component_id"))


def without_repeats(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that earlier documents hold, and documents of which nothing is left."""
    left = remove_repeats(documents).where("n_words > n_removed").select("doc_id", F.col("text").alias("left_text"))
    joined = documents.drop("text", "n_chars").join(left, "doc_id").withColumnRenamed("left_text", "text")
    return joined.withColumn("n_chars", F.length("text").cast("long")).select(documents.columns)


def packed(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in sequences of 4096 tokens."""
    return pack_documents(documents, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents table; each result is written and read again as the next one's input."""
    scratch = Scratch(spark, "corpus")
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        documents = scratch.keep(stage(spark, documents, sf_dir), f"stage-{place}")
    return documents
