"""Label each word of a text with its language by a linear-chain conditional random field.

A word's score for each language sums the learned weights of its features: the word itself (a lexicon), its beginnings
and endings, and its inner byte n-grams, all hashed. Learned transitions between the labels of neighbouring words let a text
switch between languages. Forward-backward gives each word's probabilities; a text has the language with the largest sum.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labweave.llm.memory import returns_memory
from labweave.llm.words import mix, slices, texts_of

FEATURE_BITS = 16
#: Longer words are labelled in pieces of so many bytes, so that all of a text counts in scripts without spaces too.
WORD_BYTES = 24
#: Words of a text are labelled in sequences of this length, so that many sequences advance together.
SEQUENCE = 256
#: The model is fitted on this many documents at most, those with the least hashes of their text, and so many words of each.
SAMPLE_DOCUMENTS, SAMPLE_WORDS = 3_000, 200
CACHED_WORDS = 400_000
_LETTER = re.compile(rb"[A-Za-z]")
_U = np.uint64


@dataclass(frozen=True)
class Model:
    languages: tuple[str, ...]
    weights: np.ndarray  # features x languages
    transitions: np.ndarray  # languages x languages


def split_words(text: bytes) -> list[bytes]:
    """The words of a text, those of more than ``WORD_BYTES`` cut into consecutive pieces."""
    words = text.split()
    if max(map(len, words), default=0) <= WORD_BYTES:
        return words
    return [word[start : start + WORD_BYTES] for word in words for start in range(0, len(word), WORD_BYTES)]


def word_features(words: list[bytes]) -> np.ndarray:
    """Hashed features, a row for each word of ``split_words``; places that a short word doesn't fill share feature 0."""
    size = np.array([len(word) for word in words], dtype=np.int64)
    signs = np.frombuffer(b"".join(word.ljust(WORD_BYTES, b"\0") for word in words), dtype=np.uint8).reshape(-1, WORD_BYTES).astype(_U)
    columns = [np.arange(WORD_BYTES)]
    row = np.arange(len(words))[:, None]

    def hashed(kind: int, codes: np.ndarray, there: np.ndarray) -> np.ndarray:
        return np.where(there, (mix(codes * _U(131) + _U(kind)) >> _U(64 - FEATURE_BITS)).astype(np.int64), 0)

    pairs = signs[:, :-1] << _U(8) | signs[:, 1:]
    triples = pairs[:, :-1] << _U(8) | signs[:, 2:]
    found = [hashed(1, triples, columns[0][2:] < size[:, None])]
    for length in (1, 2, 3, 4):
        there = (size >= length)[:, None]
        head, tail = np.zeros((len(words), 1), dtype=_U), np.zeros((len(words), 1), dtype=_U)
        for k in range(length):
            head = head << _U(8) | signs[:, k : k + 1]
            tail = tail << _U(8) | signs[row, np.maximum(size[:, None] - length + k, 0)]
        found += [hashed(10 + length, head, there), hashed(20 + length, tail, there)]
    powers = np.array([pow(0x100000001B3, k, 1 << 64) for k in range(WORD_BYTES)], dtype=_U)
    found.append(hashed(2, (signs * powers).sum(axis=1, dtype=_U)[:, None], (size > 0)[:, None]))
    return np.concatenate(found, axis=1)


def marginals(scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of the words of many sequences, and the expected counts of transitions.

    ``scores`` is sequences x words x labels, padded after each sequence's length.
    """
    count, steps, labels = scores.shape
    factor = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(transitions)
    forward, backward = np.empty_like(factor), np.ones_like(factor)
    forward[:, 0] = factor[:, 0] / factor[:, 0].sum(axis=1, keepdims=True)
    for step in range(1, steps):
        state = forward[:, step - 1] @ move * factor[:, step]
        forward[:, step] = state / state.sum(axis=1, keepdims=True)
    for step in range(steps - 2, -1, -1):
        state = (backward[:, step + 1] * factor[:, step + 1]) @ move.T
        state /= state.sum(axis=1, keepdims=True)
        backward[:, step] = np.where((step + 1 < lengths)[:, None], state, 1)
    both = forward * backward
    both /= both.sum(axis=2, keepdims=True)
    both *= (np.arange(steps) < lengths[:, None])[:, :, None]
    joint = forward[:, :-1, :, None] * move * (factor * backward)[:, 1:, None, :]
    joint /= joint.sum(axis=(2, 3), keepdims=True)
    joint *= (np.arange(1, steps) < lengths[:, None])[:, :, None, None]
    return both, joint.sum(axis=(0, 1))


def fit(texts: list[bytes], labels: list[str], steps: int = 400, seed: int = 7) -> Model:
    """Maximise the likelihood of word labels by gradient steps on random sequences.

    Training texts have one language each. Sequences are spliced from runs of several texts, so that the transitions
    learn what code-switched text looks like.
    """
    languages = tuple(sorted(set(labels)))
    kinds = len(languages)
    weights, transitions = np.zeros((1 << FEATURE_BITS, kinds)), np.zeros((kinds, kinds))
    lists = [(split_words(text)[:SAMPLE_WORDS], languages.index(label)) for text, label in zip(texts, labels, strict=True) if text.split()]
    if kinds < 2 or not lists:
        return Model(languages, weights.astype(np.float32), transitions)
    random = np.random.default_rng(seed)
    by_language = [[words for words, label in lists if label == k] for k in range(kinds)]
    used = [k for k in range(kinds) if by_language[k]]
    memory, memory_move = np.full(weights.shape, 1e-3), np.full(transitions.shape, 1e-3)
    for _ in range(steps):
        words, truth = [], []
        while len(words) < 64 * 32:
            label = int(random.choice(used))
            source = by_language[label][random.integers(len(by_language[label]))]
            start, length = random.integers(len(source)), random.integers(8, 33)
            words += source[start : start + length]
            truth += [label] * len(source[start : start + length])
        features, gold = word_features(words[: 64 * 32]), np.array(truth[: 64 * 32]).reshape(64, 32)
        scores = weights[features].sum(axis=1).reshape(64, 32, kinds)
        guess, moves = marginals(scores, transitions, np.full(64, 32))
        error = (np.eye(kinds)[gold] - guess).reshape(-1, kinds)
        gradient = np.zeros_like(weights)
        np.add.at(gradient, features, error[:, None, :])
        gradient[0] = 0
        gold_moves = np.zeros_like(transitions)
        np.add.at(gold_moves, (gold[:, :-1], gold[:, 1:]), 1)
        memory += gradient**2
        memory_move += (gold_moves - moves) ** 2
        weights += 0.2 * gradient / np.sqrt(memory)
        transitions += 0.2 * (gold_moves - moves) / np.sqrt(memory_move)
    return Model(languages, weights.astype(np.float32), transitions)


def label_texts(texts: list[bytes], model: Model, known: dict[bytes, int], table: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language and its mean probability for each text; ``known`` and ``table`` hold the scores of words seen before."""
    lists = [split_words(text) for text in texts]
    distinct = set().union(*lists)
    if len(known) + len(distinct) > CACHED_WORDS:
        known.clear()
        table = table[:0]
    new = [word for word in distinct if word not in known]
    known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
    fresh = [model.weights[word_features(new[k : k + 20_000])].sum(axis=1) for k in range(0, len(new), 20_000)]
    table = np.concatenate([table, *fresh])
    lengths = np.array([len(words) for words in lists], dtype=np.int64)
    total = np.zeros((len(texts), len(model.languages)))
    parts = -(-lengths // SEQUENCE)
    owner = np.repeat(np.arange(len(texts)), parts)
    if len(owner):
        turn = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
        size = np.minimum(lengths[owner] - turn * SEQUENCE, SEQUENCE)
        codes = np.fromiter((known[word] for words in lists for word in words), dtype=np.int64, count=int(lengths.sum()))
        padded = np.zeros((len(owner), int(size.max())), dtype=np.int64)
        padded[np.arange(padded.shape[1]) < size[:, None]] = codes
        for k in range(0, len(owner), 512):
            guess, _ = marginals(table[padded[k : k + 512]].astype(np.float64), model.transitions, size[k : k + 512])
            np.add.at(total, owner[k : k + 512], guess.sum(axis=1))
    best = total.argmax(axis=1)
    score = np.clip(total[np.arange(len(texts)), best] / np.maximum(lengths, 1), 0, 1)
    lettered = [bool(_LETTER.search(text)) or any(map(str.isalpha, text.decode())) for text in texts]
    names = [model.languages[k] if there else "und" for k, there in zip(best, lettered, strict=True)]
    return names, np.where(lettered, score, 0.0), table


def identify_languages(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predict the language of each whole text.

    ``documents`` has ``doc_id`` and ``text``. ``labelled`` has ``text`` and ``lang``; the model is fitted on a bounded
    sample of its rows where neither is null. Returns ``doc_id``, ``lang_pred`` and ``score``, the mean probability of that
    language over the words. Texts that are null or have no letter are ``und`` with score 0, and so is every text if
    ``labelled`` has no usable row.
    """
    usable = labelled.where("text is not null and lang is not null").select("text", "lang")
    sample = usable.orderBy(F.xxhash64("text"), "text", "lang").limit(SAMPLE_DOCUMENTS)
    # whole words from the start of each text bound what reaches Spark's driver
    first_words = F.array_join(F.slice(F.split("text", r"\s+"), 1, SAMPLE_WORDS), " ")
    rows = sample.select(first_words.alias("text"), "lang").collect()
    model = fit([row["text"].encode() for row in rows], [row["lang"] for row in rows])
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @returns_memory
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value, {}
        table = np.empty((0, len(model.languages)), dtype=np.float32)
        for batch in slices(batches, "text"):
            texts = texts_of(batch, "text")
            if model.languages:
                names, scores, table = label_texts(texts, model, known, table)
            else:
                names, scores = ["und"] * len(texts), np.zeros(len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names), pa.array(scores)], names=["doc_id", "lang_pred", "score"])

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(label, f"doc_id {kind}, lang_pred string, score double")


def held_out() -> Column:
    """A quarter of the documents, by a hash of the id, that the model never learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def run_identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Languages of all documents, learned from three quarters of them."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = identify_languages(documents, documents.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
