"""The language model: its gradients, its probabilities, and its scores against counts made row by row."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from labweave.llm import gated_network, recurrent_lm
from labweave.llm.gated_network import HIDDEN, RARE, SHAPES, VOCABULARY, from_vector, predict, score_texts, start_model, to_vector, window_gradients
from labweave.llm.recurrent_lm import Lexicon, count_words, score_documents, train

SCHEMA = "doc_id long, text string, row string, word string, n long, score string"


def made_model() -> dict:
    rng = np.random.default_rng(1)
    model = from_vector(to_vector(start_model(np.arange(3000, 1000, -1), 500)).astype(np.float64))
    return {name: values + rng.normal(0, 0.2, values.shape) for name, values in model.items()}


def test_gradients_match_small_changes():
    rng = np.random.default_rng(2)
    model = made_model()
    before, words = rng.integers(0, VOCABULARY + 1, (2, 6, 5))
    before[3, 2] = 0
    state = rng.normal(size=(5, HIDDEN))
    gradients, _, _ = window_gradients(model, before, words, state)
    for name, shape in SHAPES.items():
        at = {"embedding": (before[1, 1], 3), "word": (words[1, 1] // 64 % 32, 3, 5)}.get(name, tuple(size // 2 for size in shape))
        losses = []
        for change in (1e-5, -1e-5):
            changed = {**model, name: model[name].copy()}
            changed[name][at] += change
            losses.append(window_gradients(changed, before, words, state)[2])
        assert gradients[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-5, rel=1e-3, abs=1e-6)


def test_next_words_have_probability_one():
    state = np.random.default_rng(3).normal(size=(1, HIDDEN))
    logs, _ = predict(made_model(), np.repeat(state, VOCABULARY + 1, axis=0), np.arange(VOCABULARY + 1))
    assert np.exp(logs).sum() == pytest.approx(1)


def test_texts_score_alike_alone_and_side_by_side():
    rng = np.random.default_rng(4)
    model = made_model()
    texts = [np.append(rng.integers(1, RARE + 1, size), 0) for size in (0, 3, 64, 200, 5, 129, 0)]
    starts = np.cumsum([0] + [len(text) for text in texts])
    alone = [-window_gradients(model, np.append(0, text[:-1])[:, None], text[:, None], np.zeros((1, HIDDEN)))[2] for text in texts]
    assert score_texts(model, np.concatenate(texts), starts) == pytest.approx(alone, rel=1e-5)


def made_rows(size: int) -> list[tuple]:
    """Invented texts in two made-up languages, and odd ones."""
    rng = random.Random(6)
    texts: list[str | None] = []
    for k in range(size):
        words = [f"{'ab'[k % 2]}{n}" for n in range(40)]
        texts.append(" ".join(rng.choices(words, k=rng.randint(5, 90))))
    texts += [None, "", " \n\t", "Never seen", "A1 a1\x0ba1", "long " * 20_000, texts[0], texts[0], "é" * 9000]
    return [(k, text, "r", "w", 1, "s") for k, text in enumerate(texts)]


@pytest.mark.parametrize("sent", [1 << 17, 20])
def test_scores_match_counts_and_tell_languages_apart(spark, monkeypatch, sent):
    monkeypatch.setattr(recurrent_lm, "SENT_COUNTS", sent)
    rows = made_rows(400)
    documents = spark.createDataFrame([*rows, (None, "no id", None, None, None, None)], SCHEMA).repartition(3)
    lessons = documents.where("doc_id % 5 <> 0")
    texts = {row[0]: [*re.findall(r"[^\x20\x09-\x0D]+", (row[1] or "").lower()), None] for row in rows}
    texts[None] = ["no", "id", None]
    counts = Counter(word for k, words in texts.items() if k is not None and k % 5 for word in words)
    total, size = sum(counts.values()), len(counts)
    got = {row["doc_id"]: row for row in score_documents(documents, lessons).collect()}
    assert len(got) == len(texts)
    for k, words in texts.items():
        assert (got[k]["n_tokens"], got[k]["n_known"], got[k]["train_tokens"]) == (len(words), sum(counts[word] > 0 for word in words), total)
        assert got[k]["base_score"] == pytest.approx(sum(math.log10((counts[word] + 1) / (total + size + 1)) for word in words))
        assert got[k]["score"] < 0
    held_out = [got[k] for k in range(0, 400, 5)]
    gain = sum(row["score"] - row["base_score"] for row in held_out) / sum(row["n_tokens"] for row in held_out)
    assert gain > (0.2 if sent > 20 else -0.1)


@pytest.mark.parametrize("text", ["a b c " * 40, "d e " * 50])
def test_every_lesson_trains_the_network(spark, text):
    lessons = spark.createDataFrame([(1, text)], "doc_id long, text string")
    start = start_model(np.array([1, 40, 40]), 0)
    assert not np.array_equal(to_vector(train(lessons, Lexicon(count_words(lessons)), start)), to_vector(start))


def test_tables_without_rows(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert score_documents(nothing, nothing).count() == 0
    one = spark.createDataFrame([(1, "a b", None, None, None, None)], SCHEMA)
    row = score_documents(one, nothing).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"]) == (3, 0, 0, 0)


def test_many_texts_are_scored_in_groups_of_bounded_size(monkeypatch):
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 90, 600)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    words = rng.integers(1, gated_network.RARE + 1, starts[-1])
    words[starts[1:] - 1] = gated_network.END
    model = {name: rng.normal(0, 0.3, shape).astype(np.float32) for name, shape in gated_network.SHAPES.items()}
    alone = [gated_network.score_texts(model, words[start:stop], np.array([0, stop - start]))[0] for start, stop in zip(starts[:-1], starts[1:], strict=True)]
    held, predict = [], gated_network.predict
    monkeypatch.setattr(gated_network, "predict", lambda model, states, words: held.append(len(words)) or predict(model, states, words))
    assert np.allclose(gated_network.score_texts(model, words, starts), alone, rtol=1e-5)
    assert sum(held) == len(words) and max(held) <= 256 * 64


def test_texts_of_unequal_length_are_read_in_full_lanes(monkeypatch):
    rng = np.random.default_rng(7)
    lengths = np.minimum(rng.pareto(1, 3000) * 5 + 1, 900).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    words = rng.integers(1, gated_network.RARE + 1, starts[-1])
    words[starts[1:] - 1] = gated_network.END
    steps, step = [], gated_network.step
    monkeypatch.setattr(gated_network, "step", lambda *values: steps.append(1) or step(*values))
    gated_network.score_texts(from_vector(to_vector(made_model())), words, starts)
    assert len(steps) <= max(lengths.max(), starts[-1] // 256 + 10)


def test_known_words_are_found_among_hashes_with_equal_beginnings(spark):
    hashes = [0, 1, 5, 1 << 20, (1 << 63) + 3, (1 << 63) + 4]
    counts = spark.createDataFrame([(int(np.uint64(word).view(np.int64)), 10 + at) for at, word in enumerate(hashes)], "word long, n long")
    asked = np.array([*hashes, 2, (1 << 63) + 5, 1 << 62, (1 << 64) - 1], dtype=np.uint64)
    held, numbers = Lexicon(counts).look_up(asked)
    assert held.tolist() == [10, 11, 12, 13, 14, 15, 0, 0, 0, 0]
    assert numbers.tolist() == [0, 5, 4, 3, 2, 1, *[RARE] * 4]
