"""Phrase mining against a count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from labweave.llm.collocations import mine_collocations

SCHEMA = "doc_id long, text string, lang string, total long, phrase string, n long, rank long"


def expected(rows, support: int, most: int) -> set[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[k : k + size]) for size in (1, 2, 3, 4) for k in range(len(words) - size + 1))
    found = set()
    for lang, held in counts.items():
        candidates = [phrase for phrase, a in held.items() if len(phrase) > 1 and a >= support]
        longer = Counter()
        for phrase in candidates:
            for size in range(2, len(phrase)):
                for k in range(len(phrase) - size + 1):
                    part = phrase[k : k + size]
                    longer[part] = max(longer[part], held[phrase])
        scored = []
        for phrase in candidates:
            a = held[phrase]
            score, _, l, r = min((2_000_000 * a // (held[phrase[:k]] + held[phrase[k:]]), k, held[phrase[:k]], held[phrase[k:]]) for k in range(1, len(phrase)))
            if 100 * longer[phrase] < 80 * a:
                scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        n = sum(a for phrase, a in held.items() if len(phrase) == 1)
        found |= {(lang, rank, phrase.decode(), -a, l, r, n, -score) for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most], 1)}
    return found


def made_rows() -> list[tuple]:
    """Invented texts in which some words often follow each other, and odd ones."""
    rng = random.Random(3)
    phrases = ["New York", "in spite  of", "a\tb c d", "é ü", "x", "The", "of", "York", "of the end", "end.", "one; two", "\x00z \x1cq"]
    texts = [" ".join(rng.choices(phrases, k=rng.randint(1, 80))) for _ in range(60)]
    odd = [None, "", " .\n", "same same same same same same", "x " * 3000, "long" * 2000]
    return [(k, text, [None, "en", "de", "en"][k % 4], 1, "p", 1, 1) for k, text in enumerate([*texts, texts[0], texts[0], *odd])]


@pytest.mark.parametrize(("support", "most", "shard_bytes"), [(3, 2000, 300), (12, 2000, 2500), (12, 7, 10**6), (40, 2000, 2000)])
def test_phrases_match_a_count_of_every_phrase(spark, support, most, shard_bytes):
    rows = made_rows()
    got = mine_collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), support=support, most=most, shard_bytes=shard_bytes)
    want = expected(rows, support, most)
    assert want
    assert {tuple(row) for row in got.collect()} == want
    assert got.count() == len(want)


def test_no_documents_give_no_phrases(spark):
    assert mine_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
