"""Words encoded one by one give the ids of the whole text."""

from __future__ import annotations

import os
import random
import tracemalloc
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from labweave.llm import packing

#: Invented pieces of text, with letters that combine, special tokens, quotes and rare white space.
PIECES = ["Word", "word", "LA", "é", "É", "é", "T̈", "ß", "İ", "Σας", "中文", "한", "x", "7", "½", "'s", "'LL", "'", "...", "?!", "***", "_", "<|endoftext|>", "<|ENDOFTEXT|>",
          "|>", "-", "»", "‍", " ", " ", " ", "\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", "　", "̸", "="]


def vocabulary() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/word_bpe_49k.json"


@pytest.mark.parametrize("cached", [packing.CACHED_WORDS, 50])
def test_words_give_the_ids_of_the_text(monkeypatch, cached):
    monkeypatch.setattr(packing, "CACHED_WORDS", cached)
    rnd = random.Random(5)
    texts = ["", None, " ", *("".join(rnd.choices(PIECES, k=rnd.randint(1, 30))) for _ in range(20_000))]
    tokens = packing.WordTokens(Path(vocabulary()).read_text(encoding="utf-8"))
    got = [np.frombuffer(ids, "<u4").tolist() for start in range(0, len(texts), 3000) for ids in tokens.encode(pa.array(texts[start : start + 3000]))]
    library = Tokenizer.from_file(vocabulary())
    want = [encoded.ids for encoded in library.encode_batch([text or "" for text in texts], add_special_tokens=False)]
    wrong = [(text, one, other) for text, one, other in zip(texts, got, want, strict=True) if one != other]
    assert not wrong, (len(wrong), wrong[:3])


def test_known_words_take_little_memory():
    tokens = packing.WordTokens(Path(vocabulary()).read_text(encoding="utf-8"))
    texts = pa.array([" ".join(f"{kind}{number}" for number in range(50_000)) for kind in ("ab", "cd")])
    before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        assert sum(map(len, tokens.encode(texts))) > 4 * 100_000
        held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    finally:
        tracemalloc.stop()
    assert held < 100 * 100_000  # bytes for each of the words


def test_packing_leaves_no_words_in_the_worker(spark):
    documents = spark.createDataFrame([(number, f"word{number} other") for number in range(100)], "doc_id long, text string")
    specification = Path(vocabulary()).read_text(encoding="utf-8")
    assert packing.pack_documents(documents, vocabulary()).count() == 100

    def known(batches):
        tokens = packing._tokens(specification)
        for _ in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(tokens.words.words) + len(tokens.parts.words)], pa.int64())], names=["known"])

    assert {row["known"] for row in documents.mapInArrow(known, "known long").collect()} == {0}


def test_pieces_carry_the_checksum_of_their_ids(spark):
    texts = {1: "A short text.", 2: None, 3: "many words " * 40}
    rows = packing.pack_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), vocabulary(), capacity=16).collect()
    library = Tokenizer.from_file(vocabulary())
    for row in rows:
        ids = [*library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 1][row["start"] : row["start"] + row["length"]]
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes()) and len(ids) == row["length"]
    assert sum(row["length"] for row in rows if row["doc_id"] == 3) == 81
