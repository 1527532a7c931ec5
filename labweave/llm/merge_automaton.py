"""Byte-level BPE as a deterministic automaton over tokens, with its encoder and decoder.

The automaton accepts exactly the token sequences that byte-pair merging makes. It starts with one state that allows every
byte after every byte. Each merge of ``left`` and ``right`` into ``merged`` then adds a gadget: ``right`` can't follow
``left`` any more, and ``merged`` leads where ``right`` led until then. So the state after a token is the state after its
right half, as it was when the token came up, plus the token's own later losses. States keep these steps; an arc of the
transition table is filled in at its first use.

A word is encoded by the only path through the automaton that spells it. Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labweave.llm.words import slices

#: Entries after which a cache starts anew.
CACHED_PIECES, CACHED_ARCS = 600_000, 500_000
#: The Unicode white space, as a part of character classes.
SPACE = r"\t-\r \x85\xa0  -     　"
#: The words of byte-level BPE: contractions, letters, numbers, other signs and white space.
WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
_NEVER = 1 << 60
#: The key of a tree node's token, beside those of its bytes.
_TOKEN = -1


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself if it prints, else the next from U+0100 on."""
    printing = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printing]
    return {chr(byte): byte for byte in printing} | {chr(0x100 + k): byte for k, byte in enumerate(others)}


class LongSpaceError(ValueError):
    """White space of more than one character, which is split by what follows it."""


class SpacedPieces(dict):
    """Ids of what follows a single space, up to the next space or line end. A line end stands for itself, not a space."""

    def __init__(self, automaton: MergeAutomaton) -> None:
        super().__init__()
        self.automaton = automaton

    def __missing__(self, piece: str) -> tuple[int, ...]:
        bare = piece.removeprefix("\n")
        if not bare or bare[0].isspace() or bare[-1].isspace():
            raise LongSpaceError
        if len(self) >= CACHED_PIECES:
            self.clear()
        if bare.isalpha() and bare is piece:
            found = self[piece] = tuple(self.automaton.encode_word(b" " + piece.encode()))
        else:
            found = self[piece] = tuple(self.automaton._spell(piece if bare is not piece else " " + piece))
        return found


class MergeAutomaton:
    """Compiled from the JSON text of a byte-level BPE tokenizer file."""

    def __init__(self, specification: str) -> None:
        loaded = json.loads(specification)
        model, alphabet = loaded["model"], byte_alphabet()
        ids = model["vocab"]
        self.labels = {token: bytes(alphabet[sign] for sign in text) for text, token in ids.items()}
        self.longest = max(map(len, self.labels.values()))
        self.tokens = {label: token for token, label in self.labels.items()}
        #: For a token: what can't follow it any more, with the merge that ended it.
        self.lost: dict[int, dict[int, int]] = {}
        #: For a merged token: its halves and the merge that made it.
        self.halves: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self._add_gadget(rank, ids[left], ids[right], ids[left + right])
        self.added = {one["content"]: one["id"] for one in loaded["added_tokens"]}
        self.labels |= {token: text.encode() for text, token in self.added.items()}
        self._added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        self._sizes = {token: len(label) for label, token in self.tokens.items()}
        self._arcs: dict[int, bool] = {}
        self._grow_spelling()
        self._pieces = SpacedPieces(self)

    def _add_gadget(self, rank: int, left: int, right: int, merged: int) -> None:
        self.lost.setdefault(left, {})[right] = rank
        self.halves[merged] = (left, right, rank)

    def _edges(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that were at this side of ``token`` while merging, each with the merge that ended it."""
        edges, until = [], _NEVER
        while True:
            edges.append((token, until))
            if token not in self.halves:
                return edges
            until, token = self.halves[token][2], self.halves[token][side]

    def follows(self, state: int, token: int) -> bool:
        """Whether the state after token ``state`` has an arc for ``token``."""
        starts = self._edges(token, 0)
        # of two merges of one kind the left one comes first, so at equal rank the gadget beats what is to its right
        return not any(
            self.lost.get(end, {}).get(start, _NEVER) < min(until, begun + 1) for end, until in self._edges(state, 1) for start, begun in starts
        )

    def _grow_spelling(self) -> None:
        """A tree of bytes that finds the tokens at a place; each token knows the next shorter one it begins with."""
        self._tree: dict = {}
        self._shorter: dict[int, int | None] = {}
        for label, token in sorted(self.tokens.items()):
            node, shorter = self._tree, None
            for byte in label:
                shorter = node.get(_TOKEN, shorter)
                node = node.setdefault(byte, {})
            node[_TOKEN], self._shorter[token] = token, shorter

    def encode_word(self, word: bytes) -> list[int]:
        """The path that spells ``word``. A place that no path leaves is left once and never entered again."""
        whole = self.tokens.get(word)
        if whole is not None:
            return [whole]
        arcs, shorter, sizes = self._arcs, self._shorter, self._sizes
        path: list[int] = []
        place, end, state, dead = 0, len(word), -1, set()
        while place < end:
            node, token = self._tree, None
            for byte in word[place : place + self.longest]:
                node = node.get(byte)
                if node is None:
                    break
                token = node.get(_TOKEN, token)
            while True:
                while token is not None:
                    if place + sizes[token] not in dead:
                        key = state << 20 | token
                        arc = arcs.get(key)
                        if arc is None:
                            if len(arcs) >= CACHED_ARCS:
                                arcs.clear()
                            arc = arcs[key] = state < 0 or self.follows(state, token)
                        if arc:
                            break
                    token = shorter[token]
                if token is not None:
                    break
                if not path:
                    raise ValueError(f"the vocabulary doesn't spell {word!r}")
                dead.add(place)
                token = path.pop()
                place -= sizes[token]
                token, state = shorter[token], path[-1] if path else -1
            path.append(token)
            place, state = place + sizes[token], token
        return path

    def _spell(self, text: str) -> list[int]:
        """Ids of a text without added tokens, word by word."""
        return list(chain.from_iterable(self.encode_word(word.encode()) for word in WORD.findall(text)))

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text; the strings of added tokens in it become these tokens."""
        ids: list[int] = []
        for part in self._added.split(text) if self._added else [text]:
            if part in self.added:
                ids.append(self.added[part])
                continue
            first, *rest = part.replace("\n", " \n").split(" ")
            try:
                found = list(chain.from_iterable(map(self._pieces.__getitem__, rest)))
                ids += self._spell(first) + found
            except LongSpaceError:
                ids += self._spell(part)
        return ids

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.labels.__getitem__, ids)).decode(errors="replace")


@lru_cache(maxsize=1)
def compiled(specification: str) -> MergeAutomaton:
    """The automaton, compiled once in each Python process."""
    return MergeAutomaton(specification)


def encode_documents(documents: DataFrame, tokenizer: str, decode: bool = False) -> DataFrame:
    """Encode whole texts with the byte-level BPE of the file ``tokenizer``, which only Spark's driver needs to reach.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id`` and ``ids`` for each row in
    any order, with ``decode`` also ``decoded``, the text that the ids spell. A null text is empty and has no ids.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = compiled(shared.value)
        for batch in slices(batches, "text"):
            ids = [automaton.encode(text or "") for text in batch.column(1).to_pylist()]
            columns = {"doc_id": batch.column(0), "ids": pa.array(ids, pa.list_(pa.int32()))}
            if decode:
                columns["decoded"] = pa.array(map(automaton.decode, ids), pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>" + ", decoded string" * decode)


def token_digests(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, to compare tokenizations cheaply."""
    return encode_documents(documents, tokenizer, decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of all documents under the byte-level vocabulary in the folder ``TOKENIZER_DIR``."""
    return token_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
