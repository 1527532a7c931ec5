"""Vectorised word work for tasks: texts to word hashes and rolling sequence hashes.

A word is a run of characters other than the ASCII white space ``\\x20 \\x09-\\x0D``. Hashes are 64-bit; a sequence of words
has the polynomial hash ``sum(hash(word[i]) * BASE**i)`` modulo 2**64, mixed at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
#: A task holds the word list of at most so many bytes of text at once, or of one text.
SLICE_BYTES = 4_000_000
#: A word cache is emptied at this size, so that a task's memory doesn't grow with its input.
CACHED_WORDS = 400_000


class WordHashes(dict):
    """Word (bytes) to its 64-bit hash, computed at first sight."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds about ``limit`` bytes at most, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary())
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts_of(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """UTF-8 texts of a batch; a null text is empty."""
    values = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary())
    return [text or b"" for text in values.to_pylist()]


def hash_words(texts: list[bytes], cache: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts one after another, and where each text starts (with the end as last entry)."""
    lists = [text.split() for text in texts]  # bytes.split() splits at the ASCII white space alone
    starts = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(words) for words in lists], out=starts[1:])
    hashes = np.empty(starts[-1], dtype=np.uint64)
    for words, start in zip(lists, starts[:-1], strict=True):
        hashes[start : start + len(words)] = cache.of(words)
    return hashes, starts


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit over all others."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of ``width`` consecutive words from each position; shorter than ``hashes`` by ``width - 1``.

    Sums over powers of two are doubled, so the work is logarithmic in ``width`` for each word.
    """
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total, done, part, size = np.zeros(count, dtype=np.uint64), 0, hashes, 1
    while True:
        if width & size:
            total += part[done : done + count] * np.uint64(pow(BASE, done, 1 << 64))
            done += size
        if done == width:
            return mix(total)
        part = part[: len(part) - size] + part[size:] * np.uint64(pow(BASE, size, 1 << 64))
        size *= 2
