"""Find and hash the words of many texts at once with numpy, without an object for each word."""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import numpy as np

from labweave.llm.words import BASE, mix

#: Bytes hashed at once, unless one word is longer.
HASHED_BYTES = 2_000_000
A_TO_Z = np.arange(256) + 32 * ((np.arange(256) >= ord("A")) & (np.arange(256) <= ord("Z")))
#: A random number for each byte; A to Z share those of a to z.
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[A_TO_Z]


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ascending powers of ``BASE`` and of its inverse modulo 2**64."""
    both = []
    for factor in (BASE, pow(BASE, -1, 1 << 64)):
        powers = np.full(size, factor, dtype=np.uint64)
        powers[0] = 1
        both.append(np.cumprod(powers))
    return both[0], both[1]


def byte_set(signs: bytes) -> np.ndarray:
    """A table that is true for the given bytes."""
    table = np.zeros(256, dtype=bool)
    table[list(signs)] = True
    return table


def joined(texts: Iterable[bytes]) -> np.ndarray:
    """The texts one after another, each followed by a line end."""
    return np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)


def word_spans(data: np.ndarray, blanks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of bytes outside ``blanks`` start and end. ``data`` ends with a blank."""
    word = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(blanks[data], out=word[1:])
    edges = np.flatnonzero(word[1:] != word[:-1])
    return edges[::2], edges[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans, with A to Z read as lower case."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, origin + HASHED_BYTES, side="right")))
        size = int(ends[last - 1] - origin)
        powers, inverses = _powers(max(HASHED_BYTES, size) + 1)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data[origin : origin + size]] * powers[:size], out=sums[1:])
        begin, end = starts[first:last] - origin, ends[first:last] - origin
        hashes[first:last] = (sums[end] - sums[begin]) * inverses[begin]
        first = last
    return mix(hashes)
