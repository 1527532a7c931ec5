"""Keep the memory of tasks small after they end.

A Python worker waits for later tasks, often beside more workers than there are cores, and Arrow and the C library hold freed
memory for new objects.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

Work = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def return_freed() -> None:
    """Give freed memory back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)


def returns_memory(work: Work) -> Work:
    """``work`` for ``mapInArrow``, before and after which the worker gives freed memory back to the system."""

    @wraps(work)
    def run(batches: Iterator[pa.RecordBatch], **settings) -> Iterator[pa.RecordBatch]:
        return_freed()
        yield from work(batches, **settings)
        return_freed()

    return run
