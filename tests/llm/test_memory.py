"""Tasks leave no freed memory behind in their worker."""

from __future__ import annotations

import resource
import sys
from pathlib import Path

import pyarrow as pa
import pytest

from labweave.llm.memory import returns_memory


@pytest.mark.skipif(sys.platform != "linux", reason="reads /proc")
def test_freed_memory_goes_back_to_the_system():
    def resident() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * resource.getpagesize()

    kept = []

    @returns_memory
    def work(batches):
        for batch in batches:
            objects = [bytes(1000) for _ in range(100_000)]
            kept.append(objects[-1])  # lies behind the others, which are freed
            yield batch

    before = resident()
    assert len(list(work(iter([pa.RecordBatch.from_pydict({"a": [1]})])))) == 1
    assert resident() - before < 30_000_000
