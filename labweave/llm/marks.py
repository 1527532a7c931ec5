"""Mark hashes in a table of bits that has one size, whatever the size of the input, so it can be sent to all tasks.

When the table fills up, more hashes look marked that aren't; one that was marked always does. It narrows down what is then
counted or compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = 1 << 27


def mark(hashes: DataFrame) -> np.ndarray:
    """A table with the bits of all hashes set; ``hashes`` has one column of longs."""
    at = F.col(hashes.columns[0]).bitwiseAND(MARKS - 1)
    slots = hashes.select(F.shiftright(at, 6).alias("slot"), F.expr("1L").alias("one"), (at % 64).cast("int").alias("bit"))
    found = slots.groupBy("slot").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits")).toArrow()
    marks = np.zeros(MARKS // 64, dtype=np.uint64)
    marks[found.column("slot").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return marks


def marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes & np.uint64(MARKS - 1)
    return (marks[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def where_marked(table: DataFrame, marks: Broadcast, hashes: Column, wanted: bool = True) -> DataFrame:
    """The rows whose hash looks marked, or with ``wanted`` false all others. Only the hashes are sent to Python."""

    @F.arrow_udf("boolean")
    def look_up(values: pa.Array) -> pa.Array:
        return pa.array(marked(marks.value, values.to_numpy(zero_copy_only=False).view(np.uint64)))

    return table.where(look_up(hashes) == F.lit(wanted))
