"""Connected components of a link table of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labweave.llm.scratch import Scratch

#: A task ties so many links at once.
TIED_LINKS = 1_000_000


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The components of some links as stars: each node but the smallest of its component, and that smallest one."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, other = ends.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[one] != roots[other]).any():
        np.minimum.at(roots, np.maximum(roots[one], roots[other]), np.minimum(roots[one], roots[other]))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    tied = roots != np.arange(len(nodes))
    return nodes[tied], nodes[roots[tied]]


def _tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fewer links with the same components, from at most ``TIED_LINKS`` and a batch of them at once."""
    held, count = [], 0

    def tied() -> pa.RecordBatch:
        links = pa.Table.from_batches(held)
        found = stars(links.column("a").to_numpy(), links.column("b").to_numpy())
        return pa.RecordBatch.from_arrays([pa.array(ends, kind) for ends, kind in zip(found, links.schema.types, strict=True)], names=["a", "b"])

    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= TIED_LINKS:
            yield tied()
            held, count = [], 0
    if count:
        yield tied()


def connected_components(links: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """Link every node of ``links`` (``a``, ``b``; any order, repeats allowed) to the smallest node it can reach.

    Returns ``node`` and ``component`` for all nodes that aren't the smallest of their component; a node without links
    to others doesn't occur. Each task first ties the links it holds, which leaves few of them. Then star contraction: in turns, each node's larger neighbours and then its smaller ones are
    tied to its smallest neighbour, until only stars are left. Each turn is aggregations and joins, so neither a node
    with very many links nor a large component meets in one task.
    """
    ends = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    ends = ends.mapInArrow(_tie, ends.schema).distinct()
    current, written, before = scratch.keep(ends, f"{name}-0"), f"{name}-0", None
    turn = 0
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if not state[0] or state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.where("b > a").join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        tied = smaller.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        tied = tied.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
        turn += 1
        previous, written = written, f"{name}-{turn}"
        current, before = scratch.keep(tied, written), state
        scratch.drop(previous)
