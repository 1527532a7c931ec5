"""A manifest of a dataset: one digest for all of it, and a proof for every row that the row belongs to it.

Rows are leaves of a hash tree in which each node has up to three children. The rows of a source form a tree in the order of
their ids, and the roots of the sources form the tree of the dataset. Siblings are read by window functions at fixed
offsets: the node at a level is kept on the first row below it, so the next node's row is always ``3 ** level`` rows on.
Everything is column expressions and SQL operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labweave.llm.scratch import Scratch

CHILDREN = 3
#: So many levels are climbed in one window, which then holds ``CHILDREN ** LEVELS`` rows at most.
LEVELS = 6
BLOCK = CHILDREN**LEVELS
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
NO_SIBLINGS = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row's values, each with its length in bytes before it, so that no two rows are written alike."""
    texts = [value.cast("string") for value in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts])


def number_rows(rows: DataFrame, order: list[str], scratch: Scratch, name: str) -> DataFrame:
    """Add ``at``, the place of each row in its ``tree`` from 0, and ``size``, the rows of that tree.

    Rows are sorted by ranges over all tasks. Places follow from the rows that a tree has in earlier ranges, so a large
    tree is never ordered in one task.
    """
    by = [F.asc_nulls_first(column) for column in ("tree", *order)]
    placed = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("line", F.monotonically_increasing_id())
    placed = scratch.keep(placed, f"{name}-sorted").withColumn("task", F.shiftright("line", 33))
    parts = placed.groupBy("tree", "task").agg(F.min("line").alias("first"), F.count("*").alias("held"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("held").over(tree.orderBy("task")) - F.col("held")
    parts = parts.select("tree", "task", (earlier - F.col("first")).alias("shift"), F.sum("held").over(tree).alias("size"))
    joined = placed.join(scratch.keep(parts, f"{name}-parts"), ["tree", "task"])
    return joined.withColumn("at", F.col("line") + F.col("shift")).drop("line", "task", "shift")


def climb(nodes: DataFrame, largest: int, scratch: Scratch, name: str) -> DataFrame:
    """Add ``path``, the siblings of each node and of its ancestors from the bottom up, and ``top``, the root of its tree.

    ``nodes`` has ``tree``, ``at``, ``size`` and ``node``, a digest; ``largest`` is the greatest ``size``. Other columns stay.
    """
    if largest <= 1:
        return nodes.withColumns({"path": F.array().cast(NO_SIBLINGS), "top": F.col("node")})
    block = Window.partitionBy("tree", "block").orderBy("at")
    rows = nodes.withColumns({"block": F.floor(F.col("at") / BLOCK), "own": F.col("node")})
    for level in range(LEVELS):
        step = CHILDREN**level
        rows = rows.withColumns(
            {
                "before_2": F.lag("own", 2 * step).over(block),
                "before_1": F.lag("own", step).over(block),
                "after_1": F.coalesce(F.lead("own", step).over(block), F.lit("")),
                "after_2": F.coalesce(F.lead("own", 2 * step).over(block), F.lit("")),
            }
        )
        slot = F.floor(F.col("at") / step) % CHILDREN
        left = F.when(slot == 0, "").when(slot == 1, F.col("before_1")).otherwise(F.concat("before_2", "before_1"))
        right = F.when(slot == 0, F.concat("after_1", "after_2")).when(slot == 1, F.col("after_1")).otherwise("")
        several = F.col("size") > step
        here = F.col("at") % step == 0
        parent = F.when(several, digest(F.col("own"), F.col("after_1"), F.col("after_2"))).otherwise(F.col("own"))
        rows = rows.withColumns(
            {f"beside_{level}": F.when(here & several, F.struct(left.alias("left"), right.alias("right"))), "own": F.when(F.col("at") % (CHILDREN * step) == 0, parent)}
        )
    # the node above a row is kept on the last row so far that has one at that level
    beside = [F.last(f"beside_{level}", ignorenulls=True).over(block.rowsBetween(Window.unboundedPreceding, 0)) for level in range(LEVELS)]
    climbed = scratch.keep(rows.select(*nodes.columns, "block", "own", F.array_compact(F.array(*beside)).alias("steps")), name)
    parents = climbed.where(F.col("at") % BLOCK == 0).select(
        "tree", F.col("block").alias("at"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("own").alias("node")
    )
    above = climb(parents, -(-largest // BLOCK), scratch, f"{name}-up").select("tree", F.col("at").alias("block"), "path", "top")
    joined = climbed.join(scratch.keep(above, f"{name}-above"), ["tree", "block"])
    return joined.select(*nodes.columns, F.concat("steps", "path").alias("path"), "top")


def build_manifest(documents: DataFrame, received_text: str = "text") -> DataFrame:
    """Digests and proofs of all documents, and a check of the texts in ``received_text`` against them.

    ``documents`` has the columns ``COLUMNS``; of others only ``received_text`` is read, the text as it arrived elsewhere.
    Returns for each row ``doc_id``, ``leaf`` (its digest), ``subroot`` (of its source), ``root`` (of the dataset), ``path``
    (the siblings to the left and right of each node from the leaf to the root), ``proof_sha256`` (digest of the path),
    ``folded_root`` (the root that the received text leads to) and ``verified``.

    Nulls are values of their own, and documents without a source form the first tree. A source with one document has its
    leaf as root. Repeated rows are leaves side by side; equal ids are ordered by their digests. An empty table gives an
    empty manifest.
    """
    scratch = Scratch(documents.sparkSession, "manifest")
    values = [F.col(column) for column in COLUMNS]
    leaves = documents.select(
        "doc_id",
        # a first letter keeps null apart from the empty text and sorts it first
        F.coalesce(F.concat(F.lit("s"), "source"), F.lit("n")).alias("tree"),
        row_digest(*values).alias("node"),
        row_digest(*values[:-1], F.col(received_text)).alias("received"),
    )
    numbered = number_rows(scratch.keep(leaves, "leaves"), ["doc_id", "node"], scratch, "rows")
    largest = numbered.agg(F.max("size")).first()[0] or 0
    in_source = climb(numbered, largest, scratch, "documents")
    sources = in_source.where("at = 0").select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), F.col("top").alias("node"))
    sources = number_rows(scratch.keep(sources, "subroots"), ["source_tree"], scratch, "sources")
    above = climb(sources, sources.count(), scratch, "dataset")
    above = scratch.keep(above.select(F.col("source_tree").alias("tree"), F.col("path").alias("path_above"), F.col("top").alias("root")), "roots")
    joined = in_source.join(above, "tree").withColumn("path", F.concat("path", "path_above"))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    folded = F.aggregate("path", F.col("received"), lambda node, step: digest(step["left"], node, step["right"]))
    proven = joined.select("doc_id", F.col("node").alias("leaf"), F.col("top").alias("subroot"), "root", "path", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"))
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))
