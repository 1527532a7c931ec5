"""Data-quality checks: declared constraints found as violation rows.

Parquet tables enforce no keys, NOT NULL or foreign keys, so the checks
compute the violations instead: a grouped count for repeated keys, one
aggregate for NULL counts, an anti-join for dangling references and a
filter for over-long text. Every check returns rows of the same shape.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VIOLATION_COLUMNS = ["table_name", "check_name", "key_value", "row_count"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def repeated_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """One row per non-NULL key value found in more than one row."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("row_count")).where(
        F.col("row_count") > 1
    ).select(F.lit(table).alias("table_name"), F.lit("primary_key").alias("check_name"),
             F.col(key).cast("string").alias("key_value"), "row_count")


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row per listed column that holds NULLs, with the NULL row count (one scan)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(f"not_null:{c}").alias("check_name"), F.col(c).alias("row_count")) for c in columns
    ])).alias("v")).select("v.*")
    return stacked.where(F.col("row_count") > 0).select(
        F.lit(table).alias("table_name"), "check_name", F.lit(None).cast("string").alias("key_value"), "row_count")


def dangling_references(child: DataFrame, table: str, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """One row per non-NULL foreign key value absent from the parent, with its child rows.

    Child rows are first reduced to one row per key value, so the anti-join
    shuffles distinct keys only.
    """
    per_key = child.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("row_count"))
    parents = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull())
    missing = per_key.join(parents, per_key[fk] == parents["_pk"], "left_anti")
    return missing.select(F.lit(table).alias("table_name"), F.lit(f"foreign_key:{fk}").alias("check_name"),
                          F.col(fk).cast("string").alias("key_value"), "row_count")


def over_length(df: DataFrame, table: str, key: str, limits: dict[str, int]) -> DataFrame:
    """One row per row and column whose text is longer than its declared width."""
    checks = F.array(*[
        F.when(F.char_length(c) > n, F.lit(f"max_length:{c}")) for c, n in limits.items()
    ])
    flagged = df.select(F.col(key).cast("string").alias("key_value"), F.explode(checks).alias("check_name"))
    return flagged.where(F.col("check_name").isNotNull()).select(
        F.lit(table).alias("table_name"), "check_name", "key_value", F.lit(1).cast("long").alias("row_count"))


def constraint_violations(orders: DataFrame, results: DataFrame, invoices: DataFrame,
                          test_types: DataFrame, students: DataFrame,
                          student_widths: dict[str, int]) -> DataFrame:
    """All violations of the lab tables' declared constraints."""
    return _union([
        repeated_keys(orders, "lab_orders", "order_id"),
        repeated_keys(results, "lab_results", "result_id"),
        repeated_keys(invoices, "lab_invoices", "invoice_id"),
        repeated_keys(test_types, "test_types", "test_type_id"),
        null_counts(orders, "lab_orders", ["patient_user_id", "ordered_at", "status"]),
        null_counts(results, "lab_results", ["order_id", "test_name", "performed_at"]),
        dangling_references(results, "lab_results", "order_id", orders, "order_id"),
        over_length(students, "students", "id", student_widths),
    ])
