"""Archive maintenance and constraint checks over the lab tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labweave.functions import parse_number
from labweave.operators.keyed import pick_per_key
from labweave.operators.quality import constraint_violations
from labweave.operators.tables import GrowingTable
from labweave.plans.students import MAX_LENGTHS
from labweave.schemas import ARCHIVED_RESULTS
from labweave.session import new_run_dir
from labweave.sources import read_table
from labweave.sources.published import publish

ARCHIVE_NOW = dt.datetime(2026, 3, 1, 0, 0, 0)
ARCHIVE_NOT_NULL = ["result_id", "order_id", "test_name", "performed_at", "archived_at"]


def results_to_archive(results: DataFrame, archived: DataFrame, now: dt.datetime = ARCHIVE_NOW) -> DataFrame:
    """One archive row per result id not yet archived, from one of its rows.

    Rows that would break the archive's NOT NULL columns are rejected before
    a copy is chosen; the value is rounded half-up to cents, NULL when not
    numeric or too large for decimal(10,2).
    """
    archived_ids = archived.select(F.col("result_id").alias("_a_id"))
    candidates = results.where(
        F.col("result_id").isNotNull() & F.col("order_id").isNotNull()
        & F.col("test_name").isNotNull() & F.col("performed_at").isNotNull()
    ).select(
        "result_id", "order_id", "test_name",
        F.round(parse_number("value").try_cast("decimal(38,10)"), 2).try_cast("decimal(10,2)").alias("value"),
        "unit", "flag", "performed_at",
        F.col("doctor_reviewed_by").cast("string").alias("doctor_reviewed_by"),
        F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz").alias("archived_at"),
    )
    new = candidates.join(archived_ids, candidates["result_id"] == archived_ids["_a_id"], "left_anti")
    rest = [c for c in new.columns if c != "result_id"]
    return pick_per_key(new, ["result_id"], [F.struct(*rest)]).select(*[f.name for f in ARCHIVED_RESULTS.fields])


def archive_new_results(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        now: dt.datetime = ARCHIVE_NOW) -> DataFrame:
    """Add the results that aren't archived yet to the archive and return the grown archive.

    New rows are added as files of their own. Another run on the same folder adds only what is new since then.
    """
    out_dir = out_dir or new_run_dir(spark, "archive")
    added = GrowingTable(spark, out_dir, "newly_archived", ARCHIVED_RESULTS)
    added.create_if_absent()
    before = read_table(spark, base_dir, "archived_results").unionByName(added.read())
    staged = publish(results_to_archive(read_table(spark, base_dir, "lab_results"), before, now), f"{out_dir}/to_archive")
    if not staged.where(" OR ".join(f"{c} IS NULL" for c in ARCHIVE_NOT_NULL)).isEmpty():
        raise ValueError("rows breaking the archive's NOT NULL columns")
    added.append(staged)
    return read_table(spark, base_dir, "archived_results").unionByName(added.read())


def run_constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    t = {n: read_table(spark, base_dir, n) for n in ("lab_orders", "lab_results", "lab_invoices", "test_types", "students")}
    return constraint_violations(t["lab_orders"], t["lab_results"], t["lab_invoices"], t["test_types"],
                                 t["students"], MAX_LENGTHS)


CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'lab_orders' AS table_name, 'primary_key' AS check_name, CAST(order_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM lab_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'lab_results', 'primary_key', CAST(result_id AS VARCHAR), count(*) FROM lab_results
WHERE result_id IS NOT NULL GROUP BY result_id HAVING count(*) > 1
UNION ALL SELECT 'lab_invoices', 'primary_key', CAST(invoice_id AS VARCHAR), count(*) FROM lab_invoices
WHERE invoice_id IS NOT NULL GROUP BY invoice_id HAVING count(*) > 1
UNION ALL SELECT 'test_types', 'primary_key', CAST(test_type_id AS VARCHAR), count(*) FROM test_types
WHERE test_type_id IS NOT NULL GROUP BY test_type_id HAVING count(*) > 1
UNION ALL SELECT * FROM (
  SELECT 'lab_orders', 'not_null:patient_user_id', NULL, count(*) FILTER (WHERE patient_user_id IS NULL) AS n FROM lab_orders
  UNION ALL SELECT 'lab_orders', 'not_null:ordered_at', NULL, count(*) FILTER (WHERE ordered_at IS NULL) FROM lab_orders
  UNION ALL SELECT 'lab_orders', 'not_null:status', NULL, count(*) FILTER (WHERE status IS NULL) FROM lab_orders
  UNION ALL SELECT 'lab_results', 'not_null:order_id', NULL, count(*) FILTER (WHERE order_id IS NULL) FROM lab_results
  UNION ALL SELECT 'lab_results', 'not_null:test_name', NULL, count(*) FILTER (WHERE test_name IS NULL) FROM lab_results
  UNION ALL SELECT 'lab_results', 'not_null:performed_at', NULL, count(*) FILTER (WHERE performed_at IS NULL) FROM lab_results
) WHERE n > 0
UNION ALL SELECT 'lab_results', 'foreign_key:order_id', CAST(order_id AS VARCHAR), count(*) FROM lab_results r
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lab_orders o WHERE o.order_id = r.order_id) GROUP BY order_id
UNION ALL SELECT 'students', 'max_length:name', CAST(id AS VARCHAR), 1 FROM students WHERE length(name) > 50
UNION ALL SELECT 'students', 'max_length:lastname', CAST(id AS VARCHAR), 1 FROM students WHERE length(lastname) > 50
UNION ALL SELECT 'students', 'max_length:grade', CAST(id AS VARCHAR), 1 FROM students WHERE length(grade) > 10
UNION ALL SELECT 'students', 'max_length:major', CAST(id AS VARCHAR), 1 FROM students WHERE length(major) > 100
"""
