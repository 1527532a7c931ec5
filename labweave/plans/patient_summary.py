"""One line per patient: orders, results, critical results, latest test and unpaid balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labweave.functions import norm_lower
from labweave.operators.joins import left_lookup
from labweave.plans.boards import CRITICAL_ROWS_SQL, critical_rows
from labweave.sources import read_table


def unpaid_by(invoices: DataFrame, key: str) -> DataFrame:
    """Exact unpaid total per value of ``key``."""
    return invoices.groupBy(F.col(key).alias("payer")).agg(F.sum(F.col("total").try_cast("decimal(38,10)")).alias("unpaid"))


def patient_summary(patients: DataFrame, orders: DataFrame, results: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each fact table is reduced to one row per account (or profile) before it is joined, so no patient multiplies rows.

    Facts belong to a patient by the account id. An invoice without one belongs to the patient with its profile id.
    Repeated order and result rows count once.
    """
    placed = orders.select("patient_user_id", "order_id").distinct().groupBy("patient_user_id").agg(F.count("order_id").alias("order_count"))
    # Copies of a result are combined first, which also spreads an account with very many of them.
    per_result = critical_rows(results).groupBy("patient_user_id", "result_id").agg(
        F.max("is_critical").alias("critical"), F.max("performed_at").alias("performed_at"))
    tested = per_result.groupBy("patient_user_id").agg(
        F.count("result_id").alias("result_count"),
        F.count_if(F.col("critical") & F.col("result_id").isNotNull()).alias("critical_results"),
        F.max("performed_at").alias("last_performed_at"),
    )
    unpaid = invoices.where(norm_lower("status") == "unpaid")
    by_account = unpaid_by(unpaid.where("patient_user_id IS NOT NULL"), "patient_user_id")
    by_profile = unpaid_by(unpaid.where("patient_user_id IS NULL AND patient_id IS NOT NULL"), "patient_id")

    rows = left_lookup(patients.select("patient_id", "user_id"), placed, "user_id", "patient_user_id")
    rows = left_lookup(rows, tested, "user_id", "patient_user_id")
    rows = left_lookup(rows, by_account, "user_id", "payer").withColumnRenamed("unpaid", "account_unpaid")
    rows = left_lookup(rows, by_profile, "patient_id", "payer")
    owed = sum(F.coalesce(c, F.lit(0).cast("decimal(38,10)")) for c in ("account_unpaid", "unpaid"))
    return rows.fillna(0, ["order_count", "result_count", "critical_results"]).select(
        "patient_id", "user_id", "order_count", "result_count", "critical_results", "last_performed_at",
        F.bround(owed, 2).cast("decimal(18,2)").alias("unpaid_total"),
    )


def run_patient_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return patient_summary(*[read_table(spark, base_dir, name) for name in ("lab_patients", "lab_orders", "lab_results", "lab_invoices")])


PATIENT_SUMMARY_SQL = CRITICAL_ROWS_SQL + r"""
SELECT p.patient_id, p.user_id,
       (SELECT count(DISTINCT order_id) FROM lab_orders o WHERE o.patient_user_id = p.user_id) AS order_count,
       (SELECT count(DISTINCT result_id) FROM c WHERE c.patient_user_id = p.user_id) AS result_count,
       (SELECT count(DISTINCT result_id) FROM c WHERE c.patient_user_id = p.user_id AND is_critical) AS critical_results,
       (SELECT max(performed_at) FROM c WHERE c.patient_user_id = p.user_id) AS last_performed_at,
       (SELECT round_even(coalesce(sum(CAST(i.total AS DECIMAL(38,10))), 0), 2) FROM lab_invoices i
        WHERE lower(regexp_replace(i.status, '^\s+|\s+$', '', 'g')) = 'unpaid'
          AND (i.patient_user_id = p.user_id OR (i.patient_user_id IS NULL AND i.patient_id = p.patient_id))) AS unpaid_total
FROM lab_patients p
"""
