"""The enriched lab model: orders, results and invoices with names from the
catalogue and the accounts.

Join strategy: staff (doctors, nurses) and the test catalogue are small and
broadcast after a bounded size check; patient accounts and orders grow with
the data and are joined by shuffle, with NULL keys kept out of the shuffle.
Skewed keys (one doctor placing a third of the orders, the administrator
performing a tenth of the results) only ever meet broadcast lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labweave.functions import month_text
from labweave.operators.joins import left_lookup
from labweave.plans.clean import (
    accounts_in_role,
    clean_invoices,
    clean_results,
    clean_users,
    test_catalog,
)
from labweave.sources import read_table

STAFF_MAX_ROWS = 100_000
CATALOG_MAX_ROWS = 100_000


def _role_lookup(users: DataFrame, role: str, key: str, name: str, username: str | None = None) -> DataFrame:
    accounts = accounts_in_role(users, role)
    cols = [F.col("user_id").alias(key), F.col("display_name").alias(name)]
    if username:
        cols.append(F.col("username").alias(username))
    return accounts.select(cols)


def enrich_orders(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders with the ordering doctor's and the patient's display names and usernames.

    Only 'doc' accounts count as doctors and only 'patient' accounts as
    patients; unmatched or NULL ids give NULL names.
    """
    doctors = _role_lookup(users, "doctor", "_doctor_id", "ordering_doctor_name", "ordering_doctor_username")
    patients = _role_lookup(users, "patient", "_patient_id", "patient_name", "patient_username")
    base = orders.select("order_id", "patient_user_id", "ordered_by_doctor_id", "ordered_at", "priority", "status")
    with_doctor = left_lookup(base, doctors, "ordered_by_doctor_id", "_doctor_id", broadcast_max_rows=STAFF_MAX_ROWS)
    return left_lookup(with_doctor, patients, "patient_user_id", "_patient_id")


def enrich_results(results: DataFrame, test_types: DataFrame, users: DataFrame, orders: DataFrame) -> DataFrame:
    """Cleaned results with catalogue name, unit and type, performing nurse,
    reviewing doctor, and the matched order's doctor, priority, status and names.

    A result matching k order rows appears k times; with none, once.
    """
    catalog = test_types.where(F.col("test_type_id").isNotNull()).select(
        F.col("test_type_id").alias("_tt_id"), "name",
        F.col("unit").alias("unit_catalog"), F.col("result_type").alias("result_type_catalog"),
    )
    nurses = _role_lookup(users, "nurse", "_nurse_id", "nurse_name")
    doctors = _role_lookup(users, "doctor", "_reviewer_id", "reviewing_doctor_name")
    order_side = enrich_orders(orders, users).select(
        F.col("order_id").alias("_o_order_id"), "ordered_by_doctor_id", "priority",
        F.col("status").alias("order_status"), "ordering_doctor_name", "patient_name",
    )
    r = clean_results(results).select(
        "result_id", "order_id", "test_type_id", "performed_by", "doctor_reviewed_by", "flag",
        "numeric_value", "is_published", "hours_to_review", "hours_to_publish",
    )
    r = left_lookup(r, catalog, "test_type_id", "_tt_id", broadcast_max_rows=CATALOG_MAX_ROWS)
    r = left_lookup(r, nurses, "performed_by", "_nurse_id", broadcast_max_rows=STAFF_MAX_ROWS)
    r = left_lookup(r, doctors, "doctor_reviewed_by", "_reviewer_id", broadcast_max_rows=STAFF_MAX_ROWS)
    return left_lookup(r, order_side, "order_id", "_o_order_id")


def enrich_invoices(invoices: DataFrame, users: DataFrame) -> DataFrame:
    """Cleaned invoices with the paying patient account's display name and username."""
    patients = _role_lookup(users, "patient", "_patient_id", "patient_name", "patient_username")
    inv = clean_invoices(invoices).select(
        "invoice_id", "patient_key", "total", "status", "created_at", "paid_at", "days_to_pay"
    )
    return left_lookup(inv, patients, "patient_key", "_patient_id")


@dataclass
class LabModel:
    """The cleaned and enriched lab tables, as DataFrames."""

    users: DataFrame
    orders: DataFrame
    results: DataFrame
    invoices: DataFrame
    test_types: DataFrame
    doctors: DataFrame
    nurses: DataFrame
    patients: DataFrame

    def frames(self) -> dict[str, DataFrame]:
        return {k: getattr(self, k) for k in self.__dataclass_fields__}


def build_model(users: DataFrame, orders: DataFrame, results: DataFrame, invoices: DataFrame,
                test_types: DataFrame) -> LabModel:
    """Clean every table and enrich orders, results and invoices; nothing runs yet."""
    return LabModel(
        users=clean_users(users),
        orders=enrich_orders(orders, users).withColumn("order_month", month_text("ordered_at")),
        results=enrich_results(results, test_types, users, orders),
        invoices=enrich_invoices(invoices, users),
        test_types=test_catalog(test_types),
        doctors=accounts_in_role(users, "doctor"),
        nurses=accounts_in_role(users, "nurse"),
        patients=accounts_in_role(users, "patient"),
    )


def read_model_inputs(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    names = ["lab_users", "lab_orders", "lab_results", "lab_invoices", "test_types"]
    return {n: read_table(spark, base_dir, n) for n in names}


def run_enrich_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich_orders(read_table(spark, base_dir, "lab_orders"), read_table(spark, base_dir, "lab_users"))


def run_enrich_results(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_model_inputs(spark, base_dir)
    return enrich_results(t["lab_results"], t["test_types"], t["lab_users"], t["lab_orders"])


def run_enrich_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich_invoices(read_table(spark, base_dir, "lab_invoices"), read_table(spark, base_dir, "lab_users"))


_WS = r"'^\s+|\s+$'"
_DISPLAY = (
    f"CASE WHEN regexp_replace(concat_ws(' ', regexp_replace(coalesce(first_name, ''), {_WS}, '', 'g'), "
    f"regexp_replace(coalesce(last_name, ''), {_WS}, '', 'g')), {_WS}, '', 'g') = '' THEN username ELSE "
    f"regexp_replace(concat_ws(' ', regexp_replace(coalesce(first_name, ''), {_WS}, '', 'g'), "
    f"regexp_replace(coalesce(last_name, ''), {_WS}, '', 'g')), {_WS}, '', 'g') END"
)
ROLE_VIEWS_SQL = f"""
doctors AS (SELECT user_id, username, {_DISPLAY} AS display_name FROM lab_users WHERE starts_with(username, 'doc')),
nurses AS (SELECT user_id, username, {_DISPLAY} AS display_name FROM lab_users WHERE starts_with(username, 'nurse')),
patients AS (SELECT user_id, username, {_DISPLAY} AS display_name FROM lab_users WHERE starts_with(username, 'patient'))
"""

ENRICH_ORDERS_SQL = f"""
WITH {ROLE_VIEWS_SQL}
SELECT o.order_id, o.patient_user_id, o.ordered_by_doctor_id, o.ordered_at, o.priority, o.status,
       d.display_name AS ordering_doctor_name, d.username AS ordering_doctor_username,
       p.display_name AS patient_name, p.username AS patient_username
FROM lab_orders o
LEFT JOIN doctors d ON o.ordered_by_doctor_id = d.user_id
LEFT JOIN patients p ON o.patient_user_id = p.user_id
"""

ENRICH_RESULTS_SQL = f"""
WITH {ROLE_VIEWS_SQL},
eo AS (
  SELECT o.order_id, o.ordered_by_doctor_id, o.priority, o.status AS order_status,
         d.display_name AS ordering_doctor_name, p.display_name AS patient_name
  FROM lab_orders o
  LEFT JOIN doctors d ON o.ordered_by_doctor_id = d.user_id
  LEFT JOIN patients p ON o.patient_user_id = p.user_id),
r AS (
  SELECT result_id, order_id, test_type_id, performed_by, doctor_reviewed_by, flag,
    CASE WHEN regexp_full_match(regexp_replace(value, {_WS}, '', 'g'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(value, {_WS}, '', 'g') AS DOUBLE) END AS numeric_value,
    coalesce(lower(publish_status) = 'published', false) OR published_at IS NOT NULL AS is_published,
    (epoch_us(doctor_reviewed_at) - epoch_us(performed_at)) / 3600000000.0 AS hours_to_review,
    (epoch_us(published_at) - epoch_us(performed_at)) / 3600000000.0 AS hours_to_publish
  FROM lab_results)
SELECT r.*, t.name, t.unit AS unit_catalog, t.result_type AS result_type_catalog,
       n.display_name AS nurse_name, d.display_name AS reviewing_doctor_name,
       eo.ordered_by_doctor_id, eo.priority, eo.order_status, eo.ordering_doctor_name, eo.patient_name
FROM r
LEFT JOIN test_types t ON r.test_type_id = t.test_type_id
LEFT JOIN nurses n ON r.performed_by = n.user_id
LEFT JOIN doctors d ON r.doctor_reviewed_by = d.user_id
LEFT JOIN eo ON r.order_id = eo.order_id
"""

ENRICH_INVOICES_SQL = f"""
WITH {ROLE_VIEWS_SQL}
SELECT i.invoice_id, coalesce(i.patient_user_id, i.patient_id) AS patient_key, i.total, i.status,
       i.created_at, i.paid_at, (epoch_us(i.paid_at) - epoch_us(i.created_at)) / 86400000000.0 AS days_to_pay,
       p.display_name AS patient_name, p.username AS patient_username
FROM lab_invoices i LEFT JOIN patients p ON coalesce(i.patient_user_id, i.patient_id) = p.user_id
"""


def lab_star_model(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the model and persist its eight tables as Parquet under ``out_dir``.

    Returns one row per persisted table with its row count, read back from
    what was written.
    """
    from labweave.session import new_run_dir

    out_dir = out_dir or new_run_dir(spark, "lab_model")
    t = read_model_inputs(spark, base_dir)
    model = build_model(t["lab_users"], t["lab_orders"], t["lab_results"], t["lab_invoices"], t["test_types"])
    counts = []
    for name, frame in model.frames().items():
        path = f"{out_dir}/{name}"
        frame.write.parquet(path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(path).alias("location")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
