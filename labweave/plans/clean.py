"""Entity cleaners: typed, normalised views of the raw lab tables.

Each cleaner is one narrow projection, fused by Spark into the scan's
whole-stage code; none of them shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labweave.functions import (
    days_between,
    display_name,
    full_name,
    hours_between,
    month_text,
    norm_lower,
    parse_number,
    strip_ws,
)
from labweave.plans.errors import ValidationError
from labweave.schemas import RESULT_OWN_COLUMNS
from labweave.sources import read_table


def clean_users(users: DataFrame) -> DataFrame:
    """Accounts with ``full_name`` (stripped first and last name) and ``display_name``
    (the full name, else the username)."""
    return users.withColumns({
        "full_name": full_name("first_name", "last_name"),
        "display_name": display_name("first_name", "last_name", "username"),
    })


def clean_orders(orders: DataFrame) -> DataFrame:
    """Orders with stripped, lower-cased status and priority and the 'yyyy-MM' order month."""
    return orders.withColumns({
        "priority": norm_lower("priority"),
        "status": norm_lower("status"),
        "order_month": month_text("ordered_at"),
    })


def is_published(publish_status="publish_status", published_at="published_at"):
    """Published when the status lower-cased (not stripped) is 'published' or a
    publication time is set; never NULL."""
    by_status = F.coalesce(F.lower(F.col(publish_status)) == "published", F.lit(False))
    return by_status | F.col(published_at).isNotNull()


def clean_results(results: DataFrame) -> DataFrame:
    """The feed's own result columns plus ``numeric_value``, review and publish
    hours (signed, from performance) and ``is_published``."""
    return results.select(
        *RESULT_OWN_COLUMNS,
        parse_number("value").alias("numeric_value"),
        hours_between("performed_at", "doctor_reviewed_at").alias("hours_to_review"),
        hours_between("performed_at", "published_at").alias("hours_to_publish"),
        is_published().alias("is_published"),
    )


def clean_invoices(invoices: DataFrame) -> DataFrame:
    """Invoices with the payer key (account id, else profile id) and signed days to pay."""
    return invoices.select(
        "invoice_id", "patient_user_id", "patient_id",
        F.coalesce("patient_user_id", "patient_id").alias("patient_key"),
        "total", "status", "created_at", "paid_at",
        days_between("created_at", "paid_at").alias("days_to_pay"),
    )


def test_catalog(test_types: DataFrame) -> DataFrame:
    """Catalogue lookup: rows with an id, stripped name (the id as text when blank)."""
    name = strip_ws("name")
    return test_types.where(F.col("test_type_id").isNotNull()).select(
        "test_type_id",
        F.when(name.isNull() | (name == ""), F.col("test_type_id").cast("string")).otherwise(name).alias("name"),
        "unit", "result_type", "normal_min", "normal_max", "critical_min", "critical_max",
    )


ROLE_PREFIXES = (("doc", "doctor"), ("nurse", "nurse"), ("patient", "patient"))


# Roles that orders and tests are handed out to.
STAFF_GROUPS = ("doctor", "nurse")


def staff_roles(users: DataFrame) -> DataFrame:
    """Accounts split into doctors, nurses and patients, with their ``role_group``.

    The raw username decides ('doc', 'nurse', 'patient' prefixes, case-sensitive);
    the role column is ignored.
    """
    group = F.lit(None).cast("string")
    for prefix, name in reversed(ROLE_PREFIXES):
        group = F.when(F.col("username").startswith(prefix), F.lit(name)).otherwise(group)
    return users.select(
        "user_id", "username",
        display_name("first_name", "last_name", "username").alias("display_name"),
        group.alias("role_group"),
    ).where(F.col("role_group").isNotNull())


def staff_accounts(users: DataFrame) -> DataFrame:
    """Doctors and nurses by the role column. Case is ignored but padding isn't: 'doctor ' is another role."""
    return users.withColumn("role_group", F.lower("role")).where(F.col("role_group").isin(*STAFF_GROUPS))


def staff_by_role(users: DataFrame) -> DataFrame:
    """Doctors and nurses as the role column names them, whatever their usernames.

    Fails when there is no doctor or no nurse, since orders and tests could then not be handed out.
    """
    staff = staff_accounts(users)
    found = {row["role_group"] for row in staff.select("role_group").distinct().collect()}
    missing = [name for name in STAFF_GROUPS if name not in found]
    if missing:
        raise ValidationError(f"no account has the role {' or '.join(missing)}")
    return staff.select("user_id", "username", display_name("first_name", "last_name", "username").alias("display_name"), "role_group")


def accounts_in_role(users: DataFrame, role_group: str) -> DataFrame:
    """user_id, username and display_name of the accounts of one role group."""
    return staff_roles(users).where(F.col("role_group") == role_group).drop("role_group")


def run_clean_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_users(read_table(spark, base_dir, "lab_users"))


def run_clean_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_orders(read_table(spark, base_dir, "lab_orders"))


def run_clean_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_results(read_table(spark, base_dir, "lab_results"))


def run_clean_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_invoices(read_table(spark, base_dir, "lab_invoices"))


def run_test_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return test_catalog(read_table(spark, base_dir, "test_types"))


def run_staff_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    return staff_roles(read_table(spark, base_dir, "lab_users"))


def run_staff_by_role(spark: SparkSession, base_dir: str) -> DataFrame:
    return staff_by_role(read_table(spark, base_dir, "lab_users"))


# Reference SQL (DuckDB) for the cleaners, over views named like the tables.
_WS = r"'^\s+|\s+$'"

CLEAN_USERS_SQL = f"""
WITH n AS (
  SELECT *, regexp_replace(concat_ws(' ',
      regexp_replace(coalesce(first_name, ''), {_WS}, '', 'g'),
      regexp_replace(coalesce(last_name, ''), {_WS}, '', 'g')), {_WS}, '', 'g') AS full_name
  FROM lab_users)
SELECT user_id, first_name, last_name, username, role, status, created_at, updated_at,
       full_name, CASE WHEN full_name = '' THEN username ELSE full_name END AS display_name
FROM n
"""

CLEAN_ORDERS_SQL = f"""
SELECT order_id, patient_user_id, ordered_by_doctor_id, ordered_at,
       lower(regexp_replace(priority, {_WS}, '', 'g')) AS priority,
       lower(regexp_replace(status, {_WS}, '', 'g')) AS status,
       notes, strftime(ordered_at, '%Y-%m') AS order_month
FROM lab_orders
"""

NUMERIC_VALUE_SQL = (
    r"CASE WHEN regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), "
    r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') "
    r"THEN TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE) END"
)

CLEAN_RESULTS_SQL = f"""
SELECT result_id, order_id, test_type_id, performed_by, performed_at, value, flag,
       doctor_reviewed_by, doctor_reviewed_at, publish_status, published_at,
       {NUMERIC_VALUE_SQL} AS numeric_value,
       (epoch_us(doctor_reviewed_at) - epoch_us(performed_at)) / 3600000000.0 AS hours_to_review,
       (epoch_us(published_at) - epoch_us(performed_at)) / 3600000000.0 AS hours_to_publish,
       coalesce(lower(publish_status) = 'published', false) OR published_at IS NOT NULL AS is_published
FROM lab_results
"""

CLEAN_INVOICES_SQL = """
SELECT invoice_id, patient_user_id, patient_id, coalesce(patient_user_id, patient_id) AS patient_key,
       total, status, created_at, paid_at,
       (epoch_us(paid_at) - epoch_us(created_at)) / 86400000000.0 AS days_to_pay
FROM lab_invoices
"""

TEST_CATALOG_SQL = f"""
SELECT test_type_id,
       CASE WHEN regexp_replace(name, {_WS}, '', 'g') IS NULL OR regexp_replace(name, {_WS}, '', 'g') = ''
            THEN CAST(test_type_id AS VARCHAR) ELSE regexp_replace(name, {_WS}, '', 'g') END AS name,
       unit, result_type, normal_min, normal_max, critical_min, critical_max
FROM test_types WHERE test_type_id IS NOT NULL
"""

STAFF_ROLES_SQL = f"""
WITH n AS (
  SELECT user_id, username,
         regexp_replace(concat_ws(' ',
           regexp_replace(coalesce(first_name, ''), {_WS}, '', 'g'),
           regexp_replace(coalesce(last_name, ''), {_WS}, '', 'g')), {_WS}, '', 'g') AS full_name,
         CASE WHEN starts_with(username, 'doc') THEN 'doctor'
              WHEN starts_with(username, 'nurse') THEN 'nurse'
              WHEN starts_with(username, 'patient') THEN 'patient' END AS role_group
  FROM lab_users)
SELECT user_id, username, CASE WHEN full_name = '' THEN username ELSE full_name END AS display_name, role_group
FROM n WHERE role_group IS NOT NULL
"""

STAFF_BY_ROLE_SQL = f"""
SELECT user_id, username, display_name, lower(role) AS role_group FROM ({CLEAN_USERS_SQL})
WHERE upper(role) IN ('DOCTOR', 'NURSE')
"""
