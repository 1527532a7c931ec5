"""Operational boards: orders, results, workflow and patients.

Every board table is a grouped count or sum over one cleaned table, planned
as a hash aggregation with partial aggregation before the shuffle. The jobs
validate their input, write every board table to a run folder and return
their main table read back from storage.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labweave.functions import (
    age_years,
    full_name,
    minutes_between,
    money_sum,
    norm_lower,
    norm_upper,
    parse_iso_date,
    parse_number,
    strip_ws,
)
from labweave.operators.aggregate import count_if, cross_counts, equal_width_histogram, value_counts
from labweave.operators.joins import left_lookup
from labweave.operators.keyed import nulls_last, pick_per_key
from labweave.plans.clean import clean_orders
from labweave.plans.errors import ValidationError
from labweave.session import new_run_dir
from labweave.sources import read_table
from labweave.sources.sinks import read_written, write_parquet, write_tables

log = logging.getLogger(__name__)

PATIENT_AS_OF = dt.date(2026, 3, 1)


# Orders -------------------------------------------------------------------

def order_backlog(orders: DataFrame) -> DataFrame:
    """Order rows per normalised status; NULL status is one group."""
    return value_counts(clean_orders(orders), "status")


def priority_mix(orders: DataFrame) -> DataFrame:
    """Order rows per normalised status and priority, in long form."""
    o = clean_orders(orders)
    return cross_counts(o, {"status": F.col("status"), "priority": F.col("priority")})


def priority_counts(orders: DataFrame) -> DataFrame:
    """Order rows per raw priority text; NULL priority left out."""
    return value_counts(orders, "priority", drop_null=True)


def orders_per_doctor(orders: DataFrame) -> DataFrame:
    """Order rows per ordering doctor id; NULL id left out."""
    return value_counts(orders, "ordered_by_doctor_id", drop_null=True)


def daily_orders(orders: DataFrame, date_col: str = "ordered_at") -> DataFrame:
    """Distinct orders per ordering day; rows without an id or a time are dropped."""
    kept = orders.where(F.col("order_id").isNotNull() & F.col(date_col).isNotNull())
    return kept.groupBy(F.to_date(date_col).alias("order_date")).agg(
        F.count_distinct("order_id").alias("order_count"))


def patient_id_histogram(orders: DataFrame, bins: int = 10) -> DataFrame:
    """Equal-width bins of patient account ids over order rows."""
    return equal_width_histogram(orders, "patient_user_id", bins)


def orders_timeline(orders: DataFrame) -> DataFrame:
    """Order rows sorted by time (NULL last), then id; a distributed range sort."""
    return orders.select(
        "ordered_at", "order_id", "status", "patient_user_id", "ordered_by_doctor_id", "priority", "notes"
    ).orderBy(F.asc_nulls_last("ordered_at"), F.asc_nulls_last("order_id"))


def normalize_board_orders(orders: DataFrame) -> DataFrame:
    """Status and priority stripped and lower-cased, notes stripped, order date added."""
    return orders.select(
        "order_id", "patient_user_id", "ordered_by_doctor_id", "ordered_at",
        norm_lower("priority").alias("priority"), norm_lower("status").alias("status"),
        strip_ws("notes").alias("notes"), F.to_date("ordered_at").alias("order_date"),
    )


def key_cleanup_stats(df: DataFrame, key: str) -> DataFrame:
    """One row: rows before, NULL keys, repeated keys and rows after key cleanup."""
    return df.agg(
        F.count(F.lit(1)).alias("rows_before"),
        count_if(F.col(key).isNull()).alias("null_keys"),
        F.count_distinct(key).alias("rows_after"),
    ).select(
        "rows_before", "null_keys",
        (F.col("rows_before") - F.col("null_keys") - F.col("rows_after")).alias("duplicate_keys"),
        "rows_after",
    )


def dedup_board_orders(orders: DataFrame) -> DataFrame:
    """One normalised row per non-NULL order_id, all columns from one input row."""
    norm = normalize_board_orders(orders).where(F.col("order_id").isNotNull())
    rest = [c for c in norm.columns if c != "order_id"]
    return pick_per_key(norm, ["order_id"], [F.struct(*rest)])


def orders_board_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and deduplicate orders, write backlog, priority mix and daily counts.

    Fails on empty input, a missing order_id column, or a NULL key left after
    cleanup. Returns the deduplicated orders as written.
    """
    orders = read_table(spark, base_dir, "lab_orders")
    if "order_id" not in orders.columns:
        raise ValidationError("orders lack the order_id column")
    stats = key_cleanup_stats(orders, "order_id").first()
    if stats is None or stats["rows_before"] == 0:
        raise ValidationError("orders are empty")
    log.info("orders key cleanup: %s", stats.asDict())
    out_dir = out_dir or new_run_dir(spark, "orders_board")
    deduped = dedup_board_orders(orders)
    path = write_parquet(deduped, f"{out_dir}/orders_clean")
    clean = read_written(spark, path, deduped)
    left_null = clean.where(F.col("order_id").isNull()).limit(1).count()
    if left_null:
        raise ValidationError("a NULL order_id is left after cleanup")
    write_tables({
        "key_cleanup": spark.createDataFrame([stats]),
        "order_backlog": value_counts(clean, "status"),
        "priority_mix": cross_counts(clean, {"status": F.col("status"), "priority": F.col("priority")}),
        "daily_orders": daily_orders(clean),
    }, out_dir)
    return clean


# Results ------------------------------------------------------------------

def normalize_results_feed(results: DataFrame) -> DataFrame:
    """The results feed with normalised statuses and flag, 'Unknown' for a
    missing performer name, the numeric value and the untyped critical test."""
    value_num = parse_number("value")
    flag = norm_lower("flag")
    beyond = (value_num < F.col("critical_min")) | (value_num > F.col("critical_max"))
    return results.select(
        "result_id", "order_id", "published_at", "performed_at", "ordered_at",
        value_num.alias("value_num"),
        (F.coalesce(beyond, F.lit(False)) | F.coalesce(flag == "critical", F.lit(False))).alias("is_critical"),
        F.coalesce(strip_ws("performed_by_name"), F.lit("Unknown")).alias("performed_by_name"),
        norm_lower("order_status").alias("order_status"),
        norm_lower("publish_status").alias("publish_status"),
        flag.alias("flag"),
    )


def latest_published_results(results: DataFrame) -> DataFrame:
    """The latest published result per order (NULL order is one key).

    Latest means greatest ``published_at`` with NULL last, ties to the higher
    result id. Taken with a ``max_by`` aggregation, so even an order key that
    holds many rows is combined map-side.
    """
    feed = normalize_results_feed(results).where(F.col("publish_status") == "published")
    # Fully tied rows are told apart by their other columns, so reruns agree.
    tiebreak = [F.col(c) for c in LATEST_TIEBREAK]
    latest = pick_per_key(feed, ["order_id"], [*nulls_last(F.col("published_at")), F.col("result_id"), *tiebreak],
                          last=True)
    return latest.withColumn("turnaround_minutes", minutes_between("ordered_at", "performed_at"))


LATEST_TIEBREAK = ["performed_at", "ordered_at", "value_num", "is_critical", "performed_by_name",
                   "order_status", "flag"]

RESULTS_BOARD_COLUMNS = [
    "order_id", "result_id", "published_at", "performed_at", "ordered_at", "value_num",
    "is_critical", "performed_by_name", "order_status", "turnaround_minutes",
]


def critical_split(rows: DataFrame, flag_col: str = "is_critical") -> DataFrame:
    """Rows labelled 'critical' or 'not_critical'; an empty label is absent."""
    label = F.when(F.col(flag_col), F.lit("critical")).otherwise(F.lit("not_critical"))
    return value_counts(rows, label, name="critical_label")


def order_level_risk(latest: DataFrame) -> DataFrame:
    return critical_split(latest)


def order_level_turnaround(latest: DataFrame, bins: int = 20) -> DataFrame:
    return equal_width_histogram(latest, "turnaround_minutes", bins)


def orders_per_staff(latest: DataFrame) -> DataFrame:
    return latest.groupBy("performed_by_name").agg(F.count_distinct("order_id").alias("order_count"))


def order_level_publish_status(latest: DataFrame) -> DataFrame:
    return value_counts(latest, "publish_status")


def order_level_status(latest: DataFrame) -> DataFrame:
    return value_counts(latest, "order_status")


def results_board_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest published result per order, and the order-level board tables.

    Fails when the input is empty or no published row remains. Returns one row
    per order as written.
    """
    results = read_table(spark, base_dir, "lab_results")
    if results.limit(1).count() == 0:
        raise ValidationError("results are empty")
    out_dir = out_dir or new_run_dir(spark, "results_board")
    latest = latest_published_results(results)
    path = write_parquet(latest, f"{out_dir}/latest_published")
    kept = read_written(spark, path, latest)
    if kept.limit(1).count() == 0:
        raise ValidationError("no published result remains")
    write_tables({
        "order_level_risk": order_level_risk(kept),
        "order_level_turnaround": order_level_turnaround(kept),
        "orders_per_staff": orders_per_staff(kept),
        "order_level_publish_status": order_level_publish_status(kept),
        "order_level_status": order_level_status(kept),
    }, out_dir)
    return kept.select(RESULTS_BOARD_COLUMNS)


def critical_rows(results: DataFrame) -> DataFrame:
    """Result rows critical by the typed rule: a numeric test (result_type
    lower-cased is 'numeric') beyond a critical bound, or a 'critical' flag."""
    value_num = parse_number("value")
    typed = F.lower(F.col("result_type")) == "numeric"
    beyond = value_num.isNotNull() & ((value_num < F.col("critical_min")) | (value_num > F.col("critical_max")))
    crit = F.coalesce(typed & beyond, F.lit(False)) | F.coalesce(norm_lower("flag") == "critical", F.lit(False))
    return results.withColumn("value_num", value_num).withColumn("is_critical", crit)


def critical_board(results: DataFrame) -> DataFrame:
    """Result rows labelled critical or not by the typed rule."""
    return critical_split(critical_rows(results))


def critical_turnaround(results: DataFrame, bins: int = 10) -> DataFrame:
    """Equal-width bins of order-to-performance minutes of critical rows."""
    crit = critical_rows(results).where(
        F.col("is_critical") & F.col("ordered_at").isNotNull() & F.col("performed_at").isNotNull())
    return equal_width_histogram(crit, minutes_between("ordered_at", "performed_at"), bins)


def critical_board_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the critical split and the critical rows; return the split."""
    results = read_table(spark, base_dir, "lab_results")
    out_dir = out_dir or new_run_dir(spark, "critical_board")
    rows = critical_rows(results)
    write_tables({"critical_board": critical_split(rows),
                  "critical_results": rows.where(F.col("is_critical"))}, out_dir)
    return spark.read.parquet(f"{out_dir}/critical_board")


# Workflow -----------------------------------------------------------------

def staff_productivity(results: DataFrame) -> DataFrame:
    """Result rows per stripped performer name as the feed names it ('Unknown' if NULL)."""
    name = F.coalesce(strip_ws("performed_by_name"), F.lit("Unknown"))
    return value_counts(results, name, name="performed_by_name", count_name="result_count")


def flag_distribution(results: DataFrame) -> DataFrame:
    return value_counts(results, norm_lower("flag"), name="flag")


def paid_vs_unpaid(invoices: DataFrame) -> DataFrame:
    return value_counts(invoices, norm_lower("status"), name="status")


def daily_revenue(invoices: DataFrame) -> DataFrame:
    """Billed amount per invoice creation day, paid or not; NULL totals count 0."""
    kept = invoices.where(F.col("created_at").isNotNull())
    return kept.groupBy(F.to_date("created_at").alias("invoice_day")).agg(
        money_sum(F.coalesce(F.col("total"), F.lit(0.0))).alias("revenue"))


WORKFLOW_FEED_COLUMNS = [
    "result_id", "order_id", "test_type_id", "performed_by", "value", "flag", "publish_status",
    "test_name", "unit", "patient_user_id", "ordered_at", "order_status",
]


def workflow_results(results: DataFrame, orders: DataFrame) -> DataFrame:
    """Results joined to every order row of their order id (left), keeping the
    feed's own values and filling missing staff names with 'Unknown'."""
    feed = results.select(
        *WORKFLOW_FEED_COLUMNS,
        *[F.coalesce(F.col(c), F.lit("Unknown")).alias(c) for c in ("performed_by_name", "reviewed_by_name", "doctor_name")],
    )
    order_side = orders.select(F.col("order_id").alias("_o_id"), "ordered_by_doctor_id")
    joined = left_lookup(feed, order_side, "order_id", "_o_id")
    return joined.select(*WORKFLOW_FEED_COLUMNS, "ordered_by_doctor_id",
                         "performed_by_name", "reviewed_by_name", "doctor_name")


def workflow_board_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write backlog, priority, staff, flag, payment and revenue tables; return
    the enriched results as written."""
    results = read_table(spark, base_dir, "lab_results")
    orders = read_table(spark, base_dir, "lab_orders")
    invoices = read_table(spark, base_dir, "lab_invoices")
    out_dir = out_dir or new_run_dir(spark, "workflow_board")
    enriched = workflow_results(results, orders)
    path = write_parquet(enriched, f"{out_dir}/enriched_results")
    write_tables({
        "order_backlog": order_backlog(orders),
        "priority_mix": priority_mix(orders),
        "staff_productivity": staff_productivity(results),
        "flag_distribution": flag_distribution(results),
        "paid_vs_unpaid": paid_vs_unpaid(invoices),
        "daily_revenue": daily_revenue(invoices),
    }, out_dir)
    return read_written(spark, path, enriched)


# Patients -----------------------------------------------------------------

def patient_board(patients: DataFrame, as_of: dt.date = PATIENT_AS_OF) -> DataFrame:
    """Patient profiles with a stable key, upper-cased status, parsed dates and age."""
    dob = parse_iso_date("date_of_birth")
    return patients.select(
        F.coalesce("patient_id", "user_id").alias("patient_key"),
        "first_name", "last_name", "gender",
        norm_upper("current_status").alias("current_status"),
        dob.alias("date_of_birth"),
        parse_iso_date("admission_date").alias("admission_date"),
        parse_iso_date("discharge_date").alias("discharge_date"),
        "allergies",
        age_years(dob, as_of).alias("age"),
    )


def gender_distribution(patients: DataFrame) -> DataFrame:
    return value_counts(patients, "gender")


def patient_status_counts(board: DataFrame) -> DataFrame:
    return value_counts(board, "current_status", drop_null=True)


def age_histogram(board: DataFrame, bins: int = 10) -> DataFrame:
    return equal_width_histogram(board, "age", bins)


def allergy_frequency(patients: DataFrame) -> DataFrame:
    return value_counts(patients, "allergies", drop_null=True)


def admissions_timeline(board: DataFrame) -> DataFrame:
    """Patients with a parsed admission date, by admission date."""
    return board.where(F.col("admission_date").isNotNull()).select(
        "admission_date", "patient_key", "current_status",
        full_name("first_name", "last_name").alias("patient_name"), "gender", "age",
    ).orderBy("admission_date", "patient_key")


def patient_board_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      as_of: dt.date = PATIENT_AS_OF) -> DataFrame:
    """Write the gender, status, age, allergy and admission tables; return the
    cleaned profiles as written."""
    patients = read_table(spark, base_dir, "lab_patients")
    out_dir = out_dir or new_run_dir(spark, "patient_board")
    board = patient_board(patients, as_of)
    path = write_parquet(board, f"{out_dir}/patients_clean")
    kept = read_written(spark, path, board)
    write_tables({
        "gender_distribution": gender_distribution(kept),
        "patient_status_counts": patient_status_counts(kept),
        "age_histogram": age_histogram(kept),
        "allergy_frequency": allergy_frequency(kept),
        "admissions_timeline": admissions_timeline(kept),
    }, out_dir)
    return kept


# Entry points over a folder of tables -------------------------------------

def _t(spark, base_dir, name):
    return read_table(spark, base_dir, name)


def run_order_backlog(spark, base_dir):
    return order_backlog(_t(spark, base_dir, "lab_orders"))


def run_priority_mix(spark, base_dir):
    return priority_mix(_t(spark, base_dir, "lab_orders"))


def run_priority_counts(spark, base_dir):
    return priority_counts(_t(spark, base_dir, "lab_orders"))


def run_orders_per_doctor(spark, base_dir):
    return orders_per_doctor(_t(spark, base_dir, "lab_orders"))


def run_daily_orders(spark, base_dir):
    return daily_orders(_t(spark, base_dir, "lab_orders"))


def run_patient_id_histogram(spark, base_dir):
    return patient_id_histogram(_t(spark, base_dir, "lab_orders"))


def run_orders_timeline(spark, base_dir):
    return orders_timeline(_t(spark, base_dir, "lab_orders"))


def run_staff_productivity(spark, base_dir):
    return staff_productivity(_t(spark, base_dir, "lab_results"))


def run_flag_distribution(spark, base_dir):
    return flag_distribution(_t(spark, base_dir, "lab_results"))


def run_paid_vs_unpaid(spark, base_dir):
    return paid_vs_unpaid(_t(spark, base_dir, "lab_invoices"))


def run_daily_revenue(spark, base_dir):
    return daily_revenue(_t(spark, base_dir, "lab_invoices"))


def _latest(spark, base_dir):
    return latest_published_results(_t(spark, base_dir, "lab_results"))


def run_order_level_risk(spark, base_dir):
    return order_level_risk(_latest(spark, base_dir))


def run_order_level_turnaround(spark, base_dir):
    return order_level_turnaround(_latest(spark, base_dir))


def run_orders_per_staff(spark, base_dir):
    return orders_per_staff(_latest(spark, base_dir))


def run_order_level_publish_status(spark, base_dir):
    return order_level_publish_status(_latest(spark, base_dir))


def run_order_level_status(spark, base_dir):
    return order_level_status(_latest(spark, base_dir))


def run_critical_board(spark, base_dir):
    return critical_board(_t(spark, base_dir, "lab_results"))


def run_critical_turnaround(spark, base_dir):
    return critical_turnaround(_t(spark, base_dir, "lab_results"))


def _board(spark, base_dir):
    return patient_board(_t(spark, base_dir, "lab_patients"))


def run_gender_distribution(spark, base_dir):
    return gender_distribution(_t(spark, base_dir, "lab_patients"))


def run_patient_status_counts(spark, base_dir):
    return patient_status_counts(_board(spark, base_dir))


def run_age_histogram(spark, base_dir):
    return age_histogram(_board(spark, base_dir))


def run_allergy_frequency(spark, base_dir):
    return allergy_frequency(_t(spark, base_dir, "lab_patients"))


def run_admissions_timeline(spark, base_dir):
    return admissions_timeline(_board(spark, base_dir))


# Reference SQL (DuckDB) over views named like the tables ------------------

def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


_NUM = (f"CASE WHEN regexp_full_match({_strip('value')}, "
        r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({_strip('value')} AS DOUBLE) END")


def histogram_sql(values_sql: str, bins: int) -> str:
    """Equal-width histogram of the single column ``x`` of ``values_sql``."""
    return f"""
WITH v AS (SELECT CAST(x AS DOUBLE) AS x FROM ({values_sql}) WHERE x IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / {float(bins)} AS w FROM v),
binned AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / w) AS INTEGER) + 1, {bins}) END AS bin,
                  lo, hi, w FROM v, b)
SELECT CAST(bin AS INTEGER) AS bin,
       CASE WHEN hi = lo THEN lo ELSE lo + (bin - 1) * w END AS bin_start,
       CASE WHEN hi = lo THEN lo ELSE lo + bin * w END AS bin_end,
       count(*) AS count
FROM binned GROUP BY bin, lo, hi, w
"""


ORDER_BACKLOG_SQL = f"SELECT lower({_strip('status')}) AS status, count(*) AS count FROM lab_orders GROUP BY 1"
PRIORITY_MIX_SQL = (f"SELECT lower({_strip('status')}) AS status, lower({_strip('priority')}) AS priority, "
                    "count(*) AS count FROM lab_orders GROUP BY 1, 2")
STAFF_PRODUCTIVITY_SQL = (f"SELECT coalesce({_strip('performed_by_name')}, 'Unknown') AS performed_by_name, "
                          "count(*) AS result_count FROM lab_results GROUP BY 1")
FLAG_DISTRIBUTION_SQL = f"SELECT lower({_strip('flag')}) AS flag, count(*) AS count FROM lab_results GROUP BY 1"
PAID_VS_UNPAID_SQL = f"SELECT lower({_strip('status')}) AS status, count(*) AS count FROM lab_invoices GROUP BY 1"
DAILY_REVENUE_SQL = """
SELECT CAST(created_at AS DATE) AS invoice_day,
       CAST(round_even(sum(CAST(coalesce(total, 0) AS DECIMAL(38,10))), 2) AS DECIMAL(18,2)) AS revenue
FROM lab_invoices WHERE created_at IS NOT NULL GROUP BY 1
"""
DAILY_ORDERS_SQL = """
SELECT CAST(ordered_at AS DATE) AS order_date, count(DISTINCT order_id) AS order_count
FROM lab_orders WHERE order_id IS NOT NULL AND ordered_at IS NOT NULL GROUP BY 1
"""
PRIORITY_COUNTS_SQL = "SELECT priority, count(*) AS count FROM lab_orders WHERE priority IS NOT NULL GROUP BY 1"
ORDERS_PER_DOCTOR_SQL = ("SELECT ordered_by_doctor_id, count(*) AS count FROM lab_orders "
                         "WHERE ordered_by_doctor_id IS NOT NULL GROUP BY 1")
PATIENT_ID_HISTOGRAM_SQL = histogram_sql("SELECT patient_user_id AS x FROM lab_orders", 10)
ORDERS_TIMELINE_SQL = """
SELECT ordered_at, order_id, status, patient_user_id, ordered_by_doctor_id, priority, notes FROM lab_orders
ORDER BY ordered_at NULLS LAST, order_id
"""

_LATEST = f"""
WITH feed AS (
  SELECT order_id, result_id, published_at, performed_at, ordered_at, {_NUM} AS value_num,
         coalesce(({_NUM}) < critical_min OR ({_NUM}) > critical_max, false)
           OR coalesce(lower({_strip('flag')}) = 'critical', false) AS is_critical,
         coalesce({_strip('performed_by_name')}, 'Unknown') AS performed_by_name,
         lower({_strip('order_status')}) AS order_status,
         lower({_strip('publish_status')}) AS publish_status, lower({_strip('flag')}) AS flag
  FROM lab_results WHERE lower({_strip('publish_status')}) = 'published'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY published_at DESC NULLS LAST, result_id DESC,
    performed_at DESC NULLS LAST, ordered_at DESC NULLS LAST, value_num DESC NULLS LAST, is_critical DESC,
    performed_by_name DESC, order_status DESC NULLS LAST, flag DESC NULLS LAST) AS rn
  FROM feed),
latest AS (
  SELECT order_id, result_id, published_at, performed_at, ordered_at, value_num, is_critical, performed_by_name,
         order_status, (epoch_us(performed_at) - epoch_us(ordered_at)) / 60000000.0 AS turnaround_minutes,
         publish_status
  FROM ranked WHERE rn = 1)
"""
RESULTS_BOARD_JOB_SQL = _LATEST + """
SELECT order_id, result_id, published_at, performed_at, ordered_at, value_num, is_critical, performed_by_name,
       order_status, turnaround_minutes FROM latest
"""
ORDER_LEVEL_RISK_SQL = _LATEST + """
SELECT CASE WHEN is_critical THEN 'critical' ELSE 'not_critical' END AS critical_label, count(*) AS count
FROM latest GROUP BY 1
"""
ORDER_LEVEL_TURNAROUND_SQL = _LATEST + histogram_sql("SELECT turnaround_minutes AS x FROM latest", 20).replace(
    "WITH v AS", ", v AS", 1)
ORDERS_PER_STAFF_SQL = _LATEST + """
SELECT performed_by_name, count(DISTINCT order_id) AS order_count FROM latest GROUP BY 1
"""
ORDER_LEVEL_PUBLISH_STATUS_SQL = _LATEST + "SELECT publish_status, count(*) AS count FROM latest GROUP BY 1"
ORDER_LEVEL_STATUS_SQL = _LATEST + "SELECT order_status, count(*) AS count FROM latest GROUP BY 1"

CRITICAL_ROWS_SQL = f"""
WITH c AS (
  SELECT *, coalesce(lower(result_type) = 'numeric' AND ({_NUM}) IS NOT NULL
                     AND (({_NUM}) < critical_min OR ({_NUM}) > critical_max), false)
            OR coalesce(lower({_strip('flag')}) = 'critical', false) AS is_critical
  FROM lab_results)
"""
CRITICAL_BOARD_SQL = CRITICAL_ROWS_SQL + """
SELECT CASE WHEN is_critical THEN 'critical' ELSE 'not_critical' END AS critical_label, count(*) AS count
FROM c GROUP BY 1
"""
CRITICAL_TURNAROUND_SQL = CRITICAL_ROWS_SQL + histogram_sql(
    "SELECT (epoch_us(performed_at) - epoch_us(ordered_at)) / 60000000.0 AS x FROM c "
    "WHERE is_critical AND ordered_at IS NOT NULL AND performed_at IS NOT NULL", 10).replace("WITH v AS", ", v AS", 1)

WORKFLOW_BOARD_JOB_SQL = """
SELECT r.result_id, r.order_id, r.test_type_id, r.performed_by, r.value, r.flag, r.publish_status, r.test_name,
       r.unit, r.patient_user_id, r.ordered_at, r.order_status, o.ordered_by_doctor_id,
       coalesce(r.performed_by_name, 'Unknown') AS performed_by_name,
       coalesce(r.reviewed_by_name, 'Unknown') AS reviewed_by_name,
       coalesce(r.doctor_name, 'Unknown') AS doctor_name
FROM lab_results r LEFT JOIN lab_orders o ON r.order_id = o.order_id
"""

_BOARD = f"""
WITH board AS (
  SELECT coalesce(patient_id, user_id) AS patient_key, first_name, last_name, gender,
         upper({_strip('current_status')}) AS current_status,
         CASE WHEN regexp_full_match({_strip('date_of_birth')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST({_strip('date_of_birth')} AS DATE) END AS date_of_birth,
         CASE WHEN regexp_full_match({_strip('admission_date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST({_strip('admission_date')} AS DATE) END AS admission_date,
         CASE WHEN regexp_full_match({_strip('discharge_date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST({_strip('discharge_date')} AS DATE) END AS discharge_date,
         allergies
  FROM lab_patients),
aged AS (SELECT *, CAST(trunc(datediff('day', date_of_birth, DATE '2026-03-01') / 365.25) AS INTEGER) AS age FROM board)
"""
PATIENT_BOARD_JOB_SQL = _BOARD + """
SELECT patient_key, first_name, last_name, gender, current_status, date_of_birth, admission_date, discharge_date,
       allergies, age FROM aged
"""
GENDER_DISTRIBUTION_SQL = "SELECT gender, count(*) AS count FROM lab_patients GROUP BY 1"
PATIENT_STATUS_COUNTS_SQL = _BOARD + (
    "SELECT current_status, count(*) AS count FROM aged WHERE current_status IS NOT NULL GROUP BY 1")
AGE_HISTOGRAM_SQL = _BOARD + histogram_sql("SELECT age AS x FROM aged", 10).replace("WITH v AS", ", v AS", 1)
ALLERGY_FREQUENCY_SQL = "SELECT allergies, count(*) AS count FROM lab_patients WHERE allergies IS NOT NULL GROUP BY 1"
ADMISSIONS_TIMELINE_SQL = _BOARD + f"""
SELECT admission_date, patient_key, current_status,
       regexp_replace(concat_ws(' ', {_strip("coalesce(first_name, '')")}, {_strip("coalesce(last_name, '')")}),
                      '^\\s+|\\s+$', '', 'g') AS patient_name,
       gender, age
FROM aged WHERE admission_date IS NOT NULL
"""
