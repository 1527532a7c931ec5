"""Dashboard KPIs: summary, per doctor, per staff member, per test, per payer,
and the chart tables built from them.

Aggregations run before joins: each side is reduced to one row per key with
map-side partial aggregation, and only those small results are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labweave.functions import money_sum, month_text, pct, round_half_even, title_case
from labweave.operators.aggregate import count_if
from labweave.operators.joins import left_lookup
from labweave.plans.clean import accounts_in_role, clean_results
from labweave.plans.model import STAFF_MAX_ROWS, enrich_invoices
from labweave.sources import read_table

TOP_K = 15


def _lower_is(col: str, *values: str):
    return F.lower(F.col(col)).isin(*values)


def kpi_summary(orders: DataFrame, results: DataFrame, invoices: DataFrame) -> DataFrame:
    """One row over the whole input: counts, publish rate, mean turnaround and billing.

    The three tables are aggregated separately; the results of the orders and
    invoices aggregates enter as scalar subqueries, so no join is planned.
    """
    r = clean_results(results)
    order_count = orders.agg(F.count_distinct("order_id")).scalar()
    inv = invoices.agg(F.struct(
        F.count_distinct("invoice_id").alias("invoice_count"),
        F.coalesce(money_sum("total"), F.lit(0).cast("decimal(18,2)")).alias("total_billed"),
        round_half_even(F.avg("total")).alias("avg_invoice_amount"),
        F.coalesce(pct(count_if(_lower_is("status", "paid")), F.count(F.lit(1))), F.lit(0.0)).alias("paid_rate"),
    )).scalar()
    return r.agg(
        F.count_distinct("result_id").alias("total_results"),
        F.count_distinct(F.when(F.col("is_published"), F.col("result_id"))).alias("published_results"),
        F.coalesce(pct(count_if(F.col("is_published")), F.count(F.lit(1))), F.lit(0.0)).alias("publish_rate_pct"),
        round_half_even(F.avg("hours_to_review")).alias("avg_hours_to_review"),
        round_half_even(F.avg("hours_to_publish")).alias("avg_hours_to_publish"),
    ).select(
        order_count.alias("total_orders"),
        "total_results", "published_results", "publish_rate_pct", "avg_hours_to_review", "avg_hours_to_publish",
        inv.getField("invoice_count").alias("invoice_count"),
        inv.getField("total_billed").alias("total_billed"),
        inv.getField("avg_invoice_amount").alias("avg_invoice_amount"),
        inv.getField("paid_rate").alias("paid_invoice_rate_pct"),
    )


def doctor_kpis(orders: DataFrame, results: DataFrame, users: DataFrame) -> DataFrame:
    """Per doctor id: orders placed, distinct patients, results reviewed and
    published, mean review and publish hours.

    The ordering and reviewing sides are aggregated apart and matched with a
    NULL-safe full outer join, so orders without a doctor and results without
    a reviewer share the NULL row.
    """
    ordering = orders.groupBy(F.col("ordered_by_doctor_id").alias("_oid")).agg(
        F.count_distinct("order_id").alias("orders_created"),
        F.count_distinct("patient_user_id").alias("unique_patients"),
    )
    reviewing = clean_results(results).groupBy(F.col("doctor_reviewed_by").alias("_rid")).agg(
        F.count_distinct("result_id").alias("results_reviewed"),
        count_if(F.col("is_published")).alias("published_results"),
        round_half_even(F.avg("hours_to_review")).alias("avg_review_hours"),
        round_half_even(F.avg("hours_to_publish")).alias("avg_publish_hours"),
    )
    both = ordering.join(reviewing, ordering["_oid"].eqNullSafe(reviewing["_rid"]), "full")
    both = both.select(
        F.coalesce("_oid", "_rid").alias("doctor_id"),
        F.coalesce("orders_created", F.lit(0)).alias("orders_created"),
        F.coalesce("unique_patients", F.lit(0)).alias("unique_patients"),
        F.coalesce("results_reviewed", F.lit(0)).alias("results_reviewed"),
        F.coalesce("published_results", F.lit(0)).alias("published_results"),
        "avg_review_hours", "avg_publish_hours",
    )
    doctors = accounts_in_role(users, "doctor").select(
        F.col("user_id").alias("_doc"), F.col("display_name").alias("doctor_name"))
    named = left_lookup(both, doctors, "doctor_id", "_doc", broadcast_max_rows=STAFF_MAX_ROWS)
    return named.select(
        "doctor_id", "doctor_name", "orders_created", "unique_patients", "results_reviewed",
        "published_results", "avg_review_hours", "avg_publish_hours",
    )


def nurse_kpis(results: DataFrame, users: DataFrame) -> DataFrame:
    """Per performing staff id: results performed, mean publish hours, critical
    and abnormal ('abnormal' or 'high') result rows; names only for nurses."""
    agg = clean_results(results).groupBy("performed_by").agg(
        F.count_distinct("result_id").alias("results_performed"),
        round_half_even(F.avg("hours_to_publish")).alias("avg_publish_hours"),
        count_if(_lower_is("flag", "critical")).alias("critical_results"),
        count_if(_lower_is("flag", "abnormal", "high")).alias("abnormal_results"),
    )
    nurses = accounts_in_role(users, "nurse").select(
        F.col("user_id").alias("_nurse"), F.col("display_name").alias("staff_name"))
    named = left_lookup(agg, nurses, "performed_by", "_nurse", broadcast_max_rows=STAFF_MAX_ROWS)
    return named.select("performed_by", "staff_name", "results_performed", "avg_publish_hours",
                        "critical_results", "abnormal_results")


def test_type_kpis(results: DataFrame, test_types: DataFrame) -> DataFrame:
    """Per catalogue test name as stored: result volume, published rate, mean
    numeric value and critical rate (from the stored flag)."""
    names = test_types.where(F.col("test_type_id").isNotNull()).select(
        F.col("test_type_id").alias("_tt"), F.col("name").alias("test_name"))
    r = clean_results(results).select("result_id", "test_type_id", "is_published", "numeric_value", "flag")
    r = left_lookup(r, names, "test_type_id", "_tt", broadcast_max_rows=100_000)
    return r.groupBy("test_name").agg(
        F.count_distinct("result_id").alias("result_count"),
        pct(count_if(F.col("is_published")), F.count(F.lit(1))).alias("published_rate_pct"),
        round_half_even(F.avg("numeric_value")).alias("avg_numeric_value"),
        pct(count_if(_lower_is("flag", "critical")), F.count(F.lit(1))).alias("critical_rate_pct"),
    )


def billing_kpis(invoices: DataFrame, users: DataFrame) -> DataFrame:
    """Per payer key: invoice count, total billed, mean days to pay, paid invoices."""
    e = enrich_invoices(invoices, users)
    return e.groupBy("patient_key").agg(
        F.max("patient_name").alias("patient_name"),
        F.count_distinct("invoice_id").alias("invoice_count"),
        F.coalesce(money_sum("total"), F.lit(0).cast("decimal(18,2)")).alias("total_billed"),
        round_half_even(F.avg("days_to_pay")).alias("avg_days_to_pay"),
        count_if(_lower_is("status", "paid")).alias("paid_invoices"),
    )


def orders_by_month(orders: DataFrame) -> DataFrame:
    """Distinct orders per 'yyyy-MM' month of ordering; NULL month is one group."""
    return orders.groupBy(month_text("ordered_at").alias("order_month")).agg(
        F.count_distinct("order_id").alias("orders"))


def _ranked(df: DataFrame, order, k: int, cols: list[str]) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    # Numbering the at most k rows left after the limit.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_pos"), *cols)


def top_doctors(doctor_kpi: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k doctors with most orders placed, then most results reviewed."""
    order = [F.desc("orders_created"), F.desc("results_reviewed"), F.asc_nulls_last("doctor_id")]
    return _ranked(doctor_kpi, order, k, ["doctor_id", "doctor_name", "orders_created", "results_reviewed"])


def top_nurses(nurse_kpi: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k staff members who performed the most results."""
    order = [F.desc("results_performed"), F.asc_nulls_last("performed_by")]
    return _ranked(nurse_kpi, order, k, ["performed_by", "staff_name", "results_performed"])


def critical_rate_top_tests(test_kpi: DataFrame, k: int = TOP_K) -> DataFrame:
    """Critical rate of the k highest-volume test names."""
    order = [F.desc("result_count"), F.asc_nulls_last("test_name")]
    return _ranked(test_kpi, order, k, ["test_name", "result_count", "critical_rate_pct"])


def publish_split(results: DataFrame) -> DataFrame:
    """Result rows 'Published' and 'Not Published'; both rows even at 0, none for no input."""
    r = clean_results(results)
    counts = r.agg(
        count_if(F.col("is_published")).alias("pub"),
        count_if(~F.col("is_published")).alias("unpub"),
        F.count(F.lit(1)).alias("n"),
    ).where(F.col("n") > 0)
    return counts.select(F.expr("stack(2, 'Published', pub, 'Not Published', unpub) AS (status, count)"))


def invoices_by_status(invoices: DataFrame) -> DataFrame:
    """Distinct invoices per title-cased status (no trimming); NULL status is one group."""
    return invoices.groupBy(title_case("status").alias("status")).agg(
        F.count_distinct("invoice_id").alias("count"))


def _t(spark, base_dir, name):
    return read_table(spark, base_dir, name)


def run_kpi_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpi_summary(_t(spark, base_dir, "lab_orders"), _t(spark, base_dir, "lab_results"),
                       _t(spark, base_dir, "lab_invoices"))


def run_doctor_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return doctor_kpis(_t(spark, base_dir, "lab_orders"), _t(spark, base_dir, "lab_results"),
                       _t(spark, base_dir, "lab_users"))


def run_nurse_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return nurse_kpis(_t(spark, base_dir, "lab_results"), _t(spark, base_dir, "lab_users"))


def run_test_type_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return test_type_kpis(_t(spark, base_dir, "lab_results"), _t(spark, base_dir, "test_types"))


def run_billing_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return billing_kpis(_t(spark, base_dir, "lab_invoices"), _t(spark, base_dir, "lab_users"))


def run_orders_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders_by_month(_t(spark, base_dir, "lab_orders"))


def run_top_doctors(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_doctors(run_doctor_kpis(spark, base_dir))


def run_top_nurses(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_nurses(run_nurse_kpis(spark, base_dir))


def run_critical_rate_top_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    return critical_rate_top_tests(run_test_type_kpis(spark, base_dir))


def run_publish_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish_split(_t(spark, base_dir, "lab_results"))


def run_invoices_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return invoices_by_status(_t(spark, base_dir, "lab_invoices"))


def kpi_dashboard_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The dashboard run: five KPI tables as CSV folders with a header row and
    six chart tables as Parquet under ``out_dir``; returns the one-row summary.

    Inputs are read with declared schemas, so absent columns come back as
    NULL and every output schema is fixed whatever the data, empty included.
    """
    from labweave.session import new_run_dir
    from labweave.sources.sinks import write_csv, write_parquet

    out_dir = out_dir or new_run_dir(spark, "kpi_dashboard")
    users, orders = _t(spark, base_dir, "lab_users"), _t(spark, base_dir, "lab_orders")
    results, invoices = _t(spark, base_dir, "lab_results"), _t(spark, base_dir, "lab_invoices")
    test_types = _t(spark, base_dir, "test_types")
    summary = kpi_summary(orders, results, invoices)
    kpis = {
        "kpi_summary": summary,
        "doctor_kpis": doctor_kpis(orders, results, users),
        "nurse_kpis": nurse_kpis(results, users),
        "test_type_kpis": test_type_kpis(results, test_types),
        "billing_kpis": billing_kpis(invoices, users),
    }
    for name, df in kpis.items():
        write_parquet(df, f"{out_dir}/tables/{name}")
    stored = {name: spark.read.schema(df.schema).parquet(f"{out_dir}/tables/{name}") for name, df in kpis.items()}
    for name, df in stored.items():
        write_csv(df, f"{out_dir}/{name}")
    charts = {
        "orders_by_month": orders_by_month(orders),
        "top_doctors": top_doctors(stored["doctor_kpis"]),
        "top_nurses": top_nurses(stored["nurse_kpis"]),
        "publish_split": publish_split(results),
        "invoices_by_status": invoices_by_status(invoices),
        "critical_rate_top_tests": critical_rate_top_tests(stored["test_type_kpis"]),
    }
    for name, df in charts.items():
        write_parquet(df, f"{out_dir}/charts/{name}")
    return stored["kpi_summary"]


# Reference SQL (DuckDB) over views named like the tables ------------------

_WS = r"'^\s+|\s+$'"
_NUM = (r"CASE WHEN regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), "
        r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') "
        r"THEN TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE) END")
_RESULTS = f"""
cr AS (
  SELECT result_id, order_id, test_type_id, performed_by, doctor_reviewed_by, flag,
         {_NUM} AS numeric_value,
         (epoch_us(doctor_reviewed_at) - epoch_us(performed_at)) / 3600000000.0 AS hours_to_review,
         (epoch_us(published_at) - epoch_us(performed_at)) / 3600000000.0 AS hours_to_publish,
         coalesce(lower(publish_status) = 'published', false) OR published_at IS NOT NULL AS is_published
  FROM lab_results)
"""
_DISPLAY = (
    f"CASE WHEN regexp_replace(concat_ws(' ', regexp_replace(coalesce(first_name, ''), {_WS}, '', 'g'), "
    f"regexp_replace(coalesce(last_name, ''), {_WS}, '', 'g')), {_WS}, '', 'g') = '' THEN username ELSE "
    f"regexp_replace(concat_ws(' ', regexp_replace(coalesce(first_name, ''), {_WS}, '', 'g'), "
    f"regexp_replace(coalesce(last_name, ''), {_WS}, '', 'g')), {_WS}, '', 'g') END"
)


def _r2(x: str) -> str:
    return f"round_even(({x}) * 100, 0) / 100"


def _pct(num: str, den: str) -> str:
    return _r2(f"100.0 * ({num}) / nullif({den}, 0)")


KPI_SUMMARY_SQL = f"""
WITH {_RESULTS},
o AS (SELECT count(DISTINCT order_id) AS total_orders FROM lab_orders),
r AS (SELECT count(DISTINCT result_id) AS total_results,
             count(DISTINCT result_id) FILTER (WHERE is_published) AS published_results,
             coalesce({_pct("count(*) FILTER (WHERE is_published)", "count(*)")}, 0) AS publish_rate_pct,
             {_r2("avg(hours_to_review)")} AS avg_hours_to_review,
             {_r2("avg(hours_to_publish)")} AS avg_hours_to_publish FROM cr),
i AS (SELECT count(DISTINCT invoice_id) AS invoice_count,
             coalesce(CAST(round_even(sum(CAST(total AS DECIMAL(38,10))), 2) AS DECIMAL(18,2)), 0) AS total_billed,
             {_r2("avg(total)")} AS avg_invoice_amount,
             coalesce({_pct("count(*) FILTER (WHERE lower(status) = 'paid')", "count(*)")}, 0) AS paid_invoice_rate_pct
      FROM lab_invoices)
SELECT total_orders, total_results, published_results, publish_rate_pct, avg_hours_to_review, avg_hours_to_publish,
       invoice_count, total_billed, avg_invoice_amount, paid_invoice_rate_pct FROM o, r, i
"""

DOCTOR_KPIS_SQL = f"""
WITH {_RESULTS},
doctors AS (SELECT user_id, {_DISPLAY} AS doctor_name FROM lab_users WHERE starts_with(username, 'doc')),
ord AS (SELECT ordered_by_doctor_id AS id, count(DISTINCT order_id) AS orders_created,
               count(DISTINCT patient_user_id) AS unique_patients FROM lab_orders GROUP BY 1),
rev AS (SELECT doctor_reviewed_by AS id, count(DISTINCT result_id) AS results_reviewed,
               count(*) FILTER (WHERE is_published) AS published_results,
               {_r2("avg(hours_to_review)")} AS avg_review_hours,
               {_r2("avg(hours_to_publish)")} AS avg_publish_hours FROM cr GROUP BY 1),
both_sides AS (SELECT coalesce(ord.id, rev.id) AS doctor_id,
               coalesce(orders_created, 0) AS orders_created, coalesce(unique_patients, 0) AS unique_patients,
               coalesce(results_reviewed, 0) AS results_reviewed, coalesce(published_results, 0) AS published_results,
               avg_review_hours, avg_publish_hours
        FROM ord FULL OUTER JOIN rev ON ord.id IS NOT DISTINCT FROM rev.id)
SELECT b.doctor_id, d.doctor_name, orders_created, unique_patients, results_reviewed, published_results,
       avg_review_hours, avg_publish_hours
FROM both_sides b LEFT JOIN doctors d ON b.doctor_id = d.user_id
"""

NURSE_KPIS_SQL = f"""
WITH {_RESULTS},
nurses AS (SELECT user_id, {_DISPLAY} AS staff_name FROM lab_users WHERE starts_with(username, 'nurse')),
a AS (SELECT performed_by, count(DISTINCT result_id) AS results_performed,
             {_r2("avg(hours_to_publish)")} AS avg_publish_hours,
             count(*) FILTER (WHERE lower(flag) = 'critical') AS critical_results,
             count(*) FILTER (WHERE lower(flag) IN ('abnormal', 'high')) AS abnormal_results FROM cr GROUP BY 1)
SELECT a.performed_by, n.staff_name, results_performed, avg_publish_hours, critical_results, abnormal_results
FROM a LEFT JOIN nurses n ON a.performed_by = n.user_id
"""

TEST_TYPE_KPIS_SQL = f"""
WITH {_RESULTS}
SELECT t.name AS test_name, count(DISTINCT cr.result_id) AS result_count,
       {_pct("count(*) FILTER (WHERE is_published)", "count(*)")} AS published_rate_pct,
       {_r2("avg(numeric_value)")} AS avg_numeric_value,
       {_pct("count(*) FILTER (WHERE lower(flag) = 'critical')", "count(*)")} AS critical_rate_pct
FROM cr LEFT JOIN test_types t ON cr.test_type_id = t.test_type_id
GROUP BY 1
"""

BILLING_KPIS_SQL = f"""
WITH patients AS (SELECT user_id, username, {_DISPLAY} AS display_name FROM lab_users WHERE starts_with(username, 'patient')),
e AS (SELECT i.invoice_id, coalesce(i.patient_user_id, i.patient_id) AS patient_key, i.total, i.status,
             (epoch_us(i.paid_at) - epoch_us(i.created_at)) / 86400000000.0 AS days_to_pay, p.display_name AS patient_name
      FROM lab_invoices i LEFT JOIN patients p ON coalesce(i.patient_user_id, i.patient_id) = p.user_id)
SELECT patient_key, max(patient_name) AS patient_name, count(DISTINCT invoice_id) AS invoice_count,
       coalesce(CAST(round_even(sum(CAST(total AS DECIMAL(38,10))), 2) AS DECIMAL(18,2)), 0) AS total_billed,
       {_r2("avg(days_to_pay)")} AS avg_days_to_pay,
       count(*) FILTER (WHERE lower(status) = 'paid') AS paid_invoices
FROM e GROUP BY 1
"""

ORDERS_BY_MONTH_SQL = """
SELECT strftime(ordered_at, '%Y-%m') AS order_month, count(DISTINCT order_id) AS orders FROM lab_orders GROUP BY 1
"""

TOP_DOCTORS_SQL = f"""
WITH k AS ({DOCTOR_KPIS_SQL})
SELECT CAST(row_number() OVER (ORDER BY orders_created DESC, results_reviewed DESC, doctor_id NULLS LAST) AS INTEGER)
         AS rank_pos, doctor_id, doctor_name, orders_created, results_reviewed
FROM k ORDER BY rank_pos LIMIT 15
"""

TOP_NURSES_SQL = f"""
WITH k AS ({NURSE_KPIS_SQL})
SELECT CAST(row_number() OVER (ORDER BY results_performed DESC, performed_by NULLS LAST) AS INTEGER) AS rank_pos,
       performed_by, staff_name, results_performed
FROM k ORDER BY rank_pos LIMIT 15
"""

CRITICAL_RATE_TOP_TESTS_SQL = f"""
WITH k AS ({TEST_TYPE_KPIS_SQL})
SELECT CAST(row_number() OVER (ORDER BY result_count DESC, test_name NULLS LAST) AS INTEGER) AS rank_pos,
       test_name, result_count, critical_rate_pct
FROM k ORDER BY rank_pos LIMIT 15
"""

PUBLISH_SPLIT_SQL = f"""
WITH {_RESULTS},
c AS (SELECT count(*) FILTER (WHERE is_published) AS pub, count(*) FILTER (WHERE NOT is_published) AS unpub,
             count(*) AS n FROM cr)
SELECT 'Published' AS status, pub AS count FROM c WHERE n > 0
UNION ALL SELECT 'Not Published', unpub FROM c WHERE n > 0
"""

# Title case in SQL: upper-case each letter that starts a run of letters.
INVOICES_BY_STATUS_SQL = r"""
WITH t AS (
  SELECT invoice_id,
         CASE WHEN status IS NULL THEN NULL ELSE array_to_string(list_transform(
           generate_series(1, length(status)),
           lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substring(status, i - 1, 1), '^\p{L}$')
                     THEN upper(substring(status, i, 1)) ELSE lower(substring(status, i, 1)) END), '') END AS status
  FROM lab_invoices)
SELECT status, count(DISTINCT invoice_id) AS count FROM t GROUP BY 1
"""
