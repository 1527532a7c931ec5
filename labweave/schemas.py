"""Declared schemas of the lab tables as the jobs receive them.

Readers apply these instead of inferring, so a file lacking a column still
yields it (as NULL) and plans never depend on what a file happens to hold.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TEST_TYPES = _schema(
    ("test_type_id", _L), ("name", _S), ("unit", _S), ("result_type", _S),
    ("normal_min", _D), ("normal_max", _D), ("critical_min", _D), ("critical_max", _D),
)

LAB_USERS = _schema(
    ("user_id", _L), ("first_name", _S), ("last_name", _S), ("username", _S),
    ("role", _S), ("status", _S), ("created_at", _TS), ("updated_at", _TS),
)

LAB_PATIENTS = _schema(
    ("patient_id", _L), ("user_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S),
    ("date_of_birth", _S), ("gender", _S), ("current_status", _S), ("admission_date", _S),
    ("discharge_date", _S), ("allergies", _S),
)

LAB_ORDERS = _schema(
    ("order_id", _L), ("patient_user_id", _L), ("ordered_by_doctor_id", _L), ("ordered_at", _TS),
    ("priority", _S), ("status", _S), ("notes", _S),
)

# Own fields of a result, then the fields the results feed copies from the
# catalogue, the staff and the order at delivery time.
LAB_RESULTS = _schema(
    ("result_id", _L), ("order_id", _L), ("test_type_id", _L), ("performed_by", _L),
    ("performed_at", _TS), ("value", _S), ("flag", _S), ("doctor_reviewed_by", _L),
    ("doctor_reviewed_at", _TS), ("publish_status", _S), ("published_at", _TS),
    ("test_name", _S), ("unit", _S), ("normal_min", _D), ("normal_max", _D),
    ("critical_min", _D), ("critical_max", _D), ("result_type", _S),
    ("performed_by_name", _S), ("reviewed_by_name", _S), ("patient_user_id", _L),
    ("ordered_at", _TS), ("order_status", _S), ("doctor_name", _S),
)

RESULT_OWN_COLUMNS = [f.name for f in LAB_RESULTS.fields[:11]]

ARCHIVED_RESULTS = _schema(
    ("result_id", _L), ("order_id", _L), ("test_name", _S), ("value", T.DecimalType(10, 2)),
    ("unit", _S), ("flag", _S), ("performed_at", _TS), ("doctor_reviewed_by", _S),
    ("archived_at", _TS),
)

LAB_INVOICES = _schema(
    ("invoice_id", _L), ("patient_user_id", _L), ("patient_id", _L), ("total", _D),
    ("status", _S), ("created_at", _TS), ("paid_at", _TS),
)

STUDENTS = _schema(
    ("id", _L), ("name", _S), ("lastname", _S), ("age", _I), ("grade", _S), ("major", _S),
    ("gpa", _D), ("enrollment_year", _I),
)

API_PAYLOADS = _schema(
    ("payload_id", _L), ("dataset", _S), ("endpoint", _S), ("fetched_at", _TS),
    ("http_status", _I), ("body", _S),
)

TABLES: dict[str, T.StructType] = {
    "test_types": TEST_TYPES,
    "lab_users": LAB_USERS,
    "lab_patients": LAB_PATIENTS,
    "lab_orders": LAB_ORDERS,
    "lab_results": LAB_RESULTS,
    "archived_results": ARCHIVED_RESULTS,
    "lab_invoices": LAB_INVOICES,
    "students": STUDENTS,
    "api_payloads": API_PAYLOADS,
}
