"""Operators and column functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from labweave.functions import parse_number, round_half_even, title_case
from labweave.operators.aggregate import equal_width_histogram
from labweave.operators.dml import delete_where, update_where
from labweave.operators.keyed import assign_ids, pick_per_key, prior_max, upsert
from labweave.operators.rules import ANALYTE_RULES
from labweave.plans.clean import clean_users, staff_roles
from labweave.plans.rules import reflag_results, standardize_values
from labweave.sources.payloads import flatten_record_text, unwrap_records


def test_parse_number_accepts_only_plain_decimals(spark):
    texts = ["\t7\n", " 12 ", "-1.5", ".5", "5.", "1e3", "+2E-2", "nan", "inf", "1d", "<0.5", "", None, "Negative", "1e999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got[:-1] == [7.0, 12.0, -1.5, 0.5, 5.0, 1000.0, 0.02, None, None, None, None, None, None, None]


def test_round_half_even_on_scaled_value(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (2.5,), (-0.125,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x")).collect()]
    assert got == [0.12, 0.14, 2.5, -0.12, None]


def test_title_case_runs_of_letters(spark):
    rows = [("in_progress",), (" UNPAID",), ("paid\t",), ("ärger öl",), ("",), (None,), ("x1y",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(title_case("s")).collect()]
    assert got == ["In_Progress", " Unpaid", "Paid\t", "Ärger Öl", "", None, "X1Y"]


def test_display_name_falls_back_to_username(spark):
    # Made-up accounts for the test.
    rows = [(1, " Ann ", "\tLee", "doc_a"), (2, None, "  ", "nurse_b"), (3, "", None, "patient_c"), (4, "Bo", None, "staff_d")]
    users = spark.createDataFrame(rows, "user_id long, first_name string, last_name string, username string")
    users = users.withColumns({"role": F.lit(None).cast("string"), "status": F.lit(None).cast("string"),
                               "created_at": F.lit(None).cast("timestamp_ntz"),
                               "updated_at": F.lit(None).cast("timestamp_ntz")})
    got = {r["user_id"]: (r["full_name"], r["display_name"]) for r in clean_users(users).collect()}
    assert got == {1: ("Ann Lee", "Ann Lee"), 2: ("", "nurse_b"), 3: ("", "patient_c"), 4: ("Bo", "Bo")}
    roles = {r["user_id"]: r["role_group"] for r in staff_roles(users).collect()}
    assert roles == {1: "doctor", 2: "nurse", 3: "patient"}


def test_histogram_edges_and_constant_input(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 5, 10, 10]] + [(None,)], "x double")
    got = sorted(tuple(r) for r in equal_width_histogram(df, "x", 10).collect())
    assert got == [(1, 0.0, 1.0, 1), (2, 1.0, 2.0, 1), (3, 2.0, 3.0, 1), (6, 5.0, 6.0, 1), (10, 9.0, 10.0, 2)]
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    assert [tuple(r) for r in equal_width_histogram(const, "x", 10).collect()] == [(1, 3.0, 3.0, 2)]
    empty = spark.createDataFrame([(None,)], "x double")
    assert equal_width_histogram(empty, "x", 10).count() == 0


def test_pick_per_key_keeps_whole_rows_and_null_key(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 7, "b"), (None, 1, "c"), (None, 2, "d")], "k long, v long, s string")
    got = sorted((r["k"] or -1, r["v"], r["s"]) for r in pick_per_key(df, ["k"], [F.col("v")], last=True).collect())
    assert got == [(-1, 2, "d"), (1, 7, "b")]


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "id long, p string, q string")
    batch = spark.createDataFrame([(2, None, "z"), (3, "c", None)], "id long, p string, q string")
    once = upsert(target, batch, "id")
    twice = upsert(once, batch, "id")
    want = [(1, "a", "x"), (2, None, "z"), (3, "c", None)]
    assert sorted(tuple(r) for r in once.collect()) == want
    assert sorted(tuple(r) for r in twice.collect()) == want


def test_update_sees_old_values_and_delete_keeps_null(spark):
    df = spark.createDataFrame([(1, 18, "Statistics"), (2, None, "Statistics"), (3, 30, None)], "id long, age int, major string")
    up = update_where(df, F.col("major") == "Statistics", {"age": F.col("age") + 1, "major": F.lit("Stats")})
    got = sorted(tuple(r) for r in up.collect())
    assert got == [(1, 19, "Stats"), (2, None, "Stats"), (3, 30, None)]
    kept = delete_where(up, F.col("age") < 20)
    assert sorted(r["id"] for r in kept.collect()) == [2, 3]


def test_assign_ids_consecutive_over_partitions(spark):
    df = spark.range(0, 1000, 7).select((F.col("id") * 3).alias("old")).repartition(5)
    got = assign_ids(df, "old", start=1).orderBy("old").collect()
    assert [r["new_id"] for r in got] == list(range(1, len(got) + 1))


def _results(spark, rows):
    return spark.createDataFrame(rows, "result_id long, test_name string, value string, flag string")


def test_reflag_thresholds_both_sides(spark):
    rows = [(1, "Fasting Glucose", "99", "x"), (2, "glucose", "180", None), (3, "GLUCOSE", "180.5", None),
            (4, "HDL", "24.9", None), (5, "hdl", "40", None), (6, "Total Cholesterol", "300", None),
            (7, "Cholesterol", "300", None), (8, "Rapid Flu", "Negative", None), (9, "covid", "Positive", None),
            (10, "covid", None, None), (11, None, None, None), (12, "Hemoglobin", "low", None),
            (13, "Protein, Urine 24h", "15", None), (14, "HbA1c", "5.7", None)]
    got = {r["result_id"]: (r["rule_no"], r["computed_flag"]) for r in reflag_results(_results(spark, rows)).collect()}
    assert got == {1: (1, "normal"), 2: (1, "abnormal"), 3: (1, "critical"), 4: (4, "critical"), 5: (4, "normal"),
                   6: (6, "critical"), 7: (13, "normal"), 8: (12, "normal"), 9: (12, "abnormal"), 10: (12, None),
                   11: (13, "normal"), 12: (10, None), 13: (11, "abnormal"), 14: (2, "abnormal")}


def test_standardize_clamps_and_prints(spark):
    rows = [(1, "glucose", "300.4", None), (2, "creatinine", "0.1", None), (3, "wbc", "5.65", None),
            (4, "covid", " Negative ", None), (5, "other", "12", None), (6, "ldl", "x", None), (7, "bun", "1e1", None)]
    got = {r["result_id"]: r["standard_value"] for r in standardize_values(_results(spark, rows)).collect()}
    assert got == {1: "240", 2: "0.30", 3: "5.6", 4: " Negative ", 5: "12.0", 6: None, 7: "10"}


def test_rule_table_is_in_matching_order():
    assert [r.no for r in ANALYTE_RULES] == list(range(1, 14))


def test_unwrap_records_shapes(spark):
    bodies = [(1, '[{"a": 1}, 5, {"b": 2.0}]'), (2, '{"results": [{"r": 1}], "data": [{"d": 1}]}'),
              (3, '{"results": 3, "data": [{"d": 1}]}'), (4, '{"id": 7}'), (5, "[]"), (6, '{"data": []}'),
              (7, "[{truncated"), (8, '"text"')]
    df = spark.createDataFrame([(i, "x", b) for i, b in bodies], "payload_id long, dataset string, body string")
    got = sorted((r["payload_id"], r["record_pos"], r["record"].replace(" ", "")) for r in unwrap_records(df).collect())
    assert got == [(1, 0, '{"a":1}'), (1, 2, '{"b":2.0}'), (2, 0, '{"r":1}'), (3, 0, '{"d":1}'), (4, 0, '{"id":7}')]


def test_flatten_keeps_arrays_and_number_text():
    got = flatten_record_text('{"a": {"b": {"c": 1.50}}, "e": {}, "l": [1, {"x": "y"}], "s": "12", "n": 12}')
    assert got == [("a.b.c", "1.50"), ("l", '[1,{"x":"y"}]'), ("s", '"12"'), ("n", "12")]


def test_date_and_age_parsing(spark):
    from labweave.plans.boards import patient_board
    # Made-up patient profiles for the test.
    rows = [(1, None, "A", "B", None, " 1980-05-15 ", "F", " inpatient ", "2026-02-01", "", "None"),
            (2, 9, None, None, None, "1990/12/10", None, None, "", None, None),
            (None, 10, None, None, None, "2026-03-01", None, "OUTPATIENT", "2025-13-01", None, None)]
    schema = ("patient_id long, user_id long, first_name string, last_name string, email string, date_of_birth string, "
              "gender string, current_status string, admission_date string, discharge_date string, allergies string")
    got = [tuple(r) for r in patient_board(spark.createDataFrame(rows, schema), dt.date(2026, 3, 1)).collect()]
    assert got[0][0] == 1 and got[0][4] == "INPATIENT" and got[0][5] == dt.date(1980, 5, 15) and got[0][9] == 45
    assert got[1][0] == 2 and got[1][5] is None and got[1][6] is None and got[1][9] is None
    assert got[2][0] == 10 and got[2][9] == 0 and got[2][6] is None


def test_normalize_columns_and_collision(spark):
    import pytest

    from labweave.operators.frame import normalize_columns
    from labweave.plans.errors import ValidationError

    df = spark.createDataFrame([(1, 2)], "` Status` long, Created_At long")
    assert normalize_columns(df).columns == ["status", "created_at"]
    with pytest.raises(ValidationError):
        normalize_columns(spark.createDataFrame([(1, 2)], "`Status` long, `status ` long"))


def test_parse_id(spark):
    from labweave.functions import parse_id

    df = spark.createDataFrame([("12",), (" 7 ",), ("1.0",), ("1.5",), ("",), ("nan",), (None,)], "t string")
    assert [r[0] for r in df.select(parse_id("t")).collect()] == [12, 7, 1, None, None, None, None]


def test_resolve_primary_key_and_validation(spark):
    import pytest

    from labweave.operators.frame import dataset_checks, resolve_primary_key, validate_dataset
    from labweave.plans.errors import ValidationError

    df = spark.createDataFrame([(None, " 5 "), ("nan", "6")], "id string, order_id string")
    assert [r["pk_id"] for r in resolve_primary_key(df).collect()] == ["5", "6"]
    with pytest.raises(ValidationError):
        resolve_primary_key(spark.createDataFrame([("",), ("None",)], "id string"))
    checks = {r["check_name"]: r["passed"] for r in dataset_checks(df, "id").collect()}
    assert checks == {"not_empty": True, "key_present": True, "no_null_key": False}
    with pytest.raises(ValidationError):
        validate_dataset(df, "id")
    validate_dataset(df, "order_id")


def test_prior_max_matches_brute_force_across_blocks(spark):
    import random
    rnd = random.Random(7)
    rows = []
    for order in range(400):
        # Key "hot" holds about a third of all rows; equal orders repeat within a key.
        key = "hot" if rnd.random() < 0.35 else rnd.choice(["a", "b", "c", None])
        for _ in range(rnd.choice([1, 1, 2])):
            value = rnd.choice([None, rnd.randint(0, 50)])
            rows.append((key, order, value, len(rows)))
    df = spark.createDataFrame(rows, "k string, o long, v long, rid long")
    got = {r["rid"]: r["prior_max"] for r in prior_max(df, ["k"], "o", "v", block=16).collect()}
    want = {}
    for k, o, _, rid in rows:
        earlier = [v for k2, o2, v, _ in rows if k2 == k and o2 < o and v is not None]
        want[rid] = max(earlier) if earlier else None
    assert got == want

