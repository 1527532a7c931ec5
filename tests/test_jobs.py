"""Jobs over the curated and relational tables: brute-force results, reruns, restarts and failures of a part."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest

from labweave.functions.numbers import number_identity, whole_number
from labweave.plans import deltas, payload_etl
from labweave.plans.clean import staff_by_role
from labweave.plans.errors import ValidationError
from labweave.sources import read_table
from labweave.streaming import critical_alerts


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_equal_numbers_are_one_identity(spark):
    texts = ["12", " 12.0 ", "+012.00", "1.2e1", "-12", "0", "-0.0", ".50", "0.5", "x", "", None, "12.0000000000000000000001", "1" * 60]
    got = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "k int, text string").select("k", number_identity("text"), whole_number("text"))
    assert [tuple(row)[1:] for row in got.orderBy("k").collect()] == [
        ("12.", 12), ("12.", 12), ("12.", 12), ("12.", 12), ("-12.", -12), (".", 0), (".", 0), (".5", None), (".5", None),
        (None, None), (None, None), (None, None), ("12.0000000000000000000001", None), ("1" * 60 + ".", None),
    ]


def merged(table) -> list:
    """The latest row of each number, and every other id."""
    found = {}
    for row in sorted(table.collect(), key=lambda row: row["id"].encode(), reverse=True):
        try:
            key = Decimal(row["id"])
        except ArithmeticError:
            key = row["id"]
        if key not in found or row["load_ts"] >= found[key]["load_ts"]:
            found[key] = row
    return list(found.values())


def test_a_failing_dataset_stops_no_other(spark, odd_dir, tmp_path, monkeypatch):
    store = payload_etl.CuratedStore(spark, str(tmp_path))
    store.create_if_absent()

    def fail(*_):
        raise OSError("disk is full")

    monkeypatch.setattr(store.curated["invoices"], "append", fail)
    payloads = read_table(spark, odd_dir, "api_payloads")
    payload_etl.apply_responses(spark, store, payloads)
    assert rows(store.curated["orders"].read().select("id")) == rows(payload_etl.curated_state(payloads, "orders").select("id"))
    assert store.curated["invoices"].read().count() == 0
    audit = store.audit.read().collect()
    assert {row["payload_id"] for row in audit} == {row["payload_id"] for row in payloads.select("payload_id").collect()}
    written = [row for row in audit if row["dataset_name"] == "invoices" and "failed check" not in (row["error_message"] or "")]
    assert written and all(row["load_status"] == "FAILED" and "disk is full" in row["error_message"] and row["row_count"] == 0 for row in written)
    assert any(row["load_status"] == "SUCCESS" for row in audit)


def test_alerts_survive_a_restart_and_a_replayed_batch(spark, odd_dir, tmp_path):
    first = rows(critical_alerts.stream_critical_alerts(spark, odd_dir, str(tmp_path)))
    assert rows(critical_alerts.stream_critical_alerts(spark, odd_dir, str(tmp_path))) == first
    log = spark.read.parquet(f"{tmp_path}/alert_log")
    log.limit(40).coalesce(1).write.mode("append").parquet(f"{tmp_path}/alert_log")
    assert rows(critical_alerts.read_alerts(spark, str(tmp_path))) == first


def test_observed_ranges_keep_their_rank_guarantee(spark, sf001):
    values = defaultdict(list)
    for row in deltas.measured_results(read_table(spark, sf001, "lab_results")).collect():
        values[row["test_type_id"]].append(row["numeric_value"])
    bounds = {row["test_type_id"]: row for row in read_table(spark, sf001, "test_types").collect()}
    got = {row["test_type_id"]: row for row in deltas.run_observed_ranges(spark, sf001).collect()}
    assert set(got) == set(values)
    for test, held in values.items():
        row, size = got[test], len(held)
        assert row["value_count"] == size and row["low"] in held and row["high"] in held
        assert sum(value <= row["low"] for value in held) >= 0.015 * size and sum(value < row["low"] for value in held) <= 0.035 * size
        assert sum(value <= row["high"] for value in held) >= 0.965 * size and sum(value < row["high"] for value in held) <= 0.985 * size
        low, high = (bounds[test]["normal_min"], bounds[test]["normal_max"]) if test in bounds else (None, None)
        outside = sum((low is not None and value < low) or (high is not None and value > high) for value in held)
        assert row["outside_pct"] == pytest.approx(100 * outside / size)


def test_staff_needs_doctors_and_nurses(spark):
    users = spark.createDataFrame([(1, None, None, "a", "Nurse"), (2, None, None, "b", "doctor "), (3, None, None, "c", None)], "user_id long, first_name string, last_name string, username string, role string")
    with pytest.raises(ValidationError, match="doctor"):
        staff_by_role(users)
