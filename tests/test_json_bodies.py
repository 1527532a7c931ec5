"""Response bodies are read as they were written, valid ones of any size and no others."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from labweave.plans import payload_etl
from labweave.sources.json_bodies import find_records, read_record
from labweave.sources.payloads import unwrap_records

PAYLOADS = "payload_id long, dataset string, endpoint string, fetched_at timestamp_ntz, http_status int, body string"


@pytest.mark.parametrize("body", [
    "", " ", "[", "[1,]", "[{}", '{"a":1', '{"a" 1}', "{'a':1}", '[{"id":1}] tail', '{"a":1,}', "[NaN]", "nul", '["\n"]', '{"data":[{"id":1}', "[1 2]", "[" * 100_000,
])
def test_invalid_bodies_have_no_reading(body):
    assert find_records(body, ("data",)) is None


@pytest.mark.parametrize(("body", "positions"), [
    ("[]", []), ("12", []), ('"x"', []), (" null ", []), ("{}", [0]), ('[1, {"a": {}}, [], {"b": "}"}]', [1, 3]),
    ('{"data": [], "x": 1}', []), ('{"data": {"id": 1}}', [0]), ('{"meta": [1], "data": [{"id": 1}, null, {}]}', [0, 2]),
    ('{"data": [{}, {}], "results": [{}]}', [0]), ('{"results": 3, "data": [{}, {}]}', [0, 1]),
])
def test_records_are_found_at_their_positions(body, positions):
    found = find_records(body, ("results", "data"))
    assert [position for position, _ in found] == positions
    assert all(isinstance(json.loads(read_record(body, start)[0]), dict) for _, start in found)


def test_values_are_kept_as_written():
    record = '{"id": 12.00, "big": 12345678901234567.123456789, "e": 1E5, "s": " 1\\u0041 ", "n": null, "t": true, "l": [1.50, {"a": 2.0}], "id": 13.0}'
    text, fields = read_record(record, 0)
    assert text == record
    assert fields == {"id": "13.0", "big": "12345678901234567.123456789", "e": "1E5", "s": " 1A ", "n": None, "t": "true", "l": '[1.50,{"a":2.0}]'}


def landed(spark, *bodies):
    rows = [(k, "invoices", "/invoices", None, 200, body) for k, body in enumerate(bodies)]
    return spark.createDataFrame(rows, PAYLOADS).withColumn("fetched_at", payload_etl.F.expr("timestamp_ntz'2026-01-01' + make_interval(0,0,0,payload_id)"))


def test_keys_and_amounts_keep_their_digits(spark):
    payloads = landed(spark, '[{"id": 12.00, "amount": 12345678901234567.123456789}, {"id": 12.0, "amount": "0.5"}]', '{"id": 7, "id": 8, "amount": 1}', '[{"id":1}] tail')
    stats = {row["payload_id"]: row["rows_after"] for row in payload_etl.payload_key_stats(payloads).collect()}
    assert stats == {0: 2, 1: 1}
    failures = {row["payload_id"]: row["failure"] for row in payload_etl.payload_validation(payloads).collect()}
    assert failures == {0: None, 1: None, 2: "not_json"}
    amounts = {row["id"]: row["amount"] for row in payload_etl.curated_state(payloads, "invoices").collect()}
    assert amounts == {"12.00": Decimal("12345678901234567.123456789"), "12.0": Decimal("0.500000000"), "8": Decimal(1)}


def test_totals_are_rounded_once(spark):
    payloads = landed(spark, '[{"id": 1, "total": 0.00499999999995}, {"id": 2, "total": "0.005"}, {"id": 3, "total": -2.675}, {"id": 4, "total": "x"}]')
    totals = {row["id"]: str(row["total"]) for row in payload_etl.typed_invoice_rows(payloads).collect()}
    assert totals == {"1": "0.00", "2": "0.01", "3": "-2.68", "4": "0.00"}


def test_a_long_body_gives_all_its_records(spark):
    body = '{"data": [' + ",".join(f'{{"id": {k}, "note": "{"long note " * 800}"}}' for k in range(2500)) + "]}"
    assert len(body) > 20_000_000
    assert unwrap_records(landed(spark, body)).count() == 2500
