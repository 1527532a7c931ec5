"""Landed response files and struct flattening."""

from __future__ import annotations

from labweave.plans.payload_etl import payload_validation
from labweave.sources.landed import flatten_struct_columns, read_landed_files
from labweave.sources.payloads import unwrap_records


def test_landed_files_feed_the_payload_etl(spark, tmp_path):
    landing = tmp_path / "orders"
    landing.mkdir()
    # Made-up response bodies for the test: an array, a data envelope, truncated text.
    (landing / "a.json").write_text('[{"id": 1, "status": "x"}, {"id": 2}]')
    (landing / "b.json").write_text('{"data": [{"id": "3"}], "page": 1}')
    (landing / "c.json").write_text('[{"id": 4, "status": "tru')
    payloads = read_landed_files(spark, str(landing), "orders")
    assert payloads.count() == 3
    records = unwrap_records(payloads)
    assert records.count() == 3
    failures = sorted((r["failure"] or "") for r in payload_validation(payloads).collect())
    assert failures == ["", "", "not_json"]


def test_flatten_struct_columns(spark):
    df = spark.createDataFrame(
        [(1, (2, (3, "x")), [1, 2])],
        "id long, patient struct<pid:long, name:struct<n:long, first:string>>, tags array<long>")
    flat = flatten_struct_columns(df)
    assert flat.columns == ["id", "patient.pid", "patient.name.n", "patient.name.first", "tags"]
    assert tuple(flat.first()) == (1, 2, 3, "x", [1, 2])
