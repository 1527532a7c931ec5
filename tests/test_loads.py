"""Reruns and restarts of the keyed load, batch and streaming."""

from __future__ import annotations

from labweave.plans.payload_etl import CuratedStore, curated_load_job, curated_state
from labweave.sources import read_table
from labweave.streaming.curated_stream import curated_keys, stream_curated_load


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rerun_changes_nothing_and_audits_once(spark, sf001, tmp_path):
    store_dir = str(tmp_path / "store")
    first = _rows(curated_load_job(spark, sf001, store_dir))
    store = CuratedStore(spark, store_dir)
    tables = {d: _rows(t.read()) for d, t in store.curated.items()}
    second = _rows(curated_load_job(spark, sf001, store_dir))
    assert first == second
    assert [r[0] for r in first] == list(range(1, len(first) + 1))
    assert {d: _rows(t.read()) for d, t in store.curated.items()} == tables
    payloads = read_table(spark, sf001, "api_payloads")
    for d, t in store.curated.items():
        want = _rows(curated_state(payloads, d).select("id", "payload_id", "load_ts"))
        assert _rows(t.read().select("id", "payload_id", "load_ts")) == want
    failed = [r for r in first if r[4] == "FAILED"]
    assert all(r[3] == 0 and r[5] for r in failed)
    assert all(r[5] is None for r in first if r[4] == "SUCCESS")


def test_stream_equals_batch_and_restart_is_idempotent(spark, sf001, tmp_path):
    store_dir = str(tmp_path / "stream")
    keys = _rows(stream_curated_load(spark, sf001, store_dir))
    payloads = read_table(spark, sf001, "api_payloads")
    want = []
    for d in ("orders", "invoices", "results"):
        want += [(d, *r) for r in _rows(curated_state(payloads, d).select("id", "payload_id", "load_ts"))]
    assert keys == sorted(want)
    again = _rows(stream_curated_load(spark, sf001, store_dir))
    assert again == keys
    store = CuratedStore(spark, store_dir)
    audit = store.audit.read()
    assert audit.count() == audit.select("payload_id").distinct().count() == payloads.count()
    assert _rows(curated_keys(store)) == keys
