"""The payload ETL against a direct, one-response-at-a-time Python reading of
the same landed responses."""

from __future__ import annotations

import decimal
import json
import os
import re

import duckdb
import pytest

from labweave.plans import payload_etl

MISSING = {"", "nan", "None", "null"}
CANDIDATES = ["id", "order_id", "result_id", "invoice_id", "uuid", "_id"]
OWN = {"orders": CANDIDATES, "invoices": ["id", "invoice_id"], "results": ["id", "result_id"]}
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def responses(base):
    con = duckdb.connect()
    path = os.path.join(base, "api_payloads.parquet")
    return con.execute(f"SELECT payload_id, dataset, fetched_at, http_status, body FROM '{path}'").fetchall()


def parse(body):
    try:
        return True, json.loads(body)
    except ValueError:
        return False, None


def load_reading(doc):
    if isinstance(doc, list):
        return [r for r in doc if isinstance(r, dict)]
    if isinstance(doc, dict):
        if isinstance(doc.get("data"), list):
            return [r for r in doc["data"] if isinstance(r, dict)]
        return [doc]
    return []


def text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def key_of(rec, name):
    for k, v in rec.items():
        if k.strip().lower() == name:
            t = text(v)
            if t is None:
                return None
            t = t.strip()
            return None if t in MISSING else t
    return None


def choose(recs, cands):
    for c in cands:
        keys = [key_of(r, c) for r in recs]
        if any(k is not None for k in keys):
            return c, keys
    return None, None


def model(base):
    out = {}
    for pid, ds, fetched, status, body in responses(base):
        ok, doc = parse(body)
        recs = load_reading(doc) if ok else []
        default_col, default_keys = choose(recs, CANDIDATES)
        own_col, own_keys = choose(recs, OWN.get(ds, CANDIDATES))
        names = {}
        for r in recs:
            for k in r:
                names.setdefault(k.strip().lower(), set()).add(k)
        collides = any(len(v) > 1 for v in names.values())
        usable = [k for k in (own_keys or []) if k is not None]
        failure = ("http_status" if status != 200 else "not_json" if not ok else "no_records" if not recs
                   else "name_collision" if collides else "no_key" if own_col is None
                   else "empty_after_cleanup" if not usable else None)
        out[pid] = dict(ds=ds, fetched=fetched, status=status, recs=recs, default=(default_col, default_keys),
                        own=(own_col, own_keys), failure=failure)
    return out


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


def test_key_choice_and_stats(spark, base):
    m = model(base)
    got = {r["payload_id"]: r for r in payload_etl.run_payload_key_choice(spark, base).collect()}
    want = {pid: v for pid, v in m.items() if v["status"] == 200 and v["recs"]}
    assert set(got) == set(want)
    for pid, v in want.items():
        col, keys = v["default"]
        assert got[pid]["key_column"] == col, pid
        assert got[pid]["usable_keys"] == (sum(k is not None for k in keys) if col else 0), pid
    stats = {r["payload_id"]: r for r in payload_etl.run_payload_key_stats(spark, base).collect()}
    assert set(stats) == {pid for pid, v in want.items() if v["default"][0]}
    for pid, r in stats.items():
        keys = m[pid]["default"][1]
        usable = [k for k in keys if k is not None]
        assert (r["rows_before"], r["null_keys"], r["duplicate_keys"], r["rows_after"]) == (
            len(keys), len(keys) - len(usable), len(usable) - len(set(usable)), len(set(usable))), pid


def test_validation(spark, base):
    m = model(base)
    checked = payload_etl.run_payload_validation(spark, base)
    got = {r["payload_id"]: (r["failure"], r["passed"]) for r in checked.collect()}
    assert got == {pid: (v["failure"], v["failure"] is None) for pid, v in m.items()}


def _expected_curated(m, dataset):
    table = {}
    order = sorted((v["fetched"], pid) for pid, v in m.items() if v["ds"] == dataset and v["failure"] is None)
    for fetched, pid in order:
        v = m[pid]
        col, keys = v["own"]
        seen = set()
        for rec, key in zip(v["recs"], keys):
            if key is None or key in seen:
                continue
            seen.add(key)
            norm = {k.strip().lower(): val for k, val in rec.items()}
            row = {f: text(norm.get(f)) for f in payload_etl.CURATED_FIELDS[dataset]}
            if dataset == "invoices":
                amt = row["amount"]
                row["amount"] = (decimal.Decimal(amt.strip()).quantize(decimal.Decimal("1e-9"))
                                 if amt is not None and NUMBER.fullmatch(amt.strip()) else None)
            row["load_ts"] = fetched
            table[key] = row
    return table


@pytest.mark.parametrize("dataset", ["orders", "invoices", "results"])
def test_curated_state(spark, base, dataset):
    m = model(base)
    want = _expected_curated(m, dataset)
    run = {"orders": payload_etl.run_orders_curated, "invoices": payload_etl.run_invoices_curated,
           "results": payload_etl.run_results_curated}[dataset]
    got = {r["id"]: r.asDict() for r in run(spark, base).collect()}
    assert set(got) == set(want)
    for key, row in want.items():
        for f, v in row.items():
            g = got[key][f]
            if isinstance(v, decimal.Decimal) and g is not None:
                assert decimal.Decimal(g) == v, (key, f)
            else:
                assert g == v, (key, f, g, v)


def _iso(text_value):
    import datetime as dt

    if text_value is None:
        return None
    t = text_value.strip()
    m = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2})([T ]([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?))?Z?", t)
    if not m:
        return None
    try:
        if not m.group(2):
            return dt.datetime.fromisoformat(m.group(1))
        frac = (m.group(5) or "")[1:7]
        base = m.group(1) + " " + m.group(3).split(".")[0]
        if len(base) == 16:
            base += ":00"
        value = dt.datetime.fromisoformat(base)
        return value.replace(microsecond=int(frac.ljust(6, "0"))) if frac else value
    except ValueError:
        return None


def test_typed_invoice_load(spark, base):
    m = model(base)
    want = {}
    order = sorted((v["fetched"], pid) for pid, v in m.items()
                   if v["ds"] == "invoices" and v["status"] == 200 and v["recs"] and v["failure"] != "name_collision")
    for fetched, pid in order:
        seen = set()
        for rec in m[pid]["recs"]:
            norm = {k.strip().lower(): val for k, val in rec.items()}
            key = key_of(norm, "id")
            if key is None or key in seen:
                continue
            seen.add(key)
            total = text(norm.get("total"))
            amount = (decimal.Decimal(total.strip()) if total is not None and NUMBER.fullmatch(total.strip())
                      else decimal.Decimal(0))
            status = text(norm.get("status"))
            want[key] = (status.strip().lower() if status is not None else None,
                         amount.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP),
                         _iso(text(norm.get("created_at"))), _iso(text(norm.get("updated_at"))), fetched)
    got = {r["id"]: (r["status"], r["total"], r["created_at"], r["updated_at"], r["load_ts"])
           for r in payload_etl.typed_invoice_load(spark, base).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k] == want[k], (k, got[k], want[k])


def test_lateness_against_arrival_order(spark, base):
    m = model(base)
    want = {}
    for ds in {v["ds"] for v in m.values() if v["failure"] is None}:
        loaded = sorted(pid for pid, v in m.items() if v["ds"] == ds and v["failure"] is None)
        late, pairs, keys = 0, 0, set()
        for i, pid in enumerate(loaded):
            f = m[pid]["fetched"]
            earlier = [m[q] for q in loaded[:i]]
            if f is not None and any(e["fetched"] is not None and e["fetched"] > f for e in earlier):
                late += 1
            for key in {k for k in m[pid]["own"][1] if k is not None}:
                if f is not None and any(e["fetched"] is not None and e["fetched"] > f
                                         and key in e["own"][1] for e in earlier):
                    pairs += 1
                    keys.add(key)
        want[ds] = (len(loaded), late, pairs, len(keys))
    got = {r["dataset"]: (r["loaded_responses"], r["late_responses"], r["set_back_records"], r["set_back_keys"])
           for r in payload_etl.run_payload_lateness(spark, base).collect()}
    assert got == want

