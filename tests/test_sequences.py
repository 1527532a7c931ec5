"""Neighbouring rows per key and what is built on them, against plain loops."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from labweave.operators.sequence import with_neighbours
from labweave.plans.status_history import landed_statuses, status_history, status_history_job
from labweave.sources import read_table


def test_neighbours_cross_the_borders_of_ranges(spark):
    """One key holds a third of all rows and others lie between, so keys span, fill and share ranges."""
    rng = random.Random(8)
    rows = [(rng.choice(["a", "b", "hot", "hot", "z" + str(k % 50)]), k, None if k == 7 else k % 13) for k in range(3000)]
    got = with_neighbours(spark.createDataFrame(rows, "key string, at long, value long").repartition(7), ["key"], ["at"]).collect()
    assert len(got) == len(rows)
    by_key = {key: sorted(members, key=lambda row: row[1]) for key, members in itertools.groupby(sorted(rows, key=lambda row: row[0]), key=lambda row: row[0])}
    for row in got:
        held = by_key[row["key"]]
        at = held.index((row["key"], row["at"], row["value"]))
        assert row["place"] == at + 1
        assert (tuple(row["previous"]) if row["previous"] else None) == (held[at - 1] if at else None)
        assert (tuple(row["following"]) if row["following"] else None) == (held[at + 1] if at + 1 < len(held) else None)


def test_no_rows_have_no_neighbours(spark):
    assert with_neighbours(spark.createDataFrame([], "key string, at long"), ["key"], ["at"]).count() == 0


def runs(statuses) -> set[tuple]:
    found = set()
    ordered = sorted(statuses, key=lambda row: (row["dataset_name"], row["id"], row["fetched_at"], row["payload_id"]))
    for key, rows in itertools.groupby(ordered, key=lambda row: (row["dataset_name"], row["id"])):
        starts = [(status, next(same)["fetched_at"]) for status, same in itertools.groupby(rows, key=lambda row: row["status"])]
        ends = [start for _, start in starts[1:]] + [None]
        found |= {(*key, version, status, start, end) for version, ((status, start), end) in enumerate(zip(starts, ends, strict=True), 1)}
    return found


def test_history_joins_equal_statuses(spark):
    times = [dt.datetime(2026, 1, day) for day in (1, 2, 3, 3, 5, 6)]
    made = [("orders", "1", at, k, status) for k, (at, status) in enumerate(zip(times, ["new", "new", None, None, "new", "done"], strict=True))]
    statuses = spark.createDataFrame([*made, ("results", "1", times[0], 9, None)], "dataset_name string, id string, fetched_at timestamp_ntz, payload_id long, status string")
    got = sorted(map(tuple, status_history(statuses).collect()), key=repr)
    assert got == sorted([
        ("orders", "1", 1, "new", times[0], times[2]), ("orders", "1", 2, None, times[2], times[4]),
        ("orders", "1", 3, "new", times[4], times[5]), ("orders", "1", 4, "done", times[5], None), ("results", "1", 1, None, times[0], None),
    ], key=repr)


def test_history_of_landed_responses_and_its_rerun(spark, odd_dir, tmp_path):
    want = runs(landed_statuses(read_table(spark, odd_dir, "api_payloads")).collect())
    for _ in range(2):
        rows = status_history_job(spark, odd_dir, str(tmp_path)).collect()
        assert len(rows) == len(want)
        assert {tuple(row) for row in rows} == want
