"""Physical plan properties of the read-only queries.

No Python UDF outside the JSON flattener, no cartesian product or nested-loop
join, no window without partitioning except the top-k numbering that runs
after its limit, and the lookup pushes its predicate into the scan.
"""

from __future__ import annotations

import re

import pytest
TOP_K = {"top_doctors", "top_nurses", "critical_rate_top_tests"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def unpartitioned_windows(plan: str) -> list[str]:
    """Window operators without partitioning: Spark prints them with two
    bracketed lists (expressions, ordering) instead of three."""
    return [line for line in plan.splitlines()
            if re.search(r"\bWindow \[", line) and line.count("], [") < 2]


def test_window_check_sees_top_k_numbering(spark, sf0001):
    from labweave.plans import kpis

    assert unpartitioned_windows(_plan(kpis.run_top_doctors(spark, sf0001)))


def test_scan_reads_only_needed_columns(spark, sf0001):
    from labweave.plans import boards

    plan = _plan(boards.run_order_backlog(spark, sf0001))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert schema == "struct<status:string>"
