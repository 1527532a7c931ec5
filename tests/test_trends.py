"""Daily turnaround against exact figures computed by DuckDB."""

from __future__ import annotations

import math

from compare import duckdb_rows

from labweave.plans.trends import run_daily_turnaround

EXACT_SQL = """
WITH p AS (
  SELECT CAST(published_at AS DATE) AS d, (epoch_us(published_at) - epoch_us(ordered_at)) / 60000000.0 AS m
  FROM lab_results
  WHERE (coalesce(lower(publish_status) = 'published', false) OR published_at IS NOT NULL)
    AND ordered_at IS NOT NULL AND published_at IS NOT NULL)
SELECT d, count(*) AS n, round_even(avg(m) * 100, 0) / 100 AS mean_m, min(m) AS lo, max(m) AS hi,
       round_even(100.0 * count(*) FILTER (WHERE m <= 1440) / count(*) * 100, 0) / 100 AS within
FROM p GROUP BY d
"""


def test_daily_turnaround_counts_means_and_median_bounds(spark, sf001):
    got = {r["publish_day"]: r for r in run_daily_turnaround(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, EXACT_SQL)
    assert set(got) == {r[0] for r in rows}
    for d, n, mean_m, lo, hi, within in rows:
        g = got[d]
        assert g["published_results"] == n
        assert math.isclose(g["mean_minutes"], mean_m, abs_tol=1e-6)
        assert math.isclose(g["within_day_pct"], within, abs_tol=1e-6)
        assert lo <= g["median_minutes"] <= hi
