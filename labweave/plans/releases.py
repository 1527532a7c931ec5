"""Which results of an order have been released: published orders with unreleased results, and the backlog per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labweave.functions import norm_lower
from labweave.plans.boards import CRITICAL_ROWS_SQL, critical_rows
from labweave.plans.clean import is_published
from labweave.sources import read_table


def result_releases(results: DataFrame) -> DataFrame:
    """One row per order and result: whether a copy of it is released, since when, and whether a copy is critical.

    The release time is the earliest publication, or the performance where a released copy has none.
    """
    rows = critical_rows(results.where("order_id IS NOT NULL AND result_id IS NOT NULL")).withColumn("released", is_published())
    return rows.groupBy("order_id", "result_id").agg(
        F.bool_or("released").alias("released"),
        F.min(F.when(F.col("released"), F.coalesce("published_at", "performed_at"))).alias("released_at"),
        F.bool_or("is_critical").alias("is_critical"),
    )


def published_orders(orders: DataFrame) -> DataFrame:
    """The ids of orders of which any row has the status 'published'."""
    return orders.where((norm_lower("status") == "published") & F.col("order_id").isNotNull()).select("order_id").distinct()


def unfinished_published_orders(orders: DataFrame, results: DataFrame) -> DataFrame:
    """Published orders without results or with unreleased ones, and how many of those are critical."""
    waiting = ~F.col("released")
    counts = result_releases(results).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("result_count"),
        F.count_if(waiting).alias("unreleased_results"),
        F.count_if(waiting & F.col("is_critical")).alias("critical_unreleased"),
    )
    joined = published_orders(orders).join(counts, "order_id", "left").fillna(0)
    return joined.where("result_count = 0 OR unreleased_results > 0")


def order_spans(orders: DataFrame, results: DataFrame) -> DataFrame:
    """Per order the day it was placed and the day it was finished: that of its last release, NULL while it is open."""
    placed = orders.where("order_id IS NOT NULL").groupBy("order_id").agg(F.min("ordered_at").cast("date").alias("placed_on")).dropna()
    done = result_releases(results).groupBy("order_id").agg(F.bool_and("released").alias("done"), F.max("released_at").cast("date").alias("last_on"))
    finished = F.when(F.col("done"), F.greatest("placed_on", "last_on"))  # greatest skips a NULL
    return placed.join(done, "order_id", "left").select("order_id", "placed_on", finished.alias("finished_on"))


def backlog_history(orders: DataFrame, results: DataFrame) -> DataFrame:
    """Per calendar day the orders placed, finished and still open at its end, and the mean days the open ones have waited.

    Orders are reduced to one row per day before anything is ordered, so the running sums see days, not orders.
    Days are summed within their year, on top of the totals of earlier years.
    """
    number = F.unix_date("placed_on").cast("long")
    spans = order_spans(orders, results)
    events = spans.select(F.explode(F.array(
        F.struct(F.col("placed_on").alias("day"), F.lit(1).alias("placed"), F.lit(0).alias("finished"), number.alias("waiting_since")),
        F.struct(F.col("finished_on").alias("day"), F.lit(0).alias("placed"), F.lit(1).alias("finished"), (-number).alias("waiting_since")),
    )).alias("event")).select("event.*").where("day IS NOT NULL")
    names = ["placed", "finished", "waiting_since"]
    per_day = events.groupBy("day").agg(*[F.sum(name).alias(name) for name in names])
    days = per_day.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("day"))
    ranged = days.join(per_day, "day", "left").fillna(0, names).withColumn("_range", F.year("day").cast("long"))
    opened = F.col("placed") - F.col("finished")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    years = ranged.groupBy("_range").agg(F.sum(opened).alias("opened"), F.sum("waiting_since").alias("since")).select(
        "_range", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_before") for name in ("opened", "since")]
    )
    until = Window.partitionBy("_range").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counted = ranged.join(F.broadcast(years), "_range").select(
        "day", "placed", "finished",
        (F.col("opened_before") + F.sum(opened).over(until)).alias("open_orders"),
        (F.col("since_before") + F.sum("waiting_since").over(until)).alias("since"),
    )
    waited = F.col("open_orders") * F.unix_date("day") - F.col("since")
    return counted.select("day", "placed", "finished", "open_orders", F.try_divide(waited, "open_orders").alias("mean_open_days"))


def run_unfinished_published_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return unfinished_published_orders(read_table(spark, base_dir, "lab_orders"), read_table(spark, base_dir, "lab_results"))


def run_backlog_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return backlog_history(read_table(spark, base_dir, "lab_orders"), read_table(spark, base_dir, "lab_results"))


_RELEASES = CRITICAL_ROWS_SQL + r""", released_rows AS (
  SELECT *, coalesce(lower(publish_status) = 'published', false) OR published_at IS NOT NULL AS is_published FROM c
  WHERE order_id IS NOT NULL AND result_id IS NOT NULL),
releases AS (
  SELECT order_id, result_id, bool_or(is_published) AS released, bool_or(is_critical) AS is_critical,
         min(coalesce(published_at, performed_at)) FILTER (WHERE is_published) AS released_at
  FROM released_rows GROUP BY 1, 2)
"""
UNFINISHED_PUBLISHED_ORDERS_SQL = _RELEASES + r"""
SELECT o.order_id, count(r.result_id) AS result_count, count(*) FILTER (WHERE NOT released) AS unreleased_results,
       count(*) FILTER (WHERE NOT released AND is_critical) AS critical_unreleased
FROM (SELECT DISTINCT order_id FROM lab_orders
      WHERE order_id IS NOT NULL AND lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'published') o
LEFT JOIN releases r USING (order_id) GROUP BY 1 HAVING count(r.result_id) = 0 OR count(*) FILTER (WHERE NOT released) > 0
"""
BACKLOG_HISTORY_SQL = _RELEASES + """, spans AS (
  SELECT placed_on, CASE WHEN done THEN greatest(placed_on, last_on) END AS finished_on
  FROM (SELECT order_id, CAST(min(ordered_at) AS DATE) AS placed_on FROM lab_orders WHERE order_id IS NOT NULL GROUP BY 1)
  LEFT JOIN (SELECT order_id, bool_and(released) AS done, CAST(max(released_at) AS DATE) AS last_on FROM releases GROUP BY 1) USING (order_id)
  WHERE placed_on IS NOT NULL),
days AS (
  SELECT CAST(unnest(generate_series(min(placed_on), greatest(max(placed_on), max(finished_on)), INTERVAL 1 DAY)) AS DATE) AS day FROM spans)
SELECT day, count(*) FILTER (WHERE placed_on = day) AS placed, count(*) FILTER (WHERE finished_on = day) AS finished,
       count(*) FILTER (WHERE finished_on IS NULL OR finished_on > day) AS open_orders,
       avg(day - placed_on) FILTER (WHERE finished_on IS NULL OR finished_on > day) AS mean_open_days
FROM days JOIN spans ON placed_on <= day GROUP BY 1
"""
