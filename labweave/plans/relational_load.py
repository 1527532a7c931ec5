"""Load orders and results into the relational tables under their declared rules.

Each table has a unique key, required columns and defaults, and results refer to loaded orders. A row that breaks a rule is
set aside with the name of the rule; the others load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labweave.functions import norm_lower
from labweave.operators.joins import left_lookup
from labweave.session import new_run_dir
from labweave.sources import read_table
from labweave.sources.published import publish

ORDERS = "order_id long, patient_id long, ordered_at timestamp_ntz, status string"
RESULTS = "result_id long, order_id long, test_name string, performed_at timestamp_ntz"
#: How far an order is along; of several rows the furthest one loads.
STAGES = ("in_progress", "reviewed", "published")
LOAD_TIME = dt.datetime(2026, 3, 1)


def first_missing(*columns: str) -> Column:
    """The rule that a row breaks by lacking one of its required columns, or NULL."""
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(f"{c} is required")) for c in columns])


def with_default(column: str, value: dt.datetime) -> Column:
    return F.coalesce(column, F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz"))


def one_per_key(rows: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """Let the row with the greatest ``order`` keep its key; the other valid rows of that key break its uniqueness."""
    valid = rows.where("rule IS NULL")
    chosen = valid.groupBy(F.col(key).alias("_key")).agg(F.max_by("row", F.struct(*order, -F.col("row"))).alias("_chosen"))
    joined = left_lookup(rows, chosen, key, "_key")
    repeated = F.col("rule").isNull() & (F.col("row") != F.col("_chosen"))
    return joined.withColumn("rule", F.when(repeated, F.lit(f"{key} is unique")).otherwise(F.col("rule"))).drop("_chosen")


def check_orders(orders: DataFrame, now: dt.datetime = LOAD_TIME) -> DataFrame:
    """Every order row in the table's columns with ``rule``, the rule it breaks (NULL if it loads)."""
    rows = orders.select(
        F.monotonically_increasing_id().alias("row"), "order_id", F.col("patient_user_id").alias("patient_id"),
        with_default("ordered_at", now).alias("ordered_at"), norm_lower("status").alias("status"),
    ).withColumn("rule", first_missing("order_id", "patient_id", "status"))
    stage = F.array_position(F.array(*map(F.lit, STAGES)), F.col("status"))
    return one_per_key(rows, "order_id", [stage, F.col("patient_id"), F.col("ordered_at"), F.col("status")])


def check_results(results: DataFrame, loaded_orders: DataFrame, now: dt.datetime = LOAD_TIME) -> DataFrame:
    """Every result row in the table's columns with the rule it breaks; ``loaded_orders`` has unique order ids."""
    rows = results.select(
        F.monotonically_increasing_id().alias("row"), "result_id", "order_id", "test_name", with_default("performed_at", now).alias("performed_at"),
    ).withColumn("rule", first_missing("result_id", "order_id", "test_name"))
    known = loaded_orders.select(F.col("order_id").alias("_order"), F.lit(True).alias("_known"))
    referring = left_lookup(rows, known, "order_id", "_order")
    rule = F.coalesce("rule", F.when(F.col("_known").isNull(), F.lit("order_id refers to a loaded order")))
    return one_per_key(referring.withColumn("rule", rule).drop("_known"), "result_id", [-F.col("order_id")])


class RelationalTables:
    """The orders and results tables under one folder. Loading only adds rows, so nothing that is there ever changes."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        for name, schema in (("orders", ORDERS), ("results", RESULTS)):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{folder}/{name}")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema({"orders": ORDERS, "results": RESULTS}[name]).parquet(f"{self.folder}/{name}")

    def load(self, name: str, checked: DataFrame) -> None:
        """Add the rows that break no rule and whose key isn't in the table yet; write the others as rejected."""
        table = self.read(name)
        key = table.columns[0]
        staged = publish(checked.drop("row"), f"{self.folder}/checked_{name}")
        new = staged.where("rule IS NULL").select(table.columns).join(table.select(key), key, "left_anti")
        new.write.mode("append").parquet(f"{self.folder}/{name}")
        publish(staged.where("rule IS NOT NULL"), f"{self.folder}/rejected_{name}")


def relational_load_job(spark: SparkSession, base_dir: str, out_dir: str | None = None, now: dt.datetime = LOAD_TIME) -> DataFrame:
    """Load orders, then results; return one row per loaded order with the number of its loaded results.

    A second run on the same folder and input adds nothing; one that was stopped is completed.
    """
    tables = RelationalTables(spark, out_dir or new_run_dir(spark, "relational"))
    tables.load("orders", check_orders(read_table(spark, base_dir, "lab_orders"), now))
    tables.load("results", check_results(read_table(spark, base_dir, "lab_results"), tables.read("orders"), now))
    counts = tables.read("results").groupBy("order_id").agg(F.count(F.lit(1)).alias("result_count"))
    return tables.read("orders").join(counts, "order_id", "left").fillna(0, ["result_count"])


RELATIONAL_LOAD_SQL = r"""
WITH valid_orders AS (
  SELECT order_id, patient_user_id AS patient_id, coalesce(ordered_at, TIMESTAMP '2026-03-01') AS ordered_at,
         lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status
  FROM lab_orders WHERE order_id IS NOT NULL AND patient_user_id IS NOT NULL AND status IS NOT NULL),
orders_loaded AS (
  SELECT * FROM valid_orders
  QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY coalesce(list_position(['in_progress', 'reviewed', 'published'], status), 0) DESC,
    patient_id DESC, ordered_at DESC, status DESC) = 1),
results_loaded AS (
  SELECT r.result_id, min(r.order_id) AS order_id FROM lab_results r JOIN orders_loaded USING (order_id)
  WHERE r.result_id IS NOT NULL AND r.test_name IS NOT NULL GROUP BY 1)
SELECT o.*, (SELECT count(*) FROM results_loaded r WHERE r.order_id = o.order_id) AS result_count FROM orders_loaded o
"""
