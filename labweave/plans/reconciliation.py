"""Landed invoices against the orders they bill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labweave.functions.numbers import whole_number
from labweave.plans.curated_boards import one_per_number
from labweave.plans.payload_etl import curated_state
from labweave.plans.releases import published_orders
from labweave.session import new_run_dir
from labweave.sources import read_table
from labweave.sources.published import publish


def billing_findings(invoices: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per order number and finding.

    ``unbilled``: a published order that no invoice bills. ``billed_repeatedly``: several invoices bill the number.
    ``unknown_order``: an invoice bills a number that no order has. ``invoices`` hold the number as ``billed_order``; those
    without one bill nothing.
    """
    amount = F.sum(F.coalesce("amount", F.lit(0).cast("decimal(38,9)"))).cast("decimal(38,9)")
    billed = invoices.where("billed_order IS NOT NULL").groupBy(F.col("billed_order").alias("order_id")).agg(F.count(F.lit(1)).alias("invoice_count"), amount.alias("billed_amount"))
    known = orders.where("order_id IS NOT NULL").groupBy("order_id").agg(F.lit(True).alias("known"))
    published = published_orders(orders).withColumn("published", F.lit(True))
    joined = known.join(published, "order_id", "left").join(billed, "order_id", "full")
    findings = F.array(
        F.when(F.col("published") & F.col("invoice_count").isNull(), "unbilled"),
        F.when(F.col("invoice_count") > 1, "billed_repeatedly"),
        F.when(F.col("known").isNull(), "unknown_order"),
    )
    found = joined.select("order_id", F.explode(F.array_compact(findings)).alias("finding"), "invoice_count", "billed_amount")
    none = F.lit(0).cast("decimal(38,9)")
    return found.fillna(0, ["invoice_count"]).withColumn("billed_amount", F.coalesce("billed_amount", none))


def billing_reconciliation_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the invoices that bill nothing and the findings as tables; return the findings."""
    folder = out_dir or new_run_dir(spark, "billing_reconciliation")
    landed = one_per_number(curated_state(read_table(spark, base_dir, "api_payloads"), "invoices"))
    invoices = publish(landed.withColumn("billed_order", whole_number("order_id")), f"{folder}/invoices")
    publish(invoices.where("billed_order IS NULL").drop("billed_order"), f"{folder}/billing_nothing")
    return publish(billing_findings(invoices, read_table(spark, base_dir, "lab_orders")), f"{folder}/findings")
