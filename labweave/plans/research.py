"""Export of numeric results for research, without identities."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labweave.functions import norm_lower
from labweave.functions.timefn import age_years, parse_iso_date
from labweave.operators.joins import bounded_broadcast
from labweave.plans.boards import PATIENT_AS_OF
from labweave.plans.deltas import measured_results
from labweave.session import new_run_dir
from labweave.sources import read_table
from labweave.sources.published import publish

#: Results are exported only from groups of at least so many patients.
LEAST_PATIENTS = 5
TRAITS = ["age_band", "gender", "test_type_id", "test_year"]


def with_codes(patients: DataFrame, secret: str) -> DataFrame:
    """Add ``patient_code``, a keyed hash (HMAC) of ``user_id``. The secret stays out of query plans and logs."""
    key = secret.encode()

    @F.pandas_udf("string")
    def code(ids: pd.Series) -> pd.Series:
        return ids.map(lambda number: hmac.new(key, str(number).encode(), hashlib.sha256).hexdigest())

    return patients.withColumn("patient_code", code("user_id"))


def research_rows(results: DataFrame, patients: DataFrame, secret: str, least: int = LEAST_PATIENTS, as_of: dt.date = PATIENT_AS_OF) -> DataFrame:
    """Measured results with coarse traits of the patient and a pseudonym.

    A result counts once. Its account must belong to exactly one patient profile, else it is left out. Results that share
    age band, gender, test and year form a group, and groups of fewer than ``least`` patients are withheld.
    """
    profiles = patients.where("user_id IS NOT NULL").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("profiles"),
        F.first("gender").alias("gender"),
        F.first("date_of_birth").alias("date_of_birth"),
    )
    age = age_years(parse_iso_date("date_of_birth"), as_of)
    people = profiles.where("profiles = 1").select("user_id", (F.floor(age / 10) * 10).cast("int").alias("age_band"), norm_lower("gender").alias("gender"))
    measured = measured_results(results).withColumn("test_year", F.year("performed_at"))
    rows = measured.join(with_codes(people, secret), measured["patient_user_id"] == people["user_id"])
    sizes = rows.select(*TRAITS, "user_id").distinct().groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("patients"))
    group = F.to_json(F.struct(*TRAITS))  # a NULL trait is a value of its own
    allowed = bounded_broadcast(sizes.where(F.col("patients") >= least).select(group.alias("group")))
    return rows.withColumn("group", group).join(allowed, "group", "left_semi").select("patient_code", *TRAITS, "numeric_value")


def research_export_job(spark: SparkSession, base_dir: str, out_dir: str | None = None, secret: str | None = None) -> DataFrame:
    """Write the export as a table of its own and return it.

    Pseudonyms are the same in all exports made with one secret, by default that in the environment variable
    ``PSEUDONYM_SECRET``; there is no built-in one.
    """
    secret = secret or os.environ["PSEUDONYM_SECRET"]
    rows = research_rows(read_table(spark, base_dir, "lab_results"), read_table(spark, base_dir, "lab_patients"), secret)
    return publish(rows, f"{out_dir or new_run_dir(spark, 'research_export')}/results")
