"""Frame-level checks and fixes: column names, primary key choice, dataset validation.

Each check is one aggregation whose single row comes back to the driver;
no data rows do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labweave.functions.text import MISSING_KEY_TEXTS, strip_ws
from labweave.plans.errors import ValidationError

# Primary key candidates, in the order they are tried.
KEY_CANDIDATES = ("id", "order_id", "result_id", "invoice_id", "uuid", "_id")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Column names stripped and lower-cased; two names that become equal raise."""
    names = [c.strip().lower() for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValidationError(f"columns {seen[new]!r} and {old!r} both become {new!r}")
        seen[new] = old
    return df.toDF(*names)


def usable_text(c) -> F.Column:
    """Stripped text of a value, NULL when blank or a missing-value word."""
    t = strip_ws(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"))
    return F.when(~t.isin(*MISSING_KEY_TEXTS), t)


def resolve_primary_key(df: DataFrame, candidates: Sequence[str] = KEY_CANDIDATES, name: str = "pk_id") -> DataFrame:
    """Add ``name``: the stripped text of the first candidate column with any usable value.

    One aggregation counts usable values of every present candidate; raises
    when none has any.
    """
    present = [c for c in candidates if c in df.columns]
    if not present:
        raise ValidationError("no key candidate column is present")
    counts = df.agg(*[F.count(usable_text(c)).alias(c) for c in present]).first()
    chosen = next((c for c in present if counts[c] > 0), None)
    if chosen is None:
        raise ValidationError("no key candidate holds a usable value")
    return df.withColumn(name, usable_text(chosen))


def dataset_checks(df: DataFrame, key: str) -> DataFrame:
    """One row per check (name, passed, detail) for non-empty input, a key column
    and no NULL key; one aggregation."""
    has_key = key in df.columns
    stats = df.agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_if(F.col(key).isNull()) if has_key else F.lit(0)).alias("null_keys"),
    )
    return stats.select(F.explode(F.array(
        F.struct(F.lit("not_empty").alias("check_name"), (F.col("rows") > 0).alias("passed"),
                 F.col("rows").cast("string").alias("detail")),
        F.struct(F.lit("key_present").alias("check_name"), F.lit(has_key).alias("passed"),
                 F.lit(key).alias("detail")),
        F.struct(F.lit("no_null_key").alias("check_name"), (F.col("null_keys") == 0).alias("passed"),
                 F.col("null_keys").cast("string").alias("detail")),
    )).alias("c")).select("c.*")


def validate_dataset(df: DataFrame, key: str) -> None:
    """Raise on the first failing check of ``dataset_checks``."""
    for row in dataset_checks(df, key).collect():
        if not row["passed"]:
            raise ValidationError(f"check {row['check_name']} failed ({row['detail']})")
