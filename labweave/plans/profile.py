"""Column roles of unknown lab tables, and numeric series built from them.

Roles come from names (schema only) and, for the value column fallback, from
one aggregation per table that counts the numeric values of every candidate
column; the choice is made inside the plan, so nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labweave.functions import parse_iso_timestamp, parse_number
from labweave.schemas import TABLES
from labweave.sources import read_table

# Column names that mark a role, compared lower-cased.
DATE_NAMES = ("date", "created_at", "createdat", "result_date", "timestamp")
DATE_PARTS = ("date", "time")
VALUE_NAMES = ("value", "result", "measured_value", "lab_value")
SERIES_NAMES = ("test_type", "testtype", "test_name", "testname", "analyte")

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def date_column(columns: list[str]) -> str | None:
    low = [c.lower() for c in columns]
    for c, lc in zip(columns, low):
        if lc in DATE_NAMES:
            return c
    for c, lc in zip(columns, low):
        if any(p in lc for p in DATE_PARTS):
            return c
    return None


def _named(columns: list[str], names: tuple[str, ...]) -> str | None:
    return next((c for c in columns if c.lower() in names), None)


def column_roles_of(df: DataFrame, table_name: str) -> DataFrame:
    """One row: the table's date, value and series columns (NULL when none)."""
    cols = df.columns
    date_col = date_column(cols)
    series_col = _named(cols, SERIES_NAMES)
    value_col = _named(cols, VALUE_NAMES)
    head = [F.lit(table_name).alias("table_name"), F.lit(date_col).cast("string").alias("date_column")]
    tail = [F.lit(series_col).cast("string").alias("series_column")]
    if value_col is not None:
        return df.sparkSession.range(1).select(*head, F.lit(value_col).alias("value_column"), *tail)
    candidates = [f for f in df.schema.fields
                  if "id" not in f.name.lower() and f.name != date_col
                  and (isinstance(f.dataType, _NUMERIC) or isinstance(f.dataType, T.StringType))]
    if not candidates:
        return df.sparkSession.range(1).select(*head, F.lit(None).cast("string").alias("value_column"), *tail)
    counts = [
        (F.count(F.col(f.name)) if isinstance(f.dataType, _NUMERIC) else F.count(parse_number(f.name))).alias(f"c{i}")
        for i, f in enumerate(candidates)
    ]
    # Most numeric values wins; ties go to the earlier column (larger negative index).
    ranked = F.array_max(F.array(*[
        F.struct(F.col(f"c{i}").alias("n"), F.lit(-i).alias("neg_pos"), F.lit(f.name).alias("name"))
        for i, f in enumerate(candidates)
    ]))
    return df.agg(*counts).select(
        *head, F.when(ranked.getField("n") > 0, ranked.getField("name")).alias("value_column"), *tail)


def column_roles(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [column_roles_of(df, name) for name, df in tables.items()])


def lab_series(df: DataFrame) -> DataFrame:
    """Clean numeric series of a results-like table using its inferred roles.

    Rows without a numeric value are dropped. Each row keeps its series label
    (NULL when the table has one series), its time (parsed when text; the first
    timestamp when no column is named like a date, NULL when there is none) and its value; rows are sorted by
    series, then time, then the table's first column, by a distributed sort.
    Fails when no value column can be found.
    """
    roles = column_roles_of(df, "input").first()
    value_col = roles["value_column"]
    if value_col is None:
        raise ValueError("no value column found")
    timestamps = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))]
    date_col, series_col = roles["date_column"] or next(iter(timestamps), None), roles["series_column"]
    first = df.columns[0]
    if date_col is None:
        ts = F.lit(None).cast("timestamp_ntz")
    elif isinstance(df.schema[date_col].dataType, T.StringType):
        ts = parse_iso_timestamp(date_col)
    else:
        ts = F.col(date_col).cast("timestamp_ntz")
    vtype = df.schema[value_col].dataType
    value = parse_number(value_col) if isinstance(vtype, T.StringType) else F.col(value_col).cast("double")
    series = F.col(series_col).cast("string") if series_col else F.lit(None).cast("string")
    out = df.select(
        series.alias("series"), ts.alias("point_time"), F.col(first).cast("string").alias("row_key"),
        value.alias("value"), F.lit(value_col).alias("value_column"), F.col(first).alias("_order"),
    ).where(F.col("value").isNotNull())
    ordered = out.orderBy(F.asc_nulls_last("series"), F.asc_nulls_last("point_time"), F.asc_nulls_last("_order"))
    return ordered.drop("_order")


def run_column_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    return column_roles({name: read_table(spark, base_dir, name) for name in TABLES})


def run_lab_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return lab_series(read_table(spark, base_dir, "lab_results"))
