"""Column roles on built tables, and properties of the archive append."""

from __future__ import annotations

from pyspark.sql import functions as F

from labweave.plans.archive import archive_new_results
from labweave.plans.profile import column_roles_of, lab_series
from labweave.sources import read_table


def test_roles_by_name_then_by_numeric_count(spark):
    a = spark.createDataFrame([("2024-01-01", "x", "1", 2.0, 5)],
                              "Updated_Time string, label string, reading string, score double, patient_id long")
    row = column_roles_of(a, "a").first()
    assert (row["date_column"], row["value_column"], row["series_column"]) == ("Updated_Time", "reading", None)
    b = spark.createDataFrame([(1, "nan", None, "Glucose"), (2, "3", None, "HDL")],
                              "id long, note string, amount double, Analyte string")
    row = column_roles_of(b, "b").first()
    assert (row["date_column"], row["value_column"], row["series_column"]) == (None, "note", "Analyte")
    c = spark.createDataFrame([("t", "v")], "created_at string, Value string")
    row = column_roles_of(c, "c").first()
    assert (row["date_column"], row["value_column"]) == ("created_at", "Value")
    d = spark.createDataFrame([("x",)], "word string")
    assert column_roles_of(d, "d").first()["value_column"] is None


def test_lab_series_drops_non_numeric_and_sorts(spark):
    df = spark.createDataFrame([(3, "2024-01-02", "5.5", "b"), (1, "2024-01-01", "x", "a"), (2, "bad", "7", "a")],
                               "k long, date string, value string, test_name string")
    got = [(r["series"], r["value"]) for r in lab_series(df).collect()]
    assert got == [("a", 7.0), ("b", 5.5)]


def test_archive_append_keeps_rows_and_ids_unique(spark, sf001, tmp_path):
    before = read_table(spark, sf001, "archived_results")
    grown = archive_new_results(spark, sf001, str(tmp_path / "archive"))
    assert grown.count() == grown.select("result_id").distinct().count()
    assert before.exceptAll(grown).count() == 0
    new = grown.join(before.select("result_id"), "result_id", "left_anti")
    results = read_table(spark, sf001, "lab_results")
    eligible = results.where(F.col("order_id").isNotNull() & F.col("test_name").isNotNull()).select("result_id")
    want = eligible.distinct().join(before.select("result_id"), "result_id", "left_anti").count()
    assert new.count() == want
    assert new.where(F.col("archived_at").isNull() | F.col("order_id").isNull()).count() == 0
    import datetime as dt

    assert {r[0] for r in new.select("archived_at").distinct().collect()} == {dt.datetime(2026, 3, 1)}


def test_column_roles_match_a_direct_reading(spark, sf001):
    import os

    import duckdb

    from labweave.plans.profile import run_column_roles
    from labweave.schemas import TABLES

    date_names = {"date", "created_at", "createdat", "result_date", "timestamp"}
    value_names = {"value", "result", "measured_value", "lab_value"}
    series_names = {"test_type", "testtype", "test_name", "testname", "analyte"}
    number = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
    con = duckdb.connect()
    want = {}
    for name, schema in TABLES.items():
        cols = [f.name for f in schema.fields]
        low = [c.lower() for c in cols]
        date = next((c for c, lc in zip(cols, low) if lc in date_names), None) or next(
            (c for c, lc in zip(cols, low) if "date" in lc or "time" in lc), None)
        series = next((c for c, lc in zip(cols, low) if lc in series_names), None)
        value = next((c for c, lc in zip(cols, low) if lc in value_names), None)
        if value is None:
            path = os.path.join(sf001, f"{name}.parquet")
            best, best_n = None, 0
            for f in schema.fields:
                kind = f.dataType.typeName()
                if "id" in f.name.lower() or f.name == date or kind not in (
                        "string", "long", "integer", "double", "decimal", "short", "byte", "float"):
                    continue
                if kind == "string":
                    sql = f"SELECT count(*) FILTER (WHERE regexp_matches({f.name}, '{number}')) FROM '{path}'"
                else:
                    sql = f"SELECT count({f.name}) FROM '{path}'"
                n = con.execute(sql).fetchone()[0]
                if n > best_n:
                    best, best_n = f.name, n
            value = best
        want[name] = (date, value, series)
    got = {r["table_name"]: (r["date_column"], r["value_column"], r["series_column"])
           for r in run_column_roles(spark, sf001).collect()}
    assert got == want
