"""Every read-only query over tables that exist but hold no rows."""

from __future__ import annotations

import pytest

from labweave.plans import boards, clean, kpis
from labweave.plans.errors import ValidationError
from labweave.schemas import TABLES


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("empty")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def test_jobs_fail_on_empty_input(spark, empty_dir):
    with pytest.raises(ValidationError):
        boards.results_board_job(spark, empty_dir)
    with pytest.raises(ValidationError):
        boards.orders_board_job(spark, empty_dir)
    with pytest.raises(ValidationError):
        clean.run_staff_by_role(spark, empty_dir)


def test_dashboard_schema_does_not_depend_on_data(spark, empty_dir, sf0001, tmp_path):
    empty = kpis.kpi_dashboard_job(spark, empty_dir, str(tmp_path / "a"))
    full = kpis.kpi_dashboard_job(spark, sf0001, str(tmp_path / "b"))
    assert empty.schema == full.schema
    for name in ("doctor_kpis", "nurse_kpis", "test_type_kpis", "billing_kpis"):
        a = spark.read.parquet(str(tmp_path / "a" / "tables" / name)).schema
        b = spark.read.parquet(str(tmp_path / "b" / "tables" / name)).schema
        assert a == b, name
