"""Check that every job with a reference SQL query returns the same result as that query."""

from __future__ import annotations

import re

import pytest

from holdfast.catalog import JOBS
from holdfast.models import preprocessing
from holdfast.operators import ordered, partitioning, splitting
from holdfast.plain_sql import sql_files
from tests.awkward_data import make_edge_case_rows
from tests.support import (
    LARGE_DATA_SPARK_CONF,
    InputTables,
    assert_same_rows,
    get_physical_plan,
    run_sql,
    session_settings,
)

parametrize_sql_jobs = pytest.mark.parametrize(
    "job", [name for name in JOBS if name in sql_files()]
)


@pytest.fixture(scope="module")
def empty(spark, samples, tmp_path_factory) -> str:
    tables = InputTables(tmp_path_factory.mktemp("empty") / "data", samples / "sf0.001")
    for name in make_edge_case_rows():
        tables.add(name, [])
    return tables.path


@parametrize_sql_jobs
def test_matches_sql_on_sample_data(spark, samples, job):
    data_dir = str(samples / "sf0.01")
    result = JOBS[job](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result)
    )
    assert_same_rows(result, run_sql(job, data_dir))


@parametrize_sql_jobs
def test_matches_sql_on_edge_cases_using_large_data_code_paths(
    spark, awkward, job, monkeypatch
):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(partitioning, "HOT_ROWS", 20)
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", 9)
    monkeypatch.setattr(preprocessing, "MAX_INLINE_CATEGORIES", 7)
    monkeypatch.setattr(splitting, "DIGITS_PER_PASS", 1)
    monkeypatch.setattr(splitting, "BORDER_ROWS", 3)
    with session_settings(
        spark,
        LARGE_DATA_SPARK_CONF | {"spark.sql.session.timeZone": "America/Sao_Paulo"},
    ):
        assert_same_rows(JOBS[job](spark, awkward), run_sql(job, awkward))


@parametrize_sql_jobs
def test_matches_sql_on_empty_tables(spark, empty, job):
    assert_same_rows(JOBS[job](spark, empty), run_sql(job, empty))


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("target_balance", "churn:string"),
        ("churn_by_tenure_bin", "tenure:int,churn:string"),
        ("validate_requests", "request_id:bigint,payload:string"),
    ],
)
def test_job_uses_single_scan_with_column_pruning(spark, samples, job, columns):
    plan = get_physical_plan(JOBS[job](spark, str(samples / "sf0.001")))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [columns]
