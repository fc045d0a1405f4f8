from __future__ import annotations

import random
from pathlib import Path

import pytest
from holdfast.models.datasets import Splits
from holdfast.operators.quality import QualityGateError
from holdfast.plans.workflow.jobs import churn_end_to_end, resume_stages
from holdfast.plans.workflow.stages import RESCORE_STAGES, Context, Outcome, run_stages
from holdfast.session import METHOD_LIMIT_SETTING
from holdfast.sources.warehouse import MissingTable, Warehouse
from tests.awkward_data import make_valid_row
from tests.support import (
    InputTables,
    index_by_key,
    make_csv,
    make_delivery,
    get_file_mtimes,
    subscriber,
)


@pytest.fixture
def data_dir(tables: InputTables) -> str:
    """Create three valid files of 300 customers each, one duplicate delivery, and one file that fails validation."""
    rng = random.Random(13)
    csv_texts = [
        make_csv(make_valid_row(rng, 300 * file_id + number) for number in range(300))
        for file_id in range(3)
    ]
    csv_texts += [
        csv_texts[0],
        make_csv([subscriber(5000), subscriber(5001, tenure=-1)]),
    ]
    tables.add(
        "extract_files",
        [make_delivery(file_id, text) for file_id, text in enumerate(csv_texts)],
    )
    return tables.path


def test_end_to_end_fails_when_no_file_is_approved(spark, tables, warehouse):
    tables.add(
        "extract_files",
        [make_delivery(1, make_csv([subscriber()]), declared_sha256=None)],
    )
    with pytest.raises(QualityGateError):
        churn_end_to_end(spark, tables.path, warehouse.root)
    assert warehouse.exists("file_verdicts") and not warehouse.exists("cleaned")


def test_resumed_run_matches_single_run(spark, data_dir, warehouse, tmp_path):
    single_run_warehouse = Warehouse(spark, str(tmp_path / "at_once"))
    run_stages(spark, data_dir, single_run_warehouse.root, workflow=RESCORE_STAGES)
    stage_log = index_by_key(resume_stages(spark, data_dir, warehouse.root), "stage_no")
    assert [stage_log[stage_no].call_no for stage_no in range(1, 6)] == [1, 1, 2, 2, 2]
    for table in ("cleaned", "features", "splits", "predictions"):
        assert warehouse.digest(table) == single_run_warehouse.digest(table)


def test_run_stages_rejects_unknown_names_and_incomplete_inputs(
    spark, data_dir, warehouse
):
    def run(*stage_names):
        run_stages(spark, data_dir, warehouse.root, stage_names, RESCORE_STAGES)

    with pytest.raises(ValueError, match="Unknown stages"):
        run("clean", "train")
    with pytest.raises(MissingTable, match="cleaned"):
        run("features")

    run("clean")
    cleaned_mtimes = get_file_mtimes(Path(warehouse.root) / "cleaned")
    run("features")
    assert get_file_mtimes(Path(warehouse.root) / "cleaned") == cleaned_mtimes

    max(
        (Path(warehouse.root) / "features").glob("*/*.parquet"),
        key=lambda path: path.stat().st_size,
    ).unlink()
    with pytest.raises(MissingTable, match="rows that were written"):
        run("predict")


@pytest.mark.parametrize("chosen, used", [(None, "8000"), ("20000", "20000")])
def test_run_stages_applies_codegen_method_limit_and_shares_splits(
    spark, warehouse, chosen, used
):
    session = spark.newSession()
    session.conf.unset(METHOD_LIMIT_SETTING)
    if chosen:
        session.conf.set(METHOD_LIMIT_SETTING, chosen)
    warehouse.publish(
        "splits", spark.range(3).selectExpr("id", "'train' AS split"), traced=True
    )
    captured: list[tuple[Splits, str]] = []

    def capture_context(context: Context) -> Outcome:
        captured.append((context.splits, session.conf.get(METHOD_LIMIT_SETTING)))
        return Outcome(context.digests("splits"), context.digests("splits"))

    run_stages(
        session, "unused", warehouse.root, workflow=[capture_context, capture_context]
    )
    assert captured == [(captured[0][0], used)] * 2
    assert session.conf.get(METHOD_LIMIT_SETTING, None) == chosen
