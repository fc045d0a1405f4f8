"""Tests for validating and cleaning a single CSV file read as multiple partitions."""

from __future__ import annotations

import pytest

from holdfast.contract import COLUMNS
from holdfast.operators.cleaning import clean
from holdfast.operators.quality import QualityGateError
from holdfast.plans.intake.jobs import clean_raw_csv
from holdfast.plans.workflow.stages import run_stages
from tests.support import (
    assert_same_rows,
    make_csv,
    make_dataframe,
    session_settings,
    subscriber,
)

ROWS = [
    *(subscriber(i) for i in range(300)),
    subscriber(300, tenure=0, total_charges=" "),
]
SMALL_PARTITIONS_CONF = {"spark.sql.files.maxPartitionBytes": "4096"}
# Synthetic invalid files and the rules they fail. Each row-level error follows many valid lines.
INVALID_CSV_CASES = {
    "empty": ("", ["R1"]),
    "swapped columns": (make_csv(ROWS, reversed(COLUMNS)), ["R1"]),
    "short line": (make_csv([*ROWS, subscriber(301, tenure=-1)]) + "a,b\n", ["R1"]),
    "stray quote": (make_csv([*ROWS, subscriber(301, gender='Ma"le')]), ["R1"]),
    "lone carriage return": (
        make_csv([*ROWS, subscriber(301, gender="Ma\rle")]),
        ["R2"],
    ),
    "repeated row": (make_csv([*ROWS, ROWS[0]]), ["R4", "R5"]),
    "repeated header": (make_csv(ROWS) + make_csv([]), ["R2", "R3", "R4"]),
}


@pytest.mark.parametrize(
    "rows, style", [(ROWS, {}), (ROWS, {"ending": "\r\n", "quote": '"'}), ([], {})]
)
def test_valid_file_is_cleaned_for_downstream_stages(
    spark, tables, warehouse, rows, style
):
    (tables.folder / "subscribers.csv").write_bytes(
        f"\n{make_csv(rows, **style)}".encode()
    )
    with session_settings(spark, SMALL_PARTITIONS_CONF):
        assert_same_rows(
            clean_raw_csv(spark, tables.path, warehouse.root),
            clean(make_dataframe(spark, rows)).toArrow(),
        )
    lineage = warehouse.read("lineage").first()
    assert lineage.inputs["lines"].rows == lineage.outputs["cleaned"].rows == len(rows)
    assert run_stages(
        spark, tables.path, warehouse.root, ["features"]
    ).first().rows_out == len(rows)


@pytest.mark.parametrize(
    "text, broken", INVALID_CSV_CASES.values(), ids=INVALID_CSV_CASES
)
def test_single_violation_rejects_entire_file(
    spark, tables, warehouse, tmp_path, text, broken
):
    (tmp_path / "extract.csv").write_bytes(text.encode())
    with session_settings(spark, SMALL_PARTITIONS_CONF), pytest.raises(
        QualityGateError
    ):
        clean_raw_csv(spark, tables.path, warehouse.root, str(tmp_path / "extract.csv"))
    assert (
        sorted(
            row.rule_id
            for row in warehouse.read("csv_quality_report")
            .filter("NOT passed")
            .collect()
        )
        == broken
    )
    assert not warehouse.exists("cleaned")
