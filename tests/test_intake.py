"""Tests for file ingestion: storage, quarantine and logging. The corrupt files are synthetic."""

from __future__ import annotations

import hashlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from holdfast.contract import COLUMNS
from holdfast.operators import extracts, quality
from holdfast.operators.cleaning import clean
from holdfast.plans.intake.jobs import (
    RAW_STORE,
    CorruptStoreError,
    clean_extracts,
    gate_extracts,
    parse_extracts,
    verify_extracts,
)
from holdfast.sources.files import load_deliveries, read_subscriber_csv
from holdfast.sources.tables import SCHEMAS
from tests.support import (
    LARGE_DATA_SPARK_CONF,
    index_by_key,
    make_csv,
    make_delivery,
    get_file_mtimes,
    make_dataframe,
    session_settings,
    subscriber,
)

VALID_CSV = make_csv(
    [subscriber(1), subscriber(2, tenure=0, total_charges=" ")], ending="\r\n"
)


def test_verified_files_are_stored_unmodified_and_idempotently(
    spark, tables, warehouse
):
    non_ascii_csv = VALID_CSV.replace("Female", "S\u00ed")
    tables.add(
        "extract_files",
        [
            make_delivery(1, non_ascii_csv),
            make_delivery(2, VALID_CSV, declared_sha256="0"),
        ],
    )
    verify_extracts(spark, tables.path, warehouse.root)
    initial_mtimes = get_file_mtimes(Path(warehouse.root))

    verify_extracts(spark, tables.path, warehouse.root)
    assert get_file_mtimes(Path(warehouse.root)) == initial_mtimes

    tables.add("extract_files", [make_delivery(3, VALID_CSV)])
    verify_extracts(spark, tables.path, warehouse.root)
    stored = index_by_key(warehouse.read(RAW_STORE), "file_id")
    assert {file_id: bytes(row.content) for file_id, row in stored.items()} == {
        1: non_ascii_csv.encode(),
        3: VALID_CSV.encode(),
    }
    assert (stored[1].file_path, stored[1].data_rows, stored[1].column_count) == (
        "region/1.csv",
        2,
        21,
    )


def test_rerun_detects_corrupt_raw_store(spark, tables, warehouse):
    tables.add("extract_files", [make_delivery(1, VALID_CSV)])
    verify_extracts(spark, tables.path, warehouse.root)
    warehouse.publish(
        RAW_STORE, warehouse.read(RAW_STORE).withColumn("content", F.lit(b"changed"))
    )
    with pytest.raises(CorruptStoreError, match="region/1.csv"):
        verify_extracts(spark, tables.path, warehouse.root)


def test_malformed_lines_are_quarantined_with_raw_text(spark, tables, warehouse):
    tables.add("extract_files", [make_delivery(1, VALID_CSV + '\ncut,"off')])
    parse_extracts(spark, tables.path, warehouse.root)
    assert warehouse.read("malformed_lines").collect() == [(1, 3, 'cut,"off')]


def test_single_large_file_is_parsed_across_all_partitions(spark, monkeypatch):
    monkeypatch.setattr(extracts, "CHUNK_LINES", 10)
    files_df = make_dataframe(
        spark,
        [make_delivery(1, make_csv(map(subscriber, range(2000))))],
        SCHEMAS["extract_files"],
    )
    with session_settings(spark, LARGE_DATA_SPARK_CONF):
        lines = (
            extracts.read_lines(files_df)
            .select("line_no", "customer_id", F.spark_partition_id())
            .collect()
        )
    assert sorted(line[:2] for line in lines) == [
        (n + 1, subscriber(n)["customer_id"]) for n in range(2000)
    ]
    assert len({partition_id for *_, partition_id in lines}) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_cleaning_logs_rejected_files_and_is_idempotent(spark, tables, warehouse):
    tables.add(
        "extract_files",
        [
            make_delivery(1, VALID_CSV),
            make_delivery(2, make_csv([subscriber(3), subscriber(4, tenure=99)])),
        ],
    )
    for _ in range(2):
        assert clean_extracts(spark, tables.path, warehouse.root).select(
            "file_id"
        ).collect() == [(1,), (1,)]
    assert index_by_key(warehouse.read("file_verdicts"), "file_id")[2].failed_rules == [
        "R3"
    ]
    first_run, second_run = warehouse.read("lineage").collect()
    assert (first_run.inputs, first_run.outputs) == (
        second_run.inputs,
        second_run.outputs,
    )


def test_inbox_files_are_loaded_once_with_checksums(spark, tables, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "north.csv").write_bytes(VALID_CSV.encode())
    (inbox / "north.csv.sha256").write_text(
        f"{hashlib.sha256(VALID_CSV.encode()).hexdigest()}  north.csv\n"
    )
    load_deliveries(spark, str(inbox), tables.path)
    (inbox / "south.csv").write_bytes(VALID_CSV.encode())
    (inbox / "east.csv").touch()
    (inbox / "west.csv").touch()
    (inbox / "west.csv.sha256").write_text(hashlib.sha256().hexdigest())
    load_deliveries(spark, str(inbox), tables.path)
    assert sorted(gate_extracts(spark, tables.path).drop("file_id").collect()) == [
        (False, 0, ["R1"], "REJECTED"),
        (False, 2, [], "REJECTED"),
        (True, 0, ["R1"], "REJECTED"),
        (True, 2, [], "APPROVED"),
    ]


def test_csv_with_camel_case_headers_is_validated_and_cleaned(
    spark, contract, tmp_path
):
    header = ",".join(name.title().replace("_", "") for name in COLUMNS)
    (tmp_path / "raw.csv").write_text(VALID_CSV.replace(",".join(COLUMNS), header))
    raw_df = read_subscriber_csv(spark, str(tmp_path / "raw.csv"))
    assert quality.validate_table(raw_df, contract).approved
    assert clean(raw_df).select(
        "senior_citizen", "tenure", "total_charges"
    ).collect() == [("No", 10, 500), ("No", 0, 0)]
