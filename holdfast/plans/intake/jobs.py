"""Checksum verification, quality validation and cleaning of incoming CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.contract import COLUMNS, Contract
from holdfast.functions.planning import computed_once
from holdfast.operators import extracts
from holdfast.operators.cleaning import CLEANING_STEPS, clean
from holdfast.operators.partitioning import spread
from holdfast.operators.quality import APPROVED
from holdfast.parallel import run_concurrently
from holdfast.sources.digests import Digest, digest
from holdfast.sources.files import read_csv_lines
from holdfast.sources.storage import materialize
from holdfast.sources.tables import read_contract, read_table
from holdfast.sources.warehouse import Warehouse

RAW_STORE = "raw_files"


class CorruptStoreError(RuntimeError):
    """Raised when a stored file no longer matches its recorded checksum."""


def verify_extracts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Verify each incoming file against its declared checksum and report its byte, row and column counts.

    Matching files are stored byte for byte, with their provenance, in the append-only table `raw_files`.
    Subsequent runs verify the stored files first and append only new ones.
    """
    warehouse = Warehouse(spark, out)
    if warehouse.exists(RAW_STORE):
        corrupt_files = warehouse.read(RAW_STORE).filter(
            ~F.sha2("content", 256).eqNullSafe(F.col("sha256"))
        )
        if example := corrupt_files.select("file_path").first():
            raise CorruptStoreError(
                f"Kept files have changed, among them {example.file_path}"
            )

    files = extracts.with_checksums(read_table(spark, data_dir, "extract_files"))
    metadata_cols = ["file_id", "sha256", "size_bytes", "data_rows", "column_count"]
    verified_files = (
        computed_once(files, "status")
        .filter(F.col("status") == "ok")
        .select(
            *metadata_cols,
            "file_path",
            "received_at",
            F.current_timestamp().alias("stored_at"),
            F.col("csv_text").cast("binary").alias("content"),
        )
    )
    warehouse.append_absent(RAW_STORE, verified_files, ["file_id", "sha256"])
    return files.select(*metadata_cols, "status")


def parse_extracts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Parse the data lines of each incoming file into typed columns, mapped by the file's header.

    Writes `parsed_extracts`, and the raw text of unparseable lines to `malformed_lines`.
    """
    warehouse = Warehouse(spark, out)
    parsed = warehouse.publish(
        "parsed_extracts",
        extracts.parse_files(read_table(spark, data_dir, "extract_files")),
    )
    warehouse.publish(
        "malformed_lines",
        parsed.filter(~F.col("well_formed")).select("file_id", "line_no", "line"),
    )
    return parsed.drop("line")


def header_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and reordered columns for each file whose header differs from the contract."""
    return extracts.header_changes(
        read_table(spark, data_dir, "extract_files"), read_contract(spark, data_dir)
    )


def _materialize_chunks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Contract]:
    files, contract = run_concurrently(
        spark,
        lambda: spread(read_table(spark, data_dir, "extract_files")),
        lambda: read_contract(spark, data_dir),
    )
    return materialize(extracts.chunk_files(files, contract)), contract


def gate_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approve or reject each incoming file based on its checksum and the data quality rules."""
    validation_results = extracts.validate_deliveries(
        *_materialize_chunks(spark, data_dir)
    )
    return validation_results.select(
        "file_id", "checksum_ok", "data_rows", "failed_rules", "status"
    )


def approved_rows(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Validate the incoming files, write `file_verdicts`, and return the cleaned rows of approved files."""
    chunks, contract = _materialize_chunks(warehouse.spark, data_dir)
    validation_results = warehouse.publish(
        "file_verdicts", extracts.validate_deliveries(chunks, contract)
    )
    return extracts.clean_files(
        chunks, contract, validation_results.filter(F.col("status") == APPROVED)
    )


def deliveries_digest(warehouse: Warehouse) -> Digest:
    """Compute the digest of the last validated files, using their checksums to avoid rereading the contents."""
    metadata_cols = "file_id", "file_path", "received_at", "declared_sha256", "sha256"
    return digest(warehouse.read("file_verdicts").select(*metadata_cols))


def clean_extracts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Clean the incoming files that pass validation and write them to `cleaned_extracts`.

    Each file is accepted or rejected as a whole. Rejection reasons are recorded in `file_verdicts`.
    """
    warehouse = Warehouse(spark, out)
    approved_df = approved_rows(warehouse, data_dir)
    cleaned, input_digest = run_concurrently(
        spark,
        lambda: warehouse.publish("cleaned_extracts", approved_df, traced=True),
        lambda: deliveries_digest(warehouse),
    )
    output_digests = {"cleaned_extracts": warehouse.digest("cleaned_extracts")}
    warehouse.log_lineage(
        "clean_extracts",
        {"extract_files": input_digest},
        output_digests,
        steps=CLEANING_STEPS,
    )
    return cleaned


def clean_raw_csv(
    spark: SparkSession, data_dir: str, out: str | None = None, path: str | None = None
) -> DataFrame:
    """Validate and clean a single plain CSV extract of any size, writing `cleaned` for downstream jobs.

    `path` defaults to subscribers.csv in `data_dir`. `csv_quality_report` is written whether or not validation
    passes. If any rule fails, no data rows are written and QualityGateError is raised.
    """
    warehouse = Warehouse(spark, out)
    contract = read_contract(spark, data_dir)
    path = path or f"{data_dir.rstrip('/')}/subscribers.csv"
    header, lines, input_digests = read_csv_lines(spark, path)
    parsed = extracts.parse_contract_lines(lines, contract)
    validation = extracts.validate_single_file(header, parsed, contract)
    output_digests = {}
    warehouse.publish(
        "csv_quality_report", validation.report(spark).withColumn("path", F.lit(path))
    )
    if validation.approved:
        warehouse.publish("cleaned", clean(parsed.select(*COLUMNS)), traced=True)
        output_digests["cleaned"] = warehouse.digest("cleaned")
    warehouse.log_lineage(
        "clean_raw_csv",
        input_digests,
        output_digests,
        path=path,
        approved=validation.approved,
        steps=CLEANING_STEPS,
    )
    validation.require_approval()
    return warehouse.read("cleaned")
