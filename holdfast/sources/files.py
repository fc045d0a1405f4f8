"""Readers for raw CSV files that have not been ingested into a table yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.contract import COLUMNS
from holdfast.sources.digests import Digest, digests_by
from holdfast.sources.records import records_frame
from holdfast.sources.storage import FileSystem
from holdfast.sources.tables import read_table, table_path

CHECKSUM_SUFFIX = ".sha256"


def read_subscriber_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files of any size with all columns as strings, ready for quality checks and cleaning.

    Headers that differ from a contract column only in case and underscores, such as `MonthlyCharges`, are
    renamed to match the contract.
    """

    def normalize_name(name: str) -> str:
        return name.replace("_", "").lower()

    column_mapping = {normalize_name(name): name for name in COLUMNS}
    raw_df = spark.read.csv(path, header=True, escape='"', enforceSchema=False)
    return raw_df.toDF(
        *(column_mapping.get(normalize_name(name), name) for name in raw_df.columns)
    )


def read_csv_lines(
    spark: SparkSession, path: str
) -> tuple[str | None, DataFrame, dict[str, Digest]]:
    """Read one CSV file of any size. Returns its header, its non-empty data lines as `line`, and digests of both."""
    line = F.col("line")
    text_df = spark.read.text(path, lineSep="\n")
    lines_df = text_df.select(
        F.regexp_replace("value", r"\r\z", "").alias("line"),
        "_metadata.file_block_start",
    )
    lines_df = lines_df.filter(line != "")
    header, _ = lines_df.filter("file_block_start = 0").first() or (None, None)
    tagged_df = lines_df.select(
        line, F.when(line == header, "header").otherwise("lines").alias("part")
    )
    digests = digests_by(tagged_df, "part", ("header", "lines"))
    # Only the first occurrence is the header; later identical lines are kept as data.
    duplicate_headers_df = spark.range(max(digests["header"].rows - 1, 0)).select(
        F.lit(header)
    )
    return (
        header,
        tagged_df.filter("part = 'lines'").select(line).union(duplicate_headers_df),
        digests,
    )


def read_deliveries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Recursively read the `*.csv` files in `landing_dir` as rows with the `extract_files` schema.

    A file's declared checksum is the first token of `<file>.sha256`, in `sha256sum` format. Its id is
    a hash of its path, content and checksum, so a corrected file counts as a new delivery.
    """

    def read_binary_files(pattern: str) -> DataFrame:
        return spark.read.load(
            landing_dir, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
        )

    checksums_df = read_binary_files(f"*.csv{CHECKSUM_SUFFIX}").select(
        F.left("path", F.length("path") - len(CHECKSUM_SUFFIX)).alias("path"),
        F.regexp_extract(F.col("content").cast("string"), r"\S+", 0).alias(
            "declared_sha256"
        ),
        F.col("modificationTime").alias("declared_at"),
    )
    modified_at = F.coalesce("modificationTime", "declared_at").cast("timestamp_ntz")
    # Spark's reader skips zero-byte files, so list them separately.
    empty_files = FileSystem(spark, landing_dir).empty_files(landing_dir)
    empty_csv_records = (
        {"path": path, "millis": millis}
        for path, millis in empty_files
        if path.endswith(".csv")
    )
    empty_files_df = records_frame(spark, empty_csv_records, "path string, millis long")
    return (
        read_binary_files("*.csv")
        .unionByName(
            empty_files_df.select(
                "path", F.timestamp_millis("millis").alias("modificationTime")
            ),
            True,
        )
        .join(checksums_df, "path", "full")
        .select(
            F.xxhash64("path", "content", "declared_sha256").alias("file_id"),
            F.col("path").alias("file_path"),
            F.convert_timezone(None, F.lit("UTC"), modified_at).alias("received_at"),
            "declared_sha256",
            F.coalesce(F.col("content").cast("string"), F.lit("")).alias("csv_text"),
        )
    )


def load_deliveries(spark: SparkSession, landing_dir: str, data_dir: str) -> None:
    """Append the deliveries in `landing_dir` to `extract_files`, skipping those already ingested."""
    deliveries_df = read_deliveries(spark, landing_dir)
    target_path = table_path(data_dir, "extract_files")
    if FileSystem(spark, target_path).glob(target_path):
        deliveries_df = deliveries_df.join(
            read_table(spark, data_dir, "extract_files"), "file_id", "left_anti"
        )
    deliveries_df.write.parquet(target_path, mode="append")
