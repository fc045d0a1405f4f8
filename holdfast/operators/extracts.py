"""Checksum, parse and validate delivered CSV files. A delivery is a single row containing a file's text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.contract import COLUMNS, NUMERIC_COLUMNS, Contract
from holdfast.functions import csv_text
from holdfast.functions.numbers import parse_number
from holdfast.functions.planning import computed_once
from holdfast.operators.cleaning import clean
from holdfast.operators.partitioning import lookup_join
from holdfast.operators.quality import (
    APPROVED,
    REJECTED,
    RULES,
    SCHEMA_RULE,
    Rule,
    ValidationResult,
    validate_table,
    count_violations,
)
from holdfast.sources.records import text_array

# Lines per chunk. Chunking lets multiple tasks parse a large file in parallel.
CHUNK_LINES = 1000

WELL_FORMED_LINES_RULE = Rule(
    SCHEMA_RULE.rule_id,
    "Lines are well formed",
    faults=lambda *_: ~F.col("well_formed"),
)


def _parse_header() -> Column:
    """Parse the header into column names. Return null if there is no header line or its quoting is invalid."""
    return csv_text.cells(csv_text.first_line(F.col("csv_text")))


def with_checksums(files_df: DataFrame) -> DataFrame:
    """Add each file's `sha256`, `size_bytes`, `data_rows`, `column_count` and checksum `status`."""
    text = F.col("csv_text")
    declared_sha = F.col("declared_sha256")
    stats_df = files_df.withColumns(
        {
            "sha256": F.sha2(text, 256),
            "size_bytes": F.octet_length(text).cast("long"),
            "data_rows": F.greatest(F.size(csv_text.lines(text)) - 1, F.lit(0)).cast(
                "long"
            ),
            "column_count": csv_text.cell_count(csv_text.first_line(text)),
        }
    )
    status = F.when(declared_sha.isNull(), "undeclared").when(
        F.lower(declared_sha) == F.col("sha256"), "ok"
    )
    return stats_df.withColumn("status", status.otherwise("mismatch"))


def header_changes(files_df: DataFrame, contract: Contract) -> DataFrame:
    """Return the `absent` and `extra` column names for each file whose header differs from the contract."""
    header = F.col("header")
    expected = text_array(contract.names)
    return (
        files_df.select(
            "file_id", F.coalesce(_parse_header(), F.array()).alias("header")
        )
        .transform(computed_once, "header")
        .filter(header != expected)
        .select(
            "file_id",
            F.array_except(expected, header).alias("absent"),
            F.array_except(header, expected).alias("extra"),
        )
        .withColumn("same_set", F.size("absent") + F.size("extra") == 0)
    )


def _split_into_chunks(
    files_df: DataFrame, names: Sequence[str], *passthrough_cols: Column
) -> DataFrame:
    """Split each file's data `lines` into numbered chunks.

    `width` is the header's column count and `places` holds the header index of each of `names`.
    """
    header, lines = F.col("header"), F.col("lines")
    last_chunk = F.greatest(
        F.floor((F.size(lines) - 2) / CHUNK_LINES).cast("int"), F.lit(0)
    )
    chunks = F.transform(
        F.sequence(F.lit(0), last_chunk),
        lambda i: F.slice(lines, i * CHUNK_LINES + 2, CHUNK_LINES),
    )
    index_lookup = F.transform(
        text_array(names), lambda name: F.array_position(header, name).cast("int") - 1
    )
    indices = F.when(
        header == text_array(names), F.sequence(F.lit(0), F.lit(len(names) - 1))
    ).otherwise(index_lookup)
    layout_cols = F.array_size(header).alias("width"), indices.alias("places")
    return (
        files_df.withColumn("lines", csv_text.lines(F.col("csv_text")))
        .withColumn("header", csv_text.cells(F.get(lines, 0)))
        .select("file_id", *passthrough_cols, *layout_cols, chunks.alias("chunks"))
        # A non-outer explode would make the optimizer add a filter that recomputes the chunks.
        .select("*", F.posexplode_outer("chunks").alias("chunk_no", "lines"))
        .drop("chunks")
    )


def _explode_lines(chunks_df: DataFrame, names: Sequence[str]) -> DataFrame:
    passthrough_cols = chunks_df.drop("width", "places", "chunk_no", "lines").columns
    line_no = F.col("chunk_no").cast("long") * CHUNK_LINES + F.col("offset") + 1
    well_formed = F.coalesce(F.array_size("cells") == F.col("width"), F.lit(False))
    fields = F.expr(
        "IF(well_formed, transform(places, place -> nullif(get(cells, place), '')), NULL)"
    )
    field_exprs = (
        f"get(fields, {index}) AS `{name}`" for index, name in enumerate(names)
    )
    return (
        chunks_df.select("*", F.posexplode_outer("lines").alias("offset", "line"))
        .filter(F.col("line").isNotNull())
        .withColumn("cells", csv_text.cells(F.col("line")))
        .transform(computed_once, "cells")
        .withColumns({"line_no": line_no, "well_formed": well_formed})
        .withColumn("fields", fields)
        .selectExpr(*passthrough_cols, "line_no", "line", "well_formed", *field_exprs)
    )


def read_lines(files_df: DataFrame, names: Sequence[str] = COLUMNS) -> DataFrame:
    """Return one row per data line, with `file_id`, `line_no`, `line`, `well_formed` and a column per name.

    Each name maps to the first matching header column. Its value is null if the column is missing, the
    field is empty or the line is malformed.
    """
    return _explode_lines(
        _split_into_chunks(files_df, names).repartition("file_id", "chunk_no"), names
    )


def parse_files(files_df: DataFrame) -> DataFrame:
    """Run `read_lines` and parse numeric fields as doubles. Keep the raw `line` only for malformed lines."""
    numeric_cols = {name: parse_number(F.col(name)) for name in NUMERIC_COLUMNS}
    return read_lines(files_df).withColumns(
        {**numeric_cols, "line": F.when(~F.col("well_formed"), F.col("line"))}
    )


def chunk_files(files_df: DataFrame, contract: Contract) -> DataFrame:
    """Build the line chunks and `delivery` metadata for `validate_deliveries` and `clean_files` in one scan.

    Materialize the result. Reading it back distributes a large file's chunks across tasks without a shuffle.
    """
    metadata = F.struct(
        *files_df.drop("csv_text").columns,
        "sha256",
        (F.col("status") == "ok").alias("checksum_ok"),
        F.greatest(F.size("lines") - 1, F.lit(0)).cast("long").alias("data_rows"),
        F.col("header").eqNullSafe(text_array(contract.names)).alias("header_ok"),
    )
    return _split_into_chunks(
        with_checksums(files_df), contract.names, metadata.alias("delivery")
    )


def validate_deliveries(
    chunks_df: DataFrame, contract: Contract, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Validate the output of `chunk_files` and return one row per delivery.

    Rows include `checksum_ok`, `data_rows`, `failed_rules` and `status`, but not the file text. Rules are
    evaluated per file. If the schema check fails, no other rule is reported.
    """
    lines_df = _explode_lines(
        chunks_df.filter("delivery.header_ok").drop("delivery"), contract.names
    ).drop("line_no", "line")
    violations_df = (
        count_violations(
            lines_df, contract, [*rules, WELL_FORMED_LINES_RULE], by=["file_id"]
        )
        .groupBy("file_id")
        .agg(F.sort_array(F.collect_list("rule_id")).alias("broken"))
    )
    failed_rules = F.coalesce("broken", F.array())
    schema_mismatch = ~F.col("header_ok") | F.array_contains(
        failed_rules, WELL_FORMED_LINES_RULE.rule_id
    )
    is_approved = F.col("checksum_ok") & (F.size("failed_rules") == 0)
    return (
        chunks_df.filter("chunk_no = 0")
        .select("delivery.*")
        .join(violations_df, "file_id", "left")
        .withColumn(
            "failed_rules",
            F.when(schema_mismatch, text_array([SCHEMA_RULE.rule_id])).otherwise(
                failed_rules
            ),
        )
        .withColumn("status", F.when(is_approved, APPROVED).otherwise(REJECTED))
        .drop("header_ok", "broken")
    )


def clean_files(
    chunks_df: DataFrame,
    contract: Contract,
    deliveries_df: DataFrame,
    label: str = "file_id",
) -> DataFrame:
    """Return cleaned rows for the files in `deliveries_df`, with each delivery's `label` as the first column.

    `deliveries_df` holds rows from `validate_deliveries`.
    """
    verified_df = chunks_df.filter("delivery.checksum_ok AND delivery.header_ok").drop(
        "delivery"
    )
    selected_df = lookup_join(
        verified_df, deliveries_df.select(*{"file_id", label}), ["file_id"]
    )
    return clean(_explode_lines(selected_df, contract.names).select(label, *COLUMNS))


def parse_contract_lines(lines_df: DataFrame, contract: Contract) -> DataFrame:
    """Parse each data `line`, in contract column order, into a `well_formed` flag and nullable string fields."""
    field_exprs = (
        f"nullif(get(cells, {index}), '') AS `{name}`"
        for index, name in enumerate(contract.names)
    )
    parsed_df = computed_once(
        lines_df.select(csv_text.cells(F.col("line")).alias("cells")), "cells"
    )
    return parsed_df.selectExpr(
        f"array_size(cells) <=> {len(contract.names)} AS well_formed", *field_exprs
    )


def validate_single_file(
    header: str | None,
    rows: DataFrame,
    contract: Contract,
    rules: Sequence[Rule] = RULES,
) -> ValidationResult:
    """Validate one file of any size, given its header line and the output of `parse_contract_lines`.

    This is the single-file counterpart of `validate_deliveries`.
    """
    other_rules = [
        rule for rule in rules if rule.rule_id != WELL_FORMED_LINES_RULE.rule_id
    ]
    names = (
        rows.sparkSession.range(1)
        .select(csv_text.cells(F.lit(header).cast("string")))
        .first()[0]
    )
    result = (
        validate_table(rows, contract, [WELL_FORMED_LINES_RULE, *other_rules])
        if names == contract.names
        else None
    )
    if malformed_count := (
        result.violations[WELL_FORMED_LINES_RULE.rule_id] if result else 1
    ):
        return ValidationResult(
            {WELL_FORMED_LINES_RULE.rule_id: malformed_count}
            | {rule.rule_id: 0 for rule in other_rules}
        )
    return result
