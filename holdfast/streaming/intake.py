"""Streaming ingestion and data quality jobs for raw file deliveries and monthly batch rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.contract import COLUMNS, Contract
from holdfast.functions.numbers import sum_where
from holdfast.operators import extracts, quality
from holdfast.operators.outcomes import MONTH
from holdfast.operators.partitioning import lookup_join, spread
from holdfast.parallel import run_concurrently
from holdfast.sources.storage import materialized
from holdfast.sources.tables import read_contract, stream_table
from holdfast.sources.warehouse import Warehouse
from holdfast.streaming.merged_table import MergedTable, merge_by_order
from holdfast.streaming.runner import deduplicate_stream, run_stream

DELIVERY_ORDER = ["received_at", "file_id"]
# The earliest approved delivery for each content hash, which is the one reported as loaded.
LOADED_FILES = MergedTable(
    "loaded_files", ["sha256"], merge_by_order("sha256", F.min_by, DELIVERY_ORDER)
)
VERDICTS = "intake_verdicts"
INTAKE_ROWS = "intake_rows"
OUTCOMES = "intake_outcomes"


def _with_delivery_outcomes(
    validation_df: DataFrame, loaded_df: DataFrame
) -> DataFrame:
    """Add `outcome`, `duplicate_of` and `rows_loaded` by joining each delivery to the loaded file with its hash."""
    joined_df = lookup_join(
        validation_df,
        loaded_df.select("sha256", F.col("file_id").alias("loaded_id")),
        ["sha256"],
        "left",
    )
    is_approved = F.col("status") == quality.APPROVED
    is_loaded = F.col("file_id") == F.col("loaded_id")
    return joined_df.select(
        *validation_df.columns,
        F.when(~is_approved, "rejected")
        .when(is_loaded, "loaded")
        .otherwise("duplicate")
        .alias("outcome"),
        F.when(is_approved & ~is_loaded, F.col("loaded_id")).alias("duplicate_of"),
        F.when(is_loaded, F.col("data_rows")).otherwise(0).alias("rows_loaded"),
    )


def _ingest_batch(chunks: DataFrame, contract: Contract, warehouse: Warehouse) -> None:
    """Validate and ingest one micro-batch of deliveries.

    A late-arriving delivery with an earlier `received_at` turns the loaded file with the same hash into a duplicate.
    The outcomes for that hash are then updated. Cleaned rows are keyed by content hash, so they need no rewrite.
    """
    validation_df = warehouse.append(
        VERDICTS, extracts.validate_deliveries(chunks, contract), ["sha256"]
    )
    approved_df = validation_df.filter(F.col("status") == quality.APPROVED).select(
        "sha256", *DELIVERY_ORDER
    )
    new_df = loaded_df = earliest_df = LOADED_FILES.merge(approved_df)
    if (
        existing_df := LOADED_FILES.rows_for(warehouse, earliest_df.select("sha256"))
    ) is not None:
        new_df, loaded_df = earliest_df.join(
            existing_df, "sha256", "left_anti"
        ), LOADED_FILES.merge(existing_df.union(earliest_df))
        superseded_hashes = existing_df.join(loaded_df, "file_id", "left_anti").select(
            "sha256"
        )
        validation_df = validation_df.union(
            warehouse.rows_for(VERDICTS, superseded_hashes)
        )
    run_concurrently(
        chunks.sparkSession,
        lambda: warehouse.append(
            INTAKE_ROWS, extracts.clean_files(chunks, contract, new_df, label="sha256")
        ),
        lambda: warehouse.upsert(
            OUTCOMES, _with_delivery_outcomes(validation_df, loaded_df), ["file_id"]
        ),
        lambda: LOADED_FILES.add(warehouse, earliest_df),
    )


def stream_extract_intake(
    spark: SparkSession, data_dir: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Validate incoming files and append approved ones to `intake_rows`, deduplicated by content hash.

    Each micro-batch upserts every delivery's validation status, reasons and outcome into `intake_outcomes`.
    """
    warehouse = Warehouse(spark, out)
    contract = read_contract(spark, data_dir)

    def write_batch(batch_df: DataFrame, batch_warehouse: Warehouse) -> None:
        with materialized(extracts.chunk_files(spread(batch_df), contract)) as chunks:
            _ingest_batch(chunks, contract, batch_warehouse)

    deliveries = stream_table(spark, data_dir, "extract_files")
    run_stream(
        deliveries,
        warehouse,
        "extract_intake",
        write_batch,
        every=every,
        stateful=False,
    )
    return warehouse.read(OUTCOMES).select(
        "file_id", "sha256", "outcome", "duplicate_of", "rows_loaded"
    )


def running_violations(rows: DataFrame, contract: Contract, by: str) -> DataFrame:
    """Compute the running `row_count` and `violations` for each row-level quality rule, per group.

    Duplicates are counted as rows minus distinct keys: each keyed row adds 1 and each new key subtracts 1.
    """
    row_count_rule = quality.Rule("rows", "Counts the rows", faults=lambda *_: F.lit(1))
    row_rules = [replace(rule, unique=None) for rule in quality.RULES if rule.faults]
    uniqueness_rules = [
        replace(rule, faults=None) for rule in quality.RULES if rule.unique
    ]

    violations = quality.project_rule_inputs(
        rows, contract, [row_count_rule, *row_rules], [by]
    )
    keys = quality.project_rule_inputs(rows, contract, uniqueness_rules, [by]).drop(
        "faults"
    )
    deltas = violations.unionByName(
        deduplicate_stream(keys, keys.columns).withColumn("faults", F.lit(-1))
    )

    def sum_deltas(rule: quality.Rule) -> Column:
        return sum_where(F.col("rule_id") == rule.rule_id, F.col("faults"))

    rule_metrics = (
        F.struct(
            F.lit(rule.rule_id).alias("rule_id"),
            sum_deltas(row_count_rule).alias("row_count"),
            (
                sum_deltas(rule) + sum_deltas(row_count_rule)
                if rule.unique
                else sum_deltas(rule)
            ).alias("violations"),
        )
        for rule in quality.RULES
        if rule.faults or rule.unique
    )
    return (
        deltas.groupBy(by)
        .agg(F.array(*rule_metrics).alias("rules"))
        .select(by, F.inline("rules"))
    )


def stream_batch_quality(
    spark: SparkSession, data_dir: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Update `batch_quality` with each month's quality rule violation counts as rows arrive.

    Missing labels are allowed because a month's outcomes only become available later.
    """
    warehouse = Warehouse(spark, out)
    fields = read_contract(spark, data_dir).fields
    contract = Contract(
        tuple(
            replace(f, may_be_missing=True) if f.kind == "target" else f for f in fields
        )
    )
    rows = stream_table(spark, data_dir, "subscriber_months").select(*COLUMNS, MONTH)

    def write_batch(counts: DataFrame, batch_warehouse: Warehouse) -> None:
        batch_warehouse.publish(
            "batch_quality", counts.withColumn("passed", F.col("violations") == 0)
        )

    run_stream(
        running_violations(rows, contract, MONTH),
        warehouse,
        "batch_quality",
        write_batch,
        "complete",
        every,
    )
    return warehouse.read("batch_quality")
