"""Constraints, deduplication, upsert logic and integrity checks for the prediction store.

The store has one row per customer, and each row references its source file by checksum.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.contract import ID, NO, YES
from holdfast.operators.partitioning import lookup_join

MAX_ID_LENGTH = 20
DEFAULT_VERSION = "production"
SOURCE = "source_sha256"
SOURCE_FIELDS = f"{SOURCE} string, source_path string, source_rows bigint"
# Values of the `origin` column, which records how a row was written to the store.
KEPT = "kept"
INSERTED = "inserted"
UPDATED = "updated"
STREAMED = "streamed"


def fits_store_key() -> Column:
    return F.length(ID) <= MAX_ID_LENGTH


def stored_columns() -> list[Column]:
    """Return the columns cast to the store's schema. Casting to decimal rounds half up."""
    return [
        F.col(ID),
        F.col("churn_prob").cast("decimal(8,6)").alias("churn_prob"),
        F.col("churn_class"),
        F.col("model_name"),
        F.coalesce("model_version", F.lit(DEFAULT_VERSION)).alias("model_version"),
        F.col(SOURCE),
        F.col("threshold").cast("decimal(4,2)").alias("threshold"),
        F.col("predicted_at"),
    ]


def _constraint_failures(extra_constraints: dict[str, Column]) -> dict[str, Column]:
    """Return the failure condition for each base and extra constraint, sorted by name. Null counts as a failure."""
    base_constraints = {
        "class": F.col("churn_class").isin(YES, NO),
        "id": fits_store_key(),
        "prob": F.col("churn_prob").between(0, 1),
    }
    return {
        name: ~constraint.eqNullSafe(True)
        for name, constraint in sorted((base_constraints | extra_constraints).items())
    }


def _failure_reasons(failures: dict[str, Column]) -> Column:
    return F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in failures.items()))
    ).alias("reasons")


def screen(history_df: DataFrame, runs_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split scoring output into valid rows and distinct rejected rows with their `reasons`.

    Valid rows include their run's metadata and may still contain duplicates.
    """
    run_metadata_df = runs_df.select(
        "run_id", "model_name", "model_version", SOURCE, "threshold"
    )
    scores_df = lookup_join(history_df, run_metadata_df, ["run_id"], "left")
    unknown_run = F.col("model_name").isNull()
    failures = _constraint_failures(
        {
            "run": ~unknown_run,
            "source": unknown_run | F.col(SOURCE).isNotNull(),
            "threshold": unknown_run | F.col("threshold").between(0, 1),
        }
    )
    is_rejected = reduce(operator.or_, failures.values())
    return (
        scores_df.filter(~is_rejected),
        scores_df.filter(is_rejected)
        .select("score_id", "run_id", ID, _failure_reasons(failures))
        .distinct(),
    )


def first_per_customer(
    valid_df: DataFrame, order_by: Column | str = "score_id"
) -> DataFrame:
    """Return each customer's first score by `order_by` (arrival order by default), in the store's schema."""
    first_row = F.min_by(F.struct(*stored_columns()[1:]), order_by)
    return (
        valid_df.groupBy(ID)
        .agg(first_row.alias("row"))
        .select(ID, "row.*", F.lit(INSERTED).alias("origin"))
    )


def newer_than_stored(store_df: DataFrame, valid_df: DataFrame) -> DataFrame:
    """Return the rows to upsert: each customer's latest score, if the stored row is missing or strictly older."""
    latest_row = F.max_by(
        F.struct(*stored_columns()[1:]), F.struct("predicted_at", "score_id")
    )
    is_new = F.col("predicted_at").isNull()
    return (
        valid_df.groupBy(ID)
        .agg(latest_row.alias("row"))
        .join(store_df.select(ID, "predicted_at"), ID, "left")
        .filter(is_new | (F.col("row.predicted_at") > F.col("predicted_at")))
        .select(
            ID, "row.*", F.when(is_new, INSERTED).otherwise(UPDATED).alias("origin")
        )
    )


def source_files(runs_df: DataFrame) -> DataFrame:
    """Return one row per source checksum, with the file metadata from the earliest run that used it."""
    file_metadata = F.struct(
        "source_path", "source_rows", F.col("created_at").alias("registered_at")
    )
    return (
        runs_df.filter(F.col(SOURCE).isNotNull())
        .groupBy(SOURCE)
        .agg(F.min_by(file_metadata, F.struct("created_at", "run_id")).alias("first"))
        .select(SOURCE, "first.*")
    )


def source_usage(
    runs_df: DataFrame, history_df: DataFrame, store_df: DataFrame
) -> DataFrame:
    """Count `runs`, distinct `scores` and `stored` predictions for each source checksum in the run log."""
    scores_per_run_df = history_df.groupBy("run_id").agg(
        F.count_distinct("score_id").alias("scores")
    )
    return (
        runs_df.join(scores_per_run_df, "run_id", "left")
        .groupBy(SOURCE)
        .agg(F.count("*").alias("runs"), F.sum("scores").alias("scores"))
        .join(
            store_df.groupBy(SOURCE).agg(F.count("*").alias("stored")), SOURCE, "left"
        )
        .fillna(0, ["scores", "stored"])
    )


def _with_traced(store_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Add `traced`: true if the row's checksum exists in `sources_df`, otherwise null."""
    return lookup_join(
        store_df,
        sources_df.select(SOURCE, F.lit(True).alias("traced")).distinct(),
        [SOURCE],
        "left",
    )


def filter_traceable(store_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Return the rows whose checksum exists in `sources_df`."""
    return _with_traced(store_df, sources_df).filter("traced").select(store_df.columns)


def violations(store_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Return customers whose stored rows violate a check, the primary key or the source foreign key, with `reasons`."""
    failures = _constraint_failures(
        {"source": F.col("traced"), "threshold": F.col("threshold").between(0, 1)}
    )
    customer_failures = {
        name: F.bool_or(failed) for name, failed in failures.items()
    } | {"key": F.count("*") > 1}
    reasons = _failure_reasons(dict(sorted(customer_failures.items())))
    return (
        _with_traced(store_df, sources_df)
        .groupBy(ID)
        .agg(reasons)
        .filter(F.size("reasons") > 0)
    )


def verify_integrity(store_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Return a one-row summary of key uniqueness, class counts, probability range and referential integrity."""
    row_count = F.count("*")
    is_orphan = F.col("traced").isNull()
    yes_count, no_count = (
        F.count_if(F.col("churn_class") == label) for label in (YES, NO)
    )
    return _with_traced(store_df, sources_df).agg(
        row_count.alias("predictions"),
        F.count_distinct(ID).alias("customers"),
        yes_count.alias("yes_rows"),
        no_count.alias("no_rows"),
        (row_count - yes_count - no_count).alias("invalid_classes"),
        F.count("traced").alias("with_source"),
        F.count_if(is_orphan).alias("orphans"),
        F.count_distinct(F.when(is_orphan, F.col(SOURCE))).alias("unknown_sources"),
        F.min("churn_prob").alias("min_prob"),
        F.max("churn_prob").alias("max_prob"),
    )
