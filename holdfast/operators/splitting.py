"""Split customers into train, validation and test sets, reproducibly and without a global sort."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.contract import ID, NO, TARGET, YES
from holdfast.functions.hashing import (
    DEFAULT_SEED,
    sampling_key,
    row_fingerprint,
    hex_prefix_to_uint32,
)
from holdfast.functions.labels import churned, case_when, is_labelled
from holdfast.operators.cleaning import RawColumns
from holdfast.operators.partitioning import lookup_join
from holdfast.sources.records import collect_bounded
from holdfast.sources.storage import materialize

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")

# Hex digits added to the sampling key prefix per search pass. Each pass narrows a boundary's bucket 256-fold.
DIGITS_PER_PASS = 2
# The search stops once every boundary's bucket holds at most this many customers.
BORDER_ROWS = 5_000
# Temporary column holding the leading bits of a customer's sampling key.
KEY_PREFIX_COLUMN = "_lead"


@dataclass(frozen=True)
class SplitPlan:
    """The fractions of all customers to hold out, and the sampling seed."""

    test: Fraction = Fraction(15, 100)
    validation: Fraction = Fraction(15, 100)
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if min(self.test, self.validation) < 0 or self.test + self.validation >= 1:
            raise ValueError(
                "The held-out shares must be non-negative and leave rows for training"
            )

    def describe(self) -> dict[str, float]:
        """Return the plan's parameters for a lineage record."""
        return {
            "test_share": float(self.test),
            "validation_share": float(self.validation),
            "seed": self.seed,
        }

    def quotas(self, positives: int, negatives: int) -> dict[str, dict[str, int]]:
        """Compute per-class row counts for the test set, then for the validation set from the remainder."""
        quotas = {}
        for split, share in (
            (TEST, self.test),
            (VALIDATION, self.validation / (1 - self.test)),
        ):
            size = math.ceil(share * (positives + negatives))
            positive_quota = (
                math.floor(
                    Fraction(size * positives, positives + negatives) + Fraction(1, 2)
                )
                if size
                else 0
            )
            quotas[split] = {YES: positive_quota, NO: size - positive_quota}
            positives = positives - positive_quota
            negatives = negatives - (size - positive_quota)
        return quotas


DEFAULT_PLAN = SplitPlan()


def deduplicate_customers(
    rows: DataFrame, keep: Sequence[str] | None = None
) -> DataFrame:
    """Materialize one row per customer id, with the exclusion reason in `dropped_for` (null if valid).

    Exact duplicates are collapsed. An id with conflicting rows is marked as dropped, since no row is authoritative.
    All columns are compared, but only those in `keep` (all by default) are shuffled and materialized.
    """
    return materialize(_resolve_duplicates(rows, keep or rows.columns))


def _resolve_duplicates(rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    cells = RawColumns(rows)
    value_columns = [name for name in keep if name != ID]
    fingerprint = F.struct(
        *row_fingerprint([cells.value(name) for name in rows.columns])
    )
    customers_df = (
        rows.select(
            ID, F.struct(*value_columns).alias("row"), fingerprint.alias("content")
        )
        .groupBy(ID)
        .agg(
            F.any_value("row").alias("row"),
            (F.min("content") != F.max("content")).alias("differs"),
        )
        .select(ID, "row.*", "differs")
    )
    reasons = [
        (F.col(ID).isNull(), "no_id"),
        (F.col("differs"), "conflicting_id"),
        (~is_labelled().eqNullSafe(True), "no_label"),
    ]
    return customers_df.select(*keep, case_when(reasons).alias("dropped_for"))


def dropped_rows(rows: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Return all source rows for customers that `deduplicate_customers` marked as dropped, with the reason."""
    dropped_df = customers_df.filter(F.col("dropped_for").isNotNull()).select(
        ID, "dropped_for"
    )
    reason = F.when(F.col(ID).isNull(), "no_id").otherwise(F.col("dropped_for"))
    flagged_df = lookup_join(rows, dropped_df, [ID], "left").select(
        *rows.columns, reason.alias("dropped_for")
    )
    return flagged_df.filter(F.col("dropped_for").isNotNull())


@dataclass(frozen=True)
class _SplitBoundary:
    """The last customer of a class in a split, at 1-based `rank` in a key `prefix` bucket of size `among`."""

    label: str
    split: str
    rank: int
    among: int
    prefix: str = ""

    @property
    def bucket(self) -> str:
        return f"{self.label}:{self.prefix}"

    def narrowed(self, histogram: list[tuple[str, int]]) -> _SplitBoundary:
        """Return this boundary narrowed to the sub-bucket that contains it. The histogram must be sorted."""
        rank = self.rank
        for bucket, size in histogram:
            if bucket.startswith(self.bucket):
                if rank <= size:
                    return replace(
                        self, rank=rank, among=size, prefix=bucket.partition(":")[2]
                    )
                rank -= size
        raise RuntimeError("The customers changed while they were being split")


def stratify(customers_df: DataFrame, plan: SplitPlan = DEFAULT_PLAN) -> DataFrame:
    """Assign valid customers from `deduplicate_customers` to a `split`, with exact sizes and class proportions.

    Each class is sampled in sampling key order. Ranking a class would require a sort, so this finds only
    the last customer of each class in each holdout split and compares every row against those boundaries.
    """
    return _stratify(customers_df, plan)


def _stratify(
    customers_df: DataFrame, plan: SplitPlan, key_prefix: Column | None = None
) -> DataFrame:
    """Assign splits. With a precomputed `key_prefix`, only rows that share a boundary's prefix are rehashed."""
    valid_df = customers_df.filter(F.col("dropped_for").isNull()).drop("dropped_for")
    key = sampling_key(plan.seed)
    sort_key = F.struct(key.alias("key"), F.col(ID))
    split_conditions = []
    for boundary, (last_key, last_id) in _find_split_boundaries(
        valid_df.select(TARGET, key.alias("key"), ID), plan
    ):
        within_boundary = sort_key <= F.struct(
            F.lit(last_key).alias("key"), F.lit(last_id).alias(ID)
        )
        if key_prefix is not None:
            last_prefix = hex_prefix_to_uint32(F.lit(last_key))
            within_boundary = F.when(
                key_prefix == last_prefix, within_boundary
            ).otherwise(key_prefix < last_prefix)
        split_conditions.append(
            ((F.col(TARGET) == boundary.label) & within_boundary, boundary.split)
        )
    return valid_df.withColumn("split", case_when(split_conditions, default=TRAIN))


def _find_split_boundaries(
    keyed_df: DataFrame, plan: SplitPlan
) -> list[tuple[_SplitBoundary, tuple[str, str]]]:
    """Find boundaries by radix selection: count rows by ever longer key prefixes, then collect the boundary buckets."""

    def build_bucket_key(prefix_length: int) -> Column:
        return F.concat_ws(":", TARGET, F.substring("key", 1, prefix_length)).alias(
            "bucket"
        )

    def filter_boundary_buckets(
        df: DataFrame, boundaries: list[_SplitBoundary]
    ) -> DataFrame:
        return df.filter(
            build_bucket_key(len(boundaries[0].prefix)).isin(
                *(boundary.bucket for boundary in boundaries)
            )
        )

    def count_by_bucket(df: DataFrame, prefix_length: int) -> list[tuple[str, int]]:
        return sorted(
            collect_bounded(
                df.groupBy(build_bucket_key(prefix_length)).count(), "key buckets"
            )
        )

    histogram = count_by_bucket(keyed_df, DIGITS_PER_PASS)
    class_counts = {
        label: sum(n for bucket, n in histogram if bucket.startswith(f"{label}:"))
        for label in (YES, NO)
    }
    boundaries, cumulative_quotas = [], dict.fromkeys(class_counts, 0)
    for split, quotas in plan.quotas(class_counts[YES], class_counts[NO]).items():
        for label, quota in quotas.items():
            cumulative_quotas[label] += quota
            if quota:
                boundaries.append(
                    _SplitBoundary(
                        label, split, cumulative_quotas[label], class_counts[label]
                    ).narrowed(histogram)
                )
    if not boundaries:
        return []

    while max(boundary.among for boundary in boundaries) > BORDER_ROWS:
        keyed_df = materialize(filter_boundary_buckets(keyed_df, boundaries))
        histogram = count_by_bucket(
            keyed_df, len(boundaries[0].prefix) + DIGITS_PER_PASS
        )
        boundaries = [boundary.narrowed(histogram) for boundary in boundaries]

    candidates_df = filter_boundary_buckets(keyed_df, boundaries).select(
        build_bucket_key(len(boundaries[0].prefix)), "key", ID
    )
    rows = sorted(
        collect_bounded(
            candidates_df, "customers at the borders", len(boundaries) * BORDER_ROWS
        )
    )
    return [
        (b, [row[1:] for row in rows if row.bucket == b.bucket][b.rank - 1])
        for b in boundaries
    ]


def stratified_split(
    rows: DataFrame,
    plan: SplitPlan = DEFAULT_PLAN,
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Deduplicate the input and return one row per valid customer with its stratified `split`.

    `prepare` is a row-wise transformation applied after deduplication, and is materialized to avoid recomputation.
    """
    customers_df = prepare(_resolve_duplicates(rows, rows.columns)).withColumn(
        KEY_PREFIX_COLUMN, hex_prefix_to_uint32(sampling_key(plan.seed))
    )
    return _stratify(materialize(customers_df), plan, F.col(KEY_PREFIX_COLUMN)).drop(
        KEY_PREFIX_COLUMN
    )


def only(split: str, customers_df: DataFrame) -> DataFrame:
    """Filter to one split and drop the `split` column."""
    return customers_df.filter(F.col("split") == split).drop("split")


def hash_split(rows: DataFrame, plan: SplitPlan = DEFAULT_PLAN) -> DataFrame:
    """Assign a `split` by hashing the customer id, dropping rows with a null id.

    Split sizes are approximate, but there is no shuffle, and assignments stay stable as new data arrives.
    """
    return rows.filter(F.col(ID).isNotNull()).withColumn("split", split_of_id(plan))


def split_of_id(plan: SplitPlan = DEFAULT_PLAN) -> Column:
    """Return the split expression used by `hash_split`, which is null for a null id."""
    normalized_hash = hex_prefix_to_uint32(sampling_key(plan.seed)) / 2**32
    split = F.when(normalized_hash < float(plan.test), TEST).when(
        normalized_hash < float(plan.test + plan.validation), VALIDATION
    )
    return split.when(normalized_hash.isNotNull(), TRAIN)


def summarize_splits(customers_df: DataFrame) -> DataFrame:
    """Compute the size, churn prevalence and balanced class weights of each split."""
    n, positives = F.col("n"), F.col("positives")
    counts_df = customers_df.groupBy("split").agg(
        F.count("*").alias("n"), F.count_if(churned()).alias("positives")
    )
    counts_with_total_df = counts_df.agg(
        F.collect_list(F.struct("*")).alias("splits"), F.sum(n).alias("customers")
    )
    return counts_with_total_df.select(F.inline("splits"), "customers").select(
        "split",
        n,
        positives,
        (n / F.col("customers")).alias("share"),
        (positives / n).alias("prevalence"),
        F.try_divide(n, 2 * positives).alias("weight_yes"),
        F.try_divide(n, 2 * (n - positives)).alias("weight_no"),
        F.try_divide(n - positives, positives).alias("positive_weight"),
    )
