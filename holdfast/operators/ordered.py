"""Exact order statistics over groups too large for one task."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.sources.records import collect_bounded, typed_literal, records_frame

SLICE = "_slice"
ROWS_PER_SLICE = 2_000
MAX_SLICES = 50_000


@dataclass(frozen=True)
class RunningTotals:
    """Running totals of `amounts`, grouped by `by` and sorted by `order`. Group and sort keys must be non-null.

    A window partitioned only by `by` would sort a whole group in one task. Instead, rows are range-partitioned
    on `order` into slices, each slice is summed independently, and only slice totals go through the group window.
    """

    by: Sequence[str]
    order: str
    amounts: Sequence[str]
    descending: bool = False

    def of(self, df: DataFrame) -> DataFrame:
        """Add the running total `<amount>_so_far`, including the row and its ties, and the group's `<amount>_total`.

        `df` is scanned several times, so materialize it first. Tied rows share a slice, so pre-aggregate them.
        """
        sliced_df = self.sliced(df)
        return self.accumulate(sliced_df.join(self.offsets(sliced_df), self.keys))

    @property
    def keys(self) -> list[str]:
        return [SLICE, *self.by]

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the SLICE column. Boundaries are sampled from the values; they affect load balance, never results."""
        row_count = df.count()
        sample_size = min(row_count // ROWS_PER_SLICE, MAX_SLICES)
        sample_df = df.select(self.order).sample(
            sample_size / max(row_count, 1), seed=0
        )
        boundaries = (
            sorted({row[0] for row in collect_bounded(sample_df, "slice borders")})
            if sample_size
            else []
        )
        return df.withColumn(
            SLICE,
            _count_boundaries_at_or_below(
                F.col(self.order), boundaries, dict(df.dtypes)[self.order]
            ),
        )

    def offsets(self, sliced_df: DataFrame) -> DataFrame:
        """Per group and slice, sum each amount over prior slices (`_before`), the slice (`_within`) and the group (`_total`)."""
        group_window = Window.partitionBy(*self.by)
        cumulative_window = group_window.orderBy(self._directed(SLICE))
        slice_totals_df = sliced_df.groupBy(*self.keys).agg(
            *(F.sum(a).alias(f"{a}_within") for a in self.amounts)
        )
        sum_exprs = {}
        for amount in self.amounts:
            slice_total = F.col(f"{amount}_within")
            sum_exprs[f"{amount}_before"] = (
                F.sum(slice_total).over(cumulative_window) - slice_total
            )
            sum_exprs[f"{amount}_total"] = F.sum(slice_total).over(group_window)
        return slice_totals_df.withColumns(sum_exprs)

    def accumulate(self, with_offsets_df: DataFrame) -> DataFrame:
        """Add `<amount>_so_far` to sliced rows that have been joined to their offsets."""
        slice_window = Window.partitionBy(*self.keys).orderBy(
            self._directed(self.order)
        )
        return with_offsets_df.withColumns(
            {
                f"{a}_so_far": F.col(f"{a}_before") + F.sum(a).over(slice_window)
                for a in self.amounts
            }
        )

    def _directed(self, name: str) -> Column:
        return F.desc(name) if self.descending else F.asc(name)


def _count_boundaries_at_or_below(
    value: Column, boundaries: Sequence[float | str], value_type: str
) -> Column:
    """Count the sorted boundaries that are less than or equal to `value`, using binary search."""
    boundary_array = typed_literal(list(boundaries), f"array<{value_type}>")
    strides = typed_literal(
        [2**power for power in reversed(range(len(boundaries).bit_length()))],
        "array<int>",
    )

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.try_element_at(boundary_array, index + stride) <= value, index + stride
        ).otherwise(index)

    return F.coalesce(F.aggregate(strides, F.lit(0), advance), F.lit(0))


def exact_quantiles(counts: DataFrame, by: str, parts: int) -> dict[str, list[float]]:
    """Compute linearly interpolated quantiles at 0, 1/parts, ..., 1 for each of a small number of groups.

    `counts` is a materialized DataFrame with one row per group and distinct non-null `value`, with frequency `n`.
    Only slices that contain a quantile are shuffled and sorted.
    """
    running_totals = RunningTotals([by], "value", ["n"])
    # Quantile number `step` lies at rank step * (total - 1) / parts. Ranks are scaled by `parts` to keep
    # them integers, so a quantile that falls on a value returns exactly that value.
    position = F.col("position")
    positions = F.transform(
        F.sequence(F.lit(0), F.lit(parts)), lambda step: step * (F.col("n_total") - 1)
    )

    def select_quantile_neighbours(
        df: DataFrame, rank_offset: Column, rank_count: Column
    ) -> DataFrame:
        is_neighbour = ((rank_offset - 1) * parts < position) & (
            position < (rank_offset + rank_count) * parts
        )
        return df.select("*", F.posexplode(positions).alias("step", "position")).filter(
            is_neighbour
        )

    sliced_df = running_totals.sliced(counts.select(by, "value", "n"))
    offsets_df = running_totals.offsets(sliced_df)
    quantile_slices_df = select_quantile_neighbours(
        offsets_df, F.col("n_before"), F.col("n_within")
    ).select(offsets_df.columns)
    slice_records = (
        row.asDict()
        for row in set(collect_bounded(quantile_slices_df, f"quantiles by {by}"))
    )
    quantile_offsets_df = records_frame(
        counts.sparkSession,
        slice_records,
        f"{by} string, {SLICE} int, n_before long, n_total long",
    )

    ranked_df = running_totals.accumulate(
        sliced_df.join(F.broadcast(quantile_offsets_df), running_totals.keys)
    )
    lower, upper = F.min("value"), F.max("value")
    interpolated_df = (
        select_quantile_neighbours(
            ranked_df, F.col("n_so_far") - F.col("n"), F.col("n")
        )
        .groupBy(by, "step")
        .agg(lower + (upper - lower) * F.first(position % parts / parts))
    )
    quantiles = defaultdict(list)
    for group, _, quantile in sorted(
        collect_bounded(interpolated_df, f"quantiles by {by}")
    ):
        quantiles[group].append(quantile)
    return dict(quantiles)
