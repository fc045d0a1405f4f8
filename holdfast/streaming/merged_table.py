"""Merge-on-read tables that streams can update without a full rewrite."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.sources.warehouse import Warehouse

# Compact into a single snapshot after this many batches to keep reads cheap.
MAX_PARTS = 16


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table. Batches append changes, and `merge` reduces any set of them to one row per key."""

    name: str
    lookup_key: list[str]
    merge: Callable[[DataFrame], DataFrame]

    def read(self, warehouse: Warehouse) -> DataFrame:
        df = warehouse.read(self.name)
        return df if warehouse.part_count(self.name) == 1 else self.merge(df)

    def rows_for(self, warehouse: Warehouse, keys: DataFrame) -> DataFrame | None:
        """Return the merged rows matching the distinct `keys`, or None if the table doesn't exist yet."""
        return (
            self.merge(warehouse.rows_for(self.name, keys))
            if warehouse.exists(self.name)
            else None
        )

    def add(self, warehouse: Warehouse, changes: DataFrame) -> None:
        """Write one batch's changes, which must contain at most one row per key."""
        if warehouse.part_count(self.name) < MAX_PARTS:
            warehouse.append(self.name, changes, self.lookup_key)
        else:
            merged_df = self.merge(warehouse.read(self.name).unionByName(changes))
            warehouse.publish(self.name, merged_df, key=self.lookup_key)


def merge_by_order(
    key: str, agg_func: Callable[[Column, Column], Column], order: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that deduplicates by `key`, using `agg_func` (`min_by` or `max_by`) on `order`."""

    def merge(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(key)
            .agg(agg_func(F.struct("*"), F.struct(*order)).alias("row"))
            .select("row.*")
        )

    return merge
