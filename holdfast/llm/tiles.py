"""All-pairs comparison within arbitrarily large hash buckets, using tasks of bounded size.

Each bucket is split into chunks. A tile holds either two chunks or a single chunk that is compared with itself, so
every pair of rows belongs to exactly one tile. Pairs are generated inside a task and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    slice_by_weight,
    concat_ranges,
    run_offsets,
)

# Values of the `side` column: ALONE in a single-chunk tile, LEFT or RIGHT in a two-chunk tile.
ALONE, LEFT, RIGHT = 0, 1, 2

MAX_PAIRS_IN_MEMORY = 16_384


def with_tiles(
    df: DataFrame, bucket: Column, chunk: Column, num_partners: Column
) -> DataFrame:
    """Replicate each row to pair its chunk with each of the first `num_partners` chunks, adding `tile` and `side`."""
    chunk_id = F.col("chunk")
    partner_id = F.col("partner")
    chunked = df.withColumn("chunk", chunk.cast("long"))
    replicated = chunked.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_partners.cast("long") - 1))
    )
    tile = F.xxhash64(
        bucket, F.least(chunk_id, partner_id), F.greatest(chunk_id, partner_id)
    )
    side = (
        F.when(chunk_id < partner_id, LEFT)
        .when(chunk_id > partner_id, RIGHT)
        .otherwise(ALONE)
    )
    return replicated.withColumns({"tile": tile, "side": side}).drop("chunk", "partner")


def map_tiles(
    df: DataFrame, func: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply `func` to tables of complete tiles, sorted by `tile` and `side`. Small tiles are batched together."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in batches:
            table = pa.Table.from_batches([*pending_batches, batch])
            last_tile_start = run_offsets(table["tile"].to_numpy())[-2]
            if last_tile_start:
                yield from func(table[:last_tile_start])
            pending_batches = table[last_tile_start:].to_batches()
        if pending_batches:
            yield from func(pa.Table.from_batches(pending_batches))

    return (
        df.repartition("tile")
        .sortWithinPartitions("tile", "side", "id")
        .mapInArrow(process_partition, schema)
    )


def iter_tiles(table: pa.Table) -> Iterator[pa.Table]:
    offsets = run_offsets(table["tile"].to_numpy())
    return (table[start:stop] for start, stop in zip(offsets, offsets[1:]))


def iter_tile_pairs(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the pairs to compare within each tile, in batches of bounded size."""
    offsets = run_offsets(table["tile"].to_numpy())
    side = table["side"].to_numpy()
    row_indices = np.arange(len(table))
    tile_indices = offsets_to_row_indices(offsets)
    tile_ends = offsets[1:][tile_indices]
    right_counts = np.diff(lengths_to_offsets(side == RIGHT)[offsets])[tile_indices]
    pair_counts = np.select(
        [side == ALONE, side == LEFT], [tile_ends - row_indices - 1, right_counts], 0
    )
    for batch_slice in slice_by_weight(pair_counts, MAX_PAIRS_IN_MEMORY):
        yield np.repeat(
            row_indices[batch_slice], pair_counts[batch_slice]
        ), concat_ranges(
            tile_ends[batch_slice] - pair_counts[batch_slice], pair_counts[batch_slice]
        )
