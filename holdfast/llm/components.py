"""Connected components of a duplicate graph, and grouping of exact duplicates."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.side_tables import materialize_compacted
from holdfast.operators.partitioning import lookup_join

EDGE_FIELDS = "id long, component long"

# Number of edges a task buffers before contracting them.
MAX_EDGES_IN_MEMORY = 1_000_000


def with_canonical_ids(df: DataFrame, fingerprint_cols: Sequence[str]) -> DataFrame:
    """Add each fingerprint's smallest `id` as `original` and row count as `copies`. Expects materialized input."""
    groups_df = df.groupBy(*fingerprint_cols).agg(
        F.min("id").alias("original"), F.count("*").alias("copies")
    )
    joined_df = lookup_join(
        df,
        materialize_compacted(groups_df.filter("copies > 1")),
        fingerprint_cols,
        "left",
    )
    return joined_df.withColumns(
        {
            "original": F.coalesce("original", "id"),
            "copies": F.coalesce("copies", F.lit(1)),
        }
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges between `id` and `component`, map each id to the smallest id in its connected component.

    The smallest id of a component gets no row. Each iteration contracts the edges within a task to stars, then
    redirects every edge to the smallest neighbour of its lower endpoint. This is the small-star/large-star
    algorithm of Kiveris et al. (2014), whose iteration count is polylogarithmic in component size. Edges are
    partitioned by their higher endpoint, so the hub of a very large component doesn't cause skew.
    """
    while True:
        partitioned_df = edges_df.mapInArrow(_contract_edges, EDGE_FIELDS).repartition(
            "id"
        )
        edges_df = materialize_compacted(
            partitioned_df.sortWithinPartitions("id").mapInArrow(
                _contract_edges, EDGE_FIELDS
            )
        )
        endpoints_df = edges_df.selectExpr(
            "stack(2, id, component, component, NULL) AS (component, below)"
        )
        unconverged_df = materialize_compacted(
            endpoints_df.groupBy("component")
            .agg(F.min("below").alias("lowest"), F.count("*").alias("degree"))
            .filter("lowest IS NOT NULL AND degree > 1")
            .drop("degree")
        )
        if unconverged_df.isEmpty():
            return edges_df
        joined_df = lookup_join(edges_df, unconverged_df, ["component"], "left")
        edges_df = joined_df.select(
            "id", F.coalesce("lowest", "component").alias("component")
        )


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node from 0 to `n_nodes` - 1 with the smallest node in its connected component."""
    labels = np.arange(n_nodes)
    while (active_edges := labels[left] != labels[right]).any():
        left = labels[left[active_edges]]
        right = labels[right[active_edges]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
    return labels


def to_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return edges with the same connectivity, each pointing directly to its component's smallest id."""
    ids, nodes = np.unique(np.concatenate([left, right]), return_inverse=True)
    root_ids = ids[label_components(len(ids), nodes[: len(left)], nodes[len(left) :])]
    return pa.record_batch(
        {"id": ids[ids != root_ids], "component": root_ids[ids != root_ids]}
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def contract_buffer() -> pa.RecordBatch:
        table = pa.Table.from_batches(buffer)
        return to_star_edges(table["id"].to_numpy(), table["component"].to_numpy())

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= MAX_EDGES_IN_MEMORY:
            yield contract_buffer()
            buffer = []
    if buffer:
        yield contract_buffer()
