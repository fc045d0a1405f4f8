"""Fitted classifiers represented as numeric tables, used to score encoded rows and stored as Parquet."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.numbers import sum_columns
from holdfast.models.preprocessing import SCALED_COLUMNS
from holdfast.sources.records import typed_literal
from holdfast.sources.storage import scratch_folder

LEAF = -1
# Rows and trees per traversal batch, sized so that both fit in the CPU cache.
WALKING_ROWS, WALKED_TREES = 4096, 4
# The row batch size is reduced if a batch would hold more input values than this.
MAX_INPUTS_IN_MEMORY = 2**24
# Rows that reach a leaf stay there, and are dropped from the active set after each pass of this many levels.
LEVELS_PER_PASS = 5


def linear_score(weights: pa.Table) -> Column:
    """Compute the log-odds of encoded rows. `weights` holds one `weight` per slot, followed by the intercept."""
    *coefficients, intercept = weights["weight"].to_pylist()
    slot_weights = typed_literal(coefficients, "array<double>")
    numeric_score = (
        sum_columns(
            F.col(name) * coef for name, coef in zip(SCALED_COLUMNS, coefficients)
        )
        + intercept
    )
    return F.aggregate(
        "active_slots", numeric_score, lambda acc, slot: acc + slot_weights[slot]
    )


@dataclass(frozen=True)
class TreeEnsemble:
    """Decision trees stored in a single node table, with the roots flagged and in tree order.

    A row goes to the node at index `left` if its input at `slot` is at most `threshold`, and to `right` otherwise.
    Internal nodes also store a `value` and their training row count (`rows`), so trees can be pruned after training.
    """

    nodes: pa.Table

    @classmethod
    def of(cls, spark: SparkSession, model: Model, value: Column) -> TreeEnsemble:
        """Extract the trees from a Spark ML ensemble's saved data. `value` is an expression over the saved columns."""
        with scratch_folder(spark) as folder:
            model.save(folder)
            nodes_df = spark.read.parquet(f"{folder}/data").select(
                "treeID", "nodeData.*"
            )
            threshold = F.coalesce(
                F.get("split.leftCategoriesOrThreshold", 0), F.lit(0.0)
            )
            columns = (
                "id",
                "leftChild",
                "rightChild",
                "split.featureIndex",
                threshold,
                value,
                "rawCount",
            )
            table = (
                nodes_df.select("treeID", *columns)
                .toArrow()
                .sort_by([("treeID", "ascending"), ("id", "ascending")])
            )
        _, ids, left, right, *attributes = (
            column.to_numpy() for column in table.columns
        )
        root_index = np.arange(len(ids)) - ids
        children = (
            np.where(left < 0, LEAF, root_index + child) for child in (left, right)
        )
        names = "is_root", "left", "right", "slot", "threshold", "value", "rows"
        return cls(pa.table([ids == 0, *children, *attributes], names))

    @classmethod
    def joined(cls, parts: Sequence[TreeEnsemble]) -> TreeEnsemble:
        offsets = np.cumsum([0, *(len(part.nodes) for part in parts)])
        renumbered = (
            _renumber_nodes(part.nodes, np.arange(len(part.nodes)) + offset)
            for part, offset in zip(parts, offsets)
        )
        return cls(pa.concat_tables(renumbered).combine_chunks())

    def cut(self, trees: int, max_depth: int, min_split: int = 2) -> TreeEnsemble:
        """Return the first `trees` trees, pruned at `max_depth` and at nodes with fewer than `min_split` rows."""
        return self._top(trees, max_depth, self.nodes["rows"].to_numpy() >= min_split)

    def decisive(self, max_depth: int) -> TreeEnsemble:
        """Prune splits whose leaves all predict the same class, as Spark ML does for every tree it trains."""
        left, right, value = (
            self.nodes[name].to_numpy() for name in ("left", "right", "value")
        )
        class_bits = np.where(value > 0.5, 0b10, 0b01)
        internal_nodes = np.flatnonzero(left != LEAF)
        for _ in range(max_depth):
            class_bits[internal_nodes] = (
                class_bits[left[internal_nodes]] | class_bits[right[internal_nodes]]
            )
        return self._top(self.count, max_depth, class_bits == 0b11)

    def _top(self, trees: int, max_depth: int, can_split: np.ndarray) -> TreeEnsemble:
        is_root, left, right = (
            self.nodes[name].to_numpy() for name in ("is_root", "left", "right")
        )
        levels = [np.flatnonzero(is_root)[:trees]]
        for _ in range(max_depth):
            split_nodes = levels[-1][(left[levels[-1]] != LEAF) & can_split[levels[-1]]]
            levels.append(np.concatenate([left[split_nodes], right[split_nodes]]))
        retained_nodes = np.sort(np.concatenate(levels))
        new_indices = np.full(len(left), LEAF)
        new_indices[retained_nodes] = np.arange(len(retained_nodes))
        return TreeEnsemble(
            _renumber_nodes(self.nodes, new_indices).take(retained_nodes)
        )

    @property
    def count(self) -> int:
        return int(self.nodes["is_root"].to_numpy().sum())

    def total(self) -> Column:
        """Sum each encoded row's leaf values across all trees."""
        return totals([self])[0]

    def _splits(self) -> list[np.ndarray]:
        """Return the root indices, followed by the left child, right child, slot and threshold arrays."""
        names = "left", "right", "slot", "threshold"
        return [
            np.flatnonzero(self.nodes["is_root"].to_numpy()),
            *(self.nodes[name].to_numpy() for name in names),
        ]

    def _leaf_values(self, part: TreeEnsemble) -> np.ndarray | None:
        """Return the value `part` predicts at each leaf of this ensemble, or None if it isn't a pruned version."""
        node, left, right, slot, threshold = self._splits()
        part_node, part_left, part_right, part_slot, part_threshold = part._splits()
        if len(part_node) > len(node):
            return None
        node = node[: len(part_node)]
        values = np.zeros(len(left))
        part_value = part.nodes["value"].to_numpy()
        while len(node):
            values[node], is_internal = part_value[part_node], left[node] != LEAF
            same_split = (
                is_internal
                & (slot[node] == part_slot[part_node])
                & (threshold[node] == part_threshold[part_node])
            )
            if part is not self and not same_split[part_left[part_node] != LEAF].all():
                return None
            node = node[is_internal]
            part_node = part_node[is_internal]
            node = np.concatenate([left[node], right[node]])
            part_node = np.where(
                part_left[part_node] == LEAF,
                part_node,
                [part_left[part_node], part_right[part_node]],
            ).ravel()
        return values[left == LEAF]

    def _sums(self, values: np.ndarray) -> Column:
        """Return an array of sums, one per column of `values` (indexed by leaf), over the leaves a row reaches."""
        roots, left, right, slot, threshold = self._splits()
        is_internal, level, depth = left != LEAF, roots, 0
        while len(level := level[is_internal[level]]):
            level, depth = np.concatenate([left[level], right[level]]), depth + 1
        leaf_index = np.cumsum(~is_internal, dtype=np.int32) - 1
        children = (
            np.where(is_internal, [left, right], np.arange(len(left)))
            .T.ravel()
            .astype(np.int32)
        )
        used_slots = np.union1d(range(len(SCALED_COLUMNS)), slot[is_internal])
        batch_size = min(max(MAX_INPUTS_IN_MEMORY // len(used_slots), 1), WALKING_ROWS)
        input_offset = (
            np.searchsorted(used_slots, slot) * is_internal * batch_size
        ).astype(np.int32)
        # Bin each input by the number of thresholds below it. This preserves comparisons and usually fits in a byte.
        thresholds = np.unique(threshold[is_internal])
        split_bin = np.searchsorted(thresholds, threshold).astype(
            np.min_scalar_type(len(thresholds))
        )

        # These closures are serialized by value, so executors don't need this package installed.
        def bin_inputs(rows: pa.StructArray) -> np.ndarray:
            *numeric_cols, active_slots = rows.flatten()
            slots, (absent_bin, present_bin) = (
                active_slots.flatten().to_numpy(),
                np.searchsorted(thresholds, [0, 1]),
            )
            row_indices = np.repeat(np.arange(len(rows)), active_slots.value_lengths())
            is_used = np.isin(slots, used_slots)
            inputs = np.full((len(used_slots), batch_size), absent_bin, split_bin.dtype)
            inputs[: len(numeric_cols), : len(rows)] = np.searchsorted(
                thresholds, np.fmax(np.vstack(numeric_cols), -np.inf)
            )
            inputs[
                np.searchsorted(used_slots, slots[is_used]), row_indices[is_used]
            ] = present_bin
            return inputs

        def find_leaves(
            inputs: np.ndarray, node: np.ndarray, row: np.ndarray
        ) -> np.ndarray:
            leaves, active = node.copy(), np.arange(len(node))
            for remaining_levels in range(depth, 0, -LEVELS_PER_PASS):
                for _ in range(min(remaining_levels, LEVELS_PER_PASS)):
                    goes_right = inputs.take(
                        input_offset.take(node) + row
                    ) > split_bin.take(node)
                    node = children.take(2 * node + goes_right).astype(np.intp)
                leaves[active], still_active = node, np.flatnonzero(
                    is_internal.take(node)
                )
                node = node.take(still_active)
                row = row.take(still_active)
                active = active.take(still_active)
            return leaves

        def score_batch(rows: pa.StructArray) -> pa.Array:
            inputs = bin_inputs(rows)
            sums = np.zeros((len(rows), values.shape[1]))
            for start in range(0, len(roots), WALKED_TREES):
                trees = roots[start : start + WALKED_TREES]
                leaves = find_leaves(
                    inputs,
                    np.repeat(trees, len(rows)),
                    np.tile(np.arange(len(rows)), len(trees)),
                )
                sums = sum(
                    values.take(leaf_index.take(leaves), axis=0).reshape(
                        len(trees), *sums.shape
                    ),
                    sums,
                )
            return pa.ListArray.from_arrays(
                np.arange(len(rows) + 1, dtype=np.int32) * sums.shape[1], sums.ravel()
            )

        @F.arrow_udf("array<double>")
        def sum_leaf_values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                score_batch(rows[i : i + batch_size])
                for rows in batches
                for i in range(0, len(rows), batch_size)
            )

        return sum_leaf_values(F.struct(*SCALED_COLUMNS, "active_slots"))


def totals(ensembles: Sequence[TreeEnsemble]) -> list[Column]:
    """Return each ensemble's `total`. An ensemble pruned from a larger one reuses the larger one's traversal."""
    columns, pending = {}, dict(enumerate(ensembles))
    while pending:
        largest = max(pending.values(), key=lambda ensemble: len(ensemble.nodes))
        leaf_values = {
            index: largest._leaf_values(ensemble) for index, ensemble in pending.items()
        }
        matched_indices = [index for index in pending if leaf_values[index] is not None]
        sums = largest._sums(
            np.column_stack([leaf_values[index] for index in matched_indices])
        )
        for position, index in enumerate(matched_indices):
            columns[index] = sums[position]
            del pending[index]
    return [columns[index] for index in range(len(ensembles))]


def _renumber_nodes(nodes: pa.Table, new_indices: np.ndarray) -> pa.Table:
    for name in ("left", "right"):
        child = nodes[name].to_numpy()
        renumbered = pa.array(np.where(child == LEAF, LEAF, new_indices[child]))
        nodes = nodes.set_column(nodes.column_names.index(name), name, renumbered)
    return nodes
