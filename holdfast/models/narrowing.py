"""Exclusive feature bundling: give a tree learner the same candidate splits with fewer inputs.

Spark ML aggregates every input of every row at each tree level, including zeros, so a rare category costs as much as
a common one. One-hot indicators of the same feature are mutually exclusive, so two can be replaced by their
difference, whose splits at -0.5 and 0.5 are equivalent to the originals. An indicator set in fewer rows than the
minimum leaf size has no valid split and is dropped. Floating-point rounding breaks ties between equally good splits,
so the learner may choose a different one at or after a split on a bundled pair.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.models.classifiers import LEAF, TreeEnsemble
from holdfast.models.preprocessing import INPUTS, NO_SLOT, SCALED_COLUMNS
from holdfast.sources.records import typed_literal
from holdfast.sources.storage import checkpoint

# Only bundle indicators set in less than this fraction of rows. Common indicators often tie (e.g. a feature's yes and
# no), and bundling would change the rounding of their sums and break the tie differently.
RARE_SHARE = 0.005
# A second copy of the data is only worthwhile if it keeps at most this fraction of the inputs.
MAX_WIDTH_RATIO = 0.9


@dataclass(frozen=True)
class ReducedRows:
    """Rows with bundled inputs: input i is slot `added[i]` minus slot `subtracted[i]`, which may be NO_SLOT."""

    rows: DataFrame
    added: np.ndarray
    subtracted: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, slot_ranges: Iterable[range], min_leaf: int
    ) -> ReducedRows:
        """Bundle the INPUTS of materialized rows, preserving their order.

        `slot_ranges` holds the slots of each categorical feature.
        """
        num_rows, nonzero_counts = df.agg(
            F.count("*"), Summarizer.numNonZeros(F.col(INPUTS))
        ).first()
        counts = nonzero_counts.toArray()
        pairs = [(slot, NO_SLOT) for slot in range(len(SCALED_COLUMNS))]
        for slots in slot_ranges:
            splittable = [slot for slot in slots if counts[slot] >= min_leaf]
            rare = [slot for slot in splittable if counts[slot] < RARE_SHARE * num_rows]
            pairs += zip_longest(rare[::2], rare[1::2], fillvalue=NO_SLOT)
            pairs += ((slot, NO_SLOT) for slot in set(splittable) - set(rare))
        if len(pairs) > MAX_WIDTH_RATIO * len(counts):
            return cls(df, np.arange(len(counts)), np.full(len(counts), NO_SLOT))

        (added, subtracted), inputs = np.array(sorted(pairs)).T, F.col(INPUTS)
        bundled = F.zip_with(
            typed_literal(added.tolist(), "array<int>"),
            typed_literal(subtracted.tolist(), "array<int>"),
            lambda add_slot, sub_slot: F.get(inputs, add_slot)
            - F.coalesce(F.get(inputs, sub_slot), F.lit(0.0)),
        )
        bundled_df = df.withColumn(INPUTS, vector_to_array(inputs)).withColumn(
            INPUTS, array_to_vector(bundled)
        )
        return cls(checkpoint(bundled_df), added, subtracted)

    def widen(self, trees: TreeEnsemble) -> TreeEnsemble:
        """Map the splits of trees fitted on the bundled inputs back to the original slots."""
        nodes = {
            name: trees.nodes[name].to_numpy() for name in trees.nodes.column_names
        }
        left, right, column, threshold = (
            nodes[name] for name in ("left", "right", "slot", "threshold")
        )
        is_negated = (
            (left != LEAF) & (self.subtracted[column] != NO_SLOT) & (threshold < 0)
        )
        slot = np.select(
            [left == LEAF, is_negated],
            [column, self.subtracted[column]],
            self.added[column],
        )
        splits = {
            "left": np.where(is_negated, right, left),
            "right": np.where(is_negated, left, right),
            "slot": slot.astype(column.dtype),
            "threshold": np.where(is_negated, -threshold, threshold),
        }
        return TreeEnsemble(pa.table(nodes | splits))
