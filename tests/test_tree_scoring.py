"""Tests for vectorized tree ensemble traversal."""

from __future__ import annotations

import math
import random

import pyarrow as pa
import pytest

from holdfast.models import classifiers
from holdfast.models.classifiers import LEAF, TreeEnsemble
from holdfast.models.preprocessing import SCALED_COLUMNS
from tests.support import make_dataframe

FEATURES_SCHEMA = ", ".join(
    [
        "number int",
        *(f"{name} double" for name in SCALED_COLUMNS),
        "active_slots array<int>",
    ]
)


def grow_random_tree(
    rng: random.Random, nodes: list[dict], thresholds: list[float], depth: int = 0
) -> int:
    slot, node_index = rng.randrange(12), len(nodes)
    node = {
        "is_root": depth == 0,
        "left": LEAF,
        "right": LEAF,
        "slot": LEAF,
        "threshold": 0.0,
        "value": rng.random(),
    }
    nodes.append(node)
    if depth < 12 and rng.random() < 0.8:
        node.update(
            slot=slot,
            threshold=rng.choice(thresholds) if slot < len(SCALED_COLUMNS) else 0.5,
        )
        node.update(
            {
                side: grow_random_tree(rng, nodes, thresholds, depth + 1)
                for side in ("left", "right")
            }
        )
    return node_index


@pytest.mark.parametrize("distinct_levels", [5, 2000])
def test_batched_traversal_matches_row_by_row_traversal(
    spark, monkeypatch, distinct_levels
):
    monkeypatch.setattr(classifiers, "WALKING_ROWS", 16)
    rng, nodes = random.Random(3), []
    thresholds = [rng.gauss(0, 1) for _ in range(distinct_levels)]
    roots = [grow_random_tree(rng, nodes, thresholds) for _ in range(11)]
    rows, expected = [], dict.fromkeys(range(70), 0.0)
    for row_id in expected:
        numeric_values = rng.choices(
            [*thresholds[:30], math.nan, math.inf, -math.inf], k=len(SCALED_COLUMNS)
        )
        active_slots = rng.sample(range(len(SCALED_COLUMNS), 20), row_id % 6)
        rows.append(
            {
                "number": row_id,
                **dict(zip(SCALED_COLUMNS, numeric_values)),
                "active_slots": active_slots,
            }
        )
        features = dict(enumerate(numeric_values)) | dict.fromkeys(active_slots, 1)
        for node in (nodes[root] for root in roots):
            while node["left"] != LEAF:
                node = nodes[
                    node[
                        (
                            "right"
                            if features.get(node["slot"], 0) > node["threshold"]
                            else "left"
                        )
                    ]
                ]
            expected[row_id] += node["value"]
    totals_df = (
        make_dataframe(spark, rows, FEATURES_SCHEMA)
        .coalesce(1)
        .select("number", TreeEnsemble(pa.Table.from_pylist(nodes)).total())
    )
    assert dict(totals_df.collect()) == expected
