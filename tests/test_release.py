"""Tests for the model registry and the training, selection, promotion and rollback jobs."""

from __future__ import annotations

import random

import pytest
from holdfast.models.registry import ModelRegistry
from holdfast.operators.scoring import ModelUnavailable
from tests.awkward_data import make_valid_row
from tests.support import InputTables, subscriber

# L1 regularization strong enough to shrink every coefficient to zero.
OVERREGULARIZED_PARAMS = {"c": "0.00001", "l1_ratio": "1"}


@pytest.fixture
def data_dir(tables: InputTables) -> str:
    rng = random.Random(12)
    invalid_rows = [
        subscriber(customer_id=None),
        subscriber(9000, churn=None),
        subscriber(9001, contract="?", tenure=None),
    ]
    tables.add(
        "subscribers", [make_valid_row(rng, i) for i in range(900)] + invalid_rows * 2
    )
    return tables.path


def test_registry_numbers_promotes_and_archives_versions(warehouse):
    registry = ModelRegistry(warehouse)
    with pytest.raises(ModelUnavailable):
        registry.promote("forest")
    assert [
        registry.register("forest", run_id, f"models/{run_id}") for run_id in "abca"
    ] == [1, 2, 3, 1]
    assert (
        registry.register("boosted", "d", "models/d") == 1
        and registry.production("forest") is None
    )

    registry.archive("forest", 3)
    assert (
        registry.promote("forest") == 2
        and registry.production("forest").model_path == "models/b"
    )
    assert (
        registry.promote("forest", 1) == registry.production("forest").version_no == 1
    )
    with pytest.raises(ModelUnavailable, match="archived"):
        registry.promote("forest", 3)
