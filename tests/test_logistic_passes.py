"""Tests for the aggregation passes shared between models during logistic regression training."""

from __future__ import annotations

import random

import numpy as np
import pytest

from holdfast.models import newton
from holdfast.models.datasets import TrainingSet
from holdfast.operators.features import featurize
from tests.awkward_data import make_valid_row
from tests.support import make_dataframe


def test_passes_read_packed_rows_and_deduplicate_identical_aggregations(
    spark, monkeypatch
):
    rng = random.Random(2)
    rows = [
        make_valid_row(rng, i) | ({"gender": f"kind {i % 4}"} if i < 12 else {})
        for i in range(900)
    ]
    training_set = TrainingSet(featurize(make_dataframe(spark, rows)).coalesce(2))
    assert training_set.packed_rows.count() < training_set.size / 20

    objectives = [
        newton.Objective(c, 0, weight_yes, 1)
        for c in (0.01, 0.1, 1)
        for weight_yes in (1, 3)
    ]
    expected = newton.fit(training_set, objectives)
    models_per_pass = []
    original_summed = newton._summed
    monkeypatch.setattr(
        newton,
        "_summed",
        lambda *args: models_per_pass.append(len(args[1])) or original_summed(*args),
    )
    monkeypatch.setattr(newton, "SUMMED_ROWS", 128)
    monkeypatch.setattr(newton, "CACHED_ROWS", 50)
    assert np.array(newton.fit(training_set, objectives)) == pytest.approx(
        np.array(expected), abs=1e-9
    )
    assert models_per_pass[:2] == [2, 6]
