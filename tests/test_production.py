"""Tests for the lifecycle of a released model: serving, score storage, monitoring and retraining."""

from __future__ import annotations

import random

import numpy as np
import pytest
from holdfast.models.registry import ModelRegistry
from holdfast.operators.splitting import hash_split
from holdfast.plans.monitoring.jobs import monitor_release
from holdfast.plans.store.jobs import score_and_persist
from holdfast.session import METHOD_LIMIT_SETTING
from holdfast.streaming import serving
from holdfast.streaming.serving import serve_released_model
from tests.awkward_data import make_valid_row
from tests.support import InputTables, at, month_start, payload, request, subscriber


@pytest.fixture
def data_dir(tables: InputTables) -> str:
    """Write three monthly batches, each of 400 rows plus a null-ID row. The last has higher charges and no labels."""
    rng = random.Random(14)
    tables.add("subscribers", [make_valid_row(rng, i) for i in range(900)])
    for month, overrides in enumerate(
        [{}, {}, {"churn": None, "monthly_charges": 118.0}], start=1
    ):
        rows = [
            *(make_valid_row(rng, 100 * month + n) for n in range(400)),
            subscriber(customer_id=None),
        ]
        batch_fields = {
            "batch_month": month_start(month),
            "loaded_at": at(1),
            **overrides,
        }
        tables.add("subscriber_months", [row | batch_fields for row in rows])
    return tables.path


def psi(reference: np.ndarray, current: np.ndarray) -> float:
    edges = np.unique(np.quantile(reference, np.linspace(0, 1, 11)))[1:-1]
    reference_dist, current_dist = (
        np.histogram(scores, [-1, *edges, 2])[0] / len(scores) + 1e-6
        for scores in (reference, current)
    )
    return (
        (reference_dist - current_dist) * np.log(reference_dist / current_dist)
    ).sum()


def test_serving_stream_sets_and_restores_codegen_method_limit(
    spark, tables, warehouse, monkeypatch
):
    session = spark.newSession()
    observed_limits = []
    registry = ModelRegistry(warehouse)
    session.conf.unset(METHOD_LIMIT_SETTING)
    registry.promote("logistic", registry.register("logistic", "run", "unused"))
    tables.add("score_requests", [request(1, payload())])
    warehouse.publish("released_answers", spark.range(0))
    monkeypatch.setattr(
        serving,
        "run_stream",
        lambda *_, **__: observed_limits.append(session.conf.get(METHOD_LIMIT_SETTING)),
    )
    serve_released_model(session, tables.path, warehouse.root)
    assert (
        observed_limits == ["8000"]
        and session.conf.get(METHOD_LIMIT_SETTING, None) is None
    )
