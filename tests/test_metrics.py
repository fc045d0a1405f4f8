from __future__ import annotations

import random

import pytest

from holdfast.operators import ordered
from holdfast.operators.metrics import (
    METRICS,
    estimate_auc,
    evaluate,
    evaluate_segments,
)
from tests.support import compute_reference_metrics, index_by_key, make_dataframe


def make_scores_df(spark, groups: dict[str, list[tuple[float, bool]]]):
    rows = (
        {"g": g, "churn_prob": p, "positive": y}
        for g, scores in groups.items()
        for p, y in scores
    )
    return make_dataframe(spark, rows, "g string, churn_prob double, positive boolean")


def generate_random_scores(
    rng: random.Random, count: int, digits: int = 12
) -> list[tuple[float, bool]]:
    return [
        (p, rng.random() < p)
        for p in (round(rng.random(), digits) for _ in range(count))
    ]


@pytest.fixture
def groups() -> dict[str, list[tuple[float, bool]]]:
    rng = random.Random(5)
    return {
        "perfect": [(0.1, False), (0.2, False), (0.9, True), (0.8, True)],
        "inverted": [(0.9, False), (0.8, False), (0.1, True), (0.2, True)],
        "constant": [(0.25, True), (0.25, False), (0.25, False), (0.25, False)],
        "tied": [
            (0.9, True),
            (0.8, False),
            (0.8, True),
            (0.3, False),
            (0.2, True),
            (0.1, False),
        ],
        "at the threshold": [(0.5, True), (0.0, False), (1.0, False)],
        "no positives": [(0.7, False)],
        "no negatives": [(0.2, True), (0.6, True)],
        "smooth": generate_random_scores(rng, 3000),
        "coarse": generate_random_scores(rng, 500, digits=1),
    }


def test_metrics_match_reference_implementation(spark, groups, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", 40)
    actual = index_by_key(evaluate(make_scores_df(spark, groups), ["g"]), "g")
    for name, scores in groups.items():
        assert {metric: actual[name][metric] for metric in METRICS} == pytest.approx(
            compute_reference_metrics(scores)
        )
    assert (actual["tied"].auc_roc, actual["tied"].auc_pr) == pytest.approx(
        (13 / 18, 34 / 45)
    )
    assert (actual["constant"].auc_roc, actual["constant"].auc_pr) == (0.5, 0.25)


def test_segments_are_evaluated_independently(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", 10)
    rng = random.Random(6)
    rows = [
        {
            "churn_prob": p,
            "positive": y,
            "a": rng.choice(["x", "y", None]),
            "b": rng.choice(["x", ""]),
        }
        for p, y in generate_random_scores(rng, 400, digits=2)
    ]
    scores_df = make_dataframe(
        spark, rows, "churn_prob double, positive boolean, a string, b string"
    )
    actual = index_by_key(
        evaluate_segments(scores_df, ["a", "b"]), "feature", "category"
    )
    assert set(actual) == {("a", "x"), ("a", "y"), ("b", "x"), ("b", "")}
    for (feature, category), row in actual.items():
        segment_scores = [
            (r["churn_prob"], r["positive"]) for r in rows if r[feature] == category
        ]
        assert {metric: row[metric] for metric in METRICS} == pytest.approx(
            compute_reference_metrics(segment_scores)
        )


@pytest.mark.parametrize("bins", [300, 2**13, 2**16])
def test_auc_error_bounds_hold_for_tightly_clustered_scores(spark, groups, bins):
    groups["packed"] = [(0.3 + p * 1e-9, y) for p, y in groups["smooth"]]
    estimates = index_by_key(
        estimate_auc(make_scores_df(spark, groups), ["g"], bins=bins), "g"
    )
    for name, scores in groups.items():
        exact = compute_reference_metrics(scores)
        row = estimates[name]
        assert (row.positives, row.negatives) == (
            exact["tp"] + exact["fn"],
            exact["fp"] + exact["tn"],
        )
        assert row.auc_roc == pytest.approx(exact["auc_roc"], abs=0.005)
        assert row.auc_pr == pytest.approx(exact["auc_pr"], abs=0.01)
