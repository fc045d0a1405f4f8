"""Tests for retention metrics against hand-calculated expected values."""

from __future__ import annotations

import math

import pytest

from holdfast.operators import retention
from tests.support import index_by_key, make_dataframe, subscriber


def make_scores_df(spark, **scores_by_model: list[tuple[float, bool]]):
    rows = [
        {"model": model, "churn_prob": probability, "positive": positive}
        for model, scores in scores_by_model.items()
        for probability, positive in scores
    ]
    return make_dataframe(
        spark, rows, "model string, churn_prob double, positive boolean"
    )


@pytest.fixture(scope="module")
def scores(spark):
    return make_scores_df(
        spark,
        a=[(1.0, True), (0.65, False), (0.65, True), (0.3, False), (0.1, True)],
        b=[(0.7, False)],
    )


def test_survival_curves_right_censor_retained_customers(spark):
    observations = [
        (1, "Yes"),
        (1, "No"),
        (3, "Yes"),
        (4, "No"),
        (9, "Yes"),
        (None, "Yes"),
        (-1, "Yes"),
        (2, "yes"),
    ]
    rows = [
        subscriber(tenure=tenure, churn=churn, contract="One year")
        for tenure, churn in observations
    ]
    customers_df = make_dataframe(
        spark, [*rows, subscriber(tenure=0, churn="Yes", contract=None)]
    )
    actual = index_by_key(
        retention.survival_curves(customers_df, ["contract"], horizon=4),
        "contract",
        "tenure",
    )
    assert {
        key: (row.at_risk, row.churned, row.censored) for key, row in actual.items()
    } == {
        ("One year", 1): (5, 1, 1),
        ("One year", 3): (3, 1, 0),
        ("One year", 4): (2, 0, 2),
        (None, 0): (1, 1, 0),
    }
    assert actual["One year", 4].survival == pytest.approx(4 / 5 * 2 / 3)
    assert actual["One year", 4].standard_error == pytest.approx(
        8 / 15 * math.sqrt(1 / 20 + 1 / 6)
    )
    assert (actual[None, 0].survival, actual[None, 0].standard_error) == (0, 0)


def test_calibration_assigns_probability_one_to_last_bin(scores):
    actual = index_by_key(
        retention.calibration(scores, ["model"]).filter("model = 'a'"), "bin"
    )
    assert actual.keys() == {1, 3, 6, 9}
    assert tuple(actual[6])[2:] == pytest.approx(
        (2, 0.65, 0.5, (0.65**2 + 0.35**2) / 2)
    )


def test_cumulative_gains_keep_tied_scores_in_same_decile(scores):
    actual = index_by_key(
        retention.cumulative_gains(scores, ["model"]), "model", "decile"
    )
    assert [actual["a", decile].contacted for decile in range(1, 11)] == [
        1,
        1,
        3,
        3,
        3,
        3,
        4,
        4,
        5,
        5,
    ]
    assert tuple(actual["a", 3])[2:] == pytest.approx(
        (0.65, 3, 2, 2 / 3, (2 / 3) / (3 / 5))
    )
    assert tuple(actual["b", 10])[2:] == (0.7, 1, 0, None, None)


def test_best_threshold_decreases_as_churner_value_increases(scores):
    assert sorted(
        map(tuple, retention.best_thresholds(scores, ["model"], [2, 3]).collect())
    ) == [
        ("a", 2, 1, 1.0, 1, 1, 1),
        ("a", 3, 4, 0.1, 5, 3, 3),
        ("b", 2, 0, None, 0, 0, -1),
        ("b", 3, 0, None, 0, 0, -1),
    ]
