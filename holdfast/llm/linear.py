"""Sparse logistic regression with non-negative weights, fitted on a bounded sample."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# A sparse feature column: the row indices and values of its non-zero entries.
Input = tuple[np.ndarray, np.ndarray]

EPOCHS = 40


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_logistic(
    features: Sequence[Input],
    labels: np.ndarray,
    sample_weights: np.ndarray,
    l1: float,
    l2: float,
) -> tuple[np.ndarray, float]:
    """Fit feature weights and an intercept with EPOCHS passes of coordinate descent on the regularized log loss.

    Each update is a Newton step, clipped so that no row's log-odds change by more than 2.
    """
    weights = np.zeros(len(features))
    positives = sample_weights @ labels
    intercept = float(
        np.log((positives + 0.5) / (sample_weights.sum() - positives + 0.5))
    )
    margins = np.full(len(labels), intercept)
    intercept_feature = (np.arange(len(labels)), np.ones(len(labels)))

    def apply_newton_step(
        rows: np.ndarray, values: np.ndarray, penalty_grad: float, min_delta: float
    ) -> float:
        probs = sigmoid(margins[rows])
        weighted = sample_weights[rows] * values
        grad = weighted @ (probs - labels[rows]) + penalty_grad
        if grad >= 0 and min_delta == 0:
            return 0.0
        max_step = 2 / np.abs(values).max(initial=1e-9)
        delta = min(
            max(
                -grad / (weighted @ (values * probs * (1 - probs)) + l2),
                -max_step,
                min_delta,
            ),
            max_step,
        )
        margins[rows] += delta * values
        return delta

    for _ in range(EPOCHS):
        for index, (rows, values) in enumerate(features):
            weights[index] += apply_newton_step(
                rows, values, l1 + l2 * weights[index], -weights[index]
            )
        intercept += apply_newton_step(*intercept_feature, 0.0, -np.inf)
    return weights, intercept
