"""Column expressions for churn labels, predicted classes and simple value mappings."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.contract import NO, TARGET, YES

DECISION_THRESHOLD = 0.5


def is_labelled() -> Column:
    """Return whether the target is exactly 'Yes' or 'No'."""
    return F.col(TARGET).isin(YES, NO)


def churned() -> Column:
    return F.col(TARGET) == YES


def to_yes_no(condition: Column) -> Column:
    """Map true to 'Yes', and false or null to 'No'."""
    return F.when(condition, YES).otherwise(NO)


def is_predicted_churn(threshold: float = DECISION_THRESHOLD) -> Column:
    """Return whether `churn_prob` is at or above the decision threshold."""
    return F.col("churn_prob") >= threshold


def churn_class(threshold: float = DECISION_THRESHOLD) -> Column:
    return to_yes_no(is_predicted_churn(threshold)).alias("churn_class")


def case_when(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a flat CASE expression that returns the result of the first matching condition."""
    expression = None
    for condition, result in cases:
        expression = (
            F.when(condition, result)
            if expression is None
            else expression.when(condition, result)
        )
    return F.lit(default) if expression is None else expression.otherwise(default)
