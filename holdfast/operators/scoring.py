"""Score rows with an exported logistic model, using native column expressions that support streaming."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.contract import ID, SchemaError
from holdfast.functions.labels import DECISION_THRESHOLD, churn_class
from holdfast.functions.numbers import sum_columns
from holdfast.functions.planning import without_whole_stage_codegen
from holdfast.operators.features import MODEL_FEATURES
from holdfast.sources.records import collect_bounded, typed_literal, text_array


class ModelUnavailable(LookupError):
    """Raised when the requested model doesn't exist or can't be used."""


@dataclass(frozen=True)
class Term:
    """A model term that adds weight * (v - center) / spread to the log-odds.

    v is 1 for the 'intercept', the feature value for a 'number', and whether the feature equals
    `category` for an 'indicator'. If the feature is null, v is imputed with `fill_value`.
    """

    term: str
    term_kind: str
    feature: str
    category: str
    weight: float
    center: float
    spread: float
    fill_value: float

    def at(self, value: Column | float) -> Column | float:
        return self.weight * (value - self.center) / self.spread


@dataclass(frozen=True)
class LinearModel:
    """A logistic regression model and its preprocessing parameters."""

    terms: tuple[Term, ...]

    @classmethod
    def load(cls, terms_df: DataFrame) -> LinearModel:
        """Build and validate a model from a table of terms, collecting it to the driver once."""
        rows = collect_bounded(
            terms_df.select(*Term.__dataclass_fields__), "model terms"
        )
        model = cls(tuple(Term(*row) for row in sorted(rows)))
        if sum(term.term_kind == "intercept" for term in model.terms) != 1:
            raise ModelUnavailable(
                "The model's terms must include exactly one intercept"
            )
        unknown_features = {
            term.feature for term in model.terms if term.term_kind != "intercept"
        } - set(MODEL_FEATURES)
        if unknown_features:
            raise ModelUnavailable(
                f"The model uses unknown features: {sorted(unknown_features)}"
            )
        return model

    @property
    def intercept(self) -> float:
        return next(
            term.at(1.0) for term in self.terms if term.term_kind == "intercept"
        )

    def categories(self, feature: str) -> list[str]:
        """Return the sorted categories of a feature that have an indicator term."""
        return sorted({term.category for term in self._terms_of(feature, "indicator")})

    @cached_property
    def effects(self) -> dict[str, Column]:
        """Each feature's contribution to a row's log-odds."""
        first, *others = MODEL_FEATURES
        return {first: without_whole_stage_codegen(self._effect(first))} | {
            name: self._effect(name) for name in others
        }

    @cached_property
    def log_odds(self) -> Column:
        return sum_columns(self.effects.values()) + self.intercept

    @property
    def probability(self) -> Column:
        return logistic(self.log_odds)

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add `churn_prob` to feature rows."""
        return features_df.withColumn("churn_prob", self.probability)

    def _terms_of(self, feature: str, kind: str) -> list[Term]:
        return [
            term
            for term in self.terms
            if term.feature == feature and term.term_kind == kind
        ]

    def _effect(self, feature: str) -> Column:
        value = F.col(feature)
        contributions = [
            term.at(F.coalesce(value, F.lit(term.fill_value)))
            for term in self._terms_of(feature, "number")
        ]
        if indicators := self._terms_of(feature, "indicator"):
            contributions.append(_indicator_effect(value, indicators))
        return sum(contributions[1:], contributions[0]) if contributions else F.lit(0.0)


def _indicator_effect(value: Column, indicators: Sequence[Term]) -> Column:
    """Combine a feature's indicator terms into a lookup of one precomputed effect per category."""
    unseen_effect = math.fsum(term.at(0.0) for term in indicators)
    category_effects = {}
    for term in indicators:
        category_effects[term.category] = (
            category_effects.get(term.category, unseen_effect)
            + term.at(1.0)
            - term.at(0.0)
        )
    null_effect = math.fsum(term.at(term.fill_value) for term in indicators)
    # array_position returns 0 for an unseen category and null for a null value.
    position = F.array_position(text_array(category_effects), value)
    return F.coalesce(
        F.get(
            typed_literal([unseen_effect, *category_effects.values()], "array<double>"),
            position,
        ),
        F.lit(null_effect),
    )


def logistic(log_odds: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-log_odds))


def predictions(
    scored_df: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Select the customer id, churn probability and predicted class from scored rows."""
    if ID not in scored_df.columns:
        raise SchemaError(f"Rows to predict need a {ID} column")
    return scored_df.select(ID, "churn_prob", churn_class(threshold))


def unseen_categories(
    features_df: DataFrame,
    model: LinearModel,
    feature_names: Sequence[str],
    period_column: str,
) -> DataFrame:
    """Report non-null categories with no model term, with their row, customer and month counts and month range."""
    unseen_exprs = (
        F.when(~F.col(name).isin(*model.categories(name)), F.col(name)).alias(name)
        for name in feature_names
    )
    return (
        features_df.select(ID, period_column, *unseen_exprs)
        .unpivot([ID, period_column], list(feature_names), "feature", "category")
        .filter(F.col("category").isNotNull())
        .groupBy("feature", "category")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(ID).alias("customers"),
            F.count_distinct(period_column).alias("months"),
            F.min(period_column).alias("first_month"),
            F.max(period_column).alias("last_month"),
        )
    )
