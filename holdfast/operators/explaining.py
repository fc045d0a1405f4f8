"""Attribute logistic regression scores to the original features.

For a linear model the Shapley value of a feature is its effect on the row's log-odds minus its mean
effect over a background population (Lundberg and Lee, 2017), so no sampling is needed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.contract import ID
from holdfast.functions.hashing import DEFAULT_SEED, sampling_key
from holdfast.functions.numbers import ratio_or_zero, clamped_mean
from holdfast.operators.features import MODEL_FEATURES, NUMERIC_FEATURES
from holdfast.operators.partitioning import lookup_join
from holdfast.operators.scoring import LinearModel, logistic
from holdfast.parallel import map_concurrently
from holdfast.sources.records import collect_bounded
from holdfast.sources.storage import materialize

BACKGROUND_SIZE = 500


def _unpivot_effects(
    features_df: DataFrame, model: LinearModel, *id_cols: Column | str
) -> DataFrame:
    """Return one row per input row and model feature, with `id_cols`, `feature` and `effect`."""
    wide_df = features_df.select(
        *id_cols, *(effect.alias(name) for name, effect in model.effects.items())
    )
    return wide_df.unpivot(
        wide_df.columns[: len(id_cols)], list(MODEL_FEATURES), "feature", "effect"
    )


@dataclass(frozen=True)
class Explainer:
    """Linear SHAP explainer based on a model's mean feature effects over a background sample."""

    model: LinearModel
    mean_effects: dict[str, float]
    background_rows: int

    @classmethod
    def fit(
        cls,
        model: LinearModel,
        customers_df: DataFrame,
        size: int = BACKGROUND_SIZE,
        seed: int = DEFAULT_SEED,
    ) -> Explainer:
        """Fit the explainer on a seeded background sample of up to `size` customers."""
        background_df = customers_df.orderBy(sampling_key(seed), ID).limit(size)
        means_df = (
            _unpivot_effects(background_df, model)
            .groupBy("feature")
            .agg(clamped_mean("effect"), F.count("*"))
        )
        rows = collect_bounded(means_df, "features")
        mean_effects = dict.fromkeys(MODEL_FEATURES, 0.0) | {
            feature: mean for feature, mean, _ in rows
        }
        return cls(model, mean_effects, max((count for *_, count in rows), default=0))

    @property
    def base_value(self) -> float:
        """Mean log-odds over the background sample."""
        return self.model.intercept + math.fsum(self.mean_effects.values())

    def _contribution(self, feature: str) -> Column:
        return self.model.effects[feature] - self.mean_effects[feature]

    def contributions(self, customers_df: DataFrame) -> DataFrame:
        """Return one row per customer and feature. A customer's contributions sum to `log_odds - base_value`."""
        wide_df = customers_df.select(
            ID,
            self.model.log_odds.alias("log_odds"),
            *(self._contribution(f).alias(f) for f in MODEL_FEATURES),
        )
        return wide_df.unpivot(
            [ID, "log_odds"], list(MODEL_FEATURES), "feature", "contribution"
        ).select(
            ID,
            "feature",
            "contribution",
            F.lit(self.base_value).alias("base_value"),
            "log_odds",
        )

    def importance(self, customers_df: DataFrame) -> DataFrame:
        """Rank features by mean absolute contribution."""
        mean_abs = F.col("mean_abs")
        means_df = (
            self.contributions(customers_df)
            .groupBy("feature")
            .agg(
                F.avg(F.abs("contribution")).alias("mean_abs"),
                F.avg("contribution").alias("mean_signed"),
            )
        )
        ranked_features = F.sort_array(
            F.collect_list(F.struct(-mean_abs, "feature", mean_abs, "mean_signed"))
        )
        return (
            means_df.agg(
                ranked_features.alias("features"), F.sum(mean_abs).alias("total")
            )
            .select("total", F.posexplode("features").alias("index", "of"))
            .select(
                "of.feature",
                "of.mean_abs",
                "of.mean_signed",
                (100 * ratio_or_zero("of.mean_abs", "total")).alias("share_pct"),
                (F.col("index") + 1).alias("rank"),
                F.lit(self.base_value).alias("base_value"),
            )
        )

    def dependence(self, customers_df: DataFrame, top_n: int = 3) -> DataFrame:
        """Return the customer count and contribution for each value of the `top_n` most important features."""
        top_features_df = (
            self.importance(customers_df)
            .filter(F.col("rank") <= top_n)
            .select("feature", "rank")
        )
        # Empty input has no ranking, so fall back to an arbitrary feature to produce an empty result.
        ranks = dict(collect_bounded(top_features_df, "features")) or {
            MODEL_FEATURES[0]: 1
        }

        def build_dependence_struct(feature: str) -> Column:
            value = F.col(feature)
            is_numeric = feature in NUMERIC_FEATURES
            return F.struct(
                F.lit(feature).alias("feature"),
                (value if is_numeric else F.lit(None))
                .cast("double")
                .alias("number_value"),
                (F.lit(None) if is_numeric else value).cast("string").alias("category"),
                F.lit(ranks[feature]).alias("rank"),
                self._contribution(feature).alias("contribution"),
            )

        return (
            customers_df.select(F.inline(F.array(*map(build_dependence_struct, ranks))))
            .groupBy("feature", "number_value", "category", "rank")
            .agg(
                F.count("*").alias("customers"),
                F.first("contribution").alias("contribution"),
            )
        )


def top_risks(
    df: DataFrame,
    model: LinearModel,
    period_col: str,
    top_n: int = 100,
    num_reasons: int = 3,
) -> DataFrame:
    """Return the `top_n` highest-risk customers per period, with their top contributing features.

    Contributions are relative to the period mean. Customers are ranked by log-odds alone, and contributions
    are computed only for those selected.
    """
    log_odds = model.log_odds.alias("log_odds")
    # Spark applies the rank filter within each partition first, so no task has to hold an entire period.
    rank_window = Window.partitionBy(period_col).orderBy(F.desc("log_odds"), ID)
    top_customers_df = (
        df.filter(F.col(ID).isNotNull())
        .select(period_col, ID, log_odds)
        .groupBy(period_col, ID)
        .agg(F.max("log_odds").alias("log_odds"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n)
        .drop("log_odds")
    )
    means_df = (
        _unpivot_effects(df, model, period_col)
        .groupBy(period_col, "feature")
        .agg(clamped_mean("effect").alias("mean"))
    )
    top_customers_df, means_df = map_concurrently(
        df.sparkSession, materialize, [top_customers_df, means_df]
    )

    effects = F.arrays_zip(
        F.lit(list(MODEL_FEATURES)).alias("feature"),
        F.array(*model.effects.values()).alias("effect"),
    )
    ranked_features = F.sort_array(
        F.collect_list(F.struct(F.col("mean") - F.col("effect"), "feature"))
    )
    return (
        lookup_join(df, top_customers_df, [period_col, ID])
        .groupBy(period_col, ID, "rank")
        .agg(F.max(F.struct(log_odds, effects.alias("effects"))).alias("riskiest"))
        .select(
            period_col, ID, "rank", "riskiest.log_odds", F.inline("riskiest.effects")
        )
        .join(means_df, [period_col, "feature"])
        .groupBy(
            period_col, ID, "rank", logistic(F.col("log_odds")).alias("churn_prob")
        )
        .agg(F.slice(ranked_features["feature"], 1, num_reasons).alias("reasons"))
    )
