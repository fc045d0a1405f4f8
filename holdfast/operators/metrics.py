"""Binary classification metrics for churn probabilities, computed for any number of groups at once.

Input rows have the grouping columns, `churn_prob` and a boolean `positive`. Spark ML's evaluator handles
one group at a time and interpolates the precision-recall curve, whereas `auc_pr` here is the step-wise
average precision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.labels import DECISION_THRESHOLD, is_predicted_churn
from holdfast.functions.numbers import ratio_or_zero, sum_where
from holdfast.operators.ordered import SLICE, RunningTotals
from holdfast.operators.partitioning import lookup_join
from holdfast.sources.storage import materialize

CONFUSION_COUNTS = ("tp", "fp", "fn", "tn")
RATE_METRICS = (
    "recall_pos",
    "precision_pos",
    "f1_pos",
    "accuracy",
    "auc_roc",
    "auc_pr",
)
METRICS = CONFUSION_COUNTS + RATE_METRICS
METRIC_FIELDS = ", ".join(
    [
        *(f"{name} bigint" for name in CONFUSION_COUNTS),
        *(f"{name} double" for name in RATE_METRICS),
    ]
)


def _class_counts() -> list[Column]:
    return [
        F.count_if("positive").alias("pos"),
        F.count_if(~F.col("positive")).alias("neg"),
    ]


def score_counts(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count positive (`pos`) and negative (`neg`) rows per group and distinct probability."""
    return scored_df.groupBy(*by, "churn_prob").agg(*_class_counts())


def _descending_running_totals(by: Sequence[str]) -> RunningTotals:
    return RunningTotals(by, "churn_prob", ["pos", "neg"], descending=True)


def ranked_scores(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return `score_counts` with running totals in descending order of probability."""
    return _descending_running_totals(by).of(materialize(score_counts(scored_df, by)))


def _auc_aggregates() -> list[Column]:
    """Build the AUC aggregates from class counts and their running totals (descending score, ties included)."""
    pos, neg, tp, fp = (
        F.col(name).cast("double")
        for name in ("pos", "neg", "pos_so_far", "neg_so_far")
    )
    # Tied pairs appear in both sums and cancel out, so each counts as half in the ROC AUC.
    gini = F.try_divide(F.sum(neg * tp) - F.sum(pos * fp), F.sum(pos) * F.sum(neg))
    return [
        ((1 + gini) / 2).alias("auc_roc"),
        F.try_divide(F.sum(pos * (tp / (tp + fp))), F.sum(pos)).alias("auc_pr"),
    ]


def _aggregate_metrics(
    ranked_df: DataFrame, by: Sequence[str], threshold: float
) -> DataFrame:
    predicted_churn = is_predicted_churn(threshold)
    pos = F.col("pos")
    neg = F.col("neg")
    tp, fp, fn, tn = map(F.col, CONFUSION_COUNTS)
    return (
        ranked_df.groupBy(*by)
        .agg(
            sum_where(predicted_churn, pos).alias("tp"),
            sum_where(predicted_churn, neg).alias("fp"),
            sum_where(~predicted_churn, pos).alias("fn"),
            sum_where(~predicted_churn, neg).alias("tn"),
            *_auc_aggregates(),
        )
        .withColumns(
            {
                "recall_pos": ratio_or_zero(tp, tp + fn),
                "precision_pos": ratio_or_zero(tp, tp + fp),
                "f1_pos": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
                "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
            }
        )
        .select(*by, *METRICS)
    )


def evaluate(
    scored_df: DataFrame, by: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute exact METRICS per group. `auc_roc` is null with only one class; `auc_pr` is null with no positives."""
    return _aggregate_metrics(ranked_scores(scored_df, by), by, threshold)


def evaluate_segments(scored_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute exact METRICS for each `feature` and each non-null `category` of that feature.

    A row belongs to one segment per feature but is shuffled only once: it is unpivoted into its segments
    after the data has been repartitioned by score slice.
    """
    segment_cols = ["feature", "category"]
    running_totals = _descending_running_totals(segment_cols)
    sliced_df = running_totals.sliced(materialize(score_counts(scored_df, features)))
    # Unlike `unpivot`, `stack` preserves the partitioning.
    stack_expr = F.stack(
        F.lit(len(features)), *(arg for name in features for arg in (F.lit(name), name))
    )

    def unpivot_segments(wide_df: DataFrame) -> DataFrame:
        return wide_df.select(
            SLICE, "churn_prob", "pos", "neg", stack_expr.alias(*segment_cols)
        ).dropna(subset="category")

    offsets_df = materialize(
        running_totals.offsets(unpivot_segments(sliced_df)).select(
            *running_totals.keys, "pos_before", "neg_before"
        )
    )
    ranked_df = running_totals.accumulate(
        lookup_join(
            unpivot_segments(sliced_df.repartition(SLICE)),
            offsets_df,
            running_totals.keys,
        )
    )
    return _aggregate_metrics(ranked_df, segment_cols, DECISION_THRESHOLD)


def evaluate_constant(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute METRICS for groups in which all rows have the same score, so no ranking is needed."""
    counts_df = score_counts(scored_df, by).withColumns(
        {"pos_so_far": F.col("pos"), "neg_so_far": F.col("neg")}
    )
    return _aggregate_metrics(counts_df, by, DECISION_THRESHOLD)


def group_size() -> Column:
    """Return a group's row count as the sum of its confusion matrix counts."""
    return F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")


def threshold_curves(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's precision-recall and ROC curves, with one point per distinct probability."""
    tp, fp = F.col("pos_so_far"), F.col("neg_so_far")
    return ranked_scores(scored_df, by).select(
        *by,
        F.col("churn_prob").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        (tp / (tp + fp)).alias("precision_pos"),
        ratio_or_zero(tp, "pos_total").alias("recall_pos"),
        ratio_or_zero(fp, "neg_total").alias("false_positive_rate"),
    )


def estimate_auc(
    scored_df: DataFrame,
    by: Sequence[str],
    max_roc_error: float = 0.005,
    max_pr_error: float = 0.01,
    bins: int = 2**13,
) -> DataFrame:
    """Return each group's class counts and estimate its `auc_roc` and `auc_pr` within the given absolute errors.

    Scores are counted in a fixed number of bins, so the shuffle size doesn't grow with the row count. The
    error is bounded by the worst-case ordering within each bin. Groups whose scores are too concentrated
    to meet the error limits fall back to exact evaluation.
    """
    pos = F.col("pos")
    neg = F.col("neg")
    tp = F.col("pos_so_far")
    fp = F.col("neg_so_far")
    descending_window = Window.partitionBy(*by).orderBy(F.desc("bin"))
    histogram_df = (
        scored_df.groupBy(*by, F.floor(F.col("churn_prob") * bins).alias("bin"))
        .agg(
            *_class_counts(), (F.min("churn_prob") < F.max("churn_prob")).alias("mixed")
        )
        .withColumns(
            {
                "pos_so_far": F.sum(pos).over(descending_window),
                "neg_so_far": F.sum(neg).over(descending_window),
            }
        )
    )
    has_unknown_order = F.col("mixed") & (pos > 0)
    precision_range = F.try_divide(tp, tp + fp - neg) - (tp - pos + 1) / (
        tp - pos + 1 + fp
    )
    positives, negatives = F.sum(pos), F.sum(neg)
    roc_within_bound = (
        sum_where(has_unknown_order, pos / 2 * neg)
        <= max_roc_error * positives * negatives
    )
    pr_within_bound = (
        sum_where(has_unknown_order, pos * precision_range) <= max_pr_error * positives
    )
    agg_exprs = [
        positives.alias("positives"),
        negatives.alias("negatives"),
        *_auc_aggregates(),
    ]
    estimates_df = materialize(
        histogram_df.groupBy(*by).agg(
            *agg_exprs, (roc_within_bound & pr_within_bound).alias("close")
        )
    )

    within_bound_df = estimates_df.filter("close").drop("close")
    fallback_keys_df = estimates_df.filter(~F.col("close")).select(*by)
    if fallback_keys_df.isEmpty():
        return within_bound_df
    return within_bound_df.union(
        ranked_scores(lookup_join(scored_df, fallback_keys_df, by, "left_semi"), by)
        .groupBy(*by)
        .agg(*agg_exprs)
    )


def is_improvement(
    auc_pr_gain: Column, recall_gain: Column, tolerance: float = 0.0
) -> Column:
    """Apply the model selection rule: prefer higher average precision, using recall as the tiebreaker."""
    return F.when(F.abs(auc_pr_gain) <= tolerance, recall_gain > 0).otherwise(
        auc_pr_gain > 0
    )
