"""Drift detection between a reference population and each period of new data.

Both datasets are aggregated into histograms with columns `feature`, `bucket` and `n`. A bucket is a category
or, for numeric features, the interval between two reference deciles. Histograms are small and additive, so
batch and streaming jobs use the same comparison logic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.contract import YES
from holdfast.functions.labels import churned, case_when, is_labelled
from holdfast.functions.numbers import sum_where
from holdfast.functions.status import (
    CATEGORY_SHIFT_THRESHOLDS,
    METRIC_DROP_THRESHOLDS,
    PSI_THRESHOLDS,
    RATE_THRESHOLDS,
)
from holdfast.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from holdfast.operators.metrics import evaluate, group_size
from holdfast.operators.ordered import exact_quantiles
from holdfast.parallel import map_concurrently
from holdfast.sources.records import collect_bounded
from holdfast.sources.storage import materialize

PSI, MAX_SHIFT = "psi", "categorical_max_shift"
PSI_BINS = 10
# Added to each proportion to keep the logarithm defined for empty bins.
PSI_SMOOTHING = 1e-6
# A constant reference cannot be binned. Report this PSI if the current minimum differs from the constant.
SHIFTED_CONSTANT_PSI = 0.5
BELOW = "below"
CONSTANT = "constant"
ABOVE = "above"

# Limit the model count because each model's bin edges become literals in the query plan.
MAX_MODELS = 5_000

# Baseline test metrics from when the production model was approved.
ACCEPTED_METRICS = {"recall_pos": 0.81, "auc_pr": 0.67}


def psi_bucket(value: Column, quantiles: Sequence[float]) -> Column:
    """Bin a value by the distinct quantiles. Bins include their lower edge; the outer two are unbounded."""
    edges = sorted(set(quantiles))
    if len(edges) == 1:
        return case_when(
            [
                (value < edges[0], BELOW),
                (value == edges[0], CONSTANT),
                (value > edges[0], ABOVE),
            ]
        )
    branches = [(value < edge, str(index)) for index, edge in enumerate(edges[1:-1])]
    return case_when([*branches, (value.isNotNull(), str(len(branches)))])


@dataclass(frozen=True)
class Bucketing:
    """Binning rules for monitored features: numeric by reference decile, categorical by value."""

    deciles: Mapping[str, Sequence[float]]
    categorical: Sequence[str]

    @classmethod
    def fit(
        cls,
        reference_df: DataFrame,
        numeric: Sequence[str] = NUMERIC_FEATURES,
        categorical: Sequence[str] = CATEGORICAL_FEATURES,
    ) -> Bucketing:
        if not numeric:
            return cls({}, categorical)
        counts_df = (
            reference_df.select(*(F.col(name).cast("double") for name in numeric))
            .unpivot([], list(numeric), "feature", "value")
            .filter(F.col("value").isNotNull())
            .groupBy("feature", "value")
            .agg(F.count("*").alias("n"))
        )
        deciles = exact_quantiles(materialize(counts_df), "feature", PSI_BINS)
        return cls({name: deciles.get(name, []) for name in numeric}, categorical)

    def histogram(self, features_df: DataFrame, *group_cols: str) -> DataFrame:
        """Count rows per bucket in a batch or streaming DataFrame. Null values go in the null bucket."""
        buckets = (
            psi_bucket(F.col(name), deciles).alias(name)
            for name, deciles in self.deciles.items()
        )
        return (
            features_df.select(*group_cols, *buckets, *self.categorical)
            .unpivot(
                list(group_cols),
                [*self.deciles, *self.categorical],
                "feature",
                "bucket",
            )
            .groupBy(*group_cols, "feature", "bucket")
            .agg(F.count("*").alias("n"))
        )

    def checks(
        self, reference_df: DataFrame, current_df: DataFrame, period_col: str
    ) -> DataFrame:
        """Run `compare_histograms` and add `metric`, `measure` and `status` based on the feature type."""
        is_numeric = F.col("feature").isin(*self.deciles)
        psi, shift = F.col("psi"), F.col("max_shift")
        return compare_histograms(reference_df, current_df, period_col).withColumns(
            {
                "metric": F.when(is_numeric, PSI).otherwise(MAX_SHIFT),
                "measure": F.when(is_numeric, psi).otherwise(shift),
                "status": F.when(is_numeric, PSI_THRESHOLDS.status(psi)).otherwise(
                    CATEGORY_SHIFT_THRESHOLDS.status(shift)
                ),
            }
        )


def compare_histograms(
    reference_df: DataFrame, current_df: DataFrame, period_col: str
) -> DataFrame:
    """Compare two materialized histograms, returning non-null counts and drift metrics per period and feature.

    `psi` is the population stability index and `max_shift` is the largest absolute change in a bucket's
    proportion. Both are null if either histogram has no non-null values.
    """
    bucket, n = F.col("bucket"), F.col("n")
    has_value = bucket.isNotNull()
    totals_df = (
        current_df.groupBy(period_col, "feature")
        .agg(sum_where(has_value, n).alias("current_rows"))
        .join(
            reference_df.groupBy("feature").agg(
                sum_where(has_value, n).alias("reference_rows")
            ),
            "feature",
            "left",
        )
        .fillna(0, "reference_rows")
    )
    # Repeat the reference buckets for every period to detect categories missing from the current data.
    expected_df = reference_df.join(totals_df, "feature").withColumnRenamed(
        "n", "before"
    )
    observed_df = current_df.join(totals_df, [period_col, "feature"]).withColumnRenamed(
        "n", "now"
    )
    group_cols = [period_col, "feature", "reference_rows", "current_rows"]
    buckets_df = (
        expected_df.unionByName(observed_df, allowMissingColumns=True)
        .groupBy(*group_cols, bucket)
        .agg(
            sum_where(has_value, F.col("before")).alias("before"),
            sum_where(has_value, F.col("now")).alias("now"),
        )
    )

    in_reference = F.col("before") > 0
    in_current = F.col("now") > 0
    ref_share = F.try_divide("before", "reference_rows")
    cur_share = F.try_divide("now", "current_rows")
    raw_psi = F.sum(
        (ref_share - cur_share)
        * F.log((ref_share + PSI_SMOOTHING) / (cur_share + PSI_SMOOTHING))
    )
    same_minimum = F.bool_or(in_current & (bucket == CONSTANT)) & ~F.bool_or(
        in_current & (bucket == BELOW)
    )
    psi = F.when(
        F.bool_or(in_reference & (bucket == CONSTANT)) & raw_psi.isNotNull(),
        F.when(same_minimum, 0.0).otherwise(SHIFTED_CONSTANT_PSI),
    ).otherwise(raw_psi)
    return buckets_df.groupBy(*group_cols).agg(
        psi.alias("psi"),
        F.max(F.abs(ref_share - cur_share)).alias("max_shift"),
        F.count_if(in_current & ~in_reference).alias("new_categories"),
    )


def feature_drift(
    reference_df: DataFrame,
    current_df: DataFrame,
    period_col: str,
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Check each feature for drift in each period. The current rows are scanned once and not shuffled."""
    bucketing = Bucketing.fit(reference_df, numeric, categorical)
    histograms = [
        bucketing.histogram(reference_df),
        bucketing.histogram(current_df, period_col),
    ]
    return bucketing.checks(
        *map_concurrently(current_df.sparkSession, materialize, histograms), period_col
    )


def prediction_drift(scores_df: DataFrame, period_col: str) -> DataFrame:
    """Compare each model's predicted churn rate and score distribution with those of its first period."""
    model = F.col("feature")
    value = F.col("value")
    n = F.col("n")
    counts_df = materialize(
        scores_df.groupBy(
            F.col("model_name").alias("feature"),
            period_col,
            F.col("churn_prob").alias("value"),
        ).agg(
            F.count("*").alias("n"),
            F.count_if(F.col("churn_class") == YES).alias("flagged"),
        )
    )
    first_periods = collect_bounded(
        counts_df.groupBy(model).agg(F.min(period_col)), "models", MAX_MODELS
    )
    is_first_period = F.col(period_col) == case_when(
        (model == name, period) for name, period in first_periods
    )
    deciles = exact_quantiles(counts_df.filter(is_first_period), "feature", PSI_BINS)
    bucket = case_when(
        (model == name, psi_bucket(value, edges)) for name, edges in deciles.items()
    )
    histograms_df = materialize(
        counts_df.groupBy(model, period_col, bucket.cast("string").alias("bucket")).agg(
            F.sum(n).alias("n"), F.sum("flagged").alias("flagged")
        )
    )
    rates_df = (
        histograms_df.groupBy(model, period_col)
        .agg(
            F.sum(n).alias("scores"),
            (F.sum("flagged") / F.sum(n)).alias("current_rate"),
        )
        .withColumn(
            "reference_rate",
            F.first("current_rate").over(Window.partitionBy(model).orderBy(period_col)),
        )
    )

    delta = F.abs(F.col("current_rate") - F.col("reference_rate"))
    return (
        compare_histograms(
            histograms_df.filter(is_first_period).drop(period_col),
            histograms_df,
            period_col,
        )
        .join(rates_df, ["feature", period_col])
        .select(
            model.alias("model_name"),
            period_col,
            "scores",
            "reference_rate",
            "current_rate",
            delta.alias("rate_delta"),
            RATE_THRESHOLDS.status(delta).alias("rate_status"),
            "psi",
            PSI_THRESHOLDS.status(F.col("psi")).alias("psi_status"),
        )
    )


def target_drift(
    reference_df: DataFrame, current_df: DataFrame, period_col: str
) -> DataFrame:
    """Compare each labelled period's observed churn rate with the reference rate."""
    churn_rate = F.avg(churned().cast("int"))
    delta = F.abs(F.col("current_rate") - F.col("reference_rate"))
    reference_rate = reference_df.filter(is_labelled()).agg(churn_rate).scalar()
    return (
        current_df.filter(is_labelled())
        .groupBy(period_col)
        .agg(F.count("*").alias("labelled"), churn_rate.alias("current_rate"))
        .select(
            period_col,
            "labelled",
            reference_rate.alias("reference_rate"),
            "current_rate",
        )
        .withColumns({"rate_delta": delta, "status": RATE_THRESHOLDS.status(delta)})
    )


def performance_drop(
    labelled_df: DataFrame,
    group_cols: Sequence[str],
    baseline_metrics: Mapping[str, float] = ACCEPTED_METRICS,
) -> DataFrame:
    """Compute the drop in each group's metrics relative to `baseline_metrics`."""
    metric_structs = (
        F.struct(
            F.lit(metric).alias("metric"),
            group_size().alias("scores"),
            F.lit(float(baseline)).alias("reference_value"),
            F.col(metric).alias("current_value"),
        )
        for metric, baseline in baseline_metrics.items()
    )
    metric_drop = F.col("reference_value") - F.col("current_value")
    return (
        evaluate(labelled_df, group_cols)
        .select(*group_cols, F.inline(F.array(*metric_structs)))
        .withColumns(
            {
                "metric_drop": metric_drop,
                "status": METRIC_DROP_THRESHOLDS.status(metric_drop),
            }
        )
    )
