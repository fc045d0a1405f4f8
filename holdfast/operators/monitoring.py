"""Monthly monitoring report for the live model. It is informational only and never triggers retraining."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.contract import TARGET
from holdfast.functions.labels import churned, is_predicted_churn, is_labelled
from holdfast.functions.status import (
    ALERT,
    OK,
    RATE_THRESHOLDS,
    STATUSES,
    WARN,
    worst_status,
)
from holdfast.operators import drift
from holdfast.operators.outcomes import CUSTOMER_MONTH, MONTH, monthly_labels
from holdfast.operators.partitioning import salted_join
from holdfast.parallel import run_concurrently
from holdfast.sources.storage import materialize


def _check_struct(
    group: str,
    name: Column | str,
    metric: Column | str,
    measure_col: str,
    status_col: str,
) -> Column:
    return F.struct(
        F.lit(group).alias("check_group"),
        F.lit(name).alias("check_name"),
        F.lit(metric).alias("metric"),
        F.col(measure_col).alias("measure"),
        F.col(status_col).alias("status"),
    )


def _explode_checks(results_df: DataFrame, *checks: Column) -> DataFrame:
    return materialize(results_df.select(MONTH, F.inline(F.array(*checks))))


def run_monitoring_checks(
    reference_df: DataFrame,
    current_df: DataFrame,
    scores_df: DataFrame,
    accepted_metrics: Mapping[str, float] = drift.ACCEPTED_METRICS,
) -> DataFrame:
    """Return one row per month of `current_df` and check with a non-null measure, plus the month's `overall_status`.

    `reference_df` and `current_df` hold feature rows. `scores_df` holds one model's deduplicated scores, with
    customer, month, probability and class. Target and performance checks run only where labels are available.
    """

    def check_prediction_drift() -> DataFrame:
        return _explode_checks(
            drift.prediction_drift(scores_df, MONTH),
            _check_struct(
                "predictions", "churn_rate", "abs_delta", "rate_delta", "rate_status"
            ),
            _check_struct("predictions", "churn_prob", drift.PSI, "psi", "psi_status"),
        )

    def check_performance() -> DataFrame:
        labelled_df = salted_join(scores_df, monthly_labels(current_df), CUSTOMER_MONTH)
        check = _check_struct(
            "performance", F.col("metric"), "drop_vs_reference", "metric_drop", "status"
        )
        return _explode_checks(
            drift.performance_drop(labelled_df, [MONTH], accepted_metrics), check
        )

    return report(
        reference_df,
        current_df,
        check_prediction_drift,
        *([check_performance] if TARGET in current_df.columns else []),
    )


def report(
    reference_df: DataFrame,
    current_df: DataFrame,
    *model_checks: Callable[[], DataFrame],
) -> DataFrame:
    """Run feature and target drift checks concurrently with `model_checks`, and add each month's worst status."""

    def check_feature_drift() -> DataFrame:
        check = _check_struct(
            "features", F.col("feature"), F.col("metric"), "measure", "status"
        )
        return _explode_checks(
            drift.feature_drift(reference_df, current_df, MONTH), check
        )

    def check_target_drift() -> DataFrame:
        check = _check_struct(
            "target", "target_prevalence", "abs_delta", "rate_delta", "status"
        )
        return _explode_checks(
            drift.target_drift(reference_df, current_df, MONTH), check
        )

    check_dfs = run_concurrently(
        current_df.sparkSession,
        check_feature_drift,
        *[check_target_drift] * (TARGET in current_df.columns),
        *model_checks,
    )
    checks_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), check_dfs
    )
    months_df = checks_df.filter(F.col("check_group") == "features").select(MONTH)
    return (
        checks_df.filter(F.col("measure").isNotNull())
        .join(months_df, MONTH, "left_semi")
        .withColumn(
            "overall_status",
            worst_status(F.col("status")).over(Window.partitionBy(MONTH)),
        )
    )


def release_checks(
    deployment_df: DataFrame,
    monthly_df: DataFrame,
    accepted_metrics: Mapping[str, float],
) -> DataFrame:
    """Check a model's monthly predictions against its deployment batch and its `accepted_metrics`.

    Both DataFrames have `churn_prob`, and `monthly_df` also has each row's label. In addition to the check columns
    of a `report`, each check includes its row count `n`, its `reference_value` and its `current_value`.
    """
    predicted_rate = F.avg(is_predicted_churn().cast("int"))
    value_cols = ["n", "reference_value", "current_value"]
    delta = F.abs(F.col("current_value") - F.col("reference_value"))

    def flatten_check(results_df: DataFrame, check: Column) -> DataFrame:
        return materialize(
            results_df.select(MONTH, *value_cols, F.inline(F.array(check)))
        )

    def check_rate_drift() -> DataFrame:
        comparison_df = (
            monthly_df.groupBy(MONTH)
            .agg(F.count("*").alias("n"), predicted_rate.alias("current_value"))
            .withColumn("reference_value", deployment_df.agg(predicted_rate).scalar())
            .withColumns({"measure": delta, "status": RATE_THRESHOLDS.status(delta)})
        )
        return flatten_check(
            comparison_df,
            _check_struct(
                "predictions", "churn_rate", "abs_delta", "measure", "status"
            ),
        )

    def check_distribution_drift() -> DataFrame:
        comparison_df = drift.feature_drift(
            deployment_df, monthly_df, MONTH, numeric=["churn_prob"], categorical=()
        )
        with_counts_df = comparison_df.withColumns(
            dict.fromkeys(value_cols, F.lit(None).cast("double"))
            | {"n": F.col("current_rows")}
        )
        return flatten_check(
            with_counts_df,
            _check_struct("predictions", "churn_prob", drift.PSI, "measure", "status"),
        )

    def check_performance() -> DataFrame:
        labelled_df = monthly_df.filter(is_labelled()).withColumn("positive", churned())
        metric_drops_df = drift.performance_drop(
            labelled_df, [MONTH], accepted_metrics
        ).withColumnRenamed("scores", "n")
        return flatten_check(
            metric_drops_df,
            _check_struct(
                "performance",
                F.col("metric"),
                "drop_vs_reference",
                "metric_drop",
                "status",
            ),
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            monthly_df.sparkSession,
            check_rate_drift,
            check_distribution_drift,
            check_performance,
        ),
    )


def status_counts(checks_df: DataFrame) -> DataFrame:
    """Return each month's overall status and its number of checks per status."""
    count_exprs = (
        F.count_if(F.col("status") == status).alias(status) for status in STATUSES
    )
    return checks_df.groupBy(MONTH, "overall_status").agg(*count_exprs)


def escalate_warnings(checks_df: DataFrame) -> DataFrame:
    """Escalate a warning to an alert from its second consecutive month, and set `hold_decisions` in alert months.

    The windows run over a report with one row per month and check, not over the underlying data.
    """
    status = F.col("status")
    check_window = Window.partitionBy("check_name").orderBy(MONTH)
    month_index = F.year(MONTH) * 12 + F.month(MONTH)
    previous_status = F.col("previous_status")
    starts_streak = previous_status.isNull() | (previous_status == OK)
    streak_start = F.max(F.when(starts_streak, month_index)).over(check_window)
    return (
        checks_df.select(MONTH, "check_name", status)
        .withColumn(
            "previous_status",
            F.when(
                F.lag(month_index).over(check_window) == month_index - 1,
                F.lag(status).over(check_window),
            ),
        )
        .withColumn(
            "final_status",
            F.when((status == WARN) & (previous_status == WARN), ALERT).otherwise(
                status
            ),
        )
        .withColumn(
            "streak", F.when(status == OK, 0).otherwise(month_index - streak_start + 1)
        )
        .withColumn(
            "hold_decisions",
            F.bool_or(F.col("final_status") == ALERT).over(Window.partitionBy(MONTH)),
        )
    )
