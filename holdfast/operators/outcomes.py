"""Join scores to observed churn labels and compare model performance against them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.contract import ID
from holdfast.functions.labels import (
    DECISION_THRESHOLD,
    churned,
    is_predicted_churn,
    is_labelled,
)
from holdfast.operators.features import CATEGORICAL_FEATURES
from holdfast.operators.metrics import (
    METRICS,
    evaluate,
    evaluate_segments,
    group_size,
    is_improvement,
)
from holdfast.operators.partitioning import lookup_join, salted_join
from holdfast.sources.storage import materialize

MONTH = "batch_month"
CUSTOMER_MONTH = [ID, MONTH]
LIVE_MODEL = "logistic"
# Average precision sums many terms, so smaller differences are floating-point noise from the summation order.
AUC_TIE = 1e-9


def valid_scores(history_df: DataFrame) -> DataFrame:
    """Keep rows whose `churn_prob` is in [0, 1]. Also supports streaming DataFrames."""
    return history_df.filter(F.col("churn_prob").between(0, 1))


def with_run_metadata(scores_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Replace `run_id` with the run's `model_name` and month, dropping scores from unknown runs."""
    return lookup_join(
        scores_df, runs_df.select("run_id", "model_name", MONTH), ["run_id"]
    ).drop("run_id")


def known_scores(
    history_df: DataFrame, runs_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return deduplicated valid scores from known runs, with `score_id`, `churn_prob`, `columns`, model and month."""
    projected_df = valid_scores(history_df).select(
        "score_id", "run_id", "churn_prob", *columns
    )
    return with_run_metadata(projected_df.distinct(), runs_df)


def monthly_labels(monthly_df: DataFrame) -> DataFrame:
    """Return one `positive` label per customer and month with a known outcome. 'Yes' overrides 'No'."""
    labelled_df = monthly_df.filter(is_labelled() & F.col(ID).isNotNull())
    return labelled_df.groupBy(*CUSTOMER_MONTH).agg(
        F.bool_or(churned()).alias("positive")
    )


def labelled_scores(
    history_df: DataFrame, runs_df: DataFrame, monthly_df: DataFrame
) -> DataFrame:
    """Inner-join `known_scores` to their labels. A customer scored twice counts twice."""
    scores_df = known_scores(history_df, runs_df, [ID])
    return salted_join(
        scores_df,
        monthly_labels(monthly_df),
        CUSTOMER_MONTH,
        keys=history_df.select(ID).dropna(),
    )


def shadow_comparison(
    history_df: DataFrame,
    runs_df: DataFrame,
    monthly_df: DataFrame,
    champion: str = LIVE_MODEL,
) -> DataFrame:
    """Compare each challenger model with the champion on the labelled customers that both scored in a month."""
    latest_df = (
        with_run_metadata(valid_scores(history_df), runs_df)
        .groupBy(*CUSTOMER_MONTH, "model_name")
        .agg(F.max_by("churn_prob", "score_id").alias("churn_prob"))
    )
    is_champion = F.col("model_name") == champion
    champion_df = latest_df.filter(is_champion).select(
        *CUSTOMER_MONTH, F.col("churn_prob").alias("champion")
    )
    challengers_df = latest_df.filter(~is_champion).withColumnRenamed(
        "churn_prob", "challenger"
    )
    # Each input has one row per customer and month (per model, for challengers), so these joins have no hot keys.
    paired_df = challengers_df.join(champion_df, CUSTOMER_MONTH).join(
        monthly_labels(monthly_df), CUSTOMER_MONTH
    )
    paired_df = materialize(paired_df.drop(ID))

    group_cols = ["model_name", MONTH]
    roles = ["champion", "challenger"]
    is_disagreement = (F.col("champion") >= DECISION_THRESHOLD) != (
        F.col("challenger") >= DECISION_THRESHOLD
    )
    overlap_df = paired_df.groupBy(*group_cols).agg(
        F.count("*").alias("customers"),
        F.count_if(is_disagreement).alias("disagreements"),
    )
    metrics_df = (
        evaluate(
            paired_df.unpivot([*group_cols, "positive"], roles, "side", "churn_prob"),
            [*group_cols, "side"],
        )
        .groupBy(*group_cols)
        .pivot("side", roles)
        .agg(F.first("auc_pr").alias("auc_pr"), F.first("recall_pos").alias("recall"))
    )
    gains = (
        F.col(f"challenger_{metric}") - F.col(f"champion_{metric}")
        for metric in ("auc_pr", "recall")
    )
    return overlap_df.join(metrics_df, group_cols).select(
        F.col("model_name").alias("challenger"),
        MONTH,
        "customers",
        "disagreements",
        *(f"{role}_{metric}" for metric in ("auc_pr", "recall") for role in roles),
        F.coalesce(is_improvement(*gains, tolerance=AUC_TIE), F.lit(False)).alias(
            "challenger_wins"
        ),
    )


def request_performance(responses_df: DataFrame, monthly_df: DataFrame) -> DataFrame:
    """Evaluate the latest response per customer and month, so a customer with many requests counts once.

    `responses_df` has one row per scored request: `request_id`, `sent_at`, the customer ID and `churn_prob`.
    """
    latest_df = materialize(
        responses_df.groupBy(
            ID, F.trunc(F.col("sent_at").cast("date"), "month").alias(MONTH)
        )
        .agg(
            F.count("*").alias("requests"),
            F.max_by("churn_prob", F.struct("sent_at", "request_id")).alias(
                "churn_prob"
            ),
        )
        .join(monthly_labels(monthly_df), CUSTOMER_MONTH)
        .drop(ID)
    )
    volumes_df = latest_df.groupBy(MONTH).agg(
        F.sum("requests").alias("requests"), F.count("*").alias("customers")
    )
    return volumes_df.join(evaluate(latest_df, [MONTH]), MONTH)


def cohort_risk(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compare predicted and observed churn for each cohort of scored feature rows."""
    labelled_count = F.count_if(is_labelled())
    return scored_df.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        F.avg("churn_prob").alias("mean_prob"),
        F.count_if(is_predicted_churn()).alias("flagged"),
        labelled_count.alias("labelled"),
        F.try_divide(F.count_if(churned()), labelled_count).alias("observed_rate"),
    )


def segment_metrics(
    scored_df: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Compute metrics per feature and category from the scored feature rows that have a label."""
    labelled_df = scored_df.filter(is_labelled()).withColumn("positive", churned())
    return evaluate_segments(labelled_df, features).select(
        "feature", "category", group_size().alias("n"), *METRICS
    )
