"""Scoring and explainability jobs that use the exported production model in `model_terms` without retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.contract import ID
from holdfast.functions.labels import DECISION_THRESHOLD
from holdfast.operators import explaining, outcomes, requests, scoring
from holdfast.operators.explaining import Explainer
from holdfast.operators.features import CATEGORICAL_FEATURES, featurize
from holdfast.operators.outcomes import MONTH
from holdfast.operators.partitioning import spread
from holdfast.operators.splitting import VALIDATION, only
from holdfast.parallel import run_concurrently
from holdfast.plans.inputs import monthly_features, production_model, split_features
from holdfast.sources.digests import digest, observe_digest
from holdfast.sources.predictions import PREDICTIONS, publish_predictions
from holdfast.sources.tables import (
    read_with_inferred_schema,
    read_contract,
    read_table,
    table_path,
)
from holdfast.sources.warehouse import Warehouse


def predict_subscribers(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Score every subscriber row, labelled or not, and write the predictions with their lineage."""
    warehouse = Warehouse(spark, out)
    raw_df, get_raw_digest = observe_digest(
        read_with_inferred_schema(spark, data_dir, "subscribers")
    )
    scored_df = production_model(spark, data_dir).score(featurize(raw_df))
    churn_rate = publish_predictions(
        warehouse, scoring.predictions(scored_df, threshold)
    )
    warehouse.log_lineage(
        "predict_subscribers",
        {"subscribers": get_raw_digest()},
        {PREDICTIONS: warehouse.digest(PREDICTIONS)},
        model=table_path(data_dir, "model_terms"),
        threshold=threshold,
        predicted_churn_rate=churn_rate,
    )
    return warehouse.read(PREDICTIONS)


def _build_explainer(spark: SparkSession, data_dir: str) -> tuple[Explainer, DataFrame]:
    """Return an explainer for the production model and the validation split it was fitted on."""
    validation_df, model = run_concurrently(
        spark,
        lambda: only(VALIDATION, split_features(spark, data_dir)),
        lambda: production_model(spark, data_dir),
    )
    return Explainer.fit(model, validation_df), validation_df


def explain_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rank features by mean absolute contribution to validation scores and write `feature_importance`."""
    warehouse = Warehouse(spark, out)
    explainer, validation_df = _build_explainer(spark, data_dir)
    importance_df, input_digest = run_concurrently(
        spark,
        lambda: warehouse.publish(
            "feature_importance", explainer.importance(validation_df), traced=True
        ),
        lambda: digest(validation_df),
    )
    output_digests = {"feature_importance": warehouse.digest("feature_importance")}
    warehouse.log_lineage(
        "explain_model",
        {VALIDATION: input_digest},
        output_digests,
        background_rows=explainer.background_rows,
    )
    return importance_df


def feature_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each validation customer's log-odds into additive per-feature contributions."""
    explainer, validation_df = _build_explainer(spark, data_dir)
    return explainer.contributions(validation_df)


def contribution_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how contribution varies with feature value for the three most important features."""
    explainer, validation_df = _build_explainer(spark, data_dir)
    return explainer.dependence(validation_df)


def top_risk_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each month's top 100 customers by churn risk, with three reasons each, for retention calls."""
    return explaining.top_risks(
        monthly_features(spark, data_dir), production_model(spark, data_dir), MONTH
    )


def cohort_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed churn by month, contract and tenure bin."""
    scored_df = production_model(spark, data_dir).score(
        monthly_features(spark, data_dir)
    )
    return outcomes.cohort_risk(scored_df, [MONTH, "contract", "tenure_bin"])


def cohort_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the production model on each customer segment to find where it underperforms."""
    features_df = featurize(spread(read_table(spark, data_dir, "subscriber_months")))
    return outcomes.segment_metrics(
        production_model(spark, data_dir).score(features_df)
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unseen categories in the monthly batches, which the model silently ignores when scoring."""
    model = production_model(spark, data_dir)
    return scoring.unseen_categories(
        monthly_features(spark, data_dir), model, CATEGORICAL_FEATURES, MONTH
    )


def _read_parsed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all requests, including duplicates. Deduplicating after parsing keeps payloads out of the shuffle."""
    return requests.parse_requests(
        spread(read_table(spark, data_dir, "score_requests")),
        read_contract(spark, data_dir),
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the JSON prediction requests against the contract and list every field error."""
    return (
        _read_parsed_requests(spark, data_dir)
        .select("request_id", F.inline("errors"))
        .distinct()
    )


def request_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate request predictions against later outcomes, counting each customer once per month."""
    scored_df = production_model(spark, data_dir).score(
        requests.valid_features(_read_parsed_requests(spark, data_dir))
    )
    responses_df = scored_df.select(
        "request_id", "sent_at", ID, "churn_prob"
    ).distinct()
    return outcomes.request_performance(
        responses_df, read_table(spark, data_dir, "subscriber_months")
    )
