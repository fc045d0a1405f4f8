"""Drift and performance monitoring for `subscriber_months`, using `score_history` or a released model's scores."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.contract import ID, TARGET
from holdfast.functions.labels import churn_class
from holdfast.models import release
from holdfast.models.datasets import Splits
from holdfast.models.registry import ModelRegistry
from holdfast.operators import drift, metrics, monitoring, outcomes, retention
from holdfast.operators.outcomes import LIVE_MODEL, MONTH
from holdfast.operators.scoring import ModelUnavailable, predictions
from holdfast.operators.splitting import TRAIN, only
from holdfast.parallel import run_concurrently, map_concurrently
from holdfast.plans.inputs import monthly_features, split_features, subscriber_features
from holdfast.sources.digests import digest
from holdfast.sources.storage import materialize
from holdfast.sources.tables import read_table, table_path
from holdfast.sources.warehouse import Warehouse

MODEL_MONTH = ["model_name", MONTH]
RELEASE_SCORES = "release_predictions"


def _read_scores_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "score_history"), read_table(
        spark, data_dir, "scoring_runs"
    )


def _read_subscriber_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscriber_months")


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.labelled_scores(
        *_read_scores_and_runs(spark, data_dir),
        _read_subscriber_months(spark, data_dir),
    )


def score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact evaluation metrics for each model's historical scores against observed churn."""
    return metrics.evaluate(_read_labelled_scores(spark, data_dir), ["model_name"])


def threshold_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision-recall and ROC curves across all thresholds."""
    return metrics.threshold_curves(
        _read_labelled_scores(spark, data_dir), ["model_name"]
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess each model's calibration by comparing predicted probabilities with observed churn rates."""
    return retention.calibration(_read_labelled_scores(spark, data_dir), ["model_name"])


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative gains (churners captured) by score decile, highest scores first."""
    return retention.cumulative_gains(
        _read_labelled_scores(spark, data_dir), ["model_name"]
    )


def campaign_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's most profitable contact threshold for several assumed values per churner."""
    return retention.best_thresholds(
        _read_labelled_scores(spark, data_dir), ["model_name"]
    )


def approx_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's monthly ROC AUC within 0.005 and average precision within 0.01, without a sort."""
    return metrics.estimate_auc(_read_labelled_scores(spark, data_dir), MODEL_MONTH)


def shadow_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shadow model with the live model by month, on exactly the same customers."""
    return outcomes.shadow_comparison(
        *_read_scores_and_runs(spark, data_dir),
        _read_subscriber_months(spark, data_dir),
    )


def performance_drop(
    spark: SparkSession,
    data_dir: str,
    accepted: Mapping[str, float] = drift.ACCEPTED_METRICS,
) -> DataFrame:
    """Measure the drop in each model's monthly recall and average precision from the `accepted` baseline."""
    return drift.performance_drop(
        _read_labelled_scores(spark, data_dir), MODEL_MONTH, accepted
    )


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's monthly population stability index (PSI) against the labelled extract."""
    reference = subscriber_features(spark, data_dir)
    current = monthly_features(spark, data_dir)
    checks = drift.feature_drift(reference, current, MONTH, categorical=())
    return checks.select(
        MONTH, "feature", "reference_rows", "current_rows", "psi", "status"
    )


def categorical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each categorical feature's monthly drift as the largest change in a category's share."""
    reference = subscriber_features(spark, data_dir)
    current = monthly_features(spark, data_dir)
    checks = drift.feature_drift(reference, current, MONTH, numeric=())
    return checks.select(
        MONTH,
        "feature",
        "reference_rows",
        "current_rows",
        "max_shift",
        "new_categories",
        "status",
    )


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's monthly predicted churn rate and score distribution with its first month."""
    history, runs = _read_scores_and_runs(spark, data_dir)
    return drift.prediction_drift(
        outcomes.known_scores(history, runs, ["churn_class"]), MONTH
    )


def target_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's observed churn rate with the labelled extract's, where labels are available."""
    return drift.target_drift(
        read_table(spark, data_dir, "subscribers"),
        _read_subscriber_months(spark, data_dir),
        MONTH,
    )


def _load_monitoring_inputs(
    spark: SparkSession, data_dir: str, reference_dir: str, model: str
) -> list[DataFrame]:
    """Load the reference population (the train split), the monthly features and the model's scores."""
    history, runs = _read_scores_and_runs(spark, data_dir)
    model_runs = runs.filter(F.col("model_name") == model)
    return run_concurrently(
        spark,
        lambda: only(TRAIN, split_features(spark, reference_dir)),
        lambda: monthly_features(spark, data_dir),
        lambda: materialize(
            outcomes.known_scores(history, model_runs, [ID, "churn_class"])
        ),
    )


def monitor_batches(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    reference_dir: str | None = None,
    model: str = LIVE_MODEL,
    accepted: Mapping[str, float] = drift.ACCEPTED_METRICS,
) -> DataFrame:
    """Check every monthly batch for feature, prediction and target drift and for performance degradation.

    The reference population is the train split of `subscribers` in `reference_dir`, which defaults to
    `data_dir`. Writes the results to `monitoring_checks` and the counts per status to `monitoring_summary`.
    """
    warehouse = Warehouse(spark, out)
    reference_dir = reference_dir or data_dir
    source_paths = {
        "reference": table_path(reference_dir, "subscribers"),
        "current": table_path(data_dir, "subscriber_months"),
        "scores": table_path(data_dir, "score_history"),
    }
    inputs = _load_monitoring_inputs(spark, data_dir, reference_dir, model)
    checks, input_digests = run_concurrently(
        spark,
        lambda: warehouse.publish(
            "monitoring_checks",
            monitoring.run_monitoring_checks(*inputs, accepted),
            traced=True,
        ),
        lambda: dict(zip(source_paths, map_concurrently(spark, digest, inputs))),
    )
    warehouse.publish("monitoring_summary", monitoring.status_counts(checks))
    output_digests = {"monitoring_checks": warehouse.digest("monitoring_checks")}
    warehouse.log_lineage(
        "monitor_batches",
        input_digests,
        output_digests,
        sources=source_paths,
        model=model,
        accepted=dict(accepted),
    )
    return checks


def monitor_release(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    selection_no: int | None = None,
) -> DataFrame:
    """Score the monthly batches with the latest released model and check them against its release baselines.

    The baselines are its training data, its predictions for the deployment batch (`subscribers`, unless it was
    retrained), and the test metrics in its selection record, or in record `selection_no` if given. If the warehouse
    has no release, the default logistic model is released first. Returns the prediction and performance checks;
    `release_monitoring` also contains the feature and target checks and each month's worst status. Alerts do not
    trigger retraining.
    """
    warehouse = Warehouse(spark, out)
    if not warehouse.exists(release.SELECTIONS):
        release.ensure_champion(warehouse, Splits(split_features(spark, data_dir)))
    selections = {
        record.selection_no: record for record in release.selections(warehouse)
    }
    if selection_no not in (None, *selections):
        raise ModelUnavailable(
            f"There is no selection {selection_no}; the selections are {list(selections)}"
        )
    live_selection = selections[max(selections)]
    test_metrics = selections[selection_no or max(selections)].test
    accepted = {
        metric: test_metrics[metric]
        for metric in drift.ACCEPTED_METRICS
        if test_metrics[metric] is not None
    }
    model = ModelRegistry(warehouse).load_production(live_selection.model_family)
    batches = monthly_features(spark, data_dir)
    reference_table, deployment_table = release.reference_tables(live_selection)

    def load_or_score_deployment() -> DataFrame:
        if warehouse.exists(deployment_table):
            return warehouse.read(deployment_table)
        population = subscriber_features(spark, data_dir)
        return release.keep_deployment(
            warehouse,
            live_selection,
            predictions(model.score(population)),
            digest(population),
        )

    scored = model.score(batches).select(ID, MONTH, TARGET, "churn_prob", churn_class())
    *scores, current_digest = run_concurrently(
        spark,
        load_or_score_deployment,
        lambda: warehouse.publish(RELEASE_SCORES, scored, traced=True),
        lambda: digest(batches),
    )
    release.log_predictions(warehouse, live_selection, RELEASE_SCORES, current_digest)
    checks = monitoring.report(
        warehouse.read(reference_table),
        batches,
        lambda: monitoring.release_checks(*scores, accepted),
    )
    report = warehouse.publish("release_monitoring", checks, traced=True)

    input_tables = reference_table, deployment_table, RELEASE_SCORES
    warehouse.log_lineage(
        "monitor_release",
        {"current": current_digest}
        | {table: warehouse.digest(table) for table in input_tables},
        {"release_monitoring": warehouse.digest("release_monitoring")},
        sources={"current": table_path(data_dir, "subscriber_months")}
        | {t: warehouse.location(t) for t in input_tables},
        accepted=accepted,
    )
    model_checks = report.filter(
        F.col("check_group").isin("predictions", "performance")
    )
    return model_checks.select(
        MONTH,
        "check_name",
        "n",
        "reference_value",
        "current_value",
        "measure",
        "status",
    )


def alert_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Escalate warnings that persist for two months, and flag the months in which automated decisions must stop."""
    return monitoring.escalate_warnings(
        monitoring.run_monitoring_checks(
            *_load_monitoring_inputs(spark, data_dir, data_dir, LIVE_MODEL)
        )
    )
