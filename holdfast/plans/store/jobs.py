"""Jobs that load the prediction store from `score_history` or from scores computed by this library."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.contract import ID
from holdfast.functions.labels import DECISION_THRESHOLD, churn_class
from holdfast.operators import store
from holdfast.operators.outcomes import MONTH
from holdfast.operators.partitioning import lookup_join
from holdfast.parallel import run_concurrently
from holdfast.plans.inputs import Scorer, monthly_features, load_scorer
from holdfast.sources.digests import digests_by
from holdfast.sources.jdbc import export_store
from holdfast.sources.records import collect_bounded, records_frame, utc_now
from holdfast.sources.tables import read_table
from holdfast.sources.warehouse import Warehouse

STORE = "prediction_store"
SOURCES = "source_files"
REJECTS = "prediction_rejects"
BATCH_FEATURES = "batch_features"
BATCH_PREDICTIONS = "batch_predictions"
SCORING_LOG = "scoring_log"


def open_store(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Read the store, seeding it from `stored_predictions` if missing. `origin` records how each row was loaded."""
    if warehouse.exists(STORE):
        return warehouse.read(STORE)
    seed_df = read_table(warehouse.spark, data_dir, "stored_predictions")
    return warehouse.publish(
        STORE, seed_df.withColumn("origin", F.lit(store.KEPT)), key=[ID]
    )


def _register_sources(warehouse: Warehouse, data_dir: str) -> DataFrame:
    sources_df = store.source_files(
        read_table(warehouse.spark, data_dir, "scoring_runs")
    )
    return warehouse.append_absent(SOURCES, sources_df, [store.SOURCE])


def _validate_scores(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return store.screen(
        read_table(spark, data_dir, "score_history"),
        read_table(spark, data_dir, "scoring_runs"),
    )


def _prepare_load(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Open the store, register the source files and quarantine rejected scores. Returns the valid scores."""

    def validate_and_quarantine() -> DataFrame:
        valid_df, rejected_df = _validate_scores(warehouse.spark, data_dir)
        warehouse.publish(REJECTS, rejected_df)
        return valid_df

    return run_concurrently(
        warehouse.spark,
        validate_and_quarantine,
        lambda: open_store(warehouse, data_dir),
        lambda: _register_sources(warehouse, data_dir),
    )[0]


def _insert_absent(warehouse: Warehouse, incoming_df: DataFrame) -> DataFrame:
    """Insert new customers, then read the store back and write its integrity checks to `store_verification`."""
    store_df = warehouse.append_absent(STORE, incoming_df, [ID])
    warehouse.publish(
        "store_verification", store.verify_integrity(store_df, warehouse.read(SOURCES))
    )
    return store_df


def persist_predictions(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    jdbc_url: str | None = None,
    jdbc_properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Insert the first valid score for each customer not yet in the store. Existing rows are never updated.

    If `jdbc_url` is set, the sources and the predictions that reference one are then exported to that database. Its
    foreign key would reject any other predictions; `store_verification` counts those as orphans.
    """
    warehouse = Warehouse(spark, out)
    store_df = _insert_absent(
        warehouse, store.first_per_customer(_prepare_load(warehouse, data_dir))
    )
    if jdbc_url:
        sources_df = warehouse.read(SOURCES)
        export_store(
            store.filter_traceable(store_df, sources_df),
            sources_df,
            jdbc_url,
            jdbc_properties or {},
        )
    return store_df


def upsert_predictions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert valid scores into the store, keeping the latest prediction for each customer.

    Reads only the store buckets of the scored customers, and writes only new or changed rows.
    """
    warehouse = Warehouse(spark, out)
    valid_df = _prepare_load(warehouse, data_dir)
    existing_df = warehouse.rows_for(STORE, valid_df.select(ID).distinct())
    warehouse.upsert(STORE, store.newer_than_stored(existing_df, valid_df), [ID])
    return warehouse.read(STORE)


def score_and_persist(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    family: str | None = None,
) -> DataFrame:
    """Score the monthly batches and store each new customer's first prediction, with lineage to its features.

    Uses the exported model by default, or the warehouse's production version of `family` if given. Returns the
    store with the month and row count of each prediction's source.
    """
    warehouse = Warehouse(spark, out)
    score_batches(
        warehouse,
        monthly_features(spark, data_dir),
        load_scorer(warehouse, data_dir, family),
    )
    store_df = load_scored_batches(warehouse)
    source_months_df = (
        warehouse.read(SCORING_LOG).select(store.SOURCE, MONTH).distinct()
    )
    sources_df = warehouse.read(SOURCES).join(source_months_df, store.SOURCE, "left")
    prediction_columns = (
        "churn_prob",
        "churn_class",
        "model_name",
        "model_version",
        "threshold",
    )
    enriched_df = lookup_join(store_df, sources_df, [store.SOURCE], "left")
    return enriched_df.select(
        ID, MONTH, *prediction_columns, "source_rows", store.SOURCE
    )


def score_batches(warehouse: Warehouse, features: DataFrame, model: Scorer) -> None:
    """Write each month's features as a source, score them into `batch_predictions` and log its run in `scoring_log`."""
    batches_df = warehouse.publish(BATCH_FEATURES, features, partition_by=MONTH)
    months = tuple(
        str(month)
        for month, in collect_bounded(batches_df.select(MONTH).distinct(), "months")
    )
    digests = digests_by(
        batches_df.withColumn("month", F.col(MONTH).cast("string")), "month", months
    )
    base_path = warehouse.location(BATCH_FEATURES)
    source_records = (
        {
            MONTH: month,
            store.SOURCE: digest.sha256,
            "source_path": f"{base_path}/{MONTH}={month}",
            "source_rows": digest.rows,
        }
        for month, digest in digests.items()
    )
    settings = {
        "model_name": model.name,
        "model_version": model.version,
        "threshold": DECISION_THRESHOLD,
    }
    runs_df = (
        records_frame(
            warehouse.spark, source_records, f"{MONTH} date, {store.SOURCE_FIELDS}"
        )
        .withColumns(
            {
                **{name: F.lit(value) for name, value in settings.items()},
                "created_at": utc_now(),
            }
        )
        .withColumn("run_id", F.xxhash64(store.SOURCE, *settings))
    )
    scored_df = model.model.score(batches_df).join(
        F.broadcast(runs_df.select(MONTH, "run_id")), MONTH
    )
    score_id = F.monotonically_increasing_id().alias("score_id")
    predictions_df = scored_df.select(
        score_id,
        "run_id",
        MONTH,
        ID,
        "churn_prob",
        churn_class(),
        utc_now().alias("predicted_at"),
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append_absent(SCORING_LOG, runs_df, ["run_id"]),
        lambda: warehouse.publish(BATCH_PREDICTIONS, predictions_df),
    )


def load_scored_batches(warehouse: Warehouse) -> DataFrame:
    """Load the output of `score_batches`, keeping the highest probability from each customer's earliest month.

    Sources are registered first. Predictions that lack a source or violate another constraint are quarantined.
    """
    runs_df = warehouse.read(SCORING_LOG)
    sources_df = warehouse.append_absent(
        SOURCES, store.source_files(runs_df), [store.SOURCE]
    )
    valid_df, rejected_df = store.screen(
        warehouse.read(BATCH_PREDICTIONS), store.filter_traceable(runs_df, sources_df)
    )
    incoming_df = store.first_per_customer(
        valid_df, F.struct(MONTH, -F.col("churn_prob"))
    )
    return run_concurrently(
        warehouse.spark,
        lambda: _insert_absent(warehouse, incoming_df),
        lambda: warehouse.publish(REJECTS, rejected_df),
    )[0]


def prediction_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the scores that violate a store constraint, with all their rejection reasons."""
    return _validate_scores(spark, data_dir)[1]


def verify_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify the stored predictions: counts, primary key, classes, probability range and source references."""
    return store.verify_integrity(
        read_table(spark, data_dir, "stored_predictions"),
        read_table(spark, data_dir, "scoring_runs"),
    )


def store_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers whose stored rows fail verification, with the violated constraints."""
    store_df, runs_df = (
        read_table(spark, data_dir, name)
        for name in ("stored_predictions", "scoring_runs")
    )
    return store.violations(store_df, runs_df)


def register_sources(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Register scored files, deduplicated by checksum, and count the predictions that reference each one."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("scoring_runs", "score_history", "stored_predictions")
    )
    return _register_sources(Warehouse(spark, out), data_dir).join(
        store.source_usage(*tables), store.SOURCE
    )
