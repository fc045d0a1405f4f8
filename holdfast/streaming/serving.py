"""Streaming jobs that process the prediction requests in `score_requests`."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.contract import ID
from holdfast.functions.labels import DECISION_THRESHOLD, churn_class
from holdfast.models.model import ChurnModel
from holdfast.models.registry import ModelRegistry
from holdfast.operators import requests
from holdfast.operators.drift import Bucketing
from holdfast.operators.features import CATEGORICAL_FEATURES
from holdfast.operators.outcomes import LIVE_MODEL
from holdfast.operators.store import (
    SOURCE,
    SOURCE_FIELDS,
    STREAMED,
    fits_store_key,
    stored_columns,
)
from holdfast.parallel import run_concurrently
from holdfast.plans.inputs import (
    Scorer,
    production_model,
    load_scorer,
    subscriber_features,
)
from holdfast.plans.store.jobs import SOURCES, STORE, open_store
from holdfast.session import fully_compiled
from holdfast.sources.digests import digest
from holdfast.sources.records import collect_bounded, records_frame, utc_now
from holdfast.sources.storage import materialized
from holdfast.sources.tables import read_contract, stream_table, table_path
from holdfast.sources.warehouse import Warehouse
from holdfast.streaming.merged_table import MergedTable, merge_by_order
from holdfast.streaming.runner import deduplicate_stream, run_stream

ARRIVAL_ORDER = ["predicted_at", "request_id"]
# Tracks the request and unrounded probability for each row the stream has written to the prediction store.
FIRST_RESPONSES = MergedTable(
    "first_answers", [ID], merge_by_order(ID, F.min_by, ARRIVAL_ORDER)
)
# Requests that arrive later than this are of little use for measuring drift in the week they were sent.
MAX_DRIFT_DELAY = "7 days"


def _stream_parsed_requests(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Stream parsed requests, including duplicates. Deduplicating after parsing avoids shuffling valid payloads."""
    raw_requests = stream_table(spark, data_dir, "score_requests").select(
        "request_id", "payload", *columns
    )
    return requests.parse_requests(raw_requests, read_contract(spark, data_dir))


def _write_responses(answers: DataFrame, tables: Warehouse, prefix: str = "") -> None:
    invalid = answers.filter(F.col("status") == requests.INVALID)
    run_concurrently(
        answers.sparkSession,
        lambda: tables.append(
            f"{prefix}dead_letters", invalid.select("request_id", "payload", "errors")
        ),
        lambda: tables.append(f"{prefix}answers", answers.drop("payload", "errors")),
    )


def serve_requests(
    spark: SparkSession, data_dir: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Write one response per prediction request: a score if it is valid, otherwise its error count.

    Writes responses to `answers`, and invalid requests with their payload and field errors to `dead_letters`.
    Deduplication state never expires, so late requests are always processed.
    """
    warehouse = Warehouse(spark, out)
    model = production_model(spark, data_dir)
    responses = deduplicate_stream(
        requests.score_parsed_requests(
            _stream_parsed_requests(spark, data_dir), model.score
        ),
        ["request_id"],
    )
    run_stream(responses, warehouse, "serve_requests", _write_responses, every=every)
    return warehouse.read("answers")


@fully_compiled
def serve_released_model(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    every: str | None = None,
    family: str = LIVE_MODEL,
) -> DataFrame:
    """Write one response per prediction request, using the production version in the warehouse's model registry.

    The alias is resolved for every micro-batch, so a promotion or rollback needs no restart. Responses include their
    `version_no` and are immutable. Writes `released_answers` and `released_dead_letters`.
    """
    warehouse = Warehouse(spark, out)
    registry = ModelRegistry(warehouse)
    load_model = lru_cache(maxsize=1)(lambda path: ChurnModel.load(spark, path))
    registry.require_production(family)

    def write_batch(batch_df: DataFrame, tables: Warehouse) -> None:
        version = registry.require_production(family)
        responses = requests.score_parsed_requests(
            batch_df, load_model(version.model_path).score
        )
        id_column, *other_columns = responses.columns
        versioned = responses.select(
            id_column, F.lit(version.version_no).alias("version_no"), *other_columns
        )
        _write_responses(versioned, tables, "released_")

    parsed = _stream_parsed_requests(spark, data_dir).withColumn(
        "payload", F.when(~requests.is_valid(), F.col("payload"))
    )
    run_stream(
        deduplicate_stream(parsed, ["request_id"]),
        warehouse,
        "serve_released_model",
        write_batch,
        every=every,
    )
    return warehouse.read("released_answers")


def stream_prediction_sink(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    every: str | None = None,
    family: str | None = None,
) -> DataFrame:
    """Store the prediction for the earliest valid request of each customer missing from the prediction store.

    Uses the exported model, or the warehouse's production version if `family` is set. Rows written by other jobs are
    never updated. A row written by this stream is replaced only when a later batch contains a request that was
    received earlier. Returns the responses for the rows written by this stream.
    """
    warehouse = Warehouse(spark, out)
    scorer = load_scorer(warehouse, data_dir, family)
    open_store(warehouse, data_dir)
    features = requests.valid_features(
        _stream_parsed_requests(spark, data_dir, "received_at")
    ).filter(fits_store_key())
    # In a stream, current_timestamp() is the micro-batch timestamp, even on replay, so it identifies changed rows.
    batch_time = F.current_timestamp().alias("batch_time")
    response = F.struct(
        F.col("received_at").alias("predicted_at"),
        "request_id",
        batch_time,
        "churn_prob",
    )
    first_responses = (
        scorer.model.score(features)
        .select(ID, response.alias("answer"))
        .groupBy(ID)
        .agg(
            F.min("answer").alias("first"),
            F.max("answer.batch_time").alias("last_batch_time"),
        )
        .filter(F.col("first.batch_time") == F.col("last_batch_time"))
        .select(ID, "first.*")
        .select(ID, "request_id", "churn_prob", churn_class(), "predicted_at")
    )

    def write_batch(batch_df: DataFrame, tables: Warehouse) -> None:
        non_streamed = tables.rows_for(STORE, batch_df.select(ID)).filter(
            F.col("origin") != STREAMED
        )
        with materialized(batch_df.join(non_streamed, ID, "left_anti")) as upserts:
            run_concurrently(
                spark,
                lambda: FIRST_RESPONSES.add(tables, upserts),
                lambda: _add_to_store(
                    tables, upserts, scorer, table_path(data_dir, "score_requests")
                ),
            )

    run_stream(
        first_responses,
        warehouse,
        "prediction_sink",
        write_batch,
        mode="update",
        every=every,
    )
    streamed = warehouse.matching(STORE, {"origin": STREAMED})
    return FIRST_RESPONSES.read(warehouse).join(streamed, ID, "left_semi")


def _add_to_store(
    tables: Warehouse, answers: DataFrame, scorer: Scorer, path: str
) -> None:
    """Register a micro-batch's requests as a source, then upsert their responses with model and source metadata."""
    batch_digest = digest(answers.select(ID, *ARRIVAL_ORDER))
    if not batch_digest.rows:
        return
    source_record = {
        SOURCE: batch_digest.sha256,
        "source_path": path,
        "source_rows": batch_digest.rows,
    }
    source_df = records_frame(tables.spark, [source_record], SOURCE_FIELDS).withColumn(
        "registered_at", utc_now()
    )
    tables.append_absent(SOURCES, source_df, [SOURCE])
    model_metadata = {
        "model_name": scorer.name,
        "model_version": scorer.version,
        "threshold": DECISION_THRESHOLD,
    }
    enriched = answers.withColumns(
        {name: F.lit(value) for name, value in (model_metadata | source_record).items()}
    )
    tables.upsert(
        STORE, enriched.select(*stored_columns(), F.lit(STREAMED).alias("origin")), [ID]
    )


def _get_or_create_reference(
    warehouse: Warehouse, data_dir: str
) -> tuple[Bucketing, DataFrame]:
    """Return the reference buckets and histogram, persisted on the first run because stream state depends on them."""
    if warehouse.exists("drift_deciles"):
        deciles = collect_bounded(
            warehouse.read("drift_deciles").select("feature", "deciles"), "features"
        )
        return Bucketing(dict(deciles), CATEGORICAL_FEATURES), warehouse.read(
            "drift_reference"
        )

    population = subscriber_features(warehouse.spark, data_dir)
    bucketing = Bucketing.fit(population)
    histogram = warehouse.publish("drift_reference", bucketing.histogram(population))
    deciles = [
        {"feature": name, "deciles": edges} for name, edges in bucketing.deciles.items()
    ]
    warehouse.record("drift_deciles", deciles, "feature string, deciles array<double>")
    return bucketing, histogram


def stream_request_drift(
    spark: SparkSession, data_dir: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Update `request_drift` with the per-feature drift between each week's valid requests and the labelled extract."""
    warehouse = Warehouse(spark, out)
    week_col = "week_start"

    def stream_request_features() -> DataFrame:
        on_time_requests = (
            stream_table(spark, data_dir, "score_requests")
            .filter(
                F.col("received_at")
                <= F.col("sent_at") + F.expr(f"INTERVAL {MAX_DRIFT_DELAY}")
            )
            .select(
                "request_id",
                "payload",
                F.trunc(F.col("sent_at").cast("date"), "week").alias(week_col),
            )
        )
        parsed = requests.parse_requests(
            on_time_requests, read_contract(spark, data_dir)
        )
        return deduplicate_stream(requests.valid_features(parsed), ["request_id"])

    (bucketing, reference), features = run_concurrently(
        spark,
        lambda: _get_or_create_reference(warehouse, data_dir),
        stream_request_features,
    )

    def write_batch(histogram: DataFrame, tables: Warehouse) -> None:
        request_count = (
            F.max("current_rows").over(Window.partitionBy(week_col)).alias("requests")
        )
        checks = bucketing.checks(reference, histogram, week_col)
        tables.publish(
            "request_drift",
            checks.select(
                week_col, "feature", "metric", request_count, "measure", "status"
            ),
        )

    # Valid requests contain only allowed categories, so each weekly histogram has about 100 rows.
    run_stream(
        bucketing.histogram(features, week_col),
        warehouse,
        "request_drift",
        write_batch,
        mode="complete",
        every=every,
    )
    return warehouse.read("request_drift")
