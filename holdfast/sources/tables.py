"""Input table schemas and readers. Each table is a Parquet file or directory named `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.contract import RAW_TYPES, Contract, Field
from holdfast.sources.records import collect_bounded

SUBSCRIBER_FIELDS = ", ".join(
    f"{name} {data_type}" for name, data_type in RAW_TYPES.items()
)

SCHEMAS = {
    "subscribers": SUBSCRIBER_FIELDS,
    "subscriber_months": f"{SUBSCRIBER_FIELDS}, batch_month date, loaded_at timestamp_ntz",
    "extract_files": (
        "file_id bigint, file_path string, received_at timestamp_ntz, declared_sha256 string, csv_text string"
    ),
    "score_requests": (
        "request_id bigint, customer_id string, channel string, sent_at timestamp_ntz,"
        " received_at timestamp_ntz, payload string"
    ),
    "score_history": (
        "score_id bigint, run_id bigint, customer_id string, churn_prob double, churn_class string,"
        " predicted_at timestamp_ntz"
    ),
    "scoring_runs": (
        "run_id bigint, batch_month date, model_name string, model_version string, threshold double,"
        " created_at timestamp_ntz, source_sha256 string, source_path string, source_rows bigint"
    ),
    "stored_predictions": (
        "customer_id string, churn_prob decimal(8,6), churn_class string, model_name string,"
        " model_version string, source_sha256 string, threshold decimal(4,2), predicted_at timestamp_ntz"
    ),
    "experiment_runs": (
        "trial_id bigint, study_id bigint, model_family string, trial_kind string, swept_param string,"
        " params string, metrics struct<auc_roc double, auc_pr double, recall_pos double,"
        " precision_pos double, f1_pos double, accuracy double>, train_sha256 string,"
        " validation_sha256 string, created_at timestamp_ntz"
    ),
    "registry_events": (
        "event_id bigint, study_id bigint, event_kind string, model_family string, version_no int,"
        " trial_id bigint, test_auc_pr double, test_recall double, event_at timestamp_ntz"
    ),
    "field_specs": (
        "field_name string, ordinal int, field_kind string, allowed array<string>, min_value double,"
        " max_value double, may_be_missing boolean"
    ),
    "model_terms": (
        "term string, term_kind string, feature string, category string, weight double, center double,"
        " spread double, fill_value double"
    ),
    "search_space": "option_key string, search_kind string, model_family string, param string, setting string",
}

# Limit the micro-batch size so that a stream starting on a large backlog processes it incrementally.
MAX_BYTES_PER_BATCH = 256 * 1024**3


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table using schema inference, for jobs that validate its actual columns."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream using its declared schema."""
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    pattern = f"{data_dir.rstrip('/')}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    # The default maxFileAge skips files more than a week older than the newest file seen.
    return reader.option("maxFileAge", "36500d").parquet(pattern)


def read_contract(spark: SparkSession, data_dir: str) -> Contract:
    """Load the data contract from the `field_specs` table."""
    specs = collect_bounded(read_table(spark, data_dir, "field_specs"), "field specs")
    fields = (
        Field(
            s.field_name,
            s.field_kind,
            tuple(s.allowed),
            s.min_value,
            s.max_value,
            s.may_be_missing,
        )
        for s in sorted(specs, key=lambda spec: spec.ordinal)
    )
    return Contract(tuple(fields))
