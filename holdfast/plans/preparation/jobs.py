"""Cleaning, feature engineering, splitting and encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.contract import COLUMNS, ID, TARGET, require_columns
from holdfast.functions.labels import churned
from holdfast.models.preprocessing import (
    SCALED_COLUMNS,
    Preprocessor,
    fit_slots,
    slot_name,
)
from holdfast.operators import splitting
from holdfast.operators.cleaning import clean
from holdfast.operators.features import (
    DERIVED_FEATURES,
    FEATURE_TABLE_COLUMNS,
    featurize,
)
from holdfast.operators.partitioning import spread
from holdfast.operators.splitting import DEFAULT_PLAN, SPLITS, TRAIN, SplitPlan
from holdfast.parallel import run_concurrently
from holdfast.plans.inputs import split_features, split_labels
from holdfast.sources.digests import digest, digests_by, observe_digest
from holdfast.sources.tables import read_with_inferred_schema, read_table
from holdfast.sources.warehouse import Warehouse


def clean_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw rows: cast the total to numeric, fill missing totals with 0, and map the senior flag to No/Yes."""
    return clean(read_table(spark, data_dir, "subscribers"))


def _read_contract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw extract in the contract's column order. Raises on missing or extra columns."""
    raw = read_with_inferred_schema(spark, data_dir, "subscribers")
    require_columns(raw.columns, COLUMNS)
    return raw.select(*COLUMNS)


def build_features(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write `features`: the cleaned subscribers with the derived features shared by training and scoring."""
    warehouse = Warehouse(spark, out)
    raw, get_input_digest = observe_digest(_read_contract_rows(spark, data_dir))
    features = warehouse.publish("features", featurize(raw), traced=True)
    output_digests = {"features": warehouse.digest("features")}
    warehouse.log_lineage(
        "build_features",
        {"subscribers": get_input_digest()},
        output_digests,
        features=DERIVED_FEATURES,
    )
    return features


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    plan: SplitPlan = DEFAULT_PLAN,
) -> DataFrame:
    """Split the labelled customers in exact proportions (70/15/15 by default), stratified by churn.

    Writes their feature rows to `splits`, partitioned by split, and the dropped rows to `split_dropped`.
    """
    warehouse = Warehouse(spark, out)
    raw = read_with_inferred_schema(spark, data_dir, "subscribers")
    require_columns(raw.columns, COLUMNS, ordered=True)
    customers = splitting.deduplicate_customers(raw)

    def write_splits() -> DataFrame:
        features = featurize(splitting.stratify(customers, plan)).select(
            *FEATURE_TABLE_COLUMNS, "split"
        )
        return warehouse.publish("splits", features, partition_by="split")

    splits, _, input_digest = run_concurrently(
        spark,
        write_splits,
        lambda: warehouse.publish(
            "split_dropped", splitting.dropped_rows(raw, customers), traced=True
        ),
        lambda: digest(raw),
    )
    output_digests = {
        **digests_by(splits, "split", SPLITS),
        "split_dropped": warehouse.digest("split_dropped"),
    }
    warehouse.log_lineage(
        "stratified_split",
        {"subscribers": input_digest},
        output_digests,
        **plan.describe(),
    )
    return splits.select(ID, TARGET, "split")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each split's size, churn prevalence and balanced class weights."""
    return splitting.summarize_splits(split_labels(spark, data_dir))


def hash_split(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Assign customers in the monthly batches to hash-based splits that remain stable as months are added.

    Writes the rows to `batch_splits`, partitioned by split.
    """
    assigned = splitting.hash_split(read_table(spark, data_dir, "subscriber_months"))
    batch_splits = Warehouse(spark, out).publish(
        "batch_splits", assigned, partition_by="split"
    )
    return batch_splits.groupBy(ID, "split").agg(
        F.count("*").alias("row_count"), F.count_if(churned()).alias("churned_rows")
    )


def fit_preprocessing(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit imputation, scaling and one-hot encoding on the train split only, and write the parameters to `slots`."""
    slots = fit_slots(splitting.only(TRAIN, split_features(spark, data_dir)))
    return (
        Warehouse(spark, out)
        .publish("slots", slots.withColumn("name", slot_name()))
        .drop("name")
    )


def encode_batches(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Encode the monthly batches as model inputs using the preprocessor fitted on the train split.

    Writes each row's feature vector to `encoded_batches`; `slots` maps vector indices to feature names.
    """
    warehouse = Warehouse(spark, out)
    preprocessor = Preprocessor(fit_preprocessing(spark, data_dir, warehouse.root))
    encoded = preprocessor.encode(
        featurize(spread(read_table(spark, data_dir, "subscriber_months")))
    )
    columns = [ID, "batch_month", *SCALED_COLUMNS, "active_slots"]
    return warehouse.publish(
        "encoded_batches", preprocessor.with_vector(encoded.select(columns))
    ).select(columns)
