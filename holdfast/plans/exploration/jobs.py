"""Exploratory statistics for the cleaned `subscribers` table, including duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.labels import is_labelled
from holdfast.operators import audit, profiling, retention
from holdfast.operators.cleaning import clean
from holdfast.operators.features import NUMERIC_FEATURES
from holdfast.parallel import run_concurrently
from holdfast.plans.inputs import monthly_features
from holdfast.sources.digests import digest
from holdfast.sources.storage import materialize
from holdfast.sources.tables import read_table
from holdfast.sources.warehouse import Warehouse


def _read_cleaned_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(read_table(spark, data_dir, "subscribers"))


def eda_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write all `eda_*` tables and return the key churn findings."""
    warehouse = Warehouse(spark, out)
    cleaned = _read_cleaned_subscribers(spark, data_dir)
    category_counts, value_counts, class_balance, correlations, input_digest, *_ = (
        run_concurrently(
            spark,
            lambda: materialize(profiling.category_counts(cleaned)),
            lambda: materialize(profiling.value_counts(cleaned)),
            lambda: warehouse.publish(
                "eda_target_balance", profiling.target_balance(cleaned)
            ),
            lambda: materialize(profiling.correlations(cleaned.filter(is_labelled()))),
            lambda: digest(cleaned),
            lambda: warehouse.publish(
                "eda_correlations", profiling.correlations(cleaned)
            ),
            lambda: warehouse.publish(
                "eda_missing_counts", audit.missing_counts(cleaned)
            ),
        )
    )
    findings, *_ = run_concurrently(
        spark,
        lambda: warehouse.publish(
            "eda_findings",
            profiling.summarize_findings(
                class_balance, category_counts, value_counts, correlations
            ),
            traced=True,
        ),
        lambda: warehouse.publish(
            "eda_categorical_profile", profiling.categorical_profile(category_counts)
        ),
        lambda: warehouse.publish(
            "eda_numeric_profile", profiling.numeric_profile(value_counts)
        ),
        lambda: warehouse.publish(
            "eda_churn_by_category", profiling.churn_by_category(category_counts)
        ),
        lambda: warehouse.publish(
            "eda_churn_by_quantile_bin", profiling.churn_by_quantile_bin(value_counts)
        ),
        lambda: warehouse.publish(
            "eda_churn_by_tenure_bin", profiling.churn_by_tenure_bin(value_counts)
        ),
        lambda: warehouse.publish(
            "eda_class_histograms", profiling.class_histograms(value_counts)
        ),
    )
    output_digests = {"eda_findings": warehouse.digest("eda_findings")}
    warehouse.log_lineage(
        "eda_report", {"cleaned_subscribers": input_digest}, output_digests
    )
    return findings


def target_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure class imbalance in the churn label, which determines the metrics and class weights to use."""
    return profiling.target_balance(read_table(spark, data_dir, "subscribers"))


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for every categorical variable, including nulls."""
    return profiling.categorical_profile(
        materialize(
            profiling.category_counts(_read_cleaned_subscribers(spark, data_dir))
        )
    )


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact moments, quartiles and outlier counts for the numeric variables."""
    return profiling.numeric_profile(
        materialize(profiling.value_counts(_read_cleaned_subscribers(spark, data_dir)))
    )


def churn_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate for each value of every categorical variable."""
    return profiling.churn_by_category(
        profiling.category_counts(_read_cleaned_subscribers(spark, data_dir))
    )


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric variables and churn."""
    return profiling.correlations(_read_cleaned_subscribers(spark, data_dir))


def churn_by_quantile_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate in eight equal-frequency bins of each numeric variable."""
    return profiling.churn_by_quantile_bin(
        materialize(profiling.value_counts(_read_cleaned_subscribers(spark, data_dir)))
    )


def churn_by_tenure_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate in each fixed tenure bin."""
    return profiling.churn_by_tenure_bin(
        profiling.value_counts(_read_cleaned_subscribers(spark, data_dir), ["tenure"])
    )


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 40-bin histograms of each numeric variable for churned and retained customers."""
    return profiling.class_histograms(
        materialize(profiling.value_counts(_read_cleaned_subscribers(spark, data_dir)))
    )


def survival_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the customer survival curve over months of tenure for each contract type."""
    return retention.survival_curves(
        _read_cleaned_subscribers(spark, data_dir), ["contract"]
    )


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly deciles of the numeric features from sketches, without shuffling values."""
    return profiling.estimate_deciles(
        monthly_features(spark, data_dir), NUMERIC_FEATURES, "batch_month"
    )
