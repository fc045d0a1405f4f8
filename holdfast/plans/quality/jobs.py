"""Audit and data quality jobs for `subscribers` and `subscriber_months`. Input tables are never modified."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.contract import COLUMNS, ID
from holdfast.operators import audit, profiling, quality
from holdfast.sources.tables import read_with_inferred_schema, read_contract, read_table
from holdfast.sources.warehouse import Warehouse


def audit_subscribers(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Audit each field of the raw extract against the data contract: type, missing values, domain and range.

    Results are written to the `audit_*` tables, which also cover the extract's dimensions and duplicates,
    cross-field inconsistencies, missing totals by tenure and the target's class balance.
    """
    inferred_df = read_with_inferred_schema(spark, data_dir, "subscribers")
    subscribers_df = read_table(spark, data_dir, "subscribers")
    reports = {
        "audit_fields": audit.audit_fields(inferred_df, read_contract(spark, data_dir)),
        "audit_dimensions": audit.dimensions(inferred_df),
        "audit_coherence": audit.audit_dependencies(inferred_df),
        "audit_missing_totals": audit.missing_totals_by_tenure(inferred_df),
        "audit_target": profiling.target_balance(subscribers_df),
    }
    return Warehouse(spark, out).publish_all(reports)["audit_fields"]


def quality_report(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    rules: Sequence[quality.Rule] = quality.RULES,
    blocking: bool = False,
) -> DataFrame:
    """Count the violations of each quality rule in the raw extract, and approve or reject the extract.

    The `quality_report` table is always written. If `blocking` is set, a rejection then raises
    QualityGateError, which stops downstream stages.
    """
    validation = quality.validate_table(
        read_with_inferred_schema(spark, data_dir, "subscribers"),
        read_contract(spark, data_dir),
        rules,
    )
    report_df = Warehouse(spark, out).publish(
        "quality_report", validation.report(spark)
    )
    if blocking:
        validation.require_approval()
    return report_df


def quarantine_subscribers(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Quarantine rows that fail a quality rule, and return their ids and failed rules for remediation.

    A single write routes each full row to exactly one of the two partitions of `screened_subscribers`:
    `verdict=quarantined` or `verdict=accepted`.
    """
    validated_df = quality.with_failed_rules(
        read_table(spark, data_dir, "subscribers"), read_contract(spark, data_dir)
    )
    flagged_df = validated_df.withColumn(
        "verdict",
        F.when(F.size("failed_rules") > 0, "quarantined").otherwise("accepted"),
    )
    screened_df = Warehouse(spark, out).publish(
        "screened_subscribers", flagged_df, partition_by="verdict"
    )
    return screened_df.filter(F.col("verdict") == "quarantined").select(
        ID, "failed_rules"
    )


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the categorical values that the contract doesn't allow, with their counts."""
    return audit.domain_violations(
        read_table(spark, data_dir, "subscribers"), read_contract(spark, data_dir)
    )


def numeric_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, unparsable and out-of-range values in each numeric field."""
    return audit.numeric_violations(
        read_table(spark, data_dir, "subscribers"), read_contract(spark, data_dir)
    )


def id_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List malformed or duplicate customer ids, distinguishing exact duplicates from conflicting records."""
    return audit.id_violations(read_table(spark, data_dir, "subscribers"))


def coherence_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cross-field inconsistencies in both directions: dependent field vs. service, and total vs. tenure."""
    return audit.audit_dependencies(read_table(spark, data_dir, "subscribers"))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, blank and non-finite values in each field."""
    return audit.missing_counts(read_table(spark, data_dir, "subscribers"))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields are missing together, and how each pattern relates to zero tenure and churn."""
    return audit.missing_patterns(read_table(spark, data_dir, "subscribers"))


def batch_digests(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute an order-independent digest of each monthly batch and append it to `batch_lineage`."""
    digests_df = audit.portable_digests(
        read_table(spark, data_dir, "subscriber_months"), "batch_month"
    )
    lineage_df = digests_df.withColumns(
        {"column_count": F.lit(len(COLUMNS)), "created_at": F.current_timestamp()}
    )
    return (
        Warehouse(spark, out)
        .append("batch_lineage", lineage_df)
        .select(digests_df.columns)
    )


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each field's distinct count, per month and overall, without shuffling the raw values."""
    return audit.estimate_cardinality(
        read_table(spark, data_dir, "subscriber_months"), COLUMNS, "batch_month"
    )
