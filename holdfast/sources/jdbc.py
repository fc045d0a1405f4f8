"""Export the prediction store to a relational database. The JDBC driver must be on the classpath."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from holdfast.contract import ID

# These constraints match the checks that `operators.store.screen` applies before a row is stored.
TABLES_DDL = """
CREATE TABLE source_files (
    source_sha256 VARCHAR(64) PRIMARY KEY,
    source_path VARCHAR(1024) NOT NULL,
    source_rows BIGINT NOT NULL,
    registered_at TIMESTAMP NOT NULL
);
CREATE TABLE prediction_store (
    customer_id VARCHAR(20) PRIMARY KEY,
    churn_prob DECIMAL(8, 6) NOT NULL CHECK (churn_prob BETWEEN 0 AND 1),
    churn_class VARCHAR(3) NOT NULL CHECK (churn_class IN ('Yes', 'No')),
    model_name VARCHAR(255) NOT NULL,
    model_version VARCHAR(255) NOT NULL,
    source_sha256 VARCHAR(64) NOT NULL REFERENCES source_files (source_sha256),
    threshold DECIMAL(4, 2) NOT NULL CHECK (threshold BETWEEN 0 AND 1),
    predicted_at TIMESTAMP NOT NULL,
    origin VARCHAR(8) NOT NULL
);
"""

# Partition the read of existing keys by leading character, so that no single task reads them all.
KEY_RANGE_STARTS = "123456789abcdef"


def key_ranges(key: str) -> list[str]:
    """Build non-overlapping JDBC partition predicates that cover every value of a string key column."""
    bounds = KEY_RANGE_STARTS
    inner_ranges = (
        f"{key} >= '{start}' AND {key} < '{end}'"
        for start, end in zip(bounds, bounds[1:])
    )
    return [f"{key} < '{bounds[0]}'", *inner_ranges, f"{key} >= '{bounds[-1]}'"]


def insert_absent(
    df: DataFrame, url: str, table: str, key: str, properties: Mapping[str, str]
) -> None:
    """Insert rows whose key is not already in the table, so an interrupted export is safe to rerun."""
    existing_df = df.sparkSession.read.jdbc(
        url, table, predicates=key_ranges(key), properties=dict(properties)
    )
    new_df = df.join(existing_df.select(key), key, "left_anti").select(df.columns)
    new_df.write.jdbc(url, table, mode="append", properties=dict(properties))


def export_store(
    store_df: DataFrame, sources_df: DataFrame, url: str, properties: Mapping[str, str]
) -> None:
    """Export new source files and then new predictions, in that order to satisfy the foreign key.

    The tables in TABLES_DDL must already exist. `properties` holds Spark JDBC options; set `numPartitions`
    to limit concurrent connections.
    """
    insert_absent(sources_df, url, "source_files", "source_sha256", properties)
    insert_absent(store_df, url, "prediction_store", ID, properties)
