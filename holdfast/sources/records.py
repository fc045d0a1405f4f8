"""Helpers for moving small datasets, such as config and fitted statistics, between the driver and Spark."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

MAX_RECORDS = 100_000


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_RECORDS
) -> list[Row]:
    """Collect a small DataFrame to the driver, raising instead of truncating if it exceeds `limit` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}, but there are more")
    return rows


def typed_literal(value: Any, ddl_type: str) -> Column:
    """Convert a nested Python value to a single literal, avoiding the per-element JVM calls made by `lit`."""
    return F.from_json(F.lit(json.dumps(value)), ddl_type, {"mode": "FAILFAST"})


def utc_now() -> Column:
    """Return the current UTC time as `timestamp_ntz`, matching how the tables store timestamps."""
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())


def text_array(values: Iterable[str]) -> Column:
    return typed_literal(list(values), "array<string>")


def records_array(records: Iterable[Mapping[str, Any]], schema_ddl: str) -> Column:
    """Convert records to a literal array of structs with the given DDL schema. Missing keys become null."""
    return typed_literal(list(records), f"array<struct<{schema_ddl}>>")


def records_frame(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema_ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame from records. Unlike `createDataFrame`, this needs no Python worker."""
    return spark.range(0, 1, 1, 1).select(F.inline(records_array(records, schema_ddl)))


def names_frame(spark: SparkSession, column: str, names: Iterable[str]) -> DataFrame:
    """Return one row per name, for use as the left side of a join so reports include names with no data."""
    return records_frame(spark, ({column: name} for name in names), f"{column} string")
