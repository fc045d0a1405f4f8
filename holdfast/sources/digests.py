"""Table content digests that are independent of row order and file layout."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from holdfast.functions.hashing import row_hash
from holdfast.sources.records import collect_bounded


@dataclass(frozen=True)
class Digest:
    rows: int
    columns: int
    sha256: str


def _digest_aggregates(columns: list[str]) -> list[Column]:
    hashes = row_hash([F.col(name) for name in columns]).cast("decimal(28,0)")
    return [F.count("*").alias("rows"), F.sum(hashes).alias("hash_sum")]


def _build_digest(
    columns: list[str], rows: int = 0, hash_sum: Decimal | None = None
) -> Digest:
    summary = f"{','.join(columns)}|{rows}|{hash_sum or 0}"
    return Digest(rows, len(columns), hashlib.sha256(summary.encode()).hexdigest())


def digest(frame: DataFrame) -> Digest:
    """Compute a DataFrame's digest with a full scan."""
    return _build_digest(
        frame.columns, *frame.agg(*_digest_aggregates(frame.columns)).first()
    )


def digests_by(
    frame: DataFrame, key: str, key_values: tuple[str, ...]
) -> dict[str, Digest]:
    """Compute a digest for each of `key_values` in a single scan. The `key` column is excluded from the digests."""
    columns = frame.drop(key).columns
    totals_df = (
        frame.filter(F.col(key).isin(*key_values))
        .groupBy(key)
        .agg(*_digest_aggregates(columns))
    )
    totals = {
        row[key]: (row.rows, row.hash_sum)
        for row in collect_bounded(totals_df, "parts", len(key_values))
    }
    return {
        value: _build_digest(columns, *totals.get(value, ())) for value in key_values
    }


def observe_digest(frame: DataFrame) -> tuple[DataFrame, Callable[[], Digest]]:
    """Compute a DataFrame's digest during its next write, avoiding an extra scan.

    Returns the observed DataFrame to use in place of `frame`, and a function that gets the digest after the write.
    Don't shuffle between the observation and the write: Spark only counts a retried task's rows exactly once in the
    final stage.
    """
    observation = Observation()
    observed_df = frame.observe(observation, *_digest_aggregates(frame.columns))
    return observed_df, lambda: _build_digest(frame.columns, **observation.get)
