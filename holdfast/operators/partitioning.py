"""Data skew handling: joins that tolerate hot keys, and related partitioning helpers."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.sources.records import collect_bounded

MAX_BROADCAST_BYTES = 32 * 1024**2

# A key is hot when it reaches both this share of all rows and this row count.
HOT_KEY_MIN_SHARE = 0.002
HOT_ROWS = 500
# Number of salt values used if a single key accounts for all rows.
MAX_SALTS = 2048

SHARD = "_shard"
NUM_SHARDS = 128


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Join to a lookup table with one row per key, using a broadcast join if it is small and a salted join otherwise.

    Size estimation scans `lookup_df`, so materialize it if it is expensive to compute. See `salted_join` for `keys`.
    """
    row_bytes = F.octet_length(F.struct("*").cast("string")) + 16 * len(
        lookup_df.columns
    )
    if (lookup_df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        return facts_df.join(F.broadcast(lookup_df), list(on), how)
    return salted_join(facts_df, lookup_df, on, how, keys)


def salted_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Shuffle-join to a lookup table with one row per key, salting hot keys to distribute them across tasks.

    `how` is 'inner', 'left', 'left_semi' or 'left_anti'. Hot keys, including null, are detected with a
    frequent-items sketch over `keys`, which holds some or all of the join columns and defaults to those of
    `facts_df`. Select them directly from the source table when `facts_df` is expensive to compute. Only
    lookup rows for hot keys are replicated.
    """
    keys = facts_df.select(*on) if keys is None else keys
    hot_hashes, num_salts = _find_hot_keys(keys)
    if not hot_hashes:
        return facts_df.join(lookup_df, list(on), how)

    is_hot = F.expr(
        f"xxhash64({', '.join(keys.columns)}) IN ({', '.join(f'{h}L' for h in hot_hashes)})"
    )
    # Hash the partition ID too, so that exact duplicate rows can get different salts.
    salt = F.pmod(F.hash(F.spark_partition_id(), *facts_df.columns), F.lit(num_salts))
    salt_values = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    salted_df = facts_df.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
    return salted_df.join(
        lookup_df.withColumn("_salt", F.explode(salt_values)), [*on, "_salt"], how
    ).drop("_salt")


def _find_hot_keys(keys: DataFrame) -> tuple[list[int], int]:
    """Return the hot key hashes (at most 1 / HOT_KEY_MIN_SHARE of them) and the number of salts per hot key."""
    max_hot_keys = math.ceil(1 / HOT_KEY_MIN_SHARE)
    frequent_keys_sql = f"filter(approx_top_k(key, {max_hot_keys}, {4 * max_hot_keys}), found -> found.count >= {HOT_KEY_MIN_SHARE} * count(*))"
    shards_df = (
        with_shard(keys.selectExpr("xxhash64(*) AS key"))
        .groupBy(SHARD)
        .agg(F.expr(frequent_keys_sql), F.count("*"))
    )
    key_counts, total_rows = Counter(), 0
    for _, shard_key_counts, shard_row_count in collect_bounded(
        shards_df, "shards", NUM_SHARDS
    ):
        key_counts.update(dict(shard_key_counts))
        total_rows += shard_row_count
    hot_key_counts = {
        key: count
        for key, count in key_counts.items()
        if count >= max(HOT_ROWS, HOT_KEY_MIN_SHARE * total_rows)
    }
    return list(hot_key_counts), (
        math.ceil(MAX_SALTS * max(hot_key_counts.values()) / total_rows)
        if hot_key_counts
        else 1
    )


def with_shard(rows: DataFrame) -> DataFrame:
    """Add a SHARD column for two-stage aggregation, so that no single task merges the sketches of all tasks."""
    return rows.withColumn(SHARD, F.spark_partition_id() % NUM_SHARDS)


def spread(table: DataFrame) -> DataFrame:
    """Repartition a table with low read parallelism across all cores before CPU-heavy row processing.

    This applies to small tables with few Parquet row groups. Other tables are returned unchanged.
    """
    num_cores = table.sparkSession.sparkContext.defaultParallelism
    if table.rdd.getNumPartitions() > num_cores:
        return table
    num_nonempty_partitions = (
        table.select(F.spark_partition_id().alias("task"))
        .agg(F.size(F.collect_set("task")))
        .first()[0]
    )
    return (
        table.repartition(num_cores)
        if 2 * num_nonempty_partitions < num_cores
        else table
    )
