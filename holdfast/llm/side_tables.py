"""Materialization of the narrow intermediate tables (ids, hashes and counts) that operators derive from a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.sources.storage import materialize

# The session's shuffle partition count is tuned for text data. An id table is smaller by at least this factor.
PARTITIONS_PER_FILE = 16
MIN_FILES = 4


def materialize_compacted(df: DataFrame) -> DataFrame:
    """Repartition and materialize `df` to avoid small files. Upstream stages still run at full parallelism."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(
        df.repartition(max(shuffle_partitions // PARTITIONS_PER_FILE, MIN_FILES))
    )
