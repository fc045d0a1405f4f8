"""Run streaming queries with exactly-once semantics across restarts.

Rows may arrive arbitrarily late and must still be counted exactly once, so there is no watermark and
state is never evicted. State contains only keys and counters, and is stored in RocksDB rather than on the heap.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from holdfast.session import session_defaults
from holdfast.sources.storage import materialized
from holdfast.sources.warehouse import Warehouse

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
READ_PARTITIONS = "spark.sql.files.minPartitionNum"
# Approximate maximum rows per task when reading, grouping, joining or sorting a micro-batch.
ROWS_PER_TASK = 500_000


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears.

    Streaming `dropDuplicates` shuffles all rows for a key to one task. Deduplicating within each Arrow
    batch first reduces the skew caused by hot keys.
    """
    key = list(key)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key)).append_column(
                "_row", [np.arange(batch.num_rows)]
            )
            first_indices = indexed_keys.group_by(key, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(key)


@contextmanager
def _materialized_batch(batch: DataFrame) -> Iterator[DataFrame]:
    """Materialize a micro-batch and temporarily scale the read and shuffle partition counts to its size.

    A streaming query has its own session, where the shuffle partition count matches the state store's regardless
    of backlog size. The counts are raised only in that session, and only while no stateful operator is running.
    """
    spark = batch.sparkSession
    default_parallelism = spark.sparkContext.defaultParallelism
    original_conf = {
        SHUFFLE_PARTITIONS: int(spark.conf.get(SHUFFLE_PARTITIONS)),
        READ_PARTITIONS: int(
            spark.conf.get(READ_PARTITIONS, None) or default_parallelism
        ),
    }
    with materialized(batch, maxRecordsPerFile=ROWS_PER_TASK) as df:
        required_partitions = math.ceil(df.count() / ROWS_PER_TASK)
        try:
            for name, partitions in original_conf.items():
                spark.conf.set(name, max(partitions, required_partitions))
            yield df
        finally:
            for name, partitions in original_conf.items():
                spark.conf.set(name, partitions)


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, Warehouse], None],
    mode: str = "append",
    every: str | None = None,
    stateful: bool = True,
) -> None:
    """Process all data that has arrived since the last run with `write_batch`, then stop.

    If `every` is set (e.g. '1 minute'), keep running with that trigger interval instead. `write_batch` receives
    each micro-batch and its `Warehouse.for_batch` view.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Spark commits state once a batch is fully evaluated. Materializing makes that happen exactly once,
        # whether `write_batch` reads the batch several times or, on replay, not at all.
        with _materialized_batch(batch) if stateful else nullcontext(batch) as df:
            write_batch(df, warehouse.for_batch(batch_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with session_defaults(stream.sparkSession, STATE_SETTINGS):
        query = writer.start(checkpointLocation=f"{warehouse.root}/checkpoints/{name}")
    try:
        query.awaitTermination()
    finally:
        query.stop()
