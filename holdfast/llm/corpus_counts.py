"""Corpus-wide key counts for blocks of documents, without broadcasting or pruning the count table.

Each block sends its distinct keys and local counts to the shards that own them. A shard sums the counts from all
blocks and replies to each with the totals in request order. As a result, a hot key is shuffled once per block,
a message packs many keys into a few bytes each, and replies contain no keys.

A block writes to at most MAX_SHARDS shards; otherwise, on a very large corpus, messages would shrink to one key each.
With very many blocks, aggregation instead runs in two stages, with several relays per shard. A relay pre-aggregates
the messages of a subset of blocks and hash-partitions the sums into as many subshards as there are relays. At any
scale, a task therefore holds only a few blocks' worth of keys, and even the owner of the hottest key doesn't receive
a message from every block.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.arrays import mix64, lengths_to_offsets, run_offsets

# (shards, keys, counts): distinct keys sorted by shard, with one row of counts per key.
Request = tuple[np.ndarray, np.ndarray, np.ndarray]

MESSAGE_FIELDS = "block long, shard long, keys binary, counts binary"
REPLY_FIELDS = "block long, shard long, reply binary"
# A shard aggregates about this many per-block counts, or BLOCKS_PER_RELAY / MAX_SHARDS full blocks' worth.
SHARD_KEYS = 1_000_000
MAX_SHARDS, BLOCKS_PER_RELAY = 4_096, 16_384


def pack(values: np.ndarray) -> bytes:
    """Serialize integers as byte-shuffled, zstd-compressed 64-bit values."""
    byte_planes = values.astype("<u8").reshape(-1, 1).view(np.uint8).T.tobytes()
    return values.size.to_bytes(4, "little") + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def unpack(packed: bytes) -> np.ndarray:
    count = int.from_bytes(packed[:4], "little")
    byte_planes = np.frombuffer(pa.decompress(packed[4:], 8 * count, "zstd"), np.uint8)
    return np.ascontiguousarray(byte_planes.reshape(8, count).T).view("<i8").ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Pack keys with XOR delta encoding, which compresses well when the keys are sorted."""
    keys = keys.astype(np.uint64)
    return pack(keys ^ np.insert(keys, 0, 0)[:-1])


def unpack_keys(packed: bytes) -> np.ndarray:
    return np.bitwise_xor.accumulate(unpack(packed).view(np.uint64))


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition unsigned 64-bit hashes into shards, so sorted hashes give sorted shard ids."""
    return (((hashes >> np.uint64(32)) * np.uint64(n_shards)) >> np.uint64(32)).astype(
        np.min_scalar_type(n_shards)
    )


def build_messages(block: int, request: Request) -> pa.RecordBatch:
    """Serialize a block's request as one MESSAGE_FIELDS row per shard."""
    shards, keys, counts = request
    offsets = run_offsets(shards)
    shard_slices = [slice(start, stop) for start, stop in zip(offsets, offsets[1:])]
    return pa.record_batch(
        {
            "block": np.full(len(shard_slices), block),
            "shard": shards[offsets[:-1]].astype(np.int64),
            "keys": pa.array(
                [pack_keys(keys[shard_slice]) for shard_slice in shard_slices],
                pa.binary(),
            ),
            "counts": pa.array(
                [pack(counts[shard_slice]) for shard_slice in shard_slices], pa.binary()
            ),
        }
    )


def shard_count(spark: SparkSession, keys: float) -> int:
    """Return enough shards to hold `keys` requested keys and use every shuffle partition, capped at MAX_SHARDS."""
    return min(
        max(
            math.ceil(keys / SHARD_KEYS),
            2 * int(spark.conf.get("spark.sql.shuffle.partitions")),
        ),
        MAX_SHARDS,
    )


def relay_count(n_blocks: int) -> int:
    """Return the number of relays, and of subshards, per shard. 1 means the shard aggregates directly."""
    return max(math.ceil(n_blocks / BLOCKS_PER_RELAY), 1)


def aggregate_corpus_counts(
    messages_df: DataFrame,
    n_blocks: int,
    name: str,
    reply_fn: Callable[[np.ndarray, int], np.ndarray] = lambda totals, shard: totals,
) -> DataFrame:
    """Return one row per `block` that sent messages, with the corpus-wide totals of its keys in column `name`.

    Read that column with `decode_replies`. `n_blocks` is the number of such blocks. `reply_fn` can transform the
    totals of all keys in a subshard before they are returned. It also receives the subshard id, which is less
    than the number of shards times `relay_count(n_blocks)`.
    """
    n_relays = relay_count(n_blocks)

    def assign_subshards(messages: _ShardMessages) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted subshard ids of a relay's keys, and the indices that put the keys in that order."""
        subshards = messages.shard * n_relays + (
            mix64(messages.keys) % np.uint64(n_relays)
        ).view(np.int64)
        sort_order = np.argsort(subshards, kind="stable")
        return subshards[sort_order], sort_order

    def aggregate_shard(message_table: pa.Table) -> pa.Table:
        messages = _ShardMessages(message_table)
        return messages.answers(reply_fn(messages.totals(), messages.shard))

    def aggregate_relay(message_table: pa.Table) -> pa.Table:
        messages = _ShardMessages(message_table)
        subshards, sort_order = assign_subshards(messages)
        request = subshards, messages.keys[sort_order], messages.totals()[sort_order]
        return pa.Table.from_batches(
            [build_messages(message_table["relay"][0].as_py(), request)]
        )

    def route_replies(message_table: pa.Table, reply_table: pa.Table) -> pa.Table:
        messages = _ShardMessages(message_table)
        totals = decode_replies(
            reply_table.sort_by("shard")["reply"].to_pylist()
        ).reshape(len(messages.keys), -1)
        return messages.answers(totals[np.argsort(assign_subshards(messages)[1])])

    if n_relays == 1:
        replies_df = messages_df.groupBy("shard").applyInArrow(
            aggregate_shard, REPLY_FIELDS
        )
    else:
        relay_groups = messages_df.withColumn(
            "relay", F.pmod(F.xxhash64("block"), F.lit(n_relays))
        ).groupBy("shard", "relay")
        relay_replies_df = (
            relay_groups.applyInArrow(aggregate_relay, MESSAGE_FIELDS)
            .groupBy("shard")
            .applyInArrow(aggregate_shard, REPLY_FIELDS)
        )
        reply_groups = relay_replies_df.withColumn(
            "whole", F.expr(f"shard DIV {n_relays}")
        ).groupBy("whole", "block")
        replies_df = relay_groups.cogroup(reply_groups).applyInArrow(
            route_replies, REPLY_FIELDS
        )
    sorted_replies = F.sort_array(F.collect_list(F.struct("shard", "reply")))["reply"]
    # Hint a sort-merge join: the optimizer can't tell that these rows are large and might broadcast them.
    return replies_df.groupBy("block").agg(sorted_replies.alias(name)).hint("merge")


def decode_replies(parts: list[bytes] | None) -> np.ndarray:
    """Unpack and concatenate the shard replies for a block's keys, in request order."""
    return np.concatenate([np.empty(0, np.int64), *map(unpack, parts or [])])


class _ShardMessages:
    """The messages received by one shard, with their sorted distinct `keys`."""

    def __init__(self, message_table: pa.Table):
        self._received = message_table
        self.shard = message_table["shard"][0].as_py()
        keys = [unpack_keys(packed) for packed in message_table["keys"].to_pylist()]
        self._borders = lengths_to_offsets([len(message_keys) for message_keys in keys])
        self.keys, self._slots = np.unique(np.concatenate(keys), return_inverse=True)

    def totals(self) -> np.ndarray:
        counts = decode_replies(self._received["counts"].to_pylist()).reshape(
            len(self._slots), -1
        )
        return np.column_stack(
            [np.bincount(self._slots, column).astype(np.int64) for column in counts.T]
        )

    def answers(self, values_by_key: np.ndarray) -> pa.Table:
        packed = [
            pack(values_by_key[self._slots[start:stop]])
            for start, stop in zip(self._borders, self._borders[1:])
        ]
        return self._received.select(["block", "shard"]).append_column(
            "reply", pa.array(packed, pa.binary())
        )
