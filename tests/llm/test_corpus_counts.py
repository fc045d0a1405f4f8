from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import corpus_counts
from holdfast.llm.arrays import mix64
from holdfast.llm.corpus_counts import (
    build_messages,
    decode_replies,
    shard_count,
    assign_shards,
)

BLOCK_KEYS = 200


@pytest.mark.parametrize("blocks", [8, 64])
def test_messages_per_block_and_keys_per_partition_stay_bounded(
    spark, monkeypatch, blocks
):
    monkeypatch.setattr(corpus_counts, "SHARD_KEYS", BLOCK_KEYS)
    monkeypatch.setattr(corpus_counts, "MAX_SHARDS", 4)
    monkeypatch.setattr(corpus_counts, "BLOCKS_PER_RELAY", 8)
    # One hot key appears in every block, and adjacent blocks share half of their other keys.
    keys = [
        np.sort(mix64(np.append(0, 100 * block + np.arange(1, BLOCK_KEYS))))
        for block in range(blocks)
    ]
    num_shards = shard_count(spark, blocks * BLOCK_KEYS)
    counts = np.ones(BLOCK_KEYS, np.int64)
    messages = pa.Table.from_batches(
        build_messages(
            block, (assign_shards(block_keys, num_shards), block_keys, counts)
        )
        for block, block_keys in enumerate(keys)
    )
    assert len(messages) == 4 * blocks

    def with_partition_size(totals: np.ndarray, part: int) -> np.ndarray:
        return np.column_stack([totals, np.full(len(totals), len(totals))])

    replies = dict(
        corpus_counts.aggregate_corpus_counts(
            spark.createDataFrame(messages), blocks, "totals", with_partition_size
        ).collect()
    )
    expected = Counter(np.concatenate(keys).tolist())
    for block, block_keys in enumerate(keys):
        totals, partition_sizes = decode_replies(replies[block]).reshape(-1, 2).T
        assert totals.tolist() == [expected[key] for key in block_keys.tolist()]
        assert partition_sizes.max() <= 2 * BLOCK_KEYS
