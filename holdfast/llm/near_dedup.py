"""Near-duplicate detection using LSH banding on SetSketch registers, with exact verification on the texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    binary_array_to_matrix,
    matrix_to_binary_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_offsets,
)
from holdfast.llm.components import (
    EDGE_FIELDS,
    connected_components,
    to_star_edges,
    with_canonical_ids,
)
from holdfast.llm.frames import text_batch_slices
from holdfast.llm.set_sketch import JaccardEstimate, sketch_sets
from holdfast.llm.side_tables import materialize_compacted
from holdfast.llm.tiles import ALONE, iter_tiles, map_tiles, iter_tile_pairs, with_tiles
from holdfast.llm.words import word_hashes
from holdfast.operators.partitioning import lookup_join
from holdfast.sources.storage import materialize

SKETCH_FIELDS = "id long, n_shingles long, sum_a long, sum_b long, registers binary"
TILE_ASSIGNMENT_FIELDS = "tile long, side int, band int, id long, component long"
TILE_ASSIGNMENT_COLUMNS = ["tile", "side", "band", "id", "component"]

# A document's weight is its shingle count plus ROW_WEIGHT, which bounds both a chunk's text size and its row count.
ROW_WEIGHT = 1_000
CHUNK_WEIGHT = 500_000

# DuckDB reference query for the default settings. Compares all pairs in `documents` that share a shingle.
NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
sets AS MATERIALIZED (
    SELECT doc_id,
        list_distinct([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS members
    FROM split WHERE len(words) > 0
),
shingles AS (SELECT doc_id, len(members) AS size, unnest(members) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT ours.doc_id, theirs.doc_id AS other FROM shingles ours JOIN shingles theirs USING (shingle)
    GROUP BY ours.doc_id, theirs.doc_id, ours.size, theirs.size
    HAVING 100 * count(*) >= 75 * (ours.size + theirs.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other
)
SELECT doc_id, coalesce(max(len(members)), 0) AS n_shingles, min(origin) AS component_id, doc_id = component_id AS kept
FROM reached LEFT JOIN sets USING (doc_id) GROUP BY doc_id
"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of `words`-word shingles have a Jaccard similarity of at least
    `percent`. A pair is a candidate if all `rows` registers match in any of the `bands`. It is pruned without an
    exact comparison if its estimated similarity is `sigmas` standard errors below the threshold. With the defaults,
    the false negative rate for pairs exactly at the threshold is 1 in 100,000.
    """

    words: int = 5
    percent: int = 75
    bands: int = 32
    rows: int = 4
    sigmas: float = 4.5


def near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns each row's id, `n_shingles`, `component_id` (the smallest id in its component) and `kept` (whether the
    row has that id).

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than the shingle size yields one
    shingle. Rows with no words, a null text or a null id match nothing and are kept. Rows with the same integer id
    form one node with the edges of all their texts. Other columns are ignored.

    Identical shingle sets are deduplicated first. Each document is then compared within a bounded group around the
    document it shares the most bands with, which connects large clusters in linear time. Finally, all pairs that
    share a band but are still in different components are compared in tiles. Buckets are never truncated and pairs
    are never shuffled.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
    )
    sketches = materialize(
        texts.mapInArrow(
            lambda batches: _compute_sketches(batches, config), SKETCH_FIELDS
        )
    )
    is_eligible = F.col("id").isNotNull() & (F.col("n_shingles") > 0)
    canonicalized = materialize(
        with_canonical_ids(sketches.filter(is_eligible), ["sum_a", "sum_b"]).drop(
            "sum_a", "sum_b"
        )
    )
    unique_sketches = canonicalized.filter("id = original").select(
        "id", "n_shingles", "registers"
    )

    def find_verified_edges(assignments: DataFrame) -> DataFrame:
        tiled_texts = lookup_join(texts, materialize_compacted(assignments), ["id"])
        return materialize_compacted(
            map_tiles(
                tiled_texts,
                lambda tiles: _verify_candidate_pairs(tiles, config),
                EDGE_FIELDS,
            )
        )

    members = _bucket_members(unique_sketches, config)
    initial_components = connected_components(
        find_verified_edges(_assign_tiles_by_leader(members))
    )
    tiled_sketches = _assign_tiles_across_components(members, initial_components).join(
        unique_sketches, "id"
    )
    candidates = map_tiles(
        tiled_sketches,
        lambda tiles: _filter_candidate_rows(tiles, config),
        TILE_ASSIGNMENT_FIELDS,
    )
    components = connected_components(
        find_verified_edges(candidates).unionByName(initial_components)
    )

    labelled = lookup_join(
        canonicalized.drop("registers"),
        components.withColumnRenamed("id", "original"),
        ["original"],
        "left",
    )
    component = F.coalesce("component", "original", "id")
    return labelled.unionByName(
        sketches.filter(~is_eligible), allowMissingColumns=True
    ).select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def _bucket_members(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per document and `band` for each non-singleton `bucket`, with its smallest id as `leader`."""
    band_bytes, band = 2 * config.rows, F.col("band")
    banded = sketches.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(config.bands - 1)))
    ).select(
        "id",
        "band",
        F.xxhash64(
            band, F.substring("registers", band * band_bytes + 1, band_bytes)
        ).alias("bucket"),
        (F.col("n_shingles") + ROW_WEIGHT).alias("weight"),
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("id").alias("leader"), F.count("*").alias("members")
    )
    return materialize(
        lookup_join(
            banded,
            materialize_compacted(buckets.filter("members > 1").drop("members")),
            ["bucket"],
        )
    )


def _chunk_count(weight: Column) -> Column:
    return F.ceil(weight / CHUNK_WEIGHT)


def _assign_tiles_by_leader(members: DataFrame) -> DataFrame:
    """Assign each document to one tile with its most frequent bucket leader and a chunk of that leader's followers."""
    leader_counts = (
        members.filter("id <> leader").groupBy("id", "weight", "leader").count()
    )
    top_leader = F.min(F.struct(-F.col("count"), "leader"))["leader"]
    followers = materialize_compacted(
        leader_counts.groupBy("id", "weight").agg(top_leader.alias("leader"))
    )
    leaders = materialize_compacted(
        followers.groupBy("leader").agg(_chunk_count(F.sum("weight")).alias("chunks"))
    )
    follower_chunks = lookup_join(followers, leaders, ["leader"]).select(
        "id", "leader", F.pmod(F.xxhash64("id"), "chunks").alias("chunk")
    )
    leader_chunks = leaders.selectExpr(
        "leader AS id", "leader", "explode(sequence(0L, chunks - 1)) AS chunk"
    )
    tile_columns = {
        "tile": F.xxhash64("leader", "chunk"),
        "side": F.lit(ALONE),
        "band": F.lit(0),
        "component": F.col("id"),
    }
    return (
        follower_chunks.unionByName(leader_chunks)
        .withColumns(tile_columns)
        .select(TILE_ASSIGNMENT_COLUMNS)
    )


def _assign_tiles_across_components(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Tile the buckets that span multiple components, skipping pairs within each bucket's largest component."""
    labelled = lookup_join(members, components, ["id"], "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    component_weights = labelled.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    mixed_buckets = materialize_compacted(
        component_weights.groupBy("bucket")
        .agg(
            F.max(F.struct("weight", "component"))["component"].alias("largest"),
            _chunk_count(F.max("weight")).alias("largest_chunks"),
            _chunk_count(F.sum("weight") - F.max("weight")).alias("other_chunks"),
        )
        .filter("other_chunks > 0")
    )
    in_largest = F.col("component") == F.col("largest")
    largest_chunks = F.col("largest_chunks")
    other_chunks = F.col("other_chunks")
    id_hash = F.xxhash64("id")
    chunk = F.when(
        in_largest, other_chunks + F.pmod(id_hash, largest_chunks)
    ).otherwise(F.pmod(id_hash, other_chunks))
    num_partners = F.when(in_largest, other_chunks).otherwise(
        other_chunks + largest_chunks
    )
    return with_tiles(
        lookup_join(labelled, mixed_buckets, ["bucket"]),
        F.col("bucket"),
        chunk,
        num_partners,
    ).select(TILE_ASSIGNMENT_COLUMNS)


def _build_shingles(
    words: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one shingle per row, and each text's row offset. Short texts are zero-padded."""
    lengths = np.diff(offsets)
    padded_offsets = lengths_to_offsets(np.maximum(lengths, shingle_size))
    padded = np.zeros(padded_offsets[-1], words.dtype)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = words
    shingle_counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    return sliding_window_view(padded, shingle_size)[
        concat_ranges(padded_offsets[:-1], shingle_counts)
    ], lengths_to_offsets(shingle_counts)


def _summarize_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, config: SimilarityConfig
) -> list[np.ndarray]:
    """Return the size, two identifying checksums and the sketch of each text's shingle set."""
    multipliers = mix64(np.arange(config.words)) | np.uint64(1)
    summaries = []
    for batch_slice in text_batch_slices(texts):
        shingles, offsets = _build_shingles(
            *word_hashes(texts[batch_slice]), config.words
        )
        hashes = mix64(shingles @ multipliers)
        for start, stop in zip(offsets, offsets[1:]):
            hashes[start:stop].sort()
        run_starts = run_offsets(hashes, offsets)[:-1]
        unique_hashes, offsets = hashes[run_starts], np.searchsorted(
            run_starts, offsets
        )
        checksums = (
            row_sums(values, offsets).view(np.int64)
            for values in (unique_hashes, mix64(unique_hashes))
        )
        summaries.append(
            (
                np.diff(offsets),
                *checksums,
                sketch_sets(unique_hashes, offsets, config.bands * config.rows),
            )
        )
    return [np.concatenate(arrays) for arrays in zip(*summaries)]


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sum_a, sum_b, registers = _summarize_shingle_sets(batch["text"], config)
        summary = {
            "n_shingles": sizes,
            "sum_a": sum_a,
            "sum_b": sum_b,
            "registers": matrix_to_binary_array(registers),
        }
        yield pa.record_batch({"id": batch["id"], **summary})


def _find_candidate_pairs(
    tiles: pa.Table,
    components: np.ndarray,
    sizes: np.ndarray,
    registers: np.ndarray,
    config: SimilarityConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of cross-component row pairs that pass the size and sketch filters, most similar first.

    A pair that matches in an earlier band than its tile's is skipped, because that band handles it.
    """
    bands = tiles["band"].to_numpy()
    for left, right in iter_tile_pairs(tiles):
        min_sizes = np.minimum(sizes[left], sizes[right])
        max_sizes = np.maximum(sizes[left], sizes[right])
        is_eligible = (components[left] != components[right]) & (
            100 * min_sizes >= config.percent * max_sizes
        )
        if not is_eligible.any():
            continue
        left = left[is_eligible]
        right = right[is_eligible]
        left_registers = registers[left]
        right_registers = registers[right]
        estimate = JaccardEstimate(
            left_registers, right_registers, sizes[left], sizes[right]
        )
        candidates = np.flatnonzero(
            estimate.may_reach(config.percent / 100, config.sigmas)
        )
        band_matches = (
            (left_registers[candidates] == right_registers[candidates])
            .reshape(-1, config.bands, config.rows)
            .all(axis=2)
        )
        deduplicated = candidates[
            band_matches.argmax(axis=1) >= bands[left[candidates]]
        ]
        ranked = deduplicated[np.argsort(-estimate.similarity()[deduplicated])]
        yield left[ranked], right[ranked]


def _filter_candidate_rows(
    tiles: pa.Table, config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the tile assignments of rows in a candidate pair, whose texts are needed for verification."""
    sketches = tiles["n_shingles"].to_numpy(), binary_array_to_matrix(
        tiles["registers"], np.uint16
    )
    is_candidate = np.zeros(len(tiles), bool)
    for left, right in _find_candidate_pairs(
        tiles, tiles["component"].to_numpy(), *sketches, config
    ):
        is_candidate[left] = is_candidate[right] = True
    yield from tiles.select(TILE_ASSIGNMENT_COLUMNS).filter(is_candidate).to_batches()


def _exact_shingle_sets(texts: pa.ChunkedArray, shingle_size: int) -> list[np.ndarray]:
    """Return each text's shingle set, dictionary-encoded rather than hashed to rule out collisions."""
    vocabulary: dict[bytes, int] = {}
    word_ids = [
        np.array(
            [
                vocabulary.setdefault(word, len(vocabulary) + 1)
                for word in text.lower().split()
            ],
            np.int32,
        )
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]
    shingles, offsets = _build_shingles(
        np.concatenate(word_ids),
        lengths_to_offsets([len(words) for words in word_ids]),
        shingle_size,
    )
    packed = pa.Array.from_buffers(
        pa.binary(4 * shingle_size),
        len(shingles),
        [None, pa.py_buffer(shingles.tobytes())],
    )
    codes = packed.dictionary_encode().indices.to_numpy().astype(np.intp)
    return [np.unique(codes[start:stop]) for start, stop in zip(offsets, offsets[1:])]


def _verify_candidate_pairs(
    tiles: pa.Table, config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs by exact Jaccard similarity and yield edges between the components they connect."""
    sizes, _, _, registers = _summarize_shingle_sets(tiles["text"], config)
    merged_components, start = [], 0
    for tile in iter_tiles(tiles):
        tile_slice = slice(start, start := start + len(tile))
        merged_components.append(
            _merge_components(tile, sizes[tile_slice], registers[tile_slice], config)
        )
    yield to_star_edges(
        tiles["component"].to_numpy(), np.concatenate(merged_components)
    )


def _merge_components(
    tile: pa.Table, sizes: np.ndarray, registers: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Merge a tile's components by comparing exact shingle sets, skipping pairs that are already connected."""

    @cache
    def get_sets_and_mask() -> tuple[list[np.ndarray], np.ndarray]:
        return _exact_shingle_sets(tile["text"], config.words), np.zeros(
            sizes.sum(), bool
        )

    components = tile["component"].to_numpy().copy()
    for left_rows, right_rows in _find_candidate_pairs(
        tile, components, np.maximum(sizes, 1), registers, config
    ):
        for left, right in zip(left_rows.tolist(), right_rows.tolist()):
            if components[left] == components[right]:
                continue
            sets, mask = get_sets_and_mask()
            mask[sets[left]] = True
            intersection_size = np.count_nonzero(mask[sets[right]])
            mask[sets[left]] = False
            if intersection_size and 100 * intersection_size >= config.percent * (
                len(sets[left]) + len(sets[right]) - intersection_size
            ):
                components[components == components[right]] = components[left]
    return components
