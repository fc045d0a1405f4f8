"""Near-duplicate embedding detection: find candidates with binary codes, then verify with exact cosine similarity."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.hashing import DEFAULT_SEED, row_fingerprint
from holdfast.llm.arrays import (
    binary_array_to_matrix,
    matrix_to_binary_array,
    list_array_to_matrix,
    to_list_array,
    run_offsets,
)
from holdfast.llm.binary_codes import Quantizer
from holdfast.llm.components import (
    connected_components,
    label_components,
    with_canonical_ids,
)
from holdfast.llm.side_tables import materialize_compacted
from holdfast.llm.tiles import ALONE, LEFT, RIGHT, iter_tiles, map_tiles, with_tiles
from holdfast.llm.vectors import FINITE_VECTORS_SQL, is_finite
from holdfast.operators.partitioning import lookup_join
from holdfast.sources.storage import materialize

CODE_FIELDS = "id long, copies long, vector {vector}, code binary, factors binary, keys array<long>"
TILE_ASSIGNMENT_FIELDS = "tile long, side int, band int, id long"
MATCH_RESULT_FIELDS = "id long, links long, component long"

# Band width is chosen to keep the mean bucket size within BUCKET_ROWS. Buckets larger than CHUNK_ROWS are tiled.
BUCKET_ROWS = 512
CHUNK_ROWS = 768

# Brute-force DuckDB reference query for the default settings, over the `embeddings` table.
EMBEDDING_GROUPS_SQL = f"""
WITH RECURSIVE usable AS MATERIALIZED (FROM ({FINITE_VECTORS_SQL}) WHERE len([x FOR x IN vector IF x <> 0]) > 0),
links AS MATERIALIZED (
    SELECT ours.vec_id, theirs.vec_id AS other FROM usable ours JOIN usable theirs ON ours.vec_id <> theirs.vec_id
    WHERE list_cosine_similarity(ours.vector, theirs.vector) >= 0.9
),
reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION SELECT other, origin FROM reached JOIN links USING (vec_id) WHERE origin < other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(origin) AS component_id, vec_id = component_id AS kept
FROM reached GROUP BY vec_id
"""


def embedding_duplicate_groups(
    embeddings: DataFrame,
    threshold: float = 0.9,
    miss_rate: float = 1e-5,
    sigmas: float = 5.0,
    seed: int = DEFAULT_SEED,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Group near-duplicates by linking vectors whose double-precision cosine similarity is at least `threshold`.

    Returns one row per integer id with `n_links` (number of direct neighbors), `component_id` (smallest id in the
    connected component) and `kept` (whether the id equals `component_id`). Null vectors, zero vectors and vectors
    with a null or non-finite element have no links. Shorter vectors are zero-padded. Rows with a null id are
    dropped, and duplicate ids resolve to the maximum valid vector. Other columns are ignored.

    Identical vectors are deduplicated first. Binary codes are then bucketed by LSH banding, with enough bands that a
    pair at the threshold is missed with probability at most `miss_rate`, regardless of table size. Within a bucket,
    a pair is pruned if its estimated similarity is more than `sigmas` standard errors below the threshold. Vectors
    are fetched for exact verification only for the remaining pairs. Tasks emit counts and spanning edges rather
    than all matching pairs.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1")
    vector = F.col(vector_col)
    valid = F.when(is_finite(vector) & F.exists(vector, lambda x: x != 0), vector)
    inputs = embeddings.select(
        F.col(id_col).cast("long").alias("id"), valid.alias("vector")
    ).filter("id IS NOT NULL")
    hash_cols = dict(zip(("hash_a", "hash_b"), row_fingerprint([F.col("vector")])))
    vectors = materialize(
        inputs.groupBy("id").agg(F.max("vector").alias("vector")).withColumns(hash_cols)
    )
    canonicalized = with_canonical_ids(
        vectors.filter("vector IS NOT NULL"), list(hash_cols)
    )
    distinct_vectors = canonicalized.filter("id = original").select(
        "id", "copies", "vector"
    )

    count, dimensions = distinct_vectors.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    quantizer = Quantizer.random(dimensions or 1, seed)
    matcher = _Matcher(
        quantizer,
        plan_bands(count, 2 * quantizer.bits, threshold, miss_rate, seed),
        threshold,
        sigmas,
    )
    encoded = materialize(
        distinct_vectors.mapInArrow(
            matcher.encode, CODE_FIELDS.format(**dict(distinct_vectors.dtypes))
        )
    )
    candidates = map_tiles(
        _assign_codes_to_tiles(encoded), matcher.screen, TILE_ASSIGNMENT_FIELDS
    )
    matches = materialize_compacted(
        map_tiles(
            candidates.join(encoded.drop("keys"), "id"),
            matcher.confirm,
            MATCH_RESULT_FIELDS,
        )
    )

    link_counts = matches.groupBy("id").agg(F.sum("links").alias("links"))
    linked = link_counts.join(
        connected_components(matches.select("id", "component")), "id", "left"
    )
    by_canonical_id = materialize_compacted(linked.withColumnRenamed("id", "original"))
    joined = lookup_join(
        canonicalized.drop("vector"), by_canonical_id, ["original"], "left"
    )
    component = F.coalesce("component", "original", "id")
    return joined.unionByName(
        vectors.filter("vector IS NULL").select("id"), allowMissingColumns=True
    ).select(
        F.col("id").alias(id_col),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )


def plan_bands(
    rows: int, code_bits: int, threshold: float, miss_rate: float, seed: int
) -> np.ndarray:
    """Return the code bit indices sampled by each LSH band, one band per row."""
    band_width = math.ceil(math.log2(max(rows / BUCKET_ROWS, 1)))
    # Each bit differs with probability angle / pi. Given the Hamming distance, bands collide independently.
    p_flip = math.acos(threshold) / math.pi
    distances = np.arange(code_bits + 1)
    log_binomials = np.concatenate(
        [[0], np.cumsum(np.log(distances[:0:-1] / distances[1:]))]
    )
    distance_pmf = np.exp(
        log_binomials
        + distances * math.log(p_flip)
        + (code_bits - distances) * math.log1p(-p_flip)
    )
    p_band_miss = 1 - (1 - distances / code_bits) ** band_width
    num_bands = 1
    while distance_pmf @ p_band_miss**num_bands > miss_rate:
        num_bands += 1
    return np.random.default_rng(seed).integers(code_bits, size=(num_bands, band_width))


def _assign_codes_to_tiles(encoded: DataFrame) -> DataFrame:
    banded = encoded.select(
        "id", "code", "factors", F.posexplode("keys").alias("band", "key")
    )
    buckets = banded.groupBy("band", "key").agg(
        F.ceil(F.count("*") / CHUNK_ROWS).alias("chunks")
    )
    joined = lookup_join(
        banded,
        materialize_compacted(buckets.filter("chunks > 1")),
        ["band", "key"],
        "left",
    )
    num_chunks = F.coalesce("chunks", F.lit(1))
    tiled = with_tiles(
        joined,
        F.struct("band", "key"),
        F.pmod(F.xxhash64("id"), num_chunks),
        num_chunks,
    )
    return tiled.drop("key", "chunks")


@dataclass(frozen=True)
class _Matcher:
    """Executor-side logic for encoding vectors, screening candidates and verifying matches."""

    quantizer: Quantizer
    bands: np.ndarray
    threshold: float
    sigmas: float

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.Table.from_batches([batch]).to_batches(CHUNK_ROWS):
                vectors, norms = self._vectors(chunk["vector"])
                bits, factors = self.quantizer.encode(vectors / norms[:, None])
                keys = to_list_array(
                    self._keys(bits).ravel(),
                    np.arange(len(chunk) + 1) * len(self.bands),
                )
                code_cols = [
                    matrix_to_binary_array(np.packbits(bits, axis=1)),
                    matrix_to_binary_array(factors),
                    keys,
                ]
                yield pa.record_batch(
                    [*chunk.columns, *code_cols],
                    [*chunk.column_names, "code", "factors", "keys"],
                )

    def screen(self, tiles: pa.Table) -> Iterator[pa.RecordBatch]:
        """Yield the tile assignments of rows in a candidate pair, whose vectors are needed for verification."""
        masks = [
            np.isin(np.arange(len(tile)), np.concatenate(self._undecided(tile)))
            for tile in iter_tiles(tiles)
        ]
        yield from tiles.select(["tile", "side", "band", "id"]).filter(
            np.concatenate(masks)
        ).to_batches()

    def confirm(self, tiles: pa.Table) -> Iterator[pa.RecordBatch]:
        """Verify candidates and yield each matched vector's link count and smallest connected id within each tile."""
        for tile in iter_tiles(tiles):
            left, right = self._undecided(tile)
            (vectors, norms), dot_products = self._vectors(tile["vector"]), np.empty(
                len(left)
            )
            for start, stop in pairwise(run_offsets(left)):
                dot_products[start:stop] = (
                    vectors[right[start:stop]] @ vectors[left[start]]
                )
            is_match = dot_products / (norms[left] * norms[right]) >= self.threshold
            left, right = left[is_match], right[is_match]
            ids = tile["id"].to_numpy()
            copies = tile["copies"].to_numpy()
            links = np.bincount(left, copies[right], len(tile)) + np.bincount(
                right, copies[left], len(tile)
            )
            root_ids = ids[label_components(len(tile), left, right)]
            yield pa.record_batch(
                {"id": ids, "links": links.astype(np.int64), "component": root_ids}
            ).filter(links > 0)

    def _vectors(
        self, column: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the vectors and their norms, scaled by powers of two to avoid overflow without losing precision."""
        vectors = list_array_to_matrix(column, self.quantizer.dimensions).astype(
            np.float64
        )
        scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
        return scaled, np.linalg.norm(scaled, axis=1)

    def _keys(self, bits: np.ndarray) -> np.ndarray:
        return bits[:, self.bands] @ (1 << np.arange(self.bands.shape[1]))

    def _undecided(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return row index pairs whose upper confidence bound reaches the threshold and that share no earlier band."""
        side = tile["side"].to_numpy()
        left_rows = np.flatnonzero(side != RIGHT)
        right_rows = np.flatnonzero(side != LEFT)
        bits = np.unpackbits(binary_array_to_matrix(tile["code"], np.uint8), axis=1)
        factors = binary_array_to_matrix(tile["factors"], np.float32)
        left_decoded, left_noise = self.quantizer.restore(bits, factors, 0)
        right_decoded, right_noise = self.quantizer.restore(bits, factors, 1)

        def compute_cutoff(noise_a: np.ndarray, noise_b: np.ndarray) -> np.ndarray:
            return self.threshold - self.sigmas * self.quantizer.standard_error(
                noise_a, noise_b, self.threshold
            )

        estimates = (left_decoded[left_rows] @ right_decoded[right_rows].T).ravel()
        pair_idx = np.flatnonzero(
            estimates >= compute_cutoff(left_noise.max(), right_noise.max())
        )
        left = left_rows[pair_idx // max(len(right_rows), 1)]
        right = right_rows[pair_idx % max(len(right_rows), 1)]
        is_candidate = estimates[pair_idx] >= compute_cutoff(
            left_noise[left], right_noise[right]
        )
        is_candidate &= (side[left] != ALONE) | (left < right)
        left = left[is_candidate]
        right = right[is_candidate]
        if len(left):
            for keys in self._keys(bits).T[: tile["band"][0].as_py()]:
                keys_differ = keys[left] != keys[right]
                left = left[keys_differ]
                right = right[keys_differ]
        return left, right
