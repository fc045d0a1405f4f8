from __future__ import annotations

import numpy as np
import pytest

from holdfast.llm import embedding_dedup
from holdfast.llm.binary_codes import Quantizer
from holdfast.llm.embedding_dedup import embedding_duplicate_groups, plan_bands
from holdfast.llm.jobs import dedup_embeddings, read_corpus
from holdfast.operators import partitioning
from tests.llm.support import reference_components, make_df, with_clashing_columns
from tests.support import LARGE_DATA_SPARK_CONF, session_settings

FIELDS = "vec_id bigint, embedding array<float>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(
    unit_vectors: np.ndarray, cosines: np.ndarray | float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return (unit_vectors.T * cosines + orthogonal.T * np.sqrt(1 - cosines**2)).T


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = l2_normalize(vectors.astype(np.float32).astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = reference_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum(), min_id, vec_id == min_id)
        for vec_id, min_id in components.items()
    ]


@pytest.mark.parametrize(
    "dimensions, cosine", [(64, 0.9), (64, 0.0), (3, 0.9), (300, 0.5)]
)
def test_cosine_estimates_are_unbiased_and_match_standard_error(dimensions, cosine):
    rng, z_scores = np.random.default_rng(0), []
    for seed in range(20):
        vectors = l2_normalize(rng.standard_normal((200, dimensions)))
        quantizer = Quantizer.random(dimensions, seed)
        left, left_noise = quantizer.restore(*quantizer.encode(vectors), 0)
        right, right_noise = quantizer.restore(
            *quantizer.encode(make_vectors_at_cosine(vectors, cosine, rng)), 1
        )
        z_scores.extend(
            ((left * right).sum(axis=1) - cosine)
            / quantizer.standard_error(left_noise, right_noise, cosine)
        )
    assert np.mean(z_scores) == pytest.approx(0, abs=0.1)
    assert np.std(z_scores) == pytest.approx(1, abs=0.1)


def test_candidate_pair_fraction_decreases_with_table_size():
    shapes = [
        plan_bands(num_rows, 512, 0.9, 1e-5, 0).shape
        for num_rows in (100, 10**6, 10**9)
    ]
    fractions = [num_bands / 2**band_width for num_bands, band_width in shapes]
    assert fractions[0] == 1 and fractions[1] < 0.05 and fractions[2] < 0.001


def test_near_threshold_pairs_and_dense_cluster_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BUCKET_ROWS", 40)
    monkeypatch.setattr(embedding_dedup, "CHUNK_ROWS", 60)
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", -1)
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.standard_normal((400, 32)))
    neighbours = 7 * make_vectors_at_cosine(
        base_vectors, rng.uniform(0.895, 0.905, 400), rng
    )
    cluster = make_vectors_at_cosine(np.tile(base_vectors[0], (300, 1)), 0.95, rng)
    vectors = rng.permutation(
        np.concatenate(
            [base_vectors, neighbours, cluster, np.tile(cluster[0], (600, 1))]
        )
    )
    with session_settings(spark, LARGE_DATA_SPARK_CONF):
        actual = embedding_duplicate_groups(
            make_df(spark, enumerate(vectors.tolist()), FIELDS)
        ).collect()
    assert sorted(map(tuple, actual)) == brute_force_dedup(vectors)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (8, [1.0]),
        (9, [3e38, 0.0]),
        (9, [3e38, 0.0]),
        (10, [1e-44, 0.0]),
        (None, [1.0]),
    ]
    result = embedding_duplicate_groups(
        with_clashing_columns(make_df(spark, [*rows, (11, [-1.0])], FIELDS), "kept")
    )
    assert sorted(map(tuple, result.collect())) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(8)),
        *((vec_id, 2, 8, vec_id == 8) for vec_id in (8, 9, 10)),
        (11, 0, 11, True),
    ]


def test_handles_empty_input(spark):
    assert embedding_duplicate_groups(make_df(spark, [], FIELDS)).collect() == []


def test_job_matches_brute_force(spark, samples):
    data_dir = str(samples / "sf0.1")
    vectors = np.array(
        [
            row.embedding
            for row in read_corpus(spark, data_dir, "embeddings")
            .orderBy("vec_id")
            .collect()
        ]
    )
    assert sorted(
        map(tuple, dedup_embeddings(spark, data_dir).collect())
    ) == brute_force_dedup(vectors)
