from __future__ import annotations

import numpy as np
import pytest

from holdfast.llm import search
from holdfast.llm.jobs import read_corpus, search_embeddings
from holdfast.llm.search import top_inner_products
from tests.llm.support import make_df, with_clashing_columns
from tests.support import LARGE_DATA_SPARK_CONF, session_settings

FIELDS = "vec_id bigint, embedding array<long>"

_generator = np.random.default_rng(0)
_centres = _generator.standard_normal((20, 8)) * 999
VECTORS = {
    "lengths far apart": _generator.standard_normal((1500, 12))
    * 100
    * _generator.lognormal(0, 1.5, (1500, 1)),
    "tight clusters": _generator.choice(_centres, 1500)
    + _generator.normal(0, 30, (1500, 8)),
    "ties everywhere": _generator.integers(-1, 2, (1500, 3)),
    "products beyond 53 bits": 2**29 + _generator.integers(0, 3, (600, 4)),
}


def brute_force_search(
    vectors: np.ndarray, query_stride: int, k: int = 10
) -> list[tuple]:
    results = []
    for query_id in range(0, len(vectors), query_stride):
        scores = (vectors @ vectors[query_id]).tolist()
        top_k = sorted(
            (vec_id for vec_id in range(len(vectors)) if vec_id != query_id),
            key=lambda vec_id: -scores[vec_id],
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return results


def sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("vectors", VECTORS.values(), ids=VECTORS)
def test_small_blocks_and_buckets_match_brute_force(spark, monkeypatch, vectors):
    monkeypatch.setattr(search, "BUCKET_ROWS", 16)
    monkeypatch.setattr(search, "BLOCK_COMPONENTS", 600)
    vectors = vectors.astype(np.int64)
    df = make_df(spark, enumerate(vectors.tolist()), FIELDS)
    with session_settings(spark, LARGE_DATA_SPARK_CONF):
        assert sorted_rows(
            top_inner_products(df.filter("vec_id % 7 = 0"), df)
        ) == brute_force_search(vectors, 7)


def test_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [(0, [1.0, 2.0]), (1, [-3.0]), (1, [-3.0]), (2, []), (3, [0.0, 0.0])]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan"), 1.0]),
        (7, [float("-inf"), 1.0]),
        (None, [9.0, 9.0]),
    ]
    df = with_clashing_columns(
        make_df(
            spark, valid_rows + invalid_rows, "vec_id long, embedding array<double>"
        ),
        "score",
    )
    assert sorted_rows(top_inner_products(df.filter("vec_id NOT IN (1, 2)"), df)) == [
        *[(0, 1, 2, 0), (0, 2, 3, 0), (0, 3, 1, -3)],
        *[(3, 1, 0, 0), (3, 2, 1, 0), (3, 3, 2, 0)],
    ]
    assert sorted_rows(
        top_inner_products(df.filter("vec_id = 0"), df, 1, exclude_own_id=False)
    ) == [(0, 1, 0, 5)]


def test_empty_tables(spark):
    non_empty_df = make_df(spark, [(0, [1])], FIELDS)
    empty_df = make_df(spark, [], FIELDS)
    assert (
        top_inner_products(non_empty_df, empty_df).collect()
        == top_inner_products(empty_df, non_empty_df).collect()
        == []
    )


def test_raises_on_score_overflow(spark):
    df = make_df(spark, [(0, [2**40]), (1, [2**40])], FIELDS)
    with pytest.raises(OverflowError):
        top_inner_products(df, df)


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
    result = search_embeddings(spark, data_dir)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted_rows(result) == brute_force_search(
        np.floor(1024 * vectors).astype(np.int64), 100
    )
