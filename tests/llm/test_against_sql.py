"""Check that the pairwise similarity jobs match their brute-force, all-pairs SQL queries."""

from __future__ import annotations

import numpy as np
import pytest

from holdfast.llm.embedding_dedup import EMBEDDING_GROUPS_SQL
from holdfast.llm.jobs import (
    dedup_documents,
    dedup_embeddings,
    read_corpus,
    search_embeddings,
)
from holdfast.llm.near_dedup import NEAR_DUPLICATE_GROUPS_SQL
from holdfast.llm.search import TOP_INNER_PRODUCTS_SQL
from tests.llm.support import documents, random_text, run_sql, make_df
from tests.support import assert_same_rows

parametrize_sql_jobs = pytest.mark.parametrize(
    "job, name, statement",
    [
        pytest.param(
            dedup_documents,
            "documents",
            NEAR_DUPLICATE_GROUPS_SQL,
            id="dedup_documents",
        ),
        pytest.param(
            dedup_embeddings, "embeddings", EMBEDDING_GROUPS_SQL, id="dedup_embeddings"
        ),
        pytest.param(
            search_embeddings,
            "embeddings",
            TOP_INNER_PRODUCTS_SQL,
            id="search_embeddings",
        ),
    ],
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write edge-case rows and transitive chains in which only close neighbours meet the similarity threshold."""
    path = tmp_path_factory.mktemp("pairs")
    words = random_text(0, 400).split()
    texts = [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "É",
        "é",
        "a b c d e",
        "a a a a a a a",
        "A a a a a",
    ]
    # Each text has 70 shingles, so a ten-word offset gives a Jaccard similarity of exactly 0.75.
    texts += [
        " ".join(words[start : start + 74])
        for start in (30, 10, 20, 0, 41, 51, 200, 211)
    ]
    documents(spark, texts).write.parquet(f"{path}/documents.parquet")

    vectors = [
        [1.0],
        None,
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [],
        [-0.0004, -2.0],
    ]
    vectors += [
        [np.cos(angle), np.sin(angle)]
        for angle in (0.9, 0.45, 0.45, 0.0, 1.352, 1.8, 3.0, 3.0)
    ]
    rows = [(50 * index, vector) for index, vector in enumerate(vectors)]
    make_df(spark, rows, "vec_id bigint, embedding array<float>").write.parquet(
        f"{path}/embeddings.parquet"
    )
    return str(path)


@parametrize_sql_jobs
def test_matches_sql_on_sample_data(spark, samples, job, name, statement):
    data_dir = str(samples / "sf0.01")
    assert_same_rows(
        job(spark, data_dir),
        run_sql(statement, **{name: read_corpus(spark, data_dir, name)}),
    )


@parametrize_sql_jobs
def test_matches_sql_on_edge_cases_and_transitive_chains(
    spark, folder, job, name, statement
):
    assert_same_rows(
        job(spark, folder),
        run_sql(statement, **{name: read_corpus(spark, folder, name)}),
    )
