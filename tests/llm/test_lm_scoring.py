from __future__ import annotations

from math import log2

import numpy as np
import pytest

from holdfast.llm import corpus_counts, lm_scoring
from holdfast.llm.corpus_counts import pack, unpack
from holdfast.llm.jobs import read_corpus, score_documents
from holdfast.llm.lm_scoring import (
    CROSS_ENTROPY_DIFFERENCE_SQL,
    cross_entropy_difference,
)
from tests.llm.support import (
    documents,
    random_text,
    run_sql,
    make_df,
    with_clashing_columns,
)
from tests.support import (
    LARGE_DATA_SPARK_CONF,
    assert_same_rows,
    index_by_key,
    session_settings,
)


@pytest.mark.parametrize("numbers", [[], [0], [-1, 2**63 - 1, -(2**63), 7]])
def test_pack_unpack_round_trip(numbers):
    assert unpack(pack(np.array(numbers, np.int64))).tolist() == numbers


def test_scores_match_hand_computed_values(spark):
    docs = documents(spark, ["a", "A", "a", "b"])
    actual = index_by_key(
        cross_entropy_difference(docs, docs.filter("doc_id < 2")), "doc_id"
    )[2]
    # The target corpus has 'a' and the end token twice each; every document is 'a' followed by the end token.
    target_entropy = -(log2(0.3 + 0.7 * 2 / 6) + log2(0.3 + 0.7 * 3 / 6)) / 2
    # The background corpus, excluding the scored row, adds the out-of-vocabulary 'b' and a third end token.
    background_entropy = (
        -(log2(0.3 * 2 / 3 + 0.7 * 2 / 8) + log2(0.3 + 0.7 * 4 / 8)) / 2
    )
    assert tuple(actual) == pytest.approx(
        (2, 2, target_entropy, background_entropy, target_entropy - background_entropy)
    )


@pytest.mark.parametrize("blocks_per_relay", [4, 1000])
def test_edge_case_texts_in_many_small_blocks_match_sql(
    spark, monkeypatch, blocks_per_relay
):
    monkeypatch.setattr(corpus_counts, "BLOCKS_PER_RELAY", blocks_per_relay)
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(corpus_counts, "SHARD_KEYS", 2000)
    texts = [
        random_text(doc_id % 250, doc_id % 50, 40 + 10 * (doc_id % 3))
        for doc_id in range(300)
    ]
    docs = documents(
        spark,
        [*texts, None, "", " \t", "É é É", "x" * 999, random_text(1, 100_000, 9000)],
    )
    labels = docs.selectExpr("doc_id", "int(doc_id % 3 = 0) AS quality", "0 AS toxic")
    with session_settings(spark, LARGE_DATA_SPARK_CONF):
        target = with_clashing_columns(labels.filter("quality = 1"))
        actual = cross_entropy_difference(with_clashing_columns(docs, "score"), target)
        assert_same_rows(
            actual, run_sql(CROSS_ENTROPY_DIFFERENCE_SQL, documents=docs, labels=labels)
        )


def test_unlabelled_in_domain_texts_score_lowest(spark):
    docs = documents(
        spark,
        [random_text(doc_id, 80, 30 if doc_id % 2 else 300) for doc_id in range(200)],
    )
    scored = cross_entropy_difference(
        docs, docs.filter("doc_id < 100 AND doc_id % 2 = 1")
    ).filter("doc_id >= 100")
    assert [row.doc_id % 2 for row in scored.orderBy("score").collect()] == [1] * 50 + [
        0
    ] * 50


def test_null_ids_duplicate_rows_and_empty_target(spark):
    docs = make_df(
        spark,
        [(None, "a b"), (1, "a b"), (1, "a b"), (2, None)],
        "doc_id long, text string",
    )
    actual = cross_entropy_difference(docs, docs.limit(0)).orderBy("doc_id").collect()
    assert [(row.doc_id, row.n_tokens) for row in actual] == [
        (None, 3),
        (1, 3),
        (1, 3),
        (2, 0),
    ]
    assert (
        actual[0].score == actual[1].score == actual[2].score
        and actual[3].score is None
    )


def test_ignores_null_duplicate_and_unmatched_target_ids(spark):
    docs = make_df(
        spark,
        [(None, "b a"), (1, "a b"), (2, "a c"), *[(3, "b a")] * 600],
        "doc_id long, text string",
    )
    clean_ids, dirty_ids = (
        [(doc_id,) for doc_id in ids] for ids in ([1, 3], [1, 1, 3, 3, None, 99])
    )
    expected, actual = (
        cross_entropy_difference(docs, make_df(spark, ids, "doc_id long"))
        for ids in (clean_ids, dirty_ids)
    )
    assert_same_rows(actual, expected.toArrow())


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_scores_are_null_when_corpus_has_no_tokens(spark, texts):
    actual = cross_entropy_difference(documents(spark, texts), documents(spark, texts))
    assert [row.score for row in actual.collect()] == [None] * len(texts)


def test_job_matches_sql(spark, samples):
    data_dir = str(samples / "sf0.001")
    tables = {
        name: read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    }
    assert_same_rows(
        score_documents(spark, data_dir),
        run_sql(CROSS_ENTROPY_DIFFERENCE_SQL, **tables),
    )
