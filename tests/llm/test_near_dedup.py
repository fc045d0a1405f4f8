from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from holdfast.llm import near_dedup
from holdfast.llm.arrays import mix64
from holdfast.llm.jobs import dedup_documents, read_corpus
from holdfast.llm.near_dedup import near_duplicate_groups
from holdfast.llm.set_sketch import JaccardEstimate, merge, sketch_sets
from holdfast.operators import partitioning
from tests.llm.support import (
    documents,
    random_text,
    reference_components,
    make_df,
    with_clashing_columns,
)
from tests.support import LARGE_DATA_SPARK_CONF, session_settings


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_dedup(texts: dict[int, str | None]) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(shingle_sets, 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 100 * n >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in reference_components(shingle_sets, edges).items()
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{seed}"
    return " ".join(words)


def sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def sketch_range(start: int, stop: int) -> np.ndarray:
    return sketch_sets(mix64(np.arange(start, stop)), np.array([0, stop - start]), 128)


def test_merged_sketches_equal_sketch_of_union():
    assert np.array_equal(
        merge(sketch_range(0, 700), sketch_range(400, 1000)), sketch_range(0, 1000)
    )
    assert np.array_equal(
        merge(sketch_range(0, 0), sketch_range(0, 3)), sketch_range(0, 3)
    )


@pytest.mark.parametrize(
    "left_only, both, right_only",
    [(50, 300, 50), (0, 300, 100), (150, 100, 150), (200, 0, 200)],
)
def test_joint_estimate_approximates_jaccard_similarity(left_only, both, right_only):
    starts = np.arange(200) * 1000
    left = np.concatenate(
        [sketch_range(start, start + left_only + both) for start in starts]
    )
    right = np.concatenate(
        [sketch_range(start + left_only, start + 400) for start in starts]
    )
    estimate = JaccardEstimate(
        left, right, np.full(200, left_only + both), np.full(200, both + right_only)
    )
    assert estimate.similarity().mean() == pytest.approx(both / 400, abs=0.01)
    assert set(estimate.may_reach(0.75, 4.5)) == {both == 300}


def test_edge_case_texts_and_threshold_boundary(spark):
    words = random_text(1, 104).split()
    long_text = random_text(2, 150_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "one two three",
        "É a",
        "é a",
        "a b",
        "a b",
        "x " * 9,
    ]
    texts += [
        "x " * 5,
        "x " * 4,
        " ".join(words),
        " ".join(words[:79]),
        " ".join(words[26:]),
        long_text,
        long_text + " end",
    ]
    actual = sorted_rows(
        near_duplicate_groups(with_clashing_columns(documents(spark, texts), "kept"))
    )
    assert actual == brute_force_dedup(dict(enumerate(texts)))
    assert [row[2] for row in actual[14:]] == [14, 14, 16, 17, 17]


def test_loose_cluster_matches_brute_force_with_small_tiles_and_no_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "CHUNK_WEIGHT", 20_000)
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", -1)
    base_text = random_text(3, 150)
    chain_words = random_text(4, 400).split()
    texts = [
        apply_random_edits(base_text, 2 + seed % 5, seed) for seed in range(300)
    ] + [random_text(5, 30)] * 600
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    random.Random(0).shuffle(texts)
    with session_settings(spark, LARGE_DATA_SPARK_CONF):
        assert sorted_rows(
            near_duplicate_groups(documents(spark, texts))
        ) == brute_force_dedup(dict(enumerate(texts)))


def test_null_and_duplicate_ids(spark):
    text_a = random_text(1, 50)
    text_b = random_text(2, 50)
    rows = [
        (None, text_a),
        (1, text_a),
        (1, text_a),
        (2, text_a + " more"),
        (2, text_b),
        (2, None),
        (3, text_b + " more"),
    ]
    actual = near_duplicate_groups(
        make_df(spark, rows, "doc_id long, text string")
    ).orderBy("doc_id", "n_shingles")
    assert [(row.component_id, row.kept) for row in actual.collect()] == [
        (None, True),
        *[(1, True)] * 2,
        (2, True),
        *[(1, False)] * 3,
    ]


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, samples):
    data_dir = str(samples / "sf0.01")
    texts = dict(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    assert sorted_rows(dedup_documents(spark, data_dir)) == brute_force_dedup(texts)
