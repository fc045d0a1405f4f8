from __future__ import annotations

import random
from collections import Counter

import pytest

from holdfast.llm import mixing
from holdfast.llm.jobs import mix_documents, build_training_mix
from holdfast.llm.mixing import mix_sources, allocate_budget
from tests.llm.support import random_text, make_df, with_clashing_columns, extract_words
from tests.support import LARGE_DATA_SPARK_CONF, index_by_key, session_settings

FIELDS = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = rng.choices(["a", "B", "é", "hot", None], [1, 3, 2, 6, 2], k=2000)
    return [
        (doc_id, random_text(doc_id, rng.randrange(40)), source)
        for doc_id, source in enumerate(sources)
    ]


def test_redistributes_excess_budget_until_no_source_exceeds_cap():
    targets = allocate_budget(
        300, {"a": 5, "b": 2, "c": 1, "d": 0}, {"a": 10, "b": 50, "c": 140, "d": 9}, 2
    )
    assert targets == {"a": 20, "b": 100, "c": 180, "d": 0}
    with pytest.raises(ValueError, match="weight"):
        allocate_budget(1, {}, {"a": 1}, 1)


def test_every_source_is_within_one_document_of_its_target(spark, rows):
    report = index_by_key(
        build_training_mix(make_df(spark, rows, FIELDS)).report(), "doc_id"
    )
    source_sizes, sampled_sizes = Counter(), Counter()
    for doc_id, text, source in rows:
        assert (
            report[doc_id].size == len(extract_words(text))
            and report[doc_id].taken <= 2 * report[doc_id].size
        )
        source_sizes[source] += report[doc_id].size
        sampled_sizes[source] += report[doc_id].taken
    targets = allocate_budget(
        1.5 * source_sizes.total(),
        {"B": 5, "a": 2, "hot": 1, "é": 5, None: 2},
        source_sizes,
        2,
    )
    assert {(row.source, row.source_size, row.target) for row in report.values()} == {
        (source, source_sizes[source], targets[source]) for source in source_sizes
    }
    assert all(
        abs(sampled_sizes[source] - targets[source]) < 40 for source in source_sizes
    )
    assert 0 <= 1.5 * source_sizes.total() - sampled_sizes.total() < 40


def test_every_prefix_of_mix_has_target_proportions(spark, rows):
    weights = {"a": 1, "B": 1, "é": 1, "hot": 4, None: 1}
    with session_settings(spark, LARGE_DATA_SPARK_CONF):
        mix = mix_sources(
            make_df(spark, rows, FIELDS), weights, budget_share=1.5, max_epochs=4
        )
        mixed_rows = mix.documents().collect()
        positions = sorted(row.position for row in mix.schedule.collect())
    cumulative_sizes = Counter()
    for row, position in zip(mixed_rows, positions, strict=True):
        assert position == cumulative_sizes.total()
        cumulative_sizes[row.source] += len(extract_words(row.text))
        assert all(
            abs(cumulative_sizes[source] - cumulative_sizes.total() * weight / 8) < 100
            for source, weight in weights.items()
        )


def test_sampling_depends_on_seed_but_not_partitioning(spark, rows):
    def sample_doc_ids(num_partitions: int, seed: int) -> list[int]:
        docs = make_df(spark, rows, FIELDS).repartition(num_partitions)
        mix = mix_sources(
            docs, lambda sources: dict.fromkeys(sources, 1), budget_share=0.3, seed=seed
        )
        return [row.doc_id for row in mix.documents().collect()]

    assert (
        sample_doc_ids(1, seed=1)
        == sample_doc_ids(7, seed=1)
        != sample_doc_ids(7, seed=2)
    )


def test_edge_case_rows(spark):
    edge_cases = [
        (1, None, "a"),
        (2, " \n", "a"),
        (3, "", "empty"),
        (None, "x y z", None),
        *[(4, "one two", "b")] * 2,
    ]
    docs = with_clashing_columns(
        make_df(spark, [*edge_cases, (5, "w " * 300_000, "c")], FIELDS)
    )
    mix = mix_sources(
        docs, lambda sources: dict.fromkeys(sources, 1), budget_share=2, max_epochs=2
    )
    report = [
        (row.doc_id, row.size, row.taken)
        for row in mix.report().orderBy("doc_id").collect()
    ]
    assert report == [
        (None, 2, 4),
        (1, 0, 0),
        (2, 0, 0),
        (3, 0, 0),
        (4, 2, 4),
        (4, 2, 4),
        (5, 300_000, 600_000),
    ]
    assert mix.documents().columns == docs.columns
    assert Counter(row.doc_id for row in mix.documents().collect()) == {
        None: 2,
        4: 4,
        5: 2,
    }


def test_heavily_duplicated_rows_are_sampled_individually(spark, rows, monkeypatch):
    monkeypatch.setattr(mixing, "REPEATS_PER_RUN", 300)
    duplicates = [
        (-1, random_text(0, 30), "crowd", f"crawl {i % 2}") for i in range(1000)
    ]
    docs = make_df(
        spark,
        [*((*row, None) for row in rows), *duplicates],
        f"{FIELDS}, origin string",
    )
    with session_settings(spark, LARGE_DATA_SPARK_CONF):
        mix = mix_sources(
            docs,
            lambda sources: dict.fromkeys(sources, 1),
            budget_share=0.5,
            max_epochs=2,
        )
        report = mix.report().collect()
        mixed_rows = mix.documents().collect()
    sampled_sizes, copies = Counter(), Counter()
    for row in report:
        sampled_sizes[row.source] += row.taken
        copies[row.doc_id] += row.copies
    assert len(report) == len(rows) + len(duplicates)
    assert max(abs(sampled_sizes[row.source] - row.target) for row in report) < 40
    assert Counter(row.doc_id for row in mixed_rows) == +copies
    assert len({row.origin for row in mixed_rows if row.source == "crowd"}) == 1


def test_empty_table(spark):
    mix = build_training_mix(make_df(spark, [], FIELDS))
    assert mix.report().collect() == mix.documents().collect() == []


def test_job_samples_150_percent_of_corpus_size(spark, samples):
    corpus_size, sampled_size = (
        mix_documents(spark, str(samples / "sf0.01"))
        .groupBy()
        .sum("size", "taken")
        .first()
    )
    assert sampled_size == pytest.approx(1.5 * corpus_size, rel=0.01)
