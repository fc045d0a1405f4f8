from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.llm.jobs import identify_languages, read_corpus
from holdfast.llm.language_id import (
    design_codewords,
    fit_language_identifier,
    with_language,
)
from tests.llm.support import CLASHING_NAMES, documents, make_df, with_clashing_columns
from tests.support import index_by_key, get_physical_plan

FIELDS = "doc_id bigint, text string, lang string"
# Nine synthetic languages, each with its own syllables; the last uses the Greek alphabet.
ALPHABETS = {
    **{f"l{i}": "abcdefghiklmnoprstué" for i in range(8)},
    "l8": "αβγδεζηθικλμ",
}


def make_language_text(lang: str, num_words: int, seed: int) -> str:
    syllable_rng = random.Random(lang)
    text_rng = random.Random(seed)
    syllables = ["".join(syllable_rng.choices(ALPHABETS[lang], k=2)) for _ in range(25)]
    return " ".join(
        "".join(text_rng.choices(syllables, k=text_rng.randint(1, 3)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (
            doc_id,
            make_language_text(f"l{doc_id % 9}", 5 + doc_id % 60, doc_id),
            f"l{doc_id % 9}",
        )
        for doc_id in range(900)
    ]
    edge_cases = [
        (None, "", "l0"),
        (1000, None, "silent"),
        (1001, "words without a language", None),
        rows[0],
    ]
    return fit_language_identifier(
        with_clashing_columns(make_df(spark, rows + edge_cases, FIELDS)),
        rows_per_language=60,
    )


@pytest.mark.parametrize(
    "languages, distance", [(2, 1), (4, 4), (5, 8), (9, 13), (100, 19)]
)
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    codewords = design_codewords(languages, seed=0)
    assert (
        min((a != b).sum() for i, a in enumerate(codewords) for b in codewords[:i])
        >= distance
    )
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_identifies_unseen_texts_despite_flipped_bits(spark, identifier):
    docs = documents(
        spark,
        [
            make_language_text(f"l{doc_id % 9}", 30, 5000 + doc_id).upper()
            for doc_id in range(180)
        ],
    )
    flips = np.where(np.arange(len(identifier.slopes)) < 3, -1, 1)
    corrupted = replace(
        identifier,
        slopes=identifier.slopes * flips,
        intercepts=identifier.intercepts * flips,
    )
    assert identifier.languages == tuple(ALPHABETS)
    for model in (identifier, corrupted):
        assert all(
            row.lang_pred == f"l{row.doc_id % 9}"
            for row in with_language(docs, model).collect()
        )


def test_midpoint_between_codewords_is_ambiguous(identifier):
    codeword_probs, midpoint_probs = identifier.decode(
        4.0 * np.array([identifier.codewords[0], identifier.codewords[:2].mean(axis=0)])
    )
    assert (
        codeword_probs[0] > 0.99
        and 0.3 < midpoint_probs[0] < 0.7
        and 0.3 < midpoint_probs[1] < 0.7
    )


def test_edge_case_texts(spark, identifier):
    mostly_l1_text = (
        make_language_text("l0", 2_000, 0) + " " + make_language_text("l1", 200_000, 0)
    )
    docs = with_clashing_columns(
        documents(spark, [None, "", "12 + 3 € 😀", "中", mostly_l1_text]), "score"
    )
    actual = index_by_key(with_language(docs, identifier), "doc_id")
    assert {
        (actual[doc_id].lang_pred, actual[doc_id].score, actual[doc_id].ambiguous)
        for doc_id in range(3)
    } == {("und", 0, True)}
    assert actual[3].lang_pred in ALPHABETS and actual[3].ambiguous
    assert (actual[4].lang_pred, actual[4].ambiguous) == ("l1", False) and 0.9 < actual[
        4
    ].score <= 1
    assert {actual[4][name] for name in CLASHING_NAMES} == {"mine"}


def test_predictions_are_independent_of_adjacent_rows(spark, identifier):
    texts = [make_language_text(f"l{doc_id % 9}", 1, doc_id) for doc_id in range(30)]
    actual = index_by_key(
        with_language(documents(spark, texts + texts[::-1]), identifier), "doc_id"
    )
    assert [actual[doc_id].score for doc_id in range(30)] == pytest.approx(
        [actual[59 - doc_id].score for doc_id in range(30)]
    )


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0)), ([(1, "some words", "only")], ("only", 1))]
)
def test_fit_with_zero_or_one_language(spark, rows, expected):
    identifier = fit_language_identifier(make_df(spark, rows, FIELDS))
    assert (
        with_language(documents(spark, ["text"]), identifier)
        .select("lang_pred", "score")
        .first()
        == expected
    )
    assert with_language(documents(spark, []), identifier).collect() == []


def test_job_is_accurate_on_held_out_documents(spark, samples):
    data_dir = str(samples / "sf0.01")
    result = identify_languages(spark, data_dir)
    held_out = result.filter("held_out").join(
        read_corpus(spark, data_dir, "documents"), "doc_id"
    )
    assert held_out.agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] >= 0.98
    assert "Exchange" not in get_physical_plan(result)
