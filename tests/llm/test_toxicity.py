from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm.jobs import read_corpus, with_toxicity
from holdfast.llm.toxicity import fit_chain, with_probabilities
from tests.llm.support import (
    CLASHING_NAMES,
    documents,
    random_text,
    make_df,
    with_clashing_columns,
)
from tests.support import index_by_key

CATEGORIES = ["insult", "threat", "toxic"]
LABEL_FIELDS = "doc_id bigint, insult int, threat int, toxic int"
# Synthetic placeholders for insults and threats.
INSULTS = ["grobnak", "snarfle", "dwimp"]
THREATS = ["krazzle", "thwomp"]


def example(doc: int) -> tuple[str, tuple]:
    rng = random.Random(doc)
    words = [
        "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 5)))
        for _ in range(20 + doc % 80)
    ]
    is_insult = rng.random() < 0.15
    is_threat = rng.random() < 0.1
    words += rng.choices(INSULTS, k=3 * is_insult) + rng.choices(
        THREATS, k=3 * is_threat
    )
    return " ".join(rng.sample(words, len(words))), (
        doc,
        int(is_insult),
        int(is_threat),
        int(is_insult or is_threat),
    )


@pytest.fixture(scope="module")
def chain(spark):
    texts, labels = zip(*map(example, range(800)))
    edge_cases = [
        labels[0],
        (None, 1, 1, 1),
        (800, None, None, None),
        (801, 0, None, 0),
        (9999, 1, 1, 1),
    ]
    docs = with_clashing_columns(
        documents(spark, [*texts, "unlabelled", None]), "toxic"
    )
    return fit_chain(
        docs,
        with_clashing_columns(make_df(spark, [*labels, *edge_cases], LABEL_FIELDS)),
        CATEGORIES,
        max_rows=600,
    )


def test_predicts_every_category_on_unseen_texts(spark, chain):
    texts, labels = zip(*map(example, range(1000, 1400)))
    actual = index_by_key(with_probabilities(documents(spark, texts), chain), "doc_id")
    predicted = [
        [actual[doc_id][f"p_{category}"] >= 0.5 for category in CATEGORIES]
        for doc_id in range(400)
    ]
    assert (np.array(predicted) == np.array(labels)[:, 1:]).mean(axis=0).min() >= 0.99


def test_later_classifiers_use_earlier_predictions(chain):
    assert [len(classifier.chain_weights) for classifier in chain.links] == [0, 1, 2]
    assert (chain.links[2].chain_weights > 2).all()


def test_overfitted_classifier_gets_low_chain_weight(spark):
    rng = random.Random(0)
    random_labels = [int(rng.random() < 0.05) for _ in range(500)]
    texts = [
        " ".join(
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(80)
        )
        for _ in random_labels
    ]
    labels = make_df(
        spark,
        [(doc_id, label, label) for doc_id, label in enumerate(random_labels)],
        "doc_id long, a int, b int",
    )
    first, second = fit_chain(documents(spark, texts), labels, ["a", "b"]).links
    assert first.cue_weights.max() > 10 and second.chain_weights[0] < 2


def fit_with_extra_documents(spark, extra_texts: list[str], **fit_kwargs):
    texts, labels = zip(*map(example, range(800)))
    labels += tuple((800 + i, 1, 0, 1) for i in range(len(extra_texts)))
    return fit_chain(
        documents(spark, [*texts, *extra_texts]),
        make_df(spark, labels, LABEL_FIELDS),
        ["toxic"],
        **fit_kwargs,
    )


def test_exact_and_near_duplicates_do_not_displace_other_features(spark):
    duplicate_text = random_text(1, 700) + " grobnak" * 20
    chain = fit_with_extra_documents(
        spark,
        [duplicate_text] * 1000
        + [f"{duplicate_text} {random_text(seed, 3)}" for seed in range(400)],
    )
    texts, labels = zip(*map(example, range(1000, 1400)))
    predicted = chain.probabilities(pa.array(texts))[:, 0] >= 0.5
    assert (predicted == np.array(labels)[:, 3]).mean() >= 0.99
    assert len(chain.cues) > 700


def test_training_sample_is_deduplicated(spark):
    baseline, with_duplicates = (
        fit_with_extra_documents(
            spark, [random_text(1, 50) + " grobnak"] * n, max_rows=600
        )
        for n in (1, 3000)
    )
    assert np.array_equal(baseline.cues, with_duplicates.cues)
    assert np.array_equal(
        baseline.links[0].cue_weights, with_duplicates.links[0].cue_weights
    )


@pytest.mark.parametrize("before", [0, 370, 10_000, 20_000])
def test_detects_short_toxic_passage_anywhere_in_long_clean_text(chain, before):
    clean_words = " ".join(
        text for text, label in map(example, range(2000, 2600)) if not label[3]
    ).split()[:20_000]
    mixed_words = [*clean_words[:before], *INSULTS * 8, *clean_words[before:]]
    probs = chain.probabilities(
        pa.array(
            [" ".join(clean_words), "", " ".join(mixed_words), " ".join(clean_words)]
        )
    )
    assert (probs[:, 2] >= 0.5).tolist() == [False, False, True, False]


def test_edge_case_texts(spark, chain):
    toxic_suffix_text = example(3000)[0] * 300 + " snarfle dwimp" * 2000
    texts = [
        None,
        "",
        "€ 😀",
        "“GROBNAK”, ¡snarfle! dwimp…",
        "“GROBNAK”, ¡snarfle! dwimp…",
        toxic_suffix_text,
    ]
    actual = index_by_key(
        with_probabilities(
            with_clashing_columns(documents(spark, texts), "p_toxic"), chain
        ),
        "doc_id",
    )
    assert [actual[doc_id].p_toxic >= 0.5 for doc_id in range(6)] == [False] * 3 + [
        True
    ] * 3
    assert (
        actual[0].p_toxic == actual[1].p_toxic
        and actual[3].p_toxic == actual[4].p_toxic
    )
    assert {actual[0][name] for name in CLASHING_NAMES} == {"mine"}


def test_predicts_zero_toxicity_without_training_data(spark):
    chain = fit_chain(
        documents(spark, []), make_df(spark, [], LABEL_FIELDS), CATEGORIES
    )
    assert with_probabilities(documents(spark, ["grobnak"]), chain).first().p_toxic == 0
    assert with_probabilities(documents(spark, []), chain).collect() == []


def test_job_settings_are_accurate_on_held_out_labels(spark, samples):
    docs, labels = (
        read_corpus(spark, str(samples / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    predictions = with_toxicity(docs, labels.filter("doc_id % 4 <> 0"))
    ground_truth = labels.filter("doc_id % 4 = 0").selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    confusion_matrix = {
        (label, pred): n
        for label, pred, n in predictions.join(ground_truth, "doc_id")
        .groupBy("truth", "toxic")
        .count()
        .collect()
    }
    assert confusion_matrix.get((True, False), 0) <= 0.05 * confusion_matrix[True, True]
    assert (
        confusion_matrix.get((False, True), 0) <= 0.005 * confusion_matrix[False, False]
    )
