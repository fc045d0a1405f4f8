from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from holdfast.llm.piece_model import PieceModel
from holdfast.llm.tokenizing import decoded
from tests.llm.support import (
    DOCUMENT_FIELDS,
    LABEL_FIELDS,
    random_text,
    make_df,
    with_clashing_columns,
)

FOOTER = "\nfirst shared line\nsecond shared line\nthird shared line"
# 'grobnak' is a made-up insult.
TOXIC = {
    doc_id: f"grobnak {random_text(doc_id, 40)} grobnak" for doc_id in range(100, 130)
}
CLEAN = {doc_id: random_text(doc_id, 60) for doc_id in range(100)}


def document(doc: int | None, text: str | None) -> tuple:
    return doc, text, "en", "web", None if text is None else len(text)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    texts = CLEAN | TOXIC | {1: CLEAN[1] + FOOTER, 2: CLEAN[2] + FOOTER}
    texts |= {200: texts[3] + " edited", 201: texts[1]}
    labels = [(doc_id, 1, int(doc_id in TOXIC)) for doc_id in range(0, 130, 2)]
    path = tmp_path_factory.mktemp("corpus")
    make_df(spark, map(document, texts, texts.values()), DOCUMENT_FIELDS).write.parquet(
        f"{path}/documents.parquet"
    )
    make_df(spark, labels, LABEL_FIELDS).write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_pipeline_applies_all_stages(spark, folder):
    rows = (
        corpus_pipeline.run(spark, folder)
        .select("doc_id", decoded(F.col("ids"), PieceModel.load()))
        .collect()
    )
    assert dict(rows) == CLEAN | {1: CLEAN[1] + FOOTER}
    assert len(rows) in (149, 150) and set(
        Counter(doc_id for doc_id, _ in rows).values()
    ) == {1, 2}


@pytest.mark.parametrize(
    "name, expected",
    [
        ("toxicity", [None, 1, 2, 3, 3, 4, 5]),
        ("line_dedup", [None, 1, 2, 3, 3, 5]),
        ("near_dedup", [None, 1, 2, 3, 5]),
        ("mixing", [None, None, 3, 3, 3, 3, 4, 4, 5]),
        ("sentencepiece", [None, 1, 2, 3, 3, 4, 5]),
    ],
)
def test_stages_handle_edge_cases_and_empty_input(spark, folder, name, expected):
    rows = [
        document(None, "no id"),
        (1, None, None, None, None),
        document(2, ""),
        *[document(3, FOOTER)] * 2,
    ]
    rows += [document(4, FOOTER), (5, random_text(5, 100_000), None, "zzz", None)]
    docs = with_clashing_columns(
        make_df(spark, rows, DOCUMENT_FIELDS), "toxic", "kept", "n_removed_lines", "ids"
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(spark, docs, folder)
    actual = result.orderBy("doc_id").collect()
    assert [row.doc_id for row in actual] == expected
    if name != "sentencepiece":
        assert result.dtypes == docs.dtypes and set(actual) <= set(docs.collect())
    assert stage(spark, docs.limit(0), folder).collect() == []
