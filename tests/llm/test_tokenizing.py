from __future__ import annotations

import os
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from holdfast.llm.jobs import read_corpus, tokenize_documents
from holdfast.llm.piece_model import DEFAULT_MODEL, PieceModel
from holdfast.llm.tokenizing import decoded, with_pieces
from tests.llm.support import (
    CLASHING_NAMES,
    documents,
    random_text,
    make_df,
    with_clashing_columns,
)
from tests.support import index_by_key, get_physical_plan

BASE_MODEL_PROTO = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
# The same vocabulary with SentencePiece's compiled NFKC rules, with and without whitespace collapsing.
_NFKC_RULES = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
MODELS = {
    "plain": BASE_MODEL_PROTO,
    "nfkc": BASE_MODEL_PROTO + _NFKC_RULES + b"\x1a\x04\x18\x01\x20\x00",
}
MODELS["nfkc squeezed"] = BASE_MODEL_PROTO + _NFKC_RULES + b"\x1a\x04\x18\x01\x20\x01"

EDGE_CASE_STRINGS = [*" \t\n\0\x01 　​▁eaẹ́́¨ﬁ㎏ｶﾞ😀ꙮ�각", "  ", "<s>", "the", "ﷺ"]
texts = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.characters(codec="utf-8")).map(
        "".join
    ),
    min_size=1,
)


@pytest.mark.parametrize("serialized", MODELS.values(), ids=MODELS)
def test_ids_spans_and_decoded_text_match_sentencepiece(serialized):
    model = PieceModel(serialized)
    reference = SentencePieceProcessor(model_proto=serialized)

    @settings(max_examples=300, deadline=None, database=None)
    @given(texts)
    def assert_matches_reference(batch: list[str]) -> None:
        ids, starts, ends, offsets = model.encode(pa.array(batch))
        for text, start, stop in zip(batch, offsets, offsets[1:]):
            expected = reference.encode_as_offset_mapping(text, return_bytes=True)
            assert ids[start:stop].tolist() == expected["ids"] == reference.encode(text)
            assert (
                list(zip(starts[start:stop].tolist(), ends[start:stop].tolist()))
                == expected["offsets"]
            )
        assert model.decode(ids, offsets).to_pylist() == [
            reference.decode(reference.encode(text)) for text in batch
        ]

    assert_matches_reference()


def test_spans_refer_to_unnormalized_text(spark):
    text = "  the   ﬁne Ｃａｆé "
    row = with_pieces(
        documents(spark, [text]), PieceModel(MODELS["nfkc squeezed"]), round_trip=True
    ).first()
    span_texts = [
        text.encode()[start:end].decode() for start, end in zip(row.starts, row.ends)
    ]
    assert row.decoded == "the fine Café"
    assert span_texts[:2] == ["the", "   ﬁne"] and "".join(span_texts) == text.strip()


def test_edge_case_texts_round_trip(spark):
    model = PieceModel.load()
    edge_cases = [
        None,
        "",
        " ",
        "a\0b\r\n",
        "ꙮ😀",
        "same",
        "same",
        random_text(0, 200_000),
    ]
    encoded = with_pieces(
        with_clashing_columns(documents(spark, edge_cases), "ids"), model
    )
    actual = index_by_key(
        encoded.withColumn("back", decoded(F.col("ids"), model)), "doc_id"
    )
    assert [actual[doc_id].back for doc_id in range(len(edge_cases))] == [
        text or "" for text in edge_cases
    ]
    assert actual[0].ids == actual[0].starts == [] and actual[7].ends[-1] == len(
        edge_cases[7]
    )
    assert {actual[0][name] for name in CLASHING_NAMES} == {"mine"}


def test_null_token_ids_and_empty_table(spark):
    model = PieceModel.load()
    ids_df = make_df(spark, [(None,), ([None],)], "ids array<int>")
    assert [
        row[0] for row in ids_df.select(decoded(F.col("ids"), model)).collect()
    ] == ["", ""]
    assert with_pieces(documents(spark, []), model).collect() == []
    assert with_pieces(documents(spark, [None]), model, round_trip=True).first()[
        2:
    ] == ([], [], [], "")


def test_job_matches_sentencepiece(spark, samples):
    data_dir = str(samples / "sf0.01")
    reference = SentencePieceProcessor(model_proto=BASE_MODEL_PROTO)
    result = tokenize_documents(spark, data_dir)
    actual = index_by_key(result, "doc_id")
    for doc in read_corpus(spark, data_dir, "documents").collect():
        ids = reference.encode(doc.text)
        digests = [
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), reference.decode(ids))
        ]
        assert tuple(actual[doc.doc_id]) == (
            doc.doc_id,
            len(ids),
            *digests,
            len(doc.text.encode()),
        )
    assert "Exchange" not in get_physical_plan(result)
