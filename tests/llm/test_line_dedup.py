from __future__ import annotations

import random

from holdfast.llm.jobs import dedup_lines, read_corpus
from holdfast.llm.line_dedup import DEDUPLICATED_LINES_SQL, remove_repeated_lines
from tests.llm.support import (
    CLASHING_NAMES,
    documents,
    run_sql,
    make_df,
    with_clashing_columns,
)
from tests.support import (
    LARGE_DATA_SPARK_CONF,
    assert_same_rows,
    index_by_key,
    get_physical_plan,
    session_settings,
)

RESULT_COLUMNS = ["doc_id", "text", "n_removed_lines"]


def test_removes_later_occurrences_and_merges_overlapping_windows(spark):
    texts = [
        "a\nb\nc\nd",
        "x\na\nb\nc\nd\ny\na\nb",
        "a\nb\nc\nd",
        "r\nr\nr\nr\nr",
        "k\n a\r\n\nb\nc\t\n",
    ]
    actual = index_by_key(remove_repeated_lines(documents(spark, texts)), "doc_id")
    assert [actual[doc_id].text for doc_id in range(5)] == [
        texts[0],
        "x\ny\na\nb",
        "",
        "r",
        "k\n",
    ]
    assert [tuple(span) for span in actual[1].removed_spans] == [(1, 4)]
    assert [actual[doc_id].n_removed_lines for doc_id in range(5)] == [0, 4, 4, 4, 4]


def test_random_and_edge_case_texts_match_sql(spark):
    rng = random.Random(0)
    lines = ["", " ", "a", "a\r", "A", "b", "c", "é", "d d", "e"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(300)]
    docs = documents(spark, [*texts, None, "", "\n\n\n\n", "\n\n\n\n"])
    with session_settings(spark, LARGE_DATA_SPARK_CONF):
        assert_same_rows(
            remove_repeated_lines(docs).select(RESULT_COLUMNS),
            run_sql(DEDUPLICATED_LINES_SQL, documents=docs),
        )


def test_job_matches_sql_without_python_udfs(spark, samples):
    data_dir = str(samples / "sf0.01")
    result = dedup_lines(spark, data_dir)
    assert_same_rows(
        result,
        run_sql(
            DEDUPLICATED_LINES_SQL, documents=read_corpus(spark, data_dir, "documents")
        ),
    )
    assert "Python" not in get_physical_plan(result)


def test_window_shared_by_all_documents_is_kept_once(spark):
    actual = remove_repeated_lines(
        documents(spark, [f"own {n}\nall\nrights\nreserved" for n in range(3000)])
    )
    assert [row.doc_id for row in actual.filter("n_removed_lines <> 3").collect()] == [
        0
    ]


def test_removes_duplicates_at_end_of_long_document(spark):
    lines = [f"line {i}" for i in range(100_000)]
    actual = index_by_key(
        remove_repeated_lines(
            documents(spark, ["\n".join(lines[-3:]), "\n".join(lines)])
        ),
        "doc_id",
    )
    assert actual[1].text == "\n".join(lines[:-3])


def test_null_ids_sort_first_and_duplicate_rows_get_same_result(spark):
    rows = [(None, "a\nb\nc"), (1, "a\nb\nc\nd"), (2, "x\ny\nz"), (2, "x\ny\nz")]
    actual = (
        remove_repeated_lines(make_df(spark, rows, "doc_id long, text string"))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == ["a\nb\nc", "d", "x\ny\nz", "x\ny\nz"]


def test_other_columns_pass_through(spark):
    docs = with_clashing_columns(documents(spark, ["a\nb\nc"] * 2), "n_removed_lines")
    actual = index_by_key(remove_repeated_lines(docs), "doc_id")[1]
    assert (actual.text, actual.n_removed_lines) == ("", 3)
    assert {actual[name] for name in CLASHING_NAMES} == {"mine"}


def test_empty_table(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
