"""A stream's final result must not depend on micro-batch boundaries, arrival order, failures or restarts."""

from __future__ import annotations

from pathlib import Path

import pytest

from holdfast.catalog import JOBS
from holdfast.operators.scoring import ModelUnavailable
from holdfast.sources.storage import FileSystem
from holdfast.sources.tables import stream_table
from holdfast.streaming import merged_table, runner
from holdfast.streaming.serving import serve_requests
from tests.awkward_data import make_edge_case_rows
from tests.support import (
    assert_same_rows,
    at,
    index_by_key,
    make_csv,
    customer,
    make_delivery,
    month_start,
    payload,
    request,
    run_sql,
    score,
    make_scoring_run,
    subscriber,
)

STREAMED_TABLES = {
    "serve_requests": ["score_requests"],
    "stream_prediction_sink": ["score_requests"],
    "stream_request_drift": ["score_requests"],
    "stream_latest_risk": ["score_history"],
    "stream_label_join": ["score_history", "subscriber_months"],
    "stream_extract_intake": ["extract_files"],
    "stream_batch_quality": ["subscriber_months"],
}


def fail_after_first_commit(patch: pytest.MonkeyPatch) -> None:
    """Make a micro-batch fail after its first table commit, leaving any other table writes uncommitted."""
    original_write_text = FileSystem.write_text
    allowed_commits = iter([True])

    def write_text(fs, path, text):
        if next(allowed_commits, False):
            original_write_text(fs, path, text)
        raise OSError("made-up outage")

    patch.setattr(FileSystem, "write_text", write_text)


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_matches_batch_result_after_out_of_order_input_and_crash(
    spark, tables, warehouse, monkeypatch, job
):
    monkeypatch.setattr(merged_table, "MAX_PARTS", 2)
    rows_by_table = make_edge_case_rows()
    for name in rows_by_table.keys() - STREAMED_TABLES[job]:
        tables.add(name, rows_by_table[name])

    for batch_index in range(4):
        for name in STREAMED_TABLES[job]:
            tables.add(name, rows_by_table[name][batch_index::4])
        if batch_index == 2:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                Exception, match="made-up outage"
            ):
                fail_after_first_commit(patch)
                JOBS[job](spark, tables.path, warehouse.root)
        result_df = JOBS[job](spark, tables.path, warehouse.root)

    expected = run_sql(job, tables.path)
    assert_same_rows(result_df, expected)
    assert_same_rows(JOBS[job](spark, tables.path, warehouse.root), expected)


def test_large_batch_aggregation_uses_more_tasks_than_state_partitions(
    spark, tables, warehouse, monkeypatch
):
    monkeypatch.setattr(runner, "ROWS_PER_TASK", 100)
    original_partitions = spark.conf.get(runner.SHUFFLE_PARTITIONS)
    batch_fields = {"batch_month": month_start(1), "loaded_at": at(1)}
    tables.add("scoring_runs", [make_scoring_run()])
    for id_range in (range(600), range(400, 1400)):
        tables.add("score_history", [score(i, customer(i), i / 1400) for i in id_range])
        tables.add(
            "subscriber_months", [subscriber(i + 50, **batch_fields) for i in id_range]
        )
        result_df = JOBS["stream_label_join"](spark, tables.path, warehouse.root)
        counts_df = (
            spark.read.parquet(warehouse.location("score_evidence"))
            .groupBy("_metadata.file_path")
            .count()
        )
        assert max(row_count for _, row_count in counts_df.collect()) < 160
    assert_same_rows(result_df, run_sql("stream_label_join", tables.path))
    assert spark.conf.get(runner.SHUFFLE_PARTITIONS) == original_partitions


def test_large_batch_has_bounded_partition_sizes(spark, tables, warehouse, monkeypatch):
    monkeypatch.setattr(runner, "ROWS_PER_TASK", 100)
    tables.add("score_history", [score(i, customer(i), 0.5) for i in range(3000)])
    partition_sizes = []

    def record_partition_sizes(batch_df, _):
        counts_df = (
            batch_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        partition_sizes.extend(row_count for _, row_count in counts_df.collect())

    runner.run_stream(
        stream_table(spark, tables.path, "score_history"),
        warehouse,
        "portions",
        record_partition_sizes,
    )
    assert sum(partition_sizes) == 3000 and max(partition_sizes) <= 200


def test_invalid_requests_are_written_to_dead_letter_table(spark, tables, warehouse):
    bodies = [payload(), payload(tenure=99, note=1), "{"]
    tables.add(
        "score_requests",
        [request(request_id, body) for request_id, body in enumerate(bodies)] * 2,
    )
    assert serve_requests(spark, tables.path, warehouse.root).count() == 3
    assert index_by_key(warehouse.read("dead_letters"), "request_id") == {
        1: (1, bodies[1], [("tenure", "range"), ("note", "unknown")]),
        2: (2, "{", [("body", "malformed")]),
    }


def test_late_arriving_requests_are_not_dropped(spark, tables, warehouse):
    # Each request ID doubles as its event time in hours.
    for hours in ([1, 90_000], [1, 2, 90, 90_000, 90_001]):
        tables.add("score_requests", [request(hour, payload()) for hour in hours])
        responses_df = serve_requests(spark, tables.path, warehouse.root)
    assert sorted(row.request_id for row in responses_df.collect()) == [
        1,
        2,
        90,
        90_000,
        90_001,
    ]


@pytest.mark.parametrize("sink_first", [True, False])
def test_streaming_sink_and_batch_load_share_prediction_store(
    spark, tables, warehouse, sink_first
):
    tables.add("stored_predictions", [])
    tables.add("scoring_runs", [make_scoring_run()])
    tables.add(
        "score_history", [score(1, customer(1), 0.1), score(2, customer(2), 0.2)]
    )
    tables.add("score_requests", [request(5, payload(2)), request(6, payload(3))])
    for job in ("stream_prediction_sink", "persist_predictions")[
        :: 1 if sink_first else -1
    ]:
        JOBS[job](spark, tables.path, warehouse.root)

    # Delete the checkpoint's commit log so that Spark replays the micro-batch.
    for commit_file in Path(
        warehouse.root, "checkpoints", "prediction_sink", "commits"
    ).iterdir():
        commit_file.unlink()
    tables.add("score_requests", [request(1, payload(1)), request(2, payload(3))])
    streamed = index_by_key(
        JOBS["stream_prediction_sink"](spark, tables.path, warehouse.root),
        "customer_id",
    )
    stored = index_by_key(
        JOBS["persist_predictions"](spark, tables.path, warehouse.root), "customer_id"
    )
    assert [stored[customer(i)].origin == "streamed" for i in (1, 2, 3)] == [
        False,
        sink_first,
        True,
    ]
    assert len(stored) == 3 and all(None not in row for row in stored.values())
    assert streamed.keys() == {
        key for key, row in stored.items() if row.origin == "streamed"
    }
    assert (
        stored[customer(3)].predicted_at == streamed[customer(3)].predicted_at == at(3)
    )
    assert warehouse.read("store_verification").first().orphans == 0


def test_micro_batch_writes_only_changed_outcomes(spark, tables, warehouse):
    csv_a = make_csv([subscriber(1)])
    csv_b = make_csv([subscriber(2)])
    for batch in (
        [make_delivery(5, csv_a), make_delivery(6, csv_b)],
        [make_delivery(1, csv_a), make_delivery(7, "junk")],
    ):
        tables.add("extract_files", batch)
        JOBS["stream_extract_intake"](spark, tables.path, warehouse.root)
    first_batch_df = warehouse.for_batch(1).read("intake_outcomes")
    assert dict(first_batch_df.select("file_id", "outcome").collect()) == {
        5: "loaded",
        6: "loaded",
    }
    changes_df = spark.read.parquet(warehouse.location("intake_outcomes"))
    assert dict(changes_df.select("file_id", "outcome").collect()) == {
        1: "loaded",
        5: "duplicate",
        7: "rejected",
    }


def test_serving_does_not_start_without_a_model(spark, tables):
    tables.add("score_requests", [request(1, payload())])
    (tables.folder / "model_terms.parquet").unlink()
    with pytest.raises(ModelUnavailable):
        serve_requests(spark, tables.path)
