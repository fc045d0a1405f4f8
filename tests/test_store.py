from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from holdfast.operators import store
from holdfast.plans.inputs import monthly_features, production_model
from holdfast.plans.store import jobs
from holdfast.sources import jdbc
from holdfast.sources.digests import digest
from holdfast.sources.storage import FileSystem
from holdfast.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    index_by_key,
    customer,
    run_sql,
    score,
    make_scoring_run,
)


@pytest.mark.parametrize(
    "load", [jobs.persist_predictions, jobs.upsert_predictions, jobs.register_sources]
)
def test_load_is_idempotent(spark, awkward, warehouse, load):
    assert digest(load(spark, awkward, warehouse.root)) == digest(
        load(spark, awkward, warehouse.root)
    )
    assert len(index_by_key(warehouse.read(jobs.SOURCES), "source_sha256")) == 5


def test_load_writes_rejected_rows_and_verification_report(spark, awkward, warehouse):
    loaded_df = jobs.persist_predictions(spark, awkward, warehouse.root)
    assert_same_rows(
        warehouse.read(jobs.REJECTS), run_sql("prediction_rejects", awkward)
    )
    report = warehouse.read("store_verification").first()
    assert report.predictions == report.customers == loaded_df.count()


@pytest.mark.parametrize(
    ("load", "expected"),
    [(jobs.persist_predictions, "0.500001"), (jobs.upsert_predictions, "0.900000")],
)
def test_failed_load_leaves_store_unchanged_and_can_be_retried(
    spark, tables, warehouse, load, expected
):
    tables.add("stored_predictions", [])
    tables.add("scoring_runs", [make_scoring_run()])
    tables.add("score_history", [score(1, customer(1), 0.5000005)])
    before = load(spark, tables.path, warehouse.root).collect()

    tables.add(
        "score_history", [score(2, customer(1), 0.9), score(3, customer(2), 0.1)]
    )
    original_write_text = FileSystem.write_text

    def fail_on_store_commit(fs, path, text):
        if f"/{jobs.STORE}/" in path:
            raise OSError("made-up outage")
        original_write_text(fs, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileSystem, "write_text", fail_on_store_commit)
        load(spark, tables.path, warehouse.root)
    assert warehouse.read(jobs.STORE).collect() == before

    after = dict(
        load(spark, tables.path, warehouse.root)
        .select("customer_id", "churn_prob")
        .collect()
    )
    assert after == {customer(1): Decimal(expected), customer(2): Decimal("0.1")}


def test_duplicate_key_is_reported_as_violation(spark, awkward):
    row_df = read_table(spark, awkward, "stored_predictions").filter(
        "source_sha256 = 'a' AND churn_class = 'Yes'"
    )
    assert store.violations(row_df, row_df).isEmpty()
    assert {
        tuple(row.reasons)
        for row in store.violations(row_df.union(row_df), row_df).collect()
    } == {("key",)}


def test_jdbc_export_inserts_missing_sources_before_missing_predictions(
    spark, awkward, monkeypatch
):
    predictions_df = read_table(spark, awkward, "stored_predictions")
    sources_df = store.source_files(read_table(spark, awkward, "scoring_runs"))
    # Mock a partially populated target database with DataFrames.
    database = {
        "prediction_store": predictions_df.filter("churn_prob < 0.5"),
        "source_files": sources_df.limit(0),
    }
    writes = []

    def fake_read_jdbc(_, url, table, predicates, properties):
        assert (
            sum(database[table].filter(predicate).count() for predicate in predicates)
            == database[table].count()
        )
        return database[table]

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_read_jdbc)
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda writer, url, table, **_: writes.append((table, digest(writer._df))),
    )
    jdbc.export_store(predictions_df, sources_df, "jdbc:example:churn", {})
    assert writes == [
        ("source_files", digest(sources_df)),
        ("prediction_store", digest(predictions_df.filter("churn_prob >= 0.5"))),
    ]


def test_load_exports_only_rows_satisfying_foreign_key(
    spark, awkward, warehouse, monkeypatch
):
    exports = []
    monkeypatch.setattr(
        jobs,
        "export_store",
        lambda df, sources, url, _: exports.append((df.count(), url)),
    )
    jobs.persist_predictions(spark, awkward, warehouse.root, "jdbc:example:churn")
    report = warehouse.read("store_verification").first()
    assert report.orphans > 0 and exports == [
        (report.with_source, "jdbc:example:churn")
    ]


def test_score_and_persist_is_idempotent_and_records_feature_lineage(
    spark, awkward, warehouse
):
    scored_rows = (
        production_model(spark, awkward)
        .score(monthly_features(spark, awkward))
        .collect()
    )
    batch_sizes = Counter(row.batch_month for row in scored_rows)
    expected = {}
    valid_rows = [
        row
        for row in scored_rows
        if row.customer_id is not None and len(row.customer_id) <= 20
    ]
    for row in sorted(valid_rows, key=lambda row: (row.batch_month, -row.churn_prob)):
        prediction = round(Decimal(row.churn_prob), 6), (
            "Yes" if row.churn_prob >= 0.5 else "No"
        )
        model_info = "logistic", "production", Decimal("0.5")
        expected.setdefault(
            row.customer_id,
            (row.batch_month, *prediction, *model_info, batch_sizes[row.batch_month]),
        )

    stored = index_by_key(
        jobs.score_and_persist(spark, awkward, warehouse.root), "customer_id"
    )
    assert {key: row[1:-1] for key, row in stored.items()} == expected
    assert warehouse.read(jobs.REJECTS).count() == len(scored_rows) - len(valid_rows)
    sources = index_by_key(warehouse.read(jobs.SOURCES), "source_sha256")
    assert len(sources) == len(batch_sizes)
    assert all(
        spark.read.parquet(source.source_path).count() == source.source_rows
        for source in sources.values()
    )

    digest_before = digest(warehouse.read(jobs.STORE))
    assert (
        index_by_key(
            jobs.score_and_persist(spark, awkward, warehouse.root), "customer_id"
        )
        == stored
    )
    assert digest(warehouse.read(jobs.STORE)) == digest_before
