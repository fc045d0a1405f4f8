from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from holdfast.sources.digests import digest
from holdfast.sources.records import collect_bounded
from holdfast.sources.storage import materialize, materialized, shared_folder
from holdfast.sources.warehouse import MissingTable, Warehouse
from tests.support import get_file_mtimes, make_dataframe, get_physical_plan


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_table_contains_latest_snapshot_and_subsequent_appends(spark, warehouse):
    with pytest.raises(MissingTable):
        warehouse.read("t")
    warehouse.append("t", spark.range(100, 102))
    mtimes_before = get_file_mtimes(Path(warehouse.root))
    warehouse.publish("t", spark.range(2))
    assert ids(warehouse.append("t", spark.range(5, 6))) == [5]
    assert ids(warehouse.append_absent("t", spark.range(1, 3), ["id"])) == [0, 1, 2, 5]
    assert mtimes_before.items() <= get_file_mtimes(Path(warehouse.root)).items()


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.publish("t", spark.range(2))
    failing_df = spark.range(0, 8, 1, 4).filter(F.assert_true(F.col("id") < 7).isNull())
    for write in (warehouse.publish, warehouse.append):
        with pytest.raises(Exception, match="is not true"):
            write("t", failing_df)
    assert ids(warehouse.read("t")) == [0, 1]


def test_replayed_batch_reads_prior_state_and_is_idempotent(spark, warehouse):
    warehouse.for_batch(0).append("t", spark.range(1))
    for _ in range(2):
        assert ids(warehouse.for_batch(1).read("t")) == [0]
        assert ids(warehouse.for_batch(1).append("t", spark.range(1, 2))) == [1]
    assert ids(warehouse.read("t")) == [0, 1]


def test_compaction_bounds_directory_count_and_preserves_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("holdfast.sources.warehouse.MAX_PARTS", 6)
    Warehouse(spark, warehouse.root).for_batch(0).append("t", spark.range(0, 1, 1, 1))
    (previous_run_dir,) = Path(warehouse.root, "t").iterdir()
    for batch_id in range(1, 100):
        warehouse.for_batch(batch_id).append(
            "t", spark.range(batch_id, batch_id + 1, 1, 1)
        )
        assert (
            warehouse.part_count("t") <= 6
            and len(list(Path(warehouse.root, "t").iterdir())) <= 9
        )
    assert ids(warehouse.read("t")) == list(range(100)) and previous_run_dir.exists()


@pytest.mark.parametrize("first_key", [["id"], None])
def test_upsert_replaces_rows_by_key_across_compactions(
    spark, warehouse, monkeypatch, first_key
):
    monkeypatch.setattr("holdfast.sources.warehouse.MAX_PARTS", 3)
    warehouse.publish("t", spark.range(6).withColumn("step", F.lit(0)), key=first_key)
    expected = dict.fromkeys(range(6), 0)
    for step, key in enumerate([1, 7, 8, 1, 7, 9, 2, 9, 1], start=1):
        row_df = spark.range(key, key + 1, 1, 1).withColumn("step", F.lit(step))
        (warehouse.upsert if key in expected else warehouse.append_absent)(
            "t", row_df, ["id"]
        )
        expected[key] = step
        assert sorted(warehouse.read("t").collect()) == sorted(expected.items())
    assert sorted(warehouse.rows_for("t", spark.range(1, 10, 2)).collect()) == [
        (1, 9),
        (3, 0),
        (5, 0),
        (7, 5),
        (9, 8),
    ]


def test_key_lookup_prunes_buckets_and_upsert_writes_single_row(spark, warehouse):
    warehouse.publish("t", spark.range(10_000), key=["id"])
    matched_df = warehouse.rows_for("t", spark.range(7, 8))
    assert ids(matched_df) == [7] and "EqualTo(_bucket," in get_physical_plan(
        matched_df
    )
    warehouse.upsert("t", matched_df, ["id"])
    assert (
        spark.read.parquet(warehouse.location("t")).count() == 1
        and warehouse.read("t").count() == 10_000
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_edge_case_strings_round_trip_in_every_format(spark, warehouse, file_format):
    texts = [
        None,
        "",
        " padded ",
        'a "quoted", cell',
        "two\nlines",
        "back\\slash",
        "\U0001f600",
    ]
    df = make_dataframe(
        spark,
        ({"text": text, "x": 0.1 + 0.2} for text in texts),
        "text string, x double",
    )
    stored_df = warehouse.publish("t", df, file_format=file_format, traced=True)
    assert warehouse.digest("t") == digest(stored_df) == digest(df)


def test_digest_depends_on_content_not_row_order(spark):
    def digest_rows(*rows):
        return digest(
            make_dataframe(
                spark, (dict(zip("ab", row)) for row in rows), "a string, b string"
            ).repartition(3)
        )

    assert digest_rows(("x", None), ("y", "z")) == digest_rows(("y", "z"), ("x", None))
    assert (
        len(
            {
                digest_rows(),
                digest_rows(("x", None)),
                digest_rows((None, "x")),
                digest_rows(("x", "")),
                digest_rows(("x", None), ("x", None)),
            }
        )
        == 5
    )


def test_temporary_data_and_default_outputs_use_shared_directory(spark):
    shared_dir = urlparse(shared_folder(spark)).path
    assert urlparse(Warehouse(spark).root).path.startswith(shared_dir)
    assert urlparse(materialize(spark.range(1)).inputFiles()[0]).path.startswith(
        shared_dir
    )
    with materialized(spark.range(1)) as materialized_df:
        part_file = Path(urlparse(materialized_df.inputFiles()[0]).path)
        assert part_file.exists()
    assert not part_file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    assert len(collect_bounded(spark.range(3), "numbers", limit=3)) == 3
    with pytest.raises(ValueError, match="at most 3 numbers"):
        collect_bounded(spark.range(4), "numbers", limit=3)
