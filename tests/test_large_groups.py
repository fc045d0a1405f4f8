"""Tests that the skew-handling operators return exactly the same results as their standard equivalents."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.operators import ordered, partitioning
from holdfast.operators.ordered import SLICE, RunningTotals, exact_quantiles
from holdfast.operators.partitioning import lookup_join, salted_join, spread
from tests.support import (
    LARGE_DATA_SPARK_CONF,
    make_dataframe,
    get_physical_plan,
    session_settings,
)


@pytest.fixture(params=[5, 10**6], ids=["many slices", "one slice"])
def slices(request, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", request.param)


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_include_ties(spark, slices, descending):
    rng = random.Random(1)
    rows = [
        {
            "g": rng.choice("aab"),
            "x": rng.randrange(-40, 40) / 8,
            "n": rng.randint(1, 9),
        }
        for _ in range(300)
    ]
    result = (
        RunningTotals(["g"], "x", ["n"], descending)
        .of(make_dataframe(spark, rows, "g string, x double, n long"))
        .collect()
    )
    assert len(result) == len(rows)
    for actual in result:
        group = [row for row in rows if row["g"] == actual.g]
        window_rows = [
            row
            for row in group
            if (row["x"] >= actual.x if descending else row["x"] <= actual.x)
        ]
        assert (actual.n_so_far, actual.n_total) == (
            sum(r["n"] for r in window_rows),
            sum(r["n"] for r in group),
        )


def test_strings_are_ordered_by_code_point(spark, slices):
    words = sorted(
        a + b
        for a in ["", "a", "Z", "\xe9", "\uffee", "\U0001f600"]
        for b in "0123456789"
    )
    df = make_dataframe(
        spark,
        ({"g": "all", "word": word, "n": 1} for word in reversed(words)),
        "g string, word string, n long",
    )
    ranks = (
        RunningTotals(["g"], "word", ["n"]).of(df).select("word", "n_so_far").collect()
    )
    assert dict(ranks) == {word: rank for rank, word in enumerate(words, start=1)}


def test_slices_stay_small_for_tightly_clustered_values(spark):
    clustered_df = spark.range(100_000).select(
        F.when(F.col("id") < 10, F.col("id"))
        .otherwise(0.5 + F.col("id") * 1e-14)
        .alias("x")
    )
    slice_sizes_df = (
        RunningTotals([], "x", []).sliced(clustered_df).groupBy(SLICE).count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 20_000


@pytest.mark.parametrize("parts", [2, 10])
def test_quantiles_match_numpy(spark, slices, parts):
    rng = np.random.default_rng(2)
    groups = {
        "smooth": rng.normal(size=301),
        "mostly one value": np.where(
            rng.random(400) < 0.6, 0.0, rng.exponential(size=400)
        ),
        "four": np.array([1.0, 2.0, 3.0, 10.0]),
        "one": np.array([5.0]),
    }
    counts = (
        {"g": g, "value": v, "n": n}
        for g, values in groups.items()
        for v, n in Counter(values).items()
    )
    actual = exact_quantiles(
        make_dataframe(spark, counts, "g string, value double, n long"), "g", parts
    )
    assert actual == {
        g: pytest.approx(np.quantile(values, np.linspace(0, 1, parts + 1)))
        for g, values in groups.items()
    }


@pytest.fixture
def skewed(spark):
    """Return a fact table (one third duplicate rows on a hot key, one sixth null keys) and its lookup table."""
    id_col = F.col("id")
    join_key = F.when(id_col % 3 == 0, 0).when(id_col % 6 != 1, id_col % 4000)
    facts_df = spark.range(0, 12_000, 1, 24).select(
        join_key.alias("key"), F.when(join_key != 0, id_col).alias("detail")
    )
    return facts_df, spark.range(3000).select(
        id_col.alias("key"), (id_col * 2).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    facts_df, lookup_df = skewed
    salted_df = salted_join(facts_df, lookup_df, ["key"], how)
    unsalted_df = facts_df.join(lookup_df, "key", how)
    assert Counter(salted_df.collect()) == Counter(unsalted_df.collect())


def test_salted_join_distributes_hot_and_null_keys_across_partitions(spark, skewed):
    with session_settings(
        spark, LARGE_DATA_SPARK_CONF | {"spark.sql.shuffle.partitions": "16"}
    ):
        joined = (
            salted_join(*skewed, ["key"], "left")
            .select(F.spark_partition_id(), "value")
            .collect()
        )
    assert (
        max(Counter(partition_id for partition_id, _ in joined).values())
        < len(joined) / 7
    )


def test_lookup_is_broadcast_only_below_size_threshold(spark, skewed, monkeypatch):
    with session_settings(spark, LARGE_DATA_SPARK_CONF):
        assert "BroadcastHashJoin" in get_physical_plan(lookup_join(*skewed, ["key"]))
        monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 10_000)
        assert "Broadcast" not in get_physical_plan(lookup_join(*skewed, ["key"]))


def test_spread_repartitions_only_when_parallelism_is_low(spark):
    cores = spark.sparkContext.defaultParallelism
    balanced_df = spark.range(0, 1000, 1, cores)
    assert spread(balanced_df) is balanced_df
    repartitioned_df = spread(balanced_df.filter(F.col("id") < 1000 // cores))
    assert (
        2 * repartitioned_df.select(F.spark_partition_id()).distinct().count() >= cores
    )
