from __future__ import annotations

import time

import pytest

from holdfast.parallel import run_concurrently, map_concurrently


def test_map_concurrently_preserves_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("holdfast.test", "inherited")
    results = map_concurrently(
        spark,
        lambda n: (spark.range(n).count(), sc.getLocalProperty("holdfast.test")),
        range(12),
    )
    assert results == [(n, "inherited") for n in range(12)]


def test_failure_cancels_other_actions(spark):
    deadline = time.monotonic() + 60

    def submit_jobs_until_deadline():
        while time.monotonic() < deadline:
            spark.range(10**7).selectExpr("sum(hash(id))").collect()

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, submit_jobs_until_deadline, lambda: 1 / 0)
    assert time.monotonic() < deadline
