"""Helpers for running independent Spark actions concurrently."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, as_completed, wait
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Apply `action` to each item in a thread that inherits the caller's job group and scheduler pool.

    The first failure, or an interrupt, cancels the Spark jobs of the remaining items.
    """
    sc = spark.sparkContext
    job_tag = f"holdfast-{uuid.uuid4().hex}"

    def run_with_job_tag(item: Item) -> Result:
        sc.addJobTag(job_tag)
        return action(item)

    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_job_tag), item)
            for item in items
        ]
        try:
            for future in as_completed(futures):
                future.result()
            return [future.result() for future in futures]
        finally:
            while running := [
                future
                for future in futures
                if not future.cancel() and not future.done()
            ]:
                sc.cancelJobsWithTag(job_tag)
                wait(running, timeout=0.1)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
