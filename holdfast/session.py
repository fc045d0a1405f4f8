"""Recommended Spark configuration and session helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

BLOCK_SIZE_SETTING = "spark.broadcast.blockSize"
METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Per-feature aggregates have a few hundred groups; the default of 128 forces sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Jobs run many small, similar plans; these two settings avoid recompiling the same generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # The JVM doesn't JIT-compile larger methods. Above this size, Spark skips whole-stage codegen for the stage.
    METHOD_LIMIT_SETTING: "8000",
    # Recording the Python call site of every Column call dominates planning time for wide projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Tree training broadcasts three times per tree level, and each broadcast allocates a full block.
    BLOCK_SIZE_SETTING: "128k",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Omit `master` when using spark-submit."""
    builder = SparkSession.builder.appName("holdfast")
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def use_small_broadcast_blocks(spark: SparkSession) -> None:
    """Set the recommended broadcast block size on a running application, unless one is already configured."""
    conf = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().conf()
    conf.setIfMissing(BLOCK_SIZE_SETTING, RECOMMENDED_SETTINGS[BLOCK_SIZE_SETTING])


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def fully_compiled(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run with the recommended METHOD_LIMIT_SETTING, unless the session already sets it.

    By default, whole-stage codegen puts all processing of a wide row into one method that is too large to
    JIT-compile. A job that repeatedly scans full subscriber rows would spend most of that time in the JVM interpreter.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        with session_defaults(
            spark, {METHOD_LIMIT_SETTING: RECOMMENDED_SETTINGS[METHOD_LIMIT_SETTING]}
        ):
            return job(spark, *args, **kwargs)

    return wrapper
