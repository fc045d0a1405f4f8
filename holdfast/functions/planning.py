"""Wrappers that change Spark's execution plan without changing the results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(frame: DataFrame, *names: str) -> DataFrame:
    """Block predicate pushdown so downstream filters don't recompute the given expensive columns.

    The optimizer pushes a filter below a projection by inlining the projection's expressions. It
    can't do so through a generator, even one that yields exactly one row.
    """
    other_columns = [name for name in frame.columns if name not in names]
    return frame.selectExpr(
        *other_columns, f"stack(1, {', '.join(names)}) AS ({', '.join(names)})"
    )


def without_whole_stage_codegen(column: Column) -> Column:
    """Wrap any one column of a very wide `select` so the projection compiles to many small methods.

    Whole-stage codegen would emit a single method, and the JVM doesn't JIT-compile methods above 8,000
    bytes, making them several times slower. A lambda excludes the projection from whole-stage codegen.
    """
    return F.when(F.expr("exists(array(true), always -> always)"), column)
