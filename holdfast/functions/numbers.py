"""Strict numeric parsing, and arithmetic that is safe under ANSI mode."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast is too permissive: besides decimal numbers, it accepts '12.5d', '0x1p3' and 'NaN'.
NUMBER_PATTERN = (
    r"\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)
BLANK_PATTERN = r"\A\s*+\z"


def is_finite(value: Column | str) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, ignoring surrounding ASCII whitespace. Return null if invalid."""
    return F.when(text.rlike(NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only ASCII whitespace."""
    return text.isNull() | text.rlike(BLANK_PATTERN)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return F.try_divide(part * 100.0, total)


def sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(operator.add, columns, F.lit(0))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the true conditions in each row, treating null as false."""
    return sum_columns(F.when(condition, 1).otherwise(0) for condition in conditions)


def sum_where(condition: Column, amount: Column) -> Column:
    """Aggregate: sum `amount` over the rows matching the condition, or return 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0))


def clamped_mean(value: Column | str) -> Column:
    """Aggregate: compute the mean, clamped to [min, max] so that it is exact for a constant column."""
    return F.greatest(F.min(value), F.least(F.avg(value), F.max(value)))


def weighted_moments(
    value: Column, weight: Column, median: Column
) -> tuple[Column, Column]:
    """Aggregate: compute the frequency-weighted mean and sum of squared deviations.

    Centring on the group's median keeps the one-pass formula numerically stable, and exact for a constant column.
    """
    offset = value - median
    mean_offset = F.sum(weight * offset) / F.sum(weight)
    return (
        F.first(median) + mean_offset,
        F.sum(weight * offset * offset) - F.sum(weight) * mean_offset * mean_offset,
    )


def correlation(a: Column, b: Column) -> Column:
    """Aggregate: compute Pearson's r over rows where both values are non-null; null if either is constant there."""
    a, b = F.when(b.isNotNull(), a), F.when(a.isNotNull(), b)
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    )
