"""Hash expressions for row fingerprints and deterministic customer sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.contract import ID

DEFAULT_SEED = 42


def _hash_inputs(columns: Sequence[Column]) -> list[Column]:
    # Spark's hash functions skip nulls, so without the null flags (null, 'a') and ('a', null) would collide.
    return [*columns, *(F.isnull(column) for column in columns)]


def row_hash(columns: Sequence[Column]) -> Column:
    """Return a position-sensitive 64-bit hash of the column values."""
    return F.xxhash64(*_hash_inputs(columns))


def row_fingerprint(columns: Sequence[Column]) -> tuple[Column, Column]:
    """Return a fingerprint of two longs, used to compare rows without shuffling every column.

    With 128 bits, the probability of any accidental collision among 10^12 rows is about 10^-15.
    """
    inputs = _hash_inputs(columns)
    return F.xxhash64(*inputs), F.xxhash64(F.lit(1), *reversed(inputs))


def hex_prefix_to_uint32(hex_digest: Column) -> Column:
    """Convert the first eight hex digits of a digest to an unsigned 32-bit integer."""
    return F.conv(F.substring(hex_digest, 1, 8), 16, 10).cast("long")


def sampling_key(seed: int = DEFAULT_SEED) -> Column:
    """Return a pseudorandom hex sort key that depends only on the customer id and the seed."""
    return F.md5(F.concat(F.col(ID), F.lit(f"|{seed}")))
