"""Column functions for vectors stored as numeric arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# DuckDB query for the `embeddings` rows that pass `is_finite`, cast to doubles and zero-padded to the same length.
FINITE_VECTORS_SQL = """
SELECT vec_id, list_resize(embedding::DOUBLE[], max(len(embedding)) OVER (), 0) AS vector
FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
"""


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and has no null, NaN or infinite components."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), F.lit(False)
    )


def norm(vector: Column) -> Column:
    return F.sqrt(
        F.aggregate(
            vector.cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
        )
    )
