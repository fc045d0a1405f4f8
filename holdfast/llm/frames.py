"""Helpers for adding result columns to a DataFrame with arbitrary column names.

A result column replaces an input column of the same name; all other columns pass through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.llm.arrays import slice_by_weight

# Text processing uses tens of bytes of memory per input byte, so Arrow batches are sliced to this size.
TEXT_BATCH_BYTES = 512 * 1024


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields."""
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def join_results(
    df: DataFrame, join_key: Column, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `results` to `df` by matching its first column to `join_key`, and add its remaining columns."""
    key_col = unique_column_name(df, "result_key")
    struct_col = unique_column_name(df, "results")
    first_col, *value_cols = results.columns
    keyed_results = results.select(
        F.col(first_col).alias(key_col), F.struct(*value_cols).alias(struct_col)
    )
    return flatten_struct(
        df.join(keyed_results, join_key == F.col(key_col), how).drop(key_col),
        struct_col,
    )


def text_batch_slices(
    texts: pa.Array, batch_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[slice]:
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), batch_bytes)


def with_text_results(
    df: DataFrame,
    text_col: str,
    schema_ddl: str,
    compute: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
) -> DataFrame:
    """Add the `schema_ddl` columns by applying `compute` to batches of text. Nulls are treated as empty strings."""
    schema = StructType.fromDDL(schema_ddl)
    field_names = schema.names

    @F.arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in text_batch_slices(texts):
                yield pa.StructArray.from_arrays(
                    compute(texts[batch_slice]), field_names
                )

    struct_col = unique_column_name(df, "results")
    text = F.make_valid_utf8(F.coalesce(text_col, F.lit("")))
    # Mark the UDF nondeterministic so the optimizer doesn't inline it into a downstream filter and evaluate it twice.
    return flatten_struct(
        df.withColumn(struct_col, compute_udf.asNondeterministic()(text)), struct_col
    )
