"""Test helpers for building small corpora. All text is synthetic."""

from __future__ import annotations

import io
import random
import re
from collections.abc import Iterable
from contextlib import redirect_stdout

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.words import WORD_PATTERN
from tests.support import make_dataframe

DOCUMENT_FIELDS = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABEL_FIELDS = "doc_id bigint, quality int, toxic int"

# Column names the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "id doc row lines first last results result_key Position size words label fold group block tile side band"
    " component copy duplicate host shard vector norm floor count _salt _slice odd.name"
).split()


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with three partitions from tuples."""
    columns = [field.split()[0] for field in schema.split(", ")]
    return make_dataframe(
        spark, (dict(zip(columns, row)) for row in rows), schema
    ).repartition(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, enumerate(texts), "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*CLASHING_NAMES, *extra_names)}
    )


def random_text(seed: int, num_words: int, vocab_size: int = 50_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def extract_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def run_sql(statement: str, **tables: DataFrame) -> pa.Table:
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return pa.table(connection.sql(statement))


def shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of all columns that are shuffled in the DataFrame's physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return set(
        re.findall(
            r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput (.*)", plan.getvalue()))
        )
    )


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, computed by merging sets."""
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
