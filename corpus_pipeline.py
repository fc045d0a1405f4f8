"""Pipeline from raw documents to a tokenized training mix. Each stage reads the previous stage's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.llm.frames import unique_column_name
from holdfast.llm.jobs import (
    read_corpus,
    build_training_mix,
    with_token_digests,
    with_toxicity,
)
from holdfast.llm.line_dedup import remove_repeated_lines
from holdfast.llm.near_dedup import near_duplicate_groups
from holdfast.llm.words import WORD_PATTERN
from holdfast.sources.storage import materialize


def _with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus a `row` struct of all columns, so operator outputs can't overwrite the originals."""
    return docs.select(*columns, F.struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier chain trained on `labels`. Keep all if there are no toxic examples."""
    classified_df = with_toxicity(
        _with_row_struct(docs, "doc_id", "text"), read_corpus(spark, sf_dir, "labels")
    )
    return classified_df.filter("NOT toxic").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated lines and recompute `n_chars`. Drop a document only if it lost lines and has no words left."""
    wrapped_df = _with_row_struct(docs, "doc_id", "text").withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    changed = F.col("n_removed_lines") > 0
    text = F.col("text")
    n_chars = F.when(changed, F.length(text).cast("long")).otherwise(
        F.col("row.n_chars")
    )
    deduped_df = remove_repeated_lines(wrapped_df).filter(
        ~changed | text.rlike(WORD_PATTERN)
    )
    return deduped_df.withColumn(
        "row", F.col("row").withField("text", text).withField("n_chars", n_chars)
    ).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group, then deduplicate on id and text.

    Documents with no words or a null id are never treated as near duplicates.
    """
    duplicate_id_col = unique_column_name(docs, "duplicate")
    row_number_col = unique_column_name(docs, "copy")
    duplicates_df = (
        near_duplicate_groups(docs)
        .filter("NOT kept")
        .select(F.col("doc_id").alias(duplicate_id_col))
    )
    retained_df = docs.join(
        duplicates_df, F.col("doc_id") == F.col(duplicate_id_col), "left_anti"
    )
    window = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("source", "lang")
    return (
        retained_df.withColumn(row_number_col, F.row_number().over(window))
        .filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the ordered training mix, with one row per sampled copy. Documents with no words are never sampled."""
    return build_training_mix(docs).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece ids, with digests of the ids and the decoded text. Null text has no ids."""
    return with_token_digests(docs).select(
        "doc_id", "source", "n_tokens", "ids_sha256", "decoded_sha256", "ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
