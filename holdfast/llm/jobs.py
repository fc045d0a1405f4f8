"""Corpus jobs. Each applies one operator with its production settings to a full table in `data_dir`."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.embedding_dedup import embedding_duplicate_groups
from holdfast.llm.extraction import extract_main_text
from holdfast.llm.language_id import fit_language_identifier, with_language
from holdfast.llm.line_dedup import remove_repeated_lines
from holdfast.llm.lm_scoring import cross_entropy_difference
from holdfast.llm.mixing import Mix, mix_sources
from holdfast.llm.near_dedup import near_duplicate_groups
from holdfast.llm.piece_model import PieceModel
from holdfast.llm.search import top_inner_products
from holdfast.llm.tokenizing import with_pieces
from holdfast.llm.toxicity import fit_chain, with_probabilities
from holdfast.llm.vectors import is_finite
from holdfast.sources.tables import table_path

# Training mix: source weights (assigned round-robin), size relative to the corpus, and maximum epochs per source.
MIX_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MIX_EPOCHS = 2
TOXICITY_THRESHOLD = 0.5
SEARCH_SCALE, QUERY_EVERY = 1024, 100


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line windows from each document if they occurred earlier in the corpus."""
    return remove_repeated_lines(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", "text", "n_removed_lines"
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    return build_training_mix(read_corpus(spark, data_dir, "documents")).report()


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of documents from training to measure accuracy."""
    docs = read_corpus(spark, data_dir, "documents")
    split_docs = docs.withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    )
    predictions = with_language(
        split_docs, fit_language_identifier(split_docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def dedup_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by cosine similarity >= 0.9 and mark one per group as kept."""
    return embedding_duplicate_groups(
        read_corpus(spark, data_dir, "embeddings"), threshold=0.9
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors of every 100th embedding by fixed-point inner product."""
    finite = read_corpus(spark, data_dir, "embeddings").filter(
        is_finite(F.col("embedding"))
    )
    quantized = finite.withColumn(
        "embedding",
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SEARCH_SCALE)),
    )
    return top_inner_products(
        quantized.filter(F.col("vec_id") % QUERY_EVERY == 0), quantized, k=10
    )


def flag_toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict junk and toxicity probabilities for each document and mark only non-toxic documents as kept."""
    scored = with_toxicity(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "labels"),
    )
    return scored.select(
        "doc_id", "toxic", (~F.col("toxic")).alias("kept"), "p_toxic", "p_junk"
    )


def dedup_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by five-word shingle similarity >= 0.75 and mark one per group as kept."""
    return near_duplicate_groups(read_corpus(spark, data_dir, "documents"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference between the high-quality set and the corpus; lower is better."""
    high_quality = read_corpus(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    return cross_entropy_difference(
        read_corpus(spark, data_dir, "documents"), high_quality
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of both results."""
    tokenized = with_token_digests(
        read_corpus(spark, data_dir, "documents"), model_path
    )
    span_bytes = F.coalesce(
        F.try_element_at("ends", F.lit(-1)) - F.get("starts", 0), F.lit(0)
    ).cast("long")
    return tokenized.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        span_bytes.alias("n_bytes"),
    )


def build_training_mix(docs: DataFrame) -> Mix:
    return mix_sources(
        docs,
        lambda sources: dict(zip(sources, cycle(MIX_WEIGHTS))),
        MIX_SHARE,
        MIX_EPOCHS,
    )


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `p_junk`, `p_toxic` and the `toxic` flag using a classifier chain trained on the junk and toxic labels."""
    targets = labels.select("doc_id", (F.col("quality") == 0).alias("junk"), "toxic")
    scored = with_probabilities(docs, fit_chain(docs, targets, ["junk", "toxic"]))
    return scored.withColumn("toxic", F.col("p_toxic") >= TOXICITY_THRESHOLD)


def with_token_digests(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add the tokenizer output, `n_tokens`, and SHA-256 digests of the comma-joined token ids and the decoded text."""
    return with_pieces(docs, PieceModel.load(model_path), round_trip=True).withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "ids_sha256": F.sha2(
                F.array_join(F.col("ids").cast("array<string>"), ","), 256
            ),
            "decoded_sha256": F.sha2("decoded", 256),
        }
    )
