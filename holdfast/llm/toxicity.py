"""Multi-label toxicity classification with a chain of linear classifiers (Read et al., 2011)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.hashing import DEFAULT_SEED
from holdfast.llm.arrays import (
    flatten_bytes,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from holdfast.llm.frames import text_batch_slices, with_text_results
from holdfast.llm.linear import fit_logistic, sigmoid
from holdfast.llm.side_tables import materialize_compacted
from holdfast.llm.words import hash_spans, leading_bytes, token_spans, translate
from holdfast.sources.records import collect_bounded, records_array
from holdfast.sources.storage import materialized

# Each token yields a full-token feature plus prefixes of these byte lengths, which inflected forms share.
PREFIX_LENGTHS = (4, 5, 6, 7)
# Feature values are sqrt(feature count / (token count + SMOOTHING_TOKENS)).
SMOOTHING_TOKENS = 30
# Longer texts are also scored in sliding windows of this many tokens, with at least 50% overlap.
WINDOW_TOKENS = 384
# Minimum G statistic for a feature to be selected for a category (p < 0.001).
MIN_G_STATISTIC = 10.83
L1, L2 = 0.02, 0.0005
SAMPLE_FILES = 12

_SPACE, _LETTER, _DIGIT, _SYMBOL = range(4)
_BYTE_KINDS = bytes(
    (
        _LETTER
        if byte >= 0x80 or chr(byte).isalpha()
        else _DIGIT if chr(byte).isdigit() else _SYMBOL * (byte > 0x20)
    )
    for byte in range(256)
)
# Lead byte to UTF-8 sequence length, for Latin-1 symbols and for general punctuation and symbols.
_SYMBOL_SEQUENCES = {0xC2: 2, 0xE2: 3}


@dataclass(frozen=True)
class SparseFeatureMatrix:
    """A sparse matrix in COO format, with one row per text and one column per selected feature (cue)."""

    texts: int
    rows: np.ndarray
    cues: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class CategoryClassifier:
    """Logistic regression for one category, over the text features and the preceding categories' probabilities."""

    cue_weights: np.ndarray
    chain_weights: np.ndarray
    intercept: float

    def probabilities(
        self, matrix: SparseFeatureMatrix, previous_probs: np.ndarray
    ) -> np.ndarray:
        text_logits = np.bincount(
            matrix.rows, matrix.values * self.cue_weights[matrix.cues], matrix.texts
        )
        return sigmoid(
            text_logits + previous_probs @ self.chain_weights + self.intercept
        )


@dataclass(frozen=True)
class ClassifierChain:
    categories: tuple[str, ...]
    cues: np.ndarray
    links: tuple[CategoryClassifier, ...]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each category's maximum over the full text and its windows, so length can't dilute a toxic passage."""
        positions, hashes, token_offsets = _extract_features(texts)
        starts, stops, span_offsets = _scored_spans(token_offsets)
        matrix = _build_feature_matrix(positions, hashes, starts, stops, self.cues)
        probs = np.empty((len(starts), 0))
        for classifier in self.links:
            probs = np.column_stack([probs, classifier.probabilities(matrix, probs)])
        return np.maximum.reduceat(probs, span_offsets[:-1])


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = 20_000,
    num_folds: int = 4,
    seed: int = DEFAULT_SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ClassifierChain:
    """Fit a classifier chain on a seeded sample of up to `max_rows` distinct texts.

    `categories` names the 0/1 columns of `labels`, in chain order. Each classifier uses every feature with a
    significant positive association with its category, plus the preceding classifiers' probabilities. In training
    these are out-of-fold predictions, with the fold also held out of feature selection, so label leakage can't
    inflate their weight. Text feature weights are non-negative, so adding friendly words earns a text no credit.
    Positive rows are rare, so they are weighted by the square root of their inverse frequency.

    A null label excludes the row for that category only, and a category with no positive rows gets probability 0.
    Rows with a null id are ignored. If several labels share an id, their maximum applies to every text with that id.
    Duplicate texts become one example, positive if at least half of their labels are. Null text is treated as empty.
    """
    max_labels = F.array(
        *(
            F.max((F.col(category).cast("double") > 0).cast("int"))
            for category in categories
        )
    )
    labels_by_id = labels.groupBy(F.col(id_col).alias("id")).agg(
        max_labels.alias("marks")
    )
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.make_valid_utf8(F.coalesce(text_col, F.lit(""))).alias("text"),
    )
    texts = texts.withColumn("content", F.xxhash64("text"))
    labelled = labels_by_id.filter(F.exists("marks", F.isnotnull)).join(
        texts.drop("text"), "id"
    )

    # Deduplicate before sampling so that heavily duplicated texts don't displace others.
    majority_labels = F.array(
        *(F.round(F.avg(F.col("marks")[i])).cast("int") for i in range(len(categories)))
    )
    deduplicated = labelled.groupBy("content").agg(
        F.min("id").alias("id"), majority_labels.alias("marks")
    )
    sampled_texts = texts.join(
        F.broadcast(_sample_rows(materialize_compacted(deduplicated), max_rows, seed)),
        ["id", "content"],
    )
    examples = sampled_texts.groupBy("content", "marks").agg(
        F.max("text").alias("text")
    )

    examples_with_fold = examples.withColumn(
        "fold", F.pmod("content", F.lit(num_folds))
    )
    with materialized(examples_with_fold.repartition(SAMPLE_FILES)) as sample:
        selected = _select_features(sample, len(categories), num_folds)
        vocabulary = np.unique(selected["feature"].to_numpy())
        matrix, fold_ids, targets = _build_training_matrix(
            sample, vocabulary, len(categories)
        )

    def fit(category: int, held_out: int) -> CategoryClassifier:
        features = selected.filter(
            (pc.field("category") == category) & (pc.field("held_out") == held_out)
        )
        train_mask = ~np.isnan(targets[:, category]) & (fold_ids != held_out)
        feature_ids = np.searchsorted(vocabulary, features["feature"].to_numpy())
        return _fit_category_classifier(
            matrix,
            feature_ids,
            len(vocabulary),
            oof_probs[:, :category],
            targets[:, category] == 1,
            train_mask,
        )

    classifiers = []
    oof_probs = np.zeros(targets.shape)
    for category in range(len(categories)):
        classifiers.append(fit(category, held_out=num_folds))
        for fold in range(num_folds if category + 1 < len(categories) else 0):
            predicted = fit(category, fold).probabilities(
                matrix, oof_probs[:, :category]
            )
            oof_probs[fold_ids == fold, category] = predicted[fold_ids == fold]
    return ClassifierChain(tuple(categories), vocabulary, tuple(classifiers))


def with_probabilities(
    docs: DataFrame, chain: ClassifierChain, text_col: str = "text"
) -> DataFrame:
    """Score each full text and add a `p_<category>` column per category, with no shuffle. Null is treated as empty."""
    fields = ", ".join(f"`p_{category}` double" for category in chain.categories)
    return with_text_results(
        docs, text_col, fields, lambda texts: list(chain.probabilities(texts).T)
    )


def _sample_rows(materialized_df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Return the first `sample_size` rows in seeded hash order.

    Prefilters to about twice the sample size before sorting. Otherwise every task would send its own top rows to a
    single task.
    """
    sort_key = F.xxhash64(F.lit(seed), "content")
    fraction = (2 * sample_size + 100) / max(materialized_df.count(), 1)
    return (
        materialized_df.filter(sort_key / 2.0**64 + 0.5 <= fraction)
        .orderBy(sort_key, "content")
        .limit(sample_size)
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token position and 64-bit hash of every feature occurrence, and the per-text token offsets.

    A token is a lowercased run of a single character class: letters, digits or symbols.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    byte_kinds = translate(data, _BYTE_KINDS)
    for lead_byte, length in _SYMBOL_SEQUENCES.items():
        byte_kinds[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            _SYMBOL
        )
    starts, ends, token_offsets = token_spans(byte_kinds, offsets)
    prefixes = leading_bytes(data, starts, 8)
    positions = [np.arange(len(starts))]
    hashes = [hash_spans(data, starts, ends)]
    for length in PREFIX_LENGTHS:
        eligible_tokens = np.flatnonzero(ends - starts >= length)
        positions.append(eligible_tokens)
        hashes.append(
            mix64(prefixes[eligible_tokens] & np.uint64(2 ** (8 * length) - 1))
        )
    return (
        np.concatenate(positions),
        np.concatenate(hashes).view(np.int64),
        token_offsets,
    )


def _scored_spans(
    token_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and stops of the token spans to score, and the per-text span offsets.

    Each text yields its full span, followed by any sliding windows. The last window is aligned to the end of the text
    so that all windows have the same length.
    """
    stride = WINDOW_TOKENS // 2
    overflow = np.diff(token_offsets) - WINDOW_TOKENS
    window_counts = np.where(overflow > 0, 1 + (overflow + stride - 1) // stride, 0)
    offsets = lengths_to_offsets(1 + window_counts)
    row = offsets_to_row_indices(offsets)
    window = concat_ranges(-1, 1 + window_counts)
    starts = token_offsets[row] + np.where(
        window < 0, 0, np.minimum(window * stride, overflow[row])
    )
    return (
        starts,
        np.where(window < 0, token_offsets[row + 1], starts + WINDOW_TOKENS),
        offsets,
    )


def _build_feature_matrix(
    positions: np.ndarray,
    hashes: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    vocabulary: np.ndarray,
) -> SparseFeatureMatrix:
    """Build a sparse feature matrix with one row per token span."""
    feature_ids = (
        pc.index_in(hashes, pa.array(vocabulary, pa.int64())).fill_null(-1).to_numpy()
    )
    matches = np.flatnonzero(feature_ids >= 0)
    matches = matches[np.argsort(positions[matches], kind="stable")]
    lo, hi = np.searchsorted(positions[matches], [starts, stops])
    rows = offsets_to_row_indices(lengths_to_offsets(hi - lo))
    feature_ids = feature_ids[matches[concat_ranges(lo, hi - lo)]]
    flat_indices, counts = np.unique(
        rows * len(vocabulary) + feature_ids, return_counts=True
    )
    rows, feature_ids = np.divmod(flat_indices, max(len(vocabulary), 1))
    return SparseFeatureMatrix(
        len(starts),
        rows,
        feature_ids,
        np.sqrt(counts / ((stops - starts)[rows] + SMOOTHING_TOKENS)),
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies per feature and `group`."""
    for batch in batches:
        for group in batch["group"].unique():
            texts = batch["text"].filter(pc.equal(batch["group"], group))
            for batch_slice in text_batch_slices(texts):
                positions, hashes, token_offsets = _extract_features(texts[batch_slice])
                rows = offsets_to_row_indices(token_offsets)[positions]
                first_occurrences = np.unique(
                    hashes.view(np.uint64) ^ mix64(rows), return_index=True
                )[1]
                features, counts = np.unique(
                    hashes[first_occurrences], return_counts=True
                )
                yield pa.record_batch(
                    {
                        "feature": features,
                        "group": pa.repeat(group, len(features)),
                        "n": counts,
                    }
                )


def _select_features(
    sample: DataFrame, num_categories: int, num_folds: int
) -> pa.Table:
    """Select the significant features per `category` and `held_out` fold, sorted by descending G statistic.

    Fold number `num_folds` is empty, so holding it out selects on the full sample.
    """
    grouped = sample.withColumn(
        "group", F.xxhash64("fold", F.col("marks").cast("string"))
    )
    groups = collect_bounded(
        grouped.groupBy("group", "fold", "marks").count(), "label combinations"
    )
    model_keys = [
        (category, fold)
        for category in range(num_categories - 1)
        for fold in range(num_folds)
    ]
    model_keys += [(category, num_folds) for category in range(num_categories)]

    class_counts, frequencies = [], []
    for category, held_out in model_keys:
        groups_by_class = [
            [g for g in groups if g.fold != held_out and g.marks[category] == label]
            for label in (1, 0)
        ]
        positives, negatives = (
            sum(group["count"] for group in class_groups)
            for class_groups in groups_by_class
        )
        class_counts.append(
            {
                "category": category,
                "held_out": held_out,
                "positives": positives,
                "negatives": negatives,
            }
        )
        positive_freq, negative_freq = (
            F.sum(
                F.when(
                    F.col("group").isin([group.group for group in class_groups]),
                    F.col("n"),
                ).otherwise(0)
            )
            for class_groups in groups_by_class
        )
        frequencies.append(
            F.struct(positive_freq.alias("hits"), negative_freq.alias("false_hits"))
        )

    model_stats = records_array(
        class_counts, "category int, held_out int, positives long, negatives long"
    )[F.col("model")]
    counts = grouped.select("group", "text").mapInArrow(
        _count_features, "feature long, group long, n long"
    )
    significant = (
        counts.groupBy("feature")
        .agg(F.array(*frequencies).alias("frequencies"))
        .select("feature", F.posexplode("frequencies").alias("model", "found"))
        .select("feature", "found.*", F.inline(F.array(model_stats)))
        .filter("hits > 1 AND hits * negatives > false_hits * positives")
        .withColumn(
            "evidence",
            _g_statistic(*map(F.col, ("hits", "false_hits", "positives", "negatives"))),
        )
        .filter(F.col("evidence") >= MIN_G_STATISTIC)
        .select("category", "held_out", "feature", "evidence")
    )
    return significant.toArrow().sort_by(
        [("evidence", "descending"), ("feature", "ascending")]
    )


def _g_statistic(
    positive_freq: Column, negative_freq: Column, positives: Column, negatives: Column
) -> Column:
    """Compute the G-test (log-likelihood ratio) statistic for independence of a feature and the label."""

    def entropy(a: Column, b: Column) -> Column:
        return sum(
            -count * F.log(F.greatest(count, F.lit(1)) / F.greatest(a + b, F.lit(1)))
            for count in (a, b)
        )

    absent_entropy = entropy(positives - positive_freq, negatives - negative_freq)
    return 2 * (
        entropy(positives, negatives)
        - entropy(positive_freq, negative_freq)
        - absent_entropy
    )


def _build_training_matrix(
    sample: DataFrame, vocabulary: np.ndarray, num_categories: int
) -> tuple[SparseFeatureMatrix, np.ndarray, np.ndarray]:
    """Collect the sample's feature matrix (sorted by feature), fold ids and labels (NaN where missing)."""

    def vectorize_batch(texts: pa.Array) -> list[pa.Array]:
        positions, hashes, token_offsets = _extract_features(texts)
        matrix = _build_feature_matrix(
            positions, hashes, token_offsets[:-1], token_offsets[1:], vocabulary
        )
        offsets = np.searchsorted(matrix.rows, np.arange(len(texts) + 1))
        return [
            to_list_array(matrix.cues.astype(np.int32), offsets),
            to_list_array(matrix.values.astype(np.float32), offsets),
        ]

    encoded = with_text_results(
        sample, "text", "cues array<int>, values array<float>", vectorize_batch
    )
    table = encoded.drop("text").toArrow().sort_by("content").combine_chunks()
    feature_ids, values, labels = (
        pc.list_flatten(table[name]).to_numpy() for name in ("cues", "values", "marks")
    )
    order = np.argsort(feature_ids, kind="stable")
    matrix = SparseFeatureMatrix(
        len(table),
        pc.list_parent_indices(table["cues"]).to_numpy()[order],
        feature_ids[order],
        values[order],
    )
    return (
        matrix,
        table["fold"].to_numpy(),
        labels.astype(float).reshape(len(table), num_categories),
    )


def _fit_category_classifier(
    matrix: SparseFeatureMatrix,
    feature_ids: np.ndarray,
    vocab_size: int,
    previous_probs: np.ndarray,
    is_positive: np.ndarray,
    train_mask: np.ndarray,
) -> CategoryClassifier:
    feature_weights = np.zeros(vocab_size)
    if not (is_positive & train_mask).any():
        return CategoryClassifier(
            feature_weights, np.zeros(previous_probs.shape[1]), -np.inf
        )
    column_offsets = np.searchsorted(matrix.cues, np.arange(vocab_size + 1))
    column_slices = (
        slice(column_offsets[feature_id], column_offsets[feature_id + 1])
        for feature_id in feature_ids
    )
    # A preceding category can correlate positively or negatively with this one, so include it with both signs.
    chain_inputs = [
        (np.arange(matrix.texts), sign * column)
        for column in previous_probs.T
        for sign in (1, -1)
    ]
    inputs = [
        *((matrix.rows[entries], matrix.values[entries]) for entries in column_slices),
        *chain_inputs,
    ]
    pos_weight = np.sqrt(train_mask.sum() / (is_positive & train_mask).sum())
    weights, intercept = fit_logistic(
        inputs, is_positive, train_mask * np.where(is_positive, pos_weight, 1.0), L1, L2
    )
    feature_weights[feature_ids] = weights[: len(feature_ids)]
    return CategoryClassifier(
        feature_weights, weights[len(feature_ids) :].reshape(-1, 2) @ [1, -1], intercept
    )
