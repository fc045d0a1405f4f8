"""Language identification using error-correcting output codes (ECOC) over byte n-gram classifiers."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.hashing import DEFAULT_SEED
from holdfast.llm.arrays import flatten_bytes, to_list_array, row_sums
from holdfast.llm.frames import text_batch_slices, with_text_results
from holdfast.llm.linear import fit_logistic
from holdfast.llm.words import translate
from holdfast.sources.records import collect_bounded, records_frame
from holdfast.sources.storage import materialized

UNDETERMINED = "und"
MAX_LANGUAGES = 256

ORDERS = (2, 3, 4)
HASH_BITS = 17
# Sentinel bucket for n-grams that would run past the end of a text. Its weight is always 0.
NO_NGRAM = 2**HASH_BITS
# Weight of the all-language mean when smoothing each language's n-gram distribution.
SMOOTHING = 0.01
# Pseudo-count of zero-weight n-grams added to each text's mean, which shrinks the evidence of short texts toward 0.
SMOOTHING_NGRAMS = 12
EVIDENCE_STEP = 0.05

_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """ECOC model with a +1/-1 codeword per language and a linear classifier per bit.

    `reliability` holds the accuracy of each bit for each language, normalized to a mean of 1 per language.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    ngram_weights: np.ndarray
    slopes: np.ndarray
    intercepts: np.ndarray
    reliability: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert per-bit log-odds to language probabilities with loss-weighted decoding (Escalera et al., 2010).

        The distance to a codeword is the sum of the per-bit logistic losses, weighted by reliability.
        """
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        is_set = self.codewords > 0
        distances = (
            positive_loss @ (self.reliability * is_set).T
            + negative_loss @ (self.reliability * ~is_set).T
        )
        similarities = np.exp(distances.min(axis=1, keepdims=True) - distances)
        return similarities / similarities.sum(axis=1, keepdims=True)

    def predict(
        self, texts: pa.Array, min_score_gap: float
    ) -> list[pa.Array | np.ndarray]:
        # The extra zero columns represent UNDETERMINED and provide a second-best score when there is only one language.
        probs = np.zeros((len(texts), len(self.languages) + 2))
        is_scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(self.languages)
        if is_scorable.any():
            margins = (
                _mean_ngram_weights(texts, self.ngram_weights)[is_scorable]
                * self.slopes
                + self.intercepts
            )
            probs[is_scorable, 1:-1] = self.decode(margins)
        second_best, best = np.sort(probs, axis=1)[:, -2:].T
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            probs.argmax(axis=1)
        )
        return [predictions, best, best - second_best < min_score_gap]


def fit_language_identifier(
    docs: DataFrame,
    rows_per_language: int = 10_000,
    seed: int = DEFAULT_SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageIdentifier:
    """Fit a language identifier on a seeded, stratified sample of about `rows_per_language` full texts per language.

    Rows with a null language or text are ignored, and duplicate rows are not removed. Each bit's classifier is the
    log ratio of the n-gram distributions of its positive and negative languages, calibrated to log-odds. Counting
    runs in Spark; only the counts, bounded by MAX_LANGUAGES and HASH_BITS, are collected to the driver.
    """
    input_df = docs.select(
        F.col(id_col).alias("id"),
        F.col(lang_col).alias("lang"),
        F.col(text_col).alias("text"),
    )
    labelled_df = input_df.dropna(subset=["lang", "text"])
    counts = sorted(
        collect_bounded(labelled_df.groupBy("lang").count(), "languages", MAX_LANGUAGES)
    )
    rates = (
        {"lang": lang, "label": label, "rate": rows_per_language / n}
        for label, (lang, n) in enumerate(counts)
    )
    rates_df = records_frame(
        docs.sparkSession, rates, "lang string, label int, rate double"
    )
    uniform_hash = F.xxhash64(F.lit(seed), "id", "text") / 2.0**64 + 0.5
    sampled_df = labelled_df.join(F.broadcast(rates_df), "lang").filter(
        uniform_hash <= F.col("rate")
    )
    codewords = design_codewords(len(counts), seed)

    with materialized(
        sampled_df.select("label", F.make_valid_utf8("text").alias("text"))
    ) as train_df:
        weights = _fit_ngram_weights(train_df, codewords)
        calibration = _calibrate(train_df, codewords, weights)
    return LanguageIdentifier(
        tuple(lang for lang, _ in counts), codewords, weights, *calibration
    )


def with_language(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    min_score_gap: float = 0.8,
    text_col: str = "text",
) -> DataFrame:
    """Add the predicted language `lang_pred`, its `score` from 0 to 1, and an `ambiguous` flag.

    A prediction is ambiguous if the top two scores differ by less than `min_score_gap`. The full text is the only
    input. If it is null or has no letters, or the model has no languages, the result is 'und' with score 0. Ties go
    to the first language in code point order. No shuffle is required.
    """
    schema = "lang_pred string, score double, ambiguous boolean"
    return with_text_results(
        docs, text_col, schema, lambda texts: identifier.predict(texts, min_score_gap)
    )


def design_codewords(num_languages: int, seed: int) -> np.ndarray:
    """Return a codeword per language: the exhaustive code if short, else the best-separated of 200 random codes."""
    code_length = math.ceil(10 * math.log2(max(num_languages, 1)))
    if 2 ** (num_languages - 1) - 1 <= code_length:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return 2 * ((splits >> np.arange(num_languages)[:, None]) & 1) - 1
    balanced_code = np.tile(np.resize([1, -1], num_languages)[:, None], code_length)
    rng = np.random.default_rng(seed)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def _hash_ngrams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Hash the n-gram at each byte of the lower-cased words. Return the buckets per order and the text offsets."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    delimited = np.insert(
        translate(data, _LETTERS_ONLY), np.repeat(offsets, 2)[1:-1], 0x20
    )
    offsets = offsets + 2 * np.arange(len(offsets))
    keep_mask = delimited != 0x20
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[offsets[:-1]] = True
    keep_indices = np.flatnonzero(keep_mask)
    offsets = np.searchsorted(keep_indices, offsets)
    padded = np.concatenate([delimited[keep_indices], np.zeros(3, np.uint8)])
    byte_windows = np.ndarray(len(keep_indices), "<u4", padded, strides=(1,)).copy()

    buckets_by_order = []
    for order in ORDERS:
        ngrams = byte_windows & np.uint32(2 ** (8 * order) - 1)
        buckets = (
            (ngrams * np.uint32(0x9E3779B1)) >> np.uint32(32 - HASH_BITS)
        ).astype(np.intp)
        buckets[np.maximum(offsets[1:, None] - np.arange(1, order), 0)] = NO_NGRAM
        buckets_by_order.append(buckets)
    return buckets_by_order, offsets


def _mean_ngram_weights(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Return the mean n-gram weight for each text and bit."""
    buckets_by_order, offsets = _hash_ngrams(texts)
    sums = np.zeros((len(texts), len(weights)))
    for bit, bit_weights in enumerate(weights):
        sums[:, bit] = sum(
            row_sums(bit_weights.take(buckets), offsets) for buckets in buckets_by_order
        )
    return sums / (len(ORDERS) * np.diff(offsets) + SMOOTHING_NGRAMS)[:, None]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in batch["label"].unique():
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            counts = np.zeros(NO_NGRAM + 1, np.int64)
            for batch_slice in text_batch_slices(texts):
                counts += np.bincount(
                    np.concatenate(_hash_ngrams(texts[batch_slice])[0]),
                    minlength=len(counts),
                )
            buckets = np.flatnonzero(counts[:NO_NGRAM])
            yield pa.record_batch(
                {
                    "label": pa.repeat(label, len(buckets)),
                    "bucket": buckets,
                    "n": counts[buckets],
                }
            )


def _fit_ngram_weights(train_df: DataFrame, codewords: np.ndarray) -> np.ndarray:
    partial_counts_df = train_df.mapInArrow(
        _count_ngrams, "label int, bucket long, n long"
    )
    counts = partial_counts_df.groupBy("label", "bucket").sum("n").toArrow()
    labels, buckets, totals = (column.to_numpy() for column in counts.columns)
    probs = np.zeros((len(codewords), NO_NGRAM + 1), np.float32)
    probs[labels, buckets] = totals / np.bincount(labels, totals)[labels]
    prob_floor = SMOOTHING * probs.sum(axis=0) / max(len(codewords), 1) + 1 / max(
        totals.sum(), 1
    )

    def log_mean(in_class: np.ndarray) -> np.ndarray:
        return np.log(
            (in_class / in_class.sum(axis=0)).T.astype(np.float32) @ probs
            + prob_floor.astype(np.float32)
        )

    return log_mean(codewords > 0) - log_mean(codewords < 0)


def _calibrate(
    train_df: DataFrame, codewords: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Fit each bit's slope, intercept and reliability from evidence histograms, weighting all languages equally."""

    def bin_evidence(texts: pa.Array) -> list[pa.Array]:
        bins = np.rint(_mean_ngram_weights(texts, weights) / EVIDENCE_STEP).astype(
            np.int32
        )
        return [to_list_array(bins.ravel(), np.arange(len(texts) + 1) * len(weights))]

    binned_df = with_text_results(train_df, "text", "steps array<int>", bin_evidence)
    keys = ["label", "bit", "step"]
    histograms_df = (
        binned_df.select("label", F.posexplode("steps").alias("bit", "step"))
        .groupBy(*keys)
        .count()
    )
    histograms = histograms_df.toArrow().sort_by([(key, "ascending") for key in keys])

    num_languages, num_bits = codewords.shape
    slopes = np.zeros(num_bits)
    intercepts = np.zeros(num_bits)
    accuracy = np.zeros(codewords.shape)
    for bit in range(num_bits):
        labels, _, bins, counts = (
            column.to_numpy()
            for column in histograms.filter(pc.field("bit") == bit).columns
        )
        evidence = bins * EVIDENCE_STEP
        is_set = codewords[labels, bit] > 0
        bin_weights = counts / np.bincount(labels, counts)[labels]
        params = fit_logistic(
            [(np.arange(len(bins)), evidence)],
            is_set,
            bin_weights,
            l1=0.0,
            l2=1e-3 * num_languages,
        )
        (slopes[bit],), intercepts[bit] = params
        is_correct = (slopes[bit] * evidence + intercepts[bit] > 0) == is_set
        correct, total = (
            np.bincount(labels, values, num_languages)
            for values in (counts * is_correct, counts)
        )
        accuracy[:, bit] = (correct + 1) / (total + 2)
    return slopes, intercepts, accuracy * num_bits / accuracy.sum(axis=1, keepdims=True)
