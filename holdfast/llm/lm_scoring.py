"""Scoring documents by the cross-entropy difference of two bigram models (Moore and Lewis, 2010)."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
)
from holdfast.llm.corpus_counts import (
    MESSAGE_FIELDS,
    Request,
    aggregate_corpus_counts,
    build_messages,
    pack,
    pack_keys,
    relay_count,
    decode_replies,
    shard_count,
    assign_shards,
    unpack,
    unpack_keys,
)
from holdfast.llm.frames import text_batch_slices
from holdfast.llm.side_tables import materialize_compacted
from holdfast.llm.words import word_hashes
from holdfast.operators.partitioning import salted_join
from holdfast.sources.storage import materialize

Record = dict[str, Any]

BLOCK_FIELDS = "ids array<long>, lengths binary, tokens binary, words binary, by_frequency binary, n_words long, n_tokens long"
SCORE_FIELDS = "id long, n_tokens long, target_loss double, background_loss double"

# Documents are counted in blocks of this much text.
BLOCK_BYTES = 4 * 1024**2

# The numbers before those of the vocabulary: for no symbol, the start and end of a text, and any other word.
NOTHING, BORDER, UNKNOWN, FIRST_WORD = range(4)
# An n-gram's key is the number of its context, shifted by so many bits, plus that of its word.
NUMBER_BITS = 32

# The default result as DuckDB SQL, with the documents that `labels` calls good and not toxic as the target.
CROSS_ENTROPY_DIFFERENCE_SQL = r"""
WITH split AS (
    SELECT doc_id, doc_id IN (SELECT doc_id FROM labels WHERE quality = 1 AND toxic IS DISTINCT FROM 1) AS wanted,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
words AS (SELECT doc_id, wanted, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
vocabulary AS (SELECT word FROM words WHERE wanted GROUP BY word HAVING count(DISTINCT doc_id) >= 2),
symbols AS (
    SELECT doc_id, wanted, place, CASE WHEN word IN (FROM vocabulary) THEN word ELSE ' unknown' END AS word FROM words
    UNION ALL SELECT doc_id, wanted, len(words) + 1, ' border' FROM split WHERE len(words) > 0
),
tokens AS (
    SELECT doc_id, word, lag(word, 1, ' border') OVER (PARTITION BY doc_id, model ORDER BY place) AS context, model,
        (wanted OR model = 'background')::INT AS n
    FROM symbols, (VALUES ('target'), ('background')) models(model)
),
counted AS (
    SELECT doc_id, model, word,
        sum(n) OVER (PARTITION BY model) - sum(n) OVER (PARTITION BY model, doc_id) AS everything,
        sum(n) OVER (PARTITION BY model, word) - sum(n) OVER (PARTITION BY model, word, doc_id) AS single,
        sum(n) OVER (PARTITION BY model, context) - sum(n) OVER (PARTITION BY model, context, doc_id) AS before,
        sum(n) OVER (PARTITION BY model, context, word)
            - sum(n) OVER (PARTITION BY model, context, word, doc_id) AS pair
    FROM tokens
),
losses AS (
    SELECT doc_id, model, (single + (word LIKE ' %')::INT) / (everything + 2) AS alone,
        -log2(CASE WHEN before > 0 THEN 0.3 * pair / before + 0.7 * alone ELSE alone END) AS loss
    FROM counted
)
SELECT doc_id, count(loss) // 2 AS n_tokens,
    avg(loss) FILTER (model = 'target') AS target_entropy,
    avg(loss) FILTER (model = 'background') AS background_entropy,
    target_entropy - background_entropy AS score
FROM documents LEFT JOIN losses USING (doc_id) GROUP BY doc_id
"""


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    min_documents: int = 2,
    bigram_weight: float = 0.3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per row: its integer id, `n_tokens`, `target_entropy`, `background_entropy` and their difference, `score`.

    Entropies are in bits per token, so the lower the score, the more the text is like the target. The target model
    counts the rows whose id is in `target_ids`, and the background model all rows. Both know the lower-cased words
    of at least `min_documents` target rows, and one token for all others. Both mix bigram and unigram frequencies by
    the same fixed weights, so their different sizes don't change their smoothing. The end of a text is a token.

    A row is scored with its own counts left out of both models, or being in the target would decide its score.
    Repeated rows are separate documents. Null ids are passed on and are never in the target; target ids may repeat
    or be unknown. A text that is null or has no words gets 0 tokens and null scores. Without target rows, all words
    are unknown. Other columns of both tables are ignored.

    Every n-gram of every document is counted. The text is read once and never shuffled, however large the target
    is; later steps move ids and packed token numbers.
    """
    if min_documents < 2 or not 0 <= bigram_weight < 1:
        raise ValueError(
            "A token could get probability 0 unless min_documents >= 2 and 0 <= bigram_weight < 1"
        )
    doc_id = F.col(id_col).cast("long").alias("id")
    named = docs.select(doc_id, F.col(text_col).alias("text"))
    blocks = materialize(
        named.mapInArrow(_blocks, BLOCK_FIELDS).withColumn(
            "block", F.monotonically_increasing_id()
        )
    )
    count, words, tokens = (
        blocks.agg(F.count("*"), F.sum("n_words"), F.sum("n_tokens")).fillna(0).first()
    )
    word_shards, ngram_shards = (
        shard_count(docs.sparkSession, keys) for keys in (words, tokens)
    )
    word_parts = word_shards * relay_count(count)

    def number_words(documents: np.ndarray, part: int) -> np.ndarray:
        known = documents[:, 0] >= min_documents
        numbers = np.where(
            known, FIRST_WORD + part + word_parts * (np.cumsum(known) - 1), UNKNOWN
        )
        if numbers.max() >> NUMBER_BITS:
            raise OverflowError(
                f"The vocabulary exceeds 2^{NUMBER_BITS} words; raise min_documents"
            )
        return numbers

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_records(batches):
            losses = _Ngrams(block, ngram_shards).losses(
                decode_replies(block["counts"]).reshape(-1, 2), bigram_weight
            )
            yield pa.record_batch({"id": pa.array(block["ids"], pa.int64()), **losses})

    marked = blocks.join(
        _target_row_indices(blocks, target_ids.select(doc_id)).hint("merge"),
        "block",
        "left",
    )
    word_requests = _build_request_messages(
        marked, lambda block: _count_target_documents(block, word_shards)
    )
    vocabulary = aggregate_corpus_counts(word_requests, count, "numbers", number_words)
    # All three passes take the same columns of the blocks, so that they share one shuffle of them.
    numbered = marked.join(vocabulary, "block", "left")
    models = aggregate_corpus_counts(
        _build_request_messages(
            numbered, lambda block: _Ngrams(block, ngram_shards).request()
        ),
        count,
        "counts",
    )
    target, background = (
        F.try_divide(f"{model}_loss", "n_tokens") for model in ("target", "background")
    )
    return (
        numbered.join(models, "block", "left")
        .mapInArrow(score, SCORE_FIELDS)
        .select(
            F.col("id").alias(id_col),
            "n_tokens",
            target.alias("target_entropy"),
            background.alias("background_entropy"),
            (target - background).alias("score"),
        )
    )


def _target_row_indices(blocks: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Per `block` that has any, the row numbers of its target documents."""
    rows = blocks.select("block", F.posexplode("ids").alias("row", "id"))
    wanted = salted_join(rows, target_ids.distinct(), ["id"], "left_semi")
    return materialize_compacted(
        wanted.groupBy("block").agg(F.collect_list("row").alias("target_rows"))
    )


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
    """Large rows as dictionaries, one at a time."""
    return (
        batch[row : row + 1].to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def _build_request_messages(
    blocks: DataFrame, request: Callable[[Record], Request]
) -> DataFrame:
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            build_messages(block["block"], request(block))
            for block in _iter_records(batches)
        )

    return blocks.mapInArrow(send, MESSAGE_FIELDS)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per block of documents, with its sorted word hashes, and its tokens as their ranks by frequency."""
    for batch in batches:
        for portion in text_batch_slices(batch["text"], BLOCK_BYTES):
            docs = batch[portion]
            hashes, offsets = word_hashes(docs["text"])
            words, tokens, counts = np.unique(
                hashes, return_inverse=True, return_counts=True
            )
            by_frequency = np.argsort(-counts, kind="stable")
            arrays = {
                "lengths": np.diff(offsets),
                "tokens": np.argsort(by_frequency)[tokens],
            }
            packed = {name: [pack(numbers)] for name, numbers in arrays.items()}
            packed |= {
                "words": [pack_keys(words)],
                "by_frequency": [pack_keys(by_frequency)],
            }
            ids = pa.array([docs["id"].to_pylist()], pa.list_(pa.int64()))
            yield pa.record_batch(
                {
                    "ids": ids,
                    **packed,
                    "n_words": [len(words)],
                    "n_tokens": [len(tokens)],
                }
            )


def _word_places(block: Record) -> np.ndarray:
    """Each token's place among the block's sorted words."""
    return unpack_keys(block["by_frequency"]).view(np.int64)[unpack(block["tokens"])]


def _in_target(block: Record) -> np.ndarray:
    """Whether each of the block's documents belongs to the target."""
    return np.isin(np.arange(len(block["ids"])), block["target_rows"] or [])


def _count_target_documents(block: Record, shards: int) -> Request:
    """The block's words, and in how many of its target documents each occurs."""
    words = unpack_keys(block["words"])
    doc = offsets_to_row_indices(lengths_to_offsets(unpack(block["lengths"])))
    uses = np.sort((doc * len(words) + _word_places(block))[_in_target(block)[doc]])
    distinct = uses[np.diff(uses, prepend=-1) != 0]
    return (
        assign_shards(words, shards),
        words,
        np.bincount(distinct % max(len(words), 1), minlength=len(words)),
    )


class _Ngrams:
    """The tokens of a block in the shared vocabulary, and the keys of the n-grams that predict them."""

    def __init__(self, block: Record, shards: int):
        symbols = np.append(decode_replies(block["numbers"]), BORDER).view(np.uint64)
        lengths = unpack(block["lengths"])
        places = np.insert(
            _word_places(block), np.cumsum(lengths)[lengths > 0], len(symbols) - 1
        )
        self._tokens = symbols[places]
        self._offsets = lengths_to_offsets(lengths + (lengths > 0))
        self._doc = offsets_to_row_indices(self._offsets)
        self._in_target = _in_target(block)[self._doc]

        # Every document ends in a border, which is also the context of the next one's first word.
        bigrams = (np.roll(self._tokens, 1) << np.uint64(NUMBER_BITS)) + self._tokens
        self._keys, slots = np.unique(
            np.concatenate([[np.uint64(NOTHING)], symbols, bigrams]),
            return_inverse=True,
        )
        self._total_slot = slots[0]
        self._unigram_slots = slots[1 + places]
        self._bigram_slots = slots[1 + len(symbols) :]
        self._shards = assign_shards(mix64(self._keys), shards)
        self._by_shard = np.argsort(self._shards, kind="stable")

    def request(self) -> Request:
        """The keys, with their counts in the block's target documents and in all of them."""
        counts = np.zeros((len(self._keys), 2), np.int64)
        for model, counted in enumerate((self._in_target, slice(None))):
            for slots in (self._unigram_slots, self._bigram_slots):
                counts[:, model] += np.bincount(slots[counted], minlength=len(counts))
            counts[self._total_slot, model] = len(self._tokens[counted])
        return (
            self._shards[self._by_shard],
            self._keys[self._by_shard],
            counts[self._by_shard],
        )

    def losses(self, totals: np.ndarray, bigram_weight: float) -> dict[str, np.ndarray]:
        """Per document, its tokens and their summed losses in bits, given the corpus-wide counts of its request."""
        corpus = np.empty_like(totals)
        corpus[self._by_shard] = totals
        own_unigrams = self._own(self._unigram_slots)
        own_bigrams = self._own(self._bigram_slots)
        lengths = np.diff(self._offsets)
        found = {"n_tokens": lengths}
        for name, counts, counted in zip(
            ("target_loss", "background_loss"), corpus.T, (self._in_target, True)
        ):
            single = counts[self._unigram_slots] - counted * own_unigrams
            pair = counts[self._bigram_slots] - counted * own_bigrams
            # Known words occur in other documents too; the two symbols get one count more so that they can't have none.
            everything = counts[self._total_slot] - counted * lengths[self._doc]
            alone = (single + (self._tokens < FIRST_WORD)) / (everything + 2)
            context = np.roll(single, 1)
            context[self._offsets[:-1][lengths > 0]] = single[
                self._offsets[1:][lengths > 0] - 1
            ]
            in_context = np.divide(pair, context, out=alone.copy(), where=context > 0)
            found[name] = row_sums(
                -np.log2(bigram_weight * in_context + (1 - bigram_weight) * alone),
                self._offsets,
            )
        return found

    def _own(self, slots: np.ndarray) -> np.ndarray:
        """How often each token's n-gram occurs in the token's own document."""
        _, cell, counts = np.unique(
            self._doc * len(self._keys) + slots, return_inverse=True, return_counts=True
        )
        return counts[cell]
