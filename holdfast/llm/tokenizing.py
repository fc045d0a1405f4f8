"""Encode texts as SentencePiece token ids with byte spans, and decode ids back to text. No shuffle is required."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import to_list_array, lengths_to_offsets
from holdfast.llm.frames import with_text_results
from holdfast.llm.piece_model import PieceModel


def with_pieces(
    docs: DataFrame, model: PieceModel, round_trip: bool = False, text_col: str = "text"
) -> DataFrame:
    """Tokenize each text in full, adding the token `ids` and the `starts` and `ends` of their byte spans.

    The ids match the SentencePiece library exactly. Spans are contiguous, zero-based, end-exclusive UTF-8 byte ranges
    in the original text. If a character is split into several pieces, the last piece gets its span and the others
    get empty spans. With `round_trip`, the ids are also decoded into a `decoded` column in the same pass.

    No BOS or EOS ids are added. Null text is treated as empty and yields no pieces, and malformed UTF-8 is treated as
    the replacement character. Rows are encoded independently, without deduplication.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids, starts, ends, offsets = model.encode(texts)
        list_arrays = [to_list_array(values, offsets) for values in (ids, starts, ends)]
        return [*list_arrays, model.decode(ids, offsets)] if round_trip else list_arrays

    fields = "ids array<int>, starts array<int>, ends array<int>"
    return with_text_results(
        docs,
        text_col,
        f"{fields}, decoded string" if round_trip else fields,
        encode_batch,
    )


def decoded(ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text. A null array is treated as empty, and null ids are skipped."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield model.decode(
                batch.flatten().to_numpy(),
                lengths_to_offsets(batch.value_lengths().to_numpy()),
            )

    return decode(F.array_compact(F.coalesce(ids.cast("array<int>"), F.array())))
