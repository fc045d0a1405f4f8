"""Vectorized word tokenization and hashing over UTF-8 bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from holdfast.llm.arrays import (
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_offsets,
)

# Words are delimited by ASCII whitespace only.
WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_IN_WORD = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))
_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def token_spans(
    byte_kinds: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token starts, ends and per-text token offsets. A token is a run of bytes of the same nonzero kind."""
    boundaries = run_offsets(byte_kinds, offsets)
    token_runs = np.flatnonzero(byte_kinds[boundaries[:-1]])
    starts = boundaries[token_runs]
    return starts, boundaries[token_runs + 1], np.searchsorted(starts, offsets)


def leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Pack up to the first eight bytes of each span into a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    strided_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return strided_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each full span, processing it in eight-byte blocks."""
    lengths = ends - starts
    hashes = mix64(leading_bytes(data, starts, lengths)) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) // 8
    block_indices = concat_ranges(1, extra_blocks)
    block_starts = np.repeat(starts[long_spans], extra_blocks) + 8 * block_indices
    block_hashes = mix64(
        leading_bytes(
            data, block_starts, np.repeat(ends[long_spans], extra_blocks) - block_starts
        )
        ^ mix64(block_indices)
    )
    hashes[long_spans] += row_sums(block_hashes, lengths_to_offsets(extra_blocks))
    return mix64(hashes)


def word_hashes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word after ASCII lowercasing, and the per-text word offsets."""
    data, offsets = flatten_bytes(texts)
    starts, ends, word_offsets = token_spans(translate(data, _IN_WORD), offsets)
    return (
        hash_spans(np.frombuffer(data.tobytes().lower(), np.uint8), starts, ends),
        word_offsets,
    )
