"""NumPy helpers for Arrow batches. Ragged arrays are stored as a flat array plus row `offsets`."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row's elements, returning 0 for an empty row."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), np.int64 if values.dtype == bool else values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_offsets(values: np.ndarray, breaks: np.ndarray | int = 0) -> np.ndarray:
    """Return the offsets of runs of equal values, also splitting at each index in `breaks`."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    is_boundary[breaks] = True
    return np.flatnonzero(is_boundary)


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive row slices with total weight at most `max_weight`. An oversized row gets its own slice."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and row offsets of a string or binary column, treating nulls as empty."""
    binary = values.cast(pa.large_binary()).fill_null(b"")
    binary = binary.combine_chunks() if isinstance(binary, pa.ChunkedArray) else binary
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as one binary value."""
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def binary_array_to_matrix(
    values: pa.Array | pa.ChunkedArray, dtype: type
) -> np.ndarray:
    """Deserialize binary values into matrix rows. Inverse of `matrix_to_binary_array`."""
    return flatten_bytes(values)[0].view(dtype).reshape(len(values), -1)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def list_array_to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of numeric lists to a matrix, zero-padding shorter lists."""
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        values
    )
    return matrix
