"""SetSketch (Ertl, 2021): a mergeable, locality-sensitive sketch of a set in 16-bit registers."""

from __future__ import annotations

import numpy as np

from holdfast.llm.arrays import mix64

# The paper's 16-bit configuration: logarithm base, exponential rate of the hash values and maximum register level.
BASE, RATE, TOP_LEVEL = 1.001, 20.0, 65_535


def sketch_sets(
    elements: np.ndarray, offsets: np.ndarray, num_registers: int
) -> np.ndarray:
    """Compute one row of registers for each set of 64-bit hashes.

    Each register maps every element to an exponentially distributed value and stores only the minimum, quantized
    to a log-scale level with base BASE. All registers of an empty set are 0.
    """
    non_empty = np.diff(offsets) > 0
    starts = offsets[:-1][non_empty]
    min_hashes = np.empty((num_registers, len(starts)), np.uint64)
    hash_buffer = np.empty_like(elements)
    for register, multiplier in enumerate(
        mix64(np.arange(num_registers)) | np.uint64(1)
    ):
        min_hashes[register] = np.minimum.reduceat(
            np.multiply(elements, multiplier, out=hash_buffer), starts
        )
    uniform = ((min_hashes.T >> np.uint64(12)) + 0.5) / 2.0**52
    levels = np.floor(1 - np.log(-np.log1p(-uniform) / RATE) / np.log(BASE))
    sketches = np.zeros((len(non_empty), num_registers), np.uint16)
    sketches[non_empty] = np.clip(levels, 0, TOP_LEVEL)
    return sketches


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of each pair of sets."""
    return np.maximum(left, right)


class JaccardEstimate:
    """Jaccard similarity estimates from pairs of sketches and their set sizes. The sets must be non-empty."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._registers = left.shape[1]
        self._above = (left > right).sum(axis=1)
        self._below = (left < right).sum(axis=1)
        self._equal = self._registers - self._above - self._below
        self._left_share = left_sizes / (left_sizes + right_sizes)
        self._right_share = 1 - self._left_share

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of the observed higher, lower and equal register counts, given `similarity`."""

        def compute_probability(excess: np.ndarray) -> np.ndarray:
            return -np.log1p(-np.maximum(excess, 1e-12) * (BASE - 1) / BASE) / np.log(
                BASE
            )

        p_above = compute_probability(self._left_share - self._right_share * similarity)
        p_below = compute_probability(self._right_share - self._left_share * similarity)
        p_equal = np.maximum(1 - p_above - p_below, 1e-12)
        return (
            self._above * np.log(p_above)
            + self._below * np.log(p_below)
            + self._equal * np.log(p_equal)
        )

    def similarity(self) -> np.ndarray:
        """Return the maximum likelihood estimate, using the closed form that holds for a base near 1."""
        u, v = self._left_share, self._right_share
        left = u**2 * (self._equal + self._below)
        right = v**2 * (self._equal + self._above)
        root = np.sqrt(
            (left - right) ** 2 + 4 * self._above * self._below * (u * v) ** 2
        )
        return (left + right - root) / (2 * self._registers * u * v)

    def may_reach(self, threshold: float, sigmas: float) -> np.ndarray:
        """Return False where a likelihood-ratio test puts the similarity below `threshold` at `sigmas` confidence."""
        estimate = self.similarity()
        return (estimate >= threshold) | (
            2 * (self.log_likelihood(estimate) - self.log_likelihood(threshold))
            <= sigmas**2
        )
