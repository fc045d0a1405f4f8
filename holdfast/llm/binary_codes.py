"""Binary quantization of randomly rotated unit vectors with correction factors, based on RaBitQ (Gao and Long, 2024)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Short vectors are padded to this many dimensions before rotation, which tightens the confidence bounds.
MIN_BITS = 256


@dataclass(frozen=True)
class Quantizer:
    """Encodes each vector as two binary codes, using independent rotations.

    A code stores the signs of the rotated vector, and its correction factor is the cosine between the two.
    Inverse-rotating the signs and dividing by the factor gives the original vector plus zero-mean orthogonal
    noise. One vector's first code and another's second therefore give an unbiased estimate of their inner
    product without needing either original vector.
    """

    rotations: np.ndarray

    @classmethod
    def random(cls, dimensions: int, seed: int) -> Quantizer:
        bits = max(MIN_BITS, 8 * math.ceil(dimensions / 8))
        q, r = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((2, bits, dimensions))
        )
        return cls(q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None, :])

    @property
    def bits(self) -> int:
        return self.rotations.shape[1]

    @property
    def dimensions(self) -> int:
        return self.rotations.shape[2]

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sign bits and correction factors of both codes for each unit vector."""
        rotated = unit_vectors @ self.rotations.reshape(-1, self.dimensions).T
        factors = np.abs(rotated).reshape(len(unit_vectors), 2, self.bits).sum(
            axis=2
        ) / math.sqrt(self.bits)
        return rotated > 0, factors.astype(np.float32)

    def restore(
        self, bits: np.ndarray, factors: np.ndarray, code_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the vectors reconstructed from code 0 or 1, and their noise variance per direction."""
        signs = (
            2
            * bits[:, code_index * self.bits : (code_index + 1) * self.bits].astype(
                np.float32
            )
            - 1
        )
        factor = factors[:, code_index]
        reconstructed = (
            signs
            @ self.rotations[code_index].astype(np.float32)
            / (factor * math.sqrt(self.bits))[:, None]
        )
        return reconstructed, (1 / factor**2 - 1) / (self.bits - 1)

    def standard_error(
        self, left_variance: np.ndarray, right_variance: np.ndarray, cosine: float
    ) -> np.ndarray:
        """Return the standard error of the estimated inner product of two vectors, given their true cosine."""
        cross_term = (
            left_variance * right_variance * max(self.dimensions - 2 + cosine**2, 0)
        )
        return np.sqrt((left_variance + right_variance) * (1 - cosine**2) + cross_term)
