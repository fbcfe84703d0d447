"""Encode vectors as binary codes using iterative quantisation (Gong and Lazebnik, 2011)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WORD_BITS = 64


@dataclass(frozen=True)
class Quantiser:
    """Encodes a vector as the signs of `(vector - mean) @ projection`, packed into 64-bit words."""

    mean: np.ndarray
    projection: np.ndarray

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Return the binary codes as an array of shape (num_vectors, num_words)."""
        signs = (vectors - self.mean) @ self.projection > 0
        return np.packbits(signs, axis=1, bitorder="little").view("<u8")


def fit_quantiser(
    sample: np.ndarray, num_words: int, rng: np.random.Generator, iterations: int = 30
) -> Quantiser:
    """Centre the sample to balance the bits, then learn rotations of its principal components.

    Each rotation yields at most 64 bits, capped by the vector dimension. Longer codes use
    additional rotations, each learned from a different random initialisation.
    """
    mean = sample.mean(axis=0)
    centred = sample - mean
    components = np.linalg.eigh(centred.T @ centred)[1][:, -WORD_BITS:]
    projected = centred @ components
    num_bits = num_words * WORD_BITS
    rotations = [
        components @ learn_rotation(projected, rng, iterations)
        for _ in range(0, num_bits, components.shape[1])
    ]
    return Quantiser(mean, np.hstack(rotations)[:, :num_bits])


def learn_rotation(
    points: np.ndarray, rng: np.random.Generator, iterations: int
) -> np.ndarray:
    """Learn a rotation by alternating sign quantisation and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))[0]
    for _ in range(iterations):
        # Regularise towards the previous rotation to stabilise directions the points do not span.
        u, _, vt = np.linalg.svd(
            points.T @ np.sign(points @ rotation) + 1e-6 * rotation
        )
        rotation = u @ vt
    return rotation
