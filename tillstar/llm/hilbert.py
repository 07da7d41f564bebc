"""Orderings of vectors along shifted Hilbert curves (Liao, Lopez and Leutenegger, 2001)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BITS_PER_DIMENSION = 8
GRID_EXTENT = 3.0
"""The grid covers this many standard deviations of the projected sample on either side of its mean."""


def hilbert_keys(cells: np.ndarray, bits: int = BITS_PER_DIMENSION) -> np.ndarray:
    """Return the Hilbert index of each grid cell as a row of big-endian bytes (Skilling, 2004)."""
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = axis >> level & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    gray_code = np.concatenate(
        [axes >> level & 1 for level in reversed(range(bits))]
    ).astype(np.uint8)
    return np.packbits(np.bitwise_xor.accumulate(gray_code), axis=0).T


def lift_to_sphere(
    vectors: np.ndarray, max_norm: float, is_query: np.ndarray | bool = False
) -> np.ndarray:
    """Map vectors onto a sphere one dimension higher, reducing maximum inner product to nearest-neighbour search."""
    norms = np.where(is_query, np.linalg.norm(vectors, axis=1), max_norm)
    scaled = vectors / np.maximum(norms, np.finfo(float).tiny)[:, None]
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
    )


@dataclass(frozen=True)
class HilbertCurve:
    """A low-dimensional projection with a shifted grid. Neighbours far apart on one curve can be close on another."""

    projection: np.ndarray
    shift: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, dimensions: int, seed: int) -> HilbertCurve:
        """Fit a random projection biased towards the sample's high-variance directions."""
        rng = np.random.default_rng(seed)
        mean = sample.mean(axis=0)
        directions = np.linalg.qr(
            (sample - mean).T @ rng.normal(size=(len(sample), dimensions))
        )[0]
        projection = directions / (
            4 * GRID_EXTENT * (((sample - mean) @ directions).std(axis=0).max() or 1)
        )
        return cls(
            projection,
            0.25 + rng.uniform(0, 0.5, projection.shape[1]) - mean @ projection,
        )

    def keys(self, points: np.ndarray) -> list[bytes]:
        cells = np.clip(
            (points @ self.projection + self.shift) * 2**BITS_PER_DIMENSION,
            0,
            2**BITS_PER_DIMENSION - 1,
        )
        return [key.tobytes() for key in hilbert_keys(cells)]
