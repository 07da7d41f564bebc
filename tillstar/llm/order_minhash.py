"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019) over word shingles, with candidate verification."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillstar.llm.alignment import has_common_subsequence
from tillstar.llm.text import count_prior_occurrences, mix64, shingles

_ROUNDING_TOLERANCE = 1e-9


def label_occurrences(sequence: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index so that repeated shingles stay distinct."""
    return mix64(sequence + count_prior_occurrences(sequence))


def _build_parity_bitmaps(sequences: Sequence[np.ndarray]) -> np.ndarray:
    """Build one bitmap per text. Each shingle flips one bit, so Hamming distance is a lower bound on differing shingles."""
    num_bits = 64 * math.ceil(
        4 * np.mean([len(sequence) for sequence in sequences]) / 64
    )
    flip_counts = (
        np.bincount(
            (label_occurrences(sequence) % num_bits).astype(np.intp), minlength=num_bits
        )
        for sequence in sequences
    )
    return np.stack([np.packbits(counts & 1) for counts in flip_counts]).view(np.uint64)


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity threshold and signature scheme for near-duplicate detection.

    The similarity of two texts is L / (A + B - L), where A and B are their shingle counts and L is the
    length of the longest common subsequence (LCS) of their shingles. This is Jaccard similarity, except
    that repeated shingles count separately and reordered shingles do not count as shared.

    Attributes:
        picks: shingles per signature. Texts share a signature if their lowest-hashing shingles match in the same order.
        signatures: signatures per text. With the defaults, the false negative rate is 1 in 40,000 at the
            threshold and 1 in a billion at similarity 0.9. It is higher for texts under twenty words.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    picks: int = 4
    signatures: int = 20

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            mix64(np.arange(1, self.signatures + self.picks + 1, dtype=np.uint64)) | 1
        )

    def shingles(self, word_hashes: np.ndarray) -> np.ndarray:
        return shingles(word_hashes, self.shingle_words)

    def sign(self, sequence: np.ndarray) -> np.ndarray:
        """Compute one signature per random permutation by hashing its lowest occurrence-labelled shingles in text order."""
        permutations = self._multipliers[: self.signatures]
        position_weights = self._multipliers[self.signatures :]
        num_picks = min(self.picks, len(sequence))
        min_indices = (
            permutations[:, None] * label_occurrences(sequence)
        ).argpartition(num_picks - 1, axis=1)[:, :num_picks]
        return mix64(
            sequence[np.sort(min_indices, axis=1)] @ position_weights[:num_picks]
            + permutations
        ).view(np.int64)

    def links(
        self, sequences: Sequence[np.ndarray], classes: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield index pairs of similar texts that form a spanning forest of the similarity graph over ``classes``.

        Pairs already in the same class, initially or after a merge, are skipped. So are pairs whose
        sizes or bitmaps show that they cannot reach the threshold.
        """
        classes = classes.copy()
        sizes = np.array([len(sequence) for sequence in sequences])
        bitmaps = _build_parity_bitmaps(sequences)
        for i in range(1, len(sequences)):
            candidates = (classes[:i] != classes[i]).nonzero()[0]
            combined_sizes = sizes[candidates] + sizes[i]
            min_lcs_lengths = np.ceil(
                combined_sizes * self.threshold / (1 + self.threshold)
                - _ROUNDING_TOLERANCE
            ).astype(int)
            hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(
                axis=1, dtype=int
            )
            slack = (
                combined_sizes
                - 2 * min_lcs_lengths
                - np.maximum(hamming_distances, abs(sizes[candidates] - sizes[i]))
            )
            feasible = (slack >= 0).nonzero()[0]
            pending = feasible[(-slack[feasible]).argsort(kind="stable")]
            while len(pending):
                best, pending = pending[0], pending[1:]
                if has_common_subsequence(
                    sequences[i], sequences[candidates[best]], min_lcs_lengths[best]
                ):
                    yield i, candidates[best]
                    classes[classes == classes[i]] = classes[candidates[best]]
                    pending = pending[classes[candidates[pending]] != classes[i]]
