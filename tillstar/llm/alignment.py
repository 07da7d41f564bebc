"""Linear-space longest common subsequence (LCS) algorithms for sequences of hashes."""

from __future__ import annotations

import numpy as np

_INITIAL_BAND_WIDTH = 32


def _membership_mask(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    if not len(lookup):
        return np.zeros(len(values), bool)
    sorted_lookup = np.sort(lookup)
    return sorted_lookup.take(sorted_lookup.searchsorted(values), mode="clip") == values


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = (left[:length] != right[:length]).nonzero()[0]
    return int(mismatches[0]) if len(mismatches) else length


def _trim_sequences(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop unshared values and match the common prefix and suffix; neither step changes the LCS length.

    Returns the matched indices of ``left``, its remaining indices, and the remaining values of ``right``.
    """
    indices = _membership_mask(left, right).nonzero()[0]
    right = right[_membership_mask(right, left)]
    left = left[indices]
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    end = len(left) - suffix_len
    return (
        np.concatenate([indices[:prefix_len], indices[end:]]),
        indices[prefix_len:end],
        right[prefix_len : len(right) - suffix_len],
    )


def _banded_lcs_length(shorter: np.ndarray, longer: np.ndarray, max_gaps: int) -> int:
    """Return the LCS length within the diagonal band reachable with at most ``max_gaps`` gaps in ``shorter``."""
    width = len(longer) - len(shorter) + 2 * max_gaps + 1
    padded = np.pad(longer, max_gaps)
    in_bounds = np.pad(np.ones(len(longer), bool), max_gaps)
    dp_row = np.zeros(width + 1, np.int32)
    for i, value in enumerate(shorter):
        matches = (padded[i : i + width] == value) & in_bounds[i : i + width]
        np.maximum.accumulate(
            np.maximum(dp_row[:-1] + matches, dp_row[1:]), out=dp_row[:-1]
        )
    return int(dp_row[-2])


def has_common_subsequence(
    left: np.ndarray, right: np.ndarray, min_length: int
) -> bool:
    """Return whether the sequences have a common subsequence of at least ``min_length`` elements.

    The band doubles until it contains such an alignment or reaches the maximum width needed, so the result is exact.
    """
    matched, remaining, right = _trim_sequences(left, right)
    shorter, longer = sorted((left[remaining], right), key=len)
    min_length -= len(matched)
    if min_length <= 0 or min_length > len(shorter):
        return min_length <= 0
    allowed_gaps = _INITIAL_BAND_WIDTH
    max_gaps = len(shorter) - min_length
    while _banded_lcs_length(shorter, longer, min(allowed_gaps, max_gaps)) < min_length:
        if allowed_gaps >= max_gaps:
            return False
        allowed_gaps *= 2
    return True


def _lcs_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    dp_row = np.zeros(len(right) + 1, np.int32)
    for value in left:
        np.maximum.accumulate(
            np.maximum(dp_row[:-1] + (right == value), dp_row[1:]), out=dp_row[1:]
        )
    return dp_row


def find_lcs_indices(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the indices in ``left`` of an LCS, found by divide and conquer (Hirschberg, 1975)."""
    matched, remaining, right = _trim_sequences(left, right)
    if not len(remaining) or not len(right):
        return matched
    if len(remaining) == 1:
        return np.sort(
            np.concatenate(
                [matched, remaining[_membership_mask(left[remaining], right)]]
            )
        )
    upper, lower = np.array_split(remaining, 2)
    split_scores = (
        _lcs_prefix_lengths(left[upper], right)
        + _lcs_prefix_lengths(left[lower][::-1], right[::-1])[::-1]
    )
    split = split_scores.argmax()
    halves = (
        upper[find_lcs_indices(left[upper], right[:split])],
        lower[find_lcs_indices(left[lower], right[split:])],
    )
    return np.sort(np.concatenate([matched, *halves]))
