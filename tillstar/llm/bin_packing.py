"""Plan a bin packing from a histogram of item lengths.

Items of equal length are interchangeable, so runs of identical bins are processed together. Plan size
and planning time depend on the bin capacity, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class Placement(NamedTuple):
    """A run of ``bins`` bins starting at ``first_bin``, each holding ``per_bin`` items of ``length`` at ``offset``."""

    length: int
    first_bin: int
    bins: int
    per_bin: int
    offset: int


def _find_best_pair(counts: np.ndarray, free_space: int) -> tuple[int, int]:
    """Return the pair of lengths that best fills ``free_space``, breaking ties in favour of the longest item."""
    lengths = np.flatnonzero(counts[: free_space + 1])
    pair_indices = (
        lengths.searchsorted(
            np.minimum(free_space - lengths, lengths - (counts[lengths] == 1)), "right"
        )
        - 1
    )
    totals = np.where(pair_indices >= 0, lengths + lengths[pair_indices], 0)
    best_index = len(totals) - 1 - totals[::-1].argmax()
    return int(lengths[best_index]), int(lengths[pair_indices[best_index]])


def find_dominant_items(counts: np.ndarray, free_space: int) -> tuple[int, ...] | None:
    """Return the lengths of a dominant set of up to two items that fit in ``free_space``, or None if none is found.

    A set dominates another if the other can be partitioned into subsets that each fit in the space of one
    of its items: the two sets can then be swapped in any packing (Martello and Toth, 1990).
    """
    lengths = np.flatnonzero(counts[: free_space + 1])
    if not len(lengths):
        return ()
    longest = int(lengths[-1])
    shortest = lengths[:3].repeat(np.minimum(counts[lengths[:3]], 3))[:3]
    max_items = (shortest.cumsum() <= free_space).sum()
    if longest == free_space or max_items == 1:
        return (longest,)
    if max_items > 2:
        return None
    longer, shorter = _find_best_pair(counts, free_space)
    if longest >= longer + shorter:
        return (longest,)
    next_lengths = lengths[lengths > shorter][:2]
    alt_pair = next_lengths.repeat(np.minimum(counts[next_lengths], 2))[:2]
    return (
        (longer, shorter)
        if longer == longest and (len(alt_pair) < 2 or alt_pair.sum() > free_space)
        else None
    )


def fix_dominant_bins(counts: np.ndarray) -> Iterator[tuple[tuple[int, ...], int]]:
    """Yield (item lengths, bin count) for bins that belong to an optimal packing, removing their items from ``counts``.

    ``counts`` has an entry for each length from 0 to the capacity. Repeats until a full pass fixes no bins.
    """
    capacity, changed = len(counts) - 1, True
    while changed:
        changed = False
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length]:
                counts[length] -= 1
                dominant_items = find_dominant_items(counts, capacity - length)
                counts[length] += 1
                if dominant_items is None:
                    break
                # Removing items only eliminates alternatives, so the set stays dominant while enough items remain.
                pattern = Counter((length, *dominant_items))
                num_bins = min(
                    int(counts[item]) // per_bin for item, per_bin in pattern.items()
                )
                counts[list(pattern)] -= num_bins * np.array(list(pattern.values()))
                changed = True
                yield (length, *dominant_items), num_bins


def best_fit_decreasing(counts: np.ndarray, first_bin: int) -> Iterator[Placement]:
    """Place each item, longest first, in the fullest bin with enough free space."""
    capacity = len(counts) - 1
    # Sorted runs of equally full bins, as (free space, first bin, bin count). Starts with one empty bin per item.
    runs = [(capacity, first_bin, int(counts.sum()))]
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            free_space, run_start, run_size = runs.pop(bisect_left(runs, (length,)))
            per_bin = min(remaining, free_space // length)
            num_bins = min(run_size, remaining // per_bin)
            yield Placement(length, run_start, num_bins, per_bin, capacity - free_space)
            remaining -= num_bins * per_bin
            insort(runs, (free_space - per_bin * length, run_start, num_bins))
            if num_bins < run_size:
                insort(runs, (free_space, run_start + num_bins, run_size - num_bins))


def plan_packing(length_counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign items to bins numbered from 0, given the item count for each length from 1 to ``capacity``."""
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(length_counts)] = list(length_counts.values())
    placements, next_bin = [], 0
    for lengths, num_bins in fix_dominant_bins(counts):
        placements += [
            Placement(length, next_bin, num_bins, 1, sum(lengths[:i]))
            for i, length in enumerate(lengths)
        ]
        next_bin += num_bins
    return [*placements, *best_fit_decreasing(counts, next_bin)]
