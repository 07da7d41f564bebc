"""Vectorised utilities for converting text to code point arrays and words to 64-bit hashes."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

SPACE, SYMBOL, DIGIT, LETTER, CAPITAL = range(5)
NUM_CHAR_CLASSES = 5

_NUM_CODE_POINTS = 0x110000
_HASH_BASE = 0x9E3779B97F4A7C15
_CACHED_POWERS_LENGTH = 2**17


@cache
def character_kinds() -> np.ndarray:
    """Return a lookup table from code point to character class."""
    characters = np.arange(_NUM_CODE_POINTS, dtype=np.uint32).view("U1")
    is_letter = np.strings.isalpha(characters)
    conditions = [is_letter & np.strings.isupper(characters), is_letter]
    conditions += [np.strings.isnumeric(characters), np.strings.isspace(characters)]
    return np.select(
        conditions, np.uint8([CAPITAL, LETTER, DIGIT, SPACE]), np.uint8(SYMBOL)
    )


@cache
def lower_case() -> np.ndarray:
    """Return a lowercase lookup table. Each entry is a single code point, so text offsets are preserved."""
    lookup = np.arange(_NUM_CODE_POINTS, dtype=np.uint32)
    uppercase = np.flatnonzero(character_kinds() == CAPITAL)
    lookup[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return lookup


def decode_strings(column: pa.Array) -> list[str]:
    """Decode an Arrow column to strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    values = column.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [value.decode(errors="replace") if value else "" for value in values]


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) indices of each run of true values."""
    padded = np.zeros(len(mask) + 2, bool)
    padded[1:-1] = mask
    edges = (padded[1:] != padded[:-1]).nonzero()[0]
    return edges[::2], edges[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _compute_hash_powers(length: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.full(length, base, np.uint64).cumprod()
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )


_cached_hash_powers = cache(_compute_hash_powers)


def hash_spans(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a case-insensitive polynomial hash of each span, using prefix sums over the whole text."""
    powers, inverse_powers = (
        _cached_hash_powers(_CACHED_POWERS_LENGTH)
        if len(code_points) <= _CACHED_POWERS_LENGTH
        else _compute_hash_powers(len(code_points))
    )
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    (lower_case().take(code_points) * powers[: len(code_points)]).cumsum(
        out=prefix_sums[1:]
    )
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
        + (ends - starts).astype(np.uint64)
    )


def hash_words(text: str) -> np.ndarray:
    """Return the hash of each whitespace-delimited word, in order."""
    code_points = to_code_points(text)
    return hash_spans(
        code_points, *find_runs(character_kinds().take(code_points) != SPACE)
    )


def shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each window of ``width`` consecutive words. Shorter or empty input produces a single shingle."""
    num_shingles = max(1, len(word_hashes) - width + 1)
    hashes = np.ones(num_shingles, np.uint64)
    for offset in range(min(width, len(word_hashes))):
        hashes = hashes * _HASH_BASE + word_hashes[offset : offset + num_shingles]
    return mix64(hashes)


def count_prior_occurrences(values: np.ndarray) -> np.ndarray:
    """Count how many times each value occurs earlier in the array."""
    counts = np.zeros(len(values), np.uint64)
    sorted_values = np.sort(values)
    if (sorted_values[1:] == sorted_values[:-1]).any():
        counts[values.argsort(kind="stable")] = np.arange(
            len(values)
        ) - sorted_values.searchsorted(sorted_values)
    return counts
