"""A cuckoo filter over digests (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) and its backing key store."""

from __future__ import annotations

import random
from array import array
from collections.abc import Iterable

SLOTS_PER_BUCKET = 4
"""Fingerprints per bucket. With 16-bit fingerprints, the false positive rate is about 1 in 8,000."""

INITIAL_BUCKETS = 64
MAX_KICKS = 500


class CuckooFilter:
    """Approximate membership with deletion. Ignores a digest's first four bytes, which determine the shard."""

    def __init__(self, table: bytes = bytes(2 * SLOTS_PER_BUCKET * INITIAL_BUCKETS)):
        self._slots = array("H", table)
        self._mask = len(self._slots) // SLOTS_PER_BUCKET - 1

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def _other_bucket(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ (fingerprint * 0x9E3779B1 >> 8)) & self._mask

    def _locate(self, digest: bytes) -> tuple[int, tuple[int, int]]:
        fingerprint = int.from_bytes(digest[4:6], "big") or 1
        bucket = int.from_bytes(digest[6:14], "big") & self._mask
        return fingerprint, (bucket, self._other_bucket(bucket, fingerprint))

    def _find(self, value: int, buckets: Iterable[int]) -> int | None:
        for bucket in buckets:
            entries = self._slots[
                bucket * SLOTS_PER_BUCKET : (bucket + 1) * SLOTS_PER_BUCKET
            ]
            if value in entries:
                return bucket * SLOTS_PER_BUCKET + entries.index(value)
        return None

    def __contains__(self, digest: bytes) -> bool:
        return self._find(*self._locate(digest)) is not None

    def add(self, digest: bytes) -> bool:
        """Insert a digest and return whether it fit. On failure, a fingerprint is lost and a rebuild is required."""
        fingerprint, buckets = self._locate(digest)
        free_slot = self._find(0, buckets)
        if free_slot is None:
            rng = random.Random(fingerprint)
            bucket = buckets[0]
            for _ in range(MAX_KICKS):
                victim_slot = bucket * SLOTS_PER_BUCKET + rng.randrange(
                    SLOTS_PER_BUCKET
                )
                fingerprint, self._slots[victim_slot] = (
                    self._slots[victim_slot],
                    fingerprint,
                )
                bucket = self._other_bucket(bucket, fingerprint)
                if (free_slot := self._find(0, [bucket])) is not None:
                    break
            else:
                return False
        self._slots[free_slot] = fingerprint
        return True

    def remove(self, digest: bytes) -> None:
        """Remove a previously added digest."""
        self._slots[self._find(*self._locate(digest))] = 0


class Shard:
    """A cuckoo filter and its stored keys: the live digests and their row counts."""

    def __init__(self, filter: CuckooFilter, row_counts: dict[bytes, int]):
        self.filter, self.rows = filter, row_counts

    def change(self, digest: bytes, delta: int) -> None:
        """Adjust a digest's row count by ``delta``. The digest stays in the filter while its count is positive."""
        if digest in self.filter and digest in self.rows:
            self.rows[digest] += delta
            if self.rows[digest] <= 0:
                del self.rows[digest]
                self.filter.remove(digest)
        elif delta > 0:
            self.rows[digest] = delta
            inserted = self.filter.add(digest)
            while not inserted:
                self.filter = CuckooFilter(bytes(2 * len(bytes(self.filter))))
                inserted = all(map(self.filter.add, self.rows))
