"""Vectorised byte-pair encoding (BPE) using greedy tokenisation followed by verification.

A token sequence is the correct encoding of its bytes if and only if every adjacent pair is *compatible*,
that is, the correct encoding of its own bytes (Berglund and van der Merwe, 2023). A cheap greedy tokenisation
can therefore be verified pair by pair, and only words with an incompatible pair fall back to full BPE merging.

Words are concatenated into a flat array of values, with a parallel array of ascending word indices.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

NO_MERGE_RANK = np.iinfo(np.int32).max
"""Sentinel rank for a token pair with no merge rule."""

LONG_WORD_THRESHOLD = 512
"""Words longer than this many bytes use an equivalent heap-based merge, as merging in rounds is quadratic."""

Tokens = tuple[np.ndarray, np.ndarray]
"""Token ids and the index of the word each belongs to."""


class MergeTable:
    """Merge rules of a byte-level vocabulary, where each merged token comes from one rule over two earlier tokens."""

    def __init__(self, ids: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]):
        rules = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in merges],
            np.int64,
        )
        self._left, self._right, self._made = rules.reshape(-1, 3).T
        self._rules = pd.Index(self._left << 32 | self._right)
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)])
        ranks = np.arange(len(merges))
        self._born = np.full(max(ids.values()) + 1, -1)
        self._born[self._made] = ranks
        max_input_ranks = np.maximum(self._born[self._left], self._born[self._right])
        if (self._born[self._made] != ranks).any() or (max_input_ranks >= ranks).any():
            raise ValueError(
                "every token must be made by one merge of two older tokens"
            )

        reachable = set(self._byte_ids.tolist())
        for left, right, merged in rules[
            self.compatible(self._left, self._right, ranks)
        ].tolist():
            if left in reachable and right in reachable:
                reachable.add(merged)
        self._build_trie(
            {
                token: token_id
                for token, token_id in ids.items()
                if token_id in reachable
            }
        )

    def _build_trie(self, ids: Mapping[bytes, int]) -> None:
        """Build the token trie. Edge n, keyed by parent node and byte, leads to node n. Nodes 0-255 are single bytes."""
        nodes = {bytes([byte]): byte for byte in range(256)}
        for token in ids:
            for end in range(2, len(token) + 1):
                nodes.setdefault(token[:end], len(nodes))
        self._edges = pd.Index(
            [nodes.get(prefix[:-1], -1) << 8 | prefix[-1] for prefix in nodes]
        )
        self._token_at = np.array([ids.get(prefix, -1) for prefix in nodes])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._rules.get_indexer(left << 32 | right)
        return np.where(ranks < 0, NO_MERGE_RANK, ranks)

    def propose(self, data: np.ndarray, word_ids: np.ndarray) -> Tokens:
        """Tokenise greedily: find the longest match at every byte offset, then follow matches from each word's start."""
        padded_word_ids = np.append(word_ids, -1)
        tokens = self._byte_ids[data]
        ends = np.arange(1, len(data) + 1)
        starts = np.arange(len(data))
        nodes = data.astype(np.int64)
        depth = 1
        while len(starts):
            nodes = self._edges.get_indexer(
                nodes << 8 | data.take(starts + depth, mode="clip")
            )
            is_active = (nodes >= 0) & (
                padded_word_ids[starts + depth] == word_ids[starts]
            )
            starts = starts[is_active]
            nodes = nodes[is_active]
            depth = depth + 1
            node_tokens = self._token_at[nodes]
            match_starts = starts[node_tokens >= 0]
            tokens[match_starts], ends[match_starts] = (
                node_tokens[node_tokens >= 0],
                match_starts + depth,
            )

        is_token_start = np.diff(padded_word_ids, prepend=-1) != 0
        offsets = np.flatnonzero(is_token_start[:-1])
        while len(offsets):
            offsets = ends[offsets]
            offsets = offsets[~is_token_start[offsets]]
            is_token_start[offsets] = True
        return tokens[is_token_start[:-1]], word_ids[is_token_start[:-1]]

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = NO_MERGE_RANK,
    ) -> np.ndarray:
        """Return a mask of the pairs where no rule ranked below ``rank_limit`` merges across the token boundary.

        Merges are undone in descending rank order. After each step, the two tokens at the boundary must have
        no rule ranked below the merge just undone. When ranks are equal, the left merge applies first.
        """
        is_compatible = np.ones(len(left), bool)
        active_pairs = np.arange(len(left))
        while len(active_pairs):
            crosses_boundary = self._ranks(left, right) < rank_limit
            is_compatible[active_pairs[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                (self._born[left] >= 0) | (self._born[right] >= 0)
            )
            active_pairs = active_pairs[is_active]
            left = left[is_active]
            right = right[is_active]
            left_rank = self._born[left]
            right_rank = self._born[right]
            undo_left = left_rank > right_rank
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left_rank], left)
            right = np.where(undo_left, right, self._left[right_rank])
        return is_compatible

    def _merge_in_rounds(self, data: np.ndarray, word_ids: np.ndarray) -> list[Tokens]:
        """Run BPE in rounds, applying each unfinished word's lowest-ranked rule at its leftmost match."""
        tokens, finished = self._byte_ids[data], []
        while len(tokens):
            is_last = np.append(word_ids[1:] != word_ids[:-1], True)
            ranks = np.where(
                is_last, NO_MERGE_RANK, self._ranks(tokens, np.roll(tokens, -1))
            )
            starts = np.flatnonzero(np.roll(is_last, 1))
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(tokens)), starts
            )
            has_merge = best_merges >> 32 != NO_MERGE_RANK
            positions = best_merges[has_merge] & 0xFFFFFFFF
            is_active = has_merge.repeat(np.diff(starts, append=len(tokens)))
            finished.append((tokens[~is_active], word_ids[~is_active]))
            tokens[positions], is_active[positions + 1] = (
                self._made[ranks[positions]],
                False,
            )
            tokens = tokens[is_active]
            word_ids = word_ids[is_active]
        return finished

    def _merge_long(self, data: np.ndarray) -> np.ndarray:
        byte_tokens = self._byte_ids[data]
        heap = sorted(
            zip(
                self._ranks(byte_tokens[:-1], byte_tokens[1:]).tolist(),
                range(len(data)),
            )
        )
        tokens = [*byte_tokens.tolist(), -1]
        tombstone = -1
        prev_pos = list(range(-1, len(data)))
        next_pos = list(range(1, len(data) + 2))
        while heap and heap[0][0] != NO_MERGE_RANK:
            rank, pos = heapq.heappop(heap)
            if (
                tokens[pos] != self._left[rank]
                or tokens[next_pos[pos]] != self._right[rank]
            ):
                continue
            tokens[pos], tokens[next_pos[pos]] = int(self._made[rank]), tombstone
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left, right in (prev_pos[pos], pos), (pos, next_pos[pos]):
                if (pair := tokens[left] << 32 | tokens[right]) in self._rules:
                    heapq.heappush(heap, (self._rules.get_loc(pair), left))
        return np.array([token for token in tokens if token != tombstone])

    def encode(self, words: Sequence[bytes]) -> Tokens:
        """Return the tokens of each word in input order, equivalent to applying the merges in rank order."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        byte_word_ids = np.arange(len(words)).repeat(sizes)
        tokens, word_ids = self.propose(data, byte_word_ids)
        pairs = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        needs_fallback = np.zeros(len(words), bool)
        needs_fallback[
            word_ids[pairs[~self.compatible(tokens[pairs], tokens[pairs + 1])]]
        ] = True

        use_rounds = (needs_fallback & (sizes <= LONG_WORD_THRESHOLD))[byte_word_ids]
        parts = [
            (tokens[~needs_fallback[word_ids]], word_ids[~needs_fallback[word_ids]])
        ]
        parts += self._merge_in_rounds(data[use_rounds], byte_word_ids[use_rounds])
        for word_id in np.flatnonzero(needs_fallback & (sizes > LONG_WORD_THRESHOLD)):
            merged = self._merge_long(np.frombuffer(words[word_id], np.uint8))
            parts.append((merged, np.full(len(merged), word_id)))
        tokens, word_ids = map(np.concatenate, zip(*parts))
        order = word_ids.argsort(kind="stable")
        return tokens[order], word_ids[order]
