"""Tests for Order MinHash, sequence alignment and near-duplicate clustering against brute-force comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    preserves_columns,
    generate_text,
    generate_words,
)
from tests.support import to_sorted_tuples
from tillstar.llm import near_duplicates
from tillstar.llm.alignment import has_common_subsequence, find_lcs_indices
from tillstar.llm.near_duplicates import classify_near_duplicates, drop_near_duplicates
from tillstar.llm.order_minhash import OrderMinHash
from tillstar.llm.text import hash_words


def lcs_length(left, right) -> int:
    row = [0] * (len(right) + 1)
    for left_value in left:
        prev_row, row = row, [0]
        for i, right_value in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_value == right_value
                else max(prev_row[i + 1], row[-1])
            )
    return row[-1]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 5), max_size=30), st.lists(st.integers(0, 6), max_size=30)
)
def test_alignments_are_longest_common_subsequences(left, right):
    expected_length = lcs_length(left, right)
    arrays = (np.array(left, int), np.array(right, int))
    assert has_common_subsequence(
        *arrays, expected_length
    ) and not has_common_subsequence(*arrays, expected_length + 1)
    subsequence = [left[i] for i in find_lcs_indices(*arrays)]
    assert len(subsequence) == lcs_length(subsequence, right) == expected_length


def test_alignment_band_widens_for_large_shifts():
    sequence = np.arange(1000)
    assert has_common_subsequence(
        sequence, np.roll(sequence, 150), 850
    ) and not has_common_subsequence(sequence, np.roll(sequence, 150), 851)


def test_signatures_are_sensitive_to_order_and_repetition():
    minhash = OrderMinHash(signatures=400)
    words = generate_words(1, 400)

    def estimate_similarity(left: list[str], right: list[str]) -> float:
        return np.mean(
            np.equal(
                *(
                    minhash.sign(minhash.shingles(hash_words(" ".join(doc))))
                    for doc in (left, right)
                )
            )
        )

    shuffled = [
        word for start in range(350, -1, -50) for word in words[start : start + 50]
    ]
    assert estimate_similarity(words, [word.upper() for word in words]) == 1
    assert estimate_similarity(
        words, words[:200] + ["edit"] + words[201:]
    ) == pytest.approx((391 / 401) ** 4, abs=0.06)
    assert (
        estimate_similarity(words, shuffled) < 0.02
        and estimate_similarity(words[:20] * 2, words[:20] * 10) < 0.02
    )


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"edit{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return words


def make_near_duplicate_texts() -> list[str]:
    """Generate variants above and below the threshold, an edit chain with dissimilar ends, and texts sharing only one passage."""
    rng = random.Random(3)
    chain = [generate_words(9, 90)]
    texts = [
        apply_random_edits(generate_words(seed, 90), rng.randint(0, 4), rng)
        for seed in (1, 1, 1, 2, 3)
        for _ in range(12)
    ]
    for _ in range(12):
        chain.append(apply_random_edits(chain[-1], 1, rng))
    texts += chain + [
        generate_words(7, 70) + generate_words(100 + seed, rng.choice([5, 20]))
        for seed in range(20)
    ]
    return [" ".join(words) for words in rng.sample(texts, len(texts))]


def cluster_by_brute_force(texts: list[str]) -> list[int]:
    shingles = [
        list(zip(*(text.split()[start:] for start in range(5)))) for text in texts
    ]
    cluster_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        min_overlap = 4 * (len(shingles[i]) + len(shingles[j])) / 9
        if (
            len(set(shingles[i]) & set(shingles[j])) >= min_overlap
            and lcs_length(shingles[i], shingles[j]) >= min_overlap
        ):
            ids_to_merge = cluster_ids[i], cluster_ids[j]
            cluster_ids = [
                min(ids_to_merge) if cluster_id in ids_to_merge else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


@pytest.mark.parametrize("block_texts", [1024, 3])
def test_clusters_match_brute_force_regardless_of_block_size(
    spark, no_shortcuts, monkeypatch, block_texts
):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block_texts)
    texts = make_near_duplicate_texts()
    expected = cluster_by_brute_force(texts)
    actual = to_sorted_tuples(
        classify_near_duplicates(documents(spark, enumerate(texts)))
    )
    assert actual == [
        (doc_id, cluster_id, expected.count(cluster_id), doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(expected)
    ]
    assert 10 < len(set(expected)) < 50


def test_clusters_and_deduplicates_edge_case_rows(spark):
    long_doc = generate_words(5, 150_000)
    rows = [
        (1, None),
        (2, " \n"),
        (3, "Two words"),
        (4, "two\nWORDS"),
        (5, "two other words"),
        (None, "two words"),
    ]
    rows += [
        (6, generate_text(6)),
        (6, generate_text(6)),
        (7, " ".join(long_doc)),
        (8, " ".join(long_doc[:-9] + ["end"])),
    ]
    rows += [(9, " ".join(long_doc[:100_000] + generate_words(6, 50_000)))]
    input_df = documents(spark, rows)
    assert to_sorted_tuples(classify_near_duplicates(input_df).drop("kept")) == [
        *[(1, 1, 2), (2, 1, 2), (3, 3, 2), (4, 3, 2), (5, 5, 1), (6, 6, 1), (6, 6, 1)],
        *[(7, 7, 2), (8, 7, 2), (9, 9, 1), (None, None, 1)],
    ]
    deduplicated_df = drop_near_duplicates(input_df)
    assert [row[0] for row in to_sorted_tuples(deduplicated_df)] == [
        1,
        3,
        5,
        6,
        7,
        9,
        None,
    ] and preserves_columns(deduplicated_df, input_df)


def test_empty_input_returns_no_clusters(spark):
    assert classify_near_duplicates(documents(spark, [])).isEmpty()
