"""Tests for the cuckoo filter, the digest index built on it, and exact deduplication."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, preserves_columns, generate_text
from tests.support import to_sorted_tuples
from tillstar.llm import exact_duplicates
from tillstar.llm.cuckoo import CuckooFilter, Shard
from tillstar.llm.exact_duplicates import (
    DigestIndex,
    drop_exact_duplicates,
    group_exact_duplicates,
)


def digest(value) -> bytes:
    return hashlib.sha256(str(value).encode()).digest()


def test_shard_resizes_from_stored_keys_without_false_negatives():
    rng = random.Random(1)
    shard = Shard(CuckooFilter(), {})
    row_counts = {}
    for _ in range(30_000):
        key = digest(rng.randrange(12_000))
        delta = -1 if row_counts.get(key) and rng.random() < 0.5 else 1
        row_counts[key] = row_counts.get(key, 0) + delta
        shard.change(key, delta)
    restored_filter = CuckooFilter(bytes(shard.filter))
    assert shard.rows == {key: count for key, count in row_counts.items() if count}
    assert all(key in restored_filter for key in shard.rows) and len(
        bytes(restored_filter)
    ) <= 5 * len(shard.rows)
    assert (
        sum(key in restored_filter for key, count in row_counts.items() if not count)
        < 5
    )
    assert sum(digest(-i) in restored_filter for i in range(1, 20_000)) < 15


LONG_TEXT = generate_text(1, 300_000)
ROWS = [
    (1, "Same É"),
    (2, "sAME É"),
    (3, "same é"),
    (4, None),
    (5, ""),
    (None, ""),
    (6, "twice"),
    (6, "twice"),
]
ROWS += [(7, LONG_TEXT + "a"), (8, LONG_TEXT + "b"), (9, LONG_TEXT.upper() + "A")]


def test_groups_duplicates_under_largest_id(spark, no_shortcuts):
    groups = to_sorted_tuples(group_exact_duplicates(documents(spark, ROWS)))
    assert [row[:4] for row in groups] == [
        *[
            (1, 2, 2, False),
            (2, 2, 2, True),
            (3, 3, 1, True),
            (4, 5, 3, False),
            (5, 5, 3, True),
        ],
        *[
            (6, 6, 2, True),
            (6, 6, 2, True),
            (7, 9, 2, False),
            (8, 8, 1, True),
            (9, 9, 2, True),
            (None, 5, 3, False),
        ],
    ]
    assert groups[0][4] == digest("same É")


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    input_df = documents(spark, ROWS + [(100 + i, "hot") for i in range(3000)])
    deduplicated_df = drop_exact_duplicates(input_df)
    assert to_sorted_tuples(deduplicated_df.select("doc_id")) == [
        (2,),
        (3,),
        (5,),
        (6,),
        (8,),
        (9,),
        (3099,),
    ] and preserves_columns(deduplicated_df, input_df)


def test_empty_input_returns_no_groups(spark):
    assert group_exact_duplicates(documents(spark, [])).isEmpty()


def test_resolves_hash_collisions_by_content(spark, monkeypatch):
    monkeypatch.setattr(
        exact_duplicates,
        "_digest_batch",
        lambda batch: (batch["key"], [bytes(32)] * len(batch)),
    )
    groups_df = group_exact_duplicates(documents(spark, enumerate(["a", "b", "A"])))
    assert to_sorted_tuples(groups_df.select("doc_id", "keep_id")) == [
        (0, 2),
        (1, 1),
        (2, 2),
    ]


@pytest.mark.parametrize("rows_per_shard", [250_000, 350])
def test_index_reflects_inserts_and_deletes(
    spark, no_shortcuts, tmp_path, monkeypatch, rows_per_shard
):
    monkeypatch.setattr(exact_duplicates, "ROWS_PER_SHARD", rows_per_shard)
    DigestIndex.empty(spark).insert(
        documents(spark, [(i, f"text {i}") for i in range(1000)])
    ).save(str(tmp_path))
    index = DigestIndex.load(spark, str(tmp_path))
    index = index.insert(
        documents(spark, [(1000 + i, f"TEXT {i}") for i in range(998, 1100)])
    )
    index = index.delete(documents(spark, [(0, None), (1999, None), (-5, None)]))

    query_df = documents(
        spark, [(i, f"Text {i}") for i in (0, 1, 998, 999, 1050, 5000)]
    )
    assert to_sorted_tuples(index.find(query_df)) == [
        (1, 1, 1),
        (998, 1998, 2),
        (999, 999, 1),
        (1050, 2050, 1),
    ]
    assert to_sorted_tuples(index.stored_keys().agg(F.count("*"), F.sum("rows"))) == [
        (1099, 1100)
    ]
    assert index.shard_count == (3 if rows_per_shard > 1000 else 6)
