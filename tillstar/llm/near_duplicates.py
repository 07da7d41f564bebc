"""Near-duplicate detection using Order MinHash signatures, verified by banded alignment.

1. Texts with identical word sequences are deduplicated, leaving one representative and its signatures.
2. Texts that share a signature form a bucket. Only these candidates have their words shuffled.
3. Each bucket is hash-partitioned into blocks of bounded size, and similar texts are linked within each block.
   This suffices for nearly all buckets, and connects even a huge cluster of near duplicates in linear time.
4. In multi-block buckets, texts outside the largest class are compared with the other blocks, one tile (block
   pair) at a time, unless too many of their shingles are unique. No candidate is dropped because of bucket size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.corpus import select_id_and_text, filter_by_keep_flags
from tillstar.llm.order_minhash import OrderMinHash, label_occurrences
from tillstar.llm.text import decode_strings, hash_words
from tillstar.operators.batches import (
    Batches,
    Columns,
    rows_to_columns,
    map_batches,
    map_groups,
)
from tillstar.operators.components import (
    find_component_leaders,
    connected_components_from_edges,
)
from tillstar.operators.joins import lookup_join, bitmap_prefilter
from tillstar.sources.scratch import ScratchSpace

BLOCK_TEXTS = 1024
SHINGLES_PER_BLOCK = 2_000_000
"""A block holds about this many texts or shingles, whichever is reached first."""


def _compute_signatures(method: OrderMinHash, batch: pa.RecordBatch) -> Columns:
    rows = []
    for text in decode_strings(batch["text"]):
        word_hashes = hash_words(text)
        sequence = method.shingles(word_hashes)
        rows.append(
            (
                hashlib.blake2b(word_hashes.tobytes(), digest_size=16).digest(),
                len(sequence),
                method.sign(sequence),
            )
        )
    return batch["doc_id"], *rows_to_columns(rows)


def _pack_word_hashes(batch: pa.RecordBatch) -> Columns:
    return batch["doc_id"], [
        hash_words(text).astype(np.uint32).tobytes()
        for text in decode_strings(batch["text"])
    ]


def _build_shingle_sequences(
    method: OrderMinHash, word_hashes: pa.Array
) -> list[np.ndarray]:
    return [
        method.shingles(np.frombuffer(packed, np.uint32))
        for packed in word_hashes.to_pylist()
    ]


def _explode_shingles(method: OrderMinHash, batch: pa.RecordBatch) -> Columns:
    shingles = [
        label_occurrences(sequence)
        for sequence in _build_shingle_sequences(method, batch["words"])
    ]
    return batch["doc_id"].to_numpy().repeat(
        [len(sequence) for sequence in shingles]
    ), np.concatenate(shingles).view(np.int64)


def _find_edges_in_tile(method: OrderMinHash, batches: Batches) -> Iterator[Columns]:
    """Link each text to the minimum id in its component of verified pairs. Star graphs contract faster than chains."""
    tile = pa.Table.from_batches(batches)
    ids = tile["doc_id"].to_numpy()
    component_ids = ids.copy()
    for i, j in method.links(
        _build_shingle_sequences(method, tile["words"]), tile["class"].to_numpy()
    ):
        low, high = sorted((component_ids[i], component_ids[j]))
        component_ids[component_ids == high] = low
    yield ids[ids != component_ids], component_ids[ids != component_ids]


def _find_verified_edges(
    tile_assignments: DataFrame, word_hashes: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return verified edges between texts that share a ``bucket`` and ``tile`` but differ in ``class``."""
    tiled_texts = tile_assignments.select("bucket", "tile", "doc_id", "class").join(
        word_hashes, "doc_id"
    )
    return map_groups(
        tiled_texts,
        ["bucket", "tile"],
        partial(_find_edges_in_tile, method),
        "node bigint, other bigint",
        ["doc_id"],
    )


def _load() -> Column:
    """Return the fraction of a block that a text occupies, scaled by ``SHINGLES_PER_BLOCK``."""
    return F.greatest("shingles", F.lit(SHINGLES_PER_BLOCK // BLOCK_TEXTS))


def _count_blocks(load: Column) -> Column:
    return F.ceil(load / SHINGLES_PER_BLOCK)


def _assign_block(blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("bucket", "doc_id"), blocks)


def _get_bucket_members(texts: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the members and ``blocks`` count of each multi-text bucket, deduplicating buckets with the same members."""
    postings = texts.select(
        "doc_id", "shingles", F.explode("signatures").alias("bucket")
    )
    bucket_stats = postings.groupBy("bucket").agg(
        F.count("*").alias("texts"),
        F.min("doc_id").alias("lowest"),
        F.bit_xor(F.xxhash64("doc_id")).alias("roster"),
        _count_blocks(F.sum(_load())).alias("blocks"),
    )
    unique_buckets = (
        bucket_stats.filter("texts > 1")
        .groupBy("lowest", "roster", "blocks")
        .agg(F.min("bucket").alias("bucket"))
    )
    unique_buckets = scratch.keep(unique_buckets.select("bucket", "blocks"))
    return scratch.keep(
        lookup_join(
            bitmap_prefilter(postings, unique_buckets.select("bucket")),
            unique_buckets,
            ["bucket"],
            spread_by=["doc_id"],
        )
    )


def _filter_by_shingle_overlap(
    members: DataFrame, word_hashes: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Keep members that share enough shingles with all other members combined to possibly match one of them.

    This prunes, in linear time, the many texts that share a bucket only because they quote the same passage.
    """
    member_hashes = word_hashes.join(members, "doc_id", "left_semi")
    shingles = map_batches(
        member_hashes,
        partial(_explode_shingles, method),
        "doc_id bigint, shingle bigint",
    )
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.count("*").alias("texts"), F.min("doc_id").alias("doc_id")
    )
    unique_counts = (
        doc_frequencies.filter("texts = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("own"))
    )
    shared_count = F.col("shingles") - F.coalesce("own", F.lit(0))
    return members.join(unique_counts, "doc_id", "left").filter(
        shared_count >= F.floor(F.col("shingles") * method.threshold)
    )


def _assign_cross_block_tiles(members: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Assign tiles so each text outside its bucket's largest ``class`` shares one with every other text in the bucket.

    Texts outside the largest class fill the first (``outer``) blocks, and the largest class fills the remaining
    (``inner``) blocks. A tile pairs an outer block with itself or with a later block.
    """
    class_loads = members.groupBy("bucket", "class").agg(F.sum(_load()).alias("load"))
    layout = class_loads.groupBy("bucket").agg(
        F.max(F.struct("load", "class"))["class"].alias("largest"),
        _count_blocks(F.sum("load") - F.max("load")).alias("outer"),
        _count_blocks(F.max("load")).alias("inner"),
    )
    with_layout = lookup_join(
        members,
        scratch.keep(layout.filter("outer > 0")),
        ["bucket"],
        spread_by=["doc_id"],
    )
    is_outside_largest = F.col("class") != F.col("largest")
    block = F.when(is_outside_largest, _assign_block("outer")).otherwise(
        F.col("outer") + _assign_block("inner")
    )
    last_paired_block = (
        F.col("outer") + F.when(is_outside_largest, F.col("inner")).otherwise(0) - 1
    )
    paired = with_layout.select(
        "*",
        block.alias("block"),
        F.explode(F.sequence(F.lit(0), last_paired_block)).alias("partner"),
    )
    return paired.withColumn(
        "tile",
        F.shiftleft(F.least("block", "partner"), 32) + F.greatest("block", "partner"),
    )


def _build_similarity_edges(
    documents: DataFrame, texts: DataFrame, method: OrderMinHash, scratch: ScratchSpace
) -> DataFrame:
    members = _get_bucket_members(texts, scratch)
    candidates = bitmap_prefilter(documents, members.select("doc_id"))
    word_hashes = scratch.keep(
        map_batches(candidates, _pack_word_hashes, "doc_id bigint, words binary")
    )
    intra_block_edges = _find_verified_edges(
        members.withColumns(
            {"tile": _assign_block("blocks"), "class": F.col("doc_id")}
        ),
        word_hashes,
        method,
    )
    multi_block_members = members.filter("blocks > 1")
    if multi_block_members.isEmpty():
        return intra_block_edges

    leader_edges = find_component_leaders(
        scratch.keep(intra_block_edges), scratch
    ).select("node", F.col("leader").alias("other"))
    multi_block_members = _filter_by_shingle_overlap(
        multi_block_members, word_hashes, method
    ).join(leader_edges, F.col("doc_id") == F.col("node"), "left")
    multi_block_members = scratch.keep(
        multi_block_members.selectExpr(
            "bucket", "doc_id", "shingles", "coalesce(other, doc_id) as class"
        )
    )
    return leader_edges.union(
        _find_verified_edges(
            _assign_cross_block_tiles(multi_block_members, scratch), word_hashes, method
        )
    )


def _find_duplicate_components(documents: DataFrame, method: OrderMinHash) -> DataFrame:
    documents = select_id_and_text(documents).filter("doc_id is not null")
    with ScratchSpace(documents.sparkSession) as scratch:
        schema = "doc_id bigint, wording binary, shingles int, signatures array<bigint>"
        signatures = scratch.keep(
            map_batches(documents, partial(_compute_signatures, method), schema)
        )
        digest_groups = signatures.groupBy("wording").agg(
            F.min("doc_id").alias("other"), F.count("*").alias("copies")
        )
        duplicate_groups = scratch.keep(
            digest_groups.filter("copies > 1").drop("copies")
        )
        exact_duplicates = lookup_join(
            signatures.select("doc_id", "wording"),
            duplicate_groups,
            ["wording"],
            spread_by=["doc_id"],
        )
        exact_duplicates = scratch.keep(exact_duplicates.distinct())
        representatives = signatures.join(
            exact_duplicates.filter("doc_id != other"),
            ["doc_id", "wording"],
            "left_anti",
        )
        edges = _build_similarity_edges(
            documents, scratch.keep(representatives.distinct()), method, scratch
        )
        return connected_components_from_edges(
            scratch.keep(
                edges.union(exact_duplicates.select("doc_id", "other")).distinct()
            )
        )


def classify_near_duplicates(
    documents: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for each input row.

    A class is a connected component of the text similarity graph. It is identified by its lowest
    ``doc_id``, which is also the document that is kept. Words are split on whitespace and compared
    case-insensitively. Texts shorter than one shingle, including null and empty texts, match only texts with
    the same words. Rows that share an id count as one document; rows with a null id have no class and are
    kept. Texts are never truncated, other columns are ignored, and empty input yields empty output.
    """
    ids = select_id_and_text(documents).select("doc_id")
    return ids.join(
        _find_duplicate_components(documents, method),
        F.col("doc_id") == F.col("node"),
        "left",
    ).selectExpr(
        "doc_id",
        "coalesce(component, doc_id) as class_id",
        "coalesce(members, 1) as class_size",
        "coalesce(component = doc_id, true) as kept",
    )


def drop_near_duplicates(
    documents: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep one row per class (see ``classify_near_duplicates``) and all rows with a null id, preserving all columns."""
    keep_flags = _find_duplicate_components(documents, method).selectExpr(
        "node as key", "node = component as kept"
    )
    with_id = documents.filter("doc_id is not null")
    without_id = documents.filter("doc_id is null")
    return filter_by_keep_flags(
        with_id, F.col("doc_id").cast("bigint"), keep_flags
    ).union(without_id)
