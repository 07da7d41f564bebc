"""Exact deduplication using a sharded cuckoo-filter index of text digests.

Texts are compared after ASCII lowercasing, with null treated as empty. A digest that misses its shard's
filter is new, and its text is never shuffled. Only hits are verified against the texts with the same
digest, so neither filter false positives nor hash collisions can merge different texts.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.corpus import ROW_KEY_SCHEMA, filter_by_keep_flags, row_key
from tillstar.llm.cuckoo import CuckooFilter, Shard
from tillstar.operators.batches import Batches, Columns, map_batches, map_groups
from tillstar.operators.frames import create_literal_df, union_all
from tillstar.operators.joins import lookup_join, matching, bitmap_prefilter
from tillstar.sources.scratch import Materializer, ScratchSpace, materialize

ROWS_PER_SHARD = 250_000
"""The index is resharded when the average row count per shard exceeds this threshold."""

_SHARDS_SCHEMA = "shard int, filter binary, digests array<binary>, counts array<bigint>"
_MEMBERS_SCHEMA = f"{ROW_KEY_SCHEMA}, digest binary"
_TABLES = ("shards", "members", "content")


def _select_content(documents: DataFrame) -> DataFrame:
    return documents.select(row_key("doc_id", "text"), F.col("text").cast("string"))


def _digest_batch(batch: pa.RecordBatch) -> Columns:
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    return batch["key"], [
        hashlib.sha256((text or b"").lower()).digest() for text in texts
    ]


def _count_batch(batch: pa.RecordBatch) -> Columns:
    """Pre-aggregate digest counts map-side, so even a hot digest sends its shard only one row per batch."""
    return batch["digest"].value_counts().flatten()


def _count_digests(members: DataFrame) -> DataFrame:
    return map_batches(
        members.select("digest"), _count_batch, "digest binary, rows bigint"
    )


def _shard_id(shard_count: int) -> Column:
    digest_prefix = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("bigint")
    return (digest_prefix % shard_count).cast("int")


def _apply_changes(batches: Batches) -> Iterator[Columns]:
    """Apply row count deltas to one shard. The stored shard row, if any, comes first and has a null digest."""
    shard, shard_id = Shard(CuckooFilter(), {}), None
    for batch in batches:
        first = batch[:1].to_pylist()[0]
        shard_id = first["shard"]
        if first["digest"] is None:
            shard = Shard(
                CuckooFilter(first["filter"]),
                dict(zip(first["digests"], first["counts"])),
            )
            batch = batch[1:]
        for digest, delta in zip(
            batch["digest"].to_pylist(), batch["rows"].to_pylist()
        ):
            shard.change(digest, delta)
    yield [shard_id], [bytes(shard.filter)], [list(shard.rows)], [
        list(shard.rows.values())
    ]


def _probe(batches: Batches) -> Iterator[Columns]:
    shard_filter = CuckooFilter()
    for batch in batches:
        if batch["filter"][0].is_valid:
            shard_filter, batch = CuckooFilter(batch["filter"][0].as_py()), batch[1:]
        yield [
            [digest for digest in batch["digest"].to_pylist() if digest in shard_filter]
        ]


def _get_candidate_buckets(
    members: DataFrame, content: DataFrame, hits: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return ``key``, ``digest`` and normalised ``text`` for the rows whose digest is in ``hits``."""
    candidates = scratch.keep(
        lookup_join(
            bitmap_prefilter(members, hits), hits, ["digest"], ["key"], "left_semi"
        ).distinct()
    )
    normalised = F.translate(
        F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return scratch.keep(
        bitmap_prefilter(content, candidates.select("key"))
        .withColumn("text", normalised)
        .join(candidates, "key")
    )


def _verify_matches(
    query_df: DataFrame, indexed_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return each matching query ``key`` with the ``keeper`` and count of the indexed rows that have the same text."""
    groups = indexed_df.groupBy("digest", "text").agg(
        F.max("key").alias("keeper"), F.count("*").alias("group_size")
    )
    matches = lookup_join(
        query_df, scratch.keep(groups), ["digest", "text"], spread_by=["key"]
    )
    return matches.select("key", "keeper", "group_size").distinct()


@dataclass(frozen=True)
class DigestIndex:
    """An immutable index of the live documents in a corpus. Inserts and deletes return a new index.

    Attributes:
        shards: one row per shard, with its filter and stored keys in separate columns.
        members: the key and digest of every live row.
        content: the key and text of every live row, read from the source tables until the index is saved.
    """

    shard_count: int
    shards: DataFrame
    members: DataFrame
    content: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession) -> DigestIndex:
        tables = (
            create_literal_df(spark, [], schema).limit(0)
            for schema in (
                _SHARDS_SCHEMA,
                _MEMBERS_SCHEMA,
                f"{ROW_KEY_SCHEMA}, text string",
            )
        )
        return cls(int(spark.conf.get("spark.sql.shuffle.partitions")), *tables)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> DigestIndex:
        shard_count = spark.read.parquet(f"{folder}/settings").first().shard_count
        return cls(
            shard_count, *(spark.read.parquet(f"{folder}/{name}") for name in _TABLES)
        )

    def save(self, folder: str) -> None:
        """Write the index to a new folder. Settings are written last, so a partial write cannot be loaded."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        settings = create_literal_df(
            self.shards.sparkSession,
            [{"shard_count": self.shard_count}],
            "shard_count int",
        )
        settings.write.parquet(f"{folder}/settings")

    def stored_keys(self) -> DataFrame:
        """Return each indexed ``digest`` and its row count, ``rows``."""
        return self.shards.select(F.inline(F.arrays_zip("digests", "counts"))).toDF(
            "digest", "rows"
        )

    def _changed_shards(self, changes: DataFrame, shard_count: int) -> DataFrame:
        shards = self.shards
        if shard_count != self.shard_count:
            shards = shards.limit(0)
            changes = changes.union(self.stored_keys())
        combined_df = union_all(
            [shards, changes.withColumn("shard", _shard_id(shard_count))]
        )
        return map_groups(
            combined_df, ["shard"], _apply_changes, _SHARDS_SCHEMA, order=["rows"]
        )

    def insert(
        self, documents: DataFrame, keep: Materializer = materialize
    ) -> DigestIndex:
        """Add every row, even if its text or id is already indexed."""
        content = _select_content(documents)
        added = keep(map_batches(content, _digest_batch, _MEMBERS_SCHEMA))
        members = self.members.union(added)
        shard_count = self.shard_count
        row_count = members.count()
        while row_count > shard_count * ROWS_PER_SHARD:
            shard_count *= 2
        shards = keep(self._changed_shards(_count_digests(added), shard_count))
        return DigestIndex(shard_count, shards, members, self.content.union(content))

    def delete(
        self, documents: DataFrame, keep: Materializer = materialize
    ) -> DigestIndex:
        """Delete indexed rows by ``doc_id``. A digest is removed when its last row is deleted."""
        ids = documents.select(F.col("doc_id").alias("id"))
        removed = keep(
            matching(self.members.withColumn("id", F.col("key.id")), ids).drop("id")
        )
        shards = keep(
            self._changed_shards(
                _count_digests(removed).withColumn("rows", -F.col("rows")),
                self.shard_count,
            )
        )
        members, content = (
            df.join(removed, "key", "left_anti") for df in (self.members, self.content)
        )
        return DigestIndex(self.shard_count, shards, members, content)

    def find(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``keep_id`` and ``group_size`` for the documents whose text is in the index."""
        content = _select_content(documents)
        with ScratchSpace(documents.sparkSession) as scratch:
            query_digests = scratch.keep(
                map_batches(content, _digest_batch, _MEMBERS_SCHEMA)
            )
            probes = query_digests.select(
                "digest", _shard_id(self.shard_count).alias("shard")
            ).distinct()
            combined_df = union_all([self.shards.select("shard", "filter"), probes])
            hits = scratch.keep(
                map_groups(
                    combined_df, ["shard"], _probe, "digest binary", order=["digest"]
                )
            )
            candidates = _get_candidate_buckets(
                self.members, self.content, hits, scratch
            )
            matches = _verify_matches(
                _get_candidate_buckets(query_digests, content, hits, scratch),
                candidates,
                scratch,
            )
            return materialize(
                matches.selectExpr(
                    "key.id as doc_id", "keeper.id as keep_id", "group_size"
                )
            )

    def copies(self) -> DataFrame:
        """Return ``key``, ``keeper`` and ``group_size`` for the indexed rows whose digest occurs more than once."""
        with ScratchSpace(self.shards.sparkSession) as scratch:
            hits = scratch.keep(self.stored_keys().filter("rows > 1").select("digest"))
            candidates = _get_candidate_buckets(
                self.members, self.content, hits, scratch
            )
            return materialize(_verify_matches(candidates, candidates, scratch))

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the SHA-256 ``digest`` for each indexed row."""
        return self.members.join(self.copies(), "key", "left").selectExpr(
            "key.id as doc_id",
            "coalesce(keeper, key).id as keep_id",
            "coalesce(group_size, 1) as group_size",
            "coalesce(keeper, key) = key as kept",
            "digest",
        )


def group_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalised text's ``digest`` for each row.

    In each duplicate group, the row with the largest ``doc_id`` is kept; null ids sort lowest. Null and
    empty texts are equal. Rows with the same id and text each count towards ``group_size`` and get the same
    result. Texts of any length are compared in full, other columns are ignored, and empty input gives empty output.
    """
    return DigestIndex.empty(documents.sparkSession).insert(documents).groups()


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows kept by ``group_exact_duplicates``, with all columns. Repeated rows are deduplicated."""
    with ScratchSpace(documents.sparkSession) as scratch:
        duplicates = (
            DigestIndex.empty(documents.sparkSession)
            .insert(documents, scratch.keep)
            .copies()
        )
    return filter_by_keep_flags(
        documents,
        row_key("doc_id", "text"),
        duplicates.selectExpr("key", "key = keeper as kept"),
    )
