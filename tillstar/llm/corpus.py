"""Shared helpers for operators that process document tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.joins import bitmap_prefilter

ROW_KEY_SCHEMA = "key struct<id: bigint, content: bigint>"
"""DDL schema of the column produced by ``row_key``."""


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping other columns to avoid name collisions."""
    return documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    )


def row_key(id_col: str, *content_cols: str) -> Column:
    """Build a join key that identifies a row even if its id is null or shared by rows with different content."""
    fields = F.col(id_col).cast("bigint").alias("id"), F.xxhash64(*content_cols).alias(
        "content"
    )
    return F.struct(*fields).alias("key")


def apply_row_changes(
    df: DataFrame,
    key: Column,
    changes: DataFrame,
    apply: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Update or drop the rows that match ``changes``. Nearly all other rows bypass the shuffle.

    Args:
        changes: one row per affected ``key``.
        apply: receives ``key``, ``row`` (a struct of the original columns) and the change columns, which
            are null for the prefilter's few false positives. Returns the ``row`` values to keep.
    """
    keyed_df = df.select(key.alias("key"), F.struct("*").alias("row"))
    changed_keys = changes.select("key")
    updated_df = apply(
        bitmap_prefilter(keyed_df, changed_keys).join(changes, "key", "left")
    )
    return (
        bitmap_prefilter(keyed_df, changed_keys, passing=False)
        .select("row.*")
        .union(updated_df.select("row.*"))
    )


def filter_by_keep_flags(
    df: DataFrame, key: Column, keep_flags: DataFrame
) -> DataFrame:
    """Apply ``keep_flags`` (``key``, ``kept``): keep one row per kept or unlisted key and drop the rest."""
    return apply_row_changes(
        df,
        key,
        keep_flags,
        lambda joined: joined.filter("kept is not false").dropDuplicates(["key"]),
    )
