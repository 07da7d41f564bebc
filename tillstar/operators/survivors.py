"""Deterministic deduplication by key, independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import split_by_bitmap


def build_sort_key(columns: Sequence[str]) -> Column:
    """Build a struct that sorts by the given columns in order, with nulls last and strings compared by code point."""
    fields = [
        f"{name} is null as _{index}, {name} as {name.split('.')[-1]}"
        for index, name in enumerate(columns)
    ]
    return F.expr(f"struct({', '.join(fields)})")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one whole row per key, choosing the row that sorts first by the remaining columns.

    Uses an aggregate rather than a window, so each task reduces its duplicates to one row per key
    before the shuffle.
    """
    value_columns = [name for name in df.columns if name != key]
    min_rows = df.groupBy(key).agg(F.min(build_sort_key(value_columns)).alias("lowest"))
    return min_rows.selectExpr(
        *[name if name == key else f"lowest.{name}" for name in df.columns]
    )


def find_duplicate_keys(keys: DataFrame) -> DataFrame:
    """Return the keys that occur more than once."""
    return keys.groupBy(*keys.columns).count().filter("count > 1").drop("count")


def deduplicate_mostly_unique(
    df: DataFrame, key: str, keep: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``deduplicate_by_key`` when duplicates are rare, shuffling full rows only for candidate duplicates."""
    candidates, unique_rows = split_by_bitmap(
        df, keep(find_duplicate_keys(df.select(key)))
    )
    return unique_rows.union(deduplicate_by_key(candidates, key))
