"""Many-to-one joins for skewed data, where a single key may account for a large fraction of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.sketches import frequent_items

HOT_KEY_THRESHOLD = 0.002
"""Keys with at least this fraction of the rows are salted. Adaptive query execution handles the remaining skew."""

SALT_BUCKETS_PER_PARTITION = 32
"""Salt buckets are sized so that this many fill an average partition."""

SIEVE_WORDS = 2**21
"""Maximum number of 64-bit words in a bitmap filter, regardless of input size: 32 MB including word indexes."""

_SALT_COLUMN = "_salt"


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the session's auto-broadcast threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _compute_salt_bucket_counts(rows: DataFrame, hash_sql: str) -> dict[int, int]:
    """Map each hot key's hash to its salt bucket count. There are at most about 1 / HOT_KEY_THRESHOLD hot keys."""
    ((row_count, key_counts),) = frequent_items(
        rows, {"items": hash_sql}, HOT_KEY_THRESHOLD
    ).collect() or [(0, [])]
    total_buckets = SALT_BUCKETS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket_counts = {
        key_hash: count * total_buckets // row_count
        for key_hash, count in key_counts
        if count >= max(2, HOT_KEY_THRESHOLD * row_count)
    }
    return {key_hash: count for key_hash, count in bucket_counts.items() if count > 1}


def is_hot_key(rows: DataFrame, key: str) -> Column:
    """Return a predicate that matches rows with a hot key. Scans the key column to detect hot keys."""
    return F.xxhash64(key).isin(
        list(_compute_salt_bucket_counts(rows, f"xxhash64({key})"))
    )


def _join_key_hash_sql(
    keys: Sequence[str], left: DataFrame, right: DataFrame, in_runs: bool = False
) -> str:
    """Return SQL that hashes the join keys after casting to both sides' common types, since hashes are type-dependent.

    Args:
        in_runs: preserve locality, so that hashes within a bucket of 64 consecutive ids differ only in the low six bits.
    """
    common_schema = left.select(*keys).union(right.select(*keys)).schema
    if in_runs and [field.dataType.simpleString() for field in common_schema] == [
        "bigint"
    ]:
        id_sql = f"coalesce(cast({keys[0]} as bigint), -1L)"
        return f"(xxhash64({id_sql} >> 6) ^ ({id_sql} & 63))"
    return f"xxhash64({', '.join(f'cast({field.name} as {field.dataType.simpleString()})' for field in common_schema)})"


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    hot_in: DataFrame | None = None,
    broadcast: bool = True,
) -> DataFrame:
    """Join ``rows`` to a lookup table that has one row per key, salting hot keys as needed.

    A table within the broadcast threshold is joined directly. Otherwise, each hot key is split into salt
    buckets in proportion to its frequency, and only the lookup rows for those keys are replicated.

    Args:
        spread_by: columns that vary within a key. The salt is derived from their hash, so rows
            are partitioned deterministically across task retries.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        hot_in: a DataFrame with the same hot keys that is cheaper to scan than ``rows``.
        broadcast: set to False to prevent broadcasting either side. Use this when a side is much larger
            in memory than Spark's file-based estimate, as with exploded rows or long repeated strings.
    """
    keys = list(keys)
    if not broadcast:
        table = table.hint("merge")
    elif is_broadcastable(table):
        return rows.join(table, keys, how)
    hash_sql = _join_key_hash_sql(keys, rows, table)
    bucket_counts = _compute_salt_bucket_counts(
        rows if hot_in is None else hot_in, hash_sql
    )
    if not bucket_counts:
        return rows.join(table, keys, how)
    bucket_map_sql = f"map({', '.join(f'{key_hash}L, {count}' for key_hash, count in bucket_counts.items())})"
    num_buckets_sql = f"if({hash_sql} in ({', '.join(f'{key_hash}L' for key_hash in bucket_counts)}), {bucket_map_sql}[{hash_sql}], 1)"
    salt = F.expr(f"pmod(hash({', '.join(spread_by)}), {num_buckets_sql})")
    exploded_salts = F.expr(f"explode(sequence(0, {num_buckets_sql} - 1))")
    return (
        rows.withColumn(_SALT_COLUMN, salt)
        .join(
            table.withColumn(_SALT_COLUMN, exploded_salts), [*keys, _SALT_COLUMN], how
        )
        .drop(_SALT_COLUMN)
    )


def _build_bitmap_table(wanted: DataFrame, hash_sql: str) -> tuple[str, str, DataFrame]:
    """Return SQL for a row's word index and bit mask, and a broadcast bitmap of ``wanted`` (``_word``, ``_bits``)."""
    word_sql = f"pmod({hash_sql} >> 6, {SIEVE_WORDS})"
    mask_sql = f"shiftleft(1L, int({hash_sql} & 63))"
    return (
        word_sql,
        mask_sql,
        F.broadcast(
            wanted.groupBy(F.expr(f"{word_sql} as _word")).agg(
                F.expr(f"bit_or({mask_sql}) as _bits")
            )
        ),
    )


def bitmap_prefilter(
    rows: DataFrame, wanted: DataFrame, passing: bool = True
) -> DataFrame:
    """Drop most rows with no match in ``wanted``, without shuffling ``rows``. Matching rows are never dropped.

    Use this before a selective join. It is a single-hash Bloom filter stored as a table of bounded
    size. With ten million values in ``wanted``, the false positive rate is about 1 in 14.
    With ``passing=False``, return the dropped rows instead, which can bypass the join.
    """
    word_sql, mask_sql, bitmap = _build_bitmap_table(
        wanted, _join_key_hash_sql(wanted.columns, rows, wanted)
    )
    joined = rows.selectExpr("*", f"{word_sql} as _word").join(
        bitmap, "_word", "inner" if passing else "left"
    )
    return joined.filter(
        F.expr(f"coalesce(_bits, 0) & {mask_sql} != 0") == passing
    ).drop("_word", "_bits")


def split_by_bitmap(rows: DataFrame, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches in ``wanted`` and definite non-matches. Each scans ``rows`` without shuffling it.

    Spark would push a later semi or anti join below ``bitmap_prefilter`` and shuffle every row. This form prevents that.
    Adjacent ids share a bitmap row, which makes the bitmap for a load up to 64 times smaller.
    """
    word_sql, mask_sql, bitmap = _build_bitmap_table(
        wanted, _join_key_hash_sql(wanted.columns, rows, wanted, in_runs=True)
    )
    might_match = F.expr(f"{word_sql} = _word and _bits & {mask_sql} != 0")
    return rows.join(bitmap, might_match, "left_semi"), rows.join(
        bitmap, might_match, "left_anti"
    )


def null_safe_equals(left: Sequence[str], right: Sequence[str]) -> Column:
    """Build a null-safe equality join condition."""
    return reduce(
        Column.__and__,
        [
            F.expr(f"{left_key} <=> {right_key}")
            for left_key, right_key in zip(left, right, strict=True)
        ],
    )


def matching(rows: DataFrame, wanted: DataFrame, how: str = "left_semi") -> DataFrame:
    """Return rows with a null-safe match in ``wanted``, or the unmatched rows if ``how`` is ``left_anti``."""
    if how == "left_semi" and not is_broadcastable(wanted):
        rows, _ = split_by_bitmap(rows, wanted)
    aliases = [f"_wanted_{name}" for name in wanted.columns]
    return rows.join(
        wanted.toDF(*aliases), null_safe_equals(wanted.columns, aliases), how
    )


def split_anti_join(
    rows: DataFrame, excluded_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Anti join materialized ``rows`` to ``excluded_keys``, returning the unshuffled part and the small shuffled part."""
    if is_broadcastable(excluded_keys):
        return matching(rows, excluded_keys, "left_anti"), rows.limit(0)
    candidates, unmatched = split_by_bitmap(rows, excluded_keys)
    return unmatched, matching(candidates, excluded_keys, "left_anti")
