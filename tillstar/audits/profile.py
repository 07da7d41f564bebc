"""Profile the staging table to inform data modeling decisions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import null_to_zero
from tillstar.operators.batches import Batches, Columns, map_partitions
from tillstar.operators.frames import create_literal_df, explode_structs, union_all
from tillstar.operators.sketches import distinct_sketch, merge_group
from tillstar.sources.locations import Source, read_table
from tillstar.tables import EXPORT_COLUMNS, STAGING

TEXT_COLUMNS_PER_SCAN = 7

CHUNK_BYTES = 2**26
"""Bytes of staging data that a task pre-aggregates at a time. Does not affect the result."""

FILE_COUNTERS = 2**20
"""Maximum number of buckets for per-file row counts. A collision only disables the fast path for those files."""

ENTITY_KEYS = {
    "customer": ("sale_customer_id", "file_id"),
    "seller": ("sale_seller_id", "file_id"),
    "product": ("sale_product_id", "file_id"),
    "store": ("store_email", None),
    "supplier": ("supplier_email", None),
}
"""Each entity's grouping key in staging and the column that scopes it, or None if the key is global."""


def _column_groups(size: int = TEXT_COLUMNS_PER_SCAN) -> list[tuple[str, ...]]:
    """Split the text columns into groups of at most ``size``.

    Scanning each group separately reads no value twice, and keeps each task's hash table and generated code small.
    """
    return [
        EXPORT_COLUMNS[start : start + size]
        for start in range(0, len(EXPORT_COLUMNS), size)
    ]


def staging_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return null, empty-string and exact distinct counts and the min/max length of every text column."""
    staging = read_table(spark, source, STAGING)
    unpivoted_df = union_all(
        staging.unpivot([], list(columns), "column_name", "value")
        for columns in _column_groups()
    )
    value_counts_df = unpivoted_df.groupBy("column_name", "value").count()
    all_columns_df = create_literal_df(
        spark,
        [{"column_name": name, "count": 0} for name in EXPORT_COLUMNS],
        "column_name string, count bigint",
    )
    return (
        union_all([value_counts_df, all_columns_df])
        .groupBy("column_name")
        .agg(
            F.expr("sum(count) as row_count"),
            F.expr("sum(if(value is null, count, 0)) as null_count"),
            F.expr("sum(if(value = '', count, 0)) as empty_count"),
            F.expr("count(value) as distinct_count"),
            F.expr("min(length(value)) as min_length"),
            F.expr("max(length(value)) as max_length"),
        )
    )


def approx_staging_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return non-null and approximate distinct counts (about 1% error) per text column, without shuffling values."""
    staging = read_table(spark, source, STAGING)

    def profile_columns(columns: tuple[str, ...]) -> DataFrame:
        # Hash values first because the sketch ignores empty strings.
        sketches_df = staging.groupBy(merge_group()).agg(
            *[F.expr(f"count({name}) as {name}_filled") for name in columns],
            *[
                distinct_sketch(
                    F.expr(f"if({name} is null, null, xxhash64({name}))")
                ).alias(name)
                for name in columns
            ],
        )
        merged_df = sketches_df.agg(
            *[
                F.expr(f"coalesce(sum({name}_filled), 0) as {name}_filled")
                for name in columns
            ],
            *[
                F.expr(f"hll_sketch_estimate(hll_union_agg({name})) as {name}")
                for name in columns
            ],
        )
        return merged_df.select(
            explode_structs(
                f"'{name}' as column_name, {name}_filled as filled_count, least({name}, {name}_filled) as approx_distinct"
                for name in columns
            )
        )

    return union_all(map(profile_columns, _column_groups()))


def _iter_chunks(batches: Batches) -> Iterator[pa.Table]:
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += batch.nbytes
        if size >= CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, size = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _preaggregate_batches(batches: Batches) -> Iterator[Columns]:
    for chunk in _iter_chunks(batches):
        encoded_columns = {
            name: chunk[name].combine_chunks().dictionary_encode("encode")
            for name in EXPORT_COLUMNS
        }
        codes = {
            name: column.indices.to_numpy() for name, column in encoded_columns.items()
        }
        file_ids, file_indices, row_counts = np.unique(
            chunk["file_id"].fill_null(0), return_inverse=True, return_counts=True
        )
        has_file_id = chunk["file_id"].is_valid().to_numpy()
        in_complete_file = has_file_id & (
            row_counts[file_indices] == chunk["file_rows"].to_numpy()
        )
        file_indices = np.where(has_file_id, file_indices, len(file_ids))
        for entity, (key, scope) in ENTITY_KEYS.items():
            row_indices = np.flatnonzero(chunk[key].is_valid())
            group_keys = codes[key] + file_indices * len(chunk) if scope else codes[key]
            _, first_indices, group_ids = np.unique(
                group_keys[row_indices], return_index=True, return_inverse=True
            )
            first_indices, varying_masks = row_indices[first_indices], np.zeros(
                len(first_indices), np.int64
            )
            for bit, column_codes in enumerate(codes.values()):
                varying_masks[
                    group_ids[
                        column_codes[row_indices]
                        != column_codes[first_indices][group_ids]
                    ]
                ] |= (1 << bit)

            is_complete = in_complete_file[first_indices] & bool(scope)
            masks, counts = np.unique(varying_masks[is_complete], return_counts=True)
            nulls = pa.nulls(len(masks))
            yield pa.repeat(entity, len(masks)), masks, nulls, counts, masks, *[
                nulls
            ] * len(encoded_columns)

            first_indices, varying_masks = (
                first_indices[~is_complete],
                varying_masks[~is_complete],
            )
            nulls = pa.nulls(len(first_indices))
            constant_values = {
                name: column.dictionary.take(
                    pa.array(
                        codes[name][first_indices], mask=varying_masks >> bit & 1 == 1
                    )
                )
                for bit, (name, column) in enumerate(encoded_columns.items())
            }
            scopes = chunk[scope].take(first_indices) if scope else nulls
            yield pa.repeat(entity, len(first_indices)), scopes, constant_values[
                key
            ], nulls, varying_masks, *constant_values.values()


def _compute_partial_aggregates(staging: DataFrame) -> DataFrame:
    """Pre-aggregate each group per chunk into a ``varying`` column bitmask and the values of its constant columns.

    If a chunk contains every row of a file, the groups scoped to that file are complete and their values need not be
    shuffled. They are only counted, as ``whole_groups``, in rows with a null ``key`` and the bitmask as ``scope``.
    """
    file_bucket = F.expr(f"pmod(coalesce(file_id, 0), {FILE_COUNTERS}) as counter")
    row_counts_df = staging.groupBy(file_bucket).agg(F.count("*").alias("file_rows"))
    group_schema = (
        "entity string, scope bigint, key string, whole_groups bigint, varying bigint"
    )
    text_schema = ", ".join(f"{name} string" for name in EXPORT_COLUMNS)
    joined_df = staging.select("*", file_bucket).join(
        F.broadcast(row_counts_df), "counter"
    )
    return map_partitions(
        joined_df,
        _preaggregate_batches,
        f"{group_schema}, {text_schema}",
        slice_bytes=CHUNK_BYTES,
    )


def _count_varying_groups(staging: DataFrame) -> DataFrame:
    """For each entity and column, return the ``group_count`` and the number of groups in which the column varies."""
    varies_exprs = [
        f"min({name}) < max({name}) or count({name}) between 1 and count(*) - 1 as {name}"
        for name in EXPORT_COLUMNS
    ]
    count_exprs = [
        f"sum(if({name} or getbit(varying, {bit}) = 1, weight, 0)) as {name}"
        for bit, name in enumerate(EXPORT_COLUMNS)
    ]
    # Repartition first: map-side aggregation would shuffle each value twice, as both the min and the max.
    return (
        _compute_partial_aggregates(staging)
        .repartition("entity", "scope", "key")
        .groupBy("entity", "scope", "key")
        .agg(
            *map(
                F.expr,
                [
                    "coalesce(sum(whole_groups), 1) as weight",
                    "bit_or(varying) as varying",
                    *varies_exprs,
                ],
            )
        )
        .groupBy("entity")
        .agg(F.sum("weight").alias("group_count"), *map(F.expr, count_exprs))
        .unpivot(
            ["entity", "group_count"],
            list(EXPORT_COLUMNS),
            "column_name",
            "varying_groups",
        )
    )


def staging_dependencies(spark: SparkSession, source: Source) -> DataFrame:
    """Measure functional dependency strength: the fraction of each entity's groups in which a column is constant.

    A strength near 1 indicates an attribute of that entity; a column that no entity determines belongs to the sale.
    Strings are compared exactly, with null treated as a value. Only the min and max string are stored per group.
    """
    group_counts_df = _count_varying_groups(read_table(spark, source, STAGING))
    all_pairs = [
        {"entity": entity, "column_name": name}
        for entity in ENTITY_KEYS
        for name in EXPORT_COLUMNS
    ]
    return (
        union_all(
            [
                group_counts_df,
                create_literal_df(
                    spark, all_pairs, "entity string, column_name string"
                ),
            ]
        )
        .groupBy("entity", "column_name")
        .agg(
            *[
                null_to_zero(F.sum(name)).alias(name)
                for name in ("group_count", "varying_groups")
            ]
        )
        .withColumn("strength", 1 - F.try_divide("varying_groups", "group_count"))
    )
