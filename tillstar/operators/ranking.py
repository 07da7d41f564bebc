"""Top-N, ranking and running total operators that avoid sorting a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.joins import null_safe_equals
from tillstar.sources.scratch import Materializer, materialize

_RANGE_ID_COLUMN = "_slice"


def build_rank_order(measure: str, *tie_breakers: str) -> list[Column]:
    """Build a sort order: measure descending, then tie-breakers ascending, all with nulls last."""
    return [
        F.desc_nulls_last(measure),
        *[F.asc_nulls_last(name) for name in tie_breakers],
    ]


def top_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """Return the top ``n`` rows with their ``rank``. Only each partition's local top ``n`` rows are merged."""
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "*"
    )


def top_n_per_group(
    df: DataFrame, group_key: str, n: int, order: Sequence[Column]
) -> DataFrame:
    """Return the top ``n`` rows of each group with their ``rank``.

    Spark rewrites the rank filter as a per-group limit before the shuffle, so even a large group
    shuffles at most ``n`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(group_key).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def add_running_totals(
    df: DataFrame,
    order: Sequence[Column],
    totals: Mapping[str, Column],
    within: Sequence[str] = (),
    keep: Materializer = materialize,
) -> DataFrame:
    """Add a cumulative sum column, including the current row, for each entry in ``totals``.

    Rows are range-partitioned evenly, regardless of group boundaries. Each range is summed independently
    and then offset by the same group's total from the preceding ranges.

    Args:
        order: a total order on the rows of a group.
        totals: output column names mapped to the non-null values to sum; ``lit(1)`` gives row numbers.
        within: grouping columns; the totals restart from zero for each group.
        keep: materializes the ranges, whose boundaries must not change between the two passes.
    """
    ranges = df.withColumns(dict(totals)).repartitionByRange(*within, *order)
    partitioned = keep(ranges.withColumn(_RANGE_ID_COLUMN, F.spark_partition_id()))
    partition_keys = [_RANGE_ID_COLUMN, *within]

    preceding_ranges = (
        Window.partitionBy(*within)
        .orderBy(_RANGE_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_totals = partitioned.groupBy(*partition_keys).agg(
        *[F.sum(name).alias(name) for name in totals]
    )
    offsets = range_totals.select(
        *[F.col(name).alias(f"_at_{name}") for name in partition_keys],
        *[
            F.sum(name).over(preceding_ranges).alias(f"_carried_{name}")
            for name in totals
        ],
    ).dropna(how="all", subset=[f"_carried_{name}" for name in totals])

    # Only a range's first group can start in an earlier range, so there is at most one offset row per range.
    joined = partitioned.join(
        F.broadcast(offsets),
        null_safe_equals(partition_keys, [f"_at_{name}" for name in partition_keys]),
        "left",
    )
    # Hash partitioning would assign several ranges to some tasks and leave others empty.
    joined = joined.repartitionById(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _RANGE_ID_COLUMN
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.sum(name).over(running_window)
        + F.coalesce(f"_carried_{name}", F.lit(0))
        for name in totals
    }
    return joined.withColumns(running_totals).drop(_RANGE_ID_COLUMN, *offsets.columns)
