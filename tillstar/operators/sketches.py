"""Fixed-size sketches for statistics that would otherwise require a full shuffle.

Each sketch is small, but their combined size grows with the task count. They are therefore always
merged in two stages: first within each ``merge_group``, then across groups.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TASKS_PER_MERGE = 1000


def merge_group() -> Column:
    """Return an extra grouping column that limits how many tasks' sketches are merged together."""
    return F.expr(f"spark_partition_id() div {TASKS_PER_MERGE} as merge_group")


def distinct_sketch(column: Column | str) -> Column:
    """Build a HyperLogLog sketch of an integer column: at most 8 KB, with a standard error of 0.8%."""
    return F.hll_sketch_agg(column, 14)


def quantile_sketch(column: Column | str) -> Column:
    """Build a KLL sketch of an integer column: at most 100 KB, exact up to 4,000 values, with 0.1% rank error above that."""
    return F.kll_sketch_agg_bigint(column, 4000)


def frequent_items(
    df: DataFrame, exprs: Mapping[str, str], min_support: float
) -> DataFrame:
    """Return one row with ``row_count`` and an (item, count) array per named SQL expression, or no rows for empty input.

    Each array includes every item, including null, that occurs in at least a ``min_support`` fraction of the rows.
    Counts come from a Misra-Gries sketch and overestimate by at most ``min_support * row_count / 20``.
    """
    top_k = math.ceil(2 / min_support)
    max_items_tracked = 40 * top_k
    sketches = df.groupBy(merge_group()).agg(
        F.count("*").alias("row_count"),
        *[
            F.expr(f"approx_top_k_accumulate({expr}, {max_items_tracked}) as {name}")
            for name, expr in exprs.items()
        ],
    )
    merged = sketches.groupBy(F.lit("all").alias("merge_group")).agg(
        F.sum("row_count").alias("row_count"),
        *[
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine({name}, {max_items_tracked}), {top_k}) as {name}"
            )
            for name in exprs
        ],
    )
    return merged.drop("merge_group")
