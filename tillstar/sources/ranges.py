"""Range partitioning for sorted tables. Each folder holds one sort key range, so an update rewrites few folders."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.survivors import build_sort_key
from tillstar.sources.files import FileStore
from tillstar.tables import BLOCK_COLUMN, Table

FIRST_RANGE_BLOCK = 100_000
"""Block number of the first range. All numbers have the same width, so folder names sort in row order."""

MIN_RANGE_SIZE_LIMIT = 2**26


class RangeLayout(NamedTuple):
    """A table's range partitions. There is at most one per shuffle partition of its last full write.

    Attributes:
        blocks: the block number of each range, in order.
        starts: the minimum sort key of each range except the first, as JSON.
        limit: the maximum size of a range in bytes before the table is repartitioned.
    """

    blocks: list[int]
    starts: list[str]
    limit: int

    def block(self, table: Table) -> Column:
        """Return an expression that finds each row's block number by binary search over the range bounds."""
        fields = ", ".join(
            f"_{index} boolean, {name} {table.types[name]}"
            for index, name in enumerate(table.order)
        )
        lower_bounds = F.from_json(
            F.lit(f"[{','.join(self.starts)}]"), f"array<struct<{fields}>>"
        )
        steps = F.lit(
            [2**power for power in reversed(range(len(self.starts).bit_length()))]
        )

        def advance(range_index: Column, step: Column) -> Column:
            return F.when(
                F.get(lower_bounds, range_index + step - 1)
                <= build_sort_key(table.order),
                range_index + step,
            ).otherwise(range_index)

        return F.get(
            F.from_json(F.lit(str(self.blocks)), "array<int>"),
            F.aggregate(steps, F.lit(0), advance),
        )


def compute_range_layout(
    spark: SparkSession, file_store: FileStore, folder: str, table: Table
) -> RangeLayout | None:
    """Infer a stored table's ranges with one scan of its sort columns. Return None unless it has multiple ranges."""
    names = file_store.children(folder)
    if len(names) < 2 or not all(
        name.startswith(f"{BLOCK_COLUMN}=")
        and int(name[len(BLOCK_COLUMN) + 1 :]) >= FIRST_RANGE_BLOCK
        for name in names
    ):
        return None
    table_df = spark.read.schema(f"{table.schema}, {BLOCK_COLUMN} int").parquet(
        file_store.location(folder)
    )
    blocks, lower_bounds = zip(
        *sorted(
            table_df.groupBy(BLOCK_COLUMN)
            .agg(F.to_json(F.min(build_sort_key(table.order))))
            .collect()
        )
    )
    max_range_bytes = max(file_store.size(f"{folder}/{name}") for name in names)
    return RangeLayout(
        list(blocks),
        list(lower_bounds[1:]),
        max(MIN_RANGE_SIZE_LIMIT, 4 * max_range_bytes),
    )
