"""Streaming jobs that incrementally update the star schema and its downstream marts from staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.concurrency import map_concurrently, run_concurrently
from tillstar.jobs.journal import SALES_JOURNAL
from tillstar.jobs.merge import merge_staged
from tillstar.jobs.refresh import DERIVED_TABLES, rebuild_if_stale, follow_changes
from tillstar.jobs.seeding import hold_to_rules
from tillstar.jobs.star import INVALID_ID_ROWS
from tillstar.operators.frames import union_with_label
from tillstar.plans.marts import MARTS, Mart
from tillstar.plans.shapes import row_id
from tillstar.plans.staged import DEFAULT_RULES, StarRules, get_invalid_id_rows
from tillstar.sources.locations import Target, open_target
from tillstar.sources.warehouse import WarehouseTransaction, Warehouse
from tillstar.streaming.runner import (
    AVAILABLE_NOW,
    TriggerOptions,
    run_stream,
    stream_table,
)
from tillstar.tables import FACT_SALES, STAGING, STAR_TABLES, Table

# Common schema for unioning the marts: output column -> (data type, *candidate source columns).
_COMMON_COLUMNS = {
    "label": ("string", "product_name", "full_name", "store_name", "supplier_name"),
    "revenue": ("double", "revenue", "total_spent", "total_revenue"),
    "avg_amount": ("double", "avg_check", "avg_order", "avg_product_price"),
    "total_sold": ("bigint", "total_sold"),
    "order_count": ("bigint", "order_count"),
}


def _open_star(spark: SparkSession, target: Target) -> Warehouse:
    warehouse = open_target(spark, target)
    if not warehouse.has(FACT_SALES):
        warehouse.create([SALES_JOURNAL])
    warehouse.create([*STAR_TABLES, INVALID_ID_ROWS])
    return warehouse


def _merge_batch(
    txn: WarehouseTransaction, staging: DataFrame, batch: int, rules: StarRules
) -> None:
    hold_to_rules(txn, rules)
    batch_df = txn.keep(staging)

    def merge_table(table: Table) -> None:
        merge_staged(txn, table, batch_df, rules, lowest_wins=True)

    run_concurrently(
        txn.spark,
        lambda: map_concurrently(txn.spark, merge_table, STAR_TABLES),
        lambda: txn.append(
            INVALID_ID_ROWS, get_invalid_id_rows(batch_df, rules), batch
        ),
    )


def stream_staging_to_star(
    spark: SparkSession,
    source: str,
    target: Target = None,
    pace: TriggerOptions = AVAILABLE_NOW,
    rules: StarRules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert incoming staging rows into the dimension and fact tables, and return the fact table.

    Deduplication keeps the lowest-sorting row per key regardless of arrival time, so the result matches
    a batch build. The stored tables are the stream's only state. Dimensions are published before facts.
    Sales with no matching dimension row are retained to allow for late-arriving dimensions.
    """
    warehouse = _open_star(spark, target)

    def write_batch(staging: DataFrame, batch: int) -> None:
        with warehouse.update() as txn:
            _merge_batch(txn, staging, batch, rules)

    run_stream(
        stream_table(spark, source, STAGING, pace),
        warehouse,
        "staging_to_star",
        write_batch,
        pace,
    )
    return warehouse.read(FACT_SALES)


def _to_common_schema(mart: Mart, df: DataFrame) -> DataFrame:
    columns = [
        next(
            (
                F.col(source_col)
                for source_col in source_cols
                if source_col in df.columns
            ),
            F.lit(None),
        )
        .cast(dtype)
        .alias(name)
        for name, (dtype, *source_cols) in _COMMON_COLUMNS.items()
    ]
    return df.select(row_id(mart).alias("row_id"), *columns)


def stream_staging_to_marts(
    spark: SparkSession,
    source: str,
    target: Target = None,
    pace: TriggerOptions = AVAILABLE_NOW,
    rules: StarRules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert as in ``stream_staging_to_star``, refresh all six marts per micro-batch, and return their union.

    Superseded sales are retracted, and a sale is included in a mart once the dimension rows that mart requires
    have arrived. The star schema and marts are committed together, and only affected mart rows are recomputed.
    """
    warehouse = _open_star(spark, target)
    if warehouse.has_blocks(FACT_SALES):
        rebuild_if_stale(warehouse)
    warehouse.create(DERIVED_TABLES)

    def write_batch(staging: DataFrame, batch: int) -> None:
        with warehouse.update() as txn:
            _merge_batch(txn, staging, batch, rules)
            follow_changes(txn)

    run_stream(
        stream_table(spark, source, STAGING, pace),
        warehouse,
        "staging_to_star",
        write_batch,
        pace,
    )
    return union_with_label(
        "mart",
        {
            mart.name: _to_common_schema(mart, warehouse.read(mart.table))
            for mart in MARTS
        },
    )
