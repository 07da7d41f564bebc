"""Streaming jobs that incrementally update the revenue marts.

Running totals are held in a state store on the executors' local disks. Writes are idempotent:
each micro-batch writes totals rather than deltas, so replaying it does not double-count sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.errors import WarehouseError
from tillstar.jobs.journal import SALES_JOURNAL
from tillstar.operators.totals import roll_up, aggregate_sales, normalise_totals
from tillstar.operators.upsert import upsert
from tillstar.plans.marts import compute_monthly_metrics
from tillstar.plans.star import StarSchema
from tillstar.sources.locations import Target, open_target
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.runner import (
    AVAILABLE_NOW,
    TriggerOptions,
    run_stream,
    stream_table,
)
from tillstar.tables import DIM_STORE, FACT_SALES, REPORT_TIME, Table

STORE_WEEKLY_REVENUE_MART = Table(
    "store_weekly_revenue",
    {
        "store_id": "bigint",
        "week_start": "date",
        "store_name": "string",
        "country": "string",
        "revenue": "double",
        "total_sold": "bigint",
        "order_count": "bigint",
    },
    key=("store_id", "week_start"),
    block="year(week_start) * 10 + quarter(week_start)",
)


def _stream_running_totals(
    spark: SparkSession, source: str, pace: TriggerOptions, *keys: Column
) -> tuple[DataFrame, str]:
    """Return a streaming DataFrame of sales totals by ``keys`` and the name of its source table.

    Reads the sales journal, including corrections, for a star schema managed by this library.
    Otherwise falls back to the fact table, which must be append-only.
    """
    source_warehouse = Warehouse(spark, source)
    if source_warehouse.has(SALES_JOURNAL):
        return (
            roll_up(stream_table(spark, source, SALES_JOURNAL, pace), *keys),
            SALES_JOURNAL.name,
        )
    if source_warehouse.has_blocks(FACT_SALES):
        raise WarehouseError(
            f"loads rewrite the sales in {source}, which have no journal; refresh_marts begins one"
        )
    return (
        aggregate_sales(stream_table(spark, source, FACT_SALES, pace), *keys),
        FACT_SALES.name,
    )


def stream_report_time(
    spark: SparkSession,
    source: str,
    target: Target = None,
    pace: TriggerOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Stream sales into the time mart and return it. It has only one row per month, so each batch overwrites it."""
    warehouse = open_target(spark, target)
    warehouse.create([REPORT_TIME])
    group_keys = F.year("sale_date").alias("year"), F.month("sale_date").alias("month")
    monthly_totals_df, source_table_name = _stream_running_totals(
        spark, source, pace, *group_keys
    )

    def write_batch(totals_df: DataFrame, batch_id: int) -> None:
        with warehouse.update() as txn:
            txn.write(
                REPORT_TIME,
                compute_monthly_metrics(normalise_totals(txn.keep(totals_df))),
            )

    run_stream(
        monthly_totals_df,
        warehouse,
        f"report_time_from_{source_table_name}",
        write_batch,
        pace,
        output_mode="complete",
    )
    return warehouse.read(REPORT_TIME)


def stream_store_weekly_revenue(
    spark: SparkSession,
    source: str,
    target: Target = None,
    pace: TriggerOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update revenue per store and week (Monday to Sunday) and return the mart.

    Each micro-batch rewrites only the quarterly partitions it has sales for. The store dimension is
    joined after aggregation to avoid skew, since each store then has at most one row per week.
    """
    warehouse = open_target(spark, target)
    warehouse.create([STORE_WEEKLY_REVENUE_MART])
    week_start = F.trunc("sale_date", "week").alias("week_start")
    weekly_totals_df, source_table_name = _stream_running_totals(
        spark, source, pace, F.col("store_id"), week_start
    )

    def write_batch(totals_df: DataFrame, batch_id: int) -> None:
        with warehouse.update() as txn:
            changed_df = txn.keep(totals_df).dropna(
                subset=list(STORE_WEEKLY_REVENUE_MART.key)
            )
            enriched_df = StarSchema.open(spark, source).describe(
                normalise_totals(changed_df),
                DIM_STORE,
                F.expr("name as store_name"),
                "country",
            )
            upsert(
                txn,
                STORE_WEEKLY_REVENUE_MART,
                enriched_df,
                replacing=changed_df.select(*STORE_WEEKLY_REVENUE_MART.key),
            )

    run_stream(
        weekly_totals_df,
        warehouse,
        f"store_weekly_revenue_from_{source_table_name}",
        write_batch,
        pace,
        output_mode="update",
    )
    return warehouse.read(STORE_WEEKLY_REVENUE_MART)
