"""Streaming ingestion of CSV exports into the staging table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.concurrency import run_concurrently
from tillstar.jobs.staging import (
    LOAD_LOG,
    parse_export_records,
    warn_about_rejected_files,
)
from tillstar.sources.archive import with_delivery_metadata, restore_exports
from tillstar.sources.exports import OK, is_export, read_records
from tillstar.sources.listing import stream_listings
from tillstar.sources.locations import Source, Target, open_target, read_table
from tillstar.sources.scratch import ScratchSpace
from tillstar.streaming.runner import AVAILABLE_NOW, TriggerOptions, run_stream
from tillstar.tables import EXPORT_ARCHIVE, STAGING


def stream_load_staging(
    spark: SparkSession,
    folder: str,
    target: Target = None,
    pace: TriggerOptions = AVAILABLE_NOW,
    deliveries: DataFrame | None = None,
) -> DataFrame:
    """Watch a directory, append each CSV export to staging exactly once, and return the log of loaded files.

    Files whose names are already in ``load_log`` are skipped. A file's rows and log entry are committed
    together. Rejected files are logged with a reason and do not fail the stream. Files must be written
    atomically; zero-byte files are deferred to a later batch.

    Args:
        deliveries: ``file_name`` and ``arrived_at`` for files whose modification time is not their arrival time.
    """
    warehouse = open_target(spark, target)
    warehouse.create([STAGING, LOAD_LOG])

    def load_files(files_df: DataFrame) -> None:
        batch_id = warehouse.next_batch(LOAD_LOG)
        with warehouse.update() as txn:
            staging_df, log_entries_df = parse_export_records(
                read_records(files_df, txn.keep)
            )
            run_concurrently(
                spark,
                lambda: txn.append(STAGING, staging_df, batch_id),
                lambda: txn.append(LOAD_LOG, log_entries_df, batch_id),
                lambda: warn_about_rejected_files(log_entries_df),
            )

    def load_new_files(listing_df: DataFrame, _: int) -> None:
        exports_df = listing_df.filter(
            is_export(F.col("file_name")) & (F.col("size") > 0)
        )
        exports_df = (
            exports_df
            if deliveries is None
            else with_delivery_metadata(exports_df, deliveries)
        )
        with ScratchSpace(spark) as scratch:
            new_files_df = scratch.keep(
                exports_df.join(warehouse.read(LOAD_LOG), "file_name", "left_anti")
            )
            num_buckets = math.ceil(new_files_df.count() / pace.files_per_batch)
            for bucket in range(num_buckets):
                load_files(
                    new_files_df.filter(
                        F.pmod(F.hash("file_name"), F.lit(num_buckets)) == bucket
                    )
                )

    run_stream(
        stream_listings(spark, folder), warehouse, "watch_exports", load_new_files, pace
    )
    return warehouse.read(LOAD_LOG).filter(F.col("status") == OK).drop("status")


def stream_archived_files(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Run ``stream_load_staging`` on an export archive, logging the archived file names and arrival times."""
    deliveries = read_table(spark, source, EXPORT_ARCHIVE)
    return stream_load_staging(
        spark, restore_exports(spark, source), target, deliveries=deliveries
    )
