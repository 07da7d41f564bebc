"""Load, reload and deduplicate the staging table, which stores every exported record as raw strings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.concurrency import run_concurrently
from tillstar.functions.measures import money_sum
from tillstar.functions.parsing import parse_date, parse_decimal
from tillstar.jobs.seeding import seed
from tillstar.operators.joins import split_by_bitmap
from tillstar.operators.survivors import find_duplicate_keys
from tillstar.operators.upsert import replace_files
from tillstar.sources.archive import restore_exports
from tillstar.sources.exports import (
    BAD_HEADER,
    UNTERMINATED,
    field,
    parse_records,
    read_records,
)
from tillstar.sources.listing import list_files
from tillstar.sources.locations import (
    Source,
    Target,
    open_source,
    open_target,
    read_table,
)
from tillstar.sources.warehouse import (
    WarehouseTransaction,
    Warehouse,
    is_clustered_by_block,
)
from tillstar.tables import MONEY, STAGING, Table, file_block_sql

log = logging.getLogger(__name__)

LOAD_LOG = Table(
    "load_log",
    {
        "file_name": "string",
        "file_id": "bigint",
        "arrived_at": "timestamp",
        "status": "string",
        "record_count": "bigint",
        "first_sale_date": "date",
        "last_sale_date": "date",
    },
    key=("file_name",),
    block=file_block_sql("file_id"),
)
RELOADED_FILES = Table(
    "reloaded_files", {"file_id": "bigint", "rows_before": "bigint"}, key=("file_id",)
)
REPEATED_ROWS = Table(
    "repeated_rows", {"file_id": "bigint", "rows_removed": "bigint"}, key=("file_id",)
)

MAX_FILES_IN_WARNING = 20


def parse_export_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse raw export records into staging rows and one load log entry per file."""
    sale_date = parse_date(field("sale_date"))
    per_file = records.groupBy("file_name", "file_id", "arrived_at", "status")
    log_entries = per_file.agg(
        F.count("fields").alias("record_count"),
        F.min(sale_date).alias("first_sale_date"),
        F.max(sale_date).alias("last_sale_date"),
    )
    return parse_records(records), log_entries


def warn_about_rejected_files(log_entries: DataFrame) -> None:
    rejected = log_entries.filter(
        F.col("status").isin(BAD_HEADER, UNTERMINATED)
    ).select("file_name", "status")
    if examples := dict(rejected.take(MAX_FILES_IN_WARNING)):
        log.warning(
            "files were not loaded (see %s for all): %s", LOAD_LOG.name, examples
        )


def _write_load_log(txn: WarehouseTransaction, log_entries: DataFrame) -> None:
    txn.write(LOAD_LOG, log_entries)
    warn_about_rejected_files(txn.read(LOAD_LOG))


def _upsert_load_log(txn: WarehouseTransaction, log_entries: DataFrame) -> None:
    """Upsert entries into the load log by file name."""
    blocks = txn.blocks_of(LOAD_LOG, log_entries)
    unchanged = txn.read(LOAD_LOG, blocks).join(log_entries, "file_name", "left_anti")
    txn.write(LOAD_LOG, unchanged.unionByName(log_entries), blocks)
    warn_about_rejected_files(log_entries)


def write_staging(
    warehouse: Warehouse, files: DataFrame, stamp: str | None = None
) -> None:
    """Overwrite the staging table and the load log from the given files."""
    with warehouse.update(stamp) as txn:
        rows, log_entries = parse_export_records(read_records(files, txn.keep))
        run_concurrently(
            warehouse.spark,
            lambda: txn.write(
                STAGING, rows, few_blocks=is_clustered_by_block(STAGING, rows)
            ),
            lambda: _write_load_log(txn, log_entries),
        )


def load_staging(spark: SparkSession, folder: str, target: Target = None) -> DataFrame:
    """Load a folder of CSV exports into the staging table, and return that table.

    Every record is tagged with the file id parsed from its file name, because record ids restart in each file.
    Files with an invalid header or an unterminated quote are rejected; ``load_log`` records each file's status.
    """
    warehouse = open_target(spark, target)
    write_staging(warehouse, list_files(spark, folder))
    return warehouse.read(STAGING)


def load_archived_files(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Run ``load_staging`` on the files restored from an export archive."""
    return load_staging(spark, restore_exports(spark, source), target)


def reload_staging_files(
    spark: SparkSession, folder: str, source: Source, target: Target = None
) -> DataFrame:
    """Incrementally load exports into the staging table, replacing the rows of redelivered files.

    Only the blocks for the incoming file ids are rewritten. A file that yields no records, for example
    because of an invalid header, leaves existing rows intact. Returns the action taken for each file id.

    Args:
        source: provides the initial staging table if the target does not have one yet.
    """
    warehouse = open_target(spark, target)
    seed(warehouse, open_source(spark, source), [STAGING], optional=[LOAD_LOG])
    with warehouse.update() as txn:
        rows, log_entries = parse_export_records(
            read_records(list_files(spark, folder), txn.keep)
        )
        log_entries = txn.keep(log_entries)
        _upsert_load_log(txn, log_entries)
        incoming_file_ids = (
            log_entries.filter("record_count > 0").select("file_id").distinct()
        )
        existing_rows = replace_files(txn, STAGING, rows, incoming_file_ids)
        counts_before = existing_rows.groupBy("file_id").agg(
            F.count("*").alias("rows_before")
        )
        txn.write(
            RELOADED_FILES,
            incoming_file_ids.join(counts_before, "file_id", "left").fillna(0),
        )

    revenue = money_sum(parse_decimal(F.col("sale_total_price"), MONEY)).alias(
        "revenue"
    )
    file_stats = (
        warehouse.read(STAGING)
        .groupBy("file_id")
        .agg(F.count("*").alias("rows_after"), revenue)
    )
    return file_stats.join(
        warehouse.read(RELOADED_FILES), "file_id", "left"
    ).selectExpr(
        "file_id",
        "case when rows_before is null then 'kept' when rows_before = 0 then 'added' else 'replaced' end as action",
        "coalesce(rows_before, rows_after) as rows_before",
        "rows_after",
        "revenue",
    )


def reload_archived_files(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Run ``reload_staging_files`` on an export archive stored in the same source as the staging table."""
    return reload_staging_files(spark, restore_exports(spark, source), source, target)


def _write_deduplicated(txn: WarehouseTransaction, staging: DataFrame) -> None:
    """Write the distinct staging rows. For clustered input, only rows that share a hash need a full comparison."""
    if not is_clustered_by_block(STAGING, staging):
        txn.write(STAGING, staging.distinct())
        return
    hashed = staging.withColumn("digest", F.xxhash64(*staging.columns))
    duplicate_candidates, unique_rows = split_by_bitmap(
        hashed, txn.keep(find_duplicate_keys(hashed.select("digest")))
    )
    txn.rewrite(STAGING, unique_rows, txn.keep(duplicate_candidates.distinct()))


def dedupe_staging(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Remove exact duplicates from the staging table and report the number of rows removed per file.

    Rows that share an id but differ in other columns are all retained; ``conflicting_ids`` counts such ids.
    """
    warehouse = open_target(spark, target)
    staging = read_table(spark, source, STAGING)
    with warehouse.update() as txn:
        _write_deduplicated(txn, staging)
        row_deltas = staging.selectExpr("file_id", "1 as sign").union(
            txn.read(STAGING).selectExpr("file_id", "-1")
        )
        txn.write(
            REPEATED_ROWS,
            row_deltas.groupBy("file_id").agg(F.sum("sign").alias("rows_removed")),
        )

    id_counts = warehouse.read(STAGING).groupBy("file_id", "id").count()
    file_stats = id_counts.groupBy("file_id").agg(
        F.sum("count").alias("rows_after"),
        F.expr("count_if(id is not null and count > 1) as conflicting_ids"),
    )
    return file_stats.join(warehouse.read(REPEATED_ROWS), "file_id").selectExpr(
        "file_id",
        "rows_after + rows_removed as rows_before",
        "rows_after",
        "rows_removed",
        "conflicting_ids",
    )
