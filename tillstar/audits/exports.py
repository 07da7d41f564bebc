"""Audit export files before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.sources.archive import with_delivery_metadata, restore_exports
from tillstar.sources.exports import OK, read_records
from tillstar.sources.listing import list_files
from tillstar.sources.locations import Source, read_table
from tillstar.sources.scratch import ScratchSpace, materialize
from tillstar.tables import EXPORT_ARCHIVE, EXPORT_COLUMNS


def audit_records(records_df: DataFrame) -> DataFrame:
    """Report each file's load status, how many records have the wrong field count, and if its ``file_id`` is shared.

    Two files with the same ``file_id`` both load, but the global ids of their rows can collide.
    """
    records_df = records_df.withColumn("fields", F.array_size("fields"))
    file_stats_df = materialize(
        records_df.groupBy("file_name", "file_id", "status").agg(
            F.count("fields").alias("record_count"),
            F.count_if(F.col("fields") < len(EXPORT_COLUMNS)).alias("short_records"),
            F.count_if(F.col("fields") > len(EXPORT_COLUMNS)).alias("long_records"),
        )
    )
    is_loadable = F.col("status") == OK
    duplicate_ids_df = (
        file_stats_df.filter(is_loadable).groupBy("file_id").count().filter("count > 1")
    )
    joined_df = lookup_join(
        file_stats_df,
        duplicate_ids_df,
        ["file_id"],
        spread_by=["file_name"],
        how="left",
    )
    metrics = ["record_count", "short_records", "long_records", "number_shared"]
    return joined_df.withColumn("number_shared", F.col("count").isNotNull()).select(
        "file_name",
        "file_id",
        "status",
        *[F.when(is_loadable, F.col(name)).alias(name) for name in metrics],
    )


def check_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the files in an input folder for load status, wrong field counts and duplicate file ids."""
    with ScratchSpace(spark) as scratch:
        return audit_records(read_records(list_files(spark, folder), scratch.keep))


def check_archived_files(spark: SparkSession, source: Source) -> DataFrame:
    """Run the same audit as ``check_csv_files`` on the files in an export archive."""
    files_df = with_delivery_metadata(
        list_files(spark, restore_exports(spark, source)),
        read_table(spark, source, EXPORT_ARCHIVE),
    )
    with ScratchSpace(spark) as scratch:
        return audit_records(read_records(files_df, scratch.keep))
