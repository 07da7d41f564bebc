"""Archive exports in a single table, one row per file, to avoid retaining millions of small files.

Restoring an archive to a folder lets a past delivery be reprocessed by the same jobs as a new one.
"""

from __future__ import annotations

import os
import uuid
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.errors import ConfigurationError
from tillstar.functions.text import percent_encode
from tillstar.operators.batches import Columns, map_batches
from tillstar.sources.files import FileStore, resolve_file_system
from tillstar.sources.listing import list_files
from tillstar.sources.locations import Source, Target, open_target, read_table
from tillstar.sources.scratch import new_scratch_path
from tillstar.tables import EXPORT_ARCHIVE


def safe_file_name(file_name: Column) -> Column:
    """Return the name to restore a file under, escaped if a file system would reject the original.

    Escaping preserves the file number and extension.
    """
    escaped = percent_encode(file_name, "/\\:\0\r\n")
    return F.when(
        escaped.isin("", ".", ".."), F.concat(F.lit("%-"), escaped)
    ).otherwise(escaped)


def with_delivery_metadata(files: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Apply the original ``file_name`` and ``arrived_at``, where recorded, to a listing of restored files."""
    metadata_df = deliveries.select(
        safe_file_name(F.col("file_name")).alias("file_name"),
        F.struct("file_name", "arrived_at").alias("delivery"),
    )
    metadata_cols = {
        name: F.coalesce(f"delivery.{name}", name)
        for name in ("file_name", "arrived_at")
    }
    return (
        files.join(metadata_df, "file_name", "left")
        .withColumns(metadata_cols)
        .drop("delivery")
    )


def _read_file(batch: pa.RecordBatch) -> Columns:
    file_system, path = resolve_file_system(batch["path"][0].as_py())
    with file_system.open_input_stream(path, compression=None) as stream:
        return batch["file_name"], batch["arrived_at"], [stream.read()]


def archive_exports(
    spark: SparkSession, folder: str, target: Target = None
) -> DataFrame:
    """Overwrite the archive table with a folder's files and return their names and arrival times."""
    files = list_files(spark, folder).repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "path"
    )
    contents = map_batches(
        files,
        _read_file,
        "file_name string, arrived_at timestamp, content binary",
        slice_bytes=0,
    )
    return open_target(spark, target).replace(EXPORT_ARCHIVE, contents).drop("content")


def _write_files(location: str, workshop: str, batch: pa.RecordBatch) -> Columns:
    file_system, root = resolve_file_system(location)
    if file_system.get_file_info(f"{root}/{workshop}").type == fs.FileType.NotFound:
        raise ConfigurationError(f"the executors do not share {location}")
    for file_name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
        path = f"{root}/{file_name}"
        temp_path = f"{root}/{workshop}/{uuid.uuid4().hex}"
        if file_system.get_file_info(path).type == fs.FileType.NotFound:
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content.as_buffer())
            file_system.move(temp_path, path)
    return ()


def restore_exports(
    spark: SparkSession, source: Source, folder: str | None = None
) -> str:
    """Restore archived files to a folder (by default a new one in shared scratch space) and return its path.

    Executors write the files directly. Each write is atomic and existing files are skipped,
    so it is safe to retry a task or the whole restore.
    """
    file_store = FileStore(
        spark, os.fspath(folder or new_scratch_path(spark, "exports"))
    )
    staging_dir = f"_restoring-{uuid.uuid4().hex}"
    archive = read_table(spark, source, EXPORT_ARCHIVE)
    files_df = archive.select(
        safe_file_name(F.col("file_name")).alias("file_name"), "content"
    )
    file_store.make_folder(staging_dir)
    try:
        write_df = map_batches(
            files_df,
            partial(_write_files, file_store.qualified("."), staging_dir),
            "unused int",
        )
        write_df.write.format("noop").mode("append").save()
    finally:
        file_store.remove(staging_dir)
    return file_store.root
