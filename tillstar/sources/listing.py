"""List every file in a folder as a batch or streaming DataFrame.

Spark's built-in file sources skip empty files and names starting with ``_`` or ``.``, which could drop
sales because of a file name. Instead, tasks use Arrow to list the folder and open the files.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tillstar.operators.batches import rows_to_columns, map_batches, ship_package
from tillstar.sources.files import FileStore, resolve_file_system

LISTING_SCHEMA = "path string, file_name string, arrived_at timestamp, size bigint"


def _iter_file_entries(location: str) -> Iterator[tuple]:
    file_system, root = resolve_file_system(location)
    for entry in file_system.get_file_info(fs.FileSelector(root)):
        if entry.is_file:
            yield f"{location}/{entry.base_name}", entry.base_name, entry.mtime, entry.size


def _location(spark: SparkSession, folder: str) -> str:
    return FileStore(spark, os.fspath(folder)).qualified(".")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's ``path``, ``file_name``, ``arrived_at`` and ``size``. Every action lists the folder again."""
    location = _location(spark, folder)
    return map_batches(
        spark.range(1, numPartitions=1),
        lambda _: rows_to_columns(_iter_file_entries(location)),
        LISTING_SCHEMA,
    )


class _ListingStreamReader(DataSourceStreamReader):
    def __init__(self, location: str):
        self._location = location

    def initialOffset(self) -> dict:
        return {"files": 0, "checksum": 0}

    def latestOffset(self) -> dict:
        checksums = [
            zlib.crc32(f"{name} {size}".encode())
            for _, name, _, size in _iter_file_entries(self._location)
        ]
        return {"files": len(checksums), "checksum": sum(checksums)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(0)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return _iter_file_entries(self._location)


class _ListingDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "folder_listing"

    def schema(self) -> str:
        return LISTING_SCHEMA

    def streamReader(self, schema) -> _ListingStreamReader:
        return _ListingStreamReader(self.options["location"])


def stream_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stream that emits a micro-batch when the folder changes. Each batch lists all files, regardless of age."""
    ship_package(spark)
    spark.dataSource.register(_ListingDataSource)
    return spark.readStream.format(_ListingDataSource.name()).load(
        location=_location(spark, folder)
    )
