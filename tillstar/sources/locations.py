"""Resolve paths and JDBC URLs to warehouses and databases."""

from __future__ import annotations

import os
from contextlib import AbstractContextManager, closing, nullcontext
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.database import Database
from tillstar.sources.scratch import new_scratch_path
from tillstar.sources.warehouse import Warehouse
from tillstar.tables import Table


class TableSource(Protocol):
    """A source of tables: a warehouse, a database, or a transaction including its staged writes."""

    def read(self, table: Table) -> DataFrame: ...


Source = str | os.PathLike | Warehouse | Database
"""A warehouse path, a ``jdbc:`` URL, or an open warehouse or database."""

Target = str | os.PathLike | Warehouse | None
"""A warehouse or its path. None creates a new warehouse in the cluster's shared folder, for a trial run."""


def open_source(spark: SparkSession, source: Source) -> Warehouse | Database:
    if not isinstance(source, str | os.PathLike):
        return source
    location = os.fspath(source)
    return (
        Database.named(spark, location)
        if location.startswith("jdbc:")
        else Warehouse(spark, location)
    )


def open_target(spark: SparkSession, target: Target) -> Warehouse:
    """Open a warehouse for writing. Call this before reading from it, as it recovers any interrupted commit."""
    if not isinstance(target, Warehouse):
        target = Warehouse(
            spark,
            (
                new_scratch_path(spark, "warehouse")
                if target is None
                else os.fspath(target)
            ),
        )
    target.recover()
    return target


def read_table(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    return open_source(spark, source).read(table)


def open_database(
    spark: SparkSession, database: Database | str
) -> AbstractContextManager[Database]:
    """Return a context manager for the database. A database opened by the caller stays open on exit."""
    return (
        nullcontext(database)
        if isinstance(database, Database)
        else closing(Database.named(spark, database))
    )
