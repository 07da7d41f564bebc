"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillstar.errors import ConfigurationError
from tillstar.sources.files import FileStore

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]
"""Writes a DataFrame and reads it back: ``materialize``, or ``ScratchSpace.keep`` for temporary results."""


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@cache
def _create_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='tillstar-')}"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may go without; it is given a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not folder and not sc.master.startswith("local"):
        raise ConfigurationError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    return (folder or _create_temp_folder()).rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/tillstar-{purpose}-{uuid.uuid4().hex}"


def _materialize(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet in the shared folder and read it back, so it is computed only once.

    Unlike caching, this survives executor loss. Unlike ``checkpoint()``, it gives downstream plans
    column pruning and accurate size statistics for choosing a join strategy.
    """
    return _materialize(
        rows.sparkSession, rows, new_scratch_path(rows.sparkSession, "rows")
    )


class ScratchSpace:
    """A folder of intermediate tables that is removed when the ``with`` block ends."""

    def __init__(self, spark: SparkSession):
        parent, _, self._name = new_scratch_path(spark, "scratch").rpartition("/")
        self._spark = spark
        self._files = FileStore(spark, parent)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info) -> None:
        self._files.remove(self._name)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame that is only needed inside the ``with`` block."""
        return _materialize(
            self._spark, rows, self._files.location(f"{self._name}/{uuid.uuid4().hex}")
        )
