"""Shared Structured Streaming helpers for triggers, file sources and checkpoints."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstar.sources.warehouse import Warehouse
from tillstar.tables import Table

STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
"""Used unless the session sets another provider. Keeps state off-heap, as store-by-week totals can exceed the heap."""

_query_start_lock = Lock()


@dataclass(frozen=True)
class TriggerOptions:
    """Trigger interval and rate limit for a file stream.

    Attributes:
        every: processing-time interval such as ``"1 minute"``, or None to process available data and stop.
        files_per_batch: maximum files per micro-batch, which limits reprocessing after a failure.
    """

    every: str | None = None
    files_per_batch: int = 10_000

    @property
    def options(self) -> dict[str, str | int]:
        # With the default maxFileAge, Spark ignores files more than a week older than the latest one.
        return {"maxFilesPerTrigger": self.files_per_batch, "maxFileAge": "36500d"}


AVAILABLE_NOW = TriggerOptions()


def stream_table(
    spark: SparkSession, source: str, table: Table, trigger_options: TriggerOptions
) -> DataFrame:
    """Read a table as a file stream. The table must be append-only, as rewritten files would be double-counted."""
    # A glob pattern lets the path match either a single file or a directory.
    pattern = f"{str(source).rstrip('/')}/{{{table.name}.parquet}}"
    return (
        spark.readStream.schema(table.schema)
        .options(recursiveFileLookup=True, **trigger_options.options)
        .parquet(pattern)
    )


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start the query, defaulting to the RocksDB state store.

    A query copies the session config at startup, so the provider only needs to be set temporarily.
    """
    with _query_start_lock:
        if spark.conf.get(STATE_STORE_PROVIDER_CONF, None):
            return writer.start()
        spark.conf.set(STATE_STORE_PROVIDER_CONF, ROCKSDB_PROVIDER)
        try:
            return writer.start()
        finally:
            spark.conf.unset(STATE_STORE_PROVIDER_CONF)


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    write_batch: Callable[[DataFrame, int], object],
    trigger_options: TriggerOptions,
    output_mode: str = "append",
) -> None:
    """Run a streaming query until all available data is processed or, with a trigger interval, until stopped."""
    trigger_kwargs = (
        {"processingTime": trigger_options.every}
        if trigger_options.every
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(**trigger_kwargs)
    )
    query = _start_query(
        stream_df.sparkSession,
        writer.option(
            "checkpointLocation",
            warehouse.files.location(f"_streams/{checkpoint_name}"),
        ),
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
