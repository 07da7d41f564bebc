"""Apply NumPy and Arrow code to a DataFrame in size-limited batches, for logic that SQL cannot express."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.sources.files import FileStore
from tillstar.sources.scratch import new_scratch_path

SLICE_BYTES = 2**21
TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = 7 * 2**20
"""Arrow batch size limit, unless the session sets its own. Spark and Python each hold off-heap copies of a batch."""

Columns = Sequence
"""A columnar result batch: one Arrow array, NumPy array or list per column. An empty sequence means no rows."""

Batches = Iterator[pa.RecordBatch]

_package_recipients: WeakSet = WeakSet()
_ship_package_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so that executors can import it even if it is installed only on the driver."""
    package_dir = Path(__file__).resolve().parents[1]
    with _ship_package_lock:
        if spark.sparkContext in _package_recipients or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        file_store = FileStore(spark, new_scratch_path(spark, "code"))
        zip_name = f"{package_dir.name}-code.zip"
        file_store.write_bytes(zip_name, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(file_store.qualified(zip_name))
        _package_recipients.add(spark.sparkContext)


def rows_to_columns(rows: Iterable[tuple]) -> Columns:
    return list(zip(*rows))


def _to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def _split_batches(batches: Batches, max_bytes: int) -> Batches:
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            yield from _split_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]], max_bytes
            )
        elif len(batch):
            yield batch


def map_partitions(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Stream each partition through ``func`` in batches of at most ``slice_bytes``, unless a single row is larger."""
    ship_package(df.sparkSession)
    if df.sparkSession.conf.get(TRANSFER_SETTING, None) is None:
        df.sparkSession.conf.set(TRANSFER_SETTING, TRANSFER_BYTES)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(_split_batches(batches, slice_bytes)):
            if len(columns) and len(columns[0]):
                arrays = [
                    _to_arrow_array(values, data_type)
                    for values, data_type in zip(
                        columns, arrow_schema.types, strict=True
                    )
                ]
                yield pa.record_batch(arrays, schema=arrow_schema)
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to one batch at a time using ``map_partitions``."""
    return map_partitions(df, lambda batches: map(func, batches), schema, slice_bytes)


def _split_by_key(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield tuple(key_values[start].tolist()), batch[start:end]


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Batches], Iterable[Columns]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Stream each group through ``func`` in the given order. Keys must be non-null integers.

    Unlike ``applyInArrow``, this does not load a whole group into memory; ``func`` controls how much is buffered.
    """

    def process_groups(batches: Batches) -> Iterator[Columns]:
        for _, keyed_batches in groupby(
            _split_by_key(batches, keys), key=itemgetter(0)
        ):
            yield from func(map(itemgetter(1), keyed_batches))

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys, *order),
        process_groups,
        schema,
    )
