"""A folder of plain Parquet tables, updated with the write-audit-publish pattern.

A job stages its tables next to the live ones, validates them, and then renames them into place. A
manifest of the renames is saved first. If the job fails before that point, nothing has changed; if it
fails afterwards, the next job completes the renames. All tables in a transaction therefore commit
together, and restarts never lose or duplicate rows.

Data from earlier runs is never deleted: it is moved to ``_updates/<id>/old`` and left for the storage
retention policy to expire. A warehouse supports one writer at a time and requires atomic folder
renames, as provided by HDFS, POSIX file systems and hierarchical object stores.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.errors import WarehouseError
from tillstar.operators.frames import create_literal_df
from tillstar.sources import ranges
from tillstar.sources.files import FileStore
from tillstar.sources.scratch import ScratchSpace
from tillstar.tables import BLOCK_COLUMN, Table

BATCH_COLUMN = "batch"

MAX_BLOCKS_WITHOUT_SHUFFLE = 4
"""Data spanning at most this many blocks is written without a shuffle, as one file per task and block."""

ROWS_PER_FILE = 20_000
"""Data spanning more blocks also skips the shuffle if its files would average at least this many rows."""

NUM_STRIPES = 32
"""Number of hash buckets per block when data is shuffled before writing."""

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 8
"""Number of open file writers at which a task falls back to sorting by block. A session setting takes precedence."""

_PENDING_FILE = "_pending.json"
_STAMPS_FILE = "_stamps.json"

Blocks = Iterable[int] | None
"""A subset of a table's blocks (storage partitions), or None for the whole table."""


def _table_folder(table: Table) -> str:
    return f"{table.name}.{table.format}"


def _parts(table: Table, blocks: Blocks) -> list[str]:
    if blocks is None:
        return [_table_folder(table)]
    return [f"{_table_folder(table)}/{BLOCK_COLUMN}={block}" for block in blocks]


def _collect_distinct_blocks(df: DataFrame, block_expr: Column) -> list[int]:
    """Collect the distinct block numbers to the driver. This is safe because the number of blocks is bounded."""
    return sorted(row[0] for row in df.select(block_expr).distinct().collect())


def spans_few_blocks(table: Table, df: DataFrame) -> bool:
    """Return whether the keys span few enough blocks to write without a shuffle. Scans one column."""
    return (
        table.block is None
        or len(_collect_distinct_blocks(df, F.expr(table.block)))
        <= MAX_BLOCKS_WITHOUT_SHUFFLE
    )


def is_clustered_by_block(table: Table, df: DataFrame) -> bool:
    """Return whether ``df`` can be written as currently partitioned without creating many small files. Scans one column."""
    if table.block is None:
        return True
    file_groups = df.select(
        F.spark_partition_id().alias("task"), F.expr(table.block).alias(BLOCK_COLUMN)
    ).groupBy("task", BLOCK_COLUMN)
    max_files_expr = f"greatest({MAX_BLOCKS_WITHOUT_SHUFFLE} * count(distinct task) + count(distinct {BLOCK_COLUMN}), sum(count) div {ROWS_PER_FILE})"
    return file_groups.count().selectExpr(f"count(*) <= {max_files_expr}").first()[0]


def _partition_by_block(table: Table, df: DataFrame, gather: bool) -> DataFrame:
    """Add the block column. If ``gather`` is set or the table is sparse, also rebalance and sort for writing."""
    df, key_columns = (
        df.withColumn(BLOCK_COLUMN, F.expr(table.block)),
        table.key or df.columns[:2],
    )
    if gather or table.sparse:
        # Rebalancing coalesces small buckets and splits large ones, which avoids tiny or oversized files.
        salted_df = df.withColumn(
            "_stripe", F.pmod(F.xxhash64(*key_columns), F.lit(NUM_STRIPES))
        )
        df = (
            salted_df.hint("rebalance", BLOCK_COLUMN, "_stripe")
            .drop("_stripe")
            .sortWithinPartitions(BLOCK_COLUMN, key_columns[0])
        )
    return df


class Warehouse:
    """A collection of tables under one root folder. Table ``x`` is stored as the file or folder ``x.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = FileStore(spark, self.root)
        self._published: set[str] = set()

    def path(self, table: Table) -> str:
        return self.files.location(_table_folder(table))

    def has(self, table: Table) -> bool:
        return self.files.exists(_table_folder(table))

    def create(self, tables: Iterable[Table]) -> None:
        """Create an empty folder for each missing table, so that it reads as an empty table."""
        for table in tables:
            if not self.has(table):
                self.files.make_folder(_table_folder(table))

    def has_blocks(self, table: Table) -> bool:
        return any(
            name.startswith(f"{BLOCK_COLUMN}=")
            for name in self.files.children(_table_folder(table))
        )

    def is_divided(self, table: Table, partition_column: str) -> bool:
        """Return whether the stored table is partitioned by ``partition_column``. True if its folder is missing or empty."""
        return all(
            name.startswith(f"{partition_column}=")
            for name in self.files.children(_table_folder(table))
        )

    def next_batch(self, table: Table) -> int:
        """Return the next batch number for an append-only table."""
        partition_names = [
            name
            for name in self.files.children(_table_folder(table))
            if name.startswith(f"{BATCH_COLUMN}=")
        ]
        return max(
            (int(name.partition("=")[2]) + 1 for name in partition_names), default=0
        )

    def read(self, table: Table) -> DataFrame:
        if self.files.exists(_PENDING_FILE):
            raise WarehouseError(
                f"an update of {self.root} is unfinished; run the stopped job again"
            )
        return self._scan(table, [_table_folder(table)])

    def _scan(self, table: Table, relative_paths: list[str]) -> DataFrame:
        if not relative_paths:
            return create_literal_df(self.spark, [], table.schema).limit(0)
        paths = [self.files.location(path) for path in relative_paths]
        reader = self.spark.read.schema(table.schema)
        df = reader.parquet(*paths) if table.format == "parquet" else reader.text(paths)
        return (
            df
            if df.columns == list(table.columns)
            else df.selectExpr(*[f"`{c}`" for c in table.columns])
        )

    def stamps(self) -> dict:
        """Return each table's version stamp, set when it was last written or marked current, plus transaction ``notes``."""
        return (
            json.loads(self.files.read_text(_STAMPS_FILE))
            if self.files.exists(_STAMPS_FILE)
            else {}
        )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table in a single transaction and return the published table."""
        with self.update() as transaction:
            transaction.write(table, df)
        return self.read(table)

    @contextmanager
    def update(
        self, version_stamp: str | None = None
    ) -> Iterator[WarehouseTransaction]:
        """Open a transaction whose writes are committed together if the ``with`` block exits without an error."""
        self.recover()
        with ScratchSpace(self.spark) as scratch:
            transaction = WarehouseTransaction(self, scratch)
            try:
                yield transaction
            except BaseException:
                self.files.remove(transaction.folder)
                raise
        self._publish(transaction, version_stamp or transaction.id)

    def recover(self) -> None:
        """Complete the pending renames of an interrupted commit."""
        if self.files.exists(_PENDING_FILE):
            self._apply(json.loads(self.files.read_text(_PENDING_FILE)))

    def _publish(self, transaction: WarehouseTransaction, version_stamp: str) -> None:
        tables = sorted(transaction.parts, key=lambda table: bool(table.references))
        paths = [path for table in tables for path in transaction.parts[table]]
        manifest = {
            "folder": transaction.folder,
            "parts": {
                path: self.files.exists(f"{transaction.folder}/new/{path}")
                for path in paths
            },
            "stamps": self.stamps()
            | transaction.notes
            | {table.name: version_stamp for table in tables},
        }
        self.files.write_text(
            f"{transaction.folder}/manifest.json", json.dumps(manifest)
        )
        self.files.move(f"{transaction.folder}/manifest.json", _PENDING_FILE)
        self._apply(manifest)

        replaced_paths = [
            path
            for path in paths
            if self.files.exists(f"{transaction.folder}/old/{path}")
        ]
        if all(
            {path, path.partition("/")[0]} & self._published for path in replaced_paths
        ):
            self.files.remove(transaction.folder)
        self._published.update(paths)

    def _apply(self, manifest: dict) -> None:
        """Move the manifest's staged paths into place. Every step is idempotent."""
        folder = manifest["folder"]
        for path, has_rows in manifest["parts"].items():
            staged_path = f"{folder}/new/{path}"
            if has_rows and not self.files.exists(staged_path):
                continue
            if self.files.exists(path):
                self.files.move(path, f"{folder}/old/{path}")
            if has_rows:
                self.files.move(staged_path, path)
        self.files.write_text(_STAMPS_FILE, json.dumps(manifest["stamps"]))
        self.files.move(_PENDING_FILE, f"{folder}/manifest.json")


class WarehouseTransaction:
    """Staged table writes that are not yet published. Threads may write different tables concurrently.

    Attributes:
        notes: table metadata that is published along with the data.
    """

    def __init__(self, warehouse: Warehouse, scratch: ScratchSpace):
        self.id = uuid.uuid4().hex
        self.folder = f"_updates/{self.id}"
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.keep = scratch.keep
        self.parts: dict[Table, list[str]] = {}
        self.notes: dict = {}
        self._files = warehouse.files

    def _new(self, path: str) -> str:
        return f"{self.folder}/new/{path}"

    def note(self, key: str):
        return (self.warehouse.stamps() | self.notes).get(key)

    def _ranges(self, table: Table) -> ranges.RangeLayout | None:
        """Return a sorted table's layout if it has multiple ranges and this transaction has not fully rewritten it."""
        if _table_folder(table) in self.parts.get(table, []):
            return None
        if not (cached_layout := self.note(f"{table.name} ranges")):
            cached_layout = self.notes[f"{table.name} ranges"] = (
                ranges.compute_range_layout(
                    self.spark, self._files, _table_folder(table), table
                )
            )
        return cached_layout and ranges.RangeLayout(*cached_layout)

    def blocks_of(self, table: Table, df: DataFrame) -> list[int] | None:
        """Return the blocks that the keys or sort columns in ``df`` map to, or None if the table needs a full rewrite."""
        if table.block:
            return _collect_distinct_blocks(df, F.expr(table.block))
        if not table.order or not (layout := self._ranges(table)):
            return None
        blocks = _collect_distinct_blocks(df, layout.block(table))
        return (
            None
            if any(
                self._files.size(path) > layout.limit for path in _parts(table, blocks)
            )
            else blocks
        )

    def _sorted(self, table: Table, df: DataFrame, blocks: Blocks) -> DataFrame:
        sort_columns = [F.asc_nulls_last(name) for name in table.order]
        if blocks is None:
            self.notes[f"{table.name} ranges"] = None
            df = df.repartitionByRange(*sort_columns).withColumn(
                BLOCK_COLUMN, F.spark_partition_id() + ranges.FIRST_RANGE_BLOCK
            )
        else:
            # Use one task per range: a task with many ranges would re-sort its rows by range alone on write.
            layout = self._ranges(table)
            df = df.withColumn(BLOCK_COLUMN, layout.block(table))
            df = df.repartitionById(
                layout.blocks[-1] - ranges.FIRST_RANGE_BLOCK + 1,
                F.col(BLOCK_COLUMN) - ranges.FIRST_RANGE_BLOCK,
            )
        return df.sortWithinPartitions(BLOCK_COLUMN, *sort_columns)

    def write(
        self,
        table: Table,
        df: DataFrame,
        blocks: Blocks = None,
        few_blocks: bool = False,
    ) -> None:
        """Overwrite the table, or only the given blocks, with ``df``.

        Args:
            few_blocks: the result of ``spans_few_blocks`` on the keys or ``is_clustered_by_block`` on ``df``,
                if cheap to compute. It avoids a shuffle and does not affect the table contents.
        """
        paths = _parts(table, blocks)
        df = table.conform(df)
        if table.order:
            df = self._sorted(table, df, blocks)
        elif table.block:
            df = _partition_by_block(
                table,
                df,
                gather=not few_blocks
                and (blocks is None or len(paths) > MAX_BLOCKS_WITHOUT_SHUFFLE),
            )
        elif table.sparse:
            df = df.hint("rebalance")
        self._save(table, df, paths)

    def rewrite(
        self,
        table: Table,
        retained_df: DataFrame,
        incoming_df: DataFrame,
        blocks: Blocks = None,
    ) -> None:
        """Like ``write``, for retained plus incoming rows. ``retained_df`` is already clustered by block, so it needs no shuffle."""
        if not table.block or table.sparse:
            self.write(table, retained_df.unionByName(incoming_df), blocks)
            return
        paths = _parts(table, blocks)
        incoming_df = table.conform(incoming_df)
        needs_shuffle = (
            blocks is None or len(paths) > MAX_BLOCKS_WITHOUT_SHUFFLE
        ) and not is_clustered_by_block(table, incoming_df)
        df = _partition_by_block(table, table.conform(retained_df), gather=False).union(
            _partition_by_block(table, incoming_df, needs_shuffle)
        )
        self._save(table, df, paths)

    def _save(self, table: Table, df: DataFrame, paths: list[str]) -> None:
        if df.sparkSession.conf.get(OPEN_FILES_SETTING, None) is None:
            df.sparkSession.conf.set(OPEN_FILES_SETTING, OPEN_FILES)
        df.write.save(
            self._files.location(self._new(_table_folder(table))),
            partitionBy=BLOCK_COLUMN if table.block or table.order else None,
            **(
                {"format": "parquet", "compression": "zstd"}
                if table.format == "parquet"
                else {"format": "text"}
            ),
        )
        self.parts[table] = paths if self.warehouse.has(table) else _parts(table, None)

    def append(self, table: Table, df: DataFrame, batch: int) -> None:
        """Add a numbered batch to an append-only table. Replaying a batch overwrites its partition."""
        if not self.warehouse.is_divided(table, BATCH_COLUMN):
            raise WarehouseError(
                f"{self.warehouse.path(table)} was not built from batches"
            )
        partition_path = f"{_table_folder(table)}/{BATCH_COLUMN}={batch}"
        df = table.conform(df)
        (df.hint("rebalance") if table.sparse else df).write.parquet(
            self._files.location(self._new(partition_path))
        )
        self.parts[table] = [partition_path]

    def vouch_for(self, tables: Iterable[Table]) -> None:
        """Mark unchanged tables as current by giving them this transaction's version stamp."""
        for table in tables:
            self.parts.setdefault(table, [])

    def read_published(self, table: Table, blocks: Blocks = None) -> DataFrame:
        """Read the table, or the given blocks, as published before this transaction."""
        return self.warehouse._scan(
            table, [path for path in _parts(table, blocks) if self._files.exists(path)]
        )

    def read(self, table: Table, blocks: Blocks = None) -> DataFrame:
        """Read the table, or the given blocks, including this transaction's staged writes."""
        table_path = _table_folder(table)
        written_paths = self.parts.get(table, [])
        if blocks is None and written_paths and table_path not in written_paths:
            paths = sorted(
                {f"{table_path}/{name}" for name in self._files.children(table_path)}
                | set(written_paths)
            )
        else:
            paths = _parts(table, blocks)
        resolved_paths = [
            (
                self._new(path)
                if table_path in written_paths or path in written_paths
                else path
            )
            for path in paths
        ]
        return self.warehouse._scan(
            table, [path for path in resolved_paths if self._files.exists(path)]
        )
