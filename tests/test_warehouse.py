"""Tests for atomic publishing, block-level partition overwrites and retention of files written by other runs."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import Stop, list_data_files, fail_on_call, to_sorted_tuples
from tillstar.errors import ConfigurationError, WarehouseError
from tillstar.sources.files import FileStore
from tillstar.sources.locations import open_target
from tillstar.sources.scratch import ScratchSpace, materialize, get_shared_folder
from tillstar.sources.warehouse import Warehouse
from tillstar.tables import Table

ITEMS = Table(
    "items", {"key": "bigint", "value": "string"}, key=("key",), block="key div 10"
)
NOTES = Table("notes", ITEMS.columns, key=("key",))

INITIAL_ROWS = [(1, "old"), (2, "old"), (11, "old"), (21, None)]


def create_items_df(spark, rows):
    return spark.createDataFrame(rows, ITEMS.schema)


@pytest.fixture
def root(spark, tmp_path) -> Path:
    """Return the root of a warehouse populated by an earlier run."""
    with Warehouse(spark, tmp_path).update() as update:
        update.write(ITEMS, create_items_df(spark, INITIAL_ROWS))
        update.write(NOTES, create_items_df(spark, INITIAL_ROWS))
    return tmp_path


def update_both_tables(spark, root):
    with open_target(spark, root).update() as update:
        update.write(
            ITEMS, create_items_df(spark, [(1, "new"), (31, "new")]), blocks=[0, 1, 3]
        )
        update.write(NOTES, create_items_df(spark, [(5, "new")]))


def read_both_tables(warehouse):
    return to_sorted_tuples(warehouse.read(ITEMS)), to_sorted_tuples(
        warehouse.read(NOTES)
    )


EXPECTED_AFTER_UPDATE = ([(1, "new"), (21, None), (31, "new")], [(5, "new")])


def test_update_replaces_only_specified_blocks_and_retains_old_files(spark, root):
    files_before = list_data_files(root)
    unaffected_files = list_data_files(root / "items.parquet" / "block=2")
    update_both_tables(spark, root)
    assert read_both_tables(Warehouse(spark, root)) == EXPECTED_AFTER_UPDATE
    assert list_data_files(root / "items.parquet" / "block=2") == unaffected_files
    assert {path.name for path in files_before} <= {
        path.name for path in list_data_files(root)
    }


@pytest.mark.parametrize("rename", range(1, 9))
def test_failure_at_any_rename_keeps_old_tables_or_rolls_forward(
    spark, root, monkeypatch, rename
):
    fail_on_call(monkeypatch, FileStore, "move", rename)
    with pytest.raises(Stop):
        update_both_tables(spark, root)
    if rename > 1:
        with pytest.raises(WarehouseError, match="unfinished"):
            Warehouse(spark, root).read(ITEMS)
    assert read_both_tables(open_target(spark, root)) == (
        EXPECTED_AFTER_UPDATE if rename > 1 else (INITIAL_ROWS, INITIAL_ROWS)
    )


def test_failed_update_rolls_back_and_cleans_up(spark, root):
    files_before = list_data_files(root)
    with pytest.raises(Stop), Warehouse(spark, root).update() as update:
        update.write(NOTES, create_items_df(spark, []))
        raise Stop
    assert list_data_files(root) == files_before


def test_update_reads_its_own_writes_with_committed_blocks(spark, root):
    with Warehouse(spark, root).update() as update:
        update.write(
            ITEMS, create_items_df(spark, [(1, "new"), (31, "new")]), blocks=[0, 1, 3]
        )
        assert to_sorted_tuples(update.read(ITEMS)) == EXPECTED_AFTER_UPDATE[0]
        assert to_sorted_tuples(update.read(ITEMS, [1, 2, 9])) == [(21, None)]


def test_run_cleans_up_its_own_superseded_versions(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    for _ in range(3):
        warehouse.replace(NOTES, create_items_df(spark, INITIAL_ROWS))
    assert list((tmp_path / "_updates").iterdir()) == []


def test_rejects_batch_append_to_block_partitioned_table(spark, root):
    with pytest.raises(WarehouseError, match="batches"), Warehouse(
        spark, root
    ).update() as update:
        update.append(ITEMS, create_items_df(spark, INITIAL_ROWS), batch=0)


def test_intermediate_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
    with ScratchSpace(spark) as scratch:
        path, *_ = scratch.keep(spark.range(3)).inputFiles()
    assert checkpoint_dir in path and not Path(path.removeprefix("file://")).exists()


def test_rejects_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
