"""Tests for loading, reloading and deduplicating the staging table."""

import csv
import io
import random
from collections import Counter

import pytest

from tests.samples import (
    HEADER,
    make_csv_text,
    make_staging_row,
    write_exports,
    write_tables,
)
from tests.support import (
    Stop,
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    fail_on_call,
    to_sorted_tuples,
)
from tillstar.audits.exports import check_csv_files
from tillstar.jobs.sql import LOADED_STAGING
from tillstar.jobs.staging import (
    LOAD_LOG,
    dedupe_staging,
    load_archived_files,
    load_staging,
    reload_staging_files,
)
from tillstar.sources.archive import archive_exports
from tillstar.sources.files import FileStore
from tillstar.sources.warehouse import Warehouse
from tillstar.tables import STAGING


def ids(spark, root):
    return to_sorted_tuples(
        Warehouse(spark, root).read(STAGING).select("file_id", "id")
    )


@pytest.fixture(params=["one range", "many ranges"])
def either_way(request):
    if request.param == "many ranges":
        request.getfixturevalue("large_files")


def test_random_text_round_trips_from_python_csv_writer(spark, tmp_path, either_way):
    # Generate synthetic text from characters that commonly break CSV parsers.
    rng, characters = random.Random(5), "aa \",\n\r\\#é😀\t\0﻿￿'"
    buffer, expected = io.StringIO(), []
    for _ in range(1500):
        field_count = rng.randint(1, 55)
        fields = [
            "".join(rng.choices(characters, k=rng.choice([0, 1, 1, 2, 5])))
            for _ in range(field_count)
        ]
        record = io.StringIO()
        csv.writer(
            record, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(fields)
        buffer.write(record.getvalue()[:-2] + rng.choice(["\n", "\r\n", "\n\r\n"]))
        expected.append((4, *[field or None for field in (fields + [""] * 50)[:50]]))
    folder = write_exports(
        tmp_path / "in", {"till (4).csv": f"{HEADER}\n{buffer.getvalue()}"}
    )
    assert Counter(to_sorted_tuples(load_staging(spark, folder))) == Counter(expected)


def test_edge_case_files_load_identically_when_split_across_tasks(
    spark, awkward, large_files
):
    assert_matches_sql(load_archived_files(spark, awkward), LOADED_STAGING, awkward)


def test_stray_quote_does_not_corrupt_other_records(spark, tmp_path, either_way):
    folder = write_exports(
        tmp_path / "in", {"till.csv": f'{HEADER}\n1,5" leash,x\n2,plain,y\n'}
    )
    staging_df = load_staging(spark, folder).select(
        "id", "customer_first_name", "customer_last_name"
    )
    assert to_sorted_tuples(staging_df) == [("1", '5" leash', "x"), ("2", "plain", "y")]


@pytest.mark.parametrize("padding", [10, 18_000], ids=["20 KB", "18 MB"])
def test_file_size_does_not_affect_rows_or_status(spark, tmp_path, padding):
    def make_export(third_row_value: str) -> str:
        return "\n".join(
            [
                HEADER,
                *[
                    f"{i},{third_row_value if i == 3 else 'plain'},{'x' * padding}"
                    for i in range(1, 1001)
                ],
            ]
        )

    # These malformed files are synthetic.
    files = {
        "(1).csv": make_export('leash 5"'),
        "(2).csv": make_export('"open'),
        "(3).csv": "\ufeff" + make_export("plain"),
    }
    staging_df = load_staging(
        spark, write_exports(tmp_path / "in", files), tmp_path / "out"
    )
    assert to_sorted_tuples(
        staging_df.groupBy("file_id", "customer_first_name").count()
    ) == [(1, 'leash 5"', 1), (1, "plain", 999)]
    log_df = (
        Warehouse(spark, tmp_path / "out")
        .read(LOAD_LOG)
        .select("file_id", "status", "record_count")
    )
    assert to_sorted_tuples(log_df) == [
        (1, "ok", 1000),
        (2, "unterminated", 0),
        (3, "bad_header", 0),
    ]


def test_loads_hidden_files_and_reports_empty_files(spark, tmp_path):
    files = {
        "_a (1).csv": make_csv_text([make_staging_row(1, 1)]),
        ".b (2).csv": make_csv_text([make_staging_row(2, 1)]),
        "c (3).csv": "",
    }
    folder = write_exports(tmp_path, files)
    assert to_sorted_tuples(load_staging(spark, folder).select("file_id")) == [
        (1,),
        (2,),
    ]
    assert to_sorted_tuples(
        check_csv_files(spark, folder).select("file_id", "status")
    ) == [(1, "ok"), (2, "ok"), (3, "empty")]


def test_file_with_bad_header_is_reported_and_not_loaded(spark, tmp_path, caplog):
    files = {
        "a (1).csv": make_csv_text([make_staging_row(1, 1)]),
        "b (2).csv": make_csv_text([make_staging_row(2, 1)], HEADER.upper()),
    }
    load_staging(spark, write_exports(tmp_path / "in", files), tmp_path / "out")
    assert ids(spark, tmp_path / "out") == [(1, "1")]
    log_df = (
        Warehouse(spark, tmp_path / "out")
        .read(LOAD_LOG)
        .select("file_name", "status", "record_count")
    )
    assert to_sorted_tuples(log_df) == [
        ("a (1).csv", "ok", 1),
        ("b (2).csv", "bad_header", 0),
    ]
    assert "b (2).csv" in caplog.text


def test_load_is_idempotent(spark, tmp_path):
    files = {
        "a (1).csv": make_csv_text([make_staging_row(1, 1)] * 2),
        "b.CSV": make_csv_text([make_staging_row(0, 1)]),
    }
    folder = write_exports(tmp_path / "in", files)
    for _ in range(2):
        load_staging(spark, folder, tmp_path / "out")
        assert ids(spark, tmp_path / "out") == [(0, "1"), (1, "1"), (1, "1")]


def test_folder_without_exports_returns_empty_table(spark, tmp_path):
    staging_df = load_staging(
        spark, write_exports(tmp_path / "in", {"notes.txt": HEADER})
    )
    assert staging_df.columns == list(STAGING.columns) and staging_df.isEmpty()


def test_folder_can_be_audited_before_loading(spark, tmp_path, either_way):
    files = {
        "a (1).csv": f"{HEADER}\n1,short\n",
        "b (1).csv": HEADER,
        "c.txt": "x",
        "d.csv": "x",
    }
    assert to_sorted_tuples(
        check_csv_files(spark, write_exports(tmp_path / "in", files))
    ) == [
        ("a (1).csv", 1, "ok", 1, 1, 0, True),
        ("b (1).csv", 1, "ok", 0, 0, 0, True),
        ("c.txt", 0, "skipped", None, None, None, None),
        ("d.csv", 0, "bad_header", None, None, None, None),
    ]


def test_archive_load_matches_folder_load(spark, tmp_path):
    files = {
        "a (1).csv": make_csv_text([make_staging_row(1, 1, store_name="é\r\n")]),
        "b 100% (2).CSV": make_csv_text([make_staging_row(2, 1)]),
    }
    folder = write_exports(tmp_path / "in", files)
    assert archive_exports(spark, folder, tmp_path / "archive").count() == 2
    assert_same_rows(
        load_archived_files(spark, tmp_path / "archive"), load_staging(spark, folder)
    )


@pytest.fixture
def loaded(spark, tmp_path):
    rows = [
        make_staging_row(1, 1),
        make_staging_row(1, 2),
        make_staging_row(2, 1),
        make_staging_row(3, 1),
        make_staging_row(50_000, 1),
    ]
    files = {
        f"till ({file_id}).csv": make_csv_text(
            [row for row in rows if row["file_id"] == file_id]
        )
        for file_id in (1, 2, 3, 50_000)
    }
    load_staging(spark, write_exports(tmp_path / "first", files), tmp_path / "out")
    return tmp_path / "out"


@pytest.fixture
def redelivery(tmp_path):
    files = {
        "till (1).csv": make_csv_text([make_staging_row(1, 7)]),
        "till (1) rest.csv": make_csv_text([make_staging_row(1, 7)]),
        "till (2).csv": make_csv_text([make_staging_row(2, 7)], "wrong"),
        "till (3).csv": HEADER,
        "till (4).csv": make_csv_text([make_staging_row(4, 7)]),
    }
    return write_exports(tmp_path / "second", files)


RELOADED = [(1, "7"), (1, "7"), (2, "1"), (3, "1"), (4, "7"), (50_000, "1")]


def test_reload_replaces_only_file_ids_with_records(spark, loaded, redelivery):
    unaffected_files = list_data_files(loaded / "staging_sales.parquet" / "block=5")
    actions_df = reload_staging_files(spark, redelivery, loaded, loaded).select(
        "file_id", "action"
    )
    assert to_sorted_tuples(actions_df) == [
        (1, "replaced"),
        (2, "kept"),
        (3, "kept"),
        (4, "added"),
        (50_000, "kept"),
    ]
    assert ids(spark, loaded) == RELOADED
    log_rows = to_sorted_tuples(
        Warehouse(spark, loaded).read(LOAD_LOG).select("file_id", "record_count")
    )
    assert log_rows == [(1, 1), (1, 1), (2, 0), (3, 0), (4, 1), (50_000, 1)]
    assert (
        unaffected_files
        and list_data_files(loaded / "staging_sales.parquet" / "block=5")
        == unaffected_files
    )


def test_reload_interrupted_during_block_swap_loses_no_data(
    spark, loaded, redelivery, monkeypatch
):
    fail_on_call(
        monkeypatch,
        FileStore,
        "move",
        when=lambda file_store, src, dst: "/new/staging_sales" in src,
    )
    with pytest.raises(Stop):
        reload_staging_files(spark, redelivery, loaded, loaded)
    reload_staging_files(spark, redelivery, loaded, loaded)
    assert ids(spark, loaded) == RELOADED


def test_in_place_deduplication_is_idempotent(spark, tmp_path):
    rows = [make_staging_row(1, 1)] * 3 + [
        make_staging_row(1, 1, store_name=""),
        make_staging_row(1, None),
        make_staging_row(1, None),
    ]
    root = write_tables(tmp_path, {STAGING: rows})
    assert to_sorted_tuples(dedupe_staging(spark, root, root)) == [(1, 6, 3, 3, 1)]
    assert to_sorted_tuples(dedupe_staging(spark, root, root)) == [(1, 3, 3, 0, 1)]
