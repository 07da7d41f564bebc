"""Tests that streaming results match batch results regardless of micro-batch boundaries, ordering and restarts."""

import os
import random
from datetime import date, datetime, timezone

import pytest

from tests.samples import (
    generate_edge_case_tables,
    make_csv_text,
    make_staging_row,
    write_exports,
    write_table,
    write_tables,
)
from tests.support import (
    Stop,
    assert_marts_match_rebuild,
    assert_matches_sql,
    assert_same_rows,
    to_sorted_tuples,
)
from tillstar.errors import WarehouseError
from tillstar.jobs.staging import LOAD_LOG, load_staging, reload_staging_files
from tillstar.jobs.star import INVALID_ID_ROWS, staging_to_star
from tillstar.plans import sql as plan_sql
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming import sql as stream_sql
from tillstar.streaming.marts import stream_report_time, stream_store_weekly_revenue
from tillstar.streaming.runner import TriggerOptions
from tillstar.streaming.staging import stream_archived_files, stream_load_staging
from tillstar.streaming.star import stream_staging_to_marts, stream_staging_to_star
from tillstar.tables import DIM_STORE, EXPORT_ARCHIVE, FACT_SALES, STAGING, STAR_TABLES

ONE_FILE_PER_BATCH = TriggerOptions(files_per_batch=1)


def fail_before_checkpoint_commit(monkeypatch):
    """Inject one worst-case failure: after a batch is published but before its checkpoint is committed."""
    original_publish = Warehouse._publish
    pending_failures = [Stop]

    def publish_then_fail_once(*args):
        original_publish(*args)
        if pending_failures:
            raise pending_failures.pop()

    monkeypatch.setattr(Warehouse, "_publish", publish_then_fail_once)


def feed(spark, stream, table, tmp_path, monkeypatch):
    """Stream a table's rows in random order from three files. The last arrives late and is retried after a failure."""
    rows_by_table = generate_edge_case_tables()
    rows = random.Random(6).sample(rows_by_table[table], len(rows_by_table[table]))
    source = tmp_path / "source"
    target = tmp_path / "target"
    write_table(source / "dim_store.parquet", DIM_STORE, rows_by_table[DIM_STORE])
    for part in range(2):
        write_table(
            source / f"{table.name}.parquet" / f"{part}.parquet", table, rows[part::3]
        )
    stream(spark, source, target, ONE_FILE_PER_BATCH)

    late_file = source / f"{table.name}.parquet" / "late.parquet"
    write_table(late_file, table, rows[2::3])
    os.utime(late_file, (1e9, 1e9))
    fail_before_checkpoint_commit(monkeypatch)
    with pytest.raises(Exception, match="Stop"):
        stream(spark, source, target, ONE_FILE_PER_BATCH)
    return stream(spark, source, target, ONE_FILE_PER_BATCH)


@pytest.mark.parametrize(
    "stream, statement",
    [
        (stream_report_time, plan_sql.TIME_MART),
        (stream_store_weekly_revenue, stream_sql.STORE_WEEKLY_REVENUE),
    ],
    ids=["months", "weeks"],
)
def test_revenue_counts_each_sale_exactly_once(
    spark, awkward, tmp_path, monkeypatch, stream, statement
):
    assert_matches_sql(
        feed(spark, stream, FACT_SALES, tmp_path, monkeypatch), statement, awkward
    )


@pytest.mark.parametrize(
    "stream", [stream_report_time, stream_store_weekly_revenue], ids=["months", "weeks"]
)
def test_stream_rejects_rewritten_sales_without_journal(
    spark, awkward, tmp_path, stream
):
    Warehouse(spark, tmp_path).replace(
        FACT_SALES, Warehouse(spark, awkward).read(FACT_SALES)
    )
    with pytest.raises(WarehouseError, match="refresh_marts"):
        stream(spark, tmp_path)


def test_streamed_star_matches_batch_result(spark, awkward, tmp_path, monkeypatch):
    feed(spark, stream_staging_to_star, STAGING, tmp_path, monkeypatch)
    read = Warehouse(spark, tmp_path / "target").read
    for table in STAR_TABLES:
        assert_matches_sql(
            read(table),
            f"WITH {plan_sql.STAGED_STAR_CTE} FROM new_{table.entity}",
            awkward,
        )
    invalid_ids_sql = (
        f"SELECT * FROM staging_sales WHERE {plan_sql.global_id_sql('id')} IS NULL"
    )
    assert_matches_sql(read(INVALID_ID_ROWS), invalid_ids_sql, awkward)


def test_streamed_corrections_propagate_to_marts_and_revenue_streams(
    spark, tmp_path, monkeypatch
):
    source = tmp_path / "source"
    star_dir = tmp_path / "star"
    revenue_dir = tmp_path / "revenue"
    first_batch = [
        make_staging_row(1, 1, sale_date="3/4/2024", sale_total_price="5"),
        make_staging_row(1, 2, sale_customer_id="3"),
    ]
    # With its earlier date, this version of sale 1001 sorts first and takes precedence, removing March's only sale.
    second_batch = [
        make_staging_row(1, 1, sale_date="1/2/2024", sale_total_price="7"),
        make_staging_row(1, 3, sale_date="1/3/2024"),
    ]
    for batch_index, rows in enumerate([first_batch, second_batch]):
        write_table(
            source / "staging_sales.parquet" / f"{batch_index}.parquet", STAGING, rows
        )
        if rows is second_batch:
            fail_before_checkpoint_commit(monkeypatch)
            with pytest.raises(Exception, match="Stop"):
                stream_staging_to_marts(spark, source, star_dir)
        stream_staging_to_marts(spark, source, star_dir)
        monthly_df = stream_report_time(spark, star_dir, revenue_dir)
        weekly_df = stream_store_weekly_revenue(spark, star_dir, revenue_dir)

    assert_marts_match_rebuild(spark, star_dir)
    assert to_sorted_tuples(monthly_df) == [
        (2024, 1, 7.0, 7.0, 2),
        (None, None, None, None, 1),
    ]
    assert to_sorted_tuples(
        weekly_df.select("week_start", "revenue", "order_count")
    ) == [(date(2024, 1, 1), 7.0, 2)]
    assert all(
        "RocksDB" in (checkpoint / "offsets" / "0").read_text()
        for checkpoint in (revenue_dir / "_streams").iterdir()
    )


def test_time_mart_stream_reflects_star_rebuild(spark, tmp_path):
    for day in ("3/4/2024", "5/6/2024"):
        staging_to_star(
            spark,
            write_tables(
                tmp_path / "in", {STAGING: [make_staging_row(1, 1, sale_date=day)]}
            ),
            tmp_path / "star",
        )
        monthly_df = stream_report_time(spark, tmp_path / "star", tmp_path / "revenue")
    assert to_sorted_tuples(monthly_df) == [(2024, 5, None, None, 1)]


def test_streams_hidden_file_when_it_is_the_only_new_file(spark, tmp_path):
    for name in ("_a (1).csv", ".b (2).csv"):
        folder = write_exports(
            tmp_path / "in", {name: make_csv_text([make_staging_row(1, 1)])}
        )
        log_df = stream_load_staging(spark, folder, tmp_path / "out")
    assert to_sorted_tuples(log_df.select("file_id", "record_count")) == [
        (1, 1),
        (2, 1),
    ]


def test_each_file_is_appended_exactly_once(spark, tmp_path, monkeypatch):
    folder, target = tmp_path / "in", tmp_path / "out"
    initial_files = {
        "a (1).csv": make_csv_text([make_staging_row(1, 1)] * 2),
        "[b] (1).csv": make_csv_text([make_staging_row(1, 2)]),
        "c.csv": "wrong\n1\n",
    }
    stream_load_staging(spark, write_exports(folder, initial_files), target)

    write_exports(
        folder,
        {
            "late (2).csv": make_csv_text([make_staging_row(2, 1)]),
            "more (3).CSV": make_csv_text([]),
            "d.txt": "x",
        },
    )
    os.utime(folder / "late (2).csv", (1e9, 1e9))
    fail_before_checkpoint_commit(monkeypatch)
    with pytest.raises(Exception, match="Stop"):
        stream_load_staging(spark, folder, target, ONE_FILE_PER_BATCH)
    log_df = stream_load_staging(spark, folder, target, ONE_FILE_PER_BATCH).select(
        "file_name", "record_count"
    )

    assert to_sorted_tuples(log_df) == [
        ("[b] (1).csv", 1),
        ("a (1).csv", 2),
        ("late (2).csv", 1),
        ("more (3).CSV", 0),
    ]
    assert ("c.csv", "bad_header") in to_sorted_tuples(
        Warehouse(spark, target).read(LOAD_LOG).select("file_name", "status")
    )
    assert_same_rows(
        Warehouse(spark, target).read(STAGING), load_staging(spark, folder)
    )


def test_empty_file_with_bracketed_name_does_not_duplicate_other_files(spark, tmp_path):
    folder = write_exports(
        tmp_path / "in",
        {"a (1).csv": make_csv_text([make_staging_row(1, 1)]), "[b].csv": ""},
    )
    assert to_sorted_tuples(
        stream_load_staging(spark, folder).select("file_name", "record_count")
    ) == [("a (1).csv", 1)]


def test_archive_stream_rerun_appends_only_new_files(spark, tmp_path):
    arrived_at = datetime(2024, 7, 1, tzinfo=timezone.utc)
    files = [
        {
            "file_name": f"({file_id}).csv",
            "arrived_at": arrived_at,
            "content": make_csv_text([make_staging_row(file_id, 1)]),
        }
        for file_id in (1, 2)
    ]
    for archived_files in (files[:1], files):
        write_table(
            tmp_path / "archive" / "csv_files.parquet", EXPORT_ARCHIVE, archived_files
        )
        stream_archived_files(spark, tmp_path / "archive", tmp_path / "out")
    assert to_sorted_tuples(
        Warehouse(spark, tmp_path / "out").read(STAGING).select("file_id")
    ) == [(1,), (2,)]


def test_files_are_logged_identically_when_split_across_tasks(
    spark, awkward, large_files
):
    assert_matches_sql(
        stream_archived_files(spark, awkward), stream_sql.LOADED_FILES, awkward
    )


def test_reload_corrects_streamed_staging_table(spark, tmp_path):
    files = {
        f"till ({file_id}).csv": make_csv_text([make_staging_row(file_id, 1)])
        for file_id in (1, 2)
    }
    stream_load_staging(spark, write_exports(tmp_path / "in", files), tmp_path / "out")
    redelivery_dir = write_exports(
        tmp_path / "again", {"till (2).csv": make_csv_text([make_staging_row(2, 9)])}
    )
    reload_staging_files(spark, redelivery_dir, tmp_path / "out", tmp_path / "out")
    assert to_sorted_tuples(
        Warehouse(spark, tmp_path / "out").read(STAGING).select("file_id", "id")
    ) == [(1, "1"), (2, "9")]
