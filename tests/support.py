"""Test helpers for comparing DataFrames with reference SQL results and with each other."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tillstar.plans.marts import MARTS
from tillstar.plans.star import StarSchema
from tillstar.sources.warehouse import Warehouse
from tillstar.tables import Table

NO_OPTIMIZATIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
}
"""Disables automatic broadcast joins, keeps several shuffle partitions and sets a time zone far from UTC."""


@contextmanager
def settings(spark, values):
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_sql(sql: str, folder) -> pa.Table:
    """Run a statement in DuckDB, with a view for each table in the folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            files = f"{path}/**/*.parquet" if path.is_dir() else path
            if path.is_file() or any(path.rglob("*.parquet")):
                scan = f"read_parquet('{files}', hive_partitioning = false)"
                connection.execute(f"CREATE VIEW {path.stem} AS FROM {scan}")
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples. Floating-point columns are inexact, so they only break ties."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row):
        column_keys = [(value is None, 0 if value is None else value) for value in row]
        return [
            key for key, is_float in zip(column_keys, float_mask) if not is_float
        ], column_keys

    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=sort_key)


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-12)
    return type(one) is type(other) and one == other


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, sql: str, folder) -> None:
    assert_same_rows(actual, run_sql(sql, folder))


def list_data_files(folder) -> set[Path]:
    """Return the Parquet part files under a folder. File names change on every rewrite."""
    return {path for path in Path(folder).rglob("part-*.parquet")}


def assert_marts_match_rebuild(spark, root) -> None:
    warehouse = Warehouse(spark, root)
    for mart in MARTS:
        assert_same_rows(warehouse.read(mart.table), mart.build(StarSchema(warehouse)))


def assert_stored_in_order(root: Path, table: Table) -> None:
    """Assert that the table is globally sorted when its files are read in path order."""
    files = sorted(list_data_files(root / f"{table.name}.parquet"))
    rows = [row for path in files for row in pq.ParquetFile(path).read().to_pylist()]
    sort_keys = [
        [(row[name] is None, row[name]) for name in table.order] for row in rows
    ]
    assert sort_keys == sorted(sort_keys)


class Stop(Exception):
    """Raised to simulate a process crash."""


def fail_on_call(
    monkeypatch, target, method_name: str, call_number: int = 1, when=lambda *args: True
) -> None:
    """Patch a method to raise ``Stop`` on the nth call that satisfies ``when``. All other calls run normally."""
    original = getattr(target, method_name)
    matching_calls = []

    def wrapper(*args, **kwargs):
        if when(*args):
            matching_calls.append(args)
            if len(matching_calls) == call_number:
                raise Stop
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, wrapper)
