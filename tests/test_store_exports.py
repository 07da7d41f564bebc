"""Tests for exporting marts as documents, wide rows and graphs, to files and through connectors."""

import json

import pytest

from tests.support import assert_same_rows, run_sql
from tillstar.jobs.bulk_files import (
    NODES,
    WIDE_ROWS,
    marts_to_documents,
    marts_to_graph,
    marts_to_wide_rows,
)
from tillstar.jobs.live_stores import marts_to_live_stores
from tillstar.plans.marts import MARTS
from tillstar.plans.sql import MARTS_CTE
from tillstar.sources.warehouse import Warehouse


def query_mart_rows(mart, folder):
    return run_sql(f"WITH {MARTS_CTE} FROM {mart.name}", folder)


def document_id(mart, row):
    def encode_key_part(value):
        text = f"{value:.1f}" if isinstance(value, float) else str(value)
        return "%00" if value is None else text.replace("%", "%25").replace(":", "%3A")

    return ":".join(encode_key_part(row[name]) for name in mart.table.key)


def test_documents_round_trip_to_mart_rows(spark, tables, tmp_path):
    marts_to_documents(spark, tables, tmp_path)
    written_rows = marts_to_documents(spark, tables, tmp_path).collect()
    expected = {
        (mart.name, document_id(mart, row)): (
            {"_id": document_id(mart, row), **row},
            row[mart.amount],
        )
        for mart in MARTS
        for row in query_mart_rows(mart, tables).to_pylist()
    }
    assert len(written_rows) == len(expected)
    assert {
        (row.collection, row.doc_id): (json.loads(row.document), row.amount)
        for row in written_rows
    } == expected
    assert len(list(tmp_path.glob("*_documents.jsonl"))) == 6


def test_wide_rows_and_nodes_include_all_mart_columns(spark, awkward, tmp_path):
    marts_to_wide_rows(spark, awkward, tmp_path)
    marts_to_graph(spark, awkward, tmp_path)
    read = Warehouse(spark, tmp_path).read
    for mart in MARTS:
        assert_same_rows(
            read(WIDE_ROWS[mart]).drop("position"), query_mart_rows(mart, awkward)
        )
        assert_same_rows(
            read(NODES[mart]).drop("node_id", "label"), query_mart_rows(mart, awkward)
        )


def test_rejects_unknown_store_type(spark, awkward):
    with pytest.raises(ValueError, match="spreadsheet"):
        marts_to_live_stores(spark, awkward, stores={"spreadsheet": {}})
