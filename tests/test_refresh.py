"""Tests for merging loads into a stored star schema and incrementally refreshing its marts to match a full rebuild."""

from datetime import date
from decimal import Decimal

import pytest

from tests.samples import make_sale, make_staging_row, write_tables
from tests.support import (
    Stop,
    assert_marts_match_rebuild,
    list_data_files,
    fail_on_call,
    to_sorted_tuples,
)
from tillstar.jobs.merge import merge_dimensions, merge_fact_sales
from tillstar.jobs.refresh import refresh_marts
from tillstar.jobs.star import INVALID_ID_ROWS
from tillstar.sources.files import FileStore
from tillstar.sources.warehouse import Warehouse
from tillstar.tables import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_STORE,
    DIM_SUPPLIER,
    FACT_SALES,
    REPORT_TIME,
    STAGING,
)

DISTANT_BLOCK_ID = 50_000_001


def ids(customer_id, product_id):
    return {
        "customer_id": customer_id,
        "product_id": product_id,
        "store_id": 5,
        "supplier_id": 6,
    }


STAR = {
    DIM_CUSTOMER: [{"customer_id": 1001}, {"customer_id": DISTANT_BLOCK_ID}],
    DIM_PRODUCT: [
        {"product_id": key, "name": "ball", "price": Decimal(2)}
        for key in (1001, 1002, DISTANT_BLOCK_ID)
    ],
    DIM_STORE: [{"store_id": 5}],
    DIM_SUPPLIER: [{"supplier_id": 6}],
    FACT_SALES: [
        make_sale(
            1001, "3.00", sale_date=date(2023, 1, 9), quantity=1, **ids(1001, 1001)
        ),
        make_sale(1002, None, sale_date=date(2023, 2, 9), **ids(1001, 1002)),
        make_sale(
            1003, "7.00", sale_date=date(2023, 2, 9), quantity=2, **ids(2001, 2001)
        ),
        make_sale(
            1004, "1.00", sale_date=date(2023, 3, 9), quantity=1, **ids(None, 1001)
        ),
        make_sale(DISTANT_BLOCK_ID, "9.00", **ids(DISTANT_BLOCK_ID, DISTANT_BLOCK_ID)),
    ],
}

# The first row moves January's only sale and reprices a product; the second adds late-arriving dimensions for a stored sale.
LOAD = [
    make_staging_row(
        1,
        1,
        sale_date="4/1/2023",
        sale_total_price="4",
        product_name="rope",
        product_price="8",
    ),
    make_staging_row(
        2,
        1,
        sale_date="2/1/2023",
        sale_quantity="1",
        product_name="ball",
        customer_country="Ostra",
    ),
    make_staging_row(2, "x"),
]


@pytest.fixture
def source(tmp_path):
    return write_tables(tmp_path / "source", {**STAR, STAGING: LOAD})


def test_merge_is_idempotent(spark, source, tmp_path):
    target = tmp_path / "star"
    for merge in (merge_dimensions, merge_fact_sales):
        first_run_rows = to_sorted_tuples(merge(spark, source, target).drop("action"))
        files_before = list_data_files(
            target / "dim_product.parquet"
        ) | list_data_files(target / "fact_sales.parquet")
        rerun_df = merge(spark, source, target)
        assert to_sorted_tuples(rerun_df.drop("action")) == first_run_rows
        assert {row.action for row in rerun_df.collect()} == {"kept", "unchanged"}
        assert (
            list_data_files(target / "dim_product.parquet")
            | list_data_files(target / "fact_sales.parquet")
            == files_before
        )
    assert to_sorted_tuples(
        Warehouse(spark, target).read(INVALID_ID_ROWS).select("id")
    ) == [("x",)]


def test_incremental_refreshes_match_rebuild_and_skip_unaffected_blocks(
    spark, source, tmp_path
):
    target = tmp_path / "star"
    report_df = refresh_marts(spark, source, target)
    assert ("report_time", 1, 1, 1, 2, Decimal("21.00")) in to_sorted_tuples(report_df)
    assert_marts_match_rebuild(spark, target)

    unaffected_files = {
        path for path in list_data_files(target) if path.parent.name == "block=5"
    }
    # Removing February's only non-null amount must leave its revenue null, not zero.
    corrections = [
        make_staging_row(1, 3, sale_date="2/9/2023"),
        make_staging_row(1, 2, product_name="x"),
    ]
    second_source = write_tables(tmp_path / "second", {STAGING: corrections})
    refresh_marts(spark, second_source, target)
    assert_marts_match_rebuild(spark, target)
    assert (2023, 2, None, None, 2) in to_sorted_tuples(
        Warehouse(spark, target).read(REPORT_TIME)
    )
    assert len(unaffected_files) >= 5 and unaffected_files <= list_data_files(target)

    rerun_df = refresh_marts(spark, second_source, target).select(
        "added_rows", "removed_rows", "changed_rows"
    )
    assert set(to_sorted_tuples(rerun_df)) == {(0, 0, 0)}


def test_interrupted_refresh_does_not_double_count_sales(
    spark, source, tmp_path, monkeypatch
):
    target = tmp_path / "star"
    fail_on_call(
        monkeypatch,
        FileStore,
        "move",
        when=lambda file_store, src, dst: dst == "fact_sales.parquet/block=0",
    )
    with pytest.raises(Stop):
        refresh_marts(spark, source, target)
    refresh_marts(spark, source, target)
    assert_marts_match_rebuild(spark, target)
    assert Warehouse(spark, target).read(FACT_SALES).count() == 6


def test_refresh_detects_star_changes_from_another_job(spark, source, tmp_path):
    target = tmp_path / "star"
    refresh_marts(spark, source, target)
    merge_fact_sales(
        spark,
        write_tables(
            tmp_path / "other",
            {STAGING: [make_staging_row(7, 1, sale_total_price="50")]},
        ),
        target,
    )
    refresh_marts(spark, source, target)
    assert_marts_match_rebuild(spark, target)


def test_refresh_matches_rebuild_on_edge_cases(spark, awkward, tmp_path):
    refresh_marts(spark, awkward, tmp_path)
    assert_marts_match_rebuild(spark, tmp_path)
