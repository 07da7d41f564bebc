"""Tests that incremental loads preserve previously loaded data and rewrite few files."""

from decimal import Decimal

import pytest

from tests.samples import make_sale, make_staging_row, write_tables
from tests.support import (
    Stop,
    assert_marts_match_rebuild,
    assert_stored_in_order,
    list_data_files,
    fail_on_call,
    settings,
    to_sorted_tuples,
)
from tillstar.errors import WarehouseError
from tillstar.jobs.corrections import readmit_orphan_sales, withdraw_files
from tillstar.jobs.merge import merge_dimensions
from tillstar.jobs.refresh import refresh_marts
from tillstar.jobs.star import INVALID_ID_ROWS, ORPHAN_SALES, staging_to_star
from tillstar.plans.marts import MARTS, TIME
from tillstar.plans.staged import StarRules
from tillstar.sources.files import FileStore
from tillstar.sources.warehouse import Warehouse
from tillstar.tables import (
    CONTENT_KEYED_DIMENSIONS,
    DIM_CUSTOMER,
    DIM_STORE,
    DIMENSIONS,
    FACT_SALES,
    REPORT_TIME,
    STAGING,
)

FIRST_LOAD = [make_staging_row(1, 1, sale_total_price="1"), make_staging_row(1, "x")]
FIRST_LOAD += [
    make_staging_row(1, 2, sale_customer_id="9", sale_total_price="20"),
    make_staging_row(1, 3, sale_product_id="8"),
]
SECOND_LOAD = [
    make_staging_row(2, 1, sale_total_price="300", store_name="New"),
    make_staging_row(2, "y"),
]


@pytest.fixture
def deliver(tmp_path_factory):
    return lambda rows: write_tables(tmp_path_factory.mktemp("load"), {STAGING: rows})


def column(spark, warehouse_dir, table, column_name) -> list:
    return [
        row[0]
        for row in to_sorted_tuples(
            Warehouse(spark, warehouse_dir).read(table).select(column_name)
        )
    ]


def test_quarantine_accumulates_across_loads_and_releases_resolved_orphans(
    spark, deliver, tmp_path
):
    staging_to_star(spark, deliver(FIRST_LOAD), tmp_path)
    for batch in (SECOND_LOAD, [*SECOND_LOAD, *FIRST_LOAD[:2], make_staging_row(1, 9)]):
        refresh_marts(spark, deliver(batch), tmp_path)
        assert column(spark, tmp_path, INVALID_ID_ROWS, "id") == ["x", "y"]
    assert column(spark, tmp_path, FACT_SALES, "sale_id") == [1001, 1002, 1009, 2001]
    assert column(spark, tmp_path, ORPHAN_SALES, "sale_id") == [1003]
    assert column(spark, tmp_path, REPORT_TIME, "total_revenue") == [321]
    assert_marts_match_rebuild(spark, tmp_path)


def test_published_sale_can_be_quarantined_and_its_file_withdrawn(
    spark, deliver, tmp_path, monkeypatch
):
    staging_to_star(spark, deliver(FIRST_LOAD + SECOND_LOAD), tmp_path)
    source = deliver(
        [
            make_staging_row(1, 9),
            make_staging_row(1, 1, sale_seller_id="7", sale_customer_id="7"),
        ]
    )
    assert to_sorted_tuples(
        readmit_orphan_sales(spark, source, tmp_path).drop("sale_date")
    ) == [
        (1001, "newly_held", "customer_id,seller_id", None),
        (1002, "released", None, Decimal(20)),
        (1003, "still_held", "product_id", None),
    ]
    assert column(spark, tmp_path, REPORT_TIME, "total_revenue") == [320]

    fail_on_call(
        monkeypatch,
        FileStore,
        "move",
        when=lambda file_store, name, to: to.startswith("fact_sales.parquet"),
    )
    with pytest.raises(Stop):
        withdraw_files(spark, tmp_path, tmp_path, [1, 1, 77])
    assert ("fact_sales", 1, 1, Decimal(300)) in to_sorted_tuples(
        withdraw_files(spark, tmp_path, tmp_path, [1])
    )
    assert column(spark, tmp_path, DIM_CUSTOMER, "customer_id") == [2001]
    assert column(spark, tmp_path, DIM_STORE, "name") == ["New"]
    assert column(spark, tmp_path, INVALID_ID_ROWS, "id") == ["y"]
    assert column(spark, tmp_path, ORPHAN_SALES, "sale_id") == []
    assert_marts_match_rebuild(spark, tmp_path)


def test_load_with_mismatched_key_rules_is_rejected(spark, deliver, tmp_path):
    staging_to_star(spark, deliver(SECOND_LOAD), tmp_path, StarRules(wide_keys=True))
    with pytest.raises(WarehouseError, match="wide_keys=True"):
        merge_dimensions(spark, deliver(SECOND_LOAD), tmp_path)
    assert column(spark, tmp_path, DIM_STORE, "name") == ["New", None]


def test_single_row_load_rewrites_few_files_and_preserves_sort_order(
    spark, deliver, tmp_path
):
    ids = [block * 10_000_000 + offset for block in range(3) for offset in range(1, 41)]
    dim_rows = [(key, f"{key * 7 % 120:03}", "ZAM"[key % 3]) for key in ids]
    star = {
        dim: [
            {dim.id: key, "name": name, "country": country}
            for key, name, country in dim_rows
        ]
        for dim in DIMENSIONS
    }
    star[FACT_SALES] = [
        make_sale(key, **{dim.id: key for dim in DIMENSIONS}) for key in ids
    ]
    sorted_tables = [
        *CONTENT_KEYED_DIMENSIONS,
        *[mart.table for mart in MARTS if mart is not TIME],
    ]
    target = tmp_path / "out"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        refresh_marts(spark, write_tables(tmp_path / "in", star), target)
    files_before = {
        table: list_data_files(target / f"{table.name}.parquet")
        for table in sorted_tables
    }

    refresh_marts(
        spark,
        deliver(
            [
                make_staging_row(
                    0, 5, customer_country="B", product_name="0", sale_total_price="9"
                )
            ]
        ),
        target,
    )
    assert_marts_match_rebuild(spark, target)
    for table, files in files_before.items():
        assert (
            len(files) == 8
            and 6 <= len(files & list_data_files(target / f"{table.name}.parquet")) < 8
        )
        assert_stored_in_order(target, table)
