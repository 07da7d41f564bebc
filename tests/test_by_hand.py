"""Check every mart, report and audit against hand-calculated results for a small synthetic shop."""

import zlib
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from tests.samples import CHECKSUM_COLLISION_PAIR, make_staging_row, write_tables
from tests.support import to_sorted_tuples
from tillstar import cli
from tillstar.tables import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    DIM_STORE,
    DIM_SUPPLIER,
    FACT_SALES,
    STAGING,
)

JAN_10 = date(2022, 1, 10)
FEB_6 = date(2022, 2, 6)
FEB_7 = date(2022, 2, 7)
NEXT_JAN = date(2023, 1, 20)
# Two names that collide under Spark's 64-bit hash.
HASH_COLLISION_PAIR = "Pet Shop Central", "qqsmlgjvcfCm1b4x"


def rows(column_names: str, *values: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row)) for row in values]


SHOP_TABLES = {
    DIM_CUSTOMER: rows(
        "customer_id country first_name last_name",
        (1, "N", "Ann", "Lee"),
        (2, "S", "Bo"),
        (3, "N"),
    ),
    DIM_SELLER: rows("seller_id country first_name last_name", (1, "N", "Cy", "Roe")),
    DIM_PRODUCT: rows(
        "product_id name category price rating reviews",
        *[(1, "ball", "toys", 2, 4, 10), (2, "ball", "toys", 3, 4, 10)],
        *[
            (3, "chow", "food", Decimal("10.01"), 2, 30),
            (4, "unsold", "toys", 1, 5, 99),
        ],
    ),
    DIM_STORE: rows(
        "store_id name city country", (1, "Main", "Aby", "N"), (2, "Side", "Aby", "S")
    ),
    DIM_SUPPLIER: rows("supplier_id name country", (1, "Acme", "N"), (2, "Bolt", "S")),
    FACT_SALES: rows(
        "sale_id customer_id seller_id product_id store_id supplier_id sale_date quantity total_price",
        (1, 1, 1, 1, 1, 1, JAN_10, 1, 10),
        (2, 1, 1, 3, 1, 1, JAN_10, 2, 30),
        (3, 1, 1, 1, 1, 1, FEB_6, 3, 5),
        (4, 2, None, 1, 2, 2, NEXT_JAN, 1, 15),
        (5, 2, 1, 3, 2, 2, NEXT_JAN, None, 25),
        (6, 9, 1, 2, 2, 2, None, 2, None),
        (7, None, 1, 9, 1, 1, FEB_7, -1, 15),
    ),
    STAGING: [
        *[
            make_staging_row(1, 1, seller_first_name=name, store_name=store)
            for name, store in zip(HASH_COLLISION_PAIR, CHECKSUM_COLLISION_PAIR)
        ],
        make_staging_row(
            1,
            2,
            sale_customer_id="1",
            sale_seller_id="9",
            customer_email="b",
            customer_age="",
        ),
        make_staging_row(1, 1001, sale_product_id="x", customer_postal_code="é" * 21),
    ],
}

EXPECTED_ROWS = {
    "report-products": [("ball", "toys", 7, 30, 4, 10), ("chow", "food", 2, 55, 2, 30)],
    "report-customers": [(1, "Ann Lee", "N", 45, 15, 3), (2, "Bo", "S", 40, 20, 2)],
    "report-time": [
        (2022, 1, 40, 20, 2),
        (2022, 2, 20, 10, 2),
        (2023, 1, 40, 20, 2),
        (None, None, None, None, 1),
    ],
    "report-stores": [
        (1, "Main", "Aby", "N", 60, 15, 4),
        (2, "Side", "Aby", "S", 40, 20, 3),
    ],
    "report-suppliers": [(1, "Acme", "N", 45, 4.67, 3), (2, "Bolt", "S", 40, 5, 3)],
    "report-quality": [
        (1, "ball", "toys", 4, 10, 5),
        (2, "ball", "toys", 4, 10, 2),
        (3, "chow", "food", 2, 30, 2),
    ],
    "top-products": [
        (1, "ball", "toys", 4, 10, 7, 30),
        (2, "chow", "food", 2, 30, 2, 55),
    ],
    "revenue-by-category": [("food", 55, 2, 2), ("toys", 30, 7, 4)],
    "product-ratings": [("ball", "toys", 2, 4, 20), ("chow", "food", 1, 2, 30)],
    "top-products-by-country": [
        *[("N", 1, 1, "ball", 4, 15), ("N", 2, 3, "chow", 2, 30)],
        *[
            ("S", 1, 2, "ball", 2, None),
            ("S", 2, 1, "ball", 1, 15),
            ("S", 3, 3, "chow", None, 25),
        ],
    ],
    "product-abc-classes": [(1, 30, 2, 1, "A"), (3, 55, 1, 55 / 85, "A")],
    "products-bought-together": [(1, 3, 2, 3, 2, 1)],
    "top-customers": [(1, 1, "Ann Lee", "N", 45, 3), (2, 2, "Bo", "S", 40, 2)],
    "customer-avg-check": [(1, "Ann Lee", 15, 3), (2, "Bo", 20, 2)],
    "customers-by-country": [("N", 2, 2 / 3), ("S", 1, 1 / 3)],
    "customer-rfm-scores": [(1, 348, 3, 45, 1, 3, 3), (2, 0, 2, 40, 3, 1, 1)],
    "customer-cohorts": [
        *[(date(2022, 1, 1), 0, 1, 1, 1, 40), (date(2022, 1, 1), 1, 1, 1, 1, 5)],
        (date(2023, 1, 1), 0, 1, 1, 1, 40),
    ],
    "sales-trend": [
        *[
            ("month", 2022, 1, 40, 3, 2),
            ("month", 2022, 2, 20, 2, 2),
            ("month", 2023, 1, 40, 1, 2),
        ],
        *[
            ("year", 2022, None, 60, 5, 4),
            ("year", 2023, None, 40, 1, 2),
            ("total", None, None, 100, 8, 7),
        ],
        *[("month", None, None, None, 2, 1), ("year", None, None, None, 2, 1)],
    ],
    "revenue-period-compare": [
        (2022, 1, 40, None, None, None, None, None, None),
        (2022, 2, 20, 40, -20, -50, None, None, None),
        (2023, 1, 40, None, None, None, 40, 0, 0),
    ],
    "compare-chosen-periods": [
        ("total", None, None, 4, 2, 60, 40, -20, -100 / 3),
        *[
            ("category", None, "toys", 2, 1, 15, 15, 0, 0),
            ("category", None, "food", 1, 1, 30, 25, -5, -100 / 6),
        ],
        *[
            ("store", 1, "Main", 4, 0, 60, 0, -60, -100),
            ("store", 2, "Side", 0, 2, 0, 40, 40, None),
        ],
        *[
            ("supplier", 1, "Acme", 4, 0, 60, 0, -60, -100),
            ("supplier", 2, "Bolt", 0, 2, 0, 40, 40, None),
        ],
    ],
    "order-size-by-month": [
        (2022, 1, 2, 1.5, 20),
        (2022, 2, 2, 1, 10),
        (2023, 1, 2, 1, 20),
        (None, None, 1, 2, None),
    ],
    "category-seasonality": [
        *[("food", 1, 2, 27.5, 1.5), ("food", 2, 1, 0, 0)],
        *[("toys", 1, 2, 12.5, 1.25), ("toys", 2, 1, 5, 0.5)],
    ],
    "top-stores": [
        (1, 1, "Main", "Aby", "N", 60, 4),
        (2, 2, "Side", "Aby", "S", 40, 3),
    ],
    "store-avg-check": [(1, "Main", 15, 4), (2, "Side", 20, 3)],
    "sales-by-city-country": [
        *[
            ("city", "N", "Aby", 60, 4, 0.6),
            ("city", "S", "Aby", 40, 3, 0.4),
            ("total", None, None, 100, 7, 1),
        ],
        *[("country", "N", None, 60, 4, 0.6), ("country", "S", None, 40, 3, 0.4)],
    ],
    "store-rolling-revenue": [
        *[
            (1, JAN_10, 2, 40, 40, 40),
            (1, FEB_6, 1, 5, 45, 45),
            (1, FEB_7, 1, 15, 20, 60),
        ],
        (2, NEXT_JAN, 2, 40, 40, 40),
    ],
    "seller-performance": [(1, "Cy Roe", "N", 85, 17, 6, 3)],
    "top-suppliers": [(1, 1, "Acme", "N", 45, 3), (2, 2, "Bolt", "S", 40, 3)],
    "supplier-avg-price": [(1, "Acme", 2, 6.01), (2, "Bolt", 3, 5)],
    "sales-by-supplier-country": [("N", 1, 4, 60, 0.6), ("S", 1, 3, 40, 0.4)],
    "rating-extremes": [
        *[
            ("highest", 1, 1, "ball", "toys", 4, 5),
            ("lowest", 2, 1, "ball", "toys", 4, 5),
        ],
        *[
            ("highest", 2, 2, "ball", "toys", 4, 2),
            ("lowest", 3, 2, "ball", "toys", 4, 2),
        ],
        *[
            ("highest", 3, 3, "chow", "food", 2, 2),
            ("lowest", 1, 3, "chow", "food", 2, 2),
        ],
    ],
    "rating-sales-correlation": [
        ("category", "food", 1, None),
        ("category", "toys", 2, None),
        ("total", None, 3, 0.5),
    ],
    "most-reviewed-products": [
        *[(1, 3, "chow", "food", 2, 30), (2, 1, "ball", "toys", 4, 10)],
        (3, 2, "ball", "toys", 4, 10),
    ],
    "check-foreign-keys": [
        *[("customer_id", 1, 1, 5, 1, 0, False), ("product_id", 0, 1, 6, 1, 15, False)],
        *[
            ("seller_id", 1, 0, 6, 0, 0, True),
            ("store_id", 0, 0, 7, 0, 0, True),
            ("supplier_id", 0, 0, 7, 0, 0, True),
        ],
    ],
    "check-id-span": [
        *[
            (1, name, 4, 0, 1, 1, 1001, False)
            for name in ("id", "sale_customer_id", "sale_seller_id")
        ],
        (1, "sale_product_id", 4, 1, 0, 1, 2, True),
    ],
    "check-primary-keys": [
        *[
            (name, 1, 2, 1, 0, 1)
            for name in ("dim_customer", "dim_product", "fact_sales")
        ],
        *[
            ("dim_seller", 1, 2, 1, 1, 1),
            ("dim_store", 0, 2, 2, 1, 2),
            ("dim_supplier", 0, 1, 1, 0, 3),
        ],
    ],
    "check-staged-references": [
        (1, "customer", 1, 0, 2, 1),
        (1, "product", 1, 0, 3, 0),
        (1, "seller", 1, 1, 2, 0),
    ],
    "check-key-collisions": [
        ("store", zlib.crc32(b"plumless||||||"), 2, 2, "checksum")
    ],
    "rejected-values": [
        (1, "1001", "sale_product_id", "x"),
        (1, "2", "customer_age", ""),
    ],
    # The commands below list only a subset of their rows; EXPECTED_ROW_COUNTS holds the totals.
    "sales-cube": [
        *[
            (False, False, False, None, None, None, 85, 6, 3),
            (False, True, False, None, "toys", None, 30, 4, 3),
        ],
        *[
            (True, True, True, 2022, "toys", "N", 15, 2, 1),
            (True, False, False, None, None, None, None, 1, 1),
        ],
    ],
    "check-mart-nulls": [
        ("report_time", "avg_order", 4, 1, False),
        ("report_customers", "full_name", 2, 0, True),
    ],
    "reconcile-marts": [
        *[
            ("report_customers", "included", 5, 7, 85),
            ("report_customers", "null_reference", 1, -1, 15),
        ],
        *[
            ("report_customers", "unknown_reference", 1, 2, 0),
            ("report_suppliers", "unknown_reference", 1, -1, 15),
        ],
    ],
    "check-text-lengths": [
        *[
            ("customer_postal_code", 20, 21, 1, False),
            ("customer_email", 200, 1, 0, True),
        ],
        *[
            ("supplier_address", 300, None, 0, True),
            ("product_size", 50, None, 0, True),
        ],
    ],
    "staging-profile": [("customer_age", 4, 3, 1, 1, 0, 0), ("id", 4, 0, 0, 3, 1, 4)],
    "staging-dependencies": [
        ("seller", "seller_first_name", 3, 1, 2 / 3),
        ("customer", "customer_email", 2, 1, 0.5),
    ],
    "layer-row-counts": [
        ("staging", "staging_sales", 4, None),
        ("star", "fact_sales", 7, 100),
    ],
}
EXPECTED_ROW_COUNTS = {
    "sales-cube": 25,
    "check-mart-nulls": 36,
    "reconcile-marts": 18,
    "check-text-lengths": 34,
    "staging-profile": 50,
    "staging-dependencies": 250,
    "layer-row-counts": 7,
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    folder = write_tables(tmp_path_factory.mktemp("by-hand"), SHOP_TABLES)
    commands = cli.discover_commands()
    selected = [
        item.callspec.params["command"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(
                lambda query: to_sorted_tuples(query(spark, folder)), commands[name]
            )
            for name in selected
        }
        pool.shutdown(cancel_futures=True)


def round_floats(records: list[tuple]) -> set[tuple]:
    return {
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in records
    }


@pytest.mark.parametrize("command", EXPECTED_ROWS)
def test_result_matches_expected_rows(results, command):
    actual = results[command].result()
    assert round_floats(EXPECTED_ROWS[command]) <= round_floats(actual)
    assert len(actual) == EXPECTED_ROW_COUNTS.get(command, len(EXPECTED_ROWS[command]))
