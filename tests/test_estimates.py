"""Tests that sketch estimates stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.support import run_sql
from tillstar.audits.profile import approx_staging_profile
from tillstar.audits.sql import STAGING_PROFILE
from tillstar.reports.estimates import (
    approx_active_customers,
    approx_check_quantiles,
    approx_heavy_hitters,
)
from tillstar.tables import DIMENSIONS


@pytest.fixture(params=["large", "awkward", "empty"])
def tables(request, data_root) -> str:
    """Use the largest dataset for the regular case, since sketches are exact on small inputs."""
    return (
        str(data_root / "sf0.1")
        if request.param == "large"
        else request.getfixturevalue(request.param)
    )


def get_sales_in_known_stores(data_dir) -> list[dict]:
    return run_sql(
        "SELECT fact_sales.*, country FROM fact_sales JOIN dim_store USING (store_id)",
        data_dir,
    ).to_pylist()


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


def test_column_distinct_counts_are_within_tolerance(spark, tables):
    exact = {
        row["column_name"]: row for row in run_sql(STAGING_PROFILE, tables).to_pylist()
    }
    estimates = approx_staging_profile(spark, tables).collect()
    assert sorted(row.column_name for row in estimates) == sorted(exact)
    for name, non_null_count, estimate in estimates:
        assert non_null_count == exact[name]["row_count"] - exact[name]["null_count"]
        assert estimate <= non_null_count and is_close(
            estimate, exact[name]["distinct_count"]
        )


def test_active_customers_are_counted_once_per_period(spark, tables):
    buyers = defaultdict(list)
    for sale in get_sales_in_known_stores(tables):
        if sale["sale_date"] and sale["customer_id"] is not None:
            year = sale["sale_date"].year
            month = sale["sale_date"].month
            for level, *period in (
                ("month", year, month),
                ("year", year, None),
                ("all", None, None),
            ):
                buyers[level, sale["country"], *period].append(sale["customer_id"])
    estimates = approx_active_customers(spark, tables).collect()
    assert Counter(tuple(row[:4]) for row in estimates) == Counter(list(buyers))
    for *key, order_count, estimate in estimates:
        assert order_count == len(buyers[tuple(key)]) and is_close(
            estimate, len(set(buyers[tuple(key)]))
        )


def test_check_quantiles_are_observed_amounts_within_rank_error(spark, tables):
    amounts = defaultdict(list)
    for sale in get_sales_in_known_stores(tables):
        if sale["total_price"] is not None:
            amounts[sale["store_id"]].append(sale["total_price"])
            amounts[None].append(sale["total_price"])
    estimates = approx_check_quantiles(spark, tables).collect()
    assert Counter(row.store_id for row in estimates) == Counter(list(amounts))
    for store_id, count, *quantiles in estimates:
        sorted_amounts = sorted(amounts[store_id])
        assert count == len(sorted_amounts) and quantiles == sorted(quantiles)
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            low_rank = bisect_left(sorted_amounts, estimate)
            high_rank = bisect_right(sorted_amounts, estimate)
            assert (
                low_rank < high_rank
                and low_rank <= (q + 0.002) * count + 1
                and high_rank >= (q - 0.002) * count - 1
            )


def test_heavy_hitters_include_all_frequent_ids_and_exclude_rare_ids(spark, tables):
    sales = run_sql("FROM fact_sales", tables).to_pylist()
    exact = Counter(
        (dim.entity, sale[dim.id])
        for sale in sales
        for dim in DIMENSIONS
        if sale[dim.id] is not None
    )
    estimates = {
        (entity, key): count
        for entity, key, count in approx_heavy_hitters(spark, tables).collect()
    }
    assert {key for key, count in exact.items() if count * 100 >= len(sales)} <= set(
        estimates
    )
    for key, count in estimates.items():
        assert exact[key] >= 0.009 * len(sales) and abs(
            count - exact[key]
        ) <= 0.001 * len(sales)
