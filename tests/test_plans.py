"""Tests for the physical plan properties that let queries scale to tables of any size."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import settings
from tillstar.audits.staging import (
    find_suspect_rows,
    overlong_values,
    find_unparseable_values,
)
from tillstar.operators import sketches
from tillstar.plans import marts, staged
from tillstar.plans.star import Period
from tillstar.reports import customers, periods, products, quality, stores, suppliers
from tillstar.sources.locations import read_table
from tillstar.tables import STAGING, STAR_TABLES

JIT_METHOD_SIZE_LIMIT = 8000
"""Bytecode size in bytes above which the JVM interprets a method instead of JIT-compiling it."""

SALES_COLUMNS = {
    marts.report_products: {"product_id", "quantity", "total_price"},
    marts.report_customers: {"customer_id", "total_price"},
    marts.report_time: {"sale_date", "total_price"},
    marts.report_stores: {"store_id", "total_price"},
    marts.report_suppliers: {"supplier_id", "product_id", "total_price"},
    marts.report_quality: {"product_id", "quantity"},
}

MART_BACKED_QUERIES = [
    products.top_products,
    products.product_ratings,
    customers.top_customers,
    customers.customer_avg_check,
    stores.top_stores,
    stores.store_avg_check,
    suppliers.top_suppliers,
    quality.rating_extremes,
    quality.rating_sales_correlation,
    quality.most_reviewed_products,
]


@pytest.fixture
def plan(capsys):
    def explain(df, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("mart", SALES_COLUMNS, ids=lambda mart: mart.__name__)
def test_mart_prunes_columns_and_partially_aggregates_before_shuffle(
    spark, shop, no_shortcuts, plan, mart
):
    lines = plan(mart(spark, shop)).splitlines()
    (scan_index,) = [
        i
        for i, line in enumerate(lines)
        if re.search(r"FileScan.*(total_price|quantity)#", line)
    ]
    assert (
        set(re.findall(r"(\w+)#", lines[scan_index].partition("]")[0]))
        == SALES_COLUMNS[mart]
    )
    operators = [
        line
        for line in lines[:scan_index]
        if re.search("Aggregate|Exchange|Join", line)
    ]
    assert "partial_sum" in operators[-1]


@pytest.mark.parametrize(
    "report",
    [
        *MART_BACKED_QUERIES,
        periods.revenue_period_compare,
        stores.sales_by_city_country,
        stores.sales_cube,
    ],
    ids=lambda report: report.__name__,
)
def test_report_has_no_forced_broadcast_cartesian_product_or_python_udf(
    spark, shop, no_shortcuts, plan, report
):
    assert not re.search("Broadcast|CartesianProduct|Python", plan(report(spark, shop)))


def test_period_filter_is_pushed_down_to_scan(spark, shop, plan):
    trend_df = periods.sales_trend(spark, shop, Period("2022-03-01", "2022-04-30"))
    assert re.search(
        r"PushedFilters.*sale_date,2022-03-01.*sale_date,2022-04-30",
        plan(trend_df, "formatted"),
    )
    assert {row.month for row in trend_df.collect()} == {3, 4, None}
    with pytest.raises(ValueError, match="ends before"):
        Period("2022-03-01", "2022-02-28")


def test_top_n_limit_is_applied_per_partition_before_merging(spark, shop, plan):
    assert "TakeOrderedAndProject" in plan(customers.top_customers(spark, shop))
    assert re.search(
        r"WindowGroupLimit.*Partial",
        plan(products.top_products_by_country(spark, shop)),
    )


def test_deduplication_partially_aggregates_before_shuffle(spark, shop, plan):
    post_shuffle, _, pre_shuffle = plan(staged.build_fact_sales(spark, shop)).partition(
        "Exchange"
    )
    assert (
        "partial_min" in pre_shuffle
        and "Exchange" not in pre_shuffle
        and "Join" not in post_shuffle + pre_shuffle
    )


def test_staging_parsing_codegen_stays_within_jit_method_size_limit(spark, shop, plan):
    staging_df = read_table(spark, shop, STAGING)
    dfs = [
        find_unparseable_values(staging_df),
        overlong_values(staging_df),
        *[staged.star_table(staging_df, table) for table in STAR_TABLES],
    ]
    dfs.append(find_suspect_rows(staging_df, staged.DEFAULT_RULES))
    staged.build_row_keyed_tables(
        staging_df, staged.DEFAULT_RULES, lambda df: dfs.append(df) or df
    )
    assert plan(dfs[-1]).count("Exchange") == 1
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for replanned_df in (df.select("*") for df in dfs):
            sizes = [
                int(size)
                for size in re.findall(
                    r"maxMethodCodeSize:(-?\d+)", plan(replanned_df, "codegen")
                )
            ]
            assert 0 < min(sizes) and max(sizes) <= JIT_METHOD_SIZE_LIMIT


def test_per_task_sketches_are_merged_in_groups(spark, monkeypatch):
    monkeypatch.setattr(sketches, "TASKS_PER_MERGE", 4)
    df = spark.range(90_000, numPartitions=10).withColumn(
        "key", F.expr("if(id % 3 = 0, -7, id)")
    )
    assert df.select(sketches.merge_group()).distinct().count() == 3
    ((total, items),) = sketches.frequent_items(df, {"items": "key"}, 0.1).collect()
    assert total == 90_000 and 30_000 <= dict(items)[-7] <= 30_000 + 0.005 * total
