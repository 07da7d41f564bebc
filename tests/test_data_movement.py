"""Check how much data the jobs shuffle, sort and broadcast. All rows are synthetic."""

import re
from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.samples import make_sale, make_staging_row, write_table, write_tables
from tests.support import assert_matches_sql, to_sorted_tuples
from tillstar.audits import profile
from tillstar.audits.sql import STAGING_DEPENDENCIES
from tillstar.errors import VerificationError
from tillstar.jobs.corrections import readmit_orphan_sales, withdraw_files
from tillstar.jobs.merge import merge_dimensions, merge_fact_sales
from tillstar.jobs.refresh import refresh_marts
from tillstar.jobs.staging import dedupe_staging
from tillstar.models.recommendations import product_recommendations
from tillstar.operators.integrity import find_missing_keys, require_unique_keys
from tillstar.operators.joins import split_by_bitmap
from tillstar.reports.stores import sales_cube
from tillstar.sources.warehouse import Warehouse, is_clustered_by_block
from tillstar.streaming.star import stream_staging_to_marts
from tillstar.tables import DIM_CUSTOMER, DIM_PRODUCT, DIM_STORE, FACT_SALES, STAGING


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final plan, with runtime statistics for each shuffle and broadcast."""
    df.collect()
    explain_output = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return explain_output.partition("== Initial Plan ==")[0]


def moved(plan: str, kind: str = "Shuffle") -> float:
    """Return the total number of rows shuffled or broadcast in an executed plan."""
    return sum(map(float, re.findall(rf"{kind}QueryStage.*rowCount=([\d.E+]+)", plan)))


@pytest.fixture
def writes(monkeypatch) -> dict[str, list[str]]:
    """Capture the executed plan of every DataFrame written during the test, keyed by table name."""
    plans = defaultdict(list)

    def capture_plans(write_method):
        def wrapper(writer, path, *args, **kwargs):
            plans[Path(path).stem].append(get_executed_plan(writer._df))
            return write_method(writer, path, *args, **kwargs)

        return wrapper

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, capture_plans(getattr(DataFrameWriter, name))
        )
    return plans


def test_recommendations_do_not_broadcast_rows_per_customer_and_rank(
    spark, tmp_path, writes
):
    purchases = [(customer_id, customer_id) for customer_id in range(1, 201)] + [
        (0, product_id) for product_id in range(1, 151)
    ]
    sales = [
        make_sale(
            sale_id,
            customer_id=customer_id,
            product_id=product_id,
            sale_date=date(2024, 1, 1),
        )
        for sale_id, (customer_id, product_id) in enumerate(purchases)
    ]
    customers, products = (
        [{name: i} for i in range(201)] for name in ("customer_id", "product_id")
    )
    source = write_tables(
        tmp_path, {FACT_SALES: sales, DIM_CUSTOMER: customers, DIM_PRODUCT: products}
    )
    recommendations = to_sorted_tuples(
        product_recommendations(spark, source, held_out_days=0)
    )
    assert [row[2] for row in recommendations if row[0] == 0] == list(
        range(151, 161)
    ) and len(recommendations) == 2010
    ((plan,),) = [
        plans for name, plans in writes.items() if name.startswith("tillstar-rows")
    ]
    assert moved(plan, "Broadcast") < 20 < moved(plan)


@pytest.fixture
def long_history(tmp_path) -> str:
    """Write 6,000 sales in six blocks, with one orphan per block.

    The staged load updates one sale and adds the missing customer.
    """
    sales = [
        make_sale(block * 10_000_000 + i, customer_id=1 if i == 7 else None)
        for block in range(6)
        for i in range(1, 1001)
    ]
    return write_tables(
        tmp_path / "source", {FACT_SALES: sales, STAGING: [make_staging_row(0, 1)]}
    )


def test_quarantining_and_releasing_orphans_does_not_shuffle_other_sales(
    spark, long_history, tmp_path, no_shortcuts, writes
):
    report_df = readmit_orphan_sales(spark, long_history, tmp_path / "star")
    assert to_sorted_tuples(report_df.select("status")) == [("released",)] * 6
    assert Warehouse(spark, tmp_path / "star").read(FACT_SALES).count() == 6000
    assert max(map(moved, writes["fact_sales"])) < 100


def test_is_clustered_by_block_requires_few_blocks_per_partition(spark):
    ids_df = spark.range(2000, numPartitions=4)
    assert is_clustered_by_block(
        FACT_SALES, ids_df.selectExpr("id div 100 * 10000000 as sale_id")
    )
    assert not is_clustered_by_block(
        FACT_SALES, ids_df.selectExpr("id % 20 * 10000000 as sale_id")
    )


def test_key_checks_are_exact_at_id_range_boundaries(spark):
    ids = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    stores_df = spark.createDataFrame(
        [(store_id,) for store_id in ids], "store_id bigint"
    )
    missing_df = find_missing_keys(
        stores_df, {DIM_STORE: stores_df.filter("store_id in (-64, 0)")}
    )
    assert to_sorted_tuples(missing_df) == [
        ("store_id", store_id) for store_id in ids if store_id not in (-64, 0)
    ]
    require_unique_keys({DIM_STORE: stores_df})
    for invalid_key in (None, -1):
        with pytest.raises(VerificationError, match=str(invalid_key)):
            require_unique_keys(
                {
                    DIM_STORE: stores_df.union(
                        spark.createDataFrame([(invalid_key,)], stores_df.schema)
                    )
                }
            )


def test_refresh_shuffles_only_affected_customers(
    spark, tmp_path, no_shortcuts, writes
):
    ids = range(1, 3001)
    star_tables = {
        DIM_CUSTOMER: [{"customer_id": i} for i in ids],
        FACT_SALES: [make_sale(i, customer_id=i) for i in ids],
    }
    report_df = refresh_marts(
        spark,
        write_tables(
            tmp_path,
            star_tables | {STAGING: [make_staging_row(0, 1, customer_country="Ostra")]},
        ),
    )
    assert ("report_customers", 0, 0, 1, 2999) in to_sorted_tuples(
        report_df.drop("revenue")
    )
    assert max(map(moved, writes["report_customers_changes"])) < 100


def test_dependencies_within_a_file_are_found_without_shuffling_its_rows(
    spark, tmp_path
):
    rows = [
        make_staging_row(file_id, local_id, product_name=str(version))
        for file_id in range(3)
        for local_id in range(1, 301)
        for version in (1, 2)
    ]
    source = write_tables(tmp_path, {STAGING: rows})
    assert moved(get_executed_plan(profile.staging_dependencies(spark, source))) < 600
    assert_matches_sql(
        profile.staging_dependencies(spark, source), STAGING_DEPENDENCIES, source
    )


def test_dependencies_are_exact_when_files_span_partitions_or_share_a_counter(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(profile, "FILE_COUNTERS", 2)
    names = [None, "", "a", "a", "a", None, None]
    rows = [
        make_staging_row([None, 0, 1, 2][i % 4], i % 9 + 1, product_name=names[i % 7])
        for i in range(80)
    ]
    for part in range(4):
        write_table(
            tmp_path / "staging_sales.parquet" / f"{part}.parquet",
            STAGING,
            rows[part * 20 : part * 20 + 40],
        )
    assert_matches_sql(
        profile.staging_dependencies(spark, tmp_path), STAGING_DEPENDENCIES, tmp_path
    )


def test_cube_shuffles_sales_once_and_preaggregates_skewed_customer(spark, tmp_path):
    sales = [
        make_sale(i, customer_id=i if i % 2 else 0, product_id=1, store_id=1)
        for i in range(4000)
    ]
    star_tables = {
        FACT_SALES: sales,
        DIM_PRODUCT: [{"product_id": 1}],
        DIM_STORE: [{"store_id": 1}],
    }
    cube_df = sales_cube(spark, write_tables(tmp_path, star_tables))
    assert moved(get_executed_plan(cube_df)) < 2100
    assert (
        to_sorted_tuples(cube_df.select("revenue", "order_count", "customer_count"))
        == [(4000.0, 4000, 2001)] * 8
    )


@pytest.fixture
def large_load(tmp_path) -> str:
    """Write 3,000 staging rows, of which one has a second version and one matches an existing customer."""
    rows = [
        make_staging_row(file_id, local_id, customer_email="b")
        for file_id in range(3)
        for local_id in range(1, 1001)
    ]
    rows_by_table = {
        STAGING: [*rows, make_staging_row(0, 1, customer_email="a")],
        DIM_CUSTOMER: [{"customer_id": 2}],
    }
    return write_tables(tmp_path / "source", rows_by_table)


def test_merge_inserts_new_dimension_rows_without_shuffling_them(
    spark, large_load, no_shortcuts, writes
):
    merged_rows = to_sorted_tuples(
        merge_dimensions(spark, large_load)
        .filter("table_name = 'dim_customer'")
        .drop("table_name")
    )
    assert merged_rows == [
        (1, "inserted", "a"),
        (2, "updated", "b"),
        *[(i, "inserted", "b") for i in range(3, 3001)],
    ]
    assert max(map(moved, writes["dim_customer_changes"])) < 4000
    assert max(map(moved, writes["dim_product_changes"])) < 100


def test_merge_reports_retained_sales_without_shuffling_them(
    spark, long_history, no_shortcuts
):
    merged_df = merge_fact_sales(spark, long_history)
    assert moved(get_executed_plan(merged_df)) < 100
    assert to_sorted_tuples(merged_df.groupBy("action").count()) == [
        ("kept", 5999),
        ("updated", 1),
    ]


def test_contiguous_ids_produce_a_small_bitmap_filter(spark):
    candidates_df, _ = split_by_bitmap(
        spark.range(-20_000, 20_000), spark.range(-3200, 3200)
    )
    assert moved(get_executed_plan(candidates_df), "Broadcast") <= 100
    assert (
        candidates_df.filter("id between -3200 and 3199").count() == 6400
        and candidates_df.count() < 6600
    )


def test_stream_loads_new_rows_into_star_schema_without_shuffling_them(
    spark, large_load, no_shortcuts, writes
):
    marts_df = stream_staging_to_marts(spark, large_load)
    assert to_sorted_tuples(
        marts_df.filter("mart = 'report_time'").select("order_count")
    ) == [(3000,)]
    assert (
        max(map(moved, writes["dim_product_changes"] + writes["fact_sales_changes"]))
        < 100
    )


def test_withdraw_files_shuffles_remaining_sales_only_for_aggregation(
    spark, tmp_path, writes
):
    # The last id of file 9,999 is the first id of the next block.
    sales = [make_sale(i, store_id=i) for i in range(9_998_001, 10_001_001)]
    report_df = withdraw_files(
        spark,
        write_tables(tmp_path, {FACT_SALES: sales}),
        files=[9999, 2**63 - 1, -(2**63)],
    )
    assert ("fact_sales", 3000, 2000) in to_sorted_tuples(report_df.drop("revenue"))
    (journal_plan,) = writes["batch=0"]
    assert moved(journal_plan) == 2000


def test_dedupe_shuffles_only_candidate_duplicates_and_handles_hash_collisions(
    spark, tmp_path, writes
):
    rows = [make_staging_row(1, local_id) for local_id in range(1, 1001)]
    # Spark's hash skips nulls, so these two distinct rows collide.
    colliding_rows = [
        make_staging_row(2, 1, store_city="a", store_state=None),
        make_staging_row(2, 1, store_city=None, store_state="a"),
    ]
    report_df = dedupe_staging(
        spark, write_tables(tmp_path, {STAGING: rows + colliding_rows + rows[:5]})
    )
    assert to_sorted_tuples(report_df) == [(1, 1005, 1000, 5, 0), (2, 2, 2, 0, 1)]
    assert max(map(moved, writes["staging_sales"])) < 100
