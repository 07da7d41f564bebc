"""Tests for the tables that the star schema and mart jobs write, beyond the reports they return."""

from datetime import date

import pytest

from tests.samples import (
    CHECKSUM_COLLISION_PAIR,
    make_csv_text,
    make_staging_row,
    write_exports,
    write_tables,
)
from tests.support import (
    Stop,
    assert_matches_sql,
    list_data_files,
    fail_on_call,
    to_sorted_tuples,
)
from tillstar.audits.staging import (
    CONFLICTING_KEYS,
    OVERLONG_VALUES,
    check_primary_keys,
    check_text_lengths,
)
from tillstar.audits.star import BROKEN_REFERENCES, check_foreign_keys
from tillstar.errors import VerificationError
from tillstar.jobs import end_to_end
from tillstar.jobs import star as star_jobs
from tillstar.jobs.end_to_end import archive_to_marts, csv_to_marts
from tillstar.jobs.star import (
    INVALID_ID_ROWS,
    ORPHAN_SALES,
    VALUE_ISSUES,
    staging_to_star,
    staging_to_star_entity_keys,
)
from tillstar.plans import sql
from tillstar.plans.staged import StarRules, build_dim_store, build_fact_sales
from tillstar.sources.archive import archive_exports
from tillstar.sources.warehouse import Warehouse
from tillstar.tables import DIM_CUSTOMER, DIM_STORE, DIMENSIONS, FACT_SALES, STAGING

ROWS = [
    make_staging_row(
        1,
        1,
        customer_postal_code="9" * 21,
        customer_age="abc",
        sale_total_price="2.50",
        sale_date="1/5/2024",
    ),
    make_staging_row(
        1, 2, sale_customer_id="9", customer_first_name="Nine", sale_total_price="4"
    ),
    make_staging_row(1, 3, sale_seller_id=None, customer_age=""),
    make_staging_row(1, "1001"),
]


@pytest.fixture
def source(tmp_path):
    return write_tables(tmp_path / "source", {STAGING: ROWS})


def test_written_dimensions_match_reference_sql(spark, awkward, tmp_path):
    staging_to_star(spark, awkward, tmp_path)
    for dimension in DIMENSIONS:
        statement = f"WITH {sql.STAGED_STAR_CTE} FROM new_{dimension.entity}"
        assert_matches_sql(
            Warehouse(spark, tmp_path).read(dimension), statement, awkward
        )


def test_invalid_data_is_quarantined_or_counted(spark, source, tmp_path):
    first_run_rows = to_sorted_tuples(staging_to_star(spark, source, tmp_path / "star"))
    assert (
        to_sorted_tuples(staging_to_star(spark, source, tmp_path / "star"))
        == first_run_rows
    )
    read = Warehouse(spark, tmp_path / "star").read
    assert to_sorted_tuples(read(FACT_SALES).select("sale_id", "seller_id")) == [
        (1001, 1001),
        (1003, None),
    ]
    assert to_sorted_tuples(read(ORPHAN_SALES).select("sale_id", "customer_id")) == [
        (1002, 1009)
    ]
    assert to_sorted_tuples(read(INVALID_ID_ROWS).select("id")) == [("1001",)]
    assert to_sorted_tuples(read(VALUE_ISSUES)) == [
        ("too_long", "customer_postal_code", 1),
        ("unreadable", "customer_age", 2),
    ]
    assert (1001, "9" * 21) in to_sorted_tuples(
        read(DIM_CUSTOMER).select("customer_id", "postal_code")
    )


@pytest.mark.parametrize(
    "damage",
    [lambda df: df.union(df), lambda df: df.limit(0)],
    ids=["keys", "references"],
)
def test_star_is_not_published_when_verification_fails(
    spark, source, tmp_path, monkeypatch, damage
):
    original_star_table = star_jobs.star_table

    def build_with_corrupt_stores(staging_df, table, rules):
        df = original_star_table(staging_df, table, rules)
        return damage(df) if table is DIM_STORE else df

    monkeypatch.setattr(star_jobs, "star_table", build_with_corrupt_stores)
    with pytest.raises(VerificationError):
        staging_to_star(spark, source, tmp_path / "star")
    assert list_data_files(tmp_path / "star") == set()


def test_staging_is_scanned_four_times(spark, source):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    class RowCountingWarehouse(Warehouse):
        def read(self, table):
            return super().read(table).mapInArrow(count_rows, table.schema)

    staging_to_star(spark, RowCountingWarehouse(spark, source))
    assert rows_read.value == 4 * len(ROWS)


def test_entity_keys_produce_no_orphan_sales(spark, source, tmp_path):
    staging_to_star_entity_keys(spark, source, tmp_path / "star")
    read = Warehouse(spark, tmp_path / "star").read
    assert read(FACT_SALES).count() == 3
    customers_df = read(DIM_CUSTOMER).select("customer_id", "first_name")
    assert to_sorted_tuples(customers_df) == [
        (1001, None),
        (1003, None),
        (1009, "Nine"),
    ]


def test_star_rules_apply_id_span_wide_keys_and_trimming(spark, tmp_path):
    names = [*CHECKSUM_COLLISION_PAIR, f" {CHECKSUM_COLLISION_PAIR[0]} "]
    source = write_tables(
        tmp_path,
        {
            STAGING: [
                make_staging_row(2, 5000 + i, store_name=name)
                for i, name in enumerate(names)
            ]
        },
    )
    rules = StarRules(id_span=10_000, wide_keys=True, trim_text=True)
    assert to_sorted_tuples(build_dim_store(spark, source).select("name")) == [
        (" plumless ",),
        ("buckeroo",),
    ]
    sales_df = build_fact_sales(spark, source, rules).join(
        build_dim_store(spark, source, rules), "store_id"
    )
    assert to_sorted_tuples(sales_df.select("sale_id", "name")) == [
        (25_000, "plumless"),
        (25_001, "buckeroo"),
        (25_002, "plumless"),
    ]


def test_audits_write_each_violation(spark, awkward, tmp_path):
    read = Warehouse(spark, tmp_path).read
    for audit, metric, table in (
        (check_foreign_keys, "orphan_rows", BROKEN_REFERENCES),
        (check_text_lengths, "too_long_rows", OVERLONG_VALUES),
        (check_primary_keys, "conflicting_keys", CONFLICTING_KEYS),
    ):
        violation_count = sum(
            row[metric] for row in audit(spark, awkward, tmp_path).collect()
        )
        assert read(table).count() == violation_count > 0
    orphans_sql = """SELECT sale_id, store_id AS missing_id FROM fact_sales
                 WHERE store_id NOT IN (SELECT store_id FROM dim_store)"""
    written_df = (
        read(BROKEN_REFERENCES)
        .filter("column_name = 'store_id'")
        .select("sale_id", "missing_id")
    )
    assert_matches_sql(written_df, orphans_sql, awkward)


@pytest.fixture
def exports(tmp_path):
    return write_exports(tmp_path / "in", {"till (1).csv": make_csv_text(ROWS)})


def test_run_aborts_and_resumes_at_failed_layer(spark, exports, tmp_path, monkeypatch):
    target = tmp_path / "out"
    fail_on_call(monkeypatch, end_to_end, "write_star")
    with pytest.raises(Stop):
        csv_to_marts(spark, exports, target)
    staging_files = list_data_files(target / "staging_sales.parquet")
    assert staging_files and not (target / "report_time.parquet").exists()

    counts = to_sorted_tuples(csv_to_marts(spark, exports, target))
    assert list_data_files(target / "staging_sales.parquet") == staging_files
    assert len(counts) == 13 and [str(row[3]) for row in counts if row[3]] == [
        "2.50",
        "2.50",
    ]

    published_files = list_data_files(target)
    assert to_sorted_tuples(csv_to_marts(spark, exports, target)) == counts
    assert list_data_files(target) == published_files

    write_exports(
        tmp_path / "in",
        {"till (2).csv": make_csv_text([make_staging_row(2, 1, sale_date="2/1/2024")])},
    )
    csv_to_marts(spark, exports, target)
    assert (date(2024, 2, 1),) in to_sorted_tuples(
        Warehouse(spark, target).read(FACT_SALES).select("sale_date")
    )


def test_archive_run_resumes_at_failed_layer(spark, exports, tmp_path, monkeypatch):
    archive = tmp_path / "archive"
    target = tmp_path / "out"
    archive_exports(spark, exports, archive)
    fail_on_call(monkeypatch, end_to_end, "write_star")
    with pytest.raises(Stop):
        archive_to_marts(spark, archive, target)
    staging_files = list_data_files(target / "staging_sales.parquet")
    assert archive_to_marts(spark, archive, target).count() == 13
    assert (
        staging_files
        and list_data_files(target / "staging_sales.parquet") == staging_files
    )


def test_builds_only_requested_layer(spark, exports, tmp_path):
    counts_df = csv_to_marts(spark, exports, tmp_path / "out", only="staging")
    assert to_sorted_tuples(counts_df) == [("staging", "staging_sales", 4, None)]
    counts_df = csv_to_marts(spark, exports, tmp_path / "out", only="star")
    assert {row.layer for row in counts_df.collect()} == {"staging", "star"}


def test_run_fails_when_time_mart_is_missing_revenue(spark, exports, monkeypatch):
    unpriced_sales = property(
        lambda star: star.table(FACT_SALES).filter("total_price is null")
    )
    monkeypatch.setattr(end_to_end.StarSchema, "sales", unpriced_sales)
    with pytest.raises(VerificationError, match="revenue"):
        csv_to_marts(spark, exports)
