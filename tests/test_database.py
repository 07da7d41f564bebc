"""Tests for the JDBC jobs, using an embedded in-process database."""

from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.samples import make_sale, make_staging_row, write_tables
from tests.support import (
    Stop,
    assert_same_rows,
    fail_on_call,
    settings,
    to_sorted_tuples,
)
from tillstar.errors import ConfigurationError
from tillstar.plans.marts import report_customers
from tillstar.plans.staged import build_fact_sales
from tillstar.sources.database import Database
from tillstar.sources.dialects import get_dialect
from tillstar.tables import (
    DIM_CUSTOMER,
    DIM_SELLER,
    FACT_SALES,
    REPORT_PRODUCTS,
    REPORT_STORES,
    STAGING,
)

CUSTOMERS = [
    {"customer_id": 1, "postal_code": "😀" * 20},
    {"customer_id": 2, "postal_code": "9" * 20 + " "},
]
SALES = [
    make_sale(1, customer_id=1),
    make_sale(2, customer_id=2, store_id=8),
    make_sale(3),
]


@pytest.fixture
def database(spark, tmp_path):
    return Database.embedded(spark, str(tmp_path))


@pytest.fixture
def source(tmp_path):
    return write_tables(
        tmp_path / "source",
        {
            DIM_CUSTOMER: CUSTOMERS,
            FACT_SALES: SALES,
            STAGING: [make_staging_row(1, 1)] * 2,
        },
    )


def create_sellers_df(spark, *seller_ids):
    return spark.createDataFrame(
        [(seller_id, *[None] * 5) for seller_id in seller_ids], DIM_SELLER.schema
    )


def test_rejected_replace_preserves_existing_rows(spark, database):
    database.replace({DIM_SELLER: create_sellers_df(spark, 1, 2)}, 1000)
    with pytest.raises((Py4JJavaError, PySparkException), match="duplicate"):
        database.replace({DIM_SELLER: create_sellers_df(spark, 3, 3)}, 1000)
    assert to_sorted_tuples(database.read(DIM_SELLER).select("seller_id")) == [
        (1,),
        (2,),
    ]


def test_rerun_after_failure_does_not_duplicate_rows(spark, database, monkeypatch):
    fail_on_call(monkeypatch, type(database.dialect), "swap")
    with pytest.raises(Stop):
        database.replace({DIM_SELLER: create_sellers_df(spark, 1, 2)}, 1000)
    database.replace({DIM_SELLER: create_sellers_df(spark, 1, 2)}, 1000)
    assert database.read(DIM_SELLER).count() == 2


def test_repeated_task_commit_does_not_duplicate_rows(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    write_counts = [2, 1]
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda *args: [original_jdbc(*args) for _ in range(write_counts.pop(0))],
    )
    database.replace({DIM_SELLER: create_sellers_df(spark, 1, 2)}, 1000)
    assert write_counts == [] and database.read(DIM_SELLER).count() == 2


def test_read_uses_one_partition_per_connection(spark, database):
    database.replace({DIM_SELLER: create_sellers_df(spark, *range(100))}, 1000)
    assert database.read(DIM_SELLER).rdd.getNumPartitions() == database.connections


def test_read_partitions_are_balanced_with_skewed_ids_or_units(spark, database):
    products = [
        (str(i), None, 10**6 if i == 0 else 1, i / 4 if i else None, None, None)
        for i in range(400)
    ]
    table_dfs = {DIM_SELLER: create_sellers_df(spark, *range(399), 2**60)}
    table_dfs[REPORT_PRODUCTS] = spark.createDataFrame(products, REPORT_PRODUCTS.schema)
    database.replace(table_dfs, 1000)
    for table in table_dfs:
        sizes = [
            size
            for _, size in to_sorted_tuples(
                database.read(table).groupBy(F.spark_partition_id()).count()
            )
        ]
        assert sum(sizes) == 400 and max(sizes) <= 51


@pytest.fixture
def sent(monkeypatch) -> dict[str, int]:
    """Record the row count of the latest write to each load table."""
    row_counts, original_fill = {}, Database._fill

    def count_and_fill(database, table, df, batch_size):
        row_counts[table.name] = df.count()
        original_fill(database, table, df, batch_size)

    monkeypatch.setattr(Database, "_fill", count_and_fill)
    return row_counts


def test_second_replace_writes_only_changed_rows(spark, database, sent):
    database.replace({DIM_SELLER: create_sellers_df(spark, *range(100))}, 1000)
    updated_df = create_sellers_df(spark, *range(2, 101)).union(
        create_sellers_df(spark, 1).fillna("x ")
    )
    database.replace({DIM_SELLER: updated_df}, 1000)
    assert sent == {"dim_seller": 2, "dim_seller_gone": 1}
    assert_same_rows(database.read(DIM_SELLER), updated_df)


def test_unknown_database_name_raises_configuration_error(spark):
    with pytest.raises(ConfigurationError, match="spark.tillstar.jdbc.stra.url"):
        Database.named(spark, "stra")


def test_unreachable_database_is_not_treated_as_empty(spark, database, tmp_path):
    assert not database.has(FACT_SALES)
    with pytest.raises((Py4JJavaError, PySparkException)):
        Database(spark, f"jdbc:derby:{tmp_path}/absent").has(FACT_SALES)


def test_connection_settings_come_from_session_config(spark):
    # Dummy URL and credentials; no connection is opened.
    options = {
        "url": "jdbc:postgresql://db.example/shop",
        "user": "loader",
        "password": "made-up",
        "numPartitions": "4",
    }
    with settings(
        spark,
        {f"spark.tillstar.jdbc.star.{key}": value for key, value in options.items()},
    ):
        for name in ("star", options["url"]):
            database = Database.named(spark, name)
            assert (database.url, database.connections) == (options["url"], 4)
            assert database.properties == {"user": "loader", "password": "made-up"}


def test_jdbc_url_is_required_on_a_cluster():
    cluster_spark = SimpleNamespace(
        conf=SimpleNamespace(getAll={}), sparkContext=SimpleNamespace(master="yarn")
    )
    with pytest.raises(ConfigurationError, match="spark.tillstar.jdbc.star.url"):
        Database.named(cluster_spark, "star")


def test_ddl_is_dialect_specific():
    postgres = get_dialect("jdbc:postgresql://db.example/shop")
    clickhouse = get_dialect("jdbc:clickhouse://db.example")
    assert '"postal_code" VARCHAR(20)' in postgres.create(DIM_SELLER)
    assert (
        " ".join(postgres.swap([FACT_SALES], absent=[FACT_SALES])).count("FOREIGN KEY")
        == 5
    )
    assert (
        'ENGINE = MergeTree ORDER BY ("country", "store_name", "store_id")'
        in clickhouse.create(REPORT_STORES)
    )
    assert clickhouse.swap([REPORT_STORES]) == [
        "EXCHANGE TABLES report_stores_load AND report_stores"
    ]
