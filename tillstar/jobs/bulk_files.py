"""Export the marts as bulk load files for document, key-value, wide-column and graph stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.concurrency import run_concurrently
from tillstar.jobs.marts import for_each_mart
from tillstar.operators.frames import union_with_label, union_all
from tillstar.operators.integrity import require_no_violations
from tillstar.plans import shapes
from tillstar.plans.marts import MARTS, Mart
from tillstar.plans.star import StarSchema
from tillstar.sources.locations import Source, Target, open_target
from tillstar.sources.warehouse import WarehouseTransaction
from tillstar.tables import Table

_JSON_LINE_COLUMNS = {"value": "string"}

COLLECTIONS = {
    mart: Table(f"{mart.name}_documents", _JSON_LINE_COLUMNS, format="jsonl")
    for mart in MARTS
}
RECORDS = Table("mart_records", _JSON_LINE_COLUMNS, format="jsonl")
WIDE_ROWS = {
    mart: Table(
        f"{mart.name}_rows",
        {**mart.table.columns, "position": "bigint"},
        order=(mart.table.order[0], "position"),
    )
    for mart in MARTS
}
NODES = {
    mart: Table(
        f"{mart.name}_nodes",
        {"node_id": "string", "label": "string", **mart.table.columns},
    )
    for mart in MARTS
}
EDGES = Table(
    "mart_edges",
    {
        "relation": "string",
        "source_node": "string",
        "target_node": "string",
        "source_id": "bigint",
        "target_id": "bigint",
        "order_count": "bigint",
        "revenue": "double",
    },
)


def _to_json_lines(df: DataFrame, keep_nulls: bool) -> DataFrame:
    return df.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": str(not keep_nulls)}).alias(
            "value"
        )
    )


def marts_to_documents(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write each mart as a folder of JSON Lines files and return the stored documents."""
    warehouse = open_target(spark, target)
    with warehouse.update() as transaction:

        def write_documents(mart: Mart, df: DataFrame) -> None:
            transaction.write(
                COLLECTIONS[mart],
                _to_json_lines(shapes.documents(mart, df), keep_nulls=True),
            )

        for_each_mart(StarSchema.open(spark, source), transaction.keep, write_documents)

    def read_documents(mart: Mart) -> DataFrame:
        parsed = F.from_json("value", f"_id string, {mart.amount} double")
        lines = warehouse.read(COLLECTIONS[mart]).withColumn("parsed", parsed)
        return lines.selectExpr(
            "parsed._id as doc_id",
            "value as document",
            f"parsed.{mart.amount} as amount",
        )

    return union_with_label(
        "collection", {mart.name: read_documents(mart) for mart in MARTS}
    )


def marts_to_key_values(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write each mart row as a JSON line with a key and string fields, and return one row per field.

    Each record maps to one hash in a key-value store. Null columns are omitted.
    """
    warehouse = open_target(spark, target)
    with warehouse.update() as transaction:
        records = for_each_mart(
            StarSchema.open(spark, source), transaction.keep, shapes.records
        )
        transaction.write(
            RECORDS,
            union_all(_to_json_lines(df, keep_nulls=False) for df in records.values()),
        )

    record = F.from_json("value", "key string, fields map<string, string>")
    parsed = warehouse.read(RECORDS).select(F.inline(F.array(record)))
    return parsed.selectExpr("key as record_key", "explode(fields) as (field, value)")


def marts_to_wide_rows(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write each mart with its rows grouped by a partition key and numbered in clustering order.

    Returns the keys, position and primary measure of every stored row.
    """
    warehouse = open_target(spark, target)
    with warehouse.update() as transaction:

        def write_wide_rows(mart: Mart, df: DataFrame) -> None:
            transaction.write(
                WIDE_ROWS[mart], shapes.clustered_rows(mart, df, transaction.keep)
            )

        for_each_mart(StarSchema.open(spark, source), transaction.keep, write_wide_rows)

    def read_wide_rows(mart: Mart) -> DataFrame:
        partition_key, clustering_key = mart.table.order[:2]
        return warehouse.read(WIDE_ROWS[mart]).select(
            F.col(partition_key).cast("string").alias("partition_key"),
            "position",
            F.col(clustering_key).cast("string").alias("clustering_key"),
            F.col(mart.amount).cast("double").alias("amount"),
        )

    return union_with_label("mart", {mart.name: read_wide_rows(mart) for mart in MARTS})


def _verify_graph(transaction: WarehouseTransaction) -> None:
    """Verify that node ids are unique and that every edge endpoint references an existing node."""
    endpoints = transaction.read(EDGES).selectExpr(
        "explode(array(source_node, target_node)) as node_id", "0 as nodes"
    )
    nodes = [
        transaction.read(table).selectExpr("node_id", "1 as nodes")
        for table in NODES.values()
    ]
    node_counts = (
        union_all([endpoints, *nodes])
        .groupBy("node_id")
        .agg(F.sum("nodes").alias("nodes"))
    )
    require_no_violations(
        node_counts.filter("nodes != 1"), "node ids are missing or repeated"
    )


def marts_to_graph(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write a node table per mart and one edge table aggregated from the sales, and return the edges.

    Nothing is published unless node ids are unique and both endpoints of every edge exist.
    """
    warehouse = open_target(spark, target)
    star = StarSchema.open(spark, source)
    edges = union_with_label(
        "relation",
        {relation: shapes.edges(star, relation) for relation in shapes.RELATIONS},
    )
    with warehouse.update() as transaction:

        def write_nodes(mart: Mart, df: DataFrame) -> None:
            transaction.write(NODES[mart], shapes.nodes(mart, df))

        run_concurrently(
            spark,
            lambda: for_each_mart(star, transaction.keep, write_nodes),
            lambda: transaction.write(EDGES, edges),
        )
        _verify_graph(transaction)
    return warehouse.read(EDGES).drop("source_node", "target_node")
