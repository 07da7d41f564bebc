"""Publish the marts to a live columnar database and, optionally, to document, key-value, wide-column and graph stores.

The database is accessed over JDBC. The other stores use their own Spark connectors, which must be
on the classpath; see ``tillstar.jobs.bulk_files`` for an alternative that needs no connectors.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.concurrency import map_concurrently
from tillstar.jobs.database import MART_BATCH_SIZE, require_same_rows
from tillstar.jobs.marts import for_each_mart
from tillstar.operators.frames import create_literal_df
from tillstar.plans import shapes
from tillstar.plans.marts import MARTS, Mart
from tillstar.plans.star import StarSchema
from tillstar.sources.database import Database
from tillstar.sources.locations import Source, open_database
from tillstar.sources.scratch import ScratchSpace

STORE_CONF_PREFIX = "spark.tillstar.store"

Marts = Mapping[Mart, DataFrame]


@dataclass(frozen=True)
class WriteRequest:
    """Rows to write to one collection, table or relationship, with the connector options that identify it."""

    name: str
    rows: DataFrame
    options: Mapping[str, str]


def _documents(
    marts: Marts, star: StarSchema, scratch: ScratchSpace
) -> Iterator[WriteRequest]:
    for mart, df in marts.items():
        yield WriteRequest(
            mart.name, shapes.documents(mart, df), {"collection": mart.name}
        )


def _build_key_value_writes(
    marts: Marts, star: StarSchema, scratch: ScratchSpace
) -> Iterator[WriteRequest]:
    for mart, df in marts.items():
        fields = [shapes.as_text(mart, name).alias(name) for name in mart.table.columns]
        keyed_df = df.select(shapes.row_id(mart).alias("row_id"), *fields)
        yield WriteRequest(
            mart.name, keyed_df, {"table": mart.name, "key.column": "row_id"}
        )


def _build_wide_row_writes(
    marts: Marts, star: StarSchema, scratch: ScratchSpace
) -> Iterator[WriteRequest]:
    """Yield writes for tables with PRIMARY KEY ((partition_key), position). The key must not be null or empty."""
    for mart, df in marts.items():
        partition_key = F.concat(F.lit(":"), shapes.id_part(mart, mart.table.order[0]))
        clustered_df = shapes.clustered_rows(mart, df, scratch.keep).withColumn(
            "partition_key", partition_key
        )
        yield WriteRequest(
            mart.name, clustered_df, {"table": mart.name, "confirm.truncate": "true"}
        )


def _build_graph_writes(
    marts: Marts, star: StarSchema, scratch: ScratchSpace
) -> Iterator[WriteRequest]:
    for mart, df in marts.items():
        options = {"labels": f":{shapes.NODE_LABELS[mart]}", "node.keys": "node_id"}
        yield WriteRequest(mart.name, shapes.nodes(mart, df).drop("label"), options)
    for relation, endpoints in shapes.RELATIONS.items():
        options = {"relationship": relation, "relationship.save.strategy": "keys"}
        for side, mart in zip(("source", "target"), endpoints):
            options[f"relationship.{side}.labels"] = f":{shapes.NODE_LABELS[mart]}"
            options[f"relationship.{side}.node.keys"] = f"{side}_node:node_id"
            options[f"relationship.{side}.save.mode"] = "Match"
        yield WriteRequest(
            relation, scratch.keep(shapes.edges(star, relation)), options
        )


STORES = {
    "documents": ("mongodb", _documents),
    "key_values": ("org.apache.spark.sql.redis", _build_key_value_writes),
    "wide_rows": ("org.apache.spark.sql.cassandra", _build_wide_row_writes),
    "graph": ("org.neo4j.spark.DataSource", _build_graph_writes),
}
"""The default connector (overridden by the ``format`` option) and the write request builder for each store type."""


def get_configured_stores(spark: SparkSession) -> dict[str, dict[str, str]]:
    """Return the connector options set in the session config as ``spark.tillstar.store.<kind>.<option>``."""
    stores: dict[str, dict[str, str]] = {}
    for key, value in spark.conf.getAll.items():
        if key.startswith(f"{STORE_CONF_PREFIX}."):
            kind, _, option = key.removeprefix(f"{STORE_CONF_PREFIX}.").partition(".")
            stores.setdefault(kind, {})[option] = value
    return stores


def marts_to_live_stores(
    spark: SparkSession,
    source: Source,
    database: Database | str = "marts",
    stores: Mapping[str, Mapping[str, str]] | None = None,
) -> DataFrame:
    """Overwrite the marts in a columnar database, in batches of 10,000 rows, and in the other configured stores.

    The database tables are read back for verification. Returns the row counts written to each store;
    the database is labelled by its type: ``columnar``, ``relational`` or, in a trial run, ``embedded``.

    Args:
        database: a ``Database``, a ``jdbc:`` URL or a name in the session config.
        stores: connector options by store type; defaults to those in the session config.
    """
    stores = get_configured_stores(spark) if stores is None else stores
    if unknown_kinds := set(stores) - set(STORES):
        raise ValueError(
            f"the kinds of store are {', '.join(STORES)}, not {', '.join(sorted(unknown_kinds))}"
        )
    star = StarSchema.open(spark, source)
    with open_database(spark, database) as database, ScratchSpace(spark) as scratch:
        marts = for_each_mart(star, scratch.keep, lambda mart, df: scratch.keep(df))
        database.replace(
            {mart.table: df for mart, df in marts.items()}, MART_BATCH_SIZE
        )

        def verify_mart(mart: Mart) -> dict:
            require_same_rows(mart.table, marts[mart], database.read(mart.table))
            return {
                "store": database.dialect.kind,
                "table_name": mart.name,
                "row_count": marts[mart].count(),
            }

        report = list(map_concurrently(spark, verify_mart, MARTS).values())
        for kind, settings in stores.items():
            connector, build_writes = STORES[kind]
            options = dict(settings)
            connector = options.pop("format", connector)
            for request in build_writes(marts, star, scratch):
                request.rows.write.format(connector).options(
                    **options | request.options
                ).mode("overwrite").save()
                report.append(
                    {
                        "store": kind,
                        "table_name": request.name,
                        "row_count": request.rows.count(),
                    }
                )
    return create_literal_df(
        spark, report, "store string, table_name string, row_count bigint"
    )
