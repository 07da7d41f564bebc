"""Normalise the star schema into a snowflake schema with separate country and city tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.concurrency import map_concurrently, run_concurrently
from tillstar.mastering.countries import DIMENSIONS_WITH_COUNTRY
from tillstar.operators.frames import union_with_label, union_all
from tillstar.operators.integrity import (
    find_missing_keys,
    require_no_violations,
    require_unique_keys,
)
from tillstar.operators.joins import lookup_join
from tillstar.plans.star import StarSchema
from tillstar.sources.locations import Source, Target, open_target
from tillstar.sources.warehouse import Warehouse
from tillstar.tables import Table

COUNTRY = Table(
    "snowflake_country",
    {"country_id": "bigint", "country": "varchar(100)"},
    key=("country_id",),
)
CITY = Table(
    "snowflake_city",
    {"city_id": "bigint", "city": "varchar(100)", "country_id": "bigint"},
    key=("city_id",),
    references=(COUNTRY,),
)


def _normalise_dimension(dimension: Table) -> Table:
    locations = [
        location for location in (COUNTRY, CITY) if location.entity in dimension.columns
    ]
    id_columns = {location.entity: location.id for location in locations}
    columns = {
        id_columns.get(name, name): "bigint" if name in id_columns else dtype
        for name, dtype in dimension.columns.items()
    }
    return replace(
        dimension,
        name=f"snowflake_{dimension.entity}",
        columns=columns,
        references=tuple(locations),
    )


SNOWFLAKE_DIMENSIONS = {
    dimension: _normalise_dimension(dimension) for dimension in DIMENSIONS_WITH_COUNTRY
}


def _add_location_ids(df: DataFrame) -> DataFrame:
    """Add location ids by hashing the names, which is deterministic and avoids a skewed join on country."""
    df = df.withColumn(
        "country_id", F.expr("if(country is null, null, xxhash64(country))")
    )
    if "city" not in df.columns:
        return df
    return df.withColumn(
        "city_id",
        F.expr("if(city is null, null, xxhash64(city, country is null, country))"),
    )


def _denormalise_locations(warehouse: Warehouse) -> DataFrame:
    def read_location_ids(table: Table) -> DataFrame:
        return warehouse.read(table).selectExpr(
            f"{table.id} as entity_id", *[location.id for location in table.references]
        )

    entities = union_with_label(
        "entity",
        {
            table.entity: read_location_ids(table)
            for table in SNOWFLAKE_DIMENSIONS.values()
        },
    )
    joined = entities
    for location in (COUNTRY, CITY):
        lookup = warehouse.read(location).select(location.id, location.entity)
        joined = lookup_join(
            joined,
            lookup,
            [location.id],
            spread_by=["entity_id"],
            how="left",
            hot_in=entities,
        )
    return joined.select(
        "entity", "entity_id", "country_id", "country", "city_id", "city"
    )


def star_to_snowflake(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write the country and city tables and the four dimensions that reference them.

    A city is identified by its name and country. Returns each dimension row's location,
    denormalised from the written tables.
    """
    warehouse = open_target(spark, target)
    star = StarSchema.open(spark, source)
    dimensions = {
        table: _add_location_ids(star.table(dimension))
        for dimension, table in SNOWFLAKE_DIMENSIONS.items()
    }
    with warehouse.update() as update:
        for location in (COUNTRY, CITY):
            location_dfs = [
                df.select(*location.columns)
                for table, df in dimensions.items()
                if location in table.references
            ]
            update.write(
                location, union_all(location_dfs).dropna(subset=location.id).distinct()
            )
        map_concurrently(
            spark, lambda table: update.write(table, dimensions[table]), dimensions
        )

        written = {table: update.read(table) for table in (COUNTRY, CITY, *dimensions)}
        missing_keys = union_all(
            find_missing_keys(
                df, {location: written[location] for location in table.references}
            )
            for table, df in written.items()
            if table.references
        )
        run_concurrently(
            spark,
            lambda: require_unique_keys(written),
            lambda: require_no_violations(missing_keys, "places do not resolve"),
        )
    return _denormalise_locations(warehouse)
