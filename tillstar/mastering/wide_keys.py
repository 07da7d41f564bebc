"""Build the mapping table for migrating stores and suppliers from 32-bit to 64-bit keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.keys import content_key, wide_key
from tillstar.operators.frames import union_with_label
from tillstar.operators.integrity import require_no_violations
from tillstar.plans.staged import (
    content_variants,
    get_staging_attributes,
    get_staging_column,
)
from tillstar.sources.locations import Source, Target, open_target, read_table
from tillstar.tables import CONTENT_KEYED_DIMENSIONS, STAGING, Table

KEY_MAP = Table(
    "content_key_map",
    {
        **dict.fromkeys(
            ["entity", "name", "street", "detail", "city", "country", "phone", "email"],
            "string",
        ),
        **dict.fromkeys(["row_count", "content_key", "wide_key"], "bigint"),
    },
)

_CANONICAL_COLUMN_NAMES = {
    "location": "street",
    "address": "street",
    "state": "detail",
    "contact": "detail",
}


def wide_content_keys(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write and return every staged store and supplier with its CRC-32 key and its 64-bit key.

    The wide key matches the one generated by ``StarRules(wide_keys=True)``. If wide keys collide,
    the job fails without publishing the mapping.
    """
    warehouse = open_target(spark, target)
    staging = read_table(spark, source, STAGING)

    def build_key_map(dimension: Table) -> DataFrame:
        columns = get_staging_attributes(dimension)
        return content_variants(staging, dimension).select(
            *[
                F.col(get_staging_column(dimension, attr)).alias(
                    _CANONICAL_COLUMN_NAMES.get(attr, attr)
                )
                for attr in dimension.attributes
            ],
            "row_count",
            content_key(columns).alias("content_key"),
            wide_key(dimension.entity, columns).alias("wide_key"),
        )

    with warehouse.update() as update:
        update.write(
            KEY_MAP,
            union_with_label(
                "entity",
                {
                    dimension.entity: build_key_map(dimension)
                    for dimension in CONTENT_KEYED_DIMENSIONS
                },
            ),
        )
        require_no_violations(
            update.read(KEY_MAP)
            .groupBy("entity", "wide_key")
            .count()
            .filter("count > 1"),
            "wide keys collide",
        )
    return warehouse.read(KEY_MAP)
