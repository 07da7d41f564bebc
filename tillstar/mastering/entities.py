"""Entity resolution for people and firms that appear in a dimension under multiple keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.concurrency import map_concurrently
from tillstar.functions.measures import money_sum
from tillstar.functions.text import extract_digits, normalise_for_matching
from tillstar.operators.components import connected_components
from tillstar.operators.frames import union_with_label
from tillstar.operators.joins import lookup_join
from tillstar.plans.star import StarSchema
from tillstar.sources.locations import Source
from tillstar.sources.scratch import materialize
from tillstar.tables import CONTENT_KEYED_DIMENSIONS, DIM_CUSTOMER, Table


def match_records(
    records: DataFrame, key: str, rules: Sequence[Sequence[Column]]
) -> DataFrame:
    """Cluster records that match directly or transitively, returning ``key``, ``group_id`` and ``member_count``.

    Two records match if all values of at least one rule are equal and non-null. A group's id is its lowest key.
    """
    match_keys = [
        F.struct(F.lit(index).alias("rule"), F.array(*rule).alias("values"))
        for index, rule in enumerate(rules)
    ]
    links = records.select(
        F.col(key).alias("node"), F.explode(F.array(*match_keys)).alias("link")
    )
    components = connected_components(
        links.filter("forall(link.values, value -> value is not null)")
    )
    return (
        records.select(key)
        .join(components.withColumnRenamed("node", key), key, "left")
        .selectExpr(
            key,
            f"coalesce(component, {key}) as group_id",
            "coalesce(members, 1) as member_count",
        )
    )


def resolve_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Group customer ids by person, since each source file assigns the same person a new id.

    Customers match on email, or on first name, last name and postal code.
    """
    rules = [
        [normalise_for_matching("email")],
        [
            normalise_for_matching("first_name"),
            normalise_for_matching("last_name"),
            normalise_for_matching("postal_code"),
        ],
    ]
    customer_groups = match_records(
        StarSchema.open(spark, source).table(DIM_CUSTOMER), "customer_id", rules
    )
    return customer_groups.withColumnRenamed("group_id", "person_id")


def resolve_stores_and_suppliers(spark: SparkSession, source: Source) -> DataFrame:
    """Group store and supplier rows by firm and compute each firm's total revenue.

    A firm gets a new key whenever any attribute changes. Rows match on email or on phone number digits.
    """
    star = StarSchema.open(spark, source)

    def resolve_firms(dimension: Table) -> DataFrame:
        members = match_records(
            star.table(dimension),
            dimension.id,
            [[extract_digits("phone")], [normalise_for_matching("email")]],
        )
        member_totals = star.totals(dimension.id).join(members, dimension.id)
        firm_revenue = materialize(
            member_totals.groupBy("group_id").agg(money_sum("revenue").alias("revenue"))
        )
        return lookup_join(
            members, firm_revenue, ["group_id"], spread_by=[dimension.id], how="left"
        ).selectExpr(
            f"{dimension.id} as entity_id",
            "group_id as firm_id",
            "member_count",
            "double(revenue) as firm_revenue",
        )

    return union_with_label(
        "entity",
        {
            table.entity: df
            for table, df in map_concurrently(
                spark, resolve_firms, CONTENT_KEYED_DIMENSIONS
            ).items()
        },
    )
