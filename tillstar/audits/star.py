"""Referential integrity checks on the star schema, plus null checks and reconciliation for the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.frames import (
    union_with_label,
    create_literal_df,
    explode_structs,
    union_all,
)
from tillstar.operators.integrity import find_broken_references
from tillstar.operators.totals import roll_up
from tillstar.plans.marts import MARTS, Mart
from tillstar.plans.star import StarSchema
from tillstar.sources.locations import Source, Target, open_target
from tillstar.tables import DIMENSIONS, MONEY, MONEY_TOTAL, Table

BROKEN_REFERENCES = Table(
    "broken_references",
    {
        "sale_id": "bigint",
        "column_name": "string",
        "missing_id": "bigint",
        "total_price": MONEY,
    },
    sparse=True,
)

OUTCOMES = ("included", "null_reference", "unknown_reference")


def check_foreign_keys(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Count null, orphaned and resolved rows for each foreign key of the sales fact table.

    Every orphaned reference is written to ``broken_references``.
    """
    warehouse = open_target(spark, target)
    star = StarSchema.open(spark, source)
    dimensions = {dimension: star.table(dimension) for dimension in DIMENSIONS}
    with warehouse.update() as transaction:
        broken_references = find_broken_references(
            star.sales, dimensions, ["sale_id", "total_price"], transaction.keep
        )
        transaction.write(BROKEN_REFERENCES, broken_references)

    orphan_stats = (
        warehouse.read(BROKEN_REFERENCES)
        .groupBy("column_name")
        .agg(
            F.expr("count(*) as rows"),
            F.expr("count(distinct missing_id) as ids"),
            F.expr("sum(total_price) as paid"),
        )
    )
    foreign_keys = [dimension.id for dimension in DIMENSIONS]
    non_null_counts = star.sales.selectExpr(
        "count(*) as sales", *[f"count({name}) as {name}" for name in foreign_keys]
    ).select(
        "sales",
        explode_structs(
            f"'{name}' as column_name, {name} as filled" for name in foreign_keys
        ),
    )
    return non_null_counts.join(orphan_stats, "column_name", "left").selectExpr(
        "column_name",
        "sales - filled as null_rows",
        "coalesce(rows, 0) as orphan_rows",
        "filled - coalesce(rows, 0) as resolved_rows",
        "coalesce(ids, 0) as orphan_keys",
        f"cast(coalesce(paid, 0) as {MONEY_TOTAL}) as orphan_revenue",
        "rows is null as passed",
    )


def check_mart_nulls(spark: SparkSession, source: Source) -> DataFrame:
    """Count the nulls in each mart column, which a database with non-nullable columns would reject."""
    star = StarSchema.open(spark, source)

    def count_nulls(mart: Mart) -> DataFrame:
        columns = mart.table.columns
        counts = mart.build(star).selectExpr(
            "count(*) as row_count", *[f"count({name}) as {name}" for name in columns]
        )
        return counts.select(
            explode_structs(
                f"'{name}' as column_name, row_count, row_count - {name} as null_count"
                for name in columns
            )
        )

    return union_with_label(
        "mart", {mart.name: count_nulls(mart) for mart in MARTS}
    ).withColumn("passed", F.col("null_count") == 0)


def _aggregate_by_outcome(
    star: StarSchema, required_dimensions: tuple[Table, ...]
) -> DataFrame:
    """Aggregate sales by reconciliation outcome for a mart that requires the given dimensions."""
    join_keys = [dimension.id for dimension in required_dimensions]
    totals = star.totals(*join_keys)
    for dimension in required_dimensions:
        match_flag = F.lit(True).alias(f"has_{dimension.id}")
        other_keys = [key for key in join_keys if key != dimension.id]
        if other_keys:
            totals = star.attach(
                totals, dimension, match_flag, spread_by=other_keys, how="left"
            )
        else:
            totals = star.describe(totals, dimension, match_flag, how="left")
    is_null = " or ".join(f"{key} is null" for key in join_keys) or "false"
    is_unknown = " or ".join(f"has_{key} is null" for key in join_keys) or "false"
    outcome = f"if({is_null}, 'null_reference', if({is_unknown}, 'unknown_reference', 'included'))"
    return roll_up(totals, F.expr(outcome).alias("outcome"))


def reconcile_marts(spark: SparkSession, source: Source) -> DataFrame:
    """Report the sales that each mart includes and those it drops due to a null or orphaned foreign key."""
    star = StarSchema.open(spark, source)
    totals_by_dimensions = {
        dimensions: _aggregate_by_outcome(star, dimensions)
        for dimensions in {mart.needs for mart in MARTS}
    }
    pairs = [
        {"mart": mart.name, "outcome": name} for mart in MARTS for name in OUTCOMES
    ]
    all_outcomes = create_literal_df(spark, pairs, "mart string, outcome string")
    mart_totals = union_with_label(
        "mart", {mart.name: totals_by_dimensions[mart.needs] for mart in MARTS}
    )
    return roll_up(
        union_all([mart_totals, all_outcomes]), "mart", "outcome"
    ).selectExpr(
        "mart",
        "outcome",
        "coalesce(order_count, 0) as order_count",
        "coalesce(total_sold, 0) as total_sold",
        f"cast(coalesce(revenue, 0) as {MONEY_TOTAL}) as revenue",
    )
