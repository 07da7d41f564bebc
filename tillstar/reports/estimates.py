"""Approximate metrics from fixed-size sketches, where exact results would require shuffling every sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import from_cents, to_cents
from tillstar.operators.frames import explode_structs
from tillstar.operators.sketches import (
    distinct_sketch,
    frequent_items,
    merge_group,
    quantile_sketch,
)
from tillstar.operators.totals import add_year_month
from tillstar.plans.star import StarSchema
from tillstar.sources.locations import Source
from tillstar.tables import DIM_STORE, DIMENSIONS, MONEY

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_active_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct active customers per store country by month, by year and overall, with about 1% error.

    HLL sketches are built once, by month, then merged for the yearly and overall estimates.
    """
    star = StarSchema.open(spark, source)
    sales = star.dated_sales.filter("customer_id is not null")
    enriched_sales = add_year_month(
        star.attach(sales, DIM_STORE, "country", spread_by=["sale_id"])
    )
    monthly_sketches = enriched_sales.groupBy(
        "country", "year", "month", merge_group()
    ).agg(
        F.count("*").alias("orders"), distinct_sketch("customer_id").alias("customers")
    )
    grouping_sets = [["country", "year", "month"], ["country", "year"], ["country"]]
    estimates = monthly_sketches.groupingSets(
        grouping_sets, "country", "year", "month"
    ).agg(
        F.expr(
            "element_at(map(0, 'month', 1, 'year', 3, 'all'), int(grouping_id())) as level"
        ),
        F.sum("orders").alias("order_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("estimate"),
    )
    return estimates.selectExpr(
        "level",
        "country",
        "year",
        "month",
        "order_count",
        "least(estimate, order_count) as approx_customers",
    )


def approx_check_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper percentiles of order value per store and overall (null ``store_id``).

    Each quantile is an observed order value. KLL sketches are built once, by store, then merged for the total.
    """
    star = StarSchema.open(spark, source)
    priced_sales = star.sales.filter("total_price is not null")
    store_sketches = priced_sales.groupBy("store_id", merge_group()).agg(
        F.count("*").alias("orders"),
        quantile_sketch(to_cents("total_price")).alias("checks"),
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        F.kll_merge_agg_bigint("checks"), F.lit(list(QUANTILES.values()))
    )
    estimates = (
        star.describe(store_sketches, DIM_STORE)
        .rollup("store_id")
        .agg(F.sum("orders").alias("priced_orders"), quantiles.alias("cents"))
    )
    quantile_columns = [
        from_cents(F.col("cents")[index]).cast(MONEY).alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    return estimates.select("store_id", "priced_orders", *quantile_columns)


def approx_heavy_hitters(
    spark: SparkSession, source: Source, share: float = 0.01
) -> DataFrame:
    """Find the dimension ids that appear in at least ``share`` of all sales, in a single scan.

    There are no false negatives. Ids that reach 95% of the threshold may appear as false positives.
    """
    id_columns = {dimension.entity: dimension.id for dimension in DIMENSIONS}
    items_by_entity = frequent_items(
        StarSchema.open(spark, source).sales, id_columns, share
    ).select(
        "row_count",
        explode_structs(
            f"'{entity}' as entity, {entity} as items" for entity in id_columns
        ),
    )
    candidates = items_by_entity.selectExpr(
        "row_count", "entity", "inline(items) as (entity_id, approx_orders)"
    )
    return candidates.filter(
        f"entity_id is not null and approx_orders >= {share:.12f} * row_count"
    ).drop("row_count")
