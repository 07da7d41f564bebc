"""Product reports: best sellers, category revenue, ABC classification and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import exact_mean, safe_divide
from tillstar.operators.joins import lookup_join
from tillstar.operators.pairs import find_frequent_pairs
from tillstar.operators.ranking import (
    build_rank_order,
    add_running_totals,
    top_n,
    top_n_per_group,
)
from tillstar.operators.totals import roll_up
from tillstar.plans.marts import PRODUCTS, QUALITY
from tillstar.plans.star import StarSchema
from tillstar.sources.locations import Source
from tillstar.sources.scratch import ScratchSpace, materialize
from tillstar.tables import DIM_PRODUCT, DIM_STORE, RATING

ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95}
"""A product gets the first class whose threshold exceeds the revenue percentage of all higher-ranked products."""


def top_products(
    spark: SparkSession, source: Source, count: int = 10, stored_mart: bool = False
) -> DataFrame:
    """Return the top product mart rows by units sold."""
    order = build_rank_order("total_sold", *PRODUCTS.table.order)
    top_df = top_n(PRODUCTS.read(spark, source, stored_mart), count, order)
    return top_df.select(
        "rank",
        "product_name",
        "category",
        "avg_rating",
        "total_reviews",
        "total_sold",
        "revenue",
    )


def revenue_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue, units sold and order count per product category."""
    star = StarSchema.open(spark, source)
    categories = roll_up(
        star.describe(star.totals("product_id"), DIM_PRODUCT, "category"), "category"
    )
    return categories.selectExpr(
        "category", "double(revenue) as revenue", "total_sold", "order_count"
    )


def product_ratings(
    spark: SparkSession, source: Source, stored_mart: bool = False
) -> DataFrame:
    """Return average rating and total reviews per product name and category, for product IDs with sales."""
    sold_products = QUALITY.read(spark, source, stored_mart)
    return sold_products.groupBy("product_name", "category").agg(
        F.count("*").alias("product_count"),
        exact_mean(F.sum(F.col("rating").cast(RATING)), F.count("rating"))
        .cast("double")
        .alias("avg_rating"),
        F.sum("total_reviews").alias("total_reviews"),
    )


def top_products_by_country(
    spark: SparkSession, source: Source, count: int = 10
) -> DataFrame:
    """Return the top products by units sold in each store country."""
    star = StarSchema.open(spark, source)
    with_country = star.attach(
        star.totals("store_id", "product_id"),
        DIM_STORE,
        "country",
        spread_by=["product_id"],
    )
    totals = star.attach(
        roll_up(with_country, "country", "product_id"),
        DIM_PRODUCT,
        "name",
        spread_by=["country"],
    )
    return top_n_per_group(
        totals, "country", count, build_rank_order("total_sold", "product_id")
    ).selectExpr(
        "country",
        "rank",
        "product_id",
        "name as product_name",
        "total_sold",
        "double(revenue) as revenue",
    )


def product_abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Rank products with positive revenue and classify them as A, B or C by cumulative revenue share."""
    star = StarSchema.open(spark, source)
    products = star.describe(star.totals("product_id"), DIM_PRODUCT)
    revenue_df = materialize(
        products.filter("revenue > 0").select("product_id", "revenue")
    )
    ranked = add_running_totals(
        revenue_df,
        build_rank_order("revenue", "product_id"),
        {"rank": F.lit(1), "cumulative": F.col("revenue")},
    ).withColumn("total", revenue_df.select(F.sum("revenue")).scalar())
    when_clauses = " ".join(
        f"when (cumulative - revenue) * 100 < total * {percent} then '{name}'"
        for name, percent in ABC_CLASS_THRESHOLDS.items()
    )
    return ranked.select(
        "product_id",
        F.col("revenue").cast("double"),
        "rank",
        safe_divide(F.col("cumulative"), F.col("total")).alias("cumulative_share"),
        F.expr(f"case {when_clauses} else 'C' end as abc_class"),
    )


def products_bought_together(spark: SparkSession, source: Source) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with their lift.

    A basket is one customer's purchases in one store on one day. A lift above 1 means the products
    co-occur more often than expected if they were bought independently.
    """
    basket_keys = ["customer_id", "store_id", "sale_date"]
    sales = StarSchema.open(spark, source).sales.dropna(
        subset=[*basket_keys, "product_id"]
    )
    with ScratchSpace(spark) as scratch:
        items = sales.select(
            F.struct(*basket_keys).alias("basket"), F.col("product_id").alias("item")
        ).distinct()
        return materialize(_compute_pair_lift(scratch.keep(items), scratch))


def _compute_pair_lift(items: DataFrame, scratch: ScratchSpace) -> DataFrame:
    item_counts = scratch.keep(items.groupBy("item").count().filter("count > 1"))
    pairs = find_frequent_pairs(items, keep=scratch.keep)
    for side, other_side in (("a", "b"), ("b", "a")):
        item_col = f"item_{side}"
        counts = item_counts.toDF(item_col, f"baskets_{side}")
        pairs = lookup_join(
            pairs,
            counts,
            [item_col],
            spread_by=[f"item_{other_side}"],
            hot_in=items.withColumnRenamed("item", item_col),
        )
    pairs = pairs.withColumn(
        "all_baskets", items.select(F.count_distinct("basket")).scalar()
    )
    return pairs.selectExpr(
        "item_a as product_a",
        "item_b as product_b",
        "baskets as pair_baskets",
        "baskets_a",
        "baskets_b",
        "double(baskets) * all_baskets / (double(baskets_a) * baskets_b) as lift",
    )
