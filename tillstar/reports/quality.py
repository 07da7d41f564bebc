"""Product quality reports: ratings, review counts and the correlation between ratings and sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.frames import union_with_label, create_literal_df, union_all
from tillstar.operators.ranking import build_rank_order, top_n
from tillstar.plans.marts import QUALITY
from tillstar.sources.locations import Source


def rating_extremes(
    spark: SparkSession, source: Source, count: int = 10, stored_mart: bool = False
) -> DataFrame:
    """Return the highest- and lowest-rated products among those with sales."""
    rated_df = (
        QUALITY.read(spark, source, stored_mart)
        .filter("rating is not null")
        .drop("total_reviews")
    )
    return union_with_label(
        "side",
        {
            "highest": top_n(rated_df, count, build_rank_order("rating", "product_id")),
            "lowest": top_n(rated_df, count, [F.asc("rating"), F.asc("product_id")]),
        },
    )


def most_reviewed_products(
    spark: SparkSession, source: Source, count: int = 10, stored_mart: bool = False
) -> DataFrame:
    """Return the most-reviewed products among those with sales."""
    reviewed_df = (
        QUALITY.read(spark, source, stored_mart)
        .filter("total_reviews is not null")
        .drop("total_sold")
    )
    return top_n(reviewed_df, count, build_rank_order("total_reviews", "product_id"))


def rating_sales_correlation(
    spark: SparkSession, source: Source, stored_mart: bool = False
) -> DataFrame:
    """Return the Pearson correlation between product rating and units sold, overall and per category.

    The correlation is null when either column has zero variance.
    """
    products = QUALITY.read(spark, source, stored_mart).dropna(
        subset=["rating", "total_sold"]
    )
    # Add an all-null row so the rollup emits a total even for empty input. It does not affect the aggregates.
    padded_df = union_all([products, create_literal_df(spark, [{}], "category string")])
    correlations = padded_df.rollup("category").agg(
        F.expr("if(grouping(category) = 1, 'total', 'category') as level"),
        F.count("rating").alias("product_count"),
        F.expr(
            "min(rating) < max(rating) and min(total_sold) < max(total_sold) as varies"
        ),
        F.expr(
            "try_divide(covar_pop(rating, total_sold), stddev_pop(rating) * stddev_pop(total_sold)) as pearson"
        ),
    )
    return correlations.filter("level = 'total' or product_count > 0").selectExpr(
        "level",
        "category",
        "product_count",
        "if(varies, greatest(-1d, least(1d, pearson)), null) as correlation",
    )
