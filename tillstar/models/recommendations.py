"""Recommend products to each customer based on purchases by customers in the same preference segment.

A customer's segment (``taste``) combines their pet type with their most purchased pet category. A
product's score is its buyer count within the segment plus its share of all buyers, which breaks ties and
provides a fallback ranking for products that the segment has never bought.

All customers in a segment therefore share one ranking. For a customer who owns n products, the top ten new
products are within its first n + 10, so results are exact without scoring every customer-product pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.operators.ranking import (
    build_rank_order,
    add_running_totals,
    top_n_per_group,
)
from tillstar.plans.star import StarSchema
from tillstar.sources.locations import Source
from tillstar.sources.scratch import ScratchSpace, materialize
from tillstar.tables import DIM_CUSTOMER, DIM_PRODUCT

_RANKING_PAGE_SIZE = 64
"""Number of ranking entries packed into one row for the join. Does not affect the result."""


def _get_purchase_history(
    star: StarSchema, held_out_days: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the distinct products each customer bought at least ``held_out_days`` before the latest sale."""
    purchases = star.dated_sales.groupBy("customer_id", "product_id").agg(
        F.min("sale_date").alias("first_sale"), F.max("sale_date").alias("last_sale")
    )
    purchases = star.attach(
        purchases, DIM_CUSTOMER, "pet_type", spread_by=["product_id"]
    )
    purchases = scratch.keep(
        star.attach(purchases, DIM_PRODUCT, "pet_category", spread_by=["customer_id"])
    )
    return purchases.filter(
        F.datediff(purchases.select(F.max("last_sale")).scalar(), "first_sale")
        >= held_out_days
    )


def _compute_customer_preferences(history: DataFrame) -> DataFrame:
    """Return each customer's segment (``taste``) and number of distinct products purchased (``owned``)."""
    category_counts = history.groupBy("customer_id", "pet_type", "pet_category").count()
    customers = category_counts.groupBy("customer_id", "pet_type").agg(
        F.expr(
            "min((pet_category is null, -count, pet_category)).pet_category as favourite"
        ),
        F.expr("sum(count) as owned"),
    )
    return customers.selectExpr(
        "customer_id", "to_json(struct(pet_type, favourite)) as taste", "owned"
    )


def _rank_products(
    history: DataFrame, preferences: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return each product's rank (``place``) in every segment that bought it and in the global ``all`` ranking."""
    segmented = lookup_join(
        history,
        preferences.drop("owned"),
        ["customer_id"],
        spread_by=["product_id"],
        broadcast=False,
    )
    buyer_counts = scratch.keep(
        segmented.groupBy("taste", "product_id").agg(F.count("*").alias("buyers"))
    )
    global_scores = buyer_counts.groupBy("product_id").agg(
        (F.sum("buyers") / (preferences.count() + 1)).alias("score")
    )
    segment_scores = lookup_join(
        buyer_counts,
        global_scores,
        ["product_id"],
        spread_by=["taste"],
        broadcast=False,
    )
    segment_scores = segment_scores.withColumn("score", F.expr("buyers + score"))
    scores = segment_scores.drop("buyers").unionByName(
        global_scores.withColumn("taste", F.lit("all"))
    )
    return add_running_totals(
        scores,
        build_rank_order("score", "product_id"),
        {"place": F.lit(1)},
        ["taste"],
        scratch.keep,
    )


def _generate_candidates(
    preferences: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Return each customer's top ``owned + count`` products from both their segment ranking and the global one."""
    pages = rankings.groupBy(
        "taste", F.expr(f"(place - 1) div {_RANKING_PAGE_SIZE} as page")
    ).agg(F.expr("sort_array(collect_list((place, product_id, score))) as entries"))
    required_pages = preferences.selectExpr(
        "customer_id",
        "explode(array(taste, 'all')) as taste",
        f"owned + {count} as places",
    )
    required_pages = required_pages.withColumn(
        "page", F.expr(f"explode(sequence(0L, (places - 1) div {_RANKING_PAGE_SIZE}))")
    )
    matched_pages = lookup_join(
        required_pages,
        pages,
        ["taste", "page"],
        spread_by=["customer_id"],
        broadcast=False,
    )
    return matched_pages.selectExpr(
        "customer_id",
        f"inline(slice(entries, 1, int(least({_RANKING_PAGE_SIZE}, places - page * {_RANKING_PAGE_SIZE}))))",
    )


def product_recommendations(
    spark: SparkSession, source: Source, count: int = 10, held_out_days: int = 90
) -> DataFrame:
    """Return the top ``count`` products that each customer has not bought yet.

    Args:
        held_out_days: number of most recent days to exclude from the history, so that recommendations
            can be evaluated against purchases in that period. Pass 0 for production use.
    """
    with ScratchSpace(spark) as scratch:
        history = _get_purchase_history(
            StarSchema.open(spark, source), held_out_days, scratch
        )
        preferences = scratch.keep(_compute_customer_preferences(history))
        candidates = _generate_candidates(
            preferences, _rank_products(history, preferences, scratch), count
        )
        # A null score marks a product that the customer has already bought.
        combined = candidates.select("customer_id", "product_id", "score").unionByName(
            history.select("customer_id", "product_id"), allowMissingColumns=True
        )
        products = combined.groupBy("customer_id", "product_id").agg(
            F.max("score").alias("score"), F.expr("bool_or(score is null) as owned")
        )
        recommendations = top_n_per_group(
            products.filter("not owned"),
            "customer_id",
            count,
            build_rank_order("score", "product_id"),
        )
        return materialize(
            recommendations.select("customer_id", "rank", "product_id", "score")
        )
