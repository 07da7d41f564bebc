"""Exact co-occurrence counts for item pairs that appear in at least two baskets, for baskets of any size.

Small baskets have a bounded number of pairs, which are counted directly. Large baskets are pruned before
pair generation: with baskets ordered by size, each item is removed from the last large basket that contains
it. A pair that appears in two baskets is still generated from the first. Only the pair's last basket can be
missed, so that basket is checked with a separate lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.sources.scratch import Materializer, materialize

MAX_SMALL_BASKET_SIZE = 64
PAIR_COLUMNS = ["item_a", "item_b"]


def _generate_small_basket_pairs(items: DataFrame) -> DataFrame:
    baskets = items.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    exploded = baskets.selectExpr("items", "posexplode(items) as (position, item_a)")
    return exploded.selectExpr(
        "item_a", "explode(slice(items, position + 2, size(items))) as item_b"
    )


def _tiled_pairs(items: DataFrame, tile_size: int, keep: Materializer) -> DataFrame:
    """Generate each basket's pairs with a tiled self-join, using tiles of about ``tile_size`` items."""
    tile_counts = keep(
        items.groupBy("basket").agg(F.ceil(F.count("*") / tile_size).alias("tiles"))
    )
    tiled_items = lookup_join(
        items, tile_counts, ["basket"], spread_by=["item"]
    ).withColumn("tile", F.expr("pmod(hash(item), tiles)"))
    tiles = keep(
        tiled_items.groupBy("basket", "tiles", "tile").agg(
            F.collect_list("item").alias("items")
        )
    )
    # Small tiles explode into many pairs, so the partition count must not be based on input size.
    num_partitions = items.sparkSession.sparkContext.defaultParallelism
    left = tiles.selectExpr(
        "basket", "tile", "items", "explode(sequence(tile, tiles - 1)) as other_tile"
    )
    right = tiles.selectExpr("basket", "tile as other_tile", "items as other_items")
    tile_pairs = left.repartition(num_partitions, "basket", "other_tile").join(
        right, ["basket", "other_tile"]
    )
    exploded = tile_pairs.selectExpr(
        "tile = other_tile as same_tile", "explode(items) as one", "other_items"
    )
    pairs = exploded.selectExpr(
        "same_tile", "one", "explode(other_items) as other"
    ).filter("not same_tile or one < other")
    return pairs.selectExpr(
        "least(one, other) as item_a", "greatest(one, other) as item_b"
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*PAIR_COLUMNS).agg(F.count("*").alias("baskets"))


def _add_last_basket_counts(
    pairs: DataFrame,
    large_basket_items: DataFrame,
    last_baskets: DataFrame,
    keep: Materializer,
) -> DataFrame:
    """Increment a pair's count if the earlier of its items' last baskets also contains the other item."""
    probes = lookup_join(
        pairs,
        last_baskets.toDF("item_a", "last_a"),
        ["item_a"],
        spread_by=["item_b"],
        how="left",
    )
    probes = lookup_join(
        probes,
        last_baskets.toDF("item_b", "last_b"),
        ["item_b"],
        spread_by=["item_a"],
        how="left",
        hot_in=pairs,
    )
    probes = probes.selectExpr(
        *pairs.columns,
        "least(last_a, last_b).basket as basket",
        "if(least(last_a, last_b) = last_a, item_b, item_a) as item",
    )
    membership = large_basket_items.selectExpr("basket", "item", "1 as found")
    joined = lookup_join(
        keep(probes), membership, ["basket", "item"], spread_by=PAIR_COLUMNS, how="left"
    )
    return joined.selectExpr(*PAIR_COLUMNS, "baskets + coalesce(found, 0) as baskets")


def find_frequent_pairs(
    items: DataFrame,
    max_small_basket_size: int = MAX_SMALL_BASKET_SIZE,
    keep: Materializer = materialize,
) -> DataFrame:
    """Return pairs (``item_a`` < ``item_b``) that appear in at least two baskets, with the count in ``baskets``.

    Args:
        items: materialized, distinct rows of ``basket`` and ``item``.
        max_small_basket_size: largest basket size that is expanded directly. It does not affect the result.
    """
    large_baskets = keep(
        items.groupBy("basket").count().filter(F.col("count") > max_small_basket_size)
    )
    if large_baskets.isEmpty():
        return _count_pairs(_generate_small_basket_pairs(items)).filter("baskets > 1")

    small_basket_items = lookup_join(
        items, large_baskets, ["basket"], spread_by=["item"], how="left_anti"
    )
    large_basket_items = lookup_join(
        items, large_baskets, ["basket"], spread_by=["item"]
    )
    large_basket_items = keep(
        large_basket_items.select(
            "basket", "item", F.struct("count", "basket").alias("place")
        )
    )
    last_baskets = keep(
        large_basket_items.groupBy("item").agg(F.max("place").alias("last"))
    )
    recurring_items = (
        lookup_join(large_basket_items, last_baskets, ["item"], spread_by=["basket"])
        .filter("place != last")
        .select("basket", "item")
    )
    candidate_pairs = _generate_small_basket_pairs(small_basket_items).union(
        _tiled_pairs(keep(recurring_items), max_small_basket_size, keep)
    )
    return _add_last_basket_counts(
        keep(_count_pairs(candidate_pairs)), large_basket_items, last_baskets, keep
    ).filter("baskets > 1")
