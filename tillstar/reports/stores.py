"""Sales reports by store, city, country and seller."""

from __future__ import annotations

from itertools import compress, product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import exact_mean, from_cents, safe_divide, to_cents
from tillstar.functions.text import full_name
from tillstar.operators.frames import explode_structs
from tillstar.operators.joins import is_hot_key
from tillstar.operators.ranking import build_rank_order, top_n
from tillstar.operators.totals import grand_total, rollup_aggregates, aggregate_sales
from tillstar.plans.marts import STORES
from tillstar.plans.star import StarSchema
from tillstar.sources.locations import Source
from tillstar.tables import DIM_PRODUCT, DIM_SELLER, DIM_STORE

ROLLING_WINDOW_DAYS = 28

CUBE_DIMENSIONS = ("year", "category", "country")


def top_stores(
    spark: SparkSession, source: Source, count: int = 5, stored_mart: bool = False
) -> DataFrame:
    """Return the top stores by revenue."""
    return top_n(
        STORES.read(spark, source, stored_mart).drop("avg_check"),
        count,
        build_rank_order("revenue", "store_id"),
    )


def store_avg_check(
    spark: SparkSession, source: Source, stored_mart: bool = False
) -> DataFrame:
    """Return average order value and order count per store."""
    return STORES.read(spark, source, stored_mart).select(
        "store_id", "store_name", "avg_check", "order_count"
    )


def sales_by_city_country(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue, order count and revenue share by store city, by country and in total."""
    star = StarSchema.open(spark, source)
    stores = star.describe(star.totals("store_id"), DIM_STORE, "country", "city")
    level = F.expr(
        "element_at(map(0, 'city', 1, 'country', 3, 'total'), int(grouping_id())) as level"
    )
    location_totals = stores.rollup("country", "city").agg(level, *rollup_aggregates())
    total_revenue = grand_total(stores, "revenue", "order_count")["revenue"]
    return location_totals.select(
        "level",
        "country",
        "city",
        F.col("revenue").cast("double"),
        "order_count",
        safe_divide(F.col("revenue"), total_revenue).alias("share"),
    )


def store_rolling_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily revenue per store, with rolling 28-calendar-day and year-to-date totals."""
    star = StarSchema.open(spark, source)
    daily_sales = aggregate_sales(star.dated_sales, "store_id", "sale_date").withColumn(
        "cents", to_cents("revenue")
    )
    # There is one row per store per day, so window partitions stay small even for the busiest store.
    rolling_window = (
        Window.partitionBy("store_id")
        .orderBy(F.unix_date("sale_date"))
        .rangeBetween(1 - ROLLING_WINDOW_DAYS, 0)
    )
    ytd_window = Window.partitionBy("store_id", F.year("sale_date")).orderBy(
        "sale_date"
    )
    rolling_df = daily_sales.select(
        "store_id",
        "sale_date",
        "order_count",
        F.col("revenue").cast("double"),
        from_cents(F.sum("cents").over(rolling_window))
        .cast("double")
        .alias("revenue_28d"),
        from_cents(F.sum("cents").over(ytd_window)).cast("double").alias("revenue_ytd"),
    )
    return star.describe(rolling_df, DIM_STORE)


def seller_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue, average order value, order count and distinct customer count per seller."""
    star = StarSchema.open(spark, source)
    customer_totals = star.totals("seller_id", "customer_id")
    sellers = customer_totals.groupBy("seller_id").agg(
        *rollup_aggregates(), F.count("customer_id").alias("customer_count")
    )
    return star.describe(
        sellers, DIM_SELLER, full_name().alias("full_name"), "country"
    ).select(
        "seller_id",
        "full_name",
        "country",
        F.col("revenue").cast("double"),
        exact_mean("revenue", "priced_orders").cast("double").alias("avg_check"),
        "order_count",
        "customer_count",
    )


def _customer_flag_name(*dimensions: str) -> str:
    return "_".join(["customers", *sorted(dimensions)])


def _flag_distinct_customers(sales: DataFrame) -> DataFrame:
    """For each grouping set of the cube, flag one row per customer in each group.

    Every subset of three dimensions is a prefix of one of their rotations, so three sorts cover all eight sets.
    """
    for offset in range(len(CUBE_DIMENSIONS)):
        sort_cols = CUBE_DIMENSIONS[offset:] + CUBE_DIMENSIONS[:offset]
        customer_window = Window.partitionBy("customer_id").orderBy(*sort_cols)
        is_first = F.lag("customer_id").over(customer_window).isNull()
        flags = {_customer_flag_name(): is_first}
        for prefix_len, dim in enumerate(sort_cols, 1):
            is_first = is_first | ~F.lag(dim).over(customer_window).eqNullSafe(
                F.col(dim)
            )
            flags[_customer_flag_name(*sort_cols[:prefix_len])] = is_first
        sales = sales.withColumns(
            {
                name: flag & F.col("customer_id").isNotNull()
                for name, flag in flags.items()
            }
        )
    return sales


def sales_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Return a cube of revenue, orders and exact distinct customers over year, category and store country."""
    star = StarSchema.open(spark, source)
    sales = star.attach(star.sales, DIM_PRODUCT, "category", spread_by=["sale_id"])
    sales = star.attach(sales, DIM_STORE, "country", spread_by=["sale_id"]).withColumn(
        "year", F.year("sale_date")
    )
    sales = sales.select(
        "customer_id",
        *CUBE_DIMENSIONS,
        to_cents("total_price").alias("cents"),
        F.expr("1L as order_count"),
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("cents", "order_count")]

    # Pre-aggregate hot customer keys to one row per cube cell. The saving would be negligible for other keys.
    is_hot = is_hot_key(star.sales, "customer_id")
    sales = sales.filter(~is_hot).union(
        sales.filter(is_hot).groupBy("customer_id", *CUBE_DIMENSIONS).agg(*sum_exprs)
    )
    customer_flags = {
        mask: _customer_flag_name(*compress(CUBE_DIMENSIONS, mask))
        for mask in product((True, False), repeat=len(CUBE_DIMENSIONS))
    }
    cells = _flag_distinct_customers(sales).groupBy(*CUBE_DIMENSIONS)
    cells = cells.agg(
        *sum_exprs, *[F.count_if(flag).alias(flag) for flag in customer_flags.values()]
    )

    grouping_flags = [f"by_{dim}" for dim in CUBE_DIMENSIONS]
    grouping_sets = [
        ", ".join([*map("{} as {}".format, mask, grouping_flags), f"{flag} as firsts"])
        for mask, flag in customer_flags.items()
    ]
    dimension_cols = [
        F.expr(f"if(by_{dim}, {dim}, null) as {dim}") for dim in CUBE_DIMENSIONS
    ]
    cube = cells.select("*", explode_structs(grouping_sets)).groupBy(
        *grouping_flags, *dimension_cols
    )
    cube = cube.agg(*sum_exprs, F.sum("firsts").alias("customer_count"))
    revenue = from_cents("cents").cast("double").alias("revenue")
    return cube.select(
        *grouping_flags, *CUBE_DIMENSIONS, revenue, "order_count", "customer_count"
    )
