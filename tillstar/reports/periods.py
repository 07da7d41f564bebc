"""Time-based sales reports: trends, period-over-period comparisons and seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import exact_mean, money_sum, null_to_zero, safe_divide
from tillstar.operators.frames import union_with_label
from tillstar.operators.totals import rollup_aggregates, aggregate_sales
from tillstar.plans.star import ALL_TIME, Period, StarSchema
from tillstar.sources.locations import Source
from tillstar.sources.scratch import materialize
from tillstar.tables import DIM_PRODUCT, DIM_STORE, DIM_SUPPLIER

MONTH_NUMBER = "year(sale_date) * 12 + month(sale_date) - 1"
"""Month index counted from year 0, so subtracting two values gives the number of calendar months between them."""

PERIOD_LAG_MONTHS = {"month": 1, "year": 12}


def sales_trend(
    spark: SparkSession, source: Source, period: Period = ALL_TIME
) -> DataFrame:
    """Roll up revenue, units and orders by month, year and total. ``level`` distinguishes subtotals from null dates."""
    level = F.expr(
        "element_at(map(0, 'month', 1, 'year', 3, 'total'), int(grouping_id())) as level"
    )
    trend = (
        StarSchema.open(spark, source, period)
        .totals("year", "month")
        .rollup("year", "month")
        .agg(level, *rollup_aggregates())
    )
    return trend.selectExpr(
        "level",
        "year",
        "month",
        "double(revenue) as revenue",
        "total_sold",
        "order_count",
    )


def revenue_period_compare(
    spark: SparkSession, source: Source, period: Period = ALL_TIME
) -> DataFrame:
    """Return monthly revenue with month-over-month and year-over-year changes.

    A comparison month with no sales yields nulls; there is no fallback to an earlier month.
    """
    monthly_totals = aggregate_sales(
        StarSchema.open(spark, source, period).dated_sales,
        F.expr(f"{MONTH_NUMBER} as number"),
    )
    # Replicate each row per lag so it is grouped with its own month and the later months compared against it.
    exploded = monthly_totals.withColumn(
        "distance", F.explode(F.lit([0, *PERIOD_LAG_MONTHS.values()]))
    )
    with_lags = exploded.groupBy(F.expr("number + distance as number")).agg(
        F.expr("min(distance) = 0 as has_sales"),
        F.expr("max(if(distance = 0, revenue, null)) as revenue"),
        *[
            F.expr(f"max(if(distance = {lag}, revenue, null)) as {name}_ago")
            for name, lag in PERIOD_LAG_MONTHS.items()
        ],
    )
    columns = [
        *map(
            F.expr,
            [
                "int(number div 12) as year",
                "number % 12 + 1 as month",
                "double(revenue) as revenue",
            ],
        )
    ]
    for name in PERIOD_LAG_MONTHS:
        prev_revenue = F.col(f"{name}_ago")
        change = F.col("revenue") - prev_revenue
        columns += [
            prev_revenue.cast("double").alias(f"prev_{name}_revenue"),
            change.cast("double").alias(f"{name}_change"),
            safe_divide(change * 100, F.abs(prev_revenue)).alias(f"{name}_change_pct"),
        ]
    return with_lags.filter("has_sales").select(*columns)


def compare_chosen_periods(
    spark: SparkSession,
    source: Source,
    base: Period = Period("2021-11-15", "2022-02-14"),
    current: Period = Period("2022-11-15", "2023-02-14"),
) -> DataFrame:
    """Compare orders and revenue between two periods, in total and by category, store and supplier.

    The periods may overlap or differ in length; a sale counts in every period containing its date. A null or
    unmatched foreign key excludes a sale from that level only. The defaults are two winter seasons.
    """
    star = StarSchema.open(spark, source)
    periods = {"base": base, "current": current}
    sales = star.dated_sales.filter(base.holds_sale | current.holds_sale)
    measures = {
        f"{name}_orders": F.count_if(period.holds_sale)
        for name, period in periods.items()
    } | {
        f"{name}_revenue": null_to_zero(
            money_sum(F.when(period.holds_sale, F.col("total_price")))
        )
        for name, period in periods.items()
    }

    def aggregate_by(*keys: str) -> DataFrame:
        return sales.groupBy(*keys).agg(
            *[measure.alias(name) for name, measure in measures.items()]
        )

    product_totals = star.describe(
        aggregate_by("product_id"), DIM_PRODUCT, F.expr("category as label")
    )
    levels = {
        "total": aggregate_by(),
        "category": product_totals.groupBy("label").agg(
            *[F.sum(name).alias(name) for name in measures]
        ),
    }
    for dimension in (DIM_STORE, DIM_SUPPLIER):
        labeled_totals = star.describe(
            aggregate_by(dimension.id), dimension, F.expr("name as label")
        )
        levels[dimension.entity] = labeled_totals.withColumnRenamed(
            dimension.id, "entity_id"
        )
    change = F.col("current_revenue") - F.col("base_revenue")
    return union_with_label("level", levels).select(
        *("level", "entity_id", "label", "base_orders", "current_orders"),
        *[F.col(f"{name}_revenue").cast("double") for name in periods],
        change.cast("double").alias("revenue_change"),
        safe_divide(change * 100, F.abs("base_revenue")).alias("change_pct"),
    )


def order_size_by_month(
    spark: SparkSession, source: Source, period: Period = ALL_TIME
) -> DataFrame:
    """Return average units per order and average order value by month."""
    monthly_totals = StarSchema.open(spark, source, period).totals("year", "month")
    return monthly_totals.select(
        "year",
        "month",
        "order_count",
        exact_mean("total_sold", "counted_orders").cast("double").alias("avg_units"),
        exact_mean("revenue", "priced_orders").cast("double").alias("avg_order"),
    )


def compute_monthly_category_revenue(star: StarSchema) -> DataFrame:
    """Compute and materialize decimal ``revenue`` by ``category`` and month ``number``, for months with sales."""
    monthly_totals = aggregate_sales(
        star.dated_sales, "product_id", F.expr(f"{MONTH_NUMBER} as number")
    )
    with_category = star.attach(
        monthly_totals, DIM_PRODUCT, "category", spread_by=["number"]
    )
    return materialize(
        with_category.groupBy("category", "number").agg(
            null_to_zero(money_sum("revenue")).alias("revenue")
        )
    )


def category_seasonality(
    spark: SparkSession, source: Source, period: Period = ALL_TIME
) -> DataFrame:
    """Return each category's mean revenue by calendar month and its seasonal index (ratio to the all-month mean).

    A month with no sales in any category is treated as missing data, not as zero revenue.
    """
    monthly_revenue = compute_monthly_category_revenue(
        StarSchema.open(spark, source, period)
    ).withColumn("month", F.expr("number % 12 + 1"))
    period_counts = monthly_revenue.groupBy("month").agg(
        F.count_distinct("number").alias("period_count")
    )
    # Both collected lists are bounded at one entry per calendar month.
    calendar = period_counts.select(
        F.collect_list(F.struct("month", "period_count"))
    ).scalar()
    category_revenue = (
        monthly_revenue.groupBy("category", "month")
        .agg(money_sum("revenue").alias("revenue"))
        .groupBy("category")
        .agg(
            F.expr("map_from_entries(collect_list((month, revenue))) as revenues"),
            F.expr("sum(revenue) as total"),
        )
    )
    category_months = category_revenue.withColumn("calendar", calendar).selectExpr(
        "*",
        "aggregate(calendar.period_count, 0L, (sum, count) -> sum + count) as periods",
        "inline(calendar)",
    )
    avg_revenue = safe_divide(
        null_to_zero(F.expr("try_element_at(revenues, month)")), F.col("period_count")
    )
    seasonal_index = safe_divide(
        avg_revenue, safe_divide(F.col("total"), F.col("periods"))
    )
    return category_months.select(
        "category",
        "month",
        "period_count",
        avg_revenue.alias("avg_revenue"),
        seasonal_index.alias("seasonal_index"),
    )
