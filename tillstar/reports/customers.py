"""Customer reports: top customers, country distribution, RFM scores and cohorts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import money_sum, safe_divide
from tillstar.operators.frames import explode_structs
from tillstar.operators.ranking import build_rank_order, add_running_totals, top_n
from tillstar.operators.totals import grand_total, aggregate_sales
from tillstar.plans.activity import customer_activity
from tillstar.plans.marts import CUSTOMERS
from tillstar.plans.star import StarSchema
from tillstar.sources.locations import Source
from tillstar.sources.scratch import ScratchSpace
from tillstar.tables import DIM_CUSTOMER, MONEY_TOTAL

SCORE_LEVELS = 5
SCORE_METRICS = {
    "recency_score": "-recency_days",
    "frequency_score": "order_count",
    "spend_score": "total_spent",
}
"""The metric expression for each score. Higher values are better."""


def top_customers(
    spark: SparkSession, source: Source, count: int = 10, stored_mart: bool = False
) -> DataFrame:
    """Return the top ``count`` customers by total spend."""
    mart = CUSTOMERS.read(spark, source, stored_mart).drop("avg_check")
    return top_n(mart, count, build_rank_order("total_spent", "customer_id"))


def customer_avg_check(
    spark: SparkSession, source: Source, stored_mart: bool = False
) -> DataFrame:
    """Return each customer's average order value and order count."""
    return CUSTOMERS.read(spark, source, stored_mart).select(
        "customer_id", "full_name", "avg_check", "order_count"
    )


def customers_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and share of customers by country, including customers with no sales."""
    customers = StarSchema.open(spark, source).table(DIM_CUSTOMER)
    country_counts = customers.groupBy("country").agg(
        F.count("*").alias("customer_count")
    )
    total = grand_total(country_counts, "customer_count")["customer_count"]
    return country_counts.withColumn(
        "share", safe_divide(F.col("customer_count"), total)
    )


def _build_score_exprs(activity: DataFrame) -> dict[str, Column]:
    """Build an expression for each score, using the minimum metric value of each level as its threshold.

    Thresholds are computed from a histogram of the values and applied as literals. Joining the histogram
    back would be heavily skewed, since most customers share a few order counts.
    """
    metric_values = activity.select(
        explode_structs(
            f"'{score}' as score, cast({metric} as {MONEY_TOTAL}) as value"
            for score, metric in SCORE_METRICS.items()
        )
    )
    with ScratchSpace(activity.sparkSession) as scratch:
        histogram = scratch.keep(metric_values.groupBy("score", "value").count())
        cumulative_counts = add_running_totals(
            histogram,
            [F.col("value")],
            {"up_to": F.col("count")},
            ["score"],
            scratch.keep,
        )
        levels = cumulative_counts.withColumn(
            "customers", activity.select(F.count("*")).scalar()
        ).withColumn(
            "level", F.expr(f"1 + {SCORE_LEVELS} * (up_to - count) div customers")
        )
        thresholds = (
            levels.groupBy("score", "level")
            .agg(F.min("value").alias("floor"))
            .collect()
        )

    score_exprs = dict.fromkeys(SCORE_METRICS, F.lit(1))
    for score, level, threshold in sorted(thresholds):
        score_exprs[score] = F.when(
            F.expr(SCORE_METRICS[score]) >= threshold, level
        ).otherwise(score_exprs[score])
    return score_exprs


def customer_rfm_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and spend.

    Scores are quintiles based on the fraction of customers with a strictly worse value, so ties get
    the same score.
    """
    activity = customer_activity(StarSchema.open(spark, source))
    return activity.withColumns(_build_score_exprs(activity)).withColumn(
        "total_spent", F.col("total_spent").cast("double")
    )


def customer_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly retention and revenue for customer cohorts defined by first purchase month."""
    star = StarSchema.open(spark, source)
    monthly_totals = aggregate_sales(
        star.dated_sales, "customer_id", F.trunc("sale_date", "month").alias("month")
    )
    # Both windows have one row per month, so partition size is bounded by the number of months.
    with_cohort = monthly_totals.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    cohorts = (
        star.describe(with_cohort, DIM_CUSTOMER)
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"),
            money_sum("revenue").cast("double").alias("revenue"),
        )
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
    )
    return cohorts.selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "active_customers / cohort_size as retention",
        "revenue",
    )
