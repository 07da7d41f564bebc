"""Repeat purchase prediction using logistic regression on each customer's visit history."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.frames import explode_structs
from tillstar.plans.star import StarSchema
from tillstar.sources.locations import Source
from tillstar.sources.scratch import ScratchSpace, materialize
from tillstar.tables import DIM_CUSTOMER

LOOKBACK_DAYS = (90, 180, 365)

FEATURES = (
    "ln(days_watched)",
    "log1p(recency_days)",
    "log1p(tenure_days)",
    "ln(visits)",
    "ln(orders / visits)",
    # Recency relative to the customer's typical interval between visits.
    "log1p(recency_days * visits / (tenure_days - recency_days + 30))",
    *[f"log1p(visits_{days})" for days in LOOKBACK_DAYS],
)

REG_PARAM = 1e-3


def _build_customer_snapshots(
    visits: DataFrame, horizon: int, windows: list[int]
) -> DataFrame:
    """Build point-in-time customer features and labels at the cutoff and at the start of each training window."""
    snapshot_offsets = explode_structs(
        [
            f"true as at_cutoff, {horizon} as days_ago, {horizon} as days_watched",
            *[
                f"false as at_cutoff, {horizon + days} as days_ago, {days} as days_watched"
                for days in windows
            ],
        ]
    )
    age = F.datediff(visits.select(F.max("sale_date")).scalar(), "sale_date") - F.col(
        "days_ago"
    )
    history_filter = "filter (where age >= 0)"
    customers = (
        visits.select("*", snapshot_offsets)
        .withColumn("age", age)
        .groupBy("customer_id", "at_cutoff", "days_watched")
        .agg(
            F.expr(f"min(age) {history_filter} as recency_days"),
            F.expr(f"max(age) {history_filter} as tenure_days"),
            F.expr(f"count(*) {history_filter} as visits"),
            F.expr(f"sum(count) {history_filter} as orders"),
            *[
                F.expr(f"count_if(age between 0 and {days}) as visits_{days}")
                for days in LOOKBACK_DAYS
            ],
            F.expr("bool_or(age between -days_watched and -1) as bought_again"),
        )
    )
    return customers.filter("visits > 0").selectExpr(
        "customer_id",
        "at_cutoff",
        "recency_days",
        "bought_again",
        f"array({', '.join(FEATURES)}) as features",
    )


def _fit_probability_expr(training_df: DataFrame) -> Column:
    """Fit the model and return an expression that computes repeat purchase probability from ``features``."""
    total_count, positive_count = training_df.agg(
        F.count("*"), F.count_if("bought_again")
    ).first()
    if positive_count in (0, total_count):
        # Fall back to the smoothed base rate when the training set is empty or has only one class.
        return F.lit((positive_count + 1) / (total_count + 2))
    labelled = training_df.select(
        array_to_vector("features").alias("features"),
        F.expr("double(bought_again) as label"),
    )
    model = LogisticRegression(regParam=REG_PARAM, maxIter=50, tol=1e-5).fit(labelled)
    terms = [
        F.col("features")[index] * weight
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def repeat_purchase_model(
    spark: SparkSession, source: Source, horizon: int = 180, windows: int = 4
) -> DataFrame:
    """Return each customer's probability of buying again within ``horizon`` days, with the actual outcome.

    Customers are scored as of ``horizon`` days before the latest sale. Training windows end at that
    cutoff, so later sales cannot leak into a score. Window length is a feature, which lets the model
    predict over the full horizon from a history of any length.

    Args:
        windows: number of training windows. The first is as long as the horizon; each later one is half the previous.
    """
    star = StarSchema.open(spark, source)
    daily_orders = star.dated_sales.groupBy("customer_id", "sale_date").count()
    with ScratchSpace(spark) as scratch:
        # Each customer has at most one row per day here, so there are no hot keys.
        visits = scratch.keep(star.describe(daily_orders, DIM_CUSTOMER))
        snapshots = scratch.keep(
            _build_customer_snapshots(
                visits, horizon, [max(1, horizon >> i) for i in range(windows)]
            )
        )
        score = _fit_probability_expr(snapshots.filter("not at_cutoff")).alias("score")
        return materialize(
            snapshots.filter("at_cutoff").select(
                "customer_id", "recency_days", "bought_again", score
            )
        )
