"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.plans.activity import customer_activity
from tillstar.plans.star import StarSchema
from tillstar.sources.locations import Source

FEATURES = ("recency_days", "order_count", "total_spent")


def _standardise_features(activity: DataFrame) -> list[Column] | None:
    """Log-transform the features and scale to zero mean and unit variance. Return None if there are no customers."""
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))) for name in FEATURES
    ]
    stats = activity.agg(
        *[
            F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x))
            for x in log_features
        ]
    ).first()
    if stats[0][0] is None:
        return None
    return [
        (x - mean) / stddev if has_variance else F.lit(0.0)
        for x, (mean, stddev, has_variance) in zip(log_features, stats)
    ]


def _assign_nearest_centroid(
    features: list[Column], centroids: list[list[float]]
) -> Column:
    distances = [
        F.struct(
            sum((x - c) ** 2 for x, c in zip(features, centroid)).alias("distance"),
            F.lit(segment_id).alias("segment"),
        )
        for segment_id, centroid in enumerate(centroids)
    ]
    return F.array_min(F.array(*distances))["segment"]


def customer_segments(
    spark: SparkSession, source: Source, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each customer to the nearest k-means segment, with segments numbered from low to high spend.

    Features are transformed with ln(1 + x) and standardised, so that no feature dominates because of
    its scale and a few high-spending outliers do not form their own segments.
    """
    activity = customer_activity(StarSchema.open(spark, source))
    result = activity.withColumn("total_spent", F.col("total_spent").cast("double"))
    features = _standardise_features(activity)
    if features is None:
        return result.withColumn("segment", F.lit(0))

    # Collapse customers with identical features into one weighted training row.
    training_df = (
        activity.groupBy(*FEATURES)
        .count()
        .select(array_to_vector(F.array(*features)).alias("features"), "count")
    )
    model = KMeans(k=segments, weightCol="count", maxIter=100, tol=2e-3, seed=seed).fit(
        training_df
    )
    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()),
        key=lambda centroid: centroid[::-1],
    )
    return result.withColumn("segment", _assign_nearest_centroid(features, centroids))
