"""Regression of product sales volume on rating, controlling for review count and price."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.frames import create_literal_df
from tillstar.plans.star import StarSchema
from tillstar.sources.locations import Source
from tillstar.tables import DIM_PRODUCT

TERMS = {
    "rating": "double(rating)",
    "log_reviews": "log1p(reviews)",
    "log_price": "ln(price)",
}
RESPONSE = "log1p(greatest(total_sold, 0))"

COLLINEARITY_TOLERANCE = 1e-11
"""Terms are considered collinear if their correlation matrix has an eigenvalue below this threshold."""


def _solve_least_squares(moments: Row) -> tuple[list[float | None], float | None]:
    """Compute the intercept, slopes and R-squared from the means and covariances of the terms and the response."""
    num_terms = len(TERMS)
    if moments.products <= num_terms or not all(moments.varies[:num_terms]):
        return [None] * (num_terms + 1), None
    means = np.array(moments.means)
    covariance = np.array(moments.covariances).reshape(num_terms + 1, num_terms + 1)
    cov_xx = covariance[:num_terms, :num_terms]
    cov_xy = covariance[:num_terms, num_terms]
    stddevs = np.sqrt(np.diag(cov_xx))
    if (
        np.linalg.eigvalsh(cov_xx / np.outer(stddevs, stddevs))[0]
        < COLLINEARITY_TOLERANCE
    ):
        return [None] * (num_terms + 1), None
    slopes = np.linalg.solve(cov_xx, cov_xy)
    r_squared = (
        float(slopes @ cov_xy / covariance[num_terms, num_terms])
        if moments.varies[num_terms]
        else None
    )
    return [
        float(means[num_terms] - slopes @ means[:num_terms]),
        *slopes.tolist(),
    ], r_squared


def sales_volume_model(spark: SparkSession, source: Source) -> DataFrame:
    """Fit ln(1 + units sold) on rating, ln(1 + reviews) and ln(price) by least squares. Return one row per term.

    The fit needs only the means and covariances from a single aggregation over the products. Unlike a
    solver that always returns a result, these reveal when the fit is not unique; the coefficients are then null.
    """
    star = StarSchema.open(spark, source)
    products = star.describe(
        star.totals("product_id"), DIM_PRODUCT, "rating", "reviews", "price"
    )
    valid_products = products.filter(
        "rating is not null and reviews >= 0 and price > 0 and total_sold is not null"
    )
    variables = {**TERMS, "response": RESPONSE}
    moments = (
        valid_products.selectExpr(
            *[f"{expr} as {name}" for name, expr in variables.items()]
        )
        .agg(
            F.count("*").alias("products"),
            F.array(*[F.avg(name) for name in variables]).alias("means"),
            F.array(
                *[F.expr(f"min({name}) < max({name})") for name in variables]
            ).alias("varies"),
            F.array(*[F.covar_pop(x, y) for x in variables for y in variables]).alias(
                "covariances"
            ),
        )
        .first()
    )
    coefficients, r_squared = _solve_least_squares(moments)
    rows = [
        {
            "term": term,
            "coefficient": value,
            "product_count": moments.products,
            "r_squared": r_squared,
        }
        for term, value in zip(["intercept", *TERMS], coefficients)
    ]
    return create_literal_df(
        spark,
        rows,
        "term string, coefficient double, product_count bigint, r_squared double",
    )
