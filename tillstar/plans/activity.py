"""Recency, frequency and monetary value (RFM) metrics per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.measures import money_sum, null_to_zero
from tillstar.plans.star import StarSchema
from tillstar.sources.scratch import materialize
from tillstar.tables import DIM_CUSTOMER


def customer_activity(star: StarSchema) -> DataFrame:
    """Return ``recency_days``, ``order_count`` and exact ``total_spent`` for each known customer with dated sales.

    Recency is relative to the latest of these sales. The rows are materialized because scoring takes several passes.
    """
    customer_totals = star.dated_sales.groupBy("customer_id").agg(
        F.max("sale_date").alias("last_sale"),
        F.count("*").alias("order_count"),
        null_to_zero(money_sum("total_price")).alias("total_spent"),
    )
    known_customers = materialize(star.describe(customer_totals, DIM_CUSTOMER))
    recency = F.datediff(
        known_customers.select(F.max("last_sale")).scalar(), "last_sale"
    )
    return known_customers.select(
        "customer_id", recency.alias("recency_days"), "order_count", "total_spent"
    )
