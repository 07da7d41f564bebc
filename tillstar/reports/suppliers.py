"""Supplier reports: top suppliers, average prices and sales by country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import exact_mean, safe_divide
from tillstar.operators.ranking import build_rank_order, top_n
from tillstar.operators.totals import grand_total, rollup_aggregates
from tillstar.plans.marts import SUPPLIERS
from tillstar.plans.star import StarSchema
from tillstar.sources.locations import Source
from tillstar.tables import DIM_PRODUCT, DIM_SUPPLIER


def top_suppliers(
    spark: SparkSession, source: Source, count: int = 5, stored_mart: bool = False
) -> DataFrame:
    """Return the top supplier mart rows by revenue."""
    mart = SUPPLIERS.read(spark, source, stored_mart).drop("avg_product_price")
    return top_n(mart, count, build_rank_order("revenue", "supplier_id"))


def supplier_avg_price(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average list price of each supplier's products.

    Each product counts once, whereas the supplier mart weights it by its number of sales.
    """
    star = StarSchema.open(spark, source)
    products = star.attach(
        star.totals("supplier_id", "product_id"),
        DIM_PRODUCT,
        "price",
        spread_by=["supplier_id"],
    )
    prices = products.groupBy("supplier_id").agg(
        F.count("*").alias("product_count"),
        exact_mean(F.sum("price"), F.count("price")).cast("double").alias("avg_price"),
    )
    enriched_df = star.describe(prices, DIM_SUPPLIER, "name")
    return enriched_df.selectExpr(
        "supplier_id", "name as supplier_name", "product_count", "avg_price"
    )


def sales_by_supplier_country(spark: SparkSession, source: Source) -> DataFrame:
    """Return supplier count, order count, revenue and revenue share by supplier country."""
    star = StarSchema.open(spark, source)
    suppliers = star.describe(star.totals("supplier_id"), DIM_SUPPLIER, "country")
    countries = suppliers.groupBy("country").agg(
        F.count("*").alias("supplier_count"), *rollup_aggregates()
    )
    total_revenue = grand_total(countries, "supplier_count", "order_count", "revenue")[
        "revenue"
    ]
    return countries.select(
        "country",
        "supplier_count",
        "order_count",
        F.col("revenue").cast("double"),
        safe_divide(F.col("revenue"), total_revenue).alias("share"),
    )
