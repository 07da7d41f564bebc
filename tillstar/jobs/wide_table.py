"""Build a denormalised sales table for ad hoc queries that the marts do not cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.text import full_name
from tillstar.plans.star import StarSchema
from tillstar.sources.locations import Source, Target, open_target
from tillstar.tables import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    DIM_STORE,
    DIM_SUPPLIER,
    MONEY,
    Table,
)

WIDE_SALES = Table(
    "wide_sales",
    {
        "sale_id": "bigint",
        "sale_date": "date",
        "quantity": "int",
        "total_price": MONEY,
        "customer_name": "string",
        "customer_country": "string",
        "seller_name": "string",
        "product_name": "string",
        "category": "string",
        "list_price": MONEY,
        "store_name": "string",
        "store_city": "string",
        "store_country": "string",
        "supplier_name": "string",
        "supplier_country": "string",
    },
    key=("sale_id",),
)


def flatten_star(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write and return every sale with the attributes of its five dimensions, for ad hoc analysis.

    The largest dimensions are joined first, so any shuffle they trigger happens while rows are still narrow.
    """
    warehouse = open_target(spark, target)
    star = StarSchema.open(spark, source)
    attributes = {
        DIM_CUSTOMER: [
            full_name().alias("customer_name"),
            F.col("country").alias("customer_country"),
        ],
        DIM_SELLER: [full_name().alias("seller_name")],
        DIM_PRODUCT: [
            F.col("name").alias("product_name"),
            "category",
            F.col("price").alias("list_price"),
        ],
        DIM_STORE: [
            F.col(name).alias(f"store_{name}") for name in ("name", "city", "country")
        ],
        DIM_SUPPLIER: [
            F.col(name).alias(f"supplier_{name}") for name in ("name", "country")
        ],
    }
    wide_sales = star.sales
    for dimension, columns in attributes.items():
        wide_sales = star.attach(
            wide_sales, dimension, *columns, spread_by=["sale_id"], how="left"
        )
    return warehouse.replace(WIDE_SALES, wide_sales)
