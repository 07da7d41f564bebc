"""The six reporting data marts.

Each mart aggregates sales by its own keys before joining the dimensions, so the join sees one row
per store or product regardless of sales volume. A sale is included in a mart only if its foreign
keys match every dimension that the mart requires.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import exact_mean, money_sum
from tillstar.functions.text import full_name
from tillstar.operators.totals import rollup_aggregates, roll_up
from tillstar.plans.star import StarSchema
from tillstar.sources.locations import Source, read_table
from tillstar.tables import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_STORE,
    DIM_SUPPLIER,
    MONEY_TOTAL,
    REPORT_CUSTOMERS,
    REPORT_PRODUCTS,
    REPORT_QUALITY,
    REPORT_STORES,
    REPORT_SUPPLIERS,
    REPORT_TIME,
    Table,
)

PRODUCT_GROUP_EXPRS = (
    "name as product_name",
    "category",
    "rating as avg_rating",
    "reviews as total_reviews",
)
"""Grouping expressions of the product mart. Products that match on all of them share one row."""

LIST_PRICE_MEASURES = {"list_total": MONEY_TOTAL, "listed_orders": "bigint"}
"""Types of the list price measures: the sum of list prices and the count of sales with a non-null list price."""


def _products(star: StarSchema) -> DataFrame:
    product_totals = star.describe(
        star.totals("product_id"), DIM_PRODUCT, *map(F.expr, PRODUCT_GROUP_EXPRS)
    )
    return roll_up(product_totals, *REPORT_PRODUCTS.key)


def _customers(star: StarSchema) -> DataFrame:
    customers = star.describe(
        star.totals("customer_id"),
        DIM_CUSTOMER,
        full_name().alias("full_name"),
        "country",
    )
    return customers.withColumns(
        {
            "total_spent": F.col("revenue"),
            "avg_check": exact_mean("revenue", "priced_orders"),
        }
    )


def compute_monthly_metrics(totals: DataFrame) -> DataFrame:
    """Compute the time mart's metrics from sales totals by year and month."""
    return totals.withColumns(
        {
            "total_revenue": F.col("revenue"),
            "avg_order": exact_mean("revenue", "priced_orders"),
        }
    )


def _time(star: StarSchema) -> DataFrame:
    return compute_monthly_metrics(star.totals("year", "month"))


def _stores(star: StarSchema) -> DataFrame:
    stores = star.describe(
        star.totals("store_id"),
        DIM_STORE,
        F.expr("name as store_name"),
        "city",
        "country",
    )
    return stores.withColumn("avg_check", exact_mean("revenue", "priced_orders"))


def supplier_totals(star: StarSchema) -> DataFrame:
    """Aggregate sales totals and ``LIST_PRICE_MEASURES`` by supplier, excluding sales with no matching product."""
    priced_totals = star.attach(
        star.totals("supplier_id", "product_id"),
        DIM_PRODUCT,
        "price",
        spread_by=["supplier_id"],
    )
    return priced_totals.groupBy("supplier_id").agg(
        *rollup_aggregates(),
        money_sum(F.expr("price * order_count")).alias("list_total"),
        F.expr("sum(if(price is null, 0, order_count)) as listed_orders"),
    )


def supplier_figures(star: StarSchema, totals: DataFrame) -> DataFrame:
    """Compute the supplier mart's metrics from the output of ``supplier_totals``."""
    suppliers = totals.withColumn(
        "avg_product_price", exact_mean("list_total", "listed_orders")
    )
    return star.describe(
        suppliers.drop(*LIST_PRICE_MEASURES),
        DIM_SUPPLIER,
        F.expr("name as supplier_name"),
        "country",
    )


def _suppliers(star: StarSchema) -> DataFrame:
    return supplier_figures(star, supplier_totals(star))


def _quality(star: StarSchema) -> DataFrame:
    columns = (
        F.expr("name as product_name"),
        "category",
        "rating",
        F.expr("reviews as total_reviews"),
    )
    return star.describe(star.totals("product_id"), DIM_PRODUCT, *columns)


@dataclass(frozen=True, eq=False)
class Mart:
    """Definition of a data mart and how to build it from the star schema.

    Attributes:
        needs: the dimensions that a sale's foreign keys must match for the sale to be included.
        exact: builds the mart's rows with decimal monetary values, keeping all sales totals as extra columns.
        money: the column that sums to total revenue, if there is one.
    """

    table: Table
    needs: tuple[Table, ...]
    exact: Callable[[StarSchema], DataFrame]
    money: str | None

    @property
    def name(self) -> str:
        return self.table.name

    @property
    def amount(self) -> str:
        """The primary measure column: revenue, or units sold if the mart has no revenue column."""
        return self.money or "total_sold"

    @property
    def grain(self) -> tuple[str, ...]:
        """The grouping keys of the sales totals that the mart is built from."""
        return tuple(dimension.id for dimension in self.needs) or self.table.key

    def build(self, star: StarSchema) -> DataFrame:
        return self.table.conform(self.exact(star))

    def read(
        self, spark: SparkSession, source: Source, stored: bool = False
    ) -> DataFrame:
        """Build the mart from the star schema or, if ``stored``, read the persisted mart without scanning sales."""
        return (
            read_table(spark, source, self.table)
            if stored
            else self.build(StarSchema.open(spark, source))
        )


PRODUCTS = Mart(REPORT_PRODUCTS, (DIM_PRODUCT,), _products, "revenue")
CUSTOMERS = Mart(REPORT_CUSTOMERS, (DIM_CUSTOMER,), _customers, "total_spent")
TIME = Mart(REPORT_TIME, (), _time, "total_revenue")
STORES = Mart(REPORT_STORES, (DIM_STORE,), _stores, "revenue")
SUPPLIERS = Mart(REPORT_SUPPLIERS, (DIM_SUPPLIER, DIM_PRODUCT), _suppliers, "revenue")
QUALITY = Mart(REPORT_QUALITY, (DIM_PRODUCT,), _quality, None)

MARTS = (PRODUCTS, CUSTOMERS, TIME, STORES, SUPPLIERS, QUALITY)


def report_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return units sold and revenue by product name, category, rating and review count.

    The same product is sold under many ids, so these four columns act as its natural key. ``avg_rating``
    and ``total_reviews`` are therefore grouping columns, not aggregates.
    """
    return PRODUCTS.read(spark, source)


def report_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return total spend, average order value and order count for each customer with sales."""
    return CUSTOMERS.read(spark, source)


def report_time(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue, average order value and order count by month. Sales with a null date get their own row."""
    return TIME.read(spark, source)


def report_stores(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue, average order value and order count for each store with sales."""
    return STORES.read(spark, source)


def report_suppliers(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue, order count and order-weighted average list price for each supplier."""
    return SUPPLIERS.read(spark, source)


def report_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Return rating, review count and units sold for each product id with sales."""
    return QUALITY.read(spark, source)
