"""Additive sales totals. Every report pre-aggregates sales to these measures before any join.

Unlike averages, totals can be rolled up to a coarser grain and updated incrementally by adding or
subtracting other totals. The non-null counts distinguish a sum of zero from a sum with no input values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.measures import money_sum
from tillstar.tables import MONEY_TOTAL

MEASURES = {
    "order_count": "bigint",
    "revenue": MONEY_TOTAL,
    "priced_orders": "bigint",
    "total_sold": "bigint",
    "counted_orders": "bigint",
}


def sales_aggregates() -> list[Column]:
    """Return aggregate expressions that compute the measures from sales rows."""
    return [
        F.expr("count(*) as order_count"),
        money_sum("total_price").alias("revenue"),
        F.expr("count(total_price) as priced_orders"),
        F.expr("sum(quantity) as total_sold"),
        F.expr("count(quantity) as counted_orders"),
    ]


def _sum_measure(name: str) -> Column:
    return (
        money_sum(name).alias(name)
        if name == "revenue"
        else F.expr(f"sum({name}) as {name}")
    )


def rollup_aggregates() -> list[Column]:
    """Return aggregate expressions that roll up the measures from finer-grained totals."""
    return [_sum_measure(name) for name in MEASURES]


def aggregate_sales(sales: DataFrame, *keys: str | Column) -> DataFrame:
    return sales.groupBy(*keys).agg(*sales_aggregates())


def roll_up(totals: DataFrame, *keys: str | Column) -> DataFrame:
    return totals.groupBy(*keys).agg(*rollup_aggregates())


def add_year_month(sales: DataFrame) -> DataFrame:
    """Add the ``year`` and ``month`` of the sale."""
    return sales.selectExpr("*", "year(sale_date) as year", "month(sale_date) as month")


def negate_totals(totals: DataFrame) -> DataFrame:
    """Negate every measure, so that adding the result subtracts the original totals."""
    return totals.withColumns({name: F.expr(f"-{name}") for name in MEASURES})


def normalise_totals(totals: DataFrame) -> DataFrame:
    """After a subtraction, drop keys with no sales and reset sums with no input values to null."""
    return totals.filter("order_count > 0").withColumns(
        {
            "revenue": F.expr("if(priced_orders > 0, revenue, null)"),
            "total_sold": F.expr("if(counted_orders > 0, total_sold, null)"),
        }
    )


def grand_total(df: DataFrame, *columns: str) -> Column:
    """Return a scalar subquery with a struct of the columns' grand totals, for use in a projection of ``df``.

    Pass every measure that the projection selects. The subquery then needs the same shuffle as the
    outer query, so Spark reuses the exchange.
    """
    return df.select(F.struct(*map(_sum_measure, columns))).scalar()
