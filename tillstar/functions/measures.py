"""Arithmetic on monetary amounts and counts. Amounts keep exact precision until final output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.tables import MONEY_TOTAL


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def as_money(amount: Column | str) -> Column:
    """Cast a number, such as a double from a stored mart, to an exact decimal amount."""
    return _column(amount).cast(MONEY_TOTAL)


def to_cents(amount: Column | str) -> Column:
    """Convert a decimal amount to bigint cents."""
    return (_column(amount) * 100).cast("bigint")


def from_cents(cents: Column | str) -> Column:
    return as_money(_column(cents) * F.expr("0.01BD"))


def money_sum(amount: Column | str) -> Column:
    """Sum decimal amounts exactly, for totals up to 9 * 10^16.

    Amounts are summed as bigint cents. A decimal sum's precision exceeds 64 bits, so Spark would
    deserialize and serialize it for every row, which can nearly double the cost of an aggregation.
    """
    return from_cents(F.sum(to_cents(amount)))


def exact_mean(total: Column | str, count: Column | str) -> Column:
    """Return ``total / count`` rounded to two decimals, half away from zero; null if the count is zero.

    ``round(avg(x), 2)`` rounds twice, first to six decimals, and can be off by a cent for groups of
    over 10,000 rows. This division keeps twenty decimals before rounding.
    """
    return F.round(F.try_divide(as_money(total), count), 2)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide without rounding, returning null if either operand is null or the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def null_to_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))
