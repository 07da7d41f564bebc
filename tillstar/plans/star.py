"""Read access to the star schema for downstream marts and reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.operators.totals import MEASURES, roll_up, aggregate_sales, add_year_month
from tillstar.sources.locations import Source, TableSource, open_source
from tillstar.tables import FACT_SALES, Table


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``since`` to ``until``, in ISO format (2024-01-31). Both bounds are optional."""

    since: str | None = None
    until: str | None = None

    def __post_init__(self) -> None:
        start_date, end_date = (
            date.fromisoformat(str(bound))
            for bound in (self.since or date.min, self.until or date.max)
        )
        if end_date < start_date:
            raise ValueError(
                f"the period from {self.since} to {self.until} ends before it starts"
            )

    @property
    def holds_sale(self) -> Column:
        """A predicate for sales within the period. A null date matches only if neither bound is set."""
        sale_date = F.col("sale_date")
        start_condition = (
            sale_date >= F.lit(self.since).cast("date") if self.since else F.lit(True)
        )
        return (
            start_condition & (sale_date <= F.lit(self.until).cast("date"))
            if self.until
            else start_condition
        )


ALL_TIME = Period()


class StarSchema:
    """The sales fact table and its five dimensions. DataFrames are reused, so each table's files are listed once.

    Args:
        stored_totals: pre-aggregated totals to use instead of the fact table. Must contain every requested key.
    """

    def __init__(self, source: TableSource, stored_totals: DataFrame | None = None):
        self.source = source
        self._stored_totals = stored_totals
        self._tables: dict[Table, DataFrame] = {}

    @classmethod
    def open(
        cls, spark: SparkSession, source: Source, period: Period = ALL_TIME
    ) -> StarSchema:
        """Open the source's star schema with sales filtered to ``period``. The filter is pushed down to the scan."""
        star = cls(open_source(spark, source))
        if period != ALL_TIME:
            star._tables[FACT_SALES] = star.sales.filter(period.holds_sale)
        return star

    def table(self, table: Table) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = self.source.read(table)
        return self._tables[table]

    @property
    def sales(self) -> DataFrame:
        return self.table(FACT_SALES)

    @property
    def dated_sales(self) -> DataFrame:
        return self.sales.filter("sale_date is not null")

    def totals(self, *keys: str) -> DataFrame:
        """Aggregate sales by the given keys, which may be fact table columns, ``year`` or ``month``."""
        if self._stored_totals is None:
            return aggregate_sales(add_year_month(self.sales), *keys)
        if set(self._stored_totals.columns) == {*keys, *MEASURES}:
            return self._stored_totals
        return roll_up(self._stored_totals, *keys)

    def describe(
        self,
        df: DataFrame,
        dimension: Table,
        *columns: str | Column,
        how: str = "inner",
    ) -> DataFrame:
        """Join dimension columns to a DataFrame with bounded rows per id. Drops null and unmatched ids by default."""
        return df.join(
            self.table(dimension).select(dimension.id, *columns), dimension.id, how
        )

    def attach(
        self,
        df: DataFrame,
        dimension: Table,
        *columns: str | Column,
        spread_by: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join dimension columns like ``describe``, but handle skewed join keys. See ``lookup_join``.

        Hot keys are detected from one column of the underlying table, which is cheaper than evaluating ``df``.
        """
        dimension_df = self.table(dimension).select(dimension.id, *columns)
        base_df = self.sales if self._stored_totals is None else self._stored_totals
        return lookup_join(
            df, dimension_df, [dimension.id], spread_by, how, hot_in=base_df
        )
