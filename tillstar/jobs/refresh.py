"""Incrementally refresh the stored marts after a load, reading and rewriting only the affected blocks.

Alongside the marts, the warehouse stores additive sales totals at each mart's grain, including ids with
no dimension row. A load subtracts the sales it replaces from those totals and adds the new ones. Only the
mart rows whose totals or dimension rows changed are then recomputed. The star schema, totals and marts are
committed in one transaction, so an interrupted run cannot leave them inconsistent.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.concurrency import map_concurrently
from tillstar.jobs.marts import mart_figures
from tillstar.jobs.merge import merge_star_tables, open_star
from tillstar.operators.frames import union_with_label
from tillstar.operators.joins import is_broadcastable, matching, split_by_bitmap
from tillstar.operators.totals import (
    MEASURES,
    aggregate_sales,
    normalise_totals,
    add_year_month,
)
from tillstar.operators.upsert import (
    INSERTED,
    REMOVED,
    UPDATED,
    apply_changes,
    change_log,
    compare,
    effective_changes,
    versions,
)
from tillstar.plans.marts import (
    LIST_PRICE_MEASURES,
    MARTS,
    PRODUCTS,
    SUPPLIERS,
    Mart,
    supplier_figures,
    supplier_totals,
)
from tillstar.plans.staged import DEFAULT_RULES, StarRules
from tillstar.plans.star import StarSchema
from tillstar.sources.locations import Source, Target, read_table
from tillstar.sources.warehouse import Blocks, WarehouseTransaction, Warehouse
from tillstar.tables import (
    DIM_SUPPLIER,
    DIMENSIONS,
    FACT_SALES,
    STAGING,
    STAR_TABLES,
    Table,
)


def _totals_table(mart: Mart) -> Table:
    key_columns = {name: FACT_SALES.types.get(name, "int") for name in mart.grain}
    block = next((dimension.block for dimension in mart.needs if dimension.block), None)
    layout = {"block": block} if block else {"order": mart.grain}
    return Table(
        f"totals_by_{'_'.join(mart.grain)}",
        key_columns | MEASURES,
        key=mart.grain,
        **layout,
    )


TOTALS = {mart.grain: _totals_table(mart) for mart in MARTS}


@dataclass(frozen=True)
class _Rollup:
    """A second-level aggregate for a mart whose rows span many products, so that a load can skip unchanged products.

    Attributes:
        of: computes the rollup from a star schema, or from a subset of its totals.
        figures: builds the mart's rows from the rollup.
    """

    table: Table
    of: Callable[[StarSchema], DataFrame]
    figures: Callable[[StarSchema, DataFrame], DataFrame]


_PRODUCT_GROUP_COLUMNS = {
    name: PRODUCTS.table.types[name] for name in PRODUCTS.table.order
}
_PRODUCT_GROUP_ROLLUP = Table(
    "sums_by_product_group",
    _PRODUCT_GROUP_COLUMNS | MEASURES,
    key=tuple(_PRODUCT_GROUP_COLUMNS),
    order=tuple(_PRODUCT_GROUP_COLUMNS),
)
_SUPPLIER_ROLLUP = Table(
    "sums_by_supplier",
    {"supplier_id": "bigint"} | MEASURES | LIST_PRICE_MEASURES,
    key=DIM_SUPPLIER.key,
    order=DIM_SUPPLIER.key,
)
_ROLLUPS = {
    PRODUCTS: _Rollup(
        _PRODUCT_GROUP_ROLLUP, PRODUCTS.exact, lambda star, rollup_df: rollup_df
    ),
    SUPPLIERS: _Rollup(_SUPPLIER_ROLLUP, supplier_totals, supplier_figures),
}

DERIVED_TABLES = (
    *TOTALS.values(),
    _PRODUCT_GROUP_ROLLUP,
    _SUPPLIER_ROLLUP,
    *[mart.table for mart in MARTS],
)
"""The tables that are kept in sync with the star schema."""


@dataclass(frozen=True)
class _PrunedSource:
    """A table source that reads only the selected blocks of each table.

    Dimensions too large to broadcast are also prefiltered to rows that are in ``ids`` and have ``totals``.
    The bitmap filter may return a few false positives.
    """

    read_blocks: Callable[[Table, Blocks], DataFrame]
    blocks: Mapping[Table, Blocks]
    totals: Table
    ids: DataFrame

    def read(self, table: Table) -> DataFrame:
        df = self.read_blocks(table, self.blocks[table])
        if is_broadcastable(df):
            return df
        referenced_ids, _ = split_by_bitmap(
            self.read_blocks(self.totals, self.blocks[self.totals]).select(table.id),
            self.ids,
        )
        return split_by_bitmap(df, referenced_ids)[0]


def _get_dependent_marts(totals: Table) -> list[Mart]:
    return [mart for mart in MARTS if mart.grain == totals.key]


def _compute_totals(sales: DataFrame, table: Table) -> DataFrame:
    foreign_keys = [name for name in table.key if name in FACT_SALES.columns]
    return aggregate_sales(
        add_year_month(sales.dropna(subset=foreign_keys) if foreign_keys else sales),
        *table.key,
    )


def rebuild_if_stale(warehouse: Warehouse) -> None:
    """Fully rebuild the totals and marts if any is missing, or if another job has written a star or derived table."""
    stamps = warehouse.stamps()
    distinct_stamps = {
        stamps.get(table.name) if warehouse.has(table) else None
        for table in (*STAR_TABLES, *DERIVED_TABLES)
    }
    if len(distinct_stamps) == 1 and None not in distinct_stamps:
        return
    with warehouse.update() as update:
        sales = warehouse.read(FACT_SALES)

        def build_mart(mart: Mart, star: StarSchema) -> None:
            if rollup := _ROLLUPS.get(mart):
                update.write(rollup.table, rollup.of(star))
            update.write(
                mart.table,
                (
                    rollup.figures(star, update.read(rollup.table))
                    if rollup
                    else mart.build(star)
                ),
            )

        def build_totals_and_marts(totals: Table) -> None:
            update.write(totals, _compute_totals(sales, totals))
            star = StarSchema(update, update.read(totals))
            map_concurrently(
                update.spark,
                lambda mart: build_mart(mart, star),
                _get_dependent_marts(totals),
            )

        map_concurrently(warehouse.spark, build_totals_and_marts, TOTALS.values())
        update.vouch_for(STAR_TABLES)


def _sum_by_key(table: Table, df: DataFrame) -> DataFrame:
    return df.groupBy(*table.key).agg(
        *[F.sum(name).alias(name) for name in table.attributes]
    )


def _apply_totals_delta(
    update: WarehouseTransaction, table: Table, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Subtract ``before`` from a stored totals table, add ``after``, and return the affected keys."""
    reversals = table.conform(before).withColumns(
        {name: -F.col(name) for name in table.attributes}
    )
    delta = update.keep(table.conform(after).union(reversals))
    blocks = update.blocks_of(table, delta)
    stored = update.read(table, blocks)
    if table.block and not is_broadcastable(stored.union(delta)):
        # Only keys on both sides need aggregating. Reversals always match a stored key, so any other key has one row.
        stored_overlap, stored_only = split_by_bitmap(stored, delta.select(*table.key))
        delta_overlap, delta_only = split_by_bitmap(delta, stored.select(*table.key))
        update.rewrite(
            table,
            stored_only,
            normalise_totals(
                _sum_by_key(table, stored_overlap.union(delta_overlap)).unionByName(
                    delta_only
                )
            ),
            blocks,
        )
    else:
        update.write(
            table, normalise_totals(_sum_by_key(table, stored.union(delta))), blocks
        )
    return delta.select(*table.key)


def _filter_by_ids(totals: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join like ``matching``, but on a non-null id, so that the dimension join can reuse the shuffle."""
    return (totals if is_broadcastable(ids) else split_by_bitmap(totals, ids)[0]).join(
        ids, ids.columns, "left_semi"
    )


def _get_affected_totals(
    update: WarehouseTransaction, totals: Table, affected_keys: DataFrame
) -> list[tuple[StarSchema, DataFrame]]:
    """Return (pruned star, totals) before and after the update, for keys whose totals or dimension row changed."""
    dimensions = [
        dimension for dimension in DIMENSIONS if dimension.id == totals.key[-1]
    ]
    for dimension in dimensions:
        affected_keys = affected_keys.select(dimension.id).union(
            effective_changes(update, dimension).select(dimension.id)
        )
    blocks = {
        table: update.blocks_of(table, affected_keys) for table in (totals, *dimensions)
    }
    semi_join = _filter_by_ids if dimensions else matching
    totals_by_reader = {
        read: semi_join(read(totals, blocks[totals]), affected_keys)
        for read in (update.read_published, update.read)
    }
    return [
        (StarSchema(_PrunedSource(read, blocks, totals, affected_keys), df), df)
        for read, df in totals_by_reader.items()
    ]


def _refresh_mart(
    update: WarehouseTransaction, mart: Mart, star_versions: list[StarSchema]
) -> None:
    """Compute the affected mart rows before and after the update, and apply the diff."""
    if rollup := _ROLLUPS.get(mart):
        affected_keys = _apply_totals_delta(
            update, rollup.table, *map(rollup.of, star_versions)
        )
        mart_versions = [
            rollup.figures(*version)
            for version in _get_affected_totals(update, rollup.table, affected_keys)
        ]
    else:
        mart_versions = map(mart.build, star_versions)
    apply_changes(update, mart.table, compare(mart.table, *mart_versions, "full"))


def follow_changes(update: WarehouseTransaction) -> None:
    """Propagate the transaction's logged changes from all six star tables to the marts.

    The marts must have been up to date before the transaction.
    """

    def refresh_totals_and_marts(totals: Table) -> None:
        affected_keys = _apply_totals_delta(
            update,
            totals,
            *(_compute_totals(sales, totals) for sales in versions(update, FACT_SALES)),
        )
        star_versions = [
            star for star, _ in _get_affected_totals(update, totals, affected_keys)
        ]
        map_concurrently(
            update.spark,
            lambda mart: _refresh_mart(update, mart, star_versions),
            _get_dependent_marts(totals),
        )

    map_concurrently(update.spark, refresh_totals_and_marts, TOTALS.values())
    update.vouch_for((*STAR_TABLES, *DERIVED_TABLES))


def _build_refresh_report(warehouse: Warehouse) -> DataFrame:
    actions = {"added_rows": INSERTED, "removed_rows": REMOVED, "changed_rows": UPDATED}
    change_logs = union_with_label(
        "mart",
        {
            mart.name: warehouse.read(change_log(mart.table)).select("action")
            for mart in MARTS
        },
    )
    count_exprs = [
        F.count_if(F.col("action") == action).alias(name)
        for name, action in actions.items()
    ]
    change_counts = change_logs.groupBy("mart").agg(*count_exprs)
    metrics = union_with_label(
        "mart", {mart.name: mart_figures(warehouse, mart) for mart in MARTS}
    )
    return (
        metrics.join(change_counts, "mart", "left")
        .fillna(0, list(actions))
        .selectExpr(
            "mart",
            *actions,
            "row_count - added_rows - changed_rows as same_rows",
            "revenue",
        )
    )


def refresh_marts(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    rules: StarRules = DEFAULT_RULES,
) -> DataFrame:
    """Merge the staged load into the star schema and incrementally refresh the marts to match a full rebuild.

    A target without a star schema is seeded from the source. Quarantined orphan sales are released
    if the load contains their dimension rows. Returns the number of added, removed, changed and
    unchanged rows for each mart; ``<mart>_changes`` contains the row-level changes.
    """
    warehouse = open_star(spark, source, target)
    rebuild_if_stale(warehouse)
    with warehouse.update() as update:
        merge_star_tables(
            update, read_table(spark, source, STAGING), STAR_TABLES, rules
        )
        follow_changes(update)
    return _build_refresh_report(warehouse)
