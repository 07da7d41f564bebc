"""Upsert a staged load into an existing star schema, inserting new rows and replacing corrected ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstar.concurrency import map_concurrently, run_concurrently
from tillstar.jobs.journal import append_sales_journal
from tillstar.jobs.seeding import hold_to_rules, seed
from tillstar.jobs.star import INVALID_ID_ROWS, ORPHAN_SALES
from tillstar.operators.frames import union_with_label, union_all
from tillstar.operators.integrity import find_broken_references, require_unique_keys
from tillstar.operators.joins import matching, split_by_bitmap, split_anti_join
from tillstar.operators.survivors import deduplicate_mostly_unique
from tillstar.operators.upsert import KEPT, change_log, replace_files, upsert
from tillstar.plans.staged import (
    DEFAULT_RULES,
    LABEL_COLUMNS,
    StarRules,
    build_candidate_rows,
    get_invalid_id_rows,
)
from tillstar.sources.locations import Source, Target, open_source, open_target
from tillstar.sources.warehouse import WarehouseTransaction, Warehouse
from tillstar.tables import (
    CONTENT_KEYED_DIMENSIONS,
    DIMENSIONS,
    FACT_SALES,
    STAGING,
    STAR_TABLES,
    Table,
)


def merge_table(
    update: WarehouseTransaction, table: Table, df: DataFrame, **options
) -> None:
    """Upsert into a star table. Each key maps to one block, so only rewritten blocks need a uniqueness check."""
    rewritten_blocks = upsert(update, table, df, **options)
    if rewritten_blocks != []:
        require_unique_keys({table: update.read(table, rewritten_blocks)})
    if table is FACT_SALES:
        append_sales_journal(update)


def merge_staged(
    update: WarehouseTransaction,
    table: Table,
    staging: DataFrame,
    rules: StarRules,
    **options,
) -> None:
    """Run ``merge_table`` on the rows that ``star_table`` derives from staging."""
    df = build_candidate_rows(staging, table, rules).filter(f"{table.id} is not null")
    if table in CONTENT_KEYED_DIMENSIONS:
        # A few stores repeat across many rows, so hash-based deduplication is far cheaper than sorting.
        df = update.keep(df.distinct())
    merge_table(update, table, df, repeats=True, **options)


def find_missing_references(
    update: WarehouseTransaction, sales: DataFrame
) -> DataFrame:
    """Return ``sale_id`` and ``column_name`` for each unresolved foreign key, reading only the referenced blocks."""

    def read_referenced_blocks(dimension: Table) -> DataFrame:
        return update.read(
            dimension, update.blocks_of(dimension, sales.select(dimension.id).dropna())
        )

    return find_broken_references(
        sales,
        map_concurrently(update.spark, read_referenced_blocks, DIMENSIONS),
        ["sale_id"],
        update.keep,
    )


def _merge_with_orphans(
    update: WarehouseTransaction, sales: DataFrame, hold_new: bool
) -> None:
    """Retry quarantined sales along with the load. An incoming sale replaces an orphan with the same id."""
    orphans = update.read(ORPHAN_SALES)
    candidates = update.keep(
        sales.unionByName(orphans.join(sales, "sale_id", "left_anti"))
    )
    sales_to_check = (
        candidates
        if hold_new
        else update.keep(candidates.join(orphans, "sale_id", "left_semi"))
    )
    unresolved_ids = update.keep(
        find_missing_references(update, sales_to_check).select("sale_id")
    )
    update.write(ORPHAN_SALES, matching(candidates, unresolved_ids))
    merge_table(
        update,
        FACT_SALES,
        union_all(split_anti_join(candidates, unresolved_ids)),
        replacing=candidates.select("sale_id"),
    )


def merge_star_tables(
    update: WarehouseTransaction,
    staging: DataFrame,
    tables: Sequence[Table],
    rules: StarRules,
    hold_new: bool = False,
) -> None:
    """Upsert star tables and quarantine the load's rows with invalid ids, preserving those from other files.

    Sales quarantined in ``orphan_sales`` move to the fact table as soon as their foreign keys resolve.

    Args:
        hold_new: also quarantine incoming sales whose foreign keys do not resolve.
    """
    hold_to_rules(update, rules)
    file_ids = update.keep(staging.select("file_id").distinct())
    needs_orphan_check = FACT_SALES in tables and (
        hold_new or update.warehouse.has(ORPHAN_SALES)
    )
    concurrent_tables = [
        table for table in tables if not (needs_orphan_check and table is FACT_SALES)
    ]
    run_concurrently(
        update.spark,
        lambda: map_concurrently(
            update.spark,
            lambda table: merge_staged(update, table, staging, rules),
            concurrent_tables,
        ),
        lambda: replace_files(
            update, INVALID_ID_ROWS, get_invalid_id_rows(staging, rules), file_ids
        ),
    )
    if needs_orphan_check:
        sales = build_candidate_rows(staging, FACT_SALES, rules).filter(
            "sale_id is not null"
        )
        _merge_with_orphans(
            update, deduplicate_mostly_unique(sales, "sale_id", update.keep), hold_new
        )


def open_star(
    spark: SparkSession,
    source: Source,
    target: Target,
    tables: Sequence[Table] = STAR_TABLES,
) -> Warehouse:
    """Open the target. If it has none of ``tables``, seed them and their quarantine tables from the source."""
    warehouse = open_target(spark, target)
    quarantine_tables = (
        [INVALID_ID_ROWS, ORPHAN_SALES] if tables == STAR_TABLES else [INVALID_ID_ROWS]
    )
    seed(warehouse, open_source(spark, source), tables, quarantine_tables)
    return warehouse


def _merge(
    spark: SparkSession,
    source: Source,
    target: Target,
    tables: Sequence[Table],
    rules: StarRules,
) -> Warehouse:
    warehouse = open_star(spark, source, target, tables)
    with warehouse.update() as update:
        merge_star_tables(
            update, open_source(spark, source).read(STAGING), tables, rules
        )
    return warehouse


def _with_merge_actions(warehouse: Warehouse, table: Table) -> DataFrame:
    actions = warehouse.read(change_log(table)).select(table.id, "action")
    candidates, unmatched = split_by_bitmap(
        warehouse.read(table), actions.select(table.id)
    )
    # Force a sort-merge join: sorted ids and their few actions compress so well that Spark would broadcast millions.
    return union_all(
        [candidates.join(actions.hint("merge"), table.id, "left"), unmatched]
    ).fillna({"action": KEPT})


def merge_dimensions(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    rules: StarRules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert the staged customers, sellers, products, stores and suppliers into the stored dimensions.

    A target without dimensions is seeded from the source. Returns every key with its merge
    action; ``<dimension>_changes`` contains the rows before and after.
    """
    warehouse = _merge(spark, source, target, DIMENSIONS, rules)
    actions_by_table = {
        table.name: _with_merge_actions(warehouse, table).selectExpr(
            f"{table.id} as entity_id", "action", f"{LABEL_COLUMNS[table]} as label"
        )
        for table in DIMENSIONS
    }
    return union_with_label("table_name", actions_by_table)


def merge_fact_sales(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    rules: StarRules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert new, late-arriving and corrected staged sales into the stored fact table.

    The table is partitioned into blocks by sale id, so a sale with a corrected date still replaces its old row.
    A target without a fact table is seeded from the source. Returns every sale with its merge
    action. Foreign keys of new sales are not checked, as their dimension rows may arrive later.
    """
    return _with_merge_actions(
        _merge(spark, source, target, [FACT_SALES], rules), FACT_SALES
    )
