"""Readmit orphan sales to a stored star schema or delete loaded files from it, keeping the marts in sync."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.audits.layers import LAYERS, rows_and_revenue
from tillstar.concurrency import map_concurrently
from tillstar.jobs.merge import (
    merge_table,
    merge_star_tables,
    find_missing_references,
    open_star,
)
from tillstar.jobs.refresh import rebuild_if_stale, follow_changes
from tillstar.jobs.seeding import hold_to_rules
from tillstar.jobs.star import INVALID_ID_ROWS, ORPHAN_SALES
from tillstar.operators.frames import union_with_label, create_literal_df, union_all
from tillstar.operators.integrity import require_no_violations
from tillstar.operators.joins import matching, bitmap_prefilter
from tillstar.operators.upsert import change_log, replace_files
from tillstar.plans.staged import DEFAULT_RULES, StarRules
from tillstar.sources.locations import Source, Target, read_table
from tillstar.sources.warehouse import WarehouseTransaction, Warehouse
from tillstar.tables import (
    DIMENSIONS,
    FACT_SALES,
    FILE_KEYED_DIMENSIONS,
    ID_SPAN,
    MONEY,
    STAGING,
    STAR_TABLES,
    Table,
)

ORPHAN_REVIEW = Table(
    "orphan_review",
    {
        "sale_id": "bigint",
        "status": "string",
        "missing_columns": "string",
        "sale_date": "date",
        "total_price": MONEY,
    },
    key=("sale_id",),
)


def _init_orphan_table(warehouse: Warehouse) -> None:
    """Create the orphan table and move the existing sales with unresolved foreign keys into it."""
    with warehouse.update() as update:
        sales = warehouse.read(FACT_SALES)
        orphan_ids = update.keep(
            find_missing_references(update, sales).select("sale_id")
        )
        update.write(ORPHAN_SALES, matching(sales, orphan_ids))
        merge_table(update, FACT_SALES, sales.limit(0), replacing=orphan_ids)


def _write_orphan_review(update: WarehouseTransaction) -> None:
    """Write the status of each current or just-released orphan sale, and verify that it is in exactly one table."""
    before = update.read_published(ORPHAN_SALES)
    after = update.read(ORPHAN_SALES)
    ids = update.keep(before.union(after).select("sale_id").distinct())
    sales = after.union(
        matching(update.read(FACT_SALES, update.blocks_of(FACT_SALES, ids)), ids)
    )
    name_exprs = [
        f"max(if(column_name = '{dimension.id}', column_name, null))"
        for dimension in DIMENSIONS
    ]
    missing_refs = find_missing_references(update, after).groupBy("sale_id")
    missing_refs = missing_refs.agg(
        F.expr(f"concat_ws(',', {', '.join(name_exprs)}) as missing_columns")
    )
    status_expr = "case when missing_columns is null then 'released' when was_held then 'still_held' else 'newly_held' end"
    review = sales.join(missing_refs, "sale_id", "left").join(
        before.selectExpr("sale_id", "true as was_held"), "sale_id", "left"
    )
    update.write(ORPHAN_REVIEW, review.withColumn("status", F.expr(status_expr)))
    counts_by_sale = (
        ids.join(update.read(ORPHAN_REVIEW), "sale_id", "left")
        .groupBy("sale_id")
        .agg(F.expr("count(status) as n"))
    )
    require_no_violations(
        counts_by_sale.filter("n != 1"),
        "sales are not in exactly one of the fact table and the orphans",
    )


def readmit_orphan_sales(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    rules: StarRules = DEFAULT_RULES,
) -> DataFrame:
    """Merge the staged load so that the fact table and the marts contain only sales whose foreign keys resolve.

    Other sales are quarantined in ``orphan_sales``, with those of earlier loads, until their dimension
    rows arrive. A target without a star schema is seeded from the source. Returns each sale that was or is
    quarantined as ``released``, ``newly_held`` or ``still_held``, with its currently unresolved foreign keys.
    """
    warehouse = open_star(spark, source, target)
    if not warehouse.has(ORPHAN_SALES):
        _init_orphan_table(warehouse)
    rebuild_if_stale(warehouse)
    with warehouse.update() as update:
        merge_star_tables(
            update,
            read_table(spark, source, STAGING),
            STAR_TABLES,
            rules,
            hold_new=True,
        )
        map_concurrently(
            spark, lambda step: step(update), (follow_changes, _write_orphan_review)
        )
    return warehouse.read(ORPHAN_REVIEW)


def _get_block_probe_ids(files: DataFrame, span: int) -> DataFrame:
    """Return ids that cover every block in each file's id range: the first, the last and one every ``ID_SPAN``."""
    ids = files.selectExpr(
        "file_id",
        f"explode(array_append(sequence(1L, {span}L, {ID_SPAN}L), {span}L)) as id",
    )
    global_id_expr = f"cast(file_id as decimal(19)) * {span} + id"
    return ids.selectExpr(
        f"cast(greatest({-(2**63)}BD, least({2**63 - 1}BD, {global_id_expr})) as bigint) as id"
    )


def _read_rows_from_files(
    update: WarehouseTransaction, table: Table, files: DataFrame, span: int
) -> DataFrame:
    """Return the stored rows whose id falls in the id range of one of the files."""
    df = update.read(
        table, update.blocks_of(table, _get_block_probe_ids(files, span).toDF(table.id))
    )
    file_id = F.expr(f"{table.id} div {span} - if({table.id} % {span} > 0, 0, 1)")
    return matching(df.withColumn("file_id", file_id), files).drop("file_id")


def _delete_rows_from_files(
    update: WarehouseTransaction, files: DataFrame, span: int
) -> None:
    deleted_sales = update.keep(
        union_all(
            _read_rows_from_files(update, table, files, span)
            for table in (FACT_SALES, ORPHAN_SALES)
        )
    )
    merge_table(
        update,
        FACT_SALES,
        deleted_sales.limit(0),
        replacing=deleted_sales.select("sale_id"),
    )
    if update.warehouse.has(ORPHAN_SALES):
        update.write(
            ORPHAN_SALES,
            update.read(ORPHAN_SALES).join(deleted_sales, "sale_id", "left_anti"),
        )
    if update.warehouse.has(INVALID_ID_ROWS):
        replace_files(
            update, INVALID_ID_ROWS, update.read(INVALID_ID_ROWS).limit(0), files
        )
    remaining_sales = update.read(FACT_SALES).union(update.read(ORPHAN_SALES))

    def delete_unreferenced_rows(dimension: Table) -> None:
        candidates = (
            _read_rows_from_files(update, dimension, files, span)
            if dimension in FILE_KEYED_DIMENSIONS
            else deleted_sales
        )
        ids = update.keep(candidates.select(dimension.id).dropna().distinct())
        unreferenced_ids = ids.join(
            bitmap_prefilter(remaining_sales.select(dimension.id), ids).distinct(),
            dimension.id,
            "left_anti",
        )
        merge_table(
            update,
            dimension,
            update.read(dimension).limit(0),
            replacing=update.keep(unreferenced_ids),
        )

    map_concurrently(update.spark, delete_unreferenced_rows, DIMENSIONS)


def withdraw_files(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    files: Sequence[int] = (),
    rules: StarRules = DEFAULT_RULES,
) -> DataFrame:
    """Delete wrongly loaded files from the star schema and marts, and return each table's row count before and after.

    Deletes the files' sales, including quarantined ones. Also deletes their customers, sellers and products,
    and the stores and suppliers of those sales, unless a remaining sale references them. All changes are
    committed atomically. A target without a star schema is seeded from the source.

    Args:
        files: the file ids; defaults to those in the source's staging table.
    """
    warehouse = open_star(spark, source, target)
    rebuild_if_stale(warehouse)
    requested_ids = create_literal_df(
        spark, [{"file_id": file_id} for file_id in files], "file_id bigint"
    )
    with warehouse.update() as update:
        hold_to_rules(update, rules)
        file_ids = (
            requested_ids
            if files
            else read_table(spark, source, STAGING).select("file_id")
        )
        _delete_rows_from_files(update, update.keep(file_ids.distinct()), rules.id_span)
        follow_changes(update)

    def summarise_table(table: Table) -> DataFrame:
        net_deleted = (
            warehouse.read(change_log(table))
            .selectExpr("count(before) - count(after)")
            .scalar()
        )
        metrics = rows_and_revenue(table, warehouse.read(table)).withColumnRenamed(
            "row_count", "rows_after"
        )
        return metrics.select(
            (F.col("rows_after") + net_deleted).alias("rows_before"), "*"
        )

    return union_with_label(
        "table_name",
        {
            table.name: summarise_table(table)
            for table in (*STAR_TABLES, *LAYERS["mart"])
        },
    )
