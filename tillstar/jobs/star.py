"""Build a new star schema from the staging table."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.audits.staging import (
    OVERLONG_VALUES,
    REJECTED_VALUES,
    find_suspect_rows,
    overlong_values,
    find_unparseable_values,
)
from tillstar.concurrency import map_concurrently, run_concurrently
from tillstar.functions.measures import money_sum
from tillstar.jobs.journal import append_sales_journal
from tillstar.jobs.seeding import hold_to_rules
from tillstar.operators.frames import union_with_label
from tillstar.operators.integrity import (
    find_broken_references,
    require_referential_integrity,
    require_unique_keys,
)
from tillstar.operators.joins import matching
from tillstar.plans.staged import (
    DEFAULT_RULES,
    LABEL_COLUMNS,
    StarRules,
    entity_table,
    get_referencing_rows,
    build_row_keyed_tables,
    star_table,
    get_invalid_id_rows,
)
from tillstar.sources.locations import Source, Target, open_target, read_table
from tillstar.sources.warehouse import WarehouseTransaction, Warehouse, spans_few_blocks
from tillstar.tables import (
    CONTENT_KEYED_DIMENSIONS,
    DIMENSIONS,
    FACT_SALES,
    FILE_KEYED_DIMENSIONS,
    MONEY,
    STAGING,
    STAR_TABLES,
    Table,
)

ORPHAN_SALES = replace(
    FACT_SALES, name="orphan_sales", block=None, references=(), sparse=True
)
INVALID_ID_ROWS = replace(STAGING, name="invalid_id_rows", sparse=True)
VALUE_ISSUES = Table(
    "value_issues",
    {"issue": "string", "column_name": "string", "value_count": "bigint"},
)
ENTITY_SOURCES = Table(
    "entity_sources",
    {
        "entity": "string",
        "entity_id": "bigint",
        "source_sale_id": "bigint",
        "sale_count": "bigint",
    },
)


def _quarantine(
    txn: WarehouseTransaction, staging: DataFrame, rules: StarRules
) -> None:
    """Quarantine rows with invalid ids, and record and count unparseable or overlong values."""
    staging = txn.keep(find_suspect_rows(staging, rules))
    prepared = rules.prepare(staging)
    run_concurrently(
        txn.spark,
        lambda: txn.write(INVALID_ID_ROWS, get_invalid_id_rows(staging, rules)),
        lambda: txn.write(REJECTED_VALUES, find_unparseable_values(prepared)),
        lambda: txn.write(OVERLONG_VALUES, overlong_values(prepared)),
    )
    issues = union_with_label(
        "issue",
        {
            "unreadable": txn.read(REJECTED_VALUES),
            "too_long": txn.read(OVERLONG_VALUES),
        },
    )
    txn.write(
        VALUE_ISSUES,
        issues.groupBy("issue", "column_name").agg(F.count("*").alias("value_count")),
    )


def _verify_and_journal(txn: WarehouseTransaction) -> None:
    """Validate key uniqueness and referential integrity, and append the written sales to the journal."""
    written = {table: txn.read(table) for table in STAR_TABLES}
    dimensions = {dimension: written[dimension] for dimension in DIMENSIONS}
    run_concurrently(
        txn.spark,
        lambda: require_unique_keys(written),
        lambda: require_referential_integrity(written[FACT_SALES], dimensions),
        lambda: append_sales_journal(txn, rebuilt=True),
    )


def _has_few_blocks(staging: DataFrame, rules: StarRules) -> bool:
    """Estimate from each file's id offset whether the global ids span only a few blocks."""
    id_offsets = staging.select(
        F.try_multiply("file_id", F.lit(rules.id_span)).alias("sale_id")
    )
    return spans_few_blocks(FACT_SALES, id_offsets.dropna())


def _write_sales_and_orphans(
    txn: WarehouseTransaction, sales: DataFrame, few_blocks: bool
) -> None:
    """Write sales with valid foreign keys to the fact table and the rest to ``orphan_sales``.

    The dimensions need not be read: customers, sellers and products share the sales' keys, while stores
    and suppliers are derived from the rows that reference them and so are never missing.
    """
    keys = {
        dimension: sales.selectExpr(f"sale_id as {dimension.id}")
        for dimension in FILE_KEYED_DIMENSIONS
    }
    orphan_ids = txn.keep(
        find_broken_references(sales, keys, ["sale_id"], txn.keep).select("sale_id")
    )
    run_concurrently(
        txn.spark,
        lambda: txn.write(
            FACT_SALES, matching(sales, orphan_ids, "left_anti"), few_blocks=few_blocks
        ),
        lambda: txn.write(ORPHAN_SALES, matching(sales, orphan_ids)),
    )


def _write_keyed_by_row(
    txn: WarehouseTransaction, staging: DataFrame, rules: StarRules
) -> None:
    def write_row_keyed() -> None:
        tables = build_row_keyed_tables(staging, rules, txn.keep)
        few_blocks = spans_few_blocks(FACT_SALES, tables[FACT_SALES])
        run_concurrently(
            txn.spark,
            lambda: _write_sales_and_orphans(txn, tables[FACT_SALES], few_blocks),
            *[
                partial(txn.write, table, tables[table], few_blocks=few_blocks)
                for table in FILE_KEYED_DIMENSIONS
            ],
        )

    def write_content_keyed(table: Table) -> None:
        txn.write(table, star_table(staging, table, rules))

    run_concurrently(
        txn.spark,
        write_row_keyed,
        *[partial(write_content_keyed, table) for table in CONTENT_KEYED_DIMENSIONS],
    )
    _verify_and_journal(txn)


def _write_keyed_by_entity(
    txn: WarehouseTransaction, staging: DataFrame, rules: StarRules
) -> None:
    few_blocks = _has_few_blocks(staging, rules)

    def write_table(table: Table) -> None:
        build_table = entity_table if table in FILE_KEYED_DIMENSIONS else star_table
        txn.write(table, build_table(staging, table, rules), few_blocks=few_blocks)

    map_concurrently(txn.spark, write_table, STAR_TABLES)
    txn.write(ORPHAN_SALES, txn.read(FACT_SALES).limit(0))
    _verify_and_journal(txn)


def write_star(
    warehouse: Warehouse, staging: DataFrame, rules: StarRules, stamp: str | None = None
) -> None:
    """Overwrite the star schema and its quarantine tables, dimensions first and only if integrity checks pass."""
    with warehouse.update(stamp) as txn:
        hold_to_rules(txn, rules, rebuilt=True)
        run_concurrently(
            warehouse.spark,
            lambda: _write_keyed_by_row(txn, staging, rules),
            lambda: _quarantine(txn, staging, rules),
        )


def staging_to_star(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    rules: StarRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the five dimensions and the fact table from staging, and return summary statistics per table.

    Nothing is dropped silently. Rows without a valid id go to ``invalid_id_rows``, and sales that reference
    a missing dimension row go to ``orphan_sales``. Values that fail to parse or exceed their column's width
    are listed in ``rejected_values`` and ``overlong_values`` and counted in ``value_issues``.
    """
    warehouse = open_target(spark, target)
    write_star(warehouse, read_table(spark, source, STAGING), rules)

    def compute_stats(table: Table) -> DataFrame:
        amount = (
            F.lit(None).cast(MONEY) if table in DIMENSIONS else F.col("total_price")
        )
        return warehouse.read(table).agg(
            F.count("*").alias("row_count"),
            F.min(table.id).alias("min_key"),
            F.max(table.id).alias("max_key"),
            money_sum(amount).alias("revenue"),
        )

    return union_with_label(
        "table_name",
        {table.name: compute_stats(table) for table in (*STAR_TABLES, ORPHAN_SALES)},
    )


def _build_entity_sources(staging: DataFrame, rules: StarRules) -> DataFrame:
    """Return the lowest sale id and the sale count for each referenced entity id."""
    references = {
        table.entity: get_referencing_rows(staging, table, rules).select(
            F.col(table.id).alias("entity_id"), "sale_id"
        )
        for table in FILE_KEYED_DIMENSIONS
    }
    per_entity = (
        union_with_label("entity", references).distinct().groupBy("entity", "entity_id")
    )
    return per_entity.agg(
        F.min("sale_id").alias("source_sale_id"), F.count("*").alias("sale_count")
    )


def staging_to_star_entity_keys(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    rules: StarRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the star schema with customers, sellers and products keyed by the sales' foreign keys.

    This produces no orphan sales. Dimensions are published before facts, once the key and referential
    integrity checks pass. Returns, for each entity id, the sale that supplied its attributes.
    """
    warehouse = open_target(spark, target)
    staging = read_table(spark, source, STAGING)
    with warehouse.update() as txn:
        hold_to_rules(txn, rules, rebuilt=True)
        run_concurrently(
            spark,
            lambda: _write_keyed_by_entity(txn, staging, rules),
            lambda: _quarantine(txn, staging, rules),
            lambda: txn.write(ENTITY_SOURCES, _build_entity_sources(staging, rules)),
        )

    labels = {
        table.entity: warehouse.read(table).selectExpr(
            f"{table.id} as entity_id", f"{LABEL_COLUMNS[table]} as label"
        )
        for table in FILE_KEYED_DIMENSIONS
    }
    with_labels = warehouse.read(ENTITY_SOURCES).join(
        union_with_label("entity", labels), ["entity", "entity_id"]
    )
    return with_labels.select(
        "entity", "entity_id", "source_sale_id", "label", "sale_count"
    )
