"""Data quality checks on staging ids, keys, types and text lengths before loading the star schema."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.concurrency import map_concurrently
from tillstar.functions.keys import content_key, concat_key_columns, parse_local_id
from tillstar.functions.parsing import parse_as, parse_integer
from tillstar.operators.frames import (
    union_with_label,
    create_literal_df,
    explode_structs,
    union_all,
)
from tillstar.operators.joins import bitmap_prefilter
from tillstar.plans.staged import (
    DEFAULT_RULES,
    ID_COLUMNS,
    LABEL_COLUMNS,
    TYPED_COLUMNS,
    COLUMN_WIDTHS,
    StarRules,
    build_candidate_rows,
    content_variants,
    get_foreign_key_column,
    get_staging_attributes,
    get_staging_column,
)
from tillstar.sources.locations import Source, Target, open_target, read_table
from tillstar.sources.scratch import materialize
from tillstar.tables import (
    CONTENT_KEYED_DIMENSIONS,
    FACT_SALES,
    FILE_KEYED_DIMENSIONS,
    ID_SPAN,
    STAGING,
    STAR_TABLES,
    Table,
)

_VALUE_COLUMNS = {
    "file_id": "bigint",
    "id": "string",
    "column_name": "string",
    "raw_value": "string",
}
REJECTED_VALUES = Table("rejected_values", _VALUE_COLUMNS, sparse=True)
OVERLONG_VALUES = Table("overlong_values", _VALUE_COLUMNS, sparse=True)
CONFLICTING_KEYS = Table(
    "conflicting_keys", {"table_name": "string", "key": "bigint", "row_count": "bigint"}
)


def _find_invalid_values(
    staging: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row per non-null staged value matching its column's condition, with its ``file_id`` and ``id``."""
    invalid_values = [
        F.when(condition, F.col(name)).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        staging.select("file_id", F.col("id").alias("row_id"), *invalid_values)
        .unpivot(["file_id", "row_id"], list(conditions), "column_name", "raw_value")
        .filter("raw_value is not null")
        .withColumnRenamed("row_id", "id")
    )


def find_unparseable_values(staging: DataFrame) -> DataFrame:
    """Return the non-null staged values that cannot be parsed as their target type."""
    parse_failures = {
        name: parse_as(F.col(name), data_type).isNull()
        for name, data_type in TYPED_COLUMNS.items()
    }
    return _find_invalid_values(staging, parse_failures)


def overlong_values(staging: DataFrame) -> DataFrame:
    """Return the staged values whose length in code points exceeds the target database column's width."""
    # Check byte length first: it is O(1) and rules out most values, whereas counting code points scans the string.
    too_long = {
        name: F.expr(f"octet_length({name}) > {width} and length({name}) > {width}")
        for name, width in COLUMN_WIDTHS.items()
    }
    # Use two batches: a single pass over all columns would generate a method too large for the JVM to compile.
    batches = (
        list(too_long.items())[: len(too_long) // 2],
        list(too_long.items())[len(too_long) // 2 :],
    )
    return union_all(_find_invalid_values(staging, dict(batch)) for batch in batches)


def find_suspect_rows(staging: DataFrame, rules: StarRules) -> DataFrame:
    """Prefilter staging in a single scan to rows that may have an invalid id or an unparseable or overlong value."""
    parse_failures = [
        F.col(name).isNotNull() & parse_as(F.col(name), data_type).isNull()
        for name, data_type in TYPED_COLUMNS.items()
    ]
    length_checks = ", ".join(
        f"octet_length({name}) > {width}" for name, width in COLUMN_WIDTHS.items()
    )
    # The lambda keeps the filter out of the scan's generated method, which would be too large for the JVM to compile.
    may_be_overlong = F.expr(f"exists(array({length_checks}), is_longer -> is_longer)")
    return staging.filter(
        reduce(
            Column.__or__,
            [rules.global_id().isNull(), *parse_failures, may_be_overlong],
        )
    )


def rejected_values(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write and return every staged value that parsing would silently convert to null."""
    return open_target(spark, target).replace(
        REJECTED_VALUES, find_unparseable_values(read_table(spark, source, STAGING))
    )


def check_text_lengths(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Check each text column against its maximum width and write violations to ``overlong_values``."""
    warehouse = open_target(spark, target)
    staging = read_table(spark, source, STAGING)
    overlong_counts = (
        warehouse.replace(OVERLONG_VALUES, overlong_values(staging))
        .groupBy("column_name")
        .count()
    )
    struct_exprs = [
        f"'{name}' as column_name, {width} as width, {name} as max_length"
        for name, width in COLUMN_WIDTHS.items()
    ]
    max_lengths = staging.selectExpr(
        *[f"max(length({name})) as {name}" for name in COLUMN_WIDTHS]
    )
    lengths_by_column = max_lengths.select(explode_structs(struct_exprs))
    return lengths_by_column.join(overlong_counts, "column_name", "left").selectExpr(
        "column_name",
        "width",
        "max_length",
        "coalesce(count, 0) as too_long_rows",
        "count is null as passed",
    )


def check_id_span(
    spark: SparkSession, source: Source, span: int = ID_SPAN
) -> DataFrame:
    """Count missing and out-of-range local ids per file and id column.

    An out-of-range id would overlap another file's global id range.
    """
    ids = read_table(spark, source, STAGING).unpivot(
        "file_id", list(ID_COLUMNS), "column_name", "text"
    )
    id_stats = (
        ids.withColumn("value", parse_integer(F.col("text")))
        .groupBy("file_id", "column_name")
        .agg(
            F.expr("count(*) as row_count"),
            F.expr("count_if(value is null) as missing_rows"),
            F.expr(f"count_if(value not between 1 and {span}) as outside_rows"),
            F.expr("min(value) as min_id"),
            F.expr("max(value) as max_id"),
        )
    )
    return id_stats.withColumn("passed", F.col("outside_rows") == 0)


def _count_keys(staging: DataFrame, table: Table, rules: StarRules) -> DataFrame:
    """Return counts for each duplicate ``key``, plus one row with a null key that aggregates all other rows."""
    key_counts = rules.prepare(staging).groupBy(rules.key(table).alias("value")).count()
    return key_counts.groupBy(F.expr("if(count > 1, value, null) as key")).agg(
        F.expr("sum(count) as row_count"),
        F.expr("count(value) as keys"),
        F.expr("sum(if(value is null, count, 0)) as keyless_rows"),
    )


def _find_conflicting_keys(
    staging: DataFrame, table: Table, rules: StarRules, key_counts: DataFrame
) -> DataFrame:
    """Return the keys with multiple distinct rows. Only rows with duplicate keys are shuffled for comparison."""
    duplicate_keys = key_counts.dropna(subset=["key"]).select("key", "row_count")
    candidates = build_candidate_rows(staging, table, rules).withColumnRenamed(
        table.id, "key"
    )
    version_counts = (
        bitmap_prefilter(candidates, duplicate_keys.select("key"))
        .distinct()
        .groupBy("key")
        .count()
    )
    return duplicate_keys.join(version_counts.filter("count > 1"), "key", "left_semi")


def check_primary_keys(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    rules: StarRules = DEFAULT_RULES,
) -> DataFrame:
    """Count null, duplicate and conflicting primary keys in staging for each star schema table.

    A key conflicts if its rows differ, which forces the load to drop a version. Conflicting keys
    are written to ``conflicting_keys``.
    """
    warehouse = open_target(spark, target)
    staging = read_table(spark, source, STAGING)
    with warehouse.update() as transaction:
        # Customers, sellers and products use the same keys as the fact table, so reuse its counts.
        key_sources = {
            table: table if table in CONTENT_KEYED_DIMENSIONS else FACT_SALES
            for table in STAR_TABLES
        }
        key_counts = map_concurrently(
            spark,
            lambda table: transaction.keep(_count_keys(staging, table, rules)),
            set(key_sources.values()),
        )
        conflicts = {
            table.name: _find_conflicting_keys(
                staging, table, rules, key_counts[key_sources[table]]
            )
            for table in STAR_TABLES
        }
        transaction.write(CONFLICTING_KEYS, union_with_label("table_name", conflicts))
        findings = [
            union_with_label(
                "table_name",
                {table.name: key_counts[key_sources[table]] for table in STAR_TABLES},
            ),
            transaction.read(CONFLICTING_KEYS).selectExpr(
                "table_name", "true as conflicts"
            ),
            create_literal_df(
                spark,
                [{"table_name": table.name} for table in STAR_TABLES],
                "table_name string",
            ),
        ]
        report = (
            union_all(findings)
            .groupBy("table_name")
            .agg(
                F.expr("coalesce(sum(keyless_rows), 0) as null_key_rows"),
                F.expr("coalesce(sum(keys), 0) as distinct_keys"),
                F.expr("count(key) as repeated_keys"),
                F.expr("count(conflicts) as conflicting_keys"),
                F.expr(
                    "coalesce(sum(row_count - keyless_rows - keys), 0) as surplus_rows"
                ),
            )
        )
        return materialize(report)


def check_staged_references(
    spark: SparkSession, source: Source, span: int = ID_SPAN
) -> DataFrame:
    """Check, per file and entity, that foreign keys resolve to a row in the same file with a matching label.

    Each row is emitted once as a reference and once as a candidate target, and the two are matched by
    aggregation. A join would fan out on hot keys, pairing every reference with every duplicate of its target.
    """
    staging = read_table(spark, source, STAGING).withColumns(
        {name: parse_local_id(F.col(name), span) for name in ID_COLUMNS}
    )
    struct_exprs = [
        f"'{dimension.entity}' as entity, {column} as local_id, "
        f"{get_staging_column(dimension, LABEL_COLUMNS[dimension])} as label, {int(column != 'id')} as refers"
        for dimension in FILE_KEYED_DIMENSIONS
        for column in (get_foreign_key_column(dimension), "id")
    ]
    counts_by_label = (
        staging.select("file_id", explode_structs(struct_exprs))
        .groupBy("file_id", "entity", "local_id", "label")
        .agg(F.expr("sum(refers) as rows"), F.expr("min(refers) = 0 as found"))
    )
    counts_by_id = counts_by_label.groupBy("file_id", "entity", "local_id").agg(
        F.expr("sum(rows) as rows"),
        F.expr("sum(if(found, rows, 0)) as matching"),
        F.expr("bool_or(found) as found"),
    )
    return counts_by_id.groupBy("file_id", "entity").agg(
        F.expr("sum(if(local_id is null, rows, 0)) as invalid_rows"),
        F.expr("sum(if(local_id is not null and not found, rows, 0)) as dangling_rows"),
        F.expr("sum(if(local_id is not null, matching, 0)) as matching_rows"),
        F.expr(
            "sum(if(local_id is not null and found, rows - matching, 0)) as mismatched_rows"
        ),
    )


def check_key_collisions(spark: SparkSession, source: Source) -> DataFrame:
    """Find content key collisions that would attribute sales to the wrong store or supplier.

    The cause is ``delimiter`` if the records differ only in the position of a ``|``, otherwise ``checksum``.
    """
    staging = read_table(spark, source, STAGING)

    def build_keyed_variants(dimension: Table) -> DataFrame:
        columns = get_staging_attributes(dimension)
        return content_variants(staging, dimension).select(
            content_key(columns).alias("content_key"),
            concat_key_columns(columns).alias("text"),
            "row_count",
        )

    variants = union_with_label(
        "entity",
        {
            dimension.entity: build_keyed_variants(dimension)
            for dimension in CONTENT_KEYED_DIMENSIONS
        },
    )
    key_stats = variants.groupBy("entity", "content_key").agg(
        F.count("*").alias("variant_count"),
        F.sum("row_count").alias("row_count"),
        F.expr("if(min(text) = max(text), 'delimiter', 'checksum') as cause"),
    )
    return key_stats.filter("variant_count > 1")
