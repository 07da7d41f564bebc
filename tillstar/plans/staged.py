"""Transform flat, string-typed staging data into typed dimension and fact tables."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.keys import content_key, global_id, wide_key
from tillstar.functions.parsing import parse_as
from tillstar.operators.survivors import deduplicate_by_key
from tillstar.sources.locations import Source, read_table
from tillstar.sources.scratch import Materializer
from tillstar.tables import (
    CONTENT_KEYED_DIMENSIONS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    DIM_STORE,
    DIM_SUPPLIER,
    DIMENSIONS,
    EXPORT_COLUMNS,
    FACT_SALES,
    FILE_KEYED_DIMENSIONS,
    ID_SPAN,
    STAGING,
    STAR_TABLES,
    Table,
)

LABEL_COLUMNS = {
    DIM_CUSTOMER: "email",
    DIM_SELLER: "email",
    DIM_PRODUCT: "name",
    DIM_STORE: "name",
    DIM_SUPPLIER: "name",
}
"""The human-readable label column of each dimension."""


def get_staging_column(table: Table, column: str) -> str:
    """Return the staging column for a star schema column, using the entity-prefixed name if it exists."""
    prefixed = f"{table.entity}_{column}"
    return prefixed if prefixed in EXPORT_COLUMNS else column


def get_staging_attributes(dimension: Table) -> list[str]:
    return [get_staging_column(dimension, name) for name in dimension.attributes]


def get_foreign_key_column(dimension: Table) -> str:
    """Return the staging column that holds a sale's file-local foreign key to a customer, seller or product."""
    return get_staging_column(FACT_SALES, dimension.id)


ID_COLUMNS = (
    "id",
    *[get_foreign_key_column(dimension) for dimension in FILE_KEYED_DIMENSIONS],
)

TYPED_COLUMNS = dict.fromkeys(ID_COLUMNS, "bigint") | {
    get_staging_column(table, name): table.types[name]
    for table in STAR_TABLES
    for name in table.attributes
    if table.types[name] != "string" and not name.endswith("_id")
}
"""The target type of each staging column that is parsed to a non-string type."""

COLUMN_WIDTHS = {
    get_staging_column(table, name): width
    for table in DIMENSIONS
    for name, width in table.widths.items()
}
"""The maximum length of each staging column whose target column has a length limit."""


@dataclass(frozen=True)
class StarRules:
    """Rules for transforming staging rows into a star schema. Use the same rules for every load of a schema.

    Attributes:
        id_span: the maximum local id in a file, and the multiplier for the file number in a global id.
        wide_keys: use 64-bit hash keys instead of CRC-32 for stores and suppliers. Recommended from
            about ten thousand entities, where checksums begin to collide.
        trim_text: trim leading and trailing spaces from staging values and convert empty strings to null.
    """

    id_span: int = ID_SPAN
    wide_keys: bool = False
    trim_text: bool = False

    def prepare(self, staging: DataFrame) -> DataFrame:
        if not self.trim_text:
            return staging
        return staging.selectExpr(
            "file_id",
            *[f"nullif(trim({name}), '') as {name}" for name in EXPORT_COLUMNS],
        )

    def global_id(self, column: str = "id") -> Column:
        return global_id(F.col("file_id"), F.col(column), self.id_span)

    def content_key(self, dimension: Table) -> Column:
        columns = get_staging_attributes(dimension)
        return (
            wide_key(dimension.entity, columns)
            if self.wide_keys
            else content_key(columns)
        )

    def key(self, table: Table) -> Column:
        """Return the expression for a staging row's primary key in the given table."""
        return (
            self.content_key(table)
            if table in CONTENT_KEYED_DIMENSIONS
            else self.global_id()
        )

    def reference(self, dimension: Table) -> Column:
        """Return the expression for a staged sale's foreign key to the given dimension."""
        return (
            self.content_key(dimension)
            if dimension in CONTENT_KEYED_DIMENSIONS
            else self.global_id(get_foreign_key_column(dimension))
        )


DEFAULT_RULES = StarRules()


def _cast_attributes(table: Table, rules: StarRules) -> list[Column]:
    dimensions_by_key = {dimension.id: dimension for dimension in table.references}
    columns = []
    for name in table.attributes:
        staging_column = get_staging_column(table, name)
        data_type = table.types[name]
        if name in dimensions_by_key:
            columns.append(rules.reference(dimensions_by_key[name]).alias(name))
        elif data_type == "string":
            columns.append(F.expr(f"{staging_column} as {name}"))
        else:
            columns.append(parse_as(F.col(staging_column), data_type).alias(name))
    return columns


def build_candidate_rows(
    staging: DataFrame, table: Table, rules: StarRules = DEFAULT_RULES
) -> DataFrame:
    """Convert each staging row to a typed candidate row for the given table. Keys may be null or duplicated."""
    return rules.prepare(staging).select(
        rules.key(table).alias(table.id), *_cast_attributes(table, rules)
    )


def star_table(
    staging: DataFrame, table: Table, rules: StarRules = DEFAULT_RULES
) -> DataFrame:
    """Build a star schema table with one row per non-null key, keeping the row that sorts first on conflict.

    Customers, sellers and products are keyed by the id of the staging row they come from.
    """
    if table in CONTENT_KEYED_DIMENSIONS:
        # These dimensions have low cardinality, so hash-based deduplication is far cheaper than sorting all rows.
        variants = (
            rules.prepare(staging).select(*get_staging_attributes(table)).distinct()
        )
        candidates = variants.select(
            rules.key(table).alias(table.id), *_cast_attributes(table, rules)
        )
        return deduplicate_by_key(candidates, table.id)
    return deduplicate_by_key(
        build_candidate_rows(staging, table, rules).filter(f"{table.id} is not null"),
        table.id,
    )


def build_row_keyed_tables(
    staging: DataFrame, rules: StarRules, keep: Materializer
) -> dict[Table, DataFrame]:
    """Build the four tables keyed by staging row id, as ``star_table`` would, with one scan and one shuffle."""
    tables = (*FILE_KEYED_DIMENSIONS, FACT_SALES)

    def build_min_row_expr(table: Table) -> Column:
        # Casting all columns in a projection would generate a method too large for the JVM to compile.
        fields = [
            (value.isNull().alias(f"_{index}"), value)
            for index, value in enumerate(_cast_attributes(table, rules))
        ]
        return F.min(F.struct(*chain.from_iterable(fields))).alias(table.entity)

    grouped_by_id = rules.prepare(staging).groupBy(rules.global_id().alias("key"))
    deduplicated = keep(
        grouped_by_id.agg(*map(build_min_row_expr, tables)).filter("key is not null")
    )
    return {
        table: deduplicated.selectExpr(
            f"key as {table.id}",
            *[f"{table.entity}.{name}" for name in table.attributes],
        )
        for table in tables
    }


def content_variants(staging: DataFrame, dimension: Table) -> DataFrame:
    """Return the ``row_count`` of each distinct set of store or supplier attributes, treating null as empty."""
    coalesced_columns = [
        F.expr(f"coalesce({name}, '') as {name}")
        for name in get_staging_attributes(dimension)
    ]
    return staging.groupBy(*coalesced_columns).agg(F.count("*").alias("row_count"))


def get_referencing_rows(
    staging: DataFrame, dimension: Table, rules: StarRules = DEFAULT_RULES
) -> DataFrame:
    """Return the foreign key, ``sale_id`` and dimension attributes of each sale that references the dimension."""
    label_column = LABEL_COLUMNS[dimension]
    typed_rows = rules.prepare(staging).select(
        rules.reference(dimension).alias(dimension.id),
        rules.global_id().alias("sale_id"),
        *_cast_attributes(dimension, rules),
    )
    other_columns = [name for name in dimension.attributes if name != label_column]
    return typed_rows.select(
        dimension.id, "sale_id", label_column, *other_columns
    ).dropna(subset=[dimension.id, "sale_id"])


def entity_table(
    staging: DataFrame, dimension: Table, rules: StarRules = DEFAULT_RULES
) -> DataFrame:
    """Build a customer, seller or product dimension keyed by the sales' foreign keys.

    All attributes come from the first sale that references each key, so every foreign key resolves.
    """
    return dimension.conform(
        deduplicate_by_key(
            get_referencing_rows(staging, dimension, rules), dimension.id
        )
    )


def get_invalid_id_rows(
    staging: DataFrame, rules: StarRules = DEFAULT_RULES
) -> DataFrame:
    """Return the staging rows that have no valid global id and cannot be loaded as sales."""
    return staging.filter(rules.global_id().isNull())


def build_dim_customer(
    spark: SparkSession, source: Source, rules: StarRules = DEFAULT_RULES
) -> DataFrame:
    """Build the customer dimension from staging, with one row per global row id."""
    return star_table(read_table(spark, source, STAGING), DIM_CUSTOMER, rules)


def build_dim_seller(
    spark: SparkSession, source: Source, rules: StarRules = DEFAULT_RULES
) -> DataFrame:
    """Build the seller dimension from staging, with one row per global row id."""
    return star_table(read_table(spark, source, STAGING), DIM_SELLER, rules)


def build_dim_product(
    spark: SparkSession, source: Source, rules: StarRules = DEFAULT_RULES
) -> DataFrame:
    """Build the product dimension from staging, with decimal prices and ratings and parsed dates."""
    return star_table(read_table(spark, source, STAGING), DIM_PRODUCT, rules)


def build_dim_store(
    spark: SparkSession, source: Source, rules: StarRules = DEFAULT_RULES
) -> DataFrame:
    """Build the store dimension from staging. Stores have no source id, so the key is a content hash."""
    return star_table(read_table(spark, source, STAGING), DIM_STORE, rules)


def build_dim_supplier(
    spark: SparkSession, source: Source, rules: StarRules = DEFAULT_RULES
) -> DataFrame:
    """Build the supplier dimension from staging. Suppliers have no source id, so the key is a content hash."""
    return star_table(read_table(spark, source, STAGING), DIM_SUPPLIER, rules)


def build_fact_sales(
    spark: SparkSession, source: Source, rules: StarRules = DEFAULT_RULES
) -> DataFrame:
    """Build the sales fact table from staging. Foreign keys are computed, not looked up or validated."""
    return star_table(read_table(spark, source, STAGING), FACT_SALES, rules)
