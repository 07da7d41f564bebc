"""Table definitions for staging, the star schema and the marts: columns, keys and partitioning."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

ID_SPAN = 1000
"""Maximum local ID in an export file. Local IDs start at 1 in each file."""

BLOCK_COLUMN = "block"
"""Partition column used to name a table's directories."""

FILES_PER_BLOCK = 10_000
MAX_BLOCKS = 4096

MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(20,2)"
RATING = "decimal(3,1)"

_VARCHAR = re.compile(r"varchar\((\d+)\)")


@dataclass(frozen=True, eq=False)
class Table:
    """Schema, keys and storage layout of a warehouse table.

    Attributes:
        columns: SQL type of each column. ``varchar(n)`` maps to ``string`` in Spark; its maximum length
            is checked by the audits and enforced in a database.
        key: primary key columns.
        order: sort columns, which enable file skipping on reads. If set, the table is range-partitioned
            on these columns.
        block: SQL partition expression with bounded cardinality, for tables without ``order``. With either
            partitioning scheme, an upsert rewrites only the affected partitions.
        references: referenced dimensions. Each foreign key column has the same name as the dimension's key.
        sparse: whether the table receives a small fraction of the input rows. If so, they are consolidated
            before writing to avoid one small file per task.
        format: ``parquet``, or ``jsonl`` for a single string column with one JSON object per row.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    block: str | None = None
    references: tuple[Table, ...] = ()
    sparse: bool = False
    format: str = "parquet"

    @property
    def types(self) -> dict[str, str]:
        """Spark type of each column."""
        return {
            name: _VARCHAR.sub("string", dtype) for name, dtype in self.columns.items()
        }

    @property
    def widths(self) -> dict[str, int]:
        """Maximum length of each ``varchar`` column, in code points."""
        matches = {
            name: _VARCHAR.fullmatch(dtype) for name, dtype in self.columns.items()
        }
        return {name: int(match[1]) for name, match in matches.items() if match}

    @property
    def schema(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.types.items())

    @property
    def id(self) -> str:
        """Name of the primary key column. Requires a single-column key."""
        (column,) = self.key
        return column

    @property
    def attributes(self) -> list[str]:
        return [name for name in self.columns if name not in self.key]

    @property
    def entity(self) -> str:
        """Name of the entity each row represents, such as ``store``."""
        return self.id.removesuffix("_id")

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *[
                f"cast(`{name}` as {dtype}) as `{name}`"
                for name, dtype in self.types.items()
            ]
        )


def file_block_sql(column: str) -> str:
    """Return the SQL partition expression for a file ID. Files arrive in order, so a load touches few partitions."""
    return f"pmod({column} div {FILES_PER_BLOCK}, {MAX_BLOCKS})"


def id_block_sql(column: str) -> str:
    """Return the SQL expression that maps a global ID to its source file's partition."""
    return file_block_sql(f"{column} div {ID_SPAN}")


# Export file columns, in header order.
EXPORT_COLUMNS = tuple("""
    id
    customer_first_name customer_last_name customer_age customer_email customer_country
    customer_postal_code customer_pet_type customer_pet_name customer_pet_breed
    seller_first_name seller_last_name seller_email seller_country seller_postal_code
    product_name product_category product_price product_quantity
    sale_date sale_customer_id sale_seller_id sale_product_id sale_quantity sale_total_price
    store_name store_location store_city store_state store_country store_phone store_email
    pet_category product_weight product_color product_size product_brand product_material
    product_description product_rating product_reviews product_release_date product_expiry_date
    supplier_name supplier_contact supplier_email supplier_phone supplier_address supplier_city
    supplier_country
    """.split())

EXPORT_ARCHIVE = Table(
    "csv_files",
    {"file_name": "string", "arrived_at": "timestamp", "content": "string"},
    key=("file_name",),
)

STAGING = Table(
    "staging_sales",
    {"file_id": "bigint", **dict.fromkeys(EXPORT_COLUMNS, "string")},
    block=file_block_sql("file_id"),
)

DIM_CUSTOMER = Table(
    "dim_customer",
    {
        "customer_id": "bigint",
        "first_name": "varchar(100)",
        "last_name": "varchar(100)",
        "age": "int",
        "email": "varchar(200)",
        "country": "varchar(100)",
        "postal_code": "varchar(20)",
        "pet_type": "varchar(50)",
        "pet_name": "varchar(100)",
        "pet_breed": "varchar(100)",
    },
    key=("customer_id",),
    block=id_block_sql("customer_id"),
)

DIM_SELLER = Table(
    "dim_seller",
    {
        "seller_id": "bigint",
        "first_name": "varchar(100)",
        "last_name": "varchar(100)",
        "email": "varchar(200)",
        "country": "varchar(100)",
        "postal_code": "varchar(20)",
    },
    key=("seller_id",),
    block=id_block_sql("seller_id"),
)

DIM_PRODUCT = Table(
    "dim_product",
    {
        "product_id": "bigint",
        "name": "varchar(200)",
        "category": "varchar(100)",
        "price": MONEY,
        "quantity": "int",
        "pet_category": "varchar(100)",
        "weight": "decimal(10,2)",
        "color": "varchar(50)",
        "size": "varchar(50)",
        "brand": "varchar(100)",
        "material": "varchar(100)",
        "description": "string",
        "rating": RATING,
        "reviews": "int",
        "release_date": "date",
        "expiry_date": "date",
    },
    key=("product_id",),
    block=id_block_sql("product_id"),
)

# Content-based keys do not encode the source file, so these two dimensions are range-partitioned by key.
DIM_STORE = Table(
    "dim_store",
    {
        "store_id": "bigint",
        "name": "varchar(200)",
        "location": "varchar(200)",
        "city": "varchar(100)",
        "state": "varchar(100)",
        "country": "varchar(100)",
        "phone": "varchar(50)",
        "email": "varchar(200)",
    },
    key=("store_id",),
    order=("store_id",),
)

DIM_SUPPLIER = Table(
    "dim_supplier",
    {
        "supplier_id": "bigint",
        "name": "varchar(200)",
        "contact": "varchar(200)",
        "email": "varchar(200)",
        "phone": "varchar(50)",
        "address": "varchar(300)",
        "city": "varchar(100)",
        "country": "varchar(100)",
    },
    key=("supplier_id",),
    order=("supplier_id",),
)

FILE_KEYED_DIMENSIONS = (DIM_CUSTOMER, DIM_SELLER, DIM_PRODUCT)
CONTENT_KEYED_DIMENSIONS = (DIM_STORE, DIM_SUPPLIER)
DIMENSIONS = FILE_KEYED_DIMENSIONS + CONTENT_KEYED_DIMENSIONS

FACT_SALES = Table(
    "fact_sales",
    {
        "sale_id": "bigint",
        **{dimension.id: "bigint" for dimension in DIMENSIONS},
        "sale_date": "date",
        "quantity": "int",
        "total_price": MONEY,
    },
    key=("sale_id",),
    block=id_block_sql("sale_id"),
    references=DIMENSIONS,
)

STAR_TABLES = (*DIMENSIONS, FACT_SALES)

REPORT_PRODUCTS = Table(
    "report_products",
    {
        "product_name": "string",
        "category": "string",
        "total_sold": "bigint",
        "revenue": "double",
        "avg_rating": "double",
        "total_reviews": "bigint",
    },
    key=("product_name", "category", "avg_rating", "total_reviews"),
    order=("category", "product_name", "avg_rating", "total_reviews"),
)

REPORT_CUSTOMERS = Table(
    "report_customers",
    {
        "customer_id": "bigint",
        "full_name": "string",
        "country": "string",
        "total_spent": "double",
        "avg_check": "double",
        "order_count": "bigint",
    },
    key=("customer_id",),
    order=("country", "customer_id"),
)

REPORT_TIME = Table(
    "report_time",
    {
        "year": "int",
        "month": "int",
        "total_revenue": "double",
        "avg_order": "double",
        "order_count": "bigint",
    },
    key=("year", "month"),
    order=("year", "month"),
)

REPORT_STORES = Table(
    "report_stores",
    {
        "store_id": "bigint",
        "store_name": "string",
        "city": "string",
        "country": "string",
        "revenue": "double",
        "avg_check": "double",
        "order_count": "bigint",
    },
    key=("store_id",),
    order=("country", "store_name", "store_id"),
)

REPORT_SUPPLIERS = Table(
    "report_suppliers",
    {
        "supplier_id": "bigint",
        "supplier_name": "string",
        "country": "string",
        "revenue": "double",
        "avg_product_price": "double",
        "order_count": "bigint",
    },
    key=("supplier_id",),
    order=("country", "supplier_name", "supplier_id"),
)

REPORT_QUALITY = Table(
    "report_quality",
    {
        "product_id": "bigint",
        "product_name": "string",
        "category": "string",
        "rating": "double",
        "total_reviews": "bigint",
        "total_sold": "bigint",
    },
    key=("product_id",),
    order=("category", "product_name", "product_id"),
)
