"""SQL dialects for the target databases: column types, table options and publish statements."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from functools import cache

from tillstar.tables import Table


def load_name(table: Table) -> str:
    """Return the name of the unconstrained load table that executors insert into."""
    return f"{table.name}_load"


def quote_columns(columns: Iterable[str]) -> str:
    return ", ".join(f'"{name}"' for name in columns)


def _primary_key(table: Table) -> list[str]:
    """Return the key's ID columns. Attribute and date columns are excluded because they can be null in marts."""
    return [name for name in table.key if name.endswith("_id")]


def get_replace_key(table: Table) -> str | None:
    """Return the column used to replace rows incrementally: the primary key, or ``file_id`` for staging rows."""
    return next(
        (name for name in (*_primary_key(table), "file_id") if name in table.columns),
        None,
    )


@cache
def removals(table: Table) -> Table:
    """Return the auxiliary table whose load table holds the keys to delete."""
    return Table(f"{table.name}_gone", {get_replace_key(table): "bigint"})


def _build_delete_sql(table: Table) -> str:
    column = quote_columns([get_replace_key(table)])
    return f"DELETE FROM {table.name} WHERE {column} IN (SELECT {column} FROM {load_name(removals(table))})"


def _build_insert_sql(table: Table) -> str:
    return f"INSERT INTO {table.name} ({quote_columns(table.columns)}) SELECT {quote_columns(table.columns)} FROM {load_name(table)}"


class Dialect:
    """Standard SQL with transactions and constraints, as implemented by PostgreSQL."""

    kind = "relational"
    transactional = True
    types = {"string": "TEXT", "int": "INTEGER", "double": "DOUBLE PRECISION"}

    def column_type(self, table: Table, column: str) -> str:
        return self.types.get(table.columns[column], table.columns[column].upper())

    def load_type(self, table: Table, column: str) -> str:
        return self.column_type(table, column)

    def _create(
        self, table: Table, table_name: str, get_type: Callable[[Table, str], str]
    ) -> str:
        primary_key = _primary_key(table)
        column_defs = [
            f"{quote_columns([column])} {get_type(table, column)}{' NOT NULL' if column in primary_key else ''}"
            for column in table.columns
        ]
        return f"CREATE TABLE {table_name} ({', '.join(column_defs)})"

    def create(self, table: Table) -> str:
        """Return the CREATE TABLE statement with the table's column types and widths."""
        return self._create(table, table.name, self.column_type)

    def create_load(self, table: Table) -> str:
        return self._create(table, load_name(table), self.load_type)

    def constrain(self, table: Table) -> list[str]:
        """Return statements that add the table's primary key and foreign keys."""
        primary_key = _primary_key(table)
        constraints = (
            [f"PRIMARY KEY ({quote_columns(primary_key)})"] if primary_key else []
        )
        for dimension in table.references:
            foreign_key = quote_columns(dimension.key)
            constraints.append(
                f"FOREIGN KEY ({foreign_key}) REFERENCES {dimension.name} ({foreign_key})"
            )
        return [
            f"ALTER TABLE {table.name} ADD {constraint}" for constraint in constraints
        ]

    def adopt(self, table: Table) -> list[str]:
        """Return statements that create a missing target table from its load table."""
        return [f"ALTER TABLE {load_name(table)} RENAME TO {table.name}"]

    def swap(
        self, tables: Sequence[Table], absent: Collection[Table] = ()
    ) -> list[str]:
        """Return statements that fully refresh ``tables`` from their load tables. List dimensions first.

        Existing tables keep their definitions and grants. Tables in ``absent`` get their constraints
        after loading, so each index is built with a single sort instead of row by row.
        """
        statements = [
            f"DELETE FROM {table.name}"
            for table in reversed(tables)
            if table not in absent
        ]
        for table in tables:
            statements += (
                [*self.adopt(table), *self.constrain(table)]
                if table in absent
                else [_build_insert_sql(table)]
            )
        return statements

    def loaded_value(self, table: Table, column: str) -> str:
        return f"n.{quote_columns([column])}"

    def _merge(self, table: Table) -> str:
        merge_key = quote_columns([get_replace_key(table)])
        values = {name: self.loaded_value(table, name) for name in table.columns}
        assignments = ", ".join(
            f"{quote_columns([name])} = {values[name]}" for name in table.attributes
        )
        return (
            f"MERGE INTO {table.name} t USING {load_name(table)} n ON t.{merge_key} = n.{merge_key}"
            f" WHEN MATCHED THEN UPDATE SET {assignments}"
            f" WHEN NOT MATCHED THEN INSERT ({quote_columns(values)}) VALUES ({', '.join(values.values())})"
        )

    def patch(
        self, tables: Sequence[Table], tables_with_deletes: Collection[Table]
    ) -> list[str]:
        """Return statements that upsert the load tables into ``tables`` (dimensions first), leaving other rows unchanged.

        Keys in ``removals`` are also deleted from ``tables_with_deletes``. Tables without a primary key delete before inserting.
        """
        statements = []
        for table in tables:
            statements += (
                [self._merge(table)]
                if _primary_key(table)
                else [_build_delete_sql(table), _build_insert_sql(table)]
            )
        return statements + [
            _build_delete_sql(table)
            for table in reversed(tables)
            if table in tables_with_deletes and _primary_key(table)
        ]


class Derby(Dialect):
    """Dialect for Derby, the embedded database that ships with Spark."""

    kind = "embedded"
    types = Dialect.types | {"string": "CLOB"}

    def column_type(self, table: Table, column: str) -> str:
        # Derby measures length in UTF-16 code units, and a code point can take two.
        width = table.widths.get(column)
        return f"VARCHAR({2 * width})" if width else super().column_type(table, column)

    def load_type(self, table: Table, column: str) -> str:
        # Spark binds null strings as CLOB, which a VARCHAR column rejects.
        return "CLOB" if column in table.widths else self.column_type(table, column)

    def loaded_value(self, table: Table, column: str) -> str:
        value = super().loaded_value(table, column)
        return (
            f"CAST({value} AS {self.column_type(table, column)})"
            if column in table.widths
            else value
        )

    def adopt(self, table: Table) -> list[str]:
        if table.widths:
            return [self.create(table), _build_insert_sql(table)]
        return [f"RENAME TABLE {load_name(table)} TO {table.name}"]

    def swap(
        self, tables: Sequence[Table], absent: Collection[Table] = ()
    ) -> list[str]:
        tables_to_lock = [
            *map(load_name, tables),
            *[table.name for table in tables if table not in absent],
        ]
        return [
            f"LOCK TABLE {name} IN EXCLUSIVE MODE" for name in tables_to_lock
        ] + super().swap(tables, absent)


class ClickHouse(Dialect):
    """Dialect for ClickHouse, whose columnar tables are sorted, have no constraints and are swapped in full."""

    kind = "columnar"
    transactional = False
    types = {
        "string": "String",
        "int": "Int32",
        "bigint": "Int64",
        "double": "Float64",
        "date": "Date32",
    }

    def column_type(self, table: Table, column: str) -> str:
        # Columns are nullable, because a mart row with a missing attribute still holds revenue.
        spark_type = table.types[column]
        return f"Nullable({self.types.get(spark_type, spark_type.capitalize())})"

    def _create(
        self, table: Table, table_name: str, get_type: Callable[[Table, str], str]
    ) -> str:
        column_defs = ", ".join(
            f"{quote_columns([column])} {get_type(table, column)}"
            for column in table.columns
        )
        sort_key = quote_columns(table.order or table.key or list(table.columns)[:1])
        return f"CREATE TABLE {table_name} ({column_defs}) ENGINE = MergeTree ORDER BY ({sort_key}) SETTINGS allow_nullable_key = 1"

    def swap(
        self, tables: Sequence[Table], absent: Collection[Table] = ()
    ) -> list[str]:
        exchanges = [
            f"EXCHANGE TABLES {load_name(table)} AND {table.name}" for table in tables
        ]
        return [*map(self.create, absent), *exchanges]


def get_dialect(url: str) -> Dialect:
    if url.startswith("jdbc:derby:"):
        return Derby()
    if url.startswith(("jdbc:clickhouse:", "jdbc:ch:")):
        return ClickHouse()
    return Dialect()
