"""Read and write database tables over JDBC, in parallel across executors."""

from __future__ import annotations

import tempfile
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager, suppress
from decimal import Decimal
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.concurrency import map_concurrently
from tillstar.errors import ConfigurationError, VerificationError
from tillstar.operators.joins import matching
from tillstar.sources.dialects import (
    get_dialect,
    load_name,
    quote_columns,
    removals,
    get_replace_key,
)
from tillstar.sources.scratch import ScratchSpace, is_local_mode
from tillstar.tables import Table

JDBC_CONF_PREFIX = "spark.tillstar.jdbc"
DEFAULT_NAMES = ("star", "marts")
MAX_LOAD_ATTEMPTS = 3

ROWS_PER_CONNECTION = 20_000
"""Number of rows per additional write connection, up to the database's connection limit."""

# Derby's defaults are tuned for single-row writes: small pages and a small log make bulk loads I/O-bound.
_DERBY_STORAGE = {
    "pageSize": 32 * 2**10,
    "pageCacheSize": 4000,
    "logBufferSize": 2**20,
    "logSwitchInterval": 64 * 2**20,
    "checkpointInterval": 128 * 2**20,
    "fileSyncTransactionLog": "true",
}


def find_mismatched_rows(
    table: Table, expected_df: DataFrame, actual_df: DataFrame
) -> DataFrame:
    """Return rows whose actual and expected counts differ, with ``surplus`` as actual minus expected."""
    signed_df = (
        table.conform(expected_df)
        .withColumn("surplus", F.lit(-1))
        .union(actual_df.withColumn("surplus", F.lit(1)))
    )
    return (
        signed_df.groupBy(*table.columns)
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus != 0")
    )


class Database:
    """A JDBC database specified by the caller.

    Args:
        properties: JDBC options such as ``user`` and ``password``.
        connections: Maximum number of connections used to read or write one table.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.connections = connections
        self.dialect = get_dialect(url)
        self._is_trial = False

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> Database:
        """Resolve a database from a ``jdbc:`` URL or a name in the session configuration.

        ``spark.tillstar.jdbc.<name>.url`` sets the URL; other settings with that prefix are passed
        as JDBC options, so credentials stay in the cluster configuration. In local mode, an
        unconfigured default name falls back to a new embedded database for trial runs.
        """
        conf = spark.conf.getAll
        if name.startswith("jdbc:"):
            matching_keys = [
                key
                for key, value in conf.items()
                if key.startswith(JDBC_CONF_PREFIX) and value == name
            ]
            if not matching_keys:
                return cls(spark, name)
            prefix = matching_keys[0].removesuffix("url")
        else:
            prefix = f"{JDBC_CONF_PREFIX}.{name}."
        options = {
            key.removeprefix(prefix): value
            for key, value in conf.items()
            if key.startswith(prefix)
        }
        if "url" in options:
            return cls(
                spark, options.pop("url"), options, int(options.pop("numPartitions", 8))
            )
        if name not in DEFAULT_NAMES or not is_local_mode(spark):
            raise ConfigurationError(
                f"the database {name} is not known; set {prefix}url"
            )
        trial_db = cls.embedded(spark, tempfile.mkdtemp(prefix="tillstar-database-"))
        trial_db._is_trial = True
        return trial_db

    @classmethod
    def embedded(cls, spark: SparkSession, folder: str) -> Database:
        """Return an in-process Derby database stored in a local folder. No network port is opened."""
        system_props = spark._jvm.System.getProperties()
        system_props.putIfAbsent("derby.stream.error.file", f"{folder}/derby.log")
        for name, value in _DERBY_STORAGE.items():
            system_props.putIfAbsent(f"derby.storage.{name}", str(value))
        return cls(spark, f"jdbc:derby:{folder}/data;create=true")

    def close(self) -> None:
        """Shut down the database if it was created for a trial run. Derby signals success with an exception."""
        if self._is_trial:
            with suppress(Py4JJavaError, PySparkException):
                Database(
                    self.spark, self.url.replace(";create=true", ";shutdown=true")
                ).execute()

    def read(self, table: Table, condition: str = "1 = 1") -> DataFrame:
        """Read a table over parallel connections, using range partitions with roughly equal row counts.

        Args:
            condition: SQL predicate pushed down to the database.
        """
        numeric_cols = [
            name
            for name, dtype in table.types.items()
            if dtype in ("bigint", "int", "double")
        ]
        partition_col = quote_columns(
            [
                get_replace_key(table)
                or next(
                    (name for name in numeric_cols if "revenue" in name),
                    numeric_cols[0],
                )
            ]
        )
        from_clause = (
            f"FROM {table.name} WHERE {partition_col} IS NOT NULL AND {condition}"
        )
        stride = max(
            1,
            -(
                -int(self._column(f"SELECT COUNT(*) {from_clause}")[0])
                // self.connections
            ),
        )
        numbered_sql = f"SELECT v, ROW_NUMBER() OVER () AS n FROM (SELECT {partition_col} AS v {from_clause} ORDER BY 1) sorted"
        quantiles = self._column(
            f"SELECT v FROM ({numbered_sql}) numbered WHERE n > 1 AND MOD(n - 1, {stride}) = 0"
        )
        ranges = ["1 = 1"]
        if bounds := sorted(set(quantiles), key=Decimal):
            inner_ranges = [
                f"{partition_col} >= {low} AND {partition_col} < {high}"
                for low, high in pairwise(bounds)
            ]
            ranges = [
                f"({partition_col} < {bounds[0]} OR {partition_col} IS NULL)",
                *inner_ranges,
                f"{partition_col} >= {bounds[-1]}",
            ]
        predicates = [f"{clause} AND {condition}" for clause in ranges]
        options = {"fetchsize": "10000", **self.properties}
        return table.conform(
            self.spark.read.jdbc(
                self.url, table.name, predicates=predicates, properties=options
            )
        )

    def read_around(self, table: Table, df: DataFrame) -> DataFrame:
        """Read the rows between the minimum and maximum ID in ``df``, inclusive, with a primary key range scan."""
        min_id, max_id = df.agg(F.min(table.id), F.max(table.id)).first()
        return self.read(
            table,
            (
                "1 = 0"
                if min_id is None
                else f"{quote_columns(table.key)} BETWEEN {min_id} AND {max_id}"
            ),
        )

    def replace(self, table_dfs: Mapping[Table, DataFrame], batch_size: int) -> None:
        """Replace the contents of the given tables, dimensions first, creating any that are missing.

        Existing tables are diffed against the new data in Spark, and only changed keys or files are written.
        Tables with no key or file number, and those in a database without row-level updates, are fully reloaded.
        """
        incremental_tables = [
            table
            for table in table_dfs
            if self.dialect.transactional and get_replace_key(table) and self.has(table)
        ]
        with ScratchSpace(self.spark) as scratch:

            def find_changed_keys(table: Table) -> DataFrame:
                diff_df = find_mismatched_rows(
                    table, table_dfs[table], self.read(table)
                )
                return scratch.keep(diff_df.select(get_replace_key(table)).distinct())

            staging_dfs = dict(table_dfs)
            for table, changed_keys in map_concurrently(
                self.spark, find_changed_keys, incremental_tables
            ).items():
                staging_dfs[table] = scratch.keep(
                    matching(table_dfs[table], changed_keys)
                )
                staging_dfs[removals(table)] = (
                    changed_keys.join(
                        staging_dfs[table], get_replace_key(table), "left_anti"
                    )
                    if table.key
                    else changed_keys
                )
            self._send(staging_dfs, list(table_dfs), incremental_tables, batch_size)

    def merge(self, table_dfs: Mapping[Table, DataFrame], batch_size: int) -> None:
        """Upsert rows by key or file number, leaving all other rows unchanged."""
        existing_tables = [table for table in table_dfs if self.has(table)]
        file_deletes = {
            removals(table): table_dfs[table].select(get_replace_key(table)).distinct()
            for table in existing_tables
            if not table.key
        }
        self._send(
            {**table_dfs, **file_deletes}, list(table_dfs), existing_tables, batch_size
        )

    def _send(
        self,
        staging_dfs: Mapping[Table, DataFrame],
        tables: list[Table],
        incremental_tables: Collection[Table],
        batch_size: int,
    ) -> None:
        """Write staging tables from the executors, then apply them to the targets under the database's constraints.

        If the database supports transactions, they are applied atomically, so a failure leaves the old or new rows.
        """
        for table in staging_dfs:
            self._new_load_table(table)
        map_concurrently(
            self.spark,
            lambda table: self._fill(table, staging_dfs[table], batch_size),
            staging_dfs,
        )
        tables = sorted(tables, key=lambda table: bool(table.references))
        full_load_tables = [
            table for table in tables if table not in incremental_tables
        ]
        patch_statements = self.dialect.patch(
            [t for t in tables if t in incremental_tables],
            [t for t in incremental_tables if removals(t) in staging_dfs],
        )
        self.execute(
            *patch_statements,
            *self.dialect.swap(
                full_load_tables,
                [table for table in full_load_tables if not self.has(table)],
            ),
        )
        for table in staging_dfs:
            self._drop_load_table(table)

    def _drop_load_table(self, table: Table) -> None:
        if self._exists(load_name(table)):
            self.execute(f"DROP TABLE {load_name(table)}")

    def _new_load_table(self, table: Table) -> None:
        self._drop_load_table(table)
        self.execute(self.dialect.create_load(table))

    def _fill(self, table: Table, df: DataFrame, batch_size: int) -> None:
        """Load the staging table and verify its row count, since a task retried after committing inserts duplicates."""
        expected_count = df.count()
        partitioned_df = table.conform(df).repartition(
            min(self.connections, 1 + expected_count // ROWS_PER_CONNECTION)
        )
        options = {"batchsize": str(batch_size), **self.properties}
        if not self.dialect.transactional:
            options["isolationLevel"] = "NONE"
        for _ in range(MAX_LOAD_ATTEMPTS):
            partitioned_df.write.jdbc(self.url, load_name(table), "append", options)
            (actual_count,) = self._column(f"SELECT COUNT(*) FROM {load_name(table)}")
            if int(actual_count) == expected_count:
                return
            self._new_load_table(table)
        raise VerificationError(
            f"{load_name(table)} held {actual_count} rows instead of {expected_count}"
        )

    def has(self, table: Table) -> bool:
        return self._exists(table.name)

    def _exists(self, table_name: str) -> bool:
        """Look up the table in the JDBC metadata, so unrelated errors are not mistaken for a missing table."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            name = (
                table_name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table_name
            )
            result_set = metadata.getTables(
                connection.getCatalog(), connection.getSchema(), name, None
            )
            return name in [
                result_set.getString("TABLE_NAME") for _ in iter(result_set.next, False)
            ]

    def execute(self, *statements: str) -> None:
        """Execute SQL statements, in a single transaction if the database supports transactions."""
        with self._connection() as connection:
            statement = connection.createStatement()
            if not self.dialect.transactional:
                for sql in statements:
                    statement.execute(sql)
                return
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    statement.execute(sql)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _column(self, query: str) -> list[str]:
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(query)
            return [result_set.getString(1) for _ in iter(result_set.next, False)]

    @contextmanager
    def _connection(self) -> Iterator:
        """Yield a connection from Spark's JDBC connection factory, which finds drivers supplied with ``--jars``."""
        jvm = self.spark._jvm
        options = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )(self.url, "unused", jvm.PythonUtils.toScalaMap(self.properties))
        dialect = getattr(jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(self.url)
        connection = dialect.createConnectionFactory(options).apply(-1)
        try:
            yield connection
        finally:
            connection.close()
