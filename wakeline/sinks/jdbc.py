"""Read from and write to a relational database over JDBC."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import partial

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.distribution import run_concurrently
from wakeline.storage.workspace import is_local

URL_CONF_KEY = "spark.wakeline.jdbc.url"
# Column name overrides for the database, such as "ais_message.report_time=timestamp,...".
COLUMNS_CONF_KEY = "spark.wakeline.jdbc.columns"

_MAX_COPY_ATTEMPTS = 3

# Derby signals a successful database drop by raising an exception with this SQLSTATE.
_DERBY_DROPPED_SQLSTATE = "08006"


@dataclass(frozen=True)
class MergeSpec:
    """Rules for merging rows into a table on ``key``. Only rows with new keys are inserted.

    If ``column`` is set, matched rows have that column updated to the SQL expression ``combine``,
    where ``{held}`` is the existing value and ``{new}`` is the incoming value. Otherwise, matched
    rows are left unchanged.
    """

    key: str
    column: str | None = None
    combine: str = "{new}"


@dataclass(frozen=True)
class Database:
    """A JDBC client that opens at most ``connections`` connections per table being copied.

    ``columns`` maps ``table.column`` to the column name in the database, where the two differ.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    rows_per_insert: int = 10_000
    columns: Mapping[str, str] = field(default_factory=dict)

    def append(
        self,
        table_dfs: Mapping[str, DataFrame],
        merge_specs: Mapping[str, MergeSpec] | None = None,
    ) -> None:
        """Append rows to tables exactly once, in the given order and in a single transaction.

        Spark tasks write the rows to staging tables. The database then inserts them into each
        target table, or merges them if the table has an entry in ``merge_specs``. Missing target
        tables are created.
        """
        spark = next(iter(table_dfs.values())).sparkSession
        staging_jobs = []
        load_statements = []
        drop_statements = []
        try:
            for table, df in table_dfs.items():
                staging_table = f"staging_{uuid.uuid4().hex}"
                df = df.withColumnsRenamed(self._names(table))
                for table_to_create in (table, staging_table):
                    self._copy(table_to_create, df.filter("false"), tasks=1)
                staging_jobs.append(partial(self._stage, staging_table, df))
                load_statements += self._transfer(
                    table, staging_table, df.columns, (merge_specs or {}).get(table)
                )
                drop_statements.append(f"DROP TABLE {staging_table}")
            run_concurrently(spark, *staging_jobs)
            self._execute(spark, load_statements)
        finally:
            if drop_statements:
                self._execute(spark, drop_statements)

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a table, optionally in parallel by range-partitioning an integer or time column."""
        column_mapping = self._names(table)
        options = {"preferTimestampNTZ": "true", "fetchsize": "10000"} | dict(
            self.properties
        )
        predicates = split_by and self._ranges(
            spark, table, self._quoted(table, split_by)
        )
        df = spark.read.jdbc(self.url, table, predicates=predicates, properties=options)
        return df.withColumnsRenamed(
            {db_name: spark_name for spark_name, db_name in column_mapping.items()}
        )

    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Return whether the table exists under the given name or its uppercase form."""
        with closing(self._connect(spark)) as connection:
            metadata = connection.getMetaData()
            schema = connection.getSchema()
            candidate_names = {table, table.upper()}
            return any(
                metadata.getTables(None, schema, name, None).next()
                for name in candidate_names
            )

    def _names(self, table: str) -> dict[str, str]:
        entries = (
            (*qualified_name.split("."), db_name)
            for qualified_name, db_name in self.columns.items()
        )
        return {
            spark_name: db_name
            for table_name, spark_name, db_name in entries
            if table_name == table
        }

    def _quoted(self, table: str, column: str) -> str:
        return f'"{self._names(table).get(column, column)}"'

    def _ranges(self, spark: SparkSession, table: str, column: str) -> list[str] | None:
        bounds_query = f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}) extremes"
        low, high = self.read(spark, bounds_query).first()
        if low == high or self.connections == 1:
            return None
        boundaries = [
            low + (high - low) // self.connections * i
            for i in range(1, self.connections)
        ]
        if not isinstance(low, int):
            boundaries = [
                f"{{ts '{boundary.isoformat(' ', 'seconds')}'}}"
                for boundary in boundaries
            ]
        return [
            f"{column} < {boundaries[0]} OR {column} IS NULL",
            *(
                f"{column} >= {start} AND {column} < {end}"
                for start, end in zip(boundaries, boundaries[1:])
            ),
            f"{column} >= {boundaries[-1]}",
        ]

    def _transfer(
        self,
        table: str,
        staging_table: str,
        column_names: list[str],
        merge_spec: MergeSpec | None,
    ) -> list[str]:
        """Build the SQL statements that insert or merge staged rows into the target table."""
        column_list = ", ".join(f'"{name}"' for name in column_names)
        insert_sql = f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging_table}"
        if merge_spec is None:
            return [insert_sql]
        key = self._quoted(table, merge_spec.key)
        statements = [f"CREATE INDEX {staging_table}_key ON {staging_table} ({key})"]
        if merge_spec.column:
            column = self._quoted(table, merge_spec.column)
            update_expr = merge_spec.combine.format(
                held=f"{table}.{column}", new=f"{staging_table}.{column}"
            )
            statements.append(
                f"UPDATE {table} SET {column} = "
                f"(SELECT {update_expr} FROM {staging_table} WHERE {staging_table}.{key} = {table}.{key}) "
                f"WHERE {key} IN (SELECT {key} FROM {staging_table})"
            )
        delete_matched_sql = (
            f"DELETE FROM {staging_table} WHERE {key} IN (SELECT {key} FROM {table})"
        )
        return [*statements, delete_matched_sql, insert_sql]

    def _stage(self, staging_table: str, df: DataFrame) -> None:
        """Write rows to a staging table and verify the row count.

        A task that fails just after committing is retried and writes duplicate rows. If the row
        count does not match, the staging table is cleared and the write is retried.
        """
        spark = df.sparkSession
        expected_count = df.count()
        count_query = f"(SELECT COUNT(*) AS copied FROM {staging_table}) counted"
        for _ in range(_MAX_COPY_ATTEMPTS):
            self._copy(
                staging_table,
                df,
                min(self.connections, expected_count // self.rows_per_insert + 1),
            )
            if self.read(spark, count_query).first()[0] == expected_count:
                return
            self._execute(spark, [f"DELETE FROM {staging_table}"])
        raise RuntimeError(
            f"No copy held exactly the {expected_count} rows that were sent."
        )

    def _copy(self, table: str, df: DataFrame, tasks: int) -> None:
        # Convert NaN to NULL because standard SQL has no NaN.
        select_exprs = [
            f"nanvl({name}, NULL) AS {name}" if dtype == "double" else name
            for name, dtype in df.dtypes
        ]
        options = {"batchsize": str(self.rows_per_insert), **self.properties}
        df.selectExpr(*select_exprs).repartition(tasks).write.jdbc(
            self.url, table, "append", options
        )

    def _execute(self, spark: SparkSession, statements: list[str]) -> None:
        """Execute the statements in a single transaction."""
        with closing(self._connect(spark)) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _connect(self, spark: SparkSession) -> JavaObject:
        java = spark.sparkContext._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        return java.sql.DriverManager.getConnection(self.url, properties)


def parse_column_mapping(text: str) -> dict[str, str]:
    """Parse comma-separated ``table.column=name`` pairs into a ``Database.columns`` mapping."""
    return dict(pair.strip().split("=") for pair in text.split(",") if pair.strip())


@contextmanager
def configured_database(spark: SparkSession, columns: str = "") -> Iterator[Database]:
    """Yield the database configured by ``spark.wakeline.jdbc.url``.

    The column mapping comes from ``spark.wakeline.jdbc.columns``, falling back to ``columns``.
    If no URL is set, a local-mode session gets a temporary in-memory Derby database for dry runs,
    which is dropped when the ``with`` block exits.
    """
    url = spark.conf.get(URL_CONF_KEY, None)
    column_mapping = parse_column_mapping(spark.conf.get(COLUMNS_CONF_KEY, columns))
    if url:
        yield Database(url, columns=column_mapping)
        return
    if not is_local(spark):
        raise ValueError(
            f"Set {URL_CONF_KEY} to a database that every executor can reach."
        )
    java = spark.sparkContext._jvm.java
    java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:wakeline{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        # More connections would only add lock contention in Derby.
        yield Database(url, connections=2, columns=column_mapping)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _DERBY_DROPPED_SQLSTATE:
                raise
