"""Transactional upserts into a relational database that supports JDBC and the standard MERGE statement.

Spark's JDBC writer commits once per task and only supports inserts, so executors load staging tables
in parallel and a single database transaction then merges them into the target tables.
"""

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from closebell.operators.constraints import length_rules, require_valid
from closebell.session import is_local, new_scratch_dir
from closebell.sinks.files import Folder
from closebell.tables import Table

JDBC_URL_KEY = "spark.closebell.jdbc.url"

# The database is temporary, so disable the log file in the working directory and the flush on each commit.
_EMBEDDED_DERBY_PROPERTIES = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.system.durability": "test",
    "derby.storage.pageSize": "32768",
}


class Database:
    """Client for the database at a JDBC `url`, limited to `connections` concurrent tasks."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self._spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self._connections = connections

    def has(self, table: Table) -> bool:
        return self._exists(table.name)

    def create_table(self, table: Table) -> None:
        """Create the table with its key and check constraints if it does not exist."""
        clauses = [
            f'"{name}" {_sql_type(table, name)}{" NOT NULL" if name in table.required else ""}'
            for name in table.columns
        ]
        clauses.append(f"PRIMARY KEY ({_quote_columns(table.key)})")
        if parent := table.parent:
            clauses.append(
                f"FOREIGN KEY ({_quote_columns(parent.key)}) REFERENCES {parent.name} ({_quote_columns(parent.key)})"
            )
        for rule_name, violation_expr in table.breaches.items():
            condition = re.sub(
                rf"\b({'|'.join(table.columns)})\b", r'"\1"', violation_expr
            )
            clauses.append(
                f"CONSTRAINT {table.name}_{rule_name} CHECK (NOT ({condition}))"
            )
        if not self.has(table):
            self._execute(f"CREATE TABLE {table.name} ({', '.join(clauses)})")

    def upsert(self, batches: Sequence[tuple[Table, DataFrame]]) -> None:
        """Atomically upsert all batches by primary key, preserving the timestamps of existing rows."""
        staging_tables: list[str] = []
        try:
            self._execute(
                *(
                    self._transfer(table, self._stage(table, df, staging_tables))
                    for table, df in batches
                )
            )
        finally:
            self._execute(
                *(f"DROP TABLE {name}" for name in staging_tables if self._exists(name))
            )

    def read(self, table: Table, partition_column: str | None = None) -> DataFrame:
        """Read a table, in parallel range partitions if a date or numeric `partition_column` is given."""
        reader = self._spark.read.format("jdbc").options(
            url=self._url, dbtable=table.name, **self._properties
        )
        if partition_column:
            lower_bound, upper_bound = self._first_row(
                f'SELECT MIN("{partition_column}"), MAX("{partition_column}") FROM {table.name}',
                width=2,
            )
            if lower_bound is not None:
                reader = reader.options(
                    partitionColumn=partition_column,
                    lowerBound=lower_bound,
                    upperBound=upper_bound,
                    numPartitions=self._connections,
                )
        return table.conform(reader.option("fetchsize", 10_000).load())

    def _stage(self, table: Table, df: DataFrame, staging_tables: list[str]) -> str:
        """Write `df` to a new, deduplicated staging table and return its name.

        Every table created is appended to `staging_tables` for the caller to drop.
        """
        # Validate lengths first: the database's CAST would silently truncate overlong strings.
        row_count = require_valid(df, table, length_rules(table, table.columns)).rows
        staging_table = f"stage_{uuid.uuid4().hex}"
        staging_tables.append(staging_table)
        varchar_key_ddl = ", ".join(
            f"{column} {_sql_type(table, column)}"
            for column in table.key
            if column in table.max_lengths
        )
        writer = table.conform(df).write.options(
            numPartitions=self._connections, batchsize=10_000
        )
        writer.option("createTableColumnTypes", varchar_key_ddl).jdbc(
            self._url, staging_table, properties=self._properties
        )

        # A task lost after committing is retried and writes duplicate rows, so deduplicate if the counts differ.
        (staged_count,) = self._first_row(
            f"SELECT COUNT(*) FROM {staging_table}", width=1
        )
        if int(staged_count) == row_count:
            return staging_table
        staging_tables.append(f"{staging_table}_once")
        cast_exprs = ", ".join(_cast_column(table, column) for column in table.columns)
        self._execute(
            f"CREATE TABLE {staging_table}_once AS SELECT {_quote_columns(table.columns)} FROM {table.name} WITH NO DATA",
            f"INSERT INTO {staging_table}_once SELECT DISTINCT {cast_exprs} FROM {staging_table} s",
        )
        return f"{staging_table}_once"

    def _transfer(self, table: Table, staging_table: str) -> str:
        """Build the MERGE statement from staging to target, or a plain INSERT if the target is empty."""
        columns = _quote_columns(table.columns)
        values = ", ".join(_cast_column(table, name) for name in table.columns)
        if self._first_row(
            f'SELECT MIN("{table.key[0]}") FROM {table.name}', width=1
        ) == [None]:
            return f"INSERT INTO {table.name} ({columns}) SELECT {values} FROM {staging_table} s"
        merge_condition = " AND ".join(f't."{name}" = s."{name}"' for name in table.key)
        update_columns = [
            name for name in table.columns if name not in (*table.key, table.stamp)
        ]
        assignments = ", ".join(
            f'"{name}" = {_cast_column(table, name)}' for name in update_columns
        )
        return (
            f"MERGE INTO {table.name} t USING {staging_table} s ON {merge_condition} WHEN MATCHED THEN UPDATE SET {assignments}"
            f" WHEN NOT MATCHED THEN INSERT ({columns}) VALUES ({values})"
        )

    def _execute(self, *statements: str) -> None:
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    def _first_row(self, query: str, width: int) -> list[str | None]:
        with self._transaction() as connection:
            result_set = connection.createStatement().executeQuery(query)
            result_set.next()
            return [result_set.getString(index + 1) for index in range(width)]

    def _exists(self, table_name: str) -> bool:
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                table_name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table_name
            )
            return metadata.getTables(
                None, connection.getSchema(), stored_name, None
            ).next()

    @contextmanager
    def _transaction(self) -> Iterator:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def load_database_config(spark: SparkSession) -> Database:
    """Build a `Database` from the `url`, `user` and `password` settings under `spark.closebell.jdbc`."""
    credentials = {
        name: spark.conf.get(f"spark.closebell.jdbc.{name}", None)
        for name in ("user", "password")
    }
    return Database(
        spark,
        spark.conf.get(JDBC_URL_KEY),
        {name: value for name, value in credentials.items() if value},
    )


@contextmanager
def trial_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the configured database, falling back to a temporary embedded one in local mode.

    The fallback is a Derby database in a scratch directory, shut down on exit. Only this process
    can open it, so a cluster must configure its own database.
    """
    scratch_uri = urlparse(Folder(spark, new_scratch_dir(spark, "database")).root)
    if (
        spark.conf.get(JDBC_URL_KEY, None)
        or not is_local(spark)
        or scratch_uri.scheme != "file"
    ):
        yield load_database_config(spark)
        return
    java = spark._jvm.java
    for name, value in _EMBEDDED_DERBY_PROPERTIES.items():
        java.lang.System.setProperty(name, value)
    url = f"jdbc:derby:{scratch_uri.path}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        # Derby signals a successful shutdown by throwing an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};shutdown=true")


def _sql_type(table: Table, column: str) -> str:
    return (
        f"VARCHAR({table.max_lengths[column]})"
        if column in table.max_lengths
        else table.columns[column].upper()
    )


def _cast_column(table: Table, column: str) -> str:
    return f'CAST(s."{column}" AS {_sql_type(table, column)})'


def _quote_columns(columns: Iterable[str]) -> str:
    return ", ".join(f'"{name}"' for name in columns)
