"""A JDBC sink that loads multiple tables atomically.

Spark's JDBC writer commits per task, and a retried task may write duplicate rows. Executors therefore write to staging
tables, and a single transaction then inserts each row into its target table exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import encode, expr, length
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tallyhouse.operators.constraints import Constraints
from tallyhouse.session import run_in_parallel

SETTINGS_PREFIX = "spark.tallyhouse.jdbc."

# Default connections per table and rows per insert batch. Override them with Spark configs under SETTINGS_PREFIX.
WRITE_OPTIONS = {"numPartitions": "16", "batchsize": "10000"}


class Dialect(NamedTuple):
    """Database-specific type mappings for free text, text compared by constraints, and timestamps."""

    free_text: str
    comparable_text: str
    has_zones: bool = True
    units_per_character: int = 1
    longest_comparable: int | None = None


class ValueTooLongError(ValueError):
    """Raised when a value is too long for any database type that supports the column's constraints."""


POSTGRESQL = Dialect("TEXT", "TEXT")

# Derby has no time zone-aware type, so timestamps are stored as naive UTC. It measures text in UTF-16 code units.
DERBY = Dialect(
    "CLOB",
    "VARCHAR(32672)",
    has_zones=False,
    units_per_character=2,
    longest_comparable=32672,
)

DIALECTS = {"postgresql": POSTGRESQL, "derby": DERBY}


@dataclass(frozen=True)
class Database:
    """A JDBC URL and connection options such as `user` and `password`. The driver JAR must be on Spark's classpath."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """Build a `Database` from the `spark.tallyhouse.jdbc.*` configs, or return None if `url` is not set."""
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        return cls(options.pop("url"), options) if "url" in options else None

    @property
    def dialect(self) -> Dialect:
        vendor = self.url.split(":")[1]
        if vendor not in DIALECTS:
            raise ValueError(
                f"No column types are known for {vendor}; supported are {', '.join(DIALECTS)}."
            )
        return DIALECTS[vendor]


class Transaction:
    """Executes SQL statements on an open JDBC connection."""

    def __init__(self, connection):
        self._connection = connection
        self._statement = connection.createStatement()

    def run(self, sql: str) -> int:
        """Execute a statement and return the number of affected rows."""
        return self._statement.executeLargeUpdate(sql)

    def value(self, sql: str) -> Any:
        """Execute a query and return its scalar result."""
        result = self._statement.executeQuery(sql)
        result.next()
        return result.getObject(1)

    def count(self, table: str) -> int:
        return self.value(f"SELECT COUNT(*) FROM {table}")

    def has_table(self, table: str) -> bool:
        metadata = self._connection.getMetaData()
        stored_name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
        return metadata.getTables(
            None, self._connection.getSchema(), stored_name, None
        ).next()


def connect(spark: SparkSession, database: Database):
    """Open a `java.sql.Connection` to the database."""
    java = spark.sparkContext._jvm.java
    properties = java.util.Properties()
    for name, value in database.options.items():
        properties.setProperty(name, value)
    return java.sql.DriverManager.getConnection(database.url, properties)


@contextmanager
def transaction(spark: SparkSession, database: Database) -> Iterator[Transaction]:
    """Yield a transaction that commits on success and rolls back on any exception."""
    connection = connect(spark, database)
    try:
        connection.setAutoCommit(False)
        yield Transaction(connection)
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.close()


def column_type(
    column: StructField, dialect: Dialect, constraints: Constraints | None = None
) -> str:
    if isinstance(column.dataType, TimestampType):
        return "TIMESTAMP WITH TIME ZONE" if dialect.has_zones else "TIMESTAMP"
    if not isinstance(column.dataType, StringType):
        return column.dataType.simpleString().upper()
    if constraints and column.name in constraints.code_lengths:
        return f"VARCHAR({constraints.code_lengths[column.name] * dialect.units_per_character})"
    return (
        dialect.comparable_text
        if constraints and constraints.compares(column.name)
        else dialect.free_text
    )


def create_table_sql(
    table: str, schema: StructType, constraints: Constraints, dialect: Dialect
) -> str:
    definitions = [
        f"{column.name} {column_type(column, dialect, constraints)}"
        + (" NOT NULL" if column.name in constraints.not_null else "")
        for column in schema
    ]
    clauses = {
        name: f"UNIQUE ({', '.join(key)})" for name, key in constraints.unique.items()
    }
    clauses |= {
        name: f"CHECK ({condition})" for name, condition in constraints.checks.items()
    }
    if constraints.primary_key:
        clauses["primary_key"] = f"PRIMARY KEY ({', '.join(constraints.primary_key)})"
    if constraints.foreign_key:
        column, parent_table = constraints.foreign_key
        clauses["foreign_key"] = (
            f"FOREIGN KEY ({column}) REFERENCES {parent_table} ({column})"
        )
    definitions += [
        f"CONSTRAINT {table}_{name} {clause}" for name, clause in clauses.items()
    ]
    return f"CREATE TABLE {table} ({', '.join(definitions)})"


def bulk_load(
    spark: SparkSession,
    database: Database,
    tables: Mapping[str, DataFrame],
    constraints: Mapping[str, Constraints],
    replace: bool = False,
) -> None:
    """Atomically append Parquet-backed DataFrames to existing database tables, or overwrite them if `replace` is set.

    `tables` must list parent tables before their child tables.
    """
    for table, df in tables.items():
        _validate_text_lengths(table, df, constraints[table], database.dialect)
    run_id = uuid4().hex[:12]
    staging_tables = {table: f"staging_{run_id}_{table}" for table in tables}
    with transaction(spark, database) as txn:
        for table, df in tables.items():
            txn.run(
                _staging_table_sql(staging_tables[table], df.schema, database.dialect)
            )
    try:
        staging_tasks = [
            partial(
                stage_rows,
                df,
                constraints[table].primary_key,
                database,
                staging_tables[table],
            )
            for table, df in tables.items()
        ]
        row_counts = dict(zip(tables, run_in_parallel(spark, staging_tasks)))
        with transaction(spark, database) as txn:
            for table in reversed(list(tables)):
                txn.run(f"LOCK TABLE {table} IN EXCLUSIVE MODE")
                if replace:
                    txn.run(f"DELETE FROM {table}")
            for table, df in tables.items():
                insert_sql = _insert_sql(
                    table, df.schema, constraints[table], database.dialect
                )
                _insert_from_staging(
                    txn, insert_sql, staging_tables[table], row_counts[table]
                )
    finally:
        with transaction(spark, database) as txn:
            for name in staging_tables.values():
                txn.run(f"DROP TABLE {name}")


def _validate_text_lengths(
    table: str, rows: DataFrame, constraints: Constraints, dialect: Dialect
) -> None:
    """Raise if a string exceeds the dialect's limit, as the cast from the staging table would silently truncate it."""
    text_columns = [
        name
        for name, data_type in rows.dtypes
        if data_type == "string" and constraints.compares(name)
    ]
    for name in text_columns if dialect.longest_comparable else []:
        if not rows.where(
            length(encode(name, "UTF-16BE")) > 2 * dialect.longest_comparable
        ).isEmpty():
            raise ValueTooLongError(
                f"{table}.{name} has a value that does not fit {dialect.comparable_text}."
            )


def _staging_table_sql(name: str, schema: StructType, dialect: Dialect) -> str:
    columns = ", ".join(
        f"{column.name} {column_type(column, dialect)}" for column in schema
    )
    metadata_columns = "file_hash BIGINT, row_index BIGINT, arrival BIGINT GENERATED ALWAYS AS IDENTITY"
    return f"CREATE TABLE {name} ({columns}, {metadata_columns})"


def stage_rows(
    rows: DataFrame, key: Sequence[str], database: Database, staging_table: str
) -> int:
    """Write rows to a staging table and return the source row count.

    Each row carries its Parquet file path hash and row index, which distinguish duplicates caused by task retries
    from duplicates in the source. Partitions are sorted by key, the order in which the database indexes fastest.
    """
    staged_df = rows.selectExpr(
        "*", "xxhash64(_metadata.file_path) AS file_hash", "_metadata.row_index"
    )
    if not database.dialect.has_zones:
        timestamp_columns = [
            column.name
            for column in rows.schema
            if isinstance(column.dataType, TimestampType)
        ]
        utc_ntz_template = "TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_micros({}) * INTERVAL '0.000001' SECOND"
        staged_df = staged_df.withColumns(
            {name: expr(utc_ntz_template.format(name)) for name in timestamp_columns}
        )
    writer = (staged_df.sortWithinPartitions(*key) if key else staged_df).write
    writer.jdbc(
        database.url,
        staging_table,
        mode="append",
        properties=WRITE_OPTIONS | dict(database.options),
    )
    return rows.count()


def _insert_sql(
    table: str, schema: StructType, constraints: Constraints, dialect: Dialect
) -> str:
    values = ", ".join(
        f"CAST({column.name} AS {column_type(column, dialect, constraints)})"
        for column in schema
    )
    return f"INSERT INTO {table} ({', '.join(schema.fieldNames())}) SELECT {values}"


def _insert_from_staging(
    txn: Transaction, insert_sql: str, staging_table: str, expected_count: int
) -> None:
    source = staging_table
    if txn.count(staging_table) > expected_count:
        dedup_sql = f"SELECT MIN(arrival) AS first_arrival FROM {staging_table} GROUP BY file_hash, row_index"
        source += f" JOIN ({dedup_sql}) AS firsts ON arrival = first_arrival"
    if (inserted_count := txn.run(f"{insert_sql} FROM {source}")) != expected_count:
        raise RuntimeError(
            f"{staging_table} gave {inserted_count} rows instead of {expected_count}."
        )
