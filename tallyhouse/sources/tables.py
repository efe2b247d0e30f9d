"""Readers for a data folder's input tables. Each is a `<name>.parquet` file or folder, read with an explicit schema."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.schemas import CUSTOMERS, ENTITIES, LANDING_FILES_SCHEMA, ORDERS, Tables

INPUT_SCHEMAS = {
    **{f"raw_{entity.name}": entity.raw_schema for entity in ENTITIES},
    **{f"manual_{entity.name}": entity.raw_schema for entity in (CUSTOMERS, ORDERS)},
    **{f"stored_{entity.name}": entity.schema for entity in ENTITIES},
    **{entity.quarantine_table: entity.quarantine_schema for entity in ENTITIES},
    "customer_feed": CUSTOMERS.feed_schema,
    "order_feed": ORDERS.feed_schema,
    "landing_files": LANDING_FILES_SCHEMA,
}

# Maps each warehouse table to the input table that holds its rows.
STORED_TABLE_NAMES = {
    **{entity.name: f"stored_{entity.name}" for entity in ENTITIES},
    **{entity.quarantine_table: entity.quarantine_table for entity in ENTITIES},
}

# Approximate micro-batch size when processing a backlog. Results do not depend on batch boundaries.
BYTES_PER_BATCH = 64 * 2**30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_parquet(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a folder's existing and newly arriving Parquet files as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", BYTES_PER_BATCH)
        .parquet(folder)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    # The streaming file source requires a directory or a glob. Braces form a glob, so a single file works too.
    return stream_parquet(
        spark, table_path(data_dir, "{" + name + "}"), INPUT_SCHEMAS[name]
    )


class InputTables(Mapping[str, DataFrame]):
    """A lazy mapping of aliases to input tables. Each table's file listing is cached on first access."""

    def __init__(self, inputs: Mapping[str, str], read_fn: Callable[[str], DataFrame]):
        self._inputs = inputs
        self._read = cache(read_fn)

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(self._inputs[name])

    def __iter__(self) -> Iterator[str]:
        return iter(self._inputs)

    def __len__(self) -> int:
        return len(self._inputs)


def read_raw_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Return the unvalidated export tables, keyed by entity name."""
    inputs = {entity.name: f"raw_{entity.name}" for entity in ENTITIES}
    return InputTables(inputs, partial(read_table, spark, data_dir))


def read_stored_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Return previously loaded data, keyed by the names of the six warehouse tables."""
    return InputTables(STORED_TABLE_NAMES, partial(read_table, spark, data_dir))
