"""Temporary stores, warehouses and databases for queries that write output."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tallyhouse.jobs.warehouse import Warehouse
from tallyhouse.sources.database import SETTINGS_PREFIX, Database, connect
from tallyhouse.sources.folders import scratch_path
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import STORED_TABLE_NAMES, table_path


def create_empty_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, scratch_path(spark, "store"))


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def create_populated_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a shallow clone of the stored tables that shares their data files until it is modified."""
    warehouse = create_empty_warehouse(spark)
    warehouse.adopt(
        {
            table: table_path(data_dir, stored_name)
            for table, stored_name in STORED_TABLE_NAMES.items()
        }
    )
    return warehouse


@contextmanager
def target_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the configured database. In local mode, fall back to a process-local, in-memory Derby database."""
    if configured_db := Database.from_settings(spark):
        yield configured_db
        return
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {SETTINGS_PREFIX}url to a database that all executors can reach."
        )
    # Discard Derby's log output so it does not leave a log file in the working directory.
    properties = spark.sparkContext._jvm.System.getProperties()
    properties.putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:tallyhouse_{uuid4().hex}"
    try:
        yield Database(f"{url};create=true")
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            connect(spark, Database(f"{url};drop=true"))
