"""Warehouse of three clean tables, three quarantine tables and the views over them."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import year

from tallyhouse.functions.times import month_label
from tallyhouse.operators.frames import conform_to_schema
from tallyhouse.plans.adhoc import get_relation, run_sql
from tallyhouse.plans.view_definitions import view_definitions
from tallyhouse.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, WAREHOUSE_SCHEMAS, Tables
from tallyhouse.sources.catalog import define_views, short_digest, build_table_query
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.store import TableLayout, Snapshot, Table, TableStore


class ConfirmationRequired(RuntimeError):
    """Raised when a destructive operation is rejected because it was not confirmed."""


class Warehouse(TableStore):
    """A table store that always contains the six warehouse tables."""

    # Layouts take the place of database indexes. A merge rewrites only the time partitions with changed rows.
    layouts = {
        CUSTOMERS.name: TableLayout(CUSTOMERS.key, lambda: year("signup_date")),
        ORDERS.name: TableLayout(
            ("customer_id", "order_ts"), lambda: month_label("order_ts")
        ),
        ORDER_ITEMS.name: TableLayout(("sku",)),
    }

    @property
    def database(self) -> str:
        """Name of the Spark catalog database in which `open` registers this warehouse."""
        return f"tallyhouse_{short_digest(self.location)}"

    def snapshot(self) -> Snapshot:
        snapshot = super().snapshot()
        snapshot.tables = {
            name: Table(schema) for name, schema in WAREHOUSE_SCHEMAS.items()
        } | snapshot.tables
        return snapshot

    def publish(self, snapshot: Snapshot) -> bool:
        published = super().publish(snapshot)
        if published and self.spark.catalog.databaseExists(self.database):
            self._point_names_at_tables()
        return published

    def init(self) -> str:
        """Create the tables unless they exist, and `open` the warehouse. Repeating this changes no data."""
        with self.change() as txn:
            if not txn.base.version:
                txn.commit()
        return self.open()

    def open(self) -> str:
        """Register the six tables and eight views in the catalog and return the database name.

        They are visible to all sessions sharing the catalog, and a commit from any of those sessions refreshes them.
        Spark's in-memory catalog lasts for the lifetime of the application; a metastore persists beyond it.
        """
        self.committed()
        escaped_path = (
            (self.folder / "catalog").replace("\\", "\\\\").replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{escaped_path}'"
        )
        self._point_names_at_tables()
        define_views(self.spark, self.database, view_definitions(self.database))
        return self.database

    def _point_names_at_tables(self) -> None:
        tables = self.snapshot().tables
        define_views(
            self.spark,
            self.database,
            {name: build_table_query(tables[name]) for name in WAREHOUSE_SCHEMAS},
        )

    def committed(self) -> Snapshot:
        """Return the latest snapshot. Unlike `snapshot`, raise if no warehouse exists at this location."""
        snapshot = self.snapshot()
        if not snapshot.version:
            raise FileNotFoundError(
                f"There is no warehouse at {self.location}; initialise or load it first."
            )
        return snapshot

    def tables(self) -> Tables:
        """Return all six tables from the latest committed snapshot."""
        snapshot = self.committed()
        return {name: snapshot[name] for name in WAREHOUSE_SCHEMAS}

    def read(self, name: str) -> DataFrame:
        """Return the current rows of a table or view."""
        return get_relation(self.tables(), name)

    def sql(self, text: str, **parameters: Any) -> DataFrame:
        """Run a read-only query against the latest snapshot."""
        return run_sql(self.spark, self.tables(), text, parameters)

    def adopt(self, paths: Mapping[str, str]) -> None:
        """Attach existing Parquet data to tables without validating or copying it. The files are never modified."""
        with self.change() as txn:
            for name, path in paths.items():
                txn.attach(name, WAREHOUSE_SCHEMAS[name], Folder(self.spark, path).path)
            txn.commit()

    def restore(self, tables: Tables) -> None:
        """Append rows to tables without validation, e.g. when migrating from another system."""
        with self.change() as txn:
            txn.append_all(
                {
                    name: conform_to_schema(df, WAREHOUSE_SCHEMAS[name])
                    for name, df in tables.items()
                }
            )
            txn.commit()

    def truncate(self, confirm: bool = False) -> None:
        """Atomically truncate all tables and reset the load state. Schemas and views are preserved."""
        if not confirm:
            raise ConfirmationRequired("Emptying the warehouse must be confirmed.")
        with self.change() as txn:
            txn.clear_all()
            if (txn.tables, txn.marks) != (txn.base.tables, txn.base.marks):
                txn.commit()
