"""Tests for atomic loads into a warehouse and a database."""

import duckdb
import pytest
from pyspark.errors import ParseException
from tallyhouse.jobs.warehouse import ConfirmationRequired
from tallyhouse.plans.adhoc import NotReadOnlyError
from tallyhouse.queries.scratch import target_database
from tallyhouse.schemas import CUSTOMERS, ORDERS
from tallyhouse.sources import database as sink
from tests.support import (
    customer,
    make_df,
    order,
    collect_rows,
    stored_customer,
    stored_order,
)


def read_sorted_ids(warehouse, table):
    return sorted(row[0] for row in collect_rows(warehouse.read(table)))


@pytest.fixture
def filled(warehouse):
    """Return a warehouse seeded with rows that already have data quality issues."""
    customers = [
        stored_customer(90, "old@shop.example"),
        stored_customer(91, "old@shop.example"),
    ]
    orders = [stored_order(95, customer_id=99, status="Lost")]
    warehouse.restore(
        {
            "customers": make_df(customers, CUSTOMERS.schema),
            "orders": make_df(orders, ORDERS.schema),
        }
    )
    return warehouse


def test_init_and_truncate_are_idempotent(filled):
    version = filled.snapshot().version
    filled.init()
    with pytest.raises(ConfirmationRequired):
        filled.truncate()
    assert filled.snapshot().version == version
    filled.truncate(confirm=True)
    filled.truncate(confirm=True)
    assert filled.snapshot().version == version + 1
    assert collect_rows(filled.read("v_top_customers")) == []


def test_reading_missing_warehouse_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.tables()


def test_sql_is_read_only(filled, tmp_path):
    wide_query = (
        f"SELECT {'1, ' * 30}java_method('java.lang.System', 'lineSeparator') AS call"
    )
    statements = [
        wide_query,
        f"SELECT * FROM orders WHERE EXISTS ({wide_query})",
        "SELECT IDENTIFIER('try_' || 'reflect')('java.lang.System', 'lineSeparator')",
        "DROP VIEW orders",
        "DELETE FROM orders",
        "TRUNCATE TABLE orders",
        "SET spark.sql.ansi.enabled = false",
        "/* SELECT */ CREATE TABLE copy USING parquet AS SELECT * FROM orders",
        f"WITH o AS (SELECT * FROM orders) INSERT OVERWRITE DIRECTORY '{tmp_path}/out' USING csv SELECT * FROM o",
        "EXECUTE IMMEDIATE 'DROP VIEW orders'",
        f"SELECT TRANSFORM(order_id) USING 'touch {tmp_path}/out' FROM orders",
        "SELECT (SELECT java_method('java.lang.System', 'lineSeparator'))",
    ]
    for statement in statements:
        with pytest.raises(NotReadOnlyError):
            filled.sql(statement)
    with pytest.raises(ParseException):
        filled.sql("SELECT 1; DROP VIEW orders")
    assert not (tmp_path / "out").exists()
    assert collect_rows(
        filled.sql("SELECT 'drop', order_id FROM ORDERS WHERE status = :s;", s="Lost")
    ) == [("drop", 95)]
    assert collect_rows(
        filled.sql("SELECT '{a}' FROM orders WHERE status != 'reflect(ed)' -- harmless")
    ) == [("{a}",)]


@pytest.fixture
def database(spark):
    with target_database(spark) as in_memory_db:
        yield in_memory_db


def read_jdbc_rows(spark, database, table):
    return collect_rows(
        spark.read.jdbc(database.url, table, properties={"preferTimestampNTZ": "true"})
    )
