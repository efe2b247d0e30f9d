"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.operators.frames import summary_frame
from tallyhouse.queries.duckdb_sql import load_duckdb_sql
from tallyhouse.schemas import CUSTOMERS, INGESTED_AT, ORDER_ITEMS, ORDERS
from tallyhouse.session import overridden
from tallyhouse.sources.tables import INPUT_SCHEMAS, table_path

# Force small tables onto the large-data code paths: shuffle joins and windows split across many partitions.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(iso_timestamp: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=timezone.utc)


def make_df(rows: Iterable[Sequence], schema: StructType | str) -> DataFrame:
    return summary_frame(SparkSession.builder.getOrCreate(), rows, schema)


# All names and addresses in these rows, and throughout the tests, are fictional.
def customer(
    customer_id="1",
    email=None,
    name="Ama Moss",
    signup="2025-01-01",
    country="ZA",
    active="true",
) -> tuple:
    return (
        customer_id,
        f"user{customer_id}@shop.example" if email is None else email,
        name,
        signup,
        country,
        active,
    )


def order(
    order_id="10",
    customer_id="1",
    ts="2025-03-01T08:00:00Z",
    status="placed",
    total="10.00",
    currency="ZAR",
):
    return order_id, customer_id, ts, status, total, currency


def make_item(
    order_id="10",
    line_no="1",
    sku="MUG-1",
    quantity="2",
    price="5.00",
    category="Kitchen",
) -> tuple:
    return order_id, line_no, sku, quantity, price, category


def stored_customer(
    customer_id=1,
    email=None,
    name="Ama Moss",
    signup="2025-01-01",
    country="ZA",
    active=True,
):
    return customer(
        customer_id, email, name, date.fromisoformat(signup), country, active
    )


def stored_order(
    order_id=10,
    customer_id=1,
    ts="2025-03-01T08:00",
    status="placed",
    total="10.00",
    currency="ZAR",
):
    return order_id, customer_id, at(ts), status, Decimal(total), currency


def stored_item(
    order_id=10, line_no=1, sku="MUG-1", quantity=2, price="5.00", category="Kitchen"
) -> tuple:
    return order_id, line_no, sku, quantity, Decimal(price), category


def make_export(customers=(), orders=(), items=()) -> dict[str, DataFrame]:
    records_by_entity = {CUSTOMERS: customers, ORDERS: orders, ORDER_ITEMS: items}
    return {
        entity.name: make_df(records, entity.raw_schema)
        for entity, records in records_by_entity.items()
    }


def write_parquet(
    path: Path | str, rows: Iterable[Sequence], schema: StructType
) -> None:
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(folder: Path, **rows: Iterable[Sequence]) -> str:
    """Write all input tables to `folder` and return its path. Unspecified tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        write_parquet(table_path(str(folder), name), rows.get(name, []), schema)
    return str(folder)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as plain tuples in result order, with lists converted to tuples and timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*[column.to_pylist() for column in table.columns])
    return [
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    ]


def largest_partition_share(rows: DataFrame) -> float:
    partition_sizes = Counter(
        partition_id
        for partition_id, *_ in collect_rows(
            rows.selectExpr("spark_partition_id()", "*")
        )
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def count_scanned_rows(rows: DataFrame) -> int:
    """Execute the DataFrame and return the total number of rows output by its Parquet scans."""
    with overridden(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        executed_df = rows.select("*")
        executed_df.collect()
    leaves = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def assert_same_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    actual_counts = Counter(collect_rows(actual))
    expected_counts = Counter(expected)
    unexpected = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus {unexpected[:4]}, {len(missing)} missing {missing[:4]}"


def run_duckdb(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(folder, name)}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result_df: DataFrame, name: str, folder: str, ordered: bool = False
) -> None:
    """Assert that columns, types and rows match the DuckDB reference query, excluding the ingestion timestamp."""
    expected, actual = run_duckdb(folder, load_duckdb_sql(name)), result_df.toArrow()
    if INGESTED_AT in actual.column_names:
        assert (
            actual[INGESTED_AT].null_count == 0
            and len(actual[INGESTED_AT].unique()) <= 1
        )
        actual = actual.drop_columns(INGESTED_AT)
    actual_fields, expected_fields = (
        [(column.name, column.type.id) for column in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_fields == expected_fields
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert_same_rows(actual, collect_rows(expected))
    assert not ordered or collect_rows(actual) == collect_rows(
        expected
    ), "The rows are out of order."
