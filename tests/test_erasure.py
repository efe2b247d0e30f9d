"""Tests for customer data erasure across all six tables. All personal data is synthetic."""

import pytest

from tallyhouse.jobs.erasure import erase_customers
from tallyhouse.schemas import WAREHOUSE_SCHEMAS
from tallyhouse.sources.store import StoreTransaction
from tests.support import (
    assert_same_rows,
    at,
    customer,
    make_df,
    make_item,
    order,
    stored_customer,
    stored_item,
    stored_order,
)


def make_quarantine_rows(*records):
    return [
        (*record, "some_reason", "some_file", at("2025-04-01")) for record in records
    ]


ERASED_ROWS = {
    "customers": [stored_customer(1, "Ama@shop.example "), stored_customer(3, " ")],
    "orders": [stored_order(10, 1), stored_order(14, 9)],
    "order_items": [stored_item(10), stored_item(12)],
    "quarantine_customers": make_quarantine_rows(
        customer("001"), customer("001"), customer("x", "\tAMA@shop.example")
    ),
    "quarantine_orders": make_quarantine_rows(
        order("12.0", " 1"), order("11", "1"), order("x", "3")
    ),
    "quarantine_order_items": make_quarantine_rows(make_item("010"), make_item("12")),
}
RETAINED_ROWS = {
    "customers": [stored_customer(2, "ama@shop.example")],
    "orders": [stored_order(11, 2), stored_order(13, 2, ts="2025-05-01T00:00")],
    "order_items": [stored_item(11)],
    "quarantine_customers": make_quarantine_rows(customer("1.5", ""), (None,) * 6),
    "quarantine_orders": make_quarantine_rows(order("10", "2"), order("15", None)),
    "quarantine_order_items": make_quarantine_rows(
        make_item("11"), make_item("x"), make_item(None)
    ),
}


@pytest.fixture
def filled(warehouse):
    warehouse.restore(
        {
            name: make_df(ERASED_ROWS[name] + RETAINED_ROWS[name], schema)
            for name, schema in WAREHOUSE_SCHEMAS.items()
        }
    )
    return warehouse


def make_erasure_request():
    return make_df([(1,), (1,), (3,), (9,), (None,)], "customer_id int")


@pytest.mark.usefixtures("as_if_large")
def test_cascading_delete_is_idempotent_and_reports_stale_folders(filled):
    before = filled.snapshot()
    result = erase_customers(filled, make_erasure_request())
    after = filled.snapshot()
    assert result.rows_removed == {
        name: len(rows) for name, rows in ERASED_ROWS.items()
    }
    for name, rows in RETAINED_ROWS.items():
        assert_same_rows(after[name], rows)

    _, may_folder = before.tables["orders"].folders
    assert may_folder in after.tables["orders"].folders
    all_folders = {
        folder
        for snapshot in (before, after)
        for table in snapshot.tables.values()
        for folder in table.folders
    }
    remaining_folders = {
        folder
        for folder in all_folders
        if not folder.startswith(tuple(result.folders_to_clear))
    }
    assert remaining_folders == {
        folder for table in after.tables.values() for folder in table.folders
    }

    assert not any(
        erase_customers(filled, make_erasure_request()).rows_removed.values()
    )
    assert filled.snapshot().version == after.version == before.version + 1


def test_failure_in_one_table_rolls_back_all_tables(filled, monkeypatch):
    tables_before = filled.snapshot().tables
    original_append = StoreTransaction.append

    def fail_on_order_items(transaction, name, df):
        if name == "order_items":
            raise OSError("The disk is full.")
        return original_append(transaction, name, df)

    monkeypatch.setattr(StoreTransaction, "append", fail_on_order_items)
    with pytest.raises(OSError, match="full"):
        erase_customers(filled, make_erasure_request())
    assert filled.snapshot().tables == tables_before and filled.unused_folders() == []
