"""Tests that each daily delivery is loaded atomically. The malformed files are synthetic."""

import json
from datetime import date

from tallyhouse.jobs import deliveries
from tallyhouse.schemas import CUSTOMERS, LANDING_FILES_SCHEMA, ORDER_ITEMS, ORDERS
from tests.plain_readers import parse_records
from tests.support import assert_same_rows, customer, make_df, make_item, order


def make_delivery(day: int, customers=(), orders=(), items=()) -> list[tuple]:
    contents = {
        CUSTOMERS: "\n".join(map(",".join, [CUSTOMERS.columns, *customers])),
        ORDERS: "\n".join(json.dumps(dict(zip(ORDERS.columns, row))) for row in orders),
        ORDER_ITEMS: "\n".join(map(",".join, [ORDER_ITEMS.columns, *items])),
    }
    return [
        (f"{day}/{entity.export_file}", date(2025, 1, day), entity.name, text)
        for entity, text in contents.items()
    ]


def get_delivery_outcomes(files, warehouse):
    results_by_day = deliveries.load_deliveries(
        make_df(files, LANDING_FILES_SCHEMA), warehouse
    )
    return [
        (result.outcome, result.rows_stored["customers"], *result.causes)
        for result in results_by_day.values()
    ]


def test_deliveries_are_validated_in_date_order_and_reruns_are_idempotent(
    warehouse, monkeypatch
):
    monkeypatch.setattr(deliveries, "DAYS_PER_PASS", 6)
    daily_files = [
        make_delivery(
            1, [customer("1")], [order("10", "1")], [make_item("10"), make_item("11")]
        ),
        make_delivery(2, [customer("2")], [order("10", "2")]),
        make_delivery(3, [customer("2")], [order("12", "1")]),
        make_delivery(4, [(*customer("4"), "surplus")]),
        make_delivery(5, [customer("5")])[:2],
        make_delivery(6, [customer("1", country="ZAF")]),
        make_delivery(7, [customer("7", email="USER2@shop.example")]),
    ]
    assert get_delivery_outcomes(sum(daily_files, []), warehouse) == [
        ("loaded", 1),
        ("conflict", 1, "an id or email is stored already"),
        ("loaded", 2),
        ("unreadable", 2, "customers: malformed records"),
        ("unreadable", 2, "order_items: no file"),
        ("violation", 2, "customers: code_length"),
        ("conflict", 2, "an id or email is stored already"),
    ]

    corrected_files = daily_files[0] + make_delivery(4, [customer("4")])
    assert get_delivery_outcomes(corrected_files, warehouse) == [
        ("loaded", 1),
        ("loaded", 3),
    ]
    assert_same_rows(
        warehouse.read("customers").select("customer_id"), [(1,), (2,), (4,)]
    )
    source_files_sql = "SELECT source_file FROM quarantine_orders UNION ALL SELECT source_file FROM quarantine_order_items"
    assert_same_rows(
        warehouse.sql(source_files_sql), [("3/orders.jsonl",), ("1/order_items.csv",)]
    )


def test_late_arriving_and_undated_files_are_reported(warehouse, caplog):
    initial_files = [
        *make_delivery(1, [customer("1")]),
        ("stray/customers.csv", None, "customers", ""),
    ]
    assert (
        get_delivery_outcomes(initial_files, warehouse) == [("loaded", 1)]
        and "1 files are in no date folder" in caplog.text
    )
    late_files = [
        (f"south/{path}", *rest) for path, *rest in make_delivery(1, [customer("2")])
    ]
    assert get_delivery_outcomes(initial_files + late_files, warehouse) == [
        ("changed", 1, "its 6 files are not the 3 that were loaded")
    ]
