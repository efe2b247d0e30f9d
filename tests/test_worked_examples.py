"""Tests for the analytical queries on small inputs with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.queries import get_query_registry
from tests.support import (
    assert_same_rows,
    at,
    customer,
    make_item,
    order,
    stored_customer,
    stored_item,
    stored_order,
    write_tables,
)

JANUARY = date(2025, 1, 1)
MARCH = date(2025, 3, 1)
APRIL = date(2025, 4, 1)

# Customer 1 has one valid and one invalid row, customer 2 is rejected, and customer 3 is missing from the input.
CASCADING_REJECTION_INPUTS = {
    "raw_customers": [
        customer("1"),
        customer("1", email="broken"),
        customer("2", signup="never"),
    ],
    "raw_orders": [
        order("10"),
        order("11", "2"),
        order("12", "3", total="-1"),
        order("13", "x", status="lost"),
    ],
    "raw_order_items": [
        make_item("10"),
        make_item("11"),
        make_item("11"),
        make_item("12", price="1.50"),
        make_item("13"),
        make_item("14"),
        make_item(""),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: get_query_registry()[query_name](
        spark, write_tables(tmp_path, **tables)
    )


def test_revenue_rollup(run):
    orders = [
        stored_order(1, 1, "2025-03-31T23:59", total="10"),
        stored_order(2, 9, status="refunded", total="4"),
        stored_order(3, 1, "2025-04-01T00:00", total="1"),
        stored_order(4, 1, status="cancelled", total="7", currency="EUR"),
    ]
    expected = [
        ("country", "ZAR", MARCH, "ZA", 1, 1, 10, 10),
        ("country", "ZAR", MARCH, None, 1, 1, 4, 0),
        ("country", "ZAR", APRIL, "ZA", 1, 1, 1, 1),
        ("month", "ZAR", MARCH, None, 2, 2, 14, 10),
        ("month", "ZAR", APRIL, None, 1, 1, 1, 1),
        ("currency", "ZAR", None, None, 3, 2, 15, 11),
        ("country", "EUR", MARCH, "ZA", 1, 1, 7, 0),
        ("month", "EUR", MARCH, None, 1, 1, 7, 0),
        ("currency", "EUR", None, None, 1, 1, 7, 0),
    ]
    assert_same_rows(
        run(
            "revenue_rollup",
            stored_customers=[stored_customer(1)],
            stored_orders=orders,
        ),
        expected,
    )


def test_signup_cohorts(run):
    customers = [
        stored_customer(customer_id, signup=f"2025-01-0{customer_id}")
        for customer_id in (1, 2, 3, 4)
    ]
    orders = [
        stored_order(1, 1),
        stored_order(2, 1),
        stored_order(3, 2),
        stored_order(4, 2, "2024-12-31T23:00"),
    ]
    result_df = run(
        "signup_cohorts",
        stored_customers=customers,
        stored_orders=[*orders, stored_order(5, 9)],
    )
    assert_same_rows(
        result_df, [(JANUARY, 2, 4, 2, 3, 30, 0.5), (JANUARY, -1, 4, 1, 1, 10, 0.25)]
    )


def test_price_outliers(run):
    # The lower median of the six positive prices is the third: 10.
    prices = ["0", "2.00", "2.01", "10.00", "12.00", "49.99", "50.00"]
    order_items = [stored_item(1, n, price=price) for n, price in enumerate(prices)] + [
        stored_item(2, sku="X", price="999")
    ]
    assert_same_rows(
        run("price_outliers", stored_order_items=order_items),
        [(1, 1, "MUG-1", 2, 10), (1, 6, "MUG-1", 50, 10)],
    )


def test_double_submitted_orders(run):
    times = ["00:00", "00:00", "01:00", "02:00.5", "02:02"]
    orders = [
        stored_order(order_id, ts=f"2025-03-01T08:{time}")
        for order_id, time in enumerate(times, start=1)
    ]
    result_df = run(
        "double_submitted_orders",
        stored_orders=[*orders, stored_order(6, currency="EUR"), stored_order(7, 2)],
    )
    assert_same_rows(result_df, [(2, 1, 1, 10, 0), (3, 2, 1, 10, 60), (5, 4, 1, 10, 1)])


def test_reconcile_order_totals(run):
    orders = [
        stored_order(1),
        stored_order(2, total="10.01"),
        stored_order(3, total="0"),
    ]
    order_items = [
        stored_item(1),
        stored_item(2),
        stored_item(4),
        stored_item(4, 2, quantity=-1),
    ]
    expected = [
        (2, "mismatch", Decimal("10.01"), 1, 10, Decimal("0.01")),
        (3, "no_lines", 0, 0, 0, 0),
        (4, "no_order", None, 2, 5, -5),
    ]
    assert_same_rows(
        run(
            "reconcile_order_totals",
            stored_orders=orders,
            stored_order_items=order_items,
        ),
        expected,
    )


def test_quarantine_trend(run):
    quarantined_orders = [
        (*order(), "invalid_status", "file", at(f"2025-03-0{day}T23:00"))
        for day in (1, 1, 8, 9, 9, 9)
    ]
    daily_counts = [(1, 2, 0, 2), (8, 1, 2, 3), (9, 3, 1, 6)]
    expected = [
        ("orders", "invalid_status", date(2025, 3, day), *counts)
        for day, *counts in daily_counts
    ]
    assert_same_rows(
        run("quarantine_trend", quarantine_orders=quarantined_orders), expected
    )
