"""What the merging jobs leave in the warehouse, and that repeating them is harmless."""

from datetime import date
from decimal import Decimal
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from tallyhouse.jobs import layout
from tallyhouse.jobs.daily_table import DAILY_METRICS, refresh_daily_metrics
from tallyhouse.jobs.incremental import IncrementalLoadResult, load_new_orders
from tallyhouse.jobs.merge import upsert_customers, upsert_orders
from tallyhouse.plans.views import daily_figures
from tallyhouse.schemas import CUSTOMERS, ORDERS, REASON
from tests.support import (
    assert_same_rows,
    at,
    customer,
    make_df,
    order,
    collect_rows,
    stored_customer,
    stored_item,
    stored_order,
)


def make_change_feed(entity, *records):
    """Build a change feed with one message per record, spaced an hour apart and each delivered twice."""
    return make_df(
        [(n, at(f"2025-04-01T0{n}:00"), *record) for n, record in enumerate(records)]
        * 2,
        entity.feed_schema,
    )


@pytest.fixture
def shop(warehouse):
    """Return a warehouse seeded with two customers and two orders, each order from a separate load."""
    customers_df = make_df([stored_customer(1), stored_customer(2)], CUSTOMERS.schema)
    warehouse.restore(
        {
            "customers": customers_df,
            "orders": make_df([stored_order(10)], ORDERS.schema),
        }
    )
    warehouse.restore(
        {"orders": make_df([stored_order(11, ts="2025-03-02T08:00")], ORDERS.schema)}
    )
    return warehouse


def test_order_upsert_skips_unchanged_folders_and_is_idempotent(shop):
    unchanged_folder, affected_folder = shop.snapshot().tables["orders"].folders
    feed_df = make_change_feed(
        ORDERS,
        order(11, 1, status="shipped"),
        order(11, 1, currency="RAND"),
        order(12, 2),
        order(10, 1),
    )
    changes_df = upsert_orders(feed_df, shop).select("order_id", "status", "change")
    assert_same_rows(
        changes_df,
        [
            (10, "placed", "unchanged"),
            (11, "shipped", "updated"),
            (12, "placed", "inserted"),
        ],
    )
    folders = shop.snapshot().tables["orders"].folders
    assert unchanged_folder in folders and affected_folder not in folders

    assert_same_rows(
        upsert_orders(feed_df, shop).select("change"), [("unchanged",)] * 3
    )
    assert collect_rows(
        shop.snapshot()["orders_set_aside"].select("message_id", REASON)
    ) == [(1, "currency_too_long")]


def test_email_conflicts_are_dead_lettered(shop):
    feed_df = make_change_feed(
        CUSTOMERS,
        customer(1, "new@shop.example"),
        customer(2, "user1@shop.example"),
        customer(3, "new@shop.example", signup="2025-02-01"),
        customer(4, name=None),
    )
    merged_df = upsert_customers(feed_df, shop).select("customer_id", "email", "change")
    assert_same_rows(
        merged_df,
        [(1, "new@shop.example", "updated"), (2, "user2@shop.example", "unchanged")],
    )
    dead_letters_df = shop.snapshot()["customers_set_aside"].select(
        "customer_id", REASON
    )
    assert_same_rows(
        dead_letters_df,
        [(2, "email_taken"), (3, "duplicate_email"), (4, "missing_full_name")],
    )


def test_high_water_mark_advances_with_each_load(shop):
    feed_df = make_change_feed(
        ORDERS, order(12, 1), order(10, 1, total="1"), order(13, 1), order(14, 99)
    )
    assert load_new_orders(
        feed_df, shop, at("2025-04-01T02:00")
    ) == IncrementalLoadResult(2, 1, 10, 3, at("2025-04-01T01:00"))
    assert load_new_orders(feed_df, shop) == IncrementalLoadResult(
        2, 1, 10, 4, at("2025-04-01T03:00")
    )
    assert load_new_orders(feed_df, shop) is None


def test_daily_metrics_refresh_reflects_upserts_appends_and_truncation(shop):
    def refresh_and_verify():
        changed_rows = collect_rows(refresh_daily_metrics(shop))
        assert_same_rows(
            shop.snapshot()[DAILY_METRICS],
            collect_rows(daily_figures(shop.read("orders"))),
        )
        return sorted(changed_rows)

    assert len(refresh_and_verify()) == 2
    upsert_orders(make_change_feed(ORDERS, order(11, 1, total="5")), shop)
    assert refresh_and_verify() == [
        (date(2025, 3, 1), 1, 10, 2, 15, Decimal("7.50")),
        (date(2025, 3, 2), 1, 10, 0, 0, None),
    ]
    shop.restore(
        {"orders": make_df([stored_order(12, ts="2025-03-09T00:00")], ORDERS.schema)}
    )
    assert refresh_and_verify() == [(date(2025, 3, 9), 0, 0, 1, 10, 10)]
    shop.save("orders", make_df([stored_order(10)], ORDERS.schema))
    assert len(refresh_and_verify()) == 2
    shop.truncate(confirm=True)
    assert refresh_and_verify() == []


def test_month_partitions_are_sorted_by_customer_and_overwritten_independently(store):
    orders = [
        stored_order(n, n * 7 % 5, f"2025-0{n % 2 + 1}-28T{23 - n:02d}:00")
        for n in range(20)
    ]
    layout.write_month_partitions(make_df(orders, ORDERS.schema), store)
    for uri in layout.read_month_partitions(store).inputFiles():
        sort_keys = collect_rows(
            pq.ParquetFile(unquote(urlparse(uri).path)).read(
                ["customer_id", "order_ts"]
            )
        )
        assert sort_keys == sorted(sort_keys)

    january_files = layout.read_month_partitions(store, ["2025-01"]).inputFiles()
    layout.write_month_partitions(
        make_df(orders[:2], ORDERS.schema), store, ["2025-02"]
    )
    assert (
        layout.read_month_partitions(store, ["2025-01"]).inputFiles() == january_files
    )
    assert_same_rows(
        layout.read_month_partitions(store).drop(layout.MONTH),
        [*orders[::2], orders[1]],
    )
