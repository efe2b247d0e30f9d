"""Tests for the validation rules, varying one field at a time."""

from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col, lit

from tallyhouse.operators.quarantine import (
    ValidationRule,
    quarantine_all,
    split,
    split_by_rules,
)
from tallyhouse.plans.validation import (
    ValidationOptions,
    validate_customers,
    validate_export,
    validate_order_items,
    validate_orders,
)
from tallyhouse.schemas import CUSTOMERS, ENTITIES, ORDER_ITEMS, ORDERS, REASON
from tests.support import (
    assert_same_rows,
    at,
    customer,
    make_export,
    make_df,
    make_item,
    order,
    collect_rows,
)


def assert_reasons(result, expected: dict):
    assert_same_rows(
        result.rows.select("raw.*", REASON),
        [(*row, reason) for row, reason in expected.items()],
    )


def run_customer_validation(rows, **options):
    return validate_customers(
        make_df(rows, CUSTOMERS.raw_schema), ValidationOptions(**options)
    )


def run_order_validation(rows, **options):
    customer_ids_df = make_df([(1,), (1,), (None,)], "customer_id bigint")
    return validate_orders(
        make_df(rows, ORDERS.raw_schema), customer_ids_df, ValidationOptions(**options)
    )


def items(rows):
    return validate_order_items(
        make_df(rows, ORDER_ITEMS.raw_schema), make_df([(10,)], "order_id bigint")
    )


def test_customer_rules():
    expected = {
        customer("1"): None,
        customer("2", country=""): None,
        customer("x"): None,
        customer("3", email="no.at.example"): "invalid_email_format",
        customer("4", signup="someday"): "invalid_signup_date",
        customer("5", email="", signup=""): "invalid_email_format",
    }
    assert_reasons(run_customer_validation(expected), expected)


def test_email_deduplication_keeps_earliest_signup():
    expected = {
        customer("1", "a@shop.example", signup="2025-06-01"): "duplicate_email",
        customer("2", " A@Shop.example", signup="1/2/2025"): None,
        customer("3", "a@shop.example", signup="never"): "invalid_signup_date",
        customer("10", "tie@shop.example"): "duplicate_email",
        customer("9", "tie@shop.example"): None,
        customer(None, "tie@shop.example"): "duplicate_email",
    }
    assert_reasons(run_customer_validation(expected), expected)


def test_row_missing_required_country_is_excluded_from_deduplication():
    expected = {
        customer("1", "a@shop.example", country=" "): "missing_country_code",
        customer("2", "a@shop.example", signup="2025-06-01"): None,
    }
    assert_reasons(
        run_customer_validation(expected, allow_null_country_code=False), expected
    )


def test_customers_are_normalised():
    rows = [
        customer("007", "\tAma@Shop.EXAMPLE ", "Nat", "2025/1/2", " na", "FALSE"),
        customer("x", country=""),
    ]
    expected = [
        (7, "ama@shop.example", "Nat", date(2025, 1, 2), "NA", False),
        (None, "userx@shop.example", "Ama Moss", date(2025, 1, 1), None, True),
    ]
    assert_same_rows(run_customer_validation(rows).clean(), expected)


def test_order_rules():
    expected = {
        order(status=status): None
        for status in ("placed", " Shipped", "CANCELLED", "refunded")
    } | {
        order(total="0"): None,
        order(order_id=None, currency="RAND"): None,
        order(ts="someday", status="lost"): "invalid_order_ts",
        order(status="processing"): "invalid_status",
        order(status=None): "invalid_status",
        order(customer_id="2", total="-1"): "missing_customer_fk",
        order(customer_id=None): "missing_customer_fk",
        order(total="-0.001"): "invalid_total_amount",
        order(total="NaN"): "invalid_total_amount",
    }
    assert_reasons(run_order_validation(expected), expected)


def test_default_currency_applies_only_to_nulls():
    rows = [order(currency=None), order(currency=""), order(currency=" usd ")]
    assert_same_rows(
        run_order_validation(rows, default_currency="EUR").clean().select("currency"),
        [("EUR",), ("",), ("USD",)],
    )


def test_item_rules():
    expected = {
        make_item(quantity="1", price="0.01"): None,
        make_item(quantity="0.5", price="0.004"): None,
        make_item(quantity="0", price="0", order_id="11"): "non_positive_quantity",
        make_item(quantity="-1"): "non_positive_quantity",
        make_item(quantity="two"): "non_positive_quantity",
        make_item(price="0.00", order_id="11"): "non_positive_unit_price",
        make_item(order_id="11"): "missing_order_fk",
    }
    assert_reasons(items(expected), expected)


def test_items_are_cast_to_schema_types():
    valid_df = items(
        [make_item("10.0", "2147483648", " mug ", "2.7", "0.125", None)]
    ).clean()
    assert collect_rows(valid_df) == [(10, None, " mug ", 2, Decimal("0.12"), None)]


def test_rejection_cascades_and_preserves_raw_values():
    results = validate_export(
        make_export(
            [customer(signup="someday")], [order()], [make_item(price=" 5.000")]
        )
    )
    quarantined_df = results["order_items"].quarantined(at("2025-04-01"))
    assert collect_rows(quarantined_df) == [
        (
            *make_item(price=" 5.000"),
            "missing_order_fk",
            "order_items.csv",
            at("2025-04-01"),
        )
    ]


def test_empty_export_preserves_schemas():
    results = validate_export(make_export())
    for entity in ENTITIES:
        assert (
            results[entity.name].clean().schema.simpleString()
            == entity.schema.simpleString()
        )
        assert (
            results[entity.name].quarantined().schema.simpleString()
            == entity.quarantine_schema.simpleString()
        )


def create_typed_df():
    return make_df(
        [(1, 2.5, True), (2, None, False), (3, 1.0, None)],
        "id bigint, amount double, active boolean",
    )


def test_split_preserves_valid_schema_and_casts_quarantined_rows_to_strings():
    valid_df, quarantined_df = split(
        create_typed_df(), col("active"), "inactive", "accounts"
    )
    assert valid_df.schema == create_typed_df().schema
    assert collect_rows(valid_df) == [(1, 2.5, True)]
    string_rows = [("2", None, "false"), ("3", "1.0", None)]
    assert collect_rows(quarantined_df) == [
        (*row, "inactive", "accounts") for row in string_rows
    ]


def test_split_when_all_rows_pass_or_all_fail():
    for is_valid, expected_counts in ((True, [3, 0]), (False, [0, 3])):
        assert [
            len(collect_rows(df))
            for df in split(create_typed_df(), lit(is_valid), "why", "where")
        ] == expected_counts


def test_first_failed_rule_sets_rejection_reason():
    rules = [
        ValidationRule("small", col("amount") > 2),
        ValidationRule("first", col("id") > 1),
        ValidationRule("never", lit(False)),
    ]
    quarantined_df = split_by_rules(create_typed_df(), rules, "accounts").quarantined
    assert collect_rows(quarantined_df.select("id", REASON)) == [
        ("1", "first"),
        ("2", "small"),
        ("3", "small"),
    ]


def test_entire_batch_can_be_quarantined():
    assert collect_rows(
        quarantine_all(create_typed_df().select("id"), "why", "file")
    ) == [(n, "why", "file") for n in "123"]
    assert collect_rows(quarantine_all(create_typed_df().limit(0), "why", "file")) == []


def test_quarantined_timestamps_are_formatted_in_utc():
    timestamps_df = make_df(
        [(at("2025-03-01T08:00"),), (at("1969-12-31T23:59:59.5"),), (None,)],
        "sent timestamp",
    )
    expected = [("2025-03-01T08:00:00Z",), ("1969-12-31T23:59:59.5Z",), (None,)]
    assert_same_rows(
        quarantine_all(timestamps_df, "reason", "source").select("sent"), expected
    )
