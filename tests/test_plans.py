"""Tests for physical plan properties that determine whether a query scales to large tables."""

import re

import pytest

from tallyhouse.queries import get_query_registry
from tallyhouse.session import overridden
from tests.support import LARGE_DATA_SETTINGS, data_folder

# The JVM does not JIT-compile methods above this bytecode size, and interpreted execution is much slower.
JIT_METHOD_LIMIT = 8000


@pytest.fixture
def explain(spark, capsys):
    def get_plan(name, mode="formatted", session_settings=None):
        with overridden(spark, session_settings or {}):
            get_query_registry()[name](spark, data_folder("sf0.001")).explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize(
    "name",
    ["top_skus", "top_customers", "warehouse_totals"],
)
def test_plan_has_no_python_udfs_or_cross_joins(explain, name):
    plan = explain(name, session_settings=LARGE_DATA_SETTINGS)
    assert not re.search("EvalPython|InPandas|InArrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["top_skus", "top_customers", "sku_ranks", "customer_spend_ranks"]
)
def test_ranking_avoids_unpartitioned_windows(explain, name):
    partition_keys = re.findall(r"windowspecdefinition\((\w+)", explain(name))
    assert set(partition_keys) <= {"_group"}


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("dq_invalid_order_items", "LessThanOrEqual(quantity,0)"),
        ("dq_invalid_order_status", "Not(In(status"),
        ("sql_cancelled_last_month", "GreaterThanOrEqual(order_ts"),
        ("sql_revenue_this_week", "GreaterThanOrEqual(order_ts"),
    ],
)
def test_filters_are_pushed_down_to_scan(explain, name, pushed):
    assert pushed in explain(name)


def test_rank_limits_apply_before_the_shuffle(explain):
    assert re.search(r"rank\(revenue#\d+\), 3, Partial", explain("top_skus_by_country"))


def test_filter_on_orphaned_orders_is_pushed_down_for_large_tables(
    spark, as_if_large, capsys
):
    orphaned_df = get_query_registry()["dq_orders_missing_customer"](
        spark, data_folder("sf0.001")
    )
    orphaned_df.where("status = 'placed'").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(status,placed)" in plan and plan.count("stored_orders.parquet") == 1


def test_audit_scans_each_table_twice(explain):
    plan = explain("warehouse_audit", session_settings=LARGE_DATA_SETTINGS)
    assert [
        plan.count(f"stored_{name}.parquet")
        for name in ("customers", "orders", "order_items")
    ] == [2, 2, 2]


def test_collect_list_runs_only_on_duplicate_emails(explain):
    plan = explain("dq_duplicate_emails", "simple", LARGE_DATA_SETTINGS)
    assert plan.rindex("collect_list") < plan.index("LeftSemi")
