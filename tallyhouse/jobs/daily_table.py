"""Incrementally maintain a materialized table of daily metrics without rescanning all orders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.jobs.merge import changes_table
from tallyhouse.jobs.warehouse import Warehouse
from tallyhouse.plans.changes import daily_movements, figures_after, move_daily_figures
from tallyhouse.plans.views import daily_figures
from tallyhouse.schemas import ORDERS
from tallyhouse.sources.folders import materialize
from tallyhouse.sources.store import Snapshot

# Table name. The `marks` entry with the same name lists the order folders already aggregated into the table.
DAILY_METRICS = "daily_metrics"


def refresh_daily_metrics(warehouse: Warehouse) -> DataFrame:
    """Refresh the daily metrics table, creating it on the first call.

    Returns the old and new metrics for each changed date. Dates with no remaining orders are removed from the table.
    """
    with warehouse.change() as txn:
        snapshot = txn.base
        existing_df = (
            snapshot[DAILY_METRICS]
            if DAILY_METRICS in snapshot
            else daily_figures(snapshot.read(ORDERS.name, []))
        )
        updated_df = materialize(
            move_daily_figures(existing_df, _get_order_changes(snapshot)), "days"
        )
        txn.replace(DAILY_METRICS, figures_after(updated_df))
        txn.marks[DAILY_METRICS] = list(snapshot.tables[ORDERS.name].folders)
        txn.commit()
    return updated_df.where("old_count != new_count OR old_revenue != new_revenue")


def _get_order_changes(snapshot: Snapshot) -> DataFrame:
    """Return the daily order deltas since the last refresh, using the cheapest source that covers all changes."""
    processed_folders = snapshot.marks.get(DAILY_METRICS, [])
    current_folders = list(snapshot.tables[ORDERS.name].folders)
    if set(processed_folders) <= set(current_folders):
        return daily_movements(
            snapshot.read(
                ORDERS.name,
                [
                    folder
                    for folder in current_folders
                    if folder not in processed_folders
                ],
            )
        )
    if snapshot.marks.get(changes_table(ORDERS)) == {
        "before": processed_folders,
        "after": current_folders,
    }:
        changes_df = snapshot[changes_table(ORDERS)]
        return daily_movements(
            changes_df,
            removed=changes_df.where("before IS NOT NULL").select("before.*"),
        )
    reversals_df = snapshot[DAILY_METRICS].selectExpr(
        "order_date", "-orders_count AS orders", "-total_revenue AS revenue"
    )
    return daily_movements(snapshot[ORDERS.name]).union(reversals_df)
