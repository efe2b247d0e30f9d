"""Validate queries against their DuckDB SQL. Checks run concurrently, since each mostly waits on small Spark jobs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tallyhouse.queries import get_query_registry
from tallyhouse.session import overridden
from tests.support import assert_matches_sql

MAX_CONCURRENT_QUERIES = 4

# Queries with a guaranteed row order.
ORDERED_QUERIES = {
    "daily_metrics",
    "recent_days",
    "top_customers",
    "top_skus",
    "headline_customers",
    "headline_skus",
    "quarantine_summary",
}


def check_query(
    spark: SparkSession, name: str, folder: str, session_settings: dict[str, str]
) -> None:
    session = spark.newSession()
    with overridden(session, session_settings):
        assert_matches_sql(
            get_query_registry()[name](session, folder),
            name,
            folder,
            ordered=name in ORDERED_QUERIES,
        )


@contextmanager
def sweep(
    spark: SparkSession,
    names: Iterable[str],
    folder: str,
    session_settings: dict[str, str] | None = None,
) -> Iterator[dict[str, Future]]:
    """Submit a check per query and yield the futures by query name. `result()` re-raises any failure."""
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    try:
        yield {
            name: pool.submit(check_query, spark, name, folder, session_settings or {})
            for name in names
        }
    finally:
        pool.shutdown(cancel_futures=True)


def selected_names(request, test_name: str) -> list[str]:
    """Return the `name` parameter values selected for the given test in this pytest session."""
    return [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == test_name
    ]
