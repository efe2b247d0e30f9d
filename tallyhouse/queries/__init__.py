"""Predefined queries over a directory of input tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write use a new scratch location and return the data read back from it; the input tables are never
modified. To persist the results, call the functions in `jobs` and `streaming` with your own output location.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries import analytics, models, streams, views


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries, keyed by name."""
    return {
        name: function
        for module in (views, analytics, streams, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_query(function)
    }


def _is_query(function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return parameters[:2] == ["spark", "data_dir"] and not function.__name__.startswith(
        "_"
    )
