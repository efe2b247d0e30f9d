"""Helpers for configuring a SparkSession and running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Neither group of settings affects query results. Startup settings cannot be changed once the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults tuned for large loads. Cluster and `spark-submit` settings take precedence.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session where `settings` override all others. If `master` is omitted, `spark-submit` sets it."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_if_unset(spark, DEFAULT_SETTINGS)
    return spark


def set_if_unset(spark: SparkSession, settings: dict[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def overridden(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def runs_on_one_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle.

    The actions inherit the caller's job group and tags. All actions finish before this function returns or raises.
    """
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        return [
            future.result() for future in [pool.submit(action) for action in actions]
        ]
