"""Storage for intermediate tables and files that survives executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import overridden, set_if_unset
from tallyhouse.sources.folders import (
    scratch_folder,
    scratch_path,
    materialize_to_parquet,
)

SaveFn = Callable[[DataFrame, str], DataFrame]

# Clean up shuffle files once a table is written: they are no longer needed and can be as large as the corpus.
WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes unless already configured, since both the JVM and Python hold a copy."""
    set_if_unset(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"})


def save_result(rows: DataFrame, label: str) -> DataFrame:
    """Compute `rows` into a table under `spark.checkpoint.dir` that lasts until the application ends."""
    return _save(rows, scratch_path(rows.sparkSession, label))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[SaveFn]:
    """Yield a function like `save_result` whose tables are deleted when the context exits."""
    with scratch_folder(spark, "work") as folder:
        yield lambda rows, label: _save(rows, folder / f"{label}-{uuid4().hex}")


def _save(rows: DataFrame, path: str) -> DataFrame:
    use_small_batches(rows.sparkSession)
    with overridden(rows.sparkSession, WRITE_SETTINGS):
        return materialize_to_parquet(rows, path)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path to a PyArrow filesystem that tasks can use and the path within it."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
