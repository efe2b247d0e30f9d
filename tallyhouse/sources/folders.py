"""Utilities for small files and scratch tables on any Hadoop-compatible file system."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import runs_on_one_machine

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class Folder:
    """Driver-side access to a folder of manifests or reports. Table data is always read and written by executors."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_type(str(path))
        self._files = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.path = self._files.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _locate(self, name: str):
        return self._path_type(self / name)

    def exists(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names of a subfolder, or an empty list if it does not exist."""
        if not self.exists(subfolder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._locate(subfolder))
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, chunks: Iterable[str]) -> None:
        stream = self._files.create(self._locate(name))
        try:
            for chunk in chunks:
                stream.write(chunk.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Atomically create a file unless it already exists. Return whether it was created."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        self.write_text(temp_name, [text])
        if not self.exists(name) and self._files.rename(
            self._locate(temp_name), self._locate(name)
        ):
            return True
        self._files.delete(self._locate(temp_name), False)
        return False


class ManagedFolder(Folder):
    """A uniquely named folder under `parent`, owned by this run. The library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def discard(self, subfolder: str = "") -> None:
        self._files.delete(self._locate(subfolder), True)

    def discard_at_exit(self) -> None:
        self._files.mkdirs(self._locate(""))
        self._files.deleteOnExit(self._locate(""))


def new_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Return a new scratch folder shared by all executors, kept until it is discarded or the application exits."""
    return ManagedFolder(spark, _scratch_root(spark).path, label)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is only cleaned up when the application exits."""
    return _scratch_root(spark) / f"{label}-{uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[ManagedFolder]:
    """Yield a new scratch folder and delete it when the context exits."""
    folder = new_scratch_folder(spark, label)
    try:
        yield folder
    finally:
        folder.discard()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to shared storage and read them back, so they are computed only once.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size statistics.
    """
    return materialize_to_parquet(rows, scratch_path(rows.sparkSession, label))


@contextmanager
def spooled(rows: DataFrame, reader: SparkSession | None = None) -> Iterator[DataFrame]:
    """Materialize `rows` and delete the files when the context exits, so long-running jobs do not accumulate them."""
    spark = reader or rows.sparkSession
    with scratch_folder(spark, "spool") as temp_folder:
        yield materialize_to_parquet(rows, temp_folder.path, reader=spark)


def materialize_to_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    reader: SparkSession | None = None,
) -> DataFrame:
    """Write `rows` to a new Parquet folder and read them back with `reader`, which defaults to their own session."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


def _scratch_root(spark: SparkSession) -> Folder:
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir and not runs_on_one_machine(spark):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return _app_scratch_folder(spark, shared_dir or f"file:{tempfile.gettempdir()}")


@lru_cache(maxsize=8)
def _app_scratch_folder(spark: SparkSession, shared: str) -> Folder:
    root = ManagedFolder(spark, shared, "tallyhouse")
    root.discard_at_exit()
    return root
