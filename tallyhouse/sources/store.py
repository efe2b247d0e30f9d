"""A Parquet table store with atomic multi-table commits.

Spark commits one folder at a time, but a load must publish six tables atomically. Data is therefore only written to
new folders, and a small versioned manifest lists the folders that make up each table:

    <location>/data/change-<id>/<table>/[period=2025-03/]part-*.parquet
    <location>/commits/0000000007.json

Readers use the latest manifest and never see uncommitted data from an aborted job. Concurrent writers require a file
system whose rename fails if the target exists, such as HDFS; otherwise, run a single writer per store.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from copy import deepcopy
from functools import partial
from pathlib import PurePosixPath
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace
from pyspark.sql.types import StructType

from tallyhouse.operators.frames import summary_frame
from tallyhouse.operators.joins import semi_join
from tallyhouse.operators.sizing import source_bytes
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.folders import Folder, ManagedFolder, materialize_to_parquet

# `compact` skips partitions with at most this many folders. Above it, Spark launches a job just to list them.
MAX_FOLDERS = 32
COMPACTED_FILE_BYTES = 2**27

# Manifest paths with this prefix are relative to the store's location, so a store can be moved or copied.
_RELATIVE_PATH_PREFIX = "./"

_PERIOD = "period"


class ConcurrentCommitError(RuntimeError):
    """Raised when another writer committed first, which may have invalidated this transaction's checks."""


class Table(NamedTuple):
    schema: StructType
    folders: tuple[str, ...] = ()


class TableLayout(NamedTuple):
    """A table's physical layout: partitioned by `period`, with each file sorted by `sort_by`.

    Writing does not shuffle, so a skewed period is written in parallel by all tasks that hold its rows.
    """

    sort_by: tuple[str, ...] = ()
    period: Callable[[], Column] | None = None

    def write(
        self, df: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` to a new folder, partitioned by `partition_by` and then by period if set, and read it back."""
        columns = df.columns
        partition_columns = list(partition_by)
        if self.period:
            df = df.withColumn(_PERIOD, self.period())
            partition_columns = [*partition_by, _PERIOD]
        sorted_df = (
            df.sortWithinPartitions(*partition_columns, *self.sort_by)
            if self.sort_by
            else df
        )
        return materialize_to_parquet(sorted_df, path, partition_columns).select(
            *columns
        )


def get_partition_period(folder: str) -> str | None:
    """Return the `period` partition value from a folder path, or None if it has none."""
    name = folder.rpartition("/")[2]
    return name.partition("=")[2] if name.startswith(f"{_PERIOD}=") else None


class Snapshot(Mapping[str, DataFrame]):
    """A single version of a store: its tables by name, and the job progress markers in `marks`."""

    def __init__(
        self,
        spark: SparkSession,
        version: int,
        tables: dict[str, Table],
        marks: dict[str, Any],
    ):
        self.spark = spark
        self.version = version
        self.tables = tables
        self.marks = marks

    @property
    def is_empty(self) -> bool:
        return not any(table.folders for table in self.tables.values())

    def read(self, name: str, folders: Sequence[str]) -> DataFrame:
        """Read the given folders of a table."""
        schema = self.tables[name].schema
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else summary_frame(self.spark, [], schema)
        )

    def folders_holding(self, name: str, keys_df: DataFrame) -> Sequence[str]:
        """Return the table's folders that may contain any of the keys, falling back to all folders."""
        return self.folders_where(
            name, lambda df: semi_join(df, keys_df, keys_df.columns)
        )

    def folders_where(
        self, name: str, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> Sequence[str]:
        """Return the table's folders that may contain rows matching `filter_fn`, falling back to all folders."""
        folders = self.tables[name].folders
        if len(folders) < 2:
            return folders
        folder_column = regexp_replace("_metadata.file_path", "/part-[^/]*$", "").alias(
            "home"
        )
        folders_df = (
            filter_fn(self[name].select("*", folder_column)).select("home").distinct()
        )
        matched = {unquote(row.home) for row in folders_df.collect()}
        return (
            [folder for folder in folders if folder in matched]
            if matched.issubset(folders)
            else folders
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name, self.tables[name].folders)

    def __contains__(self, name: object) -> bool:
        return name in self.tables

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)


class StoreTransaction:
    """Pending changes to a store, invisible until `commit`. Exiting the context without committing discards them."""

    def __init__(self, store: TableStore):
        self.base = store.snapshot()
        self.tables = dict(self.base.tables)
        self.marks = deepcopy(self.base.marks)
        self.folder = ManagedFolder(store.spark, store.folder / "data", "change")
        self._store = store
        self._maybe_visible = False

    def __enter__(self) -> StoreTransaction:
        return self

    def __exit__(
        self, exc_type: type[BaseException] | None, *exc_details: object
    ) -> None:
        # Skip cleanup on interrupt so the process exits promptly. `unused_folders` lists any orphaned data.
        interrupted = exc_type is not None and not issubclass(exc_type, Exception)
        if not self._maybe_visible and not interrupted:
            self.folder.discard()

    def attach(self, name: str, schema: StructType, *folders: str) -> None:
        """Add Parquet folders to a table without copying them, creating the table if it does not exist."""
        table = self.tables.get(name, Table(schema))
        if table.schema.simpleString() != schema.simpleString():
            raise ValueError(
                f"Table {name} holds {table.schema.simpleString()}, not {schema.simpleString()}."
            )
        self.tables[name] = Table(table.schema, table.folders + folders)

    def detach(self, name: str, folders: Sequence[str]) -> None:
        """Remove folders from a table. Their files are retained for readers of older snapshots."""
        schema, current_folders = self.tables[name]
        self.tables[name] = Table(
            schema, tuple(folder for folder in current_folders if folder not in folders)
        )

    def clear(self, name: str) -> None:
        if name in self.tables:
            self.tables[name] = Table(self.tables[name].schema)

    def clear_all(self) -> None:
        """Truncate all tables and reset the progress markers, which would otherwise report rows as already loaded."""
        self.tables = {name: Table(table.schema) for name, table in self.tables.items()}
        self.marks = {}

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` to a table and read the new rows back. A transaction can write each table at most once."""
        self.attach(name, df.schema)
        written_df = self.write(name, df)
        self.attach_written(name, name)
        return written_df

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` using a table's layout, without attaching the output to the table."""
        return self._store.layouts.get(name, TableLayout()).write(
            df, self.folder / name, partition_by
        )

    def attach_written(self, name: str, subfolder: str) -> None:
        """Attach the output of `write` in `subfolder` to a table, with one folder per period partition."""
        if self._store.layouts.get(name, TableLayout()).period:
            paths = [
                f"{subfolder}/{entry}"
                for entry in self.folder.names(subfolder)
                if get_partition_period(entry)
            ]
        else:
            paths = [subfolder] if self.folder.exists(subfolder) else []
        self.attach(
            name, self.tables[name].schema, *[self.folder / path for path in paths]
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        self.clear(name)
        return self.append(name, df)

    def append_all(self, dataframes: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Append to multiple tables in parallel."""
        write_tasks = [
            partial(self.append, name, df) for name, df in dataframes.items()
        ]
        return dict(zip(dataframes, run_in_parallel(self._store.spark, write_tasks)))

    def replace_all(self, dataframes: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        for name in dataframes:
            self.clear(name)
        return self.append_all(dataframes)

    def commit(self) -> Snapshot:
        # If publishing fails midway, the manifest may already be visible, so the data must not be deleted.
        self._maybe_visible = True
        snapshot = Snapshot(
            self._store.spark, self.base.version + 1, self.tables, self.marks
        )
        if not self._store.publish(snapshot):
            self._maybe_visible = False
            raise ConcurrentCommitError(
                f"{self._store.location} changed since version {self.base.version}."
            )
        return snapshot


class TableStore:
    """A folder of versioned tables. Instances are stateless, so multiple objects and processes can share a location."""

    layouts: Mapping[str, TableLayout] = {}

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.location = self.folder.path

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, which remains readable after later commits."""
        if not (version := self._newest_version()):
            return Snapshot(self.spark, 0, {}, {})
        manifest = json.loads(self.folder.read_text(_manifest_name(version)))
        tables = {
            name: Table(
                StructType.fromJson(table["schema"]),
                _rebase_paths(
                    table["folders"], _RELATIVE_PATH_PREFIX, self.folder / ""
                ),
            )
            for name, table in manifest["tables"].items()
        }
        return Snapshot(self.spark, version, tables, manifest["marks"])

    def change(self) -> StoreTransaction:
        return StoreTransaction(self)

    def save(self, name: str, df: DataFrame, append: bool = False) -> DataFrame:
        """Overwrite or append to a table in its own transaction, and read the new rows back."""
        with self.change() as txn:
            written_df = txn.append(name, df) if append else txn.replace(name, df)
            txn.commit()
        return written_df

    def compact(self, max_folders: int = MAX_FOLDERS) -> None:
        """Merge the smallest folders of each table or partition that exceeds `max_folders`, preserving sort order."""
        with self.change() as txn:
            snapshot = txn.base
            for name, (_, folders) in snapshot.tables.items():
                folders_by_period, to_compact = defaultdict(list), []
                for folder in folders:
                    folders_by_period[get_partition_period(folder)].append(folder)
                for candidates in (
                    group
                    for group in folders_by_period.values()
                    if len(group) > max_folders
                ):
                    to_compact += _select_folders_to_compact(
                        {
                            folder: source_bytes(snapshot.read(name, [folder]))
                            for folder in candidates
                        }
                    )
                if to_compact:
                    df = snapshot.read(name, to_compact)
                    txn.detach(name, to_compact)
                    txn.append(
                        name, df.coalesce(source_bytes(df) // COMPACTED_FILE_BYTES + 1)
                    )
            if txn.tables != snapshot.tables:
                txn.commit()

    def publish(self, snapshot: Snapshot) -> bool:
        """Write the snapshot's manifest unless its version already exists. Return whether it was written."""
        tables = {
            name: {
                "schema": table.schema.jsonValue(),
                "folders": _rebase_paths(
                    table.folders, self.folder / "", _RELATIVE_PATH_PREFIX
                ),
            }
            for name, table in snapshot.tables.items()
        }
        manifest = json.dumps({"tables": tables, "marks": snapshot.marks})
        return self.folder.publish_text(_manifest_name(snapshot.version), manifest)

    def unused_folders(self) -> list[str]:
        """List folders not referenced by the latest snapshot, for manual review and cleanup.

        These belong to replaced tables or partitions, aborted jobs, or jobs that are still running.
        """
        tables = self.snapshot().tables.values()
        referenced = {
            PurePosixPath(path.removeprefix(self.folder / ""))
            for table in tables
            for path in table.folders
        }
        ancestors = {parent for path in referenced for parent in path.parents}

        def list_entries(folder: PurePosixPath) -> list[PurePosixPath]:
            return [
                folder / name
                for name in self.folder.names(str(folder))
                if name != "_SUCCESS"
            ]

        def find_unreferenced(folder: PurePosixPath) -> Iterator[str]:
            for entry in list_entries(folder):
                if entry in ancestors:
                    yield from find_unreferenced(entry)
                elif entry not in referenced and list_entries(entry):
                    yield self.folder / str(entry)

        return list(find_unreferenced(PurePosixPath("data")))

    def _newest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so this avoids listing the many commits that a streaming job produces.
        """

        def is_missing(version: int) -> bool:
            return not self.folder.exists(_manifest_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def _select_folders_to_compact(sizes: Mapping[str, int]) -> list[str]:
    """Select the two smallest folders, then add more by size until the next is larger than the running total.

    This limits write amplification: a row is rewritten only as its folder doubles in size.
    """
    selected, total_bytes = [], 0
    for folder in sorted(sizes, key=sizes.get):
        if len(selected) >= 2 and sizes[folder] > total_bytes:
            break
        selected.append(folder)
        total_bytes += sizes[folder]
    return selected


def _manifest_name(version: int) -> str:
    return f"commits/{version:010d}.json"


def _rebase_paths(
    paths: Sequence[str], old_prefix: str, new_prefix: str
) -> tuple[str, ...]:
    return tuple(
        (
            new_prefix + path.removeprefix(old_prefix)
            if path.startswith(old_prefix)
            else path
        )
        for path in paths
    )
