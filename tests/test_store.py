"""Tests for atomic multi-table commits and the shared scratch folder."""

import shutil
from pathlib import Path

import pytest

from tallyhouse.sources import folders
from tallyhouse.sources.store import ConcurrentCommitError, TableStore
from tallyhouse.streaming.sink import KeyedTable
from tests.support import assert_same_rows, make_df, collect_rows


def create_numbers_df(*values):
    return make_df([(value,) for value in values], "n int")


def test_uncommitted_writes_are_invisible_and_old_snapshots_stay_readable(store):
    store.save("a", create_numbers_df(1))
    old_snapshot = store.snapshot()
    with store.change() as txn:
        txn.replace_all({"a": create_numbers_df(2), "b": create_numbers_df()})
        assert {name: collect_rows(df) for name, df in store.snapshot().items()} == {
            "a": [(1,)]
        }
        txn.commit()
    assert {name: collect_rows(df) for name, df in store.snapshot().items()} == {
        "a": [(2,)],
        "b": [],
    }
    assert collect_rows(old_snapshot["a"]) == [(1,)]
    assert len(store.unused_folders()) == 1


def test_failed_transaction_rolls_back_only_its_own_writes(store):
    store.save("a", create_numbers_df(1))
    with pytest.raises(ZeroDivisionError), store.change() as txn:
        txn.replace("a", create_numbers_df(2))
        raise ZeroDivisionError
    assert collect_rows(store.snapshot()["a"]) == [(1,)]
    assert store.unused_folders() == []


def test_second_concurrent_commit_fails(store):
    with pytest.raises(ConcurrentCommitError), store.change() as stale_txn:
        stale_txn.append("a", create_numbers_df(1))
        store.save("a", create_numbers_df(2))
        stale_txn.commit()
    assert collect_rows(store.snapshot()["a"]) == [(2,)]


def test_append_rejects_schema_mismatch(store):
    store.save("a", create_numbers_df(1))
    with pytest.raises(ValueError, match="holds struct<n:int>"):
        store.save("a", make_df([("1",)], "n string"), append=True)


def test_snapshot_resolves_latest_version_after_each_commit(store):
    for version in range(1, 19):
        with store.change() as txn:
            txn.commit()
        assert store.snapshot().version == version


def test_copied_store_reads_its_own_files(spark, store, tmp_path):
    store.save("a", create_numbers_df(1))
    copied_df = TableStore(
        spark, shutil.copytree(tmp_path / "store", tmp_path / "copy")
    ).snapshot()["a"]
    assert collect_rows(copied_df) == [(1,)] and all(
        "/copy/" in path for path in copied_df.inputFiles()
    )


def test_compaction_merges_small_folders(store):
    for values in (range(1000), [-1], [-1]):
        store.save("a", create_numbers_df(*values), append=True)
    largest_folder, *_ = store.snapshot().tables["a"].folders
    store.compact(max_folders=2)
    assert store.snapshot().tables["a"].folders[:-1] == (largest_folder,)
    assert_same_rows(store.snapshot()["a"], [(n,) for n in [-1, -1, *range(1000)]])


def test_keyed_table_auto_compacts_on_upsert(store):
    table = KeyedTable("scores", ["key"])
    for value in range(5):
        with store.change() as txn:
            table.upsert(
                txn,
                make_df(
                    [("same", value), (f"only {value}", value)], "key string, value int"
                ),
            )
            snapshot = txn.commit()
    assert_same_rows(
        table.read(snapshot),
        [("same", 4), *[(f"only {value}", value) for value in range(5)]],
    )
    assert len(snapshot.tables["scores"].folders) < 5


def test_scratch_path_uses_configured_shared_folder(spark):
    shared_folder = Path(spark.conf.get(folders.SHARED_FOLDER_SETTING))
    assert folders.scratch_path(spark, "x").startswith(f"file:{shared_folder}/")


def test_scratch_path_requires_shared_folder_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(folders, "runs_on_one_machine", lambda session: False)
    monkeypatch.setattr(folders, "SHARED_FOLDER_SETTING", "spark.tallyhouse.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(ValueError, match="all executors share"):
        folders.scratch_path(spark, "x")
