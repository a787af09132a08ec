"""Tests for store transactions, date partitions and temporary storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.building import MIDNIGHT_SECONDS, make_df, to_datetime, collect_sorted
from wakeline.operators.distribution import run_concurrently, is_broadcastable
from wakeline.storage.files import FileSystem
from wakeline.storage.store import ConcurrentWriteError, Store, Table
from wakeline.storage.workspace import Scratch, materialize, new_temp_path, tidy

PLAIN_TABLE = Table("plain", "id bigint")
DATED_TABLE = Table("dated", "id bigint, time timestamp_ntz", dated_by="time")


def make_dated_df(spark, *rows):
    return make_df(
        spark,
        [(i, to_datetime(MIDNIGHT_SECONDS + day * 86_400)) for i, day in rows],
        DATED_TABLE.schema,
    )


def test_unwritten_table_is_empty(store):
    assert store.read(DATED_TABLE).dtypes == [
        ("id", "bigint"),
        ("time", "timestamp_ntz"),
    ]
    assert store.read(DATED_TABLE).isEmpty()


def test_transactions_are_atomic(spark, store):
    with pytest.raises(InterruptedError), store.transaction() as txn:
        txn.append(PLAIN_TABLE, spark.range(5))
        raise InterruptedError
    with store.transaction() as txn:
        txn.append(PLAIN_TABLE, spark.range(2))
        assert txn.read(PLAIN_TABLE).count() == 2
        assert store.read(PLAIN_TABLE).isEmpty()
    assert collect_sorted(Store(spark, store.root).read(PLAIN_TABLE)) == [(0,), (1,)]
    assert len(store.obsolete_folders()) == 1


def test_partition_overwrite_preserves_other_partitions_and_older_snapshots(
    spark, store
):
    with store.transaction() as txn:
        txn.append(DATED_TABLE, make_dated_df(spark, (1, 0), (2, 1)))
    before_df = store.read(DATED_TABLE)
    with store.transaction() as txn:
        txn.replace(DATED_TABLE, make_dated_df(spark, (3, 1)), {"2024-04-01"})

    assert collect_sorted(store.read(DATED_TABLE), "id") == [(1,), (3,)]
    assert collect_sorted(store.read(DATED_TABLE, {"2024-03-31"}), "id") == [(1,)]
    assert collect_sorted(before_df, "id") == [(1,), (2,)]
    (obsolete_dir,) = store.obsolete_folders()
    assert obsolete_dir.endswith("day=2024-04-01")
    assert not any(
        obsolete_dir in file for file in store.read(DATED_TABLE).inputFiles()
    )


def test_read_period_prunes_partitions(spark, store):
    with store.transaction() as txn:
        txn.append(DATED_TABLE, make_dated_df(spark, (1, 0), (2, 1), (3, 5)))
    df = store.snapshot().read_period(
        DATED_TABLE,
        to_datetime(MIDNIGHT_SECONDS + 1),
        to_datetime(MIDNIGHT_SECONDS + 90_000),
    )
    assert collect_sorted(df, "id") == [(2,)] and len(df.inputFiles()) == 2


def test_finds_latest_commit_with_few_existence_checks(store, monkeypatch):
    for step in range(70):
        with store.transaction() as txn:
            assert txn.version == step + 1
            txn.progress["step"] = step
    original_exists, calls = FileSystem.exists, []
    monkeypatch.delattr(FileSystem, "names")
    monkeypatch.setattr(
        FileSystem, "exists", lambda *args: calls.append(args) or original_exists(*args)
    )
    assert store.snapshot().progress == {"step": 69} and len(calls) < 16


def test_temp_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_temp_path(SimpleNamespace(conf={}, sparkContext=spark_context), "scratch")


def test_concurrent_write_fails_on_second_commit(spark, store):
    with pytest.raises(ConcurrentWriteError), store.transaction() as slow_txn:
        slow_txn.append(PLAIN_TABLE, spark.range(5))
        with store.transaction() as fast_txn:
            fast_txn.append(PLAIN_TABLE, spark.range(1))
    assert store.read(PLAIN_TABLE).count() == 1


def test_scratch_uses_checkpoint_dir_and_cleans_up(spark):
    with Scratch(spark) as scratch:
        file = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert file.exists()
    assert not file.parent.exists()


def test_tidy_deletes_intermediate_files_and_keeps_result(spark):
    temp_files = []

    @tidy
    def run_job(df):
        materialized_df = materialize(df)
        temp_files.extend(materialized_df.inputFiles())
        return materialized_df

    assert run_job(spark.range(3)).count() == 3
    assert temp_files and not any(
        Path(file.removeprefix("file://")).exists() for file in temp_files
    )


def test_is_broadcastable_uses_uncompressed_size(spark):
    assert is_broadcastable(spark.range(100).selectExpr("repeat('x', 1000) AS text"))
    assert not is_broadcastable(
        spark.range(100).selectExpr("array(struct(repeat('x', 500000) AS text)) AS a")
    )


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
