"""Tests that maintenance jobs produce the expected tables and are idempotent."""

from datetime import datetime

import pytest

from tests.building import feed, make_report, collect_sorted
from tests.comparing import assert_same_rows
from wakeline.operators.cleaning import clean_reports
from wakeline.operators.lookups import with_dimension_name
from wakeline.operators.vessels import UPSERT_COLUMNS
from wakeline.plans import loading, maintenance
from wakeline.queries.common import create_working_store
from wakeline.sources.dataset import Dataset
from wakeline.storage import tables
from wakeline.storage.store import Store


@pytest.fixture
def data(spark, awkward_folder):
    return Dataset(spark, awkward_folder)


def test_message_compaction_is_atomic_and_idempotent(data, monkeypatch):
    store = create_working_store(data, tables.MESSAGE)
    original_df = data.stored("ais_message")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Store, "_commit", lambda *_: 1 / 0)
        maintenance.compact_messages(store)
    assert store.read(tables.MESSAGE).count() == original_df.count()

    maintenance.compact_messages(store)
    assert_same_rows(
        store.read(tables.MESSAGE).drop("batch_id").collect(),
        original_df.distinct().collect(),
    )
    version = store.snapshot().version
    assert maintenance.compact_messages(store).filter("copies > 1").isEmpty()
    assert store.snapshot().version == version


def test_trajectory_repair_is_idempotent(data):
    store = create_working_store(data, tables.TRAJECTORY)
    maintenance.repair_trajectories(store)
    repaired_rows = store.read(tables.TRAJECTORY).collect()
    assert (
        maintenance.repair_trajectories(store)
        .filter("vertex_no != old_vertex_no")
        .isEmpty()
    )
    assert_same_rows(store.read(tables.TRAJECTORY).collect(), repaired_rows)


def test_expiry_with_cutoff_inside_day_partition(data):
    store = create_working_store(data, tables.MESSAGE, tables.TRAJECTORY)
    cutoff = datetime(2024, 3, 27, 0, 15)
    maintenance.expire_history(store, cutoff)
    retained_rows = [
        row for row in data.stored("ais_message").collect() if row.report_time >= cutoff
    ]
    assert_same_rows(
        store.read(tables.MESSAGE).drop("batch_id").collect(), retained_rows
    )
    rerun_df = maintenance.expire_history(store, cutoff)
    assert rerun_df.filter("messages_deleted + vertices_deleted > 0").isEmpty()


def test_expiry_preserves_later_partitions_and_updates_trajectory_end(spark, store):
    reports = [
        make_report(1, -10, 54.0),
        make_report(1, 10, 55.0),
        make_report(1, -20, 56.0, batch_id=2),
    ]
    with store.transaction() as txn:
        loading.load_trajectories(txn, clean_reports(feed(spark, reports)))
    original_files = set(store.read(tables.TRAJECTORY).inputFiles())
    maintenance.expire_history(store, datetime(2024, 3, 31))
    retained_files = {file for file in original_files if "day=2024-03-30" not in file}
    assert (
        set(store.read(tables.TRAJECTORY).inputFiles())
        == retained_files
        != original_files
    )
    assert collect_sorted(store.read(tables.TRAJECTORY_END)) == [(1, 2, 12.0, 55.0)]


def test_fully_expired_trajectory_restarts_vertex_numbering(spark, store):
    for seconds in (0, 600):
        with store.transaction() as txn:
            loading.load_trajectories(
                txn, clean_reports(feed(spark, [make_report(1, seconds)]))
            )
        maintenance.expire_history(store, datetime(2024, 3, 31, 0, 5))
    assert collect_sorted(store.read(tables.TRAJECTORY), "vertex_no", "x") == [
        (0, None),
        (1, 12.0),
    ]


def test_vessel_upsert_applies_changes_and_is_idempotent(data):
    store = create_working_store(data, tables.SHIP_TYPE, tables.VESSEL)
    outcomes_df = maintenance.upsert_vessels(
        store, data.reports(), data.country_sheet()
    )

    vessels_df = with_dimension_name(
        store.read(tables.VESSEL), "ship_type", store.read(tables.SHIP_TYPE)
    )
    assert collect_sorted(vessels_df, "mmsi", *UPSERT_COLUMNS) == collect_sorted(
        outcomes_df, "mmsi", *UPSERT_COLUMNS
    )
    preserved_columns = ("mmsi", "position_fixing_device", "to_bow", "country_id")
    assert set(collect_sorted(data.stored("vessel"), *preserved_columns)) < set(
        collect_sorted(vessels_df, *preserved_columns)
    )
    assert (211000002, 211) in collect_sorted(vessels_df, "mmsi", "country_id")

    rerun_df = maintenance.upsert_vessels(store, data.reports(), data.country_sheet())
    assert rerun_df.filter("outcome != 'unchanged'").isEmpty()
    assert collect_sorted(store.read(tables.VESSEL)) == collect_sorted(
        vessels_df, *tables.VESSEL.columns
    )


def test_quarantine_contains_exactly_the_reports_removed_by_cleaning(data, store):
    for _ in range(2):
        maintenance.quarantine_removed(store, data.reports())
    quarantined_df = store.read(tables.QUARANTINE).drop("reason", "kept_seq")
    expected_df = data.reports().join(clean_reports(data.reports()), "seq", "anti")
    assert_same_rows(quarantined_df.collect(), expected_df.collect())


def test_table_compaction_preserves_rows_and_reduces_file_count(data, store):
    with store.transaction() as txn:
        for table in (tables.MESSAGE, tables.VESSEL):
            txn.append(
                table,
                data.stored(table.name)
                .selectExpr("*", "1L AS batch_id")
                .repartition(4),
            )
    before = store.snapshot()
    maintenance.compact_tables(store, tables.MESSAGE, tables.VESSEL)
    for table in (tables.MESSAGE, tables.VESSEL):
        assert_same_rows(store.read(table).collect(), before.read(table).collect())
        assert len(store.read(table).inputFiles()) < len(
            before.read(table).inputFiles()
        )
