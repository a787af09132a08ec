"""Tests for store ingestion: a worked example and invariants across batch submission modes."""

import pytest

from tests.building import (
    HEADERS,
    MIDNIGHT_SECONDS,
    country_sheet,
    feed,
    make_report,
    collect_sorted,
    make_zip,
)
from tests.comparing import assert_same_rows
from wakeline.analytics.movement import vessel_voyages
from wakeline.analytics.stored import store_integrity, stored_fixes
from wakeline.cli import main
from wakeline.operators.cleaning import clean_reports
from wakeline.operators.lookups import with_dimension_name
from wakeline.operators.trajectories import assemble_lines
from wakeline.plans import loading
from wakeline.plans.maintenance import rollback_batch
from wakeline.sources.dataset import Dataset
from wakeline.storage import tables
from wakeline.streaming.ingest import stream_archives

# Two batches of synthetic AIS records.
FIRST_RECORDS = [
    "01/02/2024 00:00:10,Class A,219000001,55.1,12.1,Under way,0,10.5,90,90.9,Unknown,Unknown,,"
    "Cargo,,,,GPS,5.5,N/A,,AIS,,,,",
    "01/02/2024 00:00:10,Class A,219000001,55.10,12.1,Under way,0,10.5,90,90.9,Unknown,Unknown,,"
    "Cargo,,,,GPS,5.5,,,AIS,,,,",
    "01/02/2024 00:00:00,Class A,219000001,55.0,12.0,Under way,0,10.5,90,90,9000001,OXAA1,ALPHA,"
    'Tanker,,20.9,100,GPS,5.5,"NORTHPORT, ""N""",03/02/2024 06:00:00,AIS,80,20,9,11',
    "01/02/2024 00:00:10,Class A,219000001,55.05,12.05,Under way,0,10.5,90,90.9,Unknown,Unknown,,"
    "Cargo,,,,GPS,5.5,N/A,,AIS,,,,",
    "01/02/2024 00:00:20,Class B,265000002,91,181,Aground,,,,,Unknown,,GHOST,"
    "Sailing,,,,GPS,,,,AIS,,,,",
    "01/02/2024 00:00:30,Base Station,002190047,90,181,,,,,,Unknown,,,Undefined,"
    ",,,Fixed,,,,AIS,,,,",
    "01/02/2024 00:00:40,AtoN,992191001,-91,10,Moored,,,,,,,BUOY,,,,,GPS,,,,AIS,,,,",
    "01/02/2024 00:00:50,Class A,219000001,,12.3,Under way,,,,,,,,Cargo,,,,GPS,,,,AIS,,,,",
]
SECOND_RECORDS = [
    "01/02/2024 00:01:00,Class A,219000001,55.05,12.05,Moored,0,0,0,0,9000001,OXAA1,BETA,Cargo,,"
    "21,100,GPS,5.5,,,AIS,80,20,9,11",
    "01/02/2024 00:01:10,Class A,219000001,55.2,12.2,Under way,0,4,45,45,9000001,OXAA1,BETA,Cargo,,"
    "21,100,GPS,5.5,,,AIS,80,20,9,11",
    "1/2/2024 0:0:5,AtoN,992191001,56,10,Moored,,,,,,,BUOY,,,,,GPS,,,,AIS,,,,",
    FIRST_RECORDS[5],
    "01/02/2024 00:01:20,Class B,211000003,54.5,,At anchor,,0.1,,,,DA3,GAMMA,"
    "Fishing,,4,12,GPS,,,,AIS,,,,",
]
START_SECONDS = 1706745600


@pytest.fixture
def sheet(tmp_path):
    path = tmp_path / "countries.csv"
    path.write_text(
        "Digit,Allocated to\n219,Norland\n211,Sudland\n219,Duplicate\n265,Ostland\n"
    )
    return str(path)


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture(scope="module")
def data(spark, awkward_folder):
    return Dataset(spark, awkward_folder)


def write_archive(path, records):
    path.write_bytes(make_zip("\n".join([",".join(HEADERS.values()), *records])))


def assert_same_tables(store, other_store):
    for table in (
        *tables.CORE_TABLES,
        tables.TRAJECTORY_END,
        tables.BATCH_LOG,
        tables.QUARANTINE,
    ):
        assert_same_rows(store.read(table).collect(), other_store.read(table).collect())


def test_appending_segment_drops_only_first_duplicate_point(spark, store):
    reports = [
        make_report(1, 1),
        make_report(1, 2, batch_id=2),
        make_report(1, 3, batch_id=2),
    ]
    reports += [make_report(2, 1, longitude=None), make_report(2, 2, batch_id=2)]
    reports += [
        make_report(3, 1),
        make_report(3, 2, longitude=None, batch_id=2),
        make_report(3, 3, batch_id=3),
    ]
    reports += [make_report(4, 1, longitude=None)]
    with store.transaction() as txn:
        loading.load_trajectories(txn, clean_reports(feed(spark, reports)))
    lines = collect_sorted(assemble_lines(store.read(tables.TRAJECTORY)))
    assert [[point.m - MIDNIGHT_SECONDS for point in line] for _, line in lines] == [
        [1, 3],
        [2],
        [1],
        [],
    ]
