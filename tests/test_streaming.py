"""Check each stream's output against a full recomputation after every input batch.

Each stream is restarted for every batch and is forced to replay a completed micro-batch once.
"""

from collections import defaultdict
from itertools import groupby, pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import awkward, brute_force
from tests.building import EPOCH, make_arrow_table, make_df, to_datetime
from tests.comparing import assert_same_rows
from wakeline.functions.values import MISSING_TOKENS
from wakeline.operators.messages import MESSAGE_FIELDS
from wakeline.schema import AREA_SCHEMA, REPORT_SCHEMA
from wakeline.sources.dataset import Dataset
from wakeline.streaming import feed, tracks, vessels
from wakeline.streaming.runner import read_report_stream

REPORTS = sorted(
    awkward.generate_tables()["ais_reports"],
    key=lambda row: (row["batch_id"], row["seq"]),
)
BATCH_BOUNDARIES = [0, 300, 900, len(REPORTS)]


@pytest.fixture
def check(spark, store, tmp_path):
    def run_and_compare(start_stream, read_result, compute_expected):
        (tmp_path / "landing").mkdir()
        for batch_index, (start, end) in enumerate(pairwise(BATCH_BOUNDARIES)):
            batch = make_arrow_table(REPORTS[start:end][::-1], REPORT_SCHEMA)
            pq.write_table(batch, tmp_path / "landing" / f"{batch_index}.parquet")
            start_stream(
                read_report_stream(spark, str(tmp_path / "landing"))
            ).awaitTermination()
            assert_same_rows(
                read_result().collect(),
                list(compute_expected(parse_reports(REPORTS[:end]))),
            )
            if batch_index == 1:
                # Simulate a crash between the store commit and Spark's checkpoint commit.
                for commit_file in Path(store.root).glob("_streams/*/commits/*1*"):
                    commit_file.unlink()

    return run_and_compare


def parse_reports(reports):
    rows = [
        {
            name: None if value in MISSING_TOKENS or value != value else value
            for name, value in row.items()
        }
        for row in reports
    ]
    for row in rows:
        row["bad_eta"] = row["eta"] and not brute_force.parse_time(row["eta"])
        row |= {
            name: brute_force.parse_time(row[name]) for name in ("report_time", "eta")
        }
        row["placed"] = row["latitude"] is not None and row["latitude"] <= 90
    return [row for row in rows if row["report_time"]]


def filter_valid(rows):
    return [
        row
        for row in rows
        if row["placed"] and row["mmsi"] is not None and not row["bad_eta"]
    ]


def filter_valid_positions(rows):
    complete_rows = (
        row
        for row in rows
        if None not in (row["mmsi"], row["latitude"], row["longitude"])
    )
    return [
        row
        for row in complete_rows
        if abs(row["latitude"]) <= 90 and abs(row["longitude"]) <= 180
    ]


def group_fixes_by_vessel(rows):
    fixes = {
        (row["mmsi"], row["report_time"]): row
        for row in reversed(filter_valid_positions(rows))
    }
    for mmsi, keys in groupby(sorted(fixes), key=lambda key: key[0]):
        yield mmsi, [fixes[key] for key in keys]


def test_tracks(check, store):
    def compute_expected(rows):
        for mmsi, track in group_fixes_by_vessel(rows):
            positions = [(fix["latitude"], fix["longitude"]) for fix in track]
            length_m = sum(
                (brute_force.distance_m(*a, *b) for a, b in pairwise(positions)), 0.0
            )
            yield mmsi, len(track), track[0]["report_time"], track[-1][
                "report_time"
            ], length_m

    check(
        lambda reports: tracks.stream_tracks(store, reports),
        lambda: tracks.get_track_totals(store),
        compute_expected,
    )


def test_tracking_sessions(check, store):
    def compute_expected(rows):
        for mmsi, track in group_fixes_by_vessel(rows):
            times = [fix["report_time"] for fix in track]
            session_boundaries = [
                i
                for i in range(1, len(times))
                if (times[i] - times[i - 1]).total_seconds() > 1800
            ]
            for start, end in pairwise([0, *session_boundaries, len(times)]):
                yield mmsi, times[start], times[end - 1], end - start

    check(
        lambda reports: tracks.stream_tracking_sessions(store, reports),
        lambda: store.read(tracks.TRACKING_SESSION),
        compute_expected,
    )


def test_latest_positions(check, store):
    def compute_expected(rows):
        for _, track in group_fixes_by_vessel(rows):
            yield tuple(track[-1][name] for name in vessels.LATEST_POSITION.columns)

    check(
        lambda reports: vessels.stream_latest_positions(store, reports),
        lambda: store.read(vessels.LATEST_POSITION),
        compute_expected,
    )


def test_new_vessels(check, spark, store, awkward_folder):
    dataset = Dataset(spark, awkward_folder)
    country_by_prefix = {"219": "Norland", "21": "Shortland", "280": "Hotland"}

    def compute_expected(rows):
        first_report_by_mmsi = {
            row["mmsi"]: row for row in reversed(filter_valid(rows))
        }
        for mmsi in first_report_by_mmsi.keys() - {
            row.mmsi for row in dataset.stored("vessel").collect()
        }:
            row = first_report_by_mmsi[mmsi] | {
                "country": country_by_prefix.get(str(mmsi)[:3])
            }
            yield tuple(row[name] for name in vessels.NEW_VESSEL.columns)

    check(
        lambda reports: vessels.stream_new_vessels(
            store, reports, dataset.stored("vessel"), dataset.country_sheet()
        ),
        lambda: store.read(vessels.NEW_VESSEL),
        compute_expected,
    )


def test_area_alerts(check, spark, store):
    ring = [(0, 0), (1 / 16, 0), (1 / 16, 1 / 32), (0, 1 / 32)]
    areas = make_df(
        spark, [(1, None, "cable", ring), (2, "Port", "port", ring)], AREA_SCHEMA
    )
    area_index = vessels.build_watched_area_index(areas)

    def compute_expected(rows):
        alerts = defaultdict(list)
        for row in filter_valid_positions(rows):
            if 0 <= row["longitude"] <= 1 / 16 and 0 <= row["latitude"] <= 1 / 32:
                alerts[row["mmsi"], 1, row["report_time"].date(), None].append(row)
        for key, area_rows in alerts.items():
            times = [row["report_time"] for row in area_rows]
            speeds = [
                r["sog"]
                for r in area_rows
                if r["sog"] is not None and 0 <= r["sog"] <= 102.2
            ]
            yield *key, min(times), max(times), min(speeds, default=None)

    check(
        lambda reports: vessels.stream_area_alerts(store, reports, area_index),
        lambda: store.read(vessels.AREA_ALERT),
        compute_expected,
    )
    assert not list(Path(store.root).glob("_streams/*/state"))


def test_unique_messages(check, store):
    def compute_expected(rows):
        first_seq_by_message = {}
        for row in filter_valid(rows):
            heading = row["heading"]
            row["heading"] = (
                int(heading) if heading is not None and abs(heading) < 2**31 else None
            )
            first_seq_by_message.setdefault(
                tuple(row[name] for name in MESSAGE_FIELDS), row["seq"]
            )
        return [(seq, *message) for message, seq in first_seq_by_message.items()]

    check(
        lambda reports: feed.write_unique_messages(store, reports),
        lambda: store.read(feed.UNIQUE_MESSAGE),
        compute_expected,
    )


def test_traffic_windows(check, store):
    def compute_expected(rows):
        windows = defaultdict(list)
        for row in rows:
            quarter_hour = (row["report_time"] - EPOCH).total_seconds() // 900
            for offset in range(4):
                windows[
                    to_datetime((quarter_hour - offset) * 900), row["mobile_type"]
                ].append(row)
        for key, window_rows in windows.items():
            stations = {row["mmsi"] for row in window_rows} - {None}
            yield *key, len(window_rows), len(stations), sum(
                not row["placed"] for row in window_rows
            )

    check(
        lambda reports: feed.stream_traffic_windows(store, reports),
        lambda: store.read(feed.TRAFFIC_WINDOW),
        compute_expected,
    )
