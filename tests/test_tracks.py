"""Compare track algorithms partitioned by vessel and day with a sequential reference."""

from itertools import groupby, pairwise
from random import Random

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import distance_m
from tests.building import feed, to_datetime, make_report, collect_sorted
from wakeline.analytics import simplify
from wakeline.analytics.simplify import simplify_tracks
from wakeline.operators.fixes import extract_fixes
from wakeline.queries.common import read_fixes


def make_shared_mmsi_reports():
    """Build reports for distant vessels that share one MMSI over several days.

    Each day's result then depends on the anchor fix carried over at midnight.
    """
    rng = Random(3)
    rows = [
        make_report(1, seconds, 55 + rng.choice([0, 1, 2]), 12 + rng.random() / 1000)
        for seconds in range(-100_000, 200_000, 170)
    ]
    # A day with no accepted fixes, followed by a long reporting gap.
    rows += [
        make_report(2, -10),
        make_report(2, 10, 0.0),
        make_report(2, 1_790, 0.0),
        make_report(2, 300_000, 0.0),
    ]
    # A damped zigzag, where the fix with the largest error is always next to an endpoint.
    rows += [make_report(3, 60 * step, 55 + (-0.97) ** step) for step in range(400)]
    return rows


@pytest.fixture(scope="module", params=["sample", "awkward_folder", "contested"])
def fixes(request, spark):
    if request.param == "contested":
        return extract_fixes(feed(spark, make_shared_mmsi_reports()))
    return read_fixes(spark, request.getfixturevalue(request.param))


def interpolation_errors(track, first, last):
    start_fix, end_fix = track[first], track[last]
    for fix in track[first + 1 : last]:
        fraction = (fix.m - start_fix.m) / (end_fix.m - start_fix.m)
        latitude = (
            start_fix.latitude + (end_fix.latitude - start_fix.latitude) * fraction
        )
        longitude = (
            start_fix.longitude + (end_fix.longitude - start_fix.longitude) * fraction
        )
        yield distance_m(fix.latitude, fix.longitude, latitude, longitude)


def count_greedy_vertices(track):
    vertex_indices = {0, len(track) - 1}
    segments = [(0, len(track) - 1)]
    while segments:
        first, last = segments.pop()
        errors = list(interpolation_errors(track, first, last))
        if max(errors, default=0) > 100:
            split_index = first + 1 + errors.index(max(errors))
            vertex_indices.add(split_index)
            segments += [(first, split_index), (split_index, last)]
    return len(vertex_indices)


def test_simplified_tracks_stay_within_tolerance_with_few_vertices(fixes):
    vertices = collect_sorted(simplify_tracks(fixes))
    vertex_set = set(vertices)
    matched_count = 0
    greedy_count = 0
    sorted_fixes = fixes.orderBy("mmsi", "m").collect()
    for _, daily_fixes in groupby(
        sorted_fixes, key=lambda fix: (fix.mmsi, fix.m // 86_400)
    ):
        track = list(daily_fixes)
        indices = [
            index
            for index, fix in enumerate(track)
            if (fix.mmsi, to_datetime(fix.m), fix.latitude, fix.longitude) in vertex_set
        ]
        assert (indices[0], indices[-1]) == (0, len(track) - 1)
        assert all(
            error <= 100
            for segment in pairwise(indices)
            for error in interpolation_errors(track, *segment)
        )
        matched_count += len(indices)
        greedy_count += count_greedy_vertices(track)
    assert len(vertices) == matched_count <= 1.05 * greedy_count


@pytest.mark.parametrize(("crossing", "rest"), [(60, 540), (120, 480), (90, 300)])
def test_ferry_track_vertex_count_is_close_to_greedy_baseline(spark, crossing, rest):
    def latitude_at(seconds):
        trip, elapsed = divmod(seconds, crossing + rest)
        offset = 0.0036 * min(elapsed / crossing, 1)
        return 55 + (0.0036 - offset if trip % 2 else offset)

    fixes = extract_fixes(
        feed(spark, (make_report(1, t, latitude_at(t)) for t in range(0, 86_400, 10)))
    )
    assert simplify_tracks(fixes).count() <= 1.05 * count_greedy_vertices(
        fixes.orderBy("m").collect()
    )


def test_noisy_track_needs_few_distance_computations(monkeypatch):
    latitudes = np.random.default_rng(0).choice([55.0, 56.0], 86_400)
    track_pdf = pd.DataFrame(
        {"mmsi": 1, "m": range(86_400), "latitude": latitudes, "longitude": 12.0}
    )
    original_distance = simplify.array_distance_m
    call_sizes = []

    def distance_spy(*coordinates):
        call_sizes.append(len(coordinates[0]))
        return original_distance(*coordinates)

    monkeypatch.setattr(simplify, "array_distance_m", distance_spy)
    simplified_pdf = simplify._simplify_chunk(
        track_pdf, np.array([0, len(track_pdf)]), 100.0
    )
    assert sum(call_sizes) < 2 * len(track_pdf)
    assert np.array_equal(
        np.interp(track_pdf.m, simplified_pdf.m, simplified_pdf.latitude), latitudes
    )
