"""Tests that approximate results stay within their error bounds of the exact results."""

import math
from collections import defaultdict
from datetime import date
from random import Random

import pytest

from tests.building import feed, make_report, collect_sorted
from tests.comparing import run_sql
from wakeline.analytics import density, fleet
from wakeline.analytics.similarity import similar_routes
from wakeline.operators.fixes import extract_fixes
from wakeline.queries import sql
from wakeline.queries.common import read_fixes
from wakeline.queries.feed import speed_quantiles
from wakeline.queries.traffic import vessels_per_cell


def assert_quantiles(row, speeds):
    assert row.reports == len(speeds)
    for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        min_rank = max(math.floor((quantile - 0.005) * len(speeds)), 1)
        assert (
            value
            in sorted(speeds)[
                min_rank - 1 : math.ceil((quantile + 0.005) * len(speeds))
            ]
        )


def test_speed_quantiles(spark, folder):
    statement = """SELECT ship_type, nav_status, list(sog) AS speeds FROM clean
                   WHERE sog BETWEEN 0 AND 102.2 GROUP BY ALL"""
    groups = run_sql(sql.build_standalone_statement(statement), folder).to_pylist()
    speeds = {
        (group["ship_type"], group["nav_status"]): group["speeds"] for group in groups
    }
    for row in speed_quantiles(spark, folder).collect():
        assert_quantiles(row, speeds.pop((row.ship_type, row.nav_status)))
    assert not speeds


def test_speed_quantiles_when_group_exceeds_sketch_size(spark):
    rng = Random(5)
    speeds = [rng.random() ** 3 * 100 for _ in range(30_000)]
    reports = feed(
        spark, (make_report(1, second, sog=sog) for second, sog in enumerate(speeds))
    )
    assert_quantiles(fleet.speed_quantiles(reports).first(), speeds)


def test_vessels_per_cell(spark, folder):
    statement = """
        SELECT floor(longitude * 10) AS x, floor(latitude * 10) AS y, report_time::DATE AS day,
               count(DISTINCT mmsi) AS vessels
        FROM positioned GROUP BY GROUPING SETS ((x, y, day), (x, y))"""
    rows = run_sql(sql.build_standalone_statement(statement), folder).to_pylist()
    exact = {(row["x"], row["y"], row["day"]): row["vessels"] for row in rows}
    estimated = {
        row[:3]: row.vessels for row in vessels_per_cell(spark, folder).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_daily_sketches_merge_over_date_range(spark):
    reports = (
        make_report(day * 4_000 + i, day * 86_400)
        for day in range(3)
        for i in range(8_000)
    )
    sketches = density.daily_vessel_sketches(feed(spark, reports))
    result = density.vessels_per_cell(sketches, first_day=date(2024, 4, 1))
    assert dict(collect_sorted(result, "report_day", "vessels")) == pytest.approx(
        {None: 12_000, date(2024, 4, 1): 8_000, date(2024, 4, 2): 8_000}, rel=0.05
    )


def make_overlapping_routes():
    """Yield reports where a third of the vessels share one route and the rest partially overlap."""
    rng = Random(9)
    for mmsi in range(600):
        start, length = (
            (0, 12) if mmsi < 200 else (rng.randrange(300), rng.randrange(3, 40))
        )
        for cell in range(start, start + length):
            is_offshore = mmsi >= 200 and rng.random() < 0.1
            yield make_report(mmsi, cell, 0.01 - is_offshore / 20, (cell - 100.5) / 20)


@pytest.mark.parametrize("source", ["sample", "crowded"])
def test_similar_routes_finds_approximate_nearest_neighbours(spark, sample, source):
    fixes = (
        read_fixes(spark, sample)
        if source == "sample"
        else extract_fixes(feed(spark, make_overlapping_routes()))
    )
    cells = defaultdict(set)
    for mmsi, longitude, latitude in collect_sorted(
        fixes, "mmsi", "longitude", "latitude"
    ):
        cells[mmsi].add((math.floor(longitude * 20), math.floor(latitude * 20)))
    cells = {
        mmsi: route_cells
        for mmsi, route_cells in cells.items()
        if len(route_cells) >= 5
    }

    def jaccard(a, b):
        return len(cells[a] & cells[b]) / len(cells[a] | cells[b])

    matches = similar_routes(fixes).collect()
    scores = {row.mmsi: row.similarity for row in matches}
    assert len(scores) == len(matches)
    assert all(a != b and 0.5 <= score == jaccard(a, b) for a, b, score in matches)
    best_scores = {a: max(jaccard(a, b) for b in cells if b != a) for a in cells}
    near_best = [
        scores.get(mmsi, 0) >= best - 0.1
        for mmsi, best in best_scores.items()
        if best >= 0.6
    ]
    assert sum(near_best) >= 0.97 * len(near_best) > 0
