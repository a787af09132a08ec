"""Tests for free-text destination resolution, anchorage wait times and ship-to-ship transfers."""

from tests.building import (
    MIDNIGHT_SECONDS,
    feed,
    make_df,
    to_datetime,
    make_report,
    collect_sorted,
    write_dataset,
)
from tests.comparing import assert_matches_sql, run_sql
from wakeline.analytics.destinations import resolve_destinations
from wakeline.analytics.ports import waiting_times
from wakeline.operators.fixes import extract_fixes
from wakeline.queries import sql, traffic
from wakeline.schema import AREA_SCHEMA

SQUARE = [{"x": x, "y": y} for x, y in ((1, 1), (2, 1), (2, 2), (1, 2))]


def test_resolves_port_names_route_legs_and_abbreviations(spark):
    ports = {
        1: "Nørre Strasse",
        2: "Southport",
        3: "Southwick",
        4: " SOUTHPORT",
        5: "A>B",
        6: None,
    }
    areas = make_df(
        spark, [(*port, "port", SQUARE) for port in ports.items()], AREA_SCHEMA
    )
    expected_ports = {
        " nørre straße ": 1,
        "southport": 2,
        "SOUTHPORT>Southwick": 3,
        "a>b": 5,
        "Southw": 3,
    }
    expected_ports |= {
        "Southwick, pier 4": 3,
        "Southport via Southwick": 2,
        "South": None,
        "  ": None,
    }
    destinations = [*expected_ports, "Unknown", "NA"] * 2
    reports = feed(
        spark, (make_report(1, 0, destination=text) for text in destinations)
    )
    expected = sorted((text, 2, port) for text, port in expected_ports.items())
    assert collect_sorted(resolve_destinations(reports, areas)) == expected


def test_resolved_ports_mostly_match_actual_arrivals(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    resolved_ports = dict(
        traffic.resolve_destinations(spark, folder).drop("reports").collect()
    )
    arrivals_sql = """
        SELECT destination, p.to_port FROM passages p
        ASOF JOIN fixes f ON p.mmsi = f.mmsi AND epoch(departure_time) + seconds > f.m
        WHERE is_known(destination) AND NOT EXISTS (
            FROM sea_areas a
            WHERE kind = 'port' AND upper(trim(a.name)) = upper(trim(destination)))"""
    destinations, ports = (
        run_sql(sql.build_standalone_statement(arrivals_sql), folder)
        .to_pydict()
        .values()
    )
    num_correct = sum(
        resolved_ports[text] == port for text, port in zip(destinations, ports)
    )
    num_incorrect = (
        sum(resolved_ports[text] is not None for text in destinations) - num_correct
    )
    # A quarter of these destinations, such as "FOR ORDERS", do not refer to any port.
    assert (
        len(destinations) >= 100
        and num_correct >= 0.6 * len(destinations)
        and num_incorrect <= 0.15 * len(destinations)
    )


def test_waiting_time_spans_midnight_and_excludes_reporting_gaps(spark):
    anchorage = [corner | {"x": 2 * corner["x"] - 1} for corner in SQUARE]
    areas = make_df(
        spark,
        [(1, None, "anchorage", anchorage), (2, None, "port", SQUARE)],
        AREA_SCHEMA,
    )
    sea_lon, anchorage_lon, port_lon = 9.0, 2.5, 1.5
    track = [(-1_800, sea_lon, 0.0), (-1_200, anchorage_lon, 4.0)]
    track += [(seconds, anchorage_lon, 0.2) for seconds in (-600, 0, 600, 9_000, 9_100)]
    track += [(9_500, sea_lon, 9.0), (9_900, port_lon, 0.0), (10_000, port_lon, 0.0)]
    track += [
        (10_100, anchorage_lon, None),
        (10_200, port_lon, 0.0),
        (10_300, anchorage_lon, 0.0),
    ]
    reports = feed(
        spark,
        (make_report(1, seconds, 1.5, lon, sog=sog) for seconds, lon, sog in track),
    )
    expected = [(1, 2, to_datetime(MIDNIGHT_SECONDS + 9_900), 1_900)]
    assert collect_sorted(waiting_times(extract_fixes(reports), areas)) == expected


def test_detects_transfers_across_antimeridian_and_midnight(spark, tmp_path):
    def make_stationary_reports(mmsi, start, end, latitude, longitude):
        return [
            make_report(mmsi, seconds, latitude, longitude, sog=0.1)
            for seconds in range(start, end + 1, 600)
        ]

    coastal = make_stationary_reports(
        1, -30_000, 30_000, 10.0, 179.9995
    ) + make_stationary_reports(5, 0, 3_600, 1.5, 1.5)
    coastal[7]["latitude"] = 80.0
    offshore = make_stationary_reports(
        2, -600, 1_200, 10.0, -179.9995
    ) + make_stationary_reports(3, 28_800, 40_000, 10.0, 180.0)
    offshore += make_stationary_reports(
        4, 0, 3_600, 10.003, 180.0
    ) + make_stationary_reports(6, 0, 3_600, 1.5, 1.5)
    feeds = {"ais_reports": coastal, "offshore_reports": offshore}
    feeds_with_seq = {
        name: [{"seq": n} | r for n, r in enumerate(rows)]
        for name, rows in feeds.items()
    }
    folder = write_dataset(
        tmp_path, **feeds_with_seq, sea_areas=[(1, None, "anchorage", SQUARE)]
    )

    result = traffic.ship_to_ship_transfers(spark, folder)
    overlap = to_datetime(MIDNIGHT_SECONDS - 600), to_datetime(MIDNIGHT_SECONDS + 1_200)
    assert [row[:6] for row in result.collect()] == [(1, 2, *overlap, 10.0, 179.9995)]
    assert_matches_sql(result, sql.get_statement("ship_to_ship_transfers"), folder)
