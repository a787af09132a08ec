"""Tests for the models on a synthetic fleet with known behaviour, evaluated on held-out vessels."""

import math
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.building import MIDNIGHT_SECONDS, feed, make_df, make_report, collect_sorted
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql
from wakeline.functions.geodesy import METRES_PER_DEGREE, KNOT_M_PER_S, array_distance_m
from wakeline.models import shared_mmsi
from wakeline.models.anomalies import score_voyages
from wakeline.models.behaviour import cluster_behaviour
from wakeline.models.fishing import detect_fishing
from wakeline.models.forecast import forecast_positions
from wakeline.models.gaps import fill_gaps
from wakeline.models.lanes import shipping_lanes
from wakeline.models.passages import predict_next_port, predict_passage_time
from wakeline.models.shared_mmsi import split_shared_mmsi
from wakeline.models.ship_type import classify_ship_type
from wakeline.operators.fixes import POSITION_COLUMNS, extract_fixes
from wakeline.queries import learning, sql
from wakeline.queries.common import read_fixes
from wakeline.schema import AREA_SCHEMA
from wakeline.storage.workspace import Scratch, materialize

# Three ports near the equator. All traffic between them turns at one buoy.
PORTS = {1: (0.008, 0.008), 2: (0.508, 0.008), 3: (0.258, 0.508)}
BUOY = (0.258, 0.164)
KNOTS_BY_SHIP_TYPE = {"Cargo": 12, "Passenger": 19, "Fishing": 8}

# Per model: a predicate every prediction must satisfy, and a query for the expected rows.
OUTPUT_CHECKS = {
    "classify_ship_type": (
        "predicted_type IS NOT NULL",
        """SELECT mmsi, abs(mmsi) % 5 = 1 AS held_out,
                  first(ship_type ORDER BY batch_id, seq) FILTER (is_known(ship_type))
                  AS declared_type
           FROM fixes GROUP BY mmsi""",
    ),
    "detect_fishing": (
        "fishing_score = 0",
        """SELECT seq, mmsi,
                  nullif(nav_status, 'Unknown value') = 'Engaged in fishing' AS declared_fishing
           FROM fixes""",
    ),
    "forecast_positions": (
        "abs(predicted_latitude) <= 90 AND abs(predicted_longitude) <= 180",
        """SELECT a.seq, a.mmsi, min(b.report_time) AS target_time
           FROM fixes a JOIN fixes b ON a.mmsi = b.mmsi AND b.m - a.m BETWEEN 600 AND 1200
           WHERE a.sog BETWEEN 2 AND 102.2 GROUP BY ALL""",
    ),
    "predict_next_port": (
        "predicted_port != from_port",
        "SELECT mmsi, departure_time, from_port, to_port FROM passages",
    ),
    "predict_passage_time": (
        "predicted_seconds > 0",
        "SELECT mmsi, departure_time, to_port, seconds AS actual_seconds FROM passages",
    ),
    "cluster_vessel_behaviour": (
        "cluster_id BETWEEN 0 AND 5",
        """SELECT mmsi, avg(sog) AS mean_sog, stddev_pop(sog) AS sd_sog,
                  avg((sog <= 0.5)::INT) AS still_share
           FROM fixes WHERE sog BETWEEN 0 AND 102.2 GROUP BY mmsi HAVING count(*) >= 10""",
    ),
    "split_shared_mmsi": ("boat_no >= 1", "SELECT seq, mmsi, report_time FROM fixes"),
    "fill_track_gaps": (
        "size(route) >= 2 AND route.m = sort_array(route.m)",
        """SELECT mmsi, previous_time AS start_time, report_time AS end_time
           FROM legs WHERE leg_seconds > 1800""",
    ),
    "score_anomalous_voyages": (
        "score >= 0",
        """SELECT mmsi, end_time AS start_time FROM stops
           QUALIFY end_time < max(end_time) OVER (PARTITION BY mmsi)""",
    ),
}


class Boat:
    """Simulated vessel that emits a report every three minutes while moored or under way."""

    def __init__(self, mmsi, port, seconds, **fields):
        self.mmsi = mmsi
        self.place = PORTS[port]
        self.seconds = seconds
        self.fields = fields
        self.random = Random(mmsi + seconds)
        self.reports = []

    def lie(self, **fields):
        for _ in range(8):
            self._report(sog=0.0, cog=0.0, nav_status="Moored", **fields)
        return self

    def sail(self, target, knots, nav_status="Under way"):
        (x, y), (east, north) = self.place, np.subtract(target, self.place)
        steps = math.ceil(
            math.hypot(east, north) * METRES_PER_DEGREE / (knots * KNOT_M_PER_S * 180)
        )
        sog = math.hypot(east, north) * METRES_PER_DEGREE / (steps * 180) / KNOT_M_PER_S
        for step in range(1, steps + 1):
            self.place = (x + east * step / steps, y + north * step / steps)
            cog = (
                math.degrees(math.atan2(east, north)) + self.random.gauss(0, 2)
            ) % 360
            self._report(
                sog=sog + self.random.gauss(0, 0.2), cog=cog, nav_status=nav_status
            )
        return self

    def passage(self, port, knots, via=BUOY):
        return (
            self.lie(destination=f"X>harbour {port}")
            .sail(via, knots)
            .sail(PORTS[port], knots)
        )

    def _report(self, **fields):
        self.seconds += 180
        x, y = (value + self.random.gauss(0, 0.0003) for value in self.place)
        self.reports.append(
            make_report(self.mmsi, self.seconds, y, x, **self.fields, **fields)
        )


def generate_fleet_reports():
    rng, reports = Random(11), []
    for mmsi in range(60):
        ship_type, port = list(KNOTS_BY_SHIP_TYPE)[mmsi % 3], rng.choice(list(PORTS))
        boat = Boat(mmsi, port, rng.randrange(-20_000, 0), ship_type=ship_type)
        for _ in range(3):
            port = rng.choice([other for other in PORTS if other != port])
            boat.passage(port, KNOTS_BY_SHIP_TYPE[ship_type] + rng.random())
        boat.lie()
        if ship_type == "Fishing":
            boat.sail(
                np.add(boat.place, (rng.uniform(-0.1, 0.1), -0.1)),
                3,
                "Engaged in fishing",
            )
        reports += boat.reports
    return reports


@pytest.fixture(scope="module")
def fleet(spark):
    return materialize(extract_fixes(feed(spark, generate_fleet_reports())))


@pytest.fixture(scope="module")
def chart(spark):
    corners = [(-0.01, -0.01), (0.01, -0.01), (0.01, 0.01), (-0.01, 0.01)]
    rings = {
        port: [(x + dx, y + dy) for dx, dy in corners] for port, (x, y) in PORTS.items()
    }
    return make_df(
        spark, [(port, None, "port", ring) for port, ring in rings.items()], AREA_SCHEMA
    )


def with_extra_vessels(spark, fleet, *boats):
    reports = [row for boat in boats for row in boat.reports]
    return fleet.union(
        extract_fixes(feed(spark, (r | {"seq": -i} for i, r in enumerate(reports))))
    )


def held_out(result):
    return result.where("held_out").toPandas()


@pytest.mark.parametrize("name", OUTPUT_CHECKS)
def test_every_row_gets_a_prediction_on_edge_case_data(spark, awkward_folder, name):
    predicate, statement = OUTPUT_CHECKS[name]
    result = materialize(getattr(learning, name)(spark, awkward_folder))
    assert result.where(f"({predicate}) IS NOT TRUE").isEmpty()
    columns = run_sql(
        sql.build_standalone_statement(statement), awkward_folder
    ).column_names
    assert_matches_sql(
        result.select(columns),
        sql.build_standalone_statement(statement),
        awkward_folder,
    )


def test_ship_type_classifier_is_accurate_without_label_leakage(fleet):
    result = held_out(classify_ship_type(fleet))
    assert (result.predicted_type == result.declared_type).mean() >= 0.9
    mislabelled_df = fleet.withColumn(
        "ship_type", expr("if(mmsi % 5 = 1, 'Airship', ship_type)")
    )
    assert collect_sorted(
        classify_ship_type(mislabelled_df).where("held_out"), "mmsi", "predicted_type"
    ) == sorted(zip(result.mmsi, result.predicted_type))


def test_ship_type_classifier_handles_zero_or_one_training_class(spark):
    def predict_types(*reports):
        result = classify_ship_type(extract_fixes(feed(spark, reports)))
        return [row.predicted_type for row in result.collect()]

    non_training_reports = [
        make_report(1, 0, ship_type="Tanker"),
        make_report(2, 0, ship_type="Undefined"),
    ]
    assert predict_types(*non_training_reports) == [None] * 2
    assert (
        predict_types(*non_training_reports, make_report(3, 0, ship_type="Tug"))
        == ["Tug"] * 3
    )


def test_ship_type_classifier_learns_rarest_of_many_classes(spark):
    common = [
        make_report(5 * n, 0, sog=5.0, ship_type=f"Type {n % 110}")
        for n in range(1_320)
    ]
    rarest = [
        make_report(-5 * n, 0, sog=40.0, ship_type="Hydrofoil") for n in range(1, 11)
    ]
    fixes = extract_fixes(feed(spark, [*common, *rarest, make_report(1, 0, sog=40.0)]))
    assert (
        classify_ship_type(fixes).where("held_out").first().predicted_type
        == "Hydrofoil"
    )


def test_fishing_detection_is_accurate_without_label_leakage(fleet):
    result = held_out(detect_fishing(fleet))
    predicted = result.fishing_score >= 0.5
    declared = result.declared_fishing
    assert 2 * (predicted & declared).sum() / (predicted.sum() + declared.sum()) >= 0.9
    mislabelled_df = fleet.withColumn(
        "nav_status", expr("if(mmsi % 5 = 1, 'Engaged in fishing', nav_status)")
    )
    scores = collect_sorted(
        detect_fishing(mislabelled_df).where("held_out"), "seq", "fishing_score"
    )
    assert_same_rows(scores, list(zip(result.seq, result.fishing_score)))


def test_forecasts_outperform_last_position_baseline(fleet):
    result = held_out(forecast_positions(fleet))
    fixes = fleet.toPandas()
    result["m"] = result.target_time.astype("datetime64[s]").astype("int64")
    start = result.merge(fixes, on="seq")
    end = result.merge(fixes, on=["mmsi", "m"])
    forecast_errors = array_distance_m(
        end.predicted_latitude, end.predicted_longitude, end.latitude, end.longitude
    )
    baseline_errors = array_distance_m(
        start.latitude, start.longitude, end.latitude, end.longitude
    )
    assert forecast_errors.median() < 0.1 * baseline_errors.median()


def test_next_port_and_passage_time_predictions_are_accurate(fleet, chart):
    ports = held_out(predict_next_port(fleet, chart))
    assert len(ports) == 36
    assert (ports.predicted_port == ports.to_port).mean() >= 0.9
    times = held_out(predict_passage_time(fleet, chart))
    median_error = (times.predicted_seconds - times.actual_seconds).abs().median()
    assert (
        median_error
        < 0.3 * (times.actual_seconds - times.actual_seconds.median()).abs().median()
    )


@pytest.mark.parametrize(
    "model", [forecast_positions, predict_next_port, predict_passage_time]
)
def test_predictions_do_not_leak_future_data_of_held_out_vessels(fleet, chart, model):
    def collect_predictions(fixes):
        result = model(fixes) if model is forecast_positions else model(fixes, chart)
        return {row[:2]: row for row in result.collect()}

    full = collect_predictions(fleet)
    truncated = collect_predictions(
        fleet.where(f"mmsi % 5 != 1 OR m < {MIDNIGHT_SECONDS + 5_000}")
    )
    assert any(row.held_out for row in truncated.values()) and len(truncated) < len(
        full
    )
    assert_same_rows(list(truncated.values()), [full[key] for key in truncated])


def test_clusters_match_ship_types(fleet):
    result = cluster_behaviour(fleet, groups=3).toPandas()
    assert (
        len(set(zip(result.cluster_id, result.mmsi % 3)))
        == result.cluster_id.nunique()
        == 3
    )


def test_identical_vessels_form_one_cluster(spark):
    reports = [
        make_report(mmsi, second, sog=0.1)
        for mmsi in range(7)
        for second in range(10 + mmsi)
    ]
    assert set(
        collect_sorted(
            cluster_behaviour(extract_fixes(feed(spark, reports))), "cluster_id"
        )
    ) == {(0,)}


@pytest.mark.parametrize("named", [True, False])
def test_shared_mmsi_is_split_into_separate_boats(spark, named):
    boats = [
        Boat(77, port, port * 50 - 3_000, name=f"Boat {port}" if named else None)
        for port in PORTS
    ]
    for boat in boats:
        boat.lie().sail(np.add(boat.place, (0.1, 0.05)), 9).sail(
            np.add(boat.place, (0, -0.1)), 9
        )
        if named:
            boat.seconds += 90_000
        boat.lie()
    outlier_boat = Boat(78, 1, 0).passage(2, 10)
    outlier_boat.reports[20]["latitude"] = 40.0
    reports = [
        row | {"boat": boat} for boat in [*boats, outlier_boat] for row in boat.reports
    ]

    result = collect_sorted(
        split_shared_mmsi(extract_fixes(feed(spark, reports))),
        "seq",
        "is_shared",
        "boat_no",
    )
    expected_by_boat = {
        boat: (True, boat_no) for boat_no, boat in enumerate(boats, 1)
    } | {outlier_boat: (False, 1)}
    assert [row[1:] for row in result] == [
        expected_by_boat[row["boat"]] for row in reports
    ]


def test_candidate_links_scale_linearly_with_unnamed_boats(spark, monkeypatch):
    def generate_reports(num_boats):
        """Interleave 250 boats per 20-minute window, as an MMSI has at most one fix per second."""
        for boat, step in product(range(num_boats), range(5)):
            window_index, offset = divmod(boat, 250)
            distance_deg = 250 * step * 8 * KNOT_M_PER_S / METRES_PER_DEGREE
            course = Random(boat).uniform(0, 6.28)
            x = boat % 50 / 5 + distance_deg * math.sin(course)
            y = boat // 50 / 5 + distance_deg * math.cos(course)
            seconds = 1_250 * window_index + 250 * step + offset
            yield make_report(77, seconds, y, x, sog=8, cog=math.degrees(course))

    candidate_links = shared_mmsi.candidate_links
    candidate_counts = []

    def candidate_links_spy(states):
        candidate_counts.append(candidate_links(states).count())
        return candidate_links(states)

    monkeypatch.setattr(shared_mmsi, "candidate_links", candidate_links_spy)
    for num_boats in (1_000, 4_000):
        result = split_shared_mmsi(
            extract_fixes(feed(spark, generate_reports(num_boats)))
        )
        assert collect_sorted(result, "seq", "boat_no") == [
            (n + 1, n // 5 + 1) for n in range(5 * num_boats)
        ]
    assert candidate_counts[1] <= 4.4 * candidate_counts[0]


def test_matching_iterates_until_no_candidate_links_remain(spark):
    # Each link shares an endpoint with a cheaper one, so an iteration can match only one of them.
    chain = [
        ((cost + 1) // 2, 100 + cost // 2, None, None, float(cost))
        for cost in range(13)
    ]
    schema = "source bigint, target bigint, source_name string, target_name string, cost double"
    with Scratch(spark) as scratch:
        links = shared_mmsi._match_mutual_best(make_df(spark, chain, schema), scratch)
        assert collect_sorted(links, "source", "target") == [
            (n, 100 + n) for n in range(7)
        ]


def test_three_lanes_meet_at_the_buoy(fleet):
    lanes = shipping_lanes(fleet).collect()
    assert [sorted([lane.lanes_at_a, lane.lanes_at_b]) for lane in lanes] == [
        [1, 3]
    ] * 3
    for port in PORTS.values():
        (lane,) = [
            row
            for row in lanes
            if min(math.dist(port, point) for point in row.centre_line) < 0.015
        ]
        path_lengths = [
            math.dist(port, point) + math.dist(point, BUOY)
            for point in lane.centre_line[1:-1]
        ]
        assert path_lengths == pytest.approx(
            [math.dist(port, BUOY)] * len(path_lengths), rel=0.001
        )
        assert lane.length_m == pytest.approx(
            math.dist(port, BUOY) * METRES_PER_DEGREE, rel=0.1
        )
        assert 40 < lane.width_m < 250


def test_lanes_are_valid_on_edge_case_data(spark, awkward_folder):
    lanes = learning.extract_shipping_lanes(spark, awkward_folder)
    assert lanes.where(
        "(width_m >= 0 AND length_m > 0 AND vessels >= 3) IS NOT TRUE"
    ).isEmpty()


def test_route_and_speed_anomalies_rank_highest(spark, fleet, chart):
    detour_boat = (
        Boat(101, 1, 0, ship_type="Cargo").passage(2, 12, via=(0.258, -0.6)).lie()
    )
    fast_boat = Boat(102, 1, 0, ship_type="Cargo").passage(2, 35).lie()
    ranked = (
        score_voyages(with_extra_vessels(spark, fleet, detour_boat, fast_boat), chart)
        .orderBy("place")
        .collect()
    )
    assert [row.place for row in ranked] == list(range(1, 183))
    assert {(row.mmsi, row.reason) for row in ranked[:2]} == {
        (101, "route"),
        (102, "speed"),
    }


def test_gap_filling_selects_method_and_routes_via_buoy(spark, fleet):
    lane_boat = Boat(101, 1, 0).passage(2, 12)
    masked_reports, lane_boat.reports = (
        lane_boat.reports[15:-8],
        lane_boat.reports[:15] + lane_boat.reports[-8:],
    )
    on_course_boat = Boat(102, 1, 0).sail((0.008, 0.9), 12)
    del on_course_boat.reports[5:-5]
    # No other vessel has taken this turn, so there is no traffic to infer a route from.
    off_lane_boat = Boat(103, 1, 0).sail((0.008, -0.5), 12).sail((-0.3, -0.5), 12)
    off_lane_boat.sail((0.008, -0.5), 12).sail((0.008, -0.3), 12)
    del off_lane_boat.reports[-35:-5]

    gaps = (
        fill_gaps(
            with_extra_vessels(spark, fleet, lane_boat, on_course_boat, off_lane_boat)
        )
        .orderBy("mmsi")
        .collect()
    )
    assert [gap.method for gap in gaps] == ["traffic", "on_course", "direct"]
    x, y, m = np.array(gaps[0].route).T
    timestamps = MIDNIGHT_SECONDS + 180 * (16 + np.arange(len(masked_reports)))
    true_y, true_x = (
        [row[name] for row in masked_reports] for name in ("latitude", "longitude")
    )
    errors = array_distance_m(
        np.interp(timestamps, m, y),
        np.interp(timestamps, m, x),
        np.array(true_y),
        np.array(true_x),
    )
    assert errors.max() < 2_500


def compute_holdout_errors(spark, folder, vessel_filter):
    """Return the median errors per masked hour, for the filled route and for a straight line."""
    fixes = materialize(
        read_fixes(spark, folder).select("mmsi", *POSITION_COLUMNS, "sog", "cog")
    )
    is_masked = f"({vessel_filter}) AND floor(m / 3600) % 3 = 0"
    actual_by_mmsi = dict(iter(fixes.where(is_masked).toPandas().groupby("mmsi")))
    errors = []
    for gap in (
        fill_gaps(fixes.where(f"NOT ({is_masked})")).where("method != 'jump'").collect()
    ):
        route = np.array(gap.route)
        if gap.mmsi in actual_by_mmsi and route[-1, 2] - route[0, 2] < 7_200:
            actual = actual_by_mmsi[gap.mmsi][
                actual_by_mmsi[gap.mmsi].m.between(*route[[0, -1], 2])
            ]
            for x, y, m in (route.T, route[[0, -1]].T) if len(actual) else ():
                predicted = np.interp(actual.m, m, y), np.interp(actual.m, m, x)
                errors.append(
                    array_distance_m(
                        *predicted, actual.latitude, actual.longitude
                    ).median()
                )
    return np.reshape(errors, (-1, 2)).T


def test_gap_filling_outperforms_linear_interpolation(spark, data_dir):
    # The heuristics were tuned on even MMSIs, so evaluate on odd ones.
    route_errors, linear_errors = compute_holdout_errors(
        spark, str(data_dir / "sf0.1"), "mmsi % 2 = 1"
    )
    assert len(route_errors) > 500
    assert route_errors.mean() < 0.9 * linear_errors.mean() and np.median(
        route_errors
    ) < np.median(linear_errors)
