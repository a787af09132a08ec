"""Derive the shipping lane network from vessel tracks alone.

Junctions are locations where vessels start, stop or turn. A lane connects two junctions that
several vessels travel between directly (based on Pallotta, Vespe and Bryan, Entropy 2013).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, array, explode, expr, lit, zip_with

from wakeline.functions import sql_columns
from wakeline.functions.geodesy import METRES_PER_DEGREE, distance_m, grid_cell
from wakeline.functions.times import HOUR
from wakeline.functions.values import UNDER_WAY_SOG
from wakeline.models.features import with_motion_features
from wakeline.operators.distribution import broadcast_if_small
from wakeline.operators.fixes import with_nearby_fixes
from wakeline.operators.sequences import sessionize
from wakeline.storage.workspace import materialize, tidy

_CELL_KEYS = ["cell_x", "cell_y"]
_JUNCTION_PAIR_KEYS = ["junction_a", "junction_b"]
_JUNCTION_ID = "(cell_x + 500000) * 1000000L + (cell_y + 500000)"

_STARTS_OR_STOPS = f"(sog >= {UNDER_WAY_SOG}) != (previous_sog >= {UNDER_WAY_SOG})"
_IS_TURNING = f"sog >= {UNDER_WAY_SOG} AND abs(turn) >= 25"

# Minimum fraction of the vessels in a cell that must manoeuvre there. A relative threshold keeps
# every cell from becoming a junction as data volume grows.
_MANOEUVRING_SHARE = 0.4
# Trips longer than this multiple of the straight-line distance are excluded as indirect.
_MAX_DETOUR_RATIO = 1.15
# Number of centre line points between the two junctions.
_NUM_CROSS_SECTIONS = 8


@tidy
def shipping_lanes(
    fixes: DataFrame, cells_per_degree: int = 64, min_vessels: int = 3
) -> DataFrame:
    """Return one row per undirected lane between ``junction_a`` and ``junction_b``.

    ``centre_line`` follows the median of the traffic from the first junction to the second, and
    ``width_m`` is the width that contains 80% of the traffic. ``lanes_at_a`` and ``lanes_at_b``
    count the lanes that meet at each junction.
    """
    positions = (
        with_motion_features(fixes)
        .filter("own")
        .withColumns(grid_cell(cells_per_degree))
    )
    positions = materialize(
        positions.selectExpr(
            *("mmsi", "m", "latitude", "longitude", "leg_m", *_CELL_KEYS),
            "nvl2(made_good, previous_m, NULL) AS linked_m",
            f"made_good IS NOT NULL AND ({_STARTS_OR_STOPS} OR {_IS_TURNING}) AS manoeuvres",
        )
    )
    junction_cells = broadcast_if_small(
        materialize(_map_cells_to_junctions(positions, min_vessels))
    )
    trips = _extract_trips(positions.join(junction_cells, _CELL_KEYS, "left"))
    trips = materialize(
        trips.selectExpr("least(origin, goal) AS a", "greatest(origin, goal) AS b", "*")
    )
    traffic = trips.groupBy("a", "b").agg(
        *sql_columns("count(DISTINCT mmsi) AS vessels", "count(*) AS trips")
    )
    lanes = traffic.filter(f"vessels >= {min_vessels}").join(
        _compute_lane_geometry(trips, positions), ["a", "b"]
    )
    lanes = materialize(
        lanes.selectExpr("a.id AS junction_a", "b.id AS junction_b", "* EXCEPT (a, b)")
    )

    junction_degrees = (
        lanes.select(explode(array(*_JUNCTION_PAIR_KEYS)).alias("junction"))
        .groupBy("junction")
        .count()
    )
    for end in "ab":
        lanes = lanes.join(
            junction_degrees.toDF(f"junction_{end}", f"lanes_at_{end}"),
            f"junction_{end}",
        )
    segment_lengths = zip_with(
        expr("slice(centre_line, 1, size(centre_line) - 1)"),
        expr("slice(centre_line, 2, size(centre_line) - 1)"),
        lambda start, end: distance_m(start.y, start.x, end.y, end.x),
    )
    length = aggregate(segment_lengths, lit(0.0), lambda acc, x: acc + x)
    return lanes.withColumn("length_m", length).select(
        *_JUNCTION_PAIR_KEYS,
        "lanes_at_a",
        "lanes_at_b",
        "vessels",
        "trips",
        "length_m",
        "width_m",
        "centre_line",
    )


def _map_cells_to_junctions(positions: DataFrame, min_vessels: int) -> DataFrame:
    """Return the ``junction`` (id, x, y) for each junction cell and its adjacent cells."""
    cells = positions.groupBy(*_CELL_KEYS, "mmsi").agg(
        *sql_columns(
            "avg(if(manoeuvres, longitude, NULL)) AS x",
            "avg(if(manoeuvres, latitude, NULL)) AS y",
        )
    )
    cells = cells.groupBy(*_CELL_KEYS).agg(
        *sql_columns(
            "count(*) AS visitors", "count(x) AS votes", "avg(x) AS x", "avg(y) AS y"
        )
    )
    candidates = cells.filter(
        f"votes >= greatest({min_vessels}, {_MANOEUVRING_SHARE} * visitors)"
    )
    candidates = candidates.selectExpr(
        *_CELL_KEYS, "votes", f"struct({_JUNCTION_ID} AS id, x, y) AS junction"
    )
    # Apply non-maximum suppression within two cells, so junction neighbourhoods never overlap.
    neighbourhood_maxima = (
        _expand_to_neighbour_cells(candidates, 2)
        .groupBy(*_CELL_KEYS)
        .agg(
            expr("max(struct(votes, junction, dx = 0 AND dy = 0 AS is_own)) AS winner")
        )
    )
    junctions = neighbourhood_maxima.filter("winner.is_own").select(
        *_CELL_KEYS, "winner.junction"
    )
    return _expand_to_neighbour_cells(junctions, 1).select(*_CELL_KEYS, "junction")


def _expand_to_neighbour_cells(cells: DataFrame, radius: int) -> DataFrame:
    offsets = f"explode(sequence(-{radius}, {radius}))"
    with_offsets = cells.selectExpr("*", f"{offsets} AS dx").selectExpr(
        "*", f"{offsets} AS dy"
    )
    return with_offsets.withColumns(
        {"cell_x": expr("cell_x + dx"), "cell_y": expr("cell_y + dy")}
    )


def _extract_trips(positions: DataFrame) -> DataFrame:
    """Return continuous, direct trips from an ``origin`` junction to a ``goal`` junction."""
    with_neighbours = with_nearby_fixes(
        positions, previous=["junction"], following=["junction", "linked_m"]
    )
    fix_fields = "m, latitude, longitude, leg_m"
    aggregations = {
        "entry": (
            "min",
            f"struct({fix_fields}, nvl2(linked_m, previous_junction, NULL) AS junction)",
        ),
        "exit": (
            "max",
            f"struct({fix_fields}, nvl2(next_linked_m, next_junction, NULL) AS junction)",
        ),
        "sailed_m": ("sum", "leg_m"),
    }
    outside_junctions = with_neighbours.filter("junction IS NULL")
    trips = sessionize(
        outside_junctions, ["mmsi"], reach="coalesce(linked_m, m)", totals=aggregations
    ).selectExpr("*", "entry.junction AS origin", "exit.junction AS goal")
    length = (
        distance_m("origin.y", "origin.x", "entry.latitude", "entry.longitude")
        + expr("sailed_m - entry.leg_m")
        + distance_m("exit.latitude", "exit.longitude", "goal.y", "goal.x")
    )
    is_direct = (
        length
        < distance_m("origin.y", "origin.x", "goal.y", "goal.x") * _MAX_DETOUR_RATIO
    )
    return trips.filter(is_direct).select("mmsi", "start_m", "end_m", "origin", "goal")


def _compute_lane_geometry(trips: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute each junction pair's centre line and width from cross-sections of its chord."""
    trip_hours = trips.selectExpr(
        "*",
        f"explode(sequence(floor(start_m / {HOUR}), floor(end_m / {HOUR}))) AS hour",
    )
    trip_positions = positions.selectExpr("*", f"floor(m / {HOUR}) AS hour").join(
        trip_hours, ["mmsi", "hour"]
    )
    lon_scale = "greatest(cos(radians((a.y + b.y) / 2)), 1e-6)"

    def east_offset_sql(x: str) -> str:
        return f"((pmod({x} - a.x + 180, 360) - 180) * {lon_scale})"

    # Project onto the chord from a to b. Both coordinates are in chord lengths; left is positive.
    u = east_offset_sql("b.x")
    v = "(b.y - a.y)"
    px = east_offset_sql("longitude")
    py = "(latitude - a.y)"
    projected = trip_positions.filter("m BETWEEN start_m AND end_m").selectExpr(
        *("a", "b"),
        f"try_divide({px} * {u} + {py} * {v}, {u} * {u} + {v} * {v}) AS along",
        f"try_divide({py} * {u} - {px} * {v}, {u} * {u} + {v} * {v}) AS across",
    )
    cross_sections = (
        projected.filter("along >= 0 AND along < 1")
        .groupBy("a", "b", expr(f"floor(along * {_NUM_CROSS_SECTIONS})"))
        .agg(
            expr("percentile_approx(along, 0.5, 1000) AS along"),
            expr("percentile_approx(across, array(0.1, 0.5, 0.9), 1000) AS across"),
        )
    )
    point = f"""struct(
        pmod(a.x + (along * {u} - across[1] * {v}) / {lon_scale} + 180, 360) - 180 AS x,
        a.y + along * {v} + across[1] * {u} AS y)"""
    return cross_sections.groupBy("a", "b").agg(
        *sql_columns(
            f"median(across[2] - across[0]) * hypot({u}, {v}) * {METRES_PER_DEGREE}D AS width_m",
            f"""concat(array(struct(a.x, a.y)),
                       sort_array(collect_list(struct(along, {point} AS point))).point,
                       array(struct(b.x, b.y))) AS centre_line""",
        )
    )
