"""Estimate vessel routes through reporting gaps from the tracks of other vessels.

Tracked legs are aggregated into a graph of transitions between grid cells. Each gap is routed on
the surrounding tile of that graph, at a resolution chosen from the gap's extent, which bounds both
the graph size and the number of gaps per task.
"""

import heapq
import math
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, radians, when

from wakeline.functions import sql_columns
from wakeline.functions.geodesy import KNOT_M_PER_S, array_distance_m, is_jump
from wakeline.functions.times import to_time
from wakeline.functions.values import (
    STILL_SOG,
    UNDER_WAY_SOG,
    is_under_way,
    sog_or_null,
)
from wakeline.operators.distribution import (
    broadcast_if_small,
    repartition_for_parallelism,
)
from wakeline.operators.fixes import (
    MAX_GAP_SECONDS,
    POSITION_COLUMNS,
    with_adjacent_fixes,
    with_leg,
)
from wakeline.storage.workspace import materialize, tidy

# Cell sizes in degrees. Each gap uses the finest size at which it spans at most _MARGIN cells.
_CELL_SIZES = (1 / 32, 1 / 4, 2.0)
_TILE, _MARGIN = 64, 32
_GAPS_PER_TASK = 1_000
_TILE_KEYS = ["cell_size", "tile_x", "tile_y"]

# Penalty, relative to its length, for a transition that only one vessel made.
_RARITY_COST = 0.2
# Penalty, relative to its length, for a transition off both the pre-gap and post-gap courses.
_OFF_COURSE_COST = 2.0
# Angle in radians at which the full off-course penalty applies. Under half of it is on course.
_OFF_COURSE_THRESHOLD = 0.3
# Reject routes that cost more than this multiple of the straight-line distance.
_MAX_COST = 3.0
# Reject routes that require more than this multiple of the higher of the two endpoint speeds.
_MAX_SPEED_RATIO = 1.2

_Point = tuple[float, float]
_ROUTE_SCHEMA = (
    "mmsi bigint, previous_m bigint, length_m double, "
    "via array<struct<x:double,y:double,share:double>>"
)


@tidy
def fill_gaps(fixes: DataFrame) -> DataFrame:
    """Return one row per reporting gap, with a timestamped ``route`` from its start to its end.

    ``method`` is ``traffic`` if the route follows other vessels' tracks. Otherwise the route is a
    straight line, because the vessel barely moved (``stayed``), was heading along that line
    (``on_course``), no plausible path exists (``direct``) or the speed is impossible (``jump``).

    A vessel that is stationary at one end is assumed to travel at the speed reported at the other
    end, and to spend the remaining time at the stationary end.
    """
    course = when(is_under_way() & expr("cog >= 0 AND cog < 360"), radians("cog"))
    track = fixes.select(
        "mmsi", *POSITION_COLUMNS, course.alias("course"), sog_or_null().alias("sog")
    )
    legs = with_leg(
        with_adjacent_fixes(track, previous=[*POSITION_COLUMNS, "course", "sog"])
    )
    legs = materialize(legs.withColumn("jump", is_jump("leg_m", "leg_seconds")))
    gaps = _with_skip_reason(legs.where(f"leg_seconds > {MAX_GAP_SECONDS}"))

    gaps_to_route = _with_tile(gaps.where("reason IS NULL"))
    tiles = gaps_to_route.groupBy(*_TILE_KEYS).agg(
        expr(f"ceil(count(*) / {_GAPS_PER_TASK}) AS tasks")
    )
    tiles = broadcast_if_small(materialize(tiles))
    moves = _aggregate_cell_transitions(
        legs.where(f"leg_seconds <= {MAX_GAP_SECONDS} AND NOT jump")
    ).join(tiles, _TILE_KEYS)
    sides = (
        gaps_to_route.join(tiles, _TILE_KEYS).selectExpr(
            "*", "pmod(xxhash64(mmsi, m), tasks) AS task"
        ),
        moves.selectExpr("*", "explode(sequence(0L, tasks - 1)) AS task"),
    )
    # Both sides share lineage, so re-alias their columns to avoid ambiguity in the cogroup.
    task_keys = [*_TILE_KEYS, "task"]
    grouped_gaps, grouped_moves = (
        repartition_for_parallelism(side.toDF(*side.columns), *task_keys).groupBy(
            *task_keys
        )
        for side in sides
    )
    routes = grouped_gaps.cogroup(grouped_moves).applyInPandas(
        _route_gaps, _ROUTE_SCHEMA
    )

    routed = gaps.join(routes, ["mmsi", "previous_m"], "left")
    return _with_timed_route(
        routed.withColumn("length_m", coalesce("length_m", "leg_m"))
    ).select(
        "mmsi",
        to_time("previous_m").alias("start_time"),
        to_time("m").alias("end_time"),
        expr("coalesce(reason, nvl2(via, 'traffic', 'direct')) AS method"),
        *("length_m", "route"),
    )


def _with_timed_route(gaps: DataFrame) -> DataFrame:
    """Add a ``route`` of both endpoints, any dwell time at either, and the ``via`` waypoints."""

    def dwell_seconds_sql(stationary_prefix: str, moving_prefix: str) -> str:
        slack_seconds = (
            f"leg_seconds - ceil(length_m / ({moving_prefix}sog * {KNOT_M_PER_S}D))"
        )
        has_dwell = f"{stationary_prefix}sog <= {STILL_SOG} AND {moving_prefix}sog >= {UNDER_WAY_SOG}"
        return f"if({has_dwell}, greatest({slack_seconds}, 0), 0)"

    def endpoint_sql(prefix: str, *time_columns: str) -> str:
        points = (
            f"struct({prefix}longitude x, {prefix}latitude y, double({m}) m)"
            for m in time_columns
        )
        return f"array_distinct(array({', '.join(points)}))"

    timed = gaps.selectExpr(
        "*",
        f"previous_m + {dwell_seconds_sql('previous_', '')} AS leaves",
        f"m - {dwell_seconds_sql('', 'previous_')} AS arrives",
    )
    via = "transform(via, p -> struct(p.x, p.y, round(leaves + (arrives - leaves) * p.share) AS m))"
    start = endpoint_sql("previous_", "previous_m", "leaves")
    end = endpoint_sql("", "arrives", "m")
    return timed.selectExpr(
        "*", f"concat({start}, coalesce({via}, array()), {end}) AS route"
    )


def _with_skip_reason(gaps: DataFrame) -> DataFrame:
    """Add the ``reason`` to skip the path search for a gap, or null if it needs routing."""
    with_lon_scale = gaps.selectExpr(
        "*", "cos(radians((latitude + previous_latitude) / 2)) AS squeeze"
    )
    bearing = "atan2((longitude - previous_longitude) * squeeze, latitude - previous_latitude)"
    alignment = f"least(cos(course - {bearing}), cos(previous_course - {bearing}))"
    return with_lon_scale.selectExpr(
        "*",
        f"""CASE WHEN jump THEN 'jump' WHEN leg_m < 1000 THEN 'stayed'
                 WHEN {alignment} > cos({_OFF_COURSE_THRESHOLD / 2}) THEN 'on_course' END AS reason""",
    )


def _cell_id_sql(prefix: str) -> str:
    """Return SQL for the ID of the cell that contains a leg's start or end point."""
    return f"floor({prefix}longitude / cell_size) * 1000000 + floor({prefix}latitude / cell_size)"


def _with_tile(gaps: DataFrame) -> DataFrame:
    extent = "greatest(abs(longitude - previous_longitude), abs(latitude - previous_latitude))"
    size_cases = " ".join(
        f"WHEN {extent} <= {size * _MARGIN} THEN {size}D" for size in _CELL_SIZES
    )
    with_cell_size = gaps.selectExpr(
        "*", f"CASE {size_cases} ELSE {_CELL_SIZES[-1]}D END AS cell_size"
    )
    return with_cell_size.selectExpr(
        "*",
        f"floor((longitude + previous_longitude) / 2 / cell_size / {_TILE}) AS tile_x",
        f"floor((latitude + previous_latitude) / 2 / cell_size / {_TILE}) AS tile_y",
        f"{_cell_id_sql('previous_')} AS source",
        f"{_cell_id_sql('')} AS target",
    )


def _aggregate_cell_transitions(legs: DataFrame) -> DataFrame:
    """Return each cell transition with its mean end position, once per padded tile covering it."""
    sizes = ", ".join(f"{size}D" for size in _CELL_SIZES)
    with_cell_ids = legs.selectExpr(
        "*", f"explode(array({sizes})) AS cell_size"
    ).selectExpr("*", f"{_cell_id_sql('previous_')} AS a", f"{_cell_id_sql('')} AS b")
    bidirectional = with_cell_ids.where("a != b").selectExpr(
        *("cell_size", "mmsi"),
        """stack(2, a, b, longitude, latitude, b, a, previous_longitude, previous_latitude)
           AS (source, target, x, y)""",
    )
    moves = bidirectional.groupBy("cell_size", "source", "target").agg(
        *sql_columns("count(DISTINCT mmsi) AS vessels", "min(mmsi) AS sailor"),
        *sql_columns("avg(x) AS x", "avg(y) AS y"),
    )
    for axis in "xy":
        tile_bounds = (
            f"floor(({axis} / cell_size {sign} {_MARGIN}) / {_TILE})" for sign in "-+"
        )
        moves = moves.selectExpr(
            "*", f"explode(sequence({', '.join(tile_bounds)})) AS tile_{axis}"
        )
    return moves


def _route_gaps(gaps: pd.DataFrame, moves: pd.DataFrame) -> pd.DataFrame:
    adjacency = defaultdict(list)
    for move in moves[["source", "target", "x", "y", "vessels", "sailor"]].itertuples(
        index=False
    ):
        sole_mmsi = move.sailor if move.vessels == 1 else None
        cost_factor = 1 + _RARITY_COST / math.sqrt(move.vessels)
        adjacency[move.source].append(
            (move.target, move.x, move.y, cost_factor, sole_mmsi)
        )

    routes = []
    for gap in gaps.itertuples(index=False):
        if path := _find_cheapest_path(gap, adjacency):
            x, y = np.array(_refine_path_corner(gap, path)).T
            cumulative_m = np.cumsum(array_distance_m(y[:-1], x[:-1], y[1:], x[1:]))
            max_sog = np.fmax(gap.sog, gap.previous_sog)
            if (
                UNDER_WAY_SOG
                <= max_sog
                < cumulative_m[-1] / gap.leg_seconds / KNOT_M_PER_S / _MAX_SPEED_RATIO
            ):
                continue
            waypoints = zip(x[1:-1], y[1:-1], cumulative_m / cumulative_m[-1])
            via = [dict(zip(("x", "y", "share"), point)) for point in waypoints]
            routes.append((gap.mmsi, gap.previous_m, cumulative_m[-1], via))
    return pd.DataFrame(routes, columns=["mmsi", "previous_m", "length_m", "via"])


def _refine_path_corner(gap: tuple, path: tuple[_Point, ...]) -> tuple[_Point, ...]:
    """Reroute via the intersection of the pre-gap and post-gap courses if ``path`` passes near it.

    Path accuracy is limited by the cell size; the vessel's reported courses are far more precise.
    """
    scale = np.array([gap.squeeze, 1])
    courses = [gap.previous_course, gap.course]
    headings = np.array([np.sin(courses), np.cos(courses)])
    if not abs(math.sin(gap.course - gap.previous_course)) > _OFF_COURSE_THRESHOLD / 3:
        return path
    to_corner, from_corner = np.linalg.solve(
        headings, np.subtract(path[-1], path[0]) * scale
    )
    corner = path[0] + to_corner * headings[:, 0] / scale
    is_near_corner = np.hypot(*((path - corner) * scale).T).min() <= gap.cell_size
    return (
        (path[0], tuple(corner), path[-1])
        if min(to_corner, from_corner) > 0 and is_near_corner
        else path
    )


def _find_cheapest_path(
    gap: tuple, adjacency: dict[int, list[tuple]]
) -> tuple[_Point, ...]:
    """Run A* over other vessels' transitions; return an empty tuple if no path is plausible."""
    start = (gap.previous_longitude, gap.previous_latitude)
    goal = (gap.longitude, gap.latitude)
    rays = [(start, gap.previous_course), (goal, gap.course + math.pi)]
    rays = [(origin, course) for origin, course in rays if not math.isnan(course)]

    def distance(a: _Point, b: _Point) -> float:
        return math.hypot((a[0] - b[0]) * gap.squeeze, a[1] - b[1])

    def off_course_penalty(a: _Point, b: _Point) -> float:
        """Return a penalty in [0, 1]. If only one course is known, it affects only its half of the gap."""
        x, y = midpoint = (a[0] + b[0]) / 2, (a[1] + b[1]) / 2
        penalties = []
        for origin, course in rays:
            angle = math.atan2((x - origin[0]) * gap.squeeze, y - origin[1]) - course
            weight = (
                1
                if len(rays) == 2
                else max(0, 1 - 2 * distance(origin, midpoint) / distance(start, goal))
            )
            penalties.append(
                weight
                * min(1, abs(math.remainder(angle, math.tau)) / _OFF_COURSE_THRESHOLD)
            )
        return min(penalties, default=0)

    frontier = [(0.0, 0.0, gap.source, (start,))]
    visited = set()
    while frontier:
        _, cost, cell, path = heapq.heappop(frontier)
        if cell == gap.target:
            return path if len(path) > 1 else ()
        if cell in visited:
            continue
        visited.add(cell)
        for target, x, y, cost_factor, sole_mmsi in adjacency[cell]:
            if target not in visited and sole_mmsi != gap.mmsi:
                segment = path[-1], goal if target == gap.target else (x, y)
                new_cost = cost + distance(*segment) * (
                    cost_factor + _OFF_COURSE_COST * off_course_penalty(*segment)
                )
                if (
                    estimate := new_cost + distance(segment[1], goal)
                ) <= _MAX_COST * distance(start, goal):
                    heapq.heappush(
                        frontier, (estimate, new_cost, target, (*path, segment[1]))
                    )
    return ()
