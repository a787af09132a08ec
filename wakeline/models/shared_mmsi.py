"""Separate the tracks of boats that use the same MMSI at once, such as a factory default.

Every step joins or groups by name, day or a small spatiotemporal bucket, so no task processes an
entire MMSI and the cost scales with the number of fixes rather than the number of boat pairs.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, trim, upper

from wakeline.functions import sql_columns
from wakeline.functions.geodesy import (
    METRES_PER_DEGREE,
    KNOT_M_PER_S,
    is_jump,
    wrap_degrees,
)
from wakeline.functions.times import HOUR, to_time
from wakeline.functions.values import placeholder_to_null, sog_or_null
from wakeline.operators.distribution import broadcast_if_small
from wakeline.operators.fixes import (
    DAY_OF_FIX,
    MAX_GAP_SECONDS,
    POSITION_COLUMNS,
    with_leg,
)
from wakeline.operators.graphs import connected_components
from wakeline.operators.proximity import BOX_COLUMNS, in_nearby_boxes, in_own_box
from wakeline.operators.sequences import window_clause, with_running_total
from wakeline.storage.workspace import Scratch, materialize

# Interleaved boats cause jumps on at least half of the legs; a faulty receiver causes far fewer.
MIN_JUMPS_PER_DAY = 10
MIN_JUMP_SHARE = 0.4

_POSITION_NOISE_M = 150.0
_UNKNOWN_KNOTS = 20.0
# Two fixes are compared if their dead-reckoned positions are within _REACH_M at the same tick.
_TICK_SECONDS = 300
_REACH_M = 2_500.0
# Link cost in metres per elapsed second, which favours linking a boat's consecutive fixes.
_METRES_PER_SECOND = 4.0
_STATE_STRUCT = (
    "struct(node, m, y AS latitude, x AS longitude, east, north, speed, name)"
)


def split_shared_mmsi(fixes: DataFrame) -> DataFrame:
    """Assign each fix a ``boat_no``, so that ``mmsi`` and ``boat_no`` identify a plausible track.

    Within a shared MMSI, each name identifies one boat, unless its fixes also jump frequently. The
    remaining fixes are linked into tracklets by dead reckoning. A tracklet is merged into the named
    boat that it continues, or else becomes a separate boat. Boats are numbered in order of first
    appearance. Fixes of an unshared MMSI get ``boat_no`` 1.
    """
    fix_columns = ["seq", "mmsi", *POSITION_COLUMNS]
    with Scratch(fixes.sparkSession) as scratch:
        states = scratch.materialize(_build_states(fixes))
        shared_mmsis = broadcast_if_small(
            scratch.materialize(_find_keys_with_frequent_jumps(states, ["mmsi"]))
        )
        shared = states.join(shared_mmsis, "mmsi", "semi")
        shared_names = _find_keys_with_frequent_jumps(
            shared.filter("name IS NOT NULL"), ["mmsi", "name"]
        )
        shared_names = broadcast_if_small(
            scratch.materialize(shared_names.selectExpr("*", "true AS common"))
        )
        shared = shared.join(shared_names, ["mmsi", "name"], "left")
        shared = scratch.materialize(
            shared.withColumn("name", expr("if(common, NULL, name)"))
        )

        links = _match_mutual_best(
            scratch.materialize(candidate_links(shared)), scratch
        )
        labelled = scratch.materialize(_with_boat_id(shared, links))
        boats = labelled.groupBy("mmsi", "boat").agg(expr("min(m) AS since"))
        boat_numbers = with_running_total(
            boats, "boat_no", ["mmsi"], ["since"], f"since DIV {HOUR}"
        )
        numbered = labelled.join(scratch.materialize(boat_numbers), ["mmsi", "boat"])
        unshared = states.join(shared_mmsis, "mmsi", "anti").selectExpr(
            *fix_columns, "false", "1L"
        )
        combined = numbered.selectExpr(
            *fix_columns, "true AS is_shared", "boat_no"
        ).union(unshared)
        with_timestamp = combined.withColumn("m", to_time("m"))
        return materialize(with_timestamp.withColumnRenamed("m", "report_time"))


def candidate_links(states: DataFrame) -> DataFrame:
    """Return plausible links from a ``source`` fix to a later ``target`` fix, with their ``cost``."""
    nearest_tick = f"floor(m / {_TICK_SECONDS} + 0.5)"
    ticks = (
        f"sequence({nearest_tick}, {nearest_tick} + {MAX_GAP_SECONDS // _TICK_SECONDS})"
    )
    sources = in_nearby_boxes(
        _dead_reckon_to_ticks(states, f"explode({ticks})"), _REACH_M
    )
    targets = in_own_box(_dead_reckon_to_ticks(states, nearest_tick), _REACH_M)
    join_keys = ["mmsi", "tick", *BOX_COLUMNS]
    pairs = (
        sources.selectExpr(*join_keys, f"{_STATE_STRUCT} AS a")
        .join(targets.selectExpr(*join_keys, f"{_STATE_STRUCT} AS b"), join_keys)
        .filter(
            f"b.m - a.m BETWEEN 1 AND {MAX_GAP_SECONDS} AND (a.name != b.name) IS NOT TRUE"
        )
    )
    east = wrap_degrees("b.longitude - a.longitude") * expr("cos(radians(a.latitude))")
    displacements = pairs.withColumns(
        {
            "seconds": expr("b.m - a.m"),
            "east": east * METRES_PER_DEGREE,
            "north": expr("b.latitude - a.latitude") * METRES_PER_DEGREE,
        }
    )
    residuals = (
        f"{axis} - (a.{axis} + b.{axis}) / 2 * seconds" for axis in ("east", "north")
    )
    plausible = (
        displacements.filter(~is_jump("hypot(east, north)", "seconds"))
        .withColumn("miss", expr(f"hypot({', '.join(residuals)})"))
        .filter(f"miss < {_POSITION_NOISE_M} + greatest(a.speed, b.speed) * seconds")
    )
    return plausible.selectExpr(
        *(
            "a.node AS source",
            "b.node AS target",
            "a.name AS source_name",
            "b.name AS target_name",
        ),
        f"if(a.name = b.name, 0, miss) + {_METRES_PER_SECOND}D * seconds AS cost",
    )


def _build_states(fixes: DataFrame) -> DataFrame:
    """Return each fix as a graph ``node``, with its velocity in m/s and normalized name, if any."""
    with_speed = fixes.withColumn("speed", sog_or_null() * KNOT_M_PER_S)
    return with_speed.select(
        *sql_columns(
            "seq", "mmsi", *POSITION_COLUMNS, f"{DAY_OF_FIX} AS day", "seq AS node"
        ),
        *sql_columns(
            "coalesce(speed * sin(radians(nullif(cog, 360))), 0) AS east",
            "coalesce(speed * cos(radians(nullif(cog, 360))), 0) AS north",
            f"coalesce(speed, {_UNKNOWN_KNOTS * KNOT_M_PER_S}D) AS speed",
        ),
        upper(trim(placeholder_to_null("name"))).alias("name"),
    )


def _find_keys_with_frequent_jumps(states: DataFrame, keys: list[str]) -> DataFrame:
    """Return the distinct ``keys`` with too many position jumps on any day to be a single boat."""
    window = window_clause([*keys, "day"], ["m"])
    legs = with_leg(
        states.selectExpr(
            "*", *(f"lag({x}) {window} previous_{x}" for x in POSITION_COLUMNS)
        )
    )
    flagged_legs = legs.filter(f"leg_seconds <= {MAX_GAP_SECONDS}").withColumn(
        "jump", is_jump("leg_m", "leg_seconds")
    )
    jump_threshold = f"greatest({MIN_JUMPS_PER_DAY}, {MIN_JUMP_SHARE} * count(*))"
    daily_flags = flagged_legs.groupBy(*keys, "day").agg(
        expr(f"count_if(jump) >= {jump_threshold} AS jumpy")
    )
    return daily_flags.filter("jumpy").select(*keys).distinct()


def _dead_reckon_to_ticks(states: DataFrame, ticks_sql: str) -> DataFrame:
    """Extrapolate each fix to each ``tick``, keeping its reported position in ``x`` and ``y``."""
    degrees_per_mps = f"(tick * {_TICK_SECONDS} - m) / {METRES_PER_DEGREE}D"
    renamed = states.withColumnsRenamed({"longitude": "x", "latitude": "y"})
    return renamed.selectExpr("*", f"{ticks_sql} AS tick").selectExpr(
        "*",
        f"y + north * {degrees_per_mps} AS latitude",
        f"x + east * {degrees_per_mps} / cos(radians(y)) AS longitude",
    )


def _match_mutual_best(candidates: DataFrame, scratch: Scratch) -> DataFrame:
    """Select the links that are cheapest for both endpoints, then repeat for unmatched endpoints.

    Each iteration matches at least the cheapest remaining link, so the loop terminates.
    """
    matched = []
    while True:
        endpoint_links = candidates.selectExpr(
            "posexplode(array(source, target)) AS (side, node)",
            "struct(cost, source, target, source_name, target_name) AS link",
        )
        best_links = endpoint_links.groupBy("side", "node").agg(
            expr("min(link) AS link")
        )
        mutual_best = (
            best_links.groupBy("link").count().filter("count = 2").select("link.*")
        )
        matched.append(scratch.materialize(mutual_best))
        for end in ("source", "target"):
            matched_nodes = matched[-1].selectExpr(f"{end} AS taken")
            candidates = candidates.join(
                matched_nodes, expr(f"{end} <=> taken"), "anti"
            )
        candidates = scratch.materialize(candidates)
        if candidates.isEmpty():
            return reduce(DataFrame.union, matched)


def _with_boat_id(states: DataFrame, links: DataFrame) -> DataFrame:
    """Add a ``boat`` ID from the fix's name, else its tracklet's name, else the tracklet ID."""
    components = connected_components(
        links.filter("source_name IS NULL AND target_name IS NULL")
    )
    with_tracklet = states.join(components, "node", "left").selectExpr(
        *states.columns, "coalesce(component, node) AS tracklet"
    )
    links_to_named = links.filter(
        "isnull(source_name) != isnull(target_name)"
    ).selectExpr(
        "nvl2(source_name, target, source) AS node",
        "struct(cost, coalesce(source_name, target_name) AS name) AS joint",
    )
    tracklet_names = (
        with_tracklet.join(links_to_named, "node")
        .groupBy("tracklet")
        .agg(expr("min(joint) AS joint"))
    )
    return with_tracklet.join(tracklet_names, "tracklet", "left").selectExpr(
        *states.columns,
        "coalesce('+' || coalesce(name, joint.name), '#' || tracklet) AS boat",
    )
