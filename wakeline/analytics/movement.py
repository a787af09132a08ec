"""Per-vessel movement analytics: distances, reporting gaps, jumps, statuses, stops and voyages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, when

from wakeline.functions import sql_columns
from wakeline.functions.geodesy import distance_m, interpolate, is_jump
from wakeline.functions.times import DAY, to_date, to_time
from wakeline.functions.values import is_stationary, placeholder_to_null
from wakeline.operators.fixes import (
    DAY_OF_FIX,
    MAX_GAP_SECONDS,
    POSITION_COLUMNS,
    CONTINUITY_CUTOFF,
    with_adjacent_fixes,
    with_leg,
    with_nearby_fixes,
)
from wakeline.operators.sequences import lower_median, sessionize, with_running_total
from wakeline.storage.workspace import materialize

MIN_STOP_SECONDS = 900

_IS_STOP_SQL = f"still AND end_m - start_m >= {MIN_STOP_SECONDS}"

# Each motion run's contribution to voyages. A stop ends one voyage at its first fix and starts the
# next at its last fix; any other run belongs entirely to the voyage after the most recent stop.
_VOYAGE_PARTS_SQL = """
    if(is_stop,
       array(struct(stops - 1 AS voyage_no, NULL AS departure, start_m AS arrival, 1 AS fixes,
                    first_fix.leg_m AS length_m, first_fix.leg_seconds AS longest,
                    first_fix.declared AS declared),
             struct(stops AS voyage_no, end_m AS departure, NULL AS arrival, 1 AS fixes,
                    0 AS length_m, 0 AS longest,
                    if(last_declared.m = end_m, last_declared, NULL) AS declared)),
       array(struct(stops AS voyage_no, NULL AS departure, NULL AS arrival, rows AS fixes,
                    length_m, longest, last_declared AS declared)))"""


def time_span_columns() -> list[Column]:
    """Return ``start_m`` and ``end_m`` as the timestamp columns ``start_time`` and ``end_time``."""
    return [to_time("start_m").alias("start_time"), to_time("end_m").alias("end_time")]


def daily_distance(fixes: DataFrame) -> DataFrame:
    """Compute distance and tracked time per vessel-day, excluding reporting gaps and jumps."""
    legs = with_leg(with_nearby_fixes(fixes, previous=POSITION_COLUMNS))
    daily_totals = (
        legs.withColumn("counts", ~is_jump("leg_m", "leg_seconds"))
        .groupBy("mmsi", "day")
        .agg(
            *sql_columns(
                "count(*) AS fixes",
                "count_if(counts) AS legs",
                "sum(if(counts, leg_m, 0)) AS distance_m",
                "sum(if(counts, leg_seconds, 0)) AS tracked_seconds",
            )
        )
    )
    return daily_totals.withColumn("day", to_date("day")).withColumnRenamed(
        "day", "report_day"
    )


def find_gap_end_fixes(fixes: DataFrame) -> DataFrame:
    """Return the first fix after each reporting gap, with the last position before the gap."""
    legs = with_adjacent_fixes(fixes, previous=POSITION_COLUMNS)
    return with_leg(legs.filter(f"m - previous_m > {MAX_GAP_SECONDS}"))


def reporting_gaps(fixes: DataFrame) -> DataFrame:
    """Return each reporting gap with its start position, duration and distance moved."""
    return find_gap_end_fixes(fixes.select("mmsi", *POSITION_COLUMNS)).select(
        "mmsi",
        to_time("previous_m").alias("start_time"),
        to_time("m").alias("end_time"),
        *sql_columns(
            "leg_seconds AS gap_seconds",
            "previous_latitude AS latitude",
            "previous_longitude AS longitude",
            "leg_m AS distance_m",
        ),
    )


def position_jumps(fixes: DataFrame) -> DataFrame:
    """Summarize implausible position jumps per station. A spike is a fix between two jumps."""
    legs = with_leg(
        with_adjacent_fixes(
            fixes.select("mmsi", *POSITION_COLUMNS), POSITION_COLUMNS, POSITION_COLUMNS
        )
    )
    next_leg_m = distance_m("latitude", "longitude", "next_latitude", "next_longitude")
    jump_flags = {
        "jump_in": is_jump("leg_m", "leg_seconds"),
        "jump_out": is_jump(next_leg_m, "next_m - m"),
    }
    station_stats = (
        legs.withColumns(jump_flags)
        .groupBy("mmsi")
        .agg(
            *sql_columns(
                "count(previous_m) AS legs",
                "count_if(jump_in) AS jumps",
                "count_if(jump_in AND jump_out) AS spikes",
                "max(if(jump_in, leg_m, NULL)) AS longest_jump_m",
            ),
            to_time("min(if(jump_in, m, NULL))").alias("first_jump_time"),
        )
    )
    return station_stats.filter("jumps > 0")


def nav_status_periods(fixes: DataFrame) -> DataFrame:
    """Sessionize each vessel's fixes into continuous periods with one navigational status."""
    periods = sessionize(
        fixes.filter("nav_status IS NOT NULL"),
        ["mmsi"],
        ["nav_status"],
        reach=CONTINUITY_CUTOFF,
    )
    return periods.select(
        "mmsi", *time_span_columns(), *sql_columns("nav_status", "rows AS fixes")
    )


def vessel_stops(fixes: DataFrame) -> DataFrame:
    """Return the time span and mean position of each stop, regardless of reported status."""
    coordinate_sums = {
        "latitudes": ("sum", "latitude"),
        "longitudes": ("sum", "longitude"),
    }
    mean_columns = sql_columns(
        "latitudes / rows AS latitude", "longitudes / rows AS longitude"
    )
    stops = _get_motion_runs(fixes, coordinate_sums).filter(_IS_STOP_SQL)
    return stops.select(
        "mmsi", *time_span_columns(), expr("rows AS fixes"), *mean_columns
    )


def locate_stops(fixes: DataFrame) -> DataFrame:
    """Return each stop's median ``latitude`` and ``longitude``, which are robust to outliers."""
    track = materialize(fixes.select("mmsi", *POSITION_COLUMNS, "sog"))
    stop_keys = ["mmsi", "start_m", "end_m"]
    explode_days_sql = (
        f"explode(sequence(floor(start_m / {DAY}), floor(end_m / {DAY}))) AS day"
    )
    stop_days = (
        _get_motion_runs(track, {})
        .filter(_IS_STOP_SQL)
        .selectExpr(*stop_keys, explode_days_sql)
    )
    stationary_fixes = track.filter(is_stationary()).selectExpr(
        "*", f"{DAY_OF_FIX} AS day"
    )
    stop_fixes = stationary_fixes.join(stop_days, ["mmsi", "day"]).filter(
        "m BETWEEN start_m AND end_m"
    )
    coordinates = materialize(
        stop_fixes.unpivot(stop_keys, ["latitude", "longitude"], "axis", "degrees")
    )
    medians = lower_median(coordinates, [*stop_keys, "axis"], "degrees", "median")
    return (
        medians.groupBy(*stop_keys)
        .pivot("axis", ["latitude", "longitude"])
        .max("median")
    )


def segment_voyages(fixes: DataFrame) -> DataFrame:
    """Split each track into voyages, from the last fix of one stop to the first fix of the next.

    The track is first reduced to stationary and moving runs, which are then aggregated into
    voyages. Times are returned as epoch seconds in ``start_m`` and ``end_m``.
    """
    track = fixes.select(
        "mmsi",
        *POSITION_COLUMNS,
        "sog",
        placeholder_to_null("destination").alias("destination"),
    )
    legs = with_leg(with_adjacent_fixes(track, previous=POSITION_COLUMNS)).selectExpr(
        "*", "if(destination IS NULL, NULL, struct(m, destination)) AS declared"
    )
    aggregations = {
        "first_fix": ("min", "struct(m, leg_m, leg_seconds, declared)"),
        "length_m": ("sum", "leg_m"),
        "longest": ("max", "leg_seconds"),
        "last_declared": ("max", "declared"),
    }
    runs = materialize(
        _get_motion_runs(legs, aggregations).selectExpr(
            "*", f"{_IS_STOP_SQL} AS is_stop"
        )
    )
    runs_with_stop_count = with_running_total(
        runs, "stops", ["mmsi"], ["start_m"], f"floor(start_m / {DAY})", "int(is_stop)"
    )
    voyage_parts = runs_with_stop_count.selectExpr(
        "mmsi", f"inline({_VOYAGE_PARTS_SQL})"
    )
    voyages = voyage_parts.groupBy("mmsi", "voyage_no").agg(
        *sql_columns(
            "max(departure) AS start_m",
            "max(arrival) AS end_m",
            "sum(fixes) AS fixes",
            "sum(length_m) AS distance_m",
            "max(longest) AS longest_gap_seconds",
            "max(declared).destination AS destination",
        )
    )
    return voyages.filter("start_m IS NOT NULL AND end_m IS NOT NULL")


def vessel_voyages(fixes: DataFrame) -> DataFrame:
    """Return the voyages from :func:`segment_voyages` with start and end times as timestamps."""
    summary_columns = ("fixes", "distance_m", "longest_gap_seconds", "destination")
    return segment_voyages(fixes).select(
        "mmsi", "voyage_no", *time_span_columns(), *summary_columns
    )


def resample_tracks(fixes: DataFrame, step_seconds: int = 600) -> DataFrame:
    """Resample all tracks to a common time grid, interpolating except across reporting gaps."""
    legs = with_nearby_fixes(fixes, previous=POSITION_COLUMNS).selectExpr(
        "*",
        f"ceil(coalesce(previous_m + 1, m) / {step_seconds}) * {step_seconds} AS first_tick",
    )
    ticks = legs.filter("first_tick <= m").selectExpr(
        "*", f"explode(sequence(first_tick, m, {step_seconds})) AS tick"
    )
    is_interpolated = expr("tick < m")
    fraction = "(tick - previous_m) / (m - previous_m)"
    coordinates = (
        when(is_interpolated, interpolate(f"previous_{name}", name, fraction))
        .otherwise(expr(name))
        .alias(name)
        for name in ("latitude", "longitude")
    )
    return ticks.select(
        "mmsi",
        to_time("tick").alias("tick_time"),
        *coordinates,
        is_interpolated.alias("interpolated"),
    )


def _get_motion_runs(
    fixes: DataFrame, aggregations: dict[str, tuple[str, str]]
) -> DataFrame:
    """Sessionize fixes into continuous stationary or moving runs, flagged by ``still``."""
    flagged_fixes = fixes.withColumn("still", coalesce(is_stationary(), lit(False)))
    return sessionize(
        flagged_fixes, ["mmsi"], ["still"], reach=CONTINUITY_CUTOFF, totals=aggregations
    )
