"""Spatial joins of tracks with areas: visits, occupancy and crossings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wakeline.analytics.movement import time_span_columns
from wakeline.functions import sql_columns
from wakeline.functions.times import DAY, to_date, to_time
from wakeline.operators.areas import AreaIndex
from wakeline.operators.distribution import repartition_for_parallelism
from wakeline.operators.fixes import POSITION_COLUMNS, with_nearby_fixes
from wakeline.operators.sequences import window_clause, sessionize
from wakeline.operators.trajectories import HAS_VALID_COORDINATES, with_previous_vertex
from wakeline.storage.workspace import materialize


def area_visits(fixes: DataFrame, areas: DataFrame) -> DataFrame:
    """Return each vessel's area visits. A fix outside the area or a reporting gap ends a visit."""
    visits = _sessionize_visits(fixes, areas)
    return visits.select(
        "mmsi", "area_id", *time_span_columns(), *sql_columns("kind", "rows AS fixes")
    )


def peak_occupancy(fixes: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute the distinct and peak concurrent vessel counts per area and day.

    Arrivals and departures are first aggregated into a net change per second, so the running sum
    over an area's day has at most one row per second regardless of traffic volume.
    """
    daily_visits = _sessionize_visits(fixes, areas).selectExpr(
        "*", f"explode(sequence(floor(start_m / {DAY}), floor(end_m / {DAY}))) AS day"
    )
    daily_visits = daily_visits.selectExpr(
        "*",
        f"int(row_number() {window_clause(['mmsi', 'area_id', 'day'], ['start_m'])} = 1) AS newcomer",
    )
    events = daily_visits.selectExpr(
        "area_id",
        "day",
        f"""stack(2, greatest(start_m, day * {DAY}), 1, newcomer,
                     least(end_m + 1, (day + 1) * {DAY}), -1, 0) AS (m, change, newcomers)""",
    )
    net_changes = events.groupBy("area_id", "day", "m").agg(
        *sql_columns("sum(change) AS change", "sum(newcomers) AS newcomers")
    )
    occupancy = net_changes.selectExpr(
        "*", f"sum(change) {window_clause(['area_id', 'day'], ['m'])} AS present"
    )
    daily_peaks = occupancy.groupBy("area_id", "day").agg(
        *sql_columns("sum(newcomers) AS vessels", "max(present) AS peak_vessels"),
        to_time("min(struct(-present AS absent, m)).m").alias("peak_time"),
    )
    return daily_peaks.withColumn("day", to_date("day")).withColumnRenamed(
        "day", "report_day"
    )


def area_crossings(vertices: DataFrame, areas: DataFrame) -> DataFrame:
    """Find the areas each trajectory intersects, including narrow ones that contain no vertex."""
    valid_vertices = vertices.filter(HAS_VALID_COORDINATES).select(
        "mmsi", "vertex_no", "x", "y", "m"
    )
    segments = with_previous_vertex(valid_vertices, "x", "y", "m").filter(
        "previous_m IS NOT NULL"
    )
    # Repartition to avoid skew: cost is proportional to segment length, and the long segments are
    # concentrated in stations with noisy positions.
    segments = repartition_for_parallelism(materialize(segments), "mmsi", "vertex_no")
    intersections = AreaIndex(areas.select("area_id", "ring")).cross(segments)
    return intersections.groupBy("mmsi", "area_id").agg(
        expr("count(DISTINCT vertex_no) AS segments"),
        expr("min(previous_m) AS first_m"),
    )


def _sessionize_visits(fixes: DataFrame, areas: DataFrame) -> DataFrame:
    fixes_with_previous = with_nearby_fixes(
        fixes.select("mmsi", *POSITION_COLUMNS), previous=["m"]
    )
    area_fixes = AreaIndex(areas.select("area_id", "kind", "ring")).locate(
        fixes_with_previous
    )
    # A fix extends a visit only if the vessel's previous fix belongs to the same visit.
    return sessionize(
        area_fixes, ["mmsi", "area_id"], ["kind"], reach="coalesce(previous_m, m)"
    )
