"""Integrity checks and reports on the stored tables. Trajectories are passed as vertex rows."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, when

from wakeline.functions import sql_columns
from wakeline.functions.geodesy import interpolate
from wakeline.functions.times import epoch_seconds
from wakeline.functions.values import sog_or_null
from wakeline.operators.distribution import broadcast_if_small
from wakeline.operators.fixes import DAY_OF_FIX, MAX_GAP_SECONDS, with_day_overlap
from wakeline.operators.lookups import with_country_name, with_dimension_name
from wakeline.operators.sequences import window_clause
from wakeline.operators.trajectories import get_valid_vertices, with_previous_vertex
from wakeline.schema import DIMENSION_NAMES, RELATIONAL_SCHEMAS, column_names
from wakeline.storage.workspace import materialize

# Upper bound on the absolute value of any timestamp, in epoch seconds.
_MAX_TIME_SENTINEL = 1e13


def store_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count referential integrity violations and rows left by partial or duplicate loads."""
    vessels = tables["vessel"]
    vertices = tables["vessel_trajectory"]
    message_counts = (
        tables["ais_message"]
        .groupBy(*column_names(RELATIONAL_SCHEMAS["ais_message"]))
        .count()
    )
    messages = materialize(
        message_counts.groupBy(
            *sql_columns("vessel_mmsi AS mmsi", "mobile_type_id", "nav_status_id")
        ).agg(*sql_columns("sum(count) AS rows", "sum(count - 1) AS repeats"))
    )
    trajectories = vertices.filter("vertex_no = 0").select("mmsi")
    vertex_counts = vertices.groupBy("mmsi").agg(expr("count(m) AS vertices"))
    segments = with_previous_vertex(vertices.select("mmsi", "vertex_no", "m"), "m")
    duplicate_name_counts = (
        tables[name].groupBy("name").agg(expr("count(*) - 1 AS rows"))
        for name in DIMENSION_NAMES
    )

    def find_orphans(df: DataFrame, foreign_key: str, lookup_table: str) -> DataFrame:
        ids = tables[lookup_table].selectExpr(f"id AS {foreign_key}")
        return df.filter(f"{foreign_key} IS NOT NULL").join(ids, foreign_key, "anti")

    violations_by_check = {
        "message_without_vessel": messages.join(vessels, "mmsi", "anti"),
        "message_bad_mobile_type": find_orphans(
            messages, "mobile_type_id", "mobile_type"
        ),
        "message_bad_nav_status": find_orphans(messages, "nav_status_id", "nav_status"),
        "vessel_bad_ship_type": find_orphans(vessels, "ship_type_id", "ship_type"),
        "vessel_bad_country": find_orphans(vessels, "country_id", "mid"),
        "vessel_without_message": vessels.join(messages, "mmsi", "anti"),
        "vessel_without_trajectory": vessels.join(trajectories, "mmsi", "anti"),
        "trajectory_without_vessel": trajectories.join(vessels, "mmsi", "anti"),
        "trajectory_too_short": vertex_counts.filter("vertices < 2"),
        "trajectory_out_of_order": segments.filter("m < previous_m")
        .select("mmsi")
        .distinct(),
        "repeated_message": messages.selectExpr("repeats AS rows"),
        "repeated_name": reduce(DataFrame.union, duplicate_name_counts),
    }
    counts = (
        violations.selectExpr(
            f"'{name}' AS check_name",
            f"coalesce(sum({'rows' if 'rows' in violations.columns else 1}), 0) AS violations",
        )
        for name, violations in violations_by_check.items()
    )
    return reduce(DataFrame.union, counts)


def locate_messages(messages: DataFrame, vertices: DataFrame) -> DataFrame:
    """Derive positions for messages, which have no coordinates, from the vessel's trajectory.

    This is a bidirectional as-of join: messages and vertices are sorted together within each
    vessel-day, and each message is matched to the preceding and following vertex.
    """
    message_times = (
        messages.filter("vessel_mmsi IS NOT NULL")
        .groupBy(*sql_columns("vessel_mmsi AS mmsi", "report_time"))
        .agg(expr("count(*) AS messages"))
        .withColumn("m", epoch_seconds("report_time"))
        .selectExpr("*", f"{DAY_OF_FIX} AS day")
    )
    points = _get_valid_vertices(vertices).selectExpr(
        "mmsi", "m", "struct(x, y, m) AS vertex"
    )
    padded_points = with_day_overlap(points, MAX_GAP_SECONDS, MAX_GAP_SECONDS)
    window = window_clause(["mmsi", "day"], ["m", "messages NULLS FIRST"])
    timeline = message_times.unionByName(
        padded_points, allowMissingColumns=True
    ).selectExpr(
        "*",
        f"lag(vertex) IGNORE NULLS {window} AS before",
        f"lead(vertex) IGNORE NULLS {window} AS after",
    )
    classified_messages = timeline.filter("messages IS NOT NULL").selectExpr(
        "*",
        f"""CASE WHEN before.m = m THEN 'exact'
                 WHEN after.m - before.m <= {MAX_GAP_SECONDS} THEN 'interpolated'
                 ELSE 'none' END AS located_by""",
    )
    fraction = "(m - before.m) / (after.m - before.m)"
    coordinates = (
        when(expr("located_by = 'exact'"), expr(f"before.{axis}"))
        .when(
            expr("located_by != 'none'"),
            interpolate(f"before.{axis}", f"after.{axis}", fraction),
        )
        .alias(name)
        for axis, name in (("x", "longitude"), ("y", "latitude"))
    )
    return classified_messages.select(
        *sql_columns("mmsi AS vessel_mmsi", "report_time", "messages", "located_by"),
        *coordinates,
    )


def stored_fixes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Reconstruct fixes from a store so that movement analytics can run without the raw feed.

    Each valid vertex is enriched with the voyage fields of a message from the same second, and
    the name and ship type from the vessel registry. ``vertex_no`` substitutes for the feed's
    sequence number.
    """
    voyage_columns = ("sog", "cog", "nav_status_id", "destination", "eta")
    voyage_data = (
        tables["ais_message"]
        .groupBy(expr("vessel_mmsi AS mmsi"), epoch_seconds("report_time").alias("m"))
        .agg(F.max(struct(*voyage_columns)).alias("said"))
    )
    points = _get_valid_vertices(tables["vessel_trajectory"]).join(
        voyage_data, ["mmsi", "m"], "left"
    )
    registry = with_dimension_name(tables["vessel"], "ship_type", tables["ship_type"])
    registry = broadcast_if_small(registry.select("mmsi", "name", "ship_type"))
    enriched_points = points.select("*", "said.*").join(registry, "mmsi", "left")
    return with_dimension_name(
        enriched_points, "nav_status", tables["nav_status"]
    ).selectExpr(
        *(
            "vertex_no AS seq",
            "0L AS batch_id",
            "mmsi",
            "m",
            "y AS latitude",
            "x AS longitude",
        ),
        *("sog", "cog", "nav_status", "destination", "eta", "name", "ship_type"),
    )


def traffic_rollup(
    messages: DataFrame, vessels: DataFrame, mid: DataFrame, ship_types: DataFrame
) -> DataFrame:
    """Roll up message counts, vessel counts and mean speed by day, flag country and ship type.

    Messages are pre-aggregated to one row per vessel-day before the join with the registry.
    """
    vessel_days = (
        messages.withColumn("sog", sog_or_null())
        .groupBy(*sql_columns("date(report_time) AS report_day", "vessel_mmsi AS mmsi"))
        .agg(
            *sql_columns(
                "count(*) AS messages", "sum(sog) AS sog_sum", "count(sog) AS sogs"
            )
        )
    )
    registry = with_country_name(
        with_dimension_name(vessels, "ship_type", ship_types), mid
    )
    rollup_columns = ["report_day", "country", "ship_type"]
    totals = (
        vessel_days.join(registry, "mmsi", "left")
        .rollup(*rollup_columns)
        .agg(
            *sql_columns(
                f"{len(rollup_columns)} - bit_count(grouping_id()) AS detail_level",
                "sum(messages) AS messages",
                "count(DISTINCT mmsi) AS vessels",
                "try_divide(sum(sog_sum), sum(sogs)) AS mean_sog",
            )
        )
    )
    return totals.select(
        "detail_level", *rollup_columns, "messages", "vessels", "mean_sog"
    )


def _get_valid_vertices(vertices: DataFrame) -> DataFrame:
    """Return the valid vertices, with ``m`` truncated to whole seconds."""
    in_range_vertices = vertices.filter(f"abs(m) < {_MAX_TIME_SENTINEL}")
    return get_valid_vertices(in_range_vertices.withColumn("m", expr("bigint(m)")))
