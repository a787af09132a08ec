"""Detect close encounters between vessels, both under way and stationary."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from wakeline.analytics.movement import locate_stops, time_span_columns
from wakeline.functions import sql_columns
from wakeline.functions.geodesy import distance_m
from wakeline.functions.times import HOUR, day_number, to_date, to_time
from wakeline.functions.values import is_under_way
from wakeline.operators.areas import AreaIndex
from wakeline.operators.fixes import POSITION_COLUMNS
from wakeline.operators.proximity import BOX_COLUMNS, in_nearby_boxes, in_own_box
from wakeline.storage.workspace import materialize, tidy

_SLOT_IN_WINDOWS = 3
_STOP_SLOT_SECONDS = 3 * HOUR


def close_encounters(
    fixes: DataFrame, metres: float = 300.0, seconds: int = 30
) -> DataFrame:
    """Aggregate pairs of fixes within ``metres`` and ``seconds``, per vessel pair and day.

    Each fix is assigned to a small spatiotemporal bucket and joined only to later fixes in buckets
    within range. This spreads a busy port over many small join keys without missing any contact.
    """
    moving_fixes = materialize(
        fixes.filter(is_under_way()).select("mmsi", *POSITION_COLUMNS)
    )
    slot_seconds = max(seconds, 1) * _SLOT_IN_WINDOWS
    later_fixes = in_own_box(moving_fixes, metres).selectExpr(
        *(f"{name} AS other_{name}" for name in moving_fixes.columns),
        *BOX_COLUMNS,
        f"floor(m / {slot_seconds}) AS slot",
    )
    earlier_fixes = in_nearby_boxes(moving_fixes, metres).selectExpr(
        "*",
        f"explode(sequence(floor(m / {slot_seconds}), floor((m + {seconds}) / {slot_seconds}))) AS slot",
    )

    # Break timestamp ties by treating the fix with the lower MMSI as the earlier one.
    time_condition = f"other_m - m BETWEEN if(mmsi < other_mmsi, 0, 1) AND {seconds}"
    distance = distance_m("latitude", "longitude", "other_latitude", "other_longitude")
    contacts = (
        earlier_fixes.join(later_fixes, ["slot", *BOX_COLUMNS])
        .filter(f"mmsi != other_mmsi AND {time_condition}")
        .withColumn("apart", distance)
        .filter(f"apart <= {metres}D")
    )
    return contacts.groupBy(
        *sql_columns(
            "least(mmsi, other_mmsi) AS mmsi_a", "greatest(mmsi, other_mmsi) AS mmsi_b"
        ),
        to_date(day_number("m")).alias("report_day"),
    ).agg(
        expr("count(*) AS contacts"),
        to_time("min(m)").alias("first_time"),
        to_time("max(m)").alias("last_time"),
        expr("min(apart) AS min_distance_m"),
    )


@tidy
def transfers_at_sea(
    fixes: DataFrame, areas: DataFrame, metres: float = 200.0, seconds: int = 1_800
) -> DataFrame:
    """Find pairs of vessels stopped within ``metres`` of each other for at least ``seconds``.

    Stops in ports and anchorages are excluded. The rest are joined on spatial bucket and a time
    slot of a few hours. To avoid duplicates, a pair is emitted only in the slot where its overlap
    starts. The reported position is that of ``mmsi_a``, the lower MMSI.
    """
    stops = materialize(locate_stops(fixes))
    harbour_index = AreaIndex(
        areas.filter("kind IN ('port', 'anchorage')").select("area_id", "ring")
    )
    first_slot, last_slot = (
        f"floor({column} / {_STOP_SLOT_SECONDS})" for column in ("start_m", "end_m")
    )
    stops_at_sea = (
        stops.filter(f"end_m - start_m >= {seconds}")
        .join(
            harbour_index.locate(stops).select("mmsi", "start_m"),
            ["mmsi", "start_m"],
            "anti",
        )
        .selectExpr("*", f"explode(sequence({first_slot}, {last_slot})) AS slot")
    )
    stops_a, stops_b = (
        assign_buckets(stops_at_sea, metres).selectExpr(
            "slot", *BOX_COLUMNS, f"struct({', '.join(stops.columns)}) {alias}"
        )
        for alias, assign_buckets in (("a", in_nearby_boxes), ("b", in_own_box))
    )
    candidate_pairs = stops_a.join(stops_b, ["slot", *BOX_COLUMNS]).withColumns(
        {
            "start_m": greatest("a.start_m", "b.start_m"),
            "end_m": least("a.end_m", "b.end_m"),
            "distance_m": distance_m(
                "a.latitude", "a.longitude", "b.latitude", "b.longitude"
            ),
        }
    )
    transfer_condition = f"end_m - start_m >= {seconds} AND distance_m <= {metres}D"
    return candidate_pairs.filter(
        f"a.mmsi < b.mmsi AND slot = {first_slot} AND {transfer_condition}"
    ).select(
        *sql_columns("a.mmsi AS mmsi_a", "b.mmsi AS mmsi_b"),
        *(*time_span_columns(), "a.latitude", "a.longitude", "distance_m"),
    )
