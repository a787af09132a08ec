"""Streaming tracks and tracking sessions, with late positions merged in event-time order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from wakeline.analytics.movement import time_span_columns
from wakeline.functions import sql_columns
from wakeline.functions.geodesy import distance_m
from wakeline.functions.times import to_date, to_time
from wakeline.operators.fixes import (
    DAY_OF_FIX,
    MAX_GAP_SECONDS,
    POSITION_COLUMNS,
    CONTINUITY_CUTOFF,
    deduplicate_per_second,
    get_positioned_reports,
    with_leg,
)
from wakeline.operators.sequences import window_clause, sessionize
from wakeline.schema import ARRIVAL_ORDER_COLUMNS
from wakeline.storage.store import Store, Table, Transaction
from wakeline.storage.workspace import Scratch
from wakeline.streaming.runner import (
    append_if_absent,
    start_transactional_stream,
    upsert,
)

# One row per fix. A vessel's track is its rows ordered by m.
TRACK_FIX = Table(
    "track_fix",
    "mmsi bigint, report_day date, m bigint, latitude double, longitude double",
    dated_by="report_day",
)
TRACK_DAY = Table(
    "track_day",
    "mmsi bigint, report_day date, vertices bigint, length_m double, start_m bigint, "
    "start_latitude double, start_longitude double, end_m bigint, end_latitude double, "
    "end_longitude double",
    dated_by="report_day",
)
TRACKING_SESSION = Table(
    "tracking_session",
    "mmsi bigint, start_time timestamp_ntz, end_time timestamp_ntz, fixes bigint",
    dated_by="end_time",
)

# Deduplication state: the (vessel, second) pairs already counted in a session.
_TRACKED_SECOND = Table(
    "tracked_second", "mmsi bigint, report_day date, m bigint", dated_by="report_day"
)
_VESSEL_DAY_KEYS = ["mmsi", "report_day"]
_SESSION_GAP_INTERVAL = f"INTERVAL {MAX_GAP_SECONDS} SECONDS"


def stream_tracks(
    store: Store, reports_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append new fixes to ``TRACK_FIX`` and recompute the affected vessel-days in ``TRACK_DAY``."""

    def process_batch(txn: Transaction, batch_df: DataFrame, scratch: Scratch) -> None:
        fixes_df = scratch.materialize(
            deduplicate_per_second(batch_df).select(*TRACK_FIX.columns)
        )
        appended_df = append_if_absent(txn, TRACK_FIX, fixes_df, ["m", "mmsi"])
        stored_df = txn.read(TRACK_FIX, TRACK_FIX.days_of(appended_df))
        affected_df = stored_df.join(
            appended_df.select(*_VESSEL_DAY_KEYS).distinct(), _VESSEL_DAY_KEYS, "semi"
        )
        upsert(
            txn,
            TRACK_DAY,
            scratch.materialize(_aggregate_daily_tracks(affected_df)),
            _VESSEL_DAY_KEYS,
        )

    positions_df = _get_positions_with_day(reports_df).select(
        *ARRIVAL_ORDER_COLUMNS, *TRACK_FIX.columns
    )
    return start_transactional_stream(
        positions_df, store, TRACK_FIX.name, process_batch, trigger_interval
    )


def get_track_totals(store: Store) -> DataFrame:
    """Return the vertex count, first and last timestamps, and length of each stored track."""
    vessel_window = window_clause(["mmsi"], ["report_day"])
    daily_df = store.read(TRACK_DAY).selectExpr(
        "*",
        f"lag(end_latitude) {vessel_window} AS latitude",
        f"lag(end_longitude) {vessel_window} AS longitude",
    )
    overnight_distance = distance_m(
        "latitude", "longitude", "start_latitude", "start_longitude"
    )
    totals_df = (
        daily_df.withColumn("overnight_m", overnight_distance)
        .groupBy("mmsi")
        .agg(
            *sql_columns(
                "sum(vertices) AS vertices",
                "min(start_m) AS start_m",
                "max(end_m) AS end_m",
                "sum(length_m + coalesce(overnight_m, 0)) AS length_m",
            )
        )
    )
    time_columns = to_time("start_m").alias("first_time"), to_time("end_m").alias(
        "last_time"
    )
    return totals_df.select("mmsi", "vertices", *time_columns, "length_m")


def stream_tracking_sessions(
    store: Store, reports_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain ``TRACKING_SESSION`` by sessionizing each vessel's fixes on reporting gaps."""

    def process_batch(txn: Transaction, batch_df: DataFrame, scratch: Scratch) -> None:
        distinct_df = scratch.materialize(batch_df.distinct())
        appended_df = append_if_absent(txn, _TRACKED_SECOND, distinct_df, ["m", "mmsi"])
        cutoff_df = appended_df.selectExpr(f"min({CONTINUITY_CUTOFF}) AS m").select(
            to_date(DAY_OF_FIX).cast("string")
        )
        first_day = cutoff_df.first()[0]
        if first_day is None:
            return
        days = {day for day in txn.days(TRACKING_SESSION) if day >= first_day}
        existing_df = txn.read(TRACKING_SESSION, days).selectExpr(
            "*", "false AS is_new"
        )
        new_df = sessionize(appended_df, ["mmsi"], reach=CONTINUITY_CUTOFF).select(
            "mmsi",
            *time_span_columns(),
            *sql_columns("rows AS fixes", "true AS is_new"),
        )
        segments_df = scratch.materialize(
            _get_affected_sessions(existing_df.unionByName(new_df))
        )
        sessions_df = segments_df.groupBy("mmsi", "session").agg(
            *sql_columns(
                "min(start_time) AS start_time",
                "max(end_time) AS end_time",
                "sum(fixes) AS fixes",
            )
        )
        upsert(
            txn,
            TRACKING_SESSION,
            sessions_df,
            ["mmsi", "start_time"],
            segments_df.filter("NOT is_new"),
        )

    seconds_df = _get_positions_with_day(reports_df).select(*_TRACKED_SECOND.columns)
    return start_transactional_stream(
        seconds_df, store, TRACKING_SESSION.name, process_batch, trigger_interval
    )


def _get_positions_with_day(reports_df: DataFrame) -> DataFrame:
    return get_positioned_reports(reports_df).withColumn(
        "report_day", to_date(DAY_OF_FIX)
    )


def _aggregate_daily_tracks(fixes_df: DataFrame) -> DataFrame:
    window = window_clause(_VESSEL_DAY_KEYS, ["m"])
    legs_df = with_leg(
        fixes_df.selectExpr(
            "*", *(f"lag({c}) {window} AS previous_{c}" for c in POSITION_COLUMNS)
        )
    )
    return legs_df.groupBy(*_VESSEL_DAY_KEYS).agg(
        *sql_columns("count(*) AS vertices", "coalesce(sum(leg_m), 0) AS length_m"),
        *(expr(f"min_by({name}, m) AS start_{name}") for name in POSITION_COLUMNS),
        *(expr(f"max_by({name}, m) AS end_{name}") for name in POSITION_COLUMNS),
    )


def _get_affected_sessions(segments_df: DataFrame) -> DataFrame:
    """Assign a ``session`` number to each segment and keep the sessions with a new segment.

    Segments of the same kind (existing or new) are more than 30 minutes apart, so a vessel has
    fewer than 100 segments per day.
    """
    window_args = ["mmsi"], ["start_time"]
    preceding_window = window_clause(
        *window_args, "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return (
        segments_df.selectExpr(
            "*",
            f"if(start_time - {_SESSION_GAP_INTERVAL} <= max(end_time) {preceding_window}, 0, 1) AS opens",
        )
        .selectExpr("*", f"sum(opens) {window_clause(*window_args)} AS session")
        .selectExpr("*", "max(is_new) OVER (PARTITION BY mmsi, session) AS changes")
        .filter("changes")
    )
