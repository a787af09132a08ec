"""Streaming tables for the feed itself: deduplicated messages and traffic volume."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions import pushdown_barrier, sql_columns
from wakeline.functions.times import parse_time
from wakeline.operators.cleaning import (
    HAS_VALID_LATITUDE,
    normalize_nulls,
    get_valid_reports,
)
from wakeline.operators.messages import MESSAGE_FIELDS, extract_messages
from wakeline.schema import ARRIVAL_ORDER_COLUMNS
from wakeline.storage.store import Store, Table, Transaction
from wakeline.storage.workspace import Scratch
from wakeline.streaming.runner import (
    append_if_absent,
    start_transactional_stream,
    upsert,
)

UNIQUE_MESSAGE = Table(
    "unique_message",
    "seq bigint, mmsi bigint, report_time timestamp_ntz, mobile_type string, nav_status string, "
    "data_source_type string, rot double, sog double, cog double, heading int, draught double, "
    "cargo_type string, destination string, eta timestamp_ntz",
    dated_by="report_time",
)
TRAFFIC_WINDOW = Table(
    "traffic_window",
    "window_start timestamp_ntz, mobile_type string, reports bigint, vessels bigint, "
    "without_position bigint",
    dated_by="window_start",
)

# Partial report counts per micro-batch, station and 15-minute bucket.
_STATION_QUARTER_HOUR = Table(
    "station_quarter",
    "quarter timestamp_ntz, mobile_type string, mmsi bigint, reports bigint, "
    "without_position bigint",
    dated_by="quarter",
)
_SLIDE_INTERVAL = "INTERVAL 15 MINUTES"
_EXPLODE_WINDOW_STARTS_SQL = f"explode(sequence(quarter - 3 * {_SLIDE_INTERVAL}, quarter, {_SLIDE_INTERVAL})) AS window_start"
_EXPLODE_BOUNDARY_QUARTERS_SQL = (
    f"explode(array(window_start, window_start + 3 * {_SLIDE_INTERVAL})) AS quarter"
)


def write_unique_messages(
    store: Store, reports_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated messages to ``UNIQUE_MESSAGE``, however late a duplicate arrives."""

    def process_batch(txn: Transaction, batch_df: DataFrame, scratch: Scratch) -> None:
        deduplicated_df = batch_df.groupBy(*MESSAGE_FIELDS).agg(
            expr("min(struct(batch_id, seq)).seq AS seq")
        )
        append_if_absent(
            txn, UNIQUE_MESSAGE, scratch.materialize(deduplicated_df), MESSAGE_FIELDS
        )

    messages_df = extract_messages(
        get_valid_reports(reports_df), *ARRIVAL_ORDER_COLUMNS
    )
    return start_transactional_stream(
        messages_df, store, UNIQUE_MESSAGE.name, process_batch, trigger_interval
    )


def stream_traffic_windows(
    store: Store, reports_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain ``TRAFFIC_WINDOW``: one-hour windows sliding every 15 minutes, per mobile type.

    Exact distinct vessel counts are not additive, so each window affected by a micro-batch is
    recomputed from the per-station counts of its four 15-minute buckets.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame, scratch: Scratch) -> None:
        grouped = batch_df.groupBy(
            window("time", "15 minutes").start.alias("quarter"), "mobile_type", "mmsi"
        )
        appended_df = txn.append(
            _STATION_QUARTER_HOUR,
            grouped.agg(
                *sql_columns(
                    "count(*) AS reports", "count_if(unplaced) AS without_position"
                )
            ),
        )
        affected_df = (
            appended_df.select("quarter")
            .distinct()
            .selectExpr(_EXPLODE_WINDOW_STARTS_SQL)
        )
        days = _STATION_QUARTER_HOUR.days_of(
            affected_df.selectExpr(_EXPLODE_BOUNDARY_QUARTERS_SQL)
        )
        windows_df = (
            txn.read(_STATION_QUARTER_HOUR, days)
            .selectExpr("*", _EXPLODE_WINDOW_STARTS_SQL)
            .join(affected_df, "window_start", "semi")
            .groupBy("window_start", "mobile_type")
            .agg(
                *sql_columns(
                    "sum(reports) AS reports",
                    "count(DISTINCT mmsi) AS vessels",
                    "sum(without_position) AS without_position",
                )
            )
        )
        upsert(
            txn,
            TRAFFIC_WINDOW,
            scratch.materialize(windows_df),
            ["window_start", "mobile_type"],
        )

    parsed_df = normalize_nulls(reports_df).select(
        pushdown_barrier(parse_time("report_time")).alias("time"),
        *sql_columns(
            "mobile_type", "mmsi", f"({HAS_VALID_LATITUDE}) IS NOT TRUE AS unplaced"
        ),
    )
    return start_transactional_stream(
        parsed_df.filter("time IS NOT NULL"),
        store,
        TRAFFIC_WINDOW.name,
        process_batch,
        trigger_interval,
    )
