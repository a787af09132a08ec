"""Streaming per-vessel tables: new vessels, latest positions and area alerts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions import sql_columns
from wakeline.functions.times import to_date, to_time
from wakeline.functions.values import sog_or_null
from wakeline.operators.areas import AreaIndex
from wakeline.operators.cleaning import get_valid_reports
from wakeline.operators.fixes import DAY_OF_FIX, get_positioned_reports
from wakeline.operators.lookups import with_flag_country
from wakeline.storage.store import Store, Table, Transaction
from wakeline.storage.workspace import Scratch
from wakeline.streaming.runner import (
    append_if_absent,
    start_transactional_stream,
    upsert,
)

NEW_VESSEL = Table(
    "new_vessel",
    "mmsi bigint, seq bigint, report_time timestamp_ntz, name string, latitude double, "
    "longitude double, country string",
)
LATEST_POSITION = Table(
    "latest_position",
    "mmsi bigint, seq bigint, report_time timestamp_ntz, latitude double, longitude double, "
    "sog double, cog double, nav_status string",
)
AREA_ALERT = Table(
    "area_alert",
    "mmsi bigint, area_id bigint, report_day date, area_name string, first_time timestamp_ntz, "
    "last_time timestamp_ntz, min_sog double",
    dated_by="report_day",
)


def stream_new_vessels(
    store: Store,
    reports_df: DataFrame,
    registry_df: DataFrame,
    country_sheet_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append to ``NEW_VESSEL`` the first report of each vessel that is not in ``registry_df``."""
    fields = ("seq", "report_time", "name", "latitude", "longitude")

    def process_batch(txn: Transaction, batch_df: DataFrame, _: Scratch) -> None:
        first_reports_df = batch_df.groupBy("mmsi").agg(
            F.min(struct("batch_id", *fields)).alias("first")
        )
        unregistered_df = first_reports_df.join(registry_df, "mmsi", "anti").select(
            "mmsi", "first.*"
        )
        append_if_absent(
            txn,
            NEW_VESSEL,
            with_flag_country(unregistered_df, country_sheet_df),
            ["mmsi"],
        )

    valid_df = get_valid_reports(reports_df).select("mmsi", "batch_id", *fields)
    return start_transactional_stream(
        valid_df, store, NEW_VESSEL.name, process_batch, trigger_interval
    )


def stream_latest_positions(
    store: Store, reports_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each vessel's latest fix into ``LATEST_POSITION``."""
    # Bitwise NOT reverses the sort order, so ties within a second go to the earliest arrival.
    latest_df = (
        get_positioned_reports(reports_df)
        .groupBy("mmsi")
        .agg(expr("""max_by(struct(seq, m, latitude, longitude, sog, cog, nav_status),
                          struct(m, ~batch_id, ~seq)) AS fix"""))
        .select("mmsi", "fix.*", to_time("fix.m").alias("report_time"))
    )

    def process_batch(txn: Transaction, batch_df: DataFrame, scratch: Scratch) -> None:
        upsert(txn, LATEST_POSITION, scratch.materialize(batch_df), ["mmsi"])

    return start_transactional_stream(
        latest_df,
        store,
        LATEST_POSITION.name,
        process_batch,
        trigger_interval,
        output_mode="update",
    )


def build_watched_area_index(
    areas_df: DataFrame, kinds: Sequence[str] = ("protected", "cable")
) -> AreaIndex:
    """Build a spatial index of the areas that raise alerts, reusable across streams and restarts."""
    watched_df = areas_df.filter(col("kind").isin(*kinds))
    return AreaIndex(watched_df.selectExpr("area_id", "name AS area_name", "ring"))


def stream_area_alerts(
    store: Store,
    reports_df: DataFrame,
    area_index: AreaIndex,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain in ``AREA_ALERT`` one row per vessel, watched area and day with a report there.

    The query is stateless. Each micro-batch is merged into the affected day partitions.
    """

    def aggregate_alerts(alerts_df: DataFrame) -> DataFrame:
        return alerts_df.groupBy("mmsi", "area_id", "report_day", "area_name").agg(
            *sql_columns(
                "min(first_time) AS first_time", "max(last_time) AS last_time"
            ),
            expr("min(min_sog) AS min_sog"),
        )

    def process_batch(txn: Transaction, batch_df: DataFrame, scratch: Scratch) -> None:
        new_alerts_df = scratch.materialize(aggregate_alerts(batch_df))
        if days := AREA_ALERT.days_of(new_alerts_df):
            merged_df = aggregate_alerts(
                new_alerts_df.unionByName(txn.read(AREA_ALERT, days))
            )
            txn.replace(AREA_ALERT, AREA_ALERT.laid_out(merged_df), days)

    area_matches_df = area_index.locate(get_positioned_reports(reports_df)).select(
        *("mmsi", "area_id", to_date(DAY_OF_FIX).alias("report_day"), "area_name"),
        *(to_time("m").alias(name) for name in ("first_time", "last_time")),
        sog_or_null().alias("min_sog"),
    )
    return start_transactional_stream(
        area_matches_df, store, AREA_ALERT.name, process_batch, trigger_interval
    )
