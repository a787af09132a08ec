"""Position fixes: one valid position per vessel and second, the input to all movement analyses.

Column ``m`` holds the fix time in epoch seconds. An MMSI has at most 86,400 fixes per day
regardless of its raw row count, so partitioning by vessel-day gives groups of bounded size.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wakeline.functions import pushdown_barrier
from wakeline.functions.geodesy import distance_m
from wakeline.functions.times import DAY, epoch_seconds, parse_time
from wakeline.operators.cleaning import normalize_nulls
from wakeline.operators.sequences import window_clause, with_lag_lead
from wakeline.schema import ARRIVAL_ORDER_COLUMNS

# Nothing is inferred about a vessel's movement across a reporting gap longer than this.
MAX_GAP_SECONDS = 1_800

POSITION_COLUMNS = ("m", "latitude", "longitude")
DAY_OF_FIX = f"floor(m / {DAY})"
CONTINUITY_CUTOFF = f"m - {MAX_GAP_SECONDS}"
VESSEL_DAY_WINDOW = window_clause(["mmsi", "day"], ["m"])


def get_positioned_reports(reports: DataFrame) -> DataFrame:
    """Return the raw reports that have an MMSI, a valid timestamp and in-range coordinates.

    The result is normalised, with ``m`` replacing ``report_time`` and invalid ``eta`` set to null.
    """
    positioned = reports.where(
        "mmsi IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    )
    timestamped = positioned.withColumn(
        "m", pushdown_barrier(epoch_seconds(parse_time("report_time")))
    )
    normalized = normalize_nulls(timestamped.where("m IS NOT NULL").drop("report_time"))
    return normalized.withColumn("eta", parse_time("eta"))


def deduplicate_per_second(reports: DataFrame) -> DataFrame:
    """Keep the first positioned report per vessel and second, in arrival order."""
    # Spark also applies the top-1 window limit before the shuffle, so duplicates don't cause skew.
    rank = (
        f"row_number() {window_clause(['m', 'mmsi'], ARRIVAL_ORDER_COLUMNS)} AS _rank"
    )
    return reports.selectExpr("*", rank).where("_rank = 1").drop("_rank")


def extract_fixes(reports: DataFrame) -> DataFrame:
    """Extract one position fix per vessel and second from raw reports."""
    return deduplicate_per_second(get_positioned_reports(reports))


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Union the raw reports of several feeds, breaking arrival-order ties by feed order."""
    indexed_feeds = (
        feed.withColumn("seq", expr(f"struct(seq, {feed_index} AS feed)"))
        for feed_index, feed in enumerate(feeds)
    )
    return reduce(DataFrame.unionByName, indexed_feeds)


def with_day_overlap(df: DataFrame, before: int = 0, after: int = 0) -> DataFrame:
    """Add ``day`` and replicate rows near day boundaries into the neighbouring days.

    Each day also gets the rows up to ``before`` seconds before its start and ``after`` seconds
    after its end, with ``own`` set to false. A window over a vessel-day then has the full lookback
    and lookahead for each of that day's own rows.
    """
    days = f"sequence(floor((m - {after}) / {DAY}), floor((m + {before}) / {DAY}))"
    return df.selectExpr("*", f"explode({days}) AS day").selectExpr(
        "*", f"day = {DAY_OF_FIX} AS own"
    )


def with_nearby_fixes(
    fixes: DataFrame, previous: Sequence[str] = (), following: Sequence[str] = ()
) -> DataFrame:
    """Add ``day``, ``previous_<column>`` and ``next_<column>``; null past ``MAX_GAP_SECONDS``."""
    shifts = [("lag", name, f"previous_{name}") for name in previous]
    shifts += [("lead", name, f"next_{name}") for name in following]
    shift_exprs = (
        f"if(abs({func}(m) {VESSEL_DAY_WINDOW} - m) <= {MAX_GAP_SECONDS}, {func}({name}) {VESSEL_DAY_WINDOW}, NULL)"
        f" AS {alias}"
        for func, name, alias in shifts
    )
    padded = with_day_overlap(
        fixes, MAX_GAP_SECONDS if previous else 0, MAX_GAP_SECONDS if following else 0
    )
    return padded.selectExpr("*", *shift_exprs).where("own").drop("own")


def with_adjacent_fixes(
    fixes: DataFrame, previous: Sequence[str] = (), following: Sequence[str] = ()
) -> DataFrame:
    """Add ``previous_<column>`` and ``next_<column>``, regardless of the gap between fixes."""
    return with_lag_lead(fixes, ["mmsi"], ["m"], DAY_OF_FIX, previous, following)


def with_leg(fixes: DataFrame) -> DataFrame:
    """Add ``leg_m`` and ``leg_seconds``. Requires the ``previous_*`` position columns."""
    distance = distance_m(
        "previous_latitude", "previous_longitude", "latitude", "longitude"
    )
    return fixes.withColumns({"leg_m": distance, "leg_seconds": expr("m - previous_m")})


def map_vessel_days(
    df: DataFrame, func: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame], schema: str
) -> DataFrame:
    """Apply a vectorised ``func`` to chunks of complete vessel-days, each sorted by ``m``.

    ``func`` also receives the start offset of each vessel-day in the chunk, followed by the chunk
    length. Batching avoids the overhead of one Python call for each of the many small groups.
    """

    def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        remainder = None
        for batch in batches:
            chunk = pd.concat([remainder, batch], ignore_index=True)
            mmsi = chunk["mmsi"].to_numpy()
            day = chunk["day"].to_numpy()
            offsets = np.flatnonzero(
                np.r_[True, (mmsi[1:] != mmsi[:-1]) | (day[1:] != day[:-1])]
            )
            if len(offsets) > 1:
                yield func(chunk.iloc[: offsets[-1]], offsets)
            remainder = chunk.iloc[offsets[-1] :].reset_index(drop=True)
        if remainder is not None and len(remainder):
            yield func(remainder, np.array([0, len(remainder)]))

    sorted_df = df.repartition("mmsi", "day").sortWithinPartitions("mmsi", "day", "m")
    return sorted_df.mapInPandas(process_batches, schema)
