"""TIMESTAMP_NTZ helpers. Days and epoch seconds assume UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    expr,
    floor,
    lit,
    rlike,
    substring,
    substring_index,
    when,
)

from wakeline.functions import ColumnOrName, as_column

HOUR = 3_600
DAY = 86_400

# The feed's timestamp format: day/month/year hour:minute:second, with optional zero padding.
DAY_FIRST_TIME_PATTERN = r"\A\d\d?/\d\d?/(?!0000)\d{4} \d\d?:\d\d?:\d\d?\z"

_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_time(text: ColumnOrName) -> Column:
    """Parse a day-first timestamp string as TIMESTAMP_NTZ, returning null if it is invalid.

    The string is reordered and cast because the pattern-based parsers either fail the job on
    malformed input or shift times that fall in a daylight saving gap of the session time zone.
    """
    text = as_column(text)
    day = substring_index(text, "/", 1)
    month = substring_index(substring_index(text, "/", 2), "/", -1)
    year = substring(substring_index(text, "/", -1), 1, 4)
    iso = concat_ws(
        " ", concat_ws("-", year, month, day), substring_index(text, " ", -1)
    )
    return when(rlike(text, lit(DAY_FIRST_TIME_PATTERN)), iso).try_cast("timestamp_ntz")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ to whole seconds since the Unix epoch."""
    return (
        (as_column(timestamp) - expr(_EPOCH_SQL)).cast("interval second").cast("bigint")
    )


def to_time(seconds: ColumnOrName) -> Column:
    """Convert whole epoch ``seconds`` to a TIMESTAMP_NTZ."""
    return expr(_EPOCH_SQL) + as_column(seconds).cast("interval second")


def day_number(seconds: ColumnOrName) -> Column:
    """Convert epoch ``seconds`` to days since the Unix epoch, rounding down."""
    return floor(as_column(seconds) / DAY)


def to_date(day: ColumnOrName) -> Column:
    """Convert days since the Unix epoch to a date."""
    return date_from_unix_date(as_column(day).cast("int"))
