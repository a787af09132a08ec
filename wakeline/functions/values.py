"""Null handling, placeholder cleanup and simple conversions for report fields."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, substring, when

from wakeline.functions import ColumnOrName, as_column

# Strings that represent a missing value in the source feeds.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Default values that a transmitter sends for unset fields.
PLACEHOLDERS = ("Unknown", "Undefined")

# Speed over ground (SOG) thresholds in knots; 102.3 is the sentinel for "unavailable".
MAX_SOG = 102.2
STILL_SOG = 0.5
UNDER_WAY_SOG = 2.0


def missing_to_null_sql(expression: str, data_type: str = "string") -> str:
    """Return SQL that maps missing tokens (strings) or NaN (doubles) in ``expression`` to null."""
    if data_type == "string":
        # Check the length first: most strings are too long to be a token and skip the hash lookup.
        is_short = f"octet_length({expression}) <= {max(map(len, MISSING_TOKENS))}"
        return (
            f"if({is_short} AND {expression} IN {MISSING_TOKENS}, NULL, {expression})"
        )
    if data_type == "double":
        return f"nanvl({expression}, NULL)"
    return expression


def placeholder_to_null(text: ColumnOrName) -> Column:
    """Replace placeholder values in ``text`` with null."""
    text = as_column(text)
    return when(~text.isin(*PLACEHOLDERS), text)


def imo_or_null(imo: ColumnOrName) -> Column:
    """Return the IMO number, or null if it is exactly ``Unknown``."""
    return nullif(as_column(imo), lit("Unknown"))


def truncate_to_int(number: ColumnOrName) -> Column:
    """Truncate ``number`` toward zero, returning null for NaN or values outside the int range."""
    return as_column(number).try_cast("int")


def mmsi_prefix(mmsi: ColumnOrName) -> Column:
    """Return the first three characters of the unpadded MMSI, usually a maritime country code."""
    return substring(as_column(mmsi).cast("string"), 1, 3)


def sog_or_null(sog: ColumnOrName = "sog") -> Column:
    """Return the reported speed, or null if it is negative or means "unavailable"."""
    sog = as_column(sog)
    return when(sog.between(0.0, MAX_SOG), sog)


def is_stationary(sog: ColumnOrName = "sog") -> Column:
    """Return whether the reported speed indicates a stationary vessel; null if speed is null."""
    return as_column(sog).between(0.0, STILL_SOG)


def is_under_way(sog: ColumnOrName = "sog") -> Column:
    """Return whether the reported speed indicates a vessel under way; null if speed is null."""
    return as_column(sog).between(UNDER_WAY_SOG, MAX_SOG)
