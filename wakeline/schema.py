"""Schema definitions for the report feed and its seven target tables."""

from typing import NamedTuple


class ReportField(NamedTuple):
    """The column name, CSV header and Spark type of a report field."""

    name: str
    header: str
    type: str


# Report fields in the feed's usual column order.
REPORT_FIELDS = (
    ReportField("report_time", "# Timestamp", "string"),
    ReportField("mobile_type", "Type of mobile", "string"),
    ReportField("mmsi", "MMSI", "bigint"),
    ReportField("latitude", "Latitude", "double"),
    ReportField("longitude", "Longitude", "double"),
    ReportField("nav_status", "Navigational status", "string"),
    ReportField("rot", "ROT", "double"),
    ReportField("sog", "SOG", "double"),
    ReportField("cog", "COG", "double"),
    ReportField("heading", "Heading", "double"),
    ReportField("imo", "IMO", "string"),
    ReportField("call_sign", "Callsign", "string"),
    ReportField("name", "Name", "string"),
    ReportField("ship_type", "Ship type", "string"),
    ReportField("cargo_type", "Cargo type", "string"),
    ReportField("width", "Width", "double"),
    ReportField("length", "Length", "double"),
    ReportField("position_fixing_device", "Type of position fixing device", "string"),
    ReportField("draught", "Draught", "double"),
    ReportField("destination", "Destination", "string"),
    ReportField("eta", "ETA", "string"),
    ReportField("data_source_type", "Data source type", "string"),
    ReportField("to_bow", "A", "double"),
    ReportField("to_stern", "B", "double"),
    ReportField("to_port", "C", "double"),
    ReportField("to_starboard", "D", "double"),
)
FIELD_NAMES = tuple(field.name for field in REPORT_FIELDS)
FIELD_TYPES = {field.name: field.type for field in REPORT_FIELDS}

# Reports arrive in ascending (batch_id, seq) order. Both are ingestion metadata, not report data.
ARRIVAL_ORDER_COLUMNS = ("batch_id", "seq")
REPORT_SCHEMA = "seq bigint, batch_id bigint, " + ", ".join(
    f"{field.name} {field.type}" for field in REPORT_FIELDS
)
COUNTRY_SHEET_SCHEMA = "row_no bigint, digit bigint, allocated_to string"
AREA_SCHEMA = (
    "area_id bigint, name string, kind string, ring array<struct<x:double,y:double>>"
)

# Report fields stored as foreign keys to a lookup table of the same name.
DIMENSION_NAMES = ("ship_type", "mobile_type", "nav_status")

# A measured linestring (LineStringM): x is longitude, y is latitude and m is epoch seconds.
LINESTRING_TYPE = "array<struct<x:double,y:double,m:double>>"

# Schemas of the seven tables in a relational database, with lookup tables first.
RELATIONAL_SCHEMAS = {
    "ship_type": "id bigint, name string",
    "mobile_type": "id bigint, name string",
    "nav_status": "id bigint, name string",
    "mid": "id bigint, country string, country_short string",
    "vessel": (
        "mmsi bigint, name string, ship_type_id bigint, imo string, call_sign string, "
        "width int, length int, position_fixing_device string, to_bow int, to_stern int, "
        "to_port int, to_starboard int, country_id bigint"
    ),
    "ais_message": (
        "report_time timestamp_ntz, vessel_mmsi bigint, mobile_type_id bigint, "
        "nav_status_id bigint, data_source_type string, rot double, sog double, cog double, "
        "heading int, draught double, cargo_type string, destination string, eta timestamp_ntz"
    ),
    "vessel_trajectory": f"mmsi bigint, trajectory {LINESTRING_TYPE}",
}


def column_names(schema: str) -> list[str]:
    """Return the column names from a DDL schema string of the form ``"name type, name type"``."""
    return [column.split()[0] for column in schema.split(", ")]
