"""Resolve free-text AIS destinations to ports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, regexp_replace, trim

from wakeline.analytics.ports import find_passages
from wakeline.functions import sql_columns
from wakeline.functions.values import placeholder_to_null, missing_to_null_sql
from wakeline.operators.fixes import (
    POSITION_COLUMNS,
    extract_fixes,
    with_adjacent_fixes,
)
from wakeline.storage.workspace import materialize, tidy

# Matches the text around the port name in "ORIGIN>PORT", "PORT VIA ELSEWHERE" and "PORT, PIER 4".
_DESTINATION_NOISE_PATTERN = r"(?s)^.*>| VIA .*|[,(].*"
_MIN_ABBREVIATION_LENGTH = 3
_MIN_AGREEMENT = 0.6


@tidy
def resolve_destinations(reports: DataFrame, areas: DataFrame) -> DataFrame:
    """Return each known ``destination`` in the raw reports with its report count and ``port_id``.

    Matching ignores case and surrounding spaces. The first matching rule sets ``port_id``, which
    is null if none match:

    1. The text, or its last leg with remarks removed, equals a port name (lowest ID on ties).
    2. That leg is a prefix of exactly one port name.
    3. Most vessels that approached a port while reporting this text approached the same port.
    """
    destinations = reports.select(
        placeholder_to_null(missing_to_null_sql("destination")).alias("destination")
    )
    destination_counts = (
        destinations.dropna().groupBy("destination").agg(expr("count(*) AS reports"))
    )
    normalized = destination_counts.selectExpr(
        "*", f"{_normalize_text_sql('destination')} AS text"
    ).withColumn("leg", trim(regexp_replace("text", _DESTINATION_NOISE_PATTERN, "")))

    ports_by_name = areas.filter("kind = 'port'").groupBy(
        expr(f"{_normalize_text_sql('name')} AS name")
    )
    port_names = materialize(ports_by_name.agg(expr("min(area_id) AS port")))
    prefixes_sql = f"transform(sequence({_MIN_ABBREVIATION_LENGTH}, length(name)), n -> left(name, n))"
    abbreviations = (
        port_names.filter(f"length(name) > {_MIN_ABBREVIATION_LENGTH}")
        .selectExpr(f"explode({prefixes_sql}) AS leg", "port")
        .groupBy("leg")
        .agg(expr("if(count(*) = 1, min(port), NULL) AS by_start"))
    )
    return (
        normalized.join(port_names.toDF("text", "by_name"), "text", "left")
        .join(port_names.toDF("leg", "by_leg"), "leg", "left")
        .join(abbreviations, "leg", "left")
        .join(_get_most_common_arrivals(reports, areas), "text", "left")
        .selectExpr(
            "destination",
            "reports",
            "coalesce(by_name, by_leg, by_start, by_arrivals) AS port_id",
        )
    )


def _normalize_text_sql(text_sql: str) -> str:
    return f"upper(trim({text_sql}))"


def _get_most_common_arrivals(reports: DataFrame, areas: DataFrame) -> DataFrame:
    fixes = extract_fixes(reports).selectExpr(
        "mmsi", *POSITION_COLUMNS, f"{_normalize_text_sql('destination')} AS text"
    )
    lagged_fixes = with_adjacent_fixes(fixes, previous=["text"]).drop("text")
    arrivals = find_passages(
        lagged_fixes.withColumnRenamed("previous_text", "text"), areas, ["text"]
    )
    vessel_counts = arrivals.groupBy("text", "to_port").agg(
        expr("count(DISTINCT mmsi) AS vessels")
    )
    top_ports = vessel_counts.groupBy("text").agg(
        *sql_columns(
            "max_by(to_port, vessels) AS by_arrivals",
            "max(vessels) / sum(vessels) share",
        )
    )
    return top_ports.filter(f"share >= {_MIN_AGREEMENT}").drop("share")
