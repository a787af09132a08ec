"""Fleet analytics on clean reports: categories, flag states, identities and declared values."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wakeline.functions import sql_columns
from wakeline.functions.times import HOUR, epoch_seconds, to_time
from wakeline.functions.values import placeholder_to_null, sog_or_null
from wakeline.operators.cleaning import clean_reports, get_valid_reports
from wakeline.operators.graphs import connected_components
from wakeline.operators.lookups import with_flag_country
from wakeline.operators.sequences import (
    window_clause,
    sessionize,
    with_lag_lead,
    with_running_total,
)
from wakeline.schema import ARRIVAL_ORDER_COLUMNS, DIMENSION_NAMES
from wakeline.storage.workspace import materialize, tidy

TRACKED_ATTRIBUTES = ("name", "imo", "call_sign", "ship_type")
IDENTIFIERS = ("imo", "call_sign")


def category_inventory(
    reports: DataFrame, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """List each observed ship type, mobile type and status, and whether its lookup table has it."""
    per_vessel = (
        clean_reports(reports, DIMENSION_NAMES)
        .groupBy("mmsi", *DIMENSION_NAMES)
        .agg(*sql_columns("count(*) AS reports", "min(batch_id) AS batch_id"))
        .unpivot(["mmsi", "reports", "batch_id"], DIMENSION_NAMES, "dimension", "name")
    )
    observed_values = per_vessel.groupBy("dimension", "name").agg(
        *sql_columns(
            "sum(reports) AS reports",
            "count(DISTINCT mmsi) AS vessels",
            "min(batch_id) AS first_batch_id",
        )
    )
    lookup_dfs = (
        lookups[name].selectExpr(f"'{name}' AS lookup", "name AS held")
        for name in DIMENSION_NAMES
    )
    stored_values = reduce(DataFrame.union, lookup_dfs).distinct()
    joined = observed_values.join(
        stored_values, expr("dimension = lookup AND name <=> held"), "left"
    )
    return joined.selectExpr(
        *observed_values.columns, "lookup IS NOT NULL AS is_stored"
    )


def vessels_by_flag(reports: DataFrame, country_sheet: DataFrame) -> DataFrame:
    """Count vessels and reports per MMSI prefix, with its country from the sheet if listed."""
    per_vessel = clean_reports(reports, []).groupBy("mmsi").count()
    return (
        with_flag_country(per_vessel, country_sheet)
        .groupBy(
            *sql_columns("prefix", "country_id IS NOT NULL AS is_listed", "country")
        )
        .agg(*sql_columns("count(*) AS vessels", "sum(count) AS reports"))
    )


def attribute_history(reports: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each vessel's name, IMO number, call sign and ship type."""
    partition_by = ["mmsi", "attribute"]
    order_by = ["start_m", "run_no"]
    attribute_values = (
        clean_reports(reports, TRACKED_ATTRIBUTES)
        .withColumn("m", epoch_seconds("report_time"))
        .unpivot(
            ["mmsi", "m", *ARRIVAL_ORDER_COLUMNS],
            TRACKED_ATTRIBUTES,
            "attribute",
            "attribute_value",
        )
        .filter(placeholder_to_null("attribute_value").isNotNull())
    )
    versions = materialize(
        sessionize(
            attribute_values,
            partition_by,
            ["attribute_value"],
            ties=ARRIVAL_ORDER_COLUMNS,
            block_seconds=HOUR,
        )
    )
    bucket_sql = f"floor(start_m / {HOUR})"
    versions = with_lag_lead(
        versions, partition_by, order_by, bucket_sql, following=["start_m"]
    )
    return with_running_total(
        versions, "version_no", partition_by, order_by, bucket_sql
    ).select(
        *sql_columns(*partition_by, "version_no", "attribute_value"),
        to_time("start_m").alias("valid_from"),
        to_time("next_start_m").alias("valid_to"),
        expr("rows AS reports"),
    )


@tidy
def identity_groups(reports: DataFrame) -> DataFrame:
    """Group MMSIs that may be one vessel, linked transitively by shared IMO numbers or call signs.

    Each MMSI is linked only to the lowest MMSI that shares an identifier, so an identifier used by
    thousands of stations produces thousands of edges rather than millions of pairs.
    """
    vessel_identifiers = get_valid_reports(reports).select(
        "mmsi", *(placeholder_to_null(name).alias(name) for name in IDENTIFIERS)
    )
    vessel_identifiers = materialize(vessel_identifiers.distinct())
    unpivoted = vessel_identifiers.unpivot(
        "mmsi", IDENTIFIERS, "kind", "identifier"
    ).dropna()
    mmsi_bounds = unpivoted.groupBy("kind", "identifier").agg(
        *sql_columns("min(mmsi) AS target", "max(mmsi) AS highest")
    )
    edges = unpivoted.join(
        materialize(mmsi_bounds.filter("target < highest")), ["kind", "identifier"]
    )
    components = connected_components(edges.selectExpr("mmsi AS source", "target"))
    groups = components.join(
        materialize(components.groupBy("component").count()), "component"
    )
    vessels = (
        vessel_identifiers.select("mmsi")
        .distinct()
        .join(groups, expr("mmsi = node"), "left")
    )
    return vessels.selectExpr(
        "mmsi",
        "coalesce(component, mmsi) AS group_id",
        "coalesce(count, 1) AS group_size",
    )


def top_destinations(reports: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top destinations per ship type by vessel count, ignoring case and padding."""
    reports_with_destination = reports.filter(
        placeholder_to_null("destination").isNotNull()
    )
    cleaned_reports = clean_reports(
        reports_with_destination, ["ship_type", "destination"]
    )
    per_vessel = cleaned_reports.groupBy("ship_type", "destination", "mmsi").count()
    destination_counts = (
        per_vessel.withColumn("destination", expr("upper(trim(destination))"))
        .groupBy("ship_type", "destination")
        .agg(*sql_columns("count(DISTINCT mmsi) AS vessels", "sum(count) AS reports"))
    )
    rank_sql = f"row_number() {window_clause(['ship_type'], ['vessels DESC', 'destination'])} AS place"
    ranked = destination_counts.filter("destination != ''").selectExpr(
        "ship_type", rank_sql, "destination", "vessels", "reports"
    )
    return ranked.filter(f"place <= {top_n}")


def speed_quantiles(reports: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Compute the approximate p50, p90 and p99 speed per ship type and navigational status."""
    speeds = clean_reports(
        reports.filter(sog_or_null().isNotNull()), ["ship_type", "nav_status", "sog"]
    )
    percentiles_sql = (
        f"percentile_approx(sog, array(0.5, 0.9, 0.99), {round(1 / rank_error)}) AS p"
    )
    quantiles = speeds.groupBy("ship_type", "nav_status").agg(
        *sql_columns("count(*) AS reports", percentiles_sql)
    )
    return quantiles.selectExpr(
        "* EXCEPT (p)", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
    )
