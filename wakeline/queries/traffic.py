"""Vessel movement and traffic analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.analytics import (
    density,
    destinations,
    encounters,
    movement,
    ports,
    reachability,
    similarity,
    simplify,
    visits,
)
from wakeline.operators.fixes import union_feeds, extract_fixes
from wakeline.queries.common import read_fixes
from wakeline.sources.dataset import Dataset
from wakeline.storage.workspace import new_temp_path


def daily_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the tracked distance and duration per vessel and day."""
    return movement.daily_distance(read_fixes(spark, folder))


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find reporting gaps longer than 30 minutes."""
    return movement.reporting_gaps(read_fixes(spark, folder))


def position_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Find AIS stations whose positions imply an implausibly high speed."""
    return movement.position_jumps(read_fixes(spark, folder))


def nav_status_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vessel's navigational status periods, such as moored, under way or fishing."""
    return movement.nav_status_periods(read_fixes(spark, folder))


def vessel_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Find vessel stops lasting at least 15 minutes."""
    return movement.vessel_stops(read_fixes(spark, folder))


def vessel_voyages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the voyages between each vessel's consecutive stops."""
    return movement.vessel_voyages(read_fixes(spark, folder))


def resample_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Resample all tracks at 10-minute intervals."""
    return movement.resample_tracks(read_fixes(spark, folder))


def simplify_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Simplify each track with a 100 m tolerance and return the retained fixes."""
    return simplify.simplify_tracks(read_fixes(spark, folder))


def drop_unreachable_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each fix is reachable from the vessel's last accepted fix."""
    return reachability.judge_reachability(read_fixes(spark, folder))


def close_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Find moving vessels that came within 300 m of each other."""
    return encounters.close_encounters(read_fixes(spark, folder))


def ship_to_ship_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Find vessels stationary alongside each other at sea, using the main and satellite feeds."""
    dataset = Dataset(spark, folder)
    fixes_df = extract_fixes(union_feeds(dataset.reports(), dataset.offshore_reports()))
    return encounters.transfers_at_sea(fixes_df, dataset.areas())


def similar_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Match each vessel to another vessel with a similar route."""
    return similarity.similar_routes(read_fixes(spark, folder))


def traffic_density_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Compute traffic density on a 0.01-degree grid."""
    return density.traffic_density_grid(read_fixes(spark, folder))


def vessels_per_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily cardinality sketches and use them to estimate distinct vessels per grid cell."""
    sketches_path = new_temp_path(spark, "vessel-sketches")
    sketches_df = density.daily_vessel_sketches(Dataset(spark, folder).reports())
    sketches_df.hint("rebalance", "report_day").write.partitionBy("report_day").parquet(
        sketches_path
    )
    return density.vessels_per_cell(
        spark.read.schema(sketches_df.schema).parquet(sketches_path)
    )


def mooring_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Detect berths and anchorages from position fixes alone, without charted areas."""
    return density.mooring_zones(read_fixes(spark, folder))


def area_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vessel's visits to charted areas."""
    return visits.area_visits(read_fixes(spark, folder), Dataset(spark, folder).areas())


def port_peak_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily peak vessel count for each port and anchorage."""
    port_areas_df = (
        Dataset(spark, folder).areas().filter("kind IN ('port', 'anchorage')")
    )
    return visits.peak_occupancy(read_fixes(spark, folder), port_areas_df)


def port_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute trip counts and typical transit times between ports."""
    return ports.port_flows(read_fixes(spark, folder), Dataset(spark, folder).areas())


def port_draught_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the change in draught during each port call."""
    return ports.draught_changes(
        read_fixes(spark, folder), Dataset(spark, folder).areas()
    )


def anchorage_waiting_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute waiting times at anchor before port entry, as a measure of port congestion."""
    return ports.waiting_times(
        read_fixes(spark, folder), Dataset(spark, folder).areas()
    )


def resolve_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each free-text destination to a port."""
    dataset = Dataset(spark, folder)
    return destinations.resolve_destinations(dataset.reports(), dataset.areas())


def eta_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the accuracy of reported ETAs for each port."""
    return ports.eta_accuracy(read_fixes(spark, folder), Dataset(spark, folder).areas())


def port_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Score each port's importance in the graph of port-to-port trips."""
    return ports.port_importance(
        read_fixes(spark, folder), Dataset(spark, folder).areas()
    )


def fastest_port_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the fastest route between each pair of ports."""
    return ports.fastest_routes(
        read_fixes(spark, folder), Dataset(spark, folder).areas()
    )
