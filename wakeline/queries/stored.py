"""Audit, maintenance and reporting queries on the stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wakeline.analytics import stored, visits
from wakeline.operators.trajectories import explode_lines
from wakeline.plans import maintenance
from wakeline.queries.common import create_working_store
from wakeline.schema import RELATIONAL_SCHEMAS
from wakeline.sources.dataset import Dataset
from wakeline.storage import tables


def store_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that fail each of the twelve integrity checks."""
    return stored.store_integrity(_read_stored_tables(Dataset(spark, folder)))


def stored_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Combine stored trajectories and messages into position fixes for the traffic analyses."""
    return stored.stored_fixes(_read_stored_tables(Dataset(spark, folder)))


def compact_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate a copy of the message table and count the occurrences of each message."""
    return maintenance.compact_messages(
        create_working_store(Dataset(spark, folder), tables.MESSAGE)
    )


def repair_trajectories(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite a copy of the stored trajectories in time order and return the remaining vertices."""
    return maintenance.repair_trajectories(
        create_working_store(Dataset(spark, folder), tables.TRAJECTORY)
    )


def upsert_vessel_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed's vessels into a copy of the registry and return the outcome per vessel."""
    dataset = Dataset(spark, folder)
    store = create_working_store(dataset, tables.SHIP_TYPE, tables.VESSEL)
    return maintenance.upsert_vessels(store, dataset.reports())


def expire_history(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2024, 3, 27)
) -> DataFrame:
    """Delete and count rows before ``cutoff`` in copies of the message and trajectory tables."""
    store = create_working_store(
        Dataset(spark, folder), tables.MESSAGE, tables.TRAJECTORY
    )
    return maintenance.expire_history(store, cutoff)


def locate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vessel's position at the time of each stored message."""
    dataset = Dataset(spark, folder)
    return stored.locate_messages(
        dataset.stored("ais_message"), _read_trajectory_vertices(dataset)
    )


def traffic_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate stored traffic by day, flag country and ship type, with subtotals."""
    dataset = Dataset(spark, folder)
    return stored.traffic_rollup(
        *map(dataset.stored, ("ais_message", "vessel", "mid", "ship_type"))
    )


def trajectories_crossing_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Find the areas that each stored trajectory crosses."""
    dataset = Dataset(spark, folder)
    return visits.area_crossings(_read_trajectory_vertices(dataset), dataset.areas())


def _read_trajectory_vertices(data: Dataset) -> DataFrame:
    return explode_lines(data.stored("vessel_trajectory"))


def _read_stored_tables(data: Dataset) -> dict[str, DataFrame]:
    table_dfs = {name: data.stored(name) for name in RELATIONAL_SCHEMAS}
    return table_dfs | {"vessel_trajectory": _read_trajectory_vertices(data)}
