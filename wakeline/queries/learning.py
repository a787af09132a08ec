"""Queries that fit models on the dataset's feed and return predictions for the whole feed."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.models import (
    anomalies,
    behaviour,
    fishing,
    forecast,
    gaps,
    lanes,
    passages,
    shared_mmsi,
    ship_type,
)
from wakeline.queries.common import read_fixes
from wakeline.sources.dataset import Dataset


def classify_ship_type(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each vessel's ship type from its movement patterns."""
    return ship_type.classify_ship_type(read_fixes(spark, folder))


def detect_fishing(spark: SparkSession, folder: str) -> DataFrame:
    """Score each position fix for likelihood of fishing activity."""
    return fishing.detect_fishing(read_fixes(spark, folder))


def forecast_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each moving vessel's position ten to twenty minutes ahead."""
    return forecast.forecast_positions(read_fixes(spark, folder))


def predict_next_port(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the next port of each departing vessel."""
    return passages.predict_next_port(
        read_fixes(spark, folder), Dataset(spark, folder).areas()
    )


def predict_passage_time(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each departing vessel's travel time to its next port."""
    return passages.predict_passage_time(
        read_fixes(spark, folder), Dataset(spark, folder).areas()
    )


def cluster_vessel_behaviour(spark: SparkSession, folder: str) -> DataFrame:
    """Group vessels into six clusters by speed profile."""
    return behaviour.cluster_behaviour(read_fixes(spark, folder))


def split_shared_mmsi(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each position fix to the vessel that sent it, even when vessels share an MMSI."""
    return shared_mmsi.split_shared_mmsi(read_fixes(spark, folder))


def extract_shipping_lanes(spark: SparkSession, folder: str) -> DataFrame:
    """Extract shipping lanes from the tracks, with their junctions, centre lines and widths."""
    return lanes.shipping_lanes(read_fixes(spark, folder))


def score_anomalous_voyages(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all voyages by how anomalous they are for their region and ship type."""
    return anomalies.score_voyages(
        read_fixes(spark, folder), Dataset(spark, folder).areas()
    )


def fill_track_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Impute a likely route across every long reporting gap."""
    return gaps.fill_gaps(read_fixes(spark, folder))
