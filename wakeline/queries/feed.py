"""Data quality checks on feed batches, and fleet reports derived from them."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.analytics import feed, fleet
from wakeline.operators import cleaning
from wakeline.plans.maintenance import quarantine_removed
from wakeline.queries.common import create_working_store
from wakeline.schema import DIMENSION_NAMES
from wakeline.sources import archives
from wakeline.sources.dataset import Dataset
from wakeline.storage import tables


def validate_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each input archive can be loaded, and give the reason if not."""
    return archives.validate_archives(Dataset(spark, folder).archives())


def clean_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Drop invalid and duplicate reports, convert missing values to null and parse timestamps."""
    return cleaning.clean_reports(Dataset(spark, folder).reports())


def quarantine_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write every report that cleaning removes to a quarantine table, and list the reasons."""
    dataset = Dataset(spark, folder)
    store = create_working_store(dataset)
    quarantine_removed(store, dataset.reports())
    return store.read(tables.QUARANTINE).select(
        "seq", "batch_id", "mmsi", "reason", "kept_seq"
    )


def batch_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows remaining in each batch after each cleaning step."""
    return feed.batch_load_audit(Dataset(spark, folder).reports())


def field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the completeness and cardinality of every raw field in each batch."""
    return feed.field_profile(Dataset(spark, folder).reports())


def late_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Find late-arriving reports that put a trajectory out of time order when loaded."""
    return feed.late_reports(Dataset(spark, folder).reports())


def busiest_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Find the stations with a disproportionately high report volume in a batch."""
    return feed.busiest_stations(Dataset(spark, folder).reports())


def category_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List the categories in use and whether each exists in the stored dimension tables."""
    dataset = Dataset(spark, folder)
    return fleet.category_inventory(
        dataset.reports(), {name: dataset.stored(name) for name in DIMENSION_NAMES}
    )


def vessels_by_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Count vessels per MMSI prefix and flag country."""
    dataset = Dataset(spark, folder)
    return fleet.vessels_by_flag(dataset.reports(), dataset.country_sheet())


def vessel_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change history of each vessel's name, IMO number, call sign and type."""
    return fleet.attribute_history(Dataset(spark, folder).reports())


def vessel_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the MMSIs that may belong to the same vessel."""
    return fleet.identity_groups(Dataset(spark, folder).reports())


def top_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequently declared destinations per ship type."""
    return fleet.top_destinations(Dataset(spark, folder).reports())


def speed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute speed quantiles per ship type and navigational status."""
    return fleet.speed_quantiles(Dataset(spark, folder).reports())
