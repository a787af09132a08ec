"""Build messages: the voyage fields of a report, excluding position and static fields."""

from pyspark.sql import DataFrame

from wakeline.functions.values import truncate_to_int
from wakeline.operators.distribution import repartition_by_row_count
from wakeline.operators.lookups import with_dimension_id

MESSAGE_FIELDS = (
    "mmsi",
    "report_time",
    "mobile_type",
    "nav_status",
    "data_source_type",
    "rot",
    "sog",
    "cog",
    "heading",
    "draught",
    "cargo_type",
    "destination",
    "eta",
)


def extract_messages(reports: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the message fields and ``extra_columns`` from valid reports."""
    messages = reports.selectExpr(*extra_columns, *MESSAGE_FIELDS)
    return messages.withColumn("heading", truncate_to_int("heading"))


def get_distinct_messages(reports: DataFrame) -> DataFrame:
    """Deduplicate messages per batch. Reports that differ only in position yield one message."""
    return extract_messages(reports, "batch_id").distinct()


def with_message_keys(
    messages: DataFrame, mobile_types: DataFrame, nav_statuses: DataFrame
) -> DataFrame:
    """Convert messages to the fact table schema, with dimension ids and ``vessel_mmsi``."""
    keyed = with_dimension_id(messages, "mobile_type", mobile_types)
    keyed = with_dimension_id(keyed, "nav_status", nav_statuses)
    return keyed.withColumnRenamed("mmsi", "vessel_mmsi")


def build_messages(
    reports: DataFrame, mobile_types: DataFrame, nav_statuses: DataFrame
) -> DataFrame:
    """Build fact rows for the distinct messages of each batch.

    A single shuffle, range-partitioned by time, both co-locates duplicates and clusters the rows
    for writing. Larger loads produce more partitions rather than larger ones.
    """
    # Replace names with ids first to reduce the shuffle size.
    keyed = with_message_keys(
        extract_messages(reports, "batch_id"), mobile_types, nav_statuses
    )
    return repartition_by_row_count(
        keyed, "report_time", "vessel_mmsi", "batch_id", by_range=True
    ).distinct()
