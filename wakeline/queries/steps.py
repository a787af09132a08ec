"""Individual load steps, for inspecting each one's effect on a feed or on the stored tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from wakeline.functions import sql_columns, lines, times, values
from wakeline.operators import cleaning, lookups, messages, trajectories, vessels
from wakeline.plans import ingest, summaries
from wakeline.queries.common import (
    read_clean_positions,
    get_lookups_after_load,
    create_store_with_extended_lines,
    create_working_store,
)
from wakeline.schema import DIMENSION_NAMES
from wakeline.sinks.jdbc import configured_database
from wakeline.sources.archives import read_archives
from wakeline.sources.dataset import Dataset
from wakeline.storage import tables
from wakeline.storage.workspace import materialize

# Sources and sinks


def scan_zip_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read typed records from the valid archives, extracting them directly from the archive table."""
    return read_archives(Dataset(spark, folder).archives()).records.drop("extras")


def scan_country_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each registered vessel's flag country in the current country sheet."""
    dataset = Dataset(spark, folder)
    registry_df = dataset.stored("vessel").selectExpr(
        "mmsi", "country_id AS stored_country_id"
    )
    with_country_df = lookups.with_flag_country(registry_df, dataset.country_sheet())
    return with_country_df.select("mmsi", "stored_country_id", "country_id", "country")


def scan_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the stored messages' mobile type and status names from the lookup tables."""
    dataset = Dataset(spark, folder)
    messages_df = dataset.stored("ais_message")
    for dimension in ("mobile_type", "nav_status"):
        messages_df = lookups.with_dimension_name(
            messages_df, dimension, dataset.stored(dimension)
        )
    return messages_df.select("vessel_mmsi", "report_time", "mobile_type", "nav_status")


def sink_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the stored messages to a new store and read them back."""
    store = create_working_store(Dataset(spark, folder), tables.MESSAGE)
    return store.read(tables.MESSAGE).drop("batch_id")


def sink_jdbc(spark: SparkSession, folder: str) -> DataFrame:
    """Append the stored registry to ``vessel_copy`` in the configured database and read it back."""
    with configured_database(spark) as database:
        database.append({"vessel_copy": Dataset(spark, folder).stored("vessel")})
        return materialize(database.read(spark, "vessel_copy", split_by="mmsi"))


def sink_trajectories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trajectory table after loading the feed, including head rows and batch IDs."""
    return create_store_with_extended_lines(Dataset(spark, folder)).read(
        tables.TRAJECTORY
    )


# Cleaning


def filter_latitude(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the raw reports to those with a latitude of at most 90."""
    return cleaning.filter_latitude(Dataset(spark, folder).reports())


def normalize_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize missing values in the raw reports to null."""
    return cleaning.normalize_nulls(Dataset(spark, folder).reports())


def dedup_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the normalized reports within each batch, including invalid reports."""
    return cleaning.dedup_reports(normalize_nulls(spark, folder))


def project_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Project each valid report into vessel, message and trajectory point structs."""
    return _read_valid_reports(spark, folder).select(
        "seq",
        struct("mmsi", *vessels.ATTRIBUTE_COLUMNS).alias("vessel"),
        struct(*messages.MESSAGE_FIELDS).alias("message"),
        struct("mmsi", "report_time", "latitude", "longitude").alias("point"),
    )


# Conversions


def imo_or_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return each report's IMO number as it would be stored in the registry."""
    return normalize_nulls(spark, folder).select(
        "seq", values.imo_or_null("imo").alias("imo")
    )


def mmsi_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the candidate country code from each report's MMSI."""
    prefix = values.mmsi_prefix("mmsi").alias("prefix")
    return Dataset(spark, folder).reports().select("seq", prefix)


def truncate_to_int(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate each report's size and heading columns to integers."""
    int_columns = (
        values.truncate_to_int(name).alias(name)
        for name in (*vessels.SIZE_COLUMNS, "heading")
    )
    return normalize_nulls(spark, folder).select("seq", *int_columns)


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each report's ``report_time`` and ``eta``, returning null if missing or invalid."""
    timestamp_columns = (
        times.parse_time(name).alias(name) for name in ("report_time", "eta")
    )
    return Dataset(spark, folder).reports().select("seq", *timestamp_columns)


def epoch_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each report's timestamp to Unix epoch seconds."""
    seconds = times.epoch_seconds("report_time").alias("m")
    return parse_timestamps(spark, folder).select("seq", seconds)


def make_point_m(spark: SparkSession, folder: str) -> DataFrame:
    """Build a vertex from each valid report, with all coordinates null if longitude is missing."""
    point = lines.make_point_m(
        "longitude", "latitude", times.epoch_seconds("report_time")
    )
    return (
        _read_valid_reports(spark, folder)
        .select("seq", point.alias("point"))
        .select("seq", "point.*")
    )


def line_to_ewkt(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each stored trajectory as EWKT."""
    trajectories_df = Dataset(spark, folder).stored("vessel_trajectory")
    return trajectories_df.select(
        "mmsi", lines.line_to_ewkt("trajectory").alias("ewkt")
    )


# Lookup tables


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct ship type, mobile type, status and MMSI in valid reports, with its first batch ID."""
    reports_df = _read_valid_reports(spark, folder).withColumn(
        "mmsi", expr("string(mmsi)")
    )
    unpivoted_df = reports_df.unpivot(
        "batch_id", [*DIMENSION_NAMES, "mmsi"], "dimension", "name"
    )
    return unpivoted_df.groupBy("dimension", "name").agg(
        expr("min(batch_id) AS batch_id")
    )


def assign_dimension_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the IDs that a load would assign to names missing from the lookup tables."""
    new_dimension_dfs = (
        _build_new_dimension_rows(spark, folder, name).selectExpr(
            f"'{name}' AS dimension", "*"
        )
        for name in DIMENSION_NAMES
    )
    return reduce(DataFrame.union, new_dimension_dfs)


def load_ship_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ship type table after loading new names from the feed."""
    return get_lookups_after_load(Dataset(spark, folder), tables.SHIP_TYPE)


def load_mobile_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mobile type table after loading new names from the feed."""
    return get_lookups_after_load(Dataset(spark, folder), tables.MOBILE_TYPE)


def load_nav_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the navigation status table after loading new names from the feed."""
    return get_lookups_after_load(Dataset(spark, folder), tables.NAV_STATUS)


def dedup_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the country sheet by code and count the registered vessels for each code."""
    dataset = Dataset(spark, folder)
    vessel_counts_df = (
        dataset.stored("vessel").groupBy(expr("country_id AS id")).count()
    )
    countries_df = lookups.get_distinct_countries(dataset.country_sheet()).join(
        vessel_counts_df, "id", "left"
    )
    return countries_df.selectExpr("id", "country", "coalesce(count, 0) AS vessels")


# Vessels


def first_vessel_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vessel's first reported attributes."""
    return vessels.get_first_vessel_attributes(_read_valid_reports(spark, folder))


def insert_new_vessels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first reported attributes of vessels not yet in the registry."""
    registry_df = Dataset(spark, folder).stored("vessel")
    return first_vessel_attributes(spark, folder).join(registry_df, "mmsi", "anti")


def lookup_ship_type(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the stored ID of each vessel's first reported ship type, or null if unmatched."""
    vessel_types_df = first_vessel_attributes(spark, folder).select("mmsi", "ship_type")
    return lookups.with_dimension_id(
        vessel_types_df, "ship_type", Dataset(spark, folder).stored("ship_type")
    )


def lookup_country(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the flag country of each vessel with a valid report."""
    mmsi_df = _read_valid_reports(spark, folder).select("mmsi").distinct()
    with_country_df = lookups.with_flag_country(
        mmsi_df, Dataset(spark, folder).country_sheet()
    )
    return with_country_df.select("mmsi", "country_id", "country")


def build_vessels(spark: SparkSession, folder: str) -> DataFrame:
    """Build the rows that a load would add to the registry."""
    dataset = Dataset(spark, folder)
    ship_types_df = _build_extended_lookup(spark, folder, "ship_type")
    new_vessels_df = vessels.build_new_vessel_rows(
        _read_valid_reports(spark, folder),
        dataset.stored("vessel"),
        ship_types_df,
        dataset.country_sheet(),
    )
    return new_vessels_df.select(*tables.VESSEL.columns)


# Messages


def distinct_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct messages in each batch."""
    return messages.get_distinct_messages(_read_valid_reports(spark, folder))


def lookup_message_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the stored mobile type and status IDs for each valid report, or null if unmatched."""
    dataset = Dataset(spark, folder)
    with_keys_df = messages.with_message_keys(
        _read_valid_reports(spark, folder),
        dataset.stored("mobile_type"),
        dataset.stored("nav_status"),
    )
    return with_keys_df.select("seq", "mobile_type_id", "nav_status_id")


def build_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Build the rows that a load would add to the message table."""
    lookup_dfs = (
        _build_extended_lookup(spark, folder, name)
        for name in ("mobile_type", "nav_status")
    )
    return messages.build_messages(
        _read_valid_reports(spark, folder), *lookup_dfs
    ).select(*tables.MESSAGE.columns)


# Trajectories


def build_trajectories(spark: SparkSession, folder: str) -> DataFrame:
    """Build one trajectory of numbered vertices per vessel from its positions in the whole feed."""
    return trajectories.build_sorted_vertices(_read_track_points(spark, folder))


def concat_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the point count, skipped count and resulting vertex count per vessel and batch."""
    hourly_plan_df = _plan_line_extension(
        spark, folder, _read_track_points(spark, folder)
    ).filter("batch_id IS NOT NULL")
    return hourly_plan_df.groupBy("mmsi", "batch_id").agg(
        *sql_columns(
            "sum(points) AS points",
            "sum(skipped) AS skipped",
            "max(vertex_no) AS vertices",
        )
    )


def append_trajectories(spark: SparkSession, folder: str) -> DataFrame:
    """Build the rows that a load would add to the trajectory table."""
    points = _read_track_points(spark, folder)
    return trajectories.build_planned_vertices(
        points, materialize(_plan_line_extension(spark, folder, points))
    )


def ingest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Load the whole feed into a copy of the stored tables as one batch and count rows per vessel."""
    dataset = Dataset(spark, folder)
    store = create_working_store(dataset, *tables.CORE_TABLES)
    ingest.backfill(store, dataset.reports(), dataset.country_sheet())
    return summaries.vessel_summary(store.snapshot()).select(
        "mmsi", "messages", "vertices"
    )


def _read_valid_reports(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.get_valid_reports(Dataset(spark, folder).reports())


def _build_new_dimension_rows(
    spark: SparkSession, folder: str, dimension: str
) -> DataFrame:
    stored_df = Dataset(spark, folder).stored(dimension)
    return materialize(
        lookups.build_new_dimension_rows(
            _read_valid_reports(spark, folder), dimension, stored_df
        )
    )


def _build_extended_lookup(
    spark: SparkSession, folder: str, dimension: str
) -> DataFrame:
    new_rows_df = _build_new_dimension_rows(spark, folder, dimension).select(
        "id", "name"
    )
    return Dataset(spark, folder).stored(dimension).union(new_rows_df)


def _read_track_points(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(
        trajectories.extract_track_points(read_clean_positions(spark, folder))
    )


def _plan_line_extension(
    spark: SparkSession, folder: str, points: DataFrame
) -> DataFrame:
    stored_vertices_df = trajectories.explode_lines(
        Dataset(spark, folder).stored("vessel_trajectory")
    )
    return trajectories.plan_extension(
        points, trajectories.get_line_ends(stored_vertices_df)
    )
