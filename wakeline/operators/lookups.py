"""The four lookup tables: ship types, mobile types, navigational statuses and countries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wakeline.functions.values import missing_to_null_sql, mmsi_prefix
from wakeline.operators.distribution import broadcast_if_small
from wakeline.operators.sequences import with_sequential_ids


def get_distinct_names(reports: DataFrame, dimension: str) -> DataFrame:
    """Return each distinct ``name`` in a column, including null, with its earliest ``batch_id``."""
    grouped = reports.groupBy(expr(f"{dimension} AS name"))
    return grouped.agg(expr("min(batch_id) AS batch_id"))


def build_new_dimension_rows(
    reports: DataFrame, dimension: str, existing: DataFrame
) -> DataFrame:
    """Return ``id``, ``name`` and ``batch_id`` for names not in the ``existing`` lookup table.

    Ids are assigned by batch and then name, starting above the current maximum, so loading batches
    together or one at a time gives the same ids. A null name is a regular dimension member.
    """
    names = get_distinct_names(reports, dimension)
    existing_names = existing.selectExpr("name AS held_name")
    new_names = names.join(existing_names, expr("name <=> held_name"), "anti")
    max_id = existing.selectExpr("coalesce(max(id), 0)").first()[0]
    return with_sequential_ids(
        new_names, "id", order=["batch_id", "name"], above=max_id
    )


def with_dimension_id(df: DataFrame, dimension: str, lookup: DataFrame) -> DataFrame:
    """Replace the ``dimension`` column with ``<dimension>_id``, the highest id for that name."""
    ids = lookup.groupBy(expr("name AS _name")).agg(expr(f"max(id) AS {dimension}_id"))
    joined = df.join(broadcast_if_small(ids), expr(f"{dimension} <=> _name"), "left")
    return joined.drop(dimension, "_name")


def with_dimension_name(df: DataFrame, dimension: str, lookup: DataFrame) -> DataFrame:
    """Add the ``dimension`` name column by looking up ``<dimension>_id``; null if unmatched."""
    names = lookup.selectExpr(f"id AS {dimension}_id", f"name AS {dimension}")
    return df.join(broadcast_if_small(names), f"{dimension}_id", "left")


def with_country_name(vessels: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``country`` by looking up ``country_id``; null if unmatched."""
    return with_dimension_name(
        vessels, "country", countries.selectExpr("id", "country AS name")
    )


def get_distinct_countries(mid_sheet: DataFrame) -> DataFrame:
    """Return ``id`` and ``country`` for each code in the MID sheet, keeping its first row."""
    country_sql = missing_to_null_sql("allocated_to")
    grouped = mid_sheet.filter("digit IS NOT NULL").groupBy(expr("digit AS id"))
    return grouped.agg(expr(f"min_by({country_sql}, row_no) AS country"))


def build_new_country_rows(mid_sheet: DataFrame, existing: DataFrame) -> DataFrame:
    """Return country rows for all MID sheet codes not in ``existing``, including unused codes."""
    new_countries = get_distinct_countries(mid_sheet).join(existing, "id", "anti")
    return new_countries.selectExpr("id", "country", "string(NULL) AS country_short")


def with_flag_country(df: DataFrame, mid_sheet: DataFrame) -> DataFrame:
    """Add the MMSI ``prefix`` and, if it is in the MID sheet, ``country_id`` and ``country``."""
    countries = get_distinct_countries(mid_sheet).selectExpr(
        "string(id) AS prefix", "id AS country_id", "country"
    )
    with_prefix = df.withColumn("prefix", mmsi_prefix("mmsi"))
    return with_prefix.join(broadcast_if_small(countries), "prefix", "left")
