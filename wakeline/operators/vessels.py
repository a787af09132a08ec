"""Derive vessel attributes from the static fields of reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions import sql_columns
from wakeline.functions.values import imo_or_null, placeholder_to_null, truncate_to_int
from wakeline.operators.lookups import with_dimension_id, with_flag_country

SIZE_COLUMNS = ("width", "length", "to_bow", "to_stern", "to_port", "to_starboard")
ATTRIBUTE_COLUMNS = (
    "name",
    "ship_type",
    "imo",
    "call_sign",
    "position_fixing_device",
    *SIZE_COLUMNS,
)

# Attributes updated by an upsert into the vessel registry.
UPSERT_COLUMNS = ("name", "imo", "call_sign", "ship_type", "width", "length")


def get_first_vessel_attributes(reports: DataFrame) -> DataFrame:
    """Return each vessel's first ``batch_id`` and each attribute's first non-null value in it.

    Attributes are selected independently in arrival order, so one row can mix several reports.
    Placeholders count as values: an initial ``Unknown`` IMO number masks a later valid one.
    """
    # Static fields rarely change, so a hash aggregate leaves only a few rows per vessel to sort.
    distinct_attributes = reports.groupBy("mmsi", "batch_id", *ATTRIBUTE_COLUMNS).agg(
        F.expr("min(seq) AS seq")
    )

    def first_value_expr(name: str) -> str:
        earliest = f"min(nvl2({name}, struct(batch_id, seq, {name}), NULL))"
        return f"if({earliest}.batch_id = min(batch_id), {earliest}.{name}, NULL) AS {name}"

    aggregations = sql_columns(
        "min(batch_id) AS batch_id", *map(first_value_expr, ATTRIBUTE_COLUMNS)
    )
    conversions = {"imo": imo_or_null("imo")} | {
        name: truncate_to_int(name) for name in SIZE_COLUMNS
    }
    return (
        distinct_attributes.groupBy("mmsi").agg(*aggregations).withColumns(conversions)
    )


def build_new_vessel_rows(
    reports: DataFrame,
    existing_vessels: DataFrame,
    ship_types: DataFrame,
    country_sheet: DataFrame,
) -> DataFrame:
    """Build registry rows, with ship type id and flag country, for unregistered vessels."""
    new_vessels = get_first_vessel_attributes(reports).join(
        existing_vessels.select("mmsi"), "mmsi", "anti"
    )
    enriched = with_flag_country(
        with_dimension_id(new_vessels, "ship_type", ship_types), country_sheet
    )
    return enriched.drop("prefix", "country")


def get_latest_vessel_attributes(clean_df: DataFrame) -> DataFrame:
    """Return each vessel's first ``batch_id`` and the latest known value of each attribute."""
    size_columns = [name for name in UPSERT_COLUMNS if name in SIZE_COLUMNS]
    normalized = clean_df.withColumns(
        {
            name: placeholder_to_null(name)
            for name in UPSERT_COLUMNS
            if name not in size_columns
        }
    )
    with_sort_key = normalized.selectExpr(
        "*", "struct(report_time, batch_id, seq) AS heard"
    )
    latest_exprs = (
        f"max_by({name}, nvl2({name}, heard, NULL)) AS {name}"
        for name in UPSERT_COLUMNS
    )
    latest = with_sort_key.groupBy("mmsi").agg(
        *sql_columns("min(batch_id) AS batch_id", *latest_exprs)
    )
    return latest.withColumns({name: truncate_to_int(name) for name in size_columns})


def merge_vessel_attributes(
    existing_vessels: DataFrame, updates: DataFrame
) -> DataFrame:
    """Upsert the non-null ``UPSERT_COLUMNS`` values of ``updates`` into ``existing_vessels``.

    Both inputs must have ``ship_type`` as a name. Other columns of ``updates`` apply only to new
    vessels. Adds ``outcome`` (inserted, updated or unchanged) and ``retyped``, which is true where
    ``ship_type_id`` must be looked up because the vessel is new or its ship type changed.
    """
    merge_exprs = {name: f"held.{name}" for name in existing_vessels.columns}
    merge_exprs |= {
        name: f"if(held IS NULL, new.{name}, held.{name})" for name in updates.columns
    }
    merge_exprs |= {
        name: f"coalesce(new.{name}, held.{name})" for name in UPSERT_COLUMNS
    }
    is_unchanged = " AND ".join(
        f"{merge_exprs[name]} <=> held.{name}" for name in UPSERT_COLUMNS
    )
    joined = existing_vessels.selectExpr("mmsi", "struct(*) AS held").join(
        updates.selectExpr("mmsi", "struct(*) AS new"), "mmsi", "full"
    )
    return joined.selectExpr(
        *(f"{expr} AS {name}" for name, expr in merge_exprs.items()),
        f"held IS NULL OR NOT {merge_exprs['ship_type']} <=> held.ship_type AS retyped",
        f"if(held IS NULL, 'inserted', if({is_unchanged}, 'unchanged', 'updated')) AS outcome",
    )
