"""Per-batch data quality metrics for the raw feed."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wakeline.functions import sql_columns
from wakeline.functions.times import HOUR, epoch_seconds, to_time
from wakeline.functions.values import PLACEHOLDERS, missing_to_null_sql, truncate_to_int
from wakeline.operators import cleaning
from wakeline.operators.distribution import broadcast_if_small
from wakeline.operators.messages import MESSAGE_FIELDS
from wakeline.operators.sequences import window_clause
from wakeline.schema import FIELD_NAMES, FIELD_TYPES
from wakeline.storage.workspace import materialize


def batch_load_audit(reports: DataFrame) -> DataFrame:
    """Compute per-batch row counts after each cleaning step, plus output counts, in one scan."""
    parsed_reports = cleaning.with_parsed_times(cleaning.normalize_nulls(reports))
    converted_columns = {
        "report_time": "parsed_time",
        "eta": "parsed_eta",
        "heading": "whole_heading",
    }
    message_digest_columns = ("message_high", "message_low")
    hashed_reports = cleaning.with_digest(
        cleaning.with_digest(parsed_reports).withColumn(
            "whole_heading", truncate_to_int("heading")
        ),
        [converted_columns.get(name, name) for name in MESSAGE_FIELDS],
        message_digest_columns,
    )
    flagged_reports = hashed_reports.selectExpr(
        *(
            *cleaning.DIGEST_COLUMNS,
            *message_digest_columns,
            "batch_id",
            "mmsi",
            "parsed_time",
        ),
        "longitude IS NOT NULL AS is_point",
        f"{cleaning.HAS_VALID_LATITUDE} AS placed",
        f"{cleaning.HAS_VALID_LATITUDE} AND mmsi IS NOT NULL AND {cleaning.HAS_VALID_TIMES} AS valid",
    )
    vessel_keys = ["batch_id", "placed", "valid", "mmsi"]
    per_report = flagged_reports.groupBy(*flagged_reports.columns).agg(
        expr("count(*) AS rows")
    )
    per_message = per_report.groupBy(
        *vessel_keys, "parsed_time", *message_digest_columns
    ).agg(
        *sql_columns(
            "sum(rows) AS rows", "count(*) AS reports", "count_if(is_point) AS points"
        )
    )
    per_vessel = per_message.groupBy(*vessel_keys).agg(
        *sql_columns(
            "sum(rows) AS rows", "sum(reports) AS reports", "sum(points) AS points"
        ),
        *sql_columns(
            "count(*) AS messages",
            "min(parsed_time) AS first",
            "max(parsed_time) AS last",
        ),
    )
    return per_vessel.groupBy("batch_id").agg(
        *sql_columns(
            "sum(rows) AS raw_rows",
            "sum(if(placed, rows, 0)) AS placed_rows",
            "sum(if(valid, rows, 0)) AS valid_rows",
            "sum(if(valid, reports, 0)) AS clean_rows",
            "sum(if(valid, messages, 0)) AS messages",
            "sum(if(valid, points, 0)) AS points",
            "count_if(valid) AS vessels",
            "min(if(valid, first, NULL)) AS first_time",
            "max(if(valid, last, NULL)) AS last_time",
        )
    )


def field_profile(reports: DataFrame) -> DataFrame:
    """Compute missing, placeholder and distinct counts and max text length per batch and field."""

    def profile_fields(data_type: str) -> DataFrame:
        field_names = [name for name in FIELD_NAMES if FIELD_TYPES[name] == data_type]
        unpivoted = reports.unpivot("batch_id", field_names, "field_name", "value")
        value_counts = unpivoted.groupBy("batch_id", "field_name", "value").count()
        text_sql = "value" if data_type == "string" else "string(NULL)"
        normalized = value_counts.withColumn(
            "value", expr(missing_to_null_sql("value", data_type))
        )
        return normalized.groupBy("batch_id", "field_name").agg(
            *sql_columns(
                "sum(count) AS total_rows",
                "sum(if(value IS NULL, count, 0)) AS missing_rows",
                f"sum(if({text_sql} IN {PLACEHOLDERS}, count, 0)) AS placeholder_rows",
                "count(value) AS distinct_values",
                f"max(length({text_sql})) AS max_length",
            )
        )

    return reduce(
        DataFrame.union, map(profile_fields, sorted(set(FIELD_TYPES.values())))
    )


def late_reports(reports: DataFrame) -> DataFrame:
    """Return clean reports that are older than their vessel's latest report in earlier batches.

    A first pass over a few columns finds the vessel-hours that contain late data, so only the
    late reports are shuffled for deduplication.
    """
    bucket_keys = ["mmsi", "batch_id", "hour"]
    valid_reports = cleaning.get_valid_reports_with_digest(reports).withColumn(
        "m", epoch_seconds("report_time")
    )
    valid_reports = valid_reports.selectExpr("*", f"floor(m / {HOUR}) AS hour")
    prior_batches_window = window_clause(
        ["mmsi"], ["batch_id"], "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    hourly_bounds = valid_reports.groupBy(*bucket_keys).agg(
        *sql_columns("min(m) AS first_m", "max(m) AS last_m")
    )
    watermarks = hourly_bounds.selectExpr(
        *bucket_keys, "first_m", f"max(last_m) {prior_batches_window} AS loaded_m"
    )
    watermarks = materialize(watermarks.filter("first_m < loaded_m").drop("first_m"))
    late_rows = valid_reports.join(watermarks, bucket_keys).filter("m < loaded_m")
    duplicate_groups = late_rows.groupBy(
        *cleaning.DIGEST_COLUMNS, "batch_id", "mmsi", "m", "loaded_m"
    )
    return duplicate_groups.agg(expr("min(seq) AS seq")).select(
        *sql_columns("seq", "batch_id", "mmsi"),
        to_time("m").alias("report_time"),
        to_time("loaded_m").alias("loaded_until"),
        expr("loaded_m - m AS late_seconds"),
    )


def busiest_stations(reports: DataFrame, share: float = 0.005) -> DataFrame:
    """Return stations that account for more than ``share`` of a batch's rows with a non-null MMSI.

    Partial aggregation already reduces each task's output to one counter per station, so exact
    counts cost about the same as a sketch.
    """
    by_station = reports.filter("mmsi IS NOT NULL").groupBy("batch_id", "mmsi")
    station_counts = materialize(by_station.agg(expr("count(*) AS reports")))
    batch_totals = station_counts.groupBy("batch_id").agg(
        expr("sum(reports) AS batch_rows")
    )
    heavy_hitters = station_counts.join(
        broadcast_if_small(batch_totals), "batch_id"
    ).filter(f"reports > {share} * batch_rows")
    return heavy_hitters.select("batch_id", "mmsi", "batch_rows", "reports")
