"""Clean raw reports: normalise nulls, apply validation rules and deduplicate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, struct

from wakeline.functions import sql_columns
from wakeline.functions.times import parse_time
from wakeline.functions.values import missing_to_null_sql
from wakeline.operators.distribution import (
    repartition_by_row_count,
    with_bloom_filter_match,
)
from wakeline.schema import (
    ARRIVAL_ORDER_COLUMNS,
    FIELD_NAMES,
    FIELD_TYPES,
    REPORT_FIELDS,
)
from wakeline.storage.workspace import materialize

# Receivers use a latitude of 91 as the sentinel for "position not available".
MAX_LATITUDE = 90

# Validation predicates for position and timestamps. Both expect normalised, parsed reports.
HAS_VALID_LATITUDE = f"latitude <= {MAX_LATITUDE}"
HAS_VALID_TIMES = "parsed_time IS NOT NULL AND (eta IS NULL OR parsed_eta IS NOT NULL)"

_REJECTION_REASON = f"""
    CASE WHEN nanvl(latitude, NULL) IS NULL THEN 'no_latitude'
         WHEN latitude > {MAX_LATITUDE} THEN 'latitude_above_90'
         WHEN mmsi IS NULL THEN 'no_mmsi'
         WHEN {missing_to_null_sql("report_time")} IS NULL THEN 'no_time'
         WHEN parsed_time IS NULL THEN 'bad_time'
         WHEN {missing_to_null_sql("eta")} IS NOT NULL AND parsed_eta IS NULL THEN 'bad_eta'
    END"""

DIGEST_COLUMNS = ("digest_high", "digest_low")


def normalize_columns(reports: DataFrame) -> DataFrame:
    """Rename CSV header columns to schema field names, for reports loaded by another reader."""
    header_to_name = {field.header: field.name for field in REPORT_FIELDS}
    return reports.toDF(
        *(header_to_name.get(column, column) for column in reports.columns)
    )


def normalize_nulls(reports: DataFrame) -> DataFrame:
    """Replace NaN and all missing-value placeholders in the report fields with null."""
    # Don't alias columns that cannot change. Under a union, Spark would keep such an alias in
    # only one branch, which prevents the branches from reusing the same shuffle.
    null_exprs = {
        name: f"{missing_to_null_sql(name, data_type)} AS {name}"
        for name, data_type in FIELD_TYPES.items()
        if data_type != "bigint"
    }
    return reports.selectExpr(*(null_exprs.get(name, name) for name in reports.columns))


def filter_latitude(reports: DataFrame) -> DataFrame:
    """Keep reports with a latitude of at most 90. No other position checks are applied."""
    return reports.filter(HAS_VALID_LATITUDE)


def dedup_reports(reports: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate normalised reports within each batch, keeping the lowest ``seq``.

    Duplicates match on every column except ``seq``. If ``fields`` is given, the remaining fields
    are compared by digest and dropped, which makes the shuffle several times smaller.
    """
    if fields is None:
        # Duplicates are rare, so map-side aggregation would hold a whole file split in memory.
        repartitioned = repartition_by_row_count(reports, "mmsi", "report_time")
        grouped = repartitioned.groupBy(
            *(name for name in reports.columns if name != "seq")
        )
    else:
        grouped = with_digest(reports).groupBy(*DIGEST_COLUMNS, "batch_id", *fields)
    return grouped.agg(expr("min(seq) AS seq")).drop(*DIGEST_COLUMNS)


def with_digest(
    reports: DataFrame,
    columns: Sequence[str] = FIELD_NAMES,
    output_columns: Sequence[str] = DIGEST_COLUMNS,
) -> DataFrame:
    """Add a 128-bit hash of ``columns`` to normalised reports, as two 64-bit columns."""
    types = dict(reports.dtypes)
    # xxhash64 skips nulls, so replace them with sentinels that never occur in normalised reports.
    string_exprs = [
        f"coalesce({name}, '')" for name in columns if types[name] == "string"
    ]
    double_exprs = [
        f"coalesce({name}, double('NaN'))"
        for name in columns
        if types[name] == "double"
    ]
    other_exprs = [
        f"{name}, {name} IS NULL"
        for name in columns
        if types[name] not in ("string", "double")
    ]
    with_arrays = reports.selectExpr(
        "*",
        f"array({', '.join(string_exprs)}) AS _texts",
        f"array({', '.join(double_exprs)}) AS _numbers",
    )
    hash_inputs = ["_texts", "_numbers", *other_exprs]
    return with_arrays.selectExpr(
        "* EXCEPT (_texts, _numbers)",
        f"xxhash64({', '.join(hash_inputs)}) AS {output_columns[0]}",
        f"xxhash64({', '.join(reversed(hash_inputs))}) AS {output_columns[1]}",
    )


def with_parsed_times(reports: DataFrame) -> DataFrame:
    """Add ``parsed_time`` and ``parsed_eta``, null where the string is not a valid timestamp."""
    times = struct(
        parse_time("report_time").alias("parsed_time"),
        parse_time("eta").alias("parsed_eta"),
    )
    # Using a generator stops Spark from duplicating the parse expression in downstream filters.
    return reports.select("*", inline(array(times)))


def parse_timestamps(reports: DataFrame) -> DataFrame:
    """Parse ``report_time`` and ``eta`` in normalised reports; drop rows if either is invalid."""
    valid = with_parsed_times(reports).filter(HAS_VALID_TIMES)
    parsed_exprs = {
        "report_time": "parsed_time AS report_time",
        "eta": "parsed_eta AS eta",
    }
    return valid.selectExpr(*(parsed_exprs.get(name, name) for name in reports.columns))


def get_valid_reports(reports: DataFrame) -> DataFrame:
    """Return the valid raw reports, normalised and with parsed timestamps, including duplicates.

    This needs no shuffle, so it suits any job whose result is unaffected by duplicates.
    """
    return parse_timestamps(_normalize_identified_reports(reports))


def get_valid_reports_with_digest(reports: DataFrame) -> DataFrame:
    """Return the valid reports with digest columns, so they can be deduplicated after filtering."""
    return parse_timestamps(with_digest(_normalize_identified_reports(reports)))


def clean_reports(reports: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Return the valid reports, deduplicated within each batch by keeping the first occurrence.

    If ``fields`` is given, return only those plus ``seq``, ``batch_id``, ``mmsi``, ``report_time``
    and ``eta``. Deduplication always compares all fields, using the unparsed timestamp strings.
    """
    if fields is not None:
        fields = list(dict.fromkeys(["mmsi", "report_time", "eta", *fields]))
    cleaned = parse_timestamps(
        dedup_reports(_normalize_identified_reports(reports), fields)
    )
    output_columns = set(cleaned.columns)
    return cleaned.selectExpr(
        *(name for name in reports.columns if name in output_columns)
    )


def get_invalid_reports(reports: DataFrame) -> DataFrame:
    """Return the raw reports that fail validation, with the first failed rule as ``reason``."""
    invalid = _with_rejection_reason(reports).filter("reason IS NOT NULL")
    return invalid.selectExpr("*", "bigint(NULL) AS kept_seq")


def get_removed_reports(reports: DataFrame) -> DataFrame:
    """Return raw reports removed by cleaning, with ``reason`` and, for duplicates, ``kept_seq``."""
    duplicate_map = materialize(
        _map_duplicates_to_originals(_normalize_identified_reports(reports))
    )
    # Most reports are clean, so pre-filter to keep their raw fields out of the shuffle.
    flagged = with_bloom_filter_match(
        _with_rejection_reason(reports), duplicate_map, ARRIVAL_ORDER_COLUMNS
    )
    candidates = flagged.filter("reason IS NOT NULL OR may_match")
    joined = candidates.join(
        duplicate_map.hint("merge"), list(ARRIVAL_ORDER_COLUMNS), "left"
    )
    return joined.filter("reason IS NOT NULL OR kept_seq IS NOT NULL").selectExpr(
        *ARRIVAL_ORDER_COLUMNS,
        *FIELD_NAMES,
        "coalesce(reason, 'duplicate') AS reason",
        "if(reason IS NULL, kept_seq, NULL) AS kept_seq",
    )


def _normalize_identified_reports(reports: DataFrame) -> DataFrame:
    return normalize_nulls(filter_latitude(reports).filter("mmsi IS NOT NULL"))


def _with_rejection_reason(reports: DataFrame) -> DataFrame:
    return with_parsed_times(reports).selectExpr(
        *reports.columns, f"{_REJECTION_REASON} AS reason"
    )


def _map_duplicates_to_originals(reports: DataFrame) -> DataFrame:
    """Return each duplicate's ``batch_id`` and ``seq``, with its original's as ``kept_seq``."""
    digests = materialize(
        with_digest(reports).selectExpr(*ARRIVAL_ORDER_COLUMNS, *DIGEST_COLUMNS)
    )
    dedup_keys = [*DIGEST_COLUMNS, "batch_id"]
    groups = digests.groupBy(*dedup_keys).agg(
        *sql_columns("min(seq) AS kept_seq", "count(*) AS copies")
    )
    duplicate_groups = materialize(groups.filter("copies > 1").drop("copies"))
    candidates = with_bloom_filter_match(digests, duplicate_groups, dedup_keys).filter(
        "may_match"
    )
    duplicates = candidates.join(duplicate_groups.hint("merge"), dedup_keys).filter(
        "seq > kept_seq"
    )
    return duplicates.select(*ARRIVAL_ORDER_COLUMNS, "kept_seq")
