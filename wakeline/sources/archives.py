"""List, validate and read ZIP archives of CSV reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from wakeline.functions.times import parse_time
from wakeline.operators.distribution import (
    broadcast_if_small,
    repartition_for_parallelism,
)
from wakeline.operators.sequences import with_sequential_ids
from wakeline.schema import FIELD_NAMES
from wakeline.sources.records import parse_records, with_header_layout
from wakeline.sources.unzip import unzip_archives
from wakeline.storage.files import list_input_files
from wakeline.storage.workspace import Scratch, materialize

LISTING_OPTIONS = {"pathGlobFilter": "*.[zZ][iI][pP]", "recursiveFileLookup": "true"}

# In order of precedence: an archive gets the first status that applies.
VALIDATION_STATUSES = (
    "unreadable",
    "member_count",
    "bad_encoding",
    "bad_header",
    "bad_record",
    "bad_number",
    "no_mmsi",
    "bad_time",
    "ok",
)


@dataclass(frozen=True)
class ArchiveScan:
    """Parsed records and validation results for a set of archives.

    ``records`` contains ``archive_id``, ``row_no``, the report fields and ``extras`` for every
    record in the valid archives. ``verdicts`` matches the output of :func:`validate_archives`.
    """

    records: DataFrame
    verdicts: DataFrame

    def write_refusals(self, path: str) -> None:
        """Append rejected archives and their validation status to the Parquet table at ``path``."""
        self.verdicts.filter("verdict != 'ok'").drop("records").write.mode(
            "append"
        ).parquet(path)


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path``, ``bytes`` and ``modified`` of each ZIP file at a file, folder or glob path.

    File contents are not read. Spark's scan skips zero-byte files, so these come from its file
    listing instead and have a null modification time.
    """
    files_df = spark.read.format("binaryFile").load(path, **LISTING_OPTIONS)
    # Normalize URIs without a host: the listing uses scheme:///path, the scan uses scheme:/path.
    normalize_uri = r"regexp_replace({}, r'^(\w+):///', '$1:/') AS path".format
    metadata_df = files_df.selectExpr(
        normalize_uri("_metadata.file_path"),
        "length AS bytes",
        "unix_millis(modificationTime) AS modified",
    )
    paths_df = list_input_files(files_df).selectExpr(normalize_uri("value"))
    return paths_df.join(metadata_df, "path", "left").fillna(0, ["bytes"])


def assign_archive_ids(paths_df: DataFrame, id_offset: int = 0) -> DataFrame:
    """Add a sequential ``archive_id`` in path order, so date-stamped files load chronologically."""
    return with_sequential_ids(paths_df, "archive_id", order=["path"], above=id_offset)


def validate_archives(archives_df: DataFrame) -> DataFrame:
    """Add each archive's validation status (``verdict``) and, if valid, its ``records`` count.

    The input must have ``archive_id`` and either a ``path`` or a ``content`` column.
    """
    return _summarize_validation(archives_df, _parse_and_validate_records(archives_df))


def read_archives(
    archives_df: DataFrame, scratch: Scratch | None = None
) -> ArchiveScan:
    """Extract and validate the archives in one pass, keeping only records from valid archives."""
    materialize_fn = scratch.materialize if scratch else materialize
    validated_df = materialize_fn(_parse_and_validate_records(archives_df))
    statuses_df = materialize_fn(_summarize_validation(archives_df, validated_df))
    rejected_df = statuses_df.filter("verdict != 'ok'").select("archive_id")
    records_df = validated_df.filter("row_no IS NOT NULL").drop("fault")
    return ArchiveScan(
        records_df.join(broadcast_if_small(rejected_df), "archive_id", "anti"),
        statuses_df,
    )


def _parse_and_validate_records(archives_df: DataFrame) -> DataFrame:
    """Return typed records with any error in ``fault``. An empty block yields a null ``row_no``."""
    archives_df = (
        repartition_for_parallelism(archives_df, "archive_id")
        if "content" in archives_df.columns
        else repartition_for_parallelism(archives_df)
    )
    # A single task decompresses each archive, so rebalance to parallelize the far costlier parsing.
    blocks_df = with_header_layout(
        unzip_archives(archives_df).hint("rebalance", "archive_id", "rows_before")
    )
    raw_records_df = blocks_df.selectExpr(
        "archive_id",
        "rows_before",
        "layout",
        "fault",
        "posexplode_outer(records) AS (at, record)",
    )
    has_valid_latitude = expr("latitude <= 90")
    has_invalid_eta = expr("eta IS NOT NULL") & parse_time("eta").isNull()
    validation_error = (
        when(expr("fault IS NOT NULL"), expr("fault"))
        .when(expr("record IS NULL"), expr("nullif(problem, 'bad_record')"))
        .when(expr("problem IS NOT NULL"), expr("problem"))
        .when(has_valid_latitude & expr("mmsi IS NULL"), "no_mmsi")
        .when(
            has_valid_latitude & (parse_time("report_time").isNull() | has_invalid_eta),
            "bad_time",
        )
    )
    validated_df = parse_records(raw_records_df).withColumn("fault", validation_error)
    return validated_df.selectExpr(
        "archive_id", "rows_before + at + 1 AS row_no", *FIELD_NAMES, "extras", "fault"
    )


def _summarize_validation(archives_df: DataFrame, validated_df: DataFrame) -> DataFrame:
    statuses_sql = (
        "array(" + ", ".join(f"'{status}'" for status in VALIDATION_STATUSES) + ")"
    )
    status_rank_df = validated_df.groupBy("archive_id").agg(
        expr(f"min(array_position({statuses_sql}, coalesce(fault, 'ok'))) AS worst"),
        expr("count(row_no) AS records"),
    )
    statuses_df = status_rank_df.withColumn(
        "verdict", expr(f"element_at({statuses_sql}, int(worst))")
    )
    summary_df = statuses_df.selectExpr(
        "archive_id", "verdict", "if(verdict = 'ok', records, NULL) AS records"
    )
    return archives_df.drop("content").join(summary_df, "archive_id")
