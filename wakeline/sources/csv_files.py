"""Read uncompressed CSV reports line by line, so a malformed line cannot corrupt the next one."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions import sql_columns
from wakeline.operators.distribution import broadcast_if_small
from wakeline.operators.sequences import window_clause
from wakeline.schema import FIELD_NAMES
from wakeline.sources.records import parse_records, with_header_layout
from wakeline.storage.workspace import materialize

_SPLIT_KEYS = ["path", "split"]


def read_csv_files(
    spark: SparkSession, path: str, quarantine: str | None = None
) -> DataFrame:
    """Read typed reports from a CSV file or folder, mapping columns by each file's header.

    Returns ``path``, ``line_no`` (the header is line 1), ``problem`` and the report fields, which
    are null for malformed lines. If ``quarantine`` is set, malformed lines and their raw text are
    also appended to the Parquet table at that path. Large files are read in parallel, without
    sorting their lines.
    """
    # IDs increase within each split. Materialize them so both downstream uses see the same values.
    lines_df = materialize(
        spark.read.text(path, recursiveFileLookup=True).selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS id",
            "value AS record",
        )
    )
    splits_df = broadcast_if_small(
        materialize(with_header_layout(_get_split_metadata(lines_df)))
    )
    numbered_df = lines_df.join(splits_df, _SPLIT_KEYS).selectExpr(
        "path", "id + shift AS line_no", "layout", "record"
    )
    parsed_df = parse_records(
        numbered_df.filter("line_no > 1 AND record != ''")
    ).selectExpr(
        "path",
        "line_no",
        "problem",
        *FIELD_NAMES,
        "nvl2(problem, record, NULL) AS line",
    )
    if quarantine:
        parsed_df = materialize(parsed_df)
        malformed_df = parsed_df.filter("problem IS NOT NULL").select(
            "path", "line_no", "problem", "line"
        )
        malformed_df.write.mode("append").parquet(quarantine)
    return parsed_df.drop("line")


def _get_split_metadata(lines_df: DataFrame) -> DataFrame:
    """Return each split's file ``header`` and the offset (``shift``) from IDs to line numbers."""
    splits_df = lines_df.groupBy(*_SPLIT_KEYS).agg(
        *sql_columns(
            "count(*) AS lines",
            "max(id) AS last_id",
            "min_by(record, id) AS first_line",
        )
    )
    file_window = window_clause(["path"], ["split"])
    return splits_df.selectExpr(
        *_SPLIT_KEYS,
        f"sum(lines) {file_window} - last_id AS shift",
        f"first(first_line) {file_window} AS header",
    )
