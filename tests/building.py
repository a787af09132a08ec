"""Test data builders. All vessels, places and countries in the tests are fictional."""

import csv
import io
import zipfile
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wakeline.schema import COUNTRY_SHEET_SCHEMA, REPORT_FIELDS, REPORT_SCHEMA
from wakeline.sources.dataset import FILE_SCHEMAS

EPOCH = datetime(1970, 1, 1)
MIDNIGHT_SECONDS = int((datetime(2024, 3, 31) - EPOCH).total_seconds())
HEADERS = {field.name: field.header for field in REPORT_FIELDS}

_POINT_FIELDS = [("x", pa.float64()), ("y", pa.float64())]
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<struct<x:double,y:double>>": pa.list_(pa.struct(_POINT_FIELDS)),
    "array<struct<x:double,y:double,m:double>>": pa.list_(
        pa.struct([*_POINT_FIELDS, ("m", pa.float64())])
    ),
}


def to_datetime(seconds: int) -> datetime:
    return EPOCH + timedelta(seconds=seconds)


def format_day_first(seconds: int) -> str:
    return to_datetime(seconds).strftime("%d/%m/%Y %H:%M:%S")


def make_report(
    mmsi: int | None, seconds: int, latitude=55.0, longitude=12.0, **fields
) -> dict:
    """Build a raw report timestamped ``seconds`` after midnight on the day European DST starts."""
    base_fields = {
        "batch_id": 1,
        "mmsi": mmsi,
        "report_time": format_day_first(MIDNIGHT_SECONDS + seconds),
    }
    return base_fields | {"latitude": latitude, "longitude": longitude} | fields


def make_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    columns = dict(column.split() for column in schema.split(", "))
    rows = [row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows]
    return pa.Table.from_pylist(
        rows, pa.schema({n: _ARROW_TYPES[t] for n, t in columns.items()})
    )


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def feed(spark: SparkSession, reports: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of raw reports, assigning ``seq`` in input order."""
    return make_df(
        spark, ({"seq": seq} | row for seq, row in enumerate(reports, 1)), REPORT_SCHEMA
    )


def country_sheet(spark: SparkSession, *rows: tuple[int, str]) -> DataFrame:
    return make_df(
        spark, ((row_no, *row) for row_no, row in enumerate(rows)), COUNTRY_SHEET_SCHEMA
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def write_dataset(folder: Path, **tables: list) -> str:
    """Write a Parquet dataset to ``folder``. Omitted tables are written empty."""
    for name, schema in (
        FILE_SCHEMAS | {"country_codes": COUNTRY_SHEET_SCHEMA}
    ).items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def to_csv_text(
    reports: Iterable[dict],
    columns: Sequence[str] = tuple(HEADERS),
    line_terminator: str = "\r\n",
) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator)
    writer.writerow(HEADERS.get(name, name) for name in columns)
    writer.writerows([row.get(name) for name in columns] for row in reports)
    return buffer.getvalue()


def make_zip(*members: str | bytes, compression: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for index, member in enumerate(members):
            archive.writestr(f"member{index}.csv", member)
    return buffer.getvalue()
