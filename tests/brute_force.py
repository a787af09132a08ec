"""Sequential reference implementations used to verify the library's distributed operators."""

import csv
import io
import math
import re
import zipfile
from collections import defaultdict
from datetime import datetime

from tests.building import EPOCH, HEADERS
from wakeline.functions.values import MISSING_TOKENS
from wakeline.operators.messages import MESSAGE_FIELDS
from wakeline.schema import FIELD_TYPES

_NUMERIC_PARSERS = {
    "double": (r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", float),
    "bigint": (r"[0-9]{1,18}", int),
}


class ValidationError(Exception):
    """Raised when an archive or line fails validation. The message is the error code."""


def parse_time(text: str | None) -> datetime | None:
    match = re.fullmatch(
        r"(\d\d?)/(\d\d?)/(\d{4}) (\d\d?):(\d\d?):(\d\d?)", text or "", re.ASCII
    )
    try:
        day, month, year, *time_parts = map(int, match.groups())
        return datetime(year, month, day, *time_parts)
    except (AttributeError, ValueError):
        return None


def distance_m(lat_a: float, lon_a: float, lat_b: float, lon_b: float) -> float:
    delta_lat = math.radians(lat_b - lat_a)
    delta_lon = math.radians(lon_b - lon_a)
    cos_product = math.cos(math.radians(lat_a)) * math.cos(math.radians(lat_b))
    haversine = (
        math.sin(delta_lat / 2) ** 2 + cos_product * math.sin(delta_lon / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(min(haversine, 1)))


def read_archive(content: bytes | None) -> tuple[str, list[dict]]:
    """Return an archive's validation status and its records, which are empty unless it is ok."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = [archive.read(member) for member in archive.infolist()]
    except Exception:
        return "unreadable", []
    if len(members) != 1:
        return "member_count", []
    try:
        records = _parse_records(
            io.StringIO(members[0].decode("utf-8-sig"), newline="")
        )
    except UnicodeDecodeError:
        return "bad_encoding", []
    except ValidationError as error:
        return str(error), []
    positioned_rows = [
        row for row in records if row["latitude"] is not None and row["latitude"] <= 90
    ]
    if any(row["mmsi"] is None for row in positioned_rows):
        return "no_mmsi", []
    if not all(
        parse_time(r["report_time"]) and (not r["eta"] or parse_time(r["eta"]))
        for r in positioned_rows
    ):
        return "bad_time", []
    return "ok", records


def read_lines(lines: list[str]) -> list[dict]:
    """Parse the lines of an uncompressed CSV file into rows, recording any validation errors."""
    rows = []
    for line_no, line in enumerate(lines[1:], 2):
        try:
            (row,) = _parse_records([lines[0] or ",", line or ","])
            row["problem"] = None
        except ValidationError as error:
            row = {"problem": str(error)}
        if line:
            rows.append(
                {"line_no": line_no}
                | {name: row.get(name) for name in ["problem", *HEADERS]}
            )
    return rows


def load_records(
    records: list[dict], vessels: dict, trajectories: dict
) -> tuple[int, list, int]:
    """Load one archive's records, updating ``vessels`` and ``trajectories`` in place.

    Return the number of new vessels, the distinct messages and the number of appended vertices.
    """
    positioned_rows = [
        row for row in records if row["latitude"] is not None and row["latitude"] <= 90
    ]
    rows_by_vessel = defaultdict(list)
    messages = set()
    new_vessel_count = 0
    vertex_count = 0
    for row in {tuple(row.values()): row for row in positioned_rows}.values():
        heading = row["heading"]
        row = row | {name: parse_time(row[name]) for name in ("report_time", "eta")}
        row["heading"] = (
            int(heading) if heading is not None and abs(heading) < 2**31 else None
        )
        rows_by_vessel[row["mmsi"]].append(row)
        messages.add(tuple(row[name] for name in MESSAGE_FIELDS))
    for mmsi, rows in rows_by_vessel.items():
        if mmsi not in vessels:
            new_vessel_count += 1
            vessels[mmsi] = {
                name: next((row[name] for row in rows if row[name] is not None), None)
                for name in ("name", "ship_type")
            }
        new_vertices = [
            {
                "x": row["longitude"],
                "y": row["latitude"],
                "m": (row["report_time"] - EPOCH).total_seconds(),
            }
            for row in sorted(rows, key=lambda row: row["report_time"])
            if row["longitude"] is not None
        ]
        trajectory = trajectories.get(mmsi) or []
        if (
            trajectory
            and new_vertices
            and (trajectory[-1]["x"], trajectory[-1]["y"])
            == (new_vertices[0]["x"], new_vertices[0]["y"])
        ):
            del new_vertices[0]
        trajectories[mmsi] = trajectory + new_vertices
        vertex_count += len(new_vertices)
    return new_vessel_count, list(messages), vertex_count


def _parse_records(lines) -> list[dict]:
    reader = filter(None, csv.reader(lines, strict=True))
    try:
        header = next(reader, [])
    except csv.Error:
        header = []
    if any(header.count(required_column) != 1 for required_column in HEADERS.values()):
        raise ValidationError("bad_header")
    try:
        records = list(reader)
    except csv.Error as error:
        raise ValidationError("bad_record") from error
    if any(len(record) != len(header) for record in records):
        raise ValidationError("bad_record")
    rows = []
    for record in records:
        cells = [None if cell in MISSING_TOKENS else cell for cell in record]
        row = {
            name: _parse_cell(cells[header.index(HEADERS[name])], FIELD_TYPES[name])
            for name in HEADERS
        }
        extras = tuple(
            cell
            for column, cell in zip(header, cells)
            if column not in HEADERS.values()
        )
        rows.append(row | {"extras": extras})
    return rows


def _parse_cell(cell: str | None, data_type: str) -> object:
    if cell is None or data_type not in _NUMERIC_PARSERS:
        return cell
    pattern, convert = _NUMERIC_PARSERS[data_type]
    if not re.fullmatch(pattern, cell):
        raise ValidationError("bad_number")
    return convert(cell)
