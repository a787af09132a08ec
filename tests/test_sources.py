"""Tests for the ZIP archive, CSV and country sheet readers. Corrupt inputs are synthetic."""

import io
import tracemalloc
import zipfile
from collections import defaultdict
from itertools import chain
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.building import to_csv_text, make_df, make_report, collect_sorted, make_zip
from tests.comparing import assert_same_rows
from wakeline.queries.feed import validate_archives
from wakeline.sources import unzip
from wakeline.sources.archives import (
    VALIDATION_STATUSES,
    list_archives,
    assign_archive_ids,
    read_archives,
)
from wakeline.sources.countries import read_country_sheet
from wakeline.sources.csv_files import read_csv_files
from wakeline.sources.dataset import Dataset
from wakeline.sources.records import split_record


def test_read_archives_matches_csv_module(spark, folder):
    expected_statuses, expected_records = [], []
    for archive in pq.read_table(f"{folder}/report_archives.parquet").to_pylist():
        status, rows = brute_force.read_archive(archive.pop("content"))
        expected_statuses.append(
            archive
            | {"verdict": status, "records": len(rows) if status == "ok" else None}
        )
        archive_key = {"archive_id": archive["archive_id"]}
        expected_records += [
            archive_key | {"row_no": row_no} | row for row_no, row in enumerate(rows, 1)
        ]
    scan = read_archives(Dataset(spark, folder).archives())
    assert_same_rows(
        validate_archives(spark, folder).toArrow().to_pylist(), expected_statuses
    )
    assert_same_rows(scan.verdicts.toArrow().to_pylist(), expected_statuses)
    assert_same_rows(scan.records.toArrow().to_pylist(), expected_records)


def test_edge_case_archives_cover_all_validation_statuses(awkward_folder):
    contents = pq.read_table(f"{awkward_folder}/report_archives.parquet")[
        "content"
    ].to_pylist()
    assert {brute_force.read_archive(content)[0] for content in contents} == set(
        VALIDATION_STATUSES
    )


def test_archive_directory_preserves_file_name_and_record_order(spark, tmp_path):
    landing_dir = tmp_path / "odd name %41 é"
    landing_dir.mkdir()
    reports = [make_report(i, i, name=f"line\nbreak {i}") for i in range(12_000)]
    assert len(to_csv_text(reports)) > 3 * unzip.BLOCK_SIZE_CHARS
    (landing_dir / "b #1.ZIP").write_bytes(make_zip(to_csv_text(reports)))
    (landing_dir / "a+b.zip").write_bytes(make_zip(to_csv_text([make_report(7, 0)])))
    (landing_dir / "c.zip").touch()
    (landing_dir / "notes.txt").write_text("not an archive")

    scan = read_archives(assign_archive_ids(list_archives(spark, str(landing_dir))))
    scan.write_refusals(str(tmp_path / "refused"))

    assert collect_sorted(scan.records, "archive_id", "row_no", "mmsi") == [
        (1, 1, 7),
        *((2, i + 1, i) for i in range(12_000)),
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "refused"))
    assert collect_sorted(rejected_df, "archive_id", "verdict") == [(3, "unreadable")]


@pytest.mark.parametrize(
    "compression",
    [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA],
)
@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, -1])
def test_corrupt_archive_does_not_fail_task(
    tmp_path, monkeypatch, compression, zip64_from
):
    with monkeypatch.context() as patch:
        patch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
        valid_zip = make_zip(to_csv_text([make_report(1, 0)]), compression=compression)
    bit_flipped_zips = (
        valid_zip[:offset] + bytes([valid_zip[offset] ^ mask]) + valid_zip[offset + 1 :]
        for offset in range(len(valid_zip))
        for mask in (0x01, 0xFF)
    )
    path = tmp_path / "damaged.zip"
    for content in [
        *bit_flipped_zips,
        *(valid_zip[:offset] for offset in range(len(valid_zip))),
        valid_zip[9:],
    ]:
        path.write_bytes(content)
        status = brute_force.read_archive(content)[0]
        for source in ({"content": content}, {"path": path.as_uri()}):
            batch = pa.RecordBatch.from_pylist([{"archive_id": 1} | source])
            error = pa.Table.from_batches(unzip._unzip_batches([batch]))["fault"][
                -1
            ].as_py()
            assert error == (status if status in VALIDATION_STATUSES[:3] else None)


@settings(deadline=None, database=None)
@given(
    st.lists(st.text('a,"\n é', min_size=1), max_size=5),
    st.sampled_from(["\n", "\r\n"]),
)
def test_record_boundaries_match_csv_writer(names, line_end):
    csv_texts = [
        to_csv_text([{"name": name}], ["mmsi", "name"], line_end) for name in names
    ]
    records = [
        text.removeprefix(f"MMSI,Name{line_end}").removesuffix(line_end)
        for text in csv_texts
    ]
    text = line_end.join(records)
    assert (
        list(unzip._assemble_records(lambda: io.StringIO(text, newline="\n")))
        == records
    )


@pytest.mark.parametrize("ending", [[], ['1,"quoted",2\n']])
def test_unclosed_quote_uses_bounded_memory(ending):
    def iter_lines():
        return chain(['1,"stray\n'], (f"{i},plain\n" for i in range(100_000)), ending)

    tracemalloc.start()
    try:
        assert list(unzip._assemble_records(iter_lines)) == ['1,"stray']
        assert tracemalloc.get_traced_memory()[1] < 1 << 20
    finally:
        tracemalloc.stop()


def test_split_record_handles_quoting(spark):
    cases = {
        'a"b,"c,""d""",,""': ['a"b', 'c,"d"', "", ""],
        ' "a,b" ': [' "a', 'b" '],
        '"' + '""x' * 50_000 + '"': ['"x' * 50_000],
        'a,"open': None,
        '"closed"early,a': None,
    }
    fields_df = make_df(spark, zip(cases), "record string").select(
        split_record("record")
    )
    assert [row[0] for row in fields_df.collect()] == list(cases.values())


def test_csv_files_are_read_line_by_line_across_input_splits(spark, folder, tmp_path):
    lines_by_file = defaultdict(list)
    for row in (
        pq.read_table(f"{folder}/report_lines.parquet").sort_by("line_id").to_pylist()
    ):
        lines_by_file[row["file_name"]].append(row["line"])
    (tmp_path / "in").mkdir()
    expected, malformed_lines = [], []
    for file_index, lines in enumerate(lines_by_file.values()):
        (tmp_path / "in" / f"{file_index}.csv").write_text(
            "\r\n".join(lines), "utf-8-sig", newline=""
        )
        rows = [
            {"path": f"{file_index}.csv"} | row for row in brute_force.read_lines(lines)
        ]
        expected += rows
        malformed_lines += [
            (row["problem"], lines[row["line_no"] - 1])
            for row in rows
            if row["problem"]
        ]

    spark.conf.set("spark.sql.files.maxPartitionBytes", len(expected) * 10)
    try:
        result_df = read_csv_files(
            spark, str(tmp_path / "in"), quarantine=str(tmp_path / "broken")
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

    actual = [
        row | {"path": Path(row["path"]).name}
        for row in result_df.toArrow().to_pylist()
    ]
    assert_same_rows(actual, expected)
    quarantined_df = spark.read.parquet(str(tmp_path / "broken"))
    assert collect_sorted(quarantined_df, "problem", "line") == sorted(malformed_lines)


def test_read_country_sheet_from_csv(spark, tmp_path):
    path = tmp_path / "countries.csv"
    path.write_text(
        'Allocated to,Digit\n"Norland, Union of",219\nSee note,*\nOther,219\n'
    )
    assert collect_sorted(read_country_sheet(spark, str(path))) == [
        (1, 219, "Norland, Union of"),
        (2, None, "See note"),
        (3, 219, "Other"),
    ]
    path.write_text("Code,Allocated to\n219,Norland\n")
    with pytest.raises(ValueError, match='no column "Digit"'):
        read_country_sheet(spark, str(path))
