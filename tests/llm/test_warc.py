"""Tests for WARC archives: lossless round trips, third-party files and corrupt input."""

import gzip
from collections import defaultdict
from datetime import UTC, datetime
from hashlib import sha256
from random import Random

import pytest

from tests.building import make_df, collect_sorted
from tests.llm.corpus import PAGE_SCHEMA, prose, with_conflicting_columns
from wakeline.llm import warc

LONG_TEXT = prose(Random(1), 30_000, "zh")
PAYLOADS = [
    None,
    "",
    "é" * 49 + "x",
    "é" * 49 + "x",
    "é" * 50,
    "é" * 50,
    LONG_TEXT,
    LONG_TEXT,
    LONG_TEXT,
]
PAYLOADS += ["\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"]
REVISITS = {5: 4, 7: 6, 8: 6}
PAGE_ID = f"bigint(headers['{warc.PAGE_ID_FIELD}'])"
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-RECORD-ID: <urn:x:1>\r\n"
    b"Content-Type: text/plain;\r\n charset=ascii\r\ncontent-length: 5\r\n\r\nhello\r\n\r\n"
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    urls = [None, "http://a.example/é\r\nWARC-Type: metadata", "http://a.example/"]
    rows = [(n, urls[n % 3], payload) for n, payload in enumerate(PAYLOADS)]
    pages = make_df(spark, [*rows, rows[4], (None, None, "x")], PAGE_SCHEMA)
    pages = with_conflicting_columns(pages, "digest", "payload")
    captured_at = datetime(2024, 3, 31, tzinfo=UTC)
    output_dir = tmp_path_factory.mktemp("web archive")
    records = warc.build_page_records(pages, captured_at, chunk_bytes=7_001)
    warc.write_archives(records, str(output_dir), archive_bytes=200_000)
    return output_dir


def read(spark, archive_dir, chunk_bytes=10_000):
    return warc.read_archives(warc.list_archives(spark, str(archive_dir)), chunk_bytes)


def test_chunks_reconstruct_payloads_with_cumulative_digests(spark, folder):
    chunks = read(spark, folder).selectExpr(
        PAGE_ID, "chunk_no", "data", "digest", "fault"
    )
    payloads = defaultdict(bytes)
    for page_id, chunk_no, data, digest, error in collect_sorted(chunks):
        assert len(payloads[page_id]) == 10_000 * chunk_no and error is None
        payloads[page_id] += data
        assert digest == sha256(payloads[page_id]).hexdigest()
    assert payloads == {
        n: b"" if n in REVISITS else (payload or "").encode()
        for n, payload in enumerate(PAYLOADS)
    }


def test_revisits_resolve_to_original_record(spark, folder):
    index = warc.build_record_index(read(spark, folder)).selectExpr(
        PAGE_ID,
        "payload_bytes",
        "payload_digest",
        PAGE_ID.replace("headers", "original"),
    )
    encoded = ((payload or "").encode() for payload in PAYLOADS)
    assert collect_sorted(index) == [
        (n, len(data), sha256(data).hexdigest(), REVISITS.get(n))
        for n, data in enumerate(encoded)
    ]


def test_written_files_conform_to_warc_format(folder):
    assert len(list(folder.iterdir())) > 1
    remaining = b"".join(
        gzip.decompress(path.read_bytes()) for path in folder.iterdir()
    )
    n_records = 0
    while remaining:
        header, remaining = remaining.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert version == "WARC/1.1" and fields["WARC-Type"] in ("response", "revisit")
        assert fields["WARC-Date"] == "2024-03-31T00:00:00Z"
        assert (
            remaining.startswith(b"HTTP/1.1 200")
            and remaining[length : length + 4] == b"\r\n\r\n"
        )
        remaining = remaining[length + 4 :]
        n_records = n_records + 1
    assert n_records == len(PAYLOADS)


def test_rewrite_round_trips_and_rejects_missing_chunks(spark, folder, tmp_path):
    chunks = read(spark, folder, chunk_bytes=999)
    warc.write_archives(chunks.union(chunks), str(tmp_path / "copy"))
    columns = ("record_id", "chunk_no", "digest", "http_header", "headers")
    copied_df = read(spark, tmp_path / "copy")
    assert collect_sorted(copied_df, *columns) == collect_sorted(
        read(spark, folder), *columns
    )
    with pytest.raises(Exception, match="lacks some of its chunks"):
        warc.write_archives(chunks.filter("chunk_no != 3"), str(tmp_path / "holed"))


def test_reads_third_party_records_and_flags_corrupt_archives(spark, tmp_path):
    # Synthetic files that are deliberately corrupted.
    (tmp_path / "a.warc").write_bytes(THIRD_PARTY_WARC + THIRD_PARTY_WARC[:-6])
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_WARC)[:40])
    (tmp_path / "c.warc").write_bytes(b"<html>")
    chunks = read(spark, tmp_path)
    (record,) = chunks.filter("fault IS NULL").collect()
    assert (record.record_id, record.data, record.is_last) == (
        "<urn:x:1>",
        b"hello",
        True,
    )
    assert record.headers["Content-Type"] == "text/plain; charset=ascii"
    assert chunks.filter("fault IS NOT NULL").select("path").distinct().count() == 3
