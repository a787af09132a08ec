"""Reader and writer for WARC archives (ISO 28500), represented as a DataFrame of chunks.

A record is one or more rows of ``record_id``, ``chunk_no`` and ``data``. Each row also carries the
record's WARC ``headers``, its ``http_header`` and its ``payload_bytes``. The reader and writer
stream chunk by chunk, so a record can exceed a task's memory or Spark's maximum value size.

Tasks open archives through PyArrow, which needs its own access to the directory.
"""

import gzip
import hashlib
import io
import math
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    regexp_replace,
    replace,
    sha2,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.llm.arrays import map_batches, split_batches
from wakeline.llm.tables import deduplicate_by_id, total_bytes
from wakeline.operators.distribution import (
    broadcast_if_small,
    repartition_for_parallelism,
)
from wakeline.sources.unzip import resolve_arrow_path
from wakeline.storage.files import FileSystem
from wakeline.storage.workspace import Scratch, materialize

CHUNK_BYTES = 1 << 20
PAGE_ID_FIELD = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MAX_HEADER_BYTES = 1 << 24
# Field names are case-insensitive, but these parts are conventionally uppercase.
_ACRONYMS = {"WARC", "ID", "URI", "IP"}
_CORRUPTION_ERRORS = (gzip.BadGzipFile, zlib.error, EOFError, ValueError)
_CHUNK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_header": pa.binary(),
        "payload_bytes": pa.int64(),
        "data": pa.binary(),
        "digest": pa.string(),
        "is_last": pa.bool_(),
        "fault": pa.string(),
    }
)


def build_page_records(
    pages: DataFrame,
    capture_time: datetime | None = None,
    min_revisit_bytes: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build one chunked record per page, with ``html`` as the payload, dated ``capture_time`` or now.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    ``page_id`` becomes a response record, and the rest become revisit records that reference it and
    have no payload. Null HTML is treated as empty, long pages span multiple chunks, and a null URL
    becomes ``about:blank``. Rows with a null ID are dropped, rows are deduplicated by ID, and other
    columns are ignored.
    """
    record_key = concat_ws(" ", "page_id", "url", xxhash64("html"))
    records = deduplicate_by_id(pages, "page_id", "html", "url").select(
        "page_id",
        _format_record_id(F.md5(record_key)).alias("record_id"),
        _escape_newlines(coalesce("url", lit("about:blank"))).alias("uri"),
        F.expr("binary(coalesce(html, '')) AS payload"),
    )
    records = records.withColumn("digest", sha2("payload", 256))
    revisits = _find_revisits(records.where(length("payload") >= min_revisit_bytes))
    warc_date = (
        (capture_time or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    header_exprs = {
        "WARC-Type": "if(original IS NULL, 'response', 'revisit')",
        "WARC-Date": f"'{warc_date}'",
        "WARC-Target-URI": "uri",
        "WARC-Payload-Digest": "'sha256:' || digest",
        "WARC-Refers-To": "original.record_id",
        "WARC-Refers-To-Target-URI": "original.uri",
        "WARC-Profile": f"if(original IS NULL, NULL, '{REVISIT_PROFILE}')",
        PAGE_ID_FIELD: "string(page_id)",
        "Content-Type": "'application/http; msgtype=response'",
    }
    map_args = ", ".join(f"'{name}', {expr}" for name, expr in header_exprs.items())
    with_headers = records.join(
        broadcast_if_small(revisits), "page_id", "left"
    ).selectExpr(
        "record_id",
        f"map_filter(map({map_args}), (name, value) -> value IS NOT NULL) AS headers",
        r"""binary('HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n'
            || 'Content-Length: ' || length(payload) || '\r\n\r\n') AS http_header""",
        "if(original IS NULL, payload, binary('')) AS payload",
    )
    offsets_expr = f"sequence(0, greatest(length(payload) - 1, 0), {chunk_bytes})"
    chunks_expr = (
        f"transform({offsets_expr}, at -> substring(payload, at + 1, {chunk_bytes}))"
    )
    with_size = with_headers.withColumn("payload_bytes", length("payload").cast("long"))
    return with_size.selectExpr(
        "*", f"posexplode({chunks_expr}) AS (chunk_no, data)"
    ).drop("payload")


def write_archives(
    chunks: DataFrame, output_dir: str, archive_bytes: int = 1 << 25
) -> DataFrame:
    """Write records to new ``.warc.gz`` files in ``output_dir``; return ``path`` and ``records``.

    Each archive holds about ``archive_bytes`` of payload, with one gzip member per record. Files
    are written under a temporary name and renamed when complete, and a retried task overwrites its
    own file. Duplicate chunks are written once, and a missing chunk fails the job.
    """
    fs = FileSystem(chunks.sparkSession, output_dir)
    fs.make_folder(output_dir)
    prefix = f"{fs.uri(output_dir).rstrip('/')}/{uuid.uuid4().hex}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in split_batches(batches, "data") for row in batch.to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        uri = f"{prefix}-{TaskContext.get().partitionId():05}.warc.gz"
        arrow_fs, path = resolve_arrow_path(uri)
        temp_path = f"{path}.{uuid.uuid4().hex}.open"
        record_count = 0
        with arrow_fs.open_output_stream(
            temp_path, None, buffer_size=CHUNK_BYTES
        ) as file:
            for _, record_chunks in groupby(
                chain([first_row], rows), itemgetter("record_id")
            ):
                _write_record(record_chunks, file)
                record_count += 1
        arrow_fs.move(temp_path, path)
        yield pa.record_batch({"path": [uri], "records": [record_count]})

    is_derived_field = "field.key IN ('WARC-Record-ID', 'Content-Length')"
    format_field = rf"field -> if({is_derived_field}, '', field.key || ': ' || field.value || '\r\n')"
    warc_header_expr = rf"""binary(
        'WARC/1.1\r\nWARC-Record-ID: ' || record_id || '\r\n'
        || array_join(transform(map_entries(headers), {format_field}), '')
        || 'Content-Length: ' || (length(http_header) + payload_bytes) || '\r\n\r\n')"""
    framed_chunks = chunks.selectExpr(
        *("record_id", "chunk_no", "payload_bytes", "data"),
        f"if(chunk_no = 0, {warc_header_expr} || http_header, binary('')) AS head",
    )
    num_archives = max(math.ceil(total_bytes(chunks, "data") / archive_bytes), 1)
    partitioned_chunks = framed_chunks.repartition(num_archives, "record_id")
    sorted_chunks = partitioned_chunks.sortWithinPartitions("record_id", "chunk_no")
    return materialize(
        map_batches(sorted_chunks, write_partition, "path string, records long")
    )


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``path`` of every uncompressed or gzipped WARC file in ``input_dir``."""
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    return (
        spark.read.format("binaryFile")
        .load(input_dir, **options)
        .select(col("_metadata.file_path").alias("path"))
    )


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read all records from the archives in the ``path`` column as chunks.

    ``digest`` is the running SHA-256 of the payload through the current chunk, so it covers the
    whole payload where ``is_last`` is true. An empty payload has one empty chunk. A corrupt archive
    yields the chunks before the corruption, then one row with ``fault`` set; other archives are
    unaffected.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            for chunk in _read_archive(uri, chunk_bytes):
                buffer.append(chunk | {"path": uri})
                buffered_bytes += len(chunk.get("data", b"")) + 1_024
                if buffered_bytes >= 4 * CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)

    paths = repartition_for_parallelism(archives.select("path").dropna())
    return map_batches(paths, read_partition, from_arrow_schema(_CHUNK_SCHEMA))


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Return ``record_id``, ``headers`` and payload metadata for each fully read record.

    ``payload_bytes`` and ``payload_digest`` are computed from the bytes read. For a revisit they
    come from the referenced record, whose headers are in ``original``; all three are null if that
    record is not in ``chunks``.
    """
    records = materialize(
        chunks.where("is_last").selectExpr(
            "record_id", "headers", "payload_bytes", "digest AS payload_digest"
        )
    )
    is_revisit = F.expr("headers['WARC-Type'] <=> 'revisit'")
    originals = records.withColumnsRenamed(
        {"record_id": "refers_to", "headers": "original"}
    )
    revisits = records.where(is_revisit).selectExpr(
        "record_id", "headers", "headers['WARC-Refers-To'] AS refers_to"
    )
    resolved_revisits = revisits.join(originals, "refers_to", "left").drop("refers_to")
    return records.where(~is_revisit).unionByName(
        resolved_revisits, allowMissingColumns=True
    )


def _find_revisits(records: DataFrame) -> DataFrame:
    """Map each duplicate page to its ``original``, the lowest-ID page with the same payload."""
    with Scratch(records.sparkSession) as scratch:
        digests = scratch.materialize(records.drop("payload"))
        originals = digests.groupBy("digest").agg(
            F.expr("min(struct(page_id, record_id, uri)) AS original"),
            F.expr("count(*) AS copies"),
        )
        duplicates = digests.join(
            scratch.materialize(originals.where("copies > 1")), "digest"
        )
        return materialize(
            duplicates.where("page_id > original.page_id").select("page_id", "original")
        )


def _format_record_id(md5: Column) -> Column:
    """Format an MD5 hash as a name-based UUID URN in angle brackets."""
    return regexp_replace(
        md5, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _escape_newlines(uri: Column) -> Column:
    return replace(replace(uri, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))


def _write_record(chunks: Iterator[dict], file: pa.NativeFile) -> None:
    compressor = zlib.compressobj(level=1, wbits=31)
    bytes_written = 0
    for _, duplicates in groupby(chunks, itemgetter("chunk_no")):
        chunk = next(duplicates)
        file.write(
            compressor.compress(chunk["head"]) + compressor.compress(chunk["data"])
        )
        bytes_written += len(chunk["data"])
    if bytes_written != chunk["payload_bytes"]:
        raise ValueError(f"Record {chunk['record_id']} lacks some of its chunks.")
    file.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def _read_archive(uri: str, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunks of one archive. Storage errors propagate so that Spark retries the task."""
    arrow_fs, path = resolve_arrow_path(uri)
    with io.BufferedReader(arrow_fs.open_input_stream(path, None), CHUNK_BYTES) as raw:
        file = (
            gzip.GzipFile(fileobj=raw) if raw.peek(2).startswith(b"\x1f\x8b") else raw
        )
        try:
            while line := file.readline(_MAX_HEADER_BYTES):
                if line.startswith(b"WARC/"):
                    yield from _read_record(file, chunk_bytes)
                elif line.strip():
                    raise ValueError("A record does not start with a WARC version.")
        except _CORRUPTION_ERRORS as error:
            yield {"fault": str(error)}


def _read_record(file: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    headers = _parse_header_fields(_read_header(file, _MAX_HEADER_BYTES))
    if not headers.get("Content-Length", "").isdecimal():
        raise ValueError("A record has no valid Content-Length.")
    remaining_bytes = int(headers["Content-Length"])
    http_header = b""
    if headers.get("Content-Type", "").startswith("application/http"):
        http_header = _read_header(file, min(remaining_bytes, _MAX_HEADER_BYTES))
        remaining_bytes -= len(http_header)
    record = {"record_id": headers.get("WARC-Record-ID"), "headers": headers}
    record |= {"http_header": http_header, "payload_bytes": remaining_bytes}

    digest = hashlib.sha256()
    for chunk_no in count():
        data = file.read(min(remaining_bytes, chunk_bytes))
        if len(data) < min(remaining_bytes, chunk_bytes):
            raise EOFError("The archive ends inside a record.")
        remaining_bytes -= len(data)
        digest.update(data)
        chunk = {"chunk_no": chunk_no, "data": data, "digest": digest.hexdigest()}
        yield record | chunk | {"is_last": not remaining_bytes}
        if not remaining_bytes:
            return


def _read_header(file: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, consuming at most ``max_bytes``."""
    header = bytearray()
    while line := file.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse header fields, unfolding continuation lines and normalising names to standard case."""
    text = header.decode(errors="replace").replace("\r\n", "\n")
    fields = {}
    for line in text.replace("\n ", " ").replace("\n\t", " ").split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            parts = name.upper().split("-")
            name = "-".join(
                [part if part in _ACRONYMS else part.title() for part in parts]
            )
            fields[name] = value.strip()
    return fields
