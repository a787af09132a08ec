"""Extract ZIP archives on the executors, since Spark has no ZIP codec.

Archives are streamed rather than extracted into memory, and are emitted as blocks of raw records.
Splitting, casting and validating the records is left to Spark.
"""

import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice
from typing import BinaryIO
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from wakeline.sources.records import QUOTE_CONTINUATION_PATTERN, CLOSED_QUOTES_PATTERN

BLOCK_SCHEMA = "archive_id bigint, header string, rows_before bigint, records array<string>, fault string"
_ARROW_SCHEMA = pa.schema(
    [
        ("archive_id", pa.int64()),
        ("header", pa.string()),
        ("rows_before", pa.int64()),
        ("records", pa.list_(pa.string())),
        ("fault", pa.string()),
    ]
)
BLOCK_SIZE_CHARS = 1 << 18
_BLOCKS_PER_BATCH = 32

# Raised by zipfile and its decompressors for corrupt, encrypted or unsupported content.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_BZIP2_CORRUPTION_MESSAGE = "Invalid data stream"


def unzip_archives(archives_df: DataFrame) -> DataFrame:
    """Extract blocks of records from archives given by ``archive_id`` and ``content`` or ``path``.

    Every archive yields at least one block. If extraction fails, the archive's last block has
    ``fault`` set to ``unreadable``, ``member_count`` or ``bad_encoding``.
    """
    source_column = "content" if "content" in archives_df.columns else "path"
    return archives_df.select("archive_id", source_column).mapInArrow(
        _unzip_batches, BLOCK_SCHEMA
    )


def _unzip_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = []
    for batch in batches:
        for archive in batch.to_pylist():
            with _open(archive) as file:
                for block in _unzip_file(file):
                    blocks.append({"archive_id": archive["archive_id"], **block})
                    if len(blocks) == _BLOCKS_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(blocks, _ARROW_SCHEMA)
                        blocks = []
    yield pa.RecordBatch.from_pylist(blocks, _ARROW_SCHEMA)


def _open(archive: dict) -> BinaryIO:
    if "content" in archive:
        return io.BytesIO(archive["content"] or b"")
    filesystem, path = resolve_arrow_path(archive["path"])
    return filesystem.open_input_file(path)


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), unquote(re.sub(r"^file:(//)?", "", uri))
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _unzip_file(file: BinaryIO) -> Iterator[dict]:
    """Yield the blocks of one archive. Storage errors propagate so that Spark retries the task."""
    try:
        with zipfile.ZipFile(file) as archive:
            members = archive.infolist()
            if not all(
                0 <= member.header_offset < archive.start_dir for member in members
            ):
                raise zipfile.BadZipFile("A member lies outside the file.")
            fault = "member_count"
            if len(members) == 1:
                try:
                    yield from _chunk_records(
                        _assemble_records(partial(_read_lines, archive, members[0]))
                    )
                    return
                except UnicodeDecodeError:
                    fault = "bad_encoding"
            yield {"fault": fault if archive.testzip() is None else "unreadable"}
    except _CORRUPT_ARCHIVE_ERRORS:
        yield {"fault": "unreadable"}
    except OSError as error:
        if str(error) != _BZIP2_CORRUPTION_MESSAGE:
            raise
        yield {"fault": "unreadable"}


def _read_lines(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> Iterator[str]:
    yield from io.TextIOWrapper(archive.open(member), "utf-8-sig", newline="\n")


def _assemble_records(read_lines: Callable[[], Iterator[str]]) -> Iterator[str]:
    """Join multi-line records, strip line terminators and skip empty lines.

    A lookahead reader scans for the closing quote without buffering lines. If the quote closes
    properly, a second reader fetches the full record. An unmatched quote yields only its own
    line, as a malformed record.
    """
    is_closed = re.compile(CLOSED_QUOTES_PATTERN).fullmatch
    is_continuation = re.compile(QUOTE_CONTINUATION_PATTERN).match
    lookahead = enumerate(read_lines())
    record_reader = read_lines()
    offset = 0
    for start_index, line in lookahead:
        if '"' in line and not is_closed(line):
            for end_index, next_line in lookahead:
                if not is_continuation(next_line):
                    break
                if is_closed('"' + next_line):
                    line = "".join(
                        islice(
                            record_reader, start_index - offset, end_index + 1 - offset
                        )
                    )
                    offset = end_index + 1
                    break
        record = line[:-2] if line.endswith("\r\n") else line.removesuffix("\n")
        if record:
            yield record


def _chunk_records(records: Iterator[str]) -> Iterator[dict]:
    header = next(records, "")
    block, char_count, rows_before = [], 0, 0
    for record in records:
        block.append(record)
        char_count += len(record)
        if char_count >= BLOCK_SIZE_CHARS:
            yield {"header": header, "rows_before": rows_before, "records": block}
            block, char_count, rows_before = [], 0, rows_before + len(block)
    yield {"header": header, "rows_before": rows_before, "records": block}
