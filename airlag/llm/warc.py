"""Read plain or gzipped WARC files (ISO 28500) into a DataFrame of records."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type

_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_TYPE = pa.struct(
    {
        "warc_headers": _HEADERS_TYPE,
        "status": pa.int32(),
        "http_headers": _HEADERS_TYPE,
        "payload": pa.binary(),
    }
)
_GZIP_MAGIC = b"\x1f\x8b"
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})")
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,9}")
_BATCH_BYTES = 8 * 2**20


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC records from a path or glob. Each file is loaded whole, with a 2 GB limit."""
    return split_records(spark.read.format("binaryFile").load(path))


def split_records(files: DataFrame) -> DataFrame:
    """Parse `content` into one row per record: `warc_headers`, `status`, `http_headers`, `payload`.

    Header names are lowercased, and repeated headers are joined with commas. A record without an
    HTTP response has a null status and its entire block as the payload. Truncated records are
    marked with `warc-truncated`. Bytes between records are skipped, and a corrupt gzip stream is
    read up to the point of corruption. Null and empty files produce no records.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contents = (file for batch in batches for file in batch["content"].drop_null())
        records, buffered_bytes = [], 0
        for content in contents:
            for headers, block in _iter_record_blocks(content.as_py()):
                records.append((headers, *_parse_http_response(block)))
                buffered_bytes += len(block) + sum(map(len, headers.values()))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(records, _RECORD_TYPE)
                    )
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(records, _RECORD_TYPE))

    return files.select("content").mapInArrow(
        parse_batches, from_arrow_type(_RECORD_TYPE)
    )


def _iter_record_blocks(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    stream: BinaryIO = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in stream:
            if not line.startswith(b"WARC/"):
                continue
            headers = _headers(stream)
            if _CONTENT_LENGTH_PATTERN.fullmatch(
                length := headers.get("content-length", "")
            ):
                block = stream.read(int(length))
                if len(block) < int(length):
                    headers.setdefault("warc-truncated", "unspecified")
                yield headers, block
    except (EOFError, gzip.BadGzipFile, zlib.error):
        return


def _parse_http_response(block: bytes) -> tuple[int | None, dict[str, str], bytes]:
    stream = io.BytesIO(block)
    status = _STATUS_LINE.match(stream.readline())
    return (
        (int(status[1]), _headers(stream), stream.read())
        if status
        else (None, {}, block)
    )


def _headers(stream: BinaryIO) -> dict[str, str]:
    """Parse headers up to the next empty line. An indented line continues the previous header."""
    headers: dict[str, str] = {}
    name = None
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name is not None:
            headers[name] += f" {line.strip()}"
        elif ":" in line:
            name, _, value = line.partition(":")
            name, value = name.strip().lower(), value.strip()
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers
