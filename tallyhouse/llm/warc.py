"""Parse web archives (WARC) into DataFrames. Each archive is read by one task, with no shuffle."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
)

from tallyhouse.llm.tasks import BATCH_BYTES, Batches

_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"(?im)^content-length:[ \t]*(\d{1,10})[ \t]*\r?$"
)
_RECORD_SCHEMA = pa.schema(
    {
        "fields": pa.string(),
        "head": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Parse the files at `path` with `parse_archives`. Each raw file must fit in task memory."""
    return parse_archives(spark.read.format("binaryFile").load(path))


def parse_archives(archives_df: DataFrame) -> DataFrame:
    """Parse plain or gzipped archives in the binary `content` column into one row per record.

    `status` and `headers` (the header lines as a single string) are null unless the record is an
    HTTP response. `payload` is the response body, or the full content block for other records.
    Missing or malformed fields are null. Null or empty archives produce no rows. A corrupt archive
    produces the records before the corruption, followed by a row with only `error` set.
    """
    records_df = archives_df.select(col("content").cast("binary")).mapInArrow(
        _parse_archives, "fields string, head string, payload binary, error string"
    )
    warc_headers = col("fields")
    return records_df.select(
        extract_header(warc_headers, "WARC-Record-ID").alias("record_id"),
        lower(extract_header(warc_headers, "WARC-Type")).alias("record_type"),
        btrim(extract_header(warc_headers, "WARC-Target-URI"), lit("<>")).alias("url"),
        extract_header(warc_headers, "WARC-Date")
        .try_cast("timestamp")
        .alias("captured_at"),
        extract_header(warc_headers, "WARC-Payload-Digest").alias("payload_digest"),
        extract_header(warc_headers, "WARC-Truncated").alias("truncated"),
        regexp_extract("head", r"^HTTP/\S+ (\d{3})", 1).try_cast("int").alias("status"),
        regexp_replace("head", r"\A[^\n]*\n?", "").alias("headers"),
        "payload",
        "error",
    )


def extract_header(headers: Column, name: str) -> Column:
    """Return the first non-blank value of the header `name` (case-insensitive), or null."""
    values = regexp_extract_all(headers, lit(rf"(?imd)^{name}:[ \t]*+([^\r\n]*\S)"), 1)
    return get(values, 0)


def _parse_archives(batches: Batches) -> Batches:
    records, buffered_size = [], 0
    for batch in batches:
        for archive in batch.column(0).drop_null():
            for record in _iter_records(archive.as_py()):
                records.append(record)
                buffered_size += sum(map(len, record.values()))
                if buffered_size > 4 * BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_size = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _iter_records(archive: bytes) -> Iterator[dict]:
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield _read_record(stream)
            elif line.strip():
                raise ValueError("no record starts where one should")
    except (ValueError, OSError, EOFError, zlib.error) as error:
        yield {"error": str(error)}


def _read_record(stream: BinaryIO) -> dict:
    """Read the record following a version line. Only Content-Length determines where it ends."""
    header_lines = []
    while (line := stream.readline()).strip():
        header_lines.append(line)
    warc_headers = b"".join(header_lines)
    if not (length_match := _CONTENT_LENGTH_PATTERN.search(warc_headers)):
        raise ValueError("a record has no Content-Length")
    block = stream.read(int(length_match[1]))
    if len(block) < int(length_match[1]):
        raise ValueError("the archive ends inside a record")
    record = {"fields": warc_headers.decode(errors="replace"), "payload": block}
    if block.startswith(b"HTTP/"):
        head, *body = _BLANK_LINE_PATTERN.split(block, maxsplit=1)
        unfolded_head = re.sub(rb"\r?\n[ \t]+", b" ", head.rstrip())
        record |= {"head": unfolded_head.decode("latin-1"), "payload": b"".join(body)}
    return record
