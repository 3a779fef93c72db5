"""Build, read and write WARC (ISO 28500) records as DataFrame rows.

Each record has two binary columns. ``head`` contains the raw WARC header and the optional HTTP
header, each including its trailing blank line. ``payload`` contains the rest of the content block.
"""

import gzip
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    format_string,
    length,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract,
    replace,
    sha2,
    struct,
    substring_index,
    when,
)

from hearthline.functions.evaluation import expand_struct_once
from hearthline.llm.frames import limit_arrow_batch_size, look_up
from hearthline.workspace import materialize_to_parquet

MIN_REVISIT_BYTES = 100
UNKNOWN_CAPTURE_TIME = "1970-01-01T00:00:00Z"
RECORD_ID_PREFIX = "urn:hearthline:page:"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORD_TERMINATOR = b"\r\n\r\n"
_BATCH_BYTES = 8 << 20


def build_warc_records(
    pages: DataFrame,
    captured_at: str = UNKNOWN_CAPTURE_TIME,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Build one WARC record per row from ``page_id``, ``url`` and ``html``, ignoring other columns.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id
    becomes a ``response``, and each duplicate becomes a ``revisit`` that references it and has an
    empty payload. Duplicates are found by grouping on the digest only. Smaller payloads are always
    responses.

    Null HTML becomes an empty payload, and HTML is never truncated. A null URL falls back to the
    record id, and line breaks in URLs are percent-encoded. Null ids sort last. Duplicate rows
    produce duplicate records, and empty input produces no records.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    hashed_df = pages.select("page_id", "url", payload.alias("payload")).select(
        "*", expand_struct_once(struct(sha2("payload", 256).alias("digest")))
    )
    duplicates_df = (
        hashed_df.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    is_revisit = expr("first_id IS NOT NULL AND NOT page_id <=> first_id")
    record_payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    http_header = format_string(_HTTP_HEADER, length("payload"))
    url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": format_string(f"<{RECORD_ID_PREFIX}%s>", "page_id"),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": coalesce(
            url, format_string(f"{RECORD_ID_PREFIX}%s", "page_id")
        ),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, format_string(f"<{RECORD_ID_PREFIX}%s>", "first_id")
        ),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": (length(http_header) + length(record_payload)).cast("string"),
    }
    header_lines = [concat(lit(f"{name}: "), value) for name, value in fields.items()]
    head = concat_ws("\r\n", lit("WARC/1.1"), *header_lines, lit(""), http_header)
    return look_up(
        hashed_df,
        materialize_to_parquet(duplicates_df, "copied-payloads"),
        "digest",
        "left",
    ).select(head.cast("binary").alias("head"), record_payload.alias("payload"))


def header_field(name: str) -> Column:
    """Extract the first value of a WARC header field (case-insensitive), or null if missing."""
    header = substring_index(make_valid_utf8(col("head").cast("string")), "\r\n\r\n", 1)
    return nullif(
        regexp_extract(header, rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r]*)", 1), lit("")
    )


def write_warc_files(
    records: DataFrame, path: str, records_per_file: int = 5000
) -> None:
    """Write records to a new directory as uncompressed WARC files named ``part-*``."""
    # The text writer passes bytes through unchanged, and lineSep adds the WARC record terminator.
    records.select(concat("head", "payload").cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    ).text(path, compression="none", lineSep=_RECORD_TERMINATOR.decode())


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the uncompressed or gzipped WARC files at a path or glob.

    Each task loads one raw file into memory at a time and decompresses it as a stream. A malformed
    or truncated record fails the job with an error that names the file.
    """
    limit_arrow_batch_size(spark)
    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(_parse_warc_files, "head binary, payload binary")


def _parse_warc_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            is_gzipped = stream.peek(2).startswith(b"\x1f\x8b")
            for head, payload in _iter_records(
                gzip.open(stream) if is_gzipped else stream, path
            ):
                buffer.append({"head": head, "payload": payload})
                buffered_bytes += len(head) + len(payload)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _iter_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes]]:
    while head := stream.readline():
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.lower().partition(b":")
            fields.setdefault(name, value.strip())
            head += line
        content_length = fields.get(b"content-length", b"")
        if not (head.startswith(b"WARC/") and content_length.isdigit()):
            raise ValueError(f"{path} has a malformed WARC header: {head[:200]!r}")
        block = stream.read(int(content_length))
        if stream.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR:
            raise ValueError(
                f"{path} has a record that does not end where its header says"
            )
        has_http_header = fields.get(b"content-type", b"").startswith(
            b"application/http"
        )
        http_header, separator, payload = (
            block.partition(b"\r\n\r\n") if has_http_header else (b"", b"", block)
        )
        yield head + line + http_header + separator, payload
