"""All pages and WARC records in these tests are synthetic, including the corrupted ones."""

import gzip

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from hearthline.llm.warc_archive import read_archive, write_archive
from hearthline.llm.warc_records import (
    header_field,
    build_warc_records,
    read_warc_files,
    write_warc_files,
)
from hearthline.sources.literals import create_literal_df
from tests.support import collect_sorted_rows

PAYLOAD_WITH_WARC_MARKER = "<p>é\r\n\r\nWARC/1.1\r\n</p>" + "x" * 77


def pages(spark, *rows):
    return create_literal_df(spark, rows, "page_id bigint, url string, html string")


def make_external_warc_record(
    warc_type, block, content_type=b"application/http;msgtype=response", more=b""
):
    fields = (warc_type, content_type, more, len(block), block)
    return (
        b"WARC/1.0\r\nwarc-type:  %s\r\nContent-Type: %s\r\n%sContent-Length: %d\r\n\r\n%s"
        % fields
    )


def test_archive_round_trips_pages_and_deduplicates_payloads(spark, tmp_path):
    rows = [
        (7, "http://example.com/a", PAYLOAD_WITH_WARC_MARKER),
        (3, "http://example.com/\r\nWARC-Refers-To: x", PAYLOAD_WITH_WARC_MARKER),
        (3, "http://example.com/\r\nWARC-Refers-To: x", PAYLOAD_WITH_WARC_MARKER),
        (None, None, PAYLOAD_WITH_WARC_MARKER),
        (4, None, None),
        (5, "", ""),
        (8, "http://example.com/b", PAYLOAD_WITH_WARC_MARKER[:-1]),
        (9, "http://example.com/c", PAYLOAD_WITH_WARC_MARKER[:-1]),
        (10, "http://example.com/d", "long " * 1_000_000),
    ]
    records_df = build_warc_records(
        pages(spark, *rows).withColumns({"digest": lit(1), "head": lit(2)})
    )
    write_archive(records_df, str(tmp_path))
    restored_df = read_archive(spark, str(tmp_path))
    assert collect_sorted_rows(restored_df, "head", "payload") == collect_sorted_rows(
        records_df
    )
    assert collect_sorted_rows(restored_df, "full_payload") == sorted(
        ((row[2] or "").encode(),) for row in rows
    )
    assert pq.read_table(tmp_path / "payloads").num_rows == 4

    headers_df = restored_df.select(
        *map(header_field, ["WARC-Type", "WARC-Record-ID", "WARC-Refers-To"])
    )
    assert [
        row for row in collect_sorted_rows(headers_df) if row[0] != "response" or row[2]
    ] == [
        ("revisit", "<urn:hearthline:page:7>", "<urn:hearthline:page:3>"),
        ("revisit", "<urn:hearthline:page:null>", "<urn:hearthline:page:3>"),
    ]


def test_external_warc_records_round_trip_byte_for_byte(spark, tmp_path):
    image_bytes = bytes(range(256))
    original_records = [
        make_external_warc_record(
            b"warcinfo", b"software: none\r\n\r\nrest", b"application/warc-fields"
        ),
        make_external_warc_record(
            b"response", b"HTTP/1.0 200 OK\r\nX: \xff\r\n\r\n" + image_bytes
        ),
        make_external_warc_record(
            b"response", b"HTTP/1.1 404 Gone\r\n\r\n" + image_bytes
        ),
        make_external_warc_record(
            b"revisit", b"", more=b"WARC-Payload-Digest: sha1:ELSEWHERE\r\n"
        ),
    ]
    compressed = b"".join(
        gzip.compress(record + b"\r\n\r\n") for record in original_records
    )
    (tmp_path / "crawl.warc.gz").write_bytes(compressed)
    write_archive(
        read_warc_files(spark, f"{tmp_path}/crawl.warc.gz"), f"{tmp_path}/archive"
    )
    assert pq.read_table(tmp_path / "archive/payloads").num_rows == 2

    write_warc_files(read_archive(spark, f"{tmp_path}/archive"), f"{tmp_path}/files")
    restored_df = read_warc_files(spark, f"{tmp_path}/files")
    assert sorted(
        head + payload for head, payload in collect_sorted_rows(restored_df)
    ) == sorted(original_records)


def test_detects_corruption_on_file_read_archive_write_and_archive_read(
    spark, tmp_path
):
    (tmp_path / "cut.warc").write_bytes(
        make_external_warc_record(b"response", b"HTTP/1.1 200 OK")[:-3]
    )
    with pytest.raises(Exception, match="cut.warc has a record"):
        read_warc_files(spark, f"{tmp_path}/cut.warc").collect()

    records_df = build_warc_records(
        pages(spark, (1, "http://example.com/", PAYLOAD_WITH_WARC_MARKER))
    )
    with pytest.raises(Exception, match="digest that its record declares"):
        write_archive(
            records_df.withColumn("payload", lit(b"other")), f"{tmp_path}/refused"
        )

    write_archive(records_df, f"{tmp_path}/archive")
    payload_table = pq.read_table(tmp_path / "archive/payloads")
    corrupted_table = payload_table.set_column(1, "payload", pa.array([b"other"]))
    pq.write_table(corrupted_table, tmp_path / "archive/payloads/spoiled.parquet")
    with pytest.raises(Exception, match="lost or damaged"):
        read_archive(spark, f"{tmp_path}/archive").select("head").collect()


def test_missing_archive_raises_and_empty_archive_returns_no_rows(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_archive(spark, str(tmp_path))
    write_archive(build_warc_records(pages(spark)), str(tmp_path))
    assert collect_sorted_rows(read_archive(spark, str(tmp_path))) == []
