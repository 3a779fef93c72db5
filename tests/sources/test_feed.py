from datetime import date

from hearthline.schemas import LISTING, SALE_FIELDS
from hearthline.sources.feed import (
    decode_pages,
    select_feed_records,
    parse_feed_pages,
    unreadable_pages,
)
from tests.support import body, pages, collect_sorted_rows

VALID_BODY = body({"ListingKey": "1"})

# Synthetic test data: missing, truncated or otherwise malformed response bodies.
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "<html>Try again later</html>",
    VALID_BODY[:-1],
    VALID_BODY[:-6],
    VALID_BODY + "}",
    VALID_BODY + " trailing",
    VALID_BODY + VALID_BODY,
    f"{VALID_BODY},{VALID_BODY}",
    f"[{VALID_BODY}]",
    VALID_BODY.replace('"', "'"),
    '{"value": [{"ClosePrice": NaN}, {"ListingKey": 2}]}',
    '{"value": [{"Media": [007]}]}',
    '{"value": [{"City": "\\x"}]}',
]


def test_malformed_pages_are_quarantined_and_yield_no_records(spark):
    pages_df = pages(spark, *MALFORMED_BODIES)
    assert select_feed_records(parse_feed_pages(pages_df)).count() == 0
    quarantined_rows = (
        unreadable_pages(parse_feed_pages(pages_df)).orderBy("page_id").collect()
    )
    assert [row.body for row in quarantined_rows] == MALFORMED_BODIES


def test_http_error_status_marks_page_unreadable_despite_valid_body(spark):
    error_pages_df = pages(spark, VALID_BODY).replace(200, 503, "http_status")
    assert collect_sorted_rows(
        unreadable_pages(parse_feed_pages(error_pages_df)), "problem"
    ) == [("error response",)]
    assert select_feed_records(parse_feed_pages(error_pages_df)).count() == 0


def test_pages_without_records_are_readable(spark):
    decoded_df = decode_pages(pages(spark, "{}", body(), f"\n  {VALID_BODY}\n"))
    assert collect_sorted_rows(
        decoded_df.selectExpr("readable", "array_size(records)")
    ) == [
        (True, None),
        (True, 0),
        (True, 1),
    ]


def test_records_conform_to_declared_schema(spark):
    raw_record = {
        "Media": [{"ListingKey": 9}],
        "ClosePrice": " 7.5E+05 ",
        "ListingKey": 3_000_000_001,
        "CloseDate": "2026-02-10T08:00:00Z",
        "LivingArea": "1,200",
        "ViewYN": "TRUE",
        "City": "",
        "SubdivisionName": "N/A",
    }
    pages_df = pages(spark, body(raw_record, {}))
    records_df = select_feed_records(parse_feed_pages(pages_df))

    assert records_df.dtypes == list(SALE_FIELDS.items())
    assert select_feed_records(
        parse_feed_pages(pages_df, LISTING.fields)
    ).dtypes == list(LISTING.fields.items())
    columns = (
        "listingkey closeprice closedate livingarea viewyn city subdivisionname".split()
    )
    assert collect_sorted_rows(records_df, *columns) == [
        (None,) * 7,
        (3_000_000_001, 750_000, date(2026, 2, 10), None, True, None, "N/A"),
    ]
