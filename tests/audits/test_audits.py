from datetime import datetime

import pytest

from hearthline.audits import feed, history
from hearthline.audits.files import (
    audit_headers,
    coercion_report,
    infer_column_types,
    rejected_dates,
)
from hearthline.errors import RejectedDateError
from hearthline.schemas import SOLD
from hearthline.sources.feed import NEXT_PAGE_KEY
from hearthline.sources.literals import create_literal_df
from tests.support import PAGE_SCHEMA, body, files, pages, collect_sorted_rows, sales


def test_download_audit_detects_incomplete_pulls(spark):
    # The response bodies, including the truncated one, are synthetic.
    last_page = body({})
    linked_page = body({}, {}, **{NEXT_PAGE_KEY: None})
    truncated_page = '{"value": [{}'
    pulls = [
        [(1, linked_page), (1, linked_page), (2, truncated_page), (2, last_page)],
        [(1, linked_page)],
        [(1, linked_page), (3, last_page)],
        [(1, last_page), (2, truncated_page)],
        [(0, last_page)],
        [(1, body({NEXT_PAGE_KEY: "inside a record"}))],
    ]
    rows = (
        (0, pull_id, page_number, datetime(2026, 5, 1), 200, page_body)
        for pull_id, pull_pages in enumerate(pulls)
        for page_number, page_body in pull_pages
    )
    assert collect_sorted_rows(
        feed.audit_downloads(create_literal_df(spark, rows, PAGE_SCHEMA))
    ) == [
        (0, 4, 1, 1, 5, True),
        (1, 1, 0, 0, 2, False),
        (2, 2, 0, 0, 3, False),
        (3, 2, 1, 0, 1, False),
        (4, 1, 0, 0, 1, False),
        (5, 1, 0, 0, 1, True),
    ]


def test_field_coverage_counts_each_record_once(spark):
    records = [
        {"City": "", "Media": []},
        {"City": None, "CITY": "Alder"},
        {"City": None},
        {},
    ]
    coverage = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            feed.field_coverage(pages(spark, body(*records)))
        )
    }
    assert len(coverage) == 80
    assert coverage["city"] == (True, 1, 2, 1)
    assert coverage["media"] == (False, 3, 0, 1)
    assert coverage["closeprice"] == (True, 4, 0, 0)
    assert {
        row[1:] for row in collect_sorted_rows(feed.field_coverage(pages(spark)))
    } == {(True, 0, 0, 0)}


def test_header_audit(spark):
    file_contents = {"empty": "", "odd": 'City,CITY, City,Note\n"a\nb",2,3,\n\nshort\n'}
    assert collect_sorted_rows(audit_headers(files(spark, file_contents), SOLD)) == [
        ("empty", "sold", 0, 0, 79, 0, 0, 0),
        ("odd", "sold", 4, 1, 78, 2, 2, 1),
    ]


def test_types_are_inferred_per_file(spark):
    file_contents = {
        "one": "a,b,c,a\n1, TRUE ,1,x\n-2,NA,true\n",
        "two": "A,b\n1\n.5\n",
        "three": "b\n",
    }
    assert collect_sorted_rows(infer_column_types(files(spark, file_contents))) == [
        ("a", "double", 1, 2),
        ("a", "integer", 1, 2),
        ("b", "boolean", 1, 1),
        ("b", "empty", 2, 0),
        ("c", "string", 1, 2),
    ]


def test_coercion_and_strict_dates(spark):
    cells = ["2026-01-01", "N/A", " TBD", " TBD", " "]
    csv_text = "PropertyType,CloseDate\nLand,never\n" + "".join(
        f"Residential,{cell}\n" for cell in cells
    )
    csv_files = files(spark, {"sold_1.csv": csv_text})

    report = collect_sorted_rows(coercion_report(csv_files))
    assert {("closedate", 1, 1, 4), ("closeprice", 6, 0, 0)} <= set(report)
    rejected_df = rejected_dates(csv_files, SOLD)
    assert collect_sorted_rows(rejected_df, "cell_text", "record_count") == [
        (" ", 1),
        (" TBD", 2),
    ]
    with pytest.raises(RejectedDateError, match="sold_1.csv: closedate ' '"):
        rejected_dates(csv_files, SOLD, fail=True)


def test_duplicate_key_audit_distinguishes_null_from_empty(spark):
    versions = [{}, {"city": ""}, {"city": "", "closeprice": 1}, {"viewyn": False}, {}]
    duplicates = [{"listingkey": 2}, {"listingkey": 2, "extract_month": "2026-03"}]
    non_duplicates = [{"listingkey": 3}, {"listingkey": None}, {"listingkey": None}]
    assert collect_sorted_rows(
        history.find_duplicate_keys(
            sales(spark, *versions, *duplicates, *non_duplicates), SOLD
        )
    ) == [
        (1, 5, 4, 1, "city,closeprice,viewyn"),
        (2, 2, 1, 2, ""),
    ]


def test_missing_values(spark):
    sales_df = sales(spark, *({"city": city} for city in (None, "", "N/A", " N/A")))
    assert ("city", 4, 1, 2, 0.75) in collect_sorted_rows(
        history.missing_values(sales_df, SOLD)
    )
    empty_input_stats = {
        row[1:]
        for row in collect_sorted_rows(history.missing_values(sales(spark), SOLD))
    }
    assert empty_input_stats == {(0, 0, 0, None)}


def test_approx_distinct_counts_are_accurate_and_ignore_duplicates_and_order(spark):
    df = spark.range(200_000, numPartitions=1).selectExpr(
        "'Alder' AS countyorparish",
        "id AS listingkey",
        "repeat('x', int(id % 3)) AS unparsedaddress",
        "string(NULL) AS listagentfullname",
    )
    [(_, row_count, *estimates)] = collect_sorted_rows(
        history.distinct_counts_by_county(df)
    )
    assert (row_count, estimates) == (200_000, [pytest.approx(200_000, rel=0.03), 3, 0])
    duplicated_df = df.union(df).repartition(9)
    assert collect_sorted_rows(history.distinct_counts_by_county(duplicated_df)) == [
        ("Alder", 400_000, *estimates)
    ]
