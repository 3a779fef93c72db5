"""Data quality checks for stored feed pages. Review these before relying on the extracts."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthline.schemas import SALE_FIELDS
from hearthline.sources.feed import NEXT_PAGE_KEY, decode_pages
from hearthline.sources.literals import create_literal_df
from hearthline.workspace import checkpoint


def audit_downloads(pages: DataFrame) -> DataFrame:
    """Return page counts, record counts and an ``is_complete`` flag for each paginated download.

    A download is complete if every page number from 1 to the maximum has a readable page and the
    last page has no next-page link.
    """
    has_next_page = (
        f"readable AND array_contains(json_object_keys(body), '{NEXT_PAGE_KEY}')"
    )
    page_stats_df = (
        decode_pages(pages)
        .groupBy("pull_id", "page_no")
        .agg(
            expr("count(*) AS copies"),
            expr("count_if(readable) AS readable_copies"),
            expr("coalesce(sum(array_size(records)), 0) AS records"),
            expr(f"bool_or({has_next_page}) AS links_on"),
        )
    )
    no_gaps = "max(page_no) >= 1 AND count_if(page_no >= 1 AND readable_copies > 0) = max(page_no)"
    return page_stats_df.groupBy("pull_id").agg(
        expr("sum(copies) AS page_count"),
        expr("sum(copies - readable_copies) AS unreadable_pages"),
        expr("sum(greatest(readable_copies - 1, 0)) AS repeated_pages"),
        expr("sum(records) AS record_count"),
        expr(f"{no_gaps} AND max_by(links_on, page_no) IS NOT TRUE AS is_complete"),
    )


def field_coverage(
    pages: DataFrame, expected_fields: Iterable[str] = SALE_FIELDS
) -> DataFrame:
    """Count the records in which each expected or observed field is absent, null or populated."""
    # Append a null field name to every record so that the maximum count equals the record count.
    lower_keys = "array_distinct(transform(map_keys({}), key -> lower(key)))".format
    present_keys = f"array_append({lower_keys('record')}, NULL)"
    populated_keys = lower_keys("map_filter(record, (key, text) -> text != '')")
    counts_df = checkpoint(
        decode_pages(pages, "map<string, string>")
        .selectExpr("explode(records) AS record")
        .selectExpr(
            f"stack(2, false, {present_keys}, true, {populated_keys}) AS (is_filled, names)"
        )
        .selectExpr("is_filled", "explode(names) AS field_name")
        .groupBy("field_name")
        .agg(
            expr("count_if(NOT is_filled) AS present"),
            expr("count_if(is_filled) AS filled"),
        )
    ).frame
    record_count = counts_df.selectExpr("coalesce(max(present), 0)").scalar()
    expected_df = create_literal_df(
        pages.sparkSession,
        ((name, True) for name in expected_fields),
        "field_name string, declared boolean",
    )
    return (
        expected_df.join(
            counts_df.filter("field_name IS NOT NULL"), "field_name", "full"
        )
        .fillna(0, ["present", "filled"])
        .withColumn("records", record_count)
        .selectExpr(
            "field_name",
            "declared IS TRUE AS is_expected",
            "records - present AS absent_count",
            "present - filled AS null_count",
            "filled AS filled_count",
        )
    )
