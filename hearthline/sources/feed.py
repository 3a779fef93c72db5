"""Read and parse stored responses from the listing feed.

A page is a row with an ``http_status`` and a JSON ``body``. It is *readable* if the status is 200
and the body is one complete JSON object. Its records are the objects in the body's ``value`` array.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, inline_outer, struct, when

from hearthline.functions.evaluation import expand_struct_once
from hearthline.functions.parsing import parse_as
from hearthline.schemas import FEED_FIELD_NAMES, SALE_FIELDS

NEXT_PAGE_KEY = "@odata.nextLink"

_UNREADABLE_PAGE_COLUMN = "unreadable_page"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def read_feed_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read responses saved as one JSON file each, assuming an HTTP status of 200."""
    return spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_path AS page_path", "200 AS http_status", "value AS body"
    )


def decode_pages(pages: DataFrame, record_type: str = "struct<>") -> DataFrame:
    """Add a non-null ``readable`` flag and a ``records`` array that is null for unreadable pages.

    Args:
        pages: Batch or streaming DataFrame of pages.
        record_type: Spark type to parse each record as. The default parses no fields, which is
            enough to validate a page and count its records.
    """
    # Spark ignores content after the first JSON value and returns partial results for malformed
    # JSON. To detect both, wrap the body in an array followed by a sentinel key.
    wrapped_body = expr(
        """IF(http_status = 200, concat('{"bodies":[', body, '],"whole":true}'), NULL)"""
    )
    schema = f"bodies array<struct<value: array<{record_type}>>>, whole boolean, damage string"
    is_readable = (
        "whole AND damage IS NULL AND size(bodies) = 1 AND get(bodies, 0) IS NOT NULL"
    )
    decoded_df = pages.select(
        "*", expand_struct_once(from_json(wrapped_body, schema, _STRICT_JSON_OPTIONS))
    )
    return decoded_df.select(
        *pages.columns,
        expr(f"({is_readable}) IS TRUE AS readable"),
        expr(f"IF({is_readable}, get(bodies, 0).value, NULL) AS records"),
    )


def parse_feed_pages(
    pages: DataFrame,
    fields: Mapping[str, str] = SALE_FIELDS,
    wanted: Column | None = None,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Parse pages in a single pass into one row per matching record and one per unreadable page.

    Materialize the result, then split it with ``select_feed_records`` and ``unreadable_pages``.
    Fields are read as strings first because the feed sends both quoted and unquoted numbers.
    Missing, empty and unparseable values become null; undeclared fields are dropped.

    Args:
        pages: Batch or streaming DataFrame of pages.
        fields: Names and Spark types of the fields to read.
        wanted: Filter condition on those fields. By default, all records are kept.
        keep: Page columns to pass through to each output row.
    """
    keep = [*keep, _UNREADABLE_PAGE_COLUMN]
    error_expr = """CASE WHEN http_status IS DISTINCT FROM 200 THEN 'error response'
                      WHEN body IS NULL THEN 'no body'
                      ELSE 'not a complete JSON object' END AS problem"""
    string_fields_ddl = ", ".join(
        f"{name}: string" for name in FEED_FIELD_NAMES if name.lower() in fields
    )
    field_exprs = (
        f"{parse_as(name, data_type)} AS {name}" for name, data_type in fields.items()
    )
    parsed_df = (
        decode_pages(pages, f"struct<{string_fields_ddl}>")
        .withColumn(
            _UNREADABLE_PAGE_COLUMN,
            when(~col("readable"), struct(*pages.columns, expr(error_expr))),
        )
        .filter("NOT readable OR size(records) > 0")
        .select(*keep, inline_outer("records"))
        .selectExpr(*keep, *field_exprs)
    )
    return (
        parsed_df
        if wanted is None
        else parsed_df.filter(col(_UNREADABLE_PAGE_COLUMN).isNotNull() | wanted)
    )


def select_feed_records(parsed_df: DataFrame) -> DataFrame:
    """Return the typed records from the output of ``parse_feed_pages``."""
    return parsed_df.filter(col(_UNREADABLE_PAGE_COLUMN).isNull()).drop(
        _UNREADABLE_PAGE_COLUMN
    )


def unreadable_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the raw pages that ``parse_feed_pages`` rejected, with the reason in ``problem``."""
    return parsed_df.filter(col(_UNREADABLE_PAGE_COLUMN).isNotNull()).select(
        f"{_UNREADABLE_PAGE_COLUMN}.*"
    )
