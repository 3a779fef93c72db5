"""Test data builders and assertion helpers. All rows built here are synthetic."""

import io
import json
import math
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from pathlib import Path

import duckdb
import numpy as np

from hearthline.schemas import FEED_FIELD_NAMES, LISTING, SOLD
from hearthline.sources.literals import create_literal_df

FILE_METADATA_SCHEMA = "extract_month string, extracted_at timestamp_ntz"
PAGE_SCHEMA = (
    "page_id bigint, pull_id bigint, page_no int, fetched_at timestamp_ntz, http_status int,"
    " body string"
)

VALID_SALE = {
    "listingkey": 1,
    "propertytype": "Residential",
    "mlsstatus": "Closed",
    "countyorparish": "Alder",
    "listingcontractdate": date(2026, 1, 1),
    "purchasecontractdate": date(2026, 1, 11),
    "closedate": date(2026, 2, 10),
    "closeprice": 750_000.0,
    "originallistprice": 800_000.0,
    "livingarea": 1500.0,
    "daysonmarket": 10.0,
    "bedroomstotal": 3.0,
    "bathroomstotalinteger": 2.0,
    "latitude": 34.0195,
    "longitude": -118.4912,
    "extract_month": "2026-02",
    "extracted_at": datetime(2026, 3, 3, 6),
}

FEED_SALE = {
    name: str(VALID_SALE[name.lower()])
    for name in FEED_FIELD_NAMES
    if name.lower() in VALID_SALE
}

_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def make_history_df(spark, kind, changes):
    """Build a history DataFrame with one row per dict of overrides to ``VALID_SALE``."""
    columns = [*kind.fields, "extract_month", "extracted_at"]
    rows = (
        [(VALID_SALE | overrides).get(name) for name in columns]
        for overrides in changes
    )
    return create_literal_df(spark, rows, f"{kind.schema}, {FILE_METADATA_SCHEMA}")


def sales(spark, *changes):
    return make_history_df(spark, SOLD, changes)


def listings(spark, *changes):
    return make_history_df(spark, LISTING, changes)


def rates(spark, *rows):
    return create_literal_df(
        spark, rows, "observation_date date, rate_30yr_fixed double"
    )


def centers(spark, *rows):
    return create_literal_df(
        spark, rows, "center_id bigint, latitude double, longitude double"
    )


def body(*records, **envelope):
    return json.dumps({"value": records, **envelope})


def pages(spark, *bodies, fetched_at=datetime(2026, 5, 1), first_id=1):
    """Build a DataFrame of HTTP 200 responses from a single feed pull."""
    rows = ((i, 1, i, fetched_at, 200, text) for i, text in enumerate(bodies, first_id))
    return create_literal_df(spark, rows, PAGE_SCHEMA)


def files(spark, csv_by_name):
    return create_literal_df(
        spark, csv_by_name.items(), "file_name string, csv_text string"
    )


def collect_sorted_rows(df, *columns):
    """Collect the rows as sorted tuples, with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def assert_same_rows(actual, expected):
    """Assert rows match in any order, including duplicates, comparing floats to nine digits."""
    actual, expected = sorted(actual, key=_row_sort_key), sorted(
        expected, key=_row_sort_key
    )
    assert len(actual) == len(expected)
    mismatches = [
        (a, e) for a, e in zip(actual, expected) if not _rows_approx_equal(a, e)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first {mismatches[0]}"


def assert_matches_sql(df, sql, data_dir):
    """Assert the schema and rows match DuckDB's result for ``sql`` over the ``data_dir`` tables."""
    with duckdb.connect() as conn:
        for table in Path(data_dir).glob("*.parquet"):
            location = f"{table}/*.parquet" if table.is_dir() else table
            conn.execute(f"CREATE VIEW {table.stem} AS FROM '{location}'")
        expected = conn.sql(sql)
        types = (
            _DUCKDB_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        )
        assert df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(collect_sorted_rows(df), expected.fetchall())


def great_circle_miles(start, end):
    """Return haversine distances in miles between arrays of latitudes and longitudes."""
    (lat1, lon1), (lat2, lon2) = map(np.radians, start), map(np.radians, end)
    lon_term = np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 7912 * np.arcsin(np.sqrt(np.sin((lat2 - lat1) / 2) ** 2 + lon_term))


def physical_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_modification_times(folder):
    """Return the modification time of each file under ``folder``, recursively."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


@contextmanager
def settings(spark, changes):
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _row_sort_key(row):
    return [
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def _rows_approx_equal(actual, expected):
    return all(
        (
            math.isclose(a, e, rel_tol=1e-9, abs_tol=1e-10)
            if isinstance(a, float) and isinstance(e, float)
            else a == e
        )
        for a, e in zip(actual, expected, strict=True)
    )
