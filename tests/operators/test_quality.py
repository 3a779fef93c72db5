from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from hearthline.errors import MissingColumnsError
from hearthline.operators import quality
from hearthline.operators.coercion import (
    coerce_dates,
    coerce_numbers,
    conform_to_schema,
    union_history,
)
from hearthline.sources.literals import create_literal_df
from tests.support import collect_sorted_rows, sales

DATE_COLUMNS = ("listingcontractdate", "purchasecontractdate", "closedate")
CASES = [
    ({}, ""),
    ({"closeprice": 0}, "invalid_numeric"),
    ({"closeprice": None}, ""),
    ({"closeprice": None, "livingarea": 0}, "invalid_numeric"),
    ({"daysonmarket": -1}, "invalid_numeric"),
    ({"bedroomstotal": -1}, "invalid_numeric"),
    ({"bathroomstotalinteger": -1}, "invalid_numeric"),
    ({"daysonmarket": 0, "bedroomstotal": 0, "originallistprice": 0}, ""),
    (dict.fromkeys(DATE_COLUMNS, date(2026, 1, 1)), ""),
    (dict.fromkeys(DATE_COLUMNS), ""),
    (
        {"listingcontractdate": date(2026, 3, 1)},
        "listing_after_close negative_timeline",
    ),
    (
        {"listingcontractdate": date(2026, 3, 1), "purchasecontractdate": None},
        "listing_after_close",
    ),
    ({"purchasecontractdate": date(2026, 2, 11)}, "purchase_after_close"),
    ({"purchasecontractdate": date(2025, 12, 31)}, "negative_timeline"),
    ({"latitude": None}, "missing_coord"),
    ({"latitude": None, "longitude": 5}, "missing_coord positive_lon out_of_state"),
    ({"longitude": 0}, "zero_coord out_of_state"),
    ({"latitude": 32, "longitude": -125}, ""),
    ({"latitude": 43, "longitude": -114}, ""),
    ({"latitude": 43.0001}, "out_of_state"),
]


def test_flags_and_filters_invalid_rows(spark):
    sales_df = sales(
        spark,
        *(overrides | {"listingkey": key} for key, (overrides, _) in enumerate(CASES))
    )
    flagged_df = quality.add_quality_flags(sales_df)
    valid_keys = [
        (key,) for key, (_, expected_flags) in enumerate(CASES) if not expected_flags
    ]

    assert collect_sorted_rows(flagged_df, "listingkey", *quality.QUALITY_FLAGS) == [
        (
            key,
            *(
                flag.removesuffix("_flag") in expected_flags.split()
                for flag in quality.QUALITY_FLAGS
            ),
        )
        for key, (_, expected_flags) in enumerate(CASES)
    ]
    assert (
        collect_sorted_rows(quality.clean_residential_sales(sales_df), "listingkey")
        == valid_keys
    )
    assert collect_sorted_rows(quality.summarize_cleaning(flagged_df)) == [
        (len(CASES), len(valid_keys), len(CASES) - len(valid_keys))
    ]
    assert quality.drop_quality_flags(flagged_df).columns == sales_df.columns


def test_cleaning_requires_exact_residential_match_and_keeps_duplicates(spark):
    property_types = [
        "Residential",
        "Residential",
        "residential",
        "Residential ",
        "Land",
        None,
    ]
    assert (
        quality.clean_residential_sales(
            sales(spark, *({"propertytype": name} for name in property_types))
        ).count()
        == 2
    )


def test_cleaning_uses_custom_region_bounds(spark):
    oregon = quality.Region(south=42, north=46.5, west=-125, east=-116)
    assert collect_sorted_rows(
        quality.clean_residential_sales(sales(spark, {}, {"latitude": 45}), oregon),
        "latitude",
    ) == [(45,)]


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="closeprice, latitude, propertytype"):
        quality.clean_residential_sales(
            sales(spark).drop("latitude", "closeprice", "propertytype")
        )


def test_empty_input_returns_zero_counts(spark):
    flagged_df = quality.add_quality_flags(sales(spark))
    assert collect_sorted_rows(quality.summarize_cleaning(flagged_df)) == [(0, 0, 0)]
    assert (
        collect_sorted_rows(quality.count_quality_flags(flagged_df), "flagged_count")
        == [(0,)] * 8
    )


def test_coercion_nulls_invalid_values_unless_strict(spark):
    rows = [
        ("2/3/2026", "1e3", 1.0),
        ("TBD", "1,200", float("nan")),
        ("N/A", None, None),
    ]
    raw_df = create_literal_df(
        spark, rows, "CloseDate string, closeprice string, livingarea double"
    )
    coerced_df = coerce_numbers(coerce_dates(raw_df))
    assert collect_sorted_rows(coerced_df) == [(None,) * 3] * 2 + [
        (date(2026, 2, 3), 1000, 1)
    ]
    assert (
        len(
            collect_sorted_rows(
                coerce_dates(raw_df.filter("CloseDate != 'TBD'"), strict=True)
            )
        )
        == 2
    )
    with pytest.raises(PySparkException, match="closedate: TBD"):
        coerce_dates(raw_df, strict=True).collect()


def test_cleaning_coerces_strings_before_validation(spark):
    string_columns = {
        "closeprice": lit("1,200"),
        "closedate": lit("10/1/2026"),
        "latitude": lit("34"),
    }
    cleaned_df = quality.clean_residential_sales(
        sales(spark, {}).withColumns(string_columns)
    )
    assert collect_sorted_rows(cleaned_df, *string_columns) == [
        (None, date(2026, 10, 1), 34)
    ]


def test_union_and_conform_match_columns_by_name(spark):
    left_df = spark.sql("SELECT 1 AS a, '2' AS B")
    right_df = spark.sql("SELECT '20' AS b, 30 AS c")
    assert collect_sorted_rows(union_history([left_df, right_df, left_df])) == [
        (None, "20", 30),
        (1, "2", None),
        (1, "2", None),
    ]
    assert collect_sorted_rows(
        conform_to_schema(left_df, {"b": "double", "z": "date"})
    ) == [(2.0, None)]
