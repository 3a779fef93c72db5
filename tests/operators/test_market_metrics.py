from datetime import date

import pytest

from hearthline.operators import market, offices, segments
from hearthline.operators.features import engineer
from hearthline.operators.selection import (
    filter_closed_between,
    filter_listed_between,
    preview_rows,
)
from tests.support import listings, rates, collect_sorted_rows, sales


def test_engineer_features_derives_sale_metrics(spark):
    sales_df = sales(
        spark, {}, {"originallistprice": 0, "livingarea": None, "closedate": None}
    )
    features_df = engineer(sales_df)
    assert collect_sorted_rows(features_df.drop(*sales_df.columns)) == [
        (None, None, 10, None, None, None, 10, None),
        (0.9375, 500, 10, 2026, 2, "2026-02", 10, 30),
    ]


def test_date_range_filters_exclude_end_date(spark):
    dates = [
        date(2026, 1, 31),
        date(2026, 2, 1),
        date(2026, 2, 28),
        date(2026, 3, 1),
        None,
    ]
    date_overrides = [{"closedate": day, "listingcontractdate": day} for day in dates]
    sales_df = sales(
        spark, *date_overrides, date_overrides[1] | {"mlsstatus": "Pending"}
    )
    result_df = filter_closed_between(sales_df, dates[1], dates[3])
    assert collect_sorted_rows(result_df, "closedate") == [(dates[1],), (dates[2],)]
    assert filter_listed_between(sales_df, dates[1], dates[3]).count() == 3


def test_preview_sorts_nulls_last_and_keeps_duplicates(spark):
    sales_df = sales(
        spark, *({"listingkey": key} for key in (None, 7, 3, 3))
    ).repartition(3)
    assert collect_sorted_rows(preview_rows(sales_df, ["listingkey"])) == [
        (1, 3),
        (2, 3),
        (3, 7),
        (4, None),
    ]


def test_segment_means_average_ratios_and_skip_null_groups(spark):
    sales_df = sales(
        spark,
        {"closeprice": 100, "originallistprice": 100, "livingarea": 3},
        {"closeprice": 300, "originallistprice": 600, "livingarea": None},
        {"closeprice": 200, "originallistprice": 0, "livingarea": None},
        {"countyorparish": None},
    )
    assert collect_sorted_rows(segments.means_by_county(engineer(sales_df))) == [
        ("Alder", 3, 200, 33.33, 0.75, 10)
    ]


def test_missing_county_column_returns_empty_summary_with_same_schema(spark):
    features_df = engineer(sales(spark, {}))
    summary_df = segments.means_by_county(features_df.drop("countyorparish"))
    assert summary_df.dtypes == segments.means_by_county(features_df).dtypes
    assert summary_df.isEmpty()


def test_cube_does_not_confuse_null_dimension_with_subtotal(spark):
    cube_df = segments.build_segment_cube(
        engineer(sales(spark, {}, {"countyorparish": None})), ["countyorparish", "year"]
    )
    assert collect_sorted_rows(cube_df, "countyorparish", "year", "sale_count") == [
        (None, None, 2),
        (None, 2026, 2),
        ("Alder", None, 1),
        ("Alder", 2026, 1),
    ]


@pytest.mark.parametrize(
    ("rows", "target", "expected"),
    [
        (4, "id % 2", [("half", 4, 2, 0), ("parity", 4, 2, 1)]),
        (4, "0.1D", [("half", 4, 2, None), ("parity", 4, 2, None)]),
        (0, "id", [("half", 0, 0, None), ("parity", 0, 0, None)]),
    ],
)
def test_explained_variance(spark, rows, target, expected):
    variance_df = segments.compute_explained_variance(
        spark.range(rows), target, {"half": "id < 2", "parity": "id % 2"}
    )
    assert collect_sorted_rows(variance_df) == expected


def test_price_trend_uses_calendar_months_not_row_offsets(spark):
    closings = [
        (2025, 4, 100),
        (2026, 1, 100),
        (2026, 3, 200),
        (2026, 3, 400),
        (2026, 4, 600),
    ]
    rows = (
        {"closedate": date(y, m, 9), "closeprice": price, "livingarea": 1}
        for y, m, price in closings
    )
    trend_df = market.county_price_trend(engineer(sales(spark, *rows)))
    assert collect_sorted_rows(
        trend_df, "yrmo", "rolling_mean", "month_ratio", "year_ratio"
    )[2:] == [
        ("2026-03", pytest.approx(700 / 3), None, None),
        ("2026-04", 400, 2, 6),
    ]


def test_rate_sensitivity_is_null_for_constant_rate(spark):
    features_df = engineer(sales(spark, {}, {"closeprice": 1}))
    sensitivity_df = market.compute_county_rate_sensitivity(
        features_df, rates(spark, (date(2026, 2, 5), 6.1))
    )
    assert collect_sorted_rows(sensitivity_df) == [("Alder", 2, None, None)]


def test_unnamed_offices_count_toward_county_total_but_are_not_ranked(spark):
    office_names = ["Oak", " oak ", "Elm", "ELM", "Ash", " ", None, ""]
    sales_df = sales(
        spark, *({"listofficename": name, "closeprice": 10} for name in office_names)
    )
    assert collect_sorted_rows(
        offices.rank_top_offices_by_county(sales_df, size=2)
    ) == [
        ("Alder", 1, "elm", 2, 20, 0.25),
        ("Alder", 2, "oak", 2, 20, 0.25),
    ]


def test_office_scorecard_counts_distinct_listings(spark):
    oak_listing = {
        "listofficename": "Oak",
        "mlsstatus": "Active",
        "originallistprice": 50,
    }
    snapshots_df = listings(
        spark,
        oak_listing | {"listprice": 50, "listagentfullname": "A"},
        oak_listing
        | {"listprice": 40, "listagentfullname": "a", "mlsstatus": "Closed"},
        *[oak_listing | {"listingkey": 2, "listprice": 60}] * 3,
        {"listofficename": "Elm", "mlsstatus": None},
    )
    assert collect_sorted_rows(offices.build_office_scorecard(snapshots_df)) == [
        ("elm", 1, 0, 0, 0, None),
        ("oak", 2, 2, 1, 1, 50),
    ]
