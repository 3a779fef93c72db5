"""Test reports on small synthetic inputs against hand-computed results."""

import math
from datetime import date, datetime

from hearthline.queries.analysis import quality_by_source
from hearthline.queries.health import misfiled_month_report
from hearthline.queries.places import price_by_coast_distance
from tests.support import (
    VALID_SALE,
    assert_same_rows,
    listings,
    rates,
    collect_sorted_rows,
    sales,
)


def write_tables(path, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_sale_failing_multiple_checks_counts_as_one_removal(spark, tmp_path):
    north_source = {"originatingsystemname": "North"}
    sold_df = sales(
        spark,
        north_source,
        north_source | {"closeprice": None},
        north_source | {"closeprice": 0.0, "latitude": None},
        north_source | {"purchasecontractdate": date(2026, 2, 11)},
        north_source | {"longitude": -113.9},
        north_source | {"propertytype": "Land", "livingarea": 0.0},
        north_source | {"extract_month": "2026-03"},
        {"originatingsystemname": "north", "bedroomstotal": -1.0},
        {"originatingsystemname": None, "closeprice": -1.0},
    )
    data_dir = write_tables(tmp_path, sold_history=sold_df, mortgage_rates=rates(spark))
    assert collect_sorted_rows(quality_by_source(spark, data_dir)) == [
        ("North", "2026-02", 5, 1, 1, 2, 3, 0.6),
        ("North", "2026-03", 1, 0, 0, 0, 0, 0.0),
        ("north", "2026-02", 1, 1, 0, 0, 1, 1.0),
    ]


def test_misfiled_count_and_lag_use_calendar_months(spark, tmp_path):
    sold_df = sales(
        spark,
        {},
        {},
        {"closedate": date(2025, 12, 31), "extracted_at": datetime(2026, 3, 1)},
        {"closedate": None},
        {"closedate": None, "extract_month": "2026-03"},
        {"closedate": date(2026, 5, 1), "extract_month": "2026-04"},
    )
    listings_df = listings(spark, {}, {"extract_month": "2026-01"})
    data_dir = write_tables(tmp_path, sold_history=sold_df, listing_history=listings_df)
    assert collect_sorted_rows(misfiled_month_report(spark, data_dir)) == [
        ("listing", "2026-01", 1, 0, 0, 2),
        ("listing", "2026-02", 1, 0, 1, 2),
        ("sold", "2026-02", 4, 1, 1, 3),
        ("sold", "2026-03", 1, 1, 0, None),
        ("sold", "2026-04", 1, 0, 1, -2),
    ]


def test_coast_bands_use_rounded_distance_and_ignore_null_prices(spark, tmp_path):
    def make_inland_sale(miles_north, price, area):
        latitude = VALID_SALE["latitude"] + math.degrees(miles_north / 3956)
        return {"latitude": latitude, "closeprice": price, "livingarea": area}

    sold_df = sales(
        spark,
        make_inland_sale(0, 900_000.0, 1000.0),
        make_inland_sale(9.994, 700_000.0, 1400.0),
        make_inland_sale(9.996, 600_000.0, None),
        make_inland_sale(15, 400_000.0, 1000.0),
        make_inland_sale(15, 400_000.0, 1000.0),
        make_inland_sale(25, 0.0, 1000.0),
        make_inland_sale(31, None, 1000.0),
    )
    data_dir = write_tables(tmp_path, sold_history=sold_df, mortgage_rates=rates(spark))
    assert_same_rows(
        collect_sorted_rows(price_by_coast_distance(spark, data_dir)),
        [(0, 2, 800_000.0, 700.0), (10, 3, 400_000.0, 400.0), (30, 1, None, None)],
    )
