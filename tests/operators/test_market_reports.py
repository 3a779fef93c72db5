"""Test market reports on small synthetic datasets against hand-computed expected values."""

from datetime import date, datetime

from hearthline.operators import homes, market, spatial
from hearthline.operators.coordinates import repair_coordinates
from hearthline.operators.features import engineer
from hearthline.operators.listings import build_weekly_status_runs, build_status_periods
from hearthline.operators.revisions import compute_county_month_revisions
from hearthline.operators.spells import compute_cumulative_days_on_market
from hearthline.sources.literals import create_literal_df
from tests.support import listings, rates, collect_sorted_rows, sales


def make_closing(listing_key, month, **overrides):
    date_fields = {
        "closedate": date(2026, month, 15),
        "extract_month": f"2026-{month:02d}",
    }
    return {"listingkey": listing_key, **date_fields, **overrides}


def test_months_of_supply_deduplicates_sales_and_uses_only_covered_months(spark):
    month_ends = [
        date(2025, 12, 31),
        date(2026, 1, 31),
        date(2026, 2, 28),
        date(2026, 4, 30),
    ]
    inventory_df = create_literal_df(
        spark,
        (("Alder", month_end, 12) for month_end in month_ends),
        "countyorparish string, month_end date, active_listings bigint",
    )
    history_df = sales(
        spark,
        *(make_closing(key, 1) for key in (1, 1, 2, 3)),
        make_closing(4, 2),
        make_closing(5, 3, countyorparish="Birch"),
        make_closing(None, 4),
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            market.compute_months_of_supply(inventory_df, history_df, history_df)
        )
    ] == [
        (month_ends[1], 12, 3, 1, 4),
        (month_ends[2], 12, 4, 2, 6),
        (month_ends[3], 12, 2, 3, 18),
    ]


def test_years_held_increments_on_purchase_anniversary(spark):
    pairs_df = create_literal_df(
        spark,
        [
            (date(2025, 3, 1), date(2026, 3, 1), 1.5),
            (date(2025, 3, 2), date(2026, 3, 1), 0.5),
        ],
        "previous_date date, closedate date, resale_ratio double",
    )
    assert collect_sorted_rows(homes.resale_gains(pairs_df)) == [
        (2026, 0, 1, 1, 0.5),
        (2026, 1, 1, 0, 1.5),
    ]


def test_price_cut_buckets_include_upper_bound(spark):
    sales_df = sales(
        spark, *({"listprice": price} for price in (900_000, 760_000, 759_000, 720_000))
    )
    outcomes_df = market.compute_price_cut_outcomes(engineer(sales_df))
    assert collect_sorted_rows(
        outcomes_df, "cut_up_to_percent", "sale_count", "above_last_asking_share"
    ) == [
        (0, 1, 0),
        (5, 1, 0),
        (10, 2, 0.5),
    ]


def test_market_activity_deduplicates_listings_and_keeps_unmatched_months(spark):
    activity_df = market.compute_market_activity(
        engineer(sales(spark, {"closeprice": 1}, {"closeprice": 4})),
        listings(spark, {}, {}, {"listingkey": 2}),
        rates(spark, (date(2026, 2, 5), 6.0), (date(2026, 2, 12), 7.0)),
    )
    assert collect_sorted_rows(activity_df) == [
        ("2026-01", 2, 0, None, None),
        ("2026-02", 0, 2, 2.5, 6.5),
    ]


def test_top_movers_rank_by_relative_price_increase(spark):
    prices_by_id = {"7": (100, 150), "1": (1000, 1200), "2": (100, 90)}
    panel_df = create_literal_df(
        spark,
        (
            (center_id, f"2026-0{month}", 9, price)
            for center_id in prices_by_id
            for month, price in enumerate(prices_by_id[center_id], 1)
        ),
        "micro_neighborhood_id string, yrmo string, sale_count bigint, mean_price_per_sqft double",
    )
    assert collect_sorted_rows(
        spatial.rank_top_movers(panel_df, 1), "yrmo", "center_id"
    ) == [("2026-02", 7)]


def test_rental_yield_requires_both_sales_and_leases(spark):
    leases_df = sales(spark, {"closeprice": 1500}, {"closeprice": 6000})
    sales_df = sales(spark, {}, {"countyorparish": "Birch"}, {"livingarea": None})
    assert collect_sorted_rows(
        market.compute_rental_yield(engineer(sales_df), engineer(leases_df))
    ) == [
        ("Alder", 2026, 1, 2, 500, 2.5, 0.06),
        ("Birch", 2026, 1, 0, 500, None, None),
    ]


def test_revisions_track_county_corrections_and_ignore_unchanged_records(spark):
    history_df = sales(
        spark,
        {},
        {"extracted_at": datetime(2026, 4, 30, 23, 59)},
        {"extracted_at": datetime(2026, 5, 31, 23, 59), "countyorparish": "Birch"},
    )
    assert collect_sorted_rows(compute_county_month_revisions(history_df)) == [
        ("Alder", "2026-02", "2026-03", 1, 1, 750_000),
        ("Alder", "2026-02", "2026-05", 2, 0, None),
        ("Birch", "2026-02", "2026-05", 1, 1, 750_000),
    ]


def test_cumulative_days_on_market_merges_overlaps_and_excludes_gaps(spark):
    listing_intervals = {1: (1, 11), 2: (6, 13), 3: (20, 22), 4: (20, 31)}
    snapshots_df = listings(
        spark,
        *(
            {
                "listingkey": key,
                "listingcontractdate": date(2026, 1, start),
                "purchasecontractdate": date(2026, 1, end),
            }
            for key, (start, end) in listing_intervals.items()
        ),
    )
    home_ids_df = snapshots_df.selectExpr("listingkey", "1L AS home_id")
    sales_df = snapshots_df.filter("listingkey = 3")
    assert collect_sorted_rows(
        compute_cumulative_days_on_market(
            snapshots_df, home_ids_df, sales_df, date(2026, 1, 25)
        )
    ) == [
        (1, 1, 3, date(2026, 1, 1), 14, 3, 2, True),
        (1, 2, 1, date(2026, 1, 20), 5, 4, 5, False),
    ]


def test_repair_coordinates_uses_first_valid_source(spark):
    locations = [
        (34, -118, "1 Oak St", "90001"),
        (34, -118, "1 Oak St", "90001"),
        (36, -120, "2 Oak St", "90001-1234"),
        (35, 119, None, None),
        (-119, 35, None, None),
        (0, 0, " 1 OAK  st", "90001"),
        (None, None, "3 Oak St", "90001"),
        (0, 0, "1 Oak St", ""),
    ]
    columns = "latitude", "longitude", "unparsedaddress", "postalcode"
    history_df = sales(
        spark,
        *(dict(zip(columns, row), listingkey=i) for i, row in enumerate(locations)),
    )
    repaired_df = repair_coordinates(history_df, history_df)
    assert collect_sorted_rows(
        repaired_df, "listingkey", "coordinate_source", "latitude", "longitude"
    )[2:] == [
        (2, "given", 36, -120),
        (3, "sign", 35, -119),
        (4, "swapped", 35, -119),
        (5, "address", 34, -118),
        (6, "postalcode", 35, -119),
        (7, "none", None, None),
    ]


def test_year_of_per_minute_snapshots_collapses_to_weekly_runs(spark):
    snapshots_df = spark.range(365 * 1440).selectExpr(
        "1L AS listingkey",
        "timestampadd(MINUTE, int(id), TIMESTAMP_NTZ '2025-01-01') AS extracted_at",
        "'Active' AS mlsstatus",
        "IF(id BETWEEN 3 * 1440 AND 5 * 1440, 2D, 1D) AS listprice",
    )
    assert build_weekly_status_runs(snapshots_df).count() == 53 + 2
    assert [
        row[1:] for row in collect_sorted_rows(build_status_periods(snapshots_df))
    ] == [
        (1, "Active", 1, date(2025, 1, 1), date(2025, 1, 4), 3 * 1440),
        (2, "Active", 2, date(2025, 1, 4), date(2025, 1, 6), 2 * 1440 + 1),
        (3, "Active", 1, date(2025, 1, 6), None, 360 * 1440 - 1),
    ]
