import random
from datetime import date, datetime, timedelta

import pytest

from hearthline.operators.listings import (
    compute_cohort_conversion,
    compute_month_end_inventory,
    build_status_periods,
    compute_time_to_contract_curve,
)
from hearthline.operators.versions import reconcile_closings
from hearthline.queries.catalog import load_expected_sql
from tests.support import assert_matches_sql, listings, collect_sorted_rows, sales

ACTIVE_LISTING_FIELDS = {"mlsstatus": "Active", "purchasecontractdate": None}


def test_status_periods_match_reference_sql_for_high_frequency_snapshots(
    spark, tmp_path
):
    rng = random.Random(4)
    snapshots_df = listings(
        spark,
        *(
            {
                "listingkey": rng.choice([1, 1, 1, 1, None, rng.randrange(2, 30)]),
                "extracted_at": datetime(2026, 3, rng.randint(1, 3), 23, 50)
                + timedelta(seconds=rng.randrange(1200)),
                "mlsstatus": rng.choice(["Active", "Active", None]),
                "listprice": rng.choice([10, 10, 10, None]),
            }
            for _ in range(1500)
        ),
    )
    snapshots_df.write.parquet(f"{tmp_path}/listing_history.parquet")
    assert_matches_sql(
        build_status_periods(snapshots_df),
        load_expected_sql()["listing_status_history"],
        tmp_path,
    )


@pytest.mark.parametrize(("last_day", "months"), [(30, 2), (31, 3)])
def test_inventory_includes_start_date_and_excludes_end_date(spark, last_day, months):
    snapshots_df = listings(
        spark,
        ACTIVE_LISTING_FIELDS
        | {
            "listingcontractdate": date(2026, 1, 31),
            "extracted_at": datetime(2026, 3, last_day, 23),
        },
        {"listingkey": 2, "purchasecontractdate": date(2026, 2, 28)},
        ACTIVE_LISTING_FIELDS
        | {
            "listingkey": 3,
            "mlsstatus": "Expired",
            "contractstatuschangedate": date(2026, 1, 31),
        },
        {"listingkey": 4, "purchasecontractdate": date(2020, 1, 1)},
    )
    expected = [
        (date(2026, 1, 31), 2, 15),
        (date(2026, 2, 28), 1, 28),
        (date(2026, 3, 31), 1, 59),
    ]
    assert (
        collect_sorted_rows(
            compute_month_end_inventory(snapshots_df).drop("countyorparish")
        )
        == expected[:months]
    )


def test_empty_input(spark):
    assert compute_month_end_inventory(listings(spark)).isEmpty()
    assert build_status_periods(listings(spark)).isEmpty()


def test_active_listings_are_censored_at_last_snapshot(spark):
    snapshots_df = listings(
        spark,
        {"listingkey": 1},
        ACTIVE_LISTING_FIELDS
        | {"listingkey": 2, "extracted_at": datetime(2026, 1, 16)},
        {"listingkey": 3, "purchasecontractdate": date(2026, 1, 21)},
        ACTIVE_LISTING_FIELDS | {"listingkey": 4},
    )
    assert collect_sorted_rows(compute_time_to_contract_curve(snapshots_df)) == [
        (2026, 10, 4, 1, 0.75),
        (2026, 20, 2, 1, 0.375),
    ]


def test_cohort_conversion_ignores_closings_before_listing_date(spark):
    snapshots_df = listings(spark, {}, {}, {"listingkey": 2})
    earlier_closing = {"closedate": date(2025, 1, 1)}
    closings_df = sales(
        spark,
        earlier_closing,
        {"closedate": date(2026, 4, 1)},
        earlier_closing | {"listingkey": 2},
    )
    assert collect_sorted_rows(
        compute_cohort_conversion(snapshots_df, closings_df)
    ) == [("2026-01", 2, 1, 1, 0.5, 90)]


def test_reconciliation_compares_latest_versions(spark):
    correction = {"closeprice": None, "extracted_at": datetime(2026, 4, 1)}
    null_closing = {"closedate": None, "closeprice": None}
    listings_df = listings(
        spark, {}, null_closing | {"listingkey": 2}, null_closing | {"listingkey": 3}
    )
    sales_df = sales(
        spark, {}, correction, null_closing | {"listingkey": 2}, {"listingkey": 4}
    )
    assert collect_sorted_rows(
        reconcile_closings(listings_df, sales_df), "listingkey", "finding"
    ) == [
        (1, "different"),
        (3, "listing_only"),
        (4, "sale_only"),
    ]
