from datetime import date, datetime

from hearthline.plans.incremental import (
    CountyMonthSummary,
    CurrentSales,
    classify_merge_outcomes,
)
from hearthline.queries.ingestion import merge_feed_into_sales, refresh_county_months
from tests.support import FEED_SALE, body, pages, collect_sorted_rows, sales


def test_upserts_feed_pages_into_current_sales(spark, tmp_path):
    current_sales = CurrentSales(spark, str(tmp_path))
    newer_record = {"listingkey": 3, "extracted_at": datetime(2026, 9, 1)}
    history_df = sales(
        spark,
        {},
        {"closeprice": 1},
        {"listingkey": 2},
        newer_record,
        {"listingkey": None},
    )
    current_sales.merge_history(history_df, "history")
    prices_by_key = {1: 750_000, 2: None, 3: 5, 4: 6, None: 7}
    records = [
        FEED_SALE | {"ListingKey": key, "ClosePrice": price}
        for key, price in prices_by_key.items()
    ]
    pages_df = pages(spark, body(*records, {"ListingKey": 5, "MlsStatus": "Active"}))

    current_sales.merge_pages(pages_df, "monday")
    merged_rows = collect_sorted_rows(current_sales.table.read())

    assert collect_sorted_rows(
        classify_merge_outcomes(history_df, current_sales.table.read()).drop(
            "closedate"
        )
    ) == [
        (1, 750_000, "unchanged"),
        (2, None, "updated"),
        (3, 750_000, "unchanged"),
        (4, 6, "inserted"),
    ]
    null_key_df = spark.read.parquet(f"{tmp_path}/keyless")
    assert collect_sorted_rows(null_key_df, "delivery") == [("history",), ("monday",)]
    current_sales.merge_pages(pages_df, "tuesday")
    assert collect_sorted_rows(current_sales.table.read()) == merged_rows


def test_refresh_is_idempotent_and_updates_only_affected_months(spark, tmp_path):
    summary = CountyMonthSummary(spark, str(tmp_path))
    date_columns = "listingcontractdate", "purchasecontractdate", "closedate"
    old_sale = dict.fromkeys(date_columns, date(2025, 5, 1)) | {"livingarea": None}
    late_arriving_sale = old_sale | {"extracted_at": datetime(2026, 4, 2)}
    initial_rows = [{}, old_sale | {"closeprice": 10}]
    summary.refresh(sales(spark, *initial_rows), "2026-01-01")
    history_df = sales(
        spark,
        *initial_rows,
        late_arriving_sale | {"closeprice": 30},
        late_arriving_sale | {"closeprice": None},
    )

    assert summary.refresh(history_df, "2026-04-01")
    assert not summary.refresh(history_df, "2026-04-01")

    assert collect_sorted_rows(summary.read("2026-04-01")) == [
        ("Alder", "2025-05", 3, 2, 20, None),
        ("Alder", "2026-02", 1, 0, 750_000, 500),
    ]
    [change_set_path] = tmp_path.glob("totals/*.changes.*")
    assert collect_sorted_rows(spark.read.parquet(str(change_set_path)), "yrmo") == [
        ("2025-05",)
    ]


def test_incremental_merge_picks_up_new_pages(spark, tmp_path):
    sales(spark, {}).write.parquet(f"{tmp_path}/sold_history.parquet")
    for key in (2, 3):
        pages_df = pages(spark, body(FEED_SALE | {"ListingKey": key}), first_id=key)
        pages_df.write.mode("append").parquet(f"{tmp_path}/feed_pages.parquet")
        merged_df = merge_feed_into_sales(spark, str(tmp_path), f"{tmp_path}/output")
    outcomes = collect_sorted_rows(merged_df, "listingkey", "outcome")
    assert outcomes == [(1, "unchanged"), (2, "inserted"), (3, "inserted")]

    new_history_df = sales(spark, {"listingkey": 2, "closeprice": 1}, {"listingkey": 4})
    new_history_df.write.mode("append").parquet(f"{tmp_path}/sold_history.parquet")
    for _ in range(2):
        merged_df = merge_feed_into_sales(spark, str(tmp_path), f"{tmp_path}/output")
        outcomes = collect_sorted_rows(merged_df, "listingkey", "outcome")
        assert outcomes == [
            (1, "unchanged"),
            (2, "updated"),
            (3, "inserted"),
            (4, "unchanged"),
        ]


def test_incremental_refresh_matches_full_recomputation(spark, tmp_path):
    # Each run is (new extract's month, new extract's price, month of `since`, expected row).
    runs = [
        (3, 10, 3, (1, 1, 10)),
        (4, 20, 3, (2, 2, 15)),
        (None, None, 4, (2, 1, 15)),
        (5, 30, 6, (3, 0, 20)),
        (3, 60, 2, (4, 4, 30)),
        (3, 30, 5, (5, 1, 30)),
    ]
    for extract_month, price, since_month, expected in runs:
        if extract_month:
            extract_df = sales(
                spark,
                {"extracted_at": datetime(2026, extract_month, 3), "closeprice": price},
            )
            extract_df.write.mode("append").parquet(f"{tmp_path}/sold_history.parquet")
        summary_df = refresh_county_months(
            spark, str(tmp_path), f"{tmp_path}/out", f"2026-0{since_month}-01"
        )
        assert collect_sorted_rows(
            summary_df, "sale_count", "added_count", "mean_closeprice"
        ) == [expected]
