from datetime import date

import pytest

from hearthline.operators.rates import (
    join_rate_as_of,
    enrich_with_rates,
    compute_monthly_rates,
    count_unmatched_rates,
    add_monthly_payment,
)
from hearthline.schemas import SOLD
from tests.support import physical_plan, rates, collect_sorted_rows, sales


@pytest.fixture
def series(spark):
    return rates(
        spark,
        (date(2026, 1, 8), 6.0),
        (date(2026, 1, 8), 6.5),
        (date(2026, 2, 5), None),
        (date(2026, 3, 5), 6.0),
        (None, 9.0),
    )


def test_computes_monthly_mean_rates(series):
    assert collect_sorted_rows(compute_monthly_rates(series)) == [
        ("2026-01", 6.25, 2),
        ("2026-02", None, 0),
        ("2026-03", 6, 1),
    ]


def test_enrichment_keeps_all_rows_and_does_not_forward_fill(spark, series):
    close_dates = [
        date(2026, 1, 31),
        date(2026, 2, 1),
        date(2026, 2, 1),
        date(2026, 4, 1),
        None,
    ]
    enriched_df = enrich_with_rates(
        sales(spark, *({"closedate": close_date} for close_date in close_dates)),
        series,
        SOLD,
    )

    assert collect_sorted_rows(enriched_df, "rate_30yr_fixed") == [(None,)] * 4 + [
        (6.25,)
    ]
    assert collect_sorted_rows(count_unmatched_rates(enriched_df)) == [(5, 4, 1, 2)]
    assert "BroadcastHashJoin" in physical_plan(enriched_df)


def test_as_of_join_uses_latest_non_null_rate(spark, series):
    expected = {
        None: None,
        date(2026, 1, 7): None,
        date(2026, 1, 8): 6.25,
        date(2026, 3, 4): 6.25,
        date(2026, 3, 5): 6.0,
        date(2099, 1, 1): 6.0,
    }
    sales_df = sales(spark, *({"closedate": close_date} for close_date in expected))
    joined_df = join_rate_as_of(sales_df, series, "closedate")
    assert (
        dict(collect_sorted_rows(joined_df, "closedate", "rate_30yr_fixed")) == expected
    )
    unmatched_df = join_rate_as_of(sales_df, rates(spark), "closedate")
    assert collect_sorted_rows(unmatched_df, "rate_date") == [(None,)] * 6


def test_monthly_payment_requires_positive_rate(spark):
    loans_df = spark.sql(
        "SELECT 1e5 AS closeprice, explode(array(6D, 0D, -1D, NULL)) AS rate_30yr_fixed"
    )
    payments = collect_sorted_rows(add_monthly_payment(loans_df), "monthly_payment")
    assert payments == [(None,)] * 3 + [(pytest.approx(599.55, abs=0.005),)]
