import random
from datetime import date, timedelta

import numpy as np
import pytest

from hearthline.operators import comparables
from hearthline.operators.comparables import find_comparable_sales
from hearthline.sources.literals import create_literal_df
from tests.support import assert_same_rows, great_circle_miles, collect_sorted_rows

SCHEMA = "listingkey bigint, closedate date, latitude double, longitude double, price_per_sqft double"


def generate_synthetic_sales():
    """Generate sales in sparse and dense areas, with skew on one location, date and listing key."""
    rng = random.Random(5)

    def make_sale(max_offset, day_range=(0, 400), key_range=(0, 10**6)):
        lat_offset, lon_offset = (
            rng.uniform(-max_offset, max_offset) for _ in range(2)
        )
        close_date = date(2025, 1, 1) + timedelta(days=rng.randint(*day_range))
        return (
            rng.randint(*key_range),
            close_date,
            34 + lat_offset,
            -118 + lon_offset,
            float(rng.randint(100, 900)),
        )

    return [
        *(make_sale(0.2) for _ in range(400)),
        *(make_sale(0.004) for _ in range(500)),
        *(make_sale(0, day_range=(100, 110), key_range=(0, 12)) for _ in range(500)),
        *(make_sale(0.02, day_range=(200, 200)) for _ in range(300)),
        *(make_sale(0, day_range=(111, 113), key_range=(0, 0)) for _ in range(40)),
        *(make_sale(0.001, key_range=(0, 0)) for _ in range(200)),
    ]


def brute_force_comparables(rows):
    points = np.array([row[2:4] for row in rows]).T
    for sale in rows:
        key, close_date, *point, _ = sale
        nearest_comps = sorted(
            (miles, close_date - candidate[1], candidate[0], candidate[4])
            for miles, candidate in zip(
                great_circle_miles(point, points).tolist(), rows
            )
            if miles <= 1
            and candidate[0] != key
            and 1 <= (close_date - candidate[1]).days <= 180
        )[:5]
        prices = [comp[3] for comp in nearest_comps]
        yield (
            *sale,
            len(nearest_comps),
            *(
                (sum(prices) / len(prices), nearest_comps[-1][0])
                if nearest_comps
                else (None, None)
            ),
        )


@pytest.mark.parametrize(
    "max_searches_per_cell", [10**6, 20], ids=["one radius", "shrinking radius"]
)
def test_matches_brute_force_search(spark, max_searches_per_cell):
    rows = generate_synthetic_sales()
    rows_with_nulls = [(None, *rows[0][1:]), (*rows[0][:4], None)]
    sales_df = create_literal_df(spark, rows + rows[:50] + rows_with_nulls, SCHEMA)
    comps_df = find_comparable_sales(
        sales_df, max_searches_per_cell=max_searches_per_cell
    )
    assert_same_rows(
        collect_sorted_rows(comps_df), brute_force_comparables(sorted(set(rows)))
    )


def test_lookback_window_spans_1_to_180_days(spark):
    close_date = date(2026, 1, 1)
    rows = [
        (age_days, close_date - timedelta(days=age_days), 34.0, -118.0, float(age_days))
        for age_days in (0, 1, 180, 181)
    ]
    comps_df = find_comparable_sales(
        create_literal_df(spark, [*rows, (9, close_date, 34.0, -118.0, 9.0)], SCHEMA)
    )
    result_df = comps_df.filter("listingkey = 9")
    assert collect_sorted_rows(result_df, "comp_count", "comp_price_per_sqft") == [
        (2, 90.5)
    ]


def test_resales_at_same_location_at_most_double_candidate_pairs(spark, monkeypatch):
    pair_dfs = []
    original_pairs = comparables._Grid._pairs

    def pairs_spy(*args):
        pair_dfs.append(original_pairs(*args))
        return pair_dfs[-1]

    def count_candidate_pairs(num_listings):
        pair_dfs.clear()
        find_comparable_sales(
            spark.range(24_000).selectExpr(
                f"id % {num_listings} AS listingkey",
                "DATE '2025-01-01' + int(pmod(hash(id), 150)) AS closedate",
                "34D AS latitude",
                "-118D AS longitude",
                "double(id) AS price_per_sqft",
            )
        )
        return sum(df.count() for df in pair_dfs)

    monkeypatch.setattr(comparables._Grid, "_pairs", pairs_spy)
    assert count_candidate_pairs(12_000) <= 2 * count_candidate_pairs(24_000)


def test_empty_input(spark):
    assert find_comparable_sales(create_literal_df(spark, [], SCHEMA)).isEmpty()
