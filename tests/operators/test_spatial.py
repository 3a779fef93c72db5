from datetime import date

import numpy as np
import pytest

from hearthline.operators import spatial
from hearthline.operators.features import engineer
from hearthline.operators.nearest import add_nearest_site
from hearthline.sources.literals import create_literal_df
from tests.support import centers, great_circle_miles, collect_sorted_rows, sales


def places(spark, *points):
    rows = ((index, *point) for index, point in enumerate(points))
    return create_literal_df(spark, rows, "at int, latitude double, longitude double")


@pytest.mark.parametrize("sites_per_pass", [100, 2, 1])
def test_nearest_site_breaks_ties_by_lowest_id_for_any_batch_size(
    spark, sites_per_pass
):
    sites_df = centers(spark, (12, 0, 2), (9, 0, 0), (100, 0, 2), (3, 50, 50))
    points_df = places(spark, (0, 1), (0, 3), (900, 900), (None, 1))
    matched_df = add_nearest_site(
        points_df, sites_df, "center_id", max_sites_per_pass=sites_per_pass
    )
    assert collect_sorted_rows(matched_df, "at", "site_id") == [
        (0, 9),
        (1, 12),
        (2, 3),
        (3, None),
    ]


def test_neighborhood_id_is_null_without_centers(spark):
    assigned_df = spatial.assign_neighborhoods(
        places(spark, (34, -118)), centers(spark)
    )
    assert collect_sorted_rows(assigned_df, "micro_neighborhood_id") == [(None,)]


def test_nearest_shore_point_matches_brute_force_worldwide(spark):
    rng = np.random.default_rng(3)
    home_coords, shore_coords = (
        rng.uniform((-90, -180), (90, 180), (count, 2)) for count in (2000, 300)
    )
    pairwise_miles = great_circle_miles(
        home_coords.T[:, :, None], shore_coords.T[:, None, :]
    )
    shoreline_df = places(spark, *shore_coords.tolist()).withColumnRenamed(
        "at", "point_id"
    )

    matched_df = spatial.nearest_shore_point(
        places(spark, *home_coords.tolist()), shoreline_df
    )

    _, point_ids, shore_miles = zip(
        *collect_sorted_rows(matched_df, "at", "point_id", "shore_miles")
    )
    assert np.array_equal(point_ids, pairwise_miles.argmin(axis=1))
    assert np.array_equal(shore_miles, pairwise_miles.min(axis=1).round(2))


def test_coast_distance_with_default_and_custom_anchors(spark):
    points_df = places(spark, (34.0195, -118.4912), (None, -118))
    assert collect_sorted_rows(
        spatial.distance_to_coast(points_df), "distance_to_coast_miles"
    ) == [(None,), (0,)]
    custom_anchor_df = spatial.distance_to_coast(
        points_df, anchors=[(35.0195, -118.4912)]
    )
    assert collect_sorted_rows(custom_anchor_df, "distance_to_coast_miles") == [
        (None,),
        (69.05,),
    ]


def test_momentum_lag_skips_missing_months_but_not_null_price_months(spark):
    month_prices = [(1, 100), (1, 200), (3, 300), (4, None), (5, 500)]
    rows = [
        {
            "listingkey": key,
            "closedate": date(2026, month, 1),
            "closeprice": price,
            "livingarea": 1,
        }
        for key, (month, price) in enumerate(month_prices)
    ]
    incomplete_rows = [
        {"listingkey": 5, "latitude": None},
        {"listingkey": 6, "closedate": None},
    ]
    features_df = spatial.add_spatial_features(
        engineer(sales(spark, *rows, *incomplete_rows)), centers(spark, (12, 34, -118))
    )
    assert collect_sorted_rows(
        features_df, "listingkey", "micro_neighborhood_id", "price_momentum_lag1"
    ) == [
        (0, "12", None),
        (1, "12", None),
        (2, "12", 150),
        (3, "12", 300),
        (4, "12", None),
        (5, None, None),
        (6, "12", None),
    ]
