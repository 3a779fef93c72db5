import numpy as np
import pytest

from hearthline.models import neighborhoods
from hearthline.queries import places
from hearthline.queries.catalog import load_expected_sql
from hearthline.queries.inputs import Tables
from hearthline.sources.literals import create_literal_df
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    centers,
    collect_sorted_rows,
)

COORDINATE_COLUMNS = ["latitude", "longitude"]


def make_points_df(spark, points):
    return create_literal_df(spark, points, "latitude double, longitude double")


def lloyd_step(points, centroids):
    """Run one Lloyd iteration and return each cluster's size, cost and updated centroid."""
    squared_distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    labels = squared_distances.argmin(axis=1)
    updated_centroids = [
        points[labels == i].mean(axis=0) if (labels == i).any() else centroid
        for i, centroid in enumerate(centroids)
    ]
    costs = np.bincount(labels, squared_distances.min(axis=1), len(centroids))
    return (
        np.bincount(labels, minlength=len(centroids)),
        costs,
        np.array(updated_centroids),
    )


def assert_converged_fit(fit_pdf, points, k):
    fit_pdf = fit_pdf.sort_values(COORDINATE_COLUMNS)
    member_counts, costs, updated_centroids = lloyd_step(
        points, fit_pdf[COORDINATE_COLUMNS].to_numpy()
    )
    assert fit_pdf.center_id.tolist() == list(range(len(fit_pdf))) and len(fit_pdf) <= k
    assert (
        fit_pdf.member_count.tolist() == member_counts.tolist()
        and member_counts.min() > 0
    )
    assert fit_pdf.cost.to_numpy() == pytest.approx(costs)
    assert lloyd_step(points, updated_centroids)[1].sum() > 0.99 * costs.sum()


@pytest.fixture(scope="module")
def points(spark, data_dir):
    return np.array(
        collect_sorted_rows(Tables(spark, data_dir).clean_sales(), *COORDINATE_COLUMNS)
    )


@pytest.fixture(scope="module")
def refined(spark, data_dir, points):
    centroids = (
        Tables(spark, data_dir)
        .centers()
        .orderBy("center_id")
        .toPandas()[COORDINATE_COLUMNS]
        .to_numpy()
    )
    for _ in range(10):
        centroids = lloyd_step(points, centroids)[2]
    return centroids


def test_refine_centers_matches_numpy_lloyd_iterations(
    spark, data_dir, points, refined
):
    actual_pdf = places.refine_centers(spark, data_dir).orderBy("center_id").toPandas()
    assert actual_pdf[COORDINATE_COLUMNS].to_numpy() == pytest.approx(
        refined, rel=1e-12
    )
    assert actual_pdf.member_count.tolist() == lloyd_step(points, refined)[0].tolist()


def test_fit_converges_to_lower_cost_than_refined_centers(
    spark, data_dir, points, refined
):
    fit_pdf = places.fit_neighborhoods(spark, data_dir).toPandas()
    assert_converged_fit(fit_pdf, points, 500)
    assert fit_pdf.cost.sum() < lloyd_step(points, refined)[1].sum()


def test_cost_decreases_as_k_increases(spark, data_dir, points):
    fits_by_k = places.neighborhood_count_sweep(spark, data_dir).toPandas().groupby("k")
    for k, fit_pdf in fits_by_k:
        assert_converged_fit(fit_pdf, points, k)
    assert tuple(fits_by_k.groups) == places.SWEEP_CLUSTER_COUNTS
    assert fits_by_k.cost.sum().is_monotonic_decreasing


def test_spatial_features_match_reference_sql_on_saved_centers(
    spark, data_dir, tmp_path
):
    features_df = places.spatial_features(spark, data_dir, str(tmp_path))
    quoted_centers_path = f"'{tmp_path}/centers/*.parquet'"
    sql = load_expected_sql()["spatial_features_given_centers"].replace(
        "area_centers", quoted_centers_path
    )
    assert_matches_sql(features_df, sql, data_dir)


def test_recovers_well_separated_clusters_regardless_of_partitioning(spark):
    rng = np.random.default_rng(0)
    true_centers = np.array([(33.0 + i, -120.0 + i % 3) for i in range(8)])
    points_df = make_points_df(
        spark,
        (
            np.repeat(true_centers, 400, axis=0) + rng.normal(0, 0.02, (3200, 2))
        ).tolist(),
    )

    fit_rows = collect_sorted_rows(
        neighborhoods.fit_neighborhoods(points_df, k=8, restarts=3)
    )

    assert np.array(fit_rows)[:, 1:3] == pytest.approx(true_centers, abs=0.01)
    assert_same_rows(
        collect_sorted_rows(
            neighborhoods.fit_neighborhoods(points_df.repartition(5), k=8, restarts=3)
        ),
        fit_rows,
    )


def test_more_restarts_reduce_cost(spark):
    points_df = make_points_df(
        spark, np.random.default_rng(0).random((600, 2)).tolist()
    )
    single_start_cost, multi_start_cost = (
        neighborhoods.fit_neighborhoods(points_df, k=40, restarts=n)
        .toPandas()
        .cost.sum()
        for n in (1, 10)
    )
    assert multi_start_cost < single_start_cost


def test_dense_points_yield_k_centers_and_non_convergence_is_logged(spark, caplog):
    points_df = make_points_df(
        spark, (34 + 0.0002 * np.random.default_rng(0).random((16_001, 2))).tolist()
    )
    assert neighborhoods.sweep_neighborhoods(points_df, [500]).count() == 500
    assert "not settled" not in caplog.text
    neighborhoods.sweep_neighborhoods(points_df, [500], max_iterations=1)
    assert "not settled" in caplog.text


def test_fewer_points_than_centers(spark):
    points_df = make_points_df(
        spark, [(35, -118), (34, -119), (34, -119), (None, -118)]
    )
    assert collect_sorted_rows(neighborhoods.fit_neighborhoods(points_df)) == [
        (0, 34, -119, 2, 0),
        (1, 35, -118, 1, 0),
    ]
    assert neighborhoods.fit_neighborhoods(points_df.limit(0)).isEmpty()


def test_empty_cluster_keeps_its_center(spark):
    initial_centers_df = centers(spark, (7, 34, -118), (8, 34, -118))
    refined_df = neighborhoods.refine_centers(
        make_points_df(spark, [(35, -118), (37, -118)]),
        initial_centers_df,
        iterations=1,
    )
    assert collect_sorted_rows(refined_df) == [(7, 36, -118, 2), (8, 34, -118, 0)]
    result_df = neighborhoods.refine_centers(
        make_points_df(spark, []), initial_centers_df
    )
    assert collect_sorted_rows(result_df, "member_count") == [(0,), (0,)]
