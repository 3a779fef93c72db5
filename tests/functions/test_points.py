import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthline.functions.points import nearest_sites, init_centers


@settings(deadline=None, max_examples=40, database=None)
@given(
    seed=st.integers(0, 2**32),
    axes=st.sampled_from([2, 3]),
    grid=st.sampled_from([3, 30, 10**9]),
    offset=st.sampled_from([0, 50, 1e18]),
)
def test_pruned_search_matches_brute_force(seed, axes, grid, offset):
    rng = np.random.default_rng(seed)
    points = rng.integers(grid, size=(axes, 3000)) / grid + offset
    sites = rng.integers(grid, size=(axes, 200)) / grid
    distances = ((points[:, :, None] - sites[:, None, :]) ** 2).sum(axis=0)

    nearest_indices, nearest_distances = nearest_sites(points, sites)

    assert np.array_equal(nearest_indices, distances.argmin(axis=1))
    assert nearest_distances == pytest.approx(distances.min(axis=1))


def test_nearest_sites_handles_empty_input():
    assert nearest_sites(np.empty((2, 0)), np.ones((2, 3)))[0].size == 0


def test_init_centers_returns_all_points_when_fewer_than_count():
    points = np.array([[1.0, 1.0, 2.0], [5.0, 6.0, 5.0]])
    centers = init_centers(points, np.array([1.0, 100.0, 1.0]), count=10, seed=[1])
    assert sorted(centers.T.tolist()) == points.T.tolist()
