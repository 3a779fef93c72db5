"""NumPy helpers for nearest-neighbor search and k-means, applied to one Arrow batch at a time.

Point sets are arrays of shape ``(n_dimensions, n_points)``.
"""

from operator import itemgetter

import numpy as np

from hearthline.functions.evaluation import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_DISTANCES_PER_BLOCK = 1 << 15


def unit_vectors(degrees: np.ndarray) -> np.ndarray:
    """Convert lat/lon to unit vectors, whose chord lengths preserve great-circle distance order."""
    lat, lon = np.radians(degrees)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def squared_distances(points: np.ndarray, sites: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances with shape ``(n_points, n_sites)``."""
    return sum(np.square(np.subtract.outer(p, s)) for p, s in zip(points, sites))


def nearest_sites(
    points: np.ndarray, sites: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest site index (the lowest on ties) and the squared distance to it.

    The search is exact. Points are split into blocks as in a k-d tree, and each block is compared
    only with the sites that could be nearest to some location in its bounding box.
    """
    count = points.shape[1]
    nearest = np.zeros(count, dtype=np.int64)
    sq_dist = np.zeros(count)
    stack = [(np.arange(count), np.arange(sites.shape[1]))] if count else []
    while stack:
        point_idx, candidates = stack.pop()
        block = points.take(point_idx, axis=1)
        low = block.min(axis=1, keepdims=True)
        high = block.max(axis=1, keepdims=True)
        candidates = candidates[
            ~_dominated_site_mask(sites.take(candidates, axis=1), low, high)
        ]
        if (len(point_idx) - 1) * (len(candidates) - 1) <= _MAX_DISTANCES_PER_BLOCK:
            dist_matrix = squared_distances(block, sites.take(candidates, axis=1))
            best = dist_matrix.argmin(axis=1)
            nearest[point_idx], sq_dist[point_idx] = (
                candidates[best],
                dist_matrix[np.arange(len(best)), best],
            )
        else:
            mid = len(point_idx) // 2
            partitioned = point_idx[block[(high - low).argmax()].argpartition(mid)]
            stack += [(partitioned[:mid], candidates), (partitioned[mid:], candidates)]
    return nearest, sq_dist


def cluster_totals(
    points: np.ndarray, weights: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    """Assign points to their nearest center and sum weight, cost and axis offsets per cluster."""
    nearest, sq_dist = nearest_sites(points, centers)
    terms = (1.0, sq_dist, *(points - centers.take(nearest, axis=1)))
    return np.stack(
        [np.bincount(nearest, weights * term, centers.shape[1]) for term in terms]
    )


def centroid_shifts(totals: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the shift from each center to its cluster mean, and the total cost reduction."""
    weight, _, *offsets = totals
    shifts = np.stack(offsets) / np.maximum(weight, 1)
    return shifts, float((np.square(shifts).sum(axis=0) * weight).sum())


def init_centers(
    points: np.ndarray, weights: np.ndarray, count: int, seed: list[int]
) -> np.ndarray:
    """Select up to ``count`` initial centers from weighted points sorted by their first coordinate.

    Uses greedy k-means++ (Arthur and Vassilvitskii, 2007).
    """
    rng = np.random.default_rng(seed)
    center_idx = [rng.choice(len(weights), p=weights / weights.sum())]
    sq_dist = squared_distances(points[:, center_idx], points)[0]

    def score_candidate(
        candidate: int, radius: float
    ) -> tuple[float, int, slice, np.ndarray]:
        """Compute a candidate's cost reduction and the new distances in the slice it can affect."""
        window = slice(
            *points[0].searchsorted(points[0, candidate] + [-radius, radius])
        )
        offsets = points[:, window] - points[:, [candidate]]
        new_sq_dist = np.minimum(
            np.einsum("ap,ap->p", offsets, offsets), sq_dist[window]
        )
        cost_reduction = np.einsum(
            "p,p->", sq_dist[window] - new_sq_dist, weights[window]
        )
        return cost_reduction, candidate, window, new_sq_dist

    while len(center_idx) < count and sq_dist.any():
        cum_cost, radius = np.cumsum(sq_dist * weights), np.sqrt(sq_dist.max())
        candidates = cum_cost.searchsorted(
            (1 - rng.random(2 + int(np.log(count)))) * cum_cost[-1]
        )
        _, best, window, new_sq_dist = max(
            (score_candidate(c, radius) for c in candidates), key=itemgetter(0)
        )
        center_idx.append(best)
        sq_dist[window] = new_sq_dist
    return points[:, center_idx]


def _dominated_site_mask(
    sites: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Flag sites that are farther than the most central site from every bounding box corner."""
    pivot = sites[:, [np.square(sites - (low + high) / 2).sum(axis=0).argmin()]]
    corners = np.where(sites > pivot, high, low)
    site_sq_dist = np.square(corners - sites).sum(axis=0)
    pivot_sq_dist = np.square(corners - pivot).sum(axis=0)
    return site_sq_dist - pivot_sq_dist > 1e-12 * (
        site_sq_dist + np.square(high - low).sum()
    )
