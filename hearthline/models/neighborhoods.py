"""Cluster sales into micro-neighborhoods with k-means on raw, unscaled latitude and longitude.

Each fit keeps the lowest-cost result of several runs. MLlib would scan the sales dozens of times
per run and cannot warm-start from stored centers, so this module updates all runs together, with
one Spark aggregation over all points per Lloyd iteration. Centers are initialized with k-means||
(Bahmani et al., "Scalable K-Means++", 2012). Only the candidates (a fixed multiple of k) and the
centers are collected to the driver.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from hearthline.errors import InputError
from hearthline.functions.points import (
    cluster_totals,
    centroid_shifts,
    nearest_sites,
    init_centers,
)
from hearthline.operators.nearest import MAX_SITES_PER_PASS, add_nearest_site
from hearthline.operators.selection import filter_has_coordinates
from hearthline.sources.literals import create_literal_df
from hearthline.workspace import Materialized, kept_on_executors, materialize_to_parquet

_COORDINATE_COLUMNS = ("latitude", "longitude")
_CLUSTER_TOTAL_COLUMNS = ("weight", "cost", "north_offset", "east_offset")
_CENTER_SCHEMA = (
    "center_id bigint, latitude double, longitude double, member_count bigint"
)

_SEEDING_PASSES = 3
_CANDIDATES_PER_CENTER_AND_PASS = 3

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Clustering:
    """Cluster centers and the ``cluster_totals`` of all sales, computed for those exact centers."""

    centers: np.ndarray
    totals: np.ndarray

    @property
    def cost(self) -> float:
        return float(self.totals[1].sum())

    def describe(self) -> list[tuple[float, float, int, float]]:
        """Return the latitude, longitude, member count and cost of each center."""
        return list(
            zip(
                *self.centers.tolist(),
                map(round, self.totals[0]),
                self.totals[1].tolist(),
            )
        )


def fit_neighborhoods(
    df: DataFrame, k: int = 500, seed: int = 42, restarts: int = 10
) -> DataFrame:
    """Return the centers of the lowest-cost k-means run; see ``sweep_neighborhoods``."""
    return sweep_neighborhoods(df, [k], seed, restarts).drop("k")


def sweep_neighborhoods(
    df: DataFrame,
    k_values: Sequence[int],
    seed: int = 42,
    restarts: int = 1,
    tolerance: float = 0.002,
    max_iterations: int = 300,
) -> DataFrame:
    """Fit k-means for several values of k, sharing each pass over the data.

    Args:
        df: Sales to cluster. Rows without coordinates are ignored.
        k_values: Cluster counts to fit. Fewer than k distinct points yields fewer than k centers.
        seed: Random seed. Results are deterministic for the same sales and seed.
        restarts: Number of runs per k. The run with the lowest cost over all sales is kept.
        tolerance: A run converges once another iteration would reduce its cost by less than this
            fraction.
        max_iterations: Maximum number of iterations. Logs a warning if any run has not converged.

    Returns:
        One row per ``k`` and non-empty cluster, with ``center_id`` (zero-based, ordered by latitude
        then longitude), coordinates, ``member_count`` and ``cost`` (the within-cluster sum of
        squared distances).
    """
    _check_model_size(sum(k_values) * restarts)
    with _build_weighted_points(df) as materialized, kept_on_executors(
        materialized.frame
    ) as points:
        runs = list(product(k_values, range(restarts))) if materialized.rows else []
        fits = (
            _fit_starts(points, runs, seed, tolerance, max_iterations) if runs else {}
        )

    rows = []
    for k in k_values if fits else ():
        best_fit = min(
            (fits[k, restart] for restart in range(restarts)), key=lambda fit: fit.cost
        )
        non_empty_centers = (center for center in best_fit.describe() if center[2] > 0)
        rows += [
            (k, center_id, *center)
            for center_id, center in enumerate(non_empty_centers)
        ]
    return create_literal_df(
        df.sparkSession, rows, f"k int, {_CENTER_SCHEMA}, cost double"
    )


def refine_centers(
    df: DataFrame, centers: DataFrame, iterations: int = 10
) -> DataFrame:
    """Run a fixed number of Lloyd iterations from existing centers, preserving their ids.

    Centers of empty clusters do not move. ``member_count`` reflects the final positions.
    """
    centers_table = centers.orderBy("center_id").limit(MAX_SITES_PER_PASS + 1).toArrow()
    _check_model_size(centers_table.num_rows)
    if not centers_table.num_rows:
        return create_literal_df(df.sparkSession, [], _CENTER_SCHEMA)
    with _build_weighted_points(df) as points:
        [fit] = _assign_clusters(
            points.frame,
            [
                np.stack(
                    [centers_table[axis].to_numpy() for axis in _COORDINATE_COLUMNS]
                )
            ],
        )
        for _ in range(iterations):
            [fit] = _assign_clusters(
                points.frame, [fit.centers + centroid_shifts(fit.totals)[0]]
            )
    rows = (
        (center_id, *center[:3])
        for center_id, center in zip(
            centers_table["center_id"].to_pylist(), fit.describe()
        )
    )
    return create_literal_df(df.sparkSession, rows, _CENTER_SCHEMA)


def _check_model_size(center_count: int) -> None:
    if center_count > MAX_SITES_PER_PASS:
        raise InputError(
            f"Every task holds all centers, so at most {MAX_SITES_PER_PASS} can be fitted"
        )


def _build_weighted_points(df: DataFrame) -> Materialized:
    """Materialize distinct points weighted by sale count, sorted for spatial locality in batches."""
    points = (
        filter_has_coordinates(df)
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(expr("double(count(*)) AS weight"))
    )
    return materialize_to_parquet(
        points.sortWithinPartitions(expr("floor(latitude * 4)"), "longitude"), "points"
    )


def _fit_starts(
    points: DataFrame,
    runs: Sequence[tuple[int, int]],
    seed: int,
    tolerance: float,
    max_iterations: int,
) -> dict[tuple[int, int], _Clustering]:
    """Run Lloyd's algorithm and return the final clustering for each ``(k, restart)`` pair."""
    candidates = _sample_candidates(points, max(k for k, _ in runs), seed)
    weights = _assign_clusters(points, [candidates])[0].totals[0]
    active_centers = {
        (k, restart): init_centers(candidates, weights, k, [seed, restart])
        for k, restart in runs
    }
    fits = {}
    for _ in range(max_iterations):
        # Sort centers into id order before assignment so that ties resolve to the lowest id.
        sorted_centers = [
            centers[:, np.lexsort(centers[::-1])] for centers in active_centers.values()
        ]
        for run, fit in zip(
            list(active_centers), _assign_clusters(points, sorted_centers)
        ):
            fits[run] = fit
            shifts, cost_reduction = centroid_shifts(fit.totals)
            active_centers[run] = centers = fit.centers + shifts
            if len(empty_clusters := np.flatnonzero(fit.totals[0] == 0)):
                indices_by_cost = np.argsort(
                    weights * nearest_sites(candidates, centers)[1]
                )
                centers[:, empty_clusters] = candidates[
                    :, indices_by_cost[-len(empty_clusters) :]
                ]
            elif cost_reduction <= tolerance * fit.cost:
                del active_centers[run]
        if not active_centers:
            return fits
    logger.warning(
        "%d k-means starts had not settled after %d passes",
        len(active_centers),
        max_iterations,
    )
    return fits


def _sample_candidates(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """Sample distinct points, weighted by sale count times squared distance to prior candidates.

    Each point gets an exponentially distributed sort key with that weight as its rate, and each
    pass takes the smallest keys. Keys are derived from a hash of the coordinates, so the sample
    does not depend on partitioning or row order.
    """
    samples_per_pass, candidates = _CANDIDATES_PER_CENTER_AND_PASS * k, []
    weighted_df = points.withColumn("rate", col("weight"))
    for pass_index in range(_SEEDING_PASSES):
        if pass_index:
            rows = ((i, *point) for i, point in enumerate(candidates))
            sites = create_literal_df(
                points.sparkSession, rows, "id int, latitude double, longitude double"
            )
            rate = expr("weight * squared_distance")
            weighted_df = (
                add_nearest_site(points, sites, "id")
                .withColumn("rate", rate)
                .filter("rate > 0")
            )
        uniform_sql = f"(xxhash64({seed}L, {pass_index}, latitude, longitude) / pow(2, 64) + 0.5D)"
        sample = (
            weighted_df.orderBy(
                expr(f"-ln({uniform_sql}) / rate"), *_COORDINATE_COLUMNS
            )
            .select(*_COORDINATE_COLUMNS)
            .take(samples_per_pass)
        )
        candidates += sample
        if len(sample) < samples_per_pass:
            break
    return np.array(sorted(candidates)).T.copy()


def _assign_clusters(
    points: DataFrame, center_sets: Sequence[np.ndarray]
) -> list[_Clustering]:
    """Compute the cluster totals for every set of centers in a single pass over the points."""
    end_offsets = np.cumsum([centers.shape[1] for centers in center_sets])

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(_CLUSTER_TOTAL_COLUMNS), end_offsets[-1]))
        for batch in batches:
            coordinates = np.stack(
                [batch[axis].to_numpy() for axis in _COORDINATE_COLUMNS]
            )
            weights = batch["weight"].to_numpy()
            totals += np.hstack(
                [
                    cluster_totals(coordinates, weights, centers)
                    for centers in center_sets
                ]
            )
        [slots] = totals[0].nonzero()
        yield pa.RecordBatch.from_arrays(
            [slots, *totals[:, slots]], ["slot", *_CLUSTER_TOTAL_COLUMNS]
        )

    partial_totals_df = points.mapInArrow(
        aggregate_partition,
        f"slot bigint, {' double, '.join(_CLUSTER_TOTAL_COLUMNS)} double",
    )
    sum_exprs = (expr(f"sum({name}) AS {name}") for name in _CLUSTER_TOTAL_COLUMNS)
    totals_table = partial_totals_df.groupBy("slot").agg(*sum_exprs).toArrow()
    totals = np.zeros((len(_CLUSTER_TOTAL_COLUMNS), end_offsets[-1]))
    totals[:, totals_table["slot"].to_numpy()] = [
        totals_table[name].to_numpy() for name in _CLUSTER_TOTAL_COLUMNS
    ]
    return list(map(_Clustering, center_sets, np.hsplit(totals, end_offsets[:-1])))
