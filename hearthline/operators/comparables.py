"""Exact k-nearest-neighbor search for the recent comparables of every sale, at any density.

Pairing all sales within the search radius would be quadratic in a city or a high-rise. Three
optimizations keep the work proportional to the number of sales instead:

* Sales with the same location and day share their searches, and only the few of them that can win
  a tie-break are candidates. Those whose listing has closed before share a *deep* search, which
  fetches enough extra candidates that each can filter out its own listing afterwards.
* Searches in dense cells are tried at a quarter of the radius first. One that finds enough
  candidates there is resolved, since nothing further out can be nearer.
* Searches are equi-joined to candidates on grid cell and time period, so that only neighbors in
  both space and time are ever compared.
"""

import math
from dataclasses import dataclass, replace
from statistics import fmean

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, desc, expr, row_number, unix_date

from hearthline.functions.geo import EARTH_RADIUS_MILES, haversine_miles
from hearthline.functions.numbers import double_literal
from hearthline.operators.joins import join_lookup
from hearthline.operators.selection import filter_not_null
from hearthline.workspace import Materialized, checkpoint, materialize_to_parquet

SALE_COLUMNS = ("listingkey", "closedate", "latitude", "longitude", "price_per_sqft")

_LOCATION_DAY_KEY = ["latitude", "longitude", "day"]
_SEARCH_KEY = [*_LOCATION_DAY_KEY, "is_deep", "own_lane"]
_CELL_KEY = ["cell_x", "cell_y"]

_REFINEMENT_FACTOR = 4
_MIN_RADIUS_MILES = 1e-6
_PROJECTION_TOLERANCE_MILES = 1e-9
_HOT_DAY_FACTOR = 20
_HOT_LISTING_FRACTION = 0.1


def find_comparable_sales(
    sales_df: DataFrame,
    max_comps: int = 5,
    radius_miles: float = 1.0,
    lookback_days: int = 180,
    max_searches_per_cell: int = 64,
) -> DataFrame:
    """Benchmark each distinct sale against its nearest earlier sales of other listings.

    Ties in distance are broken by later close date, then lower listing key, then lower price.

    Args:
        sales_df: Sales with the ``SALE_COLUMNS``; rows with a null in any of them are dropped.
        max_comps: Maximum number of comparables per sale.
        radius_miles: Maximum distance to a comparable.
        lookback_days: Length of the lookback window, which excludes the day of the sale.
        max_searches_per_cell: Density threshold above which a smaller radius is tried first. It
            affects performance only.

    Returns:
        The ``SALE_COLUMNS``, ``comp_count``, the comparables' mean ``comp_price_per_sqft`` and
        their maximum distance, ``farthest_miles``.
    """
    distinct_sales = (
        filter_not_null(sales_df, *SALE_COLUMNS).select(*SALE_COLUMNS).distinct()
    )
    materialized = materialize_to_parquet(
        distinct_sales.withColumn("day", unix_date("closedate")), "distinct-sales"
    )
    sales, hot_listings = _with_search_strategy(materialized)
    grid = _Grid(
        max_comps, lookback_days, max_searches_per_cell, hot_listings
    ).covering(materialized.frame)
    searches = sales.select(*_SEARCH_KEY).filter(f"day > {grid.first_day}").distinct()
    candidates = _select_candidates(materialized.frame, max_comps)
    search_results = grid.search(
        grid.on_map(searches), grid.on_map(candidates), radius_miles
    )
    other_listing_comps = (
        "filter(coalesce(comps, array()), comp -> comp.comp_listingkey != listingkey)"
    )
    price_sum = (
        "aggregate(comps.comp_price_per_sqft, 0D, (total, price) -> total + price)"
    )
    return (
        join_lookup(sales, search_results, _SEARCH_KEY)
        .selectExpr(
            *SALE_COLUMNS, f"slice({other_listing_comps}, 1, {max_comps}) AS comps"
        )
        .selectExpr(
            *SALE_COLUMNS,
            "size(comps) AS comp_count",
            f"try_divide({price_sum}, size(comps)) AS comp_price_per_sqft",
            "array_max(comps.miles) AS farthest_miles",
        )
    )


def _with_search_strategy(sales: Materialized) -> tuple[DataFrame, tuple[int, ...]]:
    """Add the columns that determine how a sale excludes earlier sales of its own listing.

    Most resales use a deep search (``is_deep``). Hot listings, the few that make up a large share
    of all sales, get a dedicated join bucket (``own_lane``) instead. Their keys are also returned.
    """
    resold_listings = (
        sales.frame.groupBy("listingkey")
        .agg(
            expr("min(day) AS first_day"),
            expr("max(day) AS last_day"),
            expr(f"count(*) > {_HOT_LISTING_FRACTION * sales.rows} AS is_busy"),
        )
        .filter("first_day < last_day")
    )
    lookup = checkpoint(
        resold_listings, busy=expr("collect_list(IF(is_busy, listingkey, NULL))")
    )
    hot_listings = tuple(lookup.metrics["busy"])
    flagged_sales = join_lookup(sales.frame, lookup, ["listingkey"]).selectExpr(
        *sales.frame.columns,
        "(day > first_day AND NOT is_busy) IS TRUE AS is_deep",
        f"IF(day > first_day, array_position({_bigint_array_sql(hot_listings)}, listingkey), 0) AS own_lane",
    )
    return flagged_sales, hot_listings


def _select_candidates(sales: DataFrame, max_comps: int) -> DataFrame:
    """Keep enough sales per location and day to leave ``max_comps`` if any one listing is excluded."""
    listing_window = Window.partitionBy(*_LOCATION_DAY_KEY, "listingkey").orderBy(
        "price_per_sqft"
    )
    location_window = Window.partitionBy(*_LOCATION_DAY_KEY).orderBy(
        "listingkey", "price_per_sqft"
    )
    return (
        sales.withColumn("place", row_number().over(listing_window))
        .filter(f"place <= {max_comps}")
        .withColumn("place", row_number().over(location_window))
        .filter(f"place <= {2 * max_comps}")
        .select(*_LOCATION_DAY_KEY, "listingkey", "price_per_sqft")
    )


@dataclass(frozen=True)
class _Grid:
    """A spatiotemporal grid index for nearest-neighbor search over one set of sales.

    Coordinates use an orthographic projection centered on the sales. It never overestimates a
    distance, so a square with sides of twice the radius contains everything within the radius,
    anywhere on Earth. Each time period is as long as the lookback window.

    Sales from the same day or listing cannot be comparables of each other. To avoid joining large
    numbers of such pairs only to discard them, each hot day gets its own period, and each hot
    listing gets its own join bucket (``lane``), which that listing's searches skip.
    """

    count: int
    lookback_days: int
    max_searches_per_cell: int
    busy_listings: tuple[int, ...]
    busy_days: tuple[int, ...] = ()
    first_day: int = 0
    center: tuple[float, float] = (0.0, 0.0)

    def covering(self, sales: DataFrame) -> "_Grid":
        """Return a grid fitted to the sales' dates and locations. Collects one row per day."""
        daily_stats = sales.groupBy("day").agg(
            F.count("*"), avg("latitude"), avg("longitude")
        )
        if not (rows := daily_stats.collect()):
            return self
        days, sale_counts, latitudes, longitudes = zip(*rows)
        hot_day_threshold = _HOT_DAY_FACTOR * fmean(sale_counts)
        return replace(
            self,
            busy_days=tuple(
                day
                for day, sale_count in zip(days, sale_counts)
                if sale_count > hot_day_threshold
            ),
            first_day=min(days),
            center=(fmean(latitudes), fmean(longitudes)),
        )

    def on_map(self, df: DataFrame) -> DataFrame:
        """Add the projected coordinates ``x`` and ``y``, in miles."""
        center_lat = math.radians(self.center[0])
        lat = "radians(latitude)"
        delta_lon = f"radians(longitude - {double_literal(self.center[1])})"
        cos_center_lat = double_literal(math.cos(center_lat))
        sin_center_lat = double_literal(math.sin(center_lat))
        return df.selectExpr(
            "*",
            f"cos({lat}) * sin({delta_lon}) * {EARTH_RADIUS_MILES} AS x",
            f"({cos_center_lat} * sin({lat}) - {sin_center_lat} * cos({lat}) * cos({delta_lon}))"
            f" * {EARTH_RADIUS_MILES} AS y",
        )

    def search(
        self, searches: DataFrame, candidates: DataFrame, radius: float
    ) -> DataFrame:
        """Return the nearest candidates for each search that has any within the radius."""
        dense_cells = self._crowded_cells(searches, radius)
        if not dense_cells.rows or radius < _MIN_RADIUS_MILES:
            return self._compare(searches, candidates, radius)

        neighbor_cells = dense_cells.frame
        for axis in _CELL_KEY:
            neighbor_cells = neighbor_cells.withColumn(
                axis, expr(f"explode(sequence({axis} - 1, {axis} + 1))")
            )
        refined_results = self.search(
            _filter_to_cells(searches, dense_cells, radius),
            _filter_to_cells(candidates, neighbor_cells.distinct(), radius),
            radius / _REFINEMENT_FACTOR,
        )
        has_enough_comps = f"size(comps) = IF(is_deep, 2, 1) * {self.count}"
        resolved = materialize_to_parquet(
            refined_results.filter(has_enough_comps), "settled-searches"
        ).frame
        unresolved = searches.join(resolved, _SEARCH_KEY, "left_anti")
        return resolved.unionByName(self._compare(unresolved, candidates, radius))

    def _crowded_cells(self, searches: DataFrame, radius: float) -> Materialized:
        """Find cells with too many searches in some period, unless all are at the same point."""
        has_multiple_points = "min(x) < max(x) OR min(y) < max(y)"
        is_dense = (
            f"count(*) > {self.max_searches_per_cell} AND ({has_multiple_points})"
        )
        by_cell_period = _with_grid_cell(searches, radius).groupBy(
            *_CELL_KEY, expr(self._period("day"))
        )
        cells = (
            by_cell_period.agg(expr(f"{is_dense} AS crowded"))
            .filter("crowded")
            .select(*_CELL_KEY)
        )
        return checkpoint(cells.distinct())

    def _probes(self, searches: DataFrame, radius: float) -> DataFrame:
        """Explode each search into one row per cell, period and lane that may hold candidates."""
        earliest = f"(day - {self.lookback_days})"
        latest = "(day - 1)"
        hot_days = f"filter({_bigint_array_sql(self.busy_days)}, d -> d >= {earliest} AND d <= {latest})"
        periods = f"""array_union(
            array({self._period(earliest)}, {self._period(latest)}),
            transform({hot_days}, d -> 2 * d + 1)
        )"""
        probes = (
            searches.selectExpr("*", f"explode({periods}) AS period")
            .selectExpr(
                "*", f"explode(sequence(0L, {len(self.busy_listings)}L)) AS lane"
            )
            .filter("lane = 0 OR lane != own_lane")
        )
        for axis in "xy":
            first, last = (
                _cell_index_sql(f"{axis} {sign} {_padded_radius_sql(radius)}", radius)
                for sign in "-+"
            )
            probes = probes.selectExpr(
                "*", f"explode(sequence({first}, {last})) AS cell_{axis}"
            )
        return probes

    def _filed(self, candidates: DataFrame, radius: float) -> DataFrame:
        """Index each candidate by its join key: exactly one cell, period and lane."""
        is_hot_day = f"array_contains({_bigint_array_sql(self.busy_days)}, day)"
        return _with_grid_cell(candidates, radius).selectExpr(
            *_CELL_KEY,
            f"IF({is_hot_day}, 2L * day + 1, {self._period('day')}) AS period",
            f"array_position({_bigint_array_sql(self.busy_listings)}, listingkey) AS lane",
            *(f"{name} AS comp_{name}" for name in candidates.columns),
        )

    def _compare(
        self, searches: DataFrame, candidates: DataFrame, radius: float
    ) -> DataFrame:
        """Rank the candidates within the radius and collect each search's nearest as ``comps``.

        A deep search returns up to ``2 * count`` candidates, but at most ``count`` from any listing
        that a sale may have to exclude.
        """
        sort_order = "miles", desc("comp_day"), "comp_listingkey", "comp_price_per_sqft"
        rank = row_number().over(Window.partitionBy(*_SEARCH_KEY).orderBy(*sort_order))
        listing_window = Window.partitionBy(*_SEARCH_KEY, "comp_listingkey").orderBy(
            *sort_order
        )
        indexed_candidates = self._filed(candidates, radius)
        regular_matches = (
            self._pairs(searches.filter("NOT is_deep"), indexed_candidates, radius)
            .withColumn("place", rank)
            .filter(f"place <= {self.count}")
        )
        deep_matches = (
            self._pairs(searches.filter("is_deep"), indexed_candidates, radius)
            .withColumn("place", row_number().over(listing_window))
            .filter(f"place <= {self.count} OR lane > 0")
            .withColumn("place", rank)
            .filter(f"place <= {2 * self.count}")
        )
        comp_struct = "struct(place, miles, comp_listingkey, comp_price_per_sqft)"
        return (
            regular_matches.unionByName(deep_matches)
            .filter(f"miles <= {double_literal(radius)}")
            .groupBy(*_SEARCH_KEY)
            .agg(expr(f"sort_array(collect_list({comp_struct})) AS comps"))
        )

    def _pairs(
        self, searches: DataFrame, indexed_candidates: DataFrame, radius: float
    ) -> DataFrame:
        """Join searches to candidates within the lookback window and the projected radius."""
        squared_distance = "(comp_x - x) * (comp_x - x) + (comp_y - y) * (comp_y - y)"
        miles = haversine_miles(
            ("latitude", "longitude"), ("comp_latitude", "comp_longitude")
        )
        return (
            self._probes(searches, radius)
            .join(indexed_candidates, [*_CELL_KEY, "period", "lane"])
            .filter(f"comp_day >= day - {self.lookback_days} AND comp_day < day")
            .filter(f"{squared_distance} <= pow({_padded_radius_sql(radius)}, 2)")
            .withColumn("miles", miles)
        )

    def _period(self, day: str) -> str:
        """Return SQL for a day's regular period ID. It is even; odd IDs are reserved for hot days."""
        return f"2 * floor({day} / {self.lookback_days})"


def _bigint_array_sql(numbers: tuple[int, ...]) -> str:
    return f"CAST(array({', '.join(map(str, numbers))}) AS array<bigint>)"


def _padded_radius_sql(radius: float) -> str:
    return double_literal(radius + _PROJECTION_TOLERANCE_MILES)


def _cell_index_sql(position: str, radius: float) -> str:
    return f"floor(({position}) / {double_literal(2 * radius)})"


def _with_grid_cell(df: DataFrame, radius: float) -> DataFrame:
    return df.selectExpr(
        "*",
        f"{_cell_index_sql('x', radius)} AS cell_x",
        f"{_cell_index_sql('y', radius)} AS cell_y",
    )


def _filter_to_cells(
    df: DataFrame, cells: DataFrame | Materialized, radius: float
) -> DataFrame:
    filtered = join_lookup(_with_grid_cell(df, radius), cells, _CELL_KEY, "left_semi")
    return materialize_to_parquet(filtered.drop(*_CELL_KEY), "crowded-area").frame
