"""Nearest-neighbor lookup against a set of sites, such as neighborhood centers or shore points."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, least, lit

from hearthline.functions.evaluation import expand_struct_once
from hearthline.functions.points import nearest_sites, unit_vectors
from hearthline.operators.selection import filter_has_coordinates
from hearthline.workspace import materialize_to_parquet

# At 32 bytes per site, this caps the data sent to each task at 8 MB per pass.
MAX_SITES_PER_PASS = 250_000

_MATCH_SCHEMA = "struct<squared_distance: double, site_id: bigint>"


def add_nearest_site(
    df: DataFrame,
    sites_df: DataFrame,
    id_column: str,
    on_sphere: bool = False,
    max_sites_per_pass: int = MAX_SITES_PER_PASS,
) -> DataFrame:
    """Add the nearest site's ``site_id`` and ``squared_distance``, breaking ties by lowest id.

    Both are null if the row is missing a coordinate or there are no sites. Sites are shipped to the
    executors in the UDF closure, so ``df`` is never shuffled or cross joined. More than
    ``max_sites_per_pass`` sites take multiple passes, each of which updates the best match so far.

    Args:
        df: Rows with ``latitude`` and ``longitude``; may be a streaming DataFrame.
        sites_df: Rows with ``latitude``, ``longitude`` and a unique integer id.
        id_column: The name of the id column in ``sites_df``.
        on_sphere: Use chord distance on the unit sphere instead of Euclidean distance in degrees.
        max_sites_per_pass: The maximum number of sites to hold in memory at a time.
    """
    matched_df = df.withColumn("_match", lit(None).cast(_MATCH_SCHEMA))
    for batch_index, batch in enumerate(
        _iter_site_batches(sites_df, id_column, max_sites_per_pass)
    ):
        if batch_index > 0 and not df.isStreaming:
            matched_df = materialize_to_parquet(matched_df, "nearest-so-far").frame
        matched_df = matched_df.withColumn(
            "_match", least("_match", _nearest_site_expr(batch, on_sphere))
        )
    return matched_df.select("*", expand_struct_once(col("_match"))).drop("_match")


def _iter_site_batches(
    sites_df: DataFrame, id_column: str, batch_size: int
) -> Iterator[pa.Table]:
    valid_sites_df = filter_has_coordinates(sites_df).selectExpr(
        f"bigint({id_column}) AS id",
        "double(latitude) AS latitude",
        "double(longitude) AS longitude",
    )
    remaining_df = valid_sites_df
    while (batch := remaining_df.orderBy("id").limit(batch_size).toArrow()).num_rows:
        yield batch
        if batch.num_rows < batch_size:
            break
        remaining_df = valid_sites_df.filter(col("id") > batch["id"][-1].as_py())


def _nearest_site_expr(sites: pa.Table, on_sphere: bool) -> Column:
    to_points = unit_vectors if on_sphere else np.asarray
    site_ids = sites["id"].to_numpy()
    site_points = to_points(
        np.stack([sites["latitude"].to_numpy(), sites["longitude"].to_numpy()])
    )

    @arrow_udf(_MATCH_SCHEMA)
    def nearest_site(latitude: pa.Array, longitude: pa.Array) -> pa.Array:
        coordinates = np.stack(
            [axis.to_numpy(zero_copy_only=False) for axis in (latitude, longitude)]
        )
        is_valid = np.isfinite(coordinates).all(axis=0)
        indices = np.zeros(len(is_valid), dtype=np.int64)
        squared_distances = np.zeros(len(is_valid))
        indices[is_valid], squared_distances[is_valid] = nearest_sites(
            to_points(coordinates[:, is_valid]), site_points
        )
        return pa.StructArray.from_arrays(
            [squared_distances, site_ids[indices]],
            ["squared_distance", "site_id"],
            mask=pa.array(~is_valid),
        )

    return nearest_site(expr("double(latitude)"), expr("double(longitude)"))
