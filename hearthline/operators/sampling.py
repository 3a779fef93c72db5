"""Deterministic simple random sampling with an exact sample size.

The sample depends only on the row values and the seed, never on row order or partitioning.
Duplicate rows are sampled independently of each other, like any other rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number

from hearthline.operators.joins import join_lookup
from hearthline.operators.selection import filter_not_null

SAMPLED_COLUMNS = (
    "listingkey",
    "closeprice",
    "originallistprice",
    "price_ratio",
    "price_per_sqft",
    "yrmo",
    "listing_to_contract_days",
    "contract_to_close_days",
)

_NUM_BUCKETS = 512


def sample_rows(
    df: DataFrame,
    size: int = 5,
    seed: int = 42,
    by: Sequence[str] = (),
    population_column: str | None = None,
) -> DataFrame:
    """Sample up to ``size`` rows without replacement, numbered by ``draw_no``.

    Rows are hashed into buckets. Draws are allocated first to buckets, weighted by row count, and
    then to rows within those buckets, so only a small fraction of a large table is shuffled.

    Args:
        df: The population, projected to the columns to include in the sample.
        size: Number of rows to sample, per stratum if ``by`` is set. All rows are returned if
            there are fewer.
        seed: Random seed. Different seeds produce different samples.
        by: Columns to stratify by. Rows with a null in any of them are excluded.
        population_column: Optional name of an output column for the stratum's row count.
    """
    hash_inputs_sql = ", ".join(f"{name}, {name} IS NULL" for name in df.columns)
    hashed_df = filter_not_null(df, *by).selectExpr(
        "*", f"xxhash64({seed}L, {hash_inputs_sql}) AS _hash"
    )
    hashed_df = hashed_df.withColumn("_bucket", expr(f"pmod(_hash, {_NUM_BUCKETS})"))
    bucket_keys = [*by, "_bucket"]

    buckets_df = hashed_df.groupBy(*bucket_keys).agg(expr("count(*) AS _members"))
    buckets_df = buckets_df.withColumn(
        "_hash", expr(f"xxhash64({seed}L, {', '.join(bucket_keys)})")
    )
    population_columns = [population_column] if population_column else []
    for name in population_columns:
        buckets_df = buckets_df.withColumn(
            name, F.sum("_members").over(Window.partitionBy(*by))
        )
    draws_df = _allocate_draws_to_groups(buckets_df, by, size).select(
        *bucket_keys,
        *population_columns,
        col("_turn").alias("draw_no"),
        row_number()
        .over(Window.partitionBy(*bucket_keys).orderBy("_turn"))
        .alias("_bucket_turn"),
    )

    candidates_df = join_lookup(hashed_df, draws_df, bucket_keys, "inner")
    row_counts_df = candidates_df.groupBy(*candidates_df.columns).agg(
        expr("count(*) AS _members")
    )
    sampled_df = _allocate_draws_to_groups(
        row_counts_df, [*by, "draw_no"], size
    ).filter("_turn = _bucket_turn")
    return sampled_df.select(
        *by,
        "draw_no",
        *population_columns,
        *(name for name in df.columns if name not in by),
    )


def sample_by_key_hash(
    df: DataFrame, key: str, size: int = 5, seed: int = 42
) -> DataFrame:
    """Sample the rows with the lowest key hashes; cheaper than ``sample_rows`` for unique keys."""
    return df.orderBy(expr(f"xxhash64({seed}L, {key})"), key).limit(size)


def sample_sales(features_df: DataFrame, size: int = 5, seed: int = 42) -> DataFrame:
    """Sample sales with ``sample_rows`` to spot-check their metrics."""
    return sample_rows(features_df.select(*SAMPLED_COLUMNS), size, seed).drop("draw_no")


def sample_counties(
    county_means_df: DataFrame, size: int = 5, seed: int = 42
) -> DataFrame:
    """Sample a summary with one row per county for spot checks, returning rows in draw order."""
    return sample_by_key_hash(county_means_df, "countyorparish", size, seed)


def _allocate_draws_to_groups(
    groups_df: DataFrame, strata_columns: Sequence[str], size: int
) -> DataFrame:
    """Draw up to ``size`` members per stratum at random and return the group of each draw.

    Members are ordered by exponentially distributed arrival times. With m members remaining, the
    time to the next arrival is exponential with rate m, so a group's earliest arrivals can be
    computed from its ``_members`` count and ``_hash`` without enumerating the members.
    """
    uniform_sql = "(shiftrightunsigned(xxhash64(_hash, step), 12) + 0.5D) / pow(2, 52)"
    arrival_time_sql = f"""aggregate(
        sequence(1L, _nth), 0D, (clock, step) -> clock - ln({uniform_sql}) / (_members - step + 1)
    )"""
    arrival_window = Window.partitionBy(*strata_columns).orderBy(
        "_arrival", *groups_df.columns
    )
    return (
        groups_df.withColumn(
            "_nth", expr(f"explode(sequence(1L, least(_members, {size})))")
        )
        .withColumn("_arrival", expr(arrival_time_sql))
        .withColumn("_turn", row_number().over(arrival_window))
        .filter(f"_turn <= {size}")
    )
