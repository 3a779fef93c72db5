"""Exact quantiles for groups of any size.

Spark's ``percentile`` buffers all distinct values of a group in one task's memory, so it is used
only when every group is known to be small. Otherwise a histogram locates the few bins that contain
the target ranks, and only those bins are refined. Only bin counts are shuffled, and the number of
them that a task receives per group is bounded.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from hearthline.operators.joins import join_lookup
from hearthline.operators.selection import filter_not_null
from hearthline.workspace import checkpoint

# The first histogram is log-scaled, so the value range need not be known. Grouped data uses fewer
# bins per factor of e, so that partial aggregation still greatly reduces each task's output.
_BINS_PER_LOG_UNIT_UNGROUPED = 4096
_BINS_PER_LOG_UNIT_GROUPED = 64
_NUM_SUB_BINS = 4096
MAX_VALUES_PER_TASK = 200_000


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
    largest_group: int | None = None,
    max_values_per_task: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Compute quantiles of the non-null values, interpolating linearly at position ``(n - 1) * p``.

    Args:
        df: The input. It may be scanned several times, so checkpoint an expensive plan first.
        columns: The numeric columns to summarize.
        quantiles: A mapping from output column name to probability.
        by: Grouping columns. Rows with a null in any of them are excluded.
        largest_group: The row count of the largest group, if known.
        max_values_per_task: The maximum number of values per group that a task may have to sort.

    Returns:
        One row per group and column that has values, with the ``by`` columns, the column name as
        ``metric``, ``value_count`` and the quantiles.
    """
    keys = [*by, "metric"]
    values_df = unpivot_metrics(df, columns, by)
    if largest_group is not None and largest_group <= max_values_per_task:
        percentiles_df = values_df.groupBy(*keys).agg(
            expr("count(*) AS value_count"),
            expr(
                f"percentile(value, array({', '.join(map(str, quantiles.values()))})) AS found"
            ),
        )
        quantile_exprs = (
            f"found[{index}] AS {name}" for index, name in enumerate(quantiles)
        )
        return percentiles_df.selectExpr(*keys, "value_count", *quantile_exprs)

    positions = [f"((total - 1) * double({p}))" for p in quantiles.values()]
    bins_df = _find_values_at_positions(positions, values_df, keys, max_values_per_task)
    return bins_df.groupBy(*keys).agg(
        expr("max(total) AS value_count"),
        *(
            _interpolate_quantile(position).alias(name)
            for name, position in zip(quantiles, positions)
        ),
    )


def compute_medians(
    df: DataFrame, row_count: int | None = None
) -> dict[str, float | None]:
    """Return the exact median of each column, or None for a column with no values."""
    medians_df = exact_quantiles(
        df, df.columns, {"middle": 0.5}, largest_group=row_count
    )
    return dict.fromkeys(df.columns) | {
        row.metric: row.middle for row in medians_df.collect()
    }


def summarize_with_medians(
    df: DataFrame,
    by: Sequence[str],
    aggregates: Iterable[Column],
    median_of: Sequence[str],
) -> DataFrame:
    """Aggregate by group, adding an exact ``median_<column>`` for each column in ``median_of``."""
    aggregated_df = (
        filter_not_null(df, *by)
        .groupBy(*by)
        .agg(*aggregates, expr("count(*) AS _rows"))
    )
    checkpointed = checkpoint(aggregated_df, largest=expr("coalesce(max(_rows), 0)"))
    medians_df = exact_quantiles(
        df, median_of, {"middle": 0.5}, by, checkpointed.metrics["largest"]
    )
    pivoted_df = medians_df.groupBy(*by).agg(
        *(
            expr(f"max(IF(metric = '{name}', middle, NULL)) AS median_{name}")
            for name in median_of
        )
    )
    return checkpointed.frame.drop("_rows").join(pivoted_df, list(by), "left")


def unpivot_metrics(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the columns into rows of ``by``, ``metric`` and ``value``, dropping nulls and NaNs."""
    numeric_df = filter_not_null(df, *by).selectExpr(
        *by, *(f"double({name}) AS {name}" for name in columns)
    )
    values_df = numeric_df.unpivot(list(by), list(columns), "metric", "value")
    return values_df.filter("value IS NOT NULL AND NOT isnan(value)")


def _find_values_at_positions(
    positions: Sequence[str],
    values_df: DataFrame,
    keys: Sequence[str],
    max_values_per_task: int,
) -> DataFrame:
    """Refine the bins around the target positions until each contains a single distinct value."""
    resolution = (
        _BINS_PER_LOG_UNIT_UNGROUPED
        if keys == ["metric"]
        else _BINS_PER_LOG_UNIT_GROUPED
    )
    log_bin_sql = f"rint(signum(value) * log1p(abs(value)) * {resolution})"
    linear_bin_sql = f"rint((value - low) / (high - low) * {_NUM_SUB_BINS})"
    initial_df = values_df.selectExpr("*", "0L AS below", "bigint(NULL) AS total")
    bins_df = _find_bins_at_positions(positions, initial_df, keys, log_bin_sql)
    while True:
        checkpointed = checkpoint(
            bins_df, largest_mixed=expr("max(IF(low < high, size, 0))")
        )
        if not checkpointed.metrics["largest_mixed"]:
            return checkpointed.frame
        candidates_df = join_lookup(values_df, checkpointed, keys, "inner")
        candidates_df = candidates_df.filter(
            "low < high AND value >= low AND value <= high"
        )
        resolved_df = checkpointed.frame.filter("low = high")
        if checkpointed.metrics["largest_mixed"] <= max_values_per_task:
            return resolved_df.unionByName(
                _find_bins_at_positions(positions, candidates_df, keys, "value")
            )
        bins_df = resolved_df.unionByName(
            _find_bins_at_positions(positions, candidates_df, keys, linear_bin_sql)
        )


def _find_bins_at_positions(
    positions: Sequence[str], values_df: DataFrame, keys: Sequence[str], bin_sql: str
) -> DataFrame:
    """Split value ranges into bins and keep those containing a rank adjacent to a target position.

    Each range and bin has ``below``, the number of lower values in its group, and ``total``, the
    group's value count.
    """
    bins_df = values_df.groupBy(*keys, "below", "total", expr(bin_sql)).agg(
        expr("min(value) AS low"), expr("max(value) AS high"), expr("count(*) AS size")
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}, below"
    ranked_df = bins_df.selectExpr(
        *keys,
        "low",
        "high",
        "size",
        f"coalesce(total, sum(size) OVER ({partition_clause})) AS total",
        f"below + sum(size) OVER ({partition_clause} ORDER BY low) - size AS below",
    )
    return ranked_df.filter(
        " OR ".join(
            f"(below <= ceil({pos}) AND floor({pos}) < below + size)"
            for pos in positions
        )
    )


def _interpolate_quantile(position: str) -> Column:
    lower = f"max(IF(below <= floor({position}), low, NULL))"
    upper = f"max(IF(below <= ceil({position}), low, NULL))"
    return expr(f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))")
