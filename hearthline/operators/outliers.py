"""Outlier detection using the interquartile range (IQR) rule.

The fences are ``p25 - k * IQR`` and ``p75 + k * IQR``. A value strictly outside them is an outlier;
nulls are never outliers.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    percentile_approx,
    try_divide,
)

from hearthline.functions.numbers import (
    double_literal,
    percent_change,
    format_percent,
    round2,
)
from hearthline.operators.joins import join_lookup
from hearthline.operators.quantiles import exact_quantiles, unpivot_metrics
from hearthline.operators.selection import filter_not_null
from hearthline.sources.literals import create_literal_df
from hearthline.workspace import materialize_to_parquet

OUTLIER_COLUMNS = ("closeprice", "livingarea", "daysonmarket")
IQR_MULTIPLIER = 1.5

_QUARTILES = {"p25": 0.25, "p75": 0.75}


@dataclass(frozen=True)
class Fences:
    """The quartiles and fences of a column. If it has no values, they are None and flag nothing."""

    value_count: int = 0
    p25: float | None = None
    p75: float | None = None
    lower: float | None = None
    upper: float | None = None

    @classmethod
    def from_quartiles(
        cls, value_count: int, p25: float, p75: float, k: float
    ) -> "Fences":
        """Create fences ``k`` interquartile ranges below ``p25`` and above ``p75``."""
        margin = k * (p75 - p25)
        return cls(value_count, p25, p75, p25 - margin, p75 + margin)

    def crossed_by(self, value: str) -> str:
        """Return a SQL expression for the fence that ``value`` crosses, or null if none."""
        lower = double_literal(self.lower)
        upper = double_literal(self.upper)
        return f"CASE WHEN {value} < {lower} THEN {lower} WHEN {value} > {upper} THEN {upper} END"

    def excludes(self, value: str) -> str:
        """Return a SQL predicate that is true if ``value`` is an outlier. It is never null."""
        return f"({self.crossed_by(value)} IS NOT NULL)"


def iqr_fences(
    df: DataFrame, columns: Sequence[str] = OUTLIER_COLUMNS, k: float = IQR_MULTIPLIER
) -> dict[str, Fences]:
    """Compute exact fences for each column, all from the same input rows."""
    return _collect_fences(exact_quantiles(df, columns, _QUARTILES), columns, k)


def compute_approx_fences(
    df: DataFrame,
    columns: Sequence[str] = OUTLIER_COLUMNS,
    k: float = IQR_MULTIPLIER,
    rank_error: float = 0.0005,
) -> dict[str, Fences]:
    """Compute fences in one scan, from quartiles with relative rank error up to ``rank_error``."""
    approx_quartiles = percentile_approx(
        "value", list(_QUARTILES.values()), math.ceil(1 / rank_error)
    )
    quartiles_df = (
        unpivot_metrics(df, columns)
        .groupBy("metric")
        .agg(count("*").alias("value_count"), approx_quartiles.alias("quartiles"))
        .selectExpr(
            "metric", "value_count", "quartiles[0] AS p25", "quartiles[1] AS p75"
        )
    )
    return _collect_fences(quartiles_df, columns, k)


def outlier_flag(column: str) -> str:
    """Return the name of the flag column that ``flag_outliers`` adds for ``column``."""
    return f"{column}_outlier_flag"


def any_outlier_sql(columns: Sequence[str] = OUTLIER_COLUMNS) -> str:
    """Return a SQL predicate that is true if any of the columns' outlier flags is set."""
    return f"({' OR '.join(map(outlier_flag, columns))})"


def flag_outliers(
    df: DataFrame, fences: Mapping[str, Fences] | None = None
) -> DataFrame:
    """Add an outlier flag per column, keeping all rows. Fences default to those of ``df``."""
    fences = iqr_fences(df) if fences is None else fences
    return df.withColumns(
        {
            outlier_flag(name): expr(fence.excludes(name))
            for name, fence in fences.items()
        }
    )


def drop_outliers(
    flagged_df: DataFrame, columns: Sequence[str] = OUTLIER_COLUMNS
) -> DataFrame:
    """Drop rows with any outlier flag set. The flag columns are kept and are all false."""
    return flagged_df.filter(f"NOT {any_outlier_sql(columns)}")


def build_outlier_alerts(
    df: DataFrame, fences: Mapping[str, Fences], keep: Sequence[str]
) -> DataFrame:
    """Return one row per outlier with the ``keep`` columns, metric, value and fence crossed."""
    stack_args = ", ".join(
        f"'{name}', {name}, {fence.crossed_by(name)}" for name, fence in fences.items()
    )
    unpivoted_df = df.selectExpr(
        *keep, f"stack({len(fences)}, {stack_args}) AS (metric, metric_value, fence)"
    )
    return unpivoted_df.filter("fence IS NOT NULL")


def build_fence_report(df: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    """Return one row per metric with its quartiles, fences and outlier count."""
    struct_exprs = [f"""struct(
            '{name}' AS metric, count({name}) AS value_count,
            {double_literal(fence.p25)} AS p25, {double_literal(fence.p75)} AS p75,
            {double_literal(fence.lower)} AS lower_fence,
            {double_literal(fence.upper)} AS upper_fence,
            count_if({fence.excludes(name)}) AS outlier_count
        )""" for name, fence in fences.items()]
    return df.agg(expr(f"array({', '.join(struct_exprs)}) AS metrics")).select(
        inline("metrics")
    )


def outlier_summary_aggs(columns: Sequence[str] = OUTLIER_COLUMNS) -> dict[str, Column]:
    """Return aggregates over flagged rows: counts before and after removal, and percent removed."""
    removed_count = expr(f"count_if({any_outlier_sql(columns)})")
    return {
        "rows_before": count("*"),
        "rows_after": count("*") - removed_count,
        "rows_removed": removed_count,
        "percent_removed": round2(try_divide(removed_count, count("*")) * 100),
    }


def summarize_outliers(
    flagged_df: DataFrame, columns: Sequence[str] = OUTLIER_COLUMNS
) -> DataFrame:
    """Return a single row with the aggregates from ``outlier_summary_aggs``."""
    return flagged_df.agg(
        *(agg.alias(name) for name, agg in outlier_summary_aggs(columns).items())
    )


def median_shift(
    flagged_df: DataFrame, columns: Sequence[str] = OUTLIER_COLUMNS
) -> DataFrame:
    """Return each metric's median before and after rows with any outlier are removed."""
    masked_columns = {
        f"kept_{name}": expr(f"IF({any_outlier_sql(columns)}, NULL, {name})")
        for name in columns
    }
    medians_df = exact_quantiles(
        flagged_df.withColumns(masked_columns),
        [*columns, *masked_columns],
        {"middle": 0.5},
    )
    struct_exprs = [f"""struct(
            '{name}' AS metric,
            max(IF(metric = '{name}', middle, NULL)) AS median_before,
            max(IF(metric = 'kept_{name}', middle, NULL)) AS median_after
        )""" for name in columns]
    change = percent_change(col("median_before"), col("median_after"))
    return (
        medians_df.agg(expr(f"array({', '.join(struct_exprs)}) AS metrics"))
        .select(inline("metrics"))
        .withColumns(
            {"percent_change": change, "percent_change_text": format_percent(change)}
        )
    )


def build_group_fence_report(
    df: DataFrame,
    by: str,
    columns: Sequence[str] = OUTLIER_COLUMNS,
    k: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return fences per group and metric, with outlier counts under group and global fences."""
    materialized = materialize_to_parquet(df.select(by, *columns), "screened-values")
    compute_quartiles = partial(
        exact_quantiles,
        materialized.frame,
        columns,
        _QUARTILES,
        largest_group=materialized.rows,
    )
    global_fences = _collect_fences(compute_quartiles(), columns, k)
    group_fences_df = compute_quartiles(by=[by]).selectExpr(
        by,
        "metric",
        f"p25 - {double_literal(k)} * (p75 - p25) AS lower_fence",
        f"p75 + {double_literal(k)} * (p75 - p25) AS upper_fence",
    )
    is_global_outlier_sql = " OR ".join(
        f"(metric = '{name}' AND {fence.excludes('value')})"
        for name, fence in global_fences.items()
    )
    values_df = filter_not_null(materialized.frame, by).unpivot(
        by, list(columns), "metric", "value"
    )
    return (
        join_lookup(values_df, group_fences_df, [by, "metric"])
        .groupBy(by, "metric")
        .agg(
            expr("count(value) AS value_count"),
            expr("max(lower_fence) AS lower_fence"),
            expr("max(upper_fence) AS upper_fence"),
            expr(
                "count_if(value < lower_fence OR value > upper_fence) AS group_outliers"
            ),
            expr(f"count_if({is_global_outlier_sql}) AS global_outliers"),
        )
    )


def trim_outliers_iteratively(
    df: DataFrame, columns: Sequence[str] = OUTLIER_COLUMNS, k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Remove outliers until none remain, and return one row per iteration with its upper fences.

    The columns are materialized once. Each iteration's result is a single range filter on that
    table, so neither the query plan nor storage grows with the number of iterations.
    """
    materialized = materialize_to_parquet(df.select(*columns), "screened-values")
    remaining_df = materialized.frame
    row_count = materialized.rows
    bounds = dict.fromkeys(columns, (-math.inf, math.inf))
    iterations = []
    while True:
        quartiles_df = exact_quantiles(
            remaining_df, columns, _QUARTILES, largest_group=row_count
        )
        fences = _collect_fences(quartiles_df, columns, k)
        for name, fence in fences.items():
            if fence.value_count:
                bounds[name] = max(bounds[name][0], fence.lower), min(
                    bounds[name][1], fence.upper
                )
        outlier_predicates = (
            Fences(lower=low, upper=high).excludes(name)
            for name, (low, high) in bounds.items()
        )
        remaining_df = materialized.frame.filter(
            f"NOT ({' OR '.join(outlier_predicates)})"
        )
        removed_count = row_count - remaining_df.count()
        iterations.append(
            (
                len(iterations) + 1,
                row_count,
                removed_count,
                *(f.upper for f in fences.values()),
            )
        )
        row_count -= removed_count
        if removed_count == 0:
            break
    upper_fence_fields = ", ".join(f"{name}_upper double" for name in columns)
    schema = (
        f"round_no int, rows_before bigint, rows_removed bigint, {upper_fence_fields}"
    )
    return create_literal_df(df.sparkSession, iterations, schema)


def _collect_fences(
    quartiles_df: DataFrame, columns: Sequence[str], k: float
) -> dict[str, Fences]:
    """Collect the fences (one row per column) to the driver, so applying them needs no join."""
    fences_by_metric = {
        row.metric: Fences.from_quartiles(row.value_count, row.p25, row.p75, k)
        for row in quartiles_df.collect()
    }
    return {name: fences_by_metric.get(name, Fences()) for name in columns}
