"""Mean market metrics per segment, computed from feature-engineered sales.

Ratio metrics are means of per-sale ratios, not ratios of sums. All means ignore nulls. Sales with
a null segment are not assigned to any group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr

from hearthline.functions.numbers import round2
from hearthline.operators.selection import filter_not_null
from hearthline.sources.literals import create_literal_df
from hearthline.workspace import checkpoint

SEGMENT_METRICS = (
    "closeprice",
    "price_per_sqft",
    "price_ratio",
    "listing_to_contract_days",
)


def compute_segment_means(features_df: DataFrame, segment_column: str) -> DataFrame:
    """Compute ``sale_count`` and the metric means per segment, rounded to two decimals."""
    mean_exprs = (round2(avg(name)).alias(f"mean_{name}") for name in SEGMENT_METRICS)
    grouped = filter_not_null(features_df, segment_column).groupBy(segment_column)
    return grouped.agg(count("*").alias("sale_count"), *mean_exprs)


def means_by_property_type(features_df: DataFrame) -> DataFrame:
    """Compute the metric means per property type."""
    return compute_segment_means(features_df, "propertytype")


def means_by_county(features_df: DataFrame) -> DataFrame:
    """Compute the metric means per county. The result is empty if the county column is missing."""
    if "countyorparish" not in map(str.lower, features_df.columns):
        features_df = features_df.withColumn("countyorparish", expr("string(NULL)"))
    return compute_segment_means(features_df, "countyorparish")


def build_segment_cube(features_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute unrounded means for every subset of the dimensions; null marks a rolled-up dimension.

    Sales are pre-aggregated at the finest grain, so the cube expands the partial aggregates
    rather than the individual sales.
    """
    preaggregated_df = features_df.groupBy(*dimensions).agg(
        expr("count(*) AS sales"),
        *(expr(f"sum({name}) AS {name}_sum") for name in SEGMENT_METRICS),
        *(expr(f"count({name}) AS {name}_count") for name in SEGMENT_METRICS),
    )
    is_valid_group_sql = " AND ".join(
        f"(grouping({name}) = 1 OR {name} IS NOT NULL)" for name in dimensions
    )
    cube_df = preaggregated_df.cube(*dimensions).agg(
        expr(f"{is_valid_group_sql} AS known"),
        expr("sum(sales) AS sale_count"),
        *(
            expr(f"try_divide(sum({name}_sum), sum({name}_count)) AS mean_{name}")
            for name in SEGMENT_METRICS
        ),
    )
    return cube_df.filter("known").drop("known")


def compute_explained_variance(
    df: DataFrame, target: str, segmentations: Mapping[str, str]
) -> DataFrame:
    """Compute the between-group share of the target's variance for each segmentation.

    Args:
        df: Input rows.
        target: SQL expression for the target variable.
        segmentations: Maps each segmentation name to a SQL expression for a row's group.
    """
    segment_exprs = (
        f"string({group_sql}) AS {name}" for name, group_sql in segmentations.items()
    )
    group_stats_df = checkpoint(
        df.selectExpr(f"{target} AS y", *segment_exprs)
        .unpivot("y", list(segmentations), "segmentation", "segment")
        .groupBy("segmentation", "segment")
        .agg(
            expr("count(y) AS members"),
            expr("avg(y) AS group_mean"),
            expr("var_pop(y) AS group_variance"),
            expr("min(y) AS low"),
            expr("max(y) AS high"),
        )
    ).frame
    overall_mean = group_stats_df.selectExpr(
        "sum(members * group_mean) / sum(members)"
    ).scalar()
    ss_between_sql = "sum(members * pow(group_mean - overall_mean, 2))"
    explained_share_sql = f"try_divide({ss_between_sql}, {ss_between_sql} + sum(members * group_variance))"
    explained_variance_df = (
        group_stats_df.withColumn("overall_mean", overall_mean)
        .groupBy("segmentation")
        .agg(
            expr("sum(members) AS sale_count"),
            expr("count(*) AS group_count"),
            expr(
                f"IF(max(high) > min(low), {explained_share_sql}, NULL) AS explained_share"
            ),
        )
    )
    segmentations_df = create_literal_df(
        df.sparkSession, zip(segmentations), "segmentation string"
    )
    return segmentations_df.join(explained_variance_df, "segmentation", "left").fillna(
        0, ["sale_count", "group_count"]
    )
