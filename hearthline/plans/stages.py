"""Market analysis stages. Each overwrites one CSV table and publishes a report.

Report counts are collected as observed metrics during the write, which avoids extra scans.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from hearthline.functions.geo import COAST_ANCHORS
from hearthline.models.holdout import BacktestResult
from hearthline.models.neighborhoods import fit_neighborhoods
from hearthline.operators import outliers, quality
from hearthline.operators.coercion import conform_to_schema
from hearthline.operators.coordinates import COORDINATE_SOURCES, repair_coordinates
from hearthline.operators.features import engineer
from hearthline.operators.rates import enrich_with_rates
from hearthline.operators.sampling import sample_counties, sample_sales
from hearthline.operators.segments import means_by_county
from hearthline.operators.selection import preview_rows
from hearthline.operators.spatial import add_spatial_features
from hearthline.plans.jobs import JobResult, publish_report, collect_report_rows
from hearthline.schemas import SOLD, RecordKind, require_columns
from hearthline.sources.stages import write_stage
from hearthline.workspace import checkpoint, run_with_metrics, run_concurrently

_SPATIAL_PREVIEW_COLUMNS = (
    "listingkey",
    "latitude",
    "longitude",
    "micro_neighborhood_id",
    "price_momentum_lag1",
    "distance_to_coast_miles",
)


def store_enriched(
    history: DataFrame, rates: DataFrame, kind: RecordKind, folder: str
) -> JobResult:
    """Write residential records of one kind, enriched with their month and its mortgage rate."""
    require_columns(history, ["propertytype", kind.date_column])
    enriched = enrich_with_rates(conform_to_schema(history, kind.fields), rates, kind)
    _, counts = run_with_metrics(
        enriched,
        partial(write_stage, folder=folder),
        unrated=expr("count_if(rate_30yr_fixed IS NULL)"),
    )
    return publish_report(
        enriched,
        folder,
        residential_rows=counts["rows"],
        rows_without_rate=counts["unrated"],
    )


def write_repaired_sales(
    sales: DataFrame,
    reference_df: DataFrame,
    folder: str,
    region: quality.Region = quality.CALIFORNIA,
) -> JobResult:
    """Write sales with repaired coordinates as Parquet and count rows per coordinate source."""
    repaired = repair_coordinates(sales, reference_df, region)
    count_aggs = {
        source: count_if(col("coordinate_source") == source)
        for source in COORDINATE_SOURCES
    }
    _, counts = run_with_metrics(
        repaired, lambda df: df.write.mode("overwrite").parquet(folder), **count_aggs
    )
    output_df = sales.sparkSession.read.schema(repaired.schema).parquet(folder)
    return publish_report(
        output_df, folder, rows=counts.pop("rows"), rows_per_source=counts
    )


def store_cleaned(
    history: DataFrame,
    rates: DataFrame,
    folder: str,
    region: quality.Region = quality.CALIFORNIA,
) -> JobResult:
    """Write the enriched sales that pass all data quality checks."""
    require_columns(history, ["propertytype", *quality.CHECKED_COLUMNS])
    enriched = enrich_with_rates(conform_to_schema(history, SOLD.fields), rates, SOLD)

    def write_valid_rows(flagged: DataFrame) -> None:
        write_stage(
            quality.drop_quality_flags(flagged.filter(~quality.has_any_flag())), folder
        )

    _, counts = run_with_metrics(
        quality.add_quality_flags(enriched, region),
        write_valid_rows,
        removed=count_if(quality.has_any_flag()),
        **quality.flag_count_aggs(),
    )
    return publish_report(
        quality.filter_valid_rows(enriched, region),
        folder,
        rows_per_flag={flag: counts[flag] for flag in quality.QUALITY_FLAGS},
        rows_before=counts["rows"],
        rows_after=counts["rows"] - counts["removed"],
        rows_removed=counts["removed"],
    )


def store_engineered(cleaned: DataFrame, folder: str) -> JobResult:
    """Write cleaned sales with price, calendar and duration features."""
    engineered = engineer(cleaned)
    _, counts = run_with_metrics(engineered, partial(write_stage, folder=folder))
    return publish_report(engineered, folder, **counts)


def store_county_means(engineered: DataFrame, folder: str, seed: int = 42) -> JobResult:
    """Write the means per county and report a sample of five counties as a spot check."""
    means = checkpoint(means_by_county(engineered)).frame
    write_stage(means, folder)
    return publish_report(
        means, folder, sample=collect_report_rows(sample_counties(means, seed=seed))
    )


def store_sale_sample(engineered: DataFrame, folder: str, seed: int = 42) -> JobResult:
    """Report a reproducible sample of five sales and their features as a spot check."""
    sample = sample_sales(engineered, seed=seed)
    return publish_report(sample, folder, sample=collect_report_rows(sample))


def store_flagged(
    engineered: DataFrame, fences: Mapping[str, outliers.Fences], folder: str
) -> JobResult:
    """Write all sales with an outlier flag for each column in ``fences``."""
    flagged = outliers.flag_outliers(engineered, fences)
    count_aggs = {name: count_if(outliers.outlier_flag(name)) for name in fences}
    _, counts = run_with_metrics(
        flagged, partial(write_stage, folder=folder), **count_aggs
    )
    return publish_report(
        flagged,
        folder,
        rows=counts.pop("rows"),
        outliers=counts,
        fences={name: asdict(fence) for name, fence in fences.items()},
    )


def store_filtered(
    engineered: DataFrame,
    fences: Mapping[str, outliers.Fences],
    folder: str,
    summary_input: DataFrame | None = None,
) -> JobResult:
    """Write sales with outliers removed and report counts and medians before and after filtering.

    If given, ``summary_input`` (a narrower projection of the same sales) is used for the medians.
    """
    columns = list(fences)
    flagged = outliers.flag_outliers(engineered, fences)
    median_input = (
        flagged
        if summary_input is None
        else outliers.flag_outliers(summary_input, fences)
    )

    def write_inliers(observed_df: DataFrame) -> None:
        write_stage(outliers.drop_outliers(observed_df, columns), folder)

    (_, counts), medians = run_concurrently(
        engineered.sparkSession,
        lambda: run_with_metrics(
            flagged, write_inliers, **outliers.outlier_summary_aggs(columns)
        ),
        lambda: collect_report_rows(outliers.median_shift(median_input, columns)),
    )
    del counts["rows"]
    return publish_report(
        outliers.drop_outliers(flagged, columns), folder, **counts, medians=medians
    )


def store_centers(
    sales: DataFrame, folder: str, k: int = 500, seed: int = 42, restarts: int = 10
) -> JobResult:
    """Fit neighborhood cluster centers and write them as Parquet for labeling future sales."""
    centers = fit_neighborhoods(sales, k, seed, restarts)
    _, metrics = run_with_metrics(
        centers.coalesce(1),
        lambda df: df.write.mode("overwrite").parquet(folder),
        cost=F.sum("cost"),
    )
    return publish_report(
        centers, folder, centers=metrics["rows"], cost=metrics["cost"]
    )


def store_spatial(
    engineered: DataFrame,
    centers: DataFrame,
    folder: str,
    coast: Sequence[tuple[float, float]] = COAST_ANCHORS,
) -> JobResult:
    """Write sales with their neighborhood ID, lagged neighborhood price and distance to coast."""
    spatial_df = add_spatial_features(engineered, centers, coast)
    _, counts = run_with_metrics(
        spatial_df,
        partial(write_stage, folder=folder),
        rows_without_neighborhood=expr("count_if(micro_neighborhood_id IS NULL)"),
        rows_without_momentum=expr("count_if(price_momentum_lag1 IS NULL)"),
    )
    return publish_report(
        spatial_df,
        folder,
        **counts,
        preview=collect_report_rows(preview_rows(spatial_df, _SPATIAL_PREVIEW_COLUMNS)),
    )


def write_backtest(backtest: BacktestResult, folder: str) -> JobResult:
    """Write a model's predictions for the holdout period and report its evaluation metrics."""
    write_stage(backtest.predictions, folder)
    return publish_report(backtest.predictions, folder, **backtest.scores)
