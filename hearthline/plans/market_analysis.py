"""End-to-end market analysis pipeline, from monthly CSV files and mortgage rates to stage tables.

::

    listing files -> enriched_listings
    sale files ----> enriched_sales -> cleaned -> engineered -+-> segment means, sale sample
                                                              +-> flagged -> filtered
                                                              +-> centers -> spatial
"""

import hashlib
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from hearthline.audits.files import rejected_dates
from hearthline.errors import MissingColumnsError
from hearthline.functions.geo import COAST_ANCHORS
from hearthline.operators.coercion import union_history
from hearthline.operators.features import FEATURE_INPUTS, engineer
from hearthline.operators.outliers import IQR_MULTIPLIER, OUTLIER_COLUMNS, iqr_fences
from hearthline.operators.quality import (
    CALIFORNIA,
    CHECKED_COLUMNS,
    Region,
    clean_residential_sales,
)
from hearthline.operators.rates import enrich_with_rates, compute_monthly_rates
from hearthline.operators.sampling import SAMPLED_COLUMNS
from hearthline.operators.segments import (
    SEGMENT_METRICS,
    means_by_county,
    means_by_property_type,
)
from hearthline.operators.selection import is_of_kind
from hearthline.plans import stages
from hearthline.plans.extraction import (
    get_extract_store,
    assign_extract_month,
    quarantine_pages,
)
from hearthline.plans.jobs import ResumableRun
from hearthline.schemas import RECORD_KINDS, LISTING, SOLD, RecordKind
from hearthline.sources import filesystem
from hearthline.sources.csv_files import MAX_HEADER_CELLS, CsvFiles, read_csv_files
from hearthline.sources.extract_files import parse_typed_records
from hearthline.sources.feed import parse_feed_pages
from hearthline.sources.rates import read_rates
from hearthline.sources.stages import read_stage, write_stage
from hearthline.workspace import (
    checkpoint,
    kept_on_executors,
    run_concurrently,
    materialize_to_parquet,
)

RATE_FILE = "mortgage_rates.csv"
STAGES = (
    "enriched_sales",
    "enriched_listings",
    "cleaned",
    "engineered",
    "flagged",
    "filtered",
    "spatial",
)
REQUIRED_FIELDS = {
    SOLD: {"propertytype", *CHECKED_COLUMNS, *FEATURE_INPUTS},
    LISTING: {"propertytype", LISTING.date_column},
}

# Columns needed to compute the segment means, sample, IQR fences, medians and cluster centers.
_SUMMARIZED_COLUMNS = sorted(
    {
        "propertytype",
        "countyorparish",
        "latitude",
        "longitude",
        *SEGMENT_METRICS,
        *SAMPLED_COLUMNS,
        *OUTLIER_COLUMNS,
    }
)


@dataclass(frozen=True)
class AnalysisSettings:
    """Configuration for a market analysis run.

    Attributes:
        sold_pattern: Case-sensitive glob for sale files located directly in the input directory.
        listing_pattern: Equivalent glob for listing files.
        max_header_cells: Maximum number of columns allowed in a file.
        region: Bounding box for valid coordinates.
        coast: (latitude, longitude) points; coast distance is measured to the nearest one.
        fence_width: IQR multiplier for the outlier fences.
        neighborhoods: Number of micro-neighborhood clusters to fit.
        restarts: Number of k-means initializations to try.
        seed: Random seed for clustering and spot-check samples.
        strict_dates: Fail if a date used in the rate join cannot be parsed, instead of nulling it.
    """

    sold_pattern: str = SOLD.file_pattern
    listing_pattern: str = LISTING.file_pattern
    max_header_cells: int = MAX_HEADER_CELLS
    region: Region = CALIFORNIA
    coast: tuple[tuple[float, float], ...] = COAST_ANCHORS
    fence_width: float = IQR_MULTIPLIER
    neighborhoods: int = 500
    restarts: int = 10
    seed: int = 42
    strict_dates: bool = False


def run_market_analysis(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: AnalysisSettings = AnalysisSettings(),
) -> DataFrame:
    """Run the pipeline and write the ``STAGES`` tables and their reports under ``output_dir``.

    The parsed sales and the engineered sales are each materialized once as a Parquet table that
    downstream stages read concurrently. The summaries share one scan, and monthly rates are
    computed once. Stages already completed for the same input files and settings are skipped.

    Args:
        spark: The Spark session.
        input_dir: Directory containing ``mortgage_rates.csv`` and either files matching the
            configured patterns or the ``sold`` and ``listing`` folders from the extraction jobs.
        output_dir: Output directory, with one folder per stage.
        settings: The analysis configuration.

    Returns:
        The row count, null-rate count and price sum of each stage, read from its output table.

    Raises:
        MissingColumnsError: If a required field is missing from every file. No output is written.
    """
    files = {
        kind: _read_input_files(spark, input_dir, kind, settings)
        for kind in RECORD_KINDS
    }
    weekly_rates, run_id, *_ = run_concurrently(
        spark,
        lambda: _read_input_rates(spark, input_dir),
        lambda: _compute_run_fingerprint(spark, input_dir, settings),
        *(
            partial(_validate_input_files, files[kind], kind, settings)
            for kind in RECORD_KINDS
        ),
    )
    run = ResumableRun(spark, output_dir, run_id)
    rates = checkpoint(compute_monthly_rates(weekly_rates)).frame

    def run_listing_stage() -> None:
        listings = parse_typed_records(files[LISTING], LISTING)
        run.once(
            "enriched_listings",
            partial(stages.store_enriched, listings, rates, LISTING),
        )

    run_concurrently(
        spark,
        run_listing_stage,
        lambda: _run_sales_stages(run, files[SOLD], rates, settings),
    )
    return union_history(_summarize_stage(spark, output_dir, stage) for stage in STAGES)


def summarize_feed(pages: DataFrame, output_dir: str) -> DataFrame:
    """Compute county means from feed pages, also writing the extracts and engineered sales."""
    spark = pages.sparkSession
    parsed_pages = materialize_to_parquet(
        parse_feed_pages(pages, SOLD.fields, is_of_kind(SOLD)), "feed"
    ).frame
    sales = assign_extract_month(parsed_pages, SOLD)
    engineered, *_ = run_concurrently(
        spark,
        lambda: stages.store_engineered(
            clean_residential_sales(sales), f"{output_dir}/engineered"
        ),
        lambda: get_extract_store(spark, output_dir, SOLD).write_months(sales),
        lambda: quarantine_pages(parsed_pages, f"{output_dir}/quarantine/summary"),
    )
    return means_by_county(engineered.table)


def _run_sales_stages(
    run: ResumableRun, files: CsvFiles, rates: DataFrame, settings: AnalysisSettings
) -> None:
    spark = run.spark
    writer = parse_typed_records(files, SOLD).write.mode("overwrite")
    sales = spark.read.schema(SOLD.schema).parquet(
        run.once("sales_history", writer.parquet)
    )
    cleaned = clean_residential_sales(
        enrich_with_rates(sales, rates, SOLD), settings.region
    )
    run_concurrently(
        spark,
        lambda: _run_engineered_stages(run, cleaned, settings),
        lambda: run.once(
            "enriched_sales", partial(stages.store_enriched, sales, rates, SOLD)
        ),
        lambda: run.once(
            "cleaned",
            partial(stages.store_cleaned, sales, rates, region=settings.region),
        ),
    )


def _run_engineered_stages(
    run: ResumableRun, cleaned: DataFrame, settings: AnalysisSettings
) -> None:
    """Materialize the engineered sales once and run all downstream stages."""
    spark = run.spark
    features = engineer(cleaned)
    engineered_path = run.once(
        "engineered_sales", features.write.mode("overwrite").parquet
    )
    engineered = spark.read.schema(features.schema).parquet(engineered_path)
    summary_input = engineered.select(*_SUMMARIZED_COLUMNS)

    def run_summary_stages() -> None:
        run.once(
            "means_by_county",
            partial(stages.store_county_means, summary_input, seed=settings.seed),
        )
        run.once(
            "sale_sample",
            partial(stages.store_sale_sample, summary_input, seed=settings.seed),
        )

    def run_outlier_stages() -> None:
        get_fences = cache(lambda: iqr_fences(summary_input, k=settings.fence_width))
        run.once(
            "flagged",
            lambda folder: stages.store_flagged(engineered, get_fences(), folder),
        )
        run.once(
            "filtered",
            lambda folder: stages.store_filtered(
                engineered, get_fences(), folder, summary_input
            ),
        )

    def run_spatial_stages() -> None:
        fit_centers = partial(
            stages.store_centers,
            summary_input,
            k=settings.neighborhoods,
            seed=settings.seed,
            restarts=settings.restarts,
        )
        centers = spark.read.parquet(run.once("centers", fit_centers))
        run.once(
            "spatial",
            partial(stages.store_spatial, engineered, centers, coast=settings.coast),
        )

    with kept_on_executors(summary_input):
        # Run one stage first to populate the cache, or each concurrent stage would scan the sales.
        run.once(
            "means_by_property_type",
            partial(write_stage, means_by_property_type(summary_input)),
        )
        run_concurrently(
            spark,
            run_spatial_stages,
            run_outlier_stages,
            run_summary_stages,
            lambda: run.once(
                "engineered", partial(stages.store_engineered, engineered)
            ),
        )


def _resolve_input_location(
    spark: SparkSession, input_dir: str, kind: RecordKind, settings: AnalysisSettings
) -> tuple[str, str]:
    """Return the input folder and file name glob for a record kind."""
    extract_store = get_extract_store(spark, input_dir, kind)
    if not filesystem.exists(spark, extract_store.folder):
        return input_dir, (
            settings.sold_pattern if kind is SOLD else settings.listing_pattern
        )
    extract_store.check_complete()
    return extract_store.folder, "*.csv"


def _read_input_files(
    spark: SparkSession, input_dir: str, kind: RecordKind, settings: AnalysisSettings
) -> CsvFiles:
    folder, pattern = _resolve_input_location(spark, input_dir, kind, settings)
    return read_csv_files(spark, folder, pattern, settings.max_header_cells)


def _read_input_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    weekly_rates = read_rates(spark, f"{input_dir}/{RATE_FILE}")
    return weekly_rates.withColumnRenamed("date", "observation_date")


def _validate_input_files(
    files: CsvFiles, kind: RecordKind, settings: AnalysisSettings
) -> None:
    if missing := files.fields_in_no_header(REQUIRED_FIELDS[kind]):
        raise MissingColumnsError(f"all {kind.name} files", missing)
    if settings.strict_dates:
        rejected_dates(files, kind, fail=True)


def _compute_run_fingerprint(
    spark: SparkSession, input_dir: str, settings: AnalysisSettings
) -> str:
    """Hash the settings and each input file's path, size and modification time into a run ID."""
    locations = [
        _resolve_input_location(spark, input_dir, kind, settings)
        for kind in RECORD_KINDS
    ]
    file_dfs = (
        spark.read.load(folder, format="binaryFile", pathGlobFilter=pattern)
        for folder, pattern in [*locations, (f"{input_dir}/{RATE_FILE}", "*")]
    )
    digest = union_history(file_dfs).selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    )
    return hashlib.sha256(f"{digest.first()[0]} {settings}".encode()).hexdigest()[:16]


def _summarize_stage(spark: SparkSession, output_dir: str, stage: str) -> DataFrame:
    return read_stage(spark, f"{output_dir}/{stage}").selectExpr(
        f"'{stage}' AS stage",
        "count(*) AS row_count",
        "count_if(rate_30yr_fixed IS NULL) AS rows_without_rate",
        "sum(closeprice) AS price_sum",
    )
