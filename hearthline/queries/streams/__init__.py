"""Streaming jobs, each of which runs until all currently available input is processed.

Rerunning a job with the same ``output_dir`` resumes it with the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from hearthline.operators.coercion import union_history
from hearthline.operators.selection import split_by_extraction_date
from hearthline.queries.inputs import Tables, resolve_output_folder
from hearthline.schemas import SOLD
from hearthline.sources.csv_files import stream_csv_files
from hearthline.sources.extract_files import filter_files_by_glob, unpack_files
from hearthline.sources.tables import read_table, repartition_documents, stream_table
from hearthline.streaming import ingest, listings, market, quality
from hearthline.streaming.sinks import StreamJob


def stream_feed_to_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append closed sales to a monthly history as feed pages arrive."""
    job = _create_stream_job(spark, output_dir, "feed_stream")
    pages = repartition_documents(
        stream_table(spark, data_dir, "feed_pages"),
        sized_like=read_table(spark, data_dir, "feed_pages"),
    )
    ingest.ingest_feed(job, pages).wait()
    return job.read("sales").selectExpr(
        "page_id",
        "extract_month",
        "listingkey",
        "propertytype",
        "closedate",
        "closeprice",
    )


def stream_sold_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest sale CSV files from a landing folder and maintain a per-file ingestion ledger."""
    job = _create_stream_job(spark, output_dir, "file_stream")
    landing_dir = f"{job.output_dir}/landing"
    unpack_files(
        filter_files_by_glob(Tables(spark, data_dir).archive(), SOLD.file_pattern),
        landing_dir,
    )
    ingest.ingest_sale_files(
        job, stream_csv_files(spark, landing_dir, SOLD.file_pattern)
    ).wait()
    return job.read("ledger")


def stream_clean_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich and validate incoming sales, routing each to the clean or quarantine table."""
    job = _create_stream_job(spark, output_dir, "cleaning_stream")
    quality.route_sales(
        job, _read_sales_stream(spark, data_dir), Tables(spark, data_dir).rates()
    ).wait()
    output_columns = [
        "listingkey",
        "closedate",
        "closeprice",
        "year_month",
        "rate_30yr_fixed",
    ]
    return union_history(
        job.read(table).selectExpr(*output_columns, f"'{table}' AS destination")
        for table in ("clean", "quarantine")
    )


def stream_quality_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the data quality flags of incoming sales per extraction date."""
    job = _create_stream_job(spark, output_dir, "quality_stream")
    return (
        quality.count_daily_flags(job, _read_sales_stream(spark, data_dir))
        .wait()
        .read("daily_flags")
    )


def stream_outlier_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: str = "2025-01-01",
) -> DataFrame:
    """Emit alerts for incoming sales outside the IQR fences computed from earlier extracts."""
    job = _create_stream_job(spark, output_dir, "alert_stream")
    baseline_sales, _ = split_by_extraction_date(Tables(spark, data_dir).sales(), since)
    _, incoming_sales = split_by_extraction_date(
        _read_sales_stream(spark, data_dir), since
    )
    return (
        quality.emit_outlier_alerts(job, incoming_sales, baseline_sales)
        .wait()
        .read("alerts")
    )


def stream_county_month_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain means per county and month, deduplicating redelivered sales."""
    job = _create_stream_job(spark, output_dir, "county_stream")
    return (
        market.track_county_months(job, _read_sales_stream(spark, data_dir))
        .wait()
        .read("county_months")
    )


def stream_neighborhood_momentum(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the neighborhood price panel, updating subsequent months for late-arriving sales."""
    job = _create_stream_job(spark, output_dir, "momentum_stream")
    market.track_momentum(
        job, _read_sales_stream(spark, data_dir), Tables(spark, data_dir).centers()
    ).wait()
    return job.read("panel")


def stream_latest_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the current state of every listing from a stream of snapshots."""
    job = _create_stream_job(spark, output_dir, "listing_stream")
    return (
        listings.track_latest_listings(job, _read_snapshots_stream(spark, data_dir))
        .wait()
        .read("listings")
    )


def stream_listing_sale_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match the stream of closed sales to the stream of listing snapshots."""
    job = _create_stream_job(spark, output_dir, "match_stream")
    listings.match_closings(
        job,
        _read_snapshots_stream(spark, data_dir),
        _read_sales_stream(spark, data_dir),
    ).wait()
    return job.read("matches")


def _create_stream_job(
    spark: SparkSession, output_dir: str | None, name: str
) -> StreamJob:
    return StreamJob(spark, resolve_output_folder(spark, output_dir, name))


def _read_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "sold_history")


def _read_snapshots_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "listing_history")
