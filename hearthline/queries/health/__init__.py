"""Data quality audits for the feed, the extract files and the history tables."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.audits import feed, files, history
from hearthline.operators import rates
from hearthline.operators.coercion import union_history
from hearthline.queries.inputs import Tables
from hearthline.schemas import RECORD_KINDS, SOLD


def feed_pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed downloads that are truncated or have missing pages."""
    return feed.audit_downloads(Tables(spark, data_dir).pages())


def feed_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the feed: missing, null and unexpected fields."""
    return feed.field_coverage(Tables(spark, data_dir).pages())


def file_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each CSV extract's header and record structure against the declared schema."""
    tables = Tables(spark, data_dir)
    return union_history(
        files.audit_headers(tables.files(kind), kind) for kind in RECORD_KINDS
    )


def infer_file_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types separately for each sale file to reveal type conflicts between files."""
    return files.infer_column_types(Tables(spark, data_dir).files(SOLD))


def coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the date and numeric values in the sale files that lenient coercion sets to null."""
    return files.coercion_report(Tables(spark, data_dir).files(SOLD))


def strict_date_rejects(
    spark: SparkSession, data_dir: str, fail: bool = False
) -> DataFrame:
    """List the files and values that fail strict parsing of the dates used in the rate join."""
    tables = Tables(spark, data_dir)
    return union_history(
        files.rejected_dates(tables.files(kind), kind, fail) for kind in RECORD_KINDS
    )


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and residential records in the sale and listing histories."""
    return history.report_by_kind(
        Tables(spark, data_dir).histories(), lambda df, _: history.record_counts(df)
    )


def unmatched_rate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the residential sales and listings with no matching mortgage rate after enrichment."""
    tables = Tables(spark, data_dir)
    weekly_rates = tables.rates()
    return history.report_by_kind(
        tables.histories(),
        lambda df, kind: rates.count_unmatched_rates(
            rates.enrich_with_rates(df, weekly_rates, kind)
        ),
    )


def misfiled_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records in both history tables that are in the wrong extract month or arrived late."""
    return history.report_by_kind(
        Tables(spark, data_dir).histories(), history.misfiled_months
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values for each field of both history tables."""
    return history.report_by_kind(
        Tables(spark, data_dir).histories(), history.missing_values
    )


def repeated_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sales duplicated across overlapping extracts and show where the duplicates conflict."""
    return history.find_duplicate_keys(Tables(spark, data_dir).sales(), SOLD)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of listings, addresses and agents by county."""
    return history.distinct_counts_by_county(Tables(spark, data_dir).listings())
