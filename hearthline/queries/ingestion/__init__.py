"""Queries that ingest feed pages and CSV files and incrementally update stored tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthline.audits.columns import profile_columns
from hearthline.audits.history import control_totals
from hearthline.operators.coercion import union_history
from hearthline.plans import extraction, incremental, loading
from hearthline.queries.inputs import Tables, resolve_output_folder
from hearthline.schemas import RECORD_KINDS, LISTING, SOLD, RecordKind
from hearthline.sources.rates import read_rates, write_rates
from hearthline.sources.stages import read_stage, write_stage
from hearthline.workspace import run_concurrently


def extract_month_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: str = "2026-02",
) -> DataFrame:
    """Extract one month of closed sales from the feed pages into that month's CSV extract."""
    folder = resolve_output_folder(spark, output_dir, "extracts")
    pages = Tables(spark, data_dir).pages()
    return extraction.extract_month(pages, SOLD, month, folder).table.selectExpr(
        "listingkey",
        "poolprivateyn",
        "closedate",
        "closeprice",
        "latitude",
        "longitude",
        "unparsedaddress",
        "propertytype",
        "livingarea",
        "daysonmarket",
        "listofficename",
        "countyorparish",
        "mlsstatus",
        "subdivisionname",
        "purchasecontractdate",
        "listingcontractdate",
    )


def extract_month_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: str = "2026-04",
) -> DataFrame:
    """Extract one month of new listings from the feed pages into that month's CSV extract."""
    folder = resolve_output_folder(spark, output_dir, "extracts")
    pages = Tables(spark, data_dir).pages()
    return extraction.extract_month(pages, LISTING, month, folder).table.selectExpr(
        "listingkey",
        "originallistprice",
        "closedate",
        "latitude",
        "longitude",
        "unparsedaddress",
        "propertytype",
        "livingarea",
        "listprice",
        "daysonmarket",
        "listofficename",
        "countyorparish",
        "mlsstatus",
        "subdivisionname",
        "listingcontractdate",
        "newconstructionyn",
    )


def backfill_month_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill sale and listing extracts for every month in the feed and return control totals."""
    folder = resolve_output_folder(spark, output_dir, "extracts")
    return extraction.backfill_extracts(Tables(spark, data_dir).pages(), folder)


def replace_extract_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refetched_month: str = "2026-02",
    withdrawn_month: str = "2023-01",
) -> DataFrame:
    """Write sales partitioned by month, overwrite one partition from the feed and clear another."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "history_by_month")
    extract_store = extraction.get_extract_store(
        spark, folder, SOLD, file_format="parquet"
    )
    extract_store.write_months(tables.sales())
    pages = tables.pages()
    for month, source_pages in [
        (refetched_month, pages),
        (withdrawn_month, pages.limit(0)),
    ]:
        extraction.extract_month(
            source_pages, SOLD, month, folder, file_format=extract_store.file_format
        )
    return control_totals(extract_store.read(), SOLD)


def load_sold_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all sale CSV files into one typed history table, handling schema drift."""
    input_dir = Tables(spark, data_dir).unpacked_files(SOLD.file_pattern)
    folder = resolve_output_folder(spark, output_dir, "sales_history")
    return loading.load_history(spark, input_dir, SOLD, folder).table.selectExpr(
        "file_name",
        "listingkey",
        "poolprivateyn",
        "closedate",
        "closeprice",
        "latitude",
        "longitude",
        "unparsedaddress",
        "propertytype",
        "livingarea",
        "listofficename",
        "countyorparish",
        "subdivisionname",
        "listingcontractdate",
        "lotsizedimensions",
        "originatingsystemsubname",
    )


def load_listing_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all listing CSV files into one typed history table, handling duplicate column names."""
    input_dir = Tables(spark, data_dir).unpacked_files(LISTING.file_pattern)
    folder = resolve_output_folder(spark, output_dir, "listing_history")
    return loading.load_history(spark, input_dir, LISTING, folder).table.selectExpr(
        "file_name",
        "listingkey",
        "closedate",
        "latitude",
        "longitude",
        "unparsedaddress",
        "propertytype",
        "livingarea",
        "listprice",
        "daysonmarket",
        "countyorparish",
        "mlsstatus",
        "subdivisionname",
        "listingcontractdate",
        "lotsizedimensions",
        "newconstructionyn",
    )


def clean_sold_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean sales directly from raw CSV: coerce dates and numbers, then apply quality checks."""
    input_dir = Tables(spark, data_dir).unpacked_files(SOLD.file_pattern)
    folder = resolve_output_folder(spark, output_dir, "clean_history")
    return loading.load_clean_sales(spark, input_dir, folder).table.selectExpr(
        "file_name",
        "listingkey",
        "listingcontractdate",
        "purchasecontractdate",
        "closedate",
        "contractstatuschangedate",
        "closeprice",
        "originallistprice",
        "livingarea",
        "daysonmarket",
        "bedroomstotal",
        "bathroomstotalinteger",
        "latitude",
        "longitude",
    )


def load_files_without_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each record kind's CSV files without a declared schema and profile every column."""

    def load_and_profile(kind: RecordKind) -> DataFrame:
        input_dir = Tables(spark, data_dir).unpacked_files(kind.file_pattern)
        folder = resolve_output_folder(spark, output_dir, f"untyped_{kind.name}")
        loaded_df = loading.load_without_schema(
            spark, input_dir, kind.file_pattern, folder
        ).table
        return profile_columns(loaded_df).selectExpr(f"'{kind.name}' AS kind", "*")

    return union_history(
        run_concurrently(
            spark, *(partial(load_and_profile, kind) for kind in RECORD_KINDS)
        )
    )


def load_rate_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mortgage rates as a two-column CSV file and read it back as a typed time series."""
    path = resolve_output_folder(spark, output_dir, "rate_file")
    write_rates(Tables(spark, data_dir).rates(), path)
    return read_rates(spark, path)


def stage_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all sales as a CSV stage table and read them back with their types and text intact."""
    folder = resolve_output_folder(spark, output_dir, "sales_csv")
    write_stage(Tables(spark, data_dir).sales().selectExpr(*SOLD.fields), folder)
    return read_stage(spark, folder, SOLD.schema).selectExpr(
        "listingkey",
        "closedate",
        "closeprice",
        "latitude",
        "longitude",
        "viewyn",
        "propertytype",
        "unparsedaddress",
        "postalcode",
        "listofficename",
        "subdivisionname",
        "flooring",
        "lotsizedimensions",
    )


def merge_feed_into_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert closed sales from the feed into a table keyed by listing and report the changes."""
    tables = Tables(spark, data_dir)
    current_sales = incremental.CurrentSales(
        spark, resolve_output_folder(spark, output_dir, "current_sales")
    )
    current_sales.merge_history(tables.sales())
    current_sales.merge_pages(tables.pages())
    return incremental.classify_merge_outcomes(
        tables.sales(), current_sales.table.read()
    )


def refresh_county_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: str = "2026-01-01",
) -> DataFrame:
    """Incrementally refresh the county-by-month summary with sales extracted since a given date.

    If the summary does not exist yet, it is first built from the older extracts.
    """
    history = Tables(spark, data_dir).sales()
    summary = incremental.CountyMonthSummary(
        spark, resolve_output_folder(spark, output_dir, "county_months")
    )
    summary.refresh(history, since)
    return summary.read(since)
