"""Streaming ingestion of feed pages and sale files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from hearthline.functions.months import month_key
from hearthline.operators.selection import RESIDENTIAL, is_of_kind
from hearthline.schemas import SOLD
from hearthline.sources.csv_files import CsvFiles
from hearthline.sources.extract_files import parse_typed_records
from hearthline.sources.feed import (
    select_feed_records,
    parse_feed_pages,
    unreadable_pages,
)
from hearthline.sources.keyed_table import KeyedTable
from hearthline.streaming.sinks import StreamJob

_UNREADABLE_PARTITION = "unreadable"


def ingest_feed(job: StreamJob, pages: DataFrame) -> StreamJob:
    """Append closed sales to ``sales`` and unreadable pages to ``quarantine``, parsing pages once.

    Both are views of the ``feed`` table, which has one partition per month and one for unreadable
    pages.
    """
    parsed_df = parse_feed_pages(pages, SOLD.fields, is_of_kind(SOLD), keep=["page_id"])
    month = coalesce(month_key(SOLD.date_column), lit(_UNREADABLE_PARTITION))
    job.append(
        "feed",
        parsed_df.withColumn("extract_month", month),
        partition_by=["extract_month"],
    )
    is_unreadable = col("extract_month") == _UNREADABLE_PARTITION
    job.view(
        "sales", lambda: select_feed_records(job.read("feed").filter(~is_unreadable))
    )
    job.view(
        "quarantine", lambda: unreadable_pages(job.read("feed").filter(is_unreadable))
    )
    return job


def ingest_sale_files(job: StreamJob, files: CsvFiles) -> StreamJob:
    """Append the files' typed records to ``sales`` and record each file in ``ledger``.

    A file is added to the ledger only after its records are written.
    """

    def write_records(batch_df: DataFrame, _: KeyedTable, batch_id: int) -> DataFrame:
        # A replayed batch has the same ID and files, so it overwrites its previous attempt.
        batch_path = f"{job.output_dir}/sales/batch={batch_id}"
        batch_df.write.mode("overwrite").parquet(batch_path)
        return build_file_ledger(
            job.spark.read.schema(batch_df.schema).parquet(batch_path)
        )

    records = parse_typed_records(files, SOLD)
    job.upsert(
        "ledger",
        records,
        ["file_name"],
        write_records,
        build_file_ledger(records).schema,
    )
    return job


def build_file_ledger(records: DataFrame) -> DataFrame:
    """Return each file's record count and its residential count, volume and latest close date."""
    residential_filter = f"FILTER (WHERE propertytype = '{RESIDENTIAL}')"
    return records.groupBy("file_name").agg(
        expr("count(*) AS record_count"),
        expr(f"count(*) {residential_filter} AS residential_count"),
        expr(f"sum(closeprice) {residential_filter} AS price_sum"),
        expr(f"max(closedate) {residential_filter} AS last_closedate"),
    )
