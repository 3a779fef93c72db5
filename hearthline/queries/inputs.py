"""Input table readers and output path resolution for the queries."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.operators.features import engineer
from hearthline.operators.quality import clean_residential_sales
from hearthline.operators.selection import filter_by_property_type
from hearthline.schemas import LISTING, SOLD, RecordKind
from hearthline.sources.extract_files import (
    split_into_chunks,
    filter_files_by_glob,
    unpack_files,
)
from hearthline.sources.tables import read_table, repartition_documents
from hearthline.workspace import ScratchFolder, new_scratch_path


class Tables:
    """Readers for the Parquet tables in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def sales(self) -> DataFrame:
        """Read ``sold_history``, the union of the monthly closed-sale extracts."""
        return read_table(self.spark, self.data_dir, "sold_history")

    def listings(self) -> DataFrame:
        """Read ``listing_history``, the union of the monthly new-listing extracts."""
        return read_table(self.spark, self.data_dir, "listing_history")

    def histories(self) -> dict[RecordKind, DataFrame]:
        """Return both history tables, keyed by record kind."""
        return {SOLD: self.sales(), LISTING: self.listings()}

    def rates(self) -> DataFrame:
        """Read ``mortgage_rates``, the weekly observations of the 30-year rate."""
        return read_table(self.spark, self.data_dir, "mortgage_rates")

    def centers(self) -> DataFrame:
        """Read ``area_centers``, the precomputed neighborhood cluster centers."""
        return read_table(self.spark, self.data_dir, "area_centers")

    def shore_points(self) -> DataFrame:
        """Read ``shore_points``, the coordinates of points along the shoreline."""
        return read_table(self.spark, self.data_dir, "shore_points")

    def pages(self) -> DataFrame:
        """Read and repartition ``feed_pages``, the raw responses from the listing feed."""
        return repartition_documents(
            read_table(self.spark, self.data_dir, "feed_pages")
        )

    def archive(self) -> DataFrame:
        """Read ``extract_files``, which holds one raw CSV extract per row."""
        return read_table(self.spark, self.data_dir, "extract_files")

    def files(self, kind: RecordKind) -> DataFrame:
        """Return the archived extracts of a record kind, chunked and repartitioned for parsing."""
        return repartition_documents(
            split_into_chunks(filter_files_by_glob(self.archive(), kind.file_pattern))
        )

    def unpacked_files(self, *patterns: str) -> str:
        """Unpack archived extracts matching the globs into a scratch folder and return its path."""
        folder = ScratchFolder(self.spark, "extract-files").path
        unpack_files(filter_files_by_glob(self.archive(), *patterns), folder)
        return folder

    def clean_sales(self) -> DataFrame:
        """Return the residential sales that pass all data quality checks."""
        return clean_residential_sales(self.sales())

    def engineered_sales(self) -> DataFrame:
        """Return the cleaned sales with engineered features."""
        return engineer(self.clean_sales())

    def residential_listings(self) -> DataFrame:
        """Return the residential listing snapshots."""
        return filter_by_property_type(self.listings())


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, name: str
) -> str:
    """Return ``output_dir/name``, or a new shared scratch path if ``output_dir`` is not set."""
    return f"{output_dir}/{name}" if output_dir else new_scratch_path(spark, name)
