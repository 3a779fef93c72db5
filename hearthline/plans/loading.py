"""Jobs that load a directory of monthly CSV files into a typed Parquet table."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.operators.quality import CALIFORNIA, Region, clean_residential_sales
from hearthline.plans.jobs import JobResult, publish_report
from hearthline.schemas import SOLD, RecordKind
from hearthline.sources.csv_files import read_csv_files
from hearthline.sources.extract_files import read_history
from hearthline.sources.untyped import read_with_inferred_schema
from hearthline.workspace import run_with_metrics


def load_history(
    spark: SparkSession, input_dir: str, kind: RecordKind, folder: str
) -> JobResult:
    """Load all files of one kind into a table with ``file_name`` and the kind's fields."""
    return _write_typed_records(read_history(spark, input_dir, kind), folder)


def load_clean_sales(
    spark: SparkSession, input_dir: str, folder: str, region: Region = CALIFORNIA
) -> JobResult:
    """Load the sale files as ``load_history`` does, keeping only clean residential sales."""
    return _write_typed_records(
        clean_residential_sales(read_history(spark, input_dir, SOLD), region), folder
    )


def load_without_schema(
    spark: SparkSession, input_dir: str, pattern: str, folder: str
) -> JobResult:
    """Load all columns of the files matching a glob pattern into a table, inferring the schema."""
    return _write_typed_records(
        read_with_inferred_schema(read_csv_files(spark, input_dir, pattern)), folder
    )


def _write_typed_records(records_df: DataFrame, folder: str) -> JobResult:
    _, metrics = run_with_metrics(
        records_df, lambda df: df.write.mode("overwrite").parquet(folder)
    )
    output_df = records_df.sparkSession.read.schema(records_df.schema).parquet(folder)
    return publish_report(output_df, folder, records=metrics["rows"])
