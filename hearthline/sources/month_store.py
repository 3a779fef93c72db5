"""Month-partitioned storage for extracts of one record kind, where any month can be reprocessed."""

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import collect_set, lit

from hearthline.errors import IncompleteMonthError
from hearthline.schemas import RecordKind
from hearthline.sources import filesystem
from hearthline.sources.stages import CSV_OPTIONS, WRITE_OPTIONS
from hearthline.workspace import run_with_metrics


@dataclass(frozen=True)
class MonthPartitionedStore:
    """A CSV or Parquet dataset partitioned as ``<folder>/extract_month=yyyy-MM``.

    Each partition is staged and then swapped in when the job commits, so a failed job leaves the
    existing partitions unchanged. A completion marker is written after the swap.
    """

    spark: SparkSession
    folder: str
    kind: RecordKind
    file_format: str = "csv"

    def month_folder(self, month: str) -> str:
        """Return the partition path for a month."""
        return f"{self.folder}/extract_month={month}"

    def write_months(self, records: DataFrame) -> int:
        """Overwrite each ``extract_month`` partition in ``records`` and return the row count."""
        # Rebalancing coalesces a small month into one file and splits a large one across tasks.
        projected_df = records.selectExpr(*self.kind.fields, "extract_month")
        rebalanced_df = projected_df.hint("rebalance", "extract_month")

        def write(observed_df: DataFrame) -> None:
            writer = self._writer(observed_df).option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.partitionBy("extract_month").save(self.folder)

        _, metrics = run_with_metrics(
            rebalanced_df, write, months=collect_set("extract_month")
        )
        for partition_path in filesystem.glob_paths(
            self.spark, self.folder, "extract_month=*"
        ):
            if unquote(partition_path.rpartition("=")[2]) in metrics["months"]:
                filesystem.mark(self.spark, partition_path)
        return metrics["rows"]

    def replace_month(self, month: str, records: DataFrame) -> int:
        """Overwrite one month with ``records``, even if empty, and return the row count."""
        row_count = self.write_months(records.withColumn("extract_month", lit(month)))
        if row_count == 0:
            empty_df = records.selectExpr(*self.kind.fields).limit(0)
            self._writer(empty_df).save(self.month_folder(month))
            filesystem.mark(self.spark, self.month_folder(month))
        return row_count

    def check_complete(self, month: str = "*") -> None:
        """Raise ``IncompleteMonthError`` if the month (by default, any) is partially written."""
        partitions = filesystem.glob_paths(
            self.spark, self.folder, f"extract_month={month}"
        )
        complete = filesystem.list_complete_folders(
            self.spark, self.folder, f"extract_month={month}"
        )
        if incomplete := sorted(set(partitions) - set(complete)):
            raise IncompleteMonthError(f"Half-written months: {', '.join(incomplete)}")

    def read(self) -> DataFrame:
        """Read all records with their ``extract_month``, which supports partition pruning."""
        self.check_complete()
        return self._reader(f"{self.kind.schema}, extract_month string").load(
            self.folder
        )

    def read_month(self, month: str) -> DataFrame:
        """Read a single month's partition."""
        self.check_complete(month)
        return self._reader(self.kind.schema).load(self.month_folder(month))

    def _reader(self, schema: str) -> DataFrameReader:
        options = CSV_OPTIONS if self.file_format == "csv" else {}
        return (
            self.spark.read.schema(schema).format(self.file_format).options(**options)
        )

    def _writer(self, records: DataFrame) -> DataFrameWriter:
        options = WRITE_OPTIONS if self.file_format == "csv" else {}
        return (
            records.write.mode("overwrite").format(self.file_format).options(**options)
        )
