"""Read Parquet tables stored in a data directory as ``<name>.parquet`` (a file or a directory)."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.sources.filesystem import escape_glob

# By default, a file stream skips files more than a week older than the newest it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def count_scan_partitions(scan_df: DataFrame) -> int:
    """Return the partition count of a shuffle-free plan without opening any files."""
    return scan_df.rdd.getNumPartitions()


def repartition_documents(
    documents: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a table with one JSON or CSV document per row so that parsing uses every core.

    Such text compresses about tenfold and is expensive to parse, so a table with fewer scan
    partitions than cores is repartitioned round-robin. A larger table is not shuffled. For a
    stream, pass a batch read of the same table as ``sized_like``.
    """
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    if (
        count_scan_partitions(documents if sized_like is None else sized_like)
        >= parallelism
    ):
        return documents
    return documents.repartition(parallelism)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_bytes_per_batch: int = 256 << 30
) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they arrive."""
    # A file stream treats a plain path as a directory. A glob can also match a single file.
    return (
        spark.readStream.schema(read_table(spark, data_dir, name).schema)
        .options(maxBytesPerTrigger=max_bytes_per_batch, **UNLIMITED_FILE_AGE_OPTIONS)
        .parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")
    )
