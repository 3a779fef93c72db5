"""Read and write stage tables as standard CSV, compatible with spreadsheets and dashboards."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from hearthline.functions import parsing
from hearthline.sources import filesystem

# Standard CSV. Spark's defaults escape quotes with a backslash and trim whitespace on write.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable (one task reads each file), so cap the rows per file.
MAX_ROWS_PER_FILE = 250_000

WRITE_OPTIONS = CSV_OPTIONS | {"maxRecordsPerFile": MAX_ROWS_PER_FILE}

_SCHEMA_FILE = "_SCHEMA.json"


def write_stage(df: DataFrame, folder: str) -> None:
    """Overwrite a directory with CSV, using a header, doubled quotes and empty fields for nulls.

    CSV does not preserve column types, so the schema is saved in a sidecar file.
    """
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(folder)
    filesystem.write_text(df.sparkSession, f"{folder}/{_SCHEMA_FILE}", df.schema.json())


def read_stage(
    spark: SparkSession, folder: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a stage table. Empty strings and missing-value tokens such as ``N/A`` become null.

    The schema defaults to the one saved by ``write_stage``. A file whose header or values do not
    match it fails the read instead of yielding misaligned columns.
    """
    if schema is None:
        schema = StructType.fromJson(
            json.loads(filesystem.read_text(spark, f"{folder}/{_SCHEMA_FILE}"))
        )
    stage_df = spark.read.options(**CSV_OPTIONS).csv(
        folder, schema, enforceSchema=False, mode="FAILFAST"
    )
    string_columns = (
        name for name, data_type in stage_df.dtypes if data_type == "string"
    )
    return stage_df.withColumns(
        {name: expr(parsing.null_if_missing(f"`{name}`")) for name in string_columns}
    )
