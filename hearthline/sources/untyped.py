"""Read CSV files with no declared schema, inferring each column's type across all files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.errors import InputError
from hearthline.functions import parsing
from hearthline.functions.names import quoted
from hearthline.sources.csv_files import CsvFiles
from hearthline.workspace import materialize_to_parquet

MAX_COLUMNS = 2000


def read_with_inferred_schema(files: CsvFiles) -> DataFrame:
    """Read all records, with one column per distinct lowercased header name, sorted by name.

    Each column gets the first of boolean, bigint and double that fits all its values in all files,
    falling back to string. Unlike in Spark's schema inference, missing-value tokens such as ``N/A``
    become null and do not turn a numeric column into strings. Unnamed columns are dropped.

    Raises:
        InputError: If the headers contain no names or more than ``MAX_COLUMNS`` distinct names.
    """
    names_df = (
        files.headers()
        .selectExpr("explode(header) AS name")
        .filter("name != ''")
        .distinct()
    )
    names = [row.name for row in names_df.orderBy("name").take(MAX_COLUMNS + 1)]
    if not 0 < len(names) <= MAX_COLUMNS:
        raise InputError(
            f"The headers must name between 1 and {MAX_COLUMNS} columns in all"
        )

    columns = [f"text_{position}" for position in range(len(names))]
    raw_df = materialize_to_parquet(
        files.bind(names, columns).drop("file_name"), "untyped-cells"
    ).frame
    column_types = dict(
        raw_df.selectExpr(
            f"posexplode(array({', '.join(columns)})) AS (position, cell)"
        )
        .selectExpr("position", f"{_infer_storage_type('cell')} AS cell_type")
        .groupBy("position")
        .agg(F.expr(parsing.infer_column_type("cell_type")))
        .collect()
    )
    cast_exprs = (
        _cast_to_type_sql(column, column_types.get(position))
        for position, column in enumerate(columns)
    )
    return raw_df.selectExpr(
        *(f"{expr} AS {quoted(name)}" for expr, name in zip(cast_exprs, names))
    )


def _infer_storage_type(cell: str) -> str:
    """Like ``parsing.infer_cell_type``, but an integer must fit in 64 bits."""
    return parsing.infer_cell_type(cell, fits=f"try_cast({cell} AS BIGINT) IS NOT NULL")


def _cast_to_type_sql(column: str, column_type: str | None) -> str:
    if column_type in ("boolean", "double"):
        return parsing.parse_as(column, column_type)
    normalized_expr = parsing.null_if_missing(column)
    return f"bigint({normalized_expr})" if column_type == "integer" else normalized_expr
