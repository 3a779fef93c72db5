"""Data quality checks for raw CSV extracts, given as rows of ``file_name`` and ``csv_text``."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from hearthline.errors import RejectedDateError
from hearthline.functions import parsing
from hearthline.operators.coercion import DATE_COLUMNS, NUMBER_COLUMNS
from hearthline.operators.selection import filter_by_property_type
from hearthline.schemas import SALE_FIELDS, RecordKind
from hearthline.sources.csv_files import CsvFiles
from hearthline.sources.extract_files import (
    bind_cells,
    split_records,
    add_header_column,
)


def audit_headers(files: DataFrame, kind: RecordKind) -> DataFrame:
    """Compare each file's header with the schema and count records with too few cells."""
    expected_fields = f"array{tuple(kind.fields)}"
    headers_df = add_header_column(files).selectExpr(
        "file_name",
        f"'{kind.name}' AS kind",
        "size(header) AS header_cells",
        "size(header) - size(array_distinct(header)) AS repeated_names",
        f"size(array_except({expected_fields}, header)) AS absent_fields",
        f"size(array_except(header, {expected_fields})) AS extra_fields",
        "csv_text",
    )
    return (
        split_records(headers_df, keep_empty_files=True)
        .groupBy(*headers_df.drop("csv_text").columns)
        .agg(
            expr("count(cells) AS record_count"),
            expr("count_if(array_size(cells) < header_cells) AS short_records"),
        )
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer each file's schema independently and count files per field and inferred type."""
    is_first = "array_position(header, name) = index + 1"
    deduped_names = f"transform(header, (name, index) -> IF({is_first}, name, NULL))"
    df = add_header_column(files).selectExpr(
        "file_name", "csv_text", f"{deduped_names} AS names"
    )
    return (
        split_records(df, keep_empty_files=True)
        .selectExpr(
            "file_name",
            "inline(arrays_zip(names, nvl(cells, array()))) AS (field_name, cell)",
        )
        .filter("field_name IS NOT NULL")
        .selectExpr(
            "file_name", "field_name", f"{parsing.infer_cell_type('cell')} AS cell_type"
        )
        .groupBy("file_name", "field_name")
        .agg(
            expr(f"{parsing.infer_column_type('cell_type')} AS inferred_type"),
            expr("count(cell_type) AS cell_count"),
        )
        .groupBy("field_name", "inferred_type")
        .agg(expr("count(*) AS file_count"), expr("sum(cell_count) AS value_count"))
    )


def coercion_report(files: DataFrame) -> DataFrame:
    """Count missing, parsed and unparseable values in each coerced date and numeric column."""
    fields = DATE_COLUMNS + NUMBER_COLUMNS

    def build_counts_sql(name: str) -> str:
        present_count = f"count({parsing.null_if_missing(name)})"
        parsed_count = f"count({parsing.parse_as(name, SALE_FIELDS[name])})"
        return f"""struct(
            '{name}' AS field_name, count(*) - {present_count} AS missing_count,
            {parsed_count} AS parsed_count, {present_count} - {parsed_count} AS unreadable_count
        )"""

    totals_df = bind_cells(files, fields).agg(
        expr(f"array({', '.join(map(build_counts_sql, fields))}) AS fields")
    )
    return totals_df.select(inline("fields"))


def rejected_dates(
    files: DataFrame | CsvFiles, kind: RecordKind, fail: bool = False
) -> DataFrame:
    """Report, per file, unparseable mortgage rate lookup dates in residential records.

    Raises:
        RejectedDateError: If ``fail`` is set and any are found. Includes the file name and value.
    """
    field = kind.date_column
    bind = files.bind if isinstance(files, CsvFiles) else partial(bind_cells, files)
    rejected_df = (
        filter_by_property_type(bind(["propertytype", field]))
        .filter(
            f"NOT {parsing.is_missing(field)} AND {parsing.parse_date(field)} IS NULL"
        )
        .selectExpr("file_name", f"{field} AS cell_text", f"'{field}' AS field_name")
        .groupBy("file_name", "cell_text", "field_name")
        .agg(expr("count(*) AS record_count"))
    )
    if fail and (row := rejected_df.orderBy("file_name", "cell_text").first()):
        raise RejectedDateError(
            f"{row.file_name}: {field} {row.cell_text!r} is not a date"
        )
    return rejected_df
