"""Read monthly CSV extracts from a folder as typed records, or inspect them in an archive table.

An archive has one row per file, with ``file_name`` and ``csv_text`` columns. The text is parsed with
column expressions, so audits can see each record's exact cell count without unpacking the files.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import reduce
from operator import or_

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from hearthline.functions.evaluation import expand_struct_once
from hearthline.functions.parsing import null_if_missing, parse_as, regex_literal
from hearthline.schemas import RecordKind
from hearthline.sources import filesystem
from hearthline.sources.csv_files import CsvFiles, read_csv_files

RECORDS_PER_CHUNK = 1000

# Match consecutive quoted segments, since an escaped quote ("") closes one and opens the next.
_QUOTED_PATTERN = r'(?:"[^"]*+")++'
# A record ends at an unquoted line break. A quote opens a quoted value only at the start of a cell.
_RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n\uFEFF]){_QUOTED_PATTERN}|"|\r(?!\n))++'
_RECORD_REGEX_SQL = regex_literal(_RECORD_PATTERN)
_CELL_REGEX_SQL = regex_literal(rf"((?:{_QUOTED_PATTERN})?[^,]*+),")
_BOM_REGEX_SQL = regex_literal(r"^\uFEFF")


def split_into_chunks(
    files: DataFrame,
    min_bytes: int = 1 << 20,
    records_per_piece: int = RECORDS_PER_CHUNK,
) -> DataFrame:
    """Split large ``csv_text`` values into chunks that can be distributed across tasks."""
    chunk_regex = regex_literal(
        rf"(?:{_RECORD_PATTERN}(?:\r?\n)*+){{1,{records_per_piece}}}+"
    )
    chunks_expr = f"""IF(
        octet_length(csv_text) > {min_bytes} AND first_line != '',
        regexp_extract_all(csv_text, {chunk_regex}, 0),
        array(csv_text)
    )"""
    return (
        files.selectExpr(
            "*", f"regexp_extract(csv_text, {_RECORD_REGEX_SQL}, 0) AS first_line"
        )
        .selectExpr(
            "file_name", "first_line", f"posexplode({chunks_expr}) AS (number, piece)"
        )
        .selectExpr(
            "file_name",
            "IF(number = 0, piece, first_line || chr(10) || piece) AS csv_text",
        )
    )


def filter_files_by_glob(files: DataFrame, *patterns: str) -> DataFrame:
    """Keep rows whose ``file_name`` matches any glob pattern. Supports ``*`` and ``?``."""
    glob_to_like = str.maketrans(
        {"*": "%", "?": "_", "%": r"\%", "_": r"\_", "\\": r"\\"}
    )
    conditions = (
        col("file_name").like(pattern.translate(glob_to_like)) for pattern in patterns
    )
    return files.filter(reduce(or_, conditions))


def add_header_column(files: DataFrame) -> DataFrame:
    """Add a ``header`` array of each file's lowercased column names (empty for an empty file)."""
    first_line = f"regexp_replace(regexp_extract(csv_text, {_RECORD_REGEX_SQL}, 0), {_BOM_REGEX_SQL}, '')"
    header = expr(f"struct(IF(line = '', array(), {_cells('line')}) AS header)")
    lines_df = files.selectExpr("*", f"lower({first_line}) AS line")
    return lines_df.select(*files.columns, expand_struct_once(header))


def split_records(files: DataFrame, keep_empty_files: bool = False) -> DataFrame:
    """Explode ``csv_text`` into one row per record, with a ``cells`` array of unquoted values.

    Lines end in CRLF or LF, a quoted line break does not end a record, and blank lines are skipped.
    With ``keep_empty_files``, a file without records produces one row with null ``cells``.
    """
    other_columns = [name for name in files.columns if name != "csv_text"]
    lines_expr = f"slice(regexp_extract_all(csv_text, {_RECORD_REGEX_SQL}, 0), 2, octet_length(csv_text))"
    explode_fn = "explode_outer" if keep_empty_files else "explode"
    records = files.selectExpr(*other_columns, f"{explode_fn}({lines_expr}) AS line")
    return records.select(
        *other_columns, expand_struct_once(expr(f"struct({_cells('line')} AS cells)"))
    )


def bind_cells(files: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Return one row per record, with ``file_name`` and the raw string value of each field.

    Duplicate header names resolve to the first occurrence. Fields missing from the header or from
    a short record are null.
    """
    fields = list(fields)
    field_literals = ", ".join(f"'{name}'" for name in fields)
    positions_expr = f"transform(array({field_literals}), name -> int(array_position(header, name) - 1))"
    indexed_df = add_header_column(files).selectExpr(
        "file_name", "csv_text", f"{positions_expr} AS at"
    )
    field_exprs = (
        f"get(cells, at[{index}]) AS {name}" for index, name in enumerate(fields)
    )
    return split_records(indexed_df).selectExpr("file_name", *field_exprs)


def parse_typed_records(files: CsvFiles, kind: RecordKind) -> DataFrame:
    """Return ``file_name`` and the typed fields of each record, null if missing or unparseable."""
    field_exprs = (
        f"{null_if_missing(name) if data_type == 'string' else parse_as(name, data_type)} AS {name}"
        for name, data_type in kind.fields.items()
    )
    return files.bind(kind.fields).selectExpr("file_name", *field_exprs)


def read_history(
    spark: SparkSession, folder: str, kind: RecordKind, pattern: str | None = None
) -> DataFrame:
    """Read typed records, without deduplicating. ``pattern`` defaults to ``kind.file_pattern``."""
    return parse_typed_records(
        read_csv_files(spark, folder, pattern or kind.file_pattern), kind
    )


def unpack_files(files: DataFrame, folder: str) -> None:
    """Write each file in an archive table to a folder under its original name.

    Files are written atomically on the executors, so task retries are safe and a stream watching
    the folder never reads a partial file. Existing files are skipped.
    """
    uri = filesystem.make_folder(files.sparkSession, folder).replace(
        "s3a://", "s3://", 1
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            for name, text in zip(batch["file_name"].to_pylist(), batch["csv_text"]):
                if "/" in name or not name.strip("."):
                    raise ValueError(f"Not a plain file name: {name!r}")
                if fs.get_file_info(f"{base_path}/{name}").type == FileType.File:
                    continue
                temp_path = f"{base_path}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(text.as_buffer())
                fs.move(temp_path, f"{base_path}/{name}")
            yield batch.select(["file_name"])

    written_df = files.select("file_name", "csv_text").mapInArrow(
        write_files, "file_name string"
    )
    written_df.write.format("noop").mode("append").save()


def _to_file_table(text_df: DataFrame) -> DataFrame:
    # Spark reports the path as a URI, so escape "+" to avoid decoding it as a space.
    file_name_expr = "url_decode(replace(substring_index(path, '/', -1), '+', '%2B'))"
    return text_df.selectExpr(f"{file_name_expr} AS file_name", "value AS csv_text")


def _cells(line: str) -> str:
    unquote_expr = """replace(substring(cell, 2, length(cell) - 2), '""', '"')"""
    return f"""IF(
        contains({line}, '"'),
        transform(
            regexp_extract_all({line} || ',', {_CELL_REGEX_SQL}),
            cell -> IF(startswith(cell, '"'), {unquote_expr}, cell)
        ),
        split({line}, ',')
    )"""
