"""CSV reader that handles header drift, with the same parsing rules for files of any size.

A single Spark CSV scan maps columns by position across all files, which silently swaps values when
headers differ, and one scan per header would make the plan grow with the data. Instead, files are
scanned into positional string columns, header rows included. Spark reads each file sequentially in
a single task, so the task can select columns from each Arrow batch using that file's header row.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, col, lit

from hearthline.errors import MissingInputError
from hearthline.functions.evaluation import register_pickle_by_value
from hearthline.functions.names import quoted
from hearthline.sources import filesystem
from hearthline.sources.tables import UNLIMITED_FILE_AGE_OPTIONS, count_scan_partitions

register_pickle_by_value(__name__)

MAX_HEADER_CELLS = 160
LARGE_FILE_BYTES = 64 << 20

# Line separator auto-detection would rewrite quoted line breaks and misread files that mix CRLF
# and LF. With column pruning, the parser pads short records instead of treating them as malformed.
_CSV_READ_OPTIONS = {
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "columnPruning": True,
}


@dataclass(frozen=True)
class CsvFiles:
    """A batch or streaming scan over a set of CSV files.

    Lines end in CRLF or LF, a quoted line break does not end a record, and blank lines are skipped.
    A trailing carriage return in a record's last value is stripped as a line ending, even if quoted.
    Header names are lowercased. A header with more than ``max_cells`` columns fails the job.
    """

    scan: DataFrame
    max_cells: int

    def headers(self) -> DataFrame:
        """Return the ``header`` of each file that has one, as an array of column names."""

        def extract_headers(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            previous_header = None
            for header, _ in _iter_batches_with_headers(batches):
                if header is not previous_header:
                    previous_header = header
                    yield pa.record_batch(
                        {"header": pa.array([header], pa.list_(pa.string()))}
                    )

        return self._cells(self.scan).mapInArrow(
            extract_headers, "header array<string>"
        )

    def bind(
        self, fields: Iterable[str], columns: Iterable[str] | None = None
    ) -> DataFrame:
        """Return one row per record, with ``file_name`` and the raw string value of each field.

        Duplicate header names resolve to the first occurrence. Fields missing from the header or
        from a short record are null. Records from large files, and all streaming records, are
        rebalanced across partitions for downstream processing.

        Args:
            fields: Header names to select.
            columns: Output column names. Defaults to ``fields``.
        """
        fields = list(fields)
        output_columns = ["path", *(fields if columns is None else columns)]

        def select_columns(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for header, records in _iter_batches_with_headers(batches):
                nulls = pa.nulls(len(records), pa.string())
                cells = (
                    records[header.index(f) + 1] if f in header else nulls
                    for f in fields
                )
                yield pa.record_batch([records["path"], *cells], output_columns)

        def project_fields(scan: DataFrame) -> DataFrame:
            schema = ", ".join(f"{quoted(name)} string" for name in output_columns)
            return self._cells(scan).mapInArrow(select_columns, schema)

        # The size filter is pushed down to the file listing, so each scan opens only its own files.
        is_large = col("_metadata.file_size") > LARGE_FILE_BYTES
        if self.scan.isStreaming:
            records = project_fields(self.scan).hint("rebalance")
        elif count_scan_partitions(self.scan.filter(is_large).select("cell_0")):
            rebalanced_df = project_fields(self.scan.filter(is_large)).hint("rebalance")
            records = project_fields(self.scan.filter(~is_large)).union(rebalanced_df)
        else:
            records = project_fields(self.scan)
        # Spark reports the path as a URI, so escape "+" to avoid decoding it as a space.
        file_name = "url_decode(replace(substring_index(path, '/', -1), '+', '%2B')) AS file_name"
        return records.selectExpr(file_name, *map(quoted, output_columns[1:]))

    def fields_in_no_header(self, fields: Iterable[str]) -> list[str]:
        """Return the fields missing from every header. Usually only the first file is needed."""
        headers, missing = self.headers(), sorted(fields)
        while missing and (
            matched_row := headers.filter(
                arrays_overlap("header", lit(missing))
            ).first()
        ):
            missing = [name for name in missing if name not in matched_row.header]
        return missing

    def _cells(self, scan: DataFrame) -> DataFrame:
        """Select the path and ``max_cells + 1`` cells, one fewer than scanned to force pruning."""
        return scan.selectExpr(
            "_metadata.file_path AS path", *scan.columns[: self.max_cells + 1]
        )


def read_csv_files(
    spark: SparkSession, folder: str, pattern: str, max_cells: int = MAX_HEADER_CELLS
) -> CsvFiles:
    """Read the files matching a case-sensitive glob from a folder or its monthly subfolders.

    Raises:
        MissingInputError: If no file matches.
    """
    if filesystem.exists(spark, folder):
        reader = spark.read.options(**_CSV_READ_OPTIONS, pathGlobFilter=pattern)
        scan = reader.csv(folder, _build_positional_schema(max_cells))
        if count_scan_partitions(scan.select("cell_0")) or scan.inputFiles():
            return CsvFiles(scan, max_cells)
    raise MissingInputError(f"No file in {folder} matches {pattern}")


def stream_csv_files(
    spark: SparkSession,
    folder: str,
    pattern: str,
    max_files_per_batch: int = 100_000,
    max_cells: int = MAX_HEADER_CELLS,
) -> CsvFiles:
    """Stream the files matching a glob as they arrive in a folder, reading each file once."""
    reader = spark.readStream.options(
        **_CSV_READ_OPTIONS,
        **UNLIMITED_FILE_AGE_OPTIONS,
        pathGlobFilter=pattern,
        maxFilesPerTrigger=max_files_per_batch,
    )
    return CsvFiles(reader.csv(folder, _build_positional_schema(max_cells)), max_cells)


def _build_positional_schema(max_cells: int) -> str:
    return ", ".join(f"cell_{index} string" for index in range(max_cells + 2))


def _iter_batches_with_headers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[str], pa.RecordBatch]]:
    """Split batches at file boundaries and yield each slice with its file's header."""
    path = header = None
    for batch in map(_strip_line_endings, batches):
        run_ends = pc.run_end_encode(batch["path"]).run_ends.to_pylist()
        for start, end in pairwise([0, *run_ends]):
            if batch["path"][start].as_py() != path:
                path, *names, overflow_cell = (
                    column[start].as_py() for column in batch.columns
                )
                if overflow_cell:
                    raise ValueError(
                        f"{path} has over {len(names)} columns; raise max_cells"
                    )
                while names and not names[-1]:
                    names.pop()
                header, start = [(name or "").lower() for name in names], start + 1
            yield header, batch[start:end]


def _strip_line_endings(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Strip the trailing CR left by CRLF from each row's last value, and drop CR-only rows."""
    path, *cells = batch.columns
    rest_is_null = pa.repeat(True, len(batch))
    for i in reversed(range(len(cells))):
        if i and cells[i].null_count == len(batch):
            continue
        has_trailing_cr = pc.and_(rest_is_null, pc.ends_with(cells[i], "\r")).fill_null(
            False
        )
        rest_is_null = pc.and_(rest_is_null, cells[i].is_null())
        if has_trailing_cr.true_count:
            cells[i] = pc.if_else(
                has_trailing_cr, pc.utf8_slice_codeunits(cells[i], 0, -1), cells[i]
            )
    is_blank = pc.and_kleene(has_trailing_cr, pc.equal(cells[0], ""))
    return pa.record_batch([path, *cells], batch.schema.names).filter(
        pc.invert(is_blank)
    )
