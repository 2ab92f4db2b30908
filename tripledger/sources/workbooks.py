"""Read and write workbooks in parallel.

A workbook file is not splittable, but the format limits its row count. Larger datasets are written
as multiple part files, each by a single task, and read back as one workbook.
"""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from tripledger.functions.sheet_xml import escape_texts, row_xml
from tripledger.functions.text import WHITESPACE, is_null_token
from tripledger.operators.skew import repartition_by_key
from tripledger.schemas import CELL_HEADERS, CELLS, MIRROR_CELLS, WORKBOOK_KEY
from tripledger.sources import xlsx
from tripledger.sources.files import PART_PATTERN, SourceFolder, part_path, write_files
from tripledger.sources.folders import materialize

PART_FIELDS = "part_no bigint, part_path string, part_rows bigint"

_ROWS_PER_BATCH = 10_000

# Sheets with this many rows or more may exceed 2 GiB, which requires the ZIP64 format.
_ZIP64_FROM_ROWS = 50_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
INVALID_LANDING_PATH_REASON = (
    "not at landing/<delivery>/<branch_id>/<workbook_id>/<name>.xlsx"
)
_LANDING_PATTERN = r"landing/[^/._][^/]*/(-?[0-9]+)/(-?[0-9]+)/[^/._][^/]*\.xlsx\z"


@dataclass(frozen=True, eq=False)
class Sheets:
    """Decoded workbooks. `records` holds the data rows plus a summary of each file as row 0."""

    records: DataFrame
    cells: Sequence[str]

    def materialized(self) -> "Sheets":
        """Return a copy with materialized records, to avoid decoding the files on every use."""
        return replace(self, records=materialize(self.records))

    def rows(self) -> DataFrame:
        """Return the data rows with their raw cell values, converting null tokens to null."""
        cells = [
            F.when(~is_null_token(cell), F.col(cell)).alias(cell) for cell in self.cells
        ]
        return self.records.where("row_no > 0").select(
            "workbook_id", "row_no", "branch_id", *cells
        )

    def files(self) -> DataFrame:
        """Return each file's `file_path`, `part_no`, `headers` and `row_count`, or read `error`."""
        return self.records.where("row_no = 0").drop("row_no", *self.cells)

    def books(self) -> DataFrame:
        """Like `files`, but with the parts aggregated into one row per workbook."""
        missing_part_error = F.when(
            F.count("*") != F.max("part_no"), "a part of the workbook is missing"
        )
        return (
            self.files()
            .groupBy(*WORKBOOK_KEY, "file_path")
            .agg(
                F.min_by("headers", "part_no").alias("headers"),
                F.sum("row_count").alias("row_count"),
                F.coalesce(F.min("error"), missing_part_error).alias("error"),
            )
        )


def _record_schema(cells: Sequence[str]) -> pa.Schema:
    int_cols = ["branch_id", "workbook_id", "row_no", "part_no", "row_count"]
    str_cols = ["file_path", "error", *cells]
    fields = [(name, pa.int64()) for name in int_cols] + [
        (name, pa.string()) for name in str_cols
    ]
    return pa.schema([*fields, ("headers", pa.list_(pa.string()))])


def _iter_sheet_records(file: dict, cells: Sequence[str]) -> Iterator[dict]:
    """Yield a record for each data row up to the last non-empty one, then the file summary."""
    key = {name: file[name] for name in WORKBOOK_KEY}
    offset = file["rows_before"]
    column_by_header: dict[str, int] = {}
    row_count = 0
    for sheet_row, raw_values in xlsx.read_first_sheet(file["file_bytes"]):
        if sheet_row == 1:
            for column, header in sorted(raw_values.items()):
                column_by_header.setdefault((header or "").strip(WHITESPACE), column)
            continue
        for empty_row in range(row_count + 1, sheet_row - 1):
            yield key | {"row_no": offset + empty_row}
        row_count = sheet_row - 1
        values = {
            cell: raw_values.get(column_by_header.get(CELL_HEADERS[cell]))
            for cell in cells
        }
        yield key | values | {"row_no": offset + row_count}
    yield file | {
        "row_no": 0,
        "row_count": row_count,
        "headers": list(filter(None, column_by_header)),
    }


def _decode_workbooks(
    cells: Sequence[str],
    batches: Iterator[pa.RecordBatch],
    source: SourceFolder | None = None,
) -> Iterator[pa.RecordBatch]:
    schema = _record_schema(cells)
    for file in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
        if source:
            file = file | {"file_bytes": source.read(file["location"])}
        # Decode the whole file before yielding, so that a corrupt file emits no partial data.
        try:
            chunks = itertools.batched(
                _iter_sheet_records(file, cells), _ROWS_PER_BATCH
            )
            decoded = [
                pa.RecordBatch.from_pylist(list(chunk), schema) for chunk in chunks
            ]
        except xlsx.UNREADABLE as exc:
            summary = file | {"row_no": 0, "error": f"{type(exc).__name__}: {exc}"}
            decoded = [pa.RecordBatch.from_pylist([summary], schema)]
        yield from decoded


def with_part_no(workbook_files: DataFrame) -> DataFrame:
    """Add `part_no` = 1 if the column is missing, treating each file as a complete workbook."""
    has_parts = "part_no" in workbook_files.columns
    return (
        workbook_files if has_parts else workbook_files.withColumn("part_no", F.lit(1))
    )


def read_workbooks(
    workbook_files: DataFrame,
    cells: Sequence[str] = CELLS,
    source: SourceFolder | None = None,
) -> Sheets:
    """Decode the first sheet of each workbook into the `cells` columns, matched by header.

    If `source` is given, each file is read from its `location` there instead of from `file_bytes`.
    """
    content_col = "location" if source else "file_bytes"
    row_offset = (F.col("part_no").cast("long") - 1) * xlsx.MAX_DATA_ROWS
    files = with_part_no(workbook_files).select(
        *WORKBOOK_KEY,
        "file_path",
        content_col,
        "part_no",
        row_offset.alias("rows_before"),
    )
    records = repartition_by_key(files, [*WORKBOOK_KEY, "part_no"]).mapInArrow(
        partial(_decode_workbooks, cells, source=source),
        from_arrow_schema(_record_schema(cells)),
    )
    return Sheets(records, cells)


def _headers_array(cells: Sequence[str]) -> Column:
    return F.lit([CELL_HEADERS[cell] for cell in cells])


def missing_headers_column(cells: Sequence[str]) -> Column:
    """Return the expected headers that are missing from a workbook, in the order of `cells`."""
    return F.array_except(_headers_array(cells), "headers")


def build_header_report(workbooks: DataFrame) -> DataFrame:
    """List each workbook's missing (padded), extra (ignored) and missing mirror columns."""
    is_readable = F.col("error").isNull()
    header_diffs = {
        "missing_columns": F.array_sort(missing_headers_column(CELLS)),
        "mirror_missing": missing_headers_column(MIRROR_CELLS),
        "extra_columns": F.array_sort(F.array_except("headers", _headers_array(CELLS))),
    }
    formatted_diffs = {
        name: F.array_join(headers, ",") for name, headers in header_diffs.items()
    }
    return workbooks.select(
        "workbook_id",
        is_readable.alias("readable"),
        F.when(is_readable, F.col("row_count")).alias("row_count"),
        *(
            F.when(is_readable, text).alias(name)
            for name, text in formatted_diffs.items()
        ),
    ).withColumn("mirror_ok", F.col("mirror_missing").eqNullSafe(""))


def _encode_workbook(out: BinaryIO, head: dict, lines: Iterator[bytes]) -> None:
    rows = itertools.chain([head["line"].encode()], lines)
    xlsx.write_sheet(
        out, head["sheet_name"], rows, zip64=head["row_count"] >= _ZIP64_FROM_ROWS
    )


def _with_xml(rows: DataFrame, sheet_row: Column, values_col: str) -> DataFrame:
    """Add each row's sheet row number as `position` and its XML as `line`."""
    escaped = rows.withColumns(
        {values_col: escape_texts(values_col), "position": sheet_row}
    )
    return escaped.withColumn("line", row_xml("position", values_col, width=len(CELLS)))


def workbook_parts(path: Column) -> Column:
    """Split a workbook's `row_count` into an array of (`part_no`, `part_path`, `part_rows`)."""

    def build_part(part_no: Column) -> Column:
        remaining_rows = F.col("row_count") - (part_no - 1) * xlsx.MAX_DATA_ROWS
        return F.struct(
            part_no.alias("part_no"),
            part_path(path, part_no).alias("part_path"),
            F.least(remaining_rows, F.lit(xlsx.MAX_DATA_ROWS)).alias("part_rows"),
        )

    return F.transform(
        F.expr(f"sequence(1, (row_count - 1) DIV {xlsx.MAX_DATA_ROWS} + 1)"), build_part
    )


def write_workbooks(
    workbooks: DataFrame,
    rows: DataFrame,
    key: Sequence[str],
    folder: str,
    keep_going: bool = False,
) -> DataFrame:
    """Lazily write one workbook per row of `workbooks`, returning the results of `write_files`.

    `workbooks` has the key columns, `path`, `sheet_name`, `headers` and `row_count`; `rows` has
    the key columns, a 1-based `line_no` and `cells`, an array of up to 17 strings.
    """
    parts = (
        _with_xml(workbooks, F.lit(1), "headers")
        .select("*", F.inline(workbook_parts(F.col("path"))))
        .withColumn("path", F.col("part_path"))
        .withColumn("head", F.struct("sheet_name", "row_count", "line"))
    )
    part_no = F.expr(f"(line_no - 1) DIV {xlsx.MAX_DATA_ROWS} + 1")
    sheet_row = (F.col("line_no") - 1) % xlsx.MAX_DATA_ROWS + 2
    lines = _with_xml(rows, sheet_row, "cells").withColumn("part_no", part_no)
    return write_files(
        parts, lines, [*key, "part_no"], folder, _encode_workbook, keep_going
    )


def landing_path(delivery: Column, file_name: Column | str) -> Column:
    """Build a download's path: landing/<delivery>/<branch_id>/<workbook_id>/<file name>."""
    ids = [F.col(name).cast("string") for name in WORKBOOK_KEY]
    return F.concat_ws("/", F.lit("landing"), delivery.cast("string"), *ids, file_name)


def read_landed_files(
    reader: DataFrameReader | DataStreamReader, folder: str, delivery: int | str = ""
) -> DataFrame:
    """Read all files under `<folder>/landing/<delivery>` and apply `parse_landing_paths`.

    Pass `spark.read` for a batch read, or `spark.readStream` to stream files as they arrive.
    """
    reader = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return parse_landing_paths(
        reader.load(f"{folder}/landing/{delivery}", recursiveFileLookup=True)
    )


def parse_landing_paths(files: DataFrame) -> DataFrame:
    """Convert files with a `path` and a `content` or `location` into input for `read_workbooks`.

    Files that do not match the `landing_path` layout get a `stray_reason` and must be filtered out.
    """
    path, branch_id, workbook_id = (
        F.regexp_extract("path", _LANDING_PATTERN, i) for i in range(3)
    )
    branch_id = branch_id.try_cast("long")
    workbook_id = workbook_id.try_cast("long")
    part_no = F.regexp_extract("path", PART_PATTERN, 1).try_cast("int")
    has_content = "content" in files.columns
    return files.select(
        branch_id.alias("branch_id"),
        workbook_id.alias("workbook_id"),
        F.regexp_replace(path, PART_PATTERN, "").alias("file_path"),
        F.coalesce(part_no, F.lit(1)).alias("part_no"),
        F.col("content").alias("file_bytes") if has_content else "location",
        "path",
        F.when(
            branch_id.isNull() | workbook_id.isNull(), INVALID_LANDING_PATH_REASON
        ).alias("stray_reason"),
    )
