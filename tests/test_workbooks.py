"""Tests for reading multi-part workbooks, sanitising file names and writing files atomically."""

import io
from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext

from tests.support.tables import create_df
from tests.support.workbook_xml import build_xlsx
from tripledger.schemas import TABLE_SCHEMAS
from tripledger.sources.files import execute_writes, safe_name, write_files
from tripledger.sources.workbooks import read_workbooks

SHARED_STRINGS_XML = (
    "<si><t>007</t></si>"
    '<si><r><t xml:space="preserve"> in </t></r><r><rPr><b/></rPr><t>runs</t></r>'
    "<rPh><t>reading aid</t></rPh></si>"
)


def test_workbook_with_missing_part_is_unreadable(spark):
    file = {
        "workbook_id": 1,
        "branch_id": 1,
        "file_path": "a",
        "file_bytes": build_xlsx(""),
    }
    schema = f"{TABLE_SCHEMAS['workbook_files']}, part_no int"
    parts = create_df(spark, schema, [file | {"part_no": 1}, file | {"part_no": 3}])
    assert "missing" in read_workbooks(parts).books().first().error


def test_safe_name_changes_only_invalid_file_names(spark):
    valid_names = [
        "Bookings [Mar].xlsx",
        "R&D 100%.xlsx",
        "März \N{TAXI}.xlsx",
        "_a.part2.xlsx",
        "plain",
    ]
    expected = {f"in/{name}": name for name in valid_names} | {
        "9:00\n.xlsx": "9%3A00%0A.xlsx"
    }
    long_names = ["\N{TAXI}" * 99 + f"{n}" + "x" * 99 + ".xlsx" for n in (1, 2)]
    paths = spark.createDataFrame(
        pa.table({"path": [*expected, *long_names, "..", "a/"]})
    )
    actual = dict(paths.select("path", safe_name("path")).collect())

    assert {path: actual.pop(path) for path in expected} == expected
    assert len(set(actual.values()) - {"", ".."}) == 4
    for path in long_names:
        assert len(actual[path].encode()) <= 255 and actual[path].endswith(".xlsx")


def test_task_failure_mid_write_leaves_no_partial_files(spark, output):
    def fail_on_first_attempt(stream, header, lines):
        stream.write(header.encode())
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("stopped by the test")
        stream.writelines(lines)

    files = spark.range(3).selectExpr("id", "id || '.txt' AS path", "'head ' AS head")
    lines = spark.range(6).selectExpr(
        "id DIV 3 AS id", "-id AS position", "string(id) AS line"
    )
    execute_writes(write_files(files, lines, ["id"], output, fail_on_first_attempt))
    written = {path.name: path.read_text() for path in Path(output).glob("*.txt")}
    assert written == {"0.txt": "head 210", "1.txt": "head 543", "2.txt": "head "}
