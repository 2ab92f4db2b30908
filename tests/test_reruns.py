"""Tests for reruns into the same directory after new input arrives. All files are synthetic."""

import json
from datetime import date, datetime
from pathlib import Path
from tests.support.tables import assert_rows_equal, write_tables
from tests.support.workbook_xml import build_xlsx, build_rows_xml
from tripledger.plans import downloads


def make_workbook(*booking_numbers):
    rows = ([booking_no, "agent.a", "BTC"] for booking_no in booking_numbers)
    return build_xlsx(
        build_rows_xml([["BookingNo", "BookingBy", "PaymentMode"], *rows])
    )


def handover(*paths):
    return json.dumps({"file_paths": paths, "run_date": "2024-05-14 09:00:00"})


def test_late_arriving_failure_retracts_manifest(spark, tmp_path, output):
    task = {
        "run_at": datetime(2024, 6, 1, 9),
        "task_no": 1,
        "success": True,
        "file_path": "a",
    }
    extract_log = [task | {"branch_id": 1}, task | {"branch_id": 2}]
    late_failure = task | {"branch_id": 2, "task_no": 2, "success": False}
    for rows, expected_branches in (extract_log, [(1,), (2,)]), (
        [*extract_log, late_failure],
        [(1,)],
    ):
        tables = write_tables(tmp_path, {"extract_log": rows})
        assert_rows_equal(
            downloads.manifest_build(spark, tables, output).select("branch_id"),
            expected_branches,
        )


def write_files(base_dir, files):
    for path, content in files.items():
        Path(base_dir, path).parent.mkdir(parents=True, exist_ok=True)
        Path(base_dir, path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
