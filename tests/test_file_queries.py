"""Tests comparing raw-file queries with a reference implementation that reads files one by one."""

from pathlib import Path

from tests.support import by_hand
from tests.support.tables import assert_rows_equal
from tripledger.cli import land_workbooks
from tripledger.jobs.landing import WorkbookLanding
from tripledger.jobs.mirror import Mirror
from tripledger.plans import files, ledgers, streams
from tripledger.schemas import CELL_HEADERS, CELLS, MIRROR_CELLS
from tripledger.sources.stored import read_latest_version
from tripledger.streaming.arrivals import ArrivalStream


def compute_expected_outcomes(tables):
    for manifest in by_hand.read_manifests(tables):
        failure = next(
            (entry.failure for entry in manifest.entries if entry.failure), "ok"
        )
        counts = len(manifest.entries), len(manifest.good_entries())
        yield manifest.manifest_id, manifest.branch_id, manifest.defect or failure, *counts


def test_workbook_landing(spark, tables, output):
    workbooks = by_hand.load_workbooks(tables)
    expected = [
        (file["workbook_id"], row_no, file["branch_id"], *cells.values())
        for file, workbook in workbooks
        if workbook
        for row_no, cells in enumerate(workbook.rows, start=1)
    ]
    assert_rows_equal(files.workbook_landing(spark, tables, output), expected)
    assert_rows_equal(files.workbook_landing(spark, tables, output), expected)
    quarantined_df = WorkbookLanding(spark, output).quarantined().filter("reason != ''")
    unreadable_ids = [
        (file["workbook_id"],) for file, workbook in workbooks if not workbook
    ]
    assert_rows_equal(quarantined_df.select("workbook_id"), unreadable_ids)


def test_workbook_header_check(spark, tables):
    def check_headers(workbook):
        if not workbook:
            return False, None, None, None, None, False
        extra_headers = set(workbook.headers) - set(CELL_HEADERS.values()) - {""}
        header_lists = (
            sorted(workbook.lacks(CELLS)),
            workbook.lacks(MIRROR_CELLS),
            sorted(extra_headers),
        )
        return (
            True,
            len(workbook.rows),
            *map(",".join, header_lists),
            not workbook.lacks(MIRROR_CELLS),
        )

    expected = [
        (file["workbook_id"], *check_headers(workbook))
        for file, workbook in by_hand.load_workbooks(tables)
    ]
    assert_rows_equal(files.workbook_header_check(spark, tables), expected)


def test_workbook_landing_stream(spark, tables, output, tmp_path):
    def summarize_workbook(workbook):
        if not workbook:
            return "quarantined", 0, 0, 0
        rows = [cells for _, cells in workbook.clean_rows()]
        booking_numbers = {cells["booking_no"] for cells in rows} - {""}
        return (
            "landed",
            len(rows),
            len(booking_numbers),
            sum(map(by_hand.is_cancelled, rows)),
        )

    expected = [
        (file["workbook_id"], file["branch_id"], *summarize_workbook(workbook))
        for file, workbook in by_hand.load_workbooks(tables)
    ]
    for file, _ in by_hand.load_workbooks(tables):
        workbook_dir = (
            tmp_path / f"inbox/landing/today/{file['branch_id']}/{file['workbook_id']}"
        )
        workbook_dir.mkdir(parents=True)
        (workbook_dir / "download.xlsx").write_bytes(file["file_bytes"])
    assert_rows_equal(land_workbooks(spark, str(tmp_path / "inbox"), output), expected)


def test_manifest_scan(spark, tables, output):
    manifests = by_hand.read_manifests(tables)
    expected = [
        (m.manifest_id, entry.entry_no, m.branch_id, m.shape, entry.path, entry.day)
        + (m.is_current(entry), entry is m.mirror_source())
        for m in manifests
        for entry in m.entries
    ]
    assert_rows_equal(files.manifest_scan(spark, tables, output), expected)
    quarantined_df = read_latest_version(spark, f"{output}/invalid_manifests").select(
        "manifest_id", "reason"
    )
    assert_rows_equal(
        quarantined_df, [(m.manifest_id, m.defect) for m in manifests if m.defect]
    )


def test_manifest_preflight(spark, tables):
    assert_rows_equal(
        files.manifest_preflight(spark, tables), compute_expected_outcomes(tables)
    )


def test_manifest_arrival_stream(spark, tables, output):
    expected = []
    for m in by_hand.read_manifests(tables):
        missing_paths = [entry.path for entry in m.entries if not entry.is_there]
        outcome = "rejected" if m.defect else "waiting" if missing_paths else "ready"
        counts = len(m.entries), len(m.entries) - len(missing_paths)
        expected.append(
            (
                m.manifest_id,
                m.branch_id,
                outcome,
                *counts,
                next(iter(missing_paths), None),
            )
        )

    assert_rows_equal(streams.manifest_arrival_stream(spark, tables, output), expected)
    ready_manifests = [status[:2] for status in expected if status[2] == "ready"]
    assert_rows_equal(
        ArrivalStream(spark, tables, output).released.read(), ready_manifests
    )


def test_ledger_csv_import(spark, tables, output):
    monthly_ledgers = by_hand.read_ledgers(tables)
    expected = [
        (*key, number) for key, numbers in monthly_ledgers.items() for number in numbers
    ]
    assert_rows_equal(ledgers.ledger_csv_import(spark, tables, output), expected)
    assert_rows_equal(ledgers.ledger_csv_import(spark, tables, output), expected)
    partition_dirs = {path.name for path in Path(output).glob("ledger/*/file_month=*")}
    assert partition_dirs == {f"file_month={month}" for _, month, _ in expected}


def test_mirror_refresh(spark, tables, output):
    mirrors, expected_rejections = {}, []
    for manifest in by_hand.read_manifests(tables):
        if not (source := manifest.mirror_source()):
            continue
        if source.failure:
            expected_rejections.append((manifest.manifest_id, source.failure, None))
        elif missing_headers := source.book.lacks(MIRROR_CELLS):
            expected_rejections.append(
                (manifest.manifest_id, "missing_headers", ",".join(missing_headers))
            )
        else:
            mirrors[manifest.branch_id] = manifest.manifest_id, source.book
    expected = [
        (branch_id, row_no, manifest_id, *(cells[column] for column in MIRROR_CELLS))
        for branch_id, (manifest_id, workbook) in mirrors.items()
        for row_no, cells in workbook.clean_rows()
    ]

    assert_rows_equal(files.mirror_refresh(spark, tables, output), expected)
    rejected_df = Mirror(spark, output).rejected.current()
    columns = ["manifest_id", "reason", "array_join(missing_headers, ',')"]
    assert_rows_equal(rejected_df.selectExpr(*columns), expected_rejections)
