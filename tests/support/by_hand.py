"""Pure-Python reference implementation that parses and processes raw input files sequentially."""

import csv
import io
import json
import re
from dataclasses import dataclass
from datetime import date

from tests.support.tables import read_records
from tests.support.workbook_xml import read_first_sheet
from tripledger.functions.text import NULL_TOKENS
from tripledger.schemas import CELL_HEADERS

csv.field_size_limit(1 << 24)


@dataclass
class ParsedWorkbook:
    """Headers and data rows of a successfully parsed workbook."""

    headers: list[str]
    rows: list[dict]

    def clean_rows(self):
        """Return (row_no, cells) per data row, with values trimmed and nulls as empty strings."""
        cleaned = (
            {cell: (text or "").strip() for cell, text in row.items()}
            for row in self.rows
        )
        return list(enumerate(cleaned, start=1))

    def lacks(self, cells):
        return [
            CELL_HEADERS[cell]
            for cell in cells
            if CELL_HEADERS[cell] not in self.headers
        ]


@dataclass
class ManifestEntry:
    entry_no: int
    path: str
    day: date | None
    is_there: bool
    book: ParsedWorkbook | None

    @property
    def failure(self):
        checks = {
            "bad_date": self.day,
            "missing_file": self.is_there,
            "unreadable_file": self.book,
        }
        return next((name for name, passed in checks.items() if not passed), None)


@dataclass
class Manifest:
    manifest_id: int
    branch_id: int
    run_date: date
    shape: str | None
    defect: str | None
    entries: list[ManifestEntry]

    def is_current(self, entry):
        return entry.day is not None and entry.day.replace(
            day=1
        ) == self.run_date.replace(day=1)

    def good_entries(self):
        failed_indices = (i for i, entry in enumerate(self.entries) if entry.failure)
        return self.entries[: next(failed_indices, None)]

    def mirror_source(self):
        for entry in self.entries:
            if entry.day is None:
                return None
            if self.is_current(entry):
                return entry
        return None


def is_cancelled(cells):
    return cells["status"].upper() in ("CANCELLED", "VOID")


def parse_workbook(content):
    if not (sheet := read_first_sheet(content)):
        return None
    header_row, *data_rows = sheet[1] or [[]]
    headers = [header.strip() for header in header_row]

    def get_cell_value(row, header):
        value = row[headers.index(header)] if header in headers else ""
        return None if value in NULL_TOKENS else value

    return ParsedWorkbook(
        headers,
        [
            {c: get_cell_value(row, h) for c, h in CELL_HEADERS.items()}
            for row in data_rows
        ],
    )


def load_workbooks(folder):
    """Return (file record, parsed workbook or None) pairs, ordered by workbook ID."""
    files = sorted(
        read_records(folder, "workbook_files"), key=lambda file: file["workbook_id"]
    )
    return [(file, parse_workbook(file["file_bytes"])) for file in files]


def _parse_manifest(body):
    """Parse a manifest's JSON body into (format key, validation error, file entries)."""
    try:
        content = json.loads(body)
    except ValueError:
        content = None
    if not isinstance(content, dict):
        return None, "not_json", []
    format_key = next(
        (key for key in ("files", "file_paths", "file_path") if key in content), None
    )
    items = (
        [content[format_key]] if format_key == "file_path" else content.get(format_key)
    )
    if not isinstance(items, list):
        return format_key, "no_shape", []
    files = items if format_key == "files" else [{"file_path": item} for item in items]
    if not all(
        isinstance(file, dict) and isinstance(file.get("file_path"), str)
        for file in files
    ):
        return format_key, "no_shape", []
    return (
        (format_key, None, files)
        if "run_date" in content
        else (format_key, "no_run_date", [])
    )


def _parse_file_date(text, run_date):
    if text is None or text == "":
        return run_date
    match = re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", str(text))
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


def read_manifests(folder):
    """Return all parsed manifests in processing order."""
    workbooks = {
        (file["branch_id"], file["file_path"]): workbook
        for file, workbook in load_workbooks(folder)
    }
    manifests = []
    for record in read_records(folder, "manifest_files"):
        format_key, error, files = _parse_manifest(record.pop("body"))
        entries = []
        for entry_no, file in enumerate(files, start=1):
            key = record["branch_id"], file["file_path"]
            file_date = _parse_file_date(file.get("file_date"), record["run_date"])
            entries.append(
                ManifestEntry(
                    entry_no,
                    file["file_path"],
                    file_date,
                    key in workbooks,
                    workbooks.get(key),
                )
            )
        manifests.append(
            Manifest(**record, shape=format_key, defect=error, entries=entries)
        )
    return sorted(manifests, key=lambda manifest: manifest.manifest_id)


def parse_ledger_numbers(body):
    stream = io.StringIO(body.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"), newline="")
    header_row, *records = [record for record in csv.reader(stream) if record] or [[]]
    headers = [header.strip() for header in header_row]
    if "BookingNo" not in headers:
        return set()
    column_index = headers.index("BookingNo")
    values = [record[column_index] for record in records if len(record) > column_index]
    return {value.strip() for value in values if value not in NULL_TOKENS} - {""}


def read_ledgers(folder):
    """Return each ledger's set of booking numbers, keyed by (branch_id, file_month)."""
    files = read_records(folder, "ledger_files")
    return {
        (file["branch_id"], file["file_month"]): parse_ledger_numbers(file["body"])
        for file in files
    }


def process_manifests(folder):
    """Return all report rows as (manifest, entry, route, row_no, cells) and the updated ledgers."""
    denied_corporates, key_accounts, allowed_agents = (
        {value for record in read_records(folder, name) for value in record.values()}
        for name in ("denied_corporates", "key_accounts", "allowed_agents")
    )
    ledgers, report_rows = read_ledgers(folder), []
    for manifest in read_manifests(folder):
        for entry in manifest.good_entries():
            ledger = ledgers.setdefault(
                (manifest.branch_id, entry.day.replace(day=1)), set()
            )
            seen = set(ledger)
            for row_no, cells in entry.book.clean_rows():
                booking_no = cells["booking_no"]
                if (
                    is_cancelled(cells)
                    or cells["corporate"] in denied_corporates
                    or booking_no in seen
                ):
                    continue
                ledger |= {booking_no} - {""}
                if cells["corporate"] in key_accounts:
                    report_rows.append((manifest, entry, "key_account", row_no, cells))
                if cells["booking_by"] in allowed_agents:
                    route = (
                        "btc" if cells["payment_mode"].upper() == "BTC" else "non_btc"
                    )
                    report_rows.append((manifest, entry, route, row_no, cells))
    return report_rows, ledgers
