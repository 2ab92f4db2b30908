"""Generate input tables from small pools of edge-case values, so edge cases often occur together.

All names, numbers, addresses and corrupt files are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta

from tests.support.workbook_xml import build_xlsx, build_rows_xml
from tripledger.schemas import CELL_HEADERS, CELLS

MONTHS = [date(2024, 2, 1), date(2024, 3, 1), date(2024, 4, 1)]
RUN_DATES = [date(2024, 2, 29), date(2024, 3, 1), date(2024, 3, 10), date(2024, 4, 1)]
BRANCHES = [1, 2, -3, 2**40]
PADDING = [
    " ",
    "\t",
    "\r\n",
    "\x1f",
    "\x85",
    "\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
]
KEY_CLIENT = "Key Co \N{EN DASH} North"

EDGE_CASE_TEXTS = [
    None,
    "",
    "NA",
    "plain",
    '=SUM(A1), "quoted" & <b>',
    "two\r\nlines\x01",
    "_x0041_ ${name} %s \\",
    "\N{TAXI}~",
    "x\N{ZERO WIDTH SPACE}",
]
VALUE_POOLS = {
    "booking_no": [
        None,
        "",
        "NA",
        "007",
        "7",
        "b1",
        'B,"1"',
        *(f"B{n}" for n in range(14)),
    ],
    "corporate": [
        *[
            None,
            "Acme",
            "Acme",
            "Acme",
            "Acme",
            "Acme",
            "ACME.",
            "Acne",
            "Acn",
            "O'Neil \\ ${co}",
        ],
        *[
            "Denied Co",
            "Denied  Co",
            "Dnied C",
            KEY_CLIENT,
            KEY_CLIENT,
            "Key Co - North",
        ],
        *[
            "Key Co - Shuttle",
            "\N{TAXI}",
            "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
            "A",
            "xy",
        ],
    ],
    "traveller": [None, "", "Ann", "ANN", "Ann", "Bo", "Cy", "Di", "Ed", "Flo", "Gus"],
    "mobile": [
        None,
        "0",
        "0000000000",
        "+91 99900-00001",
        *(f"91999000{n:04}" for n in range(90)),
    ],
    "email": [
        None,
        "none",
        "desk@x.test",
        "DESK@x.test",
        *(f"t{n}@x.test" for n in range(400)),
    ],
    "payment_mode": [None, "btc", "B.T.C", "Cash", *["BTC"] * 14],
    "booking_by": [None, "agent.a", "agent.a", "Agent.A", "agent.b", "other", "other"],
    "status": [
        None,
        "Cancelled",
        "void",
        "Canceled",
        "billed",
        *["Billed", "Confirmed"] * 2,
    ],
    "hub": [None, "North", "north", "South"],
    "run": [None, "Local", "Airport"],
    "cost_code": [None, "tbd", "CC-1", "CC-1", "cc-1", "CC-2"],
    "cab_required_on": [None, "TBC", "2024-03-10 02:30:00"],
    "booking_on": [
        *[
            None,
            "TBC",
            "2024-02-29 23:59:59",
            "2024-03-10 02:30:00",
            "05/04/2024 00:00",
        ],
        *[
            "2023-02-29 10:00:00",
            "31/04/2024 10:00",
            "2024-3-1 10:00:00",
            "2024-03-01 24:00:00",
        ],
        *["2024-03-01 10:00:00.5", "1/3/2024 10:00", "2024-03-01"],
    ],
}
TIMES = [
    datetime(2023, 12, 31, 23, 30),
    datetime(2024, 2, 29, 23, 0),
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 3, 31, 23, 0),
    datetime(2024, 4, 30, 23, 0),
]
GAPS_IN_SECONDS = [0, 0, 0, 0.25, 1800, 3599.999999, 3600, 3600.000001, 3601, 7200]
ADDRESS_LISTS = [
    None,
    " ",
    "nobody, ***@x.test",
    "a@x.test",
    "\N{NO-BREAK SPACE}A@x.test\t,,b@x.test;c@x.test, a@x.test,a@x.test,",
]
MALFORMED_MANIFESTS = [
    "",
    "null",
    '"file_path"',
    '[{"file_path": "w0.xlsx", "run_date": 1}]',
    '{"file_path": "w0.xlsx", "run_date": 1',
    '{"file_path": "w0.xlsx", "run_date": 1} and more',
    '{"file_path": "w0.xlsx", "run_date": 1}]',
    '{"file_path": "w0.xlsx", "run_date": 1}}',
    '{"file_path": "w0.xlsx", "run_date": 1},{}',
    '{"file_path": "w0.xlsx", "run_date": 1,}',
    '{"file_path": "w0.xlsx", "run_date": 1, "note": "two\nlines"}',
    "{'file_path': 'w0.xlsx', 'run_date': 1}",
    "{}",
    '{"Files": [], "run_date": 1}',
    '{"files": null, "file_path": "w0.xlsx", "run_date": 1}',
    '{"files": "", "run_date": 1}',
    '{"files": {"file_path": "w0.xlsx"}, "run_date": 1}',
    '{"files": ["w0.xlsx"], "run_date": 1}',
    '{"files": [null], "run_date": 1}',
    '{"files": [{"file_path": "w0.xlsx"}, {"file_date": "2024-03-01"}], "run_date": 1}',
    '{"files": [{"file_path": 5}], "run_date": 1}',
    '{"file_paths": "w0.xlsx", "run_date": 1}',
    '{"file_paths": ["w0.xlsx", 5], "run_date": 1}',
    '{"file_paths": [null], "run_date": 1}',
    '{"file_path": ["w0.xlsx"], "run_date": 1}',
    '{"file_path": null}',
    '{"file_path": "w0.xlsx", "meta": {"run_date": 1}}',
]
EDGE_CASE_MANIFESTS = [
    '{"files": [], "file_path": "w0.xlsx", "run_date": null}',
    '\n {"file_path": 5, "file_paths": ["w1.xlsx", ""], "run_date": {"day": [1]}} \n',
    '{"file_path": "gone.xlsx", "file_path": "w2.xlsx", "run_date": ""}',
]
FILE_DATES = [
    *[None, "", "2024-03-01", "2024-3-9", "2024-04-01", "2024-02-29"] * 5,
    *[
        "2024-02-30",
        "01/03/2024",
        " 2024-03-01",
        "2024-03-01\n",
        "2024-03",
        "24-3-1",
        20240301,
        [],
    ],
]
LEDGER_BODIES = [
    "",
    "BookingNo",
    "Booking No\nB1\n",
    "bookingno\nB1\n",
    '\N{ZERO WIDTH NO-BREAK SPACE}"BookingNo"\r\nB1\r\n\r\n" B2\t"\r\nNA\r\n"null"\r\n007',
    'Note, BookingNo ,BookingNo\n"a, ""b""\nB9,B9",B3,B4\nshort\n5" pipe, NA \n,"B,""1""",x\n',
    '\n"two\nlines",BookingNo\n,B5\n,B5\n,\n"",""\n',
    'Note,BookingNo\n"' + 'long "" text, ' * 20_000 + '",B6\n',
]


def _cells(rng):
    def sample_value(cell):
        text = rng.choice(VALUE_POOLS.get(cell, EDGE_CASE_TEXTS))
        if text is None or rng.random() < 0.85:
            return text
        return rng.choice(["", *PADDING]) + text + rng.choice(["", *PADDING])

    return {cell: sample_value(cell) for cell in CELLS}


def _mutate_cells(rng, cells):
    """Return a copy of the cells, sometimes resampling a random subset of their values."""
    resampled = _cells(rng)
    mutation_rate = rng.choice([0, 0.3])
    return {
        cell: resampled[cell] if rng.random() < mutation_rate else text
        for cell, text in cells.items()
    }


def _generate_snapshots(rng):
    base_rows = [_cells(rng) for _ in range(24)] + [dict.fromkeys(CELLS)]
    row_numbers = [*range(1, 40), 70_000, 70_001, 2**33]
    catalog, rows = [], []
    for snapshot_id in [*range(-2, 45), 2**41]:
        if rng.random() < 0.95:
            catalog.append(
                {
                    "snapshot_id": snapshot_id,
                    "branch_id": rng.choice(BRANCHES[1:]),
                    "file_month": rng.choice(MONTHS),
                    "run_date": rng.choice(RUN_DATES),
                    "file_name": rng.choice(["a.xlsx", "a.xlsx", "A.xlsx"]),
                }
            )
        for row_no in rng.sample(row_numbers, rng.choice([0, 5, 24, 30, 30, 30])):
            cells = _mutate_cells(rng, rng.choice(base_rows))
            rows.append({"snapshot_id": snapshot_id, "row_no": row_no, **cells})
    return catalog, rows


def _generate_portal_bookings(rng):
    def sample_timestamp():
        timestamp = rng.choice(TIMES) + timedelta(seconds=rng.choice(GAPS_IN_SECONDS))
        return timestamp if rng.random() < 0.9 else None

    bookings = [{"booking_id": 2**50, "branch_id": 99}]
    for booking_id in rng.sample(range(-1_000, 300_000), 300):
        timestamps = {
            "cab_required_on": sample_timestamp(),
            "booking_on": sample_timestamp(),
        }
        new_booking = _cells(rng) | timestamps | {"branch_id": rng.choice(BRANCHES)}
        booking = rng.choice(bookings) if rng.random() < 0.2 else new_booking
        bookings.append(booking | {"booking_id": booking_id})
    return bookings


def _generate_extract_log(rng):
    log = {}
    for _ in range(110):
        day = rng.choice(RUN_DATES) + timedelta(days=rng.choice([-2, -1, 0, 0, 0, 1]))
        run_at = datetime(
            day.year, day.month, day.day, 2, 30, 0, rng.choice([0, 0, 250_000])
        )
        key = rng.choice(BRANCHES), run_at, rng.choice([1, 1, 1, 2, 2, 10])
        success = rng.random() < 0.75
        log[key] = dict(zip(["branch_id", "run_at", "task_no"], key)) | {
            "success": success,
            "file_path": rng.choice(EDGE_CASE_TEXTS[1:]) if success else "",
            "is_full_month": rng.random() < 0.9,
            "file_date": rng.choice(
                ["2024-02-01", "2024-03-01", "2024-3-1", "2024-04-01"]
            ),
        }
    return [*log.values(), *rng.choices(list(log.values()), k=20)]


def _generate_workbook(rng):
    cells = rng.sample(CELLS, rng.choice([17, 17, 17, 15]))
    headers = [rng.choice(["", " "]) + CELL_HEADERS[cell] for cell in cells]
    extra_headers = rng.choice(
        [[], [None, "status", " Note", "Note ", "BookingNo", "\N{TAXI}"]]
    )
    rows = [headers + extra_headers]
    for _ in range(rng.choice([0, 8, 8, 8])):
        booking = _cells(rng)
        full_row = [booking[cell] for cell in cells] + ["extra" for _ in extra_headers]
        rows.append(
            rng.choice(
                [full_row, full_row, full_row, full_row, full_row, [], [""], ["NA"]]
            )
        )
    valid_file = build_xlsx(build_rows_xml(rows))
    corrupt_files = [
        valid_file[:-30],
        b"<html>Please sign in</html>",
        build_xlsx(build_rows_xml(rows) + "<row>"),
        b"",
    ]
    return valid_file if rng.random() < 0.8 else rng.choice(corrupt_files)


def _generate_inbox(rng):
    paths = [
        *(f"w{n}.xlsx" for n in range(5)),
        "in/Data [1] (100%).xlsx",
        "../_odd.part2.xlsx",
    ]
    files = [(branch, path) for branch in BRANCHES for path in [*paths, paths[0]]]
    workbooks = [
        {
            "workbook_id": i,
            "branch_id": branch,
            "file_path": path,
            "file_bytes": _generate_workbook(rng),
        }
        for i, (branch, path) in enumerate(files)
    ]
    bodies = [*MALFORMED_MANIFESTS, *EDGE_CASE_MANIFESTS]
    for _ in range(40):
        entry_paths = rng.choices(
            [*paths, *paths, "W0.xlsx"], k=rng.choice([1, 2, 3, 11])
        )
        entries = [
            {"file_path": path, "file_date": rng.choice(FILE_DATES)}
            for path in entry_paths
        ]
        formats = [{"files": entries}] * 4 + [
            {"file_paths": entry_paths},
            {"file_path": entry_paths[0]},
        ]
        bodies.append(json.dumps(rng.choice(formats) | {"run_date": "any"}))
    rng.shuffle(bodies)
    manifests = [
        {
            "manifest_id": 2**60 + i,
            "branch_id": rng.choice(BRANCHES),
            "run_date": rng.choice(RUN_DATES),
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]
    return manifests, workbooks


def _generate_route_settings(rng):
    return [
        {
            "branch_id": branch,
            "route": route,
            "subject": rng.choice([None, " {date}: $1 {other} {date} %s"]),
            **{
                f"{name}_raw": rng.choice(ADDRESS_LISTS) for name in ("to", "cc", "bcc")
            },
            "sender_name": rng.choice([None, " Desk\t"]),
            "sender_email": rng.choice([None, " desk@x.test"]),
            "send_if_empty": rng.choice([None, False, True]),
        }
        for branch in BRANCHES
        for route in rng.sample(["key_account", "btc", "non_btc", "unknown"], 3)
    ]


def _generate_proposed_rules(rng):
    column_by_list = {
        "denied_corporates": "corporate",
        "key_accounts": "corporate",
        "other": "corporate",
    }
    column_by_list |= {"allowed_agents": "booking_by"}
    return [
        {"list_name": name, "entry": rng.choice(VALUE_POOLS[column]) or " Acme"}
        | {
            bound: rng.choice([None, None, *RUN_DATES])
            for bound in ("valid_from", "valid_to")
        }
        for name, column in column_by_list.items()
        for _ in range(5)
    ]


def _generate_mail_attempts(rng):
    attempts = [
        {"snapshot_id": snapshot_id, "route": route, "attempt_no": attempt_no}
        | {"attempted_at": rng.choice(TIMES) + timedelta(seconds=1795)}
        | {"result": rng.choice(["sent", "auth_failed", "SENT", "error", "error"])}
        for snapshot_id in range(-2, 47)
        for route in ("key_account", "btc", "non_btc", "BTC")
        for attempt_no in rng.sample([1, 2, 3, 4], rng.choice([0, 1, 1, 2]))
    ]
    return [*attempts, *rng.choices(attempts, k=20)]


def generate_edge_case_tables(seed):
    """Return generated records for every input table, keyed by table name."""
    rng = random.Random(seed)
    catalog, rows = _generate_snapshots(rng)
    manifests, workbooks = _generate_inbox(rng)
    months = [
        {"branch_id": branch, "file_month": month}
        for branch in BRANCHES
        for month in MONTHS
    ]
    denied = [
        "Denied Co",
        "Denied Co",
        "Key Co - Shuttle",
        " Acme",
        "O'Neil \\ ${co}",
        "x",
        "--",
    ]
    return {
        "snapshot_files": catalog,
        "booking_rows": rows,
        "ledger_keys": [
            rng.choice(months) | {"booking_no": _cells(rng)["booking_no"]}
            for _ in range(50)
        ],
        "portal_bookings": _generate_portal_bookings(rng),
        "extract_log": _generate_extract_log(rng),
        "manifest_files": manifests,
        "workbook_files": workbooks,
        "ledger_files": [
            month | {"body": body}
            for month, body in zip(rng.sample(months, len(months)), LEDGER_BODIES)
        ],
        "route_settings": _generate_route_settings(rng),
        "denied_corporates": [{"corporate": name} for name in denied],
        "key_accounts": [
            {"corporate": n} for n in [KEY_CLIENT, KEY_CLIENT, "Key Co - Shuttle"]
        ],
        "allowed_agents": [
            {"booking_by": name} for name in ["agent.a", "agent.a", "", "Acme"]
        ],
        "proposed_rules": _generate_proposed_rules(rng),
        "mail_attempts": _generate_mail_attempts(rng),
    }
