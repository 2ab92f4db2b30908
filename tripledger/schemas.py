"""Column lists and table schemas shared by all jobs."""

# The 17 booking columns in report order, mapped to their file headers.
CELL_HEADERS = {
    "booking_no": "BookingNo",
    "booker_name": "BookerName",
    "corporate": "Corporate",
    "traveller": "Traveller",
    "cab_required_on": "CabRequiredOn",
    "mobile": "Mobile",
    "email": "Email",
    "payment_mode": "PaymentMode",
    "booking_by": "BookingBy",
    "booking_on": "BookingOn",
    "status": "Status",
    "hub": "Hub",
    "run": "Run",
    "employee_id": "EmployeeID",
    "cost_code": "CostCode",
    "trans_no": "TransNo",
    "package_name": "PackageName",
}
CELLS = tuple(CELL_HEADERS)

# Columns used to filter and route bookings, and the remaining pass-through columns.
RULE_CELLS = ("booking_no", "corporate", "payment_mode", "booking_by", "status")
DETAIL_CELLS = tuple(column for column in CELLS if column not in RULE_CELLS)

# Timestamp columns in the portal. Snapshots store them as strings, like all booking columns.
TIME_CELLS = ("cab_required_on", "booking_on")

# Columns of the mirror table, an unfiltered copy of a branch's current month.
MIRROR_CELLS = ("booking_no", "corporate", "cab_required_on", "status", "hub", "run")

# Each ledger is scoped to a branch and month, and booking numbers are scoped to their ledger.
MONTH_KEY = ["branch_id", "file_month"]
BOOKING_KEY = ["branch_id", "file_month", "booking_no"]

# Manifest and workbook IDs only need to be unique within a branch.
RUN_KEY = ["branch_id", "run_at"]
MANIFEST_KEY = ["branch_id", "manifest_id"]
WORKBOOK_KEY = ["branch_id", "workbook_id"]


def string_fields_ddl(columns: tuple[str, ...]) -> str:
    """Return a DDL schema that declares each column as a string."""
    return ", ".join(f"{column} string" for column in columns)


_PORTAL_FIELDS = ", ".join(
    f"{column} {'timestamp_ntz' if column in TIME_CELLS else 'string'}"
    for column in CELLS
)

TABLE_SCHEMAS = {
    "booking_rows": f"snapshot_id bigint, row_no bigint, {string_fields_ddl(CELLS)}",
    "snapshot_files": (
        "snapshot_id bigint, branch_id bigint, file_month date, run_date date, file_name string"
    ),
    "ledger_keys": "branch_id bigint, file_month date, booking_no string",
    "portal_bookings": f"booking_id bigint, branch_id bigint, {_PORTAL_FIELDS}",
    "extract_log": (
        "branch_id bigint, run_at timestamp_ntz, task_no int, success boolean, "
        "file_path string, is_full_month boolean, file_date string"
    ),
    "manifest_files": "manifest_id bigint, branch_id bigint, run_date date, body string",
    "workbook_files": "workbook_id bigint, branch_id bigint, file_path string, file_bytes binary",
    "ledger_files": "branch_id bigint, file_month date, body string",
    "route_settings": (
        "branch_id bigint, route string, subject string, to_raw string, cc_raw string, "
        "bcc_raw string, sender_name string, sender_email string, send_if_empty boolean"
    ),
    "denied_corporates": "corporate string",
    "key_accounts": "corporate string",
    "allowed_agents": "booking_by string",
    "proposed_rules": "list_name string, entry string, valid_from date, valid_to date",
    "mail_attempts": (
        "snapshot_id bigint, route string, attempt_no int, attempted_at timestamp_ntz, "
        "result string, detail string"
    ),
}
