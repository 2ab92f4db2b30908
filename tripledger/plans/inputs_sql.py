"""Shared DuckDB SQL fragments for the reference queries.

The rules are implemented explicitly and independently of the Spark code to cross-check it.
"""

from tripledger.schemas import CELLS, TIME_CELLS

_WHITESPACE = " || ".join(
    f"chr({code})" for code in range(0x3001) if chr(code).isspace()
)

ALL_CELLS = ", ".join(CELLS)
CANCELLED = "upper(status) IN ('CANCELLED', 'VOID')"
BTC = "upper(payment_mode) = 'BTC'"
DENIED = "corporate IN (SELECT corporate FROM denied_corporates)"
KEY_ACCOUNT = "corporate IN (SELECT corporate FROM key_accounts)"
ALLOWED = "booking_by IN (SELECT booking_by FROM allowed_agents)"
ELIGIBLE = f"(NOT {CANCELLED} AND NOT {DENIED})"
ROUTED = f"({KEY_ACCOUNT} OR {ALLOWED})"
BOOKING_KEY_SQL = "branch_id, file_month, booking_no"

LABEL = """
CASE WHEN day(run_date) = 1 OR strftime(run_date, '%Y-%m') <> strftime(file_month, '%Y-%m')
     THEN strftime(file_month, '%b-%Y') ELSE strftime(run_date, '%d-%b-%Y') END"""


def clean_text_sql(expr: str) -> str:
    """Return SQL that replaces null with '' and trims surrounding whitespace."""
    return f"trim(coalesce({expr}, ''), {_WHITESPACE})"


def month_of(date_expr: str) -> str:
    """Return SQL that truncates a date or timestamp to the first day of its month."""
    return f"CAST(date_trunc('month', {date_expr}) AS DATE)"


def fiscal_year_of(date_expr: str) -> str:
    """Return SQL for the April-to-March fiscal year of a date."""
    start_year = (
        f"(year({date_expr}) - CASE WHEN month({date_expr}) < 4 THEN 1 ELSE 0 END)"
    )
    return f"({start_year} || '-' || ({start_year} + 1))"


def parse_addresses_sql(raw_list: str) -> str:
    """Return SQL that extracts the valid email addresses from a comma-separated list."""
    items = f"string_split(coalesce({raw_list}, ''), ',')"
    valid = f"list_filter({items}, lambda item: contains(item, '@') AND NOT contains(item, '***'))"
    return f"list_transform({valid}, lambda item: {clean_text_sql('item')})"


def explode_routes_sql(relation: str) -> str:
    """Return SQL that emits each row of a relation once per matching route."""
    return f"""
    SELECT *, 'key_account' AS route FROM {relation} WHERE {KEY_ACCOUNT}
    UNION ALL SELECT *, 'btc' FROM {relation} WHERE {ALLOWED} AND {BTC}
    UNION ALL SELECT *, 'non_btc' FROM {relation} WHERE {ALLOWED} AND NOT {BTC}"""


def plan_tasks_sql(runs: str) -> str:
    """Return SQL that generates download tasks from a relation of runs with a `run_date` column."""
    return f"""
    SELECT *, last_day(from_date) AS to_date, {fiscal_year_of("from_date")} AS fiscal_year,
           strftime(from_date, 'Bookings_Data_%B_%Y_(Complete %B %Y).xlsx') AS file_name
    FROM (
        SELECT *, 1 AS task_no, {month_of("run_date - INTERVAL 1 MONTH")} AS from_date,
               'PREVIOUS' AS which
        FROM {runs} WHERE day(run_date) = 1
        UNION ALL
        SELECT *, CASE WHEN day(run_date) = 1 THEN 2 ELSE 1 END, {month_of("run_date")}, 'CURRENT'
        FROM {runs})"""


_ROW_CELLS = ", ".join(f"{clean_text_sql(column)} AS {column}" for column in CELLS)
_PORTAL_CELLS = ", ".join(
    c if c in TIME_CELLS else f"{clean_text_sql(c)} AS {c}" for c in CELLS
)

# Shared CTEs to prepend to a query. Only the CTEs that the query references are evaluated.
WITH_INPUTS = f"""
WITH portal AS (SELECT booking_id, branch_id, {_PORTAL_CELLS} FROM portal_bookings),
clean_rows AS (SELECT snapshot_id, row_no, {_ROW_CELLS} FROM booking_rows),
listed AS (SELECT * FROM clean_rows JOIN snapshot_files USING (snapshot_id)),
ledger AS (
    SELECT DISTINCT branch_id, file_month, {clean_text_sql("booking_no")} AS booking_no
    FROM ledger_keys WHERE {clean_text_sql("booking_no")} <> ''),
eligible AS (SELECT * FROM listed WHERE {ELIGIBLE}),
new_rows AS (
    SELECT * FROM eligible AS e ANTI JOIN ledger USING ({BOOKING_KEY_SQL})
    WHERE booking_no = '' OR NOT EXISTS (
        SELECT 1 FROM eligible AS earlier
        WHERE earlier.branch_id = e.branch_id AND earlier.file_month = e.file_month
          AND earlier.booking_no = e.booking_no AND earlier.snapshot_id < e.snapshot_id)),
routed AS ({explode_routes_sql("new_rows")}),
sightings AS (
    SELECT * FROM listed WHERE booking_no <> ''
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, booking_no ORDER BY row_no) = 1)"""
