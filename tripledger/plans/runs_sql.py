"""SQL equivalents of the queries in `tripledger.plans.runs`, for the default run date."""

from tripledger.functions.text import NULL_TOKENS
from tripledger.plans.inputs_sql import (
    ALL_CELLS,
    BOOKING_KEY_SQL,
    ELIGIBLE,
    LABEL,
    WITH_INPUTS,
    clean_text_sql,
    explode_routes_sql,
    plan_tasks_sql,
)

_DAILY_TASKS = plan_tasks_sql(
    "(SELECT DISTINCT branch_id, DATE '2024-04-01' AS run_date FROM portal_bookings)"
)
_DAILY_CELLS = (
    "booking_no, corporate, traveller, payment_mode, booking_by, status, cost_code"
)
_AS_READ_FROM_FILE = ", ".join(
    clean_text_sql(f"CASE WHEN {column} NOT IN {NULL_TOKENS} THEN {column} END")
    + f" AS {column}"
    for column in _DAILY_CELLS.split(", ")
)
_REPORT_ROW = (
    f"snapshot_id, route, row_no, branch_id, file_month, {LABEL} AS report_label"
)

DAILY_BOOKING_RUN = f"""{WITH_INPUTS},
extracted AS (
    SELECT branch_id, from_date AS file_month, run_date, {_AS_READ_FROM_FILE},
           row_number() OVER (PARTITION BY branch_id, from_date ORDER BY booking_id) AS row_no
    FROM portal_bookings JOIN ({_DAILY_TASKS}) USING (branch_id)
    WHERE CAST(cab_required_on AS DATE) BETWEEN from_date AND to_date),
survivors AS (SELECT * FROM extracted ANTI JOIN ledger USING ({BOOKING_KEY_SQL}) WHERE {ELIGIBLE})
SELECT branch_id, file_month, route, row_no, {LABEL} AS report_label, {_DAILY_CELLS}
FROM ({explode_routes_sql("survivors")})
"""

DAILY_LEDGER_EXPORT = f"""{WITH_INPUTS},
runs(run_date) AS (VALUES (DATE '2024-03-31'), (DATE '2024-04-01')),
extracted AS (
    SELECT branch_id, from_date AS file_month, run_date, {_AS_READ_FROM_FILE}
    FROM portal_bookings JOIN ({plan_tasks_sql("runs")})
      ON CAST(cab_required_on AS DATE) BETWEEN from_date AND to_date
    WHERE booking_on IS NULL OR booking_on <= run_date + INTERVAL 9 HOUR)
SELECT {BOOKING_KEY_SQL}, min(run_date) AS added_on FROM extracted ANTI JOIN ledger USING ({BOOKING_KEY_SQL})
WHERE {ELIGIBLE} AND booking_no <> '' GROUP BY ALL
UNION ALL SELECT *, NULL FROM ledger
"""

# Omits `file_path`, which depends on the output directory.
DAILY_EXTRACT_TASKS = f"""
SELECT branch_id, task_no, from_date, to_date, fiscal_year, file_name,
       (SELECT count(*) FROM portal_bookings AS p
        WHERE p.branch_id = tasks.branch_id
          AND CAST(cab_required_on AS DATE) BETWEEN from_date AND to_date) AS row_count,
       which = 'CURRENT' AS mirrored
FROM ({_DAILY_TASKS}) AS tasks
"""

INCREMENTAL_RUN = f"""{WITH_INPUTS},
survivors AS (
    SELECT * FROM eligible ANTI JOIN ledger USING ({BOOKING_KEY_SQL})
    WHERE snapshot_id IN (
        SELECT max(snapshot_id) FROM snapshot_files GROUP BY branch_id, file_month))
SELECT {_REPORT_ROW}, {ALL_CELLS} FROM ({explode_routes_sql("survivors")})
"""

SNAPSHOT_REPLAY = f"""{WITH_INPUTS}
SELECT {_REPORT_ROW}, booking_no, corporate, payment_mode, booking_by, status FROM routed
"""

LATE_CATCHUP = f"""{WITH_INPUTS}
SELECT {_REPORT_ROW}, booking_no, corporate, cab_required_on, booking_on, payment_mode
FROM routed WHERE run_date = file_month + INTERVAL 1 MONTH
"""

REPORT_RUN_RESTART = f"""{WITH_INPUTS}
SELECT snapshot_id,
       (SELECT count(*) FROM routed AS r WHERE r.snapshot_id = s.snapshot_id) AS report_rows,
       CAST(3 AS BIGINT) AS outbox_rows,
       (SELECT count(DISTINCT booking_no) FROM new_rows AS n
        WHERE n.snapshot_id = s.snapshot_id AND booking_no <> '') AS numbers_added
FROM snapshot_files AS s
"""
