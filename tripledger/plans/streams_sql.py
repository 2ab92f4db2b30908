"""SQL equivalents of the `tripledger.plans.streams` outputs after all input is processed."""

from tripledger.plans.inputs_sql import (
    ALL_CELLS,
    BOOKING_KEY_SQL,
    BTC,
    CANCELLED,
    WITH_INPUTS,
    month_of,
)

INCREMENTAL_STREAM = f"""{WITH_INPUTS}
SELECT snapshot_id, route, row_no, {BOOKING_KEY_SQL}, corporate, payment_mode, booking_by, status
FROM routed
"""

BILLING_CHANGE_STREAM = f"""{WITH_INPUTS},
fields AS (
    SELECT *, unnest(['payment_mode', 'cost_code', 'cancelled']) AS field_name,
           unnest([upper(payment_mode), cost_code, if({CANCELLED}, 'yes', 'no')]) AS new_value
    FROM sightings)
SELECT snapshot_id, booking_no, field_name, branch_id, file_month,
       lag(snapshot_id) OVER timeline AS previous_snapshot_id,
       lag(new_value) OVER timeline AS old_value, new_value
FROM fields
WINDOW timeline AS (PARTITION BY {BOOKING_KEY_SQL}, field_name ORDER BY snapshot_id)
QUALIFY old_value <> new_value
"""

MIRROR_STREAM = f"""{WITH_INPUTS}
SELECT branch_id, row_no, snapshot_id, booking_no, corporate, cab_required_on, status, hub, run
FROM listed
WHERE snapshot_id IN (
    SELECT max(snapshot_id) FROM snapshot_files
    WHERE {month_of("file_month")} = {month_of("run_date")} GROUP BY branch_id)
"""

BOOKING_INTAKE_STREAM = f"""{WITH_INPUTS},
submissions AS (SELECT branch_id, {ALL_CELLS}, count(*) AS copies FROM portal GROUP BY ALL)
SELECT hub, CAST(booking_on AS DATE) AS entry_day, count(*) AS submission_count,
       count(*) FILTER (WHERE {BTC}) AS btc_count, CAST(sum(copies - 1) AS BIGINT) AS repeat_count
FROM submissions WHERE booking_on IS NOT NULL GROUP BY ALL
"""

EXTRACT_GATE_STREAM = """
WITH tasks AS (SELECT DISTINCT *, if(day(run_at) = 1, 2, 1) AS expected_tasks FROM extract_log)
SELECT branch_id, run_at, expected_tasks,
       CAST(count(*) FILTER (WHERE success) AS INTEGER) AS succeeded_tasks,
       CAST(count(*) FILTER (WHERE NOT success) AS INTEGER) AS failed_tasks,
       CASE WHEN NOT bool_and(success) THEN 'failed'
            WHEN count(*) FILTER (WHERE task_no BETWEEN 1 AND expected_tasks) = expected_tasks
            THEN 'released' ELSE 'waiting' END AS outcome
FROM tasks GROUP BY branch_id, run_at, expected_tasks
"""
