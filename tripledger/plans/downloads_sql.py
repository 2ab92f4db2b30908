"""Reference SQL for the queries in `tripledger.plans.downloads`, using their default parameters."""

from tripledger.operators.extracts import DOWNLOADED_BY
from tripledger.plans.inputs_sql import plan_tasks_sql

_WITH_RUNS = """
WITH log AS (SELECT DISTINCT * FROM extract_log),
runs AS (
    SELECT branch_id, run_at, CAST(run_at AS DATE) AS run_date, bool_and(success) AS complete,
           CAST(count(*) AS INTEGER) AS task_count
    FROM log GROUP BY branch_id, run_at)"""

EXTRACT_PLAN = f"""
WITH days AS (
    SELECT branch_id, CAST(unnest(
        generate_series(DATE '2023-12-01', DATE '2024-04-30', INTERVAL 1 DAY)) AS DATE) AS run_date
    FROM (SELECT DISTINCT branch_id FROM extract_log))
SELECT branch_id, run_date, task_no, from_date, to_date, fiscal_year, file_name,
       which || strftime(from_date, ' MONTH (%B %Y)') AS task_label, true AS is_full_month,
       EXISTS (SELECT 1 FROM extract_log AS l
               WHERE success AND l.branch_id = t.branch_id AND CAST(run_at AS DATE) = run_date
                 AND file_date = strftime(from_date, '%Y-%m-%d')) AS done
FROM ({plan_tasks_sql("days")}) AS t
"""

PERIOD_EXTRACT = f"""{_WITH_RUNS}
SELECT branch_id, run_at, booking_id, from_date, to_date, booking_no, cab_required_on
FROM ({plan_tasks_sql("runs")}) JOIN portal_bookings USING (branch_id)
WHERE CAST(cab_required_on AS DATE) BETWEEN from_date AND to_date
  AND (booking_on IS NULL OR booking_on <= run_at)
"""

EXTRACT_GATE = f"""{_WITH_RUNS}
SELECT branch_id, run_at, task_count, complete,
       coalesce(string_agg(CAST(task_no AS VARCHAR), ',' ORDER BY task_no)
                    FILTER (WHERE NOT success), '') AS failed_tasks
FROM runs JOIN log USING (branch_id, run_at) GROUP BY ALL
"""

MANIFEST_BUILD = f"""{_WITH_RUNS}
SELECT branch_id, run_at,
       CAST(row_number() OVER (PARTITION BY branch_id, run_at ORDER BY task_no) AS INTEGER)
           AS entry_no,
       file_path, file_date, true AS is_full_month,
       strftime(run_at, '%Y-%m-%d %H:%M:%S') AS run_date, '{DOWNLOADED_BY}' AS downloaded_by,
       task_count
FROM runs JOIN log USING (branch_id, run_at) WHERE complete
"""

MISSED_RUN_GAPS = f"""{_WITH_RUNS},
days AS (
    SELECT branch_id, CAST(unnest(
        generate_series(min(run_date), max(run_date), INTERVAL 1 DAY)) AS DATE) AS run_date
    FROM runs GROUP BY branch_id),
missed AS (
    SELECT *, run_date
           - CAST(row_number() OVER (PARTITION BY branch_id ORDER BY run_date) AS INTEGER) AS island
    FROM days ANTI JOIN (SELECT * FROM runs WHERE complete) USING (branch_id, run_date))
SELECT branch_id, min(run_date) AS first_day, max(run_date) AS last_day,
       CAST(count(*) AS INTEGER) AS day_count,
       CAST(count(*) FILTER (WHERE day(run_date) = 1) AS INTEGER) AS close_outs_missed
FROM missed GROUP BY branch_id, island
"""
