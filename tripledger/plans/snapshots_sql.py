"""SQL equivalents of the queries in `tripledger.plans.snapshots`, with default parameters."""

from tripledger.plans.inputs_sql import ALL_CELLS, BOOKING_KEY_SQL, WITH_INPUTS
from tripledger.schemas import CELLS

_WITH_SIZES = """
WITH sizes AS (
    SELECT snapshot_id, branch_id, file_month, file_name, count(row_no) AS row_count
    FROM snapshot_files LEFT JOIN booking_rows USING (snapshot_id) GROUP BY ALL)"""

_BOOKING_WINDOW = f"(PARTITION BY {BOOKING_KEY_SQL} ORDER BY snapshot_id)"
_CHANGED_CELLS = ", ".join(
    f"CASE WHEN now.{c} <> was.{c} THEN '{c}' END" for c in CELLS
)

SNAPSHOT_ARCHIVE = f"""{WITH_INPUTS}
SELECT snapshot_id, row_no, branch_id, strftime(file_month, '%b-%Y') AS month_folder, {ALL_CELLS}
FROM listed
"""

SNAPSHOT_ROTATION = f"""{_WITH_SIZES},
marked AS (
    SELECT *, row_number() OVER (PARTITION BY branch_id, file_month ORDER BY snapshot_id DESC) = 1
           AS is_current
    FROM sizes)
SELECT snapshot_id, branch_id, file_month, file_name,
       CASE WHEN is_current THEN 'current'
            WHEN row_number() OVER (PARTITION BY branch_id, file_month, file_name, is_current
                                    ORDER BY snapshot_id DESC) = 1 THEN 'archived'
            ELSE 'superseded' END AS tag,
       row_count
FROM marked
"""

SNAPSHOT_VOLUME_DROPS = f"""{_WITH_SIZES}
SELECT now.snapshot_id, branch_id, file_month, now.row_count, earlier.row_count AS peak_rows,
       earlier.snapshot_id AS peak_snapshot_id
FROM sizes AS now JOIN sizes AS earlier USING (branch_id, file_month)
WHERE earlier.snapshot_id < now.snapshot_id AND now.row_count * 5 < earlier.row_count * 4
QUALIFY row_number() OVER (
    PARTITION BY now.snapshot_id ORDER BY earlier.row_count DESC, earlier.snapshot_id) = 1
"""

BOOKING_STATE_UPSERT = f"""{WITH_INPUTS}
SELECT branch_id, {ALL_CELLS}, file_month, min(snapshot_id) OVER booking AS first_snapshot_id,
       snapshot_id AS last_snapshot_id, count(*) OVER booking AS snapshot_count
FROM sightings
WINDOW booking AS (PARTITION BY branch_id, booking_no)
QUALIFY snapshot_id = max(snapshot_id) OVER booking
"""

SNAPSHOT_CHANGES = f"""{WITH_INPUTS},
steps AS (
    SELECT snapshot_id, lag(snapshot_id) OVER (
        PARTITION BY branch_id, file_month ORDER BY snapshot_id) AS previous_snapshot_id
    FROM snapshot_files),
carried AS (
    SELECT steps.snapshot_id, {ALL_CELLS}
    FROM steps JOIN sightings ON sightings.snapshot_id = previous_snapshot_id),
compared AS (
    SELECT snapshot_id, booking_no, concat_ws(',', {_CHANGED_CELLS}) AS changed_columns,
           CASE WHEN was.booking_no IS NULL THEN 'added'
                WHEN now.booking_no IS NULL THEN 'removed' ELSE 'edited' END AS change_kind
    FROM sightings AS now FULL JOIN carried AS was USING (snapshot_id, booking_no))
SELECT snapshot_id, booking_no, previous_snapshot_id, change_kind, changed_columns
FROM compared JOIN steps USING (snapshot_id)
WHERE change_kind <> 'edited' OR changed_columns <> ''
"""

BOOKING_VERSIONS = f"""{WITH_INPUTS},
starts AS (
    SELECT *, [corporate, upper(status), upper(payment_mode), cost_code] AS billing FROM sightings
    QUALIFY billing IS DISTINCT FROM lag(billing) OVER {_BOOKING_WINDOW})
SELECT {BOOKING_KEY_SQL}, CAST(row_number() OVER {_BOOKING_WINDOW} AS INTEGER) AS version_no, corporate,
       upper(status) AS status, upper(payment_mode) AS payment_mode, cost_code,
       snapshot_id AS from_snapshot_id, run_date AS from_date,
       lead(snapshot_id) OVER {_BOOKING_WINDOW} AS to_snapshot_id
FROM starts
"""

STATUS_TRANSITIONS = f"""{WITH_INPUTS},
steps AS (
    SELECT *, lag(upper(status)) OVER {_BOOKING_WINDOW} AS from_status, upper(status) AS to_status
    FROM sightings)
SELECT file_month, from_status, to_status, count(*) AS transition_count,
       count(DISTINCT (branch_id, booking_no)) AS booking_count
FROM steps WHERE from_status <> to_status GROUP BY ALL
"""

CORRECTION_TURNAROUND = f"""{WITH_INPUTS},
fields AS (
    SELECT {BOOKING_KEY_SQL}, snapshot_id, run_date, corporate,
           unnest(['payment_mode', 'cost_code']) AS field_name,
           unnest([upper(payment_mode), cost_code]) AS content
    FROM sightings),
entered AS (
    SELECT * FROM fields QUALIFY snapshot_id = min(snapshot_id) OVER (PARTITION BY {BOOKING_KEY_SQL})),
delays AS (
    SELECT {BOOKING_KEY_SQL}, field_name, entered.corporate,
           arg_min(later.run_date - entered.run_date, later.snapshot_id)
               FILTER (WHERE later.content <> entered.content) AS days
    FROM entered JOIN fields AS later USING ({BOOKING_KEY_SQL}, field_name) GROUP BY ALL)
SELECT corporate, field_name, count(*) AS booking_count, count(days) AS corrected_count,
       avg(days) AS mean_days, CAST(max(days) AS INTEGER) AS max_days
FROM delays GROUP BY ALL
"""
