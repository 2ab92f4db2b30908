"""Reference SQL for the queries in `tripledger.plans.ledgers`."""

from tripledger.plans.inputs_sql import BOOKING_KEY_SQL, WITH_INPUTS

LEDGER_MERGE = f"""{WITH_INPUTS}
SELECT {BOOKING_KEY_SQL}, CAST(NULL AS BIGINT) AS added_by FROM ledger
UNION
SELECT {BOOKING_KEY_SQL}, snapshot_id FROM new_rows WHERE booking_no <> ''
"""

LEDGER_STATS = f"""{WITH_INPUTS},
added AS (SELECT DISTINCT {BOOKING_KEY_SQL}, snapshot_id FROM new_rows WHERE booking_no <> ''),
counts AS (
    SELECT snapshot_id, branch_id, file_month,
           (SELECT count(*) FROM ledger AS l
            WHERE l.branch_id = s.branch_id AND l.file_month = s.file_month)
           + (SELECT count(*) FROM added AS a
              WHERE a.branch_id = s.branch_id AND a.file_month = s.file_month
                AND a.snapshot_id < s.snapshot_id) AS numbers_before,
           (SELECT count(*) FROM added AS a WHERE a.snapshot_id = s.snapshot_id) AS numbers_added
    FROM snapshot_files AS s)
SELECT *, numbers_before + numbers_added AS numbers_after FROM counts
"""

# Exact ledger membership, which `ledger_membership_screen` approximates.
LEDGER_MEMBERSHIP = f"""{WITH_INPUTS}
SELECT DISTINCT {BOOKING_KEY_SQL}, ledger.booking_no IS NOT NULL AS is_held
FROM listed LEFT JOIN ledger USING ({BOOKING_KEY_SQL}) WHERE booking_no <> ''
"""
