"""Reference SQL for the exact values that `tripledger.plans.estimates` approximates."""

from tripledger.plans.inputs_sql import DENIED, KEY_ACCOUNT, WITH_INPUTS

DISTINCT_BOOKINGS = f"""{WITH_INPUTS}
SELECT corporate, month_label, count(*) AS row_count,
       count(DISTINCT (branch_id, booking_no)) AS booking_count
FROM (SELECT *, unnest([strftime(file_month, '%b-%Y'), 'all']) AS month_label FROM listed)
WHERE booking_no <> '' GROUP BY ALL
"""

SORTED_LEAD_TIMES = f"""{WITH_INPUTS}
SELECT hub, run, list(hours ORDER BY hours) AS lead_hours
FROM (SELECT *, (epoch_us(cab_required_on) - epoch_us(booking_on)) / 3.6e9 AS hours FROM portal)
WHERE hours IS NOT NULL GROUP BY ALL
"""

HEAVY_CORPORATES = f"""{WITH_INPUTS},
counts AS (
    SELECT corporate, count(*) AS row_estimate, CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
    FROM clean_rows WHERE corporate <> '' GROUP BY corporate)
SELECT *, CASE WHEN {DENIED} THEN 'denied' WHEN {KEY_ACCOUNT} THEN 'key_account' ELSE 'none' END
       AS rule_name
FROM counts WHERE row_estimate * 200 >= total_rows
"""
