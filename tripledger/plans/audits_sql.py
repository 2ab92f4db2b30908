"""Reference SQL for the queries in `tripledger.plans.audits`, using their default parameters."""

from tripledger.plans.inputs_sql import (
    ALL_CELLS,
    BOOKING_KEY_SQL,
    BTC,
    CANCELLED,
    DENIED,
    ELIGIBLE,
    ROUTED,
    WITH_INPUTS,
    clean_text_sql,
    month_of,
)
from tripledger.plans.ledgers_sql import LEDGER_MERGE
from tripledger.schemas import CELLS

_WITH_RULE_USAGE = f"""{WITH_INPUTS},
entries AS (
    SELECT list_name, entry, count(*) AS copies
    FROM (SELECT 'denied_corporates' AS list_name, corporate AS entry FROM denied_corporates
          UNION ALL SELECT 'key_accounts', corporate FROM key_accounts
          UNION ALL SELECT 'allowed_agents', booking_by FROM allowed_agents)
    GROUP BY ALL),
spellings AS (
    SELECT snapshot_id, status,
           unnest(['denied_corporates', 'key_accounts', 'allowed_agents']) AS list_name,
           unnest([corporate, corporate, booking_by]) AS entry
    FROM clean_rows)"""

FILTER_FUNNEL = f"""{WITH_INPUTS},
stages AS (
    SELECT snapshot_id, branch_id, file_month, count(row_no) AS loaded,
           count(*) FILTER (WHERE NOT {CANCELLED}) AS after_status,
           count(*) FILTER (WHERE {ELIGIBLE}) AS after_corporate, count(is_new) AS after_ledger
    FROM snapshot_files LEFT JOIN clean_rows USING (snapshot_id)
    LEFT JOIN (SELECT snapshot_id, row_no, true AS is_new FROM new_rows) USING (snapshot_id, row_no)
    GROUP BY snapshot_id, branch_id, file_month)
SELECT *, loaded - after_status AS removed_status,
       after_status - after_corporate AS removed_corporate,
       after_corporate - after_ledger AS removed_seen
FROM stages
"""

ROW_OUTCOMES = f"""{WITH_INPUTS},
reported AS (
    SELECT snapshot_id, row_no,
           coalesce(string_agg(route, '+' ORDER BY route <> 'key_account'), 'unrouted') AS routes
    FROM new_rows LEFT JOIN routed USING (snapshot_id, row_no) GROUP BY ALL),
first_seen AS (
    SELECT DISTINCT {BOOKING_KEY_SQL}, snapshot_id AS first_id FROM new_rows WHERE booking_no <> ''),
judged AS (
    SELECT *, CASE WHEN {CANCELLED} THEN 'drop_status' WHEN {DENIED} THEN 'drop_corporate'
                   ELSE coalesce(routes, 'drop_seen') END AS outcome
    FROM listed LEFT JOIN reported USING (snapshot_id, row_no))
SELECT snapshot_id, row_no, booking_no, outcome,
       CASE WHEN outcome = 'drop_seen' THEN first_id END AS seen_in
FROM judged LEFT JOIN first_seen USING ({BOOKING_KEY_SQL})
"""

DUPLICATE_BOOKING_NUMBERS = f"""{WITH_INPUTS}
SELECT snapshot_id, booking_no, count(*) AS row_count,
       count(DISTINCT [{ALL_CELLS}]) AS version_count,
       min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM new_rows WHERE booking_no <> '' GROUP BY snapshot_id, booking_no HAVING count(*) > 1
"""

BLANK_NUMBER_REPEATS = f"""{WITH_INPUTS}
SELECT branch_id, file_month, corporate, traveller, cab_required_on,
       count(DISTINCT snapshot_id) AS snapshot_count, count(*) AS row_count,
       min(snapshot_id) AS first_snapshot_id, max(snapshot_id) AS last_snapshot_id
FROM eligible WHERE booking_no = '' GROUP BY ALL HAVING snapshot_count > 1
"""

CANCELLED_AFTER_REPORT = f"""{WITH_INPUTS},
reported AS (SELECT DISTINCT {BOOKING_KEY_SQL}, snapshot_id, run_date FROM routed WHERE booking_no <> ''),
cancelled AS (
    SELECT {BOOKING_KEY_SQL}, snapshot_id, run_date FROM listed GROUP BY ALL HAVING bool_and({CANCELLED})),
found AS (
    SELECT {BOOKING_KEY_SQL}, r.snapshot_id AS reported_snapshot_id, c.snapshot_id AS cancelled_snapshot_id,
           CAST(c.run_date - r.run_date AS INTEGER) AS days_later
    FROM reported AS r JOIN cancelled AS c USING ({BOOKING_KEY_SQL}) WHERE c.snapshot_id > r.snapshot_id
    QUALIFY row_number() OVER (PARTITION BY {BOOKING_KEY_SQL} ORDER BY c.snapshot_id) = 1)
SELECT *, EXISTS (
    SELECT 1 FROM listed AS l
    WHERE l.branch_id = f.branch_id AND l.file_month = f.file_month AND l.booking_no = f.booking_no
      AND snapshot_id > cancelled_snapshot_id AND NOT {CANCELLED}) AS reinstated
FROM found AS f
"""

SUPPRESSED_BOOKINGS = f"""{WITH_INPUTS},
unreported AS (
    SELECT DISTINCT {BOOKING_KEY_SQL}, snapshot_id AS stored_snapshot_id
    FROM new_rows ANTI JOIN routed USING ({BOOKING_KEY_SQL}) WHERE booking_no <> '')
SELECT {BOOKING_KEY_SQL}, stored_snapshot_id, snapshot_id AS corrected_snapshot_id, corporate, booking_by
FROM unreported JOIN eligible USING ({BOOKING_KEY_SQL}) WHERE snapshot_id > stored_snapshot_id AND {ROUTED}
QUALIFY row_number() OVER (PARTITION BY {BOOKING_KEY_SQL} ORDER BY snapshot_id, row_no) = 1
"""

CROSS_MONTH_REPEATS = f"""{WITH_INPUTS}
SELECT branch_id, booking_no, count(*) AS month_count,
       min(file_month) AS first_month, max(file_month) AS last_month
FROM (SELECT {BOOKING_KEY_SQL} FROM ledger UNION SELECT {BOOKING_KEY_SQL} FROM eligible)
WHERE booking_no <> '' GROUP BY ALL HAVING month_count > 1
"""

MISSED_BOOKINGS = f"""{WITH_INPUTS},
closed AS (
    SELECT branch_id, s.file_month
    FROM snapshot_files AS s JOIN snapshot_files AS later USING (branch_id)
    WHERE later.run_date > last_day(s.file_month)),
live AS (
    SELECT *, {month_of("cab_required_on")} AS file_month
    FROM portal WHERE {ELIGIBLE} AND booking_no <> '')
SELECT booking_id, {BOOKING_KEY_SQL}, corporate, coalesce(reason, 'never_fetched') AS reason
FROM live SEMI JOIN closed USING (branch_id, file_month)
ANTI JOIN ledger USING ({BOOKING_KEY_SQL}) ANTI JOIN eligible USING ({BOOKING_KEY_SQL})
LEFT JOIN (SELECT DISTINCT {BOOKING_KEY_SQL}, 'filtered_out' AS reason FROM listed) USING ({BOOKING_KEY_SQL})
"""

LEDGER_ORPHANS = f"""{WITH_INPUTS},
pickups AS (SELECT *, {month_of("cab_required_on")} AS pickup_month FROM portal)
SELECT {BOOKING_KEY_SQL}, added_by,
       CASE WHEN count(booking_id) = 0 THEN 'vanished'
            WHEN count(pickup_month) = 0 THEN 'undated' ELSE 'moved' END AS fate,
       max(pickup_month) AS portal_month
FROM ({LEDGER_MERGE}) LEFT JOIN pickups USING (branch_id, booking_no)
GROUP BY {BOOKING_KEY_SQL}, added_by HAVING count(*) FILTER (WHERE pickup_month = file_month) = 0
"""

REPORT_LAG = f"""{WITH_INPUTS},
parsed AS (
    SELECT *, try_strptime(booking_on, ['%Y-%m-%d %H:%M:%S', '%d/%m/%Y %H:%M']) AS entered
    FROM new_rows WHERE booking_no <> ''),
lags AS (
    SELECT *, CASE WHEN booking_on IN (strftime(entered, '%Y-%m-%d %H:%M:%S'),
                                       strftime(entered, '%d/%m/%Y %H:%M'))
                   THEN run_date - CAST(entered AS DATE) END AS days
    FROM parsed)
SELECT file_month, hub, count(*) AS row_count, count(*) - count(days) AS unparsed_rows,
       avg(days) AS mean_days, median(days) AS median_days, CAST(max(days) AS INTEGER) AS max_days
FROM lags GROUP BY ALL
"""

CELL_QUALITY_PROFILE = f"""
WITH cells AS (
    SELECT file_month, unnest({list(CELLS)}) AS column_name, unnest([{ALL_CELLS}]) AS raw
    FROM booking_rows JOIN snapshot_files USING (snapshot_id))
SELECT file_month, column_name, count(*) AS row_count, count(*) - count(raw) AS null_rows,
       count(raw) FILTER (WHERE stripped = '') AS blank_rows,
       count(*) FILTER (WHERE length(stripped) BETWEEN 1 AND length(raw) - 1) AS padded_rows,
       count(DISTINCT nullif(stripped, '')) AS distinct_values,
       CAST(max(length(stripped)) AS INTEGER) AS max_length
FROM (SELECT *, {clean_text_sql("raw")} AS stripped FROM cells) GROUP BY ALL
"""

RULE_LIST_AUDIT = f"""{_WITH_RULE_USAGE}
SELECT list_name, entry, copies, count(snapshot_id) AS matched_rows,
       count(*) FILTER (WHERE NOT {CANCELLED}) AS live_rows, max(snapshot_id) AS last_snapshot_id,
       list_name <> 'allowed_agents' AND entry IN (
           SELECT corporate FROM denied_corporates INTERSECT SELECT corporate FROM key_accounts)
           AS conflicting
FROM entries LEFT JOIN spellings USING (list_name, entry) GROUP BY list_name, entry, copies
"""

RULE_NEAR_MISSES = f"""{_WITH_RULE_USAGE},
unlisted AS (
    SELECT list_name, entry AS spelling, count(*) AS row_count
    FROM spellings ANTI JOIN entries USING (list_name, entry) GROUP BY ALL),
pairs AS (
    SELECT *, lower(regexp_replace(entry, '[^A-Za-z0-9]', '', 'g')) AS folded_entry,
           lower(regexp_replace(spelling, '[^A-Za-z0-9]', '', 'g')) AS folded_spelling
    FROM entries JOIN unlisted USING (list_name))
SELECT list_name, entry, spelling,
       CAST(levenshtein(folded_entry, folded_spelling) AS INTEGER) AS distance, row_count
FROM pairs WHERE folded_entry <> '' AND folded_spelling <> '' AND distance <= 2
"""

_REPORTED = f"{WITH_INPUTS} SELECT branch_id, file_month, route, snapshot_id, row_no FROM routed"
_GAINED_AND_LOST = """
SELECT branch_id, file_month, route, count(*) - count(actual.row_no) AS rows_gained,
       count(*) - count(proposed.row_no) AS rows_lost
FROM actual FULL JOIN proposed USING (branch_id, file_month, route, snapshot_id, row_no)
GROUP BY ALL HAVING rows_gained + rows_lost > 0"""

# Inside `proposed`, CTEs holding the extended rule lists shadow the tables of the same names.
RULE_CHANGE_IMPACT = f"""
WITH extended AS MATERIALIZED (
    SELECT list_name, spelling AS entry FROM ({RULE_NEAR_MISSES})
    UNION ({_WITH_RULE_USAGE} SELECT list_name, entry FROM entries)),
actual AS ({_REPORTED}),
proposed AS (
    WITH denied_corporates(corporate) AS (
             SELECT entry FROM extended WHERE list_name = 'denied_corporates'),
         key_accounts(corporate) AS (SELECT entry FROM extended WHERE list_name = 'key_accounts'),
         allowed_agents(booking_by) AS (
             SELECT entry FROM extended WHERE list_name = 'allowed_agents')
    SELECT * FROM ({_REPORTED}))
{_GAINED_AND_LOST}
"""

PROPOSED_RULE_IMPACT = f"""{WITH_INPUTS},
actual AS (SELECT branch_id, file_month, route, snapshot_id, row_no FROM routed),
lists AS (
    SELECT snapshot_id, coalesce(list(list_name || '=' || entry), []) AS holding
    FROM snapshot_files LEFT JOIN proposed_rules
      ON run_date BETWEEN coalesce(valid_from, run_date) AND coalesce(valid_to, run_date)
    GROUP BY snapshot_id),
new_under_lists AS (
    SELECT * FROM listed JOIN lists USING (snapshot_id) ANTI JOIN ledger USING ({BOOKING_KEY_SQL})
    WHERE NOT {CANCELLED} AND NOT list_contains(holding, 'denied_corporates=' || corporate)
    QUALIFY booking_no = '' OR snapshot_id = min(snapshot_id) OVER (PARTITION BY {BOOKING_KEY_SQL})),
proposed AS (
    SELECT *, 'key_account' AS route FROM new_under_lists
    WHERE list_contains(holding, 'key_accounts=' || corporate)
    UNION ALL SELECT *, if({BTC}, 'btc', 'non_btc') FROM new_under_lists
    WHERE list_contains(holding, 'allowed_agents=' || booking_by))
{_GAINED_AND_LOST}
"""
