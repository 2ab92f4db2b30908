"""SQL equivalents of the queries in `tripledger.plans.reports`."""

from tripledger.plans.inputs_sql import (
    ALL_CELLS,
    BOOKING_KEY_SQL,
    LABEL,
    ROUTED,
    WITH_INPUTS,
    parse_addresses_sql,
    clean_text_sql,
)

_LINE_NO = "row_number() OVER (PARTITION BY snapshot_id ORDER BY row_no) AS line_no"

_WITH_REPORTS = f"""{WITH_INPUTS},
reports AS (
    SELECT snapshot_id, branch_id, file_month, route, {LABEL} AS label,
           (SELECT count(*) FROM routed AS r
            WHERE r.snapshot_id = grid.snapshot_id AND r.route = grid.route) AS row_count
    FROM (SELECT *, unnest(['key_account', 'btc', 'non_btc']) AS route FROM snapshot_files) AS grid)
"""

UNSEEN_BOOKINGS = f"""{WITH_INPUTS}
SELECT snapshot_id, row_no, branch_id, file_month, {ALL_CELLS} FROM new_rows
"""

KEY_ACCOUNT_REPORT = f"""{WITH_INPUTS}
SELECT snapshot_id, {_LINE_NO}, booking_no, corporate, traveller, cab_required_on, mobile, email,
       payment_mode, status, hub, cost_code, '' AS correct_cost_code
FROM routed WHERE route = 'key_account'
"""

BTC_REPORT = f"""{WITH_INPUTS}
SELECT snapshot_id, {_LINE_NO}, {ALL_CELLS} FROM routed WHERE route = 'btc'
"""

NON_BTC_REPORT = f"""{WITH_INPUTS}
SELECT snapshot_id, {_LINE_NO}, {ALL_CELLS} FROM routed WHERE route = 'non_btc'
"""

UNROUTED_ROWS = f"""{WITH_INPUTS}
SELECT snapshot_id, row_no, {BOOKING_KEY_SQL}, corporate, booking_by, payment_mode
FROM new_rows WHERE NOT {ROUTED}
"""

ROUTE_COUNTS = f"""{_WITH_REPORTS}
SELECT snapshot_id, route, row_count FROM reports
UNION ALL
SELECT snapshot_id, 'unrouted', count(row_no)
FROM snapshot_files LEFT JOIN (SELECT * FROM new_rows WHERE NOT {ROUTED}) USING (snapshot_id)
GROUP BY snapshot_id
"""

EMPTY_REPORTS = f"""{_WITH_REPORTS}
SELECT snapshot_id, route, branch_id, file_month, label AS report_label
FROM reports WHERE row_count = 0
"""

# Omits `file_path`, which depends on the output directory.
REPORT_WORKBOOK_NAMES = f"""{_WITH_REPORTS}
SELECT snapshot_id, route,
       CASE route WHEN 'key_account' THEN 'Key_Account' WHEN 'btc' THEN 'BTC' ELSE 'Non_BTC' END
           || '_Report_' || label || '.xlsx' AS file_name,
       CASE route WHEN 'key_account' THEN 'Key Account Client'
                  WHEN 'btc' THEN 'All Corp BTC ' || label
                  ELSE 'All Corp Non BTC ' || label END AS sheet_name,
       row_count
FROM reports
"""

NOTIFICATION_OUTBOX = f"""{_WITH_REPORTS}
SELECT snapshot_id, route, row_count,
       CASE WHEN row_count = 0 AND send_if_empty IS NOT TRUE THEN 'skip_empty'
            WHEN len({parse_addresses_sql("to_raw")}) = 0 THEN 'skip_no_recipient'
            ELSE 'send' END AS decision,
       replace(coalesce(subject, ''), '{{date}}', label) AS subject
FROM reports LEFT JOIN route_settings USING (branch_id, route)
"""

MAIL_DELIVERY_STATUS = f"""
WITH judged AS (
    SELECT snapshot_id, route, branch_id,
           CASE WHEN count(attempt_no) = 0 THEN 'pending'
                WHEN bool_or(result = 'sent') THEN 'delivered'
                WHEN bool_or(result = 'auth_failed') THEN 'auth_failed'
                WHEN max(attempt_no) >= 3 THEN 'exhausted' ELSE 'retry' END AS state,
           coalesce(max(attempt_no), 0) AS attempts, max(attempted_at) AS last_at
    FROM ({NOTIFICATION_OUTBOX}) JOIN snapshot_files USING (snapshot_id)
    LEFT JOIN mail_attempts USING (snapshot_id, route)
    WHERE decision = 'send' GROUP BY snapshot_id, route, branch_id)
SELECT * EXCLUDE (last_at),
       CASE WHEN state = 'retry' THEN last_at + INTERVAL 10 SECOND END AS next_attempt_at
FROM judged
"""

# Omits the HTML body.
REPORT_MAIL_HEADERS = f"""
WITH mails AS (
    SELECT *, {LABEL} AS label, {parse_addresses_sql("to_raw")} AS to_list,
           {parse_addresses_sql("cc_raw")} AS cc_list, {parse_addresses_sql("bcc_raw")} AS bcc_list
    FROM snapshot_files JOIN route_settings USING (branch_id))
SELECT snapshot_id, route,
       {clean_text_sql("sender_name")} || ' <' || {clean_text_sql("sender_email")} || '>' AS from_header,
       array_to_string(to_list, ', ') AS to_header,
       nullif(array_to_string(cc_list, ', '), '') AS cc_header,
       array_to_string(to_list || cc_list || bcc_list, ', ') AS envelope,
       replace(coalesce(subject, ''), '{{date}}', label) AS subject,
       CASE route WHEN 'key_account' THEN 'Key Account' WHEN 'btc' THEN 'BTC' ELSE 'Non-BTC' END
           || ' Booking Report: ' || label AS title,
       CASE route WHEN 'key_account' THEN 'Cost Code' ELSE 'Payment Mode' END AS review_topic
FROM mails WHERE len(to_list) > 0
"""

RECIPIENT_LISTS = f"""
WITH raw_lists AS (
    SELECT branch_id, route, unnest(['to', 'cc', 'bcc']) AS list_name,
           unnest([to_raw, cc_raw, bcc_raw]) AS raw
    FROM route_settings),
lists AS (SELECT *, {parse_addresses_sql("raw")} AS items FROM raw_lists)
SELECT branch_id, route, list_name, CAST(generate_subscripts(items, 1) AS INTEGER) AS item_no,
       unnest(items) AS address
FROM lists
"""

MAIL_SETTINGS_AUDIT = f"""
WITH due AS (
    SELECT branch_id, unnest(['key_account', 'btc', 'non_btc']) AS route
    FROM (SELECT branch_id FROM route_settings UNION SELECT branch_id FROM snapshot_files)),
lists AS (
    SELECT branch_id, route, unnest(['to', 'cc', 'bcc']) AS list_name,
           string_split(unnest([to_raw, cc_raw, bcc_raw]), ',') AS parts
    FROM route_settings),
items AS (
    SELECT *, CAST(generate_subscripts(parts, 1) AS INTEGER) AS item_no, unnest(parts) AS part
    FROM lists)
SELECT branch_id, route,
       CASE WHEN contains(item, '***') THEN 'masked'
            WHEN NOT contains(item, '@') THEN 'not_an_address'
            WHEN contains(item, ';') THEN 'semicolon' END AS problem,
       list_name, item_no, item
FROM (SELECT *, {clean_text_sql("part")} AS item FROM items) WHERE item <> '' AND problem IS NOT NULL
UNION ALL
SELECT branch_id, route, if(settings.route IS NULL, 'no_settings', 'no_recipient'), NULL, NULL, NULL
FROM due LEFT JOIN route_settings AS settings USING (branch_id, route)
WHERE len({parse_addresses_sql("to_raw")}) = 0
"""

UNSENT_BOOKINGS = f"""{WITH_INPUTS}
SELECT snapshot_id, route, row_no, {BOOKING_KEY_SQL}, corporate
FROM routed LEFT JOIN route_settings USING (branch_id, route)
WHERE len({parse_addresses_sql("to_raw")}) = 0
"""
