"""Reference SQL for the queries in `tripledger.plans.billing`, using their default parameters."""

from tripledger.plans.inputs_sql import (
    ALLOWED,
    BTC,
    CANCELLED,
    ELIGIBLE,
    WITH_INPUTS,
    fiscal_year_of,
    month_of,
)

_COUNTS = f"""
count(*) AS booking_count, count(*) FILTER (WHERE {BTC}) AS btc_count,
count(*) FILTER (WHERE NOT {BTC}) AS non_btc_count, count(DISTINCT branch_id) AS branch_count"""

# All pairs (a, b) connected by a path in `links`. Every node must have a self-loop.
_WITH_TRANSITIVE_CLOSURE = """
WITH RECURSIVE reached(a, b) AS (
    SELECT a, b FROM links
    UNION SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b)
SELECT * FROM reached"""

PAYMENT_MODE_OUTLIERS = f"""{WITH_INPUTS},
classed AS (
    SELECT *, CASE WHEN {BTC} THEN 'btc' ELSE 'non_btc' END AS payment_class,
           count(*) OVER (PARTITION BY corporate) AS corporate_bookings,
           count(*) OVER (PARTITION BY corporate, {BTC}) AS class_bookings
    FROM portal WHERE {ELIGIBLE} AND corporate <> '')
SELECT booking_id, branch_id, booking_no, corporate, payment_mode, payment_class,
       corporate_bookings, class_bookings / corporate_bookings AS class_share
FROM classed WHERE corporate_bookings >= 20 AND class_bookings * 5 <= corporate_bookings
"""

FISCAL_PAYMENT_ROLLUP = f"""{WITH_INPUTS},
live AS (
    SELECT *, {fiscal_year_of("cab_required_on")} AS fiscal_year,
           strftime(cab_required_on, '%b-%Y') AS month_label
    FROM portal WHERE {ELIGIBLE} AND cab_required_on IS NOT NULL)
SELECT 'corporate' AS grain, fiscal_year, month_label, corporate, {_COUNTS} FROM live GROUP BY ALL
UNION ALL SELECT 'month', fiscal_year, month_label, '', {_COUNTS} FROM live GROUP BY ALL
UNION ALL SELECT 'year', fiscal_year, '', '', {_COUNTS} FROM live GROUP BY ALL
"""

AGENT_SCORECARD = f"""{WITH_INPUTS},
months AS (
    SELECT booking_by, {month_of("booking_on")} AS entry_month, {ALLOWED} AS allowed,
           count(*) AS booking_count, count(*) FILTER (WHERE {CANCELLED}) AS cancelled_count,
           count(*) FILTER (WHERE '' IN (booking_no, payment_mode, cost_code)) AS incomplete_count,
           count(*) FILTER (WHERE booking_on > cab_required_on) AS late_count
    FROM portal WHERE booking_on IS NOT NULL GROUP BY booking_by, entry_month)
SELECT now.*, now.incomplete_count / now.booking_count AS incomplete_share,
       coalesce(earlier.booking_count, 0) AS previous_count
FROM months AS now LEFT JOIN months AS earlier
  ON earlier.booking_by = now.booking_by
 AND earlier.entry_month + INTERVAL 1 MONTH = now.entry_month
"""

TOP_CORPORATES_PER_HUB = f"""{WITH_INPUTS},
counts AS (
    SELECT hub, {month_of("cab_required_on")} AS pickup_month, corporate, count(*) AS booking_count
    FROM portal WHERE NOT {CANCELLED} AND corporate <> '' AND cab_required_on IS NOT NULL
    GROUP BY ALL)
SELECT hub, pickup_month,
       CAST(row_number() OVER (
           PARTITION BY hub, pickup_month ORDER BY booking_count DESC, corporate) AS INTEGER)
           AS place,
       corporate, booking_count,
       booking_count / sum(booking_count) OVER (PARTITION BY hub, pickup_month) AS hub_share
FROM counts QUALIFY place <= 5
"""

DOUBLE_BOOKINGS = f"""{WITH_INPUTS},
live AS (
    SELECT *, lower(traveller) AS person, epoch_us(cab_required_on) AS micros
    FROM portal WHERE NOT {CANCELLED} AND corporate <> '' AND traveller <> '')
SELECT a.booking_id AS first_booking_id, b.booking_id AS second_booking_id, corporate,
       abs(a.micros - b.micros) // 1000000 AS gap_seconds
FROM live AS a JOIN live AS b USING (corporate, person)
WHERE a.booking_id < b.booking_id AND abs(a.micros - b.micros) <= 3600000000
  AND NOT (a.booking_no = b.booking_no AND a.booking_no <> '')
"""

TRAVELLER_IDENTITY_GROUPS = f"""{WITH_INPUTS},
dialled AS (SELECT *, regexp_replace(mobile, '[^0-9]', '', 'g') AS digits FROM portal),
contacts AS (
    SELECT * FROM (
        SELECT booking_id, traveller, digits AS contact FROM dialled
        WHERE length(digits) >= 10 AND replace(digits, digits[1], '') <> ''
        UNION ALL SELECT booking_id, traveller, lower(email) FROM portal WHERE contains(email, '@'))
    QUALIFY count(DISTINCT nullif(lower(traveller), '')) OVER (PARTITION BY contact) <= 5),
links AS (
    SELECT x.booking_id AS a, y.booking_id AS b
    FROM contacts AS x JOIN contacts AS y USING (contact)
    UNION SELECT booking_id, booking_id FROM portal)
SELECT a AS booking_id, min(b) AS group_id, count(*) AS group_size FROM ({_WITH_TRANSITIVE_CLOSURE}) GROUP BY a
"""

CORPORATE_NAME_CLUSTERS = f"""{WITH_INPUTS},
clients AS (
    SELECT corporate, lower(regexp_replace(corporate, '[^A-Za-z0-9]', '', 'g')) AS folded,
           count(*) AS booking_count
    FROM portal WHERE corporate <> '' GROUP BY ALL),
links AS (
    SELECT x.corporate AS a, y.corporate AS b FROM clients AS x JOIN clients AS y
      ON length(x.folded) BETWEEN length(y.folded) - 1 AND length(y.folded) + 1
    WHERE x.folded <> '' AND y.folded <> '' AND levenshtein(x.folded, y.folded) <= 1
    UNION SELECT corporate, corporate FROM clients),
clusters AS (
    SELECT a AS corporate, first(b ORDER BY booking_count DESC, b) AS proposed_name,
           count(*) AS cluster_size
    FROM ({_WITH_TRANSITIVE_CLOSURE}) JOIN clients ON corporate = b GROUP BY a)
SELECT corporate, booking_count, proposed_name, cluster_size
FROM clients JOIN clusters USING (corporate)
"""
