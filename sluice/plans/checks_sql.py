"""Reference SQL (DuckDB dialect) for the data-quality jobs, used to test them."""

from sluice.plans.warehouse_sql import (BACKLOG_MART_CTE, ENRICHED_CTE, FACT_CTE, RAW_COLUMNS,
                                        SLA_MART_CTE, STAGED_CTE, _parse_iso, _parse_mixed,
                                        exact_round)

ORPHAN_REQUESTS_SQL = "WITH " + STAGED_CTE + """
SELECT request_id, 'service_id' AS key_column, service_id AS key_value FROM staged
WHERE service_id IS NOT NULL AND service_id NOT IN (SELECT service_id FROM services WHERE service_id IS NOT NULL)
UNION ALL
SELECT request_id, 'channel_id', channel_id FROM staged
WHERE channel_id IS NOT NULL AND channel_id NOT IN (SELECT channel_id FROM channels WHERE channel_id IS NOT NULL)
UNION ALL
SELECT request_id, 'district_id', district_id FROM staged
WHERE district_id IS NOT NULL AND district_id NOT IN (SELECT district_id FROM districts WHERE district_id IS NOT NULL)
UNION ALL
SELECT request_id, 'department_id', department_id FROM staged
WHERE department_id IS NOT NULL
  AND department_id NOT IN (SELECT department_id FROM departments WHERE department_id IS NOT NULL)
"""

SOURCE_FRESHNESS_SQL = f"""
WITH newest AS (SELECT max({_parse_mixed('submitted_at')}) AS newest FROM service_requests)
SELECT newest,
       CAST(date_diff('second', newest, TIMESTAMP '2026-03-01 00:00:00') AS BIGINT) AS age_seconds,
       CASE WHEN date_diff('second', newest, TIMESTAMP '2026-03-01 00:00:00') > 90 * 86400 THEN 'error'
            WHEN date_diff('second', newest, TIMESTAMP '2026-03-01 00:00:00') > 30 * 86400 THEN 'warn'
            ELSE 'pass' END AS status
FROM newest
"""

DISTRICT_RECENCY_SQL = "WITH " + STAGED_CTE + """
SELECT district_id, max(submitted_at) AS newest FROM staged
WHERE submitted_at IS NOT NULL
GROUP BY district_id
HAVING max(submitted_at) < TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 7 DAY
"""

BACKLOG_MONTHS_SEQUENTIAL_SQL = "WITH " + BACKLOG_MART_CTE + """,
seq AS (
    SELECT department_id, month_start,
           lag(month_start) OVER (PARTITION BY department_id ORDER BY month_start) AS previous_month_start
    FROM backlog_mart
)
SELECT department_id, month_start, previous_month_start FROM seq
WHERE previous_month_start IS NOT NULL
  AND month_start <> CAST(previous_month_start + INTERVAL 1 MONTH AS DATE)
"""

SATISFACTION_NULL_SHARE_SQL = "WITH " + FACT_CTE + """
SELECT service_id, CAST(count(satisfaction_score) AS DOUBLE) / count(*) AS non_null_share
FROM fact GROUP BY service_id
HAVING CAST(count(satisfaction_score) AS DOUBLE) / count(*) < 0.5
    OR CAST(count(satisfaction_score) AS DOUBLE) / count(*) > 1
"""

LANDING_VS_FACT_COUNTS_SQL = "WITH " + FACT_CTE + f""",
landing AS (
    SELECT CAST(date_trunc('month', {_parse_mixed('submitted_at')}) AS DATE) AS month_start, count(*) AS n
    FROM service_requests GROUP BY 1
),
fact_counts AS (SELECT submitted_month_start AS month_start, count(*) AS n FROM fact GROUP BY 1)
SELECT coalesce(l.month_start, f.month_start) AS month_start,
       CAST(coalesce(l.n, 0) AS BIGINT) AS landing_rows,
       CAST(coalesce(f.n, 0) AS BIGINT) AS fact_rows,
       CAST(coalesce(l.n, 0) - coalesce(f.n, 0) AS BIGINT) AS difference,
       (l.n IS NULL OR f.n IS NULL) AS one_side_only
FROM landing l FULL OUTER JOIN fact_counts f ON l.month_start IS NOT DISTINCT FROM f.month_start
"""

POSSIBLE_DOUBLE_REPORTS_SQL = "WITH " + FACT_CTE + """
SELECT service_id, district_id, submitted_at, CAST(count(*) AS BIGINT) AS requests
FROM fact GROUP BY service_id, district_id, submitted_at HAVING count(*) > 1
"""

PRIORITY_NOT_CONSTANT_SQL = "WITH " + FACT_CTE + """
SELECT service_id, min(priority) AS priority FROM fact
GROUP BY service_id HAVING count(DISTINCT priority) = 1
"""

BLANK_RAW_TEXT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE trim({c}) = '') AS BIGINT) AS blank_values, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_values FROM service_requests"
    for c in RAW_COLUMNS)

RAW_HOURS_RANGE_SQL = """
SELECT TRY_CAST(request_id AS BIGINT) AS request_id, TRY_CAST(resolution_hours AS DECIMAL(18,1)) AS resolution_hours
FROM service_requests
WHERE TRY_CAST(resolution_hours AS DECIMAL(18,1)) <= 0 OR TRY_CAST(resolution_hours AS DECIMAL(18,1)) > 8760
"""

SERVICE_CARDINALITY_SQL = "WITH " + FACT_CTE + """,
landing AS (SELECT TRY_CAST(service_id AS BIGINT) AS service_id, CAST(count(*) AS BIGINT) AS requests
            FROM service_requests GROUP BY 1),
fact_counts AS (SELECT service_id, CAST(count(*) AS BIGINT) AS requests FROM fact GROUP BY 1),
a AS (SELECT * FROM landing EXCEPT SELECT * FROM fact_counts),
b AS (SELECT * FROM fact_counts EXCEPT SELECT * FROM landing)
SELECT 'landing' AS side, service_id, requests FROM a
UNION ALL SELECT 'fact', service_id, requests FROM b
"""

JUDGED_HAVE_TARGET_SQL = "WITH " + FACT_CTE + """
SELECT request_id, service_id FROM fact
WHERE sla_met IS NOT NULL AND service_id IS NOT NULL
  AND service_id NOT IN (SELECT service_id FROM services WHERE target_resolution_hours IS NOT NULL
                         AND service_id IS NOT NULL)
"""

DISTRICT_HAS_SCORES_SQL = "WITH " + FACT_CTE + """
SELECT district_id, CAST(count(*) AS BIGINT) AS requests FROM fact
GROUP BY district_id HAVING count(satisfaction_score) = 0
"""

BAND_AGREES_WITH_LABEL_SQL = "WITH " + FACT_CTE + """
SELECT request_id, resolution_band, target_resolution_hours FROM fact
WHERE sla_met = 1 AND resolution_band = 'Slow'
"""

FORBIDDEN_PRIORITY_CODES_SQL = """
SELECT trim(priority) AS priority, CAST(count(*) AS BIGINT) AS rows FROM service_requests
WHERE trim(priority) IN ('1', '2', '3') GROUP BY 1
"""

PROFILE_NOTEBOOK_CTE = f"""
nb_distinct AS (SELECT DISTINCT {", ".join(RAW_COLUMNS)} FROM service_requests),
nb_typed AS (
    SELECT TRY_CAST(request_id AS BIGINT) AS request_id,
           {_parse_mixed('submitted_at')} AS submitted_at_p,
           TRY_CAST(service_id AS BIGINT) AS service_id,
           TRY_CAST(channel_id AS BIGINT) AS channel_id,
           TRY_CAST(district_id AS BIGINT) AS district_id,
           TRY_CAST(department_id AS BIGINT) AS department_id,
           CASE WHEN regexp_replace(priority, '^\\s+|\\s+$', '', 'g') = '2' THEN 'Medium'
                WHEN priority IS NULL THEN NULL
                ELSE upper(substr(regexp_replace(priority, '^\\s+|\\s+$', '', 'g'), 1, 1))
                     || lower(substr(regexp_replace(priority, '^\\s+|\\s+$', '', 'g'), 2)) END AS priority,
           status,
           {_parse_iso('resolved_at')} AS resolved_at_p,
           CASE WHEN TRY_CAST(resolution_hours AS DOUBLE) >= 0 AND TRY_CAST(resolution_hours AS DOUBLE) <= 8760
                THEN TRY_CAST(resolution_hours AS DOUBLE) END AS resolution_hours,
           TRY_CAST(NULLIF(satisfaction_score, '') AS DOUBLE) AS satisfaction_score,
           CASE WHEN citizen_age_band IS NULL OR citizen_age_band IN ('', 'Unknown') THEN 'Unknown'
                ELSE citizen_age_band END AS citizen_age_band
    FROM nb_distinct
),
notebook AS (
    SELECT t.request_id, t.submitted_at_p AS submitted_at, t.service_id, t.channel_id, t.district_id,
           t.department_id, t.priority, t.status,
           CASE WHEN t.resolved_at_p < t.submitted_at_p THEN NULL ELSE t.resolved_at_p END AS resolved_at,
           t.resolution_hours, t.satisfaction_score, t.citizen_age_band, s.target_resolution_hours,
           CASE WHEN t.status IN ('Resolved', 'Reopened') AND t.resolution_hours IS NOT NULL
                THEN CASE WHEN t.resolution_hours <= s.target_resolution_hours THEN 1 ELSE 0 END END AS sla_met
    FROM nb_typed t LEFT JOIN services s ON t.service_id = s.service_id
)"""

CLEAN_REQUESTS_NOTEBOOK_SQL = "WITH " + PROFILE_NOTEBOOK_CTE + "\nSELECT * FROM notebook"

_PROFILE_COLS = "request_id, submitted_at, resolved_at, priority, status, resolution_hours, citizen_age_band, sla_met"

COMPARE_CLEANING_PROFILES_SQL = "WITH " + ENRICHED_CTE + "," + PROFILE_NOTEBOOK_CTE + f""",
a AS (SELECT request_id, submitted_at, resolved_at, priority, status, CAST(resolution_hours AS DOUBLE) AS resolution_hours,
             citizen_age_band, sla_met FROM enriched),
b AS (SELECT {_PROFILE_COLS} FROM notebook)
SELECT 'a_minus_b' AS side, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'b_minus_a' AS side, * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""

PROFILES_MART_EQUALITY_SQL = "WITH " + SLA_MART_CTE + "," + PROFILE_NOTEBOOK_CTE + f""",
nb_mart AS (
    SELECT CAST(date_trunc('month', n.submitted_at) AS DATE) AS month_start, n.service_id,
           CAST(count(*) AS BIGINT) AS requests, CAST(count(n.sla_met) AS BIGINT) AS requests_judged,
           CAST(sum(n.sla_met) AS BIGINT) AS requests_within_sla,
           {exact_round('sum(n.sla_met)', 'count(n.sla_met)', 4, 10)} AS sla_met_rate
    FROM notebook n LEFT JOIN services s ON n.service_id = s.service_id
    GROUP BY 1, n.service_id, s.service_name, s.category
),
a AS (SELECT month_start, service_id, requests, requests_judged, requests_within_sla,
             CAST(round(sla_met_rate, 2) AS DECIMAL(10,2)) AS sla_met_rate FROM sla_mart),
b AS (SELECT month_start, service_id, requests, requests_judged, requests_within_sla,
             CAST(round(sla_met_rate, 2) AS DECIMAL(10,2)) AS sla_met_rate FROM nb_mart)
SELECT 'a_minus_b' AS side, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'b_minus_a' AS side, * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""
