"""Reference SQL (DuckDB dialect) for checks, loads and service-level jobs, used to test them.

Where a job counts in a clever way, its SQL counts the plain way: day by day, or limit by limit.
"""

from sluice.functions.text import SURROGATE_KEY_NULL
from sluice.plans.ingest_sql import HOLIDAYS_CTE
from sluice.plans.warehouse_sql import ENRICHED_CTE, FACT_CTE, STAGED_CTE

QUARANTINE_REQUESTS_SQL = "WITH " + STAGED_CTE + """,
kept AS (SELECT * FROM ranked WHERE rn = 1)
SELECT request_id, 'not_null__stg_service_requests__submitted_at' AS test_name, r_submitted_at AS failed_value
FROM kept WHERE submitted_at IS NULL
UNION ALL SELECT request_id, 'accepted_values__stg_service_requests__priority', priority
FROM kept WHERE priority NOT IN ('Low', 'Medium', 'High')
UNION ALL SELECT request_id, 'accepted_values__stg_service_requests__status', status
FROM kept WHERE status NOT IN ('Resolved', 'Open', 'Reopened')
""" + "".join(f"""UNION ALL SELECT request_id, 'relationships__stg_service_requests__{key}', CAST({key} AS VARCHAR)
FROM kept WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {dim} WHERE {key} IS NOT NULL)
""" for key, dim in [("service_id", "services"), ("channel_id", "channels"), ("district_id", "districts"),
                     ("department_id", "departments")])


def _threshold_check(name: str, where: str, fails: str, warn: str, error: str) -> str:
    return f"""SELECT '{name}' AS check_name, tested, failures,
       CASE WHEN {error} THEN 'error' WHEN {warn} THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT count(*) AS tested, count(CASE WHEN {fails} THEN 1 END) AS failures FROM fact WHERE {where})"""


CHECKS_WITH_THRESHOLDS_SQL = "WITH " + FACT_CTE + "\n" + "\nUNION ALL ".join([
    _threshold_check("submitted_at_known", "true", "submitted_at IS NULL", "failures > 0", "failures > 1000"),
    _threshold_check("resolved_has_time", "status = 'Resolved'", "resolved_at IS NULL", "failures > 0", "failures > 0"),
    _threshold_check("closed_hours_valid", "is_open = 0", "has_invalid_duration", "failures > 100", "failures > 10000"),
    _threshold_check("recent_service_known", "submitted_at >= DATE '2025-10-01'",
                     "service_id NOT IN (SELECT service_id FROM services)", "failures > 0", "failures > 100"),
    _threshold_check("retired_service_seen", "submitted_at < DATE '2025-10-01'",
                     "service_id NOT IN (SELECT service_id FROM services)", "false", "failures < 1"),
])

WORKING_TIME_SLA_SQL = "WITH " + ENRICHED_CTE + "," + HOLIDAYS_CTE + """,
resolved AS (SELECT * FROM enriched WHERE (status IS NULL OR status <> 'Open') AND resolved_at >= submitted_at),
days AS (SELECT request_id, unnest(generate_series(date_trunc('day', submitted_at), resolved_at, INTERVAL 1 DAY)) AS day
         FROM resolved),
working AS (
    SELECT request_id, sum(epoch(least(resolved_at, day + INTERVAL 1 DAY)) - epoch(greatest(submitted_at, day))) AS seconds
    FROM resolved JOIN days USING (request_id)
    WHERE isodow(day) < 6 AND CAST(day AS DATE) NOT IN (SELECT date FROM holidays WHERE date IS NOT NULL)
    GROUP BY request_id),
timed AS (
    SELECT request_id, epoch(resolved_at) - epoch(submitted_at) AS elapsed, coalesce(seconds, 0) AS worked,
           target_resolution_hours * 3600 AS target
    FROM resolved LEFT JOIN working USING (request_id))
SELECT request_id, elapsed / 3600 AS elapsed_hours, worked / 3600 AS working_hours,
       CAST(elapsed <= target AS INTEGER) AS met_elapsed, CAST(worked <= target AS INTEGER) AS met_working
FROM timed
"""

OPEN_WORKLOAD_BY_DAY_SQL = "WITH " + STAGED_CTE + """,
requests AS (
    SELECT department_id, CAST(submitted_at AS DATE) AS opened_on,
           CAST(CASE WHEN resolved_at < submitted_at THEN submitted_at ELSE resolved_at END AS DATE) AS closed_on
    FROM staged WHERE submitted_at IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(opened_on), max(opened_on), INTERVAL 1 DAY)) AS DATE) AS day FROM requests)
SELECT department_id, department_name, day,
       (SELECT count(*) FROM requests r WHERE r.department_id = d.department_id AND opened_on = day) AS opened,
       (SELECT count(*) FROM requests r WHERE r.department_id = d.department_id AND closed_on = day) AS closed,
       (SELECT count(*) FROM requests r WHERE r.department_id = d.department_id AND opened_on <= day
                                          AND (closed_on IS NULL OR closed_on > day)) AS outstanding
FROM departments d, days
"""

RESOLUTION_REACH_BY_SERVICE_SQL = "WITH " + FACT_CTE + """,
counted AS (SELECT service_id, district_id, CASE WHEN is_open = 0 THEN resolution_hours END AS hours FROM fact)
SELECT service_id, """ + ", ".join(
    [f"count(CASE WHEN hours <= {limit} THEN 1 END) AS requests_{limit}h" for limit in (24, 72, 168, 720)]
    + [f"count(DISTINCT CASE WHEN hours <= {limit} THEN district_id END) AS districts_{limit}h"
       for limit in (24, 72, 168, 720)]) + "\nFROM counted GROUP BY service_id"


def _key(null_text: str) -> str:
    return "md5(" + " || '-' || ".join(
        f"coalesce({c}, '{null_text}')" for c in ("service_id", "district_id", "citizen_age_band")) + ")"


SURROGATE_KEY_MIGRATION_SQL = f"""
WITH combinations AS (
    SELECT service_id, district_id, citizen_age_band, {_key("")} AS legacy_key, {_key(SURROGATE_KEY_NULL)} AS current_key,
           count(*) AS landed_rows
    FROM service_requests GROUP BY ALL)
SELECT *, legacy_key IN (SELECT legacy_key FROM combinations GROUP BY 1 HAVING count(*) > 1) AS is_ambiguous
FROM combinations
"""
