"""Reference SQL (DuckDB dialect) for the warehouse models, used to test the Spark jobs.

Each query reads the landed tables as views named after them. The common
layers are written once as CTEs and composed, the way the models stack.
Rounding is done in integer arithmetic, as the Spark side does, so both
engines produce identical decimals.
"""

ISO_TS = r"'^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$'"
DMY_TS = r"'^\d{2}-[A-Za-z]{3}-\d{4} \d{2}:\d{2}$'"


def _parse_iso(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, {ISO_TS}) THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END"


def _parse_mixed(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, {ISO_TS}) THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') "
            f"WHEN regexp_matches({col}, {DMY_TS}) THEN try_strptime({col}, '%d-%b-%Y %H:%M') END")


RAW_COLUMNS = ["request_id", "submitted_at", "service_id", "channel_id", "district_id",
               "department_id", "priority", "status", "resolved_at", "resolution_hours",
               "satisfaction_score", "citizen_age_band"]

_RAW_SELECT = ", ".join(f"{c} AS r_{c}" for c in RAW_COLUMNS)
_RAW_ORDER = ", ".join(f"r_{c} ASC NULLS LAST" for c in RAW_COLUMNS)

TYPED_REQUESTS_CTE = f"""
raw_renamed AS (
    SELECT {_RAW_SELECT}, extracted_at AS x_extracted_at FROM service_requests
),
typed AS (
    SELECT
        TRY_CAST(r_request_id AS BIGINT) AS request_id,
        {_parse_mixed('r_submitted_at')} AS submitted_at,
        {_parse_iso("NULLIF(r_resolved_at, '')")} AS resolved_at,
        TRY_CAST(r_service_id AS BIGINT) AS service_id,
        TRY_CAST(r_channel_id AS BIGINT) AS channel_id,
        TRY_CAST(r_district_id AS BIGINT) AS district_id,
        TRY_CAST(r_department_id AS BIGINT) AS department_id,
        CASE WHEN trim(r_priority) = '2' THEN 'Medium'
             ELSE upper(substr(trim(r_priority), 1, 1)) || lower(substr(trim(r_priority), 2)) END AS priority,
        r_status AS status,
        CASE WHEN TRY_CAST(r_resolution_hours AS DECIMAL(18,1)) > 0
              AND TRY_CAST(r_resolution_hours AS DECIMAL(18,1)) <= 8760
             THEN TRY_CAST(r_resolution_hours AS DECIMAL(18,1)) END AS resolution_hours,
        TRY_CAST(NULLIF(r_satisfaction_score, '') AS DECIMAL(18,1)) AS satisfaction_score,
        CASE WHEN trim(r_citizen_age_band) IN ('', 'Unknown') THEN NULL ELSE trim(r_citizen_age_band) END AS citizen_age_band,
        COALESCE(TRY_CAST(r_resolution_hours AS DECIMAL(18,1)) <= 0
                 OR TRY_CAST(r_resolution_hours AS DECIMAL(18,1)) > 8760, false) AS has_invalid_duration,
        x_extracted_at,
        {", ".join("r_" + c for c in RAW_COLUMNS)}
    FROM raw_renamed
)"""

STAGED_CTE = TYPED_REQUESTS_CTE + f""",
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY request_id
        ORDER BY (submitted_at IS NULL) ASC, resolved_at ASC NULLS LAST, x_extracted_at ASC NULLS LAST,
                 {_RAW_ORDER}) AS rn
    FROM typed
),
staged AS (
    SELECT request_id, submitted_at, resolved_at, service_id, channel_id, district_id, department_id,
           priority, status, resolution_hours, satisfaction_score, citizen_age_band,
           has_invalid_duration,
           (resolved_at IS NOT NULL AND resolved_at < submitted_at) AS has_impossible_timestamps
    FROM ranked WHERE rn = 1
)"""

ENRICHED_CTE = STAGED_CTE + """,
enriched AS (
    SELECT s.request_id, s.submitted_at, s.resolved_at, s.status, s.priority, s.resolution_hours,
           s.satisfaction_score, s.citizen_age_band, s.has_invalid_duration, s.has_impossible_timestamps,
           s.service_id, sv.service_name, sv.category AS service_category, sv.target_resolution_hours,
           s.channel_id, c.channel_name, c.is_digital,
           s.district_id, d.district_name, d.region, d.population,
           s.department_id, dp.department_name,
           CAST(hour(s.submitted_at) AS INTEGER) AS submitted_hour,
           CAST(isodow(s.submitted_at) - 1 AS INTEGER) AS submitted_dow,
           CAST(month(s.submitted_at) AS INTEGER) AS submitted_month,
           CAST(date_trunc('month', s.submitted_at) AS DATE) AS submitted_month_start,
           CASE WHEN isodow(s.submitted_at) - 1 >= 5 THEN 1 ELSE 0 END AS is_weekend,
           CASE s.priority WHEN 'Low' THEN 0 WHEN 'Medium' THEN 1 WHEN 'High' THEN 2 END AS priority_rank,
           CASE WHEN s.status = 'Open' OR s.resolution_hours IS NULL THEN NULL
                WHEN s.resolution_hours <= sv.target_resolution_hours THEN 1 ELSE 0 END AS sla_met,
           CASE WHEN s.resolution_hours IS NULL THEN NULL
                WHEN s.resolution_hours * 2 <= sv.target_resolution_hours THEN 'Fast'
                WHEN s.resolution_hours <= sv.target_resolution_hours THEN 'On-time'
                ELSE 'Slow' END AS resolution_band,
           CASE WHEN s.status = 'Open' THEN 1 ELSE 0 END AS is_open
    FROM staged s
    LEFT JOIN services sv ON s.service_id = sv.service_id
    LEFT JOIN channels c ON s.channel_id = c.channel_id
    LEFT JOIN districts d ON s.district_id = d.district_id
    LEFT JOIN departments dp ON s.department_id = dp.department_id
)"""

FACT_CTE = ENRICHED_CTE + """,
fact AS (
    SELECT request_id, service_id, channel_id, district_id, department_id, submitted_at, resolved_at,
           submitted_month_start, status, priority, priority_rank, resolution_hours,
           target_resolution_hours, sla_met, resolution_band, satisfaction_score, is_open,
           has_invalid_duration, has_impossible_timestamps
    FROM enriched
)"""


def exact_round(num: str, den: str, places: int, precision: int) -> str:
    """round(num / den, places) half away from zero in integer arithmetic, as a decimal."""
    scale = "0." + "0" * (places - 1) + "1"
    n = f"(CAST({num} AS BIGINT) * {10 ** places})"
    d = f"CAST({den} AS BIGINT)"
    return (f"CASE WHEN {d} > 0 THEN CAST(CAST(sign({n}) * ((abs({n}) * 2 + {d}) // (2 * {d})) AS DECIMAL(38,0))"
            f" * {scale} AS DECIMAL({precision},{places})) END")


def exact_round_tenths(sum_tenths: str, den: str, places: int, precision: int) -> str:
    """Mean of integer tenths rounded half away from zero to ``places`` (>= 1)."""
    scale = "0." + "0" * (places - 1) + "1"
    n = f"(CAST({sum_tenths} AS BIGINT) * {10 ** (places - 1)})"
    d = f"CAST({den} AS BIGINT)"
    return (f"CASE WHEN {d} > 0 THEN CAST(CAST(sign({n}) * ((abs({n}) * 2 + {d}) // (2 * {d})) AS DECIMAL(38,0))"
            f" * {scale} AS DECIMAL({precision},{places})) END")


def median_tenths(col: str) -> str:
    """Interpolated median of one-decimal values, rounded half away from zero to 1 place."""
    m20 = f"CAST(round(quantile_cont(CAST({col} AS DOUBLE), 0.5) * 20) AS BIGINT)"
    return (f"CAST(CAST(sign({m20}) * ((abs({m20}) * 2 + 2) // 4) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1))")


STAGE_REQUESTS_SQL = "WITH " + STAGED_CTE + "\nSELECT * FROM staged"

ENRICH_REQUESTS_SQL = "WITH " + ENRICHED_CTE + "\nSELECT * FROM enriched"

FACT_SERVICE_REQUESTS_SQL = "WITH " + FACT_CTE + "\nSELECT * FROM fact"

DIM_SERVICE_SQL = """
SELECT service_id, service_name, category AS service_category, target_resolution_hours FROM services
"""

SLA_MART_CTE = ENRICHED_CTE + f""",
sla_mart AS (
    SELECT submitted_month_start AS month_start, service_id, service_name, service_category,
           CAST(count(*) AS BIGINT) AS requests,
           CAST(count(sla_met) AS BIGINT) AS requests_judged,
           CAST(sum(sla_met) AS BIGINT) AS requests_within_sla,
           {exact_round('sum(sla_met)', 'count(sla_met)', 4, 10)} AS sla_met_rate,
           {exact_round_tenths('sum(CAST(resolution_hours * 10 AS BIGINT))', 'count(resolution_hours)', 1, 18)} AS mean_resolution_hours,
           {median_tenths('resolution_hours')} AS median_resolution_hours,
           {exact_round_tenths('sum(CAST(satisfaction_score * 10 AS BIGINT))', 'count(satisfaction_score)', 2, 10)} AS mean_satisfaction,
           CAST(sum(is_open) AS BIGINT) AS still_open
    FROM enriched
    GROUP BY ALL
)"""

SLA_PERFORMANCE_MART_SQL = "WITH " + SLA_MART_CTE + "\nSELECT * FROM sla_mart"

BACKLOG_MART_CTE = ENRICHED_CTE + """,
bounds AS (
    SELECT min(submitted_month_start) AS lo, max(submitted_month_start) AS hi FROM enriched
),
months AS (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month_start FROM bounds
),
grid AS (
    SELECT d.department_id, d.department_name, m.month_start FROM departments d CROSS JOIN months m
),
activity AS (
    SELECT department_id, submitted_month_start AS month_start,
           count(*) AS requests_opened,
           count(*) FILTER (WHERE status <> 'Open') AS requests_closed,
           sum(is_open) AS unresolved_opened_this_month
    FROM enriched WHERE submitted_month_start IS NOT NULL
    GROUP BY 1, 2
),
dense AS (
    SELECT g.department_id, g.department_name, g.month_start,
           CAST(coalesce(a.requests_opened, 0) AS BIGINT) AS requests_opened,
           CAST(coalesce(a.requests_closed, 0) AS BIGINT) AS requests_closed,
           CAST(coalesce(a.unresolved_opened_this_month, 0) AS BIGINT) AS unresolved_opened_this_month
    FROM grid g LEFT JOIN activity a ON g.department_id = a.department_id AND g.month_start = a.month_start
),
backlog_mart AS (
    SELECT *,
           CAST(sum(unresolved_opened_this_month) OVER (PARTITION BY department_id ORDER BY month_start
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_backlog,
           CAST(unresolved_opened_this_month - lag(unresolved_opened_this_month) OVER (
                PARTITION BY department_id ORDER BY month_start) AS BIGINT) AS backlog_added_change
    FROM dense
)"""

DEPARTMENT_BACKLOG_MART_SQL = "WITH " + BACKLOG_MART_CTE + "\nSELECT * FROM backlog_mart"

ML_FEATURES_CTE = ENRICHED_CTE + """,
features AS (
    SELECT request_id, sla_met, resolution_hours, submitted_hour, submitted_dow, submitted_month,
           is_weekend, CAST(is_digital AS INTEGER) AS is_digital, population, priority_rank,
           target_resolution_hours, satisfaction_score
    FROM enriched
)"""

ML_REQUEST_FEATURES_SQL = "WITH " + ML_FEATURES_CTE + "\nSELECT * FROM features"
