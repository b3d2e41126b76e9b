"""Reference SQL (DuckDB dialect) for the ingestion jobs and the history replay, used to test them."""

from sluice.plans.warehouse_sql import ENRICHED_CTE, FACT_CTE, exact_round

LAND_RAW_REQUESTS_SQL = """
SELECT 'service_requests' AS table_name, CAST(count(*) AS BIGINT) AS rows_landed FROM service_requests
"""

BUDGETS_CTE = """
qs AS (SELECT * FROM budget_sheet_rows WHERE regexp_matches(sheet, '^\\d{4}-Q[1-4]$')),
hdr AS (SELECT workbook, sheet, list_transform(cells, lambda c: trim(c)) AS header FROM qs WHERE row_num = 4),
body AS (
    SELECT q.sheet AS quarter,
           CASE WHEN list_position(h.header, 'District') > 0 THEN q.cells[list_position(h.header, 'District')] END
               AS district_name,
           CASE WHEN list_position(h.header, 'Operating Budget') > 0
                THEN q.cells[list_position(h.header, 'Operating Budget')] END AS budget_text,
           CASE WHEN list_position(h.header, 'Headcount') > 0
                THEN q.cells[list_position(h.header, 'Headcount')] END AS headcount_text
    FROM qs q JOIN hdr h ON q.workbook = h.workbook AND q.sheet = h.sheet
    WHERE q.row_num > 4
),
budgets AS (
    SELECT quarter, district_name,
           TRY_CAST(trim(replace(replace(budget_text, 'SAR', ''), ',', '')) AS DOUBLE) AS operating_budget,
           TRY_CAST(trim(headcount_text) AS INTEGER) AS headcount
    FROM body WHERE upper(coalesce(district_name, '')) <> 'TOTAL'
)"""

INGEST_BUDGET_WORKBOOKS_SQL = "WITH " + BUDGETS_CTE + "\nSELECT * FROM budgets"

HOLIDAYS_CTE = """
night AS (
    SELECT * FROM holiday_payloads WHERE origin = 'api' AND fetched_at <= TIMESTAMP '2025-12-20 12:00:00'
    ORDER BY fetched_at DESC LIMIT 1
),
usable AS (
    SELECT body, 'api' AS source, 0 AS pref FROM night
    WHERE status_code = 200 AND json_valid(body) AND json_type(json_extract(body, '$.holidays')) = 'ARRAY'
    UNION ALL
    SELECT body, 'fixture', 1 FROM (SELECT body FROM holiday_payloads WHERE origin = 'fixture'
                                    ORDER BY fetched_at DESC LIMIT 1)
),
chosen AS (SELECT body, source FROM usable ORDER BY pref LIMIT 1),
items AS (SELECT unnest(from_json(json_extract(body, '$.holidays'),
                                  '[{"date":"VARCHAR","name":"VARCHAR","scope":"VARCHAR"}]')) AS h, source
          FROM chosen),
holidays AS (SELECT TRY_CAST(h.date AS DATE) AS date, h.name AS name, h.scope AS scope, source FROM items)"""

INGEST_HOLIDAY_FEED_SQL = "WITH " + HOLIDAYS_CTE + "\nSELECT * FROM holidays"

DISTRICT_BUDGET_RATIOS_SQL = "WITH " + FACT_CTE + "," + BUDGETS_CTE + """,
vol AS (SELECT district_id, CAST(year(submitted_at) AS VARCHAR) || '-Q' || CAST(quarter(submitted_at) AS VARCHAR)
               AS quarter, count(*) AS requests
        FROM fact WHERE submitted_at IS NOT NULL GROUP BY 1, 2)
SELECT b.quarter, d.district_id, b.district_name, b.operating_budget, b.headcount,
       CAST(coalesce(v.requests, 0) AS BIGINT) AS requests,
       CASE WHEN b.headcount > 0 THEN CAST(coalesce(v.requests, 0) AS DOUBLE) / b.headcount END AS requests_per_post,
       CASE WHEN coalesce(v.requests, 0) > 0 THEN b.operating_budget / v.requests END AS budget_per_request
FROM budgets b JOIN districts d ON b.district_name = d.district_name
LEFT JOIN vol v ON v.district_id = d.district_id AND v.quarter = b.quarter
"""

HOLIDAY_VOLUME_SQL = "WITH " + ENRICHED_CTE + "," + HOLIDAYS_CTE + f""",
daily AS (SELECT CAST(submitted_at AS DATE) AS date, count(*) AS requests, count(sla_met) AS judged,
                 sum(sla_met) AS met FROM enriched WHERE submitted_at IS NOT NULL GROUP BY 1)
SELECT h.date, h.name, h.scope, CAST(coalesce(d.requests, 0) AS BIGINT) AS requests,
       CAST(coalesce(d.judged, 0) AS BIGINT) AS judged, {exact_round('d.met', 'd.judged', 4, 10)} AS sla_met_rate
FROM holidays h LEFT JOIN daily d ON h.date = d.date
WHERE h.date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
"""

HISTORY_CTE = """
ex AS (SELECT DISTINCT service_id, extract_date, service_name, category, target_resolution_hours
       FROM service_catalog_extracts),
dates AS (SELECT extract_date, lag(extract_date) OVER (ORDER BY extract_date) AS prev_extract,
                 lead(extract_date) OVER (ORDER BY extract_date) AS next_extract
          FROM (SELECT DISTINCT extract_date FROM ex)),
marked AS (
    SELECT e.*, d.prev_extract, d.next_extract,
           lag(e.extract_date) OVER w AS p_date,
           lag(e.service_name) OVER w AS p_name, lag(e.category) OVER w AS p_cat,
           lag(e.target_resolution_hours) OVER w AS p_target
    FROM ex e JOIN dates d ON e.extract_date = d.extract_date
    WINDOW w AS (PARTITION BY e.service_id ORDER BY e.extract_date)
),
starts AS (
    SELECT *, CASE WHEN p_date IS NULL OR p_date IS DISTINCT FROM prev_extract
                     OR service_name IS DISTINCT FROM p_name OR category IS DISTINCT FROM p_cat
                     OR target_resolution_hours IS DISTINCT FROM p_target THEN 1 ELSE 0 END AS st
    FROM marked
),
versioned AS (SELECT *, sum(st) OVER (PARTITION BY service_id ORDER BY extract_date
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version FROM starts),
history AS (
    SELECT service_id, first(service_name) AS service_name, first(category) AS category,
           first(target_resolution_hours) AS target_resolution_hours,
           min(extract_date) AS valid_from, arg_max_null(next_extract, extract_date) AS valid_to
    FROM versioned GROUP BY service_id, version
)"""

SNAPSHOT_SERVICES_HISTORY_SQL = "WITH " + HISTORY_CTE + "\nSELECT * FROM history"

SLA_MET_AS_OF_SUBMISSION_SQL = "WITH " + ENRICHED_CTE + "," + HISTORY_CTE + """,
j AS (
    SELECT e.request_id, h.target_resolution_hours AS target_at_submission, e.status, e.resolution_hours,
           e.sla_met AS sla_met_current
    FROM enriched e LEFT JOIN history h ON e.service_id = h.service_id
         AND h.valid_from <= CAST(e.submitted_at AS DATE)
         AND (h.valid_to IS NULL OR CAST(e.submitted_at AS DATE) < h.valid_to)
)
SELECT request_id, CAST(target_at_submission AS INTEGER) AS target_at_submission,
       CAST(CASE WHEN status = 'Open' OR resolution_hours IS NULL THEN NULL
                 WHEN resolution_hours <= target_at_submission THEN 1 ELSE 0 END AS INTEGER) AS sla_met_at_submission,
       sla_met_current,
       (CASE WHEN status = 'Open' OR resolution_hours IS NULL THEN NULL
             WHEN resolution_hours <= target_at_submission THEN 1 ELSE 0 END) IS DISTINCT FROM sla_met_current AS changed
FROM j
"""

SERVICE_TARGET_REVISIONS_SQL = "WITH " + HISTORY_CTE + """,
p AS (SELECT *, lag(target_resolution_hours) OVER (PARTITION BY service_id ORDER BY valid_from) AS old_target,
             lag(valid_to) OVER (PARTITION BY service_id ORDER BY valid_from) AS prev_to
      FROM history)
SELECT service_id, service_name, valid_from AS changed_on, old_target, target_resolution_hours AS new_target
FROM p
WHERE old_target IS NOT NULL AND old_target IS DISTINCT FROM target_resolution_hours
  AND prev_to IS NOT DISTINCT FROM valid_from
"""
