"""Reference SQL (DuckDB dialect) for the reports over time, used to test them; editions are rebuilt one by one."""

from sluice.plans.ingest_sql import HISTORY_CTE
from sluice.plans.warehouse_sql import _RAW_ORDER, ENRICHED_CTE, FACT_CTE, TYPED_REQUESTS_CTE, exact_round

SLA_MART_EDITIONS_SQL = "WITH " + TYPED_REQUESTS_CTE + f""",
editions AS (SELECT DISTINCT CAST(date_trunc('month', extracted_at) AS DATE) AS edition FROM service_requests),
copies AS (
    SELECT edition, typed.*, row_number() OVER (
        PARTITION BY edition, request_id ORDER BY (submitted_at IS NULL) ASC, resolved_at ASC NULLS LAST,
        x_extracted_at ASC NULLS LAST, {_RAW_ORDER}) AS rn
    FROM typed JOIN editions ON x_extracted_at < edition + INTERVAL 1 MONTH),
judged AS (
    SELECT edition, CAST(date_trunc('month', submitted_at) AS DATE) AS month_start, service_id,
           CASE WHEN status = 'Open' OR resolution_hours IS NULL THEN NULL
                WHEN resolution_hours <= target_resolution_hours THEN 1 ELSE 0 END AS met
    FROM copies LEFT JOIN services USING (service_id) WHERE rn = 1 AND submitted_at IS NOT NULL),
figures AS (
    SELECT edition, month_start, service_id, count(*) AS requests, count(met) AS requests_judged,
           CAST(sum(met) AS BIGINT) AS requests_within_sla
    FROM judged WHERE month_start <= edition GROUP BY ALL),
rated AS (SELECT *, {exact_round("requests_within_sla", "requests_judged", 4, 10)} AS sla_met_rate FROM figures),
ordered AS (SELECT edition, lag(edition) OVER (ORDER BY edition) AS preceding FROM editions)
SELECT r.*, r.sla_met_rate - p.sla_met_rate AS rate_change
FROM rated r JOIN ordered USING (edition)
LEFT JOIN rated p ON p.edition = preceding AND p.month_start = r.month_start AND p.service_id IS NOT DISTINCT FROM r.service_id
"""

TARGET_REVISION_EFFECT_SQL = "WITH " + FACT_CTE + "," + HISTORY_CTE + """,
versions AS (SELECT service_id, valid_from, target_resolution_hours AS new_target,
                    lag(target_resolution_hours) OVER (PARTITION BY service_id ORDER BY valid_from) AS old_target FROM history),
revisions AS (SELECT service_id, valid_from AS revised_on, old_target, new_target,
                     lag(valid_from) OVER (PARTITION BY service_id ORDER BY valid_from) AS previous,
                     lead(valid_from) OVER (PARTITION BY service_id ORDER BY valid_from) AS following
              FROM versions WHERE old_target <> new_target)
SELECT r.service_id, revised_on, old_target, new_target,
       count(CASE WHEN day < revised_on THEN 1 END) AS requests_before,
       count(CASE WHEN day >= revised_on THEN 1 END) AS requests_after,
       avg(CASE WHEN day < revised_on THEN CAST(hours <= old_target AS INTEGER) END) AS met_old_before,
       avg(CASE WHEN day >= revised_on THEN CAST(hours <= old_target AS INTEGER) END) AS met_old_after,
       avg(CASE WHEN day >= revised_on THEN CAST(hours <= new_target AS INTEGER) END) AS met_new_after
FROM revisions r LEFT JOIN (
    SELECT service_id, CAST(submitted_at AS DATE) AS day, resolution_hours AS hours FROM fact
    WHERE is_open = 0 AND submitted_at IS NOT NULL AND resolution_hours IS NOT NULL) f
  ON f.service_id = r.service_id AND day >= coalesce(previous, DATE '0001-01-01') AND day < coalesce(following, DATE '9999-01-01')
GROUP BY ALL
"""

RESOLUTION_SURVIVAL_SQL = "WITH " + ENRICHED_CTE + """,
ages AS (
    SELECT service_id, is_open, CASE WHEN is_open = 1 THEN (SELECT max(extracted_at) FROM service_requests) ELSE resolved_at END
           AS until, submitted_at FROM enriched),
aged AS (SELECT service_id, is_open, CAST(floor((epoch(until) - epoch(submitted_at)) / 3600) AS BIGINT) AS age
         FROM ages WHERE until >= submitted_at),
steps AS (SELECT service_id, age, count(*) AS resolved FROM aged WHERE is_open = 0 GROUP BY ALL),
counted AS (SELECT s.*, (SELECT count(*) FROM aged a WHERE a.service_id = s.service_id AND a.age >= s.age) AS at_risk
            FROM steps s)
SELECT service_id, age AS age_hours, at_risk, resolved,
       (SELECT product(1 - c.resolved / c.at_risk) FROM counted c WHERE c.service_id = s.service_id AND c.age <= s.age)
       AS share_unresolved
FROM counted s
"""
