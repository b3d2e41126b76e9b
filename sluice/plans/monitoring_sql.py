"""Reference SQL (DuckDB dialect) for the monitoring jobs, used to test them."""

from sluice.plans.warehouse_sql import ENRICHED_CTE

_FEATURES = ["submitted_hour", "submitted_dow", "is_weekend", "is_digital", "population", "priority_rank",
             "target_resolution_hours"]

FEATURE_DRIFT_BY_MONTH_SQL = "WITH " + ENRICHED_CTE + """,
long AS (""" + " UNION ALL ".join(
    f"SELECT submitted_month_start AS m, '{f}' AS feature, coalesce(CAST(CAST({f} AS BIGINT) AS VARCHAR), 'none') AS v "
    "FROM enriched WHERE submitted_month_start IS NOT NULL" for f in _FEATURES) + """),
limits AS (SELECT min(m) + INTERVAL 12 MONTH AS cut FROM long),
old AS (SELECT feature, v, count(*) AS n FROM long, limits WHERE m < cut GROUP BY ALL),
new AS (SELECT m, feature, v, count(*) AS n FROM long, limits WHERE m >= cut GROUP BY ALL),
found AS (SELECT m, feature, v FROM new UNION SELECT DISTINCT new.m, feature, old.v FROM old JOIN new USING (feature)),
counted AS (
    SELECT f.m, f.feature, coalesce(new.n, 0) AS a, coalesce(old.n, 0) AS b,
           sum(coalesce(new.n, 0)) OVER w AS total_a, sum(coalesce(old.n, 0)) OVER w AS total_b, count(*) OVER w AS k
    FROM found f LEFT JOIN new USING (m, feature, v) LEFT JOIN old ON f.feature = old.feature AND f.v = old.v
    WINDOW w AS (PARTITION BY f.m, f.feature)),
shares AS (SELECT *, (a + 0.5) / (total_a + 0.5 * k) AS p, (b + 0.5) / (total_b + 0.5 * k) AS q FROM counted)
SELECT m AS month_start, feature, CAST(max(total_a) AS BIGINT) AS rows, sum((p - q) * ln(p / q)) AS psi
FROM shares GROUP BY ALL
"""
