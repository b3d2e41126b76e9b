"""Reference SQL (DuckDB dialect) for the analysis jobs, used to test them."""

from sluice.plans.warehouse_sql import (ENRICHED_CTE, FACT_CTE, ML_FEATURES_CTE, RAW_COLUMNS, SLA_MART_CTE,
                                        STAGED_CTE, _parse_iso, _parse_mixed, exact_round)

_ALL_RAW = RAW_COLUMNS + ["extracted_at"]

PROFILE_RAW_REQUESTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{'timestamp' if c == 'extracted_at' else 'string'}' AS data_type, "
    f"CAST(count(*) AS BIGINT) AS rows, CAST(count({c}) AS BIGINT) AS non_null, "
    f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values FROM service_requests" for c in _ALL_RAW)

PARSE_LOSS_AUDIT_SQL = f"""
WITH a AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE ({_parse_iso('submitted_at')}) IS NULL) AS single,
           count(*) FILTER (WHERE ({_parse_mixed('submitted_at')}) IS NULL) AS two
    FROM service_requests)
SELECT 'single_format' AS method, CAST(n AS BIGINT) AS rows, CAST(single AS BIGINT) AS lost,
       CAST(single AS DOUBLE) / n AS lost_share FROM a
UNION ALL
SELECT 'two_formats', CAST(n AS BIGINT), CAST(two AS BIGINT), CAST(two AS DOUBLE) / n FROM a
"""

_NUMERIC = ["resolution_hours", "satisfaction_score", "target_resolution_hours", "priority_rank"]

DESCRIBE_NUMERIC_COLUMNS_SQL = "WITH " + FACT_CTE + "\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS std, min(CAST({c} AS DOUBLE)) AS min, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q1, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS median, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q3, max(CAST({c} AS DOUBLE)) AS max FROM fact" for c in _NUMERIC)

_TEXT = ["status", "priority", "resolution_band"]

DESCRIBE_TEXT_COLUMNS_SQL = "WITH " + FACT_CTE + "\n" + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
       (SELECT CAST(count({c}) AS BIGINT) FROM fact) AS count,
       (SELECT CAST(count(DISTINCT {c}) AS BIGINT) FROM fact) AS distinct_values,
       (SELECT {c} FROM fact WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} ASC LIMIT 1) AS top,
       (SELECT CAST(count(*) AS BIGINT) FROM fact WHERE {c} IS NOT NULL GROUP BY {c}
        ORDER BY count(*) DESC, {c} ASC LIMIT 1) AS freq""" for c in _TEXT)

PRIORITY_SPELLINGS_SQL = """
SELECT priority, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM service_requests) AS share
FROM service_requests GROUP BY priority
"""

RESOLUTION_STATS_BY_PRIORITY_SQL = "WITH " + FACT_CTE + """
SELECT priority, CAST(count(resolution_hours) AS BIGINT) AS count, avg(CAST(resolution_hours AS DOUBLE)) AS mean,
       quantile_cont(CAST(resolution_hours AS DOUBLE), 0.5) AS median,
       stddev_samp(CAST(resolution_hours AS DOUBLE)) AS std
FROM fact WHERE priority IS NOT NULL GROUP BY priority
"""


def _half_even_pct(met: str, judged: str) -> str:
    n = f"(CAST({met} AS BIGINT) * 1000)"
    d = f"CAST({judged} AS BIGINT)"
    q = f"({n} // {d})"
    r = f"({n} - {q} * {d})"
    return (f"(CASE WHEN 2 * {r} > {d} THEN {q} + 1 WHEN 2 * {r} < {d} THEN {q} "
            f"ELSE {q} + ({q} % 2) END) / 10.0")


SLA_RATE_BY_GROUP_SQL = "WITH " + ENRICHED_CTE + f""",
j AS (SELECT * FROM enriched WHERE sla_met IS NOT NULL),
g AS (
    SELECT 'channel' AS grouping, channel_name AS group_value, count(*) AS judged, sum(sla_met) AS met
    FROM j WHERE channel_name IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'digital', CASE WHEN is_digital THEN 'true' ELSE 'false' END, count(*), sum(sla_met)
    FROM j WHERE is_digital IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'priority', priority, count(*), sum(sla_met) FROM j WHERE priority IS NOT NULL GROUP BY 2
)
SELECT grouping, group_value, CAST(judged AS BIGINT) AS judged, CAST(met AS BIGINT) AS met,
       CAST({_half_even_pct('met', 'judged')} AS DOUBLE) AS met_pct
FROM g
"""

SHARE_OVER_TARGET_SQL = "WITH " + ENRICHED_CTE + """
SELECT channel_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE target_resolution_hours <> 0
            AND CAST(resolution_hours AS DOUBLE) / target_resolution_hours > 1) AS BIGINT) AS over_target,
       CAST(count(*) FILTER (WHERE target_resolution_hours <> 0
            AND CAST(resolution_hours AS DOUBLE) / target_resolution_hours > 1) AS DOUBLE) / count(*) AS share
FROM enriched WHERE channel_name IS NOT NULL GROUP BY channel_name
"""

RESOLUTION_QUANTILES_BY_SERVICE_SQL = "WITH " + FACT_CTE + """
SELECT service_id, CAST(count(*) AS BIGINT) AS n,
       quantile_cont(CAST(resolution_hours AS DOUBLE), 0.25) AS q1,
       quantile_cont(CAST(resolution_hours AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(resolution_hours AS DOUBLE), 0.75) AS q3,
       quantile_cont(CAST(resolution_hours AS DOUBLE), 0.75) - quantile_cont(CAST(resolution_hours AS DOUBLE), 0.25) AS iqr,
       quantile_cont(CAST(resolution_hours AS DOUBLE), 0.95) AS p95
FROM fact WHERE resolution_hours IS NOT NULL GROUP BY service_id
"""

RESOLUTION_SKEW_SQL = "WITH " + FACT_CTE + """,
v AS (SELECT CAST(resolution_hours AS DOUBLE) AS x FROM fact WHERE resolution_hours IS NOT NULL),
m AS (SELECT count(*) AS n, avg(x) AS mean, quantile_cont(x, 0.5) AS median FROM v),
c AS (SELECT avg(power(x - m.mean, 2)) AS m2, avg(power(x - m.mean, 3)) AS m3 FROM v, m)
SELECT CAST(n AS BIGINT) AS n, mean, median,
       CASE WHEN n >= 3 AND m2 > 0 THEN m3 / power(m2, 1.5) * sqrt(n * (n - 1.0)) / (n - 2) END AS skew
FROM m, c
"""

_FEATURES = ["sla_met", "resolution_hours", "submitted_hour", "submitted_dow", "submitted_month", "is_weekend",
             "is_digital", "population", "priority_rank", "target_resolution_hours", "satisfaction_score"]


def _corr_pair(x: str, y: str) -> str:
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    xd, yd = f"CASE WHEN {both} THEN CAST({x} AS DOUBLE) END", f"CASE WHEN {both} THEN CAST({y} AS DOUBLE) END"
    n = f"count(*) FILTER (WHERE {both})"
    r = ("1.0" if x == y else
         f"greatest(-1.0, least(1.0, covar_samp({xd}, {yd}) / (stddev_samp({xd}) * stddev_samp({yd}))))")
    return (f"SELECT '{x}' AS x, '{y}' AS y, CAST({n} AS BIGINT) AS n, "
            f"CASE WHEN {n} >= 2 AND stddev_samp({xd}) > 0 AND stddev_samp({yd}) > 0 THEN {r} END AS r FROM features")


FEATURE_CORRELATION_MATRIX_SQL = "WITH " + ML_FEATURES_CTE + "\n" + " UNION ALL ".join(
    _corr_pair(x, y) for x in _FEATURES for y in _FEATURES)

MONTHLY_VOLUME_SQL = "WITH " + FACT_CTE + """,
counts AS (SELECT submitted_month_start AS month_start, count(*) AS requests FROM fact
           WHERE submitted_month_start IS NOT NULL GROUP BY 1),
months AS (SELECT CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE)
           AS month_start FROM counts)
SELECT m.month_start, CAST(coalesce(c.requests, 0) AS BIGINT) AS requests
FROM months m LEFT JOIN counts c ON m.month_start = c.month_start
"""

RESOLUTION_HISTOGRAM_SQL = "WITH " + FACT_CTE + """,
v AS (SELECT CAST(resolution_hours * 10 AS BIGINT) AS t FROM fact WHERE resolution_hours IS NOT NULL),
b AS (SELECT min(t) AS lo, max(t) AS hi FROM v),
binned AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least((t - lo) * 50 // (hi - lo) + 1, 50) END AS bin FROM v, b),
counts AS (SELECT bin, count(*) AS c FROM binned GROUP BY bin),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 51))
SELECT bins.bin, lo / 10.0 + (bins.bin - 1) * ((hi - lo) / 10.0 / 50) AS lower,
       lo / 10.0 + bins.bin * ((hi - lo) / 10.0 / 50) AS upper, CAST(coalesce(c, 0) AS BIGINT) AS count
FROM bins CROSS JOIN b LEFT JOIN counts ON bins.bin = counts.bin
"""

BOX_STATS_BY_SERVICE_SQL = "WITH " + FACT_CTE + """,
v AS (SELECT f.service_id, s.service_name, CAST(f.resolution_hours AS DOUBLE) AS x
      FROM fact f JOIN services s ON f.service_id = s.service_id WHERE f.resolution_hours IS NOT NULL),
q AS (SELECT service_id, service_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY 1, 2),
w AS (SELECT q.service_id, q.service_name, q.q1, q.median, q.q3,
             min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1)) AS lower_whisker,
             max(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM q JOIN v ON q.service_id = v.service_id GROUP BY 1, 2, 3, 4, 5)
SELECT w.service_id, w.service_name, q1, median, q3, lower_whisker, upper_whisker,
       CAST((SELECT count(*) FROM v WHERE v.service_id = w.service_id
             AND (v.x < w.lower_whisker OR v.x > w.upper_whisker)) AS BIGINT) AS outliers,
       CAST(row_number() OVER (ORDER BY median, w.service_id) AS INTEGER) AS median_rank
FROM w
"""

REAGGREGATE_SLA_RATE_SQL = "WITH " + SLA_MART_CTE + f"""
SELECT service_name, CAST(sum(requests_within_sla) AS BIGINT) AS met, CAST(sum(requests_judged) AS BIGINT) AS judged,
       {exact_round('sum(requests_within_sla) * 100', 'sum(requests_judged)', 1, 5)} AS sla_pct
FROM sla_mart GROUP BY service_name
"""

FREQUENT_COLUMN_VALUES_SQL = "WITH " + STAGED_CTE + """
SELECT citizen_age_band, CAST(count(*) AS BIGINT) AS rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, citizen_age_band ASC) AS INTEGER) AS position
FROM staged WHERE (status <> 'Open' OR status IS NULL) AND citizen_age_band IS NOT NULL
GROUP BY citizen_age_band
QUALIFY row_number() OVER (ORDER BY count(*) DESC, citizen_age_band ASC) <= 5
"""

BUSIEST_DISTRICT_PER_MONTH_SQL = "WITH " + FACT_CTE + """,
c AS (SELECT f.submitted_month_start AS month_start, f.district_id, d.district_name, count(*) AS requests
      FROM fact f JOIN districts d ON f.district_id = d.district_id
      WHERE f.submitted_month_start IS NOT NULL GROUP BY 1, 2, 3)
SELECT month_start, district_id, district_name, CAST(requests AS BIGINT) AS requests FROM c
QUALIFY row_number() OVER (PARTITION BY month_start ORDER BY requests DESC, district_id ASC) = 1
"""

DAILY_VOLUME_SPINE_SQL = "WITH " + FACT_CTE + """,
days AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS date_day),
c AS (SELECT department_id, CAST(submitted_at AS DATE) AS date_day, count(*) AS requests FROM fact
      WHERE submitted_at IS NOT NULL GROUP BY 1, 2)
SELECT d.department_id, days.date_day, CAST(coalesce(c.requests, 0) AS BIGINT) AS requests
FROM departments d CROSS JOIN days
LEFT JOIN c ON c.department_id = d.department_id AND c.date_day = days.date_day
"""

SERVICE_DISTRICT_MONTH_KEYS_SQL = "WITH " + FACT_CTE + """
SELECT service_id, district_id, submitted_month_start,
       md5(coalesce(CAST(service_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(CAST(district_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(strftime(submitted_month_start, '%Y-%m-%d'), '_dbt_utils_surrogate_key_null_')) AS surrogate_key
FROM (SELECT DISTINCT service_id, district_id, submitted_month_start FROM fact)
"""

PRIORITY_PIVOT_BY_SERVICE_SQL = "WITH " + FACT_CTE + """
SELECT service_id,
       CAST(count(*) FILTER (WHERE priority = 'Low') AS BIGINT) AS low,
       CAST(count(*) FILTER (WHERE priority = 'Medium') AS BIGINT) AS medium,
       CAST(count(*) FILTER (WHERE priority = 'High') AS BIGINT) AS high
FROM fact GROUP BY service_id
"""

UNPIVOT_FEATURES_SQL = "WITH " + ML_FEATURES_CTE + "\n" + " UNION ALL ".join(
    f"SELECT request_id, '{c}' AS field_name, CAST({c} AS VARCHAR) AS value FROM features"
    for c in _FEATURES)

ONE_HOT_CHANNELS_SQL = "WITH " + ENRICHED_CTE + """
SELECT request_id,
       CASE WHEN channel_id = 1 THEN 1 ELSE 0 END AS online_form,
       CASE WHEN channel_id = 2 THEN 1 ELSE 0 END AS citizen_app,
       CASE WHEN channel_id = 3 THEN 1 ELSE 0 END AS phone_hotline,
       CASE WHEN channel_id = 4 THEN 1 ELSE 0 END AS service_desk,
       CASE WHEN channel_id = 5 THEN 1 ELSE 0 END AS email,
       CASE WHEN channel_id = 6 THEN 1 ELSE 0 END AS councillor_referral
FROM enriched
"""

URL_HOST_COUNTS_SQL = """
SELECT split_part(split_part(replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', ''),
                             '/', 1), '?', 1) AS host,
       CAST(count(*) AS BIGINT) AS pages
FROM pages GROUP BY 1
"""

URL_PATHS_AND_PARAMETERS_SQL = """
WITH s AS (SELECT page_id, url, replace(replace(url, 'http://', ''), 'https://', '') AS s FROM pages)
SELECT page_id,
       split_part(CASE WHEN strpos(s, '/') > 0 THEN substr(s, strpos(s, '/') + 1)
                       WHEN strpos(s, '?') > 0 THEN substr(s, strpos(s, '?'))
                       ELSE s END, '?', 1) AS path,
       nullif(regexp_extract(url, '(?s)utm_source=([^&]*)', 1), '') AS utm_source
FROM s
"""

SLA_GAP_DIGITAL_SQL = "WITH " + ENRICHED_CTE + """,
g AS (
    SELECT service_category,
           quantile_cont(CAST(resolution_hours AS DOUBLE), 0.5) FILTER (WHERE is_digital) AS median_digital,
           quantile_cont(CAST(resolution_hours AS DOUBLE), 0.5) FILTER (WHERE NOT is_digital) AS median_other,
           avg(sla_met) FILTER (WHERE is_digital) AS met_rate_digital,
           avg(sla_met) FILTER (WHERE NOT is_digital) AS met_rate_other
    FROM enriched WHERE service_category IS NOT NULL AND is_digital IS NOT NULL GROUP BY 1
)
SELECT service_category, median_digital, median_other, median_other - median_digital AS median_gap,
       met_rate_digital, met_rate_other, met_rate_digital - met_rate_other AS met_rate_gap
FROM g
"""


def _normal_upper_tail(z: str) -> str:
    """1 - Phi(z) for z >= 0 with the same rational erfc approximation as the Spark side."""
    x = f"(abs({z}) / sqrt(2.0))"
    t = f"(1.0 / (1.0 + 0.5 * {x}))"
    poly = (f"(-{x} * {x} - 1.26551223 + {t} * (1.00002368 + {t} * (0.37409196 + {t} * (0.09678418 + {t} * ("
            f"-0.18628806 + {t} * (0.27886807 + {t} * (-1.13520398 + {t} * (1.48851587 + {t} * ("
            f"-0.82215223 + {t} * 0.17087277)))))))))")
    return f"({t} * exp({poly}) / 2.0)"


MANN_WHITNEY_DIGITAL_SQL = "WITH " + ENRICHED_CTE + f""",
v AS (SELECT CAST(resolution_hours AS DOUBLE) AS x, is_digital AS g FROM enriched
      WHERE resolution_hours IS NOT NULL AND is_digital IS NOT NULL),
r AS (SELECT x, g, rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS mid FROM v),
ties AS (SELECT sum(power(CAST(t AS DOUBLE), 3) - t) AS tie FROM (SELECT count(*) AS t FROM v GROUP BY x)),
s AS (SELECT count(*) FILTER (WHERE g) AS n1, count(*) FILTER (WHERE NOT g) AS n2,
             sum(mid) FILTER (WHERE g) AS r1 FROM r),
m AS (SELECT quantile_cont(x, 0.5) FILTER (WHERE g) AS med1, quantile_cont(x, 0.5) FILTER (WHERE NOT g) AS med2 FROM v),
u AS (SELECT n1, n2, med1, med2, r1 - n1 * (n1 + 1) / 2.0 AS u,
             n1 * n2 / 2.0 AS mu,
             sqrt(n1 * n2 / 12.0 * ((n1 + n2 + 1) - tie / ((n1 + n2) * (n1 + n2 - 1.0)))) AS sigma
      FROM s, m, ties),
z AS (SELECT *, (abs(u - mu) - 0.5) / sigma AS z FROM u)
SELECT CAST(n1 AS BIGINT) AS n_digital, CAST(n2 AS BIGINT) AS n_other, med1 AS median_digital, med2 AS median_other,
       med2 - med1 AS median_gap, u AS u_statistic, z,
       least(1.0, 2 * CASE WHEN z >= 0 THEN {_normal_upper_tail('z')} ELSE 1.0 - {_normal_upper_tail('z')} END) AS p_value
FROM z
"""

RESOLUTION_DENSITY_SQL = "WITH " + ENRICHED_CTE + """,
v AS (SELECT CASE WHEN is_digital THEN 'digital' ELSE 'other' END AS group_name, CAST(resolution_hours AS DOUBLE) AS x
      FROM enriched WHERE resolution_hours IS NOT NULL AND is_digital IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
st AS (SELECT group_name, count(*) AS n, stddev_samp(x) * power(count(*), -0.2) AS h FROM v GROUP BY 1),
grid AS (SELECT st.group_name, st.n, st.h, CAST(p.range AS INTEGER) AS point,
                CASE WHEN p.range = 199 THEN b.hi ELSE b.lo + p.range * (b.hi - b.lo) / 199 END AS gx
         FROM st, b, range(0, 200) p),
vc AS (SELECT group_name, x, count(*) AS c FROM v GROUP BY 1, 2)
SELECT g.group_name, g.point, g.gx AS x,
       sum(vc.c * exp(-0.5 * power((g.gx - vc.x) / g.h, 2))) / sqrt(2 * pi()) / (g.n * g.h) AS density
FROM grid g JOIN vc ON g.group_name = vc.group_name
GROUP BY g.group_name, g.point, g.gx, g.n, g.h
"""
