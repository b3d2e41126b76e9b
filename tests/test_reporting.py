"""Reports over time and recommendations, against plain SQL, counts by hand and simple forecasts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from sluice.plans import reporting, warehouse_jobs
from sluice.plans import reporting_sql as sql

CASES = [(reporting.sla_mart_editions, sql.SLA_MART_EDITIONS_SQL),
         (reporting.target_revision_effect, sql.TARGET_REVISION_EFFECT_SQL),
         (reporting.resolution_survival, sql.RESOLUTION_SURVIVAL_SQL)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job, query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, job, query):
    source = request.getfixturevalue(folder)
    # Shares such as 0.8046875 lie between two roundings to fewer places.
    assert_same(job(spark, source), source, query, places=10)


def test_latest_edition_agrees_with_the_mart(spark, small_dir):
    editions = reporting.sla_mart_editions(spark, small_dir)
    latest = editions.filter(F.col("edition") == editions.select(F.max("edition")).scalar())
    columns = ["month_start", "service_id", "requests", "requests_judged", "requests_within_sla", "sla_met_rate"]
    mart = warehouse_jobs.build_sla_mart(spark, small_dir).filter("month_start is not null")
    assert sorted(map(tuple, latest.select(columns).collect()), key=str) == sorted(
        map(tuple, mart.select(columns).collect()), key=str)


def test_forecast_beats_the_repeated_week(spark, small_dir):
    rows = reporting.forecast_department_intake(spark, small_dir).collect()
    days = sorted({r.day for r in rows})
    assert days[0] == dt.date(2025, 10, 1) and days[-1] == dt.date(2026, 3, 31)
    assert len(rows) == 8 * len(days) and all(r.forecast >= 0 for r in rows)
    actual = {(r.department_id, r.day): r.actual for r in rows if r.actual is not None}
    daily = warehouse_jobs.build_staging(spark, small_dir).groupBy("department_id", F.to_date("submitted_at").alias("day")).count()
    counts = {(r.department_id, r.day): r["count"] for r in daily.collect()}
    assert all(n == counts.get(key, 0) for key, n in actual.items())
    last_week = {(d, day.weekday()): counts.get((d, day), 0)
                 for day in (dt.date(2025, 9, 24) + dt.timedelta(i) for i in range(7)) for d in {r.department_id for r in rows}}
    error = sum(abs(r.forecast - r.actual) for r in rows if r.actual is not None)
    assert error <= sum(abs(last_week[d, day.weekday()] - n) for (d, day), n in actual.items())
