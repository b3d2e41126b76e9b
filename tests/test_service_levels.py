"""Quarantine, threshold checks, strict loads and service-level jobs, against plain SQL and hand-worked rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from sluice.operators import quality as q
from sluice.operators.working_time import add_working_time, working_calendar
from sluice.plans import analysis, checks, service_levels
from sluice.plans import service_levels_sql as sql
from sluice.plans.context import RequestWarehouse
from sluice.plans.warehouse import STAGED_COLUMNS
from sluice.sources import strict

CASES = [
    (checks.quarantine_requests, sql.QUARANTINE_REQUESTS_SQL),
    (checks.checks_with_thresholds, sql.CHECKS_WITH_THRESHOLDS_SQL),
    (service_levels.working_time_sla, sql.WORKING_TIME_SLA_SQL),
    (service_levels.open_workload_by_day, sql.OPEN_WORKLOAD_BY_DAY_SQL),
    (service_levels.resolution_reach_by_service, sql.RESOLUTION_REACH_BY_SERVICE_SQL),
    (analysis.surrogate_key_migration, sql.SURROGATE_KEY_MIGRATION_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job, query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, job, query):
    source = request.getfixturevalue(folder)
    assert_same(job(spark, source), source, query)


def test_quarantine_loses_no_request(spark, odd_dir):
    w = RequestWarehouse(spark, odd_dir, area="quarantine-test")
    accepted, rejected = checks.quarantine(w)
    assert accepted.columns == STAGED_COLUMNS
    assert accepted.count() + rejected.select("request_id").distinct().count() == w.staged.count()
    assert accepted.filter("submitted_at is null or status = 'Unknown'").isEmpty()


def test_thresholds_filters_and_distinct_values(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "b"), (None, "c"), (3, None)], "n int, v string")
    tests = [q.RowTest("few", F.col("n") == 1, warn_if="> 0", error_if="> 2"),
             q.RowTest("values", F.col("v") != "a", value=F.col("v")),
             q.RowTest("filtered", F.col("v") == "b", F.col("n") > 1, error_if=None),
             q.RowTest("wanted", F.col("n") == 9, error_if="< 1"),
             q.RowTest("nothing", F.lit(True), F.lit(False))]
    assert [tuple(r) for r in q.row_test_report(df, tests).collect()] == [
        ("few", 5, 2, "warn"), ("values", 5, 2, "error"), ("filtered", 2, 1, "warn"), ("wanted", 5, 0, "error"),
        ("nothing", 0, 0, "pass")]
    assert q.row_test_report(df.filter("false"), tests).count() == 5


def test_working_time_by_hand(spark):
    days = spark.sql("select explode(sequence(date'2025-01-01', date'2025-01-31')) as day")
    holidays = spark.createDataFrame([(dt.date(2025, 1, 6),), (dt.date(2025, 1, 6),), (dt.date(2025, 1, 11),)], "date date")
    calendar = working_calendar(days, holidays)
    rows = [("within a day", "2025-01-02 10:00:00", "2025-01-02 12:30:00", 2.5),
            ("over a weekend and a holiday", "2025-01-03 18:00:00", "2025-01-07 01:00:00", 7.0),
            ("on a weekend", "2025-01-11 00:00:00", "2025-01-12 23:59:59", 0.0),
            ("from a holiday", "2025-01-06 12:00:00", "2025-01-08 00:00:00", 24.0),
            ("beyond the calendar", "2025-01-30 00:00:00", "2025-02-03 00:00:00", None)]
    df = spark.createDataFrame(rows, "name string, a string, b string, hours double").withColumns(
        {c: F.col(c).cast("timestamp_ntz") for c in "ab"})
    for r in add_working_time(df, "a", "b", calendar).collect():
        assert (r.working_us is None and r.hours is None) or r.working_us / 3.6e9 == r.hours, r.name


def test_strict_load_publishes_all_or_nothing(spark, tmp_path):
    schema = "id string, hours string, at string, closed string"
    columns = [strict.whole_number("id"), strict.decimal_number("hours", empty_is_null=True), strict.mixed_time("at"),
               strict.iso_time("closed")]
    good = spark.createDataFrame([(" 7 ", "+1.5", "07-mar-2025 14:05", ""), ("-3", "", "TBC", None),
                                  (None, None, "2025-02-28 23:59:59", "2024-02-29 00:00:00")], schema)
    path = str(tmp_path / "typed")
    assert {r.load_status for r in strict.load_strictly(good, columns, path).collect()} == {"loaded"}
    loaded = sorted(map(tuple, spark.read.parquet(path).collect()), key=str)
    assert (7, 1.5, dt.datetime(2025, 3, 7, 14, 5), None) in loaded and len(loaded) == 3

    bad = spark.createDataFrame([("", "1.", "2025-02-30 00:00:00", "2025-01-01"), ("9" * 19, "1e5", "31-Feb-2025 10:00", " "),
                                 ("1.0", "x", "2025-01-01 10:00:60", "2025-01-01 24:00:00")], schema)
    report = {r.column_name: tuple(r)[1:] for r in strict.load_strictly(bad, columns, path).collect()}
    assert report == {"id": (3, 3, "", "refused"), "hours": (3, 3, "1.", "refused"),
                      "at": (3, 3, "2025-01-01 10:00:60", "refused"), "closed": (3, 3, " ", "refused")}
    assert sorted(map(tuple, spark.read.parquet(path).collect()), key=str) == loaded
