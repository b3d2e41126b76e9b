"""How service levels look from other sides: working time, the workload of each day, and how far resolutions reach."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.relational import densify, lookup, running_total
from sluice.operators.working_time import add_working_time, working_calendar
from sluice.plans import warehouse as wh
from sluice.plans.context import RequestWarehouse
from sluice.plans.ingest import HOLIDAY_AS_OF
from sluice.sources.holidays import read_holidays

HOUR_MICROSECONDS = 3600 * 1_000_000
REACH_HOURS = (24, 72, 168, 720)


def working_time_sla(spark: SparkSession, source_dir: str, as_of: dt.datetime = HOLIDAY_AS_OF) -> DataFrame:
    """Elapsed and working hours of each resolved request, and whether either keeps the service's target.

    Weekends and the public holidays known at ``as_of`` don't count as working time.
    """
    w = RequestWarehouse(spark, source_dir)
    # The landed rows span at least the days of the staged ones, and finding their range needs no shuffle.
    span = wh.type_raw_requests(w.raw_requests).agg(
        F.to_date(F.min("submitted_at")).alias("first"), F.to_date(F.max("resolved_at")).alias("last"))
    days = span.filter(F.col("last") >= F.col("first")).select(F.explode(F.sequence("first", "last")).alias("day"))
    calendar = working_calendar(days, read_holidays(w.table("holiday_payloads"), as_of))
    resolved = w.staged.filter((F.coalesce("status", F.lit("")) != "Open") & (F.col("resolved_at") >= F.col("submitted_at")))
    timed = add_working_time(
        lookup(resolved.select("request_id", "service_id", "submitted_at", "resolved_at"),
               w.services.select("service_id", "target_resolution_hours"), "service_id")
        .withColumn("elapsed_us", F.timestamp_diff("MICROSECOND", F.col("submitted_at"), F.col("resolved_at"))),
        "submitted_at", "resolved_at", calendar)
    target = F.col("target_resolution_hours").cast("long") * HOUR_MICROSECONDS
    return timed.select(
        "request_id", (F.col("elapsed_us") / HOUR_MICROSECONDS).alias("elapsed_hours"),
        (F.col("working_us") / HOUR_MICROSECONDS).alias("working_hours"),
        (F.col("elapsed_us") <= target).cast("int").alias("met_elapsed"),
        (F.col("working_us") <= target).cast("int").alias("met_working"))


def open_workload_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests opened, closed and outstanding at the end of every day, for each department.

    Each request is two events, its submission and its closing day. Events are counted per department and day before
    they meet the grid of days, where a running total turns them into the outstanding requests. A request resolved before
    its submission closes on the day it was submitted.
    """
    w = RequestWarehouse(spark, source_dir)
    opened_on = F.to_date("submitted_at")
    closed_on = F.when(F.col("resolved_at").isNotNull(), F.to_date(F.greatest("submitted_at", "resolved_at")))
    events = w.staged.filter(F.col("submitted_at").isNotNull()).select("department_id", F.inline(F.array(
        F.struct(opened_on.alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(closed_on.alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))))
    daily = w.publish(events.filter(F.col("day").isNotNull()).groupBy("department_id", "day").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed")), "intermediate", "int_department_day_events")

    span = daily.filter(F.col("opened") > 0).agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    days = F.sequence(F.lit(span["first"]).cast("date"), F.lit(span["last"]).cast("date"))
    grid = w.departments.select("department_id", "department_name", F.explode(days).alias("day"))
    dense = densify(grid, daily, ["department_id", "day"], ["opened", "closed"])
    dense = running_total(dense.withColumn("net", F.col("opened") - F.col("closed")), "net", ["department_id"], ["day"],
                          "outstanding")
    return dense.select("department_id", "department_name", "day", "opened", "closed", "outstanding")


def resolution_reach_by_service(spark: SparkSession, source_dir: str, limits=REACH_HOURS) -> DataFrame:
    """Per service, the requests resolved within each limit and the districts that they lie in.

    The limits are nested, so a district counts for a limit if its fastest request keeps it: one minimum per service and
    district replaces a distinct count for every limit.
    """
    hours = F.when(F.col("is_open") == 0, F.col("resolution_hours"))
    per_district = RequestWarehouse(spark, source_dir).fact.groupBy("service_id", "district_id").agg(
        F.min(hours).alias("fastest"), *[F.count_if(hours <= limit).alias(f"requests_{limit}h") for limit in limits])
    known = F.col("district_id").isNotNull()
    return per_district.groupBy("service_id").agg(
        *[F.sum(f"requests_{limit}h").alias(f"requests_{limit}h") for limit in limits],
        *[F.count_if(known & (F.col("fastest") <= limit)).alias(f"districts_{limit}h") for limit in limits])
