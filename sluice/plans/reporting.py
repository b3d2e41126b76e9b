"""Reports over time: what was known when, what a new target changed, how long requests last, and what comes next."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions import month_start, round_ratio_half_up, sla_met
from sluice.operators.relational import broadcast_if_small, densify, lookup
from sluice.plans import warehouse as wh
from sluice.plans.context import RequestWarehouse
from sluice.plans.history import replay_history

log = logging.getLogger(__name__)

RATE_TYPE = "decimal(10,4)"
FORECAST_WEEKS = 8


def sla_mart_editions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly SLA figures as they were known at the end of each month in which rows were delivered.

    A later delivery can bring a better copy of a request. So each request is a few versions, each valid from the edition
    that brought it until the next: it is added to the figures there and taken off later. These changes are counted
    first, and a running total over the editions gives the figures, so no request is repeated for every edition.
    """
    w = RequestWarehouse(spark, source_dir)
    copies = lookup(wh.type_raw_requests(w.raw_requests), w.services.select("service_id", "target_resolution_hours"),
                    "service_id").select(
        "request_id", month_start("__extracted_at").alias("edition"), wh.preference_key().alias("preference"),
        F.struct(month_start("submitted_at").alias("month_start"), "service_id", sla_met(
            "status", "resolution_hours", "target_resolution_hours").cast("int").alias("met")).alias("figures"))
    by_edition = Window.partitionBy("request_id").orderBy("edition")
    best = F.min(F.struct("preference", "figures")).over(
        by_edition.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    versions = (copies.select("request_id", "edition", best.alias("best")).dropDuplicates(["request_id", "edition"])
                .select("edition", F.lead("edition").over(by_edition).alias("replaced"), "best.figures.*"))
    changes = versions.filter(F.col("month_start").isNotNull()).select("month_start", "service_id", "met", F.inline(F.array(
        F.struct("edition", F.lit(1).alias("sign")), F.struct(F.col("replaced").alias("edition"), F.lit(-1).alias("sign")))))
    changes = w.publish(
        changes.filter(F.col("edition").isNotNull()).groupBy("month_start", "service_id", "edition").agg(
            F.sum("sign").alias("requests"), F.coalesce(F.sum(F.when(F.col("met").isNotNull(), F.col("sign"))), F.lit(0))
            .alias("requests_judged"), F.coalesce(F.sum(F.col("sign") * F.col("met")), F.lit(0)).alias("requests_within_sla")),
        "reporting", "sla_edition_changes")

    measures = ["requests", "requests_judged", "requests_within_sla"]
    editions = [r[0] for r in w.raw_requests.select(month_start("extracted_at")).distinct().collect() if r[0]]
    unchanged = changes.select("month_start", "service_id").distinct().select(
        "*", F.explode(F.lit(editions).cast("array<date>")).alias("edition"),
        *[F.lit(0).cast("long").alias(m) for m in measures])
    series = Window.partitionBy("month_start", "service_id").orderBy("edition")
    figures = changes.unionByName(unchanged).groupBy("month_start", "service_id", "edition").agg(
        *[F.sum(m).alias(m) for m in measures]).withColumns({m: F.sum(m).over(series) for m in measures})
    shown = (F.col("edition") >= F.col("month_start")) & (F.col("requests") > 0)
    figures = figures.withColumn("sla_met_rate", F.when(
        shown, round_ratio_half_up("requests_within_sla", "requests_judged", 4, 10)))
    change = F.col("sla_met_rate") - F.lag("sla_met_rate").over(series)
    figures = figures.withColumn("requests_within_sla", F.when(F.col("requests_judged") > 0, F.col("requests_within_sla")))
    return figures.withColumn("rate_change", change.cast(RATE_TYPE)).filter(shown).select(
        "edition", "month_start", "service_id", *measures, "sla_met_rate", "rate_change")


def target_revision_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests before and after each revision of a service's target, judged against the old and the new one.

    Both sides end at the service's neighbouring revisions, so no other target was in force in between.
    """
    w = RequestWarehouse(spark, source_dir)
    by_version = Window.partitionBy("service_id").orderBy("valid_from")
    revisions = (replay_history(w.table("service_catalog_extracts"))
                 .withColumn("old_target", F.lag("target_resolution_hours").over(by_version))
                 .filter(F.col("old_target") != F.col("target_resolution_hours"))
                 .select("service_id", F.col("valid_from").alias("revised_on"), "old_target",
                         F.col("target_resolution_hours").alias("new_target")))
    by_revision = Window.partitionBy("service_id").orderBy("revised_on")
    revisions = revisions.withColumns({"previous": F.lag("revised_on").over(by_revision),
                                       "next": F.lead("revised_on").over(by_revision)})
    requests = w.staged.filter((F.coalesce("status", F.lit("")) != "Open") & F.col("submitted_at").isNotNull()
                               & F.col("resolution_hours").isNotNull()).select(
        "service_id", F.to_date("submitted_at").alias("day"), "resolution_hours")
    near = requests.join(broadcast_if_small(revisions), "service_id").filter(
        (F.col("previous").isNull() | (F.col("day") >= F.col("previous")))
        & (F.col("next").isNull() | (F.col("day") < F.col("next"))))
    after = F.col("day") >= F.col("revised_on")

    def share(side, target: str):
        return F.avg(F.when(side, (F.col("resolution_hours") <= F.col(target)).cast("double")))

    effects = near.groupBy("service_id", "revised_on").agg(
        F.count_if(~after).alias("requests_before"), F.count_if(after).alias("requests_after"),
        share(~after, "old_target").alias("met_old_before"), share(after, "old_target").alias("met_old_after"),
        share(after, "new_target").alias("met_new_after"))
    return (revisions.drop("previous", "next").join(effects, ["service_id", "revised_on"], "left")
            .fillna(0, ["requests_before", "requests_after"]))


def resolution_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each service's requests that are still unresolved at each age in hours (Kaplan-Meier).

    Open requests count as unresolved up to the age they have reached at the latest extract, instead of being dropped.
    Requests are counted by age first, so the windows see at most one row per service and hour.
    """
    w = RequestWarehouse(spark, source_dir)
    watched_until = F.lit(w.raw_requests.agg(F.max("extracted_at")).first()[0]).cast("timestamp_ntz")
    is_open = F.coalesce(F.col("status") == "Open", F.lit(False))
    ages = w.staged.select("service_id", "submitted_at", is_open.alias("is_open"),
                           F.when(is_open, watched_until).otherwise(F.col("resolved_at")).alias("until")).filter(
        F.col("until") >= F.col("submitted_at"))
    counts = ages.groupBy("service_id", F.timestamp_diff("HOUR", F.col("submitted_at"), F.col("until")).alias("age_hours")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("is_open")).alias("resolved"))
    by_service = Window.partitionBy("service_id")
    older = by_service.orderBy(F.desc("age_hours")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    younger = by_service.orderBy("age_hours").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = counts.withColumn("at_risk", F.sum("requests").over(older)).withColumn(
        "share_unresolved", F.product(1 - F.col("resolved") / F.col("at_risk")).over(younger))
    return curve.filter(F.col("resolved") > 0).select("service_id", "age_hours", "at_risk", "resolved", "share_unresolved")


def forecast_department_intake(spark: SparkSession, source_dir: str, weeks: int = FORECAST_WEEKS) -> DataFrame:
    """Expected requests per department and day for the latest quarter, as a test, and for the next one.

    A day's forecast is the mean of the same weekday over the last ``weeks`` weeks known: those before the test quarter
    for that quarter, and the latest ones for the next. The test's total error is logged beside that of repeating the last
    week, and the forecasts replace the published table.
    """
    w = RequestWarehouse(spark, source_dir)
    daily = w.publish(w.staged.filter(F.col("submitted_at").isNotNull()).groupBy(
        "department_id", F.to_date("submitted_at").alias("day")).agg(F.count(F.lit(1)).alias("actual")),
        "reporting", "department_daily_intake")
    first, latest = daily.agg(F.min("day"), F.max("day")).first()
    latest_day = F.lit(latest).cast("date")
    quarter = F.trunc(latest_day, "quarter")
    days = F.sequence(F.lit(first).cast("date"), F.date_sub(F.add_months(quarter, 6), 1))
    grid = w.departments.select("department_id", "department_name", F.explode(days).alias("day"))
    known = densify(grid, daily, ["department_id", "day"], ["actual"]).withColumn(
        "actual", F.when(F.col("day") <= latest_day, F.col("actual")))

    def by_weekday(until, last_weeks: int, name: str) -> DataFrame:
        past = known.filter((F.col("day") < until) & (F.col("day") >= F.date_sub(until, 7 * last_weeks)))
        return past.groupBy("department_id", F.weekday("day").alias("weekday")).agg(F.avg("actual").alias(name))

    keys = ["department_id", "weekday"]
    forecasts = known.filter(F.col("day") >= quarter).withColumn("weekday", F.weekday("day"))
    for profile in (by_weekday(quarter, weeks, "tested"), by_weekday(F.date_add(latest_day, 1), weeks, "coming"),
                    by_weekday(quarter, 1, "repeated")):
        forecasts = forecasts.join(broadcast_if_small(profile), keys, "left")
    in_test = F.col("day") < F.add_months(quarter, 3)
    forecasts = w.publish(forecasts.select(
        "department_id", "department_name", "day",
        F.coalesce(F.when(in_test, F.col("tested")).otherwise(F.col("coming")), F.lit(0.0)).alias("forecast"), "actual",
        F.coalesce("repeated", F.lit(0.0)).alias("repeated")), "reporting", "department_intake_forecast")
    errors = forecasts.agg(*[F.sum(F.abs(F.col(c) - F.col("actual"))).alias(c) for c in ("forecast", "repeated")]).first()
    log.warning("intake forecast: total absolute error %s, repeating the last week %s", errors["forecast"], errors["repeated"])
    return forecasts.drop("repeated")
