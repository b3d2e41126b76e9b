"""Exploratory and reporting jobs over the warehouse; each takes ``(spark, source_dir)``.

These answer the analysts' questions (how skewed are resolution times, are
digital requests faster, which priorities miss their targets) with Spark
aggregations; only final, small results ever leave the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions import (daypart, parse_iso_timestamp, parse_mixed_timestamp, round_ratio_half_up,
                              sla_ratio, slugify_text, surrogate_key, url_host, url_parameter, url_path)
from sluice.operators import stats as st
from sluice.operators.relational import computed_once, lookup
from sluice.operators.reshape import pivot, unpivot
from sluice.plans.context import RequestWarehouse
from sluice.plans.warehouse import FEATURE_COLUMNS, month_range
from sluice.sources.tables import read_table

# Model-ready columns other than the key, in table order.
FEATURE_VALUE_COLUMNS = [c for c in FEATURE_COLUMNS if c != "request_id"]
DAILY_SPINE_START = dt.date(2024, 1, 1)
DAILY_SPINE_END = dt.date(2026, 1, 1)  # excluded
PRIORITY_VALUES = ["Low", "Medium", "High"]


def profile_raw_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed column: declared type, rows, filled values and exact distinct values."""
    return st.profile(RequestWarehouse(spark, source_dir).raw_requests)


def parse_loss_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many submission times a one-format parse loses, against the two-format parse."""
    raw = RequestWarehouse(spark, source_dir).raw_requests
    agg = raw.agg(F.count(F.lit(1)).alias("rows"),
                  F.count_if(parse_iso_timestamp("submitted_at").isNull()).alias("single"),
                  F.count_if(parse_mixed_timestamp("submitted_at").isNull()).alias("two"))
    rows = [F.struct(F.lit("single_format").alias("method"), F.col("rows").cast("long").alias("rows"),
                     F.col("single").cast("long").alias("lost")),
            F.struct(F.lit("two_formats").alias("method"), F.col("rows").cast("long").alias("rows"),
                     F.col("two").cast("long").alias("lost"))]
    out = agg.select(F.inline(F.array(*rows)))
    return out.withColumn("lost_share", F.try_divide(F.col("lost").cast("double"), F.col("rows").cast("double")))


def describe_numeric_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = RequestWarehouse(spark, source_dir).fact
    return st.describe_numeric(fact, ["resolution_hours", "satisfaction_score", "target_resolution_hours",
                                      "priority_rank"])


def describe_text_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = RequestWarehouse(spark, source_dir).fact
    return st.describe_text(fact, ["status", "priority", "resolution_band"])


def priority_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw priority spelling (NULL included) with its count and share of all landed rows."""
    raw = RequestWarehouse(spark, source_dir).raw_requests
    counts = raw.groupBy("priority").agg(F.count(F.lit(1)).alias("rows"))
    total = raw.select(F.count(F.lit(1))).scalar()
    return counts.select("priority", F.col("rows").cast("long"),
                         (F.col("rows").cast("double") / total.cast("double")).alias("share"))


def resolution_stats_by_priority(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = RequestWarehouse(spark, source_dir).fact
    out = st.group_stats(fact, ["priority"], "resolution_hours")
    return out.select("priority", F.col("count").cast("long"), "mean", "median", "std")


def round_ratio_half_even_double(numerator, denominator, places: int):
    """round(num / den, places) with ties to even, computed in integers and returned as a double."""
    n = F.col(numerator).cast("long") * F.lit(10 ** places).cast("long") if isinstance(numerator, str) else numerator
    d = F.col(denominator).cast("long") if isinstance(denominator, str) else denominator
    q = F.call_function("div", n, d)
    r = n - q * d
    twice = r * 2
    rounded = F.when(twice > d, q + 1).when(twice < d, q).otherwise(q + F.pmod(q, F.lit(2).cast("long")))
    return F.when(d > 0, rounded.cast("double") / float(10 ** places))


def sla_rate_by_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """SLA met percentage by channel, by digital flag and by priority, over labelled requests."""
    e = RequestWarehouse(spark, source_dir).enriched.filter(F.col("sla_met").isNotNull())
    counts = computed_once(e.groupBy("channel_name", "is_digital", "priority").agg(
        F.count(F.lit(1)).alias("judged"), F.sum("sla_met").alias("met")))
    groupings = [("channel", F.col("channel_name")),
                 ("digital", F.when(F.col("is_digital"), "true").when(~F.col("is_digital"), "false")),
                 ("priority", F.col("priority"))]
    parts = None
    for name, value in groupings:
        g = (counts.select(value.alias("group_value"), "judged", "met").filter(F.col("group_value").isNotNull())
             .groupBy("group_value").agg(F.sum("judged").alias("judged"), F.sum("met").alias("met"))
             .select(F.lit(name).alias("grouping"), "group_value", F.col("judged").cast("long"),
                     F.col("met").cast("long")))
        parts = g if parts is None else parts.unionByName(g)
    hundred_met = F.col("met") * F.lit(1000).cast("long")
    return parts.withColumn("met_pct", round_ratio_half_even_double(hundred_met, F.col("judged"), 0) / 10.0)


def share_over_target(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per channel: requests, those over target, and the share, unknown ratios kept in the denominator."""
    e = RequestWarehouse(spark, source_dir).enriched.filter(F.col("channel_name").isNotNull())
    ratio = sla_ratio("resolution_hours", "target_resolution_hours")
    out = e.groupBy("channel_name").agg(F.count(F.lit(1)).alias("rows"),
                                        F.count_if(F.coalesce(ratio > 1, F.lit(False))).alias("over_target"))
    return out.select("channel_name", F.col("rows").cast("long"), F.col("over_target").cast("long"),
                      (F.col("over_target").cast("double") / F.col("rows").cast("double")).alias("share"))


def resolution_quantiles_by_service(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = RequestWarehouse(spark, source_dir).fact
    q = st.quantiles(fact, "resolution_hours", [0.25, 0.5, 0.75, 0.95], ["service_id"],
                     names=["q1", "median", "q3", "p95"])
    return q.select("service_id", F.col("n").cast("long"), "q1", "median", "q3",
                    (F.col("q3") - F.col("q1")).alias("iqr"), "p95")


def resolution_skew(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.skew(RequestWarehouse(spark, source_dir).fact, "resolution_hours").select(
        F.col("n").cast("long"), "mean", "median", "skew")


def feature_correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.corr_matrix(RequestWarehouse(spark, source_dir).published_features, FEATURE_VALUE_COLUMNS)


def mann_whitney_digital(spark: SparkSession, source_dir: str) -> DataFrame:
    """Are digital requests resolved faster? Two-sided Mann-Whitney U test with medians and their gap."""
    e = RequestWarehouse(spark, source_dir).enriched.filter(
        F.col("resolution_hours").isNotNull() & F.col("is_digital").isNotNull())
    mw = st.mann_whitney(e, "resolution_hours", F.col("is_digital"))
    return mw.select(F.col("n_1").alias("n_digital"), F.col("n_2").alias("n_other"),
                     F.col("median_1").alias("median_digital"), F.col("median_2").alias("median_other"),
                     (F.col("median_2") - F.col("median_1")).alias("median_gap"), "u_statistic", "z", "p_value")


def monthly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests per submission month over the full month range, empty months as 0."""
    fact = RequestWarehouse(spark, source_dir).fact.filter(F.col("submitted_month_start").isNotNull())
    counts = fact.groupBy(F.col("submitted_month_start").alias("month_start")).agg(F.count(F.lit(1)).alias("requests"))
    counts = computed_once(counts)
    months = spark.range(1).select(F.explode(month_range(counts, "month_start")).alias("month_start"))
    return months.join(counts, "month_start", "left").select(
        F.col("month_start").cast("date"), F.coalesce(F.col("requests"), F.lit(0)).cast("long").alias("requests"))


def resolution_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.histogram_tenths(RequestWarehouse(spark, source_dir).fact, "resolution_hours", 50)


def resolution_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kernel density of resolution hours for digital and other channels on a shared 200-point grid."""
    e = RequestWarehouse(spark, source_dir).enriched.filter(F.col("is_digital").isNotNull())
    e = e.withColumn("group_name", F.when(F.col("is_digital"), "digital").otherwise("other"))
    return st.gaussian_kde(e, "resolution_hours", "group_name", points=200)


def box_stats_by_service(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot numbers of resolution hours per catalogued service, ranked by median."""
    w = RequestWarehouse(spark, source_dir)
    fact = lookup(w.fact, w.services.select("service_id", "service_name"), "service_id", how="inner")
    box = st.box_stats(fact, "resolution_hours", ["service_id", "service_name"])
    rank = F.row_number().over(Window.orderBy("median", "service_id"))  # one row per service
    return box.select("service_id", "service_name", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                      F.col("outliers").cast("long"), rank.cast("int").alias("median_rank"))


def reaggregate_sla_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """SLA percentage per service over the whole period as a ratio of the mart's sums."""
    mart = RequestWarehouse(spark, source_dir).sla_mart
    out = mart.groupBy("service_name").agg(F.sum("requests_within_sla").alias("met"),
                                           F.sum("requests_judged").alias("judged"))
    return out.select("service_name", F.col("met").cast("long"), F.col("judged").cast("long"),
                      round_ratio_half_up(F.col("met") * 100, F.col("judged"), 1, 5).alias("sla_pct"))


def approx_quantiles_by_service(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and p95 of hours per service from mergeable sketches (rank error below n/10000)."""
    fact = RequestWarehouse(spark, source_dir).fact
    q = st.approx_quantiles(fact, "resolution_hours", [0.5, 0.95], ["service_id"], accuracy=10000,
                            names=["approx_median", "approx_p95"])
    return q.select("service_id", F.col("n").cast("long"), "approx_median", "approx_p95")


def approx_distinct_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed rows and a HyperLogLog++ estimate of distinct request ids per raw service id (0.5% rsd)."""
    raw = RequestWarehouse(spark, source_dir).raw_requests
    return raw.groupBy("service_id").agg(
        F.count(F.lit(1)).cast("long").alias("landed_rows"),
        F.approx_count_distinct("request_id", 0.005).cast("long").alias("approx_requests"))


def sla_rate_by_daypart(spark: SparkSession, source_dir: str) -> DataFrame:
    """SLA outcome by part of the day of submission: requests, judged, met and met percentage."""
    e = RequestWarehouse(spark, source_dir).enriched.filter(F.col("submitted_at").isNotNull())
    out = e.groupBy(daypart("submitted_at").alias("daypart")).agg(
        F.count(F.lit(1)).alias("requests"), F.count("sla_met").alias("judged"), F.sum("sla_met").alias("met"))
    return out.select("daypart", F.col("requests").cast("long"), F.col("judged").cast("long"),
                      F.col("met").cast("long"),
                      round_ratio_half_up(F.col("met") * 100, F.col("judged"), 1, 5).alias("met_pct"))


def frequent_column_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five most frequent age bands of closed requests, with counts and positions."""
    staged = RequestWarehouse(spark, source_dir).staged
    closed = ~(F.col("status") == "Open") | F.col("status").isNull()
    top = st.get_column_values(staged, "citizen_age_band", max_records=5, where=closed)
    return top.select("citizen_age_band", F.col("rows").cast("long"), F.col("position").cast("int"))


def busiest_district_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per submission month, the known district with the most requests (ties to the smaller id)."""
    w = RequestWarehouse(spark, source_dir)
    fact = w.fact.filter(F.col("submitted_month_start").isNotNull())
    counts = fact.groupBy(F.col("submitted_month_start").alias("month_start"), "district_id").agg(
        F.count(F.lit(1)).alias("requests"))
    counts = lookup(counts, w.districts.select("district_id", "district_name"), "district_id", how="inner")
    best = counts.groupBy("month_start").agg(
        F.min(F.struct((-F.col("requests")).alias("nr"), F.col("district_id").alias("d"),
                       F.col("district_name").alias("n"))).alias("b"))
    return best.select("month_start", F.col("b.d").alias("district_id"), F.col("b.n").alias("district_name"),
                       (-F.col("b.nr")).cast("long").alias("requests"))


def daily_volume_spine(spark: SparkSession, source_dir: str, start: dt.date = DAILY_SPINE_START,
                       end: dt.date = DAILY_SPINE_END) -> DataFrame:
    """Requests per department per day on a complete day spine (end excluded), quiet days as 0."""
    w = RequestWarehouse(spark, source_dir)
    days = F.sequence(F.lit(start), F.date_sub(F.lit(end), 1), F.expr("INTERVAL 1 DAY"))
    grid = w.departments.select("department_id", F.explode(days).alias("date_day"))
    day = F.to_date("submitted_at")
    counts = (w.fact.filter(F.col("submitted_at").isNotNull() & (day >= F.lit(start)) & (day < F.lit(end)))
              .groupBy("department_id", day.alias("date_day")).agg(F.count(F.lit(1)).alias("requests")))
    return grid.join(counts, ["department_id", "date_day"], "left").select(
        "department_id", "date_day", F.coalesce(F.col("requests"), F.lit(0)).cast("long").alias("requests"))


def service_district_month_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = RequestWarehouse(spark, source_dir).fact
    keys = fact.select("service_id", "district_id", "submitted_month_start").distinct()
    return keys.withColumn("surrogate_key", surrogate_key("service_id", "district_id", "submitted_month_start"))


def priority_pivot_by_service(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = RequestWarehouse(spark, source_dir).fact
    return pivot(fact, ["service_id"], "priority", PRIORITY_VALUES)


def unpivot_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return unpivot(RequestWarehouse(spark, source_dir).features, exclude=["request_id"])


def one_hot_channels(spark: SparkSession, source_dir: str) -> DataFrame:
    """One 0/1 column per catalogued channel, named by the channel's slug."""
    w = RequestWarehouse(spark, source_dir)
    # The channel list is a small dimension: its names become the output columns.
    channels = w.channels.select("channel_id", "channel_name").orderBy("channel_id").collect()
    e = w.enriched
    cols = [F.coalesce((F.col("channel_id") == F.lit(r["channel_id"])).cast("int"), F.lit(0))
            .alias(slugify_text(r["channel_name"])) for r in channels]
    return e.select("request_id", *cols)


def url_host_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    pages = read_table(spark, source_dir, "pages")
    return pages.groupBy(url_host("url").alias("host")).agg(F.count(F.lit(1)).cast("long").alias("pages"))


def url_paths_and_parameters(spark: SparkSession, source_dir: str) -> DataFrame:
    pages = read_table(spark, source_dir, "pages")
    return pages.select("page_id", url_path("url").alias("path"), url_parameter("url", "utm_source").alias("utm_source"))



def service_target_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every change of a service's resolution target in the catalogue history, with old and new target.

    Built from the type-2 history: consecutive versions of a service (by
    valid_from) whose targets differ; the change takes effect on the later
    version's valid_from. Renames and category fixes that keep the target are
    not revisions.
    """
    from sluice.plans.history import replay_history
    history = replay_history(RequestWarehouse(spark, source_dir).table("service_catalog_extracts"))
    w = Window.partitionBy("service_id").orderBy("valid_from")
    prev = history.withColumn("old_target", F.lag("target_resolution_hours").over(w)).withColumn(
        "prev_to", F.lag("valid_to").over(w))
    changed = prev.filter(F.col("old_target").isNotNull()
                          & ~F.col("old_target").eqNullSafe(F.col("target_resolution_hours"))
                          & F.col("prev_to").eqNullSafe(F.col("valid_from")))
    return changed.select("service_id", "service_name", F.col("valid_from").alias("changed_on"), "old_target",
                          F.col("target_resolution_hours").alias("new_target"))


def sla_gap_digital(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per service category: median hours and SLA met rate for digital and other channels, and their gaps.

    Medians are interpolated over requests with hours (open ones included, as
    in the mart); rates are over labelled requests. A category without one of
    the two channel groups has NULL gaps.
    """
    e = RequestWarehouse(spark, source_dir).enriched.filter(
        F.col("service_category").isNotNull() & F.col("is_digital").isNotNull())
    hours = F.col("resolution_hours").cast("double")
    dig, oth = F.col("is_digital"), ~F.col("is_digital")
    out = e.groupBy("service_category").agg(
        F.percentile(F.when(dig, hours), 0.5).alias("median_digital"),
        F.percentile(F.when(oth, hours), 0.5).alias("median_other"),
        F.avg(F.when(dig, F.col("sla_met"))).alias("met_rate_digital"),
        F.avg(F.when(oth, F.col("sla_met"))).alias("met_rate_other"))
    return out.select("service_category", "median_digital", "median_other",
                      (F.col("median_other") - F.col("median_digital")).alias("median_gap"),
                      "met_rate_digital", "met_rate_other",
                      (F.col("met_rate_digital") - F.col("met_rate_other")).alias("met_rate_gap"))


def surrogate_key_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Today's and the legacy key of each landed combination of service, district and age band.

    Legacy keys wrote NULL as empty text, so one key could stand for several combinations; those are flagged.
    """
    columns = ["service_id", "district_id", "citizen_age_band"]
    combinations = RequestWarehouse(spark, source_dir).raw_requests.groupBy(*columns).agg(
        F.count(F.lit(1)).alias("landed_rows"))
    keyed = combinations.select(*columns, surrogate_key(*columns, null_text="").alias("legacy_key"),
                                surrogate_key(*columns).alias("current_key"), "landed_rows")
    shared = F.count(F.lit(1)).over(Window.partitionBy("legacy_key")) > 1
    return keyed.withColumn("is_ambiguous", shared)
