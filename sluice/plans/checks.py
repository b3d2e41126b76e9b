"""Data-quality jobs over the request warehouse; each takes ``(spark, source_dir)``.

Every job returns the violating rows (or one verdict row per test), so an
empty result is a pass. Run times (``as_of``) are parameters, never the clock,
so a re-run gives the same answer.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import month_start, parse_mixed_timestamp
from sluice.functions.common import ntz_literal
from sluice.operators import quality as q
from sluice.operators.relational import compare_counts, lookup, symmetric_difference
from sluice.plans import warehouse as wh
from sluice.plans.context import RequestWarehouse
from sluice.plans.history import replay_history
from sluice.plans.notebook import clean_requests
from sluice.sources.tables import RAW_REQUEST_COLUMNS

FRESHNESS_AS_OF = dt.datetime(2026, 3, 1)
RECENCY_AS_OF = dt.datetime(2026, 1, 1)
# Raw priority codes that are mis-keyed numbers rather than labels.
FORBIDDEN_PRIORITY_CODES = ["1", "2", "3"]

# Foreign keys of a staged request and the dimension that holds each.
FOREIGN_KEYS = [("service_id", "services"), ("channel_id", "channels"),
                ("district_id", "districts"), ("department_id", "departments")]


def orphan_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged requests whose service, channel, district or department id has no dimension row."""
    w = RequestWarehouse(spark, source_dir)

    def named(key):
        return F.struct(F.lit(key).alias("key_column"), F.col(key).alias("key_value"))

    # All keys of a request at once, so that requests are staged once.
    keys = w.staged.select("request_id", F.explode(F.array(*[named(key) for key, _ in FOREIGN_KEYS])).alias("key"))
    known = reduce(DataFrame.unionByName, [w.table(dim).filter(F.col(key).isNotNull()).select(named(key).alias("key"))
                                           for key, dim in FOREIGN_KEYS])
    bad = q.relationships(keys.filter(F.col("key.key_value").isNotNull()), "key", known, "key")
    return bad.select("request_id", "key.key_column", "key.key_value")


def source_freshness(spark: SparkSession, source_dir: str, as_of: dt.datetime = FRESHNESS_AS_OF) -> DataFrame:
    """Age of the newest parseable submission at ``as_of``: warn after 30 days, error after 90."""
    raw = RequestWarehouse(spark, source_dir).raw_requests
    return q.freshness(raw, parse_mixed_timestamp("submitted_at"), as_of,
                       warn_after=dt.timedelta(days=30), error_after=dt.timedelta(days=90))


def district_recency(spark: SparkSession, source_dir: str, as_of: dt.datetime = RECENCY_AS_OF) -> DataFrame:
    """Districts whose latest request is older than seven days before ``as_of``."""
    staged = RequestWarehouse(spark, source_dir).staged
    return q.recency(staged, "submitted_at", as_of, dt.timedelta(days=7), ["district_id"])


def history_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions of the service history with NULL, non-increasing or overlapping validity ranges."""
    history = replay_history(RequestWarehouse(spark, source_dir).table("service_catalog_extracts"))
    bad = q.mutually_exclusive_ranges(history, "valid_from", "valid_to", ["service_id"], gaps="allowed",
                                      zero_length_range_allowed=False,
                                      open_upper=F.lit(dt.date(9999, 12, 31)))
    return bad.select("service_id", "valid_from", "valid_to", "violation")


def backlog_months_sequential(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backlog rows whose month is not the previous row's month plus one, per department."""
    mart = RequestWarehouse(spark, source_dir).backlog_mart
    bad = q.sequential_values(mart.select("department_id", "month_start"), "month_start", 1,
                              group_by=["department_id"], datepart="month")
    return bad.select("department_id", "month_start", F.col("previous_value").alias("previous_month_start"))


def satisfaction_null_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Services where fewer than half of the requests carry a satisfaction score."""
    fact = RequestWarehouse(spark, source_dir).fact
    return q.not_null_proportion(fact, "satisfaction_score", 0.5, 1.0, ["service_id"])


def landing_vs_fact_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per submission month in the landed extract against the fact; one-sided months pass."""
    w = RequestWarehouse(spark, source_dir)
    landing = w.raw_requests.select(month_start(parse_mixed_timestamp("submitted_at")).alias("month_start"))
    fact = w.fact.select(F.col("submitted_month_start").alias("month_start"))
    c = compare_counts(landing, fact, ["month_start"])
    return c.select("month_start", F.col("a_rows").alias("landing_rows"), F.col("b_rows").alias("fact_rows"),
                    (F.col("a_rows") - F.col("b_rows")).alias("difference"), "one_side_only")


def notebook_sla_mart(notebook: DataFrame, services: DataFrame) -> DataFrame:
    """The SLA mart's grouping and counts computed from the notebook profile."""
    svc = services.select("service_id", "service_name", F.col("category").alias("service_category"))
    enriched = notebook.join(svc, "service_id", "left").withColumn(
        "submitted_month_start", month_start("submitted_at")).withColumn(
        "resolution_hours", F.lit(None).cast("decimal(18,1)")).withColumn(
        "satisfaction_score", F.lit(None).cast("decimal(18,1)")).withColumn(
        "is_open", F.when(F.col("status") == "Open", 1).otherwise(0))
    return wh.sla_performance_mart(enriched)


def profiles_mart_equality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart rows (counts and rate to 2 places) that differ between the warehouse and notebook profiles."""
    w = RequestWarehouse(spark, source_dir)
    cols = ["month_start", "service_id", "requests", "requests_judged", "requests_within_sla", "sla_met_rate"]

    def prep(mart: DataFrame) -> DataFrame:
        return mart.select(*cols[:-1], F.round("sla_met_rate", 2).cast("decimal(10,2)").alias("sla_met_rate"))

    a = prep(w.sla_mart)
    b = prep(notebook_sla_mart(clean_requests(w.raw_requests, w.services), w.services))
    return symmetric_difference(a, b, cols)


def possible_double_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Same service, district and minute of submission seen more than once in the fact."""
    fact = RequestWarehouse(spark, source_dir).fact
    keys = ["service_id", "district_id", "submitted_at"]
    return q.unique_combination_of_columns(fact, keys).select(*keys, F.col("n_records").alias("requests"))


def priority_not_constant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Services whose requests all share one non-NULL priority."""
    fact = RequestWarehouse(spark, source_dir).fact
    return q.not_constant(fact, "priority", ["service_id"]).select("service_id", "priority")


def blank_raw_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw text column: values blank after trimming, and NULL values. One pass over the extract."""
    raw = RequestWarehouse(spark, source_dir).raw_requests
    aggs = []
    for c in RAW_REQUEST_COLUMNS:
        aggs.append(F.count_if(F.trim(F.col(c)) == "").alias(f"{c}__blank"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
    wide = raw.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__blank`, `{c}__null`" for c in RAW_REQUEST_COLUMNS)
    return wide.selectExpr(
        f"stack({len(RAW_REQUEST_COLUMNS)}, {stack}) AS (column_name, blank_values, null_values)"
    ).select("column_name", F.col("blank_values").cast("long"), F.col("null_values").cast("long"))


def raw_hours_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed rows with hours outside (0, 8760]; NULL passes."""
    raw = RequestWarehouse(spark, source_dir).raw_requests
    typed = raw.select(F.col("request_id").try_cast("bigint").alias("request_id"),
                       F.col("resolution_hours").try_cast(wh.HOURS_TYPE).alias("resolution_hours"))
    return typed.filter((F.col("resolution_hours") <= 0) | (F.col("resolution_hours") > wh.MAX_RESOLUTION_HOURS))


def service_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """(service_id, requests) pairs that differ between the landed extract and the fact."""
    w = RequestWarehouse(spark, source_dir)
    landing = w.raw_requests.select(F.col("service_id").try_cast("bigint").alias("service_id"))
    diff = q.cardinality_equality(landing, "service_id", w.fact, "service_id")
    side = F.when(F.col("side") == "a_minus_b", "landing").otherwise("fact")
    return diff.select(side.alias("side"), F.col("value").alias("service_id"), F.col("n").alias("requests"))


def judged_have_target(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judged fact rows whose service has no target in the current catalogue."""
    w = RequestWarehouse(spark, source_dir)
    bad = q.relationships_where(w.fact, "service_id", w.services, "service_id",
                                from_condition=F.col("sla_met").isNotNull(),
                                to_condition=F.col("target_resolution_hours").isNotNull())
    return bad.select("request_id", "service_id")


def district_has_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Districts without a single satisfaction score, with their request counts."""
    fact = RequestWarehouse(spark, source_dir).fact
    return (fact.groupBy("district_id")
            .agg(F.count("satisfaction_score").alias("filled"), F.count(F.lit(1)).alias("requests"))
            .filter(F.col("filled") == 0).select("district_id", "requests"))


def band_agrees_with_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows labelled as met whose band says Slow."""
    fact = RequestWarehouse(spark, source_dir).fact
    implied = ~(F.col("sla_met") == 1) | F.col("resolution_band").isin("Fast", "On-time")
    return q.expression_is_true(fact, implied).select("request_id", "resolution_band", "target_resolution_hours")


def forbidden_priority_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw priority codes on the forbidden list, with the rows holding each."""
    raw = RequestWarehouse(spark, source_dir).raw_requests
    trimmed = raw.select(F.trim("priority").alias("priority"))
    return q.not_accepted_values(trimmed, "priority", FORBIDDEN_PRIORITY_CODES).select(
        "priority", F.col("n_records").alias("rows"))


def with_known_keys(requests: DataFrame, w: RequestWarehouse) -> DataFrame:
    """Add ``knows_<key>`` for each foreign key: true where its dimension has a row, NULL where it doesn't."""
    for key, dim in FOREIGN_KEYS:
        requests = lookup(requests, w.table(dim).select(key).distinct().withColumn(f"knows_{key}", F.lit(True)), key)
    return requests


def staged_row_tests(submitted_text: Column | None = None) -> list[q.RowTest]:
    """The tests that a single staged request (with known keys) passes or fails.

    ``submitted_text`` is shown for a missing submission time instead of the missing value.
    """
    def name(test: str, column: str) -> str:
        return f"{test}__stg_service_requests__{column}"

    def outside(column: str, values: list[str]) -> q.RowTest:
        return q.RowTest(name("accepted_values", column), ~F.col(column).isin(values), value=F.col(column))

    return [
        q.RowTest(name("not_null", "submitted_at"), F.col("submitted_at").isNull(), value=submitted_text),
        outside("priority", ["Low", "Medium", "High"]), outside("status", ["Resolved", "Open", "Reopened"]),
        *[q.RowTest(name("relationships", key), F.col(key).isNotNull() & F.col(f"knows_{key}").isNull(),
                    value=F.col(key)) for key, _ in FOREIGN_KEYS],
    ]


def quarantine(w: RequestWarehouse) -> tuple[DataFrame, DataFrame]:
    """Stage the requests and write those that pass all row tests apart from those that fail one.

    Each request is tagged with all tests that it fails in the same pass that stages it. One write then puts accepted
    and rejected requests into folders of their own, so none is lost or in both. Returns the accepted requests with the
    columns of staging, and one row per rejected request and failed test; both replace the tables of the last run.
    """
    staged = with_known_keys(wh.stage_requests(w.raw_requests, keep_text=["submitted_at"]), w)
    tagged = q.tag_failures(staged, staged_row_tests(F.col("landed_submitted_at"))).select(
        *wh.STAGED_COLUMNS, "failed_tests", (F.size("failed_tests") == 0).alias("is_accepted"))
    tagged = w.publish(tagged, "staging", "tested_service_requests", partition_by=["is_accepted"])
    rejected = tagged.filter(~F.col("is_accepted")).select("request_id", F.inline("failed_tests"))
    return (tagged.filter("is_accepted").select(*wh.STAGED_COLUMNS),
            w.publish(rejected, "staging", "quarantined_service_requests"))


def quarantine_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged requests that fail a row test, with each test and the value it saw; all others are written for publishing."""
    return quarantine(RequestWarehouse(spark, source_dir, area="quarantine"))[1]


RECENT_FROM = dt.datetime(2025, 10, 1)


def checks_with_thresholds(spark: SparkSession, source_dir: str, recent_from: dt.datetime = RECENT_FROM) -> DataFrame:
    """Checks of the request fact that cover some of its rows and bear a stated number of failures, in one scan.

    ``retired_service_seen`` wants failures: the history before ``recent_from`` must still hold services that have left
    the catalogue since.
    """
    w = RequestWarehouse(spark, source_dir)
    services = w.services.select("service_id", F.lit(True).alias("in_catalogue")).distinct()
    unknown = F.col("service_id").isNotNull() & F.col("in_catalogue").isNull()
    recent = F.col("submitted_at") >= ntz_literal(recent_from)
    report = q.row_test_report(lookup(w.fact, services, "service_id"), [
        q.RowTest("submitted_at_known", F.col("submitted_at").isNull(), error_if="> 1000"),
        q.RowTest("resolved_has_time", F.col("resolved_at").isNull(), F.col("status") == "Resolved"),
        q.RowTest("closed_hours_valid", F.col("has_invalid_duration"), F.col("is_open") == 0,
                  warn_if="> 100", error_if="> 10000"),
        q.RowTest("recent_service_known", unknown, recent, error_if="> 100"),
        q.RowTest("retired_service_seen", unknown, ~recent, warn_if=None, error_if="< 1"),
    ])
    return report.withColumnRenamed("test_name", "check_name")


def warehouse_test_report(w: RequestWarehouse) -> DataFrame:
    """Failures, severity and verdict of the warehouse's 34 tests.

    Tests on single rows share one scan of their table; only uniqueness needs jobs of its own.
    """
    fact, backlog = w.fact, w.backlog_mart
    hours, target = F.col("resolution_hours"), F.col("target_resolution_hours")
    months = backlog.select(F.count_distinct("month_start")).scalar()
    per_department = backlog.groupBy("department_id").agg(F.count(F.lit(1)).alias("months_present"))
    staged_tests = [replace(test, value=test.value if test.name.startswith("accepted_values") else None)
                    for test in staged_row_tests()]
    groups = [
        (with_known_keys(w.staged, w), [
            q.RowTest("not_null__stg_service_requests__request_id", F.col("request_id").isNull()), *staged_tests]),
        (fact, [
            q.RowTest("not_null__fct_service_requests__request_id", F.col("request_id").isNull()),
            q.RowTest("accepted_values__fct_service_requests__sla_met", ~F.col("sla_met").isin(0, 1),
                      value=F.col("sla_met")),
            q.RowTest("accepted_values__fct_service_requests__resolution_band",
                      ~F.col("resolution_band").isin("Fast", "On-time", "Slow"), value=F.col("resolution_band")),
            q.RowTest("assert_no_zero_hour_resolutions", hours <= 0),
            q.RowTest("assert_resolution_after_submission", F.col("resolved_at") < F.col("submitted_at"), error_if=None),
            q.RowTest("assert_sla_met_agrees_with_target",
                      F.col("sla_met") != F.when(hours <= target, 1).otherwise(0)),
        ]),
        (backlog, [q.RowTest("not_null__mart_department_backlog__cumulative_backlog",
                             F.col("cumulative_backlog").isNull())]),
        (per_department, [q.RowTest("assert_backlog_spine_is_dense", F.col("months_present") != months)]),
    ]
    keyed = [("stg_service_requests", w.staged, "request_id"), ("fct_service_requests", fact, "request_id")]
    for name, dim, key in [("service", wh.dim_service(w.services), "service_id"),
                           ("channel", wh.dim_channel(w.channels), "channel_id"),
                           ("district", wh.dim_district(w.districts), "district_id"),
                           ("department", wh.dim_department(w.departments), "department_id")]:
        for model, df in [(f"stg_{name}s", w.table(f"{name}s")), (f"dim_{name}", dim)]:
            keyed.append((model, df, key))
            groups.append((df, [q.RowTest(f"not_null__{model}__{key}", F.col(key).isNull())]))

    reports = [q.row_test_report(df, tests).select(
        "test_name", "failures",
        F.when(F.col("test_name").isin([t.name for t in tests if t.error_if is None]), "warn").otherwise("error")
        .alias("severity"),
        F.when(F.col("status") == "error", "fail").otherwise(F.col("status")).alias("status")) for df, tests in groups]
    reports.append(q.quality_report([q.Check(f"unique__{model}__{key}", q.unique(df, key)) for model, df, key in keyed]))
    return reduce(DataFrame.unionByName, reports)


def publish_models(w: RequestWarehouse) -> RequestWarehouse:
    """Write the staging table, fact and backlog mart, and point the warehouse at the written tables."""
    w.__dict__["staged"] = w.publish(w.staged, "staging", "stg_service_requests")
    w.__dict__["fact"] = w.publish(w.fact, "marts", "fct_service_requests",
                                   partition_by=["submitted_month_start"])
    w.__dict__["backlog_mart"] = w.publish(w.backlog_mart, "marts", "mart_department_backlog")
    return w


def warehouse_test_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the models, then report failures, severity and verdict of each of the 34 tests."""
    w = publish_models(RequestWarehouse(spark, source_dir))
    return warehouse_test_report(w)
