"""The request warehouse: staging, enrichment, fact, dimensions, marts and features.

Each model is a function from DataFrames to a DataFrame, so a whole chain
(raw text to mart) is one Catalyst plan: a scan, one shuffle on ``request_id``
for the dedupe, broadcast joins to the small dimensions, and a partial-then-final
aggregation on the mart's grouping key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions import (calendar_features, clean_priority, empty_to_null, fold_missing,
                              null_out_of_range, ordinal_encode, out_of_range_flag,
                              parse_iso_timestamp, parse_mixed_timestamp, resolution_band,
                              round_half_twentieths, round_ratio_half_up, round_tenths_mean,
                              sla_met)
from sluice.operators.relational import computed_once, deduplicate, lookup, period_change, running_total
from sluice.sources.tables import RAW_REQUEST_COLUMNS

# Accepted range of resolution hours: above 0, at most one year.
MAX_RESOLUTION_HOURS = 8760

HOURS_TYPE = "decimal(18,1)"

STAGED_COLUMNS = [
    "request_id", "submitted_at", "resolved_at", "service_id", "channel_id", "district_id",
    "department_id", "priority", "status", "resolution_hours", "satisfaction_score",
    "citizen_age_band", "has_invalid_duration", "has_impossible_timestamps",
]

FACT_COLUMNS = [
    "request_id", "service_id", "channel_id", "district_id", "department_id", "submitted_at",
    "resolved_at", "submitted_month_start", "status", "priority", "priority_rank",
    "resolution_hours", "target_resolution_hours", "sla_met", "resolution_band",
    "satisfaction_score", "is_open", "has_invalid_duration", "has_impossible_timestamps",
]

# The eight features known when a request is logged.
HONEST_FEATURES = [
    "submitted_hour", "submitted_dow", "submitted_month", "is_weekend", "is_digital",
    "population", "priority_rank", "target_resolution_hours",
]

FEATURE_COLUMNS = ["request_id", "sla_met", "resolution_hours"] + HONEST_FEATURES + ["satisfaction_score"]


def parse_copy_keys(raw: DataFrame) -> DataFrame:
    """Landed rows with what decides between the copies of a request parsed; the rest stays text.

    Adds ``__request_id``, ``__submitted_at`` and ``__resolved_at``.
    """
    return raw.select(
        *RAW_REQUEST_COLUMNS, "extracted_at",
        F.col("request_id").try_cast("bigint").alias("__request_id"),
        parse_mixed_timestamp("submitted_at").alias("__submitted_at"),
        parse_iso_timestamp(empty_to_null("resolved_at")).alias("__resolved_at"),
    )


def type_parsed_requests(parsed: DataFrame) -> DataFrame:
    """Type and clean landed rows whose keys are parsed already (warehouse profile).

    Adds the private column ``__extracted_at`` and the landed text columns prefixed ``__raw_``.
    """
    hours = F.col("resolution_hours").try_cast(HOURS_TYPE)
    typed = parsed.select(
        F.col("__request_id").alias("request_id"),
        F.col("__submitted_at").alias("submitted_at"),
        F.col("__resolved_at").alias("resolved_at"),
        F.col("service_id").try_cast("bigint").alias("service_id"),
        F.col("channel_id").try_cast("bigint").alias("channel_id"),
        F.col("district_id").try_cast("bigint").alias("district_id"),
        F.col("department_id").try_cast("bigint").alias("department_id"),
        clean_priority("priority").alias("priority"),
        F.col("status"),
        null_out_of_range(hours, 0, MAX_RESOLUTION_HOURS).alias("resolution_hours"),
        empty_to_null("satisfaction_score").try_cast(HOURS_TYPE).alias("satisfaction_score"),
        fold_missing("citizen_age_band").alias("citizen_age_band"),
        out_of_range_flag(hours, 0, MAX_RESOLUTION_HOURS).alias("has_invalid_duration"),
        F.col("extracted_at").alias("__extracted_at"),
        *[F.col(c).alias(f"__raw_{c}") for c in RAW_REQUEST_COLUMNS],
    )
    return typed.withColumn(
        "has_impossible_timestamps",
        F.col("resolved_at").isNotNull() & (F.col("resolved_at") < F.col("submitted_at")),
    )


def type_raw_requests(raw: DataFrame) -> DataFrame:
    """Type and clean every landed row, keeping the columns that decide which copy survives."""
    return type_parsed_requests(parse_copy_keys(raw))


def preferred_copies(raw: DataFrame) -> DataFrame:
    """One landed row per ``request_id``, with its keys parsed.

    Parsed submission first, then earliest resolution (NULL last), earliest extract, and the smallest landed text column by
    column (NULL last). Copies are compared as they landed, so sorts and the shuffle carry no typed columns besides.
    """
    order = [F.col("__submitted_at").isNull().asc(), F.col("__resolved_at").asc_nulls_last(),
             F.col("extracted_at").asc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in RAW_REQUEST_COLUMNS]
    return deduplicate(parse_copy_keys(raw), ["__request_id"], order)


def preference_key() -> Column:
    """The warehouse's copy preference as one orderable struct (smaller wins; NULLs last where the rule says)."""
    def last(c):
        return [F.col(c).isNull(), F.col(c)]
    fields = [F.col("submitted_at").isNull(), *last("resolved_at"), *last("__extracted_at")]
    for c in RAW_REQUEST_COLUMNS:
        fields += last(f"__raw_{c}")
    return F.struct(*[f.alias(f"k{i}") for i, f in enumerate(fields)])


def stage_requests(raw: DataFrame, keep_text: list[str] | tuple = ()) -> DataFrame:
    """Warehouse staging: typed, cleaned, one row per ``request_id``.

    ``keep_text`` names landed columns whose text follows as ``landed_<column>``, from the copy that was kept.
    """
    return type_parsed_requests(preferred_copies(raw)).select(
        *STAGED_COLUMNS, *[F.col(f"__raw_{c}").alias(f"landed_{c}") for c in keep_text])


def enrich_requests(staged: DataFrame, services: DataFrame, channels: DataFrame,
                    districts: DataFrame, departments: DataFrame, extra: list[str] | tuple = ()) -> DataFrame:
    """Join the four dimensions (left: orphans keep NULLs) and derive calendar and SLA columns.

    ``extra`` names input columns carried through in front of the output.
    """
    svc = services.select("service_id", "service_name", F.col("category").alias("service_category"),
                          "target_resolution_hours")
    chn = channels.select("channel_id", "channel_name", "is_digital")
    dst = districts.select("district_id", "district_name", "region", "population")
    dep = departments.select("department_id", "department_name")
    joined = lookup(lookup(lookup(lookup(staged, svc, "service_id"), chn, "channel_id"),
                           dst, "district_id"), dep, "department_id")
    derived = {
        **calendar_features("submitted_at"),
        "priority_rank": ordinal_encode("priority"),
        "sla_met": sla_met("status", "resolution_hours", "target_resolution_hours"),
        "resolution_band": resolution_band("resolution_hours", "target_resolution_hours"),
        "is_open": F.when(F.col("status") == "Open", 1).otherwise(0),
    }
    out = joined.withColumns(derived)
    return out.select(
        *extra,
        "request_id", "submitted_at", "resolved_at", "status", "priority", "resolution_hours",
        "satisfaction_score", "citizen_age_band", "has_invalid_duration", "has_impossible_timestamps",
        "service_id", "service_name", "service_category", "target_resolution_hours",
        "channel_id", "channel_name", "is_digital",
        "district_id", "district_name", "region", "population",
        "department_id", "department_name",
        "submitted_hour", "submitted_dow", "submitted_month", "submitted_month_start",
        F.col("is_weekend").cast("int").alias("is_weekend"),
        F.col("priority_rank").cast("int").alias("priority_rank"),
        F.col("sla_met").cast("int").alias("sla_met"),
        "resolution_band",
        F.col("is_open").cast("int").alias("is_open"),
    )


def fact_service_requests(enriched: DataFrame) -> DataFrame:
    """The 19-column request fact."""
    return enriched.select(*FACT_COLUMNS)


def dim_service(services: DataFrame) -> DataFrame:
    return services.select("service_id", "service_name", F.col("category").alias("service_category"),
                           "target_resolution_hours")


def dim_channel(channels: DataFrame) -> DataFrame:
    return channels.select("channel_id", "channel_name", "is_digital")


def dim_district(districts: DataFrame) -> DataFrame:
    return districts.select("district_id", "district_name", "region", "population")


def dim_department(departments: DataFrame) -> DataFrame:
    return departments.select("department_id", "department_name")


def _tenths(c: str) -> Column:
    return (F.col(c) * 10).cast("long")


def sla_performance_mart(enriched: DataFrame) -> DataFrame:
    """Per service and submission month: volumes, judged and met counts, rate, hours, satisfaction, still open.

    Means and the rate are rounded exactly (integer arithmetic on tenths), the
    median is the interpolated exact percentile. Groups with NULL keys are kept.
    """
    keys = [F.col("submitted_month_start").alias("month_start"), "service_id", "service_name",
            "service_category"]
    agg = enriched.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("sla_met").alias("requests_judged"),
        F.sum("sla_met").alias("requests_within_sla"),
        F.sum(_tenths("resolution_hours")).alias("__hours_tenths"),
        F.count("resolution_hours").alias("__hours_n"),
        F.percentile(F.col("resolution_hours").cast("double"), 0.5).alias("__hours_median"),
        F.sum(_tenths("satisfaction_score")).alias("__score_tenths"),
        F.count("satisfaction_score").alias("__score_n"),
        F.sum("is_open").alias("still_open"),
    )
    return agg.select(
        "month_start", "service_id", "service_name", "service_category",
        F.col("requests").cast("long").alias("requests"),
        F.col("requests_judged").cast("long").alias("requests_judged"),
        F.col("requests_within_sla").cast("long").alias("requests_within_sla"),
        round_ratio_half_up("requests_within_sla", "requests_judged", 4, 10).alias("sla_met_rate"),
        round_tenths_mean("__hours_tenths", "__hours_n", 1, 18).alias("mean_resolution_hours"),
        round_half_twentieths("__hours_median").alias("median_resolution_hours"),
        round_tenths_mean("__score_tenths", "__score_n", 2, 10).alias("mean_satisfaction"),
        F.col("still_open").cast("long").alias("still_open"),
    )


def month_range(df: DataFrame, month_col: str) -> Column:
    """Every month from the earliest to the latest non-NULL month in ``df``, both included (an array)."""
    lo = df.select(F.min(month_col)).scalar()
    hi = df.select(F.max(month_col)).scalar()
    return F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))


def department_backlog_mart(enriched: DataFrame, departments: DataFrame) -> DataFrame:
    """Per department and month on a dense grid: opened, closed, unresolved, cumulative backlog and change.

    The activity is aggregated before it meets the grid, so only
    departments x months rows are ever joined or windowed.
    """
    activity = (enriched.filter(F.col("submitted_month_start").isNotNull())
                .groupBy("department_id", F.col("submitted_month_start").alias("month_start"))
                .agg(F.count(F.lit(1)).alias("requests_opened"),
                     F.count(F.when(F.col("status") != "Open", 1)).alias("requests_closed"),
                     F.sum("is_open").alias("unresolved_opened_this_month")))
    activity = computed_once(activity)
    grid = (departments.select("department_id", "department_name")
            .withColumn("month_start", F.explode(month_range(activity, "month_start"))))
    dense = grid.join(activity, ["department_id", "month_start"], "left")
    measures = ["requests_opened", "requests_closed", "unresolved_opened_this_month"]
    dense = dense.select("department_id", "department_name", F.col("month_start").cast("date").alias("month_start"),
                         *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in measures])
    dense = running_total(dense, "unresolved_opened_this_month", ["department_id"], ["month_start"],
                          "cumulative_backlog")
    dense = period_change(dense, "unresolved_opened_this_month", ["department_id"], ["month_start"],
                          "backlog_added_change")
    return dense.select("department_id", "department_name", "month_start", *measures,
                        F.col("cumulative_backlog").cast("long").alias("cumulative_backlog"),
                        F.col("backlog_added_change").cast("long").alias("backlog_added_change"))


def ml_request_features(enriched: DataFrame) -> DataFrame:
    """Label, two outcomes and the eight features known at logging time, one row per request."""
    return enriched.select(
        "request_id", "sla_met", "resolution_hours", "submitted_hour", "submitted_dow",
        "submitted_month", "is_weekend",
        F.col("is_digital").cast("int").alias("is_digital"),
        "population", "priority_rank", "target_resolution_hours", "satisfaction_score",
    )
