"""Type-2 history of the service catalogue.

``replay_history`` rebuilds every version from the monthly catalogue extracts
in one set-based pass: windows partitioned by ``service_id`` find where a
service's attributes change or where it is missing from an extract, and a
small table of extract dates supplies each date's neighbours. ``apply_snapshot``
is the incremental form: one extract applied to an existing history.
Both keep NULL equal to NULL when comparing attributes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.relational import broadcast_if_small

# Attributes whose change opens a new version.
CHECK_COLUMNS = ["service_name", "category", "target_resolution_hours"]
HISTORY_COLUMNS = ["service_id", "service_name", "category", "target_resolution_hours",
                   "valid_from", "valid_to"]


def _same(cols: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return cond


def replay_history(extracts: DataFrame, key: str = "service_id", date_col: str = "extract_date",
                   check_cols: Sequence[str] = CHECK_COLUMNS) -> DataFrame:
    """Every version of every key, replaying full extracts in date order.

    A key opens a version when it first appears, when its attributes change,
    or when it returns after missing an extract. A version closes on the date
    of the first later extract that lacks the key or changes it; the current
    version has ``valid_to`` NULL. Identical repeated rows count once.
    """
    rows = extracts.select(key, date_col, *check_cols).dropDuplicates()
    dates = rows.select(date_col).distinct()
    w_dates = Window.orderBy(date_col)  # over distinct extract dates only: one row per extract
    dates = dates.select(date_col,
                         F.lag(date_col).over(w_dates).alias("__prev_extract"),
                         F.lead(date_col).over(w_dates).alias("__next_extract"))
    rows = rows.join(broadcast_if_small(dates), date_col)
    w = Window.partitionBy(key).orderBy(date_col)
    prev = {c: F.lag(c).over(w) for c in [date_col, *check_cols]}
    rows = rows.select("*", *[prev[c].alias(f"__p_{c}") for c in prev])
    changed = ~_same(check_cols, "", "__p_")
    gap = F.col(f"__p_{date_col}").isNull() | ~F.col(f"__p_{date_col}").eqNullSafe(F.col("__prev_extract"))
    rows = rows.withColumn("__starts", (gap | changed).cast("int"))
    rows = rows.withColumn("__version", F.sum("__starts").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    versions = rows.groupBy(key, "__version").agg(
        F.min(date_col).alias("valid_from"),
        F.max_by(F.col("__next_extract"), F.col(date_col)).alias("valid_to"),
        *[F.first(c, ignorenulls=False).alias(c) for c in check_cols],
    )
    return versions.select(*HISTORY_COLUMNS)


def apply_snapshot(history: DataFrame | None, current: DataFrame, as_of, key: str = "service_id",
                   check_cols: Sequence[str] = CHECK_COLUMNS) -> DataFrame:
    """Apply one full extract to a history (type-2, check strategy) and return the new history.

    New keys are inserted; an open version that differs (NULL-safe) is closed
    at ``as_of`` and a new one opened; an open key missing from the extract is
    closed; unchanged keys are untouched. Applying the same extract twice
    changes nothing. The input history is never modified in place.
    """
    as_of_col = F.lit(as_of).cast("date")
    cur = current.select(key, *check_cols).dropDuplicates([key] + list(check_cols))
    if history is None:
        return cur.select(key, *check_cols, as_of_col.alias("valid_from"),
                          F.lit(None).cast("date").alias("valid_to"))
    closed = history.filter(F.col("valid_to").isNotNull())
    open_rows = history.filter(F.col("valid_to").isNull())
    o = open_rows.select(*[F.col(c).alias(f"o_{c}") for c in open_rows.columns])
    c = cur.select(*[F.col(x).alias(f"c_{x}") for x in cur.columns])
    j = o.join(c, F.col(f"o_{key}") == F.col(f"c_{key}"), "full_outer")
    same = _same(check_cols, "o_", "c_")
    kept_open = j.filter(F.col(f"o_{key}").isNotNull() & F.col(f"c_{key}").isNotNull() & same)
    to_close = j.filter(F.col(f"o_{key}").isNotNull() & (F.col(f"c_{key}").isNull() | ~same))
    to_open = j.filter(F.col(f"c_{key}").isNotNull() & (F.col(f"o_{key}").isNull() | ~same))
    unchanged = kept_open.select(*[F.col(f"o_{x}").alias(x) for x in HISTORY_COLUMNS])
    closing = to_close.select(*[F.col(f"o_{x}").alias(x) for x in HISTORY_COLUMNS if x != "valid_to"],
                              as_of_col.alias("valid_to"))
    opening = to_open.select(F.col(f"c_{key}").alias(key), *[F.col(f"c_{x}").alias(x) for x in check_cols],
                             as_of_col.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    return (closed.select(*HISTORY_COLUMNS).unionByName(unchanged).unionByName(closing)
            .unionByName(opening.select(*HISTORY_COLUMNS)))


def snapshot_services_history(spark, source_dir: str) -> DataFrame:
    """Replay the monthly catalogue extracts into a type-2 history and write it as a new version.

    The history is written under a folder named for the latest extract it
    contains, never over its own input; re-running with the same extracts
    rewrites the same version.
    """
    from sluice.plans.context import RequestWarehouse
    w = RequestWarehouse(spark, source_dir)
    extracts = w.table("service_catalog_extracts")
    history = replay_history(extracts)
    latest = extracts.agg(F.max("extract_date")).first()[0]
    label = latest.isoformat() if latest else "empty"
    return w.publish(history, "snapshots", f"scd_services/as_of={label}")
