"""Working time between two instants, from a calendar with a running total.

A day's running total says how much working time lies before it, so the working time of an interval of any length is the
difference of two lookups; no interval is ever expanded into its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.relational import lookup

DAY_MICROSECONDS = 24 * 3600 * 1_000_000


def working_calendar(days: DataFrame, holidays: DataFrame) -> DataFrame:
    """Per ``day``: whether it is a working day (1 or 0) and the working days before it.

    ``days`` has one row per day without gaps (a few thousand rows for a decade). Monday to Friday are working days,
    except where ``holidays`` lists their ``date``, once or more.
    """
    off = holidays.select(F.col("date").alias("day"), F.lit(0).alias("holiday")).distinct()
    works = F.when(F.weekday("day") < 5, F.coalesce("holiday", F.lit(1))).otherwise(0)
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return (lookup(days, off, "day").select("day", works.alias("works"))
            .withColumn("worked_before", F.coalesce(F.sum("works").over(before), F.lit(0))))


def add_working_time(df: DataFrame, start: str, end: str, calendar: DataFrame, name: str = "working_us") -> DataFrame:
    """Add the microseconds between two timestamps that lie on working days; NULL if one is missing or off the calendar."""
    def worked(at: str, prefix: str) -> Column:
        midnight = F.to_date(at).cast("timestamp_ntz")
        return (F.col(f"{prefix}_worked_before") * DAY_MICROSECONDS
                + F.col(f"{prefix}_works") * F.timestamp_diff("MICROSECOND", midnight, F.col(at)))

    out = df
    for at, prefix in ((start, "__from"), (end, "__to")):
        days = calendar.select(*[F.col(c).alias(f"{prefix}_{c}") for c in ("day", "works", "worked_before")])
        out = lookup(out.withColumn(f"{prefix}_day", F.to_date(at)), days, f"{prefix}_day")
    return out.withColumn(name, worked(end, "__to") - worked(start, "__from")).select(*df.columns, name)
