"""Generated sequences: integer series and date spines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_UNITS = {"day": "DAY", "week": "WEEK", "month": "MONTH", "quarter": "QUARTER", "year": "YEAR",
          "hour": "HOUR", "minute": "MINUTE"}


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """``generated_number`` from 1 to ``upper_bound``; a bound below 1 is an error."""
    if upper_bound < 1:
        raise ValueError("upper_bound must be at least 1")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))


def date_spine(spark: SparkSession, datepart: str, start_date: dt.date, end_date: dt.date) -> DataFrame:
    """One ``date_<datepart>`` row per period from the start, the end date excluded."""
    unit = _UNITS[datepart]
    if end_date <= start_date:
        return spark.createDataFrame([], f"date_{datepart} date")
    seq = F.sequence(F.lit(start_date), F.lit(end_date), F.expr(f"INTERVAL 1 {unit}"))
    out = spark.range(1).select(F.explode(seq).alias(f"date_{datepart}"))
    return out.filter(F.col(f"date_{datepart}") < F.lit(end_date))


def month_spine(df: DataFrame, month_col: str) -> Column:
    """An array of every month from the earliest to the latest non-NULL month of ``df``, both included."""
    lo = df.select(F.min(month_col)).scalar()
    hi = df.select(F.max(month_col)).scalar()
    return F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))
