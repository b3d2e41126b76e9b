"""Calendar attributes of a timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.common import col_of

# Parts of the day by hour of submission: [start hour, end hour) and label.
DAYPART_EDGES = [(6, 12, "morning"), (12, 18, "afternoon"), (18, 22, "evening")]
DAYPART_OTHER = "night"


def calendar_features(ts, prefix: str = "submitted") -> dict[str, Column]:
    """Hour, weekday (Monday 0 to Sunday 6), month, first day of the month and weekend flag.

    All are NULL for a NULL timestamp except the weekend flag, which is 0.
    """
    t = col_of(ts)
    dow = F.weekday(t)
    return {
        f"{prefix}_hour": F.hour(t),
        f"{prefix}_dow": dow,
        f"{prefix}_month": F.month(t),
        f"{prefix}_month_start": F.trunc(F.to_date(t), "month"),
        "is_weekend": F.when(dow >= 5, 1).otherwise(0),
    }


def month_start(ts) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(col_of(ts)), "month")


def daypart(ts, edges=DAYPART_EDGES, other: str = DAYPART_OTHER) -> Column:
    """Morning, afternoon, evening or night from the hour of a timestamp; NULL stays NULL."""
    h = F.hour(col_of(ts))
    expr = None
    for lo, hi, label in edges:
        cond = (h >= lo) & (h < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(h.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(other)))


def quarter_label(ts) -> Column:
    """Calendar quarter of a timestamp as ``yyyy-Qn``."""
    t = col_of(ts)
    return F.concat(F.year(t).cast("string"), F.lit("-Q"), F.quarter(t).cast("string"))
