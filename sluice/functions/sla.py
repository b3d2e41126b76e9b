"""Service-level outcome expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.common import col_of

# Priority labels in rank order: Low is 0, Medium 1, High 2.
PRIORITY_ORDER = ["Low", "Medium", "High"]
# Resolution band labels.
BANDS = ["Fast", "On-time", "Slow"]


def sla_met(status, hours, target) -> Column:
    """NULL when the request is open or hours are unknown; 1 when hours <= target; else 0.

    A NULL target falls through to 0 and a NULL status is judged.
    """
    s, h, t = col_of(status), col_of(hours), col_of(target)
    return (F.when((s == "Open") | h.isNull(), F.lit(None).cast("int"))
            .when(h <= t, F.lit(1)).otherwise(F.lit(0)))


def sla_met_notebook(status, hours, target) -> Column:
    """Notebook label: only Resolved or Reopened requests with hours are judged."""
    s, h, t = col_of(status), col_of(hours), col_of(target)
    judged = s.isin("Resolved", "Reopened") & h.isNotNull()
    return F.when(judged, F.when(h <= t, F.lit(1)).otherwise(F.lit(0))).cast("int")


def resolution_band(hours, target) -> Column:
    """Fast up to half the target, On-time up to the target, else Slow; NULL hours give NULL.

    Compared as ``2 * hours <= target`` so decimal hours stay exact.
    """
    h, t = col_of(hours), col_of(target)
    return (F.when(h.isNull(), F.lit(None).cast("string"))
            .when(h * 2 <= t, F.lit("Fast"))
            .when(h <= t, F.lit("On-time"))
            .otherwise(F.lit("Slow")))


def ordinal_encode(column, order=PRIORITY_ORDER) -> Column:
    """Position of the value in ``order``; values outside it give NULL."""
    c = col_of(column)
    expr = F.lit(None).cast("int")
    for i, v in reversed(list(enumerate(order))):
        expr = F.when(c == v, F.lit(i)).otherwise(expr)
    return expr


def sla_ratio(hours, target) -> Column:
    """Hours over target as a double; NULL when either is NULL or the target is 0."""
    return F.try_divide(col_of(hours).cast("double"), col_of(target).cast("double"))
