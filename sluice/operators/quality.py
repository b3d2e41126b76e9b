"""Data-quality checks. Each returns its violations as a DataFrame: an empty result passes.

Grouped checks aggregate before anything is compared, so a check over a
billion-row fact shuffles one row per group. ``quality_report`` turns a list
of checks into one verdict row each.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.common import ntz_literal

from sluice.operators.relational import broadcast_if_small, compare_counts


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values seen more than once, with their counts."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n_records")).filter(F.col("n_records") > 1))


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.filter(F.col(column).isNull())


def accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct values outside the accepted list (NULL passes), with counts."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(column).agg(F.count(F.lit(1)).alias("n_records")))


def not_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct forbidden values present, with counts."""
    return (df.filter(F.col(column).isin(list(values)))
            .groupBy(column).agg(F.count(F.lit(1)).alias("n_records")))


def relationships(df: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent."""
    keys = parent.filter(F.col(field).isNotNull()).select(F.col(field).alias("__parent")).distinct()
    return (df.filter(F.col(column).isNotNull())
            .join(broadcast_if_small(keys), F.col(column) == F.col("__parent"), "left_anti"))


def relationships_where(df: DataFrame, column: str, parent: DataFrame, field: str,
                        from_condition: Column | None = None, to_condition: Column | None = None) -> DataFrame:
    """Orphans after filtering both sides."""
    child = df if from_condition is None else df.filter(from_condition)
    par = parent if to_condition is None else parent.filter(to_condition)
    return relationships(child, column, par, field)


def expression_is_true(df: DataFrame, expression: Column) -> DataFrame:
    """Rows where the expression is false; a NULL result passes."""
    return df.filter(~expression)


def accepted_range(df: DataFrame, column: str, min_value=None, max_value=None,
                   inclusive: bool = True) -> DataFrame:
    """Rows outside optional bounds; NULL passes."""
    c = F.col(column)
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | ((c < min_value) if inclusive else (c <= min_value))
    if max_value is not None:
        bad = bad | ((c > max_value) if inclusive else (c >= max_value))
    return df.filter(c.isNotNull() & bad)


def not_empty_string(df: DataFrame, column: str, trim_whitespace: bool = True) -> DataFrame:
    """Rows whose value is empty (after trimming by default)."""
    c = F.trim(F.col(column)) if trim_whitespace else F.col(column)
    return df.filter(c == "")


def at_least_one(df: DataFrame, column: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups with no non-NULL value; an empty ungrouped table fails with one row."""
    if group_by:
        return (df.groupBy(*group_by).agg(F.count(column).alias("filled"))
                .filter(F.col("filled") == 0))
    return df.agg(F.count(column).alias("filled")).filter(F.col("filled") == 0)


def not_constant(df: DataFrame, column: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups whose non-NULL values are all one value (all-NULL groups pass), with that value."""
    grouped = df.groupBy(*group_by) if group_by else df.groupBy()
    return (grouped.agg(F.count_distinct(column).alias("distinct_values"),
                        F.min(column).alias(column))
            .filter(F.col("distinct_values") == 1))


def not_null_proportion(df: DataFrame, column: str, at_least: float, at_most: float = 1.0,
                        group_by: Sequence[str] = ()) -> DataFrame:
    """Groups whose share of non-NULL values lies outside ``[at_least, at_most]``."""
    grouped = df.groupBy(*group_by) if group_by else df.groupBy()
    share = F.try_divide(F.count(column).cast("double"), F.count(F.lit(1)).cast("double"))
    return (grouped.agg(share.alias("non_null_share"))
            .filter((F.col("non_null_share") < at_least) | (F.col("non_null_share") > at_most)))


def unique_combination_of_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Composite keys seen more than once; NULLs group together."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_records"))
            .filter(F.col("n_records") > 1))


def recency(df: DataFrame, field: str, as_of: dt.datetime, interval: dt.timedelta,
            group_by: Sequence[str] = ()) -> DataFrame:
    """Groups whose newest value is older than ``as_of - interval``; groups without rows cannot appear."""
    threshold = ntz_literal(as_of - interval)
    grouped = df.filter(F.col(field).isNotNull())
    grouped = grouped.groupBy(*group_by) if group_by else grouped.groupBy()
    return grouped.agg(F.max(field).alias("newest")).filter(F.col("newest") < threshold)


def freshness(df: DataFrame, loaded_at: Column, as_of: dt.datetime,
              warn_after: dt.timedelta, error_after: dt.timedelta) -> DataFrame:
    """One row: the newest value, its age in whole seconds at ``as_of``, and pass / warn / error."""
    newest = F.max(loaded_at).alias("newest")
    out = df.agg(newest)
    age = F.timestamp_diff("SECOND", F.col("newest"), ntz_literal(as_of))
    out = out.withColumn("age_seconds", age.cast("long"))
    status = (F.when(F.col("age_seconds") > int(error_after.total_seconds()), "error")
              .when(F.col("age_seconds") > int(warn_after.total_seconds()), "warn")
              .otherwise("pass"))
    return out.withColumn("status", status)


def sequential_values(df: DataFrame, column: str, step: Column | int, order_by: str | None = None,
                      group_by: Sequence[str] = (), datepart: str | None = None) -> DataFrame:
    """Rows whose value is not the previous value plus the step (within each group, in value order).

    With ``datepart`` ('day', 'month', ...), the step is an interval of that many units.
    The first row of each group is never a violation.
    """
    order = order_by or column
    w = Window.partitionBy(*group_by).orderBy(order) if group_by else Window.orderBy(order)
    prev = F.lag(column).over(w)
    out = df.withColumn("previous_value", prev)
    if datepart:
        expected = F.expr(f"previous_value + INTERVAL {int(step)} {datepart.upper()}")
        expected = expected.cast(df.schema[column].dataType)
    else:
        expected = F.col("previous_value") + step
    return out.filter(F.col("previous_value").isNotNull() & (F.col(column) != expected))


def mutually_exclusive_ranges(df: DataFrame, lower: str, upper: str, partition_by: Sequence[str] = (),
                              gaps: str = "allowed", zero_length_range_allowed: bool = False,
                              open_upper: Column | None = None) -> DataFrame:
    """Ranges that are NULL-bounded, not increasing, or that overlap (or leave gaps) with the next range.

    ``gaps``: 'allowed' (upper <= next lower), 'not_allowed' (upper = next lower)
    or 'required' (upper < next lower). ``open_upper`` replaces a NULL upper bound.
    Adds a ``violation`` column: 'null_bound', 'not_increasing', 'overlap', 'gap', or 'no_gap' where ranges touch
    but have to leave one.
    """
    up = F.coalesce(F.col(upper), open_upper) if open_upper is not None else F.col(upper)
    w = (Window.partitionBy(*partition_by).orderBy(lower, upper) if partition_by
         else Window.orderBy(lower, upper))
    base = df.withColumn("__upper", up).withColumn("__next_lower", F.lead(lower).over(w))
    lo = F.col(lower)
    hi = F.col("__upper")
    nxt = F.col("__next_lower")
    increasing = (lo <= hi) if zero_length_range_allowed else (lo < hi)
    if gaps == "allowed":
        ok_next = hi <= nxt
    elif gaps == "not_allowed":
        ok_next = hi == nxt
    elif gaps == "required":
        ok_next = hi < nxt
    else:
        raise ValueError("gaps must be 'allowed', 'not_allowed' or 'required'")
    label = (F.when(lo.isNull() | hi.isNull(), "null_bound")
             .when(~increasing, "not_increasing")
             .when(nxt.isNotNull() & ~ok_next,
                   F.when(hi < nxt, "gap").when(hi > nxt, "overlap").otherwise("no_gap")))
    return base.withColumn("violation", label).filter(F.col("violation").isNotNull()).drop("__next_lower")


def cardinality_equality(df: DataFrame, column: str, other: DataFrame, field: str) -> DataFrame:
    """(value, count) pairs of one side missing from the other, tagged by side."""
    a = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    b = other.groupBy(F.col(field).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return (a.subtract(b).withColumn("side", F.lit("a_minus_b"))
            .unionByName(b.subtract(a).withColumn("side", F.lit("b_minus_a"))))


def equal_rowcount(df: DataFrame, other: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Per group, the difference in row counts; groups found on one side only are reported but pass."""
    if not group_by:
        a = df.agg(F.count(F.lit(1)).alias("a_rows"))
        b = other.agg(F.count(F.lit(1)).alias("b_rows"))
        joined = a.crossJoin(b)
        return (joined.withColumn("difference", F.abs(F.col("a_rows") - F.col("b_rows")))
                .filter(F.col("difference") > 0))
    counts = compare_counts(df, other, group_by)
    counts = counts.withColumn("difference",
                               F.when(F.col("one_side_only"), F.lit(0))
                               .otherwise(F.abs(F.col("a_rows") - F.col("b_rows"))))
    return counts.filter(F.col("difference") > 0)


def fewer_rows_than(df: DataFrame, other: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups where ``df`` does not have fewer rows than ``other``: the excess, with equal counts scoring 1.

    Groups found on one side only pass.
    """
    counts = compare_counts(df, other, group_by) if group_by else (
        df.agg(F.count(F.lit(1)).alias("a_rows")).crossJoin(other.agg(F.count(F.lit(1)).alias("b_rows")))
        .withColumn("one_side_only", F.lit(False)))
    excess = (F.when(F.col("one_side_only"), F.lit(0))
              .when(F.col("a_rows") > F.col("b_rows"), F.col("a_rows") - F.col("b_rows"))
              .when(F.col("a_rows") == F.col("b_rows"), F.lit(1))
              .otherwise(F.lit(0)))
    return counts.withColumn("excess", excess).filter(F.col("excess") > 0)


def equality(df: DataFrame, other: DataFrame, compare_columns: Sequence[str] | None = None,
             exclude_columns: Sequence[str] = (), precision: int | None = None) -> DataFrame:
    """Rows in one table but not the other (after optional rounding of numeric columns), tagged by side."""
    cols = list(compare_columns or [c for c in df.columns if c not in set(exclude_columns)])
    missing = [c for c in cols if c not in other.columns]
    if missing:
        raise ValueError(f"columns missing from the compared table: {missing}")

    def prep(d: DataFrame) -> DataFrame:
        out = []
        for c in cols:
            dtype = d.schema[c].dataType.typeName()
            if precision is not None and dtype in ("double", "float", "decimal"):
                out.append(F.round(F.col(c), precision).alias(c))
            else:
                out.append(F.col(c))
        return d.select(*out)

    a, b = prep(df), prep(other)
    return (a.subtract(b).withColumn("side", F.lit("a_minus_b"))
            .unionByName(b.subtract(a).withColumn("side", F.lit("b_minus_a"))))


@dataclass
class Check:
    """A named check: a violations DataFrame, how to count failures, and its severity."""
    name: str
    violations: DataFrame
    severity: str = "error"
    count_column: str | None = None  # sum this column instead of counting rows


def quality_report(checks: Sequence[Check]) -> DataFrame:
    """One row per check: failures, severity and status (pass, warn or fail).

    Every check is evaluated, failing or not; the failure counts are one small
    aggregate per check, unioned into one table.
    """
    rows = None
    for chk in checks:
        if chk.count_column:
            n = chk.violations.agg(F.coalesce(F.sum(chk.count_column), F.lit(0)).cast("long").alias("failures"))
        else:
            n = chk.violations.agg(F.count(F.lit(1)).cast("long").alias("failures"))
        n = n.select(F.lit(chk.name).alias("test_name"), "failures", F.lit(chk.severity).alias("severity"))
        rows = n if rows is None else rows.unionByName(n)
    status = (F.when(F.col("failures") == 0, "pass")
              .when(F.col("severity") == "warn", "warn").otherwise("fail"))
    return rows.withColumn("status", status)


@dataclass
class RowTest:
    """A test on single rows: which rows it covers, which of them fail, and how many failures warn or stop a build.

    A row passes where ``fails`` is NULL and isn't tested where ``where`` is NULL. With ``value``, distinct failing
    values are counted instead of rows. ``warn_if`` and ``error_if`` are conditions on the number of failures, such as
    ``"> 100"``; ``None`` means never.
    """
    name: str
    fails: Column
    where: Column | None = None
    value: Column | None = None
    warn_if: str | None = "> 0"
    error_if: str | None = "> 0"


def row_test_report(df: DataFrame, tests: Sequence[RowTest]) -> DataFrame:
    """One row per test: test_name, tested, failures and status (pass, warn or error), all from one scan of ``df``."""
    counts = []
    for i, test in enumerate(tests):
        covered = F.lit(True) if test.where is None else test.where
        failing = covered & test.fails
        counts += [F.count_if(covered).alias(f"tested_{i}"),
                   (F.count_if(failing) if test.value is None
                    else F.count_distinct(F.when(failing, test.value))).alias(f"failures_{i}")]

    def verdict(i: int, test: RowTest) -> Column:
        def holds(condition: str | None) -> Column:
            return F.lit(False) if condition is None else F.expr(f"failures_{i} {condition}")
        return F.when(holds(test.error_if), "error").when(holds(test.warn_if), "warn").otherwise("pass")

    rows = [F.struct(F.lit(test.name).alias("test_name"), F.col(f"tested_{i}").alias("tested"),
                     F.col(f"failures_{i}").alias("failures"), verdict(i, test).alias("status"))
            for i, test in enumerate(tests)]
    return df.agg(*counts).select(F.inline(F.array(*rows)))


def tag_failures(df: DataFrame, tests: Sequence[RowTest], name: str = "failed_tests") -> DataFrame:
    """Add the names of all tests that a row fails and the value each one saw, as an array; empty if it passes."""
    found = [F.when(test.fails if test.where is None else test.where & test.fails,
                    F.struct(F.lit(test.name).alias("test_name"), test.value.cast("string").alias("failed_value")))
             for test in tests]
    return df.withColumn(name, F.array_compact(F.array(*found)))
