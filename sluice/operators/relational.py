"""Relational operators: size-checked lookups, dedupe, windows, grids and set differences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import ensure_checkpoint_dir

# Largest dimension (in rows) that is shipped whole to every task of a join.
DEFAULT_BROADCAST_ROWS = 200_000


def fits_in_rows(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows; reads at most ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its size; larger inputs keep a shuffle join."""
    return F.broadcast(df) if fits_in_rows(df, max_rows) else df


def computed_once(df: DataFrame) -> DataFrame:
    """Keep the rows of ``df`` in the checkpoint folder, so that further uses don't compute its inputs again.

    For aggregates of large inputs that are used several times.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def lookup(fact: DataFrame, dim: DataFrame, key: str | Sequence[str], how: str = "left",
           max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Equi-join a fact to one dimension; with ``how='left'`` orphan facts keep NULL attributes."""
    return fact.join(broadcast_if_small(dim, max_broadcast_rows), on=key, how=how)


def deduplicate(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """First row per key under ``order_by``; rows with NULL keys are kept as their own group.

    Spark turns ``row_number() = 1`` into a per-partition group limit before the
    shuffle, so copies are dropped map-side.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def running_total(df: DataFrame, column: str, keys: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Cumulative sum of ``column`` within ``keys`` in ``order`` (rows up to and including the current one)."""
    w = (Window.partitionBy(*keys).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(name, F.sum(column).over(w))


def period_change(df: DataFrame, column: str, keys: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Value minus the previous row's value within ``keys``; NULL on the first row."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.col(column) - F.lag(column).over(w))


def next_value(df: DataFrame, column: str, keys: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """The next row's value of ``column`` within ``keys`` (NULL on the last row)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.lead(column).over(w))


def orphans(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL key has no parent row (an anti join)."""
    parent_key = parent_key or key
    parents = parent.select(F.col(parent_key).alias("__parent_key")).distinct()
    return (child.filter(F.col(key).isNotNull())
            .join(broadcast_if_small(parents), F.col(key) == F.col("__parent_key"), "left_anti"))


def densify(grid: DataFrame, activity: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Left join measures onto a dense grid; absent measures become 0."""
    joined = grid.join(activity, on=list(keys), how="left")
    return joined.fillna(0, subset=list(measures))


def compare_counts(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per-group row counts of two tables side by side (full outer join, NULL keys matched).

    Columns: the keys, ``a_rows``, ``b_rows`` (0 when absent) and ``one_side_only``.
    """
    ca = a.groupBy(*keys).agg(F.count(F.lit(1)).alias("a_rows"))
    cb = b.groupBy(*keys).agg(F.count(F.lit(1)).alias("b_rows"))
    cond = None
    for k in keys:
        c = ca[k].eqNullSafe(cb[k])
        cond = c if cond is None else cond & c
    joined = ca.join(cb, cond, "full_outer")
    out = [F.coalesce(ca[k], cb[k]).alias(k) for k in keys]
    return joined.select(
        *out,
        F.coalesce(F.col("a_rows"), F.lit(0)).alias("a_rows"),
        F.coalesce(F.col("b_rows"), F.lit(0)).alias("b_rows"),
        (F.col("a_rows").isNull() | F.col("b_rows").isNull()).alias("one_side_only"),
    )


def symmetric_difference(a: DataFrame, b: DataFrame, columns: Sequence[str],
                         side_column: str = "side") -> DataFrame:
    """Distinct rows of ``a`` not in ``b`` tagged ``a_minus_b``, and of ``b`` not in ``a`` tagged ``b_minus_a``.

    Set difference treats NULL as equal to NULL. One aggregation over both sides finds it, so each is computed once.
    """
    sides = a.select(*columns, F.lit(True).alias("__in_a")).unionByName(b.select(*columns, F.lit(False).alias("__in_a")))
    found = sides.groupBy(*columns).agg(F.bool_or("__in_a").alias("__a"), F.bool_and("__in_a").alias("__only_a"))
    return found.filter(F.col("__only_a") | ~F.col("__a")).select(
        F.when(F.col("__a"), "a_minus_b").otherwise("b_minus_a").alias(side_column), *columns)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under a total order (include a tie-break in ``order``)."""
    return df.orderBy(*order).limit(k)


def star(df: DataFrame, except_columns: Sequence[str] = (), prefix: str = "", suffix: str = "") -> DataFrame:
    """All columns but a case-insensitive exclusion list, optionally renamed with a prefix and suffix."""
    excluded = {c.lower() for c in except_columns}
    return df.select(*[F.col(c).alias(f"{prefix}{c}{suffix}") for c in df.columns if c.lower() not in excluded])
