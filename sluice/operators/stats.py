"""Descriptive statistics, rank tests and chart numbers as Spark aggregations.

Exact quantiles use Spark's ``percentile``, which keeps one counter per
distinct value (not per row) and merges partial maps, so its memory is bounded
by a column's distinct values. Rank statistics never sort all rows in one
task: ``cumulative_below`` range-partitions the distinct values, runs a window
inside each range and adds broadcast offsets of the earlier ranges.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.common import col_of
from sluice.operators.relational import broadcast_if_small, computed_once
from sluice.session import ensure_checkpoint_dir

# Number of value ranges used when computing running counts over sorted values.
DEFAULT_RANGE_BUCKETS = 64


def stack_columns(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (),
                  name_col: str = "column_name", value_col: str = "value", cast: str | None = None) -> DataFrame:
    """Wide to long: one row per input row and column, NULL values kept (a single ``Expand``).

    ``cast`` gives every stacked column one type, needed when their types differ.
    """
    src = df.select(*keep, *[(F.col(c).cast(cast) if cast else F.col(c)).alias(c) for c in columns])
    return src.unpivot(list(keep), list(columns), name_col, value_col)


def value_counts(df: DataFrame, column: str, dropna: bool = False) -> DataFrame:
    """Frequencies of each value, descending (ties by value), optionally counting NULL."""
    src = df.filter(F.col(column).isNotNull()) if dropna else df
    return (src.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.col("rows").desc(), F.col(column).asc_nulls_last()))


def group_stats(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count, mean, interpolated median and sample std of a column per group (NULL keys dropped)."""
    v = F.col(column).cast("double")
    src = df
    for k in keys:
        src = src.filter(F.col(k).isNotNull())
    return src.groupBy(*keys).agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"),
        F.percentile(v, 0.5).alias("median"), F.stddev_samp(v).alias("std"))


def quantiles(df: DataFrame, column: str, probs: Sequence[float], keys: Sequence[str] = (),
              names: Sequence[str] | None = None) -> DataFrame:
    """Linearly interpolated exact quantiles (position p x (n - 1)) per group, with n."""
    v = F.col(column).cast("double")
    names = list(names or [f"p{int(round(p * 100))}" for p in probs])
    grouped = df.filter(F.col(column).isNotNull())
    grouped = grouped.groupBy(*keys) if keys else grouped.groupBy()
    out = grouped.agg(F.count(v).alias("n"), F.percentile(v, list(probs)).alias("__q"))
    return out.select(*keys, "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def approx_quantiles(df: DataFrame, column: str, probs: Sequence[float], keys: Sequence[str] = (),
                     accuracy: int = 10000, names: Sequence[str] | None = None) -> DataFrame:
    """Approximate quantiles from a mergeable sketch: each result occurs in the data and its rank
    is within n / accuracy of the exact rank."""
    v = F.col(column).cast("double")
    names = list(names or [f"p{int(round(p * 100))}" for p in probs])
    grouped = df.filter(F.col(column).isNotNull())
    grouped = grouped.groupBy(*keys) if keys else grouped.groupBy()
    out = grouped.agg(F.count(v).alias("n"), F.percentile_approx(v, list(probs), accuracy).alias("__q"))
    return out.select(*keys, "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def skew(df: DataFrame, column: str) -> DataFrame:
    """n, mean, interpolated median and bias-adjusted sample skewness g1 x sqrt(n(n-1)) / (n-2)."""
    v = F.col(column).cast("double")
    agg = df.filter(F.col(column).isNotNull()).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.percentile(v, 0.5).alias("median"),
        F.skewness(v).alias("__g1"), F.var_pop(v).alias("__m2"))
    n = F.col("n").cast("double")
    adjusted = F.when((F.col("n") >= 3) & (F.col("__m2") > 0),
                      F.col("__g1") * F.sqrt(n * (n - 1)) / (n - 2))
    return agg.select("n", "mean", "median", adjusted.alias("skew"))


def corr_matrix(df: DataFrame, columns: Sequence[str], rel_tol: float = 1e-12) -> DataFrame:
    """Pearson correlation of every ordered pair on pairwise-complete rows, in one pass over the rows.

    Each task turns its rows into a numpy block (NULL as NaN) shifted by the
    column means, and computes all pairwise-complete counts, sums, sums of
    squares and cross products as a few matrix products; the per-task k x k
    matrices are summed. NULL when fewer than two complete rows or either side
    is constant there (variance within ``rel_tol`` of zero); the diagonal is
    exactly 1 where defined.
    """
    spark = df.sparkSession
    cols = list(columns)
    k = len(cols)
    data = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    means = data.agg(*[F.avg(f"c{i}") for i in range(k)]).first()
    shift = np.array([m if m is not None else 0.0 for m in means])

    def partial(batches):
        acc = np.zeros((4, k, k))
        for pdf in batches:
            x = pdf.to_numpy(dtype=float) - shift
            present = ~np.isnan(x)
            m = present.astype(float)
            xz = np.where(present, x, 0.0)
            acc[0] += m.T @ m
            acc[1] += xz.T @ m
            acc[2] += (xz * xz).T @ m
            acc[3] += xz.T @ xz
        yield pd.DataFrame({"blob": [acc.ravel().tolist()]})

    blobs = data.mapInPandas(partial, "blob array<double>").collect()
    tot = np.sum([np.array(b["blob"]).reshape(4, k, k) for b in blobs], axis=0) if blobs else np.zeros((4, k, k))
    n, sx, sxx, sxy = tot
    rows = []
    for i in range(k):
        for j in range(k):
            nij = n[i, j]
            r = None
            if nij >= 2:
                sum_x, sum_y = sx[i, j], sx[j, i]
                vx = sxx[i, j] - sum_x * sum_x / nij
                vy = sxx[j, i] - sum_y * sum_y / nij
                if vx > rel_tol * max(sxx[i, j], 1e-300) and vy > rel_tol * max(sxx[j, i], 1e-300):
                    r = 1.0 if i == j else float(np.clip((sxy[i, j] - sum_x * sum_y / nij) / np.sqrt(vx * vy),
                                                         -1.0, 1.0))
            rows.append((cols[i], cols[j], int(nij), r))
    return spark.createDataFrame(rows, "x string, y string, n bigint, r double")


def cumulative_below(counts: DataFrame, keys: Sequence[str], value: str, measures: Sequence[str],
                     buckets: int = DEFAULT_RANGE_BUCKETS) -> DataFrame:
    """For each (keys, value) row, the sums of ``measures`` over rows with a smaller value in the same keys.

    ``counts`` holds one row per distinct (keys, value). The rows are range
    partitioned on (keys, value); a window runs inside each partition and the
    totals of earlier partitions (a table of at most ``buckets`` rows per key)
    are added from a broadcast. No task ever holds all values.
    Output columns: those of ``counts`` and ``below_<measure>`` for each measure.
    """
    keys = list(keys)
    ensure_checkpoint_dir(counts.sparkSession)
    # Checkpointed so that both uses below see one and the same bucket assignment.
    ranged = (counts.repartitionByRange(buckets, *keys, value)
              .withColumn("__bucket", F.spark_partition_id()).checkpoint(eager=True))
    w_in = (Window.partitionBy(*keys, "__bucket").orderBy(value)
            .rowsBetween(Window.unboundedPreceding, -1))
    within = ranged.select("*", *[F.coalesce(F.sum(m).over(w_in), F.lit(0)).alias(f"__in_{m}") for m in measures])
    totals = ranged.groupBy(*keys, "__bucket").agg(*[F.sum(m).alias(f"__t_{m}") for m in measures])
    w_b = (Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
           if keys else Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*keys, "__bucket",
                            *[F.coalesce(F.sum(f"__t_{m}").over(w_b), F.lit(0)).alias(f"__o_{m}") for m in measures])
    joined = within.join(broadcast_if_small(offsets), [*keys, "__bucket"])
    return joined.select(*counts.columns,
                         *[(F.col(f"__in_{m}") + F.col(f"__o_{m}")).alias(f"below_{m}") for m in measures])


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number the rows of each group from 1 without gaps; ``order`` must leave no ties.

    A window over the keys would sort a whole group in one task. Here the rows are range-partitioned and numbered within
    each range, and the sizes of the earlier ranges are added. Rows with NULL keys form groups like all others.
    """
    # A struct is never NULL itself, so rows without a key join like all others.
    rows = df.select("*", F.struct(F.lit(0), *keys).alias("__group"), F.struct(*order).alias("__order"),
                     F.lit(1).cast("long").alias("__one"))
    ranked = cumulative_below(rows, ["__group"], "__order", ["__one"])
    return ranked.select(*df.columns, (F.col("below___one") + 1).cast("int").alias(name))


def get_column_values(df: DataFrame, column: str, max_records: int | None = None,
                      where: Column | None = None) -> DataFrame:
    """Distinct values of a column, most frequent first (ties by value), with counts and positions.

    With ``max_records`` only that many values are ever sorted in one task; without, ranges of values are.
    """
    src = df if where is None else df.filter(where)
    counts = src.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    order = [F.col("rows").desc(), F.col(column).asc()]
    if max_records is None:
        return rank_within(counts, [], [-F.col("rows"), F.col(column)])
    top = counts.orderBy(*order).limit(max_records)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def label_counts(df: DataFrame, value: str, positive: Column, keys: Sequence[str] = ()) -> DataFrame:
    """Positive and negative rows (``pos``, ``neg``) of each distinct value."""
    return (df.filter(F.col(value).isNotNull()).groupBy(*keys, value)
            .agg(F.count_if(positive).alias("pos"), F.count_if(~positive).alias("neg")))


def rank_sums(counts: DataFrame, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Per group: n_pos, n_neg, the mid-rank sum of the positives and the tie correction sum(t^3 - t).

    Ties share the mean of their ranks. Works on the distinct values that `label_counts` gives.
    """
    counts = counts.withColumn("t", F.col("pos") + F.col("neg"))
    cum = cumulative_below(counts, keys, value, ["t"])
    mid_rank = F.col("below_t") + (F.col("t") + 1) / 2.0
    grouped = cum.groupBy(*keys) if keys else cum.groupBy()
    return grouped.agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos") * mid_rank).alias("rank_sum_pos"),
        F.sum(F.pow(F.col("t").cast("double"), 3) - F.col("t")).alias("tie_term"))


def roc_auc(df: DataFrame, score: str, label: Column, keys: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC per group: P(score of a positive > score of a negative), ties counted as half."""
    rs = rank_sums(label_counts(df, score, label, keys), score, keys)
    npos, nneg = F.col("n_pos").cast("double"), F.col("n_neg").cast("double")
    u = F.col("rank_sum_pos") - npos * (npos + 1) / 2
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), u / (npos * nneg))
    return rs.select(*keys, F.col("n_pos").cast("long").alias("n_pos"),
                     F.col("n_neg").cast("long").alias("n_neg"), auc.alias("auc"))


def mann_whitney(df: DataFrame, value: str, group1: Column) -> DataFrame:
    """Two-sided Mann-Whitney U with tie and continuity correction, U for the first group, and group medians."""
    v = F.col(value).cast("double")
    ensure_checkpoint_dir(df.sparkSession)
    counts = label_counts(df, value, group1).checkpoint()
    rs = rank_sums(counts, value)
    med = counts.agg(F.percentile(v, 0.5, F.col("pos")).alias("median_1"),
                     F.percentile(v, 0.5, F.col("neg")).alias("median_2"))
    n1, n2 = F.col("n_pos").cast("double"), F.col("n_neg").cast("double")
    n = n1 + n2
    u = F.col("rank_sum_pos") - n1 * (n1 + 1) / 2
    mu = n1 * n2 / 2
    sigma = F.sqrt(n1 * n2 / 12.0 * ((n + 1) - F.col("tie_term") / (n * (n - 1))))
    z = F.try_divide(F.abs(u - mu) - 0.5, sigma)
    row = rs.crossJoin(med).select(
        F.col("n_pos").cast("long").alias("n_1"), F.col("n_neg").cast("long").alias("n_2"),
        "median_1", "median_2", u.alias("u_statistic"), z.alias("z")).first()
    p = 1.0 if row.z is None else min(1.0, math.erfc(row.z / math.sqrt(2)))
    return df.sparkSession.createDataFrame([(*row, p)], "n_1 long, n_2 long, median_1 double, median_2 double, "
                                                        "u_statistic double, z double, p_value double")


def histogram_tenths(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Equal-width bin counts from min to max for one-decimal values, computed exactly in tenths.

    Bin i covers [a + (i-1)w, a + iw) with the last bin closed; a constant column
    puts everything in bin 1. Empty bins are included.
    """
    t = (F.col(column) * 10).cast("long")
    vals = computed_once(df.filter(F.col(column).isNotNull()).groupBy(t.alias("t")).agg(F.count(F.lit(1)).alias("n")))
    lo = vals.select(F.min("t")).scalar()
    hi = vals.select(F.max("t")).scalar()
    span = hi - lo
    idx = F.when(span == 0, F.lit(1)).otherwise(
        F.least(F.call_function("div", (F.col("t") - lo) * bins, span) + 1, F.lit(bins)))
    counts = vals.groupBy(idx.cast("int").alias("bin")).agg(F.sum("n").alias("count"))
    spine = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    width = (hi - lo).cast("double") / 10.0 / bins
    base = lo.cast("double") / 10.0
    out = spine.join(counts, "bin", "left").select(
        "bin", (base + (F.col("bin") - 1) * width).alias("lower"), (base + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
    return out


def gaussian_kde(df: DataFrame, value: str, group: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density per group on a common grid of ``points`` from the overall min to max.

    Bandwidth per group is Scott's rule, s x n^(-1/5). The rows are read once
    and reduced to one row per group and distinct value; each of these then
    adds its kernel to every grid point of its group.
    """
    ensure_checkpoint_dir(df.sparkSession)
    counts = (df.filter(F.col(value).isNotNull() & F.col(group).isNotNull())
              .groupBy(F.col(group).alias("g"), F.col(value).cast("double").alias("v"))
              .agg(F.count(F.lit(1)).alias("c")).checkpoint())
    means = counts.groupBy("g").agg(F.sum("c").alias("n"), (F.sum(F.col("c") * F.col("v")) / F.sum("c")).alias("m"))
    spread = F.sum(F.col("c") * F.pow(F.col("v") - F.col("m"), 2))
    stats = (counts.join(broadcast_if_small(means), "g").groupBy("g", "n").agg(spread.alias("spread"))
             .withColumn("h", F.sqrt(F.try_divide("spread", F.col("n") - 1)) * F.pow(F.col("n").cast("double"), -0.2)))
    lo = counts.select(F.min("v")).scalar()
    hi = counts.select(F.max("v")).scalar()
    grid = (stats.select("g", "n", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
            .withColumn("x", F.when(F.col("point") == points - 1, hi)
                        .otherwise(lo + F.col("point") * ((hi - lo) / (points - 1)))))
    u = F.try_divide(F.col("x") - F.col("v"), F.col("h"))
    kernel = F.col("c") * F.exp(-0.5 * u * u) / math.sqrt(2 * math.pi)
    return counts.join(broadcast_if_small(grid), "g").groupBy("g", "point", "x", "n", "h").agg(
        F.sum(kernel).alias("k")).select(
        F.col("g").alias("group_name"), F.col("point").cast("int").alias("point"), "x",
        F.when(F.col("h") > 0, F.col("k") / (F.col("n") * F.col("h"))).alias("density"))


def box_stats(df: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and the outlier count, per group."""
    v = F.col(value).cast("double")
    # Both uses below start from the counts by value, which are written once.
    ensure_checkpoint_dir(df.sparkSession)
    vc = (df.filter(F.col(value).isNotNull()).groupBy(*keys, v.alias("v"))
          .agg(F.count(F.lit(1)).alias("c")).checkpoint())
    q = vc.groupBy(*keys).agg(F.percentile("v", [0.25, 0.5, 0.75], F.col("c")).alias("__q"))
    q = q.select(*keys, F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3"))
    q = q.withColumn("__lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "__hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    joined = vc.join(broadcast_if_small(q), list(keys))
    inside = (F.col("v") >= F.col("__lo")) & (F.col("v") <= F.col("__hi"))
    # The whiskers are the extreme values inside the fences, so a value lies outside the whiskers
    # exactly when it lies outside the fences: one aggregation gives both.
    return joined.groupBy(*keys, "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("v"))).alias("upper_whisker"),
        F.sum(F.when(~inside, F.col("c")).otherwise(0)).alias("outliers"))


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each column, one row per column, in one pass."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__std"), F.min(v).alias(f"{c}__min"),
                 F.percentile(v, [0.25, 0.5, 0.75]).alias(f"{c}__q"), F.max(v).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__count").cast("long").alias("count"),
                     F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__std").alias("std"),
                     F.col(f"{c}__min").alias("min"), F.col(f"{c}__q")[0].alias("q1"),
                     F.col(f"{c}__q")[1].alias("median"), F.col(f"{c}__q")[2].alias("q3"),
                     F.col(f"{c}__max").alias("max")) for c in columns]
    return wide.select(F.inline(F.array(*rows)))


def describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Filled count, distinct count, most frequent value (ties to the smallest) and its frequency per column."""
    long = stack_columns(df, columns, cast="string").filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("freq"))
    per_col = counts.groupBy("column_name").agg(
        F.sum("freq").cast("long").alias("count"), F.count(F.lit(1)).cast("long").alias("distinct_values"),
        F.min(F.struct((-F.col("freq")).alias("nf"), F.col("value").alias("v"))).alias("__top"))
    return per_col.select("column_name", "count", "distinct_values", F.col("__top.v").alias("top"),
                          (-F.col("__top.nf")).cast("long").alias("freq"))


def profile(df: DataFrame) -> DataFrame:
    """Per column: declared type, rows, non-NULL values and exact distinct non-NULL values."""
    cols = df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    long = stack_columns(df, cols, keep=[], cast="string")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    per_col = per_value.groupBy("column_name").agg(
        F.sum("c").cast("long").alias("rows"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("c")).otherwise(0)).cast("long").alias("non_null"),
        F.count("value").cast("long").alias("distinct_values"))
    type_map = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(_type_label(types[c])))])
    return per_col.select("column_name", type_map[F.col("column_name")].alias("data_type"), "rows",
                          "non_null", "distinct_values")


def _type_label(simple: str) -> str:
    return "timestamp" if simple.startswith("timestamp") else simple


def one_way_anova(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """One-way ANOVA F score of each feature against a class label.

    Built from per-class counts, means and population variances (Spark's
    numerically stable moment aggregates); NULL when the within-class sum of
    squares is 0.
    """
    long = stack_columns(df.select(label, *[F.col(f).cast("double").alias(f) for f in features]),
                         features, keep=[label], name_col="feature")
    per_class = long.filter(F.col("value").isNotNull()).groupBy("feature", label).agg(
        F.count("value").alias("n"), F.avg("value").alias("m"), F.var_pop("value").alias("v"))
    w = Window.partitionBy("feature")
    per_class = per_class.withColumn("grand", F.sum(F.col("n") * F.col("m")).over(w) / F.sum("n").over(w))
    tot = per_class.groupBy("feature").agg(
        F.sum("n").alias("N"), F.count(F.lit(1)).alias("K"),
        F.sum(F.col("n") * F.pow(F.col("m") - F.col("grand"), 2)).alias("between"),
        F.sum(F.col("n") * F.col("v")).alias("within"))
    n_, k_ = F.col("N").cast("double"), F.col("K").cast("double")
    f = F.when(F.col("within") > 0, (F.col("between") / (k_ - 1)) / (F.col("within") / (n_ - k_)))
    return tot.select("feature", f.alias("f_score"))


def mutual_information(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Mutual information (nats) between each feature's distinct values and the label."""
    long = stack_columns(df.select(label, *[F.col(f).cast("double").alias(f) for f in features]),
                         features, keep=[label], name_col="feature")
    joint = long.groupBy("feature", "value", label).agg(F.count(F.lit(1)).alias("nxy"))
    nx = joint.groupBy("feature", "value").agg(F.sum("nxy").alias("nx"))
    ny = joint.groupBy("feature", label).agg(F.sum("nxy").alias("ny"))
    n = joint.groupBy("feature").agg(F.sum("nxy").alias("n"))
    j = (joint.join(nx, ["feature", "value"]).join(broadcast_if_small(ny), ["feature", label])
         .join(broadcast_if_small(n), "feature"))
    term = (F.col("nxy") / F.col("n")) * F.log(F.col("nxy") * F.col("n") / (F.col("nx") * F.col("ny")))
    return j.groupBy("feature").agg(F.greatest(F.sum(term), F.lit(0.0)).alias("mi"))


def nunique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact number of distinct non-NULL values of each column, one row."""
    return df.agg(*[F.count_distinct(c).alias(c) for c in columns])
