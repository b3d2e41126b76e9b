"""Model preparation, fitting helpers and evaluation on Spark.

Fitted parameters (medians, means, standard deviations, coefficients) are a
handful of numbers per feature and are the only things collected to the
driver; rows stay on the executors. Metrics are aggregations over scored rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.relational import broadcast_if_small
from sluice.operators.stats import cumulative_below, roc_auc


def stratified_split(df: DataFrame, key: str, label: str | None, test_fraction: float = 0.25,
                     seed: int = 42) -> DataFrame:
    """Add ``is_test``: a reproducible hold-out keeping class shares.

    Rows are ordered within each class by a seeded 64-bit hash of the key (ties
    by key); the first round(test_fraction x class size) are the test rows. So
    membership depends only on the key, the seed and the data, never on
    partitioning or order, and each class's test count is within 1 of its
    share. Ranks come from range-bucketed running counts, so no class is ever
    gathered into one task.
    """
    classes = [label] if label else []
    keyed = df.withColumn("__order", F.struct(F.xxhash64(F.col(key), F.lit(seed)).alias("h"), F.col(key).alias("k")))
    counts = keyed.select(*classes, "__order").withColumn("__one", F.lit(1).cast("long"))
    ranked = cumulative_below(counts, classes, "__order", ["__one"])
    sizes = df.groupBy(*classes).agg(F.count(F.lit(1)).alias("__n"))
    sizes = sizes.withColumn("__k", F.floor(F.col("__n") * test_fraction + 0.5))
    flagged = (ranked.join(broadcast_if_small(sizes), classes) if classes
               else ranked.withColumn("__n", sizes.select("__n").scalar()).withColumn("__k", sizes.select("__k").scalar()))
    flagged = flagged.select(*classes, F.col("__order.k").alias(key),
                             (F.col("below___one") < F.col("__k")).alias("is_test"))
    return df.join(flagged.drop(*classes), key)


def hash_split(df: DataFrame, key: str, test_fraction: float = 0.25, seed: int = 42) -> DataFrame:
    """Add ``is_test`` from a seeded hash of the key: reproducible, independent of partitioning, one pass.

    The test share is ``test_fraction`` in expectation (not exactly); use
    ``stratified_split`` when class shares must be kept exactly.
    """
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1_000_000))
    return df.withColumn("is_test", bucket < F.lit(int(round(test_fraction * 1_000_000))))


def fit_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact median (average of the two middle values for an even count) of each column's non-NULL values."""
    row = df.agg(*[F.percentile(F.col(c).cast("double"), 0.5).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def fill_medians(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(m)) for c, m in medians.items()})


def fit_scaler(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.avg(v).alias(f"{c}__m"), F.stddev_pop(v).alias(f"{c}__s")]
    row = df.agg(*aggs).first()
    return {c: (row[f"{c}__m"], row[f"{c}__s"]) for c in columns}


def apply_scaler(df: DataFrame, scaler: dict[str, tuple[float, float]]) -> DataFrame:
    """z = (x - mean) / std; a constant column (std 0) becomes 0."""
    out = {}
    for c, (m, s) in scaler.items():
        v = F.col(c).cast("double")
        out[c] = F.lit(0.0) if not s else (v - F.lit(m)) / F.lit(s)
    return df.withColumns(out)


def assemble(df: DataFrame, columns: Sequence[str], output: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="error").transform(df)


def prepare(train: DataFrame, test: DataFrame | None, features: Sequence[str], scale: bool = True):
    """Fit medians (and a scaler) on the training rows and apply them to both sides."""
    med = fit_medians(train, features)
    train_f = fill_medians(train, med)
    test_f = fill_medians(test, med) if test is not None else None
    if scale:
        sc = fit_scaler(train_f, features)
        train_f = apply_scaler(train_f, sc)
        test_f = apply_scaler(test_f, sc) if test_f is not None else None
    return assemble(train_f, features), (assemble(test_f, features) if test_f is not None else None)


def positive_probability(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


def accuracy(df: DataFrame, label: str, prediction: str = "prediction") -> float:
    row = df.agg(F.avg((F.col(label).cast("double") == F.col(prediction).cast("double")).cast("double"))).first()
    return row[0]


def accuracy_by_depth(model, nodes: DataFrame, df: DataFrame, label: str, keys: Sequence[str],
                      depths: Sequence[int]) -> dict[tuple, dict[int, float]]:
    """Accuracy, per group of ``keys``, that a decision tree has when it is cut at each depth.

    A tree is grown level by level, so the one of a smaller maximum depth is the upper part of a deeper one. ``nodes``
    are those of the saved model. One pass counts the labels in each leaf; every cut follows from these counts.
    """
    tree = {r["id"]: r for r in nodes.select("id", "prediction", "leftChild", "rightChild").collect()}
    paths, stack = [], [(0, [])]
    while stack:  # leaves from left to right, as MLlib numbers them
        node, above = stack.pop()
        path = [*above, tree[node]["prediction"]]
        if tree[node]["leftChild"] < 0:
            paths.append(path)
        else:
            stack += [(tree[node]["rightChild"], path), (tree[node]["leftChild"], path)]
    counts = (model.copy().setLeafCol("__leaf").transform(df).groupBy(*keys, "__leaf", F.col(label).alias("__label"))
              .agg(F.count(F.lit(1)).alias("__n")).collect())
    right: dict[tuple, dict[int, int]] = {}
    total: dict[tuple, int] = {}
    for r in counts:
        group, path = tuple(r[k] for k in keys), paths[int(r["__leaf"])]
        total[group] = total.get(group, 0) + r["__n"]
        hits = right.setdefault(group, dict.fromkeys(depths, 0))
        for d in depths:
            hits[d] += r["__n"] * (path[min(d, len(path) - 1)] == r["__label"])
    return {g: {d: n / total[g] for d, n in hits.items()} for g, hits in right.items()}


def auc(df: DataFrame, label: str, score: str) -> float | None:
    return roc_auc(df, score, F.col(label) == 1).first()["auc"]


def gram_moments(df: DataFrame, features: Sequence[str], target: str) -> dict:
    """One pass: n, feature means, target mean, X'X / n, X'y / n and y'y / n."""
    k = len(features)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(target).alias("ym"), F.avg(F.col(target) * F.col(target)).alias("yy")]
    aggs += [F.avg(f).alias(f"m{i}") for i, f in enumerate(features)]
    aggs += [F.avg(F.col(f) * F.col(target)).alias(f"c{i}") for i, f in enumerate(features)]
    aggs += [F.avg(F.col(features[i]) * F.col(features[j])).alias(f"g{i}_{j}") for i in range(k) for j in range(i, k)]
    row = df.agg(*aggs).first()
    g = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            g[i, j] = g[j, i] = row[f"g{i}_{j}"]
    return {"n": row["n"], "ym": row["ym"], "yy": row["yy"],
            "xm": np.array([row[f"m{i}"] for i in range(k)]), "xy": np.array([row[f"c{i}"] for i in range(k)]),
            "xx": g}


def linear_gd_curve(moments: dict, lr: float = 0.1, iterations: int = 400) -> list[tuple[int, float]]:
    """Full-batch gradient descent for least squares from w = 0, b = 0, loss recorded before each step.

    Every step's loss and gradient are functions of the moments alone, so the
    whole curve needs a single pass over the data.
    """
    xx, xy, xm, ym, yy = moments["xx"], moments["xy"], moments["xm"], moments["ym"], moments["yy"]
    w = np.zeros(len(xy))
    b = 0.0
    curve = []
    for t in range(1, iterations + 1):
        loss = w @ xx @ w + 2 * b * (xm @ w) + b * b - 2 * (w @ xy) - 2 * b * ym + yy
        curve.append((t, float(loss)))
        grad_w = xx @ w + xm * b - xy
        grad_b = xm @ w + b - ym
        w = w - lr * grad_w
        b = b - lr * grad_b
    return curve


def distinct_points(df: DataFrame, columns: Sequence[str], *more: Column) -> DataFrame:
    """Each combination of values once, with its number of rows as ``weight`` and further aggregates.

    Features taken from the calendar and from small dimensions have a bounded number of combinations, however many
    rows there are. Sums over rows are then weighted sums over these.
    """
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("weight"), *more)


def _to_blocks(batches):
    for batch in batches:
        block = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])
        yield pa.RecordBatch.from_arrays([pa.array([block.tobytes()], pa.binary())], ["block"])


def _logistic_step(w: np.ndarray, b: float):
    def run(block):
        x, n, met = block[:, :-2], block[:, -2], block[:, -1]
        p = 1.0 / (1.0 + np.exp(-(x @ w + b)))
        err = n * p - met
        loss = -(met * np.log(p + 1e-9) + (n - met) * np.log(1 - p + 1e-9)).sum()
        return np.concatenate([[n.sum(), loss, err.sum()], x.T @ err])
    return run


def logistic_gd_curve(df: DataFrame, features: Sequence[str], label: str, lr: float = 0.3,
                      iterations: int = 400) -> list[tuple[int, float]]:
    """Full-batch gradient descent for logistic regression, log-loss (1e-9 inside the logs) before each step.

    Rows with equal features share their prediction, so they are cached once as one point with its number of rows and
    sum of labels, in numpy blocks. Each step is a single reduce of per-block sums (count, loss, gradient), so rows
    never move and a step costs one light job with no query planning.
    """
    k = len(features)
    data = df.select(*[F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(features)],
                     F.col(label).cast("double").alias("y"))
    points = distinct_points(data, [f"x{i}" for i in range(k)], F.sum("y").alias("met"))
    blocks = points.mapInArrow(_to_blocks, "block binary").rdd.map(
        lambda r: np.frombuffer(r[0]).reshape(-1, k + 2)).persist(StorageLevel.MEMORY_AND_DISK)
    w = np.zeros(k)
    b = 0.0
    curve = []
    try:
        for t in range(1, iterations + 1):
            totals = blocks.map(_logistic_step(w, b)).reduce(np.add)
            n = totals[0]
            curve.append((t, float(totals[1] / n)))
            w = w - lr * totals[3:] / n
            b = b - lr * float(totals[2] / n)
    finally:
        blocks.unpersist()
    return curve


def regression_metrics(df: DataFrame, label: str, prediction: str = "prediction") -> dict[str, float]:
    """MAE, RMSE and R2 in one aggregation."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    row = df.agg(F.avg(F.abs(y - p)).alias("mae"), F.sqrt(F.avg((y - p) * (y - p))).alias("rmse"),
                 F.sum((y - p) * (y - p)).alias("sse"), F.var_pop(y).alias("vy"), F.count(F.lit(1)).alias("n")).first()
    r2 = 1 - row["sse"] / (row["vy"] * row["n"]) if row["vy"] else None
    return {"mae": row["mae"], "rmse": row["rmse"], "r2": r2}


def binary_confusion(df: DataFrame, actual: Column, flagged: Column) -> DataFrame:
    """tp, fp, fn, tn of a flag against the actual positive class, with precision and recall."""
    agg = df.agg(F.count_if(flagged & actual).alias("tp"), F.count_if(flagged & ~actual).alias("fp"),
                 F.count_if(~flagged & actual).alias("fn"), F.count_if(~flagged & ~actual).alias("tn"))
    return agg.select(*[F.col(c).cast("long").alias(c) for c in ("tp", "fp", "fn", "tn")],
                      F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")).alias("precision"),
                      F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")).alias("recall"))


def sigmoid(x: float) -> float:
    return 1.0 / (1.0 + math.exp(-x))


def stratified_folds(df: DataFrame, key: str, label: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` (0 .. folds-1): within each class, rows ordered by a seeded key hash are cut into equal runs."""
    keyed = df.withColumn("__order", F.struct(F.xxhash64(F.col(key), F.lit(seed)).alias("h"), F.col(key).alias("k")))
    counts = keyed.select(label, "__order").withColumn("__one", F.lit(1).cast("long"))
    ranked = cumulative_below(counts, [label], "__order", ["__one"])
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("__n"))
    flagged = ranked.join(broadcast_if_small(sizes), [label]).select(
        F.col("__order.k").alias(key), F.floor(F.col("below___one") * folds / F.col("__n")).cast("int").alias("fold"))
    return df.join(flagged, key)


def ward_labels(centres: np.ndarray, weights: np.ndarray, cuts) -> dict[int, np.ndarray]:
    """Ward agglomeration of weighted points; the label of each point when ``k`` groups remain, for each cut.

    Merging the pair with the smallest increase in within-group squared error,
    n_a n_b / (n_a + n_b) |c_a - c_b|^2, and recording the grouping at each cut
    makes the labellings nested by construction. Labels are 0 .. k-1.
    """
    live = [i for i in range(len(centres)) if weights[i] > 0]
    members = {i: [i] for i in live}
    cent = {i: centres[i].astype(float) for i in live}
    size = {i: float(weights[i]) for i in live}
    out: dict[int, np.ndarray] = {}
    wanted = sorted(set(cuts), reverse=True)

    def record(k):
        lab = np.full(len(centres), -1)
        for g, root in enumerate(sorted(members)):
            lab[members[root]] = g
        out[k] = lab

    for k in wanted:
        if len(members) <= k:
            record(k)
    while len(members) > min(wanted):
        roots = sorted(members)
        c = np.array([cent[r] for r in roots])
        n = np.array([size[r] for r in roots])
        d2 = ((c[:, None, :] - c[None, :, :]) ** 2).sum(-1)
        cost = (n[:, None] * n[None, :]) / (n[:, None] + n[None, :]) * d2
        np.fill_diagonal(cost, np.inf)
        i, j = np.unravel_index(np.argmin(cost), cost.shape)
        a, b = roots[min(i, j)], roots[max(i, j)]
        cent[a] = (cent[a] * size[a] + cent[b] * size[b]) / (size[a] + size[b])
        size[a] += size[b]
        members[a] += members.pop(b)
        del cent[b], size[b]
        if len(members) in wanted:
            record(len(members))
    return out


def classification_report(df: DataFrame, label: str = "label", prediction: str = "prediction",
                          classes: Sequence | None = None) -> DataFrame:
    """Precision, recall, F1 and support per class, plus macro and support-weighted means, from one aggregation.

    Name the ``classes`` to report those as well that no row has; without, the ones found are reported.
    """
    counts = df.groupBy(F.col(label).alias("actual"), F.col(prediction).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")).collect()
    classes = classes or sorted({r["actual"] for r in counts} | {r["predicted"] for r in counts})
    n = {(r["actual"], r["predicted"]): r["n"] for r in counts}
    rows = []
    for c in classes:
        tp = n.get((c, c), 0)
        pred = sum(v for (a, p), v in n.items() if p == c)
        sup = sum(v for (a, p), v in n.items() if a == c)
        prec = tp / pred if pred else 0.0
        rec = tp / sup if sup else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        rows.append((str(c), prec, rec, f1, sup))
    total = sum(r[4] for r in rows)
    for name, weights in (("macro avg", [1.0] * len(rows)), ("weighted avg", [r[4] for r in rows])):
        wsum = sum(weights) or 1.0
        rows.append((name, *[sum(w * r[i] for w, r in zip(weights, rows[:len(classes)])) / wsum for i in (1, 2, 3)],
                     total))
    return df.sparkSession.createDataFrame(rows, "class string, precision double, recall double, f1 double, "
                                                 "support bigint")
