"""Model helpers: split laws, gradient-descent curves, Ward nesting, nearest neighbours and silhouettes."""

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from sluice.operators import ml


def labelled(spark, n=1000, seed=3):
    rng = np.random.default_rng(seed)
    rows = [(int(i), int(rng.integers(0, 2)), float(rng.normal()), float(rng.normal())) for i in range(n)]
    return spark.createDataFrame(rows, "id long, y int, a double, b double")


def test_split_keeps_class_shares_and_ignores_partitioning(spark):
    df = labelled(spark)
    s1 = {r["id"]: r["is_test"] for r in ml.stratified_split(df, "id", "y", 0.25, 42).collect()}
    s2 = {r["id"]: r["is_test"] for r in ml.stratified_split(df.repartition(7).orderBy(F.rand(1)), "id", "y", 0.25,
                                                              42).collect()}
    s3 = {r["id"]: r["is_test"] for r in ml.stratified_split(df, "id", "y", 0.25, 7).collect()}
    assert s1 == s2 and s1 != s3 and len(s1) == 1000
    ys = {r["id"]: r["y"] for r in df.collect()}
    for cls in (0, 1):
        size = sum(1 for v in ys.values() if v == cls)
        test = sum(1 for i, v in ys.items() if v == cls and s1[i])
        assert abs(test - 0.25 * size) <= 1


def test_folds_partition_each_class_evenly(spark):
    df = labelled(spark, 503)
    folds = ml.stratified_folds(df, "id", "y", 5, 42).groupBy("y", "fold").count().collect()
    by_class = {}
    for r in folds:
        by_class.setdefault(r["y"], []).append(r["count"])
    for counts in by_class.values():
        assert len(counts) == 5 and max(counts) - min(counts) <= 1


def test_linear_gd_curve_matches_direct_descent(spark):
    df = labelled(spark, 300).withColumn("t", F.col("a") * 2 - F.col("b") + F.rand(5))
    scaled = ml.apply_scaler(df, ml.fit_scaler(df, ["a", "b", "t"]))
    curve = ml.linear_gd_curve(ml.gram_moments(scaled, ["a", "b"], "t"), 0.1, 50)
    pdf = scaled.select("a", "b", "t").toPandas()
    x, y = pdf[["a", "b"]].to_numpy(), pdf["t"].to_numpy()
    w, b = np.zeros(2), 0.0
    for t in range(50):
        err = x @ w + b - y
        assert abs(curve[t][1] - np.mean(err ** 2)) < 1e-9
        w, b = w - 0.1 * x.T @ err / len(y), b - 0.1 * err.mean()
    assert all(curve[i][1] >= curve[i + 1][1] for i in range(49))


def test_logistic_gd_curve_starts_at_ln2_and_falls(spark):
    df = labelled(spark, 400).withColumn("y", (F.col("a") + F.col("b") > 0).cast("int"))
    curve = ml.logistic_gd_curve(df, ["a", "b"], "y", 0.3, 20)
    assert abs(curve[0][1] - np.log(2)) < 1e-6
    assert all(curve[i][1] > curve[i + 1][1] for i in range(19))


def test_logistic_gd_curve_matches_direct_descent_and_holds_equal_rows_once(spark, monkeypatch):
    rng = np.random.default_rng(4)
    x = rng.integers(0, 3, (600, 2)).astype(float)
    y = (x.sum(1) + rng.normal(size=600) > 2).astype(int)
    step = ml._logistic_step
    df = spark.createDataFrame([(*map(float, r), int(v)) for r, v in zip(x, y)], "a double, b double, y int")
    points = spark.sparkContext.accumulator(0)

    def counted(w, b):
        run = step(w, b)

        def counting(block):
            points.add(len(block))
            return run(block)
        return counting
    monkeypatch.setattr(ml, "_logistic_step", counted)
    curve = ml.logistic_gd_curve(df, ["a", "b"], "y", 0.3, 30)
    assert points.value == 9 * 30
    w, b = np.zeros(2), 0.0
    for _, loss in curve:
        p = 1 / (1 + np.exp(-(x @ w + b)))
        assert abs(loss + np.mean(y * np.log(p + 1e-9) + (1 - y) * np.log(1 - p + 1e-9))) < 1e-9
        w, b = w - 0.3 * x.T @ (p - y) / len(y), b - 0.3 * np.mean(p - y)


def test_ward_labels_are_nested_with_exact_group_counts():
    rng = np.random.default_rng(0)
    centres = np.vstack([rng.normal(c, 0.1, (10, 2)) for c in (0, 3, 6, 9)])
    labels = ml.ward_labels(centres, np.ones(len(centres)), (2, 3, 4))
    for k in (2, 3, 4):
        assert len(set(labels[k])) == k
    for fine, coarse in ((4, 3), (3, 2)):
        for g in set(labels[fine]):
            assert len(set(labels[coarse][labels[fine] == g])) == 1


def test_cut_tree_equals_trees_of_smaller_depth(spark, tmp_path):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 30, (3000, 3)).astype(float)
    y = ((x[:, 0] * x[:, 1] + 40 * rng.random(3000)) % 100 > 50).astype(float)
    df = ml.assemble(spark.createDataFrame([(*map(float, r), float(t), i % 4 == 0) for i, (r, t) in enumerate(zip(x, y))],
                                           "a double, b double, c double, label double, is_test boolean"), ["a", "b", "c"])
    train = df.filter("not is_test").cache()
    deep = DecisionTreeClassifier(maxDepth=7, seed=1).fit(train)
    deep.save(f"{tmp_path}/tree")
    got = ml.accuracy_by_depth(deep, spark.read.parquet(f"{tmp_path}/tree/data"), df, "label", ["is_test"], range(1, 8))
    for depth in range(1, 8):
        model = DecisionTreeClassifier(maxDepth=depth, seed=1).fit(train)
        for part in (False, True):
            expected = ml.accuracy(model.transform(df.filter(F.col("is_test") == part)), "label")
            assert abs(got[(part,)][depth] - expected) < 1e-12
