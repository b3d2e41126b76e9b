"""SLA models: preparation, regression, classifiers, feature selection, PCA, clustering and nightly scoring.

All jobs start from the published feature table (written once and read
back), fit with MLlib or with aggregations, and return small result tables.
Random seeds are fixed, so re-runs give the same models.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators import ml
from sluice.operators import neighbours as nb
from sluice.operators import stats as st
from sluice.operators import trees
from sluice.operators.relational import broadcast_if_small
from sluice.plans.context import RequestWarehouse
from sluice.plans.warehouse import HONEST_FEATURES
from sluice.session import ensure_checkpoint_dir, table_path

log = logging.getLogger(__name__)

SEED = 42
TEST_FRACTION = 0.25
# Candidate features for selection: the honest eight plus the satisfaction score.
CANDIDATE_FEATURES = HONEST_FEATURES + ["satisfaction_score"]
# Every non-label column of the feature table.
ALL_FEATURES = ["resolution_hours"] + HONEST_FEATURES + ["satisfaction_score"]
FOREST_TREES = 300
FOREST_DEPTH = 8
BOOSTED_TREES = 300
BOOSTED_DEPTH = 4
BOOSTED_STEP = 0.1
SCORING_TREES = 200
SCORING_MIN_LEAF = 5
MAX_BINS = 64  # at least the distinct values of every honest feature, so trees see every split
BANDS = ["Fast", "On-time", "Slow"]


def _features(spark: SparkSession, source_dir: str) -> DataFrame:
    return RequestWarehouse(spark, source_dir).published_features


def _labelled(spark: SparkSession, source_dir: str) -> DataFrame:
    return _features(spark, source_dir).filter(F.col("sla_met").isNotNull())


def _logistic(n_train: int, features_col: str = "features") -> LogisticRegression:
    """L2-penalised logistic regression with C = 1: MLlib's mean loss plus regParam/2 |w|^2, regParam = 1/n."""
    return LogisticRegression(featuresCol=features_col, labelCol="label", regParam=1.0 / max(n_train, 1),
                              elasticNetParam=0.0, standardization=False, maxIter=200, tol=1e-6)


def _split_labelled(df: DataFrame, label: str = "sla_met") -> DataFrame:
    split = ml.stratified_split(df, "request_id", label, TEST_FRACTION, SEED)
    return split.withColumn("label", F.col(label).cast("double"))


def _persist(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def standardized_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight honest features, NULLs filled by the median, scaled to zero mean and unit population variance."""
    f = _features(spark, source_dir)
    filled = ml.fill_medians(f, ml.fit_medians(f, HONEST_FEATURES))
    scaled = ml.apply_scaler(filled, ml.fit_scaler(filled, HONEST_FEATURES))
    return scaled.select("request_id", *[F.col(c).cast("double").alias(c) for c in HONEST_FEATURES])


def train_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stratified, seeded 75/25 hold-out of labelled requests."""
    split = ml.stratified_split(_labelled(spark, source_dir), "request_id", "sla_met", TEST_FRACTION, SEED)
    return split.select("request_id", "sla_met", "is_test")


def _complete(df: DataFrame, cols) -> DataFrame:
    for c in cols:
        df = df.filter(F.col(c).isNotNull())
    return df


def linear_gd_loss_curve(spark: SparkSession, source_dir: str, lr: float = 0.1, iterations: int = 400) -> DataFrame:
    """Loss of full-batch gradient descent for least squares on standardized features and target."""
    rows = _complete(_features(spark, source_dir), ["resolution_hours"] + HONEST_FEATURES)
    cols = HONEST_FEATURES + ["resolution_hours"]
    scaled = ml.apply_scaler(rows, ml.fit_scaler(rows, cols))
    curve = ml.linear_gd_curve(ml.gram_moments(scaled, HONEST_FEATURES, "resolution_hours"), lr, iterations)
    return spark.createDataFrame(curve, "iteration int, loss double")


def logistic_gd_loss_curve(spark: SparkSession, source_dir: str, lr: float = 0.3, iterations: int = 400) -> DataFrame:
    """Log-loss of full-batch gradient descent for logistic regression on standardized features."""
    rows = _complete(_features(spark, source_dir), ["sla_met"] + HONEST_FEATURES)
    scaled = ml.apply_scaler(rows, ml.fit_scaler(rows, HONEST_FEATURES))
    curve = ml.logistic_gd_curve(scaled, HONEST_FEATURES, "sla_met", lr, iterations)
    return spark.createDataFrame(curve, "iteration int, loss double")


def linear_regression_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least squares for resolution hours on the honest features: coefficients and held-out MAE, RMSE, R2."""
    rows = _complete(_features(spark, source_dir), ["resolution_hours"] + HONEST_FEATURES)
    split = ml.hash_split(rows, "request_id", TEST_FRACTION, SEED)
    data = _persist(ml.assemble(split.withColumn("label", F.col("resolution_hours").cast("double"))
                                .withColumns({c: F.col(c).cast("double") for c in HONEST_FEATURES}), HONEST_FEATURES))
    try:
        model = LinearRegression(solver="normal", regParam=0.0, standardization=False).fit(
            data.filter(~F.col("is_test")))
        metrics = ml.regression_metrics(model.transform(data.filter(F.col("is_test"))), "label")
    finally:
        data.unpersist()
    rows_out = [("intercept", float(model.intercept))]
    rows_out += [(f, float(c)) for f, c in zip(HONEST_FEATURES, model.coefficients.toArray())]
    rows_out += [(k, float(metrics[k])) for k in ("mae", "rmse", "r2")]
    return spark.createDataFrame(rows_out, "term string, coefficient double")


def _prepared_split(spark: SparkSession, source_dir: str, features, scale: bool = True):
    split = _persist(_split_labelled(_labelled(spark, source_dir)))
    train, test = ml.prepare(split.filter(~F.col("is_test")), split.filter(F.col("is_test")), features, scale)
    return split, _persist(train), _persist(test)


def evaluate(model, test: DataFrame) -> tuple[float, float]:
    scored = _persist(model.transform(test).select("label", "prediction", ml.positive_probability().alias("score")))
    try:
        return ml.accuracy(scored, "label"), ml.auc(scored, "label", "score")
    finally:
        scored.unpersist()


def logistic_fit_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out accuracy and AUC of scaled ridge logistic models: honest features, then with leaky outcomes."""
    sets = [("honest", HONEST_FEATURES), ("plus_satisfaction", HONEST_FEATURES + ["satisfaction_score"]),
            ("plus_hours", HONEST_FEATURES + ["resolution_hours"])]
    out = []
    split = _persist(_split_labelled(_labelled(spark, source_dir)))
    for name, feats in sets:
        train, test = map(_persist, ml.prepare(split.filter(~F.col("is_test")), split.filter(F.col("is_test")), feats))
        try:
            model = _logistic(train.count()).fit(train)
            acc, auc = evaluate(model, test)
        finally:
            train.unpersist()
            test.unpersist()
        out.append((name, len(feats), acc, auc))
    split.unpersist()
    return spark.createDataFrame(out, "feature_set string, n_features int, accuracy double, auc double")


def decision_tree_depth_sweep(spark: SparkSession, source_dir: str, depths=range(1, 21)) -> DataFrame:
    """Train and test accuracy of decision trees by maximum depth, and the first depth with the best test score.

    Only the deepest tree is fitted: the others are its upper parts.
    """
    split, train, test = _prepared_split(spark, source_dir, HONEST_FEATURES, scale=False)
    try:
        model = DecisionTreeClassifier(maxDepth=max(depths), maxBins=MAX_BINS, seed=SEED).fit(train)
        path = table_path(spark, source_dir, f"runs/{uuid.uuid4().hex}", "decision_tree")
        model.save(path)
        scores = ml.accuracy_by_depth(model, spark.read.parquet(f"{path}/data"), train.unionByName(test), "label",
                                      ["is_test"], depths)
    finally:
        for df in (split, train, test):
            df.unpersist()
    rows = [(d, scores[(False,)][d], scores[(True,)][d]) for d in depths]
    best = max(r[2] for r in rows)
    first_best = min(r[0] for r in rows if r[2] == best)
    return spark.createDataFrame([(d, tr, te, d == first_best) for d, tr, te in rows],
                                 "max_depth int, train_accuracy double, test_accuracy double, is_best boolean")


def _forest(train: DataFrame, features=HONEST_FEATURES, n_trees: int | None = None, min_leaf: int = 1,
            classes: int = 2) -> trees.TreeModel:
    return trees.fit_forest(train, features, classes=classes, trees=n_trees or FOREST_TREES, depth=FOREST_DEPTH,
                            min_leaf=min_leaf, max_bins=MAX_BINS, seed=SEED)


def _boosted(train: DataFrame) -> trees.TreeModel:
    return trees.fit_boosted(train, HONEST_FEATURES, trees=BOOSTED_TREES, depth=BOOSTED_DEPTH, step=BOOSTED_STEP,
                             max_bins=MAX_BINS)


def resolution_band_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three-class forest for the resolution band: dense confusion matrix with row shares and per-class scores."""
    w = RequestWarehouse(spark, source_dir)
    e = _complete(w.enriched.select("request_id", "resolution_band", *HONEST_FEATURES)
                  .withColumn("is_digital", F.col("is_digital").cast("int")), ["resolution_band"] + HONEST_FEATURES)
    band_index = F.create_map(*[x for i, b in enumerate(BANDS) for x in (F.lit(b), F.lit(float(i)))])
    split = _persist(ml.stratified_split(e, "request_id", "resolution_band", TEST_FRACTION, SEED)
                     .withColumn("label", band_index[F.col("resolution_band")]))
    train, test = ml.prepare(split.filter(~F.col("is_test")), split.filter(F.col("is_test")), HONEST_FEATURES, False)
    try:
        model = _forest(train, classes=len(BANDS))
        scored = model.transform(test.select("label", *HONEST_FEATURES)).select("label", "prediction")
        counts = scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("count"))
        grid = spark.createDataFrame([(float(i), float(j)) for i in range(3) for j in range(3)],
                                     "label double, prediction double")
        cm = grid.join(counts, ["label", "prediction"], "left").fillna(0, ["count"])
        by_actual = Window.partitionBy("label")
        by_pred = Window.partitionBy("prediction")
        cm = cm.withColumn("row_total", F.sum("count").over(by_actual)).withColumn(
            "col_total", F.sum("count").over(by_pred))
        diag = cm.filter(F.col("label") == F.col("prediction")).select(
            F.col("label").alias("cls"), F.try_divide("count", "col_total").alias("precision"),
            F.try_divide("count", "row_total").alias("recall"))
        diag = diag.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                            2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))))
        out = cm.join(diag, cm.label == diag.cls, "left")
        names = F.array(*[F.lit(b) for b in BANDS])
        result = out.select(names[F.col("label").cast("int")].alias("actual"),
                            names[F.col("prediction").cast("int")].alias("predicted"),
                            F.col("count").cast("long").alias("count"),
                            F.try_divide(F.col("count").cast("double"), F.col("row_total").cast("double")).alias("row_share"),
                            "precision", "recall", "f1")
        return spark.createDataFrame(result.collect(), result.schema)
    finally:
        split.unpersist()


def boosted_trees_sla(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gradient-boosted trees for the SLA label: importances with held-out accuracy and AUC."""
    ensure_checkpoint_dir(spark)
    split, train, test = _prepared_split(spark, source_dir, HONEST_FEATURES, scale=False)
    try:
        model = _boosted(train)
        acc, auc = evaluate(model, test.select("label", *HONEST_FEATURES))
    finally:
        for d in (split, train, test):
            d.unpersist()
    imp = model.feature_importances
    return spark.createDataFrame([(f, float(v), acc, auc) for f, v in zip(HONEST_FEATURES, imp)],
                                 "feature string, importance double, accuracy double, auc double")


def _candidate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled rows with the nine candidate features, NULLs filled by the median over these rows."""
    rows = _labelled(spark, source_dir)
    return ml.fill_medians(rows, ml.fit_medians(rows, CANDIDATE_FEATURES))


def anova_f_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.one_way_anova(_candidate_rows(spark, source_dir), CANDIDATE_FEATURES, "sla_met")


def mutual_info_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.mutual_information(_candidate_rows(spark, source_dir), CANDIDATE_FEATURES, "sla_met")


def top_features_anova(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The k best features by F score (NULL last, ties by feature order), reported in feature order."""
    order = F.create_map(*[x for i, f in enumerate(CANDIDATE_FEATURES) for x in (F.lit(f), F.lit(i + 1))])
    scores = anova_f_scores(spark, source_dir).withColumn("position", order[F.col("feature")])
    best = scores.orderBy(F.col("f_score").desc_nulls_last(), F.col("position")).limit(k)
    return best.select("feature", F.col("position").cast("int"), "f_score")


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impurity importances of a forest for the SLA label over the nine candidate features, ranked."""
    rows = _candidate_rows(spark, source_dir)
    split = _persist(_split_labelled(rows))
    try:
        model = _forest(split.filter(~F.col("is_test")), CANDIDATE_FEATURES)
    finally:
        split.unpersist()
    imp = model.feature_importances
    ranked = sorted(range(len(imp)), key=lambda i: (-imp[i], i))
    rank = {i: r + 1 for r, i in enumerate(ranked)}
    return spark.createDataFrame([(CANDIDATE_FEATURES[i], float(imp[i]), rank[i]) for i in range(len(imp))],
                                 "feature string, importance double, rank int")


def rfe_logistic(spark: SparkSession, source_dir: str, keep=(5, 3)) -> DataFrame:
    """Recursive feature elimination with scaled ridge logistic regression, keeping 5 and then 3 features."""
    rows = _candidate_rows(spark, source_dir)
    data = _persist(ml.apply_scaler(rows, ml.fit_scaler(rows, CANDIDATE_FEATURES))
                    .withColumn("label", F.col("sla_met").cast("double")))
    n = data.count()
    current = list(CANDIDATE_FEATURES)
    kept = {}
    try:
        while len(current) > min(keep):
            model = _logistic(n).fit(ml.assemble(data, current))
            coefs = np.abs(model.coefficients.toArray())
            drop = int(np.argmin(coefs))
            current = current[:drop] + current[drop + 1:]
            if len(current) in keep:
                kept[len(current)] = list(current)
    finally:
        data.unpersist()
    return spark.createDataFrame([(k, f) for k in sorted(kept, reverse=True) for f in kept[k]], "k int, feature string")


def redundant_feature_pairs(spark: SparkSession, source_dir: str, threshold: float = 0.3) -> DataFrame:
    """Pairs of candidate features with |r| above the threshold, strongest first."""
    corr = st.corr_matrix(_candidate_rows(spark, source_dir), CANDIDATE_FEATURES)
    order = F.create_map(*[x for i, f in enumerate(CANDIDATE_FEATURES) for x in (F.lit(f), F.lit(i))])
    pairs = corr.filter((order[F.col("x")] < order[F.col("y")]) & F.col("r").isNotNull() & (F.abs("r") > threshold))
    return pairs.select(F.col("x").alias("feature_a"), F.col("y").alias("feature_b"), "r",
                        F.abs("r").alias("abs_r")).orderBy(F.col("abs_r").desc())


def _scaled_points(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Rows with all honest features present, standardized; returns (unscaled rows, scaled rows)."""
    rows = _complete(_features(spark, source_dir), HONEST_FEATURES)
    return rows, ml.apply_scaler(rows, ml.fit_scaler(rows, HONEST_FEATURES))


def pca_components(spark: SparkSession, source_dir: str, k: int = 2) -> DataFrame:
    """Explained variance ratio and sign-fixed loadings of the first components of the scaled honest features.

    One aggregation gives the 8 x 8 covariance matrix; its eigenvectors are computed on the driver.
    """
    _, scaled = _scaled_points(spark, source_dir)
    mom = ml.gram_moments(scaled.withColumn("__one", F.lit(1.0)), HONEST_FEATURES, "__one")
    cov = mom["xx"] - np.outer(mom["xm"], mom["xm"])
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    out = []
    for i in range(k):
        v = vecs[:, i]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        out.append((i + 1, float(vals[i] / vals.sum()), [float(x) for x in v]))
    return spark.createDataFrame(out, "component int, explained_variance_ratio double, loadings array<double>")


# k-means starts fitted at once; each start is a chain of small jobs, so overlapping them hides job latency.
PARALLEL_STARTS = 4


def best_kmeans(points: DataFrame, k: int, starts: int = 10, seed: int = SEED, features_col: str = "features"):
    """k-means from ``starts`` seeds; the model with the lowest inertia (sum of squared distances, times ``weight``).

    The starts are independent, so they are submitted as concurrent Spark jobs
    from a few driver threads; ties in inertia go to the earliest seed.
    """
    def fit(s):
        model = KMeans(k=k, seed=seed + s, featuresCol=features_col, weightCol="weight", maxIter=100, tol=1e-6,
                       initMode="k-means||").fit(points)
        return s, model, model.summary.trainingCost

    with ThreadPoolExecutor(max_workers=min(starts, PARALLEL_STARTS)) as pool:
        fits = list(pool.map(fit, range(starts)))
    _, model, cost = min(fits, key=lambda f: (f[2], f[0]))
    return model, cost


def kmeans_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two segments by k-means (best of ten starts) on scaled honest features, profiled on unscaled values."""
    rows = _complete(_features(spark, source_dir), HONEST_FEATURES)
    profile_cols = ["is_weekend", "submitted_dow", "is_digital", "target_resolution_hours"]
    counted = ml.distinct_points(rows, HONEST_FEATURES).withColumns({f"raw_{c}": F.col(c) for c in profile_cols})
    pts = _persist(ml.assemble(ml.apply_scaler(counted, ml.fit_scaler(rows, HONEST_FEATURES)), HONEST_FEATURES))
    try:
        model, _ = best_kmeans(pts, 2)
        prof = model.transform(pts).groupBy(F.col("prediction").alias("cluster")).agg(
            F.sum("weight").alias("size"),
            *[F.round(F.sum(F.col(f"raw_{c}") * F.col("weight")) / F.sum("weight"), 2).alias(c) for c in profile_cols])
        rows = prof.collect()
    finally:
        pts.unpersist()
    return spark.createDataFrame(rows, "cluster int, size bigint, is_weekend double, submitted_dow double, "
                                       "is_digital double, target_resolution_hours double")


def feature_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact ROC AUC of each feature alone as a score for meeting the SLA (ties count half), in one job."""
    rows = _labelled(spark, source_dir)
    long = st.stack_columns(rows.select("sla_met", *[F.col(f).cast("double").alias(f) for f in ALL_FEATURES]),
                            ALL_FEATURES, keep=["sla_met"], name_col="feature")
    auc = st.roc_auc(long.filter(F.col("value").isNotNull()), "value", F.col("sla_met") == 1, ["feature"])
    return auc.select("feature", "n_pos", "n_neg", "auc")


def fit_scoring_forest(train: DataFrame):
    """The forest that scores requests, fitted on all given labelled rows, and the function that prepares rows for it.

    Medians and the scaler come from the training rows alone.
    """
    med = ml.fit_medians(train, HONEST_FEATURES)
    sc = ml.fit_scaler(ml.fill_medians(train, med), HONEST_FEATURES)

    def prepared(df: DataFrame) -> DataFrame:
        return ml.apply_scaler(ml.fill_medians(df, med), sc)

    return _forest(prepared(train), n_trees=SCORING_TREES, min_leaf=SCORING_MIN_LEAF), prepared


def _fit_nightly(feats: DataFrame):
    """The nightly forest, the function that prepares rows for it, and the labelled rows with their hold-out flag."""
    split = _persist(_split_labelled(feats.filter(F.col("sla_met").isNotNull())))
    return *fit_scoring_forest(split.filter(~F.col("is_test"))), split


def score_requests(feats: DataFrame) -> tuple[DataFrame, dict]:
    """Nightly model: train a forest on a stratified 75% of the labelled rows of a feature table, score every row.

    Leaky columns (resolution hours, satisfaction) are excluded. Returns the
    predictions and the run's metrics.
    """
    model, prepared, split = _fit_nightly(feats)
    acc, auc = evaluate(model, prepared(split.filter(F.col("is_test"))))
    split.unpersist()
    scored = model.transform(prepared(feats))
    prob = F.round(ml.positive_probability(), 4)
    predictions = scored.select(
        "request_id",
        F.when(prob > 0.5, 1).otherwise(0).cast("int").alias("predicted_sla_met"),
        prob.alias("predicted_probability"),
        F.col("sla_met").cast("int").alias("actual_sla_met"),
        F.when(F.col("sla_met").isNull(), 1).otherwise(0).cast("int").alias("is_open"))
    counts = feats.agg(F.count(F.lit(1)).alias("total"), F.count("sla_met").alias("labelled")).first()
    metrics = {"rows_total": counts["total"], "rows_labelled": counts["labelled"],
               "rows_unlabelled": counts["total"] - counts["labelled"], "n_features": len(HONEST_FEATURES),
               "accuracy": acc, "roc_auc": auc}
    log.info("nightly model metrics: %s", metrics)
    return predictions, metrics


def train_and_score_sla(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every request with the nightly forest and replace the predictions table."""
    w = RequestWarehouse(spark, source_dir)
    predictions, _ = score_requests(w.published_features)
    return w.publish(predictions, "marts", "sla_predictions")


def nightly_report_from(predictions: DataFrame) -> DataFrame:
    """One row: scored rows, open requests, mean probability and open requests predicted to miss."""
    return predictions.agg(
        F.count(F.lit(1)).cast("long").alias("scored_rows"),
        F.coalesce(F.sum("is_open"), F.lit(0)).cast("long").alias("open_requests"),
        F.round(F.avg("predicted_probability"), 4).alias("mean_probability"),
        F.count_if((F.col("is_open") == 1) & (F.col("predicted_sla_met") == 0)).cast("long").alias("open_at_risk"))


def nightly_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return nightly_report_from(train_and_score_sla(spark, source_dir))


def nightly_classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precision, recall, F1 and support of the nightly model on its hold-out, per class and as means."""
    model, prepared, split = _fit_nightly(_features(spark, source_dir))
    held_out = model.transform(prepared(split.filter(F.col("is_test")))).select(
        *[F.when(F.col(c) == 1, "met").otherwise("missed").alias(c) for c in ("label", "prediction")])
    report = ml.classification_report(held_out, classes=["missed", "met"])
    split.unpersist()
    return report.select("class", *[F.round(c, 3).alias(c) for c in ("precision", "recall", "f1")], "support")


THRESHOLDS = [round(0.05 * i, 2) for i in range(1, 20)]


def miss_threshold_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precision and recall of flagging misses (probability below the cut-off) for cut-offs 0.05 to 0.95.

    Predictions are first reduced to counts per distinct probability (at most
    10,001 values at 4 places), so the sweep never revisits the rows.
    """
    preds = train_and_score_sla(spark, source_dir).filter(F.col("actual_sla_met").isNotNull())
    by_prob = preds.groupBy("predicted_probability").agg(
        F.count_if(F.col("actual_sla_met") == 0).alias("miss"), F.count_if(F.col("actual_sla_met") == 1).alias("met"))
    j = by_prob.withColumn("threshold", F.explode(F.array(*[F.lit(t) for t in THRESHOLDS])))
    flagged = F.col("predicted_probability") < F.col("threshold")
    agg = j.groupBy("threshold").agg(
        F.sum(F.when(flagged, F.col("miss")).otherwise(0)).alias("tp"),
        F.sum(F.when(flagged, F.col("met")).otherwise(0)).alias("fp"),
        F.sum(F.when(~flagged, F.col("miss")).otherwise(0)).alias("fn"),
        F.sum(F.when(~flagged, F.col("met")).otherwise(0)).alias("tn"))
    return agg.select("threshold", *[F.col(c).cast("long").alias(c) for c in ("tp", "fp", "fn", "tn")],
                      F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")).alias("precision"),
                      F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")).alias("recall"))


def cross_validate_feature_counts(spark: SparkSession, source_dir: str, ks=(2, 3, 5, 7, 9), folds: int = 5) -> DataFrame:
    """Five-fold stratified cross-validation of fill, scale, select-k-best (F score) and logistic, per k.

    Every stage is refitted on the training folds only.
    """
    rows = _labelled(spark, source_dir)
    fold_col = ml.stratified_folds(rows, "request_id", "sla_met", folds, SEED)
    data = _persist(fold_col.withColumn("label", F.col("sla_met").cast("double")))
    scores = {k: [] for k in ks}
    try:
        for f in range(folds):
            train_raw, test_raw = data.filter(F.col("fold") != f), data.filter(F.col("fold") == f)
            med = ml.fit_medians(train_raw, CANDIDATE_FEATURES)
            train_f = ml.fill_medians(train_raw, med)
            sc = ml.fit_scaler(train_f, CANDIDATE_FEATURES)
            train = _persist(ml.apply_scaler(train_f, sc))
            test = _persist(ml.apply_scaler(ml.fill_medians(test_raw, med), sc))
            fs = {r["feature"]: r["f_score"] for r in st.one_way_anova(train, CANDIDATE_FEATURES, "sla_met").collect()}
            ranked = sorted(CANDIDATE_FEATURES, key=lambda c: (-(fs.get(c) if fs.get(c) is not None else -np.inf),
                                                              CANDIDATE_FEATURES.index(c)))
            n_train = train.count()
            for k in ks:
                chosen = [c for c in CANDIDATE_FEATURES if c in ranked[:k]]
                model = _logistic(n_train).fit(ml.assemble(train, chosen))
                scores[k].append(ml.accuracy(model.transform(ml.assemble(test, chosen)), "label"))
            train.unpersist()
            test.unpersist()
    finally:
        data.unpersist()
    return spark.createDataFrame([(k, float(np.mean(v)), float(np.std(v))) for k, v in scores.items()],
                                 "k int, mean_accuracy double, std_accuracy double")


def ward_hierarchical_clusters(spark: SparkSession, source_dir: str, reps: int = 200,
                               cuts=(2, 3, 4)) -> DataFrame:
    """Ward clustering of every request into 2, 3 and 4 nested groups on the scaled honest features.

    Requests with equal features are clustered as one weighted point. These are
    first reduced by k-means to at most ``reps`` weighted centres (a bounded set,
    so it is safe to bring to the driver); Ward's merges run on the centres,
    weighting each by its requests, and every request gets the labels of its point.
    """
    _, scaled = _scaled_points(spark, source_dir)
    pts = _persist(ml.assemble(ml.distinct_points(scaled, HONEST_FEATURES), HONEST_FEATURES))
    try:
        n_distinct_cap = min(reps, pts.count())
        model = KMeans(k=n_distinct_cap, seed=SEED, maxIter=50, weightCol="weight").fit(pts)
        assigned = model.transform(pts).select(*HONEST_FEATURES, "weight", F.col("prediction").alias("centre"))
        sizes = {r["centre"]: r["n"] for r in assigned.groupBy("centre").agg(F.sum("weight").alias("n")).collect()}
        centres = np.array([c for c in model.clusterCenters()])
        labels = ml.ward_labels(centres, np.array([sizes.get(i, 0) for i in range(len(centres))]), cuts)
        table = spark.createDataFrame([(i, *[int(labels[k][i]) for k in cuts]) for i in range(len(centres))],
                                      "centre int, " + ", ".join(f"label_{k} int" for k in cuts))
        points = assigned.join(broadcast_if_small(table), "centre").drop("weight", "centre")
        out = scaled.select("request_id", *HONEST_FEATURES).join(points, HONEST_FEATURES).select(
            "request_id", *[f"label_{k}" for k in cuts])
        return RequestWarehouse(spark, source_dir).publish(out, "models", "ward_labels")
    finally:
        pts.unpersist()


def silhouette_by_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean silhouette of the resolution bands in scaled feature space, per band and overall."""
    w = RequestWarehouse(spark, source_dir)
    e = _complete(w.enriched.select("request_id", "resolution_band", *HONEST_FEATURES)
                  .withColumn("is_digital", F.col("is_digital").cast("int")), ["resolution_band"] + HONEST_FEATURES)
    scaled = _persist(ml.apply_scaler(e, ml.fit_scaler(e, HONEST_FEATURES)))
    try:
        scores, sizes = nb.silhouette_scores(scaled, "request_id", HONEST_FEATURES, "resolution_band")
    finally:
        scaled.unpersist()
    rows = [(b, int(sizes[b]), float(scores.loc[scores["resolution_band"] == b, "silhouette"].mean()))
            for b in sorted(sizes)]
    points = sum(n for _, n, _ in rows)
    rows.append(("all", points, sum(n * mean for _, n, mean in rows) / points if points else None))
    return spark.createDataFrame(rows, "band string, points bigint, mean_silhouette double")


KNN_K = 15


def _knn_split(spark: SparkSession, source_dir: str):
    split = _persist(_split_labelled(_labelled(spark, source_dir)))
    train_raw, test_raw = split.filter(~F.col("is_test")), split.filter(F.col("is_test"))
    med = ml.fit_medians(train_raw, HONEST_FEATURES)
    return split, ml.fill_medians(train_raw, med), ml.fill_medians(test_raw, med)


def knn_sla(spark: SparkSession, source_dir: str) -> DataFrame:
    """15-nearest-neighbour vote for the SLA label on raw and on standardized features, scored on the hold-out."""
    split, train, test = _knn_split(spark, source_dir)
    out = []
    try:
        for variant in ("unscaled", "scaled"):
            tr, te = train, test
            if variant == "scaled":
                sc = ml.fit_scaler(train, HONEST_FEATURES)
                tr, te = ml.apply_scaler(train, sc), ml.apply_scaler(test, sc)
            n, correct = nb.knn_accuracy(tr, te, "request_id", HONEST_FEATURES, "label", KNN_K)
            out.append((variant, n, correct / n if n else None))
    finally:
        split.unpersist()
    return spark.createDataFrame(out, "variant string, test_rows bigint, accuracy double")


def compare_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test accuracy of five SLA classifiers on one stratified hold-out, ranked."""
    ensure_checkpoint_dir(spark)
    results = {}
    split, train, test = _prepared_split(spark, source_dir, HONEST_FEATURES, scale=True)
    try:
        n = train.count()
        results["logistic"] = ml.accuracy(_logistic(n).fit(train).transform(test), "label")
        results["tree"] = ml.accuracy(DecisionTreeClassifier(maxDepth=4, maxBins=MAX_BINS, seed=SEED)
                                      .fit(train).transform(test), "label")
        rows = test.select("label", *HONEST_FEATURES)
        results["forest"] = ml.accuracy(_forest(train).transform(rows), "label")
        results["boosted"] = ml.accuracy(_boosted(train).transform(rows), "label")
        total, correct = nb.knn_accuracy(train, test, "request_id", HONEST_FEATURES, "label", KNN_K)
        results["knn"] = correct / total if total else None
    finally:
        for d in (split, train, test):
            d.unpersist()
    ranked = sorted(results, key=lambda m: (-(results[m] or 0.0), m))
    return spark.createDataFrame([(m, results[m], ranked.index(m) + 1) for m in sorted(results)],
                                 "model string, accuracy double, rank int")
