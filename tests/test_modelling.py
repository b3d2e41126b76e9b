"""Modelling jobs on the small tables, checked against the laws their outputs must obey."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.plans import modelling as m
from sluice.plans.context import RequestWarehouse


@pytest.fixture(scope="module")
def src(small_dir):
    return small_dir


def test_split_laws(spark, src):
    rows = m.train_test_split(spark, src).collect()
    for cls in (0, 1):
        members = [r for r in rows if r["sla_met"] == cls]
        assert abs(sum(r["is_test"] for r in members) - 0.25 * len(members)) <= 1


def test_linear_regression_laws(spark, src):
    t = {r["term"]: r["coefficient"] for r in m.linear_regression_hours(spark, src).collect()}
    assert t["rmse"] >= t["mae"] >= 0 and t["r2"] > 0.2
    assert set(t) == {"intercept", "mae", "rmse", "r2", *m.HONEST_FEATURES}


def test_gradient_descent_curves(spark, src):
    lin = [r["loss"] for r in m.linear_gd_loss_curve(spark, src, iterations=60).orderBy("iteration").collect()]
    assert all(a >= b for a, b in zip(lin, lin[1:]))
    log = [r["loss"] for r in m.logistic_gd_loss_curve(spark, src, iterations=5).orderBy("iteration").collect()]
    assert abs(log[0] - math.log(2)) < 1e-6 and log[-1] < log[0]


def test_leakage_report(spark, src):
    rep = {r["feature_set"]: r for r in m.logistic_fit_report(spark, src).collect()}
    assert rep["plus_hours"]["auc"] > rep["honest"]["auc"]
    assert rep["honest"]["n_features"] == 8 and rep["plus_hours"]["n_features"] == 9


def test_depth_sweep_laws(spark, src):
    rows = sorted(m.decision_tree_depth_sweep(spark, src, depths=range(1, 7)).collect(), key=lambda r: r["max_depth"])
    assert all(a["train_accuracy"] <= b["train_accuracy"] + 1e-12 for a, b in zip(rows, rows[1:]))
    assert sum(r["is_best"] for r in rows) == 1


def test_selection_reports(spark, src):
    f = {r["feature"]: r["f_score"] for r in m.anova_f_scores(spark, src).collect()}
    top = m.top_features_anova(spark, src).collect()
    best = sorted(f, key=lambda k: (-(f[k] if f[k] is not None else -np.inf), m.CANDIDATE_FEATURES.index(k)))[:5]
    assert sorted(r["feature"] for r in top) == sorted(best)
    assert all(r["mi"] >= 0 for r in m.mutual_info_scores(spark, src).collect())
    rfe = m.rfe_logistic(spark, src).collect()
    k3 = {r["feature"] for r in rfe if r["k"] == 3}
    k5 = {r["feature"] for r in rfe if r["k"] == 5}
    assert len(k3) == 3 and len(k5) == 5 and k3 <= k5
    auc = {r["feature"]: r for r in m.feature_auc(spark, src).collect()}
    assert len(auc) == 10 and all(0 <= r["auc"] <= 1 for r in auc.values() if r["auc"] is not None)


def test_pca_and_clusters(spark, src):
    pcs = m.pca_components(spark, src).collect()
    for r in pcs:
        v = np.array(r["loadings"])
        assert abs(np.linalg.norm(v) - 1) < 1e-9 and v[np.argmax(np.abs(v))] > 0
    assert pcs[0]["explained_variance_ratio"] >= pcs[1]["explained_variance_ratio"]
    ward = m.ward_hierarchical_clusters(spark, src).toPandas()
    for k in (2, 3, 4):
        assert ward[f"label_{k}"].nunique() == k
    assert (ward.groupby("label_4")["label_3"].nunique() == 1).all()
    assert (ward.groupby("label_3")["label_2"].nunique() == 1).all()


def test_nightly_scoring_report_and_sweep(spark, src):
    # Each job replaces the predictions table, so results are read before the next job runs.
    preds = m.train_and_score_sla(spark, src)
    assert preds.count() == m._features(spark, src).count()
    labelled = preds.filter("actual_sla_met IS NOT NULL").count()
    rep = m.nightly_report(spark, src).first()
    assert 0 <= rep["mean_probability"] <= 1 and rep["open_at_risk"] <= rep["open_requests"]
    sweep = sorted(m.miss_threshold_sweep(spark, src).collect(), key=lambda r: r["threshold"])
    assert all(r["tp"] + r["fp"] + r["fn"] + r["tn"] == labelled for r in sweep)
    recalls = [r["recall"] for r in sweep]
    assert all(a <= b for a, b in zip(recalls, recalls[1:]))


@pytest.fixture
def small_models(monkeypatch):
    """Fewer trees: these tests are about the reports, not about how good the models are."""
    for name in ("FOREST_TREES", "SCORING_TREES", "BOOSTED_TREES"):
        monkeypatch.setattr(m, name, 12)


def test_standardized_features_have_zero_mean_and_unit_variance(spark, src):
    x = m.standardized_features(spark, src).toPandas()[m.HONEST_FEATURES].to_numpy()
    assert np.allclose(x.mean(0), 0, atol=1e-9) and np.allclose(x.std(0), 1)


def test_band_forest_reports_its_confusion_matrix(spark, src, small_models):
    n = {(r.actual, r.predicted): r for r in m.resolution_band_forest(spark, src).collect()}
    assert len(n) == 9
    for band in m.BANDS:
        right = n[band, band]["count"]
        actual = sum(n[band, other]["count"] for other in m.BANDS)
        predicted = sum(n[other, band]["count"] for other in m.BANDS)
        for other in m.BANDS:
            r = n[band, other]
            assert math.isclose(r.row_share, r["count"] / actual)
            assert math.isclose(r.recall, right / actual) and math.isclose(r.precision, right / predicted)


def test_tree_importances_add_up(spark, src, small_models):
    boosted = m.boosted_trees_sla(spark, src).collect()
    assert {r.feature for r in boosted} == set(m.HONEST_FEATURES)
    assert math.isclose(sum(r.importance for r in boosted), 1) and boosted[0].auc > 0.6
    forest = m.feature_importance(spark, src).toPandas()
    assert math.isclose(forest["importance"].sum(), 1, abs_tol=1e-6)


def test_redundant_pairs_match_numpy(spark, src):
    rows = m._candidate_rows(spark, src).toPandas()[m.CANDIDATE_FEATURES].astype(float)
    r = np.corrcoef(rows.to_numpy().T)
    want = {frozenset((a, b)) for i, a in enumerate(m.CANDIDATE_FEATURES) for j, b in enumerate(m.CANDIDATE_FEATURES)
            if i < j and abs(r[i, j]) > 0.3}
    got = m.redundant_feature_pairs(spark, src).collect()
    assert {frozenset(tuple(row)[:2]) for row in got} == want and want


def test_two_segments_cover_all_requests(spark, src):
    rows = m.kmeans_requests(spark, src).collect()
    assert len(rows) == 2 and all(0 <= r.is_weekend <= 1 and 0 <= r.is_digital <= 1 for r in rows)


def test_nightly_report_has_both_classes_and_means(spark, src, small_models):
    rows = {r["class"]: r for r in m.nightly_classification_report(spark, src).collect()}
    assert list(rows) == ["missed", "met", "macro avg", "weighted avg"]
    assert rows["missed"].support + rows["met"].support == rows["macro avg"].support == rows["weighted avg"].support
    assert abs(rows["macro avg"].recall - (rows["missed"].recall + rows["met"].recall) / 2) <= 0.001


@pytest.fixture
def clustered(monkeypatch):
    """The rows of every table that k-means is fitted on."""
    sizes, fit = [], m.KMeans.fit

    def counted(self, points):
        sizes.append(points.count())
        return fit(self, points)
    monkeypatch.setattr(m.KMeans, "fit", counted)
    return sizes


def _three_times(spark, src, monkeypatch):
    """Every request with its features three times, under different ids."""
    rows = m._features(spark, src).dropna(subset=m.HONEST_FEATURES)
    copies = rows.withColumn("request_id", F.explode(F.array(*[F.col("request_id") * 3 + i for i in range(3)])))
    monkeypatch.setattr(m, "_features", lambda *_: copies)
    return rows.count(), rows.select(*m.HONEST_FEATURES).distinct().count()


def test_segments_hold_equal_requests_once(spark, src, clustered, monkeypatch):
    requests, points = _three_times(spark, src, monkeypatch)
    rows = m.kmeans_requests(spark, src).collect()
    assert set(clustered) == {points} and sum(r["size"] for r in rows) == 3 * requests


def test_ward_clusters_equal_requests_once_and_labels_all(spark, src, clustered, monkeypatch):
    requests, points = _three_times(spark, src, monkeypatch)
    labels = m.ward_hierarchical_clusters(spark, src)
    assert clustered == [points] and labels.count() == labels.select("request_id").distinct().count() == 3 * requests


def test_leakage_report_splits_the_requests_once(spark, src, monkeypatch):
    calls, split = [], m._split_labelled
    monkeypatch.setattr(m, "_split_labelled", lambda df: calls.append(1) or split(df))
    assert m.logistic_fit_report(spark, src).count() == 3 and len(calls) == 1


def test_cross_validation_beats_the_commoner_class(spark, src):
    rows = m.cross_validate_feature_counts(spark, src, ks=(2, 9), folds=3).collect()
    assert [r.k for r in rows] == [2, 9] and all(0.6 < r.mean_accuracy < 1 and r.std_accuracy < 0.1 for r in rows)


def test_silhouettes_match_all_distances(spark, src):
    rows = RequestWarehouse(spark, src).enriched.select("resolution_band", *m.HONEST_FEATURES).dropna().toPandas()
    x = rows[m.HONEST_FEATURES].astype(float).to_numpy()
    x = (x - x.mean(0)) / x.std(0)
    bands, squares = rows["resolution_band"].to_numpy(), (x * x).sum(1)
    distances = np.sqrt(np.maximum(squares[:, None] + squares - 2 * x @ x.T, 0))
    np.fill_diagonal(distances, 0)
    sums = {b: distances[:, bands == b].sum(1) for b in m.BANDS}
    own = np.array([sums[b][i] for i, b in enumerate(bands)]) / np.array([(bands == b).sum() - 1 for b in bands])
    other = np.min([np.where(bands == b, np.inf, sums[b] / (bands == b).sum()) for b in m.BANDS], axis=0)
    score = (other - own) / np.maximum(other, own)
    got = {r.band: r.mean_silhouette for r in m.silhouette_by_band(spark, src).collect()}
    assert math.isclose(got["all"], score.mean(), abs_tol=1e-6)
    assert all(math.isclose(got[b], score[bands == b].mean(), abs_tol=1e-6) for b in m.BANDS)


def test_neighbours_and_the_leaderboard(spark, src, small_models):
    knn = {r.variant: r for r in m.knn_sla(spark, src).collect()}
    board = {r.model: r for r in m.compare_models(spark, src).collect()}
    assert math.isclose(board["knn"].accuracy, knn["scaled"].accuracy, abs_tol=0.01)
    assert sorted(r.rank for r in board.values()) == [1, 2, 3, 4, 5]
    assert board[min(board, key=lambda k: board[k].rank)].accuracy == max(r.accuracy for r in board.values())
