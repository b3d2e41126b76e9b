"""Statistics against brute-force computations on small rows built here (ties, NULLs, constants)."""

import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from sluice.operators import stats as st


def test_cumulative_below_matches_brute_force(spark):
    rows = [(g, v, c) for g in ("a", "b") for v, c in zip(range(0, 300, 3), itertools.cycle([1, 2, 5]))]
    df = spark.createDataFrame(rows, "g string, v int, c long")
    got = {(r["g"], r["v"]): r["below_c"] for r in st.cumulative_below(df, ["g"], "v", ["c"], buckets=7).collect()}
    for g, v, _ in rows:
        assert got[(g, v)] == sum(c for gg, vv, c in rows if gg == g and vv < v)


def test_mann_whitney_and_auc_with_ties(spark):
    x = [1.0, 2.0, 2.0, 3.0, 5.0, 5.0, 5.0, 8.0]
    y = [2.0, 3.0, 3.0, 4.0, 9.0, None]
    df = spark.createDataFrame([(v, True) for v in x] + [(v, False) for v in y], "v double, g boolean")
    row = st.mann_whitney(df, "v", F.col("g")).first()
    ys = [v for v in y if v is not None]
    u = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in x for b in ys)
    allv = x + ys
    n1, n2, n = len(x), len(ys), len(allv)
    ranks = {v: np.mean([i + 1 for i, w in enumerate(sorted(allv)) if w == v]) for v in set(allv)}
    assert math.isclose(row["u_statistic"], sum(ranks[v] for v in x) - n1 * (n1 + 1) / 2)
    assert math.isclose(row["u_statistic"], u)
    ties = sum(t ** 3 - t for t in (allv.count(v) for v in set(allv)))
    sigma = math.sqrt(n1 * n2 / 12 * ((n + 1) - ties / (n * (n - 1))))
    z = (abs(u - n1 * n2 / 2) - 0.5) / sigma
    assert math.isclose(row["z"], z, rel_tol=1e-12)
    assert math.isclose(row["p_value"], min(1.0, math.erfc(z / math.sqrt(2))), rel_tol=1e-6)
    auc = st.roc_auc(df, "v", F.col("g")).first()["auc"]
    assert math.isclose(auc, u / (n1 * n2))


def test_corr_matrix_pairwise_complete_and_constant(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, None, 5.0), (4.0, 8.2, 5.0), (None, 1.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    r = {(x["x"], x["y"]): (x["n"], x["r"]) for x in st.corr_matrix(df, ["a", "b", "c"]).collect()}
    pairs = [(a, b) for a, b, _ in rows if a is not None and b is not None]
    expect = np.corrcoef(np.array(pairs).T)[0, 1]
    assert r[("a", "b")][0] == 3 and math.isclose(r[("a", "b")][1], expect, rel_tol=1e-9)
    assert r[("b", "a")] == r[("a", "b")]
    assert r[("a", "c")][1] is None and r[("c", "c")][1] is None and r[("a", "a")][1] == 1.0


def test_skew_matches_adjusted_formula(spark):
    vals = [1.0, 2.0, 3.0, 10.0]
    row = st.skew(spark.createDataFrame([(v,) for v in vals] + [(None,)], "v double"), "v").first()
    m = np.mean(vals)
    m2, m3 = np.mean((np.array(vals) - m) ** 2), np.mean((np.array(vals) - m) ** 3)
    n = len(vals)
    assert math.isclose(row["skew"], m3 / m2 ** 1.5 * math.sqrt(n * (n - 1)) / (n - 2), rel_tol=1e-9)
    assert row["median"] == 2.5
    const = st.skew(spark.createDataFrame([(1.0,), (1.0,), (1.0,)], "v double"), "v").first()
    assert const["skew"] is None


def test_histogram_last_bin_closed_and_constant(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (1.0,), (1.0,), (None,)], "v double")
    bins = {r["bin"]: r["count"] for r in st.histogram_tenths(df, "v", 2).collect()}
    assert bins == {1: 1, 2: 3}
    const = {r["bin"]: r["count"] for r in st.histogram_tenths(
        spark.createDataFrame([(3.0,), (3.0,)], "v double"), "v", 3).collect()}
    assert const == {1: 2, 2: 0, 3: 0}


def test_kde_matches_direct_sum(spark):
    vals = [1.0, 2.0, 2.5, 7.0, 7.5]
    df = spark.createDataFrame([("g", v) for v in vals], "grp string, v double")
    out = sorted(st.gaussian_kde(df, "v", "grp", points=5).collect(), key=lambda r: r["point"])
    s = np.std(vals, ddof=1)
    h = s * len(vals) ** (-0.2)
    for r in out:
        direct = sum(math.exp(-0.5 * ((r["x"] - v) / h) ** 2) for v in vals) / (len(vals) * h * math.sqrt(2 * math.pi))
        assert math.isclose(r["density"], direct, rel_tol=1e-9)


def test_box_stats_whiskers(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 5.0, 100.0]
    row = st.box_stats(spark.createDataFrame([("s", v) for v in vals], "k string, v double"), "v", ["k"]).first()
    q1, q3 = np.percentile(vals, 25), np.percentile(vals, 75)
    inside = [v for v in vals if q1 - 1.5 * (q3 - q1) <= v <= q3 + 1.5 * (q3 - q1)]
    assert (row["lower_whisker"], row["upper_whisker"], row["outliers"]) == (min(inside), max(inside), 1)


def test_anova_and_mutual_information(spark):
    rows = [(0, 1.0, 1.0), (0, 2.0, 1.0), (0, 3.0, 2.0), (1, 4.0, 2.0), (1, 6.0, 1.0), (1, 5.0, 2.0)]
    df = spark.createDataFrame(rows, "y int, a double, b double")
    f = {r["feature"]: r["f_score"] for r in st.one_way_anova(df, ["a", "b"], "y").collect()}
    g0, g1 = [1.0, 2.0, 3.0], [4.0, 6.0, 5.0]
    grand = np.mean(g0 + g1)
    between = 3 * (np.mean(g0) - grand) ** 2 + 3 * (np.mean(g1) - grand) ** 2
    within = sum((v - np.mean(g0)) ** 2 for v in g0) + sum((v - np.mean(g1)) ** 2 for v in g1)
    assert math.isclose(f["a"], between / (within / 4))
    mi = {r["feature"]: r["mi"] for r in st.mutual_information(df, ["a", "b"], "y").collect()}
    assert math.isclose(mi["a"], math.log(2), rel_tol=1e-9)
    assert mi["b"] >= 0


def test_numbering_has_no_gaps(spark):
    df = spark.range(500).select("id", F.when(F.col("id") % 5 > 0, F.col("id") % 2).alias("k"), (-F.col("id") % 7).alias("x"))
    got = {}
    for r in st.rank_within(df, ["k"], [F.col("x"), F.col("id")]).collect():
        got.setdefault(r.k, []).append((r.x, r.id, r.position))
    assert set(got) == {None, 0, 1}
    for rows in got.values():
        assert [position for *_, position in sorted(rows)] == list(range(1, len(rows) + 1))


def test_column_values_by_frequency(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,), ("a",), ("d",)], "v string")
    want = [("a", 2, 1), ("c", 2, 2), ("b", 1, 3), ("d", 1, 4)]
    assert sorted(map(tuple, st.get_column_values(df, "v").collect()), key=lambda r: r[2]) == want
    assert sorted(map(tuple, st.get_column_values(df, "v", 3).collect()), key=lambda r: r[2]) == want[:3]
