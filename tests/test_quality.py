"""Each generic data-quality check passes on clean rows and fails on rows built to break it."""

import datetime as dt

from pyspark.sql import functions as F

from sluice.operators import quality as q
from sluice.operators.relational import compare_counts, symmetric_difference


def test_unique_not_null_accepted_values(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "z"), (2, None)], "id int, v string")
    assert [r["id"] for r in q.unique(df, "id").collect()] == [1]
    assert q.not_null(df, "id").count() == 1
    assert [r["v"] for r in q.accepted_values(df, "v", ["a", "b"]).collect()] == ["z"]
    assert q.accepted_values(df.filter("v <> 'z'"), "v", ["a", "b"]).count() == 0


def test_relationships_and_orphans(spark):
    child = spark.createDataFrame([(1,), (2,), (None,), (9,)], "k int")
    parent = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    assert [r["k"] for r in q.relationships(child, "k", parent, "k").collect()] == [9]


def test_ranges_and_expressions(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,)], "x double")
    assert q.accepted_range(df, "x", 0, 10).count() == 0
    assert q.accepted_range(df, "x", 0, 10, inclusive=False).count() == 2
    assert q.expression_is_true(df, F.col("x") > 1).count() == 1  # NULL passes


def test_not_constant_and_null_proportion(spark):
    df = spark.createDataFrame([("s1", "Low"), ("s1", "Low"), ("s2", "Low"), ("s2", "High"), ("s3", None)],
                               "g string, p string")
    assert [r["g"] for r in q.not_constant(df, "p", ["g"]).collect()] == ["s1"]
    share = spark.createDataFrame([("a", 1), ("a", None), ("b", None), ("b", None)], "g string, v int")
    assert [r["g"] for r in q.not_null_proportion(share, "v", 0.5, 1.0, ["g"]).collect()] == ["b"]


def test_sequential_values_by_month(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (1, dt.date(2024, 2, 1)), (1, dt.date(2024, 4, 1)),
                                (2, dt.date(2024, 1, 1))], "g int, m date")
    bad = q.sequential_values(df, "m", 1, group_by=["g"], datepart="month").collect()
    assert [(r["g"], r["m"]) for r in bad] == [(1, dt.date(2024, 4, 1))]


def test_mutually_exclusive_ranges(spark):
    rows = [(1, dt.date(2024, 1, 1), dt.date(2024, 2, 1)), (1, dt.date(2024, 2, 1), None),
            (2, dt.date(2024, 1, 1), dt.date(2024, 3, 1)), (2, dt.date(2024, 2, 1), None),
            (3, dt.date(2024, 5, 1), dt.date(2024, 5, 1))]
    df = spark.createDataFrame(rows, "k int, lo date, hi date")
    bad = q.mutually_exclusive_ranges(df, "lo", "hi", ["k"], open_upper=F.lit(dt.date(9999, 12, 31))).collect()
    assert sorted((r["k"], r["violation"]) for r in bad) == [(2, "overlap"), (3, "not_increasing")]


def test_recency_and_freshness(spark):
    df = spark.createDataFrame([("a", dt.datetime(2025, 12, 30)), ("b", dt.datetime(2025, 12, 1))],
                               "d string, t timestamp_ntz")
    assert [r["d"] for r in q.recency(df, "t", dt.datetime(2026, 1, 1), dt.timedelta(days=7), ["d"]).collect()] == ["b"]
    row = q.freshness(df, F.col("t"), dt.datetime(2026, 3, 1), dt.timedelta(days=30), dt.timedelta(days=90)).first()
    assert row["status"] == "warn" and row["age_seconds"] == 61 * 86400


def test_row_count_comparisons_pass_one_sided_groups(spark):
    a = spark.createDataFrame([("x",), ("x",), ("y",), (None,)], "g string")
    b = spark.createDataFrame([("x",), ("z",), (None,)], "g string")
    counts = {r["g"]: (r["a_rows"], r["b_rows"], r["one_side_only"]) for r in compare_counts(a, b, ["g"]).collect()}
    assert counts == {"x": (2, 1, False), "y": (1, 0, True), "z": (0, 1, True), None: (1, 1, False)}
    assert [r["g"] for r in q.equal_rowcount(a, b, ["g"]).collect()] == ["x"]
    assert {r["g"]: r["excess"] for r in q.fewer_rows_than(a, b, ["g"]).collect()} == {"x": 1, None: 1}


def test_equality_and_symmetric_difference(spark):
    a = spark.createDataFrame([(1, 0.123456789), (2, None)], "id int, f double")
    b = spark.createDataFrame([(1, 0.123456700), (2, None)], "id int, f double")
    assert q.equality(a, b, precision=4).count() == 0
    assert q.equality(a, b, precision=8).count() == 2
    sides = sorted(r["side"] for r in symmetric_difference(a, b, ["id", "f"]).collect())
    assert sides == ["a_minus_b", "b_minus_a"]


def test_quality_report_honours_severity(spark):
    bad = spark.createDataFrame([(1,)], "x int")
    good = bad.filter("x > 1")
    report = {r["test_name"]: r["status"] for r in q.quality_report(
        [q.Check("e", bad), q.Check("w", bad, severity="warn"), q.Check("p", good)]).collect()}
    assert report == {"e": "fail", "w": "warn", "p": "pass"}


def test_ranges_without_gaps_tell_gaps_from_overlaps(spark):
    ranges = spark.createDataFrame([(1, 3), (3, 5), (6, 9), (8, 10)], "lo int, hi int")
    bad = q.mutually_exclusive_ranges(ranges, "lo", "hi", gaps="not_allowed")
    assert {(r.lo, r.violation) for r in bad.collect()} == {(3, "gap"), (6, "overlap")}
    bad = q.mutually_exclusive_ranges(ranges, "lo", "hi", gaps="required")
    assert {(r.lo, r.violation) for r in bad.collect()} == {(1, "no_gap"), (6, "overlap")}
