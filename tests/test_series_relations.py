"""Generated spines, catalogue pattern unions, empty-string cleanup and classification reports."""

import datetime as dt

from sluice.functions.cleaning import nullcheck_table
from sluice.operators.ml import classification_report
from sluice.sources.relations import get_relations_by_pattern, union_relations_by_pattern
from sluice.sources.series import date_spine, generate_series


def test_series_and_day_spine_exclude_the_end(spark):
    assert [r[0] for r in generate_series(spark, 3).collect()] == [1, 2, 3]
    days = [r[0] for r in date_spine(spark, "day", dt.date(2024, 1, 1), dt.date(2024, 1, 10)).collect()]
    assert len(days) == 9 and days[0] == dt.date(2024, 1, 1) and days[-1] == dt.date(2024, 1, 9)


def test_pattern_union_of_views(spark):
    spark.createDataFrame([(1, "a")], "user_id int, event string").createOrReplaceTempView("events_20240101")
    spark.createDataFrame([(2, "b")], "user_id int, event string").createOrReplaceTempView("EVENTS_20240102")
    spark.createDataFrame([(3,)], "user_id int").createOrReplaceTempView("events_20240103")
    names = get_relations_by_pattern(spark, "events_2024%")
    assert [n.lower() for n in names] == ["events_20240101", "events_20240102", "events_20240103"]
    rows = sorted(tuple(r) for r in union_relations_by_pattern(spark, "EVENTS_%").collect())
    assert [r[:2] for r in rows] == [(1, "a"), (2, "b"), (3, None)]


def test_nullcheck_table(spark):
    df = spark.createDataFrame([("", 1, " x")], "a string, b int, c string")
    assert tuple(nullcheck_table(df).first()) == (None, 1, " x")


def test_classification_report_means(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 1.0)], "label double, prediction double")
    rep = {r["class"]: r for r in classification_report(df).collect()}
    assert rep["1.0"]["precision"] == 2 / 3 and rep["0.0"]["recall"] == 0.5
    assert abs(rep["macro avg"]["recall"] - 0.75) < 1e-12 and rep["weighted avg"]["support"] == 4
    assert [r["class"] for r in classification_report(df.filter("false"), classes=["a", "b"]).collect()] == [
        "a", "b", "macro avg", "weighted avg"]
