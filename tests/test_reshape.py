"""Pivot, unpivot and unions of differently shaped relations."""

from sluice.operators.reshape import pivot, union_relations, unpivot


def test_pivot_fills_absent_cells_with_zero(spark):
    df = spark.createDataFrame([("s1", "Low"), ("s1", "Low"), ("s2", "High"), ("s2", None)], "s string, p string")
    got = {r["s"]: (r["low"], r["medium"], r["high"]) for r in pivot(df, ["s"], "p", ["Low", "Medium", "High"]).collect()}
    assert got == {"s1": (2, 0, 0), "s2": (0, 0, 1)}


def test_unpivot_keeps_nulls_and_casts_to_text(spark):
    df = spark.createDataFrame([(1, True, None, 2.5)], "id int, flag boolean, n int, d double")
    got = sorted((r["field_name"], r["value"]) for r in unpivot(df, exclude=["id"], remove=["d"]).collect())
    assert got == [("flag", "true"), ("n", None)]


def test_union_relations_superset_and_source_tag(spark):
    a = spark.createDataFrame([(1, "x", 7)], "id int, name string, favorite_number int")
    b = spark.createDataFrame([(2, "red", "8")], "id int, favorite_color string, favorite_number string")
    out = union_relations([("a", a), ("b", b)])
    assert out.columns == ["id", "name", "favorite_number", "favorite_color", "_source_relation"]
    rows = {r["_source_relation"]: tuple(r) for r in out.collect()}
    assert rows["a"] == (1, "x", 7, None, "a") and rows["b"] == (2, None, 8, "red", "b")
