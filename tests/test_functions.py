"""Column functions on small rows built here, including malformed and NULL values."""

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from sluice import functions as sf


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_parse_mixed_timestamp_formats_and_junk(spark):
    rows = [("2024-03-10 02:30:00",), ("07-Mar-2025 14:05",), ("07-MAR-2025 14:05",), ("2024/01/11 17:03",),
            ("TBC",), ("",), (None,), ("2024-02-30 10:00:00",), ("note " * 34,)]
    got = one(spark, sf.parse_mixed_timestamp("s"), rows, "s string")
    assert got[0] == dt.datetime(2024, 3, 10, 2, 30)
    assert got[1] == got[2] == dt.datetime(2025, 3, 7, 14, 5)
    assert got[3:] == [None] * 6


def test_parse_is_independent_of_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = one(spark, sf.parse_iso_timestamp("s"), [("2024-03-10 02:30:00",)], "s string")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.datetime(2024, 3, 10, 2, 30)]


def test_clean_priority_rules(spark):
    rows = [(" low ",), ("MEDIUM",), ("2",), (" 2 ",), ("high",), (None,)]
    assert one(spark, sf.clean_priority("p"), rows, "p string") == ["Low", "Medium", "Medium", "Medium", "High", None]


def test_sla_label_and_band(spark):
    rows = [("Resolved", Decimal("10.0"), 24), ("Open", Decimal("10.0"), 24), ("Resolved", None, 24),
            (None, Decimal("30.0"), 24), ("Reopened", Decimal("12.0"), 24), ("Resolved", Decimal("5.0"), None)]
    df = spark.createDataFrame(rows, "s string, h decimal(18,1), t int")
    got = df.select(sf.sla_met("s", "h", "t"), sf.resolution_band("h", "t")).collect()
    assert [tuple(r) for r in got] == [(1, "Fast"), (None, "Fast"), (None, None), (0, "Slow"), (1, "Fast"),
                                       (0, "Slow")]


def test_exact_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (5, 16), (1, 3), (0, 0), (-1, 8)], "n long, d long")
    got = [r[0] for r in df.select(sf.round_ratio_half_up("n", "d", 2)).collect()]
    assert got == [Decimal("0.13"), Decimal("0.31"), Decimal("0.33"), None, Decimal("-0.13")]
    med = spark.createDataFrame([(12.25,), (12.15,), (0.35,), (7.0,)], "m double")
    assert [r[0] for r in med.select(sf.round_half_twentieths("m")).collect()] == [
        Decimal("12.3"), Decimal("12.2"), Decimal("0.4"), Decimal("7.0")]


def test_url_rules(spark):
    rows = [("https://www.example.com/a/b?utm_source=x&z=1",), ("example.com?x=1",), ("android-app://app.test/p",),
            ("http://host.org",), ("https://h.io/p#frag?q=2&utm_source=",), (None,)]
    df = spark.createDataFrame(rows, "u string")
    got = df.select(sf.url_host("u"), sf.url_path("u"), sf.url_parameter("u", "utm_source")).collect()
    assert [tuple(r) for r in got] == [
        ("www.example.com", "a/b", "x"), ("example.com", "", None), ("app.test", "/app.test/p", None),
        ("host.org", "host.org", None), ("h.io", "p#frag", None), (None, None, None)]


def test_slugify_and_surrogate_key(spark):
    assert one(spark, sf.slugify("s"), [("Online form",), ("Phone - Hotline!",), ("1st",), (None,)],
               "s string") == ["online_form", "phone_hotline", "_1st", ""]
    df = spark.createDataFrame([(10, None, dt.date(2024, 1, 1))], "a long, b long, c date")
    key = df.select(sf.surrogate_key("a", "b", "c")).first()[0]
    assert key == hashlib.md5(b"10-_dbt_utils_surrogate_key_null_-2024-01-01").hexdigest()


def test_null_safe_arithmetic_and_distance(spark):
    df = spark.createDataFrame([(None, None, None), (1, None, 3)], "a int, b int, c int")
    got = df.select(sf.safe_add("a", "b", "c"), sf.safe_subtract("a", "b", "c"), sf.safe_divide("a", "b")).collect()
    assert [tuple(r) for r in got] == [(0, 0, None), (4, -2, None)]
    paris_amsterdam = spark.range(1).select(sf.haversine_distance(F.lit(48.864716), F.lit(2.349014),
                                                                  F.lit(52.379189), F.lit(4.899431), "km")).first()[0]
    assert abs(paris_amsterdam - 430) < 2
    buckets = spark.range(1).select(sf.width_bucket(F.lit(3), 1, 11, 5), sf.width_bucket(F.lit(0), 1, 11, 5),
                                    sf.width_bucket(F.lit(11), 1, 11, 5)).first()
    assert tuple(buckets) == (2, 0, 6)


def test_calendar_and_daypart(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 9, 23, 0),), (dt.datetime(2025, 3, 10, 7, 0),), (None,)],
                               "t timestamp_ntz")
    got = df.select(*sf.calendar_features("t").values(), sf.daypart("t")).collect()
    assert tuple(got[0]) == (23, 6, 3, dt.date(2025, 3, 1), 1, "night")
    assert tuple(got[1])[1] == 0 and got[1][5] == "morning"
    assert tuple(got[2]) == (None, None, None, None, 0, None)


def test_currency_parse(spark):
    rows = [("SAR 1,234,000",), ("  SAR 217,000 ",), ("141,000",), ("TBC",), (None,)]
    assert one(spark, sf.parse_currency("c"), rows, "c string") == [1234000.0, 217000.0, 141000.0, None, None]
