"""Archives and URL filters over small made-up tables."""

from __future__ import annotations

import base64
import hashlib
import os

from sluice.llm.exchange import work_folder
from sluice.llm.url_filters import filter_captures
from sluice.llm.warc import read_archive, write_archive

PAGES = [(1, "http://a.example/x y", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "http://b.example/", None),
         (4, "http://b.example/\n", ""), (5, "http://é.example/", "é" * 3000), (6, "http://c.example/", "<p>two</p>"),
         (None, "http://d.example/", "<p>two</p>"), (7, "http://e.example/", "a\r\n\r\nWARC/1.1\r\n\r\n")]


def test_archive_round_trip(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    folders = [work_folder(spark), work_folder(spark)]
    manifests = [write_archive(p, f, ranges=3, roll_bytes=600).orderBy("file").collect()
                 for p, f in zip((pages, pages.repartition(4)), folders, strict=True)]
    assert manifests[0] == manifests[1] and len(manifests[0]) > 3
    got = {r.page_id: r for r in read_archive(spark, folders[0]).collect()}
    first = {}
    for page, _, html in sorted(PAGES, key=lambda p: p[0] or 99):
        data = (html or "").encode()
        refers = first.setdefault(data, page)
        row = got[page]
        assert row.payload_bytes == len(data)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if refers == page else ("revisit", refers))
        assert row.payload == (data if refers == page else None)
    left = os.listdir(folders[0].removeprefix("file:") + "/files")
    assert not [f for f in left if f.startswith(".") and not f.endswith(".crc")]


def test_small_payloads_are_no_revisits_and_empty_table(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    folder = work_folder(spark)
    write_archive(pages, folder, ranges=2, min_revisit_bytes=11)
    assert read_archive(spark, folder).where("record_type = 'revisit'").count() == 0
    folder = work_folder(spark)
    write_archive(pages.limit(0), folder)
    assert read_archive(spark, folder).count() == 0


def test_large_ids_beside_missing_ones(spark):
    pages = [(2 ** 60 + i if i % 2 else None, f"http://a.example/{i}", "<p>the same</p>") for i in range(400)]
    folder = work_folder(spark)
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, ranges=7)
    got = read_archive(spark, folder)
    assert [r.page_id for r in got.where("record_type = 'response'").collect()] == [2 ** 60 + 1]
    assert got.where(f"refers_to = {2 ** 60 + 1}").count() == 399


def test_captures_keep_their_columns_and_rows(spark):
    captures = spark.sql("""select 1 as id, 'http://x.org/' as url, timestamp'2024-06-01' as fetched_at, 'u' as _url,
        'd' as _day, 'l' as list, 'r' as rule""")
    entries = spark.sql("select 'bad' as list, 'x.org' as rule, 'add' as action, date'2024-01-01' as listed_on")
    got = filter_captures(captures.union(captures), entries)
    assert [tuple(r)[3:] for r in got.collect()] == [("u", "d", "l", "r", ["bad"], True)] * 2
    assert filter_captures(captures.limit(0), entries).collect() == []
    assert [r.blocked for r in filter_captures(captures, entries.limit(0)).collect()] == [False]


def test_captures_meet_the_lists_of_their_day(spark):
    entries = [("bad", "Example.com", "add", "2024-02-01"), ("bad", "example.com", "remove", "2024-03-01"),
               ("bad", "example.com", "add", "2024-04-01"), ("bad", "example.com", "add", "2024-05-01"),
               ("links", "http://x.org/a", "add", "2024-01-01"), ("links", "x.org", "remove", "2024-01-01"),
               ("other", "sub.example.com", "add", "2024-04-15"), (None, "x.org", "add", "2024-01-01")]
    captures = [(1, "http://sub.example.com/p", "2024-01-31 23:59:59"), (2, "http://sub.example.com/p", "2024-02-01 00:00:00"),
                (3, "http://u@EXAMPLE.com:80/", "2024-03-01 00:00:00"), (4, "http://sub.example.com/p", "2024-04-20 10:00:00"),
                (5, "http://x.org/a#part", "2024-06-01 00:00:00"), (6, "http://x.org/b", "2024-06-01 00:00:00"),
                (7, None, "2024-06-01 00:00:00"), (8, "http://notexample.com/", "2024-04-20 10:00:00"), (9, "http://x.org/a", None)]
    got = filter_captures(
        spark.createDataFrame(captures, "id long, url string, at string").selectExpr("id", "url", "cast(at as timestamp) fetched_at", "1 as lists"),
        spark.createDataFrame(entries, "list string, rule string, action string, day string").selectExpr(
            "list", "rule", "action", "cast(day as date) listed_on"))
    assert {r.id: r.lists for r in got.collect()} == {
        1: [], 2: ["bad"], 3: [], 4: ["bad", "other"], 5: ["links"], 6: [], 7: [], 8: [], 9: []}
    assert {r.id for r in got.where("blocked").collect()} == {2, 4, 5}
