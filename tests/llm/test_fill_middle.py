"""Fill-in-the-middle examples against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from sluice.llm.fill_middle import fill_in_middle, restore

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def example(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(units), "plain", text, None, None
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if h4 % 100 < 80:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", prefix, middle
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", prefix, middle


@pytest.fixture(scope="module")
def rows():
    texts = ["", None, " ", "\n\t ", "one", "one two\n\nthree  ", "a < b > c $1 \\2 <P", "has <M> inside", " ß 😀 x\x0by ",
             "P> S> M>", "word " * 200_000, "x" * 3_000_000, "\n" * 100_000, " ".join(str(i) for i in range(500))]
    rows = [(i, texts[i % len(texts)], "x", 1) for i in range(20 * len(texts))]
    return [*rows, (None, texts[5], "x", 1), rows[5], rows[5]]


def test_examples_and_their_texts(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, n int")
    got = fill_in_middle(docs).withColumn("restored", restore(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    texts = {i: text for i, text, *_ in rows}
    for r in got:
        assert (r.n, r.form, r.output, r.prefix, r.middle) == example(r.doc_id, texts[r.doc_id])
        assert r.restored == (texts[r.doc_id] or "")
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_shares_and_empty_table(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("some words here").alias("text"))
    assert fill_in_middle(docs, percent=0).where("form <> 'plain'").count() == 0
    assert fill_in_middle(docs, percent=100, suffix_first_percent=100).where("form = 'spm'").count() == 2000
    assert 900 < fill_in_middle(docs).where("form <> 'plain'").count() < 1100
    assert fill_in_middle(docs.where("false")).collect() == []
