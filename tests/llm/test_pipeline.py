"""Stages of the corpus pipeline on rows without ids and rows that repeat one. All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string"


def text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(80))


def kept(frame) -> list:
    return sorted(((r.doc_id, r.text) for r in frame.collect()), key=str)


def test_one_row_of_each_group_stays(spark):
    a, b, c, d, e = map(text, range(5))
    rows = [(None, a), (None, b), (None, b + " end"), (4, c), (4, c), (4, d), (7, e), (6, e + " end"), (None, e)]
    docs = spark.createDataFrame([(*row, "s") for row in rows], SCHEMA)
    got = kept(corpus_pipeline.keep_one_of_each_group(spark, docs, ""))
    either = [x for x in got if x in [(None, b), (None, b + " end")]]
    assert len(either) == 1
    assert got == sorted([(None, a), *either, (4, c), (4, d), (6, e + " end")], key=str)


def test_leaks_without_an_id_are_dropped_alone(spark, tmp_path):
    item, a, b = map(text, range(3))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"{a} {item}"), (None, a), (4, f"{b} {item}"), (4, b)]
    docs = spark.createDataFrame([(*row, "s") for row in rows], SCHEMA)
    assert kept(corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))) == sorted([(None, a), (4, b)], key=str)


def test_all_stages_keep_what_is_good_and_new(spark, tmp_path):
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(3000)]

    def words(n: int) -> str:
        return " ".join(rng.choices(vocabulary, k=n))

    item, passage = words(40), words(70)
    good = [(i, words(200), "a" if i % 2 else "b") for i in range(20)]
    rows = [*good, (30, good[3][1] + " end", "a"), (31, f"{words(100)} {item} {words(100)}", "a"), (32, "too short", "b"),
            (33, f"{words(100)} {passage} {words(100)}", "a"), (34, f"{words(100)} {passage} {words(100)}", "b"),
            (35, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "length(text) as n_chars", "'mine' as row_key")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, int(i != 32), 0) for i, *_ in rows], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, str(tmp_path))
        assert left.columns == docs.columns and {r.row_key for r in left.collect()} == {"mine"}, name
        assert stage(spark, docs.limit(0), str(tmp_path)).collect() == [], name
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, str(tmp_path))
    lengths = {r.doc_id: len(r.text.split()) for r in cut.where("doc_id in (33, 34)").collect()}
    assert lengths[33] == 270 and 200 <= lengths[34] < 230
    mixed = {r.doc_id: r.copies for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(mixed) == {*range(20), 33, 34}
