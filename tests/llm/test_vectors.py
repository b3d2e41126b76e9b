"""Vector search and vector codes against plain Python over small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import vector_search
from sluice.llm.vector_codes import codebook_digest, encode, fit_codebooks, inner_products
from sluice.llm.vector_search import top_matches

SCHEMA = "vec_id long, embedding array<float>, label int, score long, id string, vector string"


@pytest.fixture(scope="module")
def rows():
    """Equal vectors under different ids, zeros, missing and broken vectors, repeated rows, columns with clashing names."""
    rng = random.Random(3)
    vectors = [[rng.gauss(0, 0.2) for _ in range(8)] for _ in range(60)]
    vectors += [vectors[0]] * 30 + [[0.0] * 8] * 5 + [[0.5, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, -0.25]] * 3
    vectors += [None, [None] + [0.1] * 7, [float("nan")] + [0.1] * 7, [float("inf")] + [0.1] * 7]
    table = [(i, v, i % 3 or None, 7, "x", "y") for i, v in enumerate(vectors)]
    return [*table, (None, vectors[1], None, 7, "x", "y"), table[2], table[2]]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def numbers(rows):
    """(id, label, components) of the complete vectors."""
    return [(i, label, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v, label, *_ in rows
            if v and all(x is not None and math.isfinite(x) for x in v)]


@pytest.mark.parametrize("tile", [1 << 20, 64])
def test_top_matches_are_those_of_all_pairs(table, rows, monkeypatch, tile):
    monkeypatch.setattr(vector_search, "QUERY_VALUES", tile)
    monkeypatch.setattr(vector_search, "CANDIDATE_VALUES", 4 * tile)
    kept = [(i, v) for i, _, v in numbers(rows) if i is not None]
    want = []
    for q, query in {(i, tuple(v)) for i, v in kept if i % 10 == 2 or i == 60}:
        scored = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in kept if i != q)
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scored[:10], 1)]
    got = top_matches(table, (F.col("vec_id") % 10 == 2) | (F.col("vec_id") == 60))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_large_components_are_multiplied_exactly(spark):
    big = [(0, [2.0 ** 18 + 1, 1.0]), (1, [2.0 ** 18 + 3, -1.0]), (2, [2.0 ** 18 + 3, 0.0]), (3, [-1.0, 0.0])]
    table = spark.createDataFrame(big, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in top_matches(table, F.col("vec_id") == 0, k=2).collect()]
    first = 1024 * 1024 * (2 ** 18 + 1) * (2 ** 18 + 3)
    assert got == [(0, 1, 2, first), (0, 2, 1, first - 1024 * 1024)]
    rng = np.random.default_rng(1)
    a, b = rng.integers(-2 ** 29, 2 ** 29, (5, 7)), rng.integers(-2 ** 29, 2 ** 29, (4, 7))
    assert (inner_products(a, b) == a @ b.T).all()


def test_few_and_no_candidates(spark, table):
    one = table.where("vec_id = 5")
    assert top_matches(one, F.lit(True)).collect() == []
    assert top_matches(table.where("false"), F.lit(True)).collect() == []
    assert top_matches(table.where("embedding is null"), F.lit(True)).collect() == []
    assert len(top_matches(table.where("vec_id in (5, 6)"), F.lit(True)).collect()) == 2


def test_codes_match_plain_clustering(table, rows):
    kept = sorted(numbers(rows), key=lambda r: (r[0] is None, r[0]))
    parts, entries, size = 4, 16, 2
    books = [[list(v[size * p:size * p + size]) for _, _, v in kept[:entries]] for p in range(parts)]

    def near(part, v):
        return min((sum((a - b) ** 2 for a, b in zip(entry, v)), e) for e, entry in enumerate(books[part]))

    for _ in range(4):
        for p in range(parts):
            groups = {}
            for _, _, v in kept:
                piece = v[size * p:size * p + size]
                groups.setdefault(near(p, piece)[1], []).append(piece)
            for e, members in groups.items():
                books[p][e] = [sum(column) // len(members) for column in zip(*members)]
    want = []
    for i, label, v in kept:
        found = [near(p, v[size * p:size * p + size]) for p in range(parts)]
        want.append((i, label, [e for _, e in found], sum(d for d, _ in found)))

    codebooks = fit_codebooks(table, entries=entries)
    assert codebooks.tolist() == books
    assert sorted(map(tuple, encode(table, codebooks).collect()), key=str) == sorted(want, key=str)


def test_codes_of_few_and_short_vectors(spark, table):
    nothing = table.where("embedding is null")
    codebooks = fit_codebooks(nothing)
    assert codebooks.size == 0 and encode(nothing, codebooks).collect() == []
    mixed = spark.createDataFrame([(1, [0.5] * 5, "a"), (2, [0.25], "b")], "vec_id long, embedding array<double>, label string")
    codebooks = fit_codebooks(mixed)
    assert codebooks.shape == (4, 2, 2)
    assert codebooks[0].tolist() == [[512, 512], [256, 0]]
    # The last part is all zeros in both vectors, so the first entry takes both.
    assert [(r.vec_id, r.code, r.error) for r in encode(mixed, codebooks).orderBy("vec_id").collect()] == [
        (1, [0, 0, 0, 0], 0), (2, [1, 1, 1, 0], 0)]
    assert codebook_digest(codebooks[:1]) == hashlib.sha256(b"512,512,256,0").hexdigest()
