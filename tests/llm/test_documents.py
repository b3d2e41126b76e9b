"""Corpus operators against brute force over small tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from sluice.llm.chunk_dedup import GEAR, chunk_edges, gear_hash, remove_repeated_passages
from sluice.llm.decontaminate import benchmark_matches
from sluice.llm.jaccard_join import search, similar_documents, size_classes
from sluice.llm.licenses import covered_words, detections, rules, scan_licenses, scan_text
from sluice.llm.lm_scores import backoff_scores
from sluice.llm.mixing import mix_sources
from sluice.llm.quality import judge_documents
from sluice.llm.suffix_dedup import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, tag int, node string"


def sentence(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(words)]


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies around the limits, a shared passage, odd whitespace, empty and null texts, clashing columns."""
    rng = random.Random(5)
    passage = sentence(rng, 60)
    texts = [" ".join(sentence(rng, n)) for n in (1, 2, 3, 40, 90, 300, 3000)]
    for _ in range(6):
        base = sentence(rng, rng.choice((30, 120, 400)))
        texts.append(" ".join(base))
        for edits in (0, 1, 2, 4, 8):
            copy = list(base)
            for at in rng.sample(range(len(copy)), edits):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    texts += [" ".join(sentence(rng, 50) + passage + sentence(rng, 50)) for _ in range(4)]
    texts += ["", None, " \t\n", "A\x0bB C a\nb", "a a a a " * 40, "x" * 500, "x" * 500, "line one\nline one\n\n\nend"]
    return [(i, t, f"s{i % 3}" if i % 7 else None, i, "n") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame):
    return {r[0]: tuple(r) for r in frame.collect()}


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_similar_documents_match_all_pairs(docs, rows, size, percent):
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall((text or "").encode().lower().decode())
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    least = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and least[a] != least[b]:
            old, new = max(least[a], least[b]), min(least[a], least[b])
            least = {i: new if x == old else x for i, x in least.items()}
    assert by_id(similar_documents(docs, words=size, percent=percent)) == {i: (i, len(sets[i]), least[i]) for i in sets}


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_documents_in_different_partitions_meet(spark, percent):
    rng = random.Random(3)
    texts = []
    for bound in size_classes(percent, 1500)[8:-1].tolist():
        base = sentence(rng, bound + bound // 40 + 2)
        texts += [base[:bound - bound // 40], base]  # sets just below and just above the bound of a class
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    apart = docs.repartitionByRange(len(texts), "doc_id")
    assert {r[0]: r[2] for r in similar_documents(apart, words=3, percent=percent).collect()} == {
        i: i - i % 2 for i in range(len(texts))}


def test_remove_repeats_matches_every_window(docs, rows):
    first, expected = {}, {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        windows = [data[p:p + 50] for p in range(len(data) - 49)]
        gone = {q for p, w in enumerate(windows) if first.get(w, i) < i for q in range(p, p + 50)}
        for w in windows:
            first.setdefault(w, i)
        kept = bytes(b for q, b in enumerate(data) if q not in gone)
        expected[i] = (i, len(data), len(gone), sum(q - 1 not in gone for q in gone), hashlib.sha256(kept).hexdigest())
    assert by_id(remove_repeats(docs).drop("kept")) == expected


def test_repeated_passage_is_cut_once_and_other_text_stays(docs, rows):
    got = by_id(remove_repeated_passages(docs).select("doc_id", "text", "removed_bytes"))
    shared = [i for i, text, *_ in rows if text and len(set(text.split())) > 150 and len(text.split()) == 160]
    assert got[shared[0]][2] == 0
    for i in shared[1:]:
        assert len(got[i][1].split()) < 130 and got[i][2] > 100
    assert all(got[i][1] == text for i, text, *_ in rows if not got[i][2])
    assert all(got[i][2] == 0 for i in range(7))


@pytest.mark.parametrize("common", [1 << 20, 40, 0])
def test_backoff_scores_match_counts(docs, rows, common):
    pairs = {}
    for i, text, *_ in rows:
        words = WORD.findall((text or "").encode().lower().decode())
        pairs[i] = Counter(zip([None, *words], words, strict=False))
    total = sum(pairs.values(), Counter())
    word, before = Counter(), Counter()
    for (_, w), n in total.items():
        word[w] += n
    before.update(word)
    before[None] = sum(n for (v, _), n in total.items() if v is None)
    got = by_id(backoff_scores(docs, common=common))
    for i, mine in pairs.items():
        logs = 0.0
        for pair, own in mine.items():
            others = total[pair] - own
            logs += own * math.log(others / max(before[pair[0]] - own, 1) if others else
                                   0.4 * max(word[pair[1]] - own, 1) / sum(word.values()))
        assert got[i][1:3] == (sum(mine.values()), sum(n for pair, n in mine.items() if total[pair] == n))
        assert got[i][3] == (pytest.approx(logs / sum(mine.values()), abs=1e-5) if mine else None)


def test_passages_of_twice_the_least_words_are_always_cut(spark):
    rng = random.Random(11)
    rows = []
    for i in range(400):
        passage = sentence(rng, 50)
        rows += [(2 * i + k, " ".join(sentence(rng, 40) + passage + sentence(rng, 40))) for k in (0, 1)]
    got = by_id(remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")))
    assert all((got[i][3] == 1) == (i % 2 == 1) for i in got)
    assert all(25 <= 130 - len(got[i][1].split()) <= 50 for i in got if i % 2)


def test_insertions_do_not_move_chunks_behind_them():
    rng = random.Random(2)
    passage = " ".join(sentence(rng, 300)).encode()

    def cuts(before: bytes) -> set[int]:
        data = np.frombuffer(before + passage, np.uint8)
        return {int(at) - len(before) for at in chunk_edges(data, np.array([0, len(data)]), 6)}

    reach = len(b" ".join(passage.split()[:4 + 2 * 6]))
    alone = {at for at in cuts(b"") if at > reach}
    assert len(alone) > 60
    for before in (b"x", b"one more ", " ".join(sentence(rng, 50)).encode() + b" "):
        assert {at for at in cuts(before) if at > reach} == alone


def test_gear_hash_rolls_over_eight_bytes():
    data = np.frombuffer(random.Random(1).randbytes(200), np.uint8)
    rolled, expected = 0, []
    for byte in data:
        rolled = (4 * rolled + int(GEAR[byte])) % 65536
        expected.append(rolled)
    assert gear_hash(data).tolist() == expected
    assert gear_hash(data[50:])[7:].tolist() == expected[57:]


def test_pairs_of_many_distinct_words_stay_unseen(spark):
    texts = [" ".join(f"w{i}x{k}" for k in range(50_000)) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ends = docs.selectExpr("doc_id", "concat('same ', text) text")
    assert {tuple(r)[1:3] for r in backoff_scores(ends).collect()} == {(50_001, 50_000)}


def test_benchmark_items_are_found_with_edits(spark):
    rng = random.Random(9)
    items = [(k, " ".join(sentence(rng, rng.randint(15, 60)))) for k in range(60)] + [(90, None), (91, "too short")]
    rows, planted = [], {}
    for i in range(300):
        text = sentence(rng, rng.randint(0, 80))
        if i % 2:
            item = rng.randrange(60)
            words = items[item][1].split()
            for _ in range(len(words) * (i % 3) // 20):
                words[rng.randrange(len(words))] = "changed"
            planted[i] = (item, i % 3)
            text = text + words + sentence(rng, rng.randint(0, 80))
        rows.append((i, " ".join(text)))
    found = benchmark_matches(spark.createDataFrame([*rows, (None, None), (999, "")], "doc_id long, text string"),
                              spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    expected = {(i, item) for i, (item, _) in planted.items()}
    assert got <= expected
    assert {(i, item) for i, (item, edited) in planted.items() if not edited} <= got
    assert len(got) >= 0.9 * len(expected)


def test_benchmark_items_are_found_up_to_the_most_edits(spark):
    rng = random.Random(13)
    sizes = [*range(8, 60), 200, 200, 200, 400, 400]
    items = [(k, " ".join(sentence(rng, n))) for k, n in enumerate(sizes)]
    rows = []
    for i in range(4 * len(items)):
        words = items[i // 4][1].split()
        edits = len(words) // 5
        for at in sorted(rng.sample(range(len(words)), edits), reverse=True):
            words[at:at + 1] = rng.choice(([], ["changed"], [words[at], "added"]))
        rows.append((i, " ".join(sentence(rng, 30) + words + sentence(rng, 30))))
    found = benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"),
                              spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i // 4) for i, _ in rows}


def test_short_benchmark_items_are_found_verbatim(spark, monkeypatch):
    monkeypatch.setattr("sluice.llm.decontaminate.ITEMS_A_SCAN", 2)  # several scans of the documents
    items = [(0, "Two words"), (1, "seven words that stand in one text"), (2, "again"), (3, ""), (4, None), (None, "no id")]
    texts = [(0, "here two WORDS, two words"), (1, "two other words, again and again " * 3), (2, None), (3, ""),
             (4, "Seven words that stand in one text"), (5, "seven words that stood in one text"), (None, "no id")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = sorted(map(tuple, benchmark_matches(docs, benchmark).collect()), key=str)
    assert found == sorted([(0, 0, 5, 0), (1, 2, 4, 0), (4, 1, 7, 0), (None, None, 2, 0)], key=str)
    assert [tuple(r) for r in benchmark_matches(docs, benchmark, least_words=3).collect()] == [(4, 1, 7, 0)]


def test_mix_reaches_targets_and_repeats(docs, rows):
    got = by_id(mix_sources(docs))
    assert got == by_id(mix_sources(docs.repartition(5)))
    sizes = {i: len(WORD.findall(text or "")) for i, text, *_ in rows}
    source = {i: s for i, _, s, *_ in rows}
    for name in set(source.values()):
        mine = [got[i] for i in source if source[i] == name]
        held = sum(sizes[i] for i in source if source[i] == name)
        assert {r[2] for r in mine} == {held} and all(r[1] == sizes[r[0]] and r[5] <= 3 * r[1] for r in mine)
        assert abs(sum(r[5] for r in mine) - mine[0][3]) <= max(r[1] for r in mine)
    assert sum({source[i]: got[i][3] for i in got}.values()) == pytest.approx(sum(sizes.values()))


def test_targets_stop_at_three_times_a_source(spark):
    rows = [(i, "w " * n, s) for i, (n, s) in enumerate([(10, "a"), (1000, "b"), (1000, "c"), (5, None)])]
    got = by_id(mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    rest = 2015 - 30 - 15
    assert [got[i][3] for i in range(4)] == pytest.approx([30, rest * 2 / 3, rest / 3, 15])


def test_license_phrases_and_signatures(spark):
    rows = [(0, "Under the GNU General-Public License, version 2 or later. All Rights\nReserved; all rights reserved"),
            (1, "CC BY-SA 4.0, cc by"), (2, None), (3, "generality public license"), (4, "Licensed under the MIT License")]
    got = by_id(scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got[0][1:6] == (16, 3, 3, 13, "gpl,reserved") and got[0][6] == "gpl,gpl-2-or-later,reserved"
    assert got[1][1:7] == (7, 2, 0, 5, "cc-by", "cc-by,cc-by-sa-4-0")
    assert got[2] == (2, 0, 0, None, None, "", "", 0.0) and got[3][2:7] == (0, None, None, "", "")
    assert got[4][6] == "mit"


@pytest.mark.parametrize("text, labels", [
    ("GPLv3", "gpl-3"), ("under GPLv2+ terms", "gpl-2-or-later"), ("LGPLv2.1", "lgpl-2-1"), ("GPL v2", "gpl-2"),
    ("SPDX-License-Identifier: MIT", "mit"), ("SPDX-License-Identifier: Apache-2.0 OR MIT", "apache-2-0,mit"),
    ("SPDX-License-Identifier: GPL-2.0+", "gpl-2-or-later"), ("SPDX-License-Identifier: BSD-3-Clause", "bsd-3-clause"),
    ("SPDX-License-Identifier: BSL-1.0", "bsl-1-0"), ("2+2 gplvx", "")])
def test_short_license_forms(text, labels):
    assert scan_text(text)[5] == labels


def test_license_detections_match_all_pairs_of_matches():
    rng = random.Random(3)
    parts = ["gpl", "gnu general public license", "version 2", "v3", "or later", "mit license", "cc by sa 4 0", "cc by", "of the",
             "spdx license identifier", "apache license", "2 0", "creative commons attribution", "lgpl 2 1", "word"]
    for _ in range(60):
        text = " ".join(rng.choices(parts, k=40))
        found = sorted((priority, m.start(), -m.end(), label) for group in rules().values()
                       for priority, label, pattern in group for m in pattern.finditer(text))
        kept = []
        for _, start, end, label in found:
            if not any(a <= start and -end <= b for a, b, _ in kept):
                kept.append((start, -end, label))
        got = detections(text)
        assert sorted(got) == sorted(kept)
        words = [m.start() for m in re.finditer("[^ ]+", text)]
        assert covered_words(text, got) == sum(any(a <= at < b for a, b, _ in kept) for at in words)


def test_long_text_full_of_license_notices():
    text = "Licensed under the MIT License, all rights reserved. " * 20_000
    words, places, first, last, base, labels, score = scan_text(text)
    assert (words, places, first, last, base, labels) == (160_000, 20_000, 5, 159_997, "reserved", "mit,reserved")
    assert 0 < score <= 1


def test_quality_measures_match_brute_force(docs, rows):
    trusted = docs.where("doc_id < 30").select("doc_id")
    frame = judge_documents(docs, trusted)
    got = by_id(frame.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"))
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        twice = {k + j for k, w in enumerate(windows) if Counter(windows)[w] > 1 for j in range(3)} if len(words) < 500 else set()
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert got[i] == (i, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
                          len(lines) - len(set(lines)), len(twice), len(words) < 50 or 2 * len(twice) > len(words))
    assert frame.where("kept and base_failed").count() == 0


def test_empty_tables(spark, empty):
    items = spark.createDataFrame([(1, "one two three four five six seven eight nine")], "item_id long, text string")
    for frame in (similar_documents(empty), remove_repeats(empty), remove_repeated_passages(empty), backoff_scores(empty),
                  benchmark_matches(empty, items), mix_sources(empty), scan_licenses(empty),
                  judge_documents(empty, empty.select("doc_id"))):
        assert frame.count() == 0


def test_rows_without_ids_and_repeated_rows(spark):
    text = " ".join(sentence(random.Random(1), 80))
    docs = spark.createDataFrame([(None, text, "a"), (None, "other words here", "a"), (4, text, "a"), (4, text, "a")],
                                 "doc_id long, text string, source string")
    groups = [tuple(r) for r in similar_documents(docs).collect()]
    assert sorted(groups, key=str) == sorted([(None, 76, 4), (None, 1, None), (4, 76, 4), (4, 76, 4)], key=str)
    removed = Counter((r.doc_id, r.n_removed) for r in remove_repeats(docs).collect())
    assert removed == {(None, len(text.encode())): 1, (None, 0): 1, (4, 0): 2}
    assert Counter(r.n_words for r in backoff_scores(docs).collect()) == {80: 3, 3: 1}
    assert mix_sources(docs).count() == 4 and judge_documents(docs, docs.select("doc_id")).count() == 4


def test_documents_without_ids_reach_their_targets(spark):
    rows = [(None, " ".join(["word"] * 99 + [f"x{i}"]), f"s{i % 3}") for i in range(3000)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    for r in got.groupBy("target").agg({"taken": "sum"}).collect():
        assert abs(r[1] - r.target) <= 100


def test_quality_keeps_columns_with_names_like_its_own(spark):
    docs = spark.createDataFrame([(1, "some text", "a", 2, "c", "d")],
                                 "doc_id long, text string, _words string, _placed int, _windows string, _lines string")
    row = judge_documents(docs, docs.select("doc_id")).first()
    assert tuple(row)[:6] == (1, "some text", "a", 2, "c", "d") and row.n_words == 2


def test_search_of_many_sets_with_much_in_common():
    """Sets just below the threshold share nearly all lists; telling them apart must not take a merge of all of these."""
    rng = np.random.default_rng(3)
    common = rng.integers(0, 1 << 63, 400).astype(np.uint64)
    sets = [np.unique(np.append(common[rng.random(400) > 0.12], rng.integers(0, 1 << 63, 5).astype(np.uint64)))
            for _ in range(1200)]
    sets += [sets[i][5:] for i in range(0, 1200, 100)]
    everyone = np.ones(len(sets), bool)
    start = time.process_time()
    links = search(sets, everyone, everyone, 90)
    assert time.process_time() - start < 10
    assert {(i // 100 + 1200, i) for i in range(0, 1200, 100)} <= {(max(x), min(x)) for x in links}
    for a, b in links:
        both = len(np.intersect1d(sets[a], sets[b]))
        assert 100 * both >= 90 * (len(sets[a]) + len(sets[b]) - both)
