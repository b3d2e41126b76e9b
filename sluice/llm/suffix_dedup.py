"""Exact removal of repeated byte strings by a depth-limited radix sort of suffixes.

Two suffixes fall into one group if they agree through the threshold, 50 bytes by default; deeper order is never
needed. The sort goes from the most significant digit on, and a group is split further only while it holds suffixes of
more than one document:

1. The first digit of a suffix is the smallest hash among the 20-byte strings within its first 50 bytes. Equal suffixes
   have equal digits, and neighbouring suffixes mostly share theirs, so runs of suffixes are dealt out, not suffixes:
   about one row for 16 bytes of text.
2. The second digit is the hash of all that a run's suffixes cover. Where it repeats, the whole run repeats.
3. In groups that are still mixed, the suffixes of each distinct run are sorted one by one by their full 50 bytes,
   told by two independent hashes with 96 bits together: a chance match among 10^12 suffixes is unlikely (below 1e-4).

Most text leaves after the first digit. A string that many documents share adds a row for each, never pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.arrays import BYTE_CODES, mix, prefix_hash, span_hash, text_blocks, values
from sluice.llm.exchange import (by_document, dealt, document_key, gathered, pack, partitions,
                                 saved, unpack, work_folder)

RUNS = {"first": "u8", "second": "u8", "doc": "i8", "tag": "i4", "start": "i4", "size": "i4"}
SUFFIXES = {"whole": "u8", "again": "u4", "doc": "i8", "tag": "i4", "start": "i4"}

#: For a hash of the same bytes that is independent of the usual one.
SECOND_CODES = mix(np.arange(257, 513, dtype=np.uint64))


def _least_in_window(hashes: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` neighbouring values, by doubling."""
    least, reach = hashes, 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    return np.minimum(least[:len(least) - (width - reach)], least[width - reach:]) if width > reach else least


def suffix_runs(data: np.ndarray, offsets: np.ndarray, depth: int, digit: int):
    """Runs of neighbouring suffixes with one first digit: (text number, start in block, suffixes, digit, digit)."""
    if len(data) < depth:
        return None
    sums = prefix_hash(data)
    at = np.arange(len(data) - digit + 1)
    first = _least_in_window(span_hash(sums, at, at + digit), depth - digit + 1)
    inner = np.zeros(len(first) + 1, dtype=np.int32)
    for edge, step in ((offsets[:-1], 1), (np.maximum(offsets[1:] - depth + 1, offsets[:-1]), -1)):
        np.add.at(inner, np.minimum(edge, len(first)), step)
    inner = np.cumsum(inner[:-1]) > 0
    new = np.ones(len(first), dtype=bool)
    new[1:] = first[1:] != first[:-1]
    new[offsets[:-1][offsets[:-1] < len(first)]] = True
    start = np.flatnonzero(new | np.diff(inner, prepend=False))
    stop = np.append(start[1:], len(first))
    start, stop = start[inner[start]], stop[inner[start]]
    second = span_hash(sums, start, stop - 1 + depth)
    return np.searchsorted(offsets, start, "right") - 1, start, stop - start, first[start], second


def _split_by_digits(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    """Runs that a smaller document has too (kind 1), and runs whose suffixes must be told apart (kind 0)."""
    x = unpack(batches, RUNS)
    if not len(x["doc"]):
        return
    order = np.lexsort((x["doc"], x["second"], x["first"]))
    x = {k: v[order] for k, v in x.items()}
    new = np.ones(len(order), dtype=bool)
    new[1:] = x["first"][1:] != x["first"][:-1]
    group = np.cumsum(new) - 1
    starts = np.flatnonzero(new)
    mixed = (np.minimum.reduceat(x["doc"], starts) != np.maximum.reduceat(x["doc"], starts))[group]
    run = new.copy()
    run[1:] |= x["second"][1:] != x["second"][:-1]
    repeated = x["doc"] > x["doc"][np.flatnonzero(run)][np.cumsum(run) - 1]
    runs = np.add.reduceat(run.astype(np.int64), starts)[group]
    for kind, rows in ((1, repeated), (0, mixed & ~repeated & (runs > 1))):
        if rows.any():
            size = x["size"][rows] + (depth - 1 if kind else 0)
            out = by_document(x["doc"][rows], x["tag"][rows], {"start": x["start"][rows], "size": size.astype(np.int32)})
            yield out.append_column("kind", pa.array(np.full(out.num_rows, kind, np.int32)))


def repeated_spans(texts: DataFrame, folder: str, depth: int, digit: int) -> DataFrame:
    """Stretches (doc, tag, start, size as packed arrays) that also stand in a smaller document.

    `texts` has the columns doc, tag and text.
    """
    count = partitions(texts.sparkSession)

    def runs(batches):
        for rows, data, offsets in text_blocks(batches):
            found = suffix_runs(data, offsets, depth, digit)
            if found and len(found[0]):
                text, start, size, first, second = found
                yield pack(first, count, {
                    "first": first, "second": second, "doc": values(rows, "doc")[text],
                    "tag": values(rows, "tag")[text], "start": (start - offsets[text]).astype(np.int32),
                    "size": size.astype(np.int32)})

    def suffixes(batches):
        for batch in batches:
            doc, tag = values(batch, "doc"), values(batch, "tag")
            parts = []
            for row in range(batch.num_rows):
                data = np.frombuffer(batch.column(batch.schema.get_field_index("text"))[row].as_py().encode(), np.uint8)
                start, size = gathered(batch, row, "start", "size")
                at = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
                whole, again = (span_hash(prefix_hash(data, codes), at, at + depth) for codes in (BYTE_CODES, SECOND_CODES))
                parts.append((whole, (again >> np.uint64(32)).astype(np.uint32), np.full(len(at), doc[row]),
                              np.full(len(at), tag[row], np.int32), at.astype(np.int32)))
                if row == batch.num_rows - 1 or sum(len(p[0]) for p in parts) > 1 << 20:
                    whole, again, docs, tags, at = (np.concatenate(x) for x in zip(*parts, strict=True))
                    parts = []
                    if len(whole):
                        yield pack(whole, count, {"whole": whole, "again": again, "doc": docs, "tag": tags, "start": at})

    def equal_suffixes(batches):
        x = unpack(batches, SUFFIXES)
        if not len(x["doc"]):
            return
        order = np.lexsort((x["doc"], x["again"], x["whole"]))
        x = {k: v[order] for k, v in x.items()}
        new = np.ones(len(order), dtype=bool)
        new[1:] = (x["whole"][1:] != x["whole"][:-1]) | (x["again"][1:] != x["again"][:-1])
        rows = x["doc"] > x["doc"][np.flatnonzero(new)][np.cumsum(new) - 1]
        if rows.any():
            yield by_document(x["doc"][rows], x["tag"][rows], {
                "start": x["start"][rows], "size": np.full(rows.sum(), depth, np.int32)})

    spans = "doc long, tag int, start binary, size binary"
    sorted_runs = saved(dealt(texts, runs, RUNS, count).mapInArrow(
        lambda batches: _split_by_digits(batches, depth), f"{spans}, kind int"), f"{folder}/runs")
    open_runs = sorted_runs.where("kind = 0").groupBy("doc", "tag").agg(
        F.collect_list("start").alias("start"), F.collect_list("size").alias("size"))
    singles = saved(dealt(texts.join(open_runs, ["doc", "tag"]), suffixes, SUFFIXES, count).mapInArrow(
        equal_suffixes, spans), f"{folder}/suffixes")
    return sorted_runs.where("kind = 1").drop("kind").union(singles)


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", depth: int = 50,
                   digit: int = 20) -> DataFrame:
    """Remove every byte covered by a `depth`-byte string that also starts in a document with a smaller id.

    Returns one row for each document: doc_id, n_bytes, n_removed, n_spans (unbroken removed stretches), kept (the
    bytes that are left, as binary: a cut may split a character) and kept_sha256. A null text counts as empty. A row
    without an id counts as having the largest. Rows that share an id don't remove each other's text. Strings are
    judged on the input, so a string removed from one document still counts against larger ones. Further columns are
    ignored.
    """
    folder = work_folder(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("doc_id"), *document_key(id_column, text_column),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    spans = repeated_spans(texts.drop("doc_id"), folder, depth, digit).groupBy("doc", "tag").agg(
        F.collect_list("start").alias("start"), F.collect_list("size").alias("size"))

    def cut(batches):
        for batch in batches:
            out = []
            for row in range(batch.num_rows):
                data = np.frombuffer(batch.column(batch.schema.get_field_index("text"))[row].as_py().encode(), np.uint8)
                start, size = gathered(batch, row, "start", "size")
                steps = np.zeros(len(data) + 1, dtype=np.int64)
                np.add.at(steps, start, 1)
                np.add.at(steps, start + size, -1)
                gone = np.cumsum(steps[:-1]) > 0
                kept = data[~gone].tobytes() if len(start) else data.tobytes()
                out.append((len(data), int(gone.sum()), int(np.count_nonzero(np.diff(gone, prepend=False) & gone)),
                            kept, hashlib.sha256(kept).hexdigest()))
            if out:
                names = ("n_bytes", "n_removed", "n_spans", "kept", "kept_sha256")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(batch.schema.get_field_index("doc_id")).cast(pa.int64()),
                     *(pa.array(x) for x in zip(*out, strict=True))], ["doc_id", *names])

    return texts.join(spans, ["doc", "tag"], "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
