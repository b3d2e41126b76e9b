"""Removal of repeated passages by content-defined chunking.

A gear hash rolls over the text, and a chunk starts at each word where it is smallest in some window of words. What is
inserted before a passage moves no cut inside it: copies are cut alike except within a window's reach of their ends. No
chunk is longer than a window, so what a passage can lose is bounded. Neighbouring chunks are deduplicated together by
digest, as one of them may be a common phrase: the document with the smallest id keeps a span, and in larger ones
overlapping repeated spans join to runs, which go once they hold enough words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.arrays import BYTE_CODES, mix, prefix_hash, segments, span_hash, text_blocks, values, word_spans
from sluice.llm.exchange import by_document, dealt, document_key, pack, partitions, saved, unpack, work_folder

REPEATED = {"doc": "i8", "tag": "i4", "start": "i4", "size": "i4"}
SPANS = {"digest": "u8"} | REPEATED


#: Bytes that the gear hash looks back on, its own included, and how many words can start before it has seen them all.
GEAR_BYTES, GEAR_WORDS = 8, 4
GEAR = (BYTE_CODES >> np.uint64(48)).astype(np.uint16)


def gear_hash(data: np.ndarray) -> np.ndarray:
    """Gear rolling hash at every byte: the last one shifted by two bits, plus the byte's number.

    Of 16 bits, a byte's share is gone after eight steps; so all places are computed at once, by doubling.
    """
    rolled = GEAR[data]
    for reach in (1, 2, 4):
        longer = rolled.copy()
        longer[reach:] += rolled[:-reach] << np.uint16(2 * reach)
        rolled = longer
    return rolled


def chunk_edges(data: np.ndarray, offsets: np.ndarray, window: int) -> np.ndarray:
    """Where chunks start and end in a block of texts; every text has an edge at its ends."""
    starts, _, first = word_spans(data, offsets)
    if len(starts) < window:
        return np.unique(offsets)
    words, text = gear_hash(data)[starts], segments(first)
    words[starts - offsets[text] < GEAR_BYTES - 1] = np.iinfo(np.uint16).max  # what stands before a text must not count
    least = np.lib.stride_tricks.sliding_window_view(words, window).argmin(1)
    least += np.arange(len(least))
    return np.union1d(starts[least[text[window - 1:] == text[:len(least)]]], offsets)


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             min_words: int = 25) -> DataFrame:
    """Cut passages that documents with smaller ids hold too, if at least `min_words` words of them are found.

    Returns all columns of `docs` with the text as it is left, and the columns removed_bytes and removed_runs (a column
    of `docs` with one of these names is replaced). A passage loses all but at most `min_words` words at its two ends
    together, so passages of twice `min_words` are sure to be found. Null and empty texts stay as they are. A row without an id counts as having
    the largest, and rows that share an id don't cut each other.
    """
    spark = docs.sparkSession
    count, folder = partitions(spark), work_folder(spark)
    # Copies agree from the first edge that lies a window behind the gear hash's reach to the last one a window before the
    # end, so all but GEAR_WORDS + 4 * window - 3 words count.
    # A run of `min_words` words has at least `joined` chunks.
    window = max(1, (min_words + 3 - GEAR_WORDS) // 4)
    joined = max(1, -(-min_words // window))
    docs = docs.drop("removed_bytes", "removed_runs")
    keyed = docs.select(F.struct("*").alias("row"), *document_key(id_column, text_column),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def spans(batches):
        for rows, data, offsets in text_blocks(batches):
            sums = prefix_hash(data)
            edges = chunk_edges(data, offsets, window)
            start, end = edges[:-joined], edges[joined:]
            text = np.searchsorted(offsets, start, "right") - 1
            whole = end <= offsets[np.minimum(text + 1, len(offsets) - 1)]
            if not whole.any():
                continue
            start, end, text = start[whole], end[whole], text[whole]
            digest = span_hash(sums, start, end)
            yield pack(digest, count, {
                "digest": digest, "doc": values(rows, "doc")[text], "tag": values(rows, "tag")[text],
                "start": (start - offsets[text]).astype(np.int32), "size": (end - start).astype(np.int32)})

    def repeated(batches):
        x = unpack(batches, SPANS)
        if not len(x["doc"]):
            return
        order = np.lexsort((x["doc"], x["digest"]))
        x = {k: v[order] for k, v in x.items()}
        new = np.ones(len(order), dtype=bool)
        new[1:] = x["digest"][1:] != x["digest"][:-1]
        rows = x["doc"] > x["doc"][np.flatnonzero(new)][np.cumsum(new) - 1]
        if rows.any():
            yield pack(mix(x["doc"][rows].view(np.uint64)), count, {k: x[k][rows] for k in REPEATED})

    def collected(batches):
        x = unpack(batches, REPEATED)
        if len(x["doc"]):
            yield by_document(x["doc"], x["tag"], {k: x[k] for k in ("start", "size")})

    found = saved(dealt(dealt(keyed.drop("row"), spans, SPANS, count), repeated, REPEATED, count).mapInArrow(
        collected, "doc long, tag int, start binary, size binary"), f"{folder}/spans")

    def cut(batches):
        for batch in batches:
            texts, removed, cuts = [], [], []
            column = {name: batch.column(batch.schema.get_field_index(name)) for name in ("text", "start", "size")}
            for row, text in enumerate(column["text"].to_pylist()):
                start, size = (np.frombuffer(column[name][row].as_py() or b"", np.int32) for name in ("start", "size"))
                runs = repeated_runs(text.encode(), start, size, min_words)
                data = memoryview(text.encode())
                edges = [0, *(x for run in runs for x in run), len(data)]
                texts.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode())
                removed.append(sum(b - a for a, b in runs))
                cuts.append(len(runs))
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.get_field_index("row")), pa.array(texts, pa.string()),
                 pa.array(removed, pa.int64()), pa.array(cuts, pa.int64())],
                ["row", "left", "removed_bytes", "removed_runs"])

    row = keyed.schema["row"].dataType.simpleString()
    out = keyed.join(found, ["doc", "tag"], "left").drop("doc", "tag").mapInArrow(
        cut, f"row {row}, left string, removed_bytes long, removed_runs long")
    text = F.when(F.col("removed_bytes") > 0, F.col("left")).otherwise(F.col("row")[text_column]).alias(text_column)
    return out.select(*(text if c == text_column else F.col("row")[c].alias(c) for c in docs.columns),
                      "removed_bytes", "removed_runs")


def repeated_runs(data: bytes, start: np.ndarray, size: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """Stretches of overlapping repeated spans that hold at least `min_words` word starts."""
    if not len(start):
        return []
    order = np.argsort(start)
    start, end = start[order], (start + size)[order]
    new = np.append(True, start[1:] >= end[:-1])
    start, end = start[new], end[np.append(new[1:], True)]
    words = word_spans(np.frombuffer(data, np.uint8), np.array([0, len(data)]))[0]
    enough = np.searchsorted(words, end) - np.searchsorted(words, start) >= min_words
    return list(zip(start[enough].tolist(), end[enough].tolist(), strict=True))
