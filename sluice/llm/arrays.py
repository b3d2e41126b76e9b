"""Text as byte arrays inside Arrow batches: words, shingles and rolling hashes without per-word Python.

A block is the concatenated UTF-8 text of consecutive documents with the offsets at which each starts. Every function
here works on a whole block at once, so its cost per document is small and its memory follows the block size, not the
partition size. A document longer than a block is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(h: np.ndarray) -> np.ndarray:
    """Finish a 64-bit hash so that all of its bits depend on all of its input bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER = np.arange(256)
_LOWER[65:91] += 32
LOWER_BYTE_CODES = BYTE_CODES[_LOWER]
#: Bytes that separate words: the space and the controls from tab to carriage return.
SPACES = np.zeros(256, dtype=bool)
SPACES[[32, *range(9, 14)]] = True

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd base modulo 2**64; kept between blocks."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, BLOCK_BYTES + 1)
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = have = np.cumprod(steps)
    return have[:n]


def prefix_hash(data: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """Running polynomial sums; `span_hash` turns two of them into the hash of the bytes between."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * powers(_BASE, len(data)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from start to end, equal for equal bytes wherever they stand."""
    inverse = powers(pow(_BASE, -1, 1 << 64), len(sums))
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def values(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """A column without nulls as numpy values."""
    return batch.column(batch.schema.get_field_index(name)).to_numpy(zero_copy_only=False)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into (rows, bytes of their texts, offsets of the texts in the bytes). A null text has no bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column))
        if texts.null_count:
            texts = texts.fill_null("")
        wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
        kind = np.dtype(np.int64 if wide else np.int32)
        _, where, data = texts.buffers()
        offsets = np.frombuffer(where, kind, len(texts) + 1, texts.offset * kind.itemsize).astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        row = 0
        while row < len(texts):
            last = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
            last = min(max(last, row + 1), len(texts))
            yield (batch.slice(row, last - row), data[offsets[row]:offsets[last]],
                   offsets[row:last + 1] - offsets[row])
            row = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words in a block, and for each text the index of its first word (one more at the end)."""
    inside = ~SPACES[data]
    edges = np.unique(offsets)
    edges = edges[(edges > 0) & (edges < len(data))]
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    start[edges] = inside[edges]
    end[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in a block with A-Z lower-cased, and the first word of each text."""
    starts, ends, first = word_spans(data, offsets)
    return span_hash(prefix_hash(data, LOWER_BYTE_CODES), starts, ends), first


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of `size` words that stay in one text, and where each text's run begins.

    A text with fewer words, but at least one, has its whole sequence as its only shingle.
    """
    counts = np.diff(first)
    held = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(held)])
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], held)
    length = np.repeat(np.minimum(counts, size), held)
    out = length.astype(np.uint64)
    for k in range(size):
        there = length > k
        word = words[np.minimum(at + k, max(len(words) - 1, 0))]
        out = np.where(there, mix(out * np.uint64(_BASE) + word), out)
    return out, bounds


def segments(bounds: np.ndarray) -> np.ndarray:
    """For bounds of n segments, the segment number of every element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
