"""Find benchmark items in documents, also where words were changed, added or left out.

An item with k edits keeps a run of unchanged words at least as long as its remaining words shared out over k + 1 runs.
So every document that holds an item has one of the item's runs of that length, and no such place is missed. Around
these places the edit distance itself decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.arrays import mix, segments, text_blocks, word_hashes
from sluice.llm.exchange import saved, work_folder

#: In shorter items an edit leaves too little to tell from chance, so they are found verbatim.
EDITED_WORDS = 8
#: Longest run that is looked up; longer unchanged runs hold one of this length.
LONGEST_RUN = 8
#: Items that one scan of the documents looks for; more items take more scans.
ITEMS_A_SCAN = 20_000


def leading_bits(keys: np.ndarray) -> np.ndarray:
    """Which leading bits occur among the keys; most runs without an item end here, before any search."""
    bits = (8 * len(keys)).bit_length()
    seen = np.zeros(1 << bits, dtype=bool)
    seen[keys >> np.uint64(64 - bits)] = True
    return seen


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the `length` words from each word on."""
    keys = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for k in range(length):
        keys = mix(keys + words[k:k + len(keys)])
    return keys


class RunIndex:
    """Runs of words of all items, by length."""

    def __init__(self, items: list[tuple[int, str]], max_edits: int, least_words: int = 1):
        self.ids = [i for i, _ in items]
        texts = [(text or "").encode() for _, text in items]
        offsets = np.cumsum([0, *map(len, texts)])
        words, first = word_hashes(np.frombuffer(b"".join(texts), np.uint8), offsets)
        self.words = [(words[a:b] >> np.uint64(32)).astype(np.uint32)
                      for a, b in zip(first[:-1], first[1:], strict=True)]
        self.sizes = np.diff(first)
        self.most = np.where(self.sizes < EDITED_WORDS, 0, self.sizes * max_edits // 100)
        lengths = np.clip(-(-(self.sizes - self.most) // (self.most + 1)), 1, LONGEST_RUN)
        self.tables = []
        for length in np.unique(lengths[self.sizes >= max(least_words, 1)]).tolist():
            chosen = np.flatnonzero((lengths == length) & (self.sizes >= max(least_words, 1)))
            keys = [run_hashes(self.words[i], length) for i in chosen]
            owner = np.repeat(chosen, [len(k) for k in keys])
            place = np.concatenate([np.arange(len(k)) for k in keys])
            keys = np.concatenate(keys)
            order = np.lexsort((place, owner, keys))
            keys, owner, place = keys[order], owner[order], place[order]
            # Of a run that an item repeats, the first and last place do: the stretches to search overlap.
            new = np.append(True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]))
            ends = new | np.append(new[1:], True)
            self.tables.append((length, keys[ends], owner[ends], place[ends], leading_bits(keys)))

    def candidates(self, words: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(text, item, start, end) of all stretches of words that may hold an item; those that overlap are joined."""
        texts, found = segments(first), [np.zeros((3, 0), np.int64)]
        for length, keys, owner, place, seen in self.tables:
            mine = run_hashes(words, length)
            at = np.flatnonzero(seen[mine >> np.uint64(65 - len(seen).bit_length())])
            at = at[texts[at] == texts[at + length - 1]]
            low, high = (np.searchsorted(keys, mine[at], side) for side in ("left", "right"))
            times = high - low
            hit = np.repeat(high - np.cumsum(times), times) + np.arange(times.sum())
            at = np.repeat(at, times)
            found.append(np.stack([texts[at], owner[hit], at - place[hit]]))
        text, item, begin = np.concatenate(found, axis=1)
        if not len(text):
            return []
        order = np.lexsort((begin, item, text))
        text, item, begin = text[order], item[order], begin[order]
        # A short item is its own run, so its first place in a text is enough.
        needed = np.append(True, (text[1:] != text[:-1]) | (item[1:] != item[:-1])) | (self.sizes[item] >= EDITED_WORDS)
        text, item, begin = text[needed], item[needed], begin[needed]
        start = np.maximum(first[text], begin - self.most[item])
        end = np.minimum(first[text + 1], begin + self.sizes[item] + self.most[item])
        new = np.append(True, (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (start[1:] > end[:-1]))
        last = np.append(new[1:], True)
        return list(zip(text[new].tolist(), item[new].tolist(), start[new].tolist(), end[last].tolist(), strict=True))


def edits_within(item: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int] | None:
    """Fewest word edits between an item and any stretch of a text, with the stretch's end; None above `most`."""
    if np.isin(item, text).sum() < len(item) - most:
        return None
    steps = np.arange(len(item) + 1)
    now, best = steps, (len(item), 0)
    for end, word in enumerate(text, 1):
        cost = np.minimum(now[1:] + 1, now[:-1] + (item != word))
        now = np.minimum.accumulate(np.append(0, cost) - steps) + steps
        best = min(best, (int(now[-1]), end))
    return best if best[0] <= most else None


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      item_column: str = "item_id", item_text_column: str = "text", max_edits: int = 20,
                      least_words: int = 1) -> DataFrame:
    """Find all items that stand in a document with at most `max_edits` per cent of their words edited.

    Returns one row for each document and item found in it: doc_id, item_id, end_word (where the best match ends) and
    edits. Words are compared with A-Z in lower case. Texts without words match nothing. Items with fewer than eight
    words are found verbatim only, and those with fewer than `least_words` are left out. A row without an id has matches
    with a null doc_id. Each document is searched in its own task; the items travel there in blocks of bounded size, one
    scan of the documents after the other. Further columns are ignored.
    """
    items = benchmark.select(F.col(item_column).cast("long"), F.col(item_text_column)).where(
        F.col(item_text_column).isNotNull())
    blocks = max(1, -(-items.count() // ITEMS_A_SCAN))
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    folder, out = work_folder(docs.sparkSession), None
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64(items[0]), F.lit(blocks)) == block).collect()
        index = RunIndex(sorted((tuple(r) for r in mine), key=str), max_edits, least_words)
        found = texts.mapInArrow(_search(index), "doc_id long, item_id long, end_word long, edits long")
        if blocks > 1:
            found = saved(found, f"{folder}/matches-{block}")
        out = found if out is None else out.union(found)
    return out


def _search(index: RunIndex):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            words, first = word_hashes(data, offsets)
            words = (words >> np.uint64(32)).astype(np.uint32)
            if not len(words) or not index.tables:
                continue
            best: dict[tuple[int, int], tuple[int, int]] = {}
            for text, item, start, end in index.candidates(words, first):
                got = edits_within(index.words[item], words[start:end], int(index.most[item]))
                if got:
                    hit = (got[0], int(start - first[text]) + got[1])
                    best[text, item] = min(best.get((text, item), hit), hit)
            if best:
                ids = rows.column(0).take(pa.array([t for t, _ in best]))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([index.ids[i] for _, i in best], pa.int64()), pa.array([e for _, e in best.values()]),
                     pa.array([e for e, _ in best.values()])], ["doc_id", "item_id", "end_word", "edits"])
    return search
