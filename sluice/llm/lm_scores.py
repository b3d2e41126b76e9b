"""Stupid-backoff scores of documents under a language model counted on the corpus itself.

Words and pairs are told apart by 64-bit hashes. Counts of the most frequent words travel to every task, and pairs of two
such words are dealt by pair. Every other place is dealt by its rare word, whose task then counts that word from its
places; as a rare word has few of them, none makes a task large. A place of two rare words goes to both tasks: the one
of the word before scores it if other documents have the pair, and that of the word itself if none has. What each
document gets is added up in single precision and meets by document. A pair that only one document has would tell
nothing, so a document's own pairs don't count for it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.arrays import mix, segments, text_blocks, values, word_hashes
from sluice.llm.exchange import dealt, document_key, pack, partitions, saved, unpack, work_folder

#: Places that a task scores at a time, and bytes of text that it cuts into pairs at a time: they bound its memory.
SCORED_PLACES, TEXT_BYTES = 1 << 17, 1 << 20
#: Stands for the start of a document, as the word before its first one.
START = 0
SUMS = {"doc": "i8", "tag": "i4", "logs": "f4", "words": "i4", "backed": "i4"}
PLACES = {"kind": "i1", "key": "u8", "other": "u8", "doc": "i8", "tag": "i4", "own": "i4"}
#: Kinds of places: both words are common; only the word is rare; only the one before is; both are, at either's task.
COMMON, RARE_WORD, RARE_BEFORE, AT_WORD, AT_BEFORE = range(5)


def word_pairs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash of the word before and hash of the word for every word of a block."""
    words, first = word_hashes(data, offsets)
    before = np.zeros_like(words)
    before[1:] = words[:-1]
    before[first[:-1][np.diff(first) > 0]] = START
    return segments(first), before, words


def by_row(doc: np.ndarray, tag: np.ndarray, *numbers: np.ndarray) -> list[np.ndarray]:
    """Sums of numbers for each document, after its keys."""
    order = np.lexsort((tag, doc))
    doc, tag = doc[order], tag[order]
    starts = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (tag[1:] != tag[:-1])))
    return [doc[starts], tag[starts], *(np.add.reduceat(
        v[order].astype(np.float64 if v.dtype.kind == "f" else np.int64), starts) for v in numbers)]


def word_counts(docs: DataFrame, text_column: str) -> DataFrame:
    """How often each word occurs in the corpus: (word, n); `START` counts the documents with words."""
    def count(batches):
        for _, data, offsets in text_blocks(batches):
            _, before, words = word_pairs(data, offsets)
            found, times = np.unique(words, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(found, np.uint64(START)).view(np.int64)),
                 pa.array(np.append(times, np.count_nonzero(before == START)))], ["word", "n"])

    return docs.select(F.col(text_column).alias("text")).mapInArrow(count, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


def common_words(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes in order and counts of `START` and up to `most` of the most frequent words, and the count of all words."""
    levels = counts.where(F.col("word") != START).groupBy("n").agg(F.count("*").alias("words")).toArrow()
    n, words = levels["n"].to_numpy(), levels["words"].to_numpy()
    order = np.argsort(-n)
    taken = n[order][np.cumsum(words[order]) <= most]
    chosen = F.col("word") == START
    if len(taken):
        chosen |= F.col("n") >= int(taken[-1])
    rows = counts.where(chosen).toArrow()
    hashes = rows["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], rows["n"].to_numpy()[order], int((n * words).sum())


def backoff_scores(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   backoff: float = 0.4, common: int = 1 << 20) -> DataFrame:
    """Score every document by the mean natural logarithm of its words' stupid-backoff scores.

    With n(v w) the places of a pair in other documents, a word w after v scores n(v w) / (n(v) - own places of the
    pair), or `backoff` * max(1, n(w) - own places) / n if no other document has the pair. Returns one row for each
    document: doc_id, n_words, n_backed_off (words whose pair no other document has), score and perplexity. A-Z count
    as lower case. Without words, or with a null text, score and perplexity are null. Further columns are ignored. The
    counts of the `common` most frequent words are held by every task; this changes no result.
    """
    spark = docs.sparkSession
    count = partitions(spark)
    known, times, total = common_words(saved(word_counts(docs, text_column), f"{work_folder(spark)}/words"), common)
    shared = spark.sparkContext.broadcast((known, times))
    keyed = docs.select(F.col(id_column).alias("doc_id"), *document_key(id_column, text_column),
                        F.col(text_column).alias("text"))

    def places(batches):
        hashes = shared.value[0]

        def look_up(words):
            at = np.minimum(np.searchsorted(hashes, words), len(hashes) - 1)
            return at.astype(np.uint64), hashes[at] == words

        for rows, data, offsets in text_blocks(batches, limit=TEXT_BYTES):
            text, before, word = word_pairs(data, offsets)
            if not len(word):
                continue
            pair = mix(before + mix(word))
            order = np.lexsort((pair, text))
            new = np.flatnonzero(np.append(True, (np.diff(pair[order]) != 0) | (np.diff(text[order]) != 0)))
            own, order = np.diff(np.append(new, len(pair))).astype(np.int32), order[new]
            text, before, word = text[order], before[order], word[order]
            doc, tag = values(rows, "doc")[text], values(rows, "tag")[text]
            (first, first_known), (second, second_known) = look_up(before), look_up(word)
            for kind, chosen, key, other in (
                    (COMMON, first_known & second_known, first << np.uint64(32) | second, np.zeros_like(word)),
                    (RARE_WORD, first_known & ~second_known, word, first),
                    (RARE_BEFORE, ~first_known & second_known, before, second),
                    (AT_WORD, ~first_known & ~second_known, word, before),
                    (AT_BEFORE, ~first_known & ~second_known, before, word)):
                if chosen.any():
                    yield pack(mix(key[chosen]), count, {
                        "kind": np.full(chosen.sum(), kind, np.int8), "key": key[chosen], "other": other[chosen],
                        "doc": doc[chosen], "tag": tag[chosen], "own": own[chosen]})

    def score_places(kind, key, other, own):
        """Which places count here, and for these the logarithms of their scores and the words without a known pair."""
        own = own.astype(np.int64)
        pair = mix(key + mix(other + (kind.astype(np.uint64) << np.uint64(60))))
        order = np.argsort(pair, kind="stable")
        new = np.append(True, np.diff(pair[order]) != 0)
        others = np.empty_like(own)
        others[order] = np.add.reduceat(own[order], np.flatnonzero(new))[np.cumsum(new) - 1]
        others -= own
        # How often the word before and the word occur; a rare one is counted from its places, which are all here.
        before, rare = np.zeros_like(own), np.flatnonzero(kind != COMMON)
        number = np.unique(key[rare], return_inverse=True)[1]
        here = np.isin(kind[rare], (RARE_WORD, AT_WORD))
        before[rare] = np.bincount(number, own[rare] * here)[number] if len(rare) else 0
        word, counts = before.copy(), shared.value[1]
        both, one, two = (np.flatnonzero(kind == k) for k in (COMMON, RARE_WORD, RARE_BEFORE))
        before[both] = counts[(key[both] >> np.uint64(32)).astype(np.int64)]
        word[both] = counts[(key[both] & np.uint64(0xFFFFFFFF)).astype(np.int64)]
        before[one], word[two] = counts[other[one].astype(np.int64)], counts[other[two].astype(np.int64)]
        seen = others > 0
        logs = np.log(np.where(seen, others / np.maximum(before - own, 1),
                               backoff * np.maximum(word - own, 1) / total)) * own
        mine = np.flatnonzero(np.where(seen, kind != AT_WORD, kind != AT_BEFORE))
        return mine, logs[mine], np.where(seen, 0, own)[mine]

    def score(batches):
        x = unpack(batches, PLACES)
        # All places of a key are scored together, but not all keys at once.
        pieces = -(-len(x["key"]) // SCORED_PLACES)
        piece = (mix(x["key"]) >> np.uint64(32)) % np.uint64(max(pieces, 1))
        found = []
        for number in range(pieces):
            rows = np.flatnonzero(piece == number)
            if len(rows):
                mine, logs, backed = score_places(*(x[k][rows] for k in ("kind", "key", "other", "own")))
                found.append((rows[mine].astype(np.int32), logs.astype(np.float32), backed.astype(np.int32)))
        if not sum(len(rows) for rows, *_ in found):
            return
        mine, logs, backed = (np.concatenate(v) for v in zip(*found, strict=True))
        sums = by_row(x["doc"][mine], x["tag"][mine], logs, x["own"][mine], backed)
        yield pack(mix(sums[0].astype(np.uint64)), count,
                   {k: v.astype(kind) for (k, kind), v in zip(SUMS.items(), sums, strict=True)})

    def add_up(batches):
        x = unpack(batches, SUMS)
        if len(x["doc"]):
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in by_row(*x.values())], list(SUMS))

    scored = dealt(dealt(keyed.drop("doc_id"), places, PLACES, count), score, SUMS, count).mapInArrow(
        add_up, "doc long, tag int, logs double, words long, backed long")
    # Rows that repeat id and text share their sums, so the sums are split between them.
    same = keyed.groupBy("doc", "tag").agg(F.count("*").alias("rows"))
    mean = F.round(F.col("logs") / F.col("words"), 5)
    return keyed.drop("text").join(scored.join(same, ["doc", "tag"]), ["doc", "tag"], "left").select(
        "doc_id", F.coalesce((F.col("words") / F.col("rows")).cast("long"), F.lit(0)).alias("n_words"),
        F.coalesce((F.col("backed") / F.col("rows")).cast("long"), F.lit(0)).alias("n_backed_off"), mean.alias("score"),
        F.round(F.exp(-mean), 4).alias("perplexity"))
