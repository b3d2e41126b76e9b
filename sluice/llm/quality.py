"""Quality rules for documents: surface rules, and how much a text resembles trusted ones.

The resemblance is a log-likelihood ratio. Every word and every pair of neighbouring words is hashed to one of a fixed
number of buckets; one multinomial over the buckets is counted on the trusted documents and one on the whole corpus. A
document's score is the mean logarithm of their ratio over its words and pairs, so long and short texts compare, and a
fixed threshold decides on each document alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.exchange import unused_names

WORD = r"[^\x20\x09-\x0D]+"
#: Buckets of the hashed n-grams; the two distributions stay this small on any corpus.
BUCKETS = 10_000


def word_array(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def ngram_buckets(words: Column, word: Column, i: Column, buckets: int = BUCKETS) -> tuple[Column, Column]:
    """Bucket of the word at place i, and of it with the next one; at the end it stands alone in both."""
    return (F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int"),
            F.pmod(F.xxhash64(word, F.get(words, i + 1)), F.lit(buckets)).cast("int"))


def placed_windows(words: Column) -> Column:
    """Every window of three words as one number: a 32-bit hash above the window's place."""
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda word, i: F.shiftleft(
        F.hash(word, F.get(words, i + 1), F.get(words, i + 2)).cast("long"), 32) + i)


def repeated_words(words: Column, windows: Column) -> Column:
    """Number of words that lie in a window of three words found twice or more; `windows` are sorted numbers.

    Neighbours with equal 32-bit hashes are few in most texts; 64-bit hashes of these decide.
    """
    def same_hash(x, j):
        return F.shiftright(x, 32) == F.shiftright(F.get(windows, j), 32)

    places = F.transform(F.filter(windows, lambda x, j: same_hash(x, j + 1) | same_hash(x, j - 1)),
                         lambda x: x.bitwiseAND(F.lit((1 << 32) - 1)).cast("int"))
    placed = F.sort_array(F.transform(places, lambda i: F.struct(
        F.xxhash64(*(F.get(words, i + k) for k in range(3))).alias("h"), i.alias("i"))))
    same = F.filter(F.zip_with(
        placed, F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), placed),
        lambda now, before: F.when(now["h"] == before["h"], F.array(before["i"], now["i"]))), lambda p: p.isNotNull())
    return F.aggregate(
        F.array_sort(F.array_distinct(F.flatten(same))),
        F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("words")),
        lambda acc, i: F.struct(i.alias("last"), (acc["words"] + F.least(F.lit(3), i - acc["last"])).alias("words"))
    )["words"]


def bucket_weights(docs: DataFrame, trusted: DataFrame, id_column: str, text_column: str,
                   buckets: int = BUCKETS) -> list[float]:
    """Logarithm of the ratio of trusted to corpus frequency of each bucket, with one added to each count.

    Counts cover every document. Trusted ids grow with the corpus, so their join is a merge at every size. Only one
    number for each bucket reaches the driver. Without trusted documents all weights are 0.
    """
    marks = trusted.select(F.col(id_column).alias("id"), F.lit(1).alias("trusted")).dropDuplicates(["id"])
    marked = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(
        marks.hint("merge"), "id", "left")
    counts = (marked.select("trusted", F.explode(F.array(word_array(F.col("text")))).alias("words"))
              .select("trusted", "words", F.posexplode("words").alias("i", "word"))
              .select("trusted", F.explode(F.array(
                  *ngram_buckets(F.col("words"), F.col("word"), F.col("i"), buckets))).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("raw"), F.count("trusted").alias("target")).collect())
    raw, target = [1] * buckets, [1] * buckets
    for row in counts:
        raw[row.bucket] += row.raw
        target[row.bucket] += row.target
    if sum(target) == buckets:
        return [0.0] * buckets
    shift = math.log(sum(raw) / sum(target))
    return [math.log(t / r) + shift for t, r in zip(target, raw, strict=True)]


def judge_documents(docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    threshold: float = -0.05, min_words: int = 50, max_repeated: int = 50,
                    buckets: int = BUCKETS) -> DataFrame:
    """Measure every document and decide whether to keep it.

    `trusted` names the documents whose text is the target, in a column called like `id_column`. Returns all columns of
    `docs` (one with a name below is replaced) and: n_words; word_chars, the code points in words; n_symbols, the
    characters # * $ % & | < >; n_dup_lines, lines with a word that equal an earlier line; n_repeat_words, words in
    three-word windows found twice or more; base_failed, true with fewer than `min_words` words or more than
    `max_repeated` per cent repeated ones; llr, the score; and kept, false if base_failed or llr is below `threshold`.
    A null text counts as empty.
    """
    weights = F.from_json(F.lit(str(bucket_weights(docs, trusted, id_column, text_column, buckets))), "array<double>")
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    held, placed, windows, with_words = unused_names(docs, "words", "placed", "windows", "lines")
    words = F.col(held)
    weighed = F.transform(words, lambda word, i: sum(
        F.get(weights, bucket) for bucket in ngram_buckets(words, word, i, buckets)))
    measured = (
        # Rows that explode from one-element arrays: a filter on the result can't move their making into its conditions.
        docs.select("*", F.explode(F.array(word_array(F.col(text_column)))).alias(held))
        .select("*", F.explode(F.array(placed_windows(words))).alias(placed))
        .select("*", F.explode(F.array(F.sort_array(placed))).alias(windows))
        .withColumn(with_words, lines)
        .withColumns({
            "n_words": F.size(words).cast("long"),
            "word_chars": F.length(F.array_join(words, "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_dup_lines": (F.size(with_words) - F.size(F.array_distinct(with_words))).cast("long"),
            "n_repeat_words": repeated_words(words, F.col(windows)),
            "llr": F.coalesce(F.aggregate(weighed, F.lit(0.0), lambda total, x: total + x)
                              / F.nullif(2 * F.size(words), F.lit(0)), F.lit(0.0))}))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (measured.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("llr") >= threshold))
            .drop(held, placed, windows, with_words))
