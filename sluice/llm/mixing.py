"""Mixing of sources to target weights by pivotal dependent rounding.

Each source gets a target number of words, and each of its documents the expected number of copies that this takes. The
whole part of that number is certain. The fractions are rounded together: two documents meet, and a random transfer
between them, in words, makes one of them whole while the sum stays. One document is left of each bucket; these meet in
the next round, so a source ends within one document of its target whatever its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.exchange import saved, work_folder
from sluice.llm.quality import WORD

#: Documents that meet in one bucket, on average.
BUCKET = 256


def source_targets(sources: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Add `target` to a table of (source, source_size): shares by weight, none above `most` times the source's size.

    Sources take the weights in turn, by code point and null last. What a source can't take goes to the others by
    weight until none is above its limit. At that point the targets of the others are one level times their weight; the
    level follows from sorting sources by where they reach their limit. One row for each source is sorted here.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*(F.lit(w) for w in weights)), (F.row_number().over(order) - 1) % len(weights))
    full = Window.orderBy("limit", "rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    ranked = (
        sources.withColumns({"weight": weight, "rank": F.row_number().over(order)})
        .withColumn("limit", most * F.col("source_size") / F.col("weight"))
        .withColumns({"capped": F.sum(most * F.col("source_size")).over(full), "held": F.sum("weight").over(full),
                      "total": F.sum("source_size").over(everything), "weights": F.sum("weight").over(everything)})
        .withColumn("level", (F.col("total") - F.col("capped") + most * F.col("source_size"))
                    / (F.col("weights") - F.col("held") + F.col("weight"))))
    level = F.min(F.when(F.col("level") <= F.col("limit"), F.struct("limit", "rank", "level"))).over(everything)["level"]
    return ranked.withColumn("target", F.least(
        (most * F.col("source_size")).cast("double"), F.coalesce(level * F.col("weight"), F.lit(0.0)))).select(
        "source", "source_size", "target")


def _draw(seed: int, *of: Column) -> Column:
    """A number from 0 to 1 that depends on its arguments alone, so reruns agree."""
    return F.pmod(F.xxhash64(F.lit(seed), *of), F.lit(1 << 52)) / float(1 << 52)


def _meet(one: Column, other: Column, seed: int) -> tuple[Column, Column]:
    """Transfer words between two documents until one is out (0) or in (1): (the one that is settled, the other).

    Chances are set so that neither document's expected share changes.
    """
    def words(share, doc):
        return share * doc["size"]

    up = F.least(words(1 - one["share"], one), words(other["share"], other))
    down = F.least(words(one["share"], one), words(1 - other["share"], other))
    # A document that a draw left whole moves by 0 words, so the direction can't be read from the words moved.
    upwards = _draw(seed, one["key"], other["key"]) * (up + down) < down
    moved = F.when(upwards, up).otherwise(-down)

    def after(doc, change, whole):
        share = doc["share"] + change / doc["size"]
        return F.struct(doc["key"].alias("key"), doc["size"].alias("size"), F.when(whole, F.round(share)).otherwise(
            F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0))).alias("share"))

    first_full = F.when(upwards, words(1 - one["share"], one) <= words(other["share"], other)).otherwise(
        words(one["share"], one) <= words(1 - other["share"], other))
    a, b = after(one, moved, first_full), after(other, -moved, ~first_full)
    return F.when(first_full, a).otherwise(b), F.when(first_full, b).otherwise(a)


def _round(open_rows: DataFrame, seed: int, last: bool) -> DataFrame:
    """Settle all documents of a bucket but one, which keeps a fraction; in the last round that is drawn too."""
    item = "struct<key:bigint,size:bigint,share:double>"
    none = F.lit(None).cast(item)

    def step(acc, doc):
        settled, left = _meet(acc["left"], doc, seed)
        return F.when(acc["left"].isNull(), F.struct(doc.alias("left"), acc["done"].alias("done"))).otherwise(
            F.struct(left.alias("left"), F.concat(acc["done"], F.array(settled)).alias("done")))

    met = open_rows.groupBy("source", "bucket").agg(
        F.sort_array(F.collect_list(F.struct("key", "size", "share"))).alias("docs")).select(
        "source", F.aggregate("docs", F.struct(none.alias("left"), F.array().cast(f"array<{item}>").alias("done")),
                              step).alias("met"))
    left = F.col("met.left")
    if last:
        drawn = F.when(_draw(seed + 1, left["key"]) < left["share"], 1.0).otherwise(0.0)
        left = F.struct(left["key"].alias("key"), left["size"].alias("size"), drawn.alias("share"))
    return met.select("source", F.inline(F.concat("met.done", F.array(left))))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                weights: tuple[int, ...] = (5, 2, 1), most: int = 3, seed: int = 42) -> DataFrame:
    """Choose how often each document is taken so that sources contribute words by weight.

    Returns one row for each document: doc_id, size (its words; null text: 0), source_size, target (words that its
    source should give), copies and taken (copies * size). No document is taken more than `most` times. Documents
    without words are taken as often as the whole part of their source's rate says, which adds no words. Rows that
    repeat an id and text are drawn together in one step, then share its outcome. The same rows and seed give the same
    result. A null source is a source of its own. Further columns are ignored.
    """
    folder = work_folder(docs.sparkSession)
    sized = saved(docs.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
        F.regexp_count(F.coalesce(F.col(text_column), F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(id_column, text_column).alias("key")), f"{folder}/sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    rate = F.coalesce(F.least(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(float(most))), F.lit(0.0))
    targets = saved(targets.withColumn("rate", rate), f"{folder}/targets")
    rated = sized.join(targets, sized.source.eqNullSafe(targets.source)).drop(targets.source)
    share = F.col("rate") - F.floor("rate")
    largest = sized.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    now = rated.where((F.col("size") > 0) & (share > 0)).groupBy("source", "key").agg(
        F.sum("size").alias("size"), F.first(share).alias("share"))
    settled, step = None, 0
    while True:
        buckets = max(1, -(-largest // BUCKET))
        now = now.withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed + step), "key"), F.lit(buckets)))
        out = saved(_round(now, seed + step, buckets == 1), f"{folder}/round-{step}")
        whole = out.where("share in (0.0, 1.0)")
        settled = whole if settled is None else settled.union(whole)
        if buckets == 1:
            break
        now, largest, step = out.where("share not in (0.0, 1.0)"), buckets, step + 1
    extra = settled.select("source", "key", F.col("share").cast("int").alias("extra"))
    copies = (F.floor("rate") + F.coalesce("extra", F.lit(0))).cast("int")
    return rated.join(extra, rated.source.eqNullSafe(extra.source) & (rated.key == extra.key), "left").select(
        "doc_id", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))
