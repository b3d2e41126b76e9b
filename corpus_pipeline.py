"""From raw documents to a training mix: each stage works on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import chunk_dedup, decontaminate, jaccard_join, mixing, quality
from sluice.llm.exchange import saved, unused_names, work_folder
from sluice.llm.queries import read, trusted_documents


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a key that also tells rows without an id apart, and rows that repeat an id with another text; and its name."""
    key, = unused_names(docs, "row_key")
    return docs.withColumn(key, F.xxhash64("doc_id", "text")), key


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.judge_documents(docs, trusted_documents(spark, source_dir)).where("kept").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one without an id if none has any."""
    keyed, key = with_row_key(docs)
    groups = jaccard_join.similar_documents(keyed.select(key, "text"), id_column=key).select(
        F.col("doc_id").alias(key), "component_id").distinct()
    first = groups.join(keyed.select(key, "doc_id").distinct(), key).groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", key)).alias("first"))
    kept = keyed.join(first.select(f"first.{key}"), key, "left_semi")
    return kept.dropDuplicates([key]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and drop documents of which nothing is left."""
    cut = chunk_dedup.remove_repeated_passages(docs).where(F.length(F.trim("text")) > 0)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark; items under eight words also stand in clean text by chance."""
    keyed, key = with_row_key(docs)
    leaks = decontaminate.benchmark_matches(keyed, read(spark, source_dir, "benchmark"), id_column=key,
                                            least_words=8)
    return keyed.join(leaks.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Choose how many copies of each document the training mix takes."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage starts from the written table of the one before."""
    folder = work_folder(spark)
    docs = read(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = saved(stage(spark, docs, source_dir), f"{folder}/stage-{number}")
    return docs
