"""The corpus operators over a folder of tables, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import (chunk_dedup, decontaminate, fill_middle, jaccard_join, licenses, lm_scores, mixing, quality,
                        suffix_dedup, vector_codes, vector_search, warc)
from sluice.llm.exchange import saved, work_folder
from sluice.operators.relational import broadcast_if_small


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC files, read these back and list every record."""
    folder = f"{work_folder(spark)}/archive"
    warc.write_archive(read(spark, source_dir, "pages"), folder)
    return warc.read_archive(spark, folder, payloads=False).drop("payload")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.similar_documents(read(spark, source_dir, "documents"), words=3, percent=90)


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How predictable each document is from the rest of the corpus."""
    return lm_scores.backoff_scores(read(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, verbatim or slightly edited."""
    return decontaminate.benchmark_matches(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copies of each document in a mix that weighs sources 5, 2 and 1 in turn."""
    return mixing.mix_sources(read(spark, source_dir, "documents"))


def repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that an earlier one has."""
    return suffix_dedup.remove_repeats(read(spark, source_dir, "documents")).drop("kept")


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """License notices in each document."""
    return licenses.scan_licenses(read(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold too."""
    return chunk_dedup.remove_repeated_passages(read(spark, source_dir, "documents")).select(
        "doc_id", "text", "removed_bytes", "removed_runs")


def trusted_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that people labelled as good and not toxic."""
    return read(spark, source_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surface measures of each document, its likeness to trusted ones, and whether to keep it."""
    return quality.judge_documents(read(spark, source_dir, "documents"), trusted_documents(spark, source_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "llr")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return vector_search.top_matches(read(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def fill_in_middle_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Form and digests of the fill-in-the-middle example made from each document, and of the text restored from it."""
    examples = fill_middle.fill_in_middle(read(spark, source_dir, "documents"))
    return examples.select(
        "doc_id", "n", "form", F.char_length("prefix").cast("long").alias("prefix_chars"),
        F.char_length("middle").cast("long").alias("middle_chars"), F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def compressed_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four-byte codes of all vectors with the error of each vector and of its label."""
    vectors = read(spark, source_dir, "embeddings")
    codebooks = vector_codes.fit_codebooks(vectors)
    codes = saved(vector_codes.encode(vectors, codebooks), f"{work_folder(spark)}/codes")
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    hex_code = F.lower(F.array_join(F.transform("code", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    return codes.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", hex_code.alias("code"), "error", "label_error",
        F.lit(vector_codes.codebook_digest(codebooks)).alias("codebooks_sha256"))
