"""Exact search for the vectors with the largest inner products, one term at a time.

A vector is a sparse row: its non-zero components are terms with weights. Candidates come in blocks, and a block is
turned into one list of (row, weight) for each term. A query walks the lists of its own terms and adds weight by weight
to an array with one score for each row of the block, so every candidate is scored exactly. A partial sort picks the best
of each block; these few rows are then merged for each query.

Queries and candidates are dealt to the cells of a grid: each query meets each candidate in one cell. A task holds
the queries of its cell and one block of candidates at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.vectors import is_complete, whole_numbers

#: Components that the queries and the candidates of one cell hold together. A cell's work is their product, so larger
#: cells mean fewer copies of each row, and smaller ones shorter tasks.
QUERY_VALUES, CANDIDATE_VALUES = 1 << 20, 1 << 19

_FOUND = "query_id long, query_hash long, vec_id long, score long"


def postings(block: np.ndarray) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """For each term, the rows of the block that hold it and their weights. A slice stands for all rows."""
    lists = []
    for weights in np.ascontiguousarray(block.T):
        rows = np.flatnonzero(weights)
        lists.append((slice(None), weights) if len(rows) == len(weights) else (rows, weights[rows]))
    return lists


def accumulate(query: np.ndarray, lists: list[tuple[np.ndarray | slice, np.ndarray]], scores: np.ndarray) -> None:
    """Replace `scores` by the inner products of a query with every row of a block."""
    scores[:] = 0
    for term in np.flatnonzero(query):
        rows, weights = lists[term]
        scores[rows] += query[term] * weights


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id, in that order."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def _search_cell(size: int, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashes, queries = [], [], []
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            at, tag, is_query = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1, 2))
            numbers = whole_numbers(batch.column(3), size)
            ids.extend(at[is_query])
            hashes.extend(tag[is_query])
            queries.extend(numbers[is_query])
            rows, block = at[~is_query], numbers[~is_query]
            if not len(rows):
                continue
            # The queries of a cell come before its candidates.
            found = found or [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
            largest = max((int(np.abs(q).max(initial=0)) for q in queries), default=0)
            exact = size * largest * int(np.abs(block).max(initial=0)) < 1 << 53
            kind = np.float64 if exact else np.int64
            lists = postings(block.astype(kind))
            scores = np.empty(len(rows), dtype=kind)
            for i, query in enumerate(queries):
                accumulate(query.astype(kind), lists, scores)
                others = rows != ids[i]
                new, names = (scores, rows) if others.all() else (scores[others], rows[others])
                top = best(new, names, k)
                held, named = found[i]
                held = np.concatenate([held, new[top].astype(np.int64)])
                named = np.concatenate([named, names[top]])
                top = best(held, named, k)
                found[i] = held[top], named[top]
        if found:
            counts = [len(held) for held, _ in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.array(ids, np.int64), counts)),
                 pa.array(np.repeat(np.array(hashes, np.int64), counts)),
                 pa.array(np.concatenate([named for _, named in found])),
                 pa.array(np.concatenate([held for held, _ in found]))],
                names=["query_id", "query_hash", "vec_id", "score"])
    return run


def top_matches(vectors: DataFrame, is_query: Column, k: int = 10, vec_id: str = "vec_id",
                vector: str = "embedding") -> DataFrame:
    """The k vectors with the largest inner products for each row where `is_query` holds, among all rows but itself.

    Components count as floor(1024 * x). Returns query_id, rank (from 1), vec_id and score; equal scores go to the
    smaller vec_id. A query has fewer than k rows only where there are fewer candidates.

    Rows without an id or vector, or with a null or non-finite component, take no part. A short vector goes on with zeros.
    Rows that share the query's id count as the query itself. An id on several rows gives one list for each of its
    different vectors. An empty table gives an empty result. Other columns are not read.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = rows.where(F.col("id").isNotNull() & is_complete(F.col("vector"))).select(
        "id", F.xxhash64("vector").alias("hash"), "is_query", "vector")
    total = rows.agg(F.count("*").alias("rows"), F.count_if("is_query").alias("queries"),
                     F.max(F.size("vector")).alias("size")).first()
    size = total["size"] or 0
    if not total["queries"] or not size:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    bands = -(-total["queries"] * size // QUERY_VALUES)
    columns = -(-total["rows"] * size // CANDIDATE_VALUES)
    place = F.xxhash64("id", "hash")
    queries = rows.where("is_query").distinct().withColumn("cell", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(columns - 1)), lambda c: F.pmod(place, F.lit(bands)) * columns + c)))
    candidates = rows.withColumn("is_query", F.lit(False)).withColumn("cell", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: b * columns + F.pmod(place, F.lit(columns)))))
    found = (queries.unionByName(candidates).withColumn("cell", F.col("cell").cast("int"))
             .repartitionById(bands * columns, F.col("cell")).sortWithinPartitions(F.col("is_query").desc())
             .drop("cell").mapInArrow(_search_cell(size, k), _FOUND))
    order = Window.partitionBy("query_id", "query_hash").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
