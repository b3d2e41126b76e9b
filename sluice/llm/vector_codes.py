"""Vector codes: each part of a vector is replaced by the number of the nearest entry of a codebook.

Nearest entries come from matrix products of whole numbers. The products run in floating-point BLAS, which is
exact below 2**53 only, so larger numbers are first broken into limbs whose products stay below; the products of the limbs
are shifted and added as 64-bit integers. Results are therefore the same on every machine and in every order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.vectors import is_complete, whole_numbers, width

_BLOCK_ROWS = 4096


def limbs(numbers: np.ndarray, bits: int) -> list[np.ndarray]:
    """Matrices of numbers below 2**bits that add up to `numbers` when the i-th is shifted left by i * bits."""
    out = []
    while np.abs(numbers).max(initial=0) >= 1 << bits:
        out.append((numbers & ((1 << bits) - 1)).astype(np.float64))
        numbers = numbers >> bits
    return [*out, numbers.astype(np.float64)]


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two matrices of 64-bit integers."""
    bits = (53 - max(left.shape[1], 1).bit_length()) // 2
    total = np.zeros((len(left), len(right)), dtype=np.int64)
    for i, a in enumerate(limbs(left, bits)):
        for j, b in enumerate(limbs(right, bits)):
            total += (a @ b.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the first entry at the least squared distance, and that distance."""
    further = (entries * entries).sum(axis=1) - 2 * inner_products(rows, entries)
    chosen = further.argmin(axis=1)
    return chosen, further[np.arange(len(rows)), chosen] + (rows * rows).sum(axis=1)


def _blocks(batches: Iterator[pa.RecordBatch], parts: int, size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of at most _BLOCK_ROWS rows with their vectors as (part, row, component)."""
    for batch in batches:
        for start in range(0, batch.num_rows, _BLOCK_ROWS):
            block = batch.slice(start, _BLOCK_ROWS)
            numbers = whole_numbers(block.column(block.schema.get_field_index("vector")), parts * size)
            yield block, numbers.reshape(-1, parts, size).swapaxes(0, 1)


def _tally(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each part and entry, how many rows of a task are nearest to it, and the sums of their components."""
    parts, entries, size = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, size), np.int64)
        for _, numbers in _blocks(batches, parts, size):
            for part in range(parts):
                chosen, _ = nearest(numbers[part], codebooks[part])
                order = np.argsort(chosen, kind="stable")
                used, starts = np.unique(chosen[order], return_index=True)
                counts[part, used] += np.diff(np.append(starts, len(order)))
                sums[part, used] += np.add.reduceat(numbers[part][order], starts)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"part": part.astype(np.int32), "entry": entry.astype(np.int32),
                                          "rows": counts[part, entry], "sums": list(sums[part, entry])})
    return run


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, vec_id: str = "vec_id",
                  vector: str = "embedding") -> np.ndarray:
    """Codebooks as whole numbers (part, entry, component), fitted on all complete vectors.

    A codebook starts as the parts of the vectors with the smallest ids (nulls last, then by vector). Each round deals
    every part to its nearest entry and moves the entry to the floor of their mean; an entry that got none stays. Only
    codebooks and their sums reach the driver. Fewer vectors than entries give smaller codebooks, none give empty ones.
    Vectors whose length isn't a multiple of `parts`, and those shorter than others, go on with zeros.
    """
    kept = vectors.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector")).where(is_complete(F.col("vector")))
    size = -(-width(kept, "vector") // parts)
    first = kept.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    start = whole_numbers(first.column("vector").combine_chunks(), parts * size)
    codebooks = start.reshape(len(start), parts, size).swapaxes(0, 1).copy()
    if not codebooks.size:
        return codebooks
    for _ in range(rounds):
        tallies = kept.select("vector").mapInArrow(_tally(codebooks), "part int, entry int, rows long, sums array<long>")
        means = tallies.groupBy("part", "entry").agg(
            F.sum("rows").alias("rows"),
            F.array(*[F.sum(F.col("sums")[i].cast("decimal(28,0)")) for i in range(size)]).alias("sums"))
        for row in means.collect():
            codebooks[row["part"], row["entry"]] = [int(s) // row["rows"] for s in row["sums"]]
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray, vec_id: str = "vec_id", vector: str = "embedding",
           label: str = "label") -> DataFrame:
    """vec_id, label, code (entry numbers in the order of the parts) and error (squared distance) of complete vectors.

    Rows without a vector, or with a null or non-finite component, are left out. Equal rows all stay.
    """
    parts, _, size = codebooks.shape
    kept = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector")).where(
        is_complete(F.col("vector")))
    schema = kept.select("vec_id", "label", F.array(F.lit(0)).alias("code"), F.lit(0).cast("long").alias("error")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, numbers in _blocks(batches, parts, size):
            found = [nearest(numbers[part], codebooks[part]) for part in range(parts)]
            codes = np.stack([chosen for chosen, _ in found], axis=1).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [block.column(0), block.column(1), pa.array(list(codes), pa.list_(pa.int32())),
                 pa.array(sum(distance for _, distance in found))], names=["vec_id", "label", "code", "error"])

    return kept.mapInArrow(run, schema)


def codebook_digest(codebooks: np.ndarray) -> str:
    """Hex SHA-256 of all components as decimal numbers, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
