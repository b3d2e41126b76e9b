"""Embedding vectors as whole numbers, so that results don't depend on the order in which a machine adds fractions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components become floor(SCALE * x).
SCALE = 1024


def is_complete(vector: Column) -> Column:
    """True where a vector is there and every component is a finite number."""
    inside = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(inside, F.lit(False))


def width(vectors: DataFrame, vector: str) -> int:
    """Components of the longest vector; 0 if there is none."""
    return vectors.agg(F.max(F.size(vector))).first()[0] or 0


def whole_numbers(column: pa.Array, size: int) -> np.ndarray:
    """One row of integers for each vector; a vector shorter than `size` goes on with zeros.

    Sums of products of such rows have to fit 64 bits, so a component may reach about 2**31 / sqrt(size).
    """
    scaled = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if len(scaled) and np.abs(scaled).max() * np.sqrt(4 * size) >= 2.0 ** 31:
        raise ValueError("a vector's components are too large for exact products in 64 bits")
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), size), dtype=np.int64)
    out[np.arange(size) < lengths[:, None]] = scaled
    return out
