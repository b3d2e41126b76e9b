"""Shuffles of numpy arrays by key, the working tables of a run, and document keys that survive repeated ids."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import shared_root

NO_ID = (1 << 63) - 1
#: Removes the shuffle files of a query once it has ended; the tables written here do not need them any more.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def work_folder(spark: SparkSession) -> str:
    """A new folder under the shared root for one run's tables."""
    return f"{shared_root(spark).rstrip('/')}/sluice-llm/{uuid.uuid4().hex}"


def saved(frame: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back: later steps start from files that outlive any executor."""
    spark = frame.sparkSession
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def unused_names(frame: DataFrame, *names: str) -> list[str]:
    """The names behind as many underscores as it takes for none to be a column of a table."""
    taken, prefix = {column.lower() for column in frame.columns}, "_"
    while any(f"{prefix}{name}" in taken for name in names):
        prefix += "_"
    return [f"{prefix}{name}" for name in names]


def document_key(doc_id: str, text: str) -> list[Column]:
    """Order and identity of a document as (doc, tag): rows that repeat an id with another text stay apart.

    Rows without an id count as having the largest one.
    """
    return [F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc"), F.hash(F.col(text)).alias("tag")]


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = (bounds * values.dtype.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def pack(key: np.ndarray, count: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each partition that `key` deals to, holding each column's values as raw bytes."""
    part = (key % np.uint64(count)).astype(np.uint16 if count <= 65536 else np.uint32)
    order = np.argsort(part, kind="stable")
    full, firsts = np.unique(part[order], return_index=True)
    bounds = np.append(firsts, len(part))
    return pa.RecordBatch.from_pydict(
        {"part": full.astype(np.int32)} | {k: _binary(np.ascontiguousarray(v[order]), bounds)
                                           for k, v in columns.items()})


def unpack(batches: Iterator[pa.RecordBatch], kinds: dict[str, str]) -> dict[str, np.ndarray]:
    """The values of all rows that `pack` made for this task, column by column."""
    parts: dict[str, list[np.ndarray]] = {k: [np.zeros(0, kinds[k])] for k in kinds}
    for batch in batches:
        for name, kind in kinds.items():
            column = batch.column(batch.schema.get_field_index(name))
            where = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, column.offset * 4)
            if where[-1] > where[0]:
                raw = column.buffers()[2]
                parts[name].append(np.frombuffer(raw, kind, (where[-1] - where[0]) // np.dtype(kind).itemsize,
                                                 int(where[0])))
    return {k: np.concatenate(v) for k, v in parts.items()}


def dealt(frame: DataFrame, packer: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
          kinds: dict[str, str], count: int) -> DataFrame:
    """Run a function that yields `pack` rows over a table and bring equal keys to one task."""
    schema = "part int, " + ", ".join(f"{k} binary" for k in kinds)
    return frame.mapInArrow(packer, schema).repartitionById(count, F.col("part"))


def by_document(doc: np.ndarray, tag: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each document with the values that belong to it, in the order given."""
    order = np.lexsort((tag, doc))
    doc, tag = doc[order], tag[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (tag[1:] != tag[:-1])
    firsts = np.flatnonzero(new)
    bounds = np.append(firsts, len(doc))
    return pa.RecordBatch.from_pydict(
        {"doc": doc[firsts], "tag": tag[firsts]} | {k: _binary(np.ascontiguousarray(v[order]), bounds)
                                                    for k, v in columns.items()})


def gathered(batch: pa.RecordBatch, row: int, *names: str) -> list[np.ndarray]:
    """The 32-bit values that several `by_document` rows hold for one document, after `collect_list`."""
    return [np.frombuffer(b"".join(batch.column(batch.schema.get_field_index(name))[row].as_py() or []), np.int32)
            for name in names]
