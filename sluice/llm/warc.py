"""Deterministic WARC archives: a sharded writer and a reader.

Pages are dealt to ranges of ids and sorted, and each range is written by one task as one or more files that roll over
by compressed size. Digests, lengths, record ids and headers are made anew from the payload, so the same pages, ranges
and settings give the same bytes. A file is written under a temporary name and renamed once complete; the manifest,
which Spark commits after all tasks, says which files belong to the archive. A task that runs again, after an executor
was lost or beside a slow one, renames the same bytes to the same name.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.exchange import partitions, saved

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, records long, first_id long, last_id long, bytes long, sha256 string"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(page_id: int | None, payload_digest: str) -> str:
    name = hashlib.sha1(f"{page_id} {payload_digest}".encode()).digest()[:16]
    return f"<urn:uuid:{uuid.UUID(bytes=name, version=5)}>"


def record(kind: str, block: bytes, headers: list[tuple[str, object]]) -> bytes:
    """One WARC record as a gzip member of its own."""
    lines = [("WARC-Type", kind), *headers, ("WARC-Block-Digest", f"sha1:{digest(block)}"), ("Content-Length", len(block))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines if v is not None) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response with its payload, or a revisit that names the page whose payload is the same."""
    mine = digest(payload)
    target = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "") or f"urn:page:{page_id}"
    headers = [("WARC-Record-ID", record_id(page_id, mine)), ("WARC-Date", date), ("WARC-Target-URI", target),
               ("WARC-Payload-Digest", f"sha1:{mine}"), ("Content-Type", "application/http; msgtype=response"),
               ("Page-ID", page_id), ("Payload-Length", len(payload))]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        return record("response", http + payload, headers)
    return record("revisit", http, [*headers, ("WARC-Profile", REVISIT_PROFILE), ("Refers-To-Page-ID", refers_to),
                                    ("WARC-Refers-To", record_id(refers_to, mine))])


def range_bounds(pages: DataFrame, id_column: str, ranges: int) -> np.ndarray:
    """Ids that cut the pages into ranges of similar length.

    They come from a sample chosen by the hash of the id, about a hundred ids for each range, so they depend on the
    pages alone and not on how these lie in files.
    """
    ids = pages.select(F.col(id_column).cast("long").alias("id")).where("id is not null")
    every = max(1, ids.count() // (100 * ranges))
    sample = np.sort(ids.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).distinct().toPandas()["id"].to_numpy())
    return np.unique(sample[np.arange(1, ranges) * len(sample) // ranges]) if len(sample) else sample


def write_archive(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                  payload_column: str = "html", ranges: int | None = None, roll_bytes: int = 1 << 30,
                  min_revisit_bytes: int = 0, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write one record for each page to WARC files in a new folder and return the manifest.

    Of pages with equal payloads of at least `min_revisit_bytes` bytes, the one with the smallest id is a response and
    the others are revisits of it; rows that repeat its id are responses too. A null payload is empty. A page without an
    id is a response unless a page with an id has its payload. `ranges` defaults to the session's shuffle partitions.
    Further columns are ignored.
    """
    ranges = ranges or partitions(pages.sparkSession)
    bounds = range_bounds(pages, id_column, ranges)

    # A column that holds a null would arrive as floats, which can't tell large ids apart.
    @F.pandas_udf("int")
    def placed(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(np.int64), "right"))

    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"),
                        F.encode(F.coalesce(F.col(payload_column), F.lit("")), "UTF-8").alias("payload")).withColumn(
        "sha", F.sha1("payload"))
    first = rows.where(F.length("payload") >= min_revisit_bytes).groupBy("sha").agg(
        F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null").drop("n")
    # Only notes on who revisits whom are joined; they reach the writer just before their page, and payloads move once.
    notes = rows.select("id", "sha").join(first, "sha").where(~F.col("id").eqNullSafe(F.col("first"))).select(
        "id", "sha", F.col("first").alias("refers_to")).distinct()
    sorted_rows = (rows.unionByName(notes, allowMissingColumns=True).withColumn("range", placed(
        F.coalesce("id", F.lit(-1))))
                   .select("range", "id", "url", "payload", "refers_to", "sha").repartitionById(ranges, F.col("range"))
                   .sortWithinPartitions("range", "id", "sha", F.col("payload").isNotNull(), "url"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/files", recursive=True)
        attempt, out, done, at, note = uuid.uuid4().hex, None, [], (None, 0), None

        def close():
            out.close()
            store.move(f"{root}/files/.{attempt}", f"{root}/files/{entry['file']}")
            done.append(entry | {"sha256": sha.hexdigest()})

        for batch in batches:
            for place, page, url, payload, refers_to, sha1 in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if payload is None:
                    note = (page, sha1, refers_to)
                    continue
                refers_to = note[2] if note and note[:2] == (page, sha1) else None
                if out is None or place != at[0] or entry["bytes"] >= roll_bytes:
                    if out is not None:
                        close()
                    at = (place, at[1] + 1 if place == at[0] else 0)
                    entry = {"file": f"pages-{place:06d}-{at[1]:04d}.warc.gz", "records": 0, "first_id": page, "bytes": 0}
                    out, sha = store.open_output_stream(f"{root}/files/.{attempt}", compression=None), hashlib.sha256()
                    data = record("warcinfo", b"software: sluice\r\nformat: WARC File Format 1.1\r\n", [
                        ("WARC-Record-ID", record_id(None, entry["file"])), ("WARC-Date", date),
                        ("WARC-Filename", entry["file"]), ("Content-Type", "application/warc-fields")])
                else:
                    data = b""
                data += page_record(page, url, payload, refers_to, date)
                out.write(data)
                sha.update(data)
                entry |= {"records": entry["records"] + 1, "last_id": page, "bytes": entry["bytes"] + len(data)}
        if out is not None:
            close()
            yield pa.RecordBatch.from_pylist(done, pa.schema([
                ("file", pa.string()), ("records", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64()),
                ("bytes", pa.int64()), ("sha256", pa.string())]))

    return saved(sorted_rows.mapInArrow(write, MANIFEST), f"{folder}/manifest")


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a compressed WARC stream; fails where a block doesn't match its digest."""
    with gzip.GzipFile(fileobj=stream) as data:
        while version := data.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {version[:40]!r}")
            headers = {}
            while (line := data.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(": ")
                headers[name] = value
            block = data.read(int(headers["Content-Length"]))
            if headers["WARC-Block-Digest"] != f"sha1:{digest(block)}" or data.read(4) != b"\r\n\r\n":
                raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
            yield headers, block


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the files that an archive's manifest lists: one row for each page record, with its payload if asked for.

    Lengths and digests of responses are taken from the payload itself; a revisit has those of its headers and no
    payload.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")

    def number(text: str | None) -> int | None:
        return None if text is None else int(text)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                           ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                           ("payload", pa.binary())])

        def batch_of(rows):
            columns = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(x, k.type) for x, k in zip(columns, kinds, strict=True)],
                                              schema=kinds)

        for name in (x for batch in batches for x in batch.column(0).to_pylist()):
            rows, held = [], 0
            with store.open_input_stream(f"{root}/files/{name}", compression=None) as stream:
                for headers, block in records(stream):
                    if headers["WARC-Type"] == "warcinfo":
                        continue
                    payload, size = None, int(headers["Payload-Length"])
                    mine = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    if headers["WARC-Type"] == "response":
                        payload = block.partition(b"\r\n\r\n")[2]
                        size, mine = len(payload), digest(payload)
                    rows.append((number(headers.get("Page-ID")), headers["WARC-Target-URI"], size, mine,
                                 headers["WARC-Type"], number(headers.get("Refers-To-Page-ID")),
                                 payload if payloads else None))
                    held += size * payloads + 100
                    if held > 16 << 20:
                        yield batch_of(rows)
                        rows, held = [], 0
            if rows:
                yield batch_of(rows)

    return manifest.select("file").repartition(max(1, manifest.count()), "file").mapInArrow(
        read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long, payload binary")
