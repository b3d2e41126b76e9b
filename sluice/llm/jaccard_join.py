"""Similarity join of documents on word shingles by T-occurrence search.

A document reaches similarity t with another only if it occurs on at least T of the inverted lists of that document's
shingles. Each search follows DivideSkip: the longest lists are set aside, the short ones are merged, and documents
that occur on enough short lists are looked up in the long ones by binary search.

The lists of a whole corpus fit no task, so documents that can reach t are first brought together. Their sets differ in
a bounded number of shingles. Dealt by hash into enough parts, two such sets have some part in common, so links between
equal parts connect every similar pair. Documents with equal sets are one node throughout, groups are
linked as stars, and large groups are searched in pairs of blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.arrays import mix, shingles, text_blocks, values, word_hashes
from sluice.llm.exchange import dealt, document_key, pack, partitions, saved, unpack, work_folder
from sluice.llm.graph import components

PARTS = {"part_hash": "u8", "node": "i8"}
#: Largest set that is dealt once, mean size of the parts of larger ones, and how many they should share.
SMALL_SET, PART_SHINGLES, SHARED_PARTS = 64, 10, 20
#: Shingles that one search holds in its index.
BLOCK_SHINGLES = 2_000_000
#: Cost of a binary search against that of merging an entry; sets how many lists count as long.
PROBE_COST = 0.0085
#: 64-bit words of the sketch that tells sets with too many different shingles.
SKETCH_WORDS = 16
#: Bits of the table that tells most documents without candidates before their texts are moved; 2 MB at any size.
FILTER_BITS = 1 << 24


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in order, their bounds, and a hash of each set."""
    hashes, bounds = shingles(*word_hashes(data, offsets), size)
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int64)
    hashes = np.concatenate(sets) if sets else hashes
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
    return hashes, bounds, mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def size_classes(percent: int, largest: int) -> np.ndarray:
    """Smallest set size of each class; similar sets are in one class or in neighbouring ones.

    The bounds reach one class past that of the largest set. They are the same for every `largest`, as similar sets only
    meet if they are dealt alike wherever they stand.
    """
    edges = [1]
    while len(edges) < 3 or edges[-2] <= largest:
        edges.append(max(edges[-1] + 1, edges[-1] * max(150, 10000 // percent + 1) // 100))
    return np.array(edges)


def part_hashes(hashes: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(set number, hash of a part) so that sets with similarity of `percent` or more share at least one part.

    Sets of a class differ in at most k shingles, and each difference touches one part. Small sets are dealt once into
    k + 2 parts: a set with more than k parts that aren't empty must share one of those, and one with fewer states its
    empty parts too. Larger sets are dealt several times into parts of `PART_SHINGLES`, which texts that only share a
    common line don't have in common, until `SHARED_PARTS` of them are expected to stay untouched by k differences; the
    chance that none does is below 1e-8.
    """
    sizes = np.diff(bounds)
    if not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    edges = size_classes(percent, int(sizes.max()))
    most = (100 - percent) * 2 * (edges[1:] - 1) // (100 + percent)
    small = edges[1:] <= SMALL_SET
    parts = np.where(small, most + 2, -(-edges[1:] // PART_SHINGLES))
    times = np.where(small, 1, np.ceil(SHARED_PARTS * np.exp(most / parts) / parts)).astype(np.int64)
    own = np.searchsorted(edges, sizes, "right") - 1
    out = []
    for step in (0, 1):
        level = own + step
        wanted = (sizes > 0) if not step else (sizes > 0) & (sizes * 100 >= edges[level] * percent)
        for deal in range(int(times[level[wanted]].max(initial=0))):
            rows = np.flatnonzero(wanted & (times[level] > deal))
            count, lengths = parts[level[rows]], sizes[rows]
            base = np.concatenate([[0], np.cumsum(count)])
            chosen = hashes[np.repeat(bounds[rows] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())]
            place = mix(chosen + np.uint64(deal)) >> np.uint64(32)
            cell = np.repeat(base[:-1], lengths) + (place.astype(np.int64) * np.repeat(count, lengths) >> 32)
            low = np.bincount(cell, (chosen & np.uint64(0xFFFFFFFF)).astype(np.float64), base[-1]).astype(np.uint64)
            high = np.bincount(cell, (chosen >> np.uint64(32)).astype(np.float64), base[-1]).astype(np.uint64)
            held = np.bincount(cell, minlength=base[-1])
            few = np.add.reduceat((held > 0).astype(np.int64), base[:-1]) <= most[level[rows]]
            keep = np.where(np.repeat(small[level[rows]], count), (held > 0) | np.repeat(few, count), held > 2)
            number = np.arange(base[-1]) - np.repeat(base[:-1], count)
            name = mix((np.repeat(level[rows], count) << 48 | deal << 32 | number).astype(np.uint64))
            out.append((np.repeat(rows, count)[keep], mix(low + (high << np.uint64(32)) + name)[keep]))
    return np.concatenate([x[0] for x in out]), np.concatenate([x[1] for x in out])


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link all nodes with an equal part to the smallest of them."""
    x = unpack(batches, PARTS)
    if not len(x["node"]):
        return
    order = np.lexsort((x["node"], x["part_hash"]))
    part, node = x["part_hash"][order], x["node"][order]
    new = np.append(True, part[1:] != part[:-1])
    least = node[np.flatnonzero(new)][np.cumsum(new) - 1]
    links = np.unique(np.stack([node, least], 1)[node != least], axis=0)
    if len(links):
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])


def parity_sketches(hashes: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """One row of bits for each set: each shingle flips one, so two rows differ in no more bits than sets in shingles."""
    out, place = np.zeros(count * SKETCH_WORDS, np.uint64), mix(hashes)
    word = (place >> np.uint64(6)) % np.uint64(SKETCH_WORDS)
    np.bitwise_xor.at(out, owner * SKETCH_WORDS + word.astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
    return out.reshape(count, SKETCH_WORDS)


def search(sets: list[np.ndarray], asks: np.ndarray, held: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """T-occurrence search: links between sets that ask and sets that the index holds, one for each new connection.

    Pairs that earlier links already connect aren't looked up again, so a group of n similar sets gives n - 1 links.
    In a group with much text in common every list is long. Where merging would read more entries than there are sets,
    sketches first tell which sets can be similar at all, and if these are few, every list is probed for them alone.
    """
    sizes = np.array([len(s) for s in sets])
    hashes = np.concatenate(sets)
    numbers, inverse = np.unique(hashes, return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    entries = np.sort(inverse[held[owner]] * len(sets) + owner[held[owner]])
    lists = np.searchsorted(entries, np.arange(len(numbers) + 1) * len(sets))
    root = np.arange(len(sets))
    sketches, links = None, []
    for query in np.flatnonzero(asks):
        mine = inverse[bounds[query]:bounds[query + 1]]
        n, lengths = len(mine), lists[mine + 1] - lists[mine]
        needed = -(-percent * n // 100)
        long = min(needed - 1, int(needed / (PROBE_COST * np.log(max(2, lengths.max())) + 1)))
        mine = mine[np.argsort(lengths, kind="stable")]
        short, long_lists = mine[:n - long], mine[n - long:]
        to_merge, found = (lists[short + 1] - lists[short]).sum(), None
        if to_merge > len(sets):
            if sketches is None:
                sketches = parity_sketches(hashes, owner, len(sets))
            apart = np.flatnonzero(held & (root != root[query]))
            gaps = np.bitwise_count(sketches[apart] ^ sketches[query]).sum(1, dtype=np.int64)
            near = apart[gaps * (100 + percent) <= (n + sizes[apart]) * (100 - percent)]
            if len(near) * n <= to_merge:
                found, times, long, long_lists = near, np.zeros(len(near), np.int64), needed, mine
        if found is None:
            merged = np.concatenate([entries[lists[i]:lists[i + 1]] for i in short]) % len(sets)
            times = np.bincount(merged, minlength=len(sets)) if to_merge > len(sets) else None
            found, times = (np.flatnonzero(times), times[times > 0]) if times is not None else np.unique(
                merged, return_counts=True)
        keep = ((times >= needed - long) & (sizes[found] * 100 >= percent * n) & (n * 100 >= percent * sizes[found])
                & (root[found] != root[query]))
        found, times = found[keep], times[keep]
        order = np.argsort(-times, kind="stable")
        found, times = found[order], times[order]
        while len(found):
            now, seen = found[:64], times[:64]
            probes = long_lists[:, None] * len(sets) + now[None, :]
            at = np.searchsorted(entries, probes)
            common = seen + (entries[np.minimum(at, len(entries) - 1)] == probes).sum(0)
            for other in now[100 * common >= percent * (n + sizes[now] - common)]:
                if root[other] != root[query]:
                    root[root == root[other]] = root[query]
                    links.append((int(query), int(other)))
            found, times = found[64:], times[64:]
            apart = root[found] != root[query]
            found, times = found[apart], times[apart]
    return links


def _searched(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Search whole groups, as many together as one index may hold."""
    sets, nodes, roles, total, group = [], [], [], 0, None

    def links():
        role = np.array(roles)
        found = search(sets, role != 2, role != 1, percent)
        return pa.RecordBatch.from_arrays([pa.array([nodes[x[k]] for x in found], pa.int64()) for k in (0, 1)],
                                          ["a", "b"])

    for batch in batches:
        for block, node, role, raw in zip(*(batch.column(batch.schema.get_field_index(c)).to_pylist()
                                            for c in ("block", "node", "role", "hashes")), strict=True):
            if block != group and total > BLOCK_SHINGLES // 2:
                yield links()
                sets, nodes, roles, total = [], [], [], 0
            group = block
            sets.append(np.frombuffer(raw, np.uint64))
            nodes.append(node)
            roles.append(role)
            total += len(sets[-1])
    if sets:
        yield links()


def only_listed(texts: DataFrame, listed: DataFrame) -> DataFrame:
    """Rows of `texts` whose (doc, tag) is in `listed`, and a few others that share a bit with one of these.

    The bits are broadcast, so texts without candidates never enter a shuffle. With far more listed rows than bits
    nearly all rows pass, which costs time but changes no result.
    """
    slot = F.pmod(F.xxhash64("doc", "tag"), F.lit(FILTER_BITS))
    word, bit = F.floor(slot / 64).alias("word"), F.pmod(slot, F.lit(64)).cast("int").alias("bit")
    bits = listed.select(word, bit).groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    return texts.select("*", word, bit).join(F.broadcast(bits), "word").where(F.getbit("bits", "bit") == 1).drop(
        "word", "bit", "bits")


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5,
                      percent: int = 80) -> DataFrame:
    """Group documents whose sets of `words`-word shingles have a Jaccard similarity of at least `percent`.

    Returns one row for each document: doc_id, n_shingles (size of its set) and component_id (the smallest id among the
    documents that it reaches by links, itself included). A-Z count as lower case. A text with fewer words has its
    whole sequence as its only shingle. Documents without words are linked with nothing. Rows without an id take part
    and are in a component without adding an id to it. Further columns are ignored.
    """
    spark = docs.sparkSession
    count, folder = partitions(spark), work_folder(spark)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), *document_key(id_column, text_column),
                        F.col(text_column).alias("text"))

    def sets(batches):
        for rows, data, offsets in text_blocks(batches):
            _, bounds, node = shingle_sets(data, offsets, words)
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(rows.schema.get_field_index(c)) for c in ("doc_id", "doc", "tag")),
                 pa.array(np.diff(bounds)), pa.array(node, mask=np.diff(bounds) == 0)],
                ["doc_id", "doc", "tag", "n_shingles", "node"])

    def parts(batches):
        for _, data, offsets in text_blocks(batches):
            hashes, bounds, node = shingle_sets(data, offsets, words)
            distinct = np.unique(node, return_index=True)[1]
            row, part = part_hashes(hashes, bounds, percent)
            once = np.isin(row, distinct)
            if once.any():
                yield pack(part[once], count, {"part_hash": part[once], "node": node[row[once]]})

    def hashed(batches):
        for rows, data, offsets in text_blocks(batches):
            hashes, bounds, _ = shingle_sets(data, offsets, words)
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(rows.schema.get_field_index(c)) for c in ("root", "node", "own", "blocks")),
                 pa.array([hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())],
                ["root", "node", "own", "blocks", "hashes"])

    known = saved(texts.mapInArrow(sets, "doc_id long, doc long, tag int, n_shingles long, node long"),
                  f"{folder}/sets")
    classes = known.where("node is not null").groupBy("node").agg(
        F.min(F.struct("doc", "tag")).alias("one"), F.min("doc_id").alias("least"), F.first("n_shingles").alias("size"))
    near = components(saved(dealt(texts.select("text"), parts, PARTS, count).mapInArrow(_stars, "a long, b long"),
                            f"{folder}/parts"), f"{folder}/near")
    near = saved(near.join(classes, "node").select("root", "node", "one.*", "size"), f"{folder}/groups")
    blocks = near.groupBy("root").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = near.join(blocks, "root").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    searched = (
        only_listed(texts, near).join(placed, ["doc", "tag"]).dropDuplicates(["node"]).select("root", "node", "own", "blocks", "text")
        .mapInArrow(hashed, "root long, node long, own int, blocks int, hashes binary")
        .select("*", other)
        .select(F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other")).alias("block"), "node", "hashes",
                F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
                .alias("role"))
        .repartition(count, "block").sortWithinPartitions("block", "node")
        .mapInArrow(lambda batches: _searched(batches, percent), "a long, b long"))
    linked = components(saved(searched, f"{folder}/links"), f"{folder}/linked")
    rooted = classes.join(linked, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "least")
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return known.join(named.select("node", "component_id"), "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
