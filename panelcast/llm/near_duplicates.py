"""Near-duplicate documents by b-bit MinHash (Li and Koenig, 2010).

A document is the set of its distinct five-word shingles.  ``HASHES`` minima of
the set are taken; groups of four form band keys that find candidates, and only
the lowest two bits of each minimum are kept, packed into four 64-bit words.
Candidates are screened by the similarity that the number of equal bit pairs
implies once chance collisions are taken out, and then confirmed on the full
sets.  At a similarity of 0.75 a pair shares no band with probability 5e-6.

Equal sets are one node from the start.  Documents that share a band meet in the
group of its hub, the member that shares the most bands with others.  Inside a
group each document is compared with those it is not connected to yet, the hub
first, so a group of near copies takes one comparison per document.  Groups of
any size are cut into blocks, and no table of pairs is ever made.

Texts without words have an empty set and link with nothing.  Rows with the same
doc_id are one node; a null doc_id links with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .tables import corpus_table, stored
from .text import U, hashed_words, mix, ranges, slices

SHINGLE = 5
SIMILARITY = 0.75
HASHES, BAND = 128, 4
BITS = 2
# The estimate's deviation is below 0.05 at the threshold; five of them keep all
# but one in a million of the true pairs.
SCREEN = 0.52
# Documents compared with one another in one go.
BLOCK = 2048

WORD = np.ones(256, dtype=bool)
WORD[[9, 10, 11, 12, 13, 32]] = False

_SEEDS = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64)) >> U(32)
_TIMES, _PLUS = (_SEEDS[:HASHES] | U(1)).astype(np.uint32)[:, None], _SEEDS[HASHES:].astype(np.uint32)[:, None]
_ODD = mix(np.arange(101, 101 + SHINGLE, dtype=np.uint64)) | U(1)


def shingle_sets(buf: np.ndarray, offs: np.ndarray) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row."""
    words, first = hashed_words(buf, offs, WORD)
    rolled = np.zeros(len(words), np.uint64)
    for k in range(SHINGLE):
        rolled[:len(words) - k] += words[k:] * _ODD[k]
    rolled = mix(rolled)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= SHINGLE:
            yield np.unique(rolled[a:b - SHINGLE + 1])
        elif b > a:
            yield mix((words[a:b] * _ODD[:b - a]).sum(keepdims=True, dtype=np.uint64) + U(b - a))
        else:
            yield words[:0]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each hash function."""
    x = (shingles >> U(32)).astype(np.uint32)
    out = np.full(HASHES, 2**32 - 1, np.uint32)
    for i in range(0, len(x), 2048):
        np.minimum(out, (x[None, i:i + 2048] * _TIMES + _PLUS).min(axis=1), out=out)
    return out


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_key, bits, bands) of every row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, buf, offs in slices(batches):
            n, keys, least = [], [], np.zeros((batch.num_rows, HASHES), np.uint32)
            for r, s in enumerate(shingle_sets(buf, offs)):
                n.append(len(s))
                keys.append(s.sum(dtype=np.uint64))
                if len(s):
                    least[r] = minima(s)
            wide = mix(least.astype(np.uint64) + (np.arange(HASHES, dtype=np.uint64) << U(32)))
            # Plane b holds bit b of all minima, as HASHES / 64 words.
            planes = [np.packbits(((wide >> U(b)) & U(1)).astype(np.uint8), axis=1).view(np.int64) for b in range(BITS)]
            bands = mix((wide.reshape(-1, HASHES // BAND, BAND) * _ODD[:BAND]).sum(axis=2, dtype=np.uint64))
            lists = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(x.reshape(-1)), x.shape[1]).cast(pa.list_(pa.int64()))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array(n, pa.int64()),
                "set_key": pa.array(np.array(keys, np.uint64).view(np.int64)),
                "bits": lists(np.concatenate(planes, axis=1)), "bands": lists(bands.view(np.int64))})

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_key long, bits array<long>, bands array<long>")


def links_within(parts: np.ndarray, bits: np.ndarray, sets: np.ndarray, offs: np.ndarray, first: np.ndarray,
                 similarity: float) -> list[tuple[int, int]]:
    """Links that join all parts which any link among these documents joins.

    ``first`` holds the documents to compare with all others, most promising
    first; pairs that are in one part already are left out.
    """
    out, size, planes = [], np.diff(offs), bits.reshape(len(bits), BITS, -1)
    _, item = np.unique(sets, return_inverse=True)
    marked = np.zeros(len(item) + 1, bool)
    part = np.unique(parts, return_inverse=True)[1]
    chance = 2.0 ** -BITS
    for x in first.tolist():
        other = np.flatnonzero(part != part[x])
        if not len(other):
            if (part == part[0]).all():
                break
            continue
        differs = np.bitwise_or.reduce(planes[other] ^ planes[x], axis=1)
        equal = 1 - np.bitwise_count(differs).sum(axis=1) / HASHES
        other = other[(equal - chance) / (1 - chance) >= SCREEN]
        if not len(other):
            continue
        own = item[offs[x]:offs[x + 1]]
        marked[own] = True
        start = np.cumsum(size[other]) - size[other]
        common = np.add.reduceat(marked[item[ranges(offs[other], size[other])]].astype(np.int64), start)
        marked[own] = False
        linked = other[common >= similarity * (size[x] + size[other] - common)]
        for p, y in zip(*np.unique(part[linked], return_index=True)):
            out.append((x, int(linked[y])))
            part[part == p] = part[x]
    return out


def _compare(rows: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) found inside each group (g1, g2) of ``rows`` among members of one hub."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("hub")
        hub, ids, parts = (table[c].to_numpy() for c in ("hub", "doc_id", "part"))
        left = table["is_left"].to_numpy(zero_copy_only=False)
        bits = table["bits"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(ids), -1)
        sets, offs = table["s"].combine_chunks(), None
        offs = sets.offsets.to_numpy().astype(np.int64)
        flat, offs = sets.flatten().to_numpy(), offs - offs[0]
        found: list[tuple[int, int]] = []
        edges = np.concatenate([[0], np.flatnonzero(np.diff(hub)) + 1, [len(hub)]])
        for a, b in zip(edges[:-1], edges[1:]):
            order = np.flatnonzero(left[a:b])
            order = order[np.argsort(ids[a:b][order] != hub[a], kind="stable")]
            found += [(ids[a + x], ids[a + y]) for x, y in
                      links_within(parts[a:b], bits[a:b], flat[offs[a]:offs[b]], offs[a:b + 1] - offs[a], order, similarity)]
        x, y = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(x, pa.int64()), "b": pa.array(y, pa.int64())})

    return rows.groupBy("g1", "g2").applyInArrow(compare, "a long, b long")


def near_duplicate_components(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Documents are linked from ``similarity`` on; ``component_id`` is the least
    doc_id that links lead to, and the document with that id is kept.
    """
    signed = stored(signatures(docs), "signatures")
    linked = signed.filter("n_shingles > 0 and doc_id is not null")
    equal = stored(linked.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("first")), "equal_sets")
    to_first = linked.join(equal, ["set_key", "n_shingles"])
    links = to_first.filter("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    nodes = stored(to_first.filter("doc_id = first").select("doc_id", "bits", "bands"), "nodes")

    members = nodes.select(F.explode("bands").alias("band"), "doc_id")
    shared = stored(members.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1"), "shared_bands")
    members = stored(members.join(shared, "band"), "band_members")
    weight = stored(members.groupBy("doc_id").agg(F.sum("n").alias("weight")), "weights")
    hubs = stored(members.join(weight, "doc_id").groupBy("band")
                  .agg(F.max(F.struct("weight", "doc_id"))["doc_id"].alias("hub")), "hubs")
    # All documents that share a band meet in the group of its hub.
    groups = stored(members.join(hubs, "band").select("hub", "doc_id").distinct(), "hub_members")
    size = stored(groups.groupBy("hub").agg(F.count("*").alias("n")).filter("n > 1"), "hub_sizes")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, buf, offs in slices(batches):
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "s": pa.array(
                [s.view(np.int64) for s in shingle_sets(buf, offs)], pa.list_(pa.int64()))})

    full = docs.select("doc_id", "text").join(weight, "doc_id", "left_semi").mapInArrow(sets, "doc_id long, s array<long>")
    full = stored(full.join(nodes.select("doc_id", "bits"), "doc_id"), "shingle_sets")

    # A group of up to BLOCK documents is compared in one go, many groups to a
    # task.  Larger ones are cut into blocks, each with the hub added.
    bundles = 1 + groups.count() // BLOCK
    large = F.col("n") > BLOCK
    blocks = F.ceil(F.col("n") / (BLOCK // 2)).cast("long")
    block = F.when(large, 1 + F.pmod(F.xxhash64("doc_id"), blocks)).otherwise(0)
    dealt = groups.join(size, "hub").withColumn("g2", F.when(
        large & (F.col("doc_id") == F.col("hub")), F.sequence(F.lit(1).cast("long"), blocks)).otherwise(F.array(block))) \
        .select("doc_id", "hub", F.when(large, F.col("hub")).otherwise(F.pmod(F.xxhash64("hub"), F.lit(bundles))).alias("g1"),
                F.explode("g2").alias("g2"), F.col("doc_id").alias("part"), F.lit(True).alias("is_left"))
    found = stored(_compare(dealt.join(full, "doc_id"), similarity), "links")

    wide = size.filter(large)
    if not wide.isEmpty():
        # Across blocks, only documents outside a group's main component are still
        # open: each block of those meets every block of the group.
        parts = stored(connected_components(found), "parts").withColumnRenamed("id", "doc_id")
        placed = stored(groups.join(wide, "hub").join(parts, "doc_id", "left")
                        .select("hub", "n", "doc_id", F.coalesce("component", "doc_id").alias("part")), "placed")
        main = placed.groupBy("hub", "part").agg(F.count("*").alias("k")).groupBy("hub") \
            .agg(F.max(F.struct("k", "part")).alias("main"), (F.sum("k") - F.max("k")).alias("open")).filter("open > 0")
        main = stored(main.select("hub", F.col("main.part").alias("main"), F.ceil(F.col("open") / (BLOCK // 2)).alias("rows")), "main_parts")
        tiled = placed.join(main, "hub").withColumn("is_left", F.col("part") != F.col("main"))
        row = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("rows"))
        column = F.pmod(F.xxhash64("doc_id"), blocks)
        every = lambda n: F.sequence(F.lit(0).cast("long"), n - 1)
        across = tiled.select("*", F.explode(every(F.col("rows"))).alias("i"), column.alias("j"), F.lit(False).alias("l")) \
            .union(tiled.filter("is_left").select("*", row.alias("i"), F.explode(every(blocks)).alias("j"), F.lit(True).alias("l")))
        # A row that is on both sides of a tile is needed once.
        across = across.groupBy("hub", "doc_id", "part", "i", "j").agg(F.max("l").alias("is_left"), F.first("n").alias("n"),
                                                                       F.first("rows").alias("rows")) \
            .select("doc_id", "hub", F.col("hub").alias("g1"), (F.col("i") * blocks + F.col("j")).alias("g2"), "part", "is_left")
        # The links within blocks are known by the components that they make.
        found = parts.select(F.col("component").alias("a"), F.col("doc_id").alias("b")) \
            .union(stored(_compare(across.join(full, "doc_id"), similarity), "links_across"))
    parts = stored(connected_components(found.union(links)), "components")
    component = F.coalesce("component", "doc_id")
    return signed.select("doc_id", "n_shingles").join(parts.withColumnRenamed("id", "doc_id"), "doc_id", "left") \
        .select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups among all documents."""
    return near_duplicate_components(corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
