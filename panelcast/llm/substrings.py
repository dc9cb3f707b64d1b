"""Remove byte strings that also stand in a document with a smaller doc_id.

Equal strings of ``LENGTH`` bytes are found with suffix arrays, one for each part
of the corpus.  What belongs together is told by content: the least hash of the
19-byte pieces of a window is the same wherever the window stands.  Neighbouring
windows with one minimum form a stretch, which goes to the part of its minimum.
Minima that a single document has are left out before any text is moved.

A part's suffixes are sorted in two stages (Itoh and Tanaka, 1999).  Only
suffixes smaller than their successor are sorted directly; all others follow by
scanning the buckets of first bytes upwards.  Common prefixes of neighbours then
give the groups of equal strings and the least doc_id of each.

The corpus is held in blocks of whole documents.  A block sends each distinct
stretch once, however many of its documents hold it.  Null texts are empty.  A
null doc_id comes after all others.  Rows with equal doc_id never cut each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import corpus_table, stored
from .text import U, mix, prefix_hash, ranges, slices, span_hash

LENGTH = 50
# Five doublings make a window of 32 pieces; 32 + 19 - 1 = LENGTH.
DOUBLINGS = 5
PIECE = LENGTH - 2**DOUBLINGS + 1
BLOCK_BYTES = 2 << 20
PART_BYTES = 4 << 20
LAST_ID = 2**63 - 1


def stretches(buf: np.ndarray, offs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and minimum of each stretch; windows stay inside rows."""
    n = len(buf) - LENGTH + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(len(buf) - PIECE + 1)
    least = span_hash(prefix_hash(buf), at, at + PIECE)
    for k in range(DOUBLINGS):
        least = np.minimum(least[:-(1 << k)], least[1 << k:])
    change = np.ones(n + 1, bool)
    change[1:-1] = least[1:] != least[:-1]
    # Windows over the end of a row are none: they start in its last LENGTH - 1 bytes.
    stop = np.maximum(offs[1:] - LENGTH + 1, offs[:-1])
    change[stop[stop < n]] = True
    change[offs[offs < n]] = True
    edge = np.flatnonzero(change)
    first, count = edge[:-1], np.diff(edge)
    inside = first < stop[np.searchsorted(offs, first, side="right") - 1]
    return first[inside], count[inside], least[first[inside]]


def part_and_key(least: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The part of a minimum and a 32-bit key inside the part."""
    mixed = mix(least)
    return (mixed % U(parts)).astype(np.int64), (mixed >> U(32)).astype(np.uint32)


def suffix_order(text: np.ndarray, last: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The ``wanted`` positions in the order of their suffixes, to LENGTH bytes or more.

    ``last`` marks the final byte of each string in ``text``; a string's end is
    smaller than any byte.  Equal strings of LENGTH bytes come out side by side.
    """
    n = len(text)
    at = np.arange(n, dtype=np.int32 if n < 2**31 else np.int64)
    following = np.append(text[1:], 0)
    decided = (text != following) | last
    nearest = lambda mask: np.minimum.accumulate(np.where(mask, at, n - 1)[::-1])[::-1]
    falls = ((text > following) | last)[nearest(decided)]
    # An induced suffix needs its successor, up to one that is sorted directly or ends a string.
    needed = wanted.copy()
    edge = np.flatnonzero(wanted & falls & ~last & ~np.append(wanted[1:], False))
    needed[ranges(edge + 1, nearest(~falls | last)[edge + 1] - edge)] = True

    end = nearest(last)
    direct = np.flatnonzero(needed & ~falls)
    padded = np.concatenate([text, np.zeros(LENGTH, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, LENGTH)
    keys = windows[direct]
    short = np.flatnonzero(end[direct] - direct + 1 < LENGTH)
    keys[short] *= np.arange(LENGTH) <= (end[direct[short]] - direct[short])[:, None]
    direct = direct[np.argsort(keys.view(f"S{LENGTH}").ravel(), kind="stable")]
    del keys
    bounds = np.searchsorted(text[direct], np.arange(257))

    # Positions whose predecessor is induced from them.
    leads = np.zeros(n, bool)
    leads[1:] = (needed & falls & ~last)[:-1]
    ends = np.flatnonzero(needed & last)
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    for c in np.unique(text[ends]):
        waiting[c].append(ends[text[ends] == c])
    out = []
    for c in range(256):
        bucket = []
        fresh = np.concatenate(waiting[c]) if waiting[c] else ends[:0]
        while len(fresh):
            bucket.append(fresh)
            fresh = fresh[leads[fresh]] - 1
            fresh = fresh[text[fresh] == c]
        bucket.append(direct[bounds[c]:bounds[c + 1]])
        bucket = np.concatenate(bucket)
        out.append(bucket)
        before = bucket[leads[bucket]] - 1
        byte = text[before]
        before, byte = before[byte > c], byte[byte > c]
        order = np.argsort(byte, kind="stable")
        cut = np.searchsorted(byte[order], np.arange(c + 1, 257))
        for b in np.flatnonzero(np.diff(cut)):
            waiting[c + 1 + b].append(before[order[cut[b]:cut[b + 1]]])
    out = np.concatenate(out)
    return out[wanted[out]]


def least_documents(text: np.ndarray, size: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each window of the strings in ``text``, the least document that holds its bytes."""
    end = np.cumsum(size)
    last = np.zeros(len(text), bool)
    last[end - 1] = True
    windows = size - LENGTH + 1
    start = ranges(end - size, windows)
    wanted = np.zeros(len(text), bool)
    wanted[start] = True
    order = suffix_order(text, last, wanted)
    view = np.lib.stride_tricks.sliding_window_view(text, LENGTH)
    fresh = np.ones(len(order), bool)
    for a in range(1, len(order), 1 << 18):
        b = min(len(order), a + (1 << 18))
        fresh[a:b] = (view[order[a:b]] != view[order[a - 1:b - 1]]).any(axis=1)
    own = np.zeros(len(text), np.int64)
    own[start] = np.repeat(docs, windows)
    group = np.minimum.reduceat(own[order], np.flatnonzero(fresh))
    own[order] = group[np.cumsum(fresh) - 1]
    return own[start]


def pack(x: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=3).compress(np.ascontiguousarray(x).tobytes())


def unpack(x: bytes, kind) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(x), kind)


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, byte planes apart: the high bytes are nearly all zero."""
    return pack(np.diff(keys, prepend=np.uint32(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T)


def unpack_keys(x: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(unpack(x, np.uint8).reshape(4, -1).T).view("<u4").ravel(), dtype=np.uint32)


# Rows of every step: what a block or part holds, by ``role``.
ROWS = "role string, block long, part long, a binary, b binary, c binary"
COLUMNS = ("role", "block", "part", "a", "b", "c")


def rows_table(rows: list[tuple]) -> pa.Table:
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
    cols = list(zip(*rows)) or [()] * 6
    return pa.table({name: pa.array(c, t) for name, c, t in zip(COLUMNS, cols, kinds)})


def pieces(values: np.ndarray, parts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Split ``values`` by part."""
    order = np.argsort(parts, kind="stable")
    part, start = np.unique(parts[order], return_index=True)
    for p, x in zip(part.tolist(), np.split(values[order], start[1:])):
        yield p, x


class Block:
    """A block's documents and the stretches that other documents may share."""

    def __init__(self, table: pa.Table, parts: int):
        rows = table.to_pylist()
        text = next(r for r in rows if r["role"] == "text")
        self.docs, self.offs = unpack(text["a"], np.int64), unpack(text["b"], np.int64)
        self.buf = unpack(text["c"], np.uint8)
        shared = [(r["part"] << 32) + unpack(r["a"], np.uint32).astype(np.int64) for r in rows if r["role"] == "shared"]
        first, count, least = stretches(self.buf, self.offs)
        part, key = part_and_key(least, parts)
        keep = np.isin((part << 32) + key, np.concatenate(shared)) if shared else np.zeros(len(first), bool)
        self.first, self.count, part = first[keep], count[keep], part[keep]
        # Equal stretches are sent once; ``which`` leads from each to its string.
        if len(self.first):
            text_hash = span_hash(prefix_hash(self.buf), self.first, self.first + self.count + LENGTH - 1)
            _, self.string, self.which = np.unique(text_hash, return_index=True, return_inverse=True)
        else:
            self.string = self.which = np.zeros(0, np.int64)
        self.part = part[self.string]
        self.answers = {r["part"]: r["a"] for r in rows if r["role"] == "least"}

    def owner(self, at: np.ndarray) -> np.ndarray:
        return self.docs[np.searchsorted(self.offs, at, side="right") - 1]

    def strings(self, block: int) -> pa.Table:
        least = np.full(len(self.string), LAST_ID)
        np.minimum.at(least, self.which, self.owner(self.first))
        out = []
        for p, ids in pieces(np.arange(len(self.string)), self.part):
            at, size = self.first[self.string[ids]], self.count[self.string[ids]] + LENGTH - 1
            out.append(("string", block, p, pack(self.buf[ranges(at, size)]), pack(size), pack(least[ids])))
        return rows_table(out)

    def removed(self) -> np.ndarray:
        """Which bytes are covered by a string that a smaller document has too."""
        cover = np.zeros(len(self.buf) + 1, np.int64)
        windows = self.count[self.string]
        start = np.zeros(len(self.string), np.int64)
        answers, at = [np.zeros(0, np.int64)], 0
        for p, ids in pieces(np.arange(len(self.string)), self.part):
            start[ids] = at + np.cumsum(windows[ids]) - windows[ids]
            answers.append(unpack(self.answers[p], np.int64))
            at += len(answers[-1])
        window = ranges(self.first, self.count)
        least = np.concatenate(answers)[ranges(start[self.which], self.count)]
        window = window[least < np.repeat(self.owner(self.first), self.count)]
        cover[window] += 1
        cover[window + LENGTH] -= 1
        return np.cumsum(cover)[:-1] > 0


def remove_repeated_strings(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of every row of ``docs``.

    ``with_text`` adds the remaining bytes as ``kept``; a cut may fall inside a
    character.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + total // PART_BYTES

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        block = TaskContext.get().partitionId() << 32
        for batch, buf, offs in slices(batches, limit=BLOCK_BYTES):
            ids = batch.column("doc_id").fill_null(LAST_ID).to_numpy()
            out = [("text", block, -1, pack(ids), pack(offs), pack(buf))]
            first, _, least = stretches(buf, offs)
            part, key = part_and_key(least, parts)
            doc = ids[np.searchsorted(offs, first, side="right") - 1]
            for p, i in pieces(np.arange(len(first)), part):
                i = i[np.lexsort((doc[i], key[i]))]
                k, start = np.unique(key[i], return_index=True)
                several = doc[i][start] != doc[i][np.append(start[1:], len(i)) - 1]
                out.append(("key", block, p, pack_keys(k[~several]), pack_keys(k[several]), None))
            yield from rows_table(out).to_batches()
            block += 1

    def shared(table: pa.Table) -> pa.Table:
        """Keys that several documents have, for each block that has them."""
        table = table.combine_chunks()
        one = [unpack_keys(x.as_py()) for x in table["a"]]
        many = [unpack_keys(x.as_py()) for x in table["b"]]
        key, n = np.unique(np.concatenate(one + many), return_counts=True)
        common = np.union1d(key[n > 1], np.concatenate(many))
        part, out = table["part"][0].as_py(), []
        for block, a, b in zip(table["block"].to_pylist(), one, many):
            k = np.concatenate([a[np.isin(a, common, assume_unique=True)], b])
            if len(k):
                out.append(("shared", block, part, pack(k), None, None))
        return rows_table(out)

    def strings(table: pa.Table) -> pa.Table:
        return Block(table, parts).strings(table["block"][0].as_py())

    def compare(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        text = np.concatenate([unpack(r["a"], np.uint8) for r in rows])
        size = [unpack(r["b"], np.int64) for r in rows]
        count, size = [len(s) for s in size], np.concatenate(size)
        docs_of = np.concatenate([unpack(r["c"], np.int64) for r in rows])
        end = np.cumsum(size)
        # A string that many blocks sent is sorted once, under its least document.
        _, first, which = np.unique(span_hash(prefix_hash(text), end - size, end), return_index=True, return_inverse=True)
        least = np.full(len(first), LAST_ID)
        np.minimum.at(least, which, docs_of)
        found = least_documents(text[ranges(end[first] - size[first], size[first])], size[first], least)
        windows = size[first] - LENGTH + 1
        start = np.cumsum(windows) - windows
        at, out = 0, []
        for r, n in zip(rows, count):
            w = which[at:at + n]
            out.append(("least", r["block"], r["part"], pack(found[ranges(start[w], windows[w])]), None, None))
            at += n
        return rows_table(out)

    def digest(table: pa.Table) -> pa.Table:
        block = Block(table, parts)
        gone, out = block.removed(), []
        for doc, a, b in zip(block.docs.tolist(), block.offs[:-1].tolist(), block.offs[1:].tolist()):
            cut = gone[a:b]
            kept = block.buf[a:b][~cut].tobytes()
            spans = int(cut[:1].sum() + (cut[1:] & ~cut[:-1]).sum())
            out.append((None if doc == LAST_ID else doc, b - a, int(cut.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"] + ["kept"] * with_text
        kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
        return pa.table({n: pa.array(c, t) for n, c, t in zip(names, zip(*out), kinds)})

    held = stored(docs.select("doc_id", "text").mapInArrow(blocks, ROWS), "blocks")
    text = held.filter("role = 'text'")
    common = stored(held.filter("role = 'key'").groupBy("part").applyInArrow(shared, ROWS), "shared_keys")
    least = stored(text.union(common).groupBy("block").applyInArrow(strings, ROWS)
                   .groupBy("part").applyInArrow(compare, ROWS), "least_documents")
    return text.union(common).union(least).groupBy("block").applyInArrow(
        digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text)


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document once strings of earlier documents are cut."""
    return remove_repeated_strings(corpus_table(spark, data_dir, "documents"))
