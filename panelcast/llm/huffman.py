"""Token ids as canonical length-limited Huffman codes with random-access blocks.

The code lengths come from the corpus-wide id counts (package-merge, so no
code exceeds the limit and the total is the least possible under it).  A chunk
holds the ids of whole documents as one bit string.  Every ``BLOCK`` ids a
checkpoint records the bit offset, so all blocks of a chunk are decoded side by
side with one table lookup per id.

Documents are stored in ascending doc_id order.  A null text is an empty one,
which still has its end id; rows with equal doc_id keep all their rows, ordered
by their ids.  An empty table gives an empty result.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .encoding import ENCODE_BYTES, piece_encoder
from .tables import corpus_table, stored
from .text import slices

BLOCK = 256
CHUNK_IDS = 1 << 18
END_ID = 2


@dataclass(frozen=True)
class Codebook:
    """Codes of the ids that occur: ``table`` maps the next ``limit`` bits to an id."""

    limit: int
    code: np.ndarray
    length: np.ndarray
    table_id: np.ndarray
    table_length: np.ndarray


def limited_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits for positive counts (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    level, is_leaf = leaves, [np.ones(n, bool)]
    for _ in range(limit - 1):
        pairs = len(level) // 2
        both = np.concatenate([leaves, level[:2 * pairs].reshape(-1, 2).sum(1)])
        rank = np.argsort(both, kind="stable")
        level = both[rank]
        is_leaf.append(rank < n)
    lengths = np.zeros(n, np.int64)
    take = 2 * n - 2
    for leaf in reversed(is_leaf):
        used = int(leaf[:take].sum())
        lengths[order[:used]] += 1
        take = 2 * (take - used)
    return lengths


def codebook(ids: np.ndarray, counts: np.ndarray) -> Codebook:
    """The canonical code: shorter codes first, equal lengths in id order."""
    limit = max(16, int(len(ids)).bit_length() + 1)
    length = limited_lengths(counts, limit)
    order = np.lexsort((ids, length))
    ids, length = ids[order].astype(np.int64), length[order]
    room = np.int64(1) << (limit - length)
    first = np.cumsum(room) - room
    size = int(ids.max()) + 1 if len(ids) else 1
    code, bits = np.zeros(size, np.uint64), np.zeros(size, np.int64)
    code[ids], bits[ids] = first >> (limit - length), length
    table_id, table_length = np.zeros(1 << limit, np.uint32), np.ones(1 << limit, np.uint8)
    used = int(room.sum())
    table_id[:used], table_length[:used] = np.repeat(ids, room), np.repeat(length, room)
    return Codebook(limit, code, bits, table_id, table_length)


def encode_ids(book: Codebook, ids: np.ndarray) -> tuple[bytes, bytes]:
    """The bit string of ``ids`` and the bit offsets of its blocks (64-bit, little-endian)."""
    bits = book.length[ids]
    end = np.cumsum(bits)
    start = end - bits
    value = book.code[ids] << (64 - (start & 31) - bits).astype(np.uint64)
    word = start >> 5
    n = (int(end[-1]) >> 5) + 3 if len(ids) else 0
    # No two codes share a bit, so these sums stay below 2**32 and are exact.
    out = np.bincount(word, (value >> np.uint64(32)).astype(np.float64), n) \
        + np.bincount(word + 1, (value & np.uint64(0xFFFFFFFF)).astype(np.float64), n)
    return out.astype(">u4").tobytes(), start[::BLOCK].astype("<i8").tobytes()


def decode_ids(book: Codebook, bits: bytes, checkpoints: bytes, n: int) -> np.ndarray:
    """The ``n`` ids of a chunk; each step decodes one id of every block."""
    words = np.frombuffer(bits, ">u4").astype(np.uint64)
    at = np.frombuffer(checkpoints, "<i8").copy()
    if not n:
        return np.zeros(0, np.uint32)
    pair = (words[:-1] << np.uint64(32)) | words[1:]
    out = np.empty((BLOCK, len(at)), np.uint32)
    shift, last = 64 - book.limit, len(pair) - 1
    mask = (1 << book.limit) - 1
    for k in range(BLOCK):
        # The last block may be shorter: what it reads past its end is cut off below.
        seen = (pair[np.minimum(at >> 5, last)] >> (shift - (at & 31)).astype(np.uint64)).astype(np.int64) & mask
        out[k] = book.table_id[seen]
        at += book.table_length[seen]
    return out.T.reshape(-1)[:n]


def pack_ids(ids: np.ndarray) -> bytes:
    """Ids compressed with their bytes in planes; the high planes are nearly all zero."""
    return zstandard.ZstdCompressor(level=1).compress(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def unpack_ids(x: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(x), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def token_rows(docs: DataFrame, tokenizer_path: str, end_id: int, key: str = "doc_id",
               text: str = "text") -> DataFrame:
    """(key, n_tokens, ids): each document's ids and end id, packed by ``pack_ids``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = piece_encoder(tokenizer_path)
        for batch, buf, offs in slices(batches, text, ENCODE_BYTES):
            ids, count = enc.encode(buf, offs)
            end = np.cumsum(count)
            ids = np.insert(ids, end, end_id)
            edges = np.concatenate([[0], end + np.arange(1, len(end) + 1)])
            yield pa.record_batch({
                key: batch.column(key), "n_tokens": pa.array(count + 1),
                "ids": pa.array([pack_ids(ids[a:b]) for a, b in zip(edges[:-1], edges[1:])], pa.binary())})

    return docs.select(key, text).mapInArrow(encode, f"{key} {docs.schema[key].dataType.simpleString()}, "
                                                     "n_tokens long, ids binary")


def id_counts(tokens: DataFrame) -> DataFrame:
    """How often each id occurs in the corpus; summed per task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for a in range(0, batch.num_rows, 256):
                got = np.bincount(np.concatenate([unpack_ids(x.as_py()) for x in batch.column("ids")[a:a + 256]]))
                total = np.pad(total, (0, max(0, len(got) - len(total))))
                total[:len(got)] += got
        seen = np.flatnonzero(total)
        yield pa.record_batch({"id": pa.array(seen), "n": pa.array(total[seen])})

    return (tokens.select("ids").mapInArrow(count, "id long, n long")
            .groupBy("id").agg(F.sum("n").alias("n")))


def write_chunks(tokens: DataFrame, book: Codebook, key: str = "doc_id") -> DataFrame:
    """Code the documents in ascending key order and store the chunk files.

    A chunk row holds whole documents: their keys and id counts, the bit
    string and its checkpoints.  ``shard`` numbers the key ranges and ``chunk``
    the rows of one.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        shard, chunk, keys, parts, held = TaskContext.get().partitionId(), 0, [], [], 0

        def row() -> pa.RecordBatch:
            counts = np.array([len(p) for p in parts], "<i8")
            bits, marks = encode_ids(book, np.concatenate(parts))
            return pa.record_batch({
                "shard": pa.array([shard], pa.int64()), "chunk": pa.array([chunk], pa.int64()),
                "keys": pa.array([keys], pa.list_(pa.int64())), "counts": pa.array([counts], pa.list_(pa.int64())),
                "bits": pa.array([bits], pa.binary()), "checkpoints": pa.array([marks], pa.binary())})

        for batch in batches:
            for k, ids in zip(batch.column(key).to_pylist(), batch.column("ids")):
                keys.append(k)
                parts.append(unpack_ids(ids.as_py()))
                held += len(parts[-1])
                if held >= CHUNK_IDS:
                    yield row()
                    chunk, keys, parts, held = chunk + 1, [], [], 0
        if keys:
            yield row()

    ordered = tokens.select(key, "ids").repartitionByRange(F.col(key)).sortWithinPartitions(key, "ids")
    return stored(ordered.mapInArrow(encode, "shard long, chunk long, keys array<long>, counts array<long>, "
                                             "bits binary, checkpoints binary"), "token_chunks")


def read_chunks(chunks: DataFrame, book: Codebook) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from the stored chunks.

    ``start`` counts the ids of all documents before it: one sum per chunk is
    added up over chunks, then over documents inside a chunk.
    """
    sizes = chunks.select("shard", "chunk", F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n")).select(
        "shard", before(Window.orderBy("shard")).alias("shard_start"))
    starts = sizes.withColumn("chunk_start", before(Window.partitionBy("shard").orderBy("chunk"))) \
        .join(shards, "shard").select("shard", "chunk", (F.col("chunk_start") + F.col("shard_start")).alias("base"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                get = lambda c: batch.column(c)[r].as_py()
                counts = np.array(get("counts"), np.int64)
                ids = decode_ids(book, get("bits"), get("checkpoints"), int(counts.sum())).astype("<u4")
                end = np.cumsum(counts)
                start = end - counts
                raw = memoryview(ids.tobytes())
                yield pa.record_batch({
                    "shard": pa.array(np.full(len(counts), get("shard"))),
                    "chunk": pa.array(np.full(len(counts), get("chunk"))),
                    "doc_id": pa.array(get("keys"), pa.int64()), "at": pa.array(start), "n_tokens": pa.array(counts),
                    "ids_crc32": pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(start, end)], pa.int64())})

    read = chunks.mapInArrow(decode, "shard long, chunk long, doc_id long, at long, n_tokens long, ids_crc32 long")
    return read.join(starts, ["shard", "chunk"]).select(
        "doc_id", (F.col("at") + F.col("base")).alias("start"), "n_tokens", "ids_crc32")


def coded_token_files(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenise ``documents``, write them Huffman-coded, and digest the files read back."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = stored(token_rows(corpus_table(spark, data_dir, "documents"), path, END_ID), "token_ids")
    # At most one row for each id of the vocabulary.
    counts = id_counts(tokens).toPandas()
    book = codebook(counts["id"].to_numpy(np.int64), counts["n"].to_numpy(np.int64))
    return read_chunks(write_chunks(tokens, book), book)
