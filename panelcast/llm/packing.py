"""Pack tokenised examples into fixed-length sequences by vector bin packing.

A sequence has three limits at once: tokens, segments (pieces of examples) and
loss-bearing tokens.  One sequence is filled at a time.  Of the waiting pieces
that fit, the one enters whose demands have the largest dot product with what
the sequence has left (Panigrahy et al., 2011).  Examples that may be cut are
cut to close the last gap, so only the last sequence of a task is short.

Each task packs its own rows with a bounded pool of waiting pieces: no shuffle,
and a recomputed task gives the same sequences.  A null text is an empty one,
which still has its end id; repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .encoding import ENCODE_BYTES, piece_encoder
from .tables import corpus_table
from .text import slices

END_ID = 1


@dataclass(frozen=True)
class Limits:
    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


# Whole texts have no limit on segments: a sequence may hold as many as it has tokens.
TEXT_LIMITS = Limits(segments=2048)

POOL = 512
# Gaps below this many tokens are padded instead of cutting a piece to fit.
SHORTEST_CUT = 8


class VectorPacker:
    """Places pieces (tokens, loss tokens) into sequences; ``emit`` gets each placement.

    ``cut(item, tokens)`` splits a waiting item and returns the loss tokens of
    its head, or is None when examples must stay whole.
    """

    def __init__(self, limits: Limits, place, cut=None):
        self.limits, self.place, self.cut = limits, place, cut
        self.size = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        # Short pieces wait in greater number, until they fill two sequences.
        self.room = max(POOL, 2 * min(limits.tokens, limits.segments))
        self.need = np.zeros((self.room, 3))
        self.items: list = [None] * self.room
        self.n = self.sequence = self.waiting = 0

    def add(self, item, tokens: int, loss: int) -> None:
        if tokens > self.limits.tokens or loss > self.limits.loss_tokens:
            raise ValueError("an example exceeds the limits of a sequence")
        self.items[self.n] = item
        self.need[self.n] = (tokens, 1, loss)
        self.n += 1
        self.waiting += tokens
        if self.n == self.room or self.n >= POOL and self.waiting >= 2 * self.limits.tokens:
            self.fill()

    def _take(self, i: int):
        item, self.n = self.items[i], self.n - 1
        self.waiting -= int(self.need[i, 0])
        self.items[i], self.need[i] = self.items[self.n], self.need[self.n]
        return item

    def fill(self) -> None:
        """Fill one sequence from the pool."""
        left, at = self.size.copy(), 0
        while self.n and left[0] > 0 and left[1] > 0:
            need = self.need[:self.n]
            score = (need / self.size) @ (left / self.size)
            fits = (need <= left).all(axis=1)
            # The last free segment of cuttable examples has to close the gap.
            if fits.any() and not (self.cut and left[1] == 1 and need[fits, 0].max() < left[0]):
                i = int(np.argmax(np.where(fits, score, -1.0)))
                tokens, _, loss = need[i]
                self.place(self._take(i), int(tokens), self.sequence, at)
                at += int(tokens)
                left -= (tokens, 1, loss)
                continue
            gap = int(min(left[0], left[2]))
            longer = need[:, 0] > gap
            if self.cut and gap >= SHORTEST_CUT and longer.any():
                i = int(np.argmax(np.where(longer, score, -1.0)))
                loss = self.cut(self.items[i], gap)
                self.need[i] -= (gap, 0, loss)
                self.waiting -= gap
                self.place(self.items[i], gap, self.sequence, at)
                at, left = at + gap, left - (gap, 1, loss)
                continue
            if not fits.any():
                break
            i = int(np.argmax(np.where(fits, need[:, 0], -1.0)))
            tokens, _, loss = need[i]
            self.place(self._take(i), int(tokens), self.sequence, at)
            at, left = at + int(tokens), left - (tokens, 1, loss)
        self.sequence += 1

    def finish(self) -> None:
        while self.n:
            self.fill()


def pack_examples(examples: DataFrame, limits: Limits = Limits(), key: str = "example_id") -> DataFrame:
    """Place whole instruction examples (key, tokens, loss_tokens) into sequences.

    Returns (key, tokens, sequence_id, offset).  An example beyond a limit
    stops the job: it has to be cut or filtered before.  Null counts are zero.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, out = task_base(), []
        packer = VectorPacker(limits, lambda item, n, seq, at: out.append((item, n, base + seq, at)))
        for batch in batches:
            for k, tokens, loss in zip(*(batch.column(c).to_pylist() for c in (key, "tokens", "loss_tokens"))):
                packer.add(k, tokens or 0, loss or 0)
            yield placed(out)
            out.clear()
        packer.finish()
        yield placed(out)

    kind = examples.schema[key].dataType
    def placed(rows: list) -> pa.RecordBatch:
        from pyspark.sql.pandas.types import to_arrow_type
        cols = list(zip(*rows)) or [()] * 4
        return pa.record_batch([pa.array(cols[0], to_arrow_type(kind)), *(pa.array(c, pa.int64()) for c in cols[1:])],
                               [key, "tokens", "sequence_id", "offset"])

    return examples.select(key, "tokens", "loss_tokens").mapInArrow(
        pack, f"{key} {kind.simpleString()}, tokens long, sequence_id long, offset long")


def task_base() -> int:
    """Sequence ids of a task start here; no task makes 2**33 sequences."""
    from pyspark import TaskContext
    return TaskContext.get().partitionId() << 33


PIECES = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID,
                   limits: Limits = TEXT_LIMITS, with_ids: bool = False) -> DataFrame:
    """Tokenise documents, append ``end_id`` and pack them, cutting freely.

    One row per piece: which ids of which document it holds (start, length),
    their crc32, and its place (sequence_id, offset).  ``with_ids`` adds the
    ids as little-endian 32-bit integers.  All tokens bear loss.
    """
    whole = min(limits.tokens, limits.loss_tokens)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, base, out = piece_encoder(tokenizer_path), task_base(), []

        # An item is [doc_id, ids, first id not placed yet].
        def place(item: list, n: int, seq: int, at: int) -> None:
            doc, ids, start = item
            item[2] += n
            held = ids[start:start + n].tobytes()
            out.append((doc, start, n, zlib.crc32(held), len(ids), base + seq, at) + ((held,) if with_ids else ()))

        packer = VectorPacker(limits, place, cut=lambda item, n: n)
        for batch, buf, offs in slices(batches, limit=ENCODE_BYTES):
            ids, count = enc.encode(buf, offs)
            ids = np.insert(ids, np.cumsum(count), end_id).astype("<u4")
            ends = np.cumsum(count + 1)
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), ends - count - 1, ends):
                item = [doc, ids[a:b].copy(), 0]
                for _ in range((b - a) // whole):
                    place(item, whole, packer.sequence, 0)
                    packer.sequence += 1
                if item[2] < b - a:
                    packer.add(item, int(b - a) - item[2], int(b - a) - item[2])
            yield placed(out)
            out.clear()
        packer.finish()
        yield placed(out)

    def placed(rows: list) -> pa.RecordBatch:
        cols = list(zip(*rows)) or [()] * (7 + with_ids)
        kinds = [pa.int64()] * 7 + [pa.binary()] * with_ids
        return pa.record_batch([pa.array(c, t) for c, t in zip(cols, kinds)], [*PIECES, "ids"][:len(cols)])

    return docs.select("doc_id", "text").mapInArrow(
        pack, ", ".join(f"{c} long" for c in PIECES) + ", ids binary" * with_ids)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All of ``documents`` packed into sequences of at most 2,048 tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(corpus_table(spark, data_dir, "documents"), path)
