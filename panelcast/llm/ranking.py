"""Rank documents for given items by an exact integer score, in the manner of LEMP.

A document is a vector of impacts, one for each term that some item holds; an
item is a vector of term weights; the score is their inner product.  Each task
orders its vectors by length and cuts them into buckets (Teflioudi et al., 2015).
Once an item has its ``top`` results, a bucket whose longest vector cannot reach
the least of them is skipped, with all shorter ones (Cauchy-Schwarz).  Inside a
bucket the coordinates of the item's heaviest terms bound the score of each
vector.  What survives is scored in 64-bit integers, so pruning changes nothing.

Terms are runs of digits, letters and characters beyond ASCII, A-Z lower-cased;
they are compared by 64-bit hash.  Items go in blocks of at most ``BLOCK_BYTES``
of text, so what is sent to the workers has a fixed bound; more blocks mean more
passes.

Null and wordless texts match nothing and count nowhere.  Rows that share an
item_id are one item with the terms of all of them.  Every document row is ranked,
repeated ones too; equal scores go by doc_id, a null doc_id last.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import corpus_table, stored
from .text import ALPHANUMERIC, hashed_words, ranges, slices

TOP = 10
BLOCK_BYTES = 8 << 20
# Vectors of a bucket, and coordinates looked at before a vector is scored whole.
BUCKET = 4096
FOCUS = 6
# Stands for a null doc_id while rows are ranked.
NO_ID = 2**63 - 1


def item_terms(items: DataFrame) -> tuple[list, np.ndarray, list[np.ndarray]]:
    """Item ids, the sorted distinct terms of all items, and each item's term numbers."""
    table = items.select("item_id", "text").toArrow()
    terms: dict = {}
    for batch, buf, offs in slices(table.to_batches()):
        words, first = hashed_words(buf, offs, ALPHANUMERIC)
        for item, a, b in zip(batch.column("item_id").to_pylist(), first[:-1], first[1:]):
            terms.setdefault(item, []).append(words[a:b])
    held = [np.unique(np.concatenate(words)) for words in terms.values()]
    vocabulary = np.unique(np.concatenate(held)) if held else np.zeros(0, np.uint64)
    return list(terms), vocabulary, [np.searchsorted(vocabulary, words) for words in held]


def term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, counts): all terms of each document, and how often it holds which of ``vocabulary``."""
    size = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, buf, offs in slices(batches):
            words, first = hashed_words(buf, offs, ALPHANUMERIC)
            at = np.minimum(np.searchsorted(vocabulary, words), size - 1)
            known = vocabulary[at] == words
            row = np.repeat(np.arange(batch.num_rows), np.diff(first))
            pairs, counts = np.unique(row[known] * size + at[known], return_counts=True)
            edges = pa.array(np.searchsorted(pairs, np.arange(batch.num_rows + 1) * size), pa.int32())
            lists = lambda x: pa.ListArray.from_arrays(edges, pa.array(x, pa.int32()))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n": pa.array(np.diff(first)),
                                   "terms": lists(pairs % size), "counts": lists(counts)})

    return docs.select(F.col("doc_id").cast("long"), "text") \
        .mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>").filter("n > 0")


def holding_documents(vectors: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
        held = np.flatnonzero(total)
        yield pa.record_batch({"term": pa.array(held), "n": pa.array(total[held])})

    # At most one row for each term of the block.
    got = vectors.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(size, np.int64)
    out[got["term"].to_numpy(np.int64)] = got["n"].to_numpy(np.int64)
    return out


class Ranker:
    """The best documents of one task for each item of a block."""

    def __init__(self, items: list[np.ndarray], weight: np.ndarray, top: int):
        self.weight, self.top = weight, top
        # Terms of weight 0 add nothing to a score; the heaviest come first.
        self.items = [t[np.argsort(-weight[t], kind="stable")] for t in (t[weight[t] > 0] for t in items)]
        norm = lambda t: math.sqrt(float((weight[t].astype(float) ** 2).sum()))
        self.norm, self.rest = [norm(t) for t in self.items], [norm(t[FOCUS:]) for t in self.items]
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]
        # The least score that still enters an item's results.
        self.least = [1] * len(items)

    def add(self, ids: np.ndarray, start: np.ndarray, terms: np.ndarray, impact: np.ndarray) -> None:
        """Take in vectors; entries start[i] to start[i + 1] are those of vector i."""
        square = np.concatenate([[0.0], np.cumsum(np.where(self.weight[terms] > 0, impact.astype(float) ** 2, 0.0))])
        square = square[start[1:]] - square[start[:-1]]
        order = np.argsort(-square, kind="stable")
        done = np.zeros(len(self.items), bool)
        own = np.zeros(len(self.weight), np.int64)
        for at in range(0, len(order), BUCKET):
            rows = order[at:at + BUCKET]
            size = start[rows + 1] - start[rows]
            entry = ranges(start[rows], size)
            edge = np.concatenate([[0], np.cumsum(size)])
            held, value = terms[entry], impact[entry]
            by_term = np.argsort(held, kind="stable")
            row_of = np.repeat(np.arange(len(rows)), size)[by_term]
            sorted_terms, sorted_value = held[by_term], value[by_term].astype(float)
            for q in np.flatnonzero(~done):
                if self._reach(self.norm[q] * math.sqrt(square[rows[0]])) < self.least[q]:
                    done[q] = True
                    continue
                seen, part = np.zeros(len(rows)), np.zeros(len(rows))
                focus = self.items[q][:FOCUS]
                low, high = np.searchsorted(sorted_terms, focus), np.searchsorted(sorted_terms, focus, side="right")
                for t, a, b in zip(focus, low, high):
                    part[row_of[a:b]] += self.weight[t] * sorted_value[a:b]
                    seen[row_of[a:b]] += sorted_value[a:b] ** 2
                bound = part + self.rest[q] * np.sqrt(np.maximum(square[rows] * (1 + 1e-9) - seen, 0))
                near = np.flatnonzero(self._reach(bound) >= self.least[q])
                if len(near):
                    own[self.items[q]] = self.weight[self.items[q]]
                    inner = ranges(edge[near], size[near])
                    total = np.concatenate([[0], np.cumsum(own[held[inner]] * value[inner])])
                    stop = np.cumsum(size[near])
                    self._keep(q, ids[rows[near]], total[stop] - total[stop - size[near]])
                    own[self.items[q]] = 0

    @staticmethod
    def _reach(bound):
        """A bound with room for the rounding of floating-point sums."""
        return bound * (1 + 1e-9) + 1

    def _keep(self, q: int, ids: np.ndarray, score: np.ndarray) -> None:
        good = score >= self.least[q]
        ids, score = (np.concatenate(x) for x in zip(self.found[q], (ids[good], score[good])))
        best = np.lexsort((ids, -score))[:self.top]
        self.found[q] = ids[best], score[best]
        if len(best) == self.top:
            self.least[q] = max(1, int(score[best[-1]]))


def rank_block(docs: DataFrame, items: DataFrame, top: int) -> DataFrame | None:
    """(item, doc_id, score): each task's best documents for the items of one block; None if they hold no terms."""
    names, vocabulary, terms = item_terms(items)
    if not len(vocabulary):
        return None
    vectors = stored(term_counts(docs, vocabulary), "term_counts")
    total = vectors.agg(F.count("*"), F.sum("n")).first()
    n_docs, n_terms = total[0], total[1] or 1
    held = holding_documents(vectors, len(vocabulary))
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    kind = items.schema["item_id"].dataType.simpleString()

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranker = Ranker(terms, weight, top)
        for batch in batches:
            counts, n = batch.column("counts"), batch.column("n").to_numpy()
            start = np.concatenate([[0], np.cumsum(pc.list_value_length(counts).to_numpy())])
            tf = counts.flatten().to_numpy().astype(np.int64)
            m = 10 + 90 * n * n_docs // n_terms
            ranker.add(pc.fill_null(batch.column("doc_id"), NO_ID).to_numpy(), start, batch.column("terms").flatten().to_numpy(),
                       1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(m, np.diff(start))))
        for name, (ids, score) in zip(names, ranker.found):
            if len(ids):
                yield pa.record_batch({"item_id": pa.array([name] * len(ids), item_type), "doc_id": pa.array(ids), "score": pa.array(score)})

    item_type = items.limit(0).toArrow().schema.field("item_id").type
    return vectors.mapInArrow(rank, f"item_id {kind}, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` best documents of (doc_id, text) for each of (item_id, text)."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // (BLOCK_BYTES // 2)) or 1
    found = [rank_block(docs, items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b), top) for b in range(blocks)]
    found = [f for f in found if f is not None]
    kind = items.schema["item_id"].dataType.simpleString()
    if not found:
        return docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    every = found[0]
    for part in found[1:]:
        every = every.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return every.withColumn("rank", rank).filter(F.col("rank") <= top) \
        .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each item of ``benchmark`` best."""
    return ranked_documents(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
