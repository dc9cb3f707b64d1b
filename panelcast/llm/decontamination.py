"""Find and remove benchmark passages with a suffix automaton of the test items.

The items, as word ids, form one generalised suffix automaton: it reads a
document word by word and always knows the longest stretch of text up to here
that some item contains.  A stretch of ``window`` words, or a whole shorter
item, is a hit.  Words outside the items' vocabulary reset the automaton, so
only runs of known words are walked.

Items are taken in blocks of at most ``BLOCK_BYTES`` of text, so what is sent to
the workers has a fixed bound; more blocks mean more passes.  Null or wordless
texts have no words and no windows.  Repeated items count once per item_id (the
empty string for a null one), and repeated documents are each reported.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from .tables import corpus_table, stored
from .text import ALPHANUMERIC, LOWER, hashed_words, prefix_hash, slices, span_hash, word_spans

WINDOW = 10
BLOCK_BYTES = 16 << 20


class ItemAutomaton:
    """Generalised suffix automaton over word ids with the items of every window."""

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int):
        self.window = window
        words = [w for _, w in items]
        self.vocabulary = np.unique(np.concatenate(words)) if words else np.zeros(0, np.uint64)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(item, np.searchsorted(self.vocabulary, w).tolist()) for item, w in items if len(w)]
        for _, ids in coded:
            last = 0
            for c in ids:
                last = self._extend(last, c)
        # Items by the state that holds their windows; a state holds one string of each length.
        self.windows: dict[int, set[str]] = defaultdict(set)
        self.short: dict[int, dict[int, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, ids in coded:
            state = 0
            for i, c in enumerate(ids):
                state = self.next[state][c]
                if i + 1 >= window:
                    state = self._holding(state, window)
                    self.windows[state].add(item)
            if len(ids) < window:
                self.short[self._holding(state, len(ids))][len(ids)].add(item)
        self.shortest = min([min(len(ids), window) for _, ids in coded], default=window)
        self.windows, self.short = dict(self.windows), {k: dict(v) for k, v in self.short.items()}

    def _holding(self, state: int, length: int) -> int:
        """The suffix state that holds the string of ``length``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _new(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, p: int, c: int) -> int:
        """The state of the string ``p`` + ``c`` alone; longer strings move to a copy's child."""
        q = self.next[p][c]
        if self.length[q] == self.length[p] + 1:
            return q
        copy = self._new(self.length[p] + 1, self.link[q], dict(self.next[q]))
        self.link[q] = copy
        while p >= 0 and self.next[p].get(c) == q:
            self.next[p][c] = copy
            p = self.link[p]
        return copy

    def _extend(self, last: int, c: int) -> int:
        if c in self.next[last]:
            return self._split(last, c)
        new = self._new(self.length[last] + 1, 0, {})
        p = last
        while p >= 0 and c not in self.next[p]:
            self.next[p][c] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._split(p, c)
        return new

    def hits(self, ids: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word spans of ``ids`` that lie in windows, and the items of those windows."""
        spans, items, state, matched = [], set(), 0, 0
        for i, c in enumerate(ids):
            while state and c not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if c in self.next[state]:
                state, matched = self.next[state][c], matched + 1
            if matched >= self.window:
                state = self._holding(state, self.window)
                matched = min(matched, self.length[state])
                items |= self.windows.get(state, set())
                spans.append((i + 1 - self.window, i + 1))
            up = state if self.short else 0
            while up:
                for n, found in self.short.get(up, {}).items():
                    if n <= matched:
                        items |= found
                        spans.append((i + 1 - n, i + 1))
                up = self.link[up]
        return spans, items

    def search(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Which words are hit, and the items found in each row that has any."""
        hit = np.zeros(len(words) + 1, np.int64)
        found: dict[int, set[str]] = {}
        if not len(self.vocabulary) or not len(words):
            return hit[:-1] > 0, found
        ids = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        edge = np.zeros(len(words) + 2, np.int8)
        known = self.vocabulary[ids] == words
        edge[1:-1] = known
        change = np.diff(edge) != 0
        inner = first[(first > 0) & (first < len(words))]
        start = np.union1d(np.flatnonzero(change), inner)
        end = np.append(start[1:], len(words))
        keep = (end - start >= self.shortest) & known[np.minimum(start, len(words) - 1)]
        start, end = start[keep], end[keep]
        rows = np.searchsorted(first, start, side="right") - 1
        for row, a, b in zip(rows.tolist(), start.tolist(), end.tolist()):
            spans, items = self.hits(ids[a:b].tolist())
            for s, e in spans:
                hit[a + s] += 1
                hit[a + e] -= 1
            if items:
                found.setdefault(row, set()).update(items)
        return np.cumsum(hit)[:-1] > 0, found


def item_automata(benchmark: DataFrame, window: int = WINDOW) -> Iterator[ItemAutomaton]:
    """One automaton for each block of items."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // (BLOCK_BYTES // 2)) or 1
    for b in range(blocks):
        part = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b) \
            .select(F.col("item_id").cast("string").alias("item_id"), "text").toArrow()
        items = []
        for batch, buf, offs in slices(part.to_batches()):
            words, first = hashed_words(buf, offs, ALPHANUMERIC)
            items += [("" if i is None else str(i), words[a:z]) for i, a, z in
                      zip(batch.column("item_id").to_pylist(), first[:-1], first[1:])]
        yield ItemAutomaton(items, window)


# What a search adds to a document: hit words as [start, end) byte spans of the text.
FOUND = {"n_words": T.LongType(), "n_hit": T.LongType(), "item_ids": T.ArrayType(T.StringType()),
         "hit_start": T.ArrayType(T.LongType()), "hit_end": T.ArrayType(T.LongType())}


def find_items(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with the columns of ``FOUND``; columns of those names are replaced."""
    docs = docs.drop(*FOUND)
    return _search(docs, benchmark, window).select(*_columns(docs), *FOUND)


def _columns(docs: DataFrame) -> list:
    """The columns of ``docs`` in what a search returns."""
    return [F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns]


def _search(docs: DataFrame, benchmark: DataFrame, window: int, max_coverage: float | None = None) -> DataFrame:
    """(doc, text) and the columns of ``FOUND``; given ``max_coverage``, no more than the text that is left."""
    spark = docs.sparkSession
    docs = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("doc"), "text")
    automata = [spark.sparkContext.broadcast(a) for a in item_automata(benchmark, window)]
    for automaton in automata[:-1]:
        # Later blocks add to what earlier ones found, on a stored table.
        docs = stored(search_pass(docs, automaton), "searched")
    return search_pass(docs, automata[-1], max_coverage)


def search_pass(docs: DataFrame, automaton, max_coverage: float | None = None) -> DataFrame:
    """Search (doc, text) for one block of items, on top of what earlier passes found."""
    schema = T.StructType([docs.schema["doc"], docs.schema["text"]])
    for name, kind in FOUND.items() if max_coverage is None else ():
        schema = schema.add(name, kind)
    arrow = to_arrow_schema(schema)
    again = "item_ids" in docs.columns

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, buf, offs in slices(batches):
            start, end, first = word_spans(buf, offs, ALPHANUMERIC)
            hit, found = automaton.value.search(span_hash(prefix_hash(LOWER[buf]), start, end), first)
            items = [sorted(found.get(r, ())) for r in range(batch.num_rows)]
            if again:
                for r, (old, a, b) in enumerate(zip(*(batch.column(c).to_pylist() for c in
                                                      ("item_ids", "hit_start", "hit_end")))):
                    items[r] = sorted({*items[r], *old})
                    for x, y in zip(a, b):
                        span = slice(*np.searchsorted(start, [x + offs[r], y + offs[r]]))
                        hit[span] = True
            words = np.flatnonzero(hit)
            at = np.searchsorted(words, first)
            doc, text = batch.column("doc").cast(arrow.field("doc").type), batch.column("text")
            if max_coverage is not None:
                texts = text.to_pylist()
                for r in np.flatnonzero(np.diff(at)):
                    own = words[at[r]:at[r + 1]]
                    texts[r] = without_spans(texts[r], (start[own] - offs[r]).tolist(), (end[own] - offs[r]).tolist())
                kept = pa.array(np.diff(at) <= max_coverage * np.diff(first))
                yield pa.record_batch([doc, pa.array(texts, arrow.field("text").type)], schema=arrow).filter(kept)
                continue
            base = np.repeat(offs[:-1], np.diff(at))
            spans = lambda x: pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(x[words] - base, pa.int64()))
            yield pa.record_batch([doc, text.cast(arrow.field("text").type), pa.array(np.diff(first)), pa.array(np.diff(at)),
                                   pa.array(items, pa.list_(pa.string())), spans(start).cast(arrow.field("hit_start").type),
                                   spans(end).cast(arrow.field("hit_end").type)], schema=arrow)

    return docs.mapInArrow(search, schema)


def remove_items(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                 max_coverage: float = 0.5) -> DataFrame:
    """Cut benchmark passages out of the texts.

    A passage goes from its first hit word to its last with the separators
    between.  Documents of which more than ``max_coverage`` of the words are hit
    are dropped.  All other rows and columns stay as they are.
    """
    return _search(docs, benchmark, window, max_coverage).select(*_columns(docs))


def without_spans(text: str, starts: list[int], ends: list[int]) -> str:
    """Remove runs of hit words; words next to each other belong to one run."""
    raw = text.encode()
    kept, at = [], 0
    for i, (a, b) in enumerate(zip(starts, ends)):
        joined = i and not ALPHANUMERIC[np.frombuffer(raw[ends[i - 1]:a], np.uint8)].any()
        if not joined:
            kept.append(raw[at:a])
        at = b
    return b"".join([*kept, raw[at:]]).decode("utf-8", "replace")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in windows of benchmark items, and of which."""
    found = find_items(corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
                       corpus_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
