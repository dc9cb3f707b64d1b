"""Toxicity scores of texts after undoing disguised spellings.

Disguised words (leetspeak, letters spaced out or repeated) are read as the
output of a noisy channel: a lattice holds every letter a character may stand
for, and Viterbi decoding picks the likeliest word under a character model of the
whole corpus, which knows every letter that occurs there.  Both the written and the restored words are scored.

The scorer learns which words and word beginnings mark toxic documents from
labelled rows.  A mark counts if toxic documents hold it more often than chance
explains among as many candidates (likelihood ratio, Bonferroni-corrected).  Its
evidence is the smoothed share of toxic documents among those that contain it,
and a document scores as its strongest mark.  Near copies share one weight: a
hundred copies of one text are no hundred observations.  Texts under three words
count fully, as short remarks are alike by chance.

Null and empty texts score ``EMPTY_SCORE``.  Rows and other columns stay as they
are; a column named like the score is replaced.  Null labels are skipped, and a
doc_id labelled twice counts as toxic if any of its labels says so.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from .tables import corpus_table, stored
from .text import LOWER, U, mix, prefix_hash, slices, span_hash, word_spans

# Labelled rows that the scorer is fitted on, and marks that it keeps, at most.
FIT_ROWS = 20_000
MAX_MARKS = 50_000
THRESHOLD = 0.7
EMPTY_SCORE = 0.0
CHANCE = 0.05
PREFIXES = (4, 5, 6)
# A beginning that clean texts hold now and then may tell by coming up several times.
REPEATS = (1, 2, 4)
# The weight of a labelled text without copies; whole numbers add up alike in any order.
WEIGHT = 1 << 20

LETTER = np.zeros(256, dtype=bool)
LETTER[97:123] = LETTER[128:] = True

# What a character may stand for in a disguised word.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou",
}
GAPS = " .-_*"
SUBSTITUTED, COLLAPSED, DROPPED = -1.0, -0.5, -0.5
# A substitute that stands for itself: a digit of a number, a sign after a word.
LITERAL = -3.0

# Characters in a gram of the character model, and the weight of the next shorter context.
ORDER, SMOOTHING = 5, 2.0
EDGE = " " * (ORDER - 1)
LETTERS = re.compile(r"[^\W\d_]+")

_DISGUISE = np.zeros(256, dtype=bool)
_DISGUISE[[ord(c) for c in STANDS_FOR]] = True
_GAP = np.zeros(256, dtype=bool)
_GAP[[ord(c) for c in GAPS]] = True
_SOLID = np.ones(256, dtype=bool)
_SOLID[[9, 10, 11, 12, 13, 32]] = False


class LetterModel:
    """Probability of a letter after the ``ORDER`` - 1 before it; a space is a word edge.

    Shorter contexts smooth longer ones.  ``grams`` are texts of ORDER characters.
    """

    KNOWN = 1_000_000

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.levels, self.known = [], {}
        chars = np.asarray(grams, f"U{ORDER}").view("U1").reshape(-1, ORDER)
        for k in range(1, ORDER + 1):
            # Each letter of the corpus ends one gram, so shorter grams are the ends of these.
            ends, at = np.unique(np.ascontiguousarray(chars[:, ORDER - k:]).view(f"U{k}").ravel(), return_inverse=True)
            total = np.concatenate([[0.0], np.cumsum(np.bincount(at.ravel(), counts, len(ends)))])
            self.levels.append((ends, total))

    def __getstate__(self) -> dict:
        return {"levels": self.levels, "known": {}}

    def log(self, before: str, letter: str) -> float:
        """Log probability of ``letter`` after the ORDER - 1 characters ``before``."""
        gram = before + letter
        if gram not in self.known:
            if len(self.known) >= self.KNOWN:
                self.known.clear()
            p = 1 / (len(self.levels[0][0]) + 1)
            for k, (ends, total) in enumerate(self.levels, 1):
                context, whole = gram[ORDER - k:-1], gram[ORDER - k:]
                # NumPy's texts end in no null characters, so these bounds hold all grams of a context.
                a, b, c = np.searchsorted(ends, np.array([context, context + chr(0x10FFFF), whole], f"U{k}"))
                if total[a] == total[b]:
                    break  # Nor do longer contexts occur.
                seen = total[c + 1] - total[c] if c < len(ends) and ends[c] == whole else 0.0
                p = (seen + SMOOTHING * p) / (total[b] - total[a] + SMOOTHING)
            self.known[gram] = math.log(p)
        return self.known[gram]


def letter_model(docs: DataFrame) -> LetterModel:
    """The character model of all texts; words are counted first, then their grams."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, buf, offs in slices(batches):
            buf = LOWER[buf]
            start, end, _ = word_spans(buf, offs, LETTER)
            _, at, n = np.unique(span_hash(prefix_hash(buf), start, end), return_index=True, return_counts=True)
            raw = buf.tobytes()
            found = [raw[a:b] for a, b in zip(start[at].tolist(), end[at].tolist())]
            yield pa.record_batch({"word": pa.array(found, pa.binary()), "n": pa.array(n, pa.int64())})

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total: Counter[str] = Counter()
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()):
                for part in LETTERS.findall(word.decode("utf-8", "replace")):
                    padded = EDGE + part + " "
                    for i in range(len(part) + 1):
                        total[padded[i:i + ORDER]] += n
            yield pa.record_batch({"gram": pa.array(list(total), pa.string()), "n": pa.array(list(total.values()), pa.int64())})

    counted = docs.select("text").mapInArrow(words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    got = counted.mapInArrow(grams, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    return LetterModel(got["gram"].to_numpy(f"U{ORDER}"), got["n"].to_numpy(float))


def ending(model: LetterModel, state: str) -> float:
    """Log probability that a word ends after ``state``; between words it is certain."""
    return 0.0 if state == EDGE else model.log(state, " ")


def restore(seen: str, model: LetterModel) -> str:
    """The likeliest plain spelling of a disguised word (Viterbi over its lattice).

    A gap is either left out or ends a word, so spaced-out words come apart again.
    A substitute stands for a letter or for itself, which ends a word too.
    """
    # Best-first, as no step raises a score: unlikely readings are never followed.
    queue, order, done, path = [(0.0, 0, 0, EDGE, ())], 0, set(), ()
    while queue:
        cost, _, i, state, path = heapq.heappop(queue)
        if (i, state) in done:
            continue
        if i > len(seen):
            break
        done.add((i, state))
        if i == len(seen):
            options = [(EDGE, -ending(model, state), path)]
        else:
            ch = seen[i]
            choices = [(ch, 0.0)] if ch.isalpha() else [(x, SUBSTITUTED) for x in STANDS_FOR.get(ch, "")]
            options = [(state[1:] + c, -sub - model.log(state, c), (path, c)) for c, sub in choices]
            if ch in GAPS:
                options.append((state, -DROPPED, path))
            elif i and ch == seen[i - 1] and ch * 3 in seen[max(0, i - 2):i + 3]:
                options.append((state, -COLLAPSED, path))
            if not ch.isalpha():
                options.append((EDGE, -ending(model, state) - (LITERAL if choices else 0.0), (path, " ")))
        for after, more, way in options:
            if (i + 1, after) not in done:
                order += 1
                heapq.heappush(queue, (cost + more, -order, i + 1, after, way))
    out = []
    while path:
        path, c = path
        out.append(c)
    return "".join(reversed(out))


def disguised(buf: np.ndarray, offs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte spans of lower-cased text that look like disguised words.

    These hold a substitute, a letter three times in a row, or three or more
    single letters with one gap between each two.  Stars alone tell no word.
    """
    start, end, first = word_spans(buf, offs, _SOLID)
    if not len(start):
        return start, end
    letter = LETTER[buf]
    mark = np.zeros(len(buf) + 1, np.int64)
    if len(buf) > 3:
        mark[1:-3] |= letter[2:-1] & (buf[2:-1] == buf[1:-2]) & (buf[1:-2] == buf[:-3])
        mark[1:-3] |= letter[:-3] & _GAP[buf[1:-2]] & letter[2:-1] & _GAP[buf[3:]]
    total = np.cumsum(mark)
    odd = total[end - 1] > total[start]
    signs = np.concatenate([[0], np.cumsum(_DISGUISE[buf])])
    telling = np.concatenate([[0], np.cumsum(letter | (_DISGUISE[buf] & (buf != ord("*"))))])
    odd |= (signs[end] > signs[start]) & (telling[end] > telling[start])
    # Bytes that begin a character.
    chars = np.concatenate([[0], np.cumsum((buf & 0xC0) != 0x80)])
    single = (chars[end] - chars[start] == 1) & letter[start]
    # Runs of single letters, one space apart, inside one row.
    linked = single[1:] & single[:-1] & (start[1:] - end[:-1] == 1)
    linked[first[(first > 0) & (first < len(start))] - 1] = False
    edge = np.diff(np.concatenate([[0], linked.astype(np.int8), [0]]))
    a, b = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    a, b = a[b - a >= 2], b[b - a >= 2]
    return np.concatenate([start[odd], start[a]]), np.concatenate([end[odd], end[b]])


class Restorer:
    """Adds the restored words of disguised ones to a slice; decodes each spelling once."""

    KNOWN = 1_000_000

    def __init__(self, model: LetterModel):
        self.model, self.known = model, {}

    def words(self, buf: np.ndarray, offs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The restored words as a byte buffer with the offsets of the slice's rows."""
        start, end = disguised(buf, offs)
        order = np.argsort(start, kind="stable")
        row = np.searchsorted(offs, start[order], side="right") - 1
        raw, out = buf.tobytes(), [[] for _ in range(len(offs) - 1)]
        for r, a, b in zip(row.tolist(), start[order].tolist(), end[order].tolist()):
            seen = raw[a:b]
            if seen not in self.known:
                if len(self.known) >= self.KNOWN:
                    self.known.clear()
                text = seen.decode("utf-8", "replace").strip(".,;:?)[]\"'-_#%&")
                self.known[seen] = restore(text, self.model).encode()
            out[r].append(self.known[seen])
        rows = [b" ".join(x) for x in out]
        ends = np.cumsum([0, *map(len, rows)])
        return np.frombuffer(b"".join(rows), np.uint8), ends


def marks(buf: np.ndarray, offs: np.ndarray, words: bool = True, beginnings: bool = True,
          explained: np.ndarray = np.zeros(0, np.uint64)) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words and of word beginnings, and the row each belongs to.

    A beginning is a mark of its own for each of the ``REPEATS`` that a row reaches.
    Words in ``explained`` (sorted hashes) give no beginnings.
    """
    start, end, first = word_spans(buf, offs, LETTER)
    row = np.repeat(np.arange(len(offs) - 1), np.diff(first))
    prefix = prefix_hash(buf)
    whole = span_hash(prefix, start, end)
    keys, rows = ([whole], [row]) if words else ([], [])
    if beginnings:
        other = ~among(explained, whole)[0]
        start, end, row = start[other], end[other], row[other]
        for n in PREFIXES:
            long = end - start > n
            key, of = mix(span_hash(prefix, start[long], start[long] + n) + U(n)), row[long]
            order = np.lexsort((key, of))
            key, of = key[order], of[order]
            fresh = np.ones(len(key), bool)
            fresh[1:] = (key[1:] != key[:-1]) | (of[1:] != of[:-1])
            at = np.flatnonzero(fresh)
            times = np.diff(np.append(at, len(key)))
            for least in REPEATS:
                often = at[times >= least]
                keys.append(mix(key[often] + U(least)))
                rows.append(of[often])
    return np.concatenate(keys), np.concatenate(rows)


def among(known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``keys`` are in the sorted array ``known``, and where they are."""
    if not len(known):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    where = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return known[where] == keys, where


@dataclass(frozen=True)
class Scorer:
    letters: LetterModel
    keys: np.ndarray
    evidence: np.ndarray
    base: float

    def score(self, restorer: Restorer, buf: np.ndarray, offs: np.ndarray) -> np.ndarray:
        buf = LOWER[buf]
        out = np.where(np.diff(offs) > 0, self.base, EMPTY_SCORE)
        for text, at in ((buf, offs), restorer.words(buf, offs)):
            keys, rows = marks(text, at)
            hit, where = among(self.keys, keys)
            np.maximum.at(out, rows[hit], self.evidence[where[hit]])
        return out


def fit_scorer(docs: DataFrame, labels: DataFrame, max_rows: int = FIT_ROWS) -> Scorer:
    """Learn from at most ``max_rows`` labelled documents, chosen by the hash of doc_id.

    The character model takes in every text of ``docs``.
    """
    truth = labels.filter(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("long").alias("_toxic"))
    few = truth.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = stored(docs.select("doc_id", "text").join(few, "doc_id"), "fit_rows")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, buf, offs in slices(batches):
            start, end, first = word_spans(buf, offs, _SOLID)
            words = span_hash(prefix_hash(buf), start, end)
            three = mix(words[:-2] * U(3) + words[1:-1] * U(5) + words[2:]) if len(words) > 2 else words[:0]
            least = [[int(mix(three[a:b - 2] + U(k)).min() >> U(1)) if b - a > 2 else None for a, b in
                      zip(first[:-1], first[1:])] for k in range(4)]
            yield pa.record_batch([batch.column("text"), batch.column("_toxic"), *(pa.array(x, pa.int64()) for x in least)],
                                  ["text", "_toxic", "s0", "s1", "s2", "s3"])

    # Texts that share a sketch count as copies of each other.
    copies = [F.when(F.col(s).isNull(), 1).otherwise(F.count(F.lit(1)).over(Window.partitionBy(s))) for s in ("s0", "s1", "s2", "s3")]
    weighted = stored(rows.mapInArrow(sketch, "text string, _toxic long, s0 long, s1 long, s2 long, s3 long")
                      .select("text", "_toxic", F.floor(WEIGHT / F.greatest(*copies)).alias("_weight")), "weighted_fit_rows")
    base = weighted.agg(F.try_divide(F.sum(F.col("_toxic") * F.col("_weight")), F.sum("_weight"))).first()[0] or 0.0
    keys, evidence = significant_marks(weighted, base, beginnings=False)
    # Word beginnings are judged by the words that are no marks themselves.
    more = significant_marks(weighted, base, words=False, explained=keys)
    keys, evidence = np.concatenate([keys, more[0]]), np.concatenate([evidence, more[1]])
    order = np.argsort(keys)
    return Scorer(letter_model(docs), keys[order], evidence[order], base / 2)


def significant_marks(rows: DataFrame, base: float, **which) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and evidence of the marks that toxic rows hold beyond chance.

    Each row counts by its ``_weight``; ``which`` goes to ``marks``.
    """
    if not 0 < base < 1:
        return np.zeros(0, np.uint64), np.zeros(0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, buf, offs in slices(batches):
            weight = batch.column("_weight").to_numpy()
            toxic = weight * (batch.column("_toxic").to_numpy() > 0)
            keys, row = marks(LOWER[buf], offs, **which)
            order = np.lexsort((row, keys))
            keys, row = keys[order], row[order]
            once = np.ones(len(keys), bool)
            once[1:] = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])
            key, at = np.unique(keys[once], return_inverse=True)
            total = lambda w: pa.array(np.bincount(at, w[row[once]], len(key)).astype(np.int64))
            yield pa.record_batch({"key": pa.array(key.view(np.int64)), "yes": total(toxic), "n": total(weight)})

    found = stored(rows.mapInArrow(count, "key long, yes long, n long")
                   .groupBy("key").agg((F.sum("yes") / WEIGHT).alias("yes"), (F.sum("n") / WEIGHT).alias("n")), "marks")
    share = F.col("yes") / F.col("n")
    ratio = F.col("yes") * F.log(share / base) + F.when(
        share < 1, (F.col("n") - F.col("yes")) * F.log((1 - share) / (1 - base))).otherwise(0)
    kept = found.filter(share > base).filter(ratio > math.log(max(1, found.count()) / CHANCE)) \
        .select("key", ((F.col("yes") + base) / (F.col("n") + 1)).alias("evidence")) \
        .orderBy(F.desc("evidence"), "key").limit(MAX_MARKS).toPandas()
    keys = kept["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], kept["evidence"].to_numpy(float)[order]


def with_toxicity(docs: DataFrame, scorer: Scorer, column: str = "toxicity") -> DataFrame:
    """``docs`` with the score of each text (0 to 1)."""
    schema = T.StructType([f for f in docs.schema if f.name != column]).add(column, "double")
    arrow = to_arrow_schema(schema)
    held = docs.sparkSession.sparkContext.broadcast(scorer)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(held.value.letters)
        for batch, buf, offs in slices(batches):
            scores = pa.array(held.value.score(restorer, buf, offs))
            yield pa.record_batch([scores if f.name == column else batch.column(f.name).cast(f.type) for f in arrow],
                                  schema=arrow)

    return docs.mapInArrow(score, schema)


def remainder(doc_id: str = "doc_id"):
    """crc32 of the id as text modulo 3; a null id counts as an empty text."""
    return F.coalesce(F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")), F.lit(0)) % 3


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; a third of the labels, told by doc_id, is held out from fitting."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scorer = fit_scorer(docs, corpus_table(spark, data_dir, "labels").filter(remainder() != 1))
    return with_toxicity(docs, scorer, "score").select(
        "doc_id", (remainder() == 1).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
