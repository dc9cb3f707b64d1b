"""Delete runs of lines that stand in an earlier document, or earlier in the same one.

A window starts at every line and ends as soon as it holds ``MIN_LINES`` lines
with text or ``MIN_WORDS`` words, so equal runs give equal windows.  Winnowing
(Schleimer et al., 2003) marks the least line hash of each window; two equal
windows always share their mark.  Windows whose mark occurs once in the corpus
are dropped there.  The positions of the others are joined by content.  A match
extends both ways as far as the two places agree: backwards and forwards by the
neighbouring windows, and over the last lines, too few for a window of their
own, by longer runs that are joined like windows.  A line goes if a run over it
has an earlier place in (doc_id, line) order.

Lines are compared without surrounding white space.  Blank lines go only inside
a deleted run.  Null texts stay null.  Rows equal in doc_id and text count as
one document and are treated alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from .tables import corpus_table, free_name, stored
from .text import mix, prefix_hash, slices, span_hash, word_spans

MIN_LINES = 3
MIN_WORDS = 50

_SOLID = np.ones(256, dtype=bool)
_SOLID[[9, 10, 11, 12, 13, 32]] = False
_LINE = np.ones(256, dtype=bool)
_LINE[10] = False


def line_windows(buf: np.ndarray, offs: np.ndarray, min_lines: int = MIN_LINES,
                 min_words: int = MIN_WORDS) -> dict[str, np.ndarray]:
    """All windows of a slice: row, first line, lines covered, mark and content hash.

    A window comes again with each following line that the next window does not
    end at or before, so that a match can end there.  Line numbers count every line of the row, blank ones included.
    """
    start, end, first_word = word_spans(buf, offs, _SOLID)
    breaks = np.concatenate([[0], np.cumsum(buf == 10)])
    row = np.repeat(np.arange(len(offs) - 1), np.diff(first_word))
    number = breaks[start] - breaks[offs[row]]
    # Lines with text: the first and last word of each.
    fresh = np.ones(len(start), bool)
    fresh[1:] = (number[1:] != number[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(start)) - 1
    if not len(first):
        return {c: np.zeros(0, np.int64) for c in ("row", "line", "lines", "mark", "key")}
    text = span_hash(prefix_hash(buf), start[first], end[last])
    row, number = row[first], number[first]
    n = len(first)
    i = np.arange(n)
    # Words up to and including each line; a window needs min_words of them.
    words = last + 1
    stop = np.minimum(i + min_lines - 1, np.searchsorted(words, first + min_words))
    whole = (stop < n) & (row[np.minimum(stop, n - 1)] == row)
    following = np.append(stop[1:], n)[whole]
    i, stop = i[whole], stop[whole]
    key, mark = np.zeros(len(i), np.uint64), np.full(len(i), 2**64 - 1, np.uint64)
    for k in range(min_lines):
        inside = i + k <= stop
        line = text[np.minimum(i + k, n - 1)]
        key = np.where(inside, mix(key + line), key)
        mark = np.where(inside, np.minimum(mark, line), mark)
    found = [(i, stop, mark, key)]
    while len(i):
        stop = stop + 1
        longer = (stop < np.minimum(following, n)) & (row[np.minimum(stop, n - 1)] == row[i])
        i, stop, mark, key, following = (x[longer] for x in (i, stop, mark, key, following))
        key = mix(key + text[stop])
        found.append((i, stop, mark, key))
    i, stop, mark, key = map(np.concatenate, zip(*found))
    return {"row": row[i], "line": number[i], "lines": number[stop] - number[i] + 1,
            "mark": mark.view(np.int64), "key": key.view(np.int64)}


def remove_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS,
                          counts: bool = False) -> DataFrame:
    """``docs`` with repeated runs cut out of ``text``; every row stays.

    ``counts`` adds n_lines (lines of the text) and n_removed, replacing columns
    of those names.
    """
    same = F.xxhash64("doc_id", "text")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, buf, offs in slices(batches):
            w = line_windows(buf, offs, min_lines, min_words)
            at = pa.array(w.pop("row"))
            yield pa.record_batch({"doc": batch.column("doc").take(at), "doc_id": batch.column("doc_id").take(at),
                                   **{c: pa.array(x) for c, x in w.items()}})

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = stored(docs.select(same.alias("doc"), "doc_id", "text").mapInArrow(
        windows, f"doc long, doc_id {kind}, line long, lines long, mark long, key long"), "line_windows")
    # A mark seen in one window only, or in windows of one place, needs no join.
    shared = found.groupBy("mark").agg(F.count("*").alias("n")).filter("n > 1").select("mark")
    place = F.struct("doc_id", "doc", "line")
    places = stored(found.join(shared, "mark", "left_semi").select("key", "doc_id", "doc", "line", "lines"), "marked_windows")
    earliest = stored(places.groupBy("key").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                      .filter("n > 1").select("key", "first"), "first_places")
    later = places.join(earliest, "key").filter(F.col("first") < place)
    key_name, runs_name = free_name(docs, "_doc"), free_name(docs, "_runs")
    runs = later.groupBy(F.col("doc").alias(key_name)).agg(F.collect_set(F.struct("line", "lines")).alias(runs_name))

    schema = T.StructType([f for f in docs.schema if not (counts and f.name in ("n_lines", "n_removed"))])
    if counts:
        schema = schema.add("n_lines", "long").add("n_removed", "long")
    arrow = to_arrow_schema(schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, removed = batch.column("text").to_pylist(), [], []
            for r, runs in enumerate(batch.column(runs_name).to_pylist()):
                lines = (texts[r] or "").split("\n") if counts or runs else []
                gone = {i for run in runs or () for i in range(run["line"], run["line"] + run["lines"])}
                if gone:
                    texts[r] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
                totals.append(len(lines) if texts[r] is not None else 0)
                removed.append(len(gone))
            new = {"text": texts} | ({"n_lines": totals, "n_removed": removed} if counts else {})
            yield pa.record_batch([pa.array(new[f.name], f.type) if f.name in new else batch.column(f.name).cast(f.type)
                                   for f in arrow], schema=arrow)

    return docs.withColumn(key_name, same).join(runs, key_name, "left").drop(key_name).mapInArrow(cut, schema)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its repeated runs of lines removed."""
    return remove_repeated_lines(corpus_table(spark, data_dir, "documents").select("doc_id", "text"), counts=True)
