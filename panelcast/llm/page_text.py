"""Extract the main text of web pages.

Every page is compared with the page of the same host whose address comes
nearest.  Their text lines are aligned by longest common subsequence: what two
pages share is the site's, and the lines that the other page lacks are the page's
own.  Pages with equal lines count as one, as they say nothing about each other.

Markup then sets the exact bounds.  Menus, headers, footers, sidebars, adverts,
notices, forms and comments are never main text.  If a page marks its articles, or
else its main parts, those that hold lines of its own are taken whole, so a passage
that the other page quotes is not lost, while an article that both pages show goes.
If none holds an own line, as on a copied page, all are taken.  A page without such
marks keeps just its own lines.

Lines are compared by their hashes; the texts themselves are shuffled once.
Addresses are put in order by range, and only the ends of the ranges are carried
over, so a host may hold any share of all pages.  A null or unreadable address has
no neighbours.  A null page has an empty text.  Every row is returned, repeated
ones too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from .language import host_of
from .markup import OPEN, text_blocks
from .tables import corpus_table, stored
from .text import slices

# Memory of one alignment; larger ones are split in two.
TABLE_BITS = 1 << 27
ADDRESS = ["host", "path"]
# The element of lines that are not main text, whatever other pages hold.
OUTSIDE = -1
PARSED = {"host": T.StringType(), "path": T.StringType(), "same": T.BinaryType(), "lines": T.ArrayType(T.LongType()),
          "elements": T.ArrayType(T.IntegerType()), "texts": T.ArrayType(T.StringType())}


def common_lines(a: list, b: list) -> list[int]:
    """The places in ``a`` of a longest common subsequence of both lists."""
    head = 0
    while head < min(len(a), len(b)) and a[head] == b[head]:
        head += 1
    tail = 0
    while tail < min(len(a), len(b)) - head and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    in_a, in_b = set(a[head:len(a) - tail]), set(b[head:len(b) - tail])
    places = [i for i in range(head, len(a) - tail) if a[i] in in_b]
    middle = _aligned([a[i] for i in places], [x for x in b[head:len(b) - tail] if x in in_a])
    return [*range(head), *(places[i] for i in middle), *range(len(a) - tail, len(a))]


def _rows(a: list, b: list) -> Iterator[int]:
    """After each line of ``a``, a number whose bit j is 0 where line j of ``b`` makes the alignment longer."""
    where: dict = {}
    for j, x in enumerate(b):
        where[x] = where.get(x, 0) | 1 << j
    full = (1 << len(b)) - 1
    row = full
    for x in a:
        hit = row & where.get(x, 0)
        row = (row + hit | row - hit) & full
        yield row


def _lengths(a: list, b: list) -> np.ndarray:
    """Length of the alignment of ``a`` with each beginning of ``b``."""
    *_, row = _rows(a, b)
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")[:len(b)]
    return np.concatenate([[0], np.cumsum(1 - bits.astype(np.int64))])


def _aligned(a: list, b: list) -> list[int]:
    if not a or not b:
        return []
    if len(a) > 1 and len(a) * len(b) > TABLE_BITS:
        half = len(a) // 2
        split = int(np.argmax(_lengths(a[:half], b) + _lengths(a[:half - 1:-1], b[::-1])[::-1]))
        return _aligned(a[:half], b[:split]) + [half + i for i in _aligned(a[half:], b[split:])]
    rows = list(_rows(a, b))
    found, i, j = [], len(a), len(b)
    while i and j:
        if rows[i - 1] >> j - 1 & 1:
            j -= 1
            continue
        i -= 1
        if not i or rows[i - 1] >> j - 1 & 1:
            found.append(i)
            j -= 1
    return found[::-1]


def with_page(pages: DataFrame, schema: dict) -> tuple[T.StructType, pa.Schema]:
    """The struct ``page`` of ``pages`` followed by the columns of ``schema``, for Spark and for Arrow."""
    both = T.StructType([pages.schema["page"], *(T.StructField(name, kind) for name, kind in schema.items())])
    return both, to_arrow_schema(both)


def parsed_pages(pages: DataFrame, trust_markup: bool) -> DataFrame:
    """Each row as ``page`` with its address and text lines.

    ``lines`` are hashes of the lines, and ``same`` is equal for pages of a host with
    equal lines; it is null where there is nothing to compare.  ``elements`` has the
    marked element of each line, 0 on pages without marks, and ``texts`` the lines
    that can be main text.
    """
    page = F.struct(*[c for c in pages.columns if c not in ("html", "text")])
    rows = pages.select(page.alias("page"), "url", "html")
    schema, arrow = with_page(rows, PARSED)

    def row(url: str | None, page: str | None) -> tuple:
        blocks = text_blocks(page or "")
        part = max((p for p, *_ in blocks), default=OPEN) if trust_markup else OPEN
        elements = [0 if part == OPEN else element if p == part else OUTSIDE for p, element, _ in blocks]
        digests = [hashlib.blake2b(text.encode(), digest_size=8).digest() for *_, text in blocks]
        host = host_of(url)
        same = hashlib.blake2b(b"".join(digests) + host.encode(), digest_size=16).digest() if host and blocks else None
        return (host, url.split("://", 1)[-1].partition("/")[2] if url else None, same,
                np.frombuffer(b"".join(digests), np.int64), elements,
                ["" if element == OUTSIDE else text for element, (*_, text) in zip(elements, blocks)])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _ in slices(batches, "html"):
            columns = zip(*map(row, batch.column("url").to_pylist(), batch.column("html").to_pylist()))
            yield pa.record_batch([batch.column("page").cast(arrow.field("page").type),
                                   *(pa.array(c, arrow.field(name).type) for name, c in zip(PARSED, columns))], schema=arrow)

    return rows.mapInArrow(parse, schema)


def neighbours(pages: DataFrame) -> DataFrame:
    """(same, other): for each page of (host, path, same) the one of its host with the nearest address."""
    order = [*ADDRESS, "same"]
    placed = stored(pages.select(*order).repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "addresses")
    page = F.struct("path", "same")
    inside = Window.partitionBy("host", "range").orderBy("path", "same")
    ends = placed.groupBy("host", "range").agg(F.min(page).alias("first"), F.max(page).alias("last"))
    across = Window.partitionBy("host").orderBy("range")
    ends = ends.select("host", "range", F.lag("last").over(across).alias("left"), F.lead("first").over(across).alias("right"))
    steps = lambda path: F.split(path, "/")
    # Leading parts of the path that both have.
    shared = lambda other: F.when(other.isNull(), -1).otherwise(F.size(F.filter(
        F.sequence(F.lit(1), F.size(steps("path"))),
        lambda n: F.slice(steps("path"), 1, n) == F.slice(steps(other["path"]), 1, n))))
    return placed.withColumns({"before": F.lag(page).over(inside), "after": F.lead(page).over(inside)}) \
        .join(ends, ["host", "range"]) \
        .withColumns({"before": F.coalesce("before", "left"), "after": F.coalesce("after", "right")}) \
        .select("same", F.when(shared(F.col("before")) >= shared(F.col("after")), F.col("before.same"))
                .otherwise(F.col("after.same")).alias("other")).filter("other is not null")


def own_lines(pages: DataFrame) -> DataFrame:
    """(same, own): the places of the lines of each page of (host, path, lines, same) that its neighbour lacks."""
    distinct = stored(pages.filter("same is not null").groupBy("host", "same")
                      .agg(F.min(F.struct("path", "lines")).alias("page")).select("host", "same", "page.*"), "distinct_pages")
    pairs = neighbours(distinct)
    other = distinct.select(F.col("same").alias("other"), F.col("lines").alias("other_lines"))

    def difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = []
            for a, b in zip(batch.column("lines").to_pylist(), batch.column("other_lines").to_pylist()):
                gone = set(common_lines(a, b))
                own.append([i for i in range(len(a)) if i not in gone])
            yield pa.record_batch({"same": batch.column("same"), "own": pa.array(own, pa.list_(pa.int32()))})

    return distinct.join(pairs, "same").join(other, "other").select("same", "lines", "other_lines") \
        .mapInArrow(difference, "same binary, own array<int>")


def main_lines(elements: list[int], texts: list[str], own: list[int] | None) -> list[str]:
    """The main text of a page from its own lines and the marked elements they lie in."""
    if own is not None and 0 in elements:
        return [texts[i] for i in own]
    found = {elements[i] for i in own or ()} - {OUTSIDE}
    return [text for element, text in zip(elements, texts) if element != OUTSIDE and (not found or element in found)]


def main_text(pages: DataFrame, trust_markup: bool = True) -> DataFrame:
    """``pages`` with ``text`` in place of ``html``; other columns stay.

    Without ``trust_markup`` the marks of articles and main parts are ignored.
    """
    parsed = parsed_pages(pages, trust_markup)
    own = stored(own_lines(parsed.select("host", "path", "same", "lines")), "own_lines")
    schema, arrow = with_page(parsed, {"text": T.StringType()})

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("elements", "texts", "own"))
            texts = ["\n".join(main_lines(*row)) for row in zip(*columns)]
            yield pa.record_batch([batch.column("page").cast(arrow.field("page").type), pa.array(texts, pa.string())], schema=arrow)

    # The few places of own lines are looked up, so the pages' texts need no sorting.
    return parsed.select("same", "page", "elements", "texts").join(own.hint("shuffle_hash"), "same", "left") \
        .select("page", "elements", "texts", "own").mapInArrow(choose, schema).select("page.*", "text")


def web_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page in ``pages``."""
    return main_text(corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")) \
        .select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
