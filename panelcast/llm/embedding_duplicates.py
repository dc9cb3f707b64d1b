"""Near-duplicate vectors by sorted projection passes.

In each pass a vector gets a code of 63 random hyperplane signs.  Sorted by that
code, similar vectors tend to stand close together, and each is compared with
the next ``WINDOW`` in order.  Verified links of all passes are united into
components.  The number of passes follows from the number of vectors, so that a
pair at the threshold is missed with probability ``MISS`` at every size.

Links are then counted exactly inside each component, in blocks.  Equal vectors
are one node from the start and count as linked with each other.

Vectors are compared only under equal labels and with vectors of their own length.
Null vectors or labels, zero vectors and those with null or non-finite components
link with nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .tables import corpus_table, stored

COSINE = 0.98
WINDOW = 32
MISS = 1e-5
BLOCK = 1024


def passes_for(vectors: int, cosine: float, window: int = WINDOW, miss: float = MISS) -> int:
    """Passes that bring a pair at the threshold into one window but for ``miss``.

    Two vectors stand within a window if they agree on the signs that cut all
    vectors into groups of half a window.
    """
    agree = 1 - math.acos(cosine) / math.pi
    together = agree ** max(1.0, math.log2(max(2, 2 * vectors / window)))
    return max(4, math.ceil(math.log(miss) / math.log(1 - together))) if together < 1 else 4


def planes(turn: int, size: int) -> np.ndarray:
    """63 fixed random directions of one pass."""
    return np.random.default_rng(turn).standard_normal((size, 63))


def unit_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors scaled to length 1 in double precision, short ones filled up with zeros, and how many components each has."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.to_numpy(zero_copy_only=False)
    sizes = np.array([len(r) for r in rows], np.int64)
    x = np.zeros((len(rows), max(int(sizes.max(initial=0)), 1)))
    for size in np.unique(sizes):
        of = np.flatnonzero(sizes == size)
        x[of, :size] = np.stack(rows[of])
    # The largest component goes first, so that no square overflows or vanishes.
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True)), sizes


def vector_components(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding, label)."""
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() \
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))) \
        & F.exists("embedding", lambda x: x != 0)
    key = F.when(usable, F.struct("label", F.xxhash64("embedding"), F.xxhash64(F.reverse("embedding"))))
    rows = stored(vectors.select("vec_id", "label", "embedding", key.alias("same")), "vectors")
    usable_rows = rows.filter("same is not null")
    classes = stored(usable_rows.groupBy("same").agg(F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("copies")), "classes")
    nodes = stored(usable_rows.join(classes, "same").filter("vec_id = id").dropDuplicates(["vec_id", "same"])
                   .select("id", "label", F.size("embedding").alias("size"), "embedding", "copies"), "vector_nodes")

    largest = nodes.groupBy("label").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] or 0
    turns = passes_for(largest, cosine)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, sizes = unit_rows(batch.column("embedding"))
            for turn in range(turns):
                codes = np.zeros(len(x), np.int64)
                for size in np.unique(sizes):
                    of = sizes == size
                    codes[of] = (x[of, :size] @ planes(turn, size) > 0) @ (np.int64(1) << np.arange(62, -1, -1))
                yield pa.record_batch({"turn": pa.array(np.full(len(x), turn), pa.int64()), "code": pa.array(codes),
                                       "id": batch.column("id"), "label": batch.column("label").cast(pa.string()),
                                       "size": batch.column("size"), "embedding": batch.column("embedding")})

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            # The last rows of a batch also meet the first of the next one.
            table = pa.Table.from_batches([batch] if before is None else [before, batch]).combine_chunks()
            n = table.num_rows
            x, sizes = unit_rows(table["embedding"])
            ids, turn = table["id"].to_numpy(), table["turn"].to_numpy()
            label = table["label"].combine_chunks().dictionary_encode().indices.to_numpy()
            a, b = [], []
            for k in range(1, min(WINDOW, n - 1) + 1):
                near = (label[k:] == label[:-k]) & (turn[k:] == turn[:-k]) & (sizes[k:] == sizes[:-k]) \
                    & (np.einsum("ij,ij->i", x[k:], x[:-k]) >= cosine)
                a.append(ids[:-k][near])
                b.append(ids[k:][near])
            if a:
                yield pa.record_batch({"a": np.concatenate(a), "b": np.concatenate(b)})
            before = table.slice(max(0, n - WINDOW)).combine_chunks().to_batches()[0] if n else None

    order = ["turn", "label", "size", "code", F.xxhash64("id", "turn")]
    coded = stored(nodes.mapInArrow(code, "turn long, code long, id long, label string, size int, embedding "
                                    + nodes.schema["embedding"].dataType.simpleString()), "coded")
    links = coded.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(neighbours, "a long, b long").distinct()
    parts = stored(connected_components(links), "components")
    counts = link_counts(nodes.join(parts, "id"), cosine)
    found = stored(classes.join(parts, "id", "left").join(counts, "id", "left")
                   .select("same", F.coalesce("component", "id").alias("component"),
                           (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "linked_classes")
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id", "same").join(found, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def link_counts(members: DataFrame, cosine: float) -> DataFrame:
    """(id, linked): vectors linked with each node, copies counted, from (id, component, embedding, copies).

    A component is cut into blocks; every two of them meet in one group.
    """
    sizes = stored(members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")), "component_sizes")
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    # Small components share groups: one group holds about BLOCK vectors.
    bundles = 1 + sizes.count() // (BLOCK // 4)
    tiles = members.join(sizes, "component").withColumn("own", own).select("*", F.explode(every).alias("other")) \
        .select("id", "component", "copies", "embedding", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                F.when(F.col("blocks") > 1, F.col("component")).otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(bundles))).alias("g"))

    def count(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("component")
        x, _ = unit_rows(table["embedding"])
        part, ids, copies, own = (table[c].to_numpy() for c in ("component", "id", "copies", "own"))
        i, j = table["i"][0].as_py(), table["j"][0].as_py()
        linked = np.zeros(len(ids), np.int64)
        edges = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(part)]])
        for a, b in zip(edges[:-1], edges[1:]):
            near = x[a:b] @ x[a:b].T >= cosine
            np.fill_diagonal(near, False)
            if i != j:
                near &= own[a:b, None] != own[None, a:b]
            linked[a:b] = near @ copies[a:b]
        return pa.table({"id": ids, "linked": linked})

    return tiles.groupBy("g", "i", "j").applyInArrow(count, "id long, linked long").groupBy("id").agg(F.sum("linked").alias("linked"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups among all rows of ``embeddings``."""
    return vector_components(corpus_table(spark, data_dir, "embeddings"))
