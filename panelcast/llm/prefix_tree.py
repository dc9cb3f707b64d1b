"""The tree of shared beginnings of conversations, with totals over every subtree.

Conversations that start with the same turns share a node for each of them, as
they share the work of a cache that keeps prefixes.  A node is named by the
smallest conversation that passes it and its depth; the root has depth 0.

Subtree totals come from centroid decomposition.  A component of the forest of
parent edges is split at its centroid, the total of the centroid's side is added
to every node from the centroid to the component's top, and the parts are split
in turn: each node is visited a logarithmic number of times, however deep the
tree is.  Nodes that the same conversations pass stand in a line and are taken
as one.  Subtrees of at most ``MEMBERS`` conversations, or the square root of all
turns if that is more, are decomposed in parallel; what lies above them is small
and follows on its own with the subtrees' totals.

Null roles and texts count as empty.  Turns go by (turn, role, text), a null turn
first; repeated rows are turns of their own.  Rows without a conv_id belong to
nothing and are left out.  An empty table gives no nodes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

MEMBERS = 1000
KEY = ["a", "b"]
NO_ENDS = hashlib.sha256(b"").hexdigest()


def subtree_totals(parent: list[int], values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over the subtree of each node of a forest; ``parent`` is -1 at a top."""
    n = len(parent)
    children: list[list[int]] = [[] for _ in range(n)]
    for v, p in enumerate(parent):
        if p >= 0:
            children[p].append(v)
    own = [tuple(row) for row in values.tolist()]
    total = [[0] * values.shape[1] for _ in range(n)]
    cut = [p < 0 for p in parent]
    size, below = [0] * n, [()] * n
    tops = [v for v in range(n) if parent[v] < 0]
    while tops:
        top = tops.pop()
        order = [top]
        for v in order:
            order += [u for u in children[v] if not cut[u]]
        for v in reversed(order):
            inner = [u for u in children[v] if not cut[u]]
            size[v] = 1 + sum(size[u] for u in inner)
            below[v] = tuple(map(sum, zip(own[v], *(below[u] for u in inner))))
        centroid = next(v for v in reversed(order) if 2 * size[v] >= size[top])
        v = centroid
        while True:
            total[v] = [x + y for x, y in zip(total[v], below[centroid])]
            if v == top:
                break
            v = parent[v]
        if centroid != top:
            cut[centroid] = True
            tops.append(top)
        for u in children[centroid]:
            if not cut[u]:
                cut[u] = True
                tops.append(u)
    return np.array(total, np.int64).reshape(n, values.shape[1])


def prefix_rows(turns: DataFrame) -> DataFrame:
    """One row for each turn, keyed by a 128-bit hash of all turns up to it (a, b) and up to the one before."""
    empty = lambda c: F.coalesce(c, F.lit("")).alias(c)
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = turns.filter("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", empty("role"), empty("text")) \
        .withColumns({"depth": F.row_number().over(in_order), "last": F.lead("conv_id").over(in_order).isNull()})
    # Every turn's hash holds its place, so the exclusive or stands for the sequence.
    own = {k: F.xxhash64(F.lit(k), "depth", "role", "text") for k in KEY}
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumns({f"own_{k}": h for k, h in own.items()}) \
        .withColumns({k: F.bit_xor(f"own_{k}").over(so_far) for k in KEY}) \
        .select("conv_id", "depth", "last", F.char_length("text").cast("long").alias("size"), *KEY,
                *[F.col(k).bitwiseXOR(F.col(f"own_{k}")).alias(f"up_{k}") for k in KEY])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the tree of (conv_id, turn, role, text).

    ``conversations`` (conv_id) names those that may have no turns; they pass the
    root alone.  Columns: conv_id, depth, parent_conv_id, n_convs (conversations
    that pass the node), n_children, n_leaves (childless nodes of the subtree),
    saved_tokens (characters that the subtree's nodes spare by being shared) and
    ends_sha256 (hash of the comma-joined conversations that end here, ascending).
    """
    rows = stored(prefix_rows(turns), "prefix_rows")
    first = rows.filter("depth = 1").select("conv_id", F.lit(False).alias("last"))
    if conversations is not None:
        ids = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        first = first.unionByName(ids.join(first, "conv_id", "left_anti").withColumn("last", F.lit(True)))
    none = F.lit(None).cast("long")
    root = first.select("conv_id", F.lit(0).alias("depth"), "last", F.lit(0).cast("long").alias("size"),
                        *[F.lit(0).cast("long").alias(k) for k in KEY], *[none.alias(f"up_{k}") for k in KEY])
    paths = rows.unionByName(root)
    nodes = stored(paths.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count("*").alias("n_convs"),
        F.max("size").alias("size"), *[F.max(f"up_{k}").alias(f"up_{k}") for k in KEY]), "prefix_nodes")

    up = [F.col(f"up_{k}") for k in KEY]
    children = nodes.filter("depth > 0").groupBy(*[c.alias(k) for c, k in zip(up, KEY)]).agg(F.count("*").alias("n_children"))
    parents = nodes.select(*[F.col(k).alias(f"up_{k}") for k in KEY], F.col("conv_id").alias("parent_conv_id"),
                           F.col("n_convs").alias("parent_n"))
    tree = stored(nodes.join(children, KEY, "left").join(parents, [f"up_{k}" for k in KEY], "left").select(
        *KEY, "conv_id", "depth", "parent_conv_id", "parent_n", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved")), "prefix_tree")

    line = ["conv_id", "n_convs"]
    above = Window.partitionBy(*line).orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    rest = lambda total, own: F.col(total) - F.coalesce(F.sum(own).over(above), F.lit(0))
    return tree.join(line_totals(tree, paths), line).join(end_digests(paths), KEY, "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
        rest("all_leaves", "leaves").alias("n_leaves"), rest("all_saved", "saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))


def line_totals(tree: DataFrame, paths: DataFrame) -> DataFrame:
    """(conv_id, n_convs, all_leaves, all_saved): totals below the top of each line of nodes with equal members."""
    lines = stored(tree.groupBy("conv_id", "n_convs").agg(
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"),
        F.min_by(F.struct("parent_conv_id", "parent_n"), "depth").alias("parent")).select("*", "parent.*").drop("parent"), "lines")
    limit = max(MEMBERS, math.isqrt(paths.count()))
    # The first node of each conversation that few enough pass is the top of its subtree.
    wide = tree.filter(F.col("n_convs") > limit).select(*KEY)
    tops = paths.join(wide, KEY, "left_anti").groupBy("conv_id").agg(F.min_by(F.xxhash64(*KEY), "depth").alias("subtree"))
    groups = 1 + lines.count() // limit
    low = lines.filter(F.col("n_convs") <= limit).join(tops, "conv_id") \
        .withColumn("group", F.pmod("subtree", F.lit(groups)))
    kind = "conv_id long, n_convs long, parent_conv_id long, parent_n long, all_leaves long, all_saved long"
    done = stored(low.groupBy("group").applyInArrow(decompose, kind), "subtree_totals")
    # Every node above has more than ``limit`` members, so there are fewer than turns / limit.
    added = done.filter(F.col("parent_n") > limit).groupBy("parent_conv_id", "parent_n") \
        .agg(F.sum("all_leaves").alias("more_leaves"), F.sum("all_saved").alias("more_saved")) \
        .withColumnsRenamed({"parent_conv_id": "conv_id", "parent_n": "n_convs"})
    plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    high = lines.filter(F.col("n_convs") > limit).join(added, ["conv_id", "n_convs"], "left") \
        .select("conv_id", "n_convs", "parent_conv_id", "parent_n", plus("leaves", "more_leaves"), plus("saved", "more_saved"))
    return done.unionByName(high.groupBy().applyInArrow(decompose, kind)).drop("parent_conv_id", "parent_n")


def decompose(lines: pa.Table) -> pa.Table:
    """Subtree totals of the lines of whole components."""
    column = lambda c: lines[c].to_pylist()
    at = {key: i for i, key in enumerate(zip(column("conv_id"), column("n_convs")))}
    parent = [at.get(key, -1) for key in zip(column("parent_conv_id"), column("parent_n"))]
    total = subtree_totals(parent, np.stack([lines["leaves"].to_numpy(), lines["saved"].to_numpy()], axis=1))
    return lines.select(["conv_id", "n_convs", "parent_conv_id", "parent_n"]) \
        .append_column("all_leaves", pa.array(total[:, 0])).append_column("all_saved", pa.array(total[:, 1]))


def end_digests(paths: DataFrame) -> DataFrame:
    """(a, b, ends_sha256) of every node at which a conversation ends."""
    # A part holds conversations of 65,536 neighbouring numbers; the hash runs on from part to part.
    parts = paths.filter("last").groupBy(*KEY, F.shiftright("conv_id", 16).alias("part")) \
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, running = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in (*KEY, "ids"))):
                if (a, b) == key:
                    running.update(b"," + ids.encode())
                    continue
                if key:
                    done.append((*key, running.hexdigest()))
                key, running = (a, b), hashlib.sha256(ids.encode())
            yield rows_of(done)
        yield rows_of([(*key, running.hexdigest())] if key else [])

    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    rows_of = lambda rows: pa.record_batch([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)
    return parts.repartition(*KEY).sortWithinPartitions(*KEY, "part").select(*KEY, "ids") \
        .mapInArrow(digest, "a long, b long, ends_sha256 string")
