"""Divide rows into shards by best-fit-decreasing bin packing of whole groups.

Rows with equal texts form a group that stays in one shard.  Groups enter in
order of falling size, each into the fullest shard that still has room (the
shards' free space is kept in sorted order).  The capacity is the smallest one
with which the groups fit the wanted number of shards, so shards end up near
equal in bytes.

What one process packs does not grow with the data.  A group of at least
1/``GRAIN`` of a shard is an item of its own, and there are at most
``GRAIN`` x shards of those.  Smaller groups are bundled by the hash of their
text into a fixed number of bundles.  A group larger than a ``GRAIN``-th part is
split by row hash where it would not fit a shard: such a group may hold a third
of all rows and cannot stay whole in one of forty equal shards.

A null text has no bytes and forms a group with the other nulls, apart from
empty texts.  An empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import corpus_table, stored

SHARDS = 40
ROW_OVERHEAD = 16
GRAIN = 64
CELL_ROWS = 100_000


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each size; bins are opened as needed and never exceed ``capacity``
    (a size above it gets a bin of its own)."""
    free: list[tuple[int, int]] = []
    bins, where = 0, [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        k = bisect_left(free, (sizes[i], -1))
        if k < len(free):
            room, b = free.pop(k)
        else:
            room, b, bins = max(capacity, sizes[i]), bins, bins + 1
        where[i] = b
        insort(free, (room - sizes[i], b))
    return where


def fit_into(sizes: list[int], shards: int) -> list[int]:
    """Best-fit-decreasing with the smallest capacity that needs at most ``shards`` bins."""
    low, high = -(-sum(sizes) // shards), sum(sizes)
    best = [0] * len(sizes)
    while low <= high:
        mid = (low + high) // 2
        where = best_fit_decreasing(sizes, mid)
        if max(where, default=0) < shards:
            best, high = where, mid - 1
        else:
            low = mid + 1
    return best


def shard_by_bytes(rows: DataFrame, group: str = "group", size: str = "size", shards: int = SHARDS,
                   spread: str = "spread") -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 in each shard) to ``rows``.

    ``group`` and ``spread`` are 64-bit hashes of what stays together and of
    the row; ``size`` is the row's bytes.  The rows are read twice: pass a
    stored table.
    """
    spark = rows.sparkSession
    groups = rows.groupBy(group).agg(F.sum(size).alias("_bytes"))
    total = rows.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    part = max(1, total // (shards * GRAIN))
    bundles = shards * GRAIN
    # Groups of a part and more: at most shards * GRAIN rows. Each is cut into
    # pieces of at most a quarter shard, only where it exceeds one.
    large = groups.filter(F.col("_bytes") >= part)
    pieces = F.when(F.col("_bytes") > part * GRAIN, F.ceil(F.col("_bytes") / (part * GRAIN // 4 or 1))).otherwise(1)
    large = stored(large.select(group, pieces.cast("int").alias("_pieces")), "large_groups")
    marked = rows.join(large, group, "left").withColumn(
        "_item", F.when(F.col("_pieces").isNull(), F.concat(F.lit("b"), F.pmod(F.col(group), F.lit(bundles))))
        .otherwise(F.concat(F.lit("g"), F.col(group), F.lit("/"), F.pmod(F.col(spread), F.col("_pieces"))))).drop("_pieces")
    items = marked.groupBy("_item").agg(F.sum(size).alias("_bytes")).orderBy("_item").collect()
    where = fit_into([r["_bytes"] for r in items], shards)
    # At most 2 * shards * GRAIN items and the pieces of the largest groups.
    table = spark.createDataFrame([(r["_item"], w) for r, w in zip(items, where)], "_item string, shard int")
    dealt = marked.join(F.broadcast(table), "_item").drop("_item")
    return with_slots(dealt, spread)


def with_slots(rows: DataFrame, spread: str = "spread") -> DataFrame:
    """Number the rows of each shard from 0, in cells that a task can hold."""
    rows = stored(rows, "dealt_rows")
    cells = max(1, rows.count() // CELL_ROWS) * 8
    rows = rows.withColumn("_cell", F.pmod(F.xxhash64(spread, F.lit(1)), F.lit(cells)))
    before = F.sum("_n").over(Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1))
    starts = rows.groupBy("shard", "_cell").agg(F.count("*").alias("_n")) \
        .select("shard", "_cell", F.coalesce(before, F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy(spread))
    return rows.withColumn("_rank", rank).join(starts, ["shard", "_cell"]) \
        .withColumn("slot", F.col("_before") + F.col("_rank") - 1).drop("_cell", "_rank", "_before")


def document_shards(spark: SparkSession, data_dir: str, shards: int = SHARDS) -> DataFrame:
    """Shard of every document; copies of a text share one, bytes are near equal."""
    text = F.encode("text", "UTF-8")
    rows = stored(corpus_table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD).cast("long").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0).cast("long")).alias("text_crc32"),
        F.xxhash64(F.col("text").isNull(), "text").alias("group"),
        F.xxhash64("doc_id", F.monotonically_increasing_id()).alias("spread")), "sized_rows")
    return shard_by_bytes(rows, shards=shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
