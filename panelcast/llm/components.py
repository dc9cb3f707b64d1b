"""Connected components of a link table by alternating stars (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); a component is named by its least id.

    Each round points all neighbours of a node at the least of them.  Every
    table is stored, so joins on a node with very many neighbours can be split.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .filter("u <> v").distinct(), "edges")
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = stored(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "least")
        large = stored(both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .distinct(), "large_star")
        least = stored(large.groupBy("u").agg(F.min("v").alias("m")), "least")
        pointed = large.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(pointed.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "small_star")
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")) \
        .unionByName(edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node either points to one other or is pointed to: then no links are left to follow."""
    ends = edges.select(F.inline(F.array(F.struct(F.col("u").alias("id"), F.lit(1).alias("out"), F.lit(0).alias("into")),
                                         F.struct(F.col("v").alias("id"), F.lit(0).alias("out"), F.lit(1).alias("into")))))
    open_nodes = ends.groupBy("id").agg(F.sum("out").alias("out"), F.max("into").alias("into")).filter("out + into > 1 and out > 0")
    return open_nodes.agg(F.count("*")).first()[0] == 0
