"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carerisk.llm.staging import staged


def _with_least(pairs: DataFrame) -> DataFrame:
    """(u, v) pairs with the smallest of u and its partners."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return pairs.join(least, "u")


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    star = _with_least(down)
    moved = star.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(star.select("u", F.col("m").alias("v")))
    return moved.where("u <> v").distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has one smaller partner, which has none itself."""
    down = links.select(F.col("u").alias("node"), F.lit(1).alias("up"))
    top = links.select(F.col("v").alias("node"), F.lit(0).alias("up")).distinct()
    ends = down.unionByName(top).groupBy("node").agg(F.count("*").alias("n"), F.max("up").alias("up"))
    return ends.where("up = 1 AND n > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(doc_id, component_id) of all nodes but the smallest of each component, by alternating stars.

    `links` has the columns u and v (long); a link of a node with itself counts for nothing.
    Both steps keep nodes connected, so the alternation ends as soon as the links are
    separate stars, with every node linked to the smallest node that it can reach.
    """
    links = staged(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    while not _are_stars(links):
        links = staged(_small_star(_large_star(links)), "stars")
    return links.select(F.col("u").alias("doc_id"), F.col("v").alias("component_id"))
