"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from barsmith.llm.tables import join_hot, written


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return join_hot(both.filter("v > u"), least, ["u"]).select(F.col("v").alias("a"), F.least("u", "m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = join_hot(edges, least, ["a"]).filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a link.

    ``links`` holds node pairs (a, b) of any order; self-links, repeats and
    pairs with a null are ignored.  Returns (node, component).  Neighbour lists
    are only aggregated, never gathered, so a node may have any number of links.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        state = Observation()
        stepped = edges if before is None else _small_star(_large_star(edges)).distinct()
        edges = written(
            stepped.observe(state, F.count("*").alias("n"), F.sum(F.xxhash64("a", "b") % (1 << 40)).alias("h")),
            "components",
        )
        now = (state.get["n"], state.get["h"])
        if now == before or not now[0]:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
