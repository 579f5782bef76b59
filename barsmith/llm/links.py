"""Groups of linked nodes from buckets that may hold any number of members.

A bucket is never expanded into all pairs.  Its members are first compared with
a few pivots.  The components of the links found so far show which members are
still apart, and only those are compared with the rest of their bucket.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.components import components
from barsmith.llm.tables import join_hot, key_filter, with_maybe, written

PIVOTS = 4


def linked_components(
    keys: DataFrame,
    sketches: DataFrame,
    alike: Callable[[str, str], Column],
    contents: Callable[[DataFrame], DataFrame],
    linked: Callable[[str, str], Column],
) -> DataFrame:
    """(node, component) of every node with a link.

    ``keys`` holds (node, bucket); nodes that share a bucket are candidates.
    ``contents`` returns a row with all that decides a link for each of some
    nodes (node).  ``linked`` and ``alike`` get the prefixes of two nodes'
    columns: the first settles a link by contents, the second must hold for
    every link and rules out most others by the small rows of ``sketches``.
    """
    # Most buckets hold one node; they are told apart by counts alone.
    several = written(key_filter(keys.groupBy("bucket").count().filter("count > 1"), "bucket"), "bucket_filter")
    keys = with_maybe(keys, several, F.col("bucket"), "_several").filter("_several").drop("_several")
    pivots = [F.min(F.struct(F.xxhash64("node", F.lit(i)).alias("h"), "node"))["node"] for i in range(PIVOTS)]
    buckets = keys.groupBy("bucket").agg(F.count("*").alias("size"), F.array_distinct(F.array(*pivots)).alias("pivots")).filter("size > 1")
    shared = written(join_hot(keys, buckets, ["bucket"]), "shared_buckets")
    stars = (
        shared.select("node", F.explode("pivots").alias("pivot")).filter("node <> pivot")
        .select(F.least("node", "pivot").alias("l_node"), F.greatest("node", "pivot").alias("r_node")).distinct()
    )
    pairs = written(_beside(stars, sketches).filter(alike("l_", "r_")).select("l_node", "r_node"), "pivot_pairs")
    needed = pairs.select(F.col("l_node").alias("node")).union(pairs.select("r_node")).distinct()
    links = written(_beside(pairs, contents(needed)).filter(linked("l_", "r_")).select(F.col("l_node").alias("a"), F.col("r_node").alias("b")), "links")
    found = components(links)

    # Buckets of two are settled.  In others, members outside the bucket's main
    # component are compared with every member of another component, in the
    # first bucket that both share.
    own = F.coalesce("component", "node").alias("component")
    rest = join_hot(shared.filter("size > 2").select("bucket", "node"), found, ["node"], "left").select("bucket", "node", own)
    parts = rest.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    mixed = parts.groupBy("bucket").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("parts")).filter("parts > 1")
    apart = written(join_hot(rest, mixed.select("bucket", "main"), ["bucket"]), "mixed_buckets")
    nodes = apart.groupBy("node").agg(F.sort_array(F.collect_set("bucket")).alias("buckets"))
    full = written(join_hot(join_hot(nodes, sketches, ["node"]), contents(nodes.select("node")), ["node"]), "members_apart")
    members = join_hot(apart, full, ["node"])
    left, right = (members.select(*(F.col(c).alias(p + c) for c in members.columns)) for p in ("l_", "r_"))
    crossing = left.filter("l_component <> l_main").join(
        right,
        F.expr("l_bucket = r_bucket AND l_component <> r_component AND (l_node < r_node OR r_component = r_main)")
        & alike("l_", "r_") & F.expr("array_intersect(l_buckets, r_buckets)[0] = l_bucket") & linked("l_", "r_"),
    )
    return components(links.union(crossing.select("l_node", "r_node")))


def _beside(pairs: DataFrame, columns: DataFrame) -> DataFrame:
    """Pairs (l_node, r_node) with the columns of both nodes."""
    for p in ("l_", "r_"):
        pairs = join_hot(pairs, columns.select(*(F.col(c).alias(p + c) for c in columns.columns)), [p + "node"])
    return pairs
