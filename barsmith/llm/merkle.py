"""Merkle manifest: a digest per row, per group of rows and for the whole table.

Every group of rows is a tree of its own, and the roots of the groups are the
leaves of one more tree.  A level is built by spreading the children of each
parent over slot columns, one per child: all columns joined and hashed are the
parent, and all but a child's own column are its siblings.  With the siblings
on its way to the root, a row can be checked without reading any other row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.tables import join_hot, ranked, written

FANOUT = 16

_SLOTS = [f"slot_{k}" for k in range(FANOUT)]
_PATH = "array<struct<left: string, right: string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as byte count, colon and UTF-8 text, nulls as ``-``."""
    texts = [c.cast("string") for c in columns]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf upwards, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Every row with ``subroot``, ``root`` and ``path``.

    ``leaf`` names the column with the row's digest.  The leaves of a group
    ascend by ``order`` (null first, ties by digest); groups ascend by the
    UTF-8 bytes of ``group``, the null group first.  ``path`` lists, from the
    leaf's level to the root's, the joined digests left and right of the node.
    A level with one node is not hashed again, so a lone row is its group's
    root.  Repeated rows are leaves of their own; an empty table gives no row.
    Other columns of ``rows`` are passed on, but for any named like the new ones.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    keyed = rows.select(tree.alias("tree"), F.col(order).alias("by"), F.col(leaf).alias("node"), F.struct(*rows.columns).alias("row"))
    leaves = ranked(keyed, ["tree"], ["by", "node"]).drop("by")
    levels = _levels(leaves)
    tops = [nodes.filter("size = 1").select("tree", "node") for nodes in (leaves, *levels)]
    groups = tops[0]
    for top in tops[1:]:
        groups = groups.union(top)
    # One more tree, whose leaves are the groups' roots.
    groups = ranked(groups.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"), ["tree"], ["name"])
    upper = _levels(groups)
    top = (upper[-1] if upper else groups).select("tree", F.col("node").alias("root"), F.lit(None).cast("string").alias("subroot"), F.array().cast(_PATH).alias("path"))
    named = _with_paths(groups, upper, top).select(F.col("name").alias("tree"), "root", F.col("node").alias("subroot"), "path")
    found = _with_paths(leaves, levels, written(named, "merkle_groups"))
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("subroot", "root", "path")]
    return found.select(*kept, "subroot", "root", "path")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """Parent nodes (tree, position, size, node) with their children in slot columns, lowest level first."""
    levels: list[DataFrame] = []
    nodes = leaves
    while True:
        own = [F.max(F.when(F.col("position") % FANOUT == k, F.col("node"))).alias(slot) for k, slot in enumerate(_SLOTS)]
        parents = nodes.filter("size > 1").groupBy("tree", F.floor(F.col("position") / FANOUT).alias("position")).agg(
            F.ceil(F.max("size") / FANOUT).alias("size"), *own
        )
        nodes = written(parents.withColumn("node", F.sha2(F.concat_ws("", *_SLOTS), 256)), "merkle_level")
        if nodes.isEmpty():
            return levels
        levels.append(nodes)


def _with_paths(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``leaves`` with the root, group root and path that ``tops`` gives for each tree's single upmost node."""
    above = None
    for nodes in (*reversed(levels), leaves):
        found = join_hot(nodes.filter("size = 1"), tops, ["tree"])
        if above is not None:
            parents = above.select("tree", F.col("position").alias("parent"), F.array(*_SLOTS).alias("slots"), "root", "subroot", F.col("path").alias("upper"))
            inner = nodes.filter("size > 1").withColumn("parent", F.floor(F.col("position") / FANOUT)).join(parents, ["tree", "parent"])
            slot = (F.col("position") % FANOUT).cast("int")
            beside = F.struct(
                F.concat_ws("", F.slice("slots", F.lit(1), slot)).alias("left"),
                F.concat_ws("", F.slice("slots", slot + 2, F.lit(FANOUT))).alias("right"),
            )
            inner = inner.withColumn("path", F.concat(F.array(beside), "upper"))
            found = found.unionByName(inner.select(*found.columns))
        above = found
    return above
