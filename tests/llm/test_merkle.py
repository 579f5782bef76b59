"""Merkle manifest against a plain recursive version."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from barsmith.llm import merkle


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and for every leaf the digests left and right of its path, level by level."""
    paths = [[] for _ in nodes]
    owners = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 16)
        for start in runs:
            run = nodes[start : start + 16]
            for k in range(len(run)):
                for leaf in owners[start + k]:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
        owners = [sum(owners[s : s + 16], []) for s in runs]
        nodes = [_hash(*nodes[s : s + 16]) for s in runs]
    return nodes[0], paths


def _expected(rows):
    groups = {}
    for source, doc_id, leaf in rows:
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([leaf for *_, leaf in sorted(groups[s])]) for s in names}
    root, above = _tree([trees[s][0] for s in names])
    return sorted(
        (repr(s), leaf, trees[s][0], root, path + above[g])
        for g, s in enumerate(names) for (*_, leaf), path in zip(sorted(groups[s]), trees[s][1])
    )


def test_manifest_matches_plain_trees(spark):
    """Group sizes around powers of the fanout, a null and an empty group, null and repeated ids."""
    sizes = {"a": 1, "b": 16, None: 17, "": 3, "é": 257, "z": 2, "big": 600, **{f"s{i}": 1 for i in range(14)}}
    rows = [(s, i, _hash(str(s), str(i))) for s, n in sizes.items() for i in range(n)]
    rows += [("b", None, _hash("null")), ("b", 3, _hash("again")), ("b", 3, _hash("again"))]
    table = spark.createDataFrame([(*r, "kept", "replaced") for r in rows], "source string, doc_id long, leaf string, node string, root string")
    out = merkle.manifest(table.repartition(5), "source", "doc_id")
    assert out.columns == ["source", "doc_id", "leaf", "node", "subroot", "root", "path"]
    found = out.withColumn("fold", merkle.folded(F.col("leaf"), F.col("path"))).withColumn("digest", merkle.path_digest(F.col("path"))).collect()
    assert all(r.fold == r.root and r.node == "kept" for r in found)
    assert all(r.digest == _hash(*(a + b for a, b in r.path)) for r in found)
    assert sorted((repr(r.source), r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in found) == _expected(rows)


def test_manifest_of_few_rows(spark):
    """A lone row is its own root; an empty table has no manifest."""
    one = spark.createDataFrame([(None, 5, "ab")], "source string, doc_id long, leaf string")
    row = merkle.manifest(one, "source", "doc_id").first()
    assert (row.subroot, row.root, row.path) == ("ab", "ab", [])
    assert merkle.manifest(one.limit(0), "source", "doc_id").count() == 0


def test_row_digest_tells_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([(1, "é", None), (1, None, "é"), (None, "", "-"), (12, "3", "")], "n long, a string, b string")
    digests = [r[0] for r in rows.select(merkle.row_digest(F.col("n"), F.col("a"), F.col("b"))).collect()]
    assert digests == [_hash("1:1", "2:é", "-"), _hash("1:1", "-", "2:é"), _hash("-", "0:", "1:-"), _hash("2:12", "1:3", "0:")]
