"""Near-duplicate documents: MinHash candidates, exact confirmation, connected groups.

1. Every document becomes its set of distinct five-word shingles.  Documents
   with equal sets form a class, and one representative takes part from here.
2. Universal hash functions give minima of the set; runs of minima are bands.
   Two sets of the wanted similarity share at least one band with a chance of
   0.99995: at 0.85 there are 21 bands of 6 minima, at 0.80 25 bands of 5.
3. Candidates pass a comparison of signatures and are confirmed on full sets;
   ``links`` finds the groups without expanding buckets into all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.links import linked_components
from barsmith.llm.tables import any_columns, join_hot, only_ids, without_ids, written
from barsmith.llm.words import mix, shingle_sets, text_blocks

MINIMA = 128
MOST_ROWS, MOST_MISSED = 6, 0.00005
LINK_PERCENT = 85
# Signature agreement of 128 minima cut to 4 bits strays by 0.034 from the true
# similarity (one standard deviation); the margin is 4.5 of these.
SIGNATURE_MARGIN = 0.15

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 1 << 63, MINIMA, dtype=np.uint64)
_BAND_FACTORS = _RANDOM.integers(0, 1 << 63, MOST_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCH = [f"s{i}" for i in range(MINIMA // 16)]

_SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_hash long, set_sum long, bands array<long>, " + ", ".join(f"{s} long" for s in _SKETCH)


def _minima(flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Upper halves of the least value of each hash function over each non-empty set."""
    out = np.empty((MINIMA, len(bounds) - 1), dtype=np.uint64)
    for k in range(MINIMA):
        out[k] = np.minimum.reduceat(flat * _FACTORS[k] + _OFFSETS[k], bounds[:-1])
    return out >> np.uint64(32)


def band_shape(percent: int) -> tuple[int, int]:
    """Number of bands and minima in each: the longest bands that miss few enough pairs of that similarity."""
    missed = lambda rows: (1 - (percent / 100) ** rows) ** (MINIMA // rows)
    rows = next((r for r in range(MOST_ROWS, 1, -1) if missed(r) <= MOST_MISSED), 1)
    return MINIMA // rows, rows


def _signatures(percent: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    n_bands, rows = band_shape(percent)
    return lambda batches: _signed(batches, n_bands, rows)


def _signed(batches: Iterator[pd.DataFrame], n_bands: int, rows: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids = batch["doc_id"]
        for first, texts in text_blocks(batch["text"].tolist(), 1 << 19):
            flat, bounds = shingle_sets(texts)
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            out = pd.DataFrame({"doc_id": ids.iloc[first : first + len(texts)].array, "n_shingles": sizes})
            columns = {c: np.zeros(len(texts), dtype=np.int64) for c in ("set_hash", "set_sum", *_SKETCH)}
            bands: list = [None] * len(texts)
            if len(full):
                starts = np.append(bounds[full], bounds[-1])
                minima = _minima(flat, starts)
                columns["set_hash"][full] = np.bitwise_xor.reduceat(mix(flat), starts[:-1]).view(np.int64)
                columns["set_sum"][full] = np.add.reduceat(mix(flat + np.uint64(1)), starts[:-1]).view(np.int64)
                for i, name in enumerate(_SKETCH):
                    word = np.zeros(len(full), dtype=np.uint64)
                    for j in range(16):
                        word |= (minima[16 * i + j] & np.uint64(15)) << np.uint64(4 * j)
                    columns[name][full] = word.view(np.int64)
                keys = np.stack([
                    mix((minima[rows * b : rows * b + rows] * _BAND_FACTORS[:rows, None]).sum(axis=0, dtype=np.uint64) + np.uint64(b))
                    for b in range(n_bands)
                ], axis=1).view(np.int64)
                for at, key in zip(full, keys):
                    bands[at] = key
            yield out.assign(**{c: columns[c] for c in ("set_hash", "set_sum")}, bands=bands, **{s: columns[s] for s in _SKETCH})


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, texts in text_blocks(batch["text"].tolist(), 1 << 20):
            flat, bounds = shingle_sets(texts)
            yield pd.DataFrame({
                "node": batch["doc_id"].iloc[first : first + len(texts)].array,
                "shingles": [flat[bounds[i] : bounds[i + 1]].view(np.int64) for i in range(len(texts))],
            })


def _look_alike(left: str, right: str, percent: int) -> Column:
    """Whether two sketches leave the wanted similarity possible."""
    differing = " + ".join(
        f"bit_count((x | shiftright(x, 1) | shiftright(x, 2) | shiftright(x, 3)) & 1229782938247303441L)".replace("x", f"({left}{s} ^ {right}{s})")
        for s in _SKETCH
    )
    most = int(MINIMA * (1 - (percent / 100 - SIGNATURE_MARGIN)) * 15 / 16)
    return F.expr(f"{differing} <= {most}")


def _sets_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Full shingle sets (node, shingles) of the documents in ``nodes``."""
    wanted = only_ids(docs.select("doc_id", "text"), nodes.withColumnRenamed("node", "doc_id"), "doc_id")
    return written(wanted.mapInPandas(_sets, "node long, shingles array<long>"), "shingle_sets")


def _same_enough(left: str, right: str, percent: int) -> Column:
    """Whether two full sets reach the similarity; sizes too different cannot."""
    common = f"size(array_intersect({left}shingles, {right}shingles))"
    sizes = f"size({left}shingles), size({right}shingles)"
    return F.expr(
        f"least({sizes}) * 100 >= greatest({sizes}) * {percent}"
        f" AND {common} * {100 + percent} >= (size({left}shingles) + size({right}shingles)) * {percent}"
    )


def near_duplicates(docs: DataFrame, percent: int = LINK_PERCENT) -> DataFrame:
    """Connected group of every document under links of a similarity of ``percent`` or more.

    Reads ``doc_id`` and ``text`` and returns one row per input row: doc_id,
    n_shingles, component_id (smallest doc_id of the group), kept.  Texts that
    are null or hold no word have an empty set and are linked with nothing.
    Rows with the same doc_id count as one document.  Rows without a doc_id get
    the component of documents with an equal set, or null.  An empty table
    gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = written(docs.mapInPandas(_signatures(percent), _SIGNATURE_SCHEMA), "signatures")
    same_set = ["n_shingles", "set_hash", "set_sum"]
    classes = written(
        signed.filter("n_shingles > 0").groupBy(*same_set)
        .agg(F.min("doc_id").alias("node"), *(F.first(c).alias(c) for c in ("bands", *_SKETCH))),
        "set_classes",
    )
    members = classes.filter("node IS NOT NULL")
    found = linked_components(
        members.select("node", F.explode("bands").alias("bucket")), members.select("node", *_SKETCH), partial(_look_alike, percent=percent),
        lambda nodes: _sets_of(docs, nodes), partial(_same_enough, percent=percent),
    )

    grouped = classes.select(*same_set, "node").join(found, "node", "left").select(*same_set, F.coalesce("component", "node").alias("component"))
    own = F.coalesce("component", "doc_id")
    return join_hot(signed.select("doc_id", *same_set), grouped, same_set, "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept")
    )


@any_columns
def drop_near_duplicates(docs: DataFrame, percent: int = LINK_PERCENT) -> DataFrame:
    """``docs`` with the document of the smallest doc_id of every group; other columns pass unread."""
    dropped = written(near_duplicates(docs, percent).filter("NOT kept AND doc_id IS NOT NULL").select("doc_id"), "near_copies")
    return without_ids(docs, dropped, "doc_id")
