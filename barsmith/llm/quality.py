"""Document quality by gradient-boosted trees over text statistics.

Statistics come from whole texts, counted over bytes in NumPy.  Trees are grown
on binned features from histograms of gradients and kept as flat arrays, so a
batch goes down all trees by array look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.words import text_blocks, word_hashes

FEATURES = ("log_bytes", "word_length", "distinct_words", "upper", "digit", "punctuation", "mark", "line", "beyond_ascii", "doubled", "sentence")
# Trees are fitted on about this many labelled rows, drawn by hash.
TRAINING_ROWS = 20_000
TREES, DEPTH, RATE, BINS, SMOOTHING = 80, 4, 0.15, 64, 1.0

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "punctuation": b".,;:!?'\"()-", "mark": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line": b"\n", "beyond_ascii": bytes(range(128, 256)), "sentence": b".!?",
}


class QualityModel(NamedTuple):
    """``feature`` and ``cut`` hold each tree's inner nodes level by level, ``leaf`` its leaves."""

    start: float
    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def statistics(texts: list[bytes]) -> np.ndarray:
    """One row of FEATURES per text; shares are per byte and a text without words has zeros."""
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    starts = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    per_byte = lambda hits: (np.add.reduceat(hits, starts, dtype=np.int64)) / np.maximum(sizes, 1)
    words, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(bounds, bounds[1:])])
    out = {"log_bytes": np.log1p(sizes), "word_length": sizes / np.maximum(counts, 1), "distinct_words": distinct / np.maximum(counts, 1) ** 0.8}
    for name, members in _CLASSES.items():
        table = np.zeros(256, dtype=bool)
        table[list(members)] = True
        out[name] = per_byte(table[data])
    out["line"] = np.maximum(out["line"] - 1 / np.maximum(sizes, 1), 0)
    out["doubled"] = per_byte(np.append(data[1:] == data[:-1], False))
    return np.column_stack([out[f] for f in FEATURES])


def fit(x: np.ndarray, y: np.ndarray) -> QualityModel:
    """Boost trees on the logistic loss; labels are 0 or 1."""
    rate = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(rate / (1 - rate)))
    cuts = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, BINS + 1)[1:-1])) for j in range(x.shape[1])]
    bins = np.column_stack([np.searchsorted(c, x[:, j], side="left") for j, c in enumerate(cuts)])
    total, inner = np.full(len(x), start), 2**DEPTH - 1
    features, edges, leaves = [], [], []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(x), dtype=np.int64)
        feature, edge = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        for level in range(DEPTH):
            first, width = 2**level - 1, 2**level
            best = np.zeros(width)
            split = np.full(width, BINS)
            for j in range(x.shape[1]):
                slot = (node - first) * BINS + bins[:, j]
                g = np.bincount(slot, gradient, width * BINS).reshape(width, BINS).cumsum(axis=1)
                h = np.bincount(slot, weight, width * BINS).reshape(width, BINS).cumsum(axis=1)
                gain = g**2 / (h + SMOOTHING) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + SMOOTHING) - g[:, -1:] ** 2 / (h[:, -1:] + SMOOTHING)
                gain[:, len(cuts[j]) :] = 0
                at = gain.argmax(axis=1)
                better = gain[np.arange(width), at] > best + 1e-9
                best = np.where(better, gain[np.arange(width), at], best)
                split = np.where(better, at, split)
                feature[first : first + width][better] = j
                edge[first : first + width][better] = cuts[j][at[better]]
            node = 2 * node + 1 + (bins[np.arange(len(x)), feature[node]] > split[node - first])
        leaf = np.bincount(node - inner, gradient, inner + 1) / (np.bincount(node - inner, weight, inner + 1) + SMOOTHING) * RATE
        total += leaf[node - inner]
        features.append(feature)
        edges.append(edge)
        leaves.append(leaf)
    return QualityModel(start, np.array(features), np.array(edges), np.array(leaves))


def _measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, texts in text_blocks(batch["text"].tolist(), 1 << 19):
            yield pd.DataFrame({"x": list(statistics(texts)), "quality": batch["quality"].iloc[first : first + len(texts)].array})


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on a hashed sample of about TRAINING_ROWS documents with a label 0 or 1.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality.  Without any
    labelled row every document scores one half.
    """
    known = labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("double"))
    share = min(1.0, TRAINING_ROWS / max(1, known.count()))
    drawn = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = docs.select("doc_id", "text").join(drawn, "doc_id").select("text", "quality")
    sample = rows.mapInPandas(_measured, "x array<double>, quality double").toPandas()
    if sample.empty:
        return QualityModel(0.0, *(np.empty((0, 1)) for _ in range(3)))
    # The sample's order depends on the tasks; sorted, equal input gives equal trees.
    x, y = np.array(sample["x"].tolist()), sample["quality"].to_numpy()
    order = np.lexsort((y, *x.T))
    return fit(x[order], y[order])


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row; null texts count as empty."""

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in text_blocks(batch["text"].tolist(), 1 << 19):
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[first : first + len(texts)].array, "score": model.scores(statistics(texts))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(scored, "doc_id long, score double")
