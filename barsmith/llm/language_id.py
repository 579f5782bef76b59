"""Language identification by a small convolutional network over bytes.

A text is cut into fixed windows that cover it whole.  Filters of two widths
slide over the bytes' embeddings, each keeps its strongest response in the
window, and a softmax layer gives label probabilities, which are averaged over
the text's windows.  Training is plain NumPy on a bounded labelled sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.words import text_blocks

WINDOW = 256
WIDTHS = (4, 6)
FILTERS, EMBEDDING = 16, 6
# Filters move two bytes at a time; being wider than that, they still see every byte.
STEP = 2
UNDETERMINED = "und"
# About this many labelled texts per label are drawn for training, and one passage of each.
TEXTS_PER_LABEL, PASSAGE_CHARS = 1000, 1000
EPOCHS, BATCH, RATE = 6, 32, 0.01

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class LanguageModel(NamedTuple):
    labels: list[str]
    embedding: np.ndarray
    filters: tuple[np.ndarray, ...]
    biases: tuple[np.ndarray, ...]
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.concatenate(
            [(_patches(self.embedding, windows, w) @ f).max(axis=1) + b for w, f, b in zip(WIDTHS, self.filters, self.biases)], axis=1
        )
        return _softmax(np.maximum(pooled, 0) @ self.output + self.output_bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _patches(embedding: np.ndarray, windows: np.ndarray, width: int) -> np.ndarray:
    """Embedded bytes below each filter position: (windows, positions, width * embedding)."""
    embedded = embedding[windows].reshape(len(windows), -1)
    size = embedding.shape[1]
    return np.lib.stride_tricks.sliding_window_view(embedded, width * size, axis=1)[:, :: STEP * size]


def text_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, the last of each filled up with spaces, and the owner of each."""
    counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts])
    data = b"".join(t.ljust(n * WINDOW) for t, n in zip(texts, counts))
    return _LOWER[np.frombuffer(data, dtype=np.uint8)].reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), counts)


def fit(texts: list[str], labels: list[str], seed: int = 0) -> LanguageModel:
    """Train on labelled passages by Adam on the cross entropy."""
    rng = np.random.default_rng(seed)
    names = sorted(set(labels))
    windows, owner = text_windows([t.encode("utf-8", "replace") for t in texts])
    target = np.searchsorted(names, labels)[owner]
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
    params = [rng.normal(0, 1, (256, EMBEDDING)).astype(np.float32), *(draw(w * EMBEDDING, FILTERS) for w in WIDTHS)]
    params += [np.zeros(FILTERS, np.float32) for _ in WIDTHS]
    params += [draw(FILTERS * len(WIDTHS), len(names)), np.zeros(len(names), np.float32)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    k, step = len(WIDTHS), 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), BATCH):
            rows = order[at : at + BATCH]
            x, n = windows[rows], np.arange(len(rows))[:, None]
            embedding, filters, biases, output, bias = params[0], params[1 : 1 + k], params[1 + k : 1 + 2 * k], params[-2], params[-1]
            strongest, patches, pooled = [], [], []
            for w, f, b in zip(WIDTHS, filters, biases):
                response = _patches(embedding, x, w) @ f
                best = response.argmax(axis=1)
                strongest.append(best)
                patches.append(_patches(embedding, x, w)[n, best])
                pooled.append(np.take_along_axis(response, best[:, None], axis=1)[:, 0] + b)
            hidden = np.maximum(np.concatenate(pooled, axis=1), 0)
            slope = _softmax(hidden @ output + bias)
            slope[n[:, 0], target[rows]] -= 1
            slope /= len(rows)
            back = (slope @ output.T) * (hidden > 0)
            grads = [np.zeros_like(embedding)]
            for i, w in enumerate(WIDTHS):
                g = back[:, FILTERS * i : FILTERS * i + FILTERS]
                grads.append(np.einsum("nf,nfd->df", g, patches[i]))
                to_bytes = (g[:, :, None] * filters[i].T[None]).reshape(-1, EMBEDDING)
                seen = x[n[:, :, None], STEP * strongest[i][:, :, None] + np.arange(w)].reshape(-1)
                np.add.at(grads[0], seen, to_bytes)
            grads += [back[:, FILTERS * i : FILTERS * i + FILTERS].sum(axis=0) for i in range(k)]
            grads += [hidden.T @ slope, slope.sum(axis=0)]
            step += 1
            for p, g, m, v in zip(params, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return LanguageModel(names, params[0], tuple(params[1 : 1 + k]), tuple(params[1 + k : 1 + 2 * k]), params[-2], params[-1])


def train(labelled: DataFrame) -> LanguageModel:
    """Fit on a hashed sample of rows with ``text`` and a non-null ``lang``.

    The sample holds about TEXTS_PER_LABEL texts of each label, one passage
    from a hashed place in each, so its size depends only on the label count.
    """
    rows = labelled.filter("lang IS NOT NULL AND text RLIKE '\\\\p{L}'").select("lang", "text", F.xxhash64("text").alias("h"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], *[np.empty(0)] * 5)
    share = F.create_map(*(F.lit(x) for label, n in counts.items() for x in (label, min(1.0, TEXTS_PER_LABEL / n))))
    start = F.pmod(F.shiftright("h", 20), F.greatest(F.char_length("text") - PASSAGE_CHARS, F.lit(1))) + 1
    sample = rows.filter(F.pmod("h", F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).select(
        "lang", F.substring("text", start.cast("int"), F.lit(PASSAGE_CHARS)).alias("passage")
    ).orderBy("lang", "passage").collect()
    return fit([r["passage"] for r in sample], [r["lang"] for r in sample])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (mean probability) of every row's whole text.

    Texts that are null or have no letter, and all texts of a model without
    labels, are ``und`` with score 0.  Rows may repeat; an empty table gives none.
    """

    def labelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in text_blocks(batch["text"].tolist(), 1 << 17):
                rows = batch.iloc[first : first + len(texts)]
                found, score = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
                if model.labels:
                    windows, owner = text_windows(texts)
                    mean = np.add.reduceat(model.probabilities(windows), np.searchsorted(owner, np.arange(len(texts))), axis=0)
                    mean /= np.bincount(owner)[:, None]
                    known = rows["lettered"].to_numpy(dtype=bool)
                    found[known] = np.array(model.labels, dtype=object)[mean.argmax(axis=1)][known]
                    score[known] = mean.max(axis=1)[known]
                yield pd.DataFrame({"doc_id": rows["doc_id"].array, "lang_pred": found, "score": np.minimum(score, 1.0)})

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(F.col("doc_id").cast("long"), "text", lettered.alias("lettered")).mapInPandas(labelled, "doc_id long, lang_pred string, score double")
