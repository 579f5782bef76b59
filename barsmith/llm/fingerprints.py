"""I-Match fingerprints: hashes of a document's mid-frequency terms under random lexicons.

A lexicon keeps terms whose document frequency lies in a band.  A fingerprint
hashes the document's sorted distinct terms within several random subsets of
the lexicon, so an edit changes only the hashes of subsets that hold a changed
term.  Subsets come in sizes; a document uses two sizes at which a subset holds
about one of its terms, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.words import mix, text_blocks, word_hashes

# Document frequencies are counted in slots of hashed terms: 2 MB for any vocabulary.
SLOTS = 1 << 18
# Share of all documents that may hold a term of the lexicon, and the least number of them.
MOST_COMMON, LEAST_DOCUMENTS = 0.02, 2
# Two fingerprints are as alike as the share of groups in which some subset agrees.
GROUPS, SUBSETS_PER_GROUP = 8, 4

_SEEDS = np.random.default_rng(11).integers(0, 1 << 63, GROUPS * SUBSETS_PER_GROUP, dtype=np.uint64)


def _terms(texts: list[bytes]) -> Iterator[np.ndarray]:
    words, bounds = word_hashes(texts)
    for a, b in zip(bounds, bounds[1:]):
        yield np.unique(words[a:b])


def _slots(terms: np.ndarray) -> np.ndarray:
    return (terms & np.uint64(SLOTS - 1)).astype(np.int64)


def _frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(SLOTS, dtype=np.int64)
    for batch in batches:
        for _, texts in text_blocks(batch["text"].tolist(), 1 << 19):
            seen = [np.unique(_slots(t)) for t in _terms(texts)]
            counts += np.bincount(np.concatenate(seen), minlength=SLOTS)
    slots = np.flatnonzero(counts)
    yield pd.DataFrame({"slot": slots, "documents": counts[slots]})


def lexicon(docs: DataFrame) -> np.ndarray:
    """Which term slots lie in the frequency band, counted over all documents."""
    counted = docs.select("text").mapInPandas(_frequencies, "slot long, documents long").groupBy("slot").agg(F.sum("documents").alias("documents"))
    found = counted.toPandas()
    frequency = np.zeros(SLOTS, dtype=np.int64)
    frequency[found["slot"]] = found["documents"]
    return (frequency >= LEAST_DOCUMENTS) & (frequency <= max(LEAST_DOCUMENTS, MOST_COMMON * docs.count()))


def fingerprints(texts: list[bytes], in_band: np.ndarray) -> list[str]:
    """Hex of the smaller size's number and of the 16-bit subset hashes of two sizes; 0 is an empty subset.

    A text without any term in the band uses all its terms.
    """
    kept = []
    for terms in _terms(texts):
        inside = terms[in_band[_slots(terms)]]
        kept.append(inside if len(inside) else terms)
    sizes = np.array([len(k) for k in kept])
    levels = np.round(np.log2(np.maximum(sizes, 1))).astype(np.uint64)
    out = np.zeros((len(texts), 2, len(_SEEDS)), dtype=np.uint16)
    full = np.flatnonzero(sizes)
    if len(full):
        flat, starts = np.concatenate(kept), np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
        owner_level = np.repeat(levels, sizes)
        for s, seed in enumerate(_SEEDS):
            drawn = mix(flat ^ seed)
            value = mix(drawn)
            for size in (0, 1):
                # Subset of a share 2 ** -level of all terms.
                member = drawn & ((np.uint64(1) << (owner_level + np.uint64(size))) - np.uint64(1)) == 0
                total = np.add.reduceat(np.where(member, value, np.uint64(0)), starts)
                out[full, size, s] = np.where(total == 0, 0, total % np.uint64(65535) + np.uint64(1))
    return [f"{int(level):02x}{row.astype('>u2').tobytes().hex()}" for level, row in zip(levels, out)]


def fingerprint(text: Column, in_band: np.ndarray) -> Column:
    """Fingerprint of a text column; null counts as empty, equal texts have equal fingerprints."""

    @F.pandas_udf("string")
    def hashed(column: pd.Series) -> pd.Series:
        out: list[str] = []
        for _, texts in text_blocks(column.tolist(), 1 << 19):
            out += fingerprints(texts, in_band)
        return pd.Series(out, dtype=object)

    return hashed(text)


def _alike(one: str | None, two: str | None) -> float | None:
    if one is None or two is None:
        return None
    if one == two:
        return 1.0
    first, second = (int(x[:2], 16) for x in (one, two))
    if abs(first - second) > 1:
        return 0.0
    a, b = (np.frombuffer(bytes.fromhex(x[2:]), dtype=">u2").reshape(2, GROUPS, SUBSETS_PER_GROUP) for x in (one, two))
    low = max(first, second)
    shared = range(low, min(first, second) + 2)
    a, b = (np.concatenate([x[size - level] for size in shared], axis=1) for x, level in ((a, first), (b, second)))
    filled = ((a > 0) | (b > 0)).any(axis=1)
    return float(((a == b) & (a > 0)).any(axis=1).sum() / max(1, filled.sum()))


def likeness(one: str, two: str) -> Column:
    """How alike the fingerprints in two columns are, from 0 to 1; null if either is null."""

    @F.pandas_udf("double")
    def compared(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([_alike(x, y) for x, y in zip(a, b)], dtype="float64")

    return compared(one, two)
