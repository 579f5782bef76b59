"""Katz backoff language model over pairs of words, trained and applied in one pass over the corpus.

A word that followed the one before it in training has its Good-Turing
discounted share of those followers.  Any other word has its own discounted
share of all words, times a backoff weight that makes the probabilities after
every word sum to one.  All words never seen in training count as one.

Documents are coded in chunks of a bounded number of words.  A chunk asks for
the counts of its distinct words and pairs once, however often they occur: the
questions are sorted arrays of 64-bit hashes, dealt to buckets by their upper
bits, and the answers come back as arrays in the same order.  So no word is hot,
and neither words nor pairs are ever rows of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.tables import join_hot, written
from barsmith.llm.words import mix, text_blocks, word_hashes

CHUNK_WORDS = 1 << 20
# Distinct entries of all chunks in a bucket, about.
BUCKET_ENTRIES = 1 << 21
# Counts up to this one are discounted each at its own rate.
GOOD_TURING = 5
WORDS, PAIRS = 1, 2

# The end of a text is a word of its own, and the context of the next text's first word.
_END = np.uint64(0)
_AFTER = np.uint64(0x9E3779B97F4A7C15)
_CODED = "chunk long, ids array<long>, sizes binary, learn binary, words binary, codes binary, n_tokens long"
_ASKED = "level int, bucket long, chunk long, keys binary, counts binary"
_TOLD = "level int, bucket long, chunk long, counts binary, distinct long, total long, repeats array<long>"
# One row per document, per context and chunk, or per document and context with words that never followed it.
_FOUND = "chunk long, position long, doc_id long, word long, n_tokens long, n_known long, base_score double, score double, share double, covered double"


def _pack(values: np.ndarray) -> bytes:
    """Compress numbers; equal bytes of neighbours lie together."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 1)


def _unpack(data: bytes, kind) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8)
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(planes.reshape(size, -1).T).reshape(-1).view(kind)


def _pack_keys(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint64), dtype=np.uint64)


class _Level(NamedTuple):
    """What training found of words or of pairs: distinct ones, occurrences, and discounted counts from 0 on."""

    distinct: int
    total: int
    kept: np.ndarray
    left: float

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        """Counts above the last discounted one lose as much as that one, so every context leaves a share."""
        last = len(self.kept) - 1
        return np.where(counts <= last, self.kept[np.minimum(counts, last)], counts - (last - self.kept[last]))


def _level(distinct: int, total: int, repeats: list[int]) -> _Level:
    """Katz's discounts from the numbers of entries that occur 1, 2, ... times.

    Where those numbers give no discount, as in a corpus full of copies, half
    an occurrence is taken off.
    """
    n = np.array([0, *repeats], dtype=float)
    kept = np.arange(GOOD_TURING + 1) - 0.5
    kept[0] = 0
    common = (GOOD_TURING + 1) * n[GOOD_TURING + 1] / n[1] if n[1] else 1.0
    for r in range(1, GOOD_TURING + 1):
        if n[r] and common < 1:
            rate = ((r + 1) * n[r + 1] / n[r] / r - common) / (1 - common)
            if 0 < rate < 1:
                kept[r] = rate * r
    few = n[1 : GOOD_TURING + 1]
    taken = np.arange(GOOD_TURING + 1) - kept
    left = (few * taken[1:]).sum() + (distinct - few.sum()) * taken[-1]
    return _Level(distinct, total, kept, float(left))


def _code(batches: Iterator[pd.DataFrame], chunk_words: int) -> Iterator[pd.DataFrame]:
    """Chunks of whole documents: their distinct words, and every token as a number among them."""
    chunk = TaskContext.get().partitionId() << 32
    ids, learn, parts, sizes, held = [], [], [], [], 0

    def coded() -> pd.DataFrame:
        words, codes = np.unique(np.concatenate(parts), return_inverse=True)
        return pd.DataFrame([{
            "chunk": chunk, "ids": ids, "sizes": _pack(np.concatenate(sizes)), "learn": _pack(np.array(learn, dtype=np.uint8)),
            "words": _pack_keys(words), "codes": _pack(codes.astype(np.uint32)), "n_tokens": held,
        }])

    for batch in batches:
        numbers = [None if pd.isna(i) else int(i) for i in batch["doc_id"]]
        flags = batch["learn"].tolist()
        for first, texts in text_blocks(batch["text"].tolist()):
            words, bounds = word_hashes(texts)
            counts = np.diff(bounds)
            tokens = np.full(len(words) + len(texts), _END)
            tokens[np.arange(len(words)) + np.repeat(np.arange(len(texts)), counts)] = words
            parts.append(tokens)
            sizes.append(counts.astype(np.int64) + 1)
            ids += numbers[first : first + len(texts)]
            learn += flags[first : first + len(texts)]
            held += len(tokens)
            if held >= chunk_words:
                yield coded()
                chunk += 1
                ids, learn, parts, sizes, held = [], [], [], [], 0
    if held:
        yield coded()


class _Chunk:
    """A coded chunk with its distinct pairs of neighbours."""

    def __init__(self, row) -> None:
        self.ids = row["ids"]
        self.sizes = _unpack(row["sizes"], np.int64)
        self.learn = np.repeat(_unpack(row["learn"], np.uint8), self.sizes)
        self.words = _unpack_keys(row["words"])
        self.codes = _unpack(row["codes"], np.uint32).astype(np.int64)
        # The word before a text's first one is the end of the text before.
        before = np.concatenate([[np.searchsorted(self.words, _END)], self.codes[:-1]])
        self.pairs, at, self.pair_codes = np.unique(mix(self.words[before] * _AFTER + self.words[self.codes]), return_index=True, return_inverse=True)
        self.first, self.second = before[at], self.codes[at]


def _ask(batches: Iterator[pd.DataFrame], buckets: int) -> Iterator[pd.DataFrame]:
    bounds = np.arange(1, buckets, dtype=np.uint64) * np.uint64((1 << 64) // buckets)
    for batch in batches:
        for _, row in batch.iterrows():
            chunk = _Chunk(row)
            for level, keys, codes in ((WORDS, chunk.words, chunk.codes), (PAIRS, chunk.pairs, chunk.pair_codes)):
                counts = np.bincount(codes, chunk.learn, len(keys)).astype(np.int64)
                cuts = [0, *np.searchsorted(keys, bounds), len(keys)]
                asked = [(level, b, row["chunk"], _pack_keys(keys[i:j]), _pack(counts[i:j])) for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if j > i]
                yield pd.DataFrame(asked, columns=["level", "bucket", "chunk", "keys", "counts"])


def _answer(asked: pd.DataFrame) -> pd.DataFrame:
    """Counts over all chunks, negative where a chunk is the first to have learnt the entry."""
    asked = asked.sort_values("chunk")
    keys = [_unpack_keys(k) for k in asked["keys"]]
    own = np.concatenate([_unpack(c, np.int64) for c in asked["counts"]])
    found, entries = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(entries, own, len(found)).astype(np.int64)
    answers = totals[entries]
    learnt = np.flatnonzero(own)[::-1]
    first = np.full(len(found), -1)
    first[entries[learnt]] = learnt
    first = first[first >= 0]
    answers[first] *= -1
    ends = np.cumsum([len(k) for k in keys])
    told = asked[["level", "bucket", "chunk"]].assign(counts=[_pack(a) for a in np.split(answers, ends[:-1])], distinct=0, total=0, repeats=None)
    told["repeats"] = [np.bincount(totals[totals <= GOOD_TURING + 1], minlength=GOOD_TURING + 2)[1:].tolist()] + [[0] * (GOOD_TURING + 1)] * (len(told) - 1)
    told["distinct"] = [int((totals > 0).sum())] + [0] * (len(told) - 1)
    told["total"] = [int(totals.sum())] + [0] * (len(told) - 1)
    return told


def _evaluate(coded: pd.DataFrame, told: pd.DataFrame, words: _Level, pairs: _Level) -> pd.DataFrame:
    """Document scores without the backoff weights, and what those weights are made of."""
    row = coded.iloc[0]
    chunk = _Chunk(row)
    told = told.sort_values(["level", "bucket"])
    counts, pair_counts = (np.concatenate([_unpack(c, np.int64) for c in told.loc[told["level"] == level, "counts"]]) for level in (WORDS, PAIRS))
    owned, counts, pair_counts = pair_counts < 0, np.abs(counts), np.abs(pair_counts)
    total = max(words.total, 1)
    # All words never seen share what the others were discounted by.
    alone = np.where(counts > 0, words.discounted(counts), words.left or 1.0) / total
    context = counts[chunk.first]
    share = pairs.discounted(pair_counts) / np.maximum(context, 1)
    scores = np.log10(np.where(pair_counts > 0, share, alone[chunk.second]))

    starts = np.cumsum(chunk.sizes) - chunk.sizes
    per_text = lambda values: np.add.reduceat(values, starts)
    base = np.log10((counts + 1) / (words.total + words.distinct + 1))
    texts = pd.DataFrame({
        "position": np.arange(len(starts)), "doc_id": pd.array(list(row["ids"]), dtype="Int64"), "n_tokens": chunk.sizes,
        "n_known": per_text((counts > 0)[chunk.codes].astype(np.int64)), "base_score": per_text(base[chunk.codes]), "score": per_text(scores[chunk.pair_codes]),
    })
    seen = np.unique(chunk.first[owned])
    contexts = pd.DataFrame({
        "word": chunk.words[seen].view(np.int64), "share": np.bincount(chunk.first, share * owned, len(counts))[seen],
        "covered": np.bincount(chunk.first, alone[chunk.second] * owned, len(counts))[seen],
    })
    backing = np.flatnonzero(((pair_counts == 0) & (context > 0))[chunk.pair_codes])
    unseen = pd.DataFrame({
        "position": np.searchsorted(starts, backing, side="right") - 1, "word": chunk.words[chunk.first[chunk.pair_codes[backing]]].view(np.int64),
    })
    out = pd.concat([texts, contexts, unseen]).assign(chunk=row["chunk"])
    return out.astype({c: "Int64" for c in ("position", "doc_id", "word", "n_tokens", "n_known")})[[c.split()[0] for c in _FOUND.split(", ")]]


def score(docs: DataFrame, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """Score every text by a model trained on the documents where ``learn`` is true.

    ``docs`` holds doc_id, text and learn; other columns are ignored.  Words are
    compared with A-Z lower-cased.  Returns per row of ``docs``: doc_id,
    n_tokens (words and the end), n_known (those seen in training), train_tokens,
    base_score (log10 probability by add-one word counts) and score (log10
    probability by the model).  A null or empty text is an end alone; a null
    ``learn`` is false; repeated rows are scored and counted each.  Without any
    training text every token has probability one.
    """
    rows = docs.select("doc_id", "text", F.coalesce("learn", F.lit(False)).alias("learn"))
    coded = written(rows.mapInPandas(partial(_code, chunk_words=chunk_words), _CODED), "coded_texts")
    size = coded.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    buckets = 1 << max(3, (size // BUCKET_ENTRIES).bit_length())
    asked = coded.mapInPandas(partial(_ask, buckets=buckets), _ASKED)
    told = written(asked.groupBy("level", "bucket").applyInPandas(_answer, _TOLD), "ngram_counts")
    repeats = (F.sum(F.col("repeats")[i]) for i in range(GOOD_TURING + 1))
    found = {r["level"]: r for r in told.groupBy("level").agg(F.sum("distinct").alias("distinct"), F.sum("total").alias("total"), F.array(*repeats).alias("repeats")).collect()}
    words, pairs = (_level(*(found[k][c] for c in ("distinct", "total", "repeats"))) if k in found else _level(0, 0, [0] * (GOOD_TURING + 1)) for k in (WORDS, PAIRS))

    evaluate = lambda left, right: _evaluate(left, right, words, pairs)
    parts = written(coded.groupBy("chunk").cogroup(told.select("level", "bucket", "chunk", "counts").groupBy("chunk")).applyInPandas(evaluate, _FOUND), "text_scores")
    weights = written(
        parts.filter("share IS NOT NULL").groupBy("word").agg(F.log10((1 - F.sum("share")) / (1 - F.sum("covered"))).alias("weight")), "backoff_weights"
    )
    unseen = parts.filter("word IS NOT NULL AND share IS NULL").groupBy("chunk", "position", "word").agg(F.count("*").alias("n"))
    backed = join_hot(unseen, weights, ["word"]).select("chunk", "position", (F.col("n") * F.col("weight")).alias("score"))
    texts = parts.filter("n_tokens IS NOT NULL").drop("word", "share", "covered")
    return texts.unionByName(backed, allowMissingColumns=True).groupBy("chunk", "position").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"), F.max("n_known").alias("n_known"),
        F.lit(words.total).cast("long").alias("train_tokens"), F.max("base_score").alias("base_score"), F.sum("score").alias("score"),
    ).drop("chunk", "position")
