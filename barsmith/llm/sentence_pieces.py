"""Unigram encoding of texts into pieces, and decoding, by a double-array trie.

Texts are segmented into the vocabulary's pieces so that the sum of log scores
is greatest (Viterbi).  Characters without a piece become byte pieces, spaces
become the marker U+2581.  As pieces hold markers only in front, every word is
segmented by itself, once per worker.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame

from barsmith.llm.word_ids import WordIds

MARKER = "▁"
UNKNOWN_PENALTY = 10.0
_UNIT = re.compile(" *[^ ]+| +")
_BYTE = re.compile("<0x([0-9A-F]{2})>")


class Vocabulary(NamedTuple):
    """Pieces with log scores, and a double-array trie over their UTF-8 bytes.

    From state s, byte c leads to ``base[s] + c + 1`` if ``check`` there is s;
    ``piece`` is the id of the piece that ends in a state, or -1.
    """

    base: list[int]
    check: list[int]
    piece: list[int]
    scores: list[float]
    bytes_of: list[bytes]
    byte_ids: list[int]
    unknown_score: float


def build(pieces: list[str], scores: list[float], plain: list[bool]) -> Vocabulary:
    """Trie of the ``plain`` pieces; pieces named <0x00> to <0xFF> are the byte fallback."""
    byte_ids, bytes_of = [-1] * 256, []
    for i, p in enumerate(pieces):
        m = _BYTE.fullmatch(p)
        if m and not plain[i]:
            byte_ids[int(m[1], 16)] = i
        bytes_of.append(bytes([int(m[1], 16)]) if m and not plain[i] else p.replace(MARKER, " ").encode() if plain[i] else b"")
    children: list[dict[int, int]] = [{}]
    ends = {}
    for i, p in enumerate(pieces):
        if plain[i] and p:
            node = 0
            for c in p.encode():
                if c not in children[node]:
                    children.append({})
                    children[node][c] = len(children) - 1
                node = children[node][c]
            ends[node] = i
    size = 2 * len(children) + 1024
    base, check, piece, free = [0] * size, [-1] * size, [-1] * size, np.ones(size, dtype=bool)
    # Bases stay positive for every byte when the first 257 states are left to the root.
    free[:257] = False
    place, first_free, used = {0: 0}, 257, 257
    queue = [0]
    for node in queue:
        state = place[node]
        piece[state] = ends.get(node, -1)
        labels = np.array(sorted(children[node]), dtype=np.int64)
        if not len(labels):
            continue
        while not free[first_free]:
            first_free += 1
        # Single children fill the first gap; others go into the roomier end, or behind it.
        low = first_free if len(labels) == 1 else max(first_free, used - 4096)
        slots = np.flatnonzero(free[low : min(low + 4096, used + 1)]) + low
        starts = slots - labels[0] - 1
        fits = starts[free[starts[:, None] + labels + 1].all(axis=1)]
        at = int(fits[0]) if len(fits) else used
        if at + 1024 > size:
            base += [0] * size
            check += [-1] * size
            piece += [-1] * size
            free = np.append(free, np.ones(size, dtype=bool))
            size *= 2
        base[state] = at
        for c in labels.tolist():
            target = at + c + 1
            free[target] = False
            check[target] = state
            place[children[node][c]] = target
            queue.append(children[node][c])
        used = max(used, at + int(labels[-1]) + 1)
    # Room for every byte after the last state, so that a step needs no bound check.
    base, check, piece = (x[: used + 258] for x in (base, check, piece))
    lowest = min((s for s, p in zip(scores, plain) if p), default=0.0)
    return Vocabulary(base, check, piece, list(scores), bytes_of, byte_ids, lowest - UNKNOWN_PENALTY)


def load(model_file: str) -> Vocabulary:
    """Vocabulary of a SentencePiece model file.

    Unigram models have log scores.  The scores of other models are merge ranks;
    their pieces get the logarithm of a Zipf share of that rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    plain = [not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)) for i in ids]
    scores = [model.get_score(i) for i in ids]
    if all(s == round(s) for s in scores):
        total = np.log(sum(1 / (i + 1) for i in ids))
        scores = [-float(np.log1p(max(0.0, -s)) + total) for s in scores]
    return build([model.id_to_piece(i) for i in ids], scores, plain)


class Segmenter:
    """Best segmentation of whole texts."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        # Bytes of the longest piece, whose markers take three bytes for a space's one.
        self.longest = max((len(b) + 2 * b.count(b" ") for b in vocabulary.bytes_of), default=0)
        self.words = WordIds(lambda w: self.segment((MARKER + w.replace(" ", MARKER)).encode("utf-8", "replace")))
        self.by_word = not any(b.lstrip(b" ").count(b" ") for b in vocabulary.bytes_of)

    def segment(self, data: bytes) -> list[int]:
        """Viterbi over UTF-8 bytes; an unknown character is spelled in byte pieces."""
        base, check, piece, scores, _, byte_ids, unknown = self.v
        n = len(data)
        best, came, via = [0.0] + [-1e300] * n, [0] * (n + 1), [-1] * (n + 1)
        for start in range(n):
            c = data[start]
            if 0x80 <= c < 0xC0:
                continue
            score = best[start]
            char_end = start + (1 if c < 0x80 else 2 if c < 0xE0 else 3 if c < 0xF0 else 4)
            state, at, has_char = 0, start, False
            for byte in data[start : start + self.longest]:
                target = base[state] + byte + 1
                if check[target] != state:
                    break
                state = target
                at += 1
                found = piece[state]
                if found >= 0:
                    total = score + scores[found]
                    if total > best[at]:
                        best[at], came[at], via[at] = total, start, found
                    if at == char_end:
                        has_char = True
            if not has_char and score + unknown > best[char_end]:
                best[char_end], came[char_end], via[char_end] = score + unknown, start, -1
        out, at = [], n
        while at:
            start = came[at]
            if via[at] >= 0:
                out.append(via[at])
            else:
                out += [byte_ids[c] for c in reversed(data[start:at])]
            at = start
        return out[::-1]

    def ids(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Ids of each text; null and empty ones have none."""
        texts = [t.replace(MARKER, " ") if isinstance(t, str) else "" for t in texts]
        if not self.by_word:
            return [np.array(self.segment((MARKER + t.replace(" ", MARKER)).encode("utf-8", "replace")) if t else [], dtype=np.int32) for t in texts]
        even = [bool(t) and "  " not in t and t[0] != " " and t[-1] != " " for t in texts]
        found = iter(self.words.of_texts([t for t, e in zip(texts, even) if e]))
        return [next(found) if e else self.words.ids([u[1:] for u in _UNIT.findall(" " + t)] if t else []) for t, e in zip(texts, even)]


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with ``text`` replaced by ``ids``; null and empty texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rest = [f for f in docs.schema if f.name != "text"]

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        segmenter = Segmenter(shared.value)
        for batch in batches:
            yield batch.drop(columns="text").assign(ids=segmenter.ids(batch["text"]))

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest), "ids array<int>"])
    return docs.select(*(f.name for f in rest), "text").mapInPandas(encoded, schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with ``text`` after its other columns: bytes of the pieces, markers as spaces, without the leading one."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.bytes_of)

    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        piece = shared.value.__getitem__
        for batch in batches:
            texts = [b"".join(map(piece, [] if ids is None else ids.tolist()))[1:].decode("utf-8", "replace") for ids in batch["ids"]]
            yield batch.assign(text=texts)

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema), "text string"])
    return encoded.mapInPandas(decoded, schema)
