"""Vectorised words and word shingles of text batches.

A word is a longest run of characters other than space and the ASCII controls
tab to carriage return, with A-Z lower-cased.  All bytes of a batch are handled
at once in NumPy, so no Python code runs per word.  Words and shingles are
named by 64-bit hashes that depend on nothing but their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_BLOCK = 1 << 16


def _powers(base: int, count: int) -> np.ndarray:
    """``base ** 0 .. base ** (count - 1)`` modulo 2**64."""
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, _BLOCK)
_DOWN = _powers(_INVERSE, _BLOCK)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(texts: Sequence[str | None], max_bytes: int = 4 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a batch into runs of whole texts of about ``max_bytes``: (first position, UTF-8 texts)."""
    first, size, block = 0, 0, []
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "replace") if isinstance(text, str) else b""
        if block and size + len(data) > max_bytes:
            yield first, block
            first, size, block = i, 0, []
        block.append(data)
        size += len(data) + 1
    if block:
        yield first, block


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the bounds of each text's words (length ``len(texts) + 1``)."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    text_starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
    bounds = np.searchsorted(starts, text_starts)
    # A word's hash is a difference of running sums of byte values times powers of the base,
    # shifted back to the word's start.  All arithmetic wraps at 64 bits.
    values = _BYTE_VALUES[_LOWER[data]]
    for at in range(0, len(values), _BLOCK):
        part = values[at : at + _BLOCK]
        part *= _UP[: len(part)]
        if at:
            part *= np.uint64(pow(_BASE, at, 1 << 64))
    sums = np.empty(len(values) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(values, out=sums[1:])
    blocks = _powers(pow(_INVERSE, _BLOCK, 1 << 64), len(data) // _BLOCK + 1)
    back = _DOWN[starts % _BLOCK] * blocks[starts // _BLOCK]
    return mix((sums[ends] - sums[starts]) * back), bounds


def shingle_sets(texts: Sequence[bytes], size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct word shingles, ascending by hash, with bounds per text.

    A text with fewer than ``size`` words has its whole word sequence as its
    only shingle; a text without words has none.
    """
    words, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    salts = mix(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(n)])
    owner = np.repeat(np.arange(len(texts)), n)
    first = np.arange(out_bounds[-1]) - np.repeat(out_bounds[:-1] - bounds[:-1], n)
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    left = bounds[owner + 1] - first
    shingles = np.zeros(len(first), dtype=np.uint64)
    for j in range(size):
        shingles += np.where(left > j, padded[first + j] * salts[j], np.uint64(0))
    shingles = mix(shingles)
    kept = []
    for i in range(len(texts)):
        kept.append(np.unique(shingles[out_bounds[i] : out_bounds[i + 1]]))
    sizes = np.array([len(k) for k in kept], dtype=np.int64)
    flat = np.concatenate(kept) if kept else shingles
    return flat, np.concatenate([[0], np.cumsum(sizes)])
