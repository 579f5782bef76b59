"""Token ids of whole texts through a table of distinct words.

Tokenizers that never join characters across the start of a new word give a
text the ids of its words in a row.  Each distinct word is therefore encoded
once per worker; texts become look-ups and one NumPy gather.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The table starts afresh beyond this many words, which bounds a worker's memory.
MOST_WORDS = 1_200_000


def release_memory() -> None:
    """Give back what a reused worker still holds from earlier stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


class WordIds(dict):
    """Word -> row of a flat id table; unknown words are encoded on first sight."""

    def __init__(self, encode: Callable[[str], Sequence[int]], most_words: int = MOST_WORDS):
        super().__init__()
        self.encode, self.most_words = encode, most_words
        self._ids = np.empty(1 << 16, dtype=np.int32)
        self._ends = np.zeros(1 << 14, dtype=np.int64)

    def __missing__(self, word: str) -> int:
        ids, row = self.encode(word), len(self)
        if row + 2 > len(self._ends):
            self._ends = np.concatenate([self._ends, np.zeros_like(self._ends)])
        start = self._ends[row]
        end = start + len(ids)
        while end > len(self._ids):
            self._ids = np.concatenate([self._ids, np.empty_like(self._ids)])
        self._ids[start:end] = ids
        self._ends[row + 1] = end
        self[word] = row
        return row

    def ids(self, words: Sequence[str]) -> np.ndarray:
        """Ids of all words, one after the other."""
        return self._gather(self._rows(words))[0]

    def of_texts(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Ids of the words of each text; words stand between single spaces.

        Arrow splits the texts and finds the distinct words of all of them, so
        only those are looked up.
        """
        words = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        coded = words.flatten().dictionary_encode()
        ids, ends = self._gather(self._rows(coded.dictionary.to_pylist())[coded.indices.to_numpy()])
        last = np.cumsum(pc.list_value_length(words).to_numpy()) - 1
        return np.split(ids, ends[last[:-1]]) if len(last) else []

    def _rows(self, words: Sequence[str]) -> np.ndarray:
        if len(self) > self.most_words:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))

    def _gather(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the rows, one after the other, and where each row's end."""
        starts = self._ends[rows]
        counts = self._ends[rows + 1] - starts
        ends = np.cumsum(counts)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)
        return self._ids[at], ends
