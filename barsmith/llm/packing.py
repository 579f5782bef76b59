"""Pack token streams into fixed windows, in order, with little padding.

Documents follow one another in table order.  Windows are cut after documents
or sentences where the sum of padding and cut penalties is least: a dynamic
programme over the possible cuts whose minimum over all starts within reach is
kept in a monotone queue, so its time grows with the number of cuts.
"""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.word_ids import WordIds, release_memory

WINDOW = 2048
END_ID = 1
# In tokens of padding: what it costs to cut a document after a sentence, or elsewhere.
SENTENCE_CUT, WORD_CUT = 4.0, 16.0
# Without any sentence end for this long, a cut between tokens is allowed.
LONGEST_UNCUT = 32
# Tokens that are planned together, and bytes of text that are encoded together
# (a longer text alone); they bound the memory of a task.
BLOCK_TOKENS = 1 << 20
BLOCK_BYTES = 1 << 21
# Words whose ids are remembered; rare words fill a larger table without saving time.
MOST_WORDS = 400_000

# Split pattern of the byte-level BPE vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Marks a text's first word, and stands for the ids of a word that cannot be encoded alone.
_FIRST, _UNEVEN = "\0", -1

PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_PIECES = pa.schema([(name, pa.binary() if name == "ids" else pa.int64()) for name in PIECE_SCHEMA.replace(",", "").split()[::2]])


class Encoder:
    """Byte-level BPE ids of whole texts, from a file of ranks."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.bpe = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self.words = WordIds(self._word, MOST_WORDS)
        self.ends_sentence = np.zeros(max(table.values()) + 1, dtype=bool)
        self.starts_word = np.zeros_like(self.ends_sentence)
        for token, i in table.items():
            self.ends_sentence[i] = token[-1:] in b".!?\n" and token[-1:] != b""
            self.starts_word[i] = token[:1] in b" \n"

    def ids(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Ids of each text.

        Where white space stands next to a space or at either end, words do not
        split cleanly and the text is encoded whole.
        """
        texts = [t if isinstance(t, str) else "" for t in texts]
        # The first word of a text has no space before it.
        found = self.words.of_texts([_FIRST + t for t in texts])
        return [np.array(self.bpe.encode_ordinary(t), dtype=np.int32) if len(f) and f.min() < 0 else f for t, f in zip(texts, found)]

    def _word(self, word: str) -> list[int]:
        first = word[:1] == _FIRST
        if first:
            word = word[1:]
            if not word:
                return [_UNEVEN]
        if not word or word[0].isspace() or word[-1].isspace() or _FIRST in word:
            return [_UNEVEN]
        return self.bpe.encode_ordinary(word if first else " " + word)


def text_runs(sizes: Sequence[int], most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of whole texts of at most ``most`` bytes, or of one longer text: (first, number)."""
    first, total = 0, 0
    for i, size in enumerate(sizes):
        if i > first and total + size > most:
            yield first, i - first
            first, total = i, 0
        total += size
    if len(sizes):
        yield first, len(sizes) - first


def plan_cuts(cuts: list[int], penalties: list[float], window: int = WINDOW) -> list[int]:
    """Ends of the windows, a subset of ``cuts``, with the least padding plus penalties.

    ``cuts`` ascends, its steps are at most ``window`` and the last one is the
    end of the stream, which starts at 0.
    """
    best, came_from = [0.0], [0]
    at = [0, *cuts]
    queue = deque([(0.0, 0)])
    for j, (end, penalty) in enumerate(zip(cuts, penalties), 1):
        while end - at[queue[0][1]] > window:
            queue.popleft()
        least, i = queue[0]
        cost = least + window - end + penalty
        best.append(cost)
        came_from.append(i)
        value = cost + end
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    ends, j = [], len(cuts)
    while j:
        ends.append(at[j])
        j = came_from[j]
    return ends[::-1]


def powers_of_two(start: int, end: int, window: int) -> list[int]:
    """Ends of sequences from ``start`` to ``end`` that need no padding: one full window, or powers of two."""
    ends = []
    while start < end:
        left = end - start
        start += left if left == window else 1 << (left.bit_length() - 1)
        ends.append(start)
    return ends


class _Stream:
    """Tokens of a run of documents that wait to be cut."""

    def __init__(self, encoder: Encoder, window: int, first_sequence: int):
        self.encoder, self.window, self.sequence = encoder, window, first_sequence
        self.docs: list[tuple[int | None, np.ndarray, int]] = []  # id, tokens left, tokens already given out
        self.size = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append((doc_id, np.append(ids, np.int32(END_ID)), 0))
        self.size += len(ids) + 1

    def _cuts(self, tokens: np.ndarray, doc_ends: np.ndarray) -> tuple[list[int], list[float]]:
        penalty = np.full(len(tokens) + 1, np.inf)
        sentence = self.encoder.ends_sentence[tokens[:-1]] & self.encoder.starts_word[tokens[1:]]
        penalty[np.flatnonzero(sentence) + 1] = SENTENCE_CUT
        penalty[doc_ends] = 0
        cuts = np.flatnonzero(np.isfinite(penalty))
        gaps = np.diff(cuts, prepend=0)
        for i in np.flatnonzero(gaps > LONGEST_UNCUT):
            penalty[cuts[i] - gaps[i] + LONGEST_UNCUT : cuts[i] : LONGEST_UNCUT] = WORD_CUT
        penalty[0] = np.inf
        cuts = np.flatnonzero(np.isfinite(penalty))
        return cuts.tolist(), penalty[cuts].tolist()

    def flush(self, last: bool) -> pd.DataFrame:
        """Pieces of all finished windows; unless ``last``, the final window stays for later tokens."""
        tokens = np.concatenate([d[1] for d in self.docs])
        doc_ends = np.cumsum([len(d[1]) for d in self.docs])
        windows = plan_cuts(*self._cuts(tokens, doc_ends), self.window)
        end = windows.pop()
        if last:
            windows += powers_of_two(windows[-1] if windows else 0, end, self.window)
        limit = windows[-1] if windows else 0
        bounds = np.unique(np.concatenate([[0], windows, doc_ends[doc_ends <= limit]])).astype(np.int64)
        starts, ends = bounds[:-1], bounds[1:]
        doc = np.searchsorted(doc_ends, starts, side="right")
        doc_starts = doc_ends - [len(d[1]) for d in self.docs]
        sequence = np.searchsorted(windows, starts, side="right")
        window_starts = np.array([0, *windows], dtype=np.int64)
        given = np.array([d[2] for d in self.docs])
        out = pd.DataFrame({
            "doc_id": pd.array([self.docs[i][0] for i in doc], dtype="Int64"),
            "start": starts - doc_starts[doc] + given[doc],
            "length": ends - starts,
            "ids": [tokens[a:b].astype("<u4").tobytes() for a, b in zip(starts, ends)],
            "doc_tokens": (doc_ends - doc_starts + given)[doc],
            "sequence_id": self.sequence + sequence,
            "offset": starts - window_starts[sequence],
        })
        self.sequence += len(windows)
        left = int(np.searchsorted(doc_ends, limit, side="right"))
        self.docs = self.docs[left:]
        if self.docs:
            doc_id, ids, before = self.docs[0]
            cut = limit - int(doc_starts[left])
            self.docs[0] = (doc_id, ids[cut:], before + cut)
        self.size = len(tokens) - limit
        return out


def pack(docs: DataFrame, ranks_file: str, window: int = WINDOW) -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``window`` tokens.

    ``ranks_file`` is a byte-level BPE vocabulary as base64 tokens with ranks;
    each document ends with id 1.  Every token lies in exactly one piece:
    doc_id, start (tokens of the document before it), length, ids (little-endian
    unsigned 32-bit), doc_tokens, sequence_id, offset.  Null and empty texts are
    a single id.  Every input partition is packed where it is read.  What is left
    at its end becomes sequences of a power of two, which need no padding.  Rows
    repeat, clash or lack a doc_id freely.
    """
    with open(ranks_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        encoder = Encoder(ranks.value)
        stream = _Stream(encoder, window, TaskContext.get().partitionId() << 40)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_pylist()
            for run in text_runs(sizes):
                part = batch.slice(*run)
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.ids(part["text"].to_pylist())):
                    stream.add(doc_id, ids)
                    if stream.size >= BLOCK_TOKENS:
                        yield pa.RecordBatch.from_pandas(stream.flush(last=False), _PIECES)
                release_memory()
        if stream.size:
            yield pa.RecordBatch.from_pandas(stream.flush(last=True), _PIECES)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(packed, PIECE_SCHEMA)
