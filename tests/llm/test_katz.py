"""Language model against counts in dictionaries, and its probabilities against one."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from math import isclose, log10

import numpy as np
import pytest

from barsmith.llm import katz


def _tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall("[^\x20\x09-\x0d]+", lower), None]


def _counts(lines):
    words, pairs = Counter(), Counter()
    for tokens in lines:
        words.update(tokens)
        pairs.update(zip([None, *tokens], tokens))
    return words, pairs


def _discounts(counts):
    """Katz's rates for the counts 1 to 5; larger counts lose as much as 5 does."""
    n = Counter(counts.values())
    common = 6 * n[6] / n[1] if n[1] else 1
    kept = {}
    for r in range(1, 6):
        rate = ((r + 1) * n[r + 1] / n[r] / r - common) / (1 - common) if n[r] and common < 1 else 0
        kept[r] = r * rate if 0 < rate < 1 else r - 0.5
    return lambda c: kept[c] if c < 6 else c - (5 - kept[5])


class _Model:
    def __init__(self, lines):
        self.words, self.pairs = _counts(lines)
        self.total = sum(self.words.values())
        self.word_rate, self.pair_rate = _discounts(self.words), _discounts(self.pairs)
        self.unknown = 1 - sum(map(self.word_rate, self.words.values())) / self.total
        self.followers = defaultdict(list)
        for a, b in self.pairs:
            self.followers[a].append(b)

    def alone(self, word):
        return self.word_rate(self.words[word]) / self.total if word in self.words else self.unknown

    def after(self, before, word):
        if (before, word) in self.pairs:
            return self.pair_rate(self.pairs[before, word]) / self.words[before]
        if before not in self.words:
            return self.alone(word)
        seen = self.followers[before]
        share = sum(self.pair_rate(self.pairs[before, w]) for w in seen) / self.words[before]
        return (1 - share) / (1 - sum(map(self.alone, seen))) * self.alone(word)


@pytest.mark.parametrize("chunk_words", [katz.CHUNK_WORDS, 300])
def test_scores_match_dictionaries(spark, chunk_words):
    """Invented words, common ones far more often; copies, odd and long rows."""
    rng = np.random.default_rng(4)
    texts = [" ".join(f"W{int(w)}" for w in rng.zipf(1.4, rng.integers(1, 60)) if w < 500) for _ in range(200)]
    texts += [texts[0]] * 8 + [None, "", " \n", "w1", "never seen before", "é w1\x0bw2", "w1 w2 " * 3000]
    rows = [(i if i != 5 else None, t, i % 7 != 2 if i != 9 else None, "x") for i, t in enumerate(texts)] + [(3, texts[3], True, "x")]
    model = _Model([_tokens(t) for _, t, learn, _ in rows if learn])
    everything = [*model.words, "unseen"]
    assert all(isclose(sum(model.after(before, w) for w in everything), 1) for before in ("w1", "w2", None, "unseen"))
    found = katz.score(spark.createDataFrame(rows, "doc_id long, text string, learn boolean, word string").repartition(3), chunk_words).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    assert len(found) == len(rows)
    for row, (doc_id, text, *_) in zip(sorted(found, key=key), sorted(rows, key=key)):
        tokens = _tokens(text)
        assert (row.doc_id, row.n_tokens, row.n_known, row.train_tokens) == (doc_id, len(tokens), sum(t in model.words for t in tokens), model.total)
        assert isclose(row.base_score, sum(log10((model.words[t] + 1) / (model.total + len(model.words) + 1)) for t in tokens), rel_tol=1e-9)
        assert isclose(row.score, sum(log10(model.after(a, b)) for a, b in zip([None, *tokens], tokens)), rel_tol=1e-9)


def test_without_training_texts(spark):
    rows = spark.createDataFrame([(1, "a b", False)], "doc_id long, text string, learn boolean")
    row = katz.score(rows).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0, 0)
    assert katz.score(rows.limit(0)).count() == 0
