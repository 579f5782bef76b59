"""Conversation repair against a search over all edits.  All turns are made up for the test."""

from __future__ import annotations

import re
from hashlib import sha256
from heapq import heappop, heappush

import numpy as np
import pytest

from barsmith.llm import conversations

SPACES = " \t\n\x0b\x0c\r"


def _faults(turns):
    seen, faults = set(), []
    for _, role, text in turns:
        said = text.strip(SPACES)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    return faults


def _cheapest(turns, faults):
    """Edits in order of (cost, initials), extended one at a time until a whole repair comes first."""
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, roles, said = heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, said
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))

        def go(price, edit, ahead, *turn):
            new = roles + "".join(role[:1] or "-" for role, _ in turn)
            if re.fullmatch("(s?(ua)*u?)?", new):
                heappush(queue, (cost + price, edits + edit, at + ahead, new, said + turn))

        for role in ("user", "assistant"):
            go(5, "I", 0, (role, ""))
        if at < len(turns):
            _, role, text = turns[at]
            go(2, "D", 1)
            if faults[at] not in ("blank", "duplicate"):
                extra = 5 * (faults[at] == "truncated")
                go(extra, "K", 1, (role, text))
                for other in ("user", "assistant"):
                    go(extra + 1, "R", 1, (other, text))


@pytest.fixture(scope="module")
def table() -> list[tuple]:
    rng = np.random.default_rng(3)
    rows = []
    for conv in range(150):
        for turn in range(rng.integers(1, 12)):
            role = str(rng.choice(["user", "assistant", "system", "", "tool"], p=[0.42, 0.42, 0.1, 0.03, 0.03]))
            text = str(rng.choice(["Yes.", "No!", "Why", " \n", "", "Who? ", f"It is {turn}."], p=[0.1, 0.1, 0.1, 0.05, 0.05, 0.1, 0.5]))
            rows += [(conv, turn + int(turn > 5), role, text)] * (1 + int(rng.integers(0, 12) == 0))
    rows += [(None, None, "user", "One."), (None, 4, "assistant", "Two."), (900, None, None, None), (901, 2, "system", "Rules.")]
    return rows + [(902, i, ("user", "assistant")[i % 7 % 2], f"Long {i}.") for i in range(3000)]


def test_repairs_match_a_search_over_all_edits(spark, table):
    df = spark.createDataFrame([(*r, "x") for r in table], "conv_id long, turn long, role string, text string, letters string").repartition(4)
    audits = conversations.audits(df).cache()
    turns = conversations.repaired(df, audits)
    texts = {}
    for r in sorted(turns.collect(), key=lambda r: r.position):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert {r.conv_id: r.sha256 for r in conversations.digests(turns).collect()} == {c: sha256("\n".join(t).encode()).hexdigest() for c, t in texts.items()}
    found = {r.conv_id: r for r in audits.collect()}
    groups = {}
    for conv, turn, role, text in table:
        groups.setdefault(conv, []).append((turn, role or "", text or ""))
    assert found.keys() == groups.keys()
    for conv, rows in groups.items():
        rows.sort(key=lambda r: (r[0] is not None, r))
        faults, initials = _faults(rows), [r[1][:1] for r in rows]
        cost, edits, said = _cheapest(rows, faults)
        row = found[conv]
        assert (row.cost, row.audit, texts.get(conv, [])) == (cost, edits, [f"{r}:{t}" for r, t in said]), rows
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = {r[0] for r in rows} - {None}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.digests(conversations.repaired(none, conversations.audits(none))).count() == 0
