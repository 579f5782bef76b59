"""Repair of conversations whose turns break the order system, user, assistant, user, assistant...

A conversation is repaired by the cheapest edits: keep a turn (free), give it
the role user or assistant (1), delete it (2), or insert an empty turn (5).
Blank and repeated turns must go, and a truncated turn that stays adds 5.

The edits come from dynamic programming over the turns.  Costs to the end are
computed backwards, but only those at every square root of the number of turns
are stored; walking forward, each block's costs are computed once more from the
stored ones, and the least edit that still reaches the lowest cost is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from math import isqrt

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barsmith.llm.tables import ranked

RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# Turns are put together in runs of 2 ** RUN_BITS, so no long conversation is sorted as one list.
RUN_BITS = 10

_SPACES = " \t\n\x0b\x0c\r"
# A turn's letter tells its role's initial and its state: whole, truncated, or to be deleted.
_WHOLE, _CUT, _GONE = "suao", "SUAO", "0123"
_INITIALS = str.maketrans(_CUT + _GONE, _WHOLE * 2)

# What was said last: nothing yet, system, user, assistant.  A conversation may end with the first or the last.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_REPLY = (_USER, _USER, _ASSISTANT, _USER)
_KEPT = {"s": {_START: _SYSTEM}, "u": {s: _USER for s in (_START, _SYSTEM, _ASSISTANT)}, "a": {_USER: _ASSISTANT}, "o": {}}
_NEVER = 1 << 60
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}

Costs = tuple[int, int, int, int]


def _with_inserts(costs: list[int]) -> Costs:
    """Costs if empty turns may be inserted first."""
    user = min(costs[_USER], INSERT + costs[_ASSISTANT])
    assistant = min(costs[_ASSISTANT], INSERT + costs[_USER])
    return min(costs[_START], INSERT + user), min(costs[_SYSTEM], INSERT + user), user, assistant


_END = _with_inserts([0, _NEVER, _NEVER, 0])


def _moves(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn in a state: (initial, cost, next state)."""
    yield "D", DELETE, state
    if turn in _GONE:
        return
    extra = TRUNCATED if turn in _CUT else 0
    kept = _KEPT[turn.lower()].get(state)
    if kept is not None:
        yield "K", extra, kept
    yield "R", extra + RELABEL, _REPLY[state]


_ALL_MOVES = {t: [list(_moves(t, s)) for s in range(4)] for t in _WHOLE + _CUT + _GONE}


def _before(turn: str, after: Costs) -> Costs:
    return _with_inserts([min(cost + after[to] for _, cost, to in moves) for moves in _ALL_MOVES[turn]])


def _edits(turns: str) -> tuple[int, str]:
    """Lowest cost of a repair, and the ASCII-least string of edit initials that reaches it."""
    block = isqrt(len(turns)) + 1
    stored, costs = {}, _END
    for i in range(len(turns) - 1, -1, -1):
        if (i + 1) % block == 0 or i + 1 == len(turns):
            stored[i // block] = costs
        costs = _before(turns[i], costs)
    total, state, edits = costs[_START], _START, []
    for number in range(len(stored)):
        part = turns[number * block : (number + 1) * block]
        ahead = [stored[number]]
        for turn in reversed(part):
            ahead.append(_before(turn, ahead[-1]))
        ahead.reverse()
        for turn, here, after in zip(part, ahead, ahead[1:]):
            while True:
                moves = [*_ALL_MOVES[turn][state], ("I", INSERT, _REPLY[state])]
                edit, _, to = min(m for m in moves if m[1] + (here if m[0] == "I" else after)[m[2]] == here[state])
                edits.append(edit)
                state = to
                if edit != "I":
                    break
    while _END[state]:
        edits.append("I")
        state = _REPLY[state]
    return total, "".join(edits)


def _illegal(turns: str) -> int:
    initials = turns.translate(_INITIALS)
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


@lru_cache(1 << 15)
def _short_report(turns: str) -> tuple[int, int, str]:
    return _illegal(turns), *_edits(turns)


@F.pandas_udf(StructType().add("illegal", "long").add("cost", "long").add("audit", "string"))
def _report(turns: pd.Series) -> pd.DataFrame:
    found = [_short_report(t) if len(t) < 100 else (_illegal(t), *_edits(t)) for t in turns]
    return pd.DataFrame(found, columns=["illegal", "cost", "audit"])


def _order() -> list[Column]:
    """Turns ascend, nulls first; those of one number by role and text."""
    return [F.col("turn"), F.col("role"), F.substring("text", 1, 32).alias("head"), F.xxhash64("text").alias("content")]


def audits(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation.

    ``turns`` holds conv_id, turn, role and text; other columns are ignored.
    Returns per conv_id: gaps (missing turn numbers), blank, duplicate and
    truncated turns by their first fault, illegal (neighbours whose roles may
    not follow each other), cost and audit (initials of keep, rerole, delete
    and insert in order; the ASCII-least of equally cheap ones).

    A null role or text counts as empty, a null turn comes first, and rows with
    a null conv_id are one conversation.  Rows alike in all columns are repeated
    turns.  An empty table has no conversation.  The audit is one string, so a
    conversation may have up to 2**31 turns; its texts are never gathered.
    """
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(_SPACES))
    state = F.when(text == "", 2).when(F.substring(text, -1, 1).isin(".", "!", "?"), 0).otherwise(1)
    initial = F.substring(F.coalesce("role", F.lit("")), 1, 1)
    who = F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(4)
    rows = _filled(turns).select("conv_id", *_order(), state.alias("state"), who.alias("who"))
    # Rows alike in everything travel as one.
    rows = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    key = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    rows = ranked(rows.withColumn("conv", key), ["conv"], ["turn", "role", "head", "content"])
    first = rows.groupBy("conv", "role", "content").agg(F.min("position").alias("position")).select("conv", "position", F.lit(True).alias("first"))
    rows = rows.join(first, ["conv", "position"], "left")

    blank, cut = F.col("state") == 2, F.col("state") == 1
    repeated = F.col("first").isNull()
    more = F.col("copies") - 1
    letters = F.when(blank | repeated, _GONE).when(cut, _CUT).otherwise(_WHOLE)
    again = F.repeat(F.substring(F.lit(_GONE), F.col("who"), F.lit(1)), more.cast("int"))
    rows = rows.withColumn("letter", F.concat(F.substring(letters, F.col("who"), F.lit(1)), again))
    runs = rows.groupBy("conv", F.shiftright("position", RUN_BITS).alias("run")).agg(
        F.first("conv_id").alias("conv_id"),
        _in_order("position", "letter").alias("letters"),
        F.sum(F.when(blank, F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(blank, 0).when(repeated, F.col("copies")).otherwise(more)).alias("duplicate"),
        F.sum((cut & ~repeated).cast("long")).alias("truncated"),
    )
    whole = runs.groupBy("conv").agg(
        F.first("conv_id").alias("conv_id"), _in_order("run", "letters").alias("letters"), *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated"))
    )
    numbers = rows.select("conv", "turn").distinct().groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    found = whole.join(numbers, "conv").withColumn("report", _report("letters"))
    return found.select("conv_id", "gaps", "blank", "duplicate", "truncated", "report.illegal", "report.cost", "report.audit")


def _filled(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))


def _in_order(by: str, text: str) -> Column:
    """The texts of a group, joined in ascending order of ``by``."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(by, text))), lambda r: r[text]), "")


def repaired(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns after the edits of ``audits``: conv_id, position, role, text.

    Turns are read as a stream, so a long conversation takes no more memory
    than its audit.  A conversation's turns lie in one partition, in order.
    """
    edits = audits.select("conv_id", F.lit(None).cast("string").alias("role"), "audit")
    rows = _filled(turns).select("conv_id", "role", "text", F.lit(True).alias("later"), *(c.alias(f"by_{i}") for i, c in enumerate(_order())))
    rows = rows.unionByName(edits.select("conv_id", "role", F.col("audit").alias("text"), F.lit(False).alias("later")), allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "later", *(f"by_{i}" for i in range(4)))
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "later", "role", "text").mapInArrow(_apply, f"conv_id {conv_type}, position long, role string, text string")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, audit, at, state, position = None, "", 0, _START, 0
    for batch in batches:
        out: list[tuple] = []

        def say(role: str, text: str) -> None:
            nonlocal position
            out.append((conv, position, role, text))
            position += 1

        def insert() -> None:
            nonlocal at, state
            while audit[at : at + 1] == "I":
                at, state = at + 1, _REPLY[state]
                say(_ROLES[state], "")

        for conv_id, later, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if not later:
                conv, audit, at, state, position = conv_id, text, 0, _START, 0
                insert()
                continue
            edit, at = audit[at], at + 1
            if edit == "K":
                state = _KEPT[role[0]][state]
                say(role, text)
            elif edit == "R":
                state = _REPLY[state]
                say(_ROLES[state], text)
            insert()
        columns = list(zip(*out)) or [()] * 4
        types = (batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "position", "role", "text"])


def digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of every conversation that ``repaired`` returns: lines ``role:text``, joined by newlines.

    A conversation without turns has no row.
    """
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    return turns.select("conv_id", "position", "role", "text").mapInArrow(_digest, f"conv_id {conv_type}, sha256 string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, state, kind = None, None, None
    row = lambda ids, found: pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(found, pa.string())], ["conv_id", "sha256"])
    for batch in batches:
        kind = batch.schema.field("conv_id").type
        ids, found = [], []
        for conv_id, position, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if position == 0:
                if state is not None:
                    ids.append(conv)
                    found.append(state.hexdigest())
                conv, state = conv_id, sha256()
            else:
                state.update(b"\n")
            state.update(f"{role}:{text}".encode("utf-8", "surrogatepass"))
        yield row(ids, found)
    if state is not None:
        yield row([conv], [state.hexdigest()])
