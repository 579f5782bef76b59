"""Indicators on whole arrays, against the same columns as window expressions."""

from __future__ import annotations

import pytest

from barsmith.operators import framed
from barsmith.operators.bars import base_bar_features
from barsmith.operators.indicators import WINDOW_INDICATORS
from barsmith.operators.recurrences import recurrent_indicators
from tests.test_bars_and_indicators import flat, frame, walk


def _windows(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("Window [")


def test_arrays_equal_windows(spark):
    # Made-up bars: a walk with unknown volumes, one without any, a flat series and series shorter than most frames.
    rows = [(*bar[:-1], None if i % 7 == 3 else bar[-1]) for i, bar in enumerate(walk(120))]
    rows += [(*bar[:-1], None) for bar in walk(40, "QUIET")]
    bars = frame(spark, rows + flat(40) + walk(12, "SHORT") + walk(1, "ONE")).repartition(3)
    native = bars
    for indicator in WINDOW_INDICATORS:
        native = indicator(native)
    values = lambda df: {(r.ticker, r.ts): r for r in df.select("ticker", "ts", *framed.COLUMNS).collect()}
    expected, got = values(native), values(recurrent_indicators(bars, ["framed"]))
    assert got.keys() == expected.keys()
    for at, row in expected.items():
        for column in framed.COLUMNS:
            x, y = row[column], got[at][column]
            assert (y is None) == (x is None) and (x is None or y == pytest.approx(x, rel=1e-12, abs=1e-12)), (at, column)
            assert x != 0 or str(y) == str(x), (at, column)
