"""Barrier labels, correlations, quoted costs and completed bars against plain loops."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from barsmith.operators.barriers import barrier_labels
from barsmith.operators.correlations import pair_correlations

T0 = dt.datetime(2024, 3, 1)
BARS = "ticker string, ts timestamp, open double, high double, low double, close double, volume double"


def test_barrier_labels_match_a_loop(spark):
    """Made-up prices that often reach both barriers in one bar."""
    rng = np.random.default_rng(2)
    bars = []
    for ticker, size, spread in (("A", 200, 0.004), ("B", 200, 0.02), ("C", 30, 0.01), ("D", 31, 0.0)):
        close = 100 * np.exp(np.cumsum(rng.normal(0, spread / 2, size)))
        bars += [(ticker, T0 + dt.timedelta(hours=int(i)), c, c * (1 + spread), c * (1 - spread), float(c), 0.0) for i, c in enumerate(close.tolist())]
    got = {(r.ticker, r.ts): tuple(r)[2:] for r in barrier_labels(spark.createDataFrame(bars, BARS)).collect()}
    assert len(got) == len(bars)
    outcomes = set()
    for i, (ticker, ts, _, _, _, close, _) in enumerate(bars):
        ahead = [b for b in bars[i + 1 : i + 31] if b[0] == ticker]
        expected = (None,) * 4
        if len(ahead) == 30:
            expected = ("time", 30, ahead[-1][1], ahead[-1][5] / close)
            for held, (_, at, _, high, low, _, _) in enumerate(ahead, 1):
                if low / close <= 0.99 or high / close >= 1.02:
                    expected = ("stop", held, at, 0.99) if low / close <= 0.99 else ("take", held, at, 1.02)
                    break
        assert got[ticker, ts] == expected
        outcomes.add(expected[0])
    assert outcomes == {None, "time", "stop", "take"}


def test_pair_correlations_match_numpy(spark):
    """Made-up growth over several blocks of hours, with gaps, a flat series and one shared hour."""
    rng = np.random.default_rng(6)
    hours = 2500
    common = rng.normal(0, 0.001, hours)
    series = {f"T{k}": 1 + common * k + rng.normal(0, 0.001, hours) for k in range(4)}
    series["FLAT"] = np.full(hours, 1.0001)
    for values in series.values():
        values[rng.random(hours) < 0.2] = np.nan
    series["ONE"] = np.full(hours, np.nan)
    series["ONE"][np.flatnonzero(~np.isnan(series["T1"]))[5]] = 1.1
    rows = [(t, T0 + dt.timedelta(hours=i), None if np.isnan(v) else float(v)) for t, values in series.items() for i, v in enumerate(values)]
    got = {(r.ticker_a, r.ticker_b): (r.hours, r.correlation) for r in pair_correlations(spark.createDataFrame(rows, "ticker string, ts timestamp, g double"), "g", 1.0).collect()}
    names = sorted(series)
    expected = {}
    for i, a in enumerate(names):
        for b in names[i + 1 :]:
            both = ~np.isnan(series[a]) & ~np.isnan(series[b])
            if both.any():
                flat = min(np.ptp(series[a][both]), np.ptp(series[b][both])) == 0
                expected[a, b] = (both.sum(), None if flat else pytest.approx(np.corrcoef(series[a][both], series[b][both])[0, 1], rel=1e-9))
    assert got == expected
