"""A hit and a near miss of each multi-bar candle pattern.

All bars are made up for the test.  Every case follows 15 quiet bars with a
body of 1 and a range of 2; the near miss changes only the last bar.
"""

from __future__ import annotations

import datetime as dt

import pytest

from barsmith.operators.patterns import candlestick_patterns

SCHEMA = "ticker string, ts timestamp, open double, high double, low double, close double, volume double"
START = dt.datetime(2024, 1, 1)
QUIET = [(10.0, 11.5, 9.5, 11.0) if i % 2 == 0 else (11.0, 11.5, 9.5, 10.0) for i in range(15)]

RISE, FALL = (10, 13.1, 9.9, 13), (13, 13.1, 9.9, 10)
LOW_STEP, HIGH_STEP = (10, 11.1, 9.9, 11), (12, 13.1, 11.9, 13)

# name: (code, bars before the last, last bar of the hit, last bar of the near miss)
CASES = {
    "cdl2crows": (-100, [RISE, (14.5, 14.6, 13.9, 14)], (14.3, 14.4, 11.9, 12), (14.3, 14.4, 13.4, 13.5)),
    "cdl3blackrows": (-100, [(11.4, 11.5, 9.95, 10), (10.8, 10.9, 8.95, 9)], (9.8, 9.9, 7.95, 8), (9.8, 9.9, 7, 8)),
    "cdl3inside": (-100, [RISE, (12, 12.3, 11.2, 11.5)], (11.5, 11.6, 8.9, 9), (11.5, 11.6, 10.4, 10.5)),
    "cdl3linestrike": (100, [LOW_STEP, (10.5, 12.1, 10.4, 12), (11.5, 13.1, 11.4, 13)], (13.2, 13.3, 9.4, 9.5), (13.2, 13.3, 10.4, 10.5)),
    "cdl3starsinsouth": (100, [(12, 12.1, 8, 10.5), (11.2, 11.3, 8.5, 10.2)], (10, 10.05, 9.45, 9.5), (9, 9.05, 8.35, 8.4)),
    "cdl3whitesoldiers": (100, [(10, 11.55, 9.9, 11.5), (10.8, 12.85, 10.7, 12.8)], (12, 14.05, 11.9, 14), (12, 14.9, 11.9, 14)),
    "cdlabandonedbaby": (-100, [RISE, (13.6, 13.7, 13.5, 13.62)], (13.3, 13.4, 11, 11.2), (13.3, 13.55, 11, 11.2)),
    "cdladvancedblock": (-100, [(10, 12.1, 9.9, 12), (11.5, 13.1, 11.4, 13)], (12.8, 14.8, 12.7, 13.6), (12.8, 15, 12.7, 14.9)),
    "cdlbreakaway": (
        100, [(13, 13.1, 10.9, 11), (10.5, 10.6, 9.4, 9.5), (9.6, 9.8, 8.8, 9), (8.9, 9.2, 7.9, 8)], (8, 10.9, 7.9, 10.8), (8, 10.9, 7.9, 10.4),
    ),
    "cdlconcealbabyswall": (
        100, [(12, 12.05, 10.45, 10.5), (10.4, 10.45, 8.95, 9), (8.8, 9.5, 8.1, 8.2)], (9.6, 9.7, 7.9, 8), (9.3, 9.4, 7.9, 8),
    ),
    "cdlcounterattack": (100, [(13, 13.1, 10.9, 11)], (9, 11.1, 8.9, 11.02), (9, 11.6, 8.9, 11.5)),
    "cdldojistar": (-100, [RISE], (13.5, 13.8, 13.2, 13.55), (12.95, 13.2, 12.5, 13)),
    "cdleveningdojistar": (-100, [RISE, (13.5, 13.8, 13.2, 13.55)], (13.2, 13.3, 10.9, 11), (15.2, 15.3, 13.05, 13.1)),
    "cdleveningstar": (-100, [RISE, (13.5, 14.2, 13.3, 14)], (13.2, 13.3, 10.9, 11), (15.2, 15.3, 13.05, 13.1)),
    "cdlgapsidesidewhite": (100, [LOW_STEP, (11.5, 12.6, 11.4, 12.5)], (11.52, 12.6, 11.4, 12.5), (11.9, 13, 11.8, 12.9)),
    "cdlharamicross": (-100, [RISE], (11.5, 11.9, 11.1, 11.55), (13.2, 13.5, 13.1, 13.25)),
    "cdlhikkakemod": (100, [(10, 13, 8, 11), (10.5, 12.5, 8.5, 8.7), (10, 12, 9, 10.5)], (9.8, 11.5, 8.8, 10), (9.8, 11.5, 9.2, 10)),
    "cdlhomingpigeon": (100, [FALL], (12, 12.2, 11.3, 11.5), (10.4, 10.5, 9.7, 9.8)),
    "cdlidentical3crows": (-100, [(13, 13.1, 11.95, 12), (12.02, 12.1, 10.95, 11)], (11.03, 11.1, 9.95, 10), (11.5, 11.6, 9.95, 10)),
    "cdlinneck": (-100, [FALL], (9.5, 10.2, 9.4, 10.05), (9.5, 10.6, 9.4, 10.5)),
    "cdlkicking": (100, [(14, 14.05, 9.95, 10)], (14.5, 16.55, 14.45, 16.5), (13.9, 16.55, 13.85, 16.5)),
    # The longer of the two bars gives the sign.
    "cdlkickingbylength": (-100, [(14, 14.05, 9.95, 10)], (14.5, 16.55, 14.45, 16.5), (13.9, 16.55, 13.85, 16.5)),
    "cdlladderbottom": (
        100, [(13, 13.1, 11.9, 12), (12.5, 12.6, 11.4, 11.5), (12, 12.1, 10.9, 11), (11, 11.6, 10.4, 10.5)], (11.2, 12.6, 11.1, 12.5), (11.2, 12.6, 11.1, 11.5),
    ),
    "cdlmatchinglow": (100, [(13, 13.1, 10.9, 11)], (12, 12.1, 10.9, 11.03), (12, 12.1, 10.9, 11.5)),
    "cdlonneck": (-100, [(13, 13.1, 9.5, 10)], (9, 9.6, 8.9, 9.52), (9, 9.9, 8.9, 9.8)),
    "cdlrickshawman": (100, [], (10.5, 11.5, 9.5, 10.55), (11.3, 11.5, 9.5, 11.35)),
    "cdlrisefall3methods": (
        100, [RISE, (12.5, 12.6, 11.9, 12), (12, 12.1, 11.4, 11.5), (11.5, 11.6, 10.9, 11)], (11.5, 13.8, 11.4, 13.7), (11.5, 13.8, 11.4, 12.9),
    ),
    "cdlseparatinglines": (100, [(12, 12.1, 10.9, 11)], (12.02, 14.1, 12, 14), (12.5, 14.6, 12.48, 14.5)),
    "cdlstalledpattern": (-100, [(10, 12.1, 9.9, 12), (11.5, 13.65, 11.4, 13.6)], (13.5, 14, 13.4, 13.9), (12.3, 14.6, 12.2, 14.5)),
    "cdlsticksandwich": (100, [(12, 12.1, 10.9, 11), (11.5, 13.1, 11.4, 13)], (13, 13.1, 10.9, 11.03), (13, 13.1, 10.9, 11.5)),
    "cdltasukigap": (100, [LOW_STEP, HIGH_STEP], (12.5, 12.6, 11.4, 11.5), (12.1, 12.2, 10.8, 10.9)),
    "cdlthrusting": (-100, [FALL], (9.5, 11.1, 9.4, 11), (9.5, 12.1, 9.4, 12)),
    "cdltristar": (-100, [(11, 11.3, 10.7, 11.05), (11.5, 11.8, 11.2, 11.55)], (11.2, 11.5, 10.9, 11.25), (11.7, 12, 11.4, 11.75)),
    "cdlunique3river": (100, [FALL, (11.5, 11.6, 9, 10.5)], (9.5, 10, 9.4, 9.9), (8.8, 9.3, 8.7, 9.2)),
    "cdlupsidegap2crows": (-100, [RISE, (14, 14.1, 13.5, 13.6)], (14.3, 14.4, 13.2, 13.3), (14.3, 14.4, 12.8, 12.9)),
    "cdlxsidegap3methods": (100, [LOW_STEP, HIGH_STEP], (12.5, 12.6, 10.4, 10.5), (12.5, 12.6, 11.4, 11.5)),
}

# The retreat after the first bar may reach halfway into its body.
MAT_HOLD = [RISE, (13.9, 14, 13.4, 13.5), (13.3, 13.4, 12.7, 12.8), (12.9, 13, 12.2, 12.3)]


def last_bars(spark, series, names, **options):
    """Pattern codes on the last bar of each named series."""
    rows = [
        (name, START + dt.timedelta(hours=i), *map(float, bar), 1.0) for name, bars in series.items() for i, bar in enumerate(QUIET + bars)
    ]
    last = {name: START + dt.timedelta(hours=len(QUIET + bars) - 1) for name, bars in series.items()}
    out = candlestick_patterns(spark.createDataFrame(rows, SCHEMA), names, **options).collect()
    return {r["ticker"]: r for r in out if r["ts"] == last[r["ticker"]]}


@pytest.fixture(scope="module")
def codes(spark):
    series = {}
    for name, (_, before, hit, miss) in CASES.items():
        series[f"{name} hit"] = [*before, hit]
        series[f"{name} miss"] = [*before, miss]
    return last_bars(spark, series, list(CASES))


@pytest.mark.parametrize("name", CASES)
def test_hit_and_near_miss(codes, name):
    assert (codes[f"{name} hit"][name], codes[f"{name} miss"][name]) == (CASES[name][0], 0)


def test_mat_hold_needs_a_penetration(spark):
    series = {"hit": [*MAT_HOLD, (12.6, 14.6, 12.5, 14.5)], "miss": [*MAT_HOLD, (12.6, 14.6, 12.5, 13.9)]}
    found = last_bars(spark, series, ["cdlmathold"], penetration=0.5)
    assert (found["hit"]["cdlmathold"], found["miss"]["cdlmathold"]) == (100, 0)
    assert last_bars(spark, series, ["cdlmathold"])["hit"]["cdlmathold"] == 0
