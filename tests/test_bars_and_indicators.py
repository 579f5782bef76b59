"""Hand-built bar cases: warm-ups, zero denominators, ordering, recurrences."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from barsmith.operators import bars as B
from barsmith.operators import indicators as I
from barsmith.operators.recurrences import recurrent_indicators

SCHEMA = "ticker string, ts timestamp, open double, high double, low double, close double, volume double"
START = dt.datetime(2024, 1, 1)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def ramp(n=120, ticker="RAMP"):
    # made-up prices for the test: a steady ramp 1..n
    return [(ticker, START + dt.timedelta(hours=i), i + 1.0, i + 1.5, i + 0.5, i + 1.0, 10.0) for i in range(n)]


def flat(n=40, ticker="FLAT"):
    # made-up prices for the test: a bar that never moves and never trades
    return [(ticker, START + dt.timedelta(hours=i), 5.0, 5.0, 5.0, 5.0, 0.0) for i in range(n)]


def walk(n=300, ticker="WALK", seed=3):
    # made-up random walk in whole cents so window sums are exact
    rnd = random.Random(seed)
    price, rows = 100.0, []
    for i in range(n):
        o = price
        c = round(max(1.0, o + rnd.choice([-3, -2, -1, 0, 1, 2, 3]) * 0.01 * rnd.randint(1, 20)), 2)
        h = round(max(o, c) + rnd.randint(0, 30) * 0.01, 2)
        lo = round(min(o, c) - rnd.randint(0, 30) * 0.01, 2)
        rows.append((ticker, START + dt.timedelta(hours=i), o, h, lo, c, float(rnd.randint(0, 1000))))
        price = c
    return rows


def by_ts(df, *cols):
    return [tuple(r) for r in df.orderBy("ts").select(*cols).collect()]


def test_ramp_warmups(spark):
    df = frame(spark, ramp())
    feats = by_ts(B.base_bar_features(df), "sma10", "growth_1h", "growth_future_1h")
    assert all(v[0] is None for v in feats[:9])
    assert feats[9][0] == pytest.approx(5.5)
    assert feats[0][1] is None and feats[-1][2] is None
    roc = by_ts(I.rate_of_change(df), "mom")
    assert all(v[0] is None for v in roc[:10]) and all(v[0] == pytest.approx(10.0) for v in roc[10:])
    rsi = by_ts(recurrent_indicators(df, ["rsi"]), "rsi")
    assert all(v[0] is None for v in rsi[:14]) and all(v[0] == pytest.approx(100.0) for v in rsi[14:])


def test_flat_bars_give_zero_not_errors(spark):
    df = frame(spark, flat())
    row = I.commodity_channel_index(I.money_flow_index(I.stochastic_oscillators(I.price_transforms(df)))) \
        .orderBy(F.col("ts").desc()).first()
    assert row["bop"] == 0.0 and row["willr"] == 0.0 and row["cci"] == 0.0 and row["mfi"] == 0.0
    feats = B.base_bar_features(df).orderBy(F.col("ts").desc()).first()
    assert feats["high_minus_low_relative"] == 0.0


def test_gap_counts_rows_not_hours(spark):
    friday = dt.datetime(2024, 1, 5, 21)
    monday = dt.datetime(2024, 1, 8, 0)
    rows = [("GAP", friday, 1.0, 1.0, 1.0, 2.0, 1.0), ("GAP", monday, 1.0, 1.0, 1.0, 3.0, 1.0)]
    out = by_ts(B.base_bar_features(frame(spark, rows)), "growth_1h", "weekday")
    assert out[1][0] == pytest.approx(1.5) and out[0][1] == 4 and out[1][1] == 0


def test_order_and_other_tickers_do_not_matter(spark):
    rows = walk(ticker="A") + walk(ticker="B", seed=9)
    shuffled = rows[:]
    random.Random(1).shuffle(shuffled)
    alone = frame(spark, walk(ticker="A")).repartition(3)
    mixed = frame(spark, shuffled).repartition(5)
    families = ["rsi", "adx", "macd", "atr", "adosc", "trix"]
    a = recurrent_indicators(alone, families).orderBy("ts").collect()
    b = recurrent_indicators(mixed, families).filter("ticker = 'A'").orderBy("ts").collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
    fa = I.aroon(B.base_bar_features(alone)).orderBy("ts").collect()
    fb = I.aroon(B.base_bar_features(mixed)).filter("ticker = 'A'").orderBy("ts").collect()
    assert [tuple(r) for r in fa] == [tuple(r) for r in fb]


def _loop_rsi(closes, n=14):
    out = [None] * len(closes)
    gains = [max(closes[i] - closes[i - 1], 0) for i in range(1, len(closes))]
    losses = [max(closes[i - 1] - closes[i], 0) for i in range(1, len(closes))]
    g, d = sum(gains[:n]) / n, sum(losses[:n]) / n
    out[n] = 0.0 if g + d == 0 else 100 * g / (g + d)
    for i in range(n + 1, len(closes)):
        g = (g * (n - 1) + gains[i - 1]) / n
        d = (d * (n - 1) + losses[i - 1]) / n
        out[i] = 0.0 if g + d == 0 else 100 * g / (g + d)
    return out


def _loop_ema(values, n, seed_row, seed_from):
    out = [None] * len(values)
    e = sum(values[seed_from:seed_row + 1]) / (seed_row - seed_from + 1)
    out[seed_row] = e
    for i in range(seed_row + 1, len(values)):
        e = values[i] * (2 / (n + 1)) + e * (1 - 2 / (n + 1))
        out[i] = e
    return out


def test_recurrences_match_plain_loops(spark):
    rows = walk()
    closes = [r[5] for r in rows]
    got = by_ts(recurrent_indicators(frame(spark, rows), ["rsi", "macd", "atr"]), "rsi", "macd", "atr")
    expected_rsi = _loop_rsi(closes)
    e12, e26 = _loop_ema(closes, 12, 25, 14), _loop_ema(closes, 26, 25, 0)
    for i, (r, m, _) in enumerate(got):
        if expected_rsi[i] is None:
            assert r is None
        else:
            assert r == pytest.approx(expected_rsi[i], rel=1e-9)
        if i < 33:
            assert m is None
        else:
            assert m == pytest.approx(e12[i] - e26[i], rel=1e-9, abs=1e-12)
    trs = [None] + [max(rows[i][3] - rows[i][4], abs(rows[i][3] - closes[i - 1]), abs(rows[i][4] - closes[i - 1]))
                    for i in range(1, len(rows))]
    atr = sum(trs[1:15]) / 14
    assert got[14][2] == pytest.approx(atr)
    for i in range(15, len(rows)):
        atr = (atr * 13 + trs[i]) / 14
    assert got[-1][2] == pytest.approx(atr)
    assert all(0 <= r <= 100 for r, _, _ in got if r is not None)


def test_hilbert_period_follows_a_sine(spark):
    # made-up sine wave of period 20 bars
    rows = [("SINE", START + dt.timedelta(hours=i), 0.0, 0.0, 0.0, 100 + 10 * math.sin(2 * math.pi * i / 20), 0.0)
            for i in range(400)]
    for r in range(len(rows)):
        t, ts, _, _, _, c, v = rows[r]
        rows[r] = (t, ts, c, c + 0.1, c - 0.1, c, v)
    out = by_ts(recurrent_indicators(frame(spark, rows), ["hilbert"]), "ht_dcperiod", "ht_trendmod")
    tail = [p for p, _ in out[300:]]
    assert sum(tail) / len(tail) == pytest.approx(20, abs=2.0)
    assert all(m in (0, 1) for _, m in out)


def test_accumulation_is_append_stable(spark):
    rows = walk(200)
    short = by_ts(I.accumulation_volume(frame(spark, rows[:150])), "ad", "obv")
    long = by_ts(I.accumulation_volume(frame(spark, rows)), "ad", "obv")
    for a, b in zip(long[:150], short):
        assert a == pytest.approx(b)


def test_first_and_last_rows_in_order(spark):
    rows = spark.createDataFrame([(3, "c"), (None, "n"), (1, "b"), (1, "a"), (2, "d")], "x int, y string")
    names = lambda df: [r.y for r in df.collect()]
    assert names(B.ordered_slice(rows, ["x", "y"], 3)) == ["n", "a", "b"]
    assert names(B.ordered_slice(rows, ["x", "y"], 2, last=True)) == ["d", "c"]
    assert names(B.ordered_slice(rows, ["x", "y"], 9, last=True)) == ["n", "a", "b", "d", "c"]
    assert names(B.ordered_slice(rows, ["x", "y"], 0, last=True)) == []
