"""Candle patterns on hand-built bars, landing rules, splits and ranks."""

from __future__ import annotations

import datetime as dt

import pytest

from barsmith.operators import splits as S
from barsmith.operators.patterns import PATTERN_NAMES, candlestick_patterns, pattern_columns
from barsmith.sources import landing

SCHEMA = "ticker string, ts timestamp, open double, high double, low double, close double, volume double"
START = dt.datetime(2024, 1, 1)


def neutral(n=15):
    # made-up quiet bars: body 1, range 2, shadows 0.5 each
    return [(10.0, 11.5, 9.5, 11.0) if i % 2 == 0 else (11.0, 11.5, 9.5, 10.0) for i in range(n)]


def run(spark, candles, names):
    rows = [("T", START + dt.timedelta(hours=i), o, h, l, c, 1.0) for i, (o, h, l, c) in enumerate(candles)]
    df = spark.createDataFrame(rows, SCHEMA)
    return candlestick_patterns(df, names).orderBy("ts").collect()[-1]


def test_names_are_the_table_order(spark):
    assert [n for n, _, _ in pattern_columns()] == PATTERN_NAMES
    assert len(PATTERN_NAMES) == 61 and len(set(PATTERN_NAMES)) == 61


def test_doji_hit_and_near_miss(spark):
    hit = run(spark, neutral() + [(10.0, 10.6, 9.4, 10.05)], ["cdldoji", "cdllongleggeddoji"])
    assert hit["cdldoji"] == 100 and hit["cdllongleggeddoji"] == 100
    miss = run(spark, neutral() + [(10.0, 10.6, 9.4, 10.3)], ["cdldoji"])
    assert miss["cdldoji"] == 0


def test_engulfing_and_three_outside(spark):
    bullish = neutral() + [(10.5, 10.7, 9.9, 10.0), (9.9, 11.2, 9.8, 11.0)]
    row = run(spark, bullish, ["cdlengulfing"])
    assert row["cdlengulfing"] == 100
    confirmed = run(spark, bullish + [(11.0, 11.6, 10.9, 11.5)], ["cdl3outside"])
    assert confirmed["cdl3outside"] == 100
    not_confirmed = run(spark, bullish + [(11.0, 11.1, 10.5, 10.8)], ["cdl3outside"])
    assert not_confirmed["cdl3outside"] == 0


def test_hammer_and_marubozu(spark):
    hammer = run(spark, neutral() + [(9.7, 9.82, 8.0, 9.8)], ["cdlhammer"])
    assert hammer["cdlhammer"] == 100
    maru = run(spark, neutral() + [(10.0, 13.0, 10.0, 13.0)], ["cdlmarubozu", "cdlclosingmarubozu", "cdlbelthold"])
    assert (maru["cdlmarubozu"], maru["cdlclosingmarubozu"], maru["cdlbelthold"]) == (100, 100, 100)


def test_hikkake_setup_and_confirmation(spark):
    base = neutral()
    setup = base + [(10.0, 12.0, 8.0, 11.0), (10.5, 11.5, 9.0, 10.6), (10.2, 11.0, 8.5, 10.4)]
    assert run(spark, setup, ["cdlhikkake"])["cdlhikkake"] == 100
    confirmed = setup + [(10.4, 11.8, 10.3, 11.7)]
    assert run(spark, confirmed, ["cdlhikkake"])["cdlhikkake"] == 200


def test_warm_up_rows_are_zero(spark):
    rows = [("T", START + dt.timedelta(hours=i), 10.0, 10.6, 9.4, 10.01, 1.0) for i in range(5)]
    out = candlestick_patterns(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(r[n] == 0 for r in out for n in PATTERN_NAMES)


def test_latest_delivery_wins_and_invalid_winner_is_quarantined(spark):
    schema = "batch_id bigint, ticker string, ts timestamp, open double, high double, low double, close double, volume double, fetched_at timestamp"
    t = START
    rows = [
        (1, "A", t, 1.0, 2.0, 0.5, 1.5, 1.0, t + dt.timedelta(hours=1)),
        (2, "A", t, 1.0, 2.0, 0.5, 1.6, 1.0, t + dt.timedelta(hours=2)),
        (3, "A", t + dt.timedelta(hours=1), 1.0, 2.0, 0.5, 1.5, 1.0, t + dt.timedelta(hours=2)),
        (4, "A", t + dt.timedelta(hours=1), 1.0, 0.9, 0.5, 1.5, 1.0, t + dt.timedelta(hours=3)),
        (5, "A", t + dt.timedelta(hours=2), float("nan"), 2.0, 0.5, 1.5, None, t + dt.timedelta(hours=3)),
    ]
    kept = landing.land_bars(spark.createDataFrame(rows, schema), ["ticker", "ts"]).orderBy("ts").collect()
    assert [r["batch_id"] for r in kept] == [2, 4, 5]
    assert [r["reason"] for r in kept] == [None, "high_below_body", "missing_price"]


def test_conflicting_macro_vintage_fails(spark):
    rows = [("YLD_1Y", dt.date(2024, 1, 2), 1.0, dt.date(2024, 1, 2)), ("YLD_1Y", dt.date(2024, 1, 2), 1.1, dt.date(2024, 1, 2))]
    obs = spark.createDataFrame(rows, "series_id string, obs_date date, value double, published_on date")
    with pytest.raises(Exception, match="conflicting"):
        landing.current_macro(obs).collect()
    ok = spark.createDataFrame(rows[:1] * 2, "series_id string, obs_date date, value double, published_on date")
    assert landing.current_macro(ok).count() == 1


def test_split_edges(spark):
    rows = [("A", dt.datetime(2024, 1, 1) + dt.timedelta(days=d), 1.0, 1.0, 1.0, 1.0, 1.0) for d in (0, 70, 71, 85, 86, 100)]
    out = S.temporal_split(spark.createDataFrame(rows, SCHEMA)).orderBy("ts").collect()
    assert [r["split"] for r in out] == ["train", "train", "validation", "validation", "test", "test"]


def test_multi_bar_reversals(spark):
    stars = neutral() + [(12.0, 12.2, 8.8, 9.0), (8.5, 8.65, 8.45, 8.6), (8.8, 10.6, 8.7, 10.5)]
    row = run(spark, stars, ["cdlmorningstar", "cdlmorningdojistar", "cdleveningstar"])
    assert (row["cdlmorningstar"], row["cdlmorningdojistar"], row["cdleveningstar"]) == (100, 100, 0)
    harami = run(spark, neutral() + [(10.0, 13.2, 9.8, 13.0), (11.5, 11.9, 11.4, 11.8)], ["cdlharami", "cdlharamicross"])
    assert (harami["cdlharami"], harami["cdlharamicross"]) == (-100, 0)
    piercing = run(spark, neutral() + [(12.0, 12.1, 8.9, 9.0), (8.5, 11.1, 8.4, 11.0)], ["cdlpiercing", "cdldarkcloudcover"])
    assert (piercing["cdlpiercing"], piercing["cdldarkcloudcover"]) == (100, 0)
    cloud = run(spark, neutral() + [(9.0, 12.1, 8.9, 12.0), (12.5, 12.6, 9.9, 10.0)], ["cdldarkcloudcover", "cdlpiercing"])
    assert (cloud["cdldarkcloudcover"], cloud["cdlpiercing"]) == (-100, 0)
