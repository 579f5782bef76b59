"""The 61 candlestick patterns as window expressions over one candle frame.

Each pattern is ``when(rule, code).otherwise(0)`` over the lagged measures
of ``functions.candles.candle_frame``; the whole set is one projection after
one sort per ticker, with no Python in the execution path.  A pattern is 0
on a ticker's first ``warm`` rows (too little history for its thresholds)
and whenever a comparison is undecidable.  ``penetration`` is the fraction
of the first body that the star patterns must reach into; 0 by default.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.candles import (
    DEPTH,
    Bar,
    body_gap_down,
    body_gap_up,
    candle_frame,
    range_gap_down,
    range_gap_up,
)

def _code(rule: Column, code: Column | int) -> Column:
    return F.when(F.coalesce(rule, F.lit(False)), code if isinstance(code, Column) else F.lit(code)).otherwise(0)


def _engulfing_at(x: Bar, y: Bar) -> Column:
    """Bar x's body engulfs bar y's (x the later bar)."""
    return (x.white & y.black & (x.c > y.o) & (x.o < y.c)) | (x.black & y.white & (x.o > y.c) & (x.c < y.o))


def _between(x: Column, lo: Column, hi: Column) -> Column:
    return (x >= lo) & (x <= hi)


def _hikkake_setup(modified: bool) -> tuple[list[Column], list[Column]]:
    """Setup flag and direction at lags 0..3 (direction +1 bullish, -1 bearish)."""
    flags, dirs = [], []
    for k in range(4):
        x0, x1, x2 = Bar(k), Bar(k + 1), Bar(k + 2)
        inside = (x1.h < x2.h) & (x1.l > x2.l)
        bull = (x0.h < x1.h) & (x0.l < x1.l)
        bear = (x0.h > x1.h) & (x0.l > x1.l)
        if modified:
            x3 = Bar(k + 3)
            inside = inside & (x2.h < x3.h) & (x2.l > x3.l)
            bull = bull & (x2.c <= x2.l + x2.near)
            bear = bear & (x2.c >= x2.h - x2.near)
        flags.append(F.coalesce(inside & (bull | bear), F.lit(False)))
        dirs.append(F.when(bull, F.lit(1)).otherwise(F.lit(-1)))
    return flags, dirs


def _hikkake(modified: bool) -> Column:
    """Setup (+-100) or its confirmation (+-200) within three bars.

    The latest setup in the previous three bars is confirmed by the first
    close beyond the inside bar's high (bullish) or low (bearish); a newer
    setup replaces an older one and a setup confirms only once.
    """
    flags, dirs = _hikkake_setup(modified)

    def confirms(at: int, setup: int) -> Column:
        # close of the bar `at` rows back beyond the inside bar before the setup `setup` rows back
        inside = Bar(setup + 1)
        close = Bar(at).c
        return F.coalesce(
            ((dirs[setup] > 0) & (close > inside.h)) | ((dirs[setup] < 0) & (close < inside.l)),
            F.lit(False),
        )

    result = F.when(flags[0], 100 * dirs[0])
    for k in (1, 2, 3):
        newer_absent = F.lit(True)
        for m in range(1, k):
            newer_absent = newer_absent & ~flags[m]
        earlier_unconfirmed = F.lit(True)
        for m in range(1, k):
            earlier_unconfirmed = earlier_unconfirmed & ~confirms(m, k)
        rule = flags[k] & newer_absent & earlier_unconfirmed & confirms(0, k)
        result = result.when(rule, 200 * dirs[k])
    return result.otherwise(0)


def pattern_columns(penetration: float = 0.0) -> list[tuple[str, int, Callable[[], Column]]]:
    """(column name, warm-up rows, expression builder) for all 61 patterns, in column order.

    Builders are called only for the requested patterns; each call of this
    function uses fresh bars whose column builders are cached, so shared
    terms are created once per job.
    """
    p = penetration
    b0, b1, b2, b3, b4 = (Bar(k) for k in range(5))

    def ss0() -> Column:
        return b0.short_shadow

    def vs0() -> Column:
        return b0.very_short

    return [
        ("cdl2crows", 12, lambda: _code(
            b2.white & b2.long & b1.black & body_gap_up(b1, b2) & b0.black
            & (b0.o < b1.o) & (b0.o > b1.c) & (b0.c > b2.o) & (b0.c < b2.c), -100)),
        ("cdl3blackrows", 13, lambda: _code(
            b3.white & b2.black & (b2.lower < b2.very_short) & b1.black & (b1.lower < b1.very_short)
            & b0.black & (b0.lower < vs0()) & (b1.o < b2.o) & (b1.o > b2.c) & (b0.o < b1.o) & (b0.o > b1.c)
            & (b3.h > b2.c) & (b2.c > b1.c) & (b1.c > b0.c), -100)),
        ("cdl3inside", 12, lambda: _code(
            b2.long & b1.short_eq & (b1.top < b2.top) & (b1.bot > b2.bot)
            & ((b2.white & b0.black & (b0.c < b2.o)) | (b2.black & b0.white & (b0.c > b2.o))), -100 * b2.color)),
        ("cdl3linestrike", 8, lambda: _code(
            (b3.color == b2.color) & (b2.color == b1.color) & (b0.color == -b1.color)
            & _between(b2.o, b3.bot - b3.near, b3.top + b3.near)
            & _between(b1.o, b2.bot - b2.near, b2.top + b2.near)
            & ((b1.white & (b1.c > b2.c) & (b2.c > b3.c) & (b0.o > b1.c) & (b0.c < b3.o))
               | (b1.black & (b1.c < b2.c) & (b2.c < b3.c) & (b0.o < b1.c) & (b0.c > b3.o))), 100 * b1.color)),
        ("cdl3outside", 3, lambda: _code(
            _engulfing_at(b1, b2) & ((b1.white & (b0.c > b1.c)) | (b1.black & (b0.c < b1.c))), 100 * b1.color)),
        ("cdl3starsinsouth", 12, lambda: _code(
            b2.black & b1.black & b0.black & b2.long & (b2.lower > b2.body) & (b1.body < b2.body)
            & (b1.o > b2.c) & (b1.o <= b2.h) & (b1.l < b2.c) & (b1.l >= b2.l) & (b1.lower > b1.very_short)
            & b0.short & (b0.lower < vs0()) & (b0.upper < vs0()) & (b0.l > b1.l) & (b0.h < b1.h), 100)),
        ("cdl3whitesoldiers", 12, lambda: _code(
            b2.white & (b2.upper < b2.very_short) & b1.white & (b1.upper < b1.very_short)
            & b0.white & (b0.upper < vs0()) & (b0.c > b1.c) & (b1.c > b2.c)
            & (b1.o > b2.o) & (b1.o <= b2.c + b2.near) & (b0.o > b1.o) & (b0.o <= b1.c + b1.near)
            & (b1.body > b2.body - b2.far) & (b0.body > b1.body - b1.far) & (b0.body > b0.mean_body), 100)),
        ("cdlabandonedbaby", 12, lambda: _code(
            b2.long & b1.doji & (b0.body > b0.mean_body)
            & ((b2.white & b0.black & range_gap_up(b1, b2) & range_gap_down(b0, b1) & (b0.c < b2.c - p * b2.body))
               | (b2.black & b0.white & range_gap_down(b1, b2) & range_gap_up(b0, b1) & (b0.c > b2.c + p * b2.body))),
            100 * b0.color)),
        ("cdladvancedblock", 12, lambda: _code(
            b2.white & b1.white & b0.white & (b0.c > b1.c) & (b1.c > b2.c)
            & (b1.o > b2.o) & (b1.o <= b2.c + b2.near) & (b0.o > b1.o) & (b0.o <= b1.c + b1.near)
            & b2.long & (b2.upper < b2.short_shadow)
            & (((b1.body < b2.body - b2.far) & (b0.body < b1.body + b1.near))
               | (b0.body < b1.body - b1.far)
               | ((b0.body < b1.body) & (b1.body < b2.body) & ((b0.upper > ss0()) | (b1.upper > b1.short_shadow)))
               | ((b0.body < b1.body) & (b0.upper > b0.body))), -100)),
        ("cdlbelthold", 10, lambda: _code(
            b0.long & ((b0.white & (b0.lower < vs0())) | (b0.black & (b0.upper < vs0()))), 100 * b0.color)),
        ("cdlbreakaway", 14, lambda: _code(
            b4.long & (b4.color == b3.color) & (b3.color == b1.color) & (b1.color == -b0.color)
            & ((b4.black & body_gap_down(b3, b4) & (b2.h < b3.h) & (b2.l < b3.l) & (b1.h < b2.h) & (b1.l < b2.l)
                & (b0.c > b3.o) & (b0.c < b4.c))
               | (b4.white & body_gap_up(b3, b4) & (b2.h > b3.h) & (b2.l > b3.l) & (b1.h > b2.h) & (b1.l > b2.l)
                  & (b0.c < b3.o) & (b0.c > b4.c))), 100 * b0.color)),
        ("cdlclosingmarubozu", 10, lambda: _code(
            b0.long & ((b0.white & (b0.upper < vs0())) | (b0.black & (b0.lower < vs0()))), 100 * b0.color)),
        ("cdlconcealbabyswall", 13, lambda: _code(
            b3.black & b2.black & b1.black & b0.black
            & (b3.lower < b3.very_short) & (b3.upper < b3.very_short)
            & (b2.lower < b2.very_short) & (b2.upper < b2.very_short)
            & body_gap_down(b1, b2) & (b1.upper > b1.very_short) & (b1.h > b2.c)
            & (b0.h > b1.h) & (b0.l < b1.l), 100)),
        ("cdlcounterattack", 11, lambda: _code(
            (b1.color == -b0.color) & b1.long & b0.long & (F.abs(b0.c - b1.c) <= b1.equal), 100 * b0.color)),
        ("cdldarkcloudcover", 11, lambda: _code(
            b1.white & b1.long & b0.black & (b0.o > b1.h) & (b0.c > b1.o) & (b0.c < b1.c - p * b1.body), -100)),
        ("cdldoji", 10, lambda: _code(b0.doji, 100)),
        ("cdldojistar", 11, lambda: _code(
            b1.long & b0.doji & ((b1.white & body_gap_up(b0, b1)) | (b1.black & body_gap_down(b0, b1))), -100 * b1.color)),
        ("cdldragonflydoji", 10, lambda: _code(b0.doji & (b0.upper < vs0()) & (b0.lower > vs0()), 100)),
        ("cdlengulfing", 2, lambda: _code(_engulfing_at(b0, b1), 100 * b0.color)),
        ("cdleveningdojistar", 12, lambda: _code(
            b2.white & b2.long & b1.doji & body_gap_up(b1, b2) & b0.black & (b0.body > b0.mean_body)
            & (b0.c < b2.c - p * b2.body), -100)),
        ("cdleveningstar", 12, lambda: _code(
            b2.white & b2.long & b1.short_eq & body_gap_up(b1, b2) & b0.black & (b0.body > b0.mean_body)
            & (b0.c < b2.c - p * b2.body), -100)),
        ("cdlgapsidesidewhite", 7, lambda: _code(
            ((body_gap_up(b1, b2) & body_gap_up(b0, b2)) | (body_gap_down(b1, b2) & body_gap_down(b0, b2)))
            & b1.white & b0.white & (F.abs(b0.body - b1.body) <= b1.near) & (F.abs(b0.o - b1.o) <= b1.equal),
            F.when(body_gap_up(b1, b2), F.lit(100)).otherwise(F.lit(-100)))),
        ("cdlgravestonedoji", 10, lambda: _code(b0.doji & (b0.lower < vs0()) & (b0.upper > vs0()), 100)),
        ("cdlhammer", 11, lambda: _code(
            b0.short & (b0.lower > b0.body) & (b0.upper < vs0()) & (b0.bot <= b1.l + b1.near), 100)),
        ("cdlhangingman", 11, lambda: _code(
            b0.short & (b0.lower > b0.body) & (b0.upper < vs0()) & (b0.bot >= b1.h - b1.near), -100)),
        ("cdlharami", 11, lambda: _code(
            b1.long & b0.short_eq & (b0.top < b1.top) & (b0.bot > b1.bot), -100 * b1.color)),
        ("cdlharamicross", 11, lambda: _code(
            b1.long & b0.doji & (b0.top < b1.top) & (b0.bot > b1.bot), -100 * b1.color)),
        ("cdlhighwave", 10, lambda: _code(
            b0.short & (b0.upper > 2 * b0.body) & (b0.lower > 2 * b0.body), 100 * b0.color)),
        ("cdlhikkake", 5, lambda: _hikkake(modified=False)),
        ("cdlhikkakemod", 10, lambda: _hikkake(modified=True)),
        ("cdlhomingpigeon", 11, lambda: _code(
            b1.black & b1.long & b0.black & b0.short_eq & (b0.o < b1.o) & (b0.c > b1.c), 100)),
        ("cdlidentical3crows", 12, lambda: _code(
            b2.black & (b2.lower < b2.very_short) & b1.black & (b1.lower < b1.very_short)
            & b0.black & (b0.lower < vs0()) & (b2.c > b1.c) & (b1.c > b0.c)
            & (F.abs(b1.o - b2.c) <= b2.equal) & (F.abs(b0.o - b1.c) <= b1.equal), -100)),
        ("cdlinneck", 11, lambda: _code(
            b1.black & b1.long & b0.white & (b0.o < b1.l) & (b0.c <= b1.c + b1.equal) & (b0.c >= b1.c), -100)),
        ("cdlinvertedhammer", 11, lambda: _code(
            b0.short & (b0.upper > b0.body) & (b0.lower < vs0()) & body_gap_down(b0, b1), 100)),
        ("cdlkicking", 11, lambda: _code(
            b1.marubozu & b0.marubozu & (b1.color == -b0.color)
            & ((b1.black & range_gap_up(b0, b1)) | (b1.white & range_gap_down(b0, b1))), 100 * b0.color)),
        ("cdlkickingbylength", 11, lambda: _code(
            b1.marubozu & b0.marubozu & (b1.color == -b0.color)
            & ((b1.black & range_gap_up(b0, b1)) | (b1.white & range_gap_down(b0, b1))),
            100 * F.when(b0.body > b1.body, b0.color).otherwise(b1.color))),
        ("cdlladderbottom", 14, lambda: _code(
            b4.black & b3.black & b2.black & (b4.o > b3.o) & (b3.o > b2.o) & (b4.c > b3.c) & (b3.c > b2.c)
            & b1.black & (b1.upper > b1.very_short) & b0.white & (b0.o > b1.o) & (b0.c > b1.h), 100)),
        ("cdllongleggeddoji", 10, lambda: _code(b0.doji & ((b0.lower > b0.body) | (b0.upper > b0.body)), 100)),
        ("cdllongline", 10, lambda: _code(b0.long & (b0.upper < ss0()) & (b0.lower < ss0()), 100 * b0.color)),
        ("cdlmarubozu", 10, lambda: _code(b0.marubozu, 100 * b0.color)),
        ("cdlmatchinglow", 6, lambda: _code(b1.black & b0.black & (F.abs(b0.c - b1.c) <= b1.equal), 100)),
        ("cdlmathold", 14, lambda: _code(
            b4.white & b4.long & b3.short & b2.short & b1.short & b3.black & body_gap_up(b3, b4)
            & (b2.bot < b4.c) & (b2.bot > b4.c - p * b4.body) & (b1.bot < b4.c) & (b1.bot > b4.c - p * b4.body)
            & (b2.top < b3.o) & (b1.top < b2.top) & b0.white & (b0.o > b1.c)
            & (b0.c > F.greatest(b3.h, b2.h, b1.h)), 100)),
        ("cdlmorningdojistar", 12, lambda: _code(
            b2.black & b2.long & b1.doji & body_gap_down(b1, b2) & b0.white & (b0.body > b0.mean_body)
            & (b0.c > b2.c + p * b2.body), 100)),
        ("cdlmorningstar", 12, lambda: _code(
            b2.black & b2.long & b1.short_eq & body_gap_down(b1, b2) & b0.white & (b0.body > b0.mean_body)
            & (b0.c > b2.c + p * b2.body), 100)),
        ("cdlonneck", 11, lambda: _code(
            b1.black & b1.long & b0.white & (b0.o < b1.l) & (F.abs(b0.c - b1.l) <= b1.equal), -100)),
        ("cdlpiercing", 11, lambda: _code(
            b1.black & b1.long & b0.white & b0.long & (b0.o < b1.l) & (b0.c < b1.o) & (b0.c > b1.c + 0.5 * b1.body), 100)),
        ("cdlrickshawman", 10, lambda: _code(
            b0.doji & (b0.lower > b0.body) & (b0.upper > b0.body)
            & (b0.bot <= b0.l + b0.range / 2 + b0.near) & (b0.top >= b0.l + b0.range / 2 - b0.near), 100)),
        ("cdlrisefall3methods", 14, lambda: _code(
            b4.long & b3.short & b2.short & b1.short & b0.long
            & (b4.color == -b3.color) & (b3.color == b2.color) & (b2.color == b1.color) & (b1.color == -b0.color)
            & (b3.bot < b4.h) & (b3.top > b4.l) & (b2.bot < b4.h) & (b2.top > b4.l) & (b1.bot < b4.h) & (b1.top > b4.l)
            & (b2.c * b4.color < b3.c * b4.color) & (b1.c * b4.color < b2.c * b4.color)
            & (b0.o * b4.color > b1.c * b4.color) & (b0.c * b4.color > b4.c * b4.color), 100 * b4.color)),
        ("cdlseparatinglines", 11, lambda: _code(
            (b1.color == -b0.color) & (F.abs(b0.o - b1.o) <= b1.equal) & b0.long
            & ((b0.white & (b0.lower < vs0())) | (b0.black & (b0.upper < vs0()))), 100 * b0.color)),
        ("cdlshootingstar", 11, lambda: _code(
            b0.short & (b0.upper > b0.body) & (b0.lower < vs0()) & body_gap_up(b0, b1), -100)),
        ("cdlshortline", 10, lambda: _code(b0.short & (b0.upper < ss0()) & (b0.lower < ss0()), 100 * b0.color)),
        ("cdlspinningtop", 10, lambda: _code(b0.short & (b0.upper > b0.body) & (b0.lower > b0.body), 100 * b0.color)),
        ("cdlstalledpattern", 12, lambda: _code(
            b2.white & b1.white & b0.white & (b0.c > b1.c) & (b1.c > b2.c) & b2.long & b1.long
            & (b1.upper < b1.very_short) & (b1.o > b2.o) & (b1.o <= b2.c + b2.near)
            & b0.short & (b0.o >= b1.c - b0.body - b1.near), -100)),
        ("cdlsticksandwich", 7, lambda: _code(
            b2.black & b1.white & b0.black & (b1.l > b2.c) & (F.abs(b0.c - b2.c) <= b2.equal), 100)),
        ("cdltakuru", 10, lambda: _code(b0.doji & (b0.upper < vs0()) & (b0.lower > 2 * b0.body), 100)),
        ("cdltasukigap", 7, lambda: _code(
            (F.abs(b1.body - b0.body) < b1.near)
            & ((body_gap_up(b1, b2) & b1.white & b0.black & (b0.o < b1.c) & (b0.o > b1.o) & (b0.c < b1.o) & (b0.c > b2.top))
               | (body_gap_down(b1, b2) & b1.black & b0.white & (b0.o < b1.o) & (b0.o > b1.c) & (b0.c > b1.o) & (b0.c < b2.bot))),
            100 * b1.color)),
        ("cdlthrusting", 11, lambda: _code(
            b1.black & b1.long & b0.white & (b0.o < b1.l) & (b0.c > b1.c + b1.equal) & (b0.c <= b1.c + 0.5 * b1.body), -100)),
        ("cdltristar", 12, lambda: _code(
            (b2.body <= 0.1 * F.col("avg_range_2")) & (b1.body <= 0.1 * F.col("avg_range_2")) & (b0.body <= 0.1 * F.col("avg_range_2"))
            & ((body_gap_up(b1, b2) & (b0.top < b1.top)) | (body_gap_down(b1, b2) & (b0.bot > b1.bot))),
            F.when(body_gap_down(b1, b2) & (b0.bot > b1.bot), F.lit(100)).otherwise(F.lit(-100)))),
        ("cdlunique3river", 12, lambda: _code(
            b2.black & b2.long & b1.black & (b1.c > b2.c) & (b1.o <= b2.o) & (b1.l < b2.l)
            & b0.white & b0.short & (b0.o > b1.l), 100)),
        ("cdlupsidegap2crows", 12, lambda: _code(
            b2.white & b2.long & b1.black & b1.short_eq & body_gap_up(b1, b2) & b0.black
            & (b0.o > b1.o) & (b0.c < b1.c) & (b0.c > b2.c), -100)),
        ("cdlxsidegap3methods", 2, lambda: _code(
            (b2.color == b1.color) & (b1.color == -b0.color)
            & (b0.o < b1.top) & (b0.o > b1.bot) & (b0.c < b2.top) & (b0.c > b2.bot)
            & ((b2.white & body_gap_up(b1, b2)) | (b2.black & body_gap_down(b1, b2))), 100 * b2.color)),
    ]


# The 61 pattern columns in table order (three keep their historical spellings:
# cdl3blackrows, cdladvancedblock, cdltakuru).
PATTERN_NAMES = [
    "cdl2crows", "cdl3blackrows", "cdl3inside", "cdl3linestrike", "cdl3outside",
    "cdl3starsinsouth", "cdl3whitesoldiers", "cdlabandonedbaby", "cdladvancedblock", "cdlbelthold",
    "cdlbreakaway", "cdlclosingmarubozu", "cdlconcealbabyswall", "cdlcounterattack",
    "cdldarkcloudcover", "cdldoji", "cdldojistar", "cdldragonflydoji", "cdlengulfing",
    "cdleveningdojistar", "cdleveningstar", "cdlgapsidesidewhite", "cdlgravestonedoji",
    "cdlhammer", "cdlhangingman", "cdlharami", "cdlharamicross", "cdlhighwave", "cdlhikkake",
    "cdlhikkakemod", "cdlhomingpigeon", "cdlidentical3crows", "cdlinneck", "cdlinvertedhammer",
    "cdlkicking", "cdlkickingbylength", "cdlladderbottom", "cdllongleggeddoji", "cdllongline",
    "cdlmarubozu", "cdlmatchinglow", "cdlmathold", "cdlmorningdojistar", "cdlmorningstar",
    "cdlonneck", "cdlpiercing", "cdlrickshawman", "cdlrisefall3methods", "cdlseparatinglines",
    "cdlshootingstar", "cdlshortline", "cdlspinningtop", "cdlstalledpattern", "cdlsticksandwich",
    "cdltakuru", "cdltasukigap", "cdlthrusting", "cdltristar", "cdlunique3river",
    "cdlupsidegap2crows", "cdlxsidegap3methods",
]


def candlestick_patterns(bars: DataFrame, names: list[str] | None = None, penetration: float = 0.0) -> DataFrame:
    """The input columns followed by the requested pattern columns (all 61 by default)."""
    chosen = [(n, warm, expr) for n, warm, expr in pattern_columns(penetration) if names is None or n in names]
    if names is not None:
        missing = set(names) - {n for n, _, _ in chosen}
        if missing:
            raise ValueError(f"unknown patterns: {sorted(missing)}")
        order = {n: i for i, n in enumerate(names)}
        chosen.sort(key=lambda t: order[t[0]])
    frame = candle_frame(bars)
    return frame.select(
        *bars.columns,
        *[F.when(F.col("_rn") >= warm, build()).otherwise(F.lit(0)).cast("int").alias(n) for n, warm, build in chosen],
    )
