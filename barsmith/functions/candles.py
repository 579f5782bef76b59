"""Candle measures shared by every candlestick pattern.

Bar ``k`` is the bar k rows before the bar being tested (0 = current).
Thresholds are averages over the bars *before* the bar they qualify:
10 bars for body size, range and shadow length, 5 bars for the
near/far/equal distances.  Parameter values follow the common candlestick
settings: long body above the 10-bar mean body, doji body at most 0.1 of the
10-bar mean range, very short shadow under 0.1 of the mean range, short
shadow under half the mean of both shadows, near 0.2, far 0.6 and equal
0.05 of the 5-bar mean range.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.operators.windows import frame, row_index, series

DEPTH = 7  # patterns look at most at bars 0..6 (hikkake setups three bars back)
PRICE = ["open", "high", "low", "close"]
MEASURES = ["open", "high", "low", "close", "body", "range", "upper", "lower"]
AVERAGES = {"avg_body": ("body", 10), "avg_range": ("range", 10), "avg_shadows": ("shadows", 10), "avg_range5": ("range", 5)}


def candle_frame(bars: DataFrame) -> DataFrame:
    """Bars with every lagged measure and threshold the patterns read.

    Three projection layers over one ``partitionBy(ticker).orderBy(ts)``
    window: per-bar measures, trailing averages, then lags of both.
    """
    o, h, l, c = (F.col(x) for x in PRICE)
    first = bars.select(
        "*",
        F.abs(c - o).alias("body"),
        (h - l).alias("range"),
        (h - F.greatest(o, c)).alias("upper"),
        (F.least(o, c) - l).alias("lower"),
        (h - l - F.abs(c - o)).alias("shadows"),
        row_index().alias("_rn"),
    )

    def before(measure: str, n: int) -> Column:
        w = frame(-n, -1)
        return F.when(F.count(measure).over(w) == n, F.avg(measure).over(w))

    second = first.select("*", *[before(m, n).alias(name) for name, (m, n) in AVERAGES.items()])
    w = series()
    lagged = [
        F.lag(m, k).over(w).alias(f"{m}_{k}")
        for m in MEASURES + list(AVERAGES)
        for k in range(1, DEPTH)
    ]
    current = [F.col(m).alias(f"{m}_0") for m in MEASURES + list(AVERAGES)]
    return second.select(*bars.columns, "_rn", *current, *lagged)


class Bar:
    """Column builders for bar k of the candle frame, each built once per instance."""

    def __init__(self, k: int):
        self.k = k

    def _c(self, name: str) -> Column:
        cache = self.__dict__.setdefault("_cols", {})
        if name not in cache:
            cache[name] = F.col(f"{name}_{self.k}")
        return cache[name]

    @cached_property
    def o(self) -> Column:
        return self._c("open")

    @cached_property
    def h(self) -> Column:
        return self._c("high")

    @cached_property
    def l(self) -> Column:
        return self._c("low")

    @cached_property
    def c(self) -> Column:
        return self._c("close")

    @cached_property
    def body(self) -> Column:
        return self._c("body")

    @cached_property
    def range(self) -> Column:
        return self._c("range")

    @cached_property
    def upper(self) -> Column:
        return self._c("upper")

    @cached_property
    def lower(self) -> Column:
        return self._c("lower")

    @cached_property
    def top(self) -> Column:
        return F.greatest(self.o, self.c)

    @cached_property
    def bot(self) -> Column:
        return F.least(self.o, self.c)

    @cached_property
    def white(self) -> Column:
        return self.c >= self.o

    @cached_property
    def black(self) -> Column:
        return self.c < self.o

    @cached_property
    def color(self) -> Column:
        return F.when(self.c >= self.o, F.lit(1)).otherwise(F.lit(-1))

    @cached_property
    def mean_body(self) -> Column:
        return self._c("avg_body")

    @cached_property
    def long(self) -> Column:
        return self.body > self._c("avg_body")

    @cached_property
    def short(self) -> Column:
        return self.body < self._c("avg_body")

    @cached_property
    def short_eq(self) -> Column:
        return self.body <= self._c("avg_body")

    @cached_property
    def doji(self) -> Column:
        return self.body <= 0.1 * self._c("avg_range")

    @cached_property
    def very_short(self) -> Column:
        return 0.1 * self._c("avg_range")

    @cached_property
    def short_shadow(self) -> Column:
        return self._c("avg_shadows") / 2

    @cached_property
    def near(self) -> Column:
        return 0.2 * self._c("avg_range5")

    @cached_property
    def far(self) -> Column:
        return 0.6 * self._c("avg_range5")

    @cached_property
    def equal(self) -> Column:
        return 0.05 * self._c("avg_range5")

    @cached_property
    def marubozu(self) -> Column:
        return self.long & (self.upper < self.very_short) & (self.lower < self.very_short)


def body_gap_up(a: Bar, b: Bar) -> Column:
    """Body of a wholly above body of b."""
    return a.bot > b.top


def body_gap_down(a: Bar, b: Bar) -> Column:
    return a.top < b.bot


def range_gap_up(a: Bar, b: Bar) -> Column:
    return a.l > b.h


def range_gap_down(a: Bar, b: Bar) -> Column:
    return a.h < b.l
