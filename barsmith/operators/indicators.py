"""Technical indicators with bounded frames, as native window expressions.

Each function takes a bar frame (at least ``ticker, ts, open, high, low,
close, volume``) and returns it with its indicator columns appended, so any
number of them compose on one frame: they are JVM-side expressions over one
shared ``partitionBy(ticker).orderBy(ts)`` window, and a plan that combines
them shuffles and sorts once.  Warm-up rows are null exactly as long as the
frame is incomplete; a zero denominator gives 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.columns import div0
from barsmith.operators.windows import frame, full_mean, row_index, series, trailing

KEYS = ["ticker", "ts"]


def typical_price() -> Column:
    return (F.col("high") + F.col("low") + F.col("close")) / 3


def _finish(df: DataFrame, keep: list[str], outputs: list[Column | str]) -> DataFrame:
    return df.select(*keep, *outputs)


def price_transforms(bars: DataFrame) -> DataFrame:
    """Balance of power and four price averages; row-local, no shuffle."""
    o, h, l, c = F.col("open"), F.col("high"), F.col("low"), F.col("close")
    return bars.select(
        "*",
        div0(c - o, h - l).alias("bop"),
        ((o + h + l + c) / 4).alias("avgprice"),
        ((h + l) / 2).alias("medprice"),
        ((h + l + c) / 3).alias("typprice"),
        ((h + l + 2 * c) / 4).alias("wclprice"),
    )


def rate_of_change(bars: DataFrame, n: int = 10) -> DataFrame:
    """Momentum and the four rate-of-change forms against the close n rows earlier."""
    keep = bars.columns
    c = F.col("close")
    base = bars.select("*", F.lag("close", n).over(series()).alias("_cn"))
    cn = F.col("_cn")

    def guarded(expr: Column) -> Column:
        return F.when(cn.isNull(), None).when(cn == 0, F.lit(0.0)).otherwise(expr)

    return _finish(base, keep, [
        (c - cn).alias("mom"),
        guarded(F.lit(100.0) * (c / cn - 1)).alias("roc"),
        guarded((c - cn) / cn).alias("rocp"),
        guarded(c / cn).alias("rocr"),
        guarded(F.lit(100.0) * c / cn).alias("rocr100"),
    ])


def sma_oscillators(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """Absolute and percentage price oscillators and the simple-average MACD."""
    keep = bars.columns
    first = bars.select("*", full_mean("close", fast).alias("_f"), full_mean("close", slow).alias("_s"))
    diff = F.col("_f") - F.col("_s")
    second = first.select(
        "*",
        diff.alias("apo"),
        div0(F.lit(100.0) * diff, F.col("_s")).alias("ppo"),
        full_mean(diff, signal).alias("_sig"),
    )
    ready = F.col("_sig").isNotNull()
    return _finish(second, keep, [
        "apo", "ppo",
        F.when(ready, F.col("apo")).alias("macd_ext"),
        F.col("_sig").alias("macdsignal_ext"),
        F.when(ready, F.col("apo") - F.col("_sig")).alias("macdhist_ext"),
    ])


def _extremes(n: int) -> tuple[Column, Column]:
    w = trailing(n)
    full = F.count("close").over(w) == n
    return F.when(full, F.max("high").over(w)), F.when(full, F.min("low").over(w))


def stochastic_oscillators(bars: DataFrame, k_period: int = 5, smooth: int = 3,
                           willr_period: int = 14) -> DataFrame:
    """Slow and fast stochastics and Williams %R."""
    keep = bars.columns
    hh, ll = _extremes(k_period)
    hh14, ll14 = _extremes(willr_period)
    c = F.col("close")
    first = bars.select(
        "*",
        div0(F.lit(100.0) * (c - ll), hh - ll).alias("_k"),
        div0(F.lit(-100.0) * (hh14 - c), hh14 - ll14).alias("willr"),
    )
    second = first.select("*", full_mean("_k", smooth).alias("_fd"))
    third = second.select("*", full_mean("_fd", smooth).alias("_sd"))
    slow_ready = F.col("_sd").isNotNull()
    fast_ready = F.col("_fd").isNotNull()
    return _finish(third, keep, [
        F.when(slow_ready, F.col("_fd")).alias("slowk"),
        F.col("_sd").alias("slowd"),
        F.when(fast_ready, F.col("_k")).alias("fastk"),
        F.col("_fd").alias("fastd"),
        "willr",
    ])


def aroon(bars: DataFrame, n: int = 14) -> DataFrame:
    """Aroon down/up and oscillator; on ties the most recent extreme counts.

    ``max(struct(value, position))`` over the frame finds the extreme and,
    among equal extremes, the latest position in one pass.
    """
    keep = bars.columns
    w = frame(-n, 0)
    first = bars.select("*", row_index().alias("_rn"))
    hi = F.max(F.struct(F.col("high"), F.col("_rn"))).over(w)
    lo = F.max(F.struct(-F.col("low"), F.col("_rn"))).over(w)
    second = first.select("*", hi.alias("_hi"), lo.alias("_lo"))
    ready = F.col("_rn") >= n
    up = F.lit(100.0) * (n - (F.col("_rn") - F.col("_hi._rn"))) / n
    down = F.lit(100.0) * (n - (F.col("_rn") - F.col("_lo._rn"))) / n
    return _finish(second, keep, [
        F.when(ready, down).alias("aroon_1"),
        F.when(ready, up).alias("aroon_2"),
        F.when(ready, up - down).alias("aroonosc"),
    ])


def commodity_channel_index(bars: DataFrame, n: int = 14) -> DataFrame:
    """CCI: typical price against its mean over the mean absolute deviation.

    The deviation is about the current frame's mean, so the frame's values
    are gathered (at most n per row) and reduced with a higher-order
    ``aggregate``; it stays inside the JVM.
    """
    keep = bars.columns
    w = trailing(n)
    first = bars.select("*", typical_price().alias("_tp"))
    second = first.select(
        "*",
        F.avg("_tp").over(w).alias("_m"),
        F.collect_list("_tp").over(w).alias("_vals"),
    )
    md = F.aggregate("_vals", F.lit(0.0), lambda acc, x: acc + F.abs(x - F.col("_m"))) / n
    return _finish(second, keep, [
        F.when((F.size("_vals") == n) & (F.array_max("_vals") == F.array_min("_vals")), F.lit(0.0))
        .when(F.size("_vals") == n, div0(F.col("_tp") - F.col("_m"), F.lit(0.015) * md)).alias("cci"),
    ])


def money_flow_index(bars: DataFrame, n: int = 14) -> DataFrame:
    """MFI from positive and negative typical-price money flow over n rows."""
    keep = bars.columns
    tp = typical_price()
    first = bars.select(
        "*", tp.alias("_tp"),
        (tp * F.coalesce(F.col("volume"), F.lit(0.0))).alias("_flow"),
        row_index().alias("_rn"),
    )
    prev = F.lag("_tp", 1).over(series())
    second = first.select(
        "*",
        F.when(F.col("_tp") > prev, F.col("_flow")).otherwise(0.0).alias("_pos"),
        F.when(F.col("_tp") < prev, F.col("_flow")).otherwise(0.0).alias("_neg"),
    )
    w = trailing(n)
    third = second.select("*", F.sum("_pos").over(w).alias("_p"), F.sum("_neg").over(w).alias("_n"))
    total = F.col("_p") + F.col("_n")
    value = F.when(total < 1, F.lit(0.0)).otherwise(F.lit(100.0) * F.col("_p") / total)
    return _finish(third, keep, [F.when(F.col("_rn") >= n, value).alias("mfi")])


def ultimate_oscillator(bars: DataFrame, p1: int = 7, p2: int = 14, p3: int = 28) -> DataFrame:
    """Ultimate oscillator: weighted buying pressure over true range on three frames.

    Buying pressure and true range start on a ticker's second row (they need
    the previous close); the value is null until the longest frame is full.
    """
    keep = bars.columns
    first = bars.select("*", F.lag("close", 1).over(series()).alias("_c1"), row_index().alias("_rn"))
    true_low = F.least(F.col("low"), F.col("_c1"))
    second = first.select(
        "*",
        (F.col("close") - true_low).alias("_bp"),
        (F.greatest(F.col("high"), F.col("_c1")) - true_low).alias("_tr"),
    )

    def average(n: int) -> Column:
        w = trailing(n)
        return div0(F.sum("_bp").over(w), F.sum("_tr").over(w))

    third = second.select("*", average(p1).alias("_a1"), average(p2).alias("_a2"), average(p3).alias("_a3"))
    value = F.lit(100.0) * (4 * F.col("_a1") + 2 * F.col("_a2") + F.col("_a3")) / 7
    return _finish(third, keep, [F.when(F.col("_rn") >= p3, value).alias("ultosc")])


def ad_term() -> Column:
    h, l, c = F.col("high"), F.col("low"), F.col("close")
    v = F.coalesce(F.col("volume"), F.lit(0.0))
    return F.when(h == l, F.lit(0.0)).otherwise(v * ((c - l) - (h - c)) / (h - l))


def accumulation_volume(bars: DataFrame) -> DataFrame:
    """Accumulation/distribution line and on-balance volume (running sums)."""
    keep = bars.columns
    running = series().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = F.coalesce(F.col("volume"), F.lit(0.0))
    prev = F.lag("close", 1).over(series())
    step = (
        F.when(prev.isNull(), v)
        .when(F.col("close") > prev, v)
        .when(F.col("close") < prev, -v)
        .otherwise(F.lit(0.0))
    )
    first = bars.select("*", ad_term().alias("_ad"), step.alias("_obv"))
    return _finish(first, keep, [
        F.sum("_ad").over(running).alias("ad"),
        F.sum("_obv").over(running).alias("obv"),
    ])


WINDOW_INDICATORS = [
    price_transforms, rate_of_change, sma_oscillators, stochastic_oscillators, aroon,
    commodity_channel_index, money_flow_index, ultimate_oscillator, accumulation_volume,
]
