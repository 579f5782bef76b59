"""Indicators whose value feeds its own next value (smoothers, Hilbert filter).

A window function cannot read its own previous output, so these run in one
``groupBy(ticker).applyInPandas`` pass that sorts each ticker's bars by time
and evaluates every requested family on whole arrays.

Group size: the input is canonical hourly bars, one row per ticker and hour,
so a group holds at most 24 x 366 rows per year of history whatever the
total data volume; growth in data volume is growth in the number of tickers,
which is growth in the number of independent groups.  Only the columns the
families need are shipped to Python.

Row numbers below are 0-based positions within a ticker.  Where a
denominator is zero the value is 0.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType, TimestampType

from barsmith.operators import framed

# Ship this module's kernels inside the task closure, so executors need only
# numpy and pandas, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NAN = float("nan")

FAMILIES: dict[str, list[str]] = {
    "directional": ["dm", "minus_di", "minus_dm", "plus_di", "minus_di_true"],
    "adx": ["dx", "adx", "adxr"],
    "rsi": ["rsi", "cmo"],
    "stoch_rsi": ["fastk_rsi", "fastd_rsi"],
    "macd": ["macd", "macdsignal", "macdhist", "macd_fix", "macdsignal_fix", "macdhist_fix"],
    "trix": ["trix"],
    "atr": ["atr", "natr"],
    "adosc": ["adosc"],
    "hilbert": [
        "ht_dcperiod", "ht_dcphase", "ht_phasor_inphase", "ht_phasor_quadrature",
        "ht_sine_sine", "ht_sine_leadsine", "ht_trendmod",
    ],
    "framed": framed.COLUMNS,
}
INTEGER_COLUMNS = {"ht_trendmod"}
INPUTS: dict[str, list[str]] = {
    "directional": ["high", "low", "close"],
    "adx": ["high", "low", "close"],
    "rsi": ["close"],
    "stoch_rsi": ["close"],
    "macd": ["close"],
    "trix": ["close"],
    "atr": ["high", "low", "close"],
    "adosc": ["high", "low", "close", "volume"],
    "hilbert": ["close"],
    "framed": ["open", "high", "low", "close", "volume"],
}


# Rows evaluated by one matrix product in ``linear_filter``.
BLOCK = 64


def _ratio(num: np.ndarray, den: np.ndarray) -> np.ndarray:
    """num / den, 0 where den is 0."""
    return np.divide(num, den, out=np.zeros(len(num)), where=den != 0)


def linear_filter(x: np.ndarray, keep: float, gain: float, last: float) -> np.ndarray:
    """y[i] = keep * y[i-1] + gain * x[i], with ``last`` before the first row.

    Each block of rows is a matrix product plus the decayed last value of the
    block before.  After a missing value all values are missing.
    """
    missing = np.flatnonzero(np.isnan(x))
    known = int(missing[0]) if len(missing) else len(x)
    powers = keep ** np.arange(BLOCK + 1)
    lags = np.subtract.outer(np.arange(BLOCK), np.arange(BLOCK))
    kernel = np.where(lags >= 0, gain * powers[np.abs(lags)], 0.0)
    padded = np.zeros(-(-known // BLOCK) * BLOCK)
    padded[:known] = x[:known]
    blocks = padded.reshape(-1, BLOCK) @ kernel.T
    for block in blocks:
        block += last * powers[1:]
        last = block[-1]
    return np.concatenate([blocks.ravel()[:known], np.full(len(x) - known, NAN)])


def _true_range(h, l, c) -> np.ndarray:
    out = np.full(len(c), NAN)
    out[1:] = np.maximum(h[1:] - l[1:], np.maximum(np.abs(h[1:] - c[:-1]), np.abs(l[1:] - c[:-1])))
    return out


def _wilder_sum(x: np.ndarray, n: int) -> np.ndarray:
    """S at row n-1 is the sum of rows 1..n-1, then S = S - S/n + x."""
    out = np.full(len(x), NAN)
    if len(x) >= n:
        out[n - 1] = x[1:n].sum()
        out[n:] = linear_filter(x[n:], 1 - 1 / n, 1.0, out[n - 1])
    return out


def _wilder_mean(x: np.ndarray, n: int, first: int = 1) -> np.ndarray:
    """Mean of rows first..first+n-1 at row first+n-1, then E = E + (x - E)/n."""
    out = np.full(len(x), NAN)
    seed = first + n - 1
    if len(x) > seed:
        out[seed] = x[first:seed + 1].mean()
        out[seed + 1:] = linear_filter(x[seed + 1:], 1 - 1 / n, 1 / n, out[seed])
    return out


def _ema(x: np.ndarray, k: float, seed_row: int, seed_from: int) -> np.ndarray:
    """Exponential average seeded at ``seed_row`` with the mean of rows seed_from..seed_row."""
    out = np.full(len(x), NAN)
    if len(x) > seed_row:
        # Distances from the seed are averaged, so that a flat series stays flat.
        e = x[seed_from:seed_row + 1].mean()
        out[seed_row] = e
        out[seed_row + 1:] = e + linear_filter(x[seed_row + 1:] - e, 1 - k, k, 0.0)
    return out


def _from_row(x: np.ndarray, row: int) -> np.ndarray:
    return np.where(np.arange(len(x)) >= row, x, NAN)


def directional(h, l, c, n: int = 14) -> dict[str, np.ndarray]:
    up, down = np.diff(h, prepend=NAN), -np.diff(l, prepend=NAN)
    plus = _wilder_sum(np.where((up > 0) & (up > down), up, 0.0), n)
    minus = _wilder_sum(np.where((down > 0) & (down > up), down, 0.0), n)
    total = _wilder_sum(_true_range(h, l, c), n)
    return {
        "dm": plus, "minus_di": minus, "minus_dm": minus,
        "plus_di": _from_row(_ratio(100.0 * plus, total), n), "minus_di_true": _from_row(_ratio(100.0 * minus, total), n),
    }


def adx(moves: dict[str, np.ndarray], n: int = 14) -> dict[str, np.ndarray]:
    """From the ``directional`` family; a row without movement repeats the index before it."""
    plus, minus = moves["plus_di"], moves["minus_di_true"]
    rows = np.arange(len(plus))
    total = plus + minus
    moved = np.maximum.accumulate(np.where((rows >= n) & (total != 0), rows, -1))
    dx = _from_row(np.where(moved >= 0, _ratio(100.0 * np.abs(plus - minus), total)[moved], 0.0), n)
    avg = _wilder_mean(dx, n, first=n)
    rating = np.full(len(dx), NAN)
    rating[n - 1:] = (avg[n - 1:] + avg[:len(avg) - n + 1]) / 2 if len(avg) >= n else NAN
    return {"dx": dx, "adx": avg, "adxr": rating}


def rsi(c, n: int = 14) -> dict[str, np.ndarray]:
    change = np.diff(c, prepend=NAN)
    g, d = _wilder_mean(np.maximum(change, 0.0), n), _wilder_mean(np.maximum(-change, 0.0), n)
    return {"rsi": _from_row(_ratio(100.0 * g, g + d), n), "cmo": _from_row(_ratio(100.0 * (g - d), g + d), n)}


def stoch_rsi(r: np.ndarray, n: int = 14, k_period: int = 5, d_period: int = 3) -> dict[str, np.ndarray]:
    """From the relative strength ``r`` over ``n`` rows."""
    fastk, fastd = np.full(len(r), NAN), np.full(len(r), NAN)
    first_k = n + k_period - 1
    ready = first_k + d_period - 1
    if len(r) > first_k:
        window = np.lib.stride_tricks.sliding_window_view(r[n:], k_period)
        low, high = window.min(axis=1), window.max(axis=1)
        # Without a price change the strength differs by rounding only.
        spread = np.where(high - low > 1e-9, high - low, 0.0)
        fastk[first_k:] = _ratio(100.0 * (r[first_k:] - low), spread)
    if len(r) > ready:
        fastd[ready:] = np.lib.stride_tricks.sliding_window_view(fastk[first_k:], d_period).mean(axis=1)
    return {"fastk_rsi": _from_row(fastk, ready), "fastd_rsi": fastd}


def macd(c, fast: int = 12, slow: int = 26, signal: int = 9) -> dict[str, np.ndarray]:
    seed = slow - 1
    ready = seed + signal - 1
    out: dict[str, np.ndarray] = {}
    for suffix, k_fast, k_slow in (("", 2.0 / (fast + 1), 2.0 / (slow + 1)), ("_fix", 0.15, 0.075)):
        line = _ema(c, k_fast, seed, seed - fast + 1) - _ema(c, k_slow, seed, 0)
        sig = _ema(line, 2.0 / (signal + 1), ready, seed)
        out["macd" + suffix] = _from_row(line, ready)
        out["macdsignal" + suffix] = sig
        out["macdhist" + suffix] = line - sig
    return out


def trix(c, n: int = 30) -> dict[str, np.ndarray]:
    k = 2.0 / (n + 1)
    e = c
    for i in range(3):
        e = _ema(e, k, (i + 1) * (n - 1), i * (n - 1))
    out = np.full(len(c), NAN)
    out[1:] = _ratio(100.0 * np.diff(e), e[:-1])
    return {"trix": _from_row(out, 3 * (n - 1) + 1)}


def atr(h, l, c, n: int = 14) -> dict[str, np.ndarray]:
    a = _wilder_mean(_true_range(h, l, c), n)
    return {"atr": a, "natr": _from_row(_ratio(100.0 * a, c), n)}


def adosc(h, l, c, v, fast: int = 3, slow: int = 10) -> dict[str, np.ndarray]:
    flow = np.cumsum(_ratio(np.nan_to_num(v) * ((c - l) - (h - c)), h - l))
    return {"adosc": _from_row(_ema(flow, 2.0 / (fast + 1), 0, 0) - _ema(flow, 2.0 / (slow + 1), 0, 0), slow - 1)}


def _cycle_sums(smooth: np.ndarray, c: np.ndarray, cycles: np.ndarray) -> tuple[list[float], list[float], list[float]]:
    """Sine and cosine sums of ``smooth`` and the mean close, each over the row's own cycle length."""
    real, imag, mean = (np.zeros(len(c)) for _ in range(3))
    for cycle in np.unique(cycles[cycles > 0]).tolist():
        rows = np.flatnonzero(cycles == cycle)
        for k in range(cycle):
            back = rows - k
            angle = 2.0 * math.pi * k / cycle
            past = np.where(back >= 0, smooth[back], 0.0)
            real[rows] += math.sin(angle) * past
            imag[rows] += math.cos(angle) * past
            mean[rows] += np.where(back >= 0, c[back], 0.0)
        mean[rows] /= cycle
    return real.tolist(), imag.tolist(), mean.tolist()


def hilbert(c) -> dict[str, np.ndarray]:
    """Ehlers' Hilbert-transform cycle measures.

    The 4-3-2-1 weighted price is detrended by the Hilbert filter, the
    in-phase and quadrature parts give the dominant cycle period, and a
    discrete Fourier sum over one period of smoothed prices gives the phase.
    State starts at zero at row 12; period and phasor are reported from
    row 32, phase and sine waves from row 63, trend mode 0 before row 63.
    """
    size = len(c)
    a, b = 0.0962, 0.5769
    rad2deg = 180.0 / math.pi
    out = {name: np.full(size, NAN) for name in FAMILIES["hilbert"]}
    out["ht_trendmod"] = np.zeros(size)
    start, period_ready, phase_ready = 12, 32, 63
    if size <= start:
        return out
    weighted = np.zeros(size)
    weighted[start:] = (4 * c[start:] + 3 * c[start - 1:-1] + 2 * c[start - 2:-2] + c[start - 3:-3]) / 10.0
    smooth = weighted.tolist()
    periods = [0.0] * size
    det = [0.0] * size
    q1 = [0.0] * size
    i1 = [0.0] * size
    period = smooth_period = 0.0
    prev_i2 = prev_q2 = re = im = 0.0
    dc_phase = 0.0
    sine = lead = 0.0
    days_in_trend = 0
    trend1 = trend2 = trend3 = 0.0

    def h_at(series: list[float], i: int, gain: float) -> float:
        x0 = series[i]
        x2 = series[i - 2] if i - 2 >= start else 0.0
        x4 = series[i - 4] if i - 4 >= start else 0.0
        x6 = series[i - 6] if i - 6 >= start else 0.0
        return (a * x0 + b * x2 - b * x4 - a * x6) * gain

    for i in range(start, size):
        gain = 0.075 * period + 0.54
        det[i] = h_at(smooth, i, gain)
        q1[i] = h_at(det, i, gain)
        i1[i] = det[i - 3] if i - 3 >= start else 0.0
        j_i = h_at(i1, i, gain)
        j_q = h_at(q1, i, gain)
        q2 = 0.2 * (q1[i] + j_i) + 0.8 * prev_q2
        i2 = 0.2 * (i1[i] - j_q) + 0.8 * prev_i2
        re = 0.2 * (i2 * prev_i2 + q2 * prev_q2) + 0.8 * re
        im = 0.2 * (i2 * prev_q2 - q2 * prev_i2) + 0.8 * im
        prev_q2, prev_i2 = q2, i2
        previous = period
        if im != 0.0 and re != 0.0:
            period = 360.0 / (math.atan(im / re) * rad2deg)
        period = min(period, 1.5 * previous)
        period = max(period, 0.67 * previous)
        period = min(max(period, 6.0), 50.0)
        period = 0.2 * period + 0.8 * previous
        smooth_period = 0.33 * period + 0.67 * smooth_period
        periods[i] = smooth_period

    reals, imags, means = _cycle_sums(weighted, c, (np.array(periods) + 0.5).astype(int))
    for i in range(start, size):
        smooth_period, real_part, imag_part, mean_close = periods[i], reals[i], imags[i], means[i]
        prev_phase = dc_phase
        if abs(imag_part) > 0.0:
            dc_phase = math.atan(real_part / imag_part) * rad2deg
        elif real_part < 0.0:
            dc_phase -= 90.0
        elif real_part > 0.0:
            dc_phase += 90.0
        dc_phase += 90.0
        if smooth_period != 0:
            dc_phase += 360.0 / smooth_period
        if imag_part < 0.0:
            dc_phase += 180.0
        if dc_phase > 315.0:
            dc_phase -= 360.0
        prev_sine, prev_lead = sine, lead
        sine = math.sin(dc_phase / rad2deg)
        lead = math.sin((dc_phase + 45.0) / rad2deg)

        trend = 1
        crossed = (sine > lead and prev_sine <= prev_lead) or (sine < lead and prev_sine >= prev_lead)
        if crossed:
            days_in_trend = 0
            trend = 0
        days_in_trend += 1
        if days_in_trend < 0.5 * smooth_period:
            trend = 0
        step = dc_phase - prev_phase
        if smooth_period != 0 and 0.67 * 360.0 / smooth_period < step < 1.5 * 360.0 / smooth_period:
            trend = 0
        trendline = (4 * mean_close + 3 * trend1 + 2 * trend2 + trend3) / 10.0
        trend3, trend2, trend1 = trend2, trend1, mean_close
        if trendline != 0 and abs((smooth[i] - trendline) / trendline) >= 0.015:
            trend = 1

        if i >= phase_ready:
            out["ht_dcphase"][i] = dc_phase
            out["ht_sine_sine"][i] = sine
            out["ht_sine_leadsine"][i] = lead
            out["ht_trendmod"][i] = float(trend)
    for name, values in (("ht_dcperiod", periods), ("ht_phasor_inphase", i1), ("ht_phasor_quadrature", q1)):
        out[name][period_ready:] = values[period_ready:]
    return out


def _evaluate(d: dict[str, np.ndarray], families: list[str]) -> dict[str, np.ndarray]:
    """Columns of the requested families; series that two of them need are computed once."""
    wanted = set(families)
    moves = directional(d["high"], d["low"], d["close"]) if wanted & {"directional", "adx"} else {}
    strength = rsi(d["close"]) if wanted & {"rsi", "stoch_rsi"} else {}
    kernels = {
        "directional": lambda: moves,
        "adx": lambda: adx(moves),
        "rsi": lambda: strength,
        "stoch_rsi": lambda: stoch_rsi(strength["rsi"]),
        "macd": lambda: macd(d["close"]),
        "trix": lambda: trix(d["close"]),
        "atr": lambda: atr(d["high"], d["low"], d["close"]),
        "adosc": lambda: adosc(d["high"], d["low"], d["close"], d["volume"]),
        "hilbert": lambda: hilbert(d["close"]),
        "framed": lambda: framed.framed_indicators(d["open"], d["high"], d["low"], d["close"], d["volume"]),
    }
    return {name: values for family in families for name, values in kernels[family]().items()}


def output_fields(families: list[str]) -> list[StructField]:
    return [
        StructField(name, IntegerType() if name in INTEGER_COLUMNS else DoubleType())
        for fam in families for name in FAMILIES[fam]
    ]


ALL_FAMILIES = list(FAMILIES)


def recurrent_indicators(bars: DataFrame, families: list[str], key: str = "ticker",
                         passthrough: bool = False) -> DataFrame:
    """One pass computing the requested recurrence families per series.

    Returns ``key, ts`` and the family columns, or, with ``passthrough``,
    every input column followed by them.  Spark does not know how the output is
    partitioned, so windows that follow shuffle it by ``key`` once more.
    """
    unknown = set(families) - set(FAMILIES)
    if unknown:
        raise ValueError(f"unknown indicator families: {sorted(unknown)}")
    needed = sorted({c for fam in families for c in INPUTS[fam]})
    source = bars if passthrough else bars.select(key, "ts", *needed)
    schema = StructType(list(source.schema.fields) + output_fields(families))
    names = [f.name for f in schema.fields]
    carried = list(source.columns)

    def compute(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts", kind="mergesort").reset_index(drop=True)
        data = {c: pdf[c].to_numpy("float64", na_value=NAN) for c in needed}
        result = {c: pdf[c] for c in carried}
        for name, values in _evaluate(data, families).items():
            result[name] = pd.array(np.round(values), dtype="Int32") if name in INTEGER_COLUMNS else values
        return pd.DataFrame(result, columns=names)

    return source.groupBy(key).applyInPandas(compute, schema)
