"""Indicators with bounded frames on whole arrays, for plans that need all of them at once.

``indicators`` states the same columns as window expressions.  Those suit a few
columns; a sliding window adds up its whole frame again for every row, which
dominates a table with every indicator.  Here a frame is as many array
operations as it has rows, in the order in which a window adds them.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
from pyspark import cloudpickle

# Ship the kernels inside the task closure, as ``recurrences`` does.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COLUMNS = [
    "bop", "avgprice", "medprice", "typprice", "wclprice", "mom", "roc", "rocp", "rocr", "rocr100",
    "apo", "ppo", "macd_ext", "macdsignal_ext", "macdhist_ext", "slowk", "slowd", "fastk", "fastd", "willr",
    "aroon_1", "aroon_2", "aroonosc", "cci", "mfi", "ultosc", "ad", "obv",
]


def _over(op: Callable, x: np.ndarray, n: int) -> np.ndarray:
    """``op`` folded over each row and the ``n - 1`` before it, missing until the frame is full."""
    out = np.full(len(x), np.nan)
    if len(x) >= n:
        folded = x[:len(x) - n + 1]
        for k in range(1, n):
            folded = op(folded, x[k:len(x) - n + 1 + k])
        out[n - 1:] = folded
    return out


def _sum(x: np.ndarray, n: int) -> np.ndarray:
    # Adding zero turns a negative zero into a plain one, as SQL's sums do.
    return _over(np.add, x, n) + 0.0


def _mean(x: np.ndarray, n: int) -> np.ndarray:
    return _sum(x, n) / n


def _before(x: np.ndarray, n: int) -> np.ndarray:
    return np.concatenate([np.full(min(n, len(x)), np.nan), x[:-n]])


def _div0(num: np.ndarray, den: np.ndarray) -> np.ndarray:
    """num / den, 0 where den is 0 and missing where it is missing."""
    return np.divide(num, den, out=np.zeros(len(den)), where=den != 0)


def _age_of_highest(x: np.ndarray, n: int) -> np.ndarray:
    """Rows since the latest highest value among the row and the ``n`` before it."""
    highest, age = _over(np.maximum, x, n + 1), np.full(len(x), np.nan)
    for k in range(n, -1, -1):
        age[(_before(x, k) if k else x) == highest] = k
    return age


def _mean_deviation(x: np.ndarray, mean: np.ndarray, n: int) -> np.ndarray:
    total = np.zeros(len(x))
    for k in range(n - 1, -1, -1):
        total = total + np.abs((_before(x, k) if k else x) - mean)
    return total / n


def framed_indicators(o: np.ndarray, h: np.ndarray, l: np.ndarray, c: np.ndarray, volume: np.ndarray) -> dict[str, np.ndarray]:
    """All columns of ``COLUMNS`` for one series in time order."""
    rows = np.arange(len(c))
    v = np.where(np.isnan(volume), 0.0, volume)
    typical = (h + l + c) / 3
    out = {"bop": _div0(c - o, h - l), "avgprice": (o + h + l + c) / 4, "medprice": (h + l) / 2, "typprice": typical, "wclprice": (h + l + 2 * c) / 4}

    past = _before(c, 10)
    grown = _div0(c, past)
    out |= {"mom": c - past, "roc": np.where(past == 0, 0.0, 100.0 * (grown - 1)), "rocp": _div0(c - past, past), "rocr": grown, "rocr100": _div0(100.0 * c, past)}

    slow = _mean(c, 26)
    apo = _mean(c, 12) - slow
    signal = _mean(apo, 9)
    out |= {"apo": apo, "ppo": _div0(100.0 * apo, slow), "macd_ext": np.where(np.isnan(signal), np.nan, apo), "macdsignal_ext": signal, "macdhist_ext": apo - signal}

    high, low, high14, low14 = _over(np.maximum, h, 5), _over(np.minimum, l, 5), _over(np.maximum, h, 14), _over(np.minimum, l, 14)
    k = _div0(100.0 * (c - low), high - low)
    fast = _mean(k, 3)
    smooth = _mean(fast, 3)
    out |= {
        "slowk": np.where(np.isnan(smooth), np.nan, fast), "slowd": smooth, "fastk": np.where(np.isnan(fast), np.nan, k), "fastd": fast,
        "willr": _div0(-100.0 * (high14 - c), high14 - low14),
    }

    up, down = (100.0 * (14 - _age_of_highest(x, 14)) / 14 for x in (h, -l))
    out |= {"aroon_1": down, "aroon_2": up, "aroonosc": up - down}

    mean = _mean(typical, 14)
    flat = _over(np.maximum, typical, 14) == _over(np.minimum, typical, 14)
    out["cci"] = np.where(flat, 0.0, _div0(typical - mean, 0.015 * _mean_deviation(typical, mean, 14)))

    flow, earlier = typical * v, _before(typical, 1)
    gained, lost = (_sum(np.where(moved, flow, 0.0), 14) for moved in (typical > earlier, typical < earlier))
    total = gained + lost
    out["mfi"] = np.where(rows >= 14, np.where(total < 1, 0.0, _div0(100.0 * gained, total)), np.nan)

    last = _before(c, 1)
    true_low = np.fmin(l, last)
    pressure, spread = c - true_low, np.fmax(h, last) - true_low
    a7, a14, a28 = (_div0(_sum(pressure, n), _sum(spread, n)) for n in (7, 14, 28))
    out["ultosc"] = np.where(rows >= 28, 100.0 * (4 * a7 + 2 * a14 + a28) / 7, np.nan)

    out["ad"] = np.cumsum(_div0(v * ((c - l) - (h - c)), h - l)) + 0.0
    out["obv"] = np.cumsum(np.where(np.isnan(last) | (c > last), v, np.where(c < last, -v, 0.0))) + 0.0
    return out
