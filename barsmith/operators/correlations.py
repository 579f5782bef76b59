"""Correlation of every two series from sums over blocks of time.

Joining all series of an hour with each other would make as many rows as there
are pairs in every hour.  Here a block of hours becomes a matrix, and matrix
products give the block's sums for all pairs at once; only those are shuffled
and added up.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_HOURS = 1024

_SUMS = ["hours", "a", "b", "aa", "bb", "ab"]
_LIMITS = ["low_a", "high_a", "low_b", "high_b"]
_BLOCK = "ticker_a string, ticker_b string, hours long, " + ", ".join(f"{c} double" for c in [*_SUMS[1:], *_LIMITS])


def _block_sums(block: pd.DataFrame, centre: float) -> pd.DataFrame:
    """Sums, least and greatest values of both series over the hours that they share."""
    table = block.pivot(index="ticker", columns="ts", values="value").sort_index()
    present = table.notna().to_numpy()
    shared = present.astype(float)
    values = np.where(present, table.to_numpy() - centre, 0.0)
    first, second = np.triu_indices(len(table), 1)
    both = shared @ shared.T
    keep = both[first, second] > 0
    first, second = first[keep], second[keep]
    sums, squares = values @ shared.T, (values**2) @ shared.T
    low, high = np.empty_like(both), np.empty_like(both)
    for i, (row, there) in enumerate(zip(values, present)):
        hours = there & present
        low[i] = np.where(hours, row, np.inf).min(axis=1)
        high[i] = np.where(hours, row, -np.inf).max(axis=1)
    names = table.index.to_numpy()
    return pd.DataFrame({
        "ticker_a": names[first], "ticker_b": names[second], "hours": both[first, second].astype(int),
        "a": sums[first, second], "b": sums[second, first], "aa": squares[first, second], "bb": squares[second, first],
        "ab": (values @ values.T)[first, second],
        "low_a": low[first, second], "high_a": high[first, second], "low_b": low[second, first], "high_b": high[second, first],
    })


def pair_correlations(series: DataFrame, value: str, centre: float = 0.0) -> DataFrame:
    """Shared hours and Pearson correlation of every two tickers' ``value``.

    ``series`` has one row per ticker and ts.  Two tickers have a row if both
    have a value in some hour; the correlation is null if they share one hour
    only or if either has the same value in all shared hours.  ``centre`` is
    about where the values lie; it keeps the sums small and exact.
    """
    hour = F.floor(F.unix_seconds("ts") / 3600 / BLOCK_HOURS)
    rows = series.filter(F.col(value).isNotNull()).select("ticker", "ts", F.col(value).alias("value"), hour.alias("block"))
    sums = rows.groupBy("block").applyInPandas(partial(_block_sums, centre=centre), _BLOCK)
    total = sums.groupBy("ticker_a", "ticker_b").agg(
        *(F.sum(c).alias(c) for c in _SUMS), *(F.min(c).alias(c) for c in _LIMITS if c.startswith("low")), *(F.max(c).alias(c) for c in _LIMITS if c.startswith("high"))
    )
    n = F.col("hours")
    spread = lambda x, y, xy: F.col(xy) - F.col(x) * F.col(y) / n
    varies = (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b"))
    correlation = F.try_divide(spread("a", "b", "ab"), F.sqrt(spread("a", "a", "aa")) * F.sqrt(spread("b", "b", "bb")))
    return total.select("ticker_a", "ticker_b", "hours", F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation"))
