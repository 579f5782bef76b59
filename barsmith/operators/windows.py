"""Per-series window specifications.

Every per-series operator orders by bar time inside its series and counts
rows, not hours (a Monday bar's previous row is Friday's last bar).  All
windows of one plan share the same partitioning and ordering so Spark sorts
once per shuffle and evaluates them in one Window operator per frame shape.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def series(key: str = "ticker", order: str = "ts") -> WindowSpec:
    return Window.partitionBy(key).orderBy(order)


def frame(start: int, end: int, key: str = "ticker", order: str = "ts") -> WindowSpec:
    return series(key, order).rowsBetween(start, end)


def trailing(n: int, key: str = "ticker", order: str = "ts") -> WindowSpec:
    """The current row and the ``n - 1`` before it."""
    return frame(1 - n, 0, key, order)


def full_mean(c: Column | str, n: int, key: str = "ticker", order: str = "ts") -> Column:
    """Mean over the trailing ``n`` rows, null until ``n`` non-null values exist."""
    c = F.col(c) if isinstance(c, str) else c
    w = trailing(n, key, order)
    return F.when(F.count(c).over(w) == n, F.avg(c).over(w))


def exact_mean(c: str, n: int) -> Column:
    """``full_mean`` of prices, summed as decimals so that equal averages are equal numbers."""
    total = F.sum(F.col(c).cast("decimal(28,12)")).over(trailing(n))
    return F.when(F.count(c).over(trailing(n)) == n, total.cast("double") / n)


def full_sum(c: Column | str, n: int, key: str = "ticker", order: str = "ts") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    w = trailing(n, key, order)
    return F.when(F.count(c).over(w) == n, F.sum(c).over(w))


def row_index(key: str = "ticker", order: str = "ts") -> Column:
    """0-based position of the row within its series."""
    return F.row_number().over(series(key, order)) - 1
