"""Null-safe arithmetic and small column helpers.

Spark 4 raises on division by zero and sorts NaN above every number, so
NaN is turned into null at ingest and every division goes through one of
the helpers below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes SQL null; other values pass through."""
    c = col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def div0(num: Column | str, den: Column | str) -> Column:
    """``num / den`` with a zero denominator giving 0 (null inputs stay null)."""
    num, den = col(num), col(den)
    return F.when(den == 0, F.lit(0.0)).otherwise(F.try_divide(num, den))


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` with a zero denominator giving null."""
    return F.try_divide(col(num), col(den))


def flag(cond: Column) -> Column:
    """Boolean condition as a 0/1 integer; an undecidable condition is 0."""
    return F.coalesce(cond, F.lit(False)).cast("int")
