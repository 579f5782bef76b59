"""Base bar features, daily reductions, calendars and samples."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.columns import flag, ratio
from barsmith.operators.windows import exact_mean, series, trailing

GROWTH_LAGS = (1, 4, 7, 10, 15)
# Hourly volatility is annualised with 252 trading days of 24 hours.
ANNUALISATION = 252 * 24


def calendar_parts(df: DataFrame, ts: str = "ts") -> DataFrame:
    """year, month, weekday (Monday 0) and date of the UTC bar time."""
    return df.select(
        "*",
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.weekday(ts).alias("weekday"),
        F.to_date(ts).alias("date"),
    )


def growth_columns(close: str = "close", key: str = "ticker", prefix: str = "growth",
                   lags=GROWTH_LAGS, order: str = "ts") -> list:
    """close / close k rows earlier for each k, null without such a row."""
    w = series(key, order)
    return [ratio(F.col(close), F.lag(close, k).over(w)).alias(f"{prefix}_{k}h") for k in lags]


def base_bar_features(bars: DataFrame) -> DataFrame:
    """Calendar parts, growth ratios, moving averages, volatility and label.

    One shuffle on ticker; the windows share its sort.  A second projection
    layer computes volatility and flags from the first layer's columns so
    each lag and average is evaluated once.
    """
    w = series()
    first = calendar_parts(bars).select(
        "*",
        *growth_columns(),
        ratio(F.lead("close", 1).over(w), F.col("close")).alias("growth_future_1h"),
        exact_mean("close", 10).alias("sma10"),
        exact_mean("close", 20).alias("sma20"),
        ratio(F.col("high") - F.col("low"), F.col("close")).alias("high_minus_low_relative"),
    )
    w30 = trailing(30)
    return first.select(
        *bars.columns,
        "year", "month", "weekday", "date",
        *[f"growth_{k}h" for k in GROWTH_LAGS],
        "growth_future_1h", "sma10", "sma20",
        flag(F.col("sma10") > F.col("sma20")).alias("growing_moving_average"),
        "high_minus_low_relative",
        F.when(
            F.count("growth_1h").over(w30) == 30,
            F.stddev_samp("growth_1h").over(w30) * F.lit(math.sqrt(ANNUALISATION)),
        ).alias("volatility"),
        flag(F.col("growth_future_1h") > 1).alias("is_positive_growth_1h_future"),
    )


def daily_first_bar(bars: DataFrame) -> DataFrame:
    """First bar of each ticker and UTC day, with the day's bar count.

    A plain aggregation: ``min_by`` over a struct keeps the earliest bar and
    partial aggregation combines map-side before the shuffle.
    """
    bar = F.struct(*[F.col(c) for c in ["ts", "open", "high", "low", "close", "volume"]])
    agg = (
        bars.groupBy("ticker", F.to_date("ts").alias("date"))
        .agg(F.min_by(bar, F.col("ts")).alias("b"), F.count(F.lit(1)).alias("bars"))
    )
    return agg.select(
        "ticker", "date", F.col("b.ts").alias("first_ts"),
        *[F.col(f"b.{c}").alias(c) for c in ["open", "high", "low", "close", "volume"]],
        "bars",
    )


def trading_calendar(bars: DataFrame) -> DataFrame:
    """Distinct bar dates with ticker and bar coverage and a dense day index.

    The per-day aggregate is tiny (one row per day); the day index is a
    window over that small result only.
    """
    days = bars.groupBy(F.to_date("ts").alias("date")).agg(
        F.count_distinct("ticker").alias("tickers"),
        F.count(F.lit(1)).alias("bars"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    w = Window.orderBy("date")
    return days.select(
        "date", "tickers", "bars", "first_ts", "last_ts",
        (F.row_number().over(w) - 1).alias("day_index"),
    )


def latest_universe(bars: DataFrame) -> DataFrame:
    """Tickers with bars on the latest UTC date of the data.

    The latest date is a scalar subquery, evaluated once and inlined as a
    constant filter, so the bars are read twice but never joined.
    """
    dated = bars.select("ticker", "ts", F.to_date("ts").alias("date"))
    latest = dated.agg(F.max("date")).scalar()
    return (
        dated.filter(F.col("date") == latest)
        .groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("bars"), F.max("ts").alias("last_ts"))
    )


def sample_bars(bars: DataFrame, n: int = 10, seed: int = 0, tickers: list[str] | None = None) -> DataFrame:
    """n bars with the smallest hash of (seed, ticker, ts).

    The hash depends only on the row key, so the sample is the same for any
    input order or partitioning; ``orderBy().limit()`` runs as a per-partition
    top-n followed by a merge of at most n rows per partition.
    """
    if tickers is not None:
        bars = bars.filter(F.col("ticker").isin(tickers))
    key = F.xxhash64(F.lit(seed), F.col("ticker"), F.col("ts"))
    return (
        bars.withColumn("_h", key)
        .orderBy("_h", "ticker", "ts")
        .limit(n)
        .drop("_h")
    )


def ordered_slice(rows: DataFrame, order: list[str], n: int, last: bool = False) -> DataFrame:
    """The first or ``last`` n rows by the columns ``order``, ascending; nulls come first.

    Each partition passes on its own n rows only, so the table is never sorted.
    """
    if last:
        rows = rows.orderBy(*(F.col(c).desc() for c in order)).limit(n)
    return rows.orderBy(*order).limit(n)
