"""Temporal train/validation/test split by shares of elapsed calendar days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class SplitBounds:
    """First and last UTC date over all bars, as scalar subqueries.

    Spark evaluates each subquery once and inlines the result as a literal,
    so attaching a split to any bar-keyed frame adds no join.
    """

    def __init__(self, bars: DataFrame, train: float = 0.7, validation: float = 0.15):
        dates = bars.select(F.to_date("ts").alias("d"))
        both = dates.agg(F.struct(F.min("d").alias("lo"), F.max("d").alias("hi"))).scalar()
        self.lo = both.getField("lo")
        self.hi = both.getField("hi")
        self.train = train
        self.validation = validation

    def split(self, date: str = "date") -> F.Column:
        # Whole percents of whole days, so that an offset on a bound counts as inside.
        n = F.datediff(self.hi, self.lo)
        offset = F.datediff(F.col(date), self.lo) * 100
        return (
            F.when(offset <= n * round(100 * self.train), F.lit("train"))
            .when(offset <= n * round(100 * (self.train + self.validation)), F.lit("validation"))
            .otherwise(F.lit("test"))
        )


def with_split(df: DataFrame, bounds: SplitBounds) -> DataFrame:
    """Add ``date`` (if absent) and ``split`` to a bar-keyed frame.

    A bar whose day offset from the first date is at most ``train`` x n days
    (n = days from first to last date) is train, at most
    ``(train + validation)`` x n validation, else test; bounds are inclusive.
    """
    if "date" not in df.columns:
        df = df.withColumn("date", F.to_date("ts"))
    return df.withColumn("split", bounds.split())


def temporal_split(bars: DataFrame, train: float = 0.7, validation: float = 0.15) -> DataFrame:
    bounds = SplitBounds(bars, train, validation)
    return with_split(bars.select("ticker", "ts"), bounds).select("ticker", "ts", "date", "split")


def split_counts(split: DataFrame) -> DataFrame:
    return split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ticker").alias("tickers"),
        F.count_distinct("date").alias("dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def test_period_days(split: DataFrame) -> F.Column:
    """Days from the first to the last test date, as a scalar subquery."""
    return split.filter(F.col("split") == "test").agg(F.datediff(F.max("date"), F.min("date"))).scalar()
