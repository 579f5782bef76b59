"""Which barrier a trade opened at a bar's close would reach first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.operators.windows import frame


def barrier_labels(bars: DataFrame, horizon: int = 30, take: float = 1.02, stop: float = 0.99) -> DataFrame:
    """End of a trade opened at every bar's close: outcome, bars_held, exit_ts and exit_ratio.

    The next ``horizon`` bars of the ticker are searched in order for the first
    whose high reaches ``take`` or whose low reaches ``stop`` times the close.  A
    bar that reaches both ends the trade as a stop, and a trade that reaches
    neither ends at the last bar's close.  Bars with fewer bars ahead have no
    label, as their trade may still be open.
    """
    stopped = lambda bar: bar["low"] / F.col("close") <= stop
    taken = lambda bar: bar["high"] / F.col("close") >= take
    ahead = F.collect_list(F.struct("ts", "high", "low", "close")).over(frame(1, horizon))
    searched = bars.select("ticker", "ts", "close", ahead.alias("ahead")).withColumn(
        "first", F.array_position(F.transform("ahead", lambda bar: stopped(bar) | taken(bar)), True).cast("int")
    )
    held = F.when(F.size("ahead") == horizon, F.when(F.col("first") == 0, horizon).otherwise(F.col("first")))
    ended = searched.select("ticker", "ts", "close", "first", held.alias("bars_held"), F.get("ahead", held - 1).alias("end"))
    outcome = F.when(F.col("end").isNull(), None).when(F.col("first") == 0, "time").when(stopped(F.col("end")), "stop").otherwise("take")
    return ended.withColumn("outcome", outcome).select(
        "ticker", "ts", "outcome", "bars_held", F.col("end.ts").alias("exit_ts"),
        F.when(F.col("outcome") == "take", take).when(F.col("outcome") == "stop", stop).otherwise(F.col("end.close") / F.col("close")).alias("exit_ratio"),
    )
