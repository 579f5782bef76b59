"""Hourly mid-price bars from a stream of quote ticks.

Spark's state holds the tick ids and the hours that are still open.  A bar is
written once its hour is final: no tick of that hour can still arrive within
the allowed lateness.  A tick received later than that after its quote time is
dropped and kept apart.  As ticks arrive in the order of their receipt, no other
tick ever meets a closed hour, however the stream is cut into micro-batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.ticks import clean_ticks, hourly_bar_aggregates, tick_hourly_bars
from barsmith.sources.runs import read_saved
from barsmith.sources.tables import read_table
from barsmith.streaming.sources import stream_table

BAR_SCHEMA = "ticker string, ts timestamp, open double, high double, low double, close double, volume double, tick_count bigint"


def run_tick_bars(spark: SparkSession, data_dir: str, root: str, lateness_hours: float = 2.0,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Write the bars of final hours below ``root``; return them with those of the hours still open."""
    instruments = read_table(spark, data_dir, "instruments")
    seconds = int(lateness_hours * 3600)
    late = F.unix_micros("received_at") - F.unix_micros("ts") > seconds * 1_000_000
    ticks = clean_ticks(stream_table(spark, data_dir, "fx_ticks", files_per_trigger), instruments)
    # A resent tick meets either its own id or a closed hour: ids are kept for longer than an hour is open.
    on_time = ticks.filter(~late).withWatermark("ts", f"{seconds + 3600} seconds").dropDuplicatesWithinWatermark(["tick_id"])
    bars = on_time.groupBy("ticker", F.window("ts", "1 hour").alias("hour")).agg(*hourly_bar_aggregates())
    final = bars.select("ticker", F.col("hour.start").alias("ts"), "open", "high", "low", "close", "volume", "tick_count")
    written = [_append(final, root, "final"), _append(ticks.filter(late), root, "late")]
    for query in written:
        query.awaitTermination()

    closed = read_saved(spark, os.path.join(root, "final"), BAR_SCHEMA)
    last = closed.agg(F.max("ts")).first()[0]
    feed = read_table(spark, data_dir, "fx_ticks").filter(~late)
    if last is not None:
        feed = feed.filter(F.col("ts") >= F.lit(last) + F.expr("INTERVAL 1 HOUR"))
    return closed.unionByName(tick_hourly_bars(feed, instruments))


def _append(rows: DataFrame, root: str, name: str):
    """Start writing to a table below ``root``; files of a repeated micro-batch count once."""
    return (
        rows.writeStream.format("parquet").outputMode("append")
        .option("path", os.path.join(root, name))
        .option("checkpointLocation", os.path.join(root, f"{name}_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def dropped_late_ticks(spark: SparkSession, root: str) -> int:
    """Number of ticks that came too late; a resent one counts once."""
    return read_saved(spark, os.path.join(root, "late"), "tick_id long").distinct().count()
