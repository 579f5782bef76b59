"""Latest usable quote per listed ticker, maintained by a streaming aggregate."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.ticks import clean_ticks
from barsmith.sources.tables import read_table
from barsmith.streaming.sources import stream_table


def latest_quote_aggregate(ticks: DataFrame) -> DataFrame:
    """Per ticker the usable tick with the greatest (ts, tick_id).

    Resent copies are identical rows, so they cannot change a maximum and
    need no de-duplication; the state is one row per ticker.
    """
    best = F.max_by(F.struct("ts", "bid", "ask", "tick_id"), F.struct("ts", "tick_id"))
    return ticks.groupBy("ticker").agg(best.alias("q")).select(
        "ticker", F.col("q.ts").alias("ts"), F.col("q.bid").alias("bid"), F.col("q.ask").alias("ask"),
        ((F.col("q.bid") + F.col("q.ask")) / 2).alias("mid"),
        (F.col("q.ask") - F.col("q.bid")).alias("spread"),
        F.col("q.tick_id").alias("tick_id"),
    )


def run_latest_quotes(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Consume everything available, keep ``root/quotes`` current, return it.

    The aggregate's state lives in the checkpoint, so a restart resumes
    where the last committed micro-batch ended; each micro-batch overwrites
    the quote table with the complete aggregate, which makes a retried
    batch harmless.
    """
    instruments = read_table(spark, data_dir, "instruments")
    ticks = clean_ticks(stream_table(spark, data_dir, "fx_ticks"), instruments)
    table = os.path.join(root, "quotes")

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    query = (
        latest_quote_aggregate(ticks).writeStream.outputMode("complete")
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(table)
