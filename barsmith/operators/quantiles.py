"""Exact quantiles without gathering a group into one task.

Spark's exact ``percentile`` keeps a value-count map per group and merges
it in one task, so one large group (every bar, say) lands on one executor.
Here equal values are first merged into one row with their count, so not
even a group of equal values fills a task.  The distinct values are
range-partitioned by (group, value); a value covers the ranks that follow
from the counts before it, in its partition and in earlier ones (a table of
partitions x groups), and only the two order statistics around each requested
position are kept.  The partitioned values are checkpointed so both uses of
them see the same partitioning.  Quantiles interpolate linearly between order
statistics (position p (n - 1), 0-based).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.session import work_root


def exact_quantiles(df: DataFrame, value: str, groups: list[str], quantiles: dict[str, float],
                    partitions: int | None = None) -> DataFrame:
    """One row per group: ``n`` and each named quantile of the non-null values."""
    spark = df.sparkSession
    work_root(spark)
    rows = df.select(*groups, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = rows.groupBy(*groups, "_v").agg(F.count("*").alias("_n"))
    values = counted.repartitionByRange(partitions, *groups, "_v").withColumn("_p", F.spark_partition_id()).checkpoint(eager=True)
    blocks = values.groupBy("_p", *groups).agg(F.sum("_n").alias("_cnt"))
    earlier = Window.partitionBy(*groups).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)))
    totals = blocks.groupBy(*groups).agg(F.sum("_cnt").alias("n"))
    targets = totals.select(
        *groups, "n",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("q"), (F.lit(p) * (F.col("n") - 1)).alias("pos")) for name, p in quantiles.items()
        ])).alias("t"),
    ).select(*groups, "n", "t.q", "t.pos")
    wanted = targets.select(*groups, "q", "pos", F.explode(F.array_distinct(F.array(
        F.floor("pos").cast("long"), F.ceil("pos").cast("long")))).alias("_rank"))
    # Which partition holds a wanted rank, then which of its values.
    wanted = wanted.join(blocks, groups).filter("_rank >= _offset AND _rank < _offset + _cnt")
    upto = F.sum("_n").over(Window.partitionBy("_p", *groups).orderBy("_v"))
    picked = values.withColumn("_upto", upto).join(wanted, ["_p", *groups]).filter(
        "_rank < _offset + _upto AND _rank >= _offset + _upto - _n"
    )
    bounds = picked.groupBy(*groups, "q", "pos").agg(
        F.min_by("_v", "_rank").alias("_lo"), F.max_by("_v", "_rank").alias("_hi"), F.min("_rank").alias("_r0")
    )
    interpolated = bounds.select(
        *groups, "q", (F.col("_lo") + (F.col("pos") - F.col("_r0")) * (F.col("_hi") - F.col("_lo"))).alias("_x")
    )
    wide = interpolated.groupBy(*groups).pivot("q", list(quantiles)).agg(F.first("_x"))
    return totals.join(wide, groups, "left").select(*groups, "n", *list(quantiles))
