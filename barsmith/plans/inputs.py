"""Shared inputs of the jobs: canonical bars and current scores, built once per plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.sources import landing
from barsmith.sources.tables import Tables


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def canonical_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return landing.canonical_bars(t.fx_bars, t.fetch_runs, t.instruments)


def written_canonical_bars(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Canonical bars written once to ``path`` and read back.

    Jobs that use the bars several times (the table itself, split bounds,
    forward windows) then share one computation, and the written table cuts
    the lineage back to the raw deliveries.
    """
    canonical_bars(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def canonical_index_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return landing.canonical_index_bars(t.index_bars, t.fetch_runs)


def current_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.current_macro(Tables(spark, data_dir).macro_obs)


def current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.current_scores(Tables(spark, data_dir).signal_scores)
