"""Declared schemas of the landed tables and a reader that enforces them.

Reading with a declared schema fails early on a changed file layout instead
of letting a type drift through every downstream job, and lets the Parquet
reader prune columns and push filters without a schema-inference pass.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "fx_ticks": _schema(
        ("tick_id", LongType()), ("ticker", StringType()), ("venue", StringType()),
        ("ts", TimestampType()), ("bid", DoubleType()), ("ask", DoubleType()),
        ("size", DoubleType()), ("received_at", TimestampType()),
    ),
    "fx_bars": _schema(
        ("batch_id", LongType()), ("ticker", StringType()), ("ts", TimestampType()),
        ("open", DoubleType()), ("high", DoubleType()), ("low", DoubleType()),
        ("close", DoubleType()), ("volume", DoubleType()), ("dividends", DoubleType()),
        ("stock_splits", DoubleType()), ("fetched_at", TimestampType()),
    ),
    "fetch_runs": _schema(
        ("batch_id", LongType()), ("kind", StringType()), ("target", StringType()),
        ("requested_from", TimestampType()), ("requested_to", TimestampType()),
        ("started_at", TimestampType()), ("finished_at", TimestampType()),
        ("status", StringType()), ("row_count", LongType()), ("message", StringType()),
    ),
    "index_bars": _schema(
        ("batch_id", LongType()), ("symbol", StringType()), ("ts", TimestampType()),
        ("open", DoubleType()), ("high", DoubleType()), ("low", DoubleType()),
        ("close", DoubleType()), ("volume", DoubleType()), ("fetched_at", TimestampType()),
    ),
    "macro_obs": _schema(
        ("series_id", StringType()), ("obs_date", DateType()), ("value", DoubleType()),
        ("published_on", DateType()),
    ),
    "signal_scores": _schema(
        ("ticker", StringType()), ("ts", TimestampType()), ("predictor", StringType()),
        ("score", DoubleType()), ("scored_at", TimestampType()),
    ),
    "strategy_params": _schema(
        ("param_id", LongType()), ("predictor", StringType()), ("initial_capital", DoubleType()),
        ("threshold", DoubleType()), ("fees", DoubleType()), ("top_k", IntegerType()),
        ("stop_loss", DoubleType()), ("take_profit", DoubleType()), ("lower_entry", DoubleType()),
    ),
    "instruments": _schema(
        ("ticker", StringType()), ("base_ccy", StringType()), ("quote_ccy", StringType()),
        ("price_decimals", IntegerType()), ("listed", BooleanType()), ("added_on", DateType()),
        ("note", StringType()),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table below a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the landed tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
