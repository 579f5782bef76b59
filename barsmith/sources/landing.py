"""Landing jobs: raw downloads become one current, validated row per key.

Downloads overlap, get revised, fail part way and are re-delivered, so each
landed table is reduced to one winning row per key.  The reduction is a
shuffle on the full key (ticker/symbol and bar time), which spreads evenly
however skewed the tickers are; the download log and instrument list are
small dimensions joined as semi-joins that adaptive execution broadcasts
once their measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.columns import nan_to_null

PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_COLUMNS = ["open", "high", "low", "close", "volume"]

# The eight market index symbols; EQ_US_500 is the spine the panel aligns on.
INDEX_SYMBOLS = [
    "EQ_US_500", "EQ_DE_40", "EQ_US_30", "VOL_US",
    "MET_GOLD", "OIL_WTI", "OIL_BRENT", "CRY_BTC",
]
SPINE_SYMBOL = "EQ_US_500"


def ok_batches(fetch_runs: DataFrame) -> DataFrame:
    """Batch ids whose download finished with status ``ok``."""
    return fetch_runs.filter(F.col("status") == "ok").select("batch_id")


def listed_tickers(instruments: DataFrame) -> DataFrame:
    """Tickers of the download universe (exact text)."""
    return instruments.filter(F.col("listed")).select("ticker")


def bar_invalid_reason() -> F.Column:
    """Why an OHLC bar is unusable, or null when it is valid.

    Valid bars have four non-null positive prices with the body inside the
    high-low range; volume may be null or zero.
    """
    o, h, l, c = (F.col(x) for x in PRICE_COLUMNS)
    missing = o.isNull() | h.isNull() | l.isNull() | c.isNull()
    return (
        F.when(missing, F.lit("missing_price"))
        .when((o <= 0) | (h <= 0) | (l <= 0) | (c <= 0), F.lit("non_positive_price"))
        .when(l > F.least(o, c), F.lit("low_above_body"))
        .when(F.greatest(o, c) > h, F.lit("high_below_body"))
    )


def latest_delivery(df: DataFrame, key: list[str], cluster_by: list[str] | None = None) -> DataFrame:
    """Per key keep the row with the latest ``fetched_at``, ties to the larger batch.

    Rows sharing key, ``fetched_at`` and ``batch_id`` are copies of one
    delivery, so which of them survives does not matter.  With
    ``cluster_by`` (a prefix of the key, such as the ticker) the deliveries
    are hash-partitioned on it first: the reduction still runs per key, and
    every per-series window downstream reuses that one shuffle.
    """
    if cluster_by:
        df = df.repartition(*cluster_by)
    w = Window.partitionBy(*key).orderBy(F.col("fetched_at").desc(), F.col("batch_id").desc())
    return df.withColumn("_pick", F.row_number().over(w)).filter("_pick = 1").drop("_pick")


def _clean_prices(df: DataFrame) -> DataFrame:
    return df.select(
        *[c for c in df.columns if c not in BAR_COLUMNS],
        *[nan_to_null(c).alias(c) for c in BAR_COLUMNS],
    )


def land_bars(raw: DataFrame, key: list[str], cluster_by: list[str] | None = None) -> DataFrame:
    """Winning delivery per key with its validity verdict in ``reason``.

    A series' deliveries are bounded by its hours times the re-deliveries
    per hour, so clustering by series keeps every task bounded.
    """
    kept = latest_delivery(_clean_prices(raw), key, cluster_by)
    return kept.withColumn("reason", bar_invalid_reason())


def pair_bar_landing(fx_bars: DataFrame, fetch_runs: DataFrame, instruments: DataFrame) -> DataFrame:
    """All kept pair bars with ``reason`` (null for valid ones)."""
    raw = (
        fx_bars.join(ok_batches(fetch_runs), "batch_id", "left_semi")
        .join(listed_tickers(instruments), "ticker", "left_semi")
        .select("batch_id", "ticker", "ts", *BAR_COLUMNS, "fetched_at")
    )
    return land_bars(raw, ["ticker", "ts"], cluster_by=["ticker"])


def canonical_bars(fx_bars: DataFrame, fetch_runs: DataFrame, instruments: DataFrame) -> DataFrame:
    """One validated hourly bar per listed ticker and hour."""
    landed = pair_bar_landing(fx_bars, fetch_runs, instruments)
    return landed.filter(F.col("reason").isNull()).select("ticker", "ts", *BAR_COLUMNS)


def quarantined_bars(landed: DataFrame) -> DataFrame:
    """Kept deliveries that failed validation, with the reason."""
    return landed.filter(F.col("reason").isNotNull())


def index_bar_landing(index_bars: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    raw = (
        index_bars.join(ok_batches(fetch_runs), "batch_id", "left_semi")
        .select("batch_id", "symbol", "ts", *BAR_COLUMNS, "fetched_at")
    )
    return land_bars(raw, ["symbol", "ts"], cluster_by=["symbol"])


def canonical_index_bars(index_bars: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """One validated bar per index symbol and bar time (half hours kept)."""
    landed = index_bar_landing(index_bars, fetch_runs)
    return landed.filter(F.col("reason").isNull()).select("symbol", "ts", *BAR_COLUMNS)


def latest_version(df: DataFrame, key: list[str], version: str, what: str) -> DataFrame:
    """Per key keep the rows of the latest ``version``; exact repeats count once.

    Two different rows sharing the latest version make the job fail with the
    offending key in the message.  The check is lazy (``raise_error`` inside
    the plan), so it costs no extra pass over the data.  Rows are clustered
    by key once; the copy removal and the per-key window both reuse it.
    """
    distinct = df.repartition(*key).dropDuplicates()
    w = Window.partitionBy(*key)
    latest = distinct.withColumn("_latest", F.max(version).over(w)).filter(F.col(version) == F.col("_latest"))
    counted = latest.withColumn("_n", F.count(F.lit(1)).over(w))
    key_text = F.concat_ws("|", *[F.col(k).cast("string") for k in key])
    checked = counted.withColumn(
        "_ok",
        F.when(F.col("_n") > 1, F.raise_error(F.concat(F.lit(f"conflicting {what} for key "), key_text)))
        .otherwise(F.lit(None)),
    )
    return checked.filter(F.col("_ok").isNull()).drop("_latest", "_n", "_ok")


def current_macro(macro_obs: DataFrame) -> DataFrame:
    """One current value per (series_id, obs_date): the latest vintage wins."""
    cleaned = macro_obs.select("series_id", "obs_date", nan_to_null("value").alias("value"), "published_on")
    return latest_version(cleaned, ["series_id", "obs_date"], "published_on", "macro values")


def current_scores(signal_scores: DataFrame) -> DataFrame:
    """One current score per (ticker, ts, predictor): the latest scoring wins."""
    cleaned = signal_scores.select("ticker", "ts", "predictor", nan_to_null("score").alias("score"), "scored_at")
    return latest_version(cleaned, ["ticker", "ts", "predictor"], "scored_at", "scores")
