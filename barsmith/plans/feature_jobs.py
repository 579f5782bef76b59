"""Jobs over canonical bars: base features, daily reductions and indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import bars as B
from barsmith.operators import indicators as I
from barsmith.operators.recurrences import recurrent_indicators
from barsmith.plans.inputs import canonical_bars
from barsmith.session import work_dir
from barsmith.sources.sinks import write_table


def base_bar_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the base feature table and return it (read back)."""
    out_dir = out_dir or work_dir(spark, "base_features")
    write_table(B.base_bar_features(canonical_bars(spark, data_dir)), out_dir)
    return spark.read.parquet(out_dir)


def daily_first_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.daily_first_bar(canonical_bars(spark, data_dir))


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.trading_calendar(canonical_bars(spark, data_dir))


def latest_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.latest_universe(canonical_bars(spark, data_dir))


def sample_bars(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 0,
                tickers: list[str] | None = None) -> DataFrame:
    return B.sample_bars(canonical_bars(spark, data_dir), n=n, seed=seed, tickers=tickers)


def price_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.price_transforms(canonical_bars(spark, data_dir)).select("ticker", "ts", "bop", "avgprice", "medprice", "typprice", "wclprice")


def rate_of_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.rate_of_change(canonical_bars(spark, data_dir)).select("ticker", "ts", "mom", "roc", "rocp", "rocr", "rocr100")


def sma_oscillators(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.sma_oscillators(canonical_bars(spark, data_dir)).select("ticker", "ts", "apo", "ppo", "macd_ext", "macdsignal_ext", "macdhist_ext")


def stochastic_oscillators(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.stochastic_oscillators(canonical_bars(spark, data_dir)).select("ticker", "ts", "slowk", "slowd", "fastk", "fastd", "willr")


def aroon_oscillator(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.aroon(canonical_bars(spark, data_dir)).select("ticker", "ts", "aroon_1", "aroon_2", "aroonosc")


def commodity_channel_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.commodity_channel_index(canonical_bars(spark, data_dir)).select("ticker", "ts", "cci")


def money_flow_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.money_flow_index(canonical_bars(spark, data_dir)).select("ticker", "ts", "mfi")


def ultimate_oscillator(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.ultimate_oscillator(canonical_bars(spark, data_dir)).select("ticker", "ts", "ultosc")


def accumulation_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.accumulation_volume(canonical_bars(spark, data_dir)).select("ticker", "ts", "ad", "obv")


def _recurrent(spark: SparkSession, data_dir: str, families: list[str], columns: list[str]) -> DataFrame:
    return recurrent_indicators(canonical_bars(spark, data_dir), families).select("ticker", "ts", *columns)


def chaikin_oscillator(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recurrent(spark, data_dir, ["adosc"], ["adosc"])


def directional_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recurrent(spark, data_dir, ["directional"], ["dm", "minus_di", "minus_dm", "plus_di", "minus_di_true"])


def adx_family(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recurrent(spark, data_dir, ["adx"], ["dx", "adx", "adxr"])


def rsi_cmo(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recurrent(spark, data_dir, ["rsi"], ["rsi", "cmo"])


def stoch_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recurrent(spark, data_dir, ["stoch_rsi"], ["fastk_rsi", "fastd_rsi"])


def macd_family(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recurrent(spark, data_dir, ["macd"], ["macd", "macdsignal", "macdhist", "macd_fix", "macdsignal_fix", "macdhist_fix"])


def trix(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recurrent(spark, data_dir, ["trix"], ["trix"])


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recurrent(spark, data_dir, ["atr"], ["atr", "natr"])


def hilbert_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recurrent(spark, data_dir, ["hilbert"], [
        "ht_dcperiod", "ht_dcphase", "ht_phasor_inphase", "ht_phasor_quadrature",
        "ht_sine_sine", "ht_sine_leadsine", "ht_trendmod",
    ])


def _patterns(spark: SparkSession, data_dir: str, names: list[str] | None) -> DataFrame:
    from barsmith.operators.patterns import candlestick_patterns

    frame = candlestick_patterns(canonical_bars(spark, data_dir), names)
    return frame.select("ticker", "ts", *[c for c in frame.columns if c.startswith("cdl")])


def candle_marubozu_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _patterns(spark, data_dir, ["cdlmarubozu", "cdlclosingmarubozu", "cdlbelthold"])


def candle_line_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _patterns(spark, data_dir, ["cdllongline", "cdlshortline", "cdlspinningtop", "cdlhighwave"])


def candle_hammer_family(spark: SparkSession, data_dir: str) -> DataFrame:
    return _patterns(spark, data_dir, ["cdlhammer", "cdlhangingman", "cdlinvertedhammer", "cdlshootingstar"])


def candle_doji_family(spark: SparkSession, data_dir: str) -> DataFrame:
    return _patterns(spark, data_dir, ["cdldoji", "cdldragonflydoji", "cdlgravestonedoji", "cdllongleggeddoji", "cdltakuru"])


def candle_engulfing_outside(spark: SparkSession, data_dir: str) -> DataFrame:
    return _patterns(spark, data_dir, ["cdlengulfing", "cdl3outside"])


def candle_star_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-bar reversals: stars, harami, piercing, dark cloud and three-bar reversals."""
    return _patterns(spark, data_dir, [
        "cdlmorningstar", "cdlmorningdojistar", "cdleveningstar", "cdleveningdojistar", "cdldojistar",
        "cdlabandonedbaby", "cdltristar", "cdlharami", "cdlharamicross", "cdlpiercing", "cdldarkcloudcover",
        "cdl3inside", "cdl3outside", "cdl3whitesoldiers", "cdl3blackrows",
    ])


def candle_hikkake(spark: SparkSession, data_dir: str) -> DataFrame:
    return _patterns(spark, data_dir, ["cdlhikkake", "cdlhikkakemod"])


def candlestick_patterns_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return _patterns(spark, data_dir, None)
