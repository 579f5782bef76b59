"""barsmith: market time-series analytics on Spark DataFrames.

Hourly FX bars, market indexes, macro series and external model scores are
landed, cleaned and turned into returns, technical indicators, candlestick
patterns, model features, daily signal rankings and trading-rule backtests.
Every operator is a ``DataFrame -> DataFrame`` function so jobs compose with
``DataFrame.transform`` and Catalyst sees one plan.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
