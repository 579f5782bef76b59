"""Distribution reports over bar features and external model scores."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.columns import ratio
from barsmith.operators.quantiles import exact_quantiles as distributed_quantiles
from barsmith.operators.windows import frame, series

DESCRIBED = ["growth_1h", "growth_future_1h", "sma10", "high_minus_low_relative", "volatility"]


def describe_columns(df: DataFrame, columns: list[str] = DESCRIBED) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per column.

    The columns are unpivoted into (column_name, value) so one aggregation
    (grouped by column name) covers them all; quartiles are exact and
    computed without gathering a column's values in one task.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("kv")).select("kv.*").filter(F.col("value").isNotNull())
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quartiles = distributed_quantiles(long, "value", ["column_name"], {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    stats = moments.join(quartiles.drop("n"), "column_name", "left").withColumn(
        "_q", F.array("p25", "p50", "p75"))
    names = F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name")
    all_names = df.sparkSession.range(1).select(names)
    return all_names.join(stats, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"),
        "mean", "std", "min",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
        "max",
    )


def exact_quantiles(df: DataFrame, value: str, by: str, overall_label: str = "ALL",
                    quantiles: dict[str, float] | None = None) -> DataFrame:
    """Exact linear-interpolated quantiles per group and over all rows (distributed)."""
    quantiles = quantiles or {"q10": 0.10, "q95": 0.95}
    per_group = distributed_quantiles(df, value, [by], quantiles)
    overall = distributed_quantiles(df.withColumn("_all", F.lit(overall_label)), value, ["_all"], quantiles)
    return per_group.unionByName(overall.withColumnRenamed("_all", by))


APPROX_QUANTILES = {"q01": 0.01, "q10": 0.10, "q50": 0.50, "q90": 0.90, "q95": 0.95, "q99": 0.99}


def approx_quantiles(df: DataFrame, value: str, by: str, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantile sketches per group; relative rank error 1/accuracy.

    Sketches merge map-side, so a group of any size costs a bounded buffer.
    Each result is one of the group's values.
    """
    names = list(APPROX_QUANTILES)
    probs = F.array(*[F.lit(APPROX_QUANTILES[q]) for q in names])
    return (
        df.filter(F.col(value).isNotNull())
        .groupBy(by)
        .agg(F.count(value).alias("n"), F.percentile_approx(value, probs, accuracy).alias("_q"))
        .select(by, "n", *[F.col("_q")[i].alias(q) for i, q in enumerate(names)])
    )


def forward_extremes(bars: DataFrame, horizon: int = 30, include_current: bool = False,
                     keep: bool = False) -> DataFrame:
    """Highest high and lowest low of the next ``horizon`` rows, next low, and ratios to close.

    With ``keep`` the input columns are carried along, so the windows can
    share the partitioning of other per-ticker windows on the same frame.
    """
    start, end = (0, horizon - 1) if include_current else (1, horizon)
    w = frame(start, end)
    full = F.count("high").over(w) == horizon
    carried = list(bars.columns) if keep else ["ticker", "ts"]
    first = bars.select(
        *dict.fromkeys(carried + ["close"]),
        F.when(full, F.max("high").over(w)).alias("max_high_next_30"),
        F.when(full, F.min("low").over(w)).alias("min_low_next_30"),
        F.lead("low", 1).over(series()).alias("next_low"),
    )
    return first.select(
        *carried, "max_high_next_30", "min_low_next_30", "next_low",
        ratio(F.col("max_high_next_30"), F.col("close")).alias("max_ratio"),
        ratio(F.col("min_low_next_30"), F.col("close")).alias("min_ratio"),
        ratio(F.col("next_low"), F.col("close")).alias("next_low_ratio"),
    )


def barrier_hit_rates(extremes_test: DataFrame, take: float = 1.02, stop: float = 1.0) -> DataFrame:
    """Share of rows reaching the take barrier and the stop barrier, per ticker and overall."""
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        (F.count_if(F.coalesce(F.col("max_ratio") >= take, F.lit(False))) / F.count(F.lit(1))).alias("take_rate"),
        (F.count_if(F.coalesce(F.col("min_ratio") <= stop, F.lit(False))) / F.count(F.lit(1))).alias("stop_rate"),
    ]
    per_ticker = extremes_test.groupBy("ticker").agg(*aggs)
    overall = extremes_test.agg(*aggs).select(F.lit("ALL").alias("ticker"), "*").filter(F.col("rows") > 0)
    return per_ticker.unionByName(overall)


def threshold_signal(scores: DataFrame, threshold: float = 0.58) -> DataFrame:
    signal = F.when(F.col("score").isNull(), F.lit(None)).otherwise((F.col("score") >= threshold).cast("int"))
    return scores.select("ticker", "ts", "predictor", "score", signal.alias("signal"))


def signal_counts(test_scores: DataFrame, threshold: float = 0.58) -> DataFrame:
    return test_scores.groupBy("predictor").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("score") >= threshold).alias("buys"),
        F.count_if(F.col("score") < threshold).alias("sells"),
        F.count_if(F.col("score").isNull()).alias("null_scores"),
    )


def buys_per_date(test_scores: DataFrame, threshold: float) -> DataFrame:
    """(predictor, date, buys) for dates with at least one buy."""
    return (
        test_scores.filter(F.col("score") >= threshold)
        .groupBy("predictor", "date").agg(F.count(F.lit(1)).alias("buys"))
    )


def signals_per_day(test_scores: DataFrame, threshold: float = 0.58) -> DataFrame:
    daily = buys_per_date(test_scores, threshold)
    return daily.groupBy("predictor").agg(
        F.count(F.lit(1)).alias("active_dates"),
        F.avg("buys").alias("mean_per_date"),
        F.percentile("buys", 0.75).alias("p75_per_date"),
        F.max("buys").alias("max_per_date"),
    )


def score_histogram(test_scores: DataFrame, bins: int = 10) -> DataFrame:
    """Equal-width histogram of each predictor's scores, empty bins included."""
    scored = test_scores.filter(F.col("score").isNotNull())
    ranges = scored.groupBy("predictor").agg(F.min("score").alias("lo"), F.max("score").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    edges = ranges.select(
        "predictor", "lo", width.alias("w"),
        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"),
    )
    binned = scored.join(ranges, "predictor").select(
        "predictor",
        F.when(F.col("hi") == F.col("lo"), F.lit(1))
        .otherwise(F.least(F.floor((F.col("score") - F.col("lo")) / width) + 1, F.lit(bins)))
        .cast("int").alias("bin"),
    )
    counts = binned.groupBy("predictor", "bin").agg(F.count(F.lit(1)).alias("rows"))
    return edges.join(counts, ["predictor", "bin"], "left").select(
        "predictor", "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0).cast("long")).alias("rows"),
    )


def daily_positions(df: DataFrame, ascending: bool = False) -> Column:
    """Position within the date by score, ties by ticker then bar time."""
    order = F.col("score").asc() if ascending else F.col("score").desc()
    return F.row_number().over(Window.partitionBy("date").orderBy(order, "ticker", "ts"))


def daily_top_bottom(scored_bars: DataFrame, k: int = 3) -> DataFrame:
    """Each day's k highest and k lowest scored bars.

    ``row_number() <= k`` lets Spark insert a per-partition group limit
    before the date shuffle, so at most k rows per date and side travel.
    """
    base = scored_bars.select("date", "ticker", "ts", "close", "score")
    top = base.withColumn("position", daily_positions(base)).filter(F.col("position") <= k).withColumn("side", F.lit("top"))
    bottom = (
        base.withColumn("position", daily_positions(base, ascending=True))
        .filter(F.col("position") <= k).withColumn("side", F.lit("bottom"))
    )
    cols = ["date", "side", F.col("position").cast("int").alias("position"), "ticker", "ts", "close", "score"]
    return top.select(*cols).unionByName(bottom.select(*cols))


def daily_signal_view(scored_features: DataFrame, threshold: float = 0.56, realised_only: bool = True) -> DataFrame:
    """Per day the buy signals (optionally only those whose next-bar rise came true)."""
    keep = F.col("score") >= threshold
    if realised_only:
        keep = keep & (F.col("is_positive_growth_1h_future") == 1)
    picks = scored_features.filter(keep)
    return picks.select(
        "date",
        daily_positions(picks).cast("int").alias("position"),
        "ticker", "ts",
        F.col("score").alias("probability"),
        F.lit(1).alias("growth_signal"),
    )


def top_for_date(scored_bars: DataFrame, date: str | None = None, k: int = 5) -> DataFrame:
    """The k best-scored bars of one date (default: the latest scored date)."""
    day = F.lit(date).cast("date") if date else scored_bars.agg(F.max("date")).scalar()
    one_day = scored_bars.filter(F.col("date") == day)
    return (
        one_day.select("date", "ticker", "ts", "close", "score")
        .orderBy(F.col("score").desc(), "ticker", "ts")
        .limit(k)
        .withColumn("position", F.row_number().over(Window.partitionBy("date").orderBy(F.col("score").desc(), "ticker", "ts")).cast("int"))
        .select("position", "ticker", "ts", "close", "score")
    )


def predictor_evaluation(test_rows: DataFrame, test_days: Column, threshold: float = 0.58,
                         stake: float = 100.0, fee_rate: float = 0.002,
                         capital_days: int = 30) -> DataFrame:
    """Fixed-stake profit of each predictor's buy signals, with capital and growth.

    ``test_rows`` has predictor, date, score and growth_future_1h for the
    test period; ``test_days`` is the day count of that period.  Each trade
    stakes ``stake``; capital is the stake times ``capital_days`` times the
    75th percentile of trades per active day.
    """
    trade = F.coalesce(F.col("score") >= threshold, F.lit(False))
    g = F.col("growth_future_1h")
    rows = test_rows.select(
        "predictor", "date", trade.alias("_trade"),
        F.when(trade, F.lit(stake) * (g - 1)).alias("_gross"),
        F.when(trade, F.lit(-stake * fee_rate)).alias("_fee"),
    ).withColumn("_net", F.col("_gross") + F.col("_fee"))
    zero = F.lit(0.0)
    summary = rows.groupBy("predictor").agg(
        F.count_if("_trade").alias("count_investments"),
        F.coalesce(F.sum("_gross"), zero).alias("gross_rev"),
        F.coalesce(F.sum("_fee"), zero).alias("fees"),
        F.coalesce(F.sum("_net"), zero).alias("net_rev"),
    )
    daily = (
        rows.filter("_trade").groupBy("predictor", "date").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("predictor").agg(F.avg("n").alias("avg_investments_per_day"), F.percentile("n", 0.75).alias("_p75"))
    )
    joined = summary.join(daily, "predictor", "left")
    capital = F.lit(stake * capital_days) * F.col("_p75")
    growth = F.when(capital != 0, (capital + F.col("net_rev")) / capital)
    years = F.try_divide(F.lit(365.25), test_days.cast("double"))
    return joined.select(
        F.col("predictor").alias("prediction"),
        "count_investments", "gross_rev", "fees", "net_rev",
        F.when(F.col("gross_rev") > 0, -F.col("fees") / F.col("gross_rev")).alias("fees_percentage"),
        F.when(F.col("count_investments") > 0, F.col("net_rev") / F.col("count_investments")).alias("average_net_revenue"),
        "avg_investments_per_day",
        capital.alias("capital"),
        growth.alias("growth_capital"),
        F.when(growth > 0, F.pow(growth, years) - 1).alias("cagr"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
