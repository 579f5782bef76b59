"""Trading-rule evaluation for many parameter sets at once.

The whole evaluation is set-based: candidate bars are ranked per predictor
and date once, joined to the (small, bounded) parameter table, weighted per
parameter set and date, and compounded through five rotating tranches with
a ``product`` window.  Because a date's proceeds are linear in the cash it
receives, each date reduces to one factor ``f`` and

    capital[i] = initial / 5 * product(f[j] for j < i, j = i mod 5)

so no date-by-date loop is needed and every parameter set runs in one plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.columns import flag
from barsmith.operators.quantiles import exact_quantiles
from barsmith.session import work_root

TRANCHES = 5
PARAM_COLUMNS = ["threshold", "top_k", "stop_loss", "take_profit", "lower_entry", "fees", "initial_capital"]


def candidate_bars(features: DataFrame, scores: DataFrame) -> DataFrame:
    """Test-period bars with a non-null score, their forward ratios and daily rank.

    ``features`` carries ticker, ts, date, split, close, growth_future_1h
    and the forward ratios; ``scores`` the current scores.  The rank orders
    each predictor's scores of a date descending, ties by ticker then bar
    time.
    """
    bars = features.filter(F.col("split") == "test").select(
        "ticker", "ts", "date", "close", "growth_future_1h", "max_ratio", "min_ratio", "next_low_ratio"
    )
    scored = scores.filter(F.col("score").isNotNull()).join(bars, ["ticker", "ts"])
    rank = F.row_number().over(Window.partitionBy("predictor", "date").orderBy(F.col("score").desc(), "ticker", "ts"))
    return scored.withColumn("rank", rank.cast("int"))


def evaluation_calendar(candidates: DataFrame) -> DataFrame:
    """Dates on which a predictor has scored bars, numbered 0..N-1, with their number N.

    One row per predictor and test day, so a predictor's window is small.
    """
    dates = candidates.select("predictor", "date").distinct()
    own = Window.partitionBy("predictor")
    return dates.select(
        "predictor", "date", (F.row_number().over(own.orderBy("date")) - 1).cast("int").alias("day_index"), F.count("*").over(own).alias("n_days")
    )


def prefixed_params(params: DataFrame) -> DataFrame:
    return params.select("param_id", "predictor", *[F.col(c).alias(f"p_{c}") for c in PARAM_COLUMNS])


def outcome_multiplier(seed: int = 7, both: str = "stop_first") -> Column:
    """Proceeds per unit staked.

    Unfilled orders return the stake; otherwise take-profit pays
    ``tp + 1 - le``, stop-loss ``sl + 1 - le``, and an order that hit
    neither pays ``g + 1 - le`` (the stake if g is unknown).  An order that
    hit both barriers settles by ``both``: as a stop (``"stop_first"``), as a
    take-profit (``"take_first"``) or by a coin seeded by the bar key
    (``"coin"``, reproducible).
    """
    filled, stop, take = F.col("lower_entry") == 1, F.col("stop_loss") == 1, F.col("take_profit") == 1
    le, sl, tp = F.col("p_lower_entry"), F.col("p_stop_loss"), F.col("p_take_profit")
    if both == "coin":
        take_first = (F.abs(F.xxhash64(F.lit(seed), F.col("ticker"), F.col("ts"))) % 2) == 0
    elif both in ("stop_first", "take_first"):
        take_first = F.lit(both == "take_first")
    else:
        raise ValueError(f"unknown rule for trades hitting both barriers: {both}")
    take_pay, stop_pay = tp + 1 - le, sl + 1 - le
    return (
        F.when(~filled, F.lit(1.0))
        .when(take & stop, F.when(take_first, take_pay).otherwise(stop_pay))
        .when(take, take_pay)
        .when(stop, stop_pay)
        .when(F.col("growth_future_1h").isNull(), F.lit(1.0))
        .otherwise(F.col("growth_future_1h") + 1 - le)
    )


def picks(candidates: DataFrame, params: DataFrame, calendar: DataFrame, seed: int = 7,
          side: str = "above", both: str = "stop_first") -> DataFrame:
    """Selected, weighted and flagged trades of every parameter set (cash not yet assigned).

    ``side="above"`` buys scores at or above the threshold (the intent);
    ``side="below"`` reproduces selecting scores at or below it.

    The join on predictor attaches each set to its predictor's
    candidates and the rank/threshold test is evaluated inside that join.
    The last five dates of a predictor's calendar take no trades.
    """
    p = prefixed_params(params)
    if side not in ("above", "below"):
        raise ValueError(f"unknown side: {side}")
    passes = (F.col("score") >= F.col("p_threshold")) if side == "above" else (F.col("score") <= F.col("p_threshold"))
    chosen = (
        candidates.join(calendar, ["predictor", "date"])
        .filter(F.col("day_index") < F.col("n_days") - TRANCHES)
        .join(p, "predictor")
        .filter(passes & (F.col("p_top_k").isNull() | (F.col("rank") <= F.col("p_top_k"))))
    )
    day = Window.partitionBy("param_id", "date")
    weight = F.col("score") - F.col("p_threshold") + 0.01
    flagged = chosen.select(
        "*",
        weight.alias("weight"),
        (weight / F.sum(weight).over(day)).alias("weight_norm"),
        flag(F.col("next_low_ratio") <= F.col("p_lower_entry")).alias("lower_entry"),
        flag(F.col("min_ratio") <= F.col("p_stop_loss")).alias("stop_loss"),
        flag(F.col("max_ratio") >= F.col("p_take_profit")).alias("take_profit"),
    )
    return flagged.withColumn("_mult", outcome_multiplier(seed, both))


def daily_factors(picked: DataFrame) -> DataFrame:
    """Per (param_id, date): picks and the cash growth factor of that date's trades."""
    f = F.col("weight_norm") * (F.col("_mult") - F.col("p_fees") * F.col("lower_entry"))
    return picked.groupBy("param_id", "date").agg(F.count(F.lit(1)).alias("picks"), F.sum(f).alias("factor"))


def capital_curve(params: DataFrame, calendar: DataFrame, factors: DataFrame) -> DataFrame:
    """Cash placed by every parameter set on every date of its predictor's calendar.

    Tranche r = day_index mod 5 compounds its own factors.
    """
    days = params.select("param_id", "predictor", "initial_capital").join(calendar, "predictor").join(factors, ["param_id", "date"], "left")
    tranche = Window.partitionBy("param_id", F.col("day_index") % TRANCHES).orderBy("day_index")
    before = tranche.rowsBetween(Window.unboundedPreceding, -1)
    factor = F.coalesce(F.col("factor"), F.lit(1.0))
    with_factor = days.select(
        "param_id", "date", "day_index", "initial_capital",
        F.coalesce(F.col("picks"), F.lit(0).cast("long")).alias("picks"),
        factor.alias("factor"),
    )
    return with_factor.select(
        "param_id", "date", F.col("day_index").cast("int").alias("day_index"), "picks", "factor",
        (F.col("initial_capital") / TRANCHES * F.coalesce(F.product("factor").over(before), F.lit(1.0))).alias("capital"),
        "initial_capital",
    )


def trade_ledger(picked: DataFrame, curve: DataFrame) -> DataFrame:
    """Trades with the cash they receive: investment, proceeds and fees."""
    cash = curve.select("param_id", "date", F.col("capital").alias("_cash"))
    trades = picked.join(cash, ["param_id", "date"])
    investment = F.col("weight_norm") * F.col("_cash")
    gross = investment * F.col("_mult")
    fees = F.when(F.col("lower_entry") == 1, -investment * F.col("p_fees")).otherwise(F.lit(0.0))
    return trades.select(
        "param_id", "date", "ticker", "ts", "score", "rank", "growth_future_1h", "weight", "weight_norm", investment.alias("investment"),
        "lower_entry", "stop_loss", "take_profit",
        gross.alias("future_gross_return"), fees.alias("fees"),
        (gross + fees).alias("future_net_return"),
    )


def strategy_summary(params: DataFrame, ledger: DataFrame, curve: DataFrame, test_days: Column,
                     years: float | None = None) -> DataFrame:
    """Bids, fills, barrier outcomes, final capital and annualised growth per parameter set.

    Growth is annualised over the test period's elapsed days, or over a
    fixed number of ``years`` when given.
    """
    filled = F.col("lower_entry") == 1
    stop = filled & (F.col("stop_loss") == 1)
    take = filled & (F.col("take_profit") == 1)
    gain = F.col("future_net_return") - F.col("investment")
    trades = ledger.groupBy("param_id").agg(
        F.count(F.lit(1)).alias("bids"),
        F.count_distinct("date").alias("_active"),
        F.count_if(filled).alias("fills"),
        F.count_if(stop).alias("stop_count"),
        F.sum(F.when(stop, gain)).alias("stop_net"),
        F.count_if(take).alias("take_count"),
        F.sum(F.when(take, gain)).alias("take_net"),
        F.sum("stop_loss").cast("long").alias("stop_flags"),
        F.sum("take_profit").cast("long").alias("take_flags"),
    )
    last = Window.partitionBy("param_id", F.col("day_index") % TRANCHES)
    final_capital = (
        curve.withColumn("_last", F.max("day_index").over(last))
        .filter(F.col("day_index") == F.col("_last"))
        .groupBy("param_id")
        .agg(F.sum(F.col("capital") * F.col("factor")).alias("_placed"), F.count(F.lit(1)).alias("_tranches"))
    )
    zero = F.lit(0).cast("long")
    joined = params.select("param_id", "initial_capital").join(trades, "param_id", "left").join(final_capital, "param_id", "left")
    # A tranche that never received a date keeps its initial share.
    idle = (TRANCHES - F.coalesce(F.col("_tranches"), F.lit(0))) * F.col("initial_capital") / TRANCHES
    joined = joined.withColumn("final_capital", F.coalesce(F.col("_placed"), F.lit(0.0)) + idle)
    exponent = F.lit(1.0 / years) if years else F.try_divide(F.lit(365.25), test_days.cast("double"))
    growth = F.try_divide(F.col("final_capital"), F.col("initial_capital"))
    return joined.select(
        "param_id",
        F.coalesce(F.col("bids"), zero).alias("bids"),
        F.try_divide(F.col("bids").cast("double"), F.col("_active").cast("double")).alias("bids_per_active_date"),
        F.coalesce(F.col("fills"), zero).alias("fills"),
        F.try_divide(F.col("fills").cast("double"), F.col("bids").cast("double")).alias("fill_rate"),
        F.coalesce(F.col("stop_count"), zero).alias("stop_count"),
        "stop_net",
        F.coalesce(F.col("take_count"), zero).alias("take_count"),
        "take_net",
        F.coalesce(F.col("stop_flags"), zero).alias("stop_flags"),
        F.coalesce(F.col("take_flags"), zero).alias("take_flags"),
        "final_capital",
        F.when(growth > 0, F.pow(growth, exponent) - 1).alias("cagr"),
    )


def parameter_sweep(params: DataFrame, summary: DataFrame) -> DataFrame:
    """Label each parameter set by the one setting it changes from the base set."""
    base = params.orderBy("param_id").limit(1).select(F.struct(*PARAM_COLUMNS)).scalar()
    same = {c: F.col(c).eqNullSafe(base.getField(c)) for c in PARAM_COLUMNS}
    n_diff = sum((~same[c]).cast("int") for c in PARAM_COLUMNS)
    varied = F.when(n_diff == 0, F.lit("base")).when(n_diff > 1, F.lit("mixed"))
    value = F.lit(None).cast("string")
    for c in PARAM_COLUMNS:
        varied = varied.when(~same[c], F.lit(c))
        value = F.when((n_diff == 1) & ~same[c], F.coalesce(F.col(c).cast("string"), F.lit("null"))).otherwise(value)
    compared = params
    labelled = compared.select("param_id", varied.alias("varied"), value.alias("value"))
    joined = labelled.join(summary.select("param_id", "final_capital", "cagr"), "param_id", "left")
    position = F.row_number().over(Window.partitionBy("varied").orderBy(F.col("final_capital").desc_nulls_last(), "param_id"))
    return joined.select("param_id", "varied", "value", "final_capital", "cagr", position.cast("int").alias("position"))


def outcome_breakdown(ledger: DataFrame) -> DataFrame:
    """Trades per (param_id, fill, stop, take) class with realised return statistics.

    The median is exact and computed with the range-partitioned rank, so a
    class holding most trades is not gathered in one task.
    """
    classes = ["param_id", "lower_entry", "stop_loss", "take_profit"]
    realised = F.when(F.col("investment") != 0, F.col("future_net_return") / F.col("investment"))
    work_root(ledger.sparkSession)
    # The ledger plan is long; both the statistics and the median read one
    # checkpointed copy of the few columns they need.
    rows = ledger.select(*classes, "growth_future_1h", realised.alias("_r")).checkpoint(eager=True)
    stats = rows.groupBy(*classes).agg(
        F.count(F.lit(1)).alias("trades"),
        F.avg("growth_future_1h").alias("mean_g"),
        F.count("_r").alias("n"),
        F.avg("_r").alias("mean"),
        F.stddev_samp("_r").alias("std"),
        F.min("_r").alias("min"),
        F.max("_r").alias("max"),
    )
    medians = exact_quantiles(rows, "_r", classes, {"median": 0.5}).drop("n")
    return stats.join(medians, classes, "left").select(
        *classes, "trades", "mean_g", "n", "mean", "std", "min", "median", "max"
    )


def equity_curve(curve: DataFrame) -> DataFrame:
    """Rolling five- and thirty-date sums of placed capital per parameter set."""
    w = Window.partitionBy("param_id").orderBy("date")

    def rolling(n: int) -> Column:
        frame = w.rowsBetween(1 - n, 0)
        return F.when(F.count("capital").over(frame) == n, F.sum("capital").over(frame))

    return curve.select("param_id", "date", "capital", rolling(5).alias("roll5"), rolling(30).alias("roll30"))


def for_every_predictor(params: DataFrame, scores: DataFrame) -> DataFrame:
    """Every parameter set once per scored predictor.

    The sets' ``param_id`` becomes (predictor, param_id), so they can be
    evaluated together like any others.
    """
    predictors = scores.agg(F.collect_set("predictor")).scalar()
    return params.withColumn("predictor", F.explode(predictors)).withColumn("param_id", F.struct("predictor", "param_id"))


def largest_fall(equity: DataFrame) -> DataFrame:
    """Largest fall of the five-date capital below its highest earlier value, as a share of that value."""
    earlier = Window.partitionBy("param_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    peaks = equity.filter("roll5 IS NOT NULL").withColumn("_peak", F.max("roll5").over(earlier))
    fall = F.try_divide(F.col("_peak") - F.col("roll5"), F.col("_peak"))
    # Smaller falls come from rounding.
    return peaks.groupBy("param_id").agg(F.max(F.when(fall > 1e-9, fall).otherwise(0.0)).alias("max_drawdown"))


def tournament(summary: DataFrame, equity: DataFrame, simple: DataFrame, complete_only: bool = True) -> DataFrame:
    """Combinations of predictor and parameter set, ranked by final capital.

    ``summary`` and ``equity`` are keyed by (predictor, param_id), ``simple``
    holds each predictor's fixed-stake growth.  With ``complete_only``,
    combinations that lack any result are left out before ranking.
    """
    growth = simple.select(F.col("prediction").alias("predictor"), F.col("cagr").alias("simple_cagr"))
    rows = summary.join(largest_fall(equity), "param_id", "left").select("param_id.*", "bids", "fills", "final_capital", "cagr", "max_drawdown").join(growth, "predictor", "left")
    if complete_only:
        rows = rows.dropna()
    best = Window.orderBy(F.round("final_capital", 6).desc_nulls_last(), "predictor", "param_id")
    return rows.withColumn("position", F.row_number().over(best)).select(
        "predictor", "param_id", "position", "bids", "fills", "final_capital", "cagr", "max_drawdown", "simple_cagr"
    )


def compare_strategies(curve: DataFrame, a: int, b: int) -> DataFrame:
    """Two parameter sets' capital side by side by date."""
    left = curve.filter(F.col("param_id") == a).select("date", F.col("capital").alias("capital_a"))
    right = curve.filter(F.col("param_id") == b).select("date", F.col("capital").alias("capital_b"))
    return left.join(right, "date", "full").select(
        "date", "capital_a", "capital_b", (F.col("capital_a") - F.col("capital_b")).alias("diff")
    )
