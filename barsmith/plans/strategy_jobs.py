"""Jobs evaluating trading rules for every parameter set in one run."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import reports as R
from barsmith.operators import splits as S
from barsmith.operators import strategy as X
from barsmith.operators.bars import base_bar_features
from barsmith.plans.inputs import current_scores, tables, written_canonical_bars
from barsmith.session import work_dir
from barsmith.sources.sinks import write_table


class Evaluation:
    """The lazily built frames of one evaluation run over all parameter sets."""

    def __init__(self, spark: SparkSession, data_dir: str, seed: int = 7, root: str | None = None, every_predictor: bool = False):
        root = root or work_dir(spark, "evaluation")
        bars = written_canonical_bars(spark, data_dir, os.path.join(root, "bars"))
        features = S.with_split(R.forward_extremes(base_bar_features(bars), keep=True), S.SplitBounds(bars))
        self.features, scores = features, current_scores(spark, data_dir)
        self.params = tables(spark, data_dir).strategy_params
        if every_predictor:
            self.params = X.for_every_predictor(self.params, scores)
        self.test_days = S.test_period_days(features)
        candidates = X.candidate_bars(features, scores)
        self.calendar = X.evaluation_calendar(candidates)
        self.picked = X.picks(candidates, self.params, self.calendar, seed)
        self.curve = X.capital_curve(self.params, self.calendar, X.daily_factors(self.picked))
        self.ledger = X.trade_ledger(self.picked, self.curve)
        self.summary = X.strategy_summary(self.params, self.ledger, self.curve, self.test_days)


def trade_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the trade table partitioned by parameter set and return it."""
    out_dir = out_dir or work_dir(spark, "trade_ledger")
    ledger = Evaluation(spark, data_dir).ledger.drop("growth_future_1h")
    write_table(ledger, out_dir, partition_by=["param_id"])
    return spark.read.schema(ledger.schema).parquet(out_dir).select(*ledger.columns)


def capital_curve(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the capital table and return it."""
    out_dir = out_dir or work_dir(spark, "capital_curve")
    curve = Evaluation(spark, data_dir).curve.drop("initial_capital")
    write_table(curve, out_dir)
    return spark.read.parquet(out_dir)


def strategy_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Evaluate every parameter set and write trade, capital and summary tables.

    The capital table is written first and read back, so the ledger and the
    summary reuse it instead of recomputing the compounding.
    """
    out_dir = out_dir or work_dir(spark, "backtest")
    ev = Evaluation(spark, data_dir, root=out_dir)
    curve_path = os.path.join(out_dir, "capital")
    write_table(ev.curve, curve_path)
    curve = spark.read.parquet(curve_path)
    ledger = X.trade_ledger(ev.picked, curve)
    ledger_path = os.path.join(out_dir, "trades")
    write_table(ledger, ledger_path, partition_by=["param_id"])
    summary = X.strategy_summary(ev.params, spark.read.schema(ledger.schema).parquet(ledger_path), curve, ev.test_days)
    summary_path = os.path.join(out_dir, "summary")
    write_table(summary, summary_path)
    return spark.read.parquet(summary_path)


def parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = Evaluation(spark, data_dir)
    return X.parameter_sweep(ev.params, ev.summary)


def outcome_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.outcome_breakdown(Evaluation(spark, data_dir).ledger)


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.equity_curve(Evaluation(spark, data_dir).curve)


def compare_strategies(spark: SparkSession, data_dir: str, a: int | None = None, b: int | None = None) -> DataFrame:
    ev = Evaluation(spark, data_dir)
    if a is None or b is None:
        ids = ev.params.orderBy("param_id").select("param_id").limit(2)
        first_two = ids.agg(F.min("param_id").alias("a"), F.max("param_id").alias("b")).collect()[0]
        a = first_two["a"] if a is None else a
        b = first_two["b"] if b is None else b
    return X.compare_strategies(ev.curve, a, b)


def predictor_tournament(spark: SparkSession, data_dir: str, complete_only: bool = True, threshold: float = 0.58) -> DataFrame:
    """Every predictor under every parameter set, ranked by what it earns."""
    root = work_dir(spark, "tournament")
    ev = Evaluation(spark, data_dir, root=root, every_predictor=True)
    curve_path = os.path.join(root, "capital")
    write_table(ev.curve, curve_path)
    curve = spark.read.parquet(curve_path)
    summary = X.strategy_summary(ev.params, X.trade_ledger(ev.picked, curve), curve, ev.test_days)
    test = ev.features.filter("split = 'test'").select("ticker", "ts", "date", "growth_future_1h")
    simple = R.predictor_evaluation(current_scores(spark, data_dir).join(test, ["ticker", "ts"]), ev.test_days, threshold)
    return X.tournament(summary, X.equity_curve(curve), simple, complete_only)
