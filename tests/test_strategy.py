"""Trade outcomes, tranche compounding and selection on hand-built inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barsmith.operators import strategy as X
from barsmith.plans import strategy_jobs
from barsmith.sources.tables import read_table

CANDIDATES = (
    "ticker string, ts timestamp, predictor string, score double, date date, close double, "
    "growth_future_1h double, max_ratio double, min_ratio double, next_low_ratio double, rank int"
)
PARAMS = (
    "param_id bigint, predictor string, initial_capital double, threshold double, fees double, top_k int, "
    "stop_loss double, take_profit double, lower_entry double"
)
D0 = dt.date(2024, 3, 1)


def calendar(spark, n):
    return spark.createDataFrame([("p", D0 + dt.timedelta(days=i), i, n) for i in range(n)], "predictor string, date date, day_index int, n_days int")


def test_each_outcome_branch(spark):
    # made-up candidates, one per date, each hitting one settlement branch
    cases = [
        ("UNFILLED", 1.01, 1.01, 1.0, 1.0),
        ("TAKE", 1.0, 1.03, 0.99, 0.99),
        ("STOP", 1.0, 1.0, 0.97, 0.99),
        ("NEITHER", 1.01, 1.01, 0.99, 0.99),
        ("NOGROWTH", None, 1.01, 0.99, 0.99),
    ]
    rows = [
        (t, dt.datetime(2024, 3, 1 + i, 10), "p", 0.9, D0 + dt.timedelta(days=i), 1.0, g, mx, mn, nl, 1)
        for i, (t, g, mx, mn, nl) in enumerate(cases)
    ]
    candidates = spark.createDataFrame(rows, CANDIDATES)
    params = spark.createDataFrame([(1, "p", 500.0, 0.5, 0.002, None, 0.98, 1.02, 0.995)], PARAMS)
    cal = calendar(spark, 10)
    picked = X.picks(candidates, params, cal)
    curve = X.capital_curve(params, cal, X.daily_factors(picked))
    ledger = {r["ticker"]: r for r in X.trade_ledger(picked, curve).collect()}
    assert {t: ledger[t]["investment"] for t in ledger} == pytest.approx({t: 100.0 for t in ledger})
    net = {t: ledger[t]["future_net_return"] for t in ledger}
    assert net == pytest.approx({"UNFILLED": 100.0, "TAKE": 102.3, "STOP": 98.3, "NEITHER": 101.3, "NOGROWTH": 99.8})


def test_tranches_compound_every_fifth_date(spark):
    params = spark.createDataFrame([(7, "p", 100.0, 0.5, 0.0, None, 0.9, 1.1, 1.0)], PARAMS)
    cal = calendar(spark, 15)
    factors = spark.createDataFrame(
        [(7, D0 + dt.timedelta(days=i), 1, 1.01) for i in range(10)], "param_id bigint, date date, picks bigint, factor double"
    )
    curve = X.capital_curve(params, cal, factors)
    caps = [r["capital"] for r in curve.orderBy("day_index").collect()]
    assert caps == pytest.approx([20.0] * 5 + [20.2] * 5 + [20.402] * 5)
    empty = spark.createDataFrame([], CANDIDATES)
    ledger = X.trade_ledger(X.picks(empty, params, cal), curve)
    summary = X.strategy_summary(params, ledger, curve, F.lit(14)).first()
    assert summary["final_capital"] == pytest.approx(102.01)
    assert summary["bids"] == 0 and summary["fills"] == 0 and summary["fill_rate"] is None


def test_selection_threshold_top_k_and_weights(spark):
    # made-up scores on one date: three above the threshold, top 2 kept
    rows = [
        (t, dt.datetime(2024, 3, 1, h), "p", s, D0, 1.0, 1.0, 1.0, 1.0, 1.0, r)
        for t, h, s, r in [("A", 1, 0.9, 1), ("B", 2, 0.8, 2), ("C", 3, 0.7, 3), ("D", 4, 0.1, 4)]
    ]
    candidates = spark.createDataFrame(rows, CANDIDATES)
    params = spark.createDataFrame([(1, "p", 100.0, 0.6, 0.0, 2, 0.9, 1.1, 0.99)], PARAMS)
    picked = X.picks(candidates, params, calendar(spark, 6)).collect()
    assert sorted(r["ticker"] for r in picked) == ["A", "B"]
    assert sum(r["weight_norm"] for r in picked) == pytest.approx(1.0)
    w = {r["ticker"]: r["weight_norm"] for r in picked}
    assert w["A"] == pytest.approx(0.31 / 0.52)


def test_no_trades_on_last_five_dates(spark):
    rows = [("A", dt.datetime(2024, 3, 1 + i, 1), "p", 0.9, D0 + dt.timedelta(days=i), 1.0, 1.0, 1.0, 1.0, 1.0, 1)
            for i in range(8)]
    candidates = spark.createDataFrame(rows, CANDIDATES)
    params = spark.createDataFrame([(1, "p", 100.0, 0.5, 0.0, None, 0.9, 1.1, 0.99)], PARAMS)
    picked = X.picks(candidates, params, calendar(spark, 8)).collect()
    assert sorted(r["day_index"] for r in picked) == [0, 1, 2]


def test_both_barrier_rules_and_side_below(spark):
    # made-up candidate that hits both barriers, and one below the threshold
    rows = [("BOTH", dt.datetime(2024, 3, 1, 10), "p", 0.9, D0, 1.0, 1.0, 1.03, 0.97, 0.99, 1),
            ("LOW", dt.datetime(2024, 3, 2, 10), "p", 0.2, D0 + dt.timedelta(days=1), 1.0, 1.0, 1.0, 1.0, 0.99, 1)]
    candidates = spark.createDataFrame(rows, CANDIDATES)
    params = spark.createDataFrame([(1, "p", 500.0, 0.5, 0.0, None, 0.98, 1.02, 0.995)], PARAMS)
    cal = calendar(spark, 10)
    mult = {}
    for rule in ("stop_first", "take_first", "coin"):
        got = X.picks(candidates, params, cal, both=rule).filter("ticker = 'BOTH'").first()
        mult[rule] = got["_mult"]
    assert mult["stop_first"] == pytest.approx(0.985) and mult["take_first"] == pytest.approx(1.025)
    assert mult["coin"] in (pytest.approx(0.985), pytest.approx(1.025))
    below = [r["ticker"] for r in X.picks(candidates, params, cal, side="below").collect()]
    assert below == ["LOW"]


def test_outcome_breakdown_median_is_exact(spark, sf001):
    from barsmith.plans.strategy_jobs import Evaluation

    ledger = Evaluation(spark, sf001).ledger.persist()
    got = {tuple(r[:4]): r["median"] for r in X.outcome_breakdown(ledger).collect()}
    realised = F.when(F.col("investment") != 0, F.col("future_net_return") / F.col("investment"))
    expected = {
        tuple(r[:4]): r["m"]
        for r in ledger.groupBy("param_id", "lower_entry", "stop_loss", "take_profit")
        .agg(F.percentile(realised, 0.5).alias("m")).collect()
    }
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert (got[k] is None and v is None) or got[k] == pytest.approx(v, rel=1e-12)


def test_calendar_counts_only_the_predictors_own_dates(spark):
    rows = [(p, D0 + dt.timedelta(days=d)) for p, days in {"p": (0, 0, 3, 9), "q": (3,)}.items() for d in days]
    got = X.evaluation_calendar(spark.createDataFrame(rows, "predictor string, date date")).collect()
    assert {(r.predictor, (r.date - D0).days, r.day_index, r.n_days) for r in got} == {("p", 0, 0, 3), ("p", 3, 1, 3), ("p", 9, 2, 3), ("q", 3, 0, 1)}


def test_tournament_ranks_complete_combinations(spark):
    """Made-up results: equal capital goes by name, a missing growth rate leaves a row out."""
    key = "param_id struct<predictor: string, param_id: bigint>"
    results = [(("b", 1), 3, 2, 110.0, 0.1), (("a", 1), 3, 2, 110.0000000001, 0.1), (("a", 2), 3, 2, 130.0, None), (("a", 3), 3, 2, 120.0, 0.2)]
    summary = spark.createDataFrame(results, key + ", bids bigint, fills bigint, final_capital double, cagr double")
    falls = {("b", 1): [None, 100.0, 100.0, 101.0], ("a", 1): [100.0, 80.0, 120.0, 90.0], ("a", 2): [1.0], ("a", 3): [5.0, 5.0 - 1e-12]}
    equity = spark.createDataFrame([(k, D0 + dt.timedelta(days=i), v) for k, values in falls.items() for i, v in enumerate(values)], key + ", date date, roll5 double")
    simple = spark.createDataFrame([("a", 0.3), ("b", 0.4)], "prediction string, cagr double")
    got = X.tournament(summary, equity, simple).orderBy("position").collect()
    assert [(r.predictor, r.param_id, r.position, r.max_drawdown) for r in got] == [("a", 3, 1, 0.0), ("a", 1, 2, 0.25), ("b", 1, 3, 0.0)]
    assert X.tournament(summary, equity, simple, complete_only=False).count() == 4


def test_tournament_agrees_with_the_backtest(spark, sf0001):
    own = {r.param_id: r for r in strategy_jobs.strategy_backtest(spark, sf0001).collect()}
    predictors = {r.param_id: r.predictor for r in read_table(spark, sf0001, "strategy_params").collect()}
    rows = [r for r in strategy_jobs.predictor_tournament(spark, sf0001, complete_only=False).collect() if predictors[r.param_id] == r.predictor]
    assert len(rows) == len(own) > 0
    for r in rows:
        base = own[r.param_id]
        assert (r.bids, r.fills) == (base.bids, base.fills)
        assert (r.final_capital, r.cagr) == pytest.approx((base.final_capital, base.cagr), rel=1e-9)


def test_trade_ledger_is_written_by_parameter_set(spark, sf0001, tmp_path):
    ledger = strategy_jobs.trade_ledger(spark, sf0001, str(tmp_path / "trades"))
    assert ledger.columns == [
        "param_id", "date", "ticker", "ts", "score", "rank", "weight", "weight_norm", "investment", "lower_entry", "stop_loss", "take_profit",
        "future_gross_return", "fees", "future_net_return",
    ]
    assert {p.name for p in (tmp_path / "trades").glob("param_id=*")} == {f"param_id={r[0]}" for r in ledger.select("param_id").distinct().collect()}
