"""Reproducible samples and the rank-error bound of approximate quantiles."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from barsmith.operators.bars import base_bar_features, sample_bars
from barsmith.operators.reports import APPROX_QUANTILES, approx_quantiles
from barsmith.plans.inputs import canonical_bars


def test_sample_is_stable_and_whole(spark, sf001):
    bars = canonical_bars(spark, sf001)
    a = sample_bars(bars, n=25, seed=11).collect()
    b = sample_bars(bars.repartition(7).orderBy(F.rand(3)), n=25, seed=11).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b)) and len(a) == 25
    assert spark.createDataFrame(a, bars.schema).exceptAll(bars).count() == 0
    one = sample_bars(bars, n=10, seed=11, tickers=["SCU=X"]).collect()
    assert {r["ticker"] for r in one} == {"SCU=X"}


def test_approx_quantiles_within_stated_rank_error(spark, sf001):
    feats = base_bar_features(canonical_bars(spark, sf001))
    got = {r["ticker"]: r for r in approx_quantiles(feats, "growth_future_1h", "ticker").collect()}
    values = {}
    for r in feats.select("ticker", "growth_future_1h").filter("growth_future_1h is not null").collect():
        values.setdefault(r[0], []).append(r[1])
    for ticker, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[ticker]["n"] == n
        for name, p in APPROX_QUANTILES.items():
            q = got[ticker][name]
            lo, hi = bisect.bisect_left(vals, q) + 1, bisect.bisect_right(vals, q)
            assert hi >= lo, "returned value must be one of the ticker's values"
            target = p * n
            assert min(abs(r - target) for r in (lo, hi)) <= 0.001 * n + 1 or lo <= target <= hi
