"""Distributed exact quantiles against numpy on skewed, tied and tiny groups."""

from __future__ import annotations

import random

import numpy as np
import pytest

from barsmith.operators.quantiles import exact_quantiles


def test_matches_numpy_linear_quantiles(spark):
    rnd = random.Random(5)
    # made-up values: one hot group with many ties, a small group, a one-row group
    rows = [("hot", float(rnd.randint(0, 50))) for _ in range(5000)]
    rows += [("small", rnd.random()) for _ in range(7)]
    rows += [("one", 3.5), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = {"q10": 0.1, "q50": 0.5, "q95": 0.95}
    got = {r["g"]: r for r in exact_quantiles(df, "v", ["g"], qs, partitions=7).collect()}
    assert set(got) == {"hot", "small", "one"}
    for g in got:
        values = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g]["n"] == len(values)
        for name, p in qs.items():
            assert got[g][name] == pytest.approx(float(np.quantile(values, p)), rel=1e-12)
