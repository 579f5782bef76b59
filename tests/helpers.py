"""Comparison helpers for tests."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["fx_ticks", "fx_bars", "fetch_runs", "index_bars", "macro_obs", "signal_scores", "strategy_params", "instruments"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows_of(df_pd: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df_pd = df_pd[columns]
    return [tuple(_norm(v) for v in r) for r in df_pd.astype(object).itertuples(index=False, name=None)]


def assert_same(left: list[tuple], right: list[tuple], key_len: int, rel: float = 1e-9, abs_tol: float = 1e-9):
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    def key(r):
        return tuple((x is None, str(x)) for x in r[:key_len])
    a, b = sorted(left, key=key), sorted(right, key=key)
    for ra, rb in zip(a, b):
        assert ra[:key_len] == rb[:key_len], f"keys differ: {ra[:key_len]} vs {rb[:key_len]}"
        for i, (x, y) in enumerate(zip(ra, rb)):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"null mismatch at col {i}: {ra} vs {rb}"
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), f"col {i}: {ra} vs {rb}"
            else:
                assert x == y, f"col {i}: {x!r} vs {y!r} in {ra} / {rb}"


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str]) -> list[tuple]:
    """Rows of a DuckDB query in the given column order, as Python values."""
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in cur.fetchall()]


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]
