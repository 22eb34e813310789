"""Comparison of a Spark result with a DuckDB result, row for row."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def assert_same(spark_df, duck_df: pd.DataFrame, key: list[str] | None = None, rel=1e-6, abs_=1e-6) -> None:
    """Same columns, same number of rows, equal values (doubles within tolerance)."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert [c.lower() for c in cols] == [c.lower() for c in duck_df.columns], (cols, list(duck_df.columns))
    duck_df = duck_df.copy()
    duck_df.columns = cols
    assert len(got) == len(duck_df), f"row count {len(got)} != {len(duck_df)}"
    order = key or cols
    g = sorted(rows_of(got, cols), key=lambda r: _sort_key(tuple(r[cols.index(k)] for k in order)))
    d = sorted(rows_of(duck_df, cols), key=lambda r: _sort_key(tuple(r[cols.index(k)] for k in order)))
    for i, (a, b) in enumerate(zip(g, d)):
        assert all(_close(x, y, rel, abs_) for x, y in zip(a, b)), f"row {i}: spark={a} duckdb={b}"
