"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(sql: str, data_dir: str, tables: list[str]) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with each table registered as a view of its Parquet file."""
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        return v.item()
    if v is pd.NaT or v is pd.NA:
        return None
    return v


def assert_same_rows(left: pd.DataFrame, right: pd.DataFrame, keys: list[str],
                     rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Equal as sets of rows keyed by ``keys``, floats within tolerance."""
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), (len(left), len(right))
    lrows = {tuple(_norm(r[k]) for k in keys): r for _, r in left.iterrows()}
    rrows = {tuple(_norm(r[k]) for k in keys): r for _, r in right.iterrows()}
    assert set(lrows) == set(rrows)
    for key, lr in lrows.items():
        rr = rrows[key]
        for c in left.columns:
            a, b = _norm(lr[c]), _norm(rr[c])
            _assert_value_close(a, b, rtol, atol, (key, c))


def _assert_value_close(a, b, rtol, atol, where):
    if isinstance(a, tuple) or isinstance(b, tuple):
        assert a is not None and b is not None and len(a) == len(b), where
        for x, y in zip(a, b):
            _assert_value_close(x, y, rtol, atol, where)
        return
    if a is None or b is None:
        assert a is None and b is None, (where, a, b)
        return
    if isinstance(a, float) or isinstance(b, float):
        assert math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol), (where, a, b)
    else:
        assert a == b, (where, a, b)
