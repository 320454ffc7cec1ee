"""Comparison helpers for Spark results against DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["payments", "ledger_txns", "network_txns", "live_requests", "model_scores",
          "model_registry"]


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _deep(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_deep(x) for x in v)
    return v


def _na(v) -> bool:
    return v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v))


def same(p, q, tol: float = 1e-9) -> bool:
    if isinstance(p, tuple) or isinstance(q, tuple):
        return (isinstance(p, tuple) and isinstance(q, tuple) and len(p) == len(q)
                and all(same(a, b, tol) for a, b in zip(p, q)))
    if _na(p) or _na(q):
        return _na(p) and _na(q)
    if isinstance(p, (int, float, np.number)) and isinstance(q, (int, float, np.number)):
        return bool(np.isclose(float(p), float(q), rtol=tol, atol=tol))
    return p == q


def mismatches(a: pd.DataFrame, b: pd.DataFrame, keys: list[str] | None = None) -> list:
    """Rows that differ between two frames (empty when they agree)."""
    assert list(a.columns) == list(b.columns), (list(a.columns), list(b.columns))
    assert len(a) == len(b), f"row counts {len(a)} vs {len(b)}"
    a, b = a.copy(), b.copy()
    for f in (a, b):
        for c in f.columns:
            if f[c].dtype == object:
                f[c] = f[c].map(_deep)
    cols = keys or list(a.columns)
    a = a.sort_values(cols, na_position="first").reset_index(drop=True)
    b = b.sort_values(cols, na_position="first").reset_index(drop=True)
    bad = []
    for c in a.columns:
        for i, (p, q) in enumerate(zip(a[c], b[c])):
            if not same(p, q):
                bad.append((c, i, p, q))
                break
    return bad
