"""Order-free comparison of query results with a tolerance for doubles."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("payments", "tx_stream", "decision_log", "scoring_runs", "rule_sets", "column_contract", "wallet_payments")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as dt
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    import datetime as _dt
    if isinstance(v, _dt.date) and not isinstance(v, _dt.datetime):
        return _dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame, cols) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[list(cols)].itertuples(index=False, name=None)]


def _key(r):
    return tuple((x is None, str(type(x)), round(x, 6) if isinstance(x, float) else x) for x in r)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rel=1e-9, abs_=1e-9):
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g = sorted(rows_of(got, got.columns), key=_key)
    w = sorted(rows_of(want, want.columns), key=_key)
    assert len(g) == len(w), f"{len(g)} rows vs {len(w)} expected"
    bad = []
    for a, b in zip(g, w):
        for x, y, c in zip(a, b, got.columns):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=abs_):
                    bad.append((c, a, b))
            elif isinstance(y, float) and isinstance(x, int):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=abs_):
                    bad.append((c, a, b))
            elif x != y:
                bad.append((c, a, b))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:3]}"
