"""Comparison helpers shared by the tests: DuckDB views over the raw tables, and frame
equality with float tolerance."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["gwas_sumstats", "study_loci", "studies", "panel_variants", "panel_samples",
          "ld_index", "ld_store", "liftover_chain"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    return duck(data_dir).sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist"):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, bool):
        return v
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        if not (isinstance(a, list) and isinstance(b, list)) or len(a) != len(b):
            return False
        return all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        if math.isinf(float(a)) or math.isinf(float(b)):
            return float(a) == float(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, key: list[str],
                        rel: float = 1e-9, abs_: float = 1e-9, columns: list[str] | None = None):
    """Same key set, no repeated key, and equal values (floats within tolerance; NaN and NULL
    are the same; infinities must be equal)."""
    import numpy as np

    columns = columns or list(want.columns)
    assert set(columns) <= set(got.columns), f"missing columns {set(columns) - set(got.columns)}"
    g = got[columns].copy()
    w = want[columns].copy()
    assert not g.duplicated(subset=key).any(), "repeated key in result"
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for k in key:
        g[k] = g[k].map(lambda v: repr(_norm(v)))
        w[k] = w[k].map(lambda v: repr(_norm(v)))
    m = g.merge(w, on=key, how="outer", suffixes=("_g", "_w"), indicator=True)
    missing = m[m["_merge"] != "both"]
    assert missing.empty, f"keys differ, first: {missing[key].head(5).values.tolist()}"
    bad = []
    for c in columns:
        if c in key:
            continue
        a, b = m[f"{c}_g"], m[f"{c}_w"]
        if a.dtype.kind in "fiub" and b.dtype.kind in "fiub":
            x = a.to_numpy(dtype=float, na_value=np.nan)
            y = b.to_numpy(dtype=float, na_value=np.nan)
            both_nan = np.isnan(x) & np.isnan(y)
            inf = np.isinf(x) | np.isinf(y)
            close = np.isclose(x, y, rtol=rel, atol=abs_) & ~inf
            ok = both_nan | close | (inf & (x == y))
            idx = np.flatnonzero(~ok)
        else:
            idx = [i for i, (u, v) in enumerate(zip(a, b)) if not _close(_norm(u), _norm(v), rel, abs_)]
        for i in list(idx)[:5]:
            bad.append((m[key].iloc[i].tolist(), c, a.iloc[i], b.iloc[i]))
        if len(idx):
            bad.append(("count", c, len(idx)))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:6]}"


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()
