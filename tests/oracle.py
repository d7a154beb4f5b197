"""Compare a Spark job with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("order_lines", "order_csv_lines", "forecasts", "model_configs")


def run_sql(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "isoformat"):
        try:
            return pd.Timestamp(v).tz_localize(None) if pd.Timestamp(v).tzinfo else pd.Timestamp(v)
        except Exception:
            return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame, cols: list[str]):
    rows = [tuple(_norm(x) for x in r) for r in df[cols].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            a, b = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_matches(spark_df, folder: str, sql: str, rel: float = 1e-9, key: list[str] | None = None) -> int:
    """Assert the Spark result equals the SQL result as a multiset of rows (floats within ``rel``)."""
    got = spark_df.toPandas()
    want = run_sql(folder, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    order = key or [c for c in cols if got[c].dtype.kind not in "f"] or cols
    g = got.sort_values(order, na_position="last", kind="stable").reset_index(drop=True)
    w = want.sort_values(order, na_position="last", kind="stable").reset_index(drop=True)
    for i in range(len(g)):
        for c in cols:
            a, b = _norm(g.at[i, c]), _norm(w.at[i, c])
            assert _close(a, b, rel), f"row {i} column {c}: {a!r} != {b!r}\n{g.iloc[i].to_dict()}\n{w.iloc[i].to_dict()}"
    return len(g)
