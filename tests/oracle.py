"""Helpers to run reference SQL in DuckDB and compare it with Spark results."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

RAW_AND_SHARED = (
    "shop_orders", "shop_customers", "order_items", "order_payments", "order_reviews",
    "products", "sellers", "geolocation", "category_translation",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_AND_SHARED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    con = duck(data_dir)
    try:
        return con.execute(sql).fetch_df()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    try:
        if not isinstance(v, (str, bytes, list, tuple, dict)) and pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except Exception:
            return v
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((0, f"{round(v, 6):+025.6f}"))
        else:
            out.append((0, str(v)))
    return out


def compare_frames(spark_df, expected: pd.DataFrame, key: list[str] | None = None, rel: float = 1e-9,
                   ignore: tuple[str, ...] = ()) -> None:
    """Assert equal columns and equal multisets of rows (floats within ``rel``)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = [c for c in got.columns if c not in ignore]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    sort_cols = key or cols
    g = [[_norm(v) for v in r] for r in got[cols].itertuples(index=False)]
    e = [[_norm(v) for v in r] for r in expected[cols].itertuples(index=False)]
    idx = [cols.index(c) for c in sort_cols]
    g.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    e.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    for n, (rg, re_) in enumerate(zip(g, e)):
        for c, a, b in zip(cols, rg, re_):
            assert _close(a, b, rel=rel), f"row {n} column {c}: spark={a!r} reference={b!r}\n{rg}\n{re_}"
