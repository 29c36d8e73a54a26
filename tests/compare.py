"""Compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import math
from datetime import date, datetime

import duckdb
import pandas as pd


def _norm(v, digits: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.{digits + 6}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if type(v) is date:  # pandas has DuckDB's dates as timestamps
        return datetime(v.year, v.month, v.day)
    return v


def rows_of(df: pd.DataFrame, digits: int) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b, digits):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(fa, fb, rel_tol=10 ** (-digits + 1), abs_tol=10 ** (-digits + 1))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, digits) for x, y in zip(a, b))
    return a == b


def compare(spark_df, duck_df: pd.DataFrame, digits: int = 6) -> list[str]:
    """Return a list of differences (empty when equal)."""
    s_cols = list(spark_df.columns)
    d_cols = list(duck_df.columns)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return [f"columns differ: spark={s_cols} duck={d_cols}"]
    s_rows = sorted(rows_of(spark_df.toPandas() if hasattr(spark_df, "toPandas") else spark_df, digits), key=_key)
    d_rows = sorted(rows_of(duck_df, digits), key=_key)
    problems = []
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark={len(s_rows)} duck={len(d_rows)}")
    for i, (a, b) in enumerate(zip(s_rows, d_rows)):
        if not all(_close(x, y, digits) for x, y in zip(a, b)):
            problems.append(f"row {i}: spark={a} duck={b}")
            if len(problems) > 5:
                break
    return problems
