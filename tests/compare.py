"""Comparison of a Spark result with an independently computed one."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

#: Columns rounded by the jobs, with their decimal places. At a rounding tie
#: either neighbour is accepted, so these allow one unit of the last place.
ROUNDED = {
    "avg_daily_return": 6, "return_std": 6, "sharpe_ratio": 4, "total_return_pct": 4,
    "max_drawdown_pct": 4, "annualized_vol": 4, "win_rate": 2, "avg_dollar_volume": 0,
    "avg_return": 4, "avg_volatility": 4, "total_dollar_volume": 0, "latest_close": 4,
    "latest_rsi": 2, "latest_macd": 4, "bb_pct_rank": 4, "rsi_14": 2, "vwap_20d": 4,
    "return_zscore": 3, "volume_zscore": 3,
}
INPUT_TABLES = ("bar_feed", "ticker_meta", "universes", "feed_lines", "run_requests", "vendor_bars")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.floating,)):
        return None if np.isnan(value) else float(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    if isinstance(value, np.ndarray):
        return tuple(value.tolist())
    return value


def _rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _align_dates(a: list[tuple], b: list[tuple]) -> list[tuple]:
    """DATE values may arrive as midnight timestamps from one engine."""
    width = len(a[0]) if a else 0
    date_cols = set()
    for i in range(width):
        sample = next((r[i] for r in a if r[i] is not None), None)
        if isinstance(sample, dt.date) and not isinstance(sample, dt.datetime):
            date_cols.add(i)
    if not date_cols:
        return b
    return [
        tuple(v.date() if i in date_cols and isinstance(v, dt.datetime) else v
              for i, v in enumerate(row))
        for row in b
    ]


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(col: str, a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        tol = 1e-9 * max(1.0, abs(a), abs(b))
        if col in ROUNDED:
            tol = max(tol, 1.0001 * 10.0 ** (-ROUNDED[col]))
        return abs(float(a) - float(b)) <= tol
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def compare(spark_df: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False) -> list[str]:
    """Differences between two results (empty when they agree)."""
    problems = []
    cols = list(expected.columns)
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: {list(spark_df.columns)} vs {cols}")
        cols = [c for c in cols if c in spark_df.columns]
    a, b = _rows(spark_df, cols), _rows(expected, cols)
    b = _align_dates(a, b)
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
        return problems
    if not ordered:
        a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    bad = 0
    for ra, rb in zip(a, b):
        for col, va, vb in zip(cols, ra, rb):
            if not _close(col, va, vb):
                bad += 1
                if bad <= 5:
                    problems.append(f"{col}: {va!r} vs {vb!r} in {ra[:3]}")
    if bad:
        problems.append(f"{bad} values differ")
    return problems
