"""Helpers to compare a Spark result with the same query run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = [
    "readings", "landing_lines", "flow_files", "weather_hourly", "holidays", "meter_geo",
    "meter_sites", "cis_accounts", "score_history", "forecast_history", "events",
]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row: tuple) -> tuple:
    """Order rows by their exact fields first, then by coarsely rounded floats."""
    exact = tuple("" if isinstance(x, float) else f"{x is None}:{x}" for x in row)
    approx = tuple(f"{x:.5g}" if isinstance(x, float) else "" for x in row)
    return exact + approx


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(left, right) -> None:
    """Equal as multisets of rows, floats compared with a relative tolerance."""
    a, b = normalize(left), normalize(right)
    assert len(a) == len(b)
    for i, (x, y) in enumerate(zip(a, b)):
        assert _close(x, y), f"row {i}: {x} != {y}"


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]
